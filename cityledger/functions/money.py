"""Size categories and tax for monetary amounts."""

MEDIUM_AMOUNT_THRESHOLD = 1_000
LARGE_AMOUNT_THRESHOLD = 10_000
TAX_RATE = 0.2


def amount_category(amount: str) -> str:
    return (
        f"CASE WHEN {amount} < {MEDIUM_AMOUNT_THRESHOLD} THEN 'Small' WHEN {amount} < {LARGE_AMOUNT_THRESHOLD} THEN 'Medium' "
        f"WHEN {amount} IS NOT NULL THEN 'Large' END"
    )


def is_large(amount: str) -> str:
    """Check whether the amount exceeds the threshold. False for exactly 10,000, although its category is 'Large'."""
    return f"({amount} > {LARGE_AMOUNT_THRESHOLD} AND NOT isnan({amount}))"


def tax(amount: str) -> str:
    """Compute the tax due, or zero if the amount is null."""
    return f"coalesce({amount} * {TAX_RATE}D, 0D)"
