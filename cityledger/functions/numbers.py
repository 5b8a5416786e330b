"""Strict numeric parsing and validation."""

import math
import string

# A decimal number with an optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite, propagating null. Spark sorts NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN {is_finite(number)} THEN {number} END"


def nan_to_null(number: str) -> str:
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal as a double, or null if invalid. A plain cast would also accept NaN, ``1d`` and hex."""
    return rf"CASE WHEN {text} RLIKE r'\A *+{DECIMAL_PATTERN} *+\z' THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def to_microdegrees(degrees: str) -> str:
    """Convert degrees to integer microdegrees, rounding half away from zero."""
    return f"CAST(signum({degrees}) * floor(abs({degrees}) * 1e6 + 0.5D) AS BIGINT)"


def parse_radix_integer(text: str, base: int = 32) -> str:
    """Parse a signed 64-bit integer in a base up to 36, returning null on an invalid character or overflow."""
    alphabet = (string.digits + string.ascii_lowercase)[:base]
    max_digits = math.ceil(64 / math.log2(base))
    well_formed = (
        rf"{text} RLIKE r'(?i)\A[+-]?(?=.)0*+[{alphabet}]{{0,{max_digits}}}\z'"
    )
    digits = rf"regexp_extract_all(regexp_replace({text}, r'\A[+-]?0*', ''), '.', 0)"
    magnitude = (
        f"aggregate({digits}, CAST(0 AS DECIMAL(30, 0)), "
        f"(_total, _digit) -> CAST(_total * {base} + int(conv(_digit, {base}, 10)) AS DECIMAL(30, 0)))"
    )
    return f"CASE WHEN {well_formed} THEN try_cast(if({text} LIKE '-%', -1, 1) * {magnitude} AS BIGINT) END"
