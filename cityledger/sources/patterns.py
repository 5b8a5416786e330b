"""Parsers for laundering pattern files, read as numbered lines (``file_name``, ``line_no``, ``line_text``).

Marker lines delimit blocks of comma-separated transfers::

    BEGIN LAUNDERING ATTEMPT - CYCLE
    2024/01/03 09:15,011,A100,020,B200,950.00,Euro,950.00,Euro,Wire,1
    END LAUNDERING ATTEMPT - CYCLE

There are two parsing modes. Lenient parsing accepts every line that looks like a transfer and labels it with the
most recent header. Strict parsing follows the block structure and ignores lines outside a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cityledger.functions import dates, numbers
from cityledger.functions.sql import with_column_no_inline, named, struct, with_columns
from cityledger.functions.text import is_blank, trimmed
from cityledger.operators.ordering import with_preceding_value

# Block markers, and the fields of a transfer record in file order.
BEGIN = "BEGIN LAUNDERING ATTEMPT"
END = "END LAUNDERING ATTEMPT"
FIELDS = (
    "ts_text",
    "from_id",
    "from_account",
    "to_id",
    "to_account",
    "amount",
    "currency",
    "converted_amount",
    "converted_currency",
    "transaction_type",
    "flag",
)

HAS_MARKER = f"(contains(line_text, '{BEGIN}') OR contains(line_text, '{END}'))"
STARTS_WITH_TIME = r"(line_text RLIKE r'\A\d{4}/\d\d/\d\d \d\d:\d\d')"
IS_RECORD = f"({STARTS_WITH_TIME} AND NOT {HAS_MARKER})"
HEADER_LABEL = f"CASE WHEN contains(line_text, '{BEGIN}') THEN get(split(line_text, ' - ', 3), 1) END"
FIRST_FIELD = "substring_index(line_text, ',', 1)"


def account(bank_col: str, account_col: str) -> str:
    """Return SQL for the account key ``<bank>,<account>``, which is null if either part is null or empty."""
    return f"CASE WHEN {bank_col} != '' AND {account_col} != '' THEN concat({bank_col}, ',', {account_col}) END"


SENDER = account("from_id", "from_account")
RECEIVER = account("to_id", "to_account")


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split lines on commas into string columns (null if missing). ``has_all_fields`` flags an exact field count."""
    split_df = with_column_no_inline(
        lines_df, "_fields", f"split(line_text, ',', {len(FIELDS) + 1})"
    )
    fields = {name: f"get(_fields, {index})" for index, name in enumerate(FIELDS)}
    return split_df.selectExpr(
        "* EXCEPT (_fields)",
        *named(fields),
        f"size(_fields) = {len(FIELDS)} AS has_all_fields",
    )


def with_amounts(records_df: DataFrame) -> DataFrame:
    """Parse both amount columns as numbers. Values that are not finite decimals become null."""
    return with_columns(
        records_df,
        **{
            name: numbers.parse_decimal(name) for name in ("amount", "converted_amount")
        },
    )


def with_timestamp(records_df: DataFrame, keep_untimed: bool = True) -> DataFrame:
    """Parse ``ts_text`` into ``ts``, which is null unless the entire field is a valid timestamp."""
    return with_column_no_inline(
        records_df, "ts", dates.parse_record_timestamp("ts_text"), keep_untimed
    )


def records(lines_df: DataFrame) -> DataFrame:
    """Return the lines that look like transfers, with their fields as string columns."""
    return with_fields(lines_df.filter(IS_RECORD))


def labelled_records(lines_df: DataFrame) -> DataFrame:
    """Return records with ``suspicious_type`` forward-filled from each file's headers. END lines do not reset it."""
    relevant_df = lines_df.filter(
        f"{STARTS_WITH_TIME} OR contains(line_text, '{BEGIN}')"
    )
    return records(
        with_preceding_value(
            relevant_df, "suspicious_type", HEADER_LABEL, "file_name", "line_no"
        )
    )


def transfers(lines_df: DataFrame) -> DataFrame:
    """Return records that have both accounts, adding the ``sender`` and ``receiver`` keys."""
    valid_df = records(lines_df).filter(
        "from_id != '' AND from_account != '' AND to_id != '' AND to_account != ''"
    )
    return with_columns(valid_df, sender=SENDER, receiver=RECEIVER)


def attempt_lines(lines_df: DataFrame) -> DataFrame:
    """Return the trimmed, non-empty lines of each block, with the block's ``begin_line_no`` and ``attempt_type``.

    ``role`` is ``begin``, ``body`` or ``end``. A block ends at the next header, an END line or the end of the file.
    """
    header_prefix = f"{BEGIN} -"
    trimmed_df = with_column_no_inline(
        lines_df, "_trimmed", trimmed("line_text")
    ).filter("_trimmed != ''")
    roles_df = with_columns(
        trimmed_df.drop("line_text").withColumnRenamed("_trimmed", "line_text"),
        role=f"CASE WHEN startswith(line_text, '{header_prefix}') THEN 'begin' "
        f"WHEN startswith(line_text, '{END}') THEN 'end' ELSE 'body' END",
    )
    begin_expr = struct(
        begin_line_no="line_no",
        attempt_type=trimmed(f"substr(line_text, {len(header_prefix) + 1})"),
    )
    end_expr = struct(begin_line_no="NULL", attempt_type="NULL")
    block_expr = (
        f"CASE role WHEN 'begin' THEN {begin_expr} WHEN 'end' THEN {end_expr} END"
    )
    filled_df = with_preceding_value(
        roles_df, "_block", block_expr, "file_name", "line_no"
    )
    return (
        with_columns(filled_df, _block=f"if(role = 'begin', {begin_expr}, _block)")
        .selectExpr("* EXCEPT (_block)", "_block.*")
        .filter("begin_line_no IS NOT NULL")
    )


def with_validation_status(lines_df: DataFrame) -> DataFrame:
    """Add the fields, ``ts``, numeric amounts and ``verdict``: the first failed validation check, or ``valid``."""
    status_expr = f"""
        CASE WHEN {HAS_MARKER} THEN 'marker'
             WHEN {is_blank("line_text")} THEN 'blank'
             WHEN NOT {STARTS_WITH_TIME} THEN 'not_record'
             WHEN NOT has_all_fields THEN 'field_count'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN amount IS NULL OR converted_amount IS NULL THEN 'bad_amount'
             ELSE 'valid' END"""
    return with_column_no_inline(
        with_amounts(with_timestamp(with_fields(lines_df))), "verdict", status_expr
    )
