"""Jobs that load money laundering pattern files into tables and report on their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates, money
from cityledger.functions.sql import aggregate, named, unpivot_expressions
from cityledger.jobs import job
from cityledger.operators.lookup import Lookup
from cityledger.operators.ordering import with_ranks
from cityledger.operators.profile import NullCountObserver
from cityledger.sources import patterns
from cityledger.sources.catalog import Database
from cityledger.sources.datasets import DataDir, load
from cityledger.threads import run_concurrently

LINE_KEY = ["file_name", "line_no"]
ATTEMPT_KEY = ["file_name", "begin_line_no", "attempt_type"]
AMOUNT_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95, "q99": 0.99}

TRANSACTIONS_SCHEMA = """
    ts_text STRING, from_id STRING, from_account STRING, to_id STRING, to_account STRING, amount DOUBLE,
    currency STRING, converted_amount DOUBLE, converted_currency STRING, transaction_type STRING, flag STRING,
    suspicious_type STRING"""


def _load_pattern_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return load(spark, data_dir, "pattern_lines")


def _load_numeric_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return patterns.with_amounts(patterns.records(_load_pattern_lines(spark, data_dir)))


@job
def pattern_transactions_refresh(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``pattern_transactions`` with all records as strings, each labelled by the nearest preceding header.

    The table omits ``from_account``. Per-column null counts are collected during the write.
    """
    output_dir = storage.output_folder(spark, out_dir)
    fields = [name for name in patterns.FIELDS if name != "from_account"]
    null_observer = NullCountObserver(
        patterns.labelled_records(_load_pattern_lines(spark, data_dir)).select(
            *fields, "suspicious_type"
        )
    )
    table = Database(spark, f"{output_dir}/database").replace(
        "pattern_transactions", null_observer.frame
    )
    storage.report(spark, output_dir, "pattern_transactions", null_observer.figures())
    return table


@job
def pattern_transactions_typed_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Recreate the ``transactions`` table from the labelled records, casting amounts to doubles."""
    database = Database(spark, f"{storage.output_folder(spark, out_dir)}/database")
    return database.replace(
        "transactions",
        patterns.labelled_records(_load_pattern_lines(spark, data_dir)),
        TRANSACTIONS_SCHEMA,
    )


@job
def pattern_transactions_strict(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``attempt_transactions`` with only the lines inside labelled blocks, without validating them."""

    def parse_fields(sorted_df: DataFrame) -> DataFrame:
        return patterns.with_fields(sorted_df.drop("ts_text")).select(
            *patterns.FIELDS, "attempt_type"
        )

    body_lines = patterns.attempt_lines(_load_pattern_lines(spark, data_dir)).filter(
        "role = 'body' AND attempt_type != ''"
    )
    # A raw line is smaller than its parsed fields, so defer parsing until after the sort.
    keyed_lines = body_lines.selectExpr(
        f"{patterns.FIRST_FIELD} AS ts_text", "line_text", "attempt_type"
    )
    database = Database(spark, f"{storage.output_folder(spark, out_dir)}/database")
    return database.replace("attempt_transactions", keyed_lines, widen=parse_fields)


@job
def pattern_line_audit(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load valid records into a typed table, quarantine invalid lines, and count lines by file and validation status.

    Valid and quarantined lines are counted from the written output, so the counts also verify that none were lost.
    """
    output_dir = storage.output_folder(spark, out_dir)
    lines = _load_pattern_lines(spark, data_dir)
    validated = patterns.with_validation_status(lines)
    valid_df = validated.filter("verdict = 'valid'").select(
        "ts", *patterns.FIELDS[1:], *LINE_KEY
    )
    invalid_df = validated.filter("verdict NOT IN ('valid', 'marker', 'blank')").select(
        *LINE_KEY, "line_text", "verdict"
    )
    table, quarantine = run_concurrently(
        spark,
        lambda: Database(spark, f"{output_dir}/database").replace(
            "valid_transactions", valid_df
        ),
        lambda: storage.store(invalid_df, f"{output_dir}/quarantined_lines").frame,
    )
    non_data_lines = patterns.with_validation_status(
        lines.filter(f"NOT {patterns.IS_RECORD}")
    ).filter("verdict IN ('marker', 'blank')")
    statuses = table.selectExpr(*LINE_KEY, "'valid' AS verdict")
    statuses = statuses.union(quarantine.select(*LINE_KEY, "verdict")).union(
        non_data_lines.select(*LINE_KEY, "verdict")
    )
    return aggregate(
        statuses,
        ["file_name", "verdict"],
        line_count="count(*)",
        first_line_no="min(line_no)",
    )


@job
def transaction_enrichment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich records with amount rank per currency, maximum amount per pattern, amount category, tax and date parts."""
    labelled = patterns.with_timestamp(
        patterns.with_amounts(
            patterns.labelled_records(_load_pattern_lines(spark, data_dir))
        )
    )
    records = storage.materialize(
        labelled.select(*LINE_KEY, "currency", "suspicious_type", "amount", "ts")
    )
    ranked, max_amounts = run_concurrently(
        spark,
        lambda: with_ranks(
            records, ["currency"], "struct(amount IS NULL, 0D - amount)", LINE_KEY
        ),
        lambda: Lookup(
            aggregate(records, ["suspicious_type"], max_amount_in_type="max(amount)")
        ),
    )
    derived = {
        "amount_category": money.amount_category("amount"),
        "is_large": money.is_large("amount"),
        "tax": money.tax("amount"),
        "ts": "ts",
        "txn_date": "date(ts)",
        "txn_time": dates.time_of_day("ts"),
        **dates.date_parts("ts", "txn"),
    }
    return max_amounts.join(ranked, ["suspicious_type"], null_safe=True).selectExpr(
        *LINE_KEY,
        "currency",
        "suspicious_type",
        "amount",
        "rank AS amount_rank",
        "max_amount_in_type",
        *named(derived),
    )


@job
def transaction_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count and sum transactions by currency, payment type, flag and sending bank, without currency conversion."""
    dimensions = {
        name: name for name in ("currency", "transaction_type", "flag", "from_id")
    }
    unpivoted = _load_numeric_records(spark, data_dir).selectExpr(
        "amount", unpivot_expressions("dimension", "group_value", dimensions)
    )
    return aggregate(
        unpivoted,
        ["dimension", "group_value"],
        transaction_count="count(*)",
        total_amount="sum(amount)",
    )


@job
def transaction_amount_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the count, sum, mean and maximum of amounts per currency and per laundering pattern."""
    records = patterns.with_amounts(
        patterns.labelled_records(_load_pattern_lines(spark, data_dir))
    )
    dimensions = {name: name for name in ("currency", "suspicious_type")}
    return aggregate(
        records.selectExpr(
            "amount", unpivot_expressions("dimension", "group_value", dimensions)
        ),
        ["dimension", "group_value"],
        amount_count="count(amount)",
        total_amount="sum(amount)",
        average_amount="avg(amount)",
        max_amount="max(amount)",
    )


@job
def currency_amount_ranks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Add each record's row number, rank and dense rank within its currency, ordered by ascending amount."""
    records = _load_numeric_records(spark, data_dir).select(
        *LINE_KEY, "currency", "amount"
    )
    ranked = with_ranks(records, ["currency"], "amount + 0D", LINE_KEY)
    return ranked.withColumnsRenamed(
        {"rank": "amount_rank", "dense_rank": "amount_dense_rank"}
    )


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the quartiles, p95 and p99 of amounts per currency, with a relative rank error of at most 1/10,000."""
    percentiles_expr = f"percentile_approx(amount, array({', '.join(map(str, AMOUNT_QUANTILES.values()))}), 10000)"
    quantiles = {
        name: f"{percentiles_expr}[{index}]"
        for index, name in enumerate(AMOUNT_QUANTILES)
    }
    summary = aggregate(
        _load_numeric_records(spark, data_dir),
        ["currency"],
        amount_count="count(amount)",
        **quantiles,
    )
    return summary.filter("amount_count > 0")


@job
def laundering_attempt_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each block: transfer count, distinct senders and receivers, time range, and whether it was closed."""
    lines = patterns.attempt_lines(_load_pattern_lines(spark, data_dir))
    transfers = lines.selectExpr(
        *ATTEMPT_KEY, "role", f"if({patterns.IS_RECORD}, line_text, NULL) AS line_text"
    )
    return aggregate(
        patterns.with_timestamp(patterns.with_fields(transfers)),
        ATTEMPT_KEY,
        closed="max(role = 'end')",
        transfer_count="count(line_text)",
        sender_count=f"count(DISTINCT {patterns.SENDER})",
        receiver_count=f"count(DISTINCT {patterns.RECEIVER})",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )


@job
def currency_pair_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the daily exchange rates implied by cross-currency transfers, with the min and max per-transfer rates."""
    records = patterns.records(_load_pattern_lines(spark, data_dir))
    exchanges = records.filter(
        "currency != converted_currency AND currency != '' AND converted_currency != ''"
    )
    valid_exchanges = patterns.with_amounts(exchanges).filter(
        "amount > 0 AND converted_amount > 0"
    )
    return aggregate(
        patterns.with_timestamp(valid_exchanges, keep_untimed=False),
        ["date(ts) AS txn_date", "currency", "converted_currency"],
        transfer_count="count(*)",
        implied_rate="sum(converted_amount) / sum(amount)",
        min_rate="min(converted_amount / amount)",
        max_rate="max(converted_amount / amount)",
    )
