"""Streaming jobs over the lines of pattern files.

Keying streaming state by file or sender would cause skew, sending all rows of a large file or high-volume account to
one task. These jobs persist that state in small tables instead, so each micro-batch is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates, money
from cityledger.functions.sql import aggregate, with_columns
from cityledger.jobs import job
from cityledger.operators.lookup import Lookup
from cityledger.operators.timeline import merge_sessions
from cityledger.sources import patterns
from cityledger.sources.datasets import DataDir, load_stream
from cityledger.sources.merged import MergedTable
from cityledger.sources.schemas import empty_frame
from cityledger.streaming.running import run_stream, run_streaming_upsert

BURST_GAP_MINUTES = 60
MIN_BURST_SIZE = 3

_LABELLED_SCHEMA = """
    file_name STRING, line_no BIGINT, ts_text STRING, from_id STRING, from_account STRING, to_id STRING,
    to_account STRING, amount DOUBLE, currency STRING, converted_amount DOUBLE, converted_currency STRING,
    transaction_type STRING, flag STRING, suspicious_type STRING"""


def _load_timestamped_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return patterns.with_timestamp(
        patterns.records(load_stream(spark, data_dir, "pattern_lines")),
        keep_untimed=False,
    )


@job
def stream_pattern_transactions(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append labelled records to a table, forward-filling each file's latest header label across micro-batches.

    A file's lines must arrive in order.
    """
    job_dir = f"{storage.output_folder(spark, out_dir)}/live_transactions"
    labels_table = MergedTable(
        spark,
        f"{job_dir}/open_labels",
        "file_name STRING, line_no BIGINT, label STRING",
        lambda df: aggregate(
            df, ["file_name"], line_no="max(line_no)", label="max_by(label, line_no)"
        ),
    )
    empty_df = empty_frame(spark, _LABELLED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if labels_table.has_applied(batch_id):
            return
        label_lookup = Lookup(labels_table.read().drop("line_no"))
        records_df = label_lookup.join(
            patterns.with_amounts(patterns.labelled_records(batch_df)),
            ["file_name"],
            "left",
        )
        labelled_df = with_columns(
            records_df, suspicious_type="coalesce(suspicious_type, label)"
        )
        # Replays are idempotent: a batch overwrites its own partition, and labels are updated only after that write.
        storage.store(
            labelled_df.select(empty_df.columns), f"{job_dir}/table/batch={batch_id}"
        )
        label_lookup.discard()
        headers_df = batch_df.selectExpr(
            "file_name", "line_no", f"{patterns.HEADER_LABEL} AS label"
        )
        labels_table.merge(headers_df.filter("label IS NOT NULL"), batch_id)

    run_stream(
        spark,
        load_stream(spark, data_dir, "pattern_lines").writeStream.foreachBatch(
            process_batch
        ),
        job_dir,
    )
    table_exists = storage.exists(spark, f"{job_dir}/table")
    output_df = (
        spark.read.schema(_LABELLED_SCHEMA).parquet(f"{job_dir}/table")
        if table_exists
        else empty_df
    )
    return output_df.select(
        "file_name",
        "line_no",
        "ts_text",
        "from_id",
        "to_id",
        "amount",
        "currency",
        "suspicious_type",
    )


@job
def stream_hourly_currency_totals(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of transfer count, total amount and large-transfer count per hour and currency."""
    job_dir = f"{storage.output_folder(spark, out_dir)}/live_hourly_totals"
    totals_df = aggregate(
        patterns.with_amounts(_load_timestamped_records(spark, data_dir)),
        [f"{dates.hour_start('ts')} AS hour_start", "currency"],
        transaction_count="count(*)",
        total_amount="sum(amount)",
        large_count=f"count_if({money.is_large('amount')})",
    )
    # A group's latest aggregates have the highest transaction count, so keeping those makes batch replays idempotent.
    latest_exprs = {
        name: f"max_by({name}, transaction_count)" for name in totals_df.columns[2:]
    }
    table = MergedTable(
        spark,
        f"{job_dir}/table",
        totals_df.schema.toDDL(),
        lambda df: aggregate(df, ["hour_start", "currency"], **latest_exprs),
    )
    run_streaming_upsert(spark, totals_df, table, job_dir)
    return table.read()


@job
def stream_sender_bursts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Sessionize transfers by sender and return bursts: three or more transfers with no gap longer than an hour.

    Smaller sessions are stored too, because a late record may extend or merge them. Each micro-batch writes only its
    own sessions, regardless of event time; sessions from different batches are merged when table layers are combined.
    """
    job_dir = f"{storage.output_folder(spark, out_dir)}/live_bursts"
    sender_cols = ["from_id", "from_account"]
    table = MergedTable(
        spark,
        f"{job_dir}/table",
        "from_id STRING, from_account STRING, first BIGINT, last BIGINT, size BIGINT",
        lambda df: merge_sessions(df, sender_cols, BURST_GAP_MINUTES),
        layered=True,
    )
    minute_expr = dates.epoch_minutes("ts")
    transfers_df = _load_timestamped_records(spark, data_dir).filter(
        "from_id != '' AND from_account != ''"
    )
    sessions_df = transfers_df.selectExpr(
        *sender_cols, f"{minute_expr} AS first", f"{minute_expr} AS last", "1L AS size"
    )
    run_stream(spark, sessions_df.writeStream.foreachBatch(table.merge), job_dir)
    return (
        table.read()
        .filter(f"size >= {MIN_BURST_SIZE}")
        .selectExpr(
            *sender_cols,
            f"{dates.from_epoch_minutes('first')} AS first_ts",
            f"{dates.from_epoch_minutes('last')} AS last_ts",
            "size AS transfer_count",
        )
    )
