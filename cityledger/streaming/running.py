"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cityledger.sources.merged import MergedTable

INTERVAL_SETTING = "spark.cityledger.streamInterval"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def _start(
    spark: SparkSession, writer: DataStreamWriter, conf_overrides: dict[str, str]
) -> StreamingQuery:
    """Start a query with config overrides. The query copies the session config at startup, which is then restored."""
    with _start_lock:
        original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
        try:
            for name, value in conf_overrides.items():
                spark.conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_streaming_upsert(
    spark: SparkSession, agg_df: DataFrame, table: MergedTable, job_dir: str
) -> None:
    """Run a streaming aggregation and upsert each micro-batch's updated groups into the table."""
    run_stream(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: table.merge(df)
        ),
        job_dir,
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    large_state: bool = False,
) -> None:
    """Process all available input or, if a trigger interval such as ``1 minute`` is set, run until stopped.

    Set ``large_state`` to keep state in RocksDB rather than on the heap.
    """
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        **trigger
    )
    query = _start(spark, writer, _ROCKSDB_STATE_SETTINGS if large_state else {})
    try:
        query.awaitTermination()
    finally:
        query.stop()
