"""Streaming jobs for complaints, arrests and revised crime records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityledger import storage
from cityledger.functions import dates
from cityledger.functions.sql import aggregate, with_columns
from cityledger.jobs import job
from cityledger.operators.lookup import Lookup
from cityledger.plans import districts
from cityledger.plans.deliveries import (
    current_crimes_table,
    latest_versions,
    with_update_time,
)
from cityledger.plans.districts import COMPLAINT_MONTH
from cityledger.sources.datasets import DataDir, load_stream
from cityledger.sources.merged import MergedTable
from cityledger.streaming.running import run_stream, run_streaming_upsert

_COUNT_EXPRESSIONS = {
    "crime_count": "1",
    "arrest_count": "int(arrest <=> true)",
    "flagged_count": "int(arrest IS NOT NULL)",
}


@job
def stream_district_month_counts(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of complaint and felony counts per district and month from the complaints stream."""
    job_dir = f"{storage.output_folder(spark, out_dir)}/live_district_counts"
    complaints_df = load_stream(spark, data_dir, "complaints")
    with_district_df = districts.assign_complaint_districts(
        districts.get_nyc_index(spark, data_dir), complaints_df
    )
    counts_df = aggregate(
        districts.with_complaint_date(with_district_df, keep_undated=False),
        COMPLAINT_MONTH,
        total_crimes_dist="count(*)",
        felonies="count_if(law_cat_cd = 'F')",
    )
    # Running counts never decrease, so taking the maximum makes batch replays idempotent.
    max_exprs = {name: f"max({name})" for name in ("total_crimes_dist", "felonies")}
    table = MergedTable(
        spark,
        f"{job_dir}/table",
        counts_df.schema.toDDL(),
        lambda df: aggregate(df, COMPLAINT_MONTH, **max_exprs),
    )
    run_streaming_upsert(spark, counts_df, table, job_dir)
    return table.read()


def _deduplicate_within_batches(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch. Only the keys leave the JVM, and no state is retained."""

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        key_indices = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(key_indices), prepend=-1) > 0)

    return df.filter(is_first_occurrence.asNondeterministic()(key_col))


@job
def stream_arrests_once(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate arrests from overlapping downloads and append them to a table with their districts (null if none).

    The on-disk state store holds one entry for every key ever seen. Rows are deduplicated locally before the shuffle,
    so a hot key cannot overload a single task.
    """
    job_dir = f"{storage.output_folder(spark, out_dir)}/arrests_once"
    deduped_df = _deduplicate_within_batches(
        load_stream(spark, data_dir, "arrests"), "arrest_key"
    ).dropDuplicates(["arrest_key"])
    with_district_df = districts.with_nyc_district(
        districts.get_nyc_index(spark, data_dir), deduped_df, keep_unplaced=True
    )
    arrests_df = with_columns(
        with_district_df, arrest_day=dates.parse_us_date("arrest_date")
    )
    run_stream(
        spark,
        arrests_df.writeStream.format("parquet").option("path", f"{job_dir}/table"),
        job_dir,
        large_state=True,
    )
    output_df = spark.read.schema(arrests_df.schema).parquet(f"{job_dir}/table")
    return output_df.select("arrest_key", "district", "arrest_day", "ofns_desc")


def _signed_counts(crimes_df: DataFrame, sign: int) -> DataFrame:
    return crimes_df.selectExpr(
        "primary_type",
        *(
            f"bigint({sign} * {expr}) AS {name}"
            for name, expr in _COUNT_EXPRESSIONS.items()
        ),
    )


def _compute_arrest_rates(tallies: DataFrame) -> DataFrame:
    totals_df = aggregate(
        tallies,
        ["primary_type"],
        **{name: f"sum({name})" for name in _COUNT_EXPRESSIONS},
    )
    return with_columns(
        totals_df.filter("crime_count > 0"),
        arrest_rate="try_divide(arrest_count, flagged_count)",
    )


@job
def stream_revised_arrest_rates(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the arrest rate per crime type as revisions replace earlier versions of Chicago records.

    For the ids in each micro-batch, the counts of the stored versions are retracted and those of the latest are added.
    """
    job_dir = f"{storage.output_folder(spark, out_dir)}/live_arrest_rates"
    versions_table = current_crimes_table(
        spark,
        f"{job_dir}/versions",
        "id BIGINT, updated_on STRING, primary_type STRING, arrest BOOLEAN",
    )
    counts_ddl = ", ".join(f"{name} BIGINT" for name in _COUNT_EXPRESSIONS)
    rates_table = MergedTable(
        spark,
        f"{job_dir}/table",
        f"primary_type STRING, {counts_ddl}, arrest_rate DOUBLE",
        _compute_arrest_rates,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if versions_table.has_applied(batch_id):
            return
        updates = storage.ManagedTable(latest_versions(batch_df))
        id_lookup = Lookup(
            updates.frame.select("id"),
            least="coalesce(min(id), 0)",
            greatest="coalesce(max(id), 0)",
        )
        range_filter = f"id BETWEEN {id_lookup.figures['least']}L AND {id_lookup.figures['greatest']}L"
        existing_df = versions_table.read(
            lambda df: id_lookup.join(df.filter(range_filter), ["id"], "semi")
        )
        deltas_df = _signed_counts(
            latest_versions(existing_df.unionByName(updates.frame)), 1
        ).union(_signed_counts(existing_df, -1))
        # Merge the rates first: the deltas depend on the versions table as it was before this batch.
        rates_table.merge(with_columns(deltas_df, arrest_rate="double(NULL)"), batch_id)
        versions_table.merge(updates.frame, batch_id)
        updates.discard()
        id_lookup.discard()

    crimes_df = load_stream(spark, data_dir, "chicago_crimes").select(
        "id", "updated_on", "primary_type", "arrest"
    )
    run_stream(
        spark,
        with_update_time(crimes_df).writeStream.foreachBatch(process_batch),
        job_dir,
    )
    return rates_table.read().drop("flagged_count")
