"""Test that joins above the broadcast threshold match a regular join while minimizing shuffled data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.operators import positions
from cityledger.operators.key_filter import FILTER_LIMIT_SETTING, KeyFilter
from cityledger.operators.lookup import Lookup
from tests.building import frame
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import LARGE_DATA_SETTINGS, session_with_settings

JOIN_TYPES = ["inner", "left", "semi", "anti"]


def shuffled_bytes(df: DataFrame) -> int:
    """Collect the DataFrame and return the total shuffle bytes written by its plan's Exchange nodes."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        name = (node := stack.pop()).nodeName()
        total += (
            node.metrics().apply("shuffleBytesWritten").value()
            if name == "Exchange"
            else 0
        )
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        stack += map(node.children().apply, range(node.children().size()))
    return total


@pytest.fixture(scope="module")
def wide_rows(spark, tmp_path_factory) -> str:
    """Write 4 MB of incompressible text and return its path. A third of the keys are 0 and some are null."""
    text_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(id, ' ', n), 256)), '') AS text"
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN int(id) END AS key"
    path = f"{tmp_path_factory.mktemp('wide')}/rows"
    spark.range(4000, numPartitions=3).selectExpr(key_expr, text_expr).write.option(
        "parquet.block.size", 100_000
    ).parquet(path)
    return path


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_unmatched_rows_skip_shuffle(large_spark, wide_rows, how):
    fact_df = large_spark.read.parquet(wide_rows)
    small_df, large_df = (
        large_spark.range(1, 4000, step).selectExpr("id AS key", "-id AS name")
        for step in (40, 10)
    )
    joined_df = Lookup(small_df).join(fact_df, ["key"], how)
    assert_same_rows(joined_df, table_to_rows(fact_df.join(small_df, "key", how)))
    assert (
        3 * shuffled_bytes(joined_df.select("*"))
        < shuffled_bytes(Lookup(large_df).join(fact_df, ["key"], how))
        < 400_000
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup_df = spark.range(0, 100_000, 5).selectExpr(
        "id AS key", "if(id % 2 = 0, NULL, 0D) AS level"
    )
    probe_df = spark.range(100_000).selectExpr(
        "int(id) AS key", "if(id % 2 = 0, NULL, -0D) AS level"
    )
    flagged_df = KeyFilter.of(lookup_df, 20_000, ["key", "level"], probe_df).marked(
        probe_df, "passes"
    )
    true_pos, false_pos = flagged_df.selectExpr(
        "count_if(passes AND key % 5 = 0)", "count_if(passes AND key % 5 > 0)"
    ).first()
    assert true_pos == 20_000 and false_pos < 200


def test_key_filter_is_skipped_above_size_limit(spark):
    session = session_with_settings(
        spark, {**LARGE_DATA_SETTINGS, FILTER_LIMIT_SETTING: "1000"}
    )
    lookup_df = session.range(0, 6000, 2)
    fact_df = session.range(6000)
    assert KeyFilter.of(lookup_df, 3000, ["id"], fact_df) is None
    assert Lookup(lookup_df).join(fact_df, ["id"], "anti").count() == 3000


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_rows_skip_shuffle_when_keys_exceed_filter_limit(spark, wide_rows, how):
    session = session_with_settings(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            FILTER_LIMIT_SETTING: "0",
            positions.CHUNK_ROWS_SETTING: "300",
        },
    )
    fact_df = session.read.parquet(wide_rows)
    lookup_df = session.range(1, 8000, 80).selectExpr(
        "nullif(id % 4000, 1) AS key", "-id AS name"
    )
    joined_df = Lookup(lookup_df).join(
        fact_df, ["key"], how, null_safe=True, where="text > '4' OR name < -4000"
    )
    baseline_df = fact_df.join(
        lookup_df.toDF("own", "name"),
        F.expr("key <=> own AND (text > '4' OR name < -4000)"),
        how,
    )
    assert_same_rows(joined_df, table_to_rows(baseline_df.drop("own")))
    assert 20 * shuffled_bytes(joined_df.select("*")) < shuffled_bytes(baseline_df)


def test_attach_matches_regular_join_without_key_filter(spark, wide_rows):
    session = session_with_settings(
        spark, {**LARGE_DATA_SETTINGS, FILTER_LIMIT_SETTING: "0"}
    )
    fact_df = session.read.parquet(wide_rows)
    lookup_df = session.range(1, 4000, 40).toDF("key")
    assert_same_rows(
        Lookup(lookup_df).attach(fact_df, ["key"], "semi"),
        table_to_rows(fact_df.join(lookup_df, "key", "semi")),
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_attach_does_not_shuffle_wide_rows_even_when_most_match(spark, wide_rows, how):
    settings = {
        **LARGE_DATA_SETTINGS,
        positions.CHUNK_ROWS_SETTING: "300",
        "spark.sql.files.maxPartitionBytes": "500k",
    }
    session = session_with_settings(spark, settings)
    fact_df = (
        session.read.parquet(wide_rows)
        .filter("text > '1'")
        .selectExpr("struct(text) AS row", "key")
    )
    payload = [
        "array(string(id), NULL) AS names",
        "timestamp_ntz'1025-01-01 00:00' AS since",
    ]
    lookup_df = session.range(3600).selectExpr(
        "nullif(int(id % 3000), 7) AS key", *payload
    )
    joined_df = Lookup(lookup_df).attach(fact_df, ["key"], how)
    assert_same_rows(
        joined_df,
        table_to_rows(fact_df.join(lookup_df, "key", how).select(joined_df.columns)),
    )
    assert shuffled_bytes(joined_df.select("*")) == 0


def test_only_simple_scans_have_row_positions(large_spark, wide_rows, capsys):
    scan = large_spark.read.parquet(wide_rows)
    lookup = Lookup(frame(large_spark, [(2,), (0,)], "key INT"))
    unsupported_dfs = [
        scan.distinct(),
        scan.limit(5),
        scan.union(scan),
        scan.filter("rand() < 2"),
        large_spark.range(1),
    ]
    assert positions.has_positions(scan.select("key")) and not any(
        map(positions.has_positions, unsupported_dfs)
    )
    assert lookup.attach(scan.select("key").distinct(), ["key"]).count() == 2
    duplicate_scan = large_spark.read.parquet(wide_rows, wide_rows)
    assert (
        lookup.attach(duplicate_scan, ["key"]).count()
        == duplicate_scan.filter("key IN (0, 2)").count()
    )
    lookup.attach(scan, ["key"], "anti").explain()
    assert len(re.findall("EvalPython", capsys.readouterr().out)) == 1
