"""Tests for physical plan properties that keep jobs fast on large tables."""

import pytest

from cityledger.jobs import get_all_jobs
from cityledger.plans import districts
from cityledger.sources.datasets import load
from tests.sessions import session_with_settings


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_spatial_join_avoids_shuffles_and_python_udfs(spark, sample, capsys):
    plan = explain_plan(districts.placed_complaints(spark, sample.folder), capsys)
    assert (
        "BroadcastHashJoin" in plan
        and ") Exchange" not in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_monthly_counts_prune_columns_and_shuffle_once(spark, sample, capsys):
    plan = explain_plan(
        get_all_jobs()["district_month_counts"](spark, sample.folder), capsys
    )
    assert (
        "ReadSchema: struct<cmplnt_fr_dt:string,latitude:double,longitude:double>"
        in plan
    )
    assert plan.count(") Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "name",
    [
        "transaction_enrichment",
        "laundering_attempt_summary",
        "arrests_near_buildings",
        "pass_through_transfers",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    large_spark, awkward, capsys, name
):
    plan = explain_plan(get_all_jobs()[name](large_spark, awkward.folder), capsys)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "SinglePartition", "EvalPython")
        if node in plan
    ]


def test_complaints_view_supports_predicate_pushdown(spark, sample, capsys):
    session = session_with_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    total = (
        get_all_jobs()["district_month_counts"](session, sample.folder)
        .selectExpr("sum(total_crimes_dist)")
        .first()[0]
    )
    assert session.table("complaints_by_district").count() == total
    filtered_df = session.sql(
        "SELECT district FROM complaints_by_district WHERE boro_nm = 'QUEENS' AND cmplnt_num = 5"
    )
    plan = explain_plan(filtered_df, capsys)
    assert "EqualTo(boro_nm,QUEENS)" in plan and "EqualTo(cmplnt_num,5)" in plan
