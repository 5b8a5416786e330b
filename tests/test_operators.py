"""Range-partitioned and salted operators match Spark's built-in windows and joins, including on skewed keys."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityledger.operators import ordering
from cityledger.operators.columns import (
    union_by_name,
    move_columns_first,
    normalize_column_names,
)
from cityledger.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    salted_join,
    with_group_stats,
)
from cityledger.operators.timeline import (
    merge_sessions,
    next_event_join,
    aggregate_trailing_window,
)
from tests.building import frame
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import session_with_settings

SCHEMA = "key TEXT, place BIGINT, amount DOUBLE"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows skewed toward a single key and a single amount."""
    rng = random.Random(9)
    keys = ["hot"] * 6 + ["a", "b", None]
    amounts = [5.0] * 12 + [None, None, -1.0, *range(9)]
    return [
        (rng.choice(keys), position, rng.choice(amounts))
        for position in rng.sample(range(900), 400)
    ]


def test_preceding_value_matches_window_function(any_spark, rows):
    df = frame(any_spark, rows, SCHEMA).filter("key IS NOT NULL")
    label_expr = "if(amount > 6, amount, NULL)"
    window_spec = "PARTITION BY key ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = df.selectExpr("*", f"last({label_expr}, true) OVER ({window_spec})")
    assert_same_rows(
        ordering.with_preceding_value(df, "label", label_expr, "key", "place"),
        table_to_rows(expected_df),
    )


def test_ranks_handle_ties_across_partitions(any_spark, rows):
    df = frame(any_spark, rows, SCHEMA)
    rank_exprs = [
        f"{func}() OVER (PARTITION BY key ORDER BY amount)"
        for func in ("rank", "dense_rank")
    ]
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY amount, place)", *rank_exprs
    )
    assert_same_rows(
        ordering.with_ranks(df, ["key"], "amount", ["place"]),
        table_to_rows(expected_df),
    )


def test_exact_quantiles_match_numpy(large_spark, rows):
    actual_df = ordering.exact_quantiles(
        frame(large_spark, rows, SCHEMA), ["key"], "place", low=0, third=1 / 3, top=1
    )
    values_by_key = {
        key: [position for row_key, position, _ in rows if row_key == key]
        for key, _, _ in rows
    }
    assert_same_rows(
        actual_df,
        [
            (key, *np.quantile(values, [0, 1 / 3, 1]).tolist())
            for key, values in values_by_key.items()
        ],
    )


@pytest.mark.parametrize("count", [0, 3, 12, 400])
def test_ntile_matches_window_function(large_spark, rows, count):
    df = frame(large_spark, rows[:count], SCHEMA)
    expected_df = df.selectExpr("*", "ntile(5) OVER (ORDER BY place)")
    assert_same_rows(
        ordering.with_ntile(df, "part", ["place"], 5), table_to_rows(expected_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_builtin_join(any_spark, rows, how):
    fact_df = frame(any_spark, rows, SCHEMA)
    lookup_df = frame(
        any_spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key TEXT, name INT",
    )
    assert_same_rows(
        Lookup(lookup_df).join(fact_df, ["key"], how),
        table_to_rows(fact_df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_identical_rows_across_partitions(large_spark):
    skewed_df = large_spark.range(8000, numPartitions=16).selectExpr("'hot' AS key")
    joined_df = salted_join(
        skewed_df, frame(large_spark, [("hot", 1)], "key TEXT, name INT"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4000


def test_lookup_is_broadcast_only_below_size_limit(spark):
    session = session_with_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"})
    assert Lookup(session.range(10)).is_small
    assert not Lookup(session.range(1000)).is_small
    assert not Lookup(
        session.range(1).selectExpr("array(struct(repeat('x', 20000))) AS nested")
    ).is_small


def test_group_stats_treat_null_as_a_group(any_spark, rows):
    df = frame(any_spark, rows, SCHEMA)
    expected_df = df.selectExpr("*", "max(amount) OVER (PARTITION BY key)")
    assert_same_rows(
        with_group_stats(df, ["key"], most="max(amount)"), table_to_rows(expected_df)
    )


def test_next_event_is_strictly_later_and_within_max_gap(spark):
    rng = random.Random(10)
    probes = [(rng.choice("ab"), rng.randint(-50, 150)) for _ in range(200)]
    events = [
        (rng.choice("ac"), rng.randint(-50, 150), event_id) for event_id in range(50)
    ]
    expected = [
        (key, minute, *min(candidates))
        for key, minute in probes
        if (
            candidates := [
                event[1:]
                for event in events
                if event[0] == key and 0 < event[1] - minute <= 7
            ]
        )
    ]
    schema = "key TEXT, minute BIGINT"
    actual_df = next_event_join(
        frame(spark, probes, schema),
        frame(spark, events, f"{schema}, event INT"),
        "key",
        7,
    )
    assert_same_rows(actual_df, expected)


def test_trailing_window_is_exact_at_boundaries_and_after_large_outlier(spark):
    rng = random.Random(11)
    partners = [*"pqrstu", None]
    events = [
        (rng.choice("aab"), rng.randint(-60, 60), rng.choice(partners), rng.random())
        for _ in range(300)
    ]
    events.append(("a", -30, "p", 1e30))
    expected = []
    for key, minute in {event[:2] for event in events}:
        history = [
            event for event in events if event[0] == key and 0 < minute - event[1] <= 7
        ]
        expected.append(
            (
                key,
                minute,
                math.fsum(event[3] for event in history),
                len({e[2] for e in history} - {None}),
            )
        )
    df = frame(spark, events, "key TEXT, minute BIGINT, partner TEXT, amount DOUBLE")
    assert_same_rows(
        aggregate_trailing_window(
            df, ["key"], 7, {"total": "amount"}, {"partners": "partner"}
        ),
        expected,
    )


def test_late_events_extend_and_merge_sessions(spark):
    spans = [
        ("a", 0, 100, 5),
        ("a", 220, 230, 2),
        ("a", 160, 160, 1),
        ("a", 50, 50, 1),
        ("a", 291, 291, 1),
    ]
    merged_df = merge_sessions(
        frame(spark, spans, 'key TEXT, "first" BIGINT, "last" BIGINT, size BIGINT'),
        ["key"],
        60,
    )
    assert_same_rows(merged_df, [("a", 0, 230, 9), ("a", 291, 291, 1)])


def test_union_fills_only_missing_columns_with_null(spark):
    left_df = normalize_column_names(
        frame(spark, [(1, "x")], '" ID" INT, "Left.Only" TEXT')
    )
    union_df = move_columns_first(
        union_by_name(left_df, frame(spark, [(True, 2)], "flag BOOLEAN, id INT")),
        ["flag", "absent"],
    )
    assert union_df.dtypes == [
        ("flag", "boolean"),
        ("id", "int"),
        ("left.only", "string"),
    ]
    assert_same_rows(union_df, [(None, 1, "x"), (True, 2, None)])
