"""Test that near-repeat counts match brute force for every search strategy, with little event replication."""

from datetime import date

import numpy as np
import pytest

from cityledger.kernels import grid
from cityledger.operators import neighbours
from cityledger.plans.proximity import complaint_near_repeats
from tests.building import frame, write_tables
from tests.comparing import assert_same_rows
from tests.sessions import session_with_settings
from tests.test_large_joins import shuffled_bytes


def brute_force_near_repeats(
    points: np.ndarray, times: np.ndarray, weights: np.ndarray, window: int, radius: int
) -> np.ndarray:
    dist_sq = ((points[:, None] - points) ** 2).sum(axis=2)
    time_diffs = times[:, None] - times
    before, after = (
        (dist_sq <= radius**2) & (0 < gap) & (gap <= window)
        for gap in (time_diffs, -time_diffs)
    )
    time_since_last = np.where(before, time_diffs, window + 1).min(axis=1)
    return np.stack(
        [
            before @ weights,
            after @ weights,
            (before & (dist_sq == 0)) @ weights,
            time_since_last,
        ]
    )


@pytest.mark.parametrize(
    ("scattered", "crowded"), [(1, 0), (900, 0), (600, 1500), (0, 1500)]
)
def test_grid_kernel_matches_brute_force(scattered, crowded):
    rng = np.random.default_rng(3)
    events = np.concatenate(
        [rng.integers(-20, 20, (scattered, 3)), rng.integers(0, 4, (crowded, 3))]
    )
    points = events[:, :2]
    times = events[:, 2]
    weights = rng.integers(1, 9, len(events))
    query_mask = np.arange(len(events)) % 5 < 4
    expected = brute_force_near_repeats(points, times, weights, 3, 5)[:, query_mask]
    assert np.array_equal(
        grid.repeats(points, times, weights, query_mask, 3, 5), expected
    )


def test_near_repeats_cross_boundaries_between_dense_and_sparse_regions(spark):
    rng = np.random.default_rng(4)
    events = np.concatenate(
        [rng.integers(-30, 60, (1800, 3)), rng.integers(6, 14, (500, 3))]
    )
    counts = brute_force_near_repeats(
        events[:, :2], events[:, 2], np.ones(len(events), np.int64), 3, 5
    )
    expected = {
        ("a", *row[:-1], row[-1] if row[-1] <= 3 else None)
        for row in np.hstack([events, counts.T]).tolist()
    }
    session = session_with_settings(spark, {neighbours.BLOCK_SETTING: "400"})
    events_df = frame(
        session,
        [("a", *event) for event in events.tolist()],
        "kind TEXT, x BIGINT, y BIGINT, day INT",
    )
    assert_same_rows(neighbours.count_near_repeats(events_df, 5, 3), list(expected))


def test_sparse_events_have_bounded_shuffle_overhead(spark):
    coords = (f"pmod(xxhash64(id, '{axis}'), 100000) AS {axis}" for axis in "xy")
    df = spark.range(50_000).selectExpr(
        "'a' AS kind", *coords, "int(pmod(xxhash64(id), 1400)) AS day"
    )
    assert shuffled_bytes(
        neighbours.count_near_repeats(df, 2000, 14)
    ) < 4 * shuffled_bytes(df.repartition("x"))


def test_rows_with_passthrough_ids_have_low_shuffle_overhead(spark):
    coords = (f"pmod(xxhash64(id, '{axis}'), 500000) AS {axis}" for axis in "xy")
    df = spark.range(50_000).selectExpr(
        "id", "'a' AS kind", *coords, "int(pmod(xxhash64(id), 5000)) AS day"
    )
    result_df = neighbours.count_near_repeats(df, 2000, 14, carried=["id"])
    assert shuffled_bytes(result_df) < 1.8 * shuffled_bytes(df.repartition("x"))


def test_long_kind_strings_do_not_inflate_shuffle(spark):
    def measure_shuffle(kind_expr: str) -> int:
        coords = (f"pmod(xxhash64(id, '{axis}'), 500000) AS {axis}" for axis in "xy")
        df = spark.range(20_000).selectExpr(
            f"{kind_expr} AS kind", *coords, "int(pmod(xxhash64(id), 5000)) AS day"
        )
        return shuffled_bytes(neighbours.count_near_repeats(df, 2000, 14))

    short_kind_expr = "string(pmod(xxhash64(id, 'kind'), 100))"
    assert measure_shuffle(f"sha2({short_kind_expr}, 512)") < 1.05 * measure_shuffle(
        short_kind_expr
    )


@pytest.mark.parametrize(
    "count",
    [0, 1, 256, 257],
    ids=["no events", "only null", "all numbered", "too many"],
)
def test_kinds_are_preserved_and_counted_separately(spark, count):
    kinds = [None, "", " ", "a", "A", "é", *map(str, range(count))][:count]
    rows = [(kind, 0, 0, day, 7) for kind in kinds for day in (-1, -1, 0)]
    expected = [
        (*row, 0, 1, 0, None) if row[3] < 0 else (*row, 2, 0, 2, 1) for row in rows
    ]
    events_df = frame(spark, rows, "kind TEXT, x BIGINT, y BIGINT, day INT, id BIGINT")
    result_df = neighbours.count_near_repeats(events_df, 5, 3, carried=["id"])
    assert result_df.dtypes[: len(events_df.columns)] == events_df.dtypes
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "block", ["100000", "150"], ids=["all quiet", "wide, narrow and crowded"]
)
def test_passthrough_columns_are_preserved(any_spark, block):
    rng = np.random.default_rng(5)
    sparse = rng.integers(-170, 0, (150, 3))
    dense = rng.integers(-30, 60, (900, 3))
    events = np.concatenate(
        [
            sparse,
            sparse[:50],
            dense,
            rng.integers(-3, 3, (300, 3)),
            np.zeros((200, 3), np.int64),
        ]
    )
    counts = brute_force_near_repeats(
        events[:, :2], events[:, 2], np.ones(len(events), np.int64), 3, 5
    )
    # IDs include duplicates, nulls and values too large to represent exactly as doubles.
    ids = [None if i % 7 == 0 else 2**62 + i % 90 for i in range(len(events))]
    rows = [
        (kind, *event, event_id)
        for kind in ("", None)
        for event, event_id in zip(events.tolist(), ids)
    ]
    expected = [
        (*row, *stats[:3], stats[3] if stats[3] <= 3 else None)
        for row, stats in zip(rows, counts.T.tolist() * 2)
    ]
    any_spark.conf.set(neighbours.BLOCK_SETTING, block)
    events_df = frame(
        any_spark, rows, "kind TEXT, x BIGINT, y BIGINT, day INT, id BIGINT"
    )
    assert_same_rows(
        neighbours.count_near_repeats(events_df, 5, 3, carried=["id"]), expected
    )


def test_complaint_near_repeats_handles_nulls_and_duplicates_without_joining_back(
    spark, tmp_path, capsys
):
    def make_complaint(complaint_id, day, offence="THEFT", longitude=0.0):
        location = {"longitude": longitude, "latitude": 0.0}
        return {
            "cmplnt_num": complaint_id,
            "cmplnt_fr_dt": day,
            "ofns_desc": offence,
            **location,
        }

    valid = [make_complaint(1, "01/01/2024")] * 2
    valid += [
        make_complaint(None, "01/03/2024"),
        make_complaint(1, "01/16/2024", "THEFT", -0.002),
    ]
    invalid = [
        make_complaint(2, "01/02/2024", None),
        make_complaint(3, None),
        make_complaint(4, "01/02/2024", "THEFT", None),
    ]
    result_df = complaint_near_repeats(
        spark, write_tables(tmp_path, complaints=valid + invalid)
    )
    expected = [(1, "THEFT", date(2024, 1, 1), 0, 1, 0, None)] * 2
    expected += [
        (None, "THEFT", date(2024, 1, 3), 2, 1, 2, 2),
        (1, "THEFT", date(2024, 1, 16), 1, 0, 0, 13),
    ]
    assert_same_rows(result_df, expected)
    result_df.explain()
    assert "Inner" not in capsys.readouterr().out
