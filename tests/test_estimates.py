"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.brute_force import is_approximate_quantile
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import parametrize_job_runs


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def drop_missing(values) -> list:
    return [value for value in values if value is not None and value == value]


def assert_building_profiles(rows: list[dict], tables) -> set[int]:
    """Check profile rows against ``placed_footprints`` and return the districts that have footprints."""
    footprints_by_district = defaultdict(list)
    for footprint in tables.query("FROM placed_footprints").to_pylist():
        footprints_by_district[footprint["district"]].append(footprint)
    for row in rows:
        footprints = footprints_by_district[row.pop("district")]
        assert row.pop("total_buildings_in_district") == len(footprints)
        for name, actual in row.items():
            statistic, _, column = name.partition("_")
            values = drop_missing(footprint[column] for footprint in footprints)
            if statistic == "avg":
                assert actual == (
                    pytest.approx(math.fsum(values) / len(values)) if values else None
                )
            else:
                assert is_approximate_quantile(
                    actual, values, {"q25": 0.25, "median": 0.5, "q75": 0.75}[statistic]
                )
    return set(footprints_by_district)


@parametrize_job_runs("district_building_profile")
def test_building_profile(run):
    districts = assert_building_profiles(run.result.to_pylist(), run.tables)
    assert sorted(run.result["district"].to_pylist()) == sorted(districts)


@parametrize_job_runs("building_features")
def test_arrests_are_enriched_with_district_building_profile(run):
    profiles = run.result.group_by(run.result.column_names[1:]).aggregate([])
    assert len(profiles) == len(run.result["district"].unique())
    assert_building_profiles(profiles.to_pylist(), run.tables)
    expected_sql = """
        SELECT arrest_key, district
        FROM placed_arrests SEMI JOIN district_pixels USING (district) SEMI JOIN placed_footprints USING (district)"""
    assert_same_rows(
        table_to_rows(run.result.select(["arrest_key", "district"])),
        run.tables.rows(expected_sql),
    )


@parametrize_job_runs("approx_cardinality_profile")
def test_cardinalities(run):
    complaints = run.tables.query("FROM complaints")
    assert sorted(run.result["column_name"].to_pylist()) == sorted(
        complaints.column_names
    )
    for column, value_count, estimate in table_to_rows(run.result):
        values = drop_missing(complaints[column].to_pylist())
        assert (
            value_count == len(values)
            and is_within_tolerance(estimate, len(set(values)))
            and (estimate > 0) == (value_count > 0)
        )


@parametrize_job_runs("approx_amount_quantiles")
def test_amount_quantiles(run):
    amounts = dict(
        run.tables.rows(
            "SELECT currency, list(amount) FROM records WHERE amount IS NOT NULL GROUP BY ALL"
        )
    )
    assert len(run.result) == len(amounts)
    for currency, count, *quantiles in table_to_rows(run.result):
        assert count == len(amounts[currency]) and quantiles == sorted(quantiles)
        for quantile, probability in zip(
            quantiles, (0.25, 0.5, 0.75, 0.95, 0.99), strict=True
        ):
            assert is_approximate_quantile(quantile, amounts[currency], probability)


@parametrize_job_runs("approx_heavy_accounts")
def test_heavy_hitter_accounts(run):
    transfers = run.tables.rows("SELECT sender, receiver FROM transfers")
    exact_counts = Counter(
        key for transfer in transfers for key in zip(("sender", "receiver"), transfer)
    )
    estimates = {
        (role, account): estimate
        for role, account, estimate, _ in table_to_rows(run.result)
    }
    assert set(run.result["record_count"].to_pylist()) == {len(transfers)} and len(
        estimates
    ) == len(run.result)
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * len(transfers)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.0005 * len(transfers)
            and abs(estimate - exact_counts[key]) <= 0.0005 * len(transfers) + 1
        )
