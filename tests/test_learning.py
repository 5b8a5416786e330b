"""Evaluate models on held-out data and check their explanations against the mathematical definitions."""

import itertools
import json
import math
from collections import defaultdict

import numpy as np
import pytest
from cityledger.learning import power_transform
from cityledger.learning.classifiers import laundering_pattern_classifier
from tests.brute_force import yeo_johnson
from tests.building import frame, numbered_lines, write_rows
from tests.comparing import assert_same_rows, table_to_rows
from tests.sessions import parametrize_job_runs

PANEL_QUERY = """
    SELECT district, crime_year, crime_month, count(*) AS total
    FROM placed_complaints SEMI JOIN district_pixels USING (district)
    WHERE crime_year IS NOT NULL
    GROUP BY district, crime_year, crime_month
    QUALIFY count(*) OVER (PARTITION BY district, crime_year) > 4"""


def report(run, name: str) -> dict:
    return json.loads((run.out_dir / f"{name}.report.json").read_text())


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


@parametrize_job_runs("arrest_classifier")
def test_arrest_classifier_matches_or_beats_crime_type_baseline(run, data):
    held_out = run.tables.rows("""
        WITH known AS (FROM chicago_crimes WHERE arrest IS NOT NULL AND crime_year IS NOT NULL),
             earlier AS (FROM known WHERE crime_year < (SELECT max(crime_year) FROM known))
        SELECT id, arrest, coalesce(
            (SELECT avg(arrest::INT) FROM earlier e WHERE e.primary_type IS NOT DISTINCT FROM k.primary_type),
            (SELECT avg(arrest::INT) FROM earlier))
        FROM known k WHERE crime_year = (SELECT max(crime_year) FROM known)""")
    rows = table_to_rows(run.result)
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in held_out])
    assert all(0 <= row[2] <= 1 for row in rows)
    auc, baseline_auc = (
        area_under_curve(*list(zip(*scored))[1:]) for scored in (rows, held_out)
    )
    metrics = report(run, "arrest_model")
    assert (metrics["area_under_curve"], metrics["baseline_area"]) == pytest.approx(
        (auc, baseline_auc), abs=0.002
    )
    assert auc >= baseline_auc - 0.02 or data == "awkward"


@parametrize_job_runs("laundering_pattern_classifier")
def test_pattern_classifier_predicts_from_transfers_only(run, data):
    attempts = run.tables.rows(
        r"""
        SELECT DISTINCT file_name, begin_line_no, regexp_extract(attempt_type, '^[A-Z-]*') AS pattern
        FROM block_lines WHERE pattern != '' AND regexp_matches(line_text, '^\d{4}/\d\d/\d\d \d\d:\d\d')"""
    )
    rows = table_to_rows(run.result)
    assert_same_rows(
        [row[:3] for row in rows],
        [attempt for attempt in attempts if attempt[1] % 5 == 0],
    )
    assert {row[3] for row in rows} <= {
        pattern for _, line_no, pattern in attempts if line_no % 5
    }
    accuracy = np.mean([label == predicted for _, _, label, predicted in rows])
    assert report(run, "pattern_model")["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 0.6 or data == "awkward"


def assert_best_transform(
    values: list[float], power: float, scaled: list[float]
) -> None:
    def log_likelihood(candidate: float) -> float:
        jacobian_term = np.mean(np.sign(values) * np.log1p(np.abs(values)))
        return (candidate - 1) * jacobian_term - math.log(
            np.std([yeo_johnson(value, candidate) for value in values])
        )

    assert all(
        log_likelihood(power) >= log_likelihood(p)
        for p in (power - 0.001, power + 0.001)
        if abs(p) <= 5
    )
    transformed = np.array([yeo_johnson(value, power) for value in values])
    assert np.allclose(
        scaled,
        (transformed - transformed.mean()) / transformed.std(),
        rtol=0,
        atol=1e-6,
    )


@parametrize_job_runs("building_power_transform")
def test_power_transform_maximizes_likelihood(run):
    query = "FROM (UNPIVOT footprints ON height_roof, ground_elevation) SELECT footprint_id, name, value"
    assert_same_rows(
        [row[:3] for row in table_to_rows(run.result)],
        run.tables.rows(f"{query} WHERE isfinite(value)"),
    )
    pairs_by_measure = defaultdict(list)
    for _, measure, value, power, scaled in table_to_rows(run.result):
        pairs_by_measure[measure, power].append((value, scaled))
    assert len(pairs_by_measure) == 2
    for (_, power), pairs in pairs_by_measure.items():
        values, scaled = zip(*pairs)
        assert_best_transform(values, power, scaled)


def test_power_transform_handles_constant_and_extreme_values(spark):
    inputs = {
        "flat": [7.0] * 3,
        "negative": [-1.0, -2.0, -5.0, -90.0],
        "absurd": [0.0, 3.0, 10.0, 1e200],
    }
    df = frame(
        spark,
        [(name, value) for name in inputs for value in inputs[name]],
        "measure TEXT, raw_value DOUBLE",
    )
    fits = power_transform.fit_power_transforms(df, list(inputs))
    rows = {
        row[:2]: row[2:]
        for row in table_to_rows(power_transform.apply_power_transforms(df, fits))
    }
    assert rows["flat", 7.0] == (1, 0)
    for name in ("negative", "absurd"):
        assert_best_transform(
            inputs[name],
            fits[name].power,
            [rows[name, value][1] for value in inputs[name]],
        )


def test_pattern_classifier_supports_many_classes(spark, tmp_path):
    names = [first + second for first in "ABCDEFGHIJK" for second in "ABCDEFGHIJ"]
    lines = []
    for fan_out, name in enumerate(names, 1):
        block = [
            f"BEGIN LAUNDERING ATTEMPT - {name}",
            *(f"2024/03/01 10:00,1,A,2,{payee}" for payee in range(fan_out)),
        ]
        # Each pattern gets one held-out attempt and several training attempts.
        for start_line in (5, 1, 2, 3, 4, 6, 7):
            lines += numbered_lines(f"{name}{start_line}", block, start_line)
    write_rows(tmp_path / "pattern_lines.parquet", "pattern_lines", lines)
    correct_df = laundering_pattern_classifier(spark, tmp_path).filter(
        "true_pattern = predicted_pattern"
    )
    assert correct_df.count() > 100
