"""The Yeo-Johnson transform, which makes a skewed measure closer to normal (Yeo and Johnson, Biometrika 2000).

The log-likelihood is concave in the power, so a few passes of coarse-to-fine grid search find the optimum. Transformed
values are shifted by an anchor and rescaled, both depending on the power. This has no effect after standardization
and prevents overflow on extreme values.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import numbers
from cityledger.functions.sql import (
    aggregate,
    literal,
    unpivot_expressions,
    struct,
    with_columns,
)
from cityledger.jobs import job
from cityledger.sources.datasets import DataDir, load

BUILDING_MEASURES = ("height_roof", "ground_elevation")
MAX_ABS_POWER = 5.0

_GRID_STEPS_PER_SIDE = 20
_SEARCH_PASSES = 3


@dataclass(frozen=True)
class PowerTransform:
    """Fitted transform parameters. The anchors are the log-space offsets of the positive and negative branches."""

    power: float = 1.0
    positive_anchor: float = 0.0
    negative_anchor: float = 0.0
    log_unit: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    def as_sql(self) -> str:
        return struct(
            **{name: literal(float(value)) for name, value in asdict(self).items()}
        )


def _build_candidate_transform(
    power: float, min_value: float, max_value: float
) -> PowerTransform:
    positive_bounds = [math.log1p(max(value, 0)) for value in (min_value, max_value)]
    negative_bounds = [math.log1p(max(-value, 0)) for value in (max_value, min_value)]
    branches = ((power, positive_bounds), (2 - power, negative_bounds))
    log_unit = max(
        (
            exponent * bound
            for exponent, bounds in branches
            if bounds[0] < bounds[1]
            for bound in bounds
        ),
        default=0.0,
    )
    return PowerTransform(power, positive_bounds[0], negative_bounds[0], log_unit)


def _power_transform_sql(value: str, params: str) -> str:
    def branch_sql(magnitude: str, power: str, anchor: str) -> str:
        log_delta = f"(log1p(greatest({magnitude}, 0D)) - {anchor})"
        log_scale = f"{power} * {anchor} - {params}.log_unit"
        return f"""
            CASE WHEN {log_delta} = 0 THEN 0D
                 WHEN {power} = 0 THEN {log_delta} * exp({log_scale})
                 WHEN {power} * {log_delta} < 1 THEN expm1({power} * {log_delta}) * exp({log_scale}) / {power}
                 ELSE (exp({power} * {log_delta} + {log_scale}) - exp({log_scale})) / {power} END"""

    positive_expr = branch_sql(value, f"{params}.power", f"{params}.positive_anchor")
    return f"({positive_expr} - {branch_sql(f'-{value}', f'(2 - {params}.power)', f'{params}.negative_anchor')})"


def _case_by_measure(exprs: dict[str, str]) -> str:
    return f"CASE measure {' '.join(f'WHEN {literal(name)} THEN {expr}' for name, expr in exprs.items())} END"


def fit_power_transforms(
    df: DataFrame, measures: list[str]
) -> dict[str, PowerTransform]:
    """Fit a maximum-likelihood transform to each ``measure``'s finite ``raw_value``. Constant measures keep power 1."""
    signed_log = "avg(signum(raw_value) * log1p(abs(raw_value)))"
    stats_df = aggregate(
        df,
        ["measure"],
        lowest="min(raw_value)",
        highest="max(raw_value)",
        signed_log=signed_log,
    )
    nonconstant_stats = {
        row.measure: row for row in stats_df.filter("lowest < highest").collect()
    }
    best_fits = dict.fromkeys(measures, PowerTransform())
    centres, step = dict.fromkeys(nonconstant_stats, 0.0), MAX_ABS_POWER
    for _ in range(_SEARCH_PASSES if nonconstant_stats else 0):
        step /= _GRID_STEPS_PER_SIDE
        grids = {}
        for name, stats in nonconstant_stats.items():
            powers = (
                round(centres[name] + step * k, 9)
                for k in range(-_GRID_STEPS_PER_SIDE, _GRID_STEPS_PER_SIDE + 1)
            )
            grids[name] = [
                _build_candidate_transform(p, stats.lowest, stats.highest)
                for p in powers
                if abs(p) <= MAX_ABS_POWER
            ]
        grid_expr = _case_by_measure(
            {
                name: f"array({', '.join(fit.as_sql() for fit in fits)})"
                for name, fits in grids.items()
            }
        )
        candidates_df = df.selectExpr("*", f"posexplode({grid_expr}) AS (place, fit)")
        candidates_df = with_columns(
            candidates_df, value=_power_transform_sql("raw_value", "fit")
        )
        moments = aggregate(
            candidates_df,
            ["measure", "place"],
            mean="avg(value)",
            deviation="stddev_pop(value)",
        ).collect()
        for name, stats in nonconstant_stats.items():
            fits = [
                replace(grids[name][row.place], mean=row.mean, deviation=row.deviation)
                for row in moments
                if row.measure == name and row.deviation > 0
            ]
            best_fits[name] = max(
                fits,
                key=lambda fit: (fit.power - 1) * stats.signed_log
                - math.log(fit.deviation)
                - fit.log_unit,
                default=best_fits[name],
            )
            centres[name] = best_fits[name].power
    return best_fits


def apply_power_transforms(df: DataFrame, fits: dict[str, PowerTransform]) -> DataFrame:
    """Add ``power_lambda`` and the standardized ``scaled_value`` to rows of ``measure`` and ``raw_value``."""
    with_params_df = with_columns(
        df, fit=_case_by_measure({name: fit.as_sql() for name, fit in fits.items()})
    )
    scaled_expr = f"if(fit.deviation = 0, 0D, ({_power_transform_sql('raw_value', 'fit')} - fit.mean) / fit.deviation)"
    return with_columns(
        with_params_df, power_lambda="fit.power", scaled_value=scaled_expr
    ).drop("fit")


def read_power_transforms(spark: SparkSession, path: str) -> dict[str, PowerTransform]:
    return {
        name: PowerTransform(**params)
        for name, params in storage.read_json(spark, path).items()
    }


@job
def building_power_transform(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply Yeo-Johnson to building heights and elevations, and save the fitted parameters for use on new rows."""
    path = f"{storage.output_folder(spark, out_dir)}/building_power_transform.json"
    unpivot_expr = unpivot_expressions(
        "measure", "raw_value", {name: name for name in BUILDING_MEASURES}
    )
    footprints_df = load(spark, data_dir, "footprints")
    values_df = footprints_df.selectExpr("footprint_id", unpivot_expr).filter(
        numbers.is_finite("raw_value")
    )
    fits = fit_power_transforms(values_df, list(BUILDING_MEASURES))
    storage.write_json(spark, path, {name: asdict(fit) for name, fit in fits.items()})
    return apply_power_transforms(values_df, read_power_transforms(spark, path))
