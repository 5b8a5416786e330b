"""Classifiers for arrests and money laundering patterns, each evaluated on a holdout set."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates
from cityledger.functions.sql import (
    aggregate,
    literal,
    unpivot_expressions,
    with_columns,
)
from cityledger.jobs import job
from cityledger.learning.models import doubles, saved_and_reloaded, with_features
from cityledger.operators.lookup import Lookup
from cityledger.sources import patterns
from cityledger.sources.datasets import DataDir, load

HOLDOUT_MODULUS = 5

_CRIME_FEATURES = {
    "kind": "primary_type",
    "place": "location_description",
    "at_home": "string(domestic)",
    "part_of_day": f"string(hour({dates.parse_mixed_timestamp('date_text')}) div 6)",
}
# Prior variance of each feature's log-odds coefficient. Regularization prevents overfitting to rare values.
_EFFECT_VARIANCE = 1.0
_SCORE_BINS = 10_000

# Tree depth and bin count scale with the number of patterns. Spark limits the depth to 30.
_LEAST_DEPTH = 7
_GREATEST_DEPTH = 30
_LEAST_BINS = 16
_ATTEMPT_KEYS = ["file_name", "begin_line_no", "true_pattern"]
_GRAPH_FEATURES = {
    "accounts": "count(account)",
    "links": "sum(fan_out)",
    "sources": "count_if(fan_out > 0 AND fan_in = 0)",
    "sinks": "count_if(fan_in > 0 AND fan_out = 0)",
    "relays": "count_if(fan_in > 0 AND fan_out > 0)",
    "spreaders": "count_if(fan_out > 1)",
    "collectors": "count_if(fan_in > 1)",
    "widest_out": "max(fan_out)",
    "widest_in": "max(fan_in)",
    "widest_relay": "max(least(fan_in, fan_out))",
}


def compute_roc_auc(
    scored_df: DataFrame, label_column: str, score_exprs: dict[str, str]
) -> dict[str, float | None]:
    """Compute the ROC AUC for each named score. Scores must be in [0, 1] and are binned to four decimal places."""
    bins_df = aggregate(
        scored_df.selectExpr(
            label_column, unpivot_expressions("name", "score", score_exprs)
        ),
        ["name", f"round(score * {_SCORE_BINS}) AS step"],
        hits=f"double(count_if({label_column}))",
        misses=f"double(count_if(NOT {label_column}))",
    )
    ranked_df = with_columns(
        bins_df,
        beaten="sum(misses) OVER (PARTITION BY name ORDER BY step) - misses / 2",
    )
    return dict(
        aggregate(
            ranked_df,
            ["name"],
            area="try_divide(sum(hits * beaten), sum(hits) * sum(misses))",
        ).collect()
    )


@job
def arrest_classifier(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Train an arrest classifier on earlier years of Chicago crimes and score the latest year.

    The logistic regression uses crime type, location, domestic flag and time of day. Crimes are pre-aggregated by
    these features, so training cost does not grow with the row count. The baseline is the arrest rate per crime type.
    """
    output_dir = storage.output_folder(spark, out_dir)
    labeled_df = load(spark, data_dir, "chicago_crimes").filter(
        "arrest IS NOT NULL AND crime_year IS NOT NULL"
    )
    crimes_df = with_columns(labeled_df, **_CRIME_FEATURES)
    counts = storage.ManagedTable(
        aggregate(
            crimes_df, ["crime_year", *_CRIME_FEATURES, "arrest"], crimes="count(*)"
        ),
        latest="coalesce(max(crime_year), 0)",
    )
    train_df = counts.frame.filter(f"crime_year < {counts.figures['latest']}")
    holdout_df = crimes_df.filter(f"crime_year = {counts.figures['latest']}")
    arrest_rates = Lookup(
        aggregate(
            train_df,
            ["kind"],
            total="sum(crimes)",
            rate="sum(if(arrest, crimes, 0)) / sum(crimes)",
        ),
        rows="sum(total)",
        overall="sum(rate * total) / sum(total)",
    )
    if not arrest_rates.figures["rows"]:
        return holdout_df.selectExpr(
            "id", "arrest", "double(NULL) AS arrest_probability"
        )

    reg_param = 1 / (_EFFECT_VARIANCE * arrest_rates.figures["rows"])
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(_CRIME_FEATURES), outputCol="features", numFeatures=2**14
            ),
            LogisticRegression(
                family="binomial",
                weightCol="crimes",
                regParam=reg_param,
                standardization=False,
                maxIter=30,
                tol=1e-5,
            ),
        ]
    )
    model = saved_and_reloaded(
        pipeline.fit(with_columns(train_df, label="double(arrest)")),
        f"{output_dir}/arrest_model",
    )
    probability = vector_to_array("probability")[1].alias("arrest_probability")
    scored_df = model.transform(holdout_df).select("id", "arrest", "kind", probability)
    stored_df = storage.store(scored_df, f"{output_dir}/arrest_scores").frame

    baseline_expr = f"coalesce(rate, {literal(arrest_rates.figures['overall'])})"
    score_exprs = {
        "area_under_curve": "arrest_probability",
        "baseline_area": baseline_expr,
    }
    auc_metrics = compute_roc_auc(
        arrest_rates.join(stored_df, ["kind"], "left", null_safe=True),
        "arrest",
        score_exprs,
    )
    storage.report(
        spark,
        output_dir,
        "arrest_model",
        {"held_out_year": counts.figures["latest"], **auc_metrics},
    )
    return stored_df.drop("kind")


def build_attempt_graph_features(lines_df: DataFrame) -> DataFrame:
    """Return one row of account graph features per labeled attempt with a transfer. Features do not use the label."""
    labeled_df = with_columns(
        patterns.attempt_lines(lines_df),
        true_pattern="regexp_extract(attempt_type, '^[A-Z-]*', 0)",
    )
    transfers_df = patterns.with_fields(
        labeled_df.filter(f"true_pattern != '' AND {patterns.STARTS_WITH_TIME}")
    )
    edges_df = transfers_df.selectExpr(
        *_ATTEMPT_KEYS,
        f"{patterns.SENDER} AS sender",
        f"{patterns.RECEIVER} AS receiver",
    )
    endpoints_df = edges_df.distinct().selectExpr(
        *_ATTEMPT_KEYS,
        "coalesce(sender != receiver, false) AS counts",
        unpivot_expressions(
            "role", "account", {"sender": "sender", "receiver": "receiver"}
        ),
    )
    degrees_df = aggregate(
        endpoints_df,
        [*_ATTEMPT_KEYS, "account"],
        fan_out="count_if(counts AND role = 'sender')",
        fan_in="count_if(counts AND role = 'receiver')",
    )
    return aggregate(degrees_df, _ATTEMPT_KEYS, **_GRAPH_FEATURES)


@job
def laundering_pattern_classifier(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Train a laundering pattern classifier on transfer graph features and predict on a holdout of about 20%."""
    output_dir = storage.output_folder(spark, out_dir)
    graph_features_df = storage.materialize(
        build_attempt_graph_features(load(spark, data_dir, "pattern_lines"))
    )
    ratio_exprs = [
        f"{name} / greatest(links, 1)" for name in _GRAPH_FEATURES if name != "links"
    ]
    attempts_df = with_features(
        graph_features_df, doubles([*_GRAPH_FEATURES, *ratio_exprs, "accounts - links"])
    )
    is_holdout = f"begin_line_no % {HOLDOUT_MODULUS} = 0"
    train_df = attempts_df.filter(f"NOT ({is_holdout})")
    holdout_df = attempts_df.filter(is_holdout)
    if train_df.isEmpty():
        return holdout_df.selectExpr(
            *_ATTEMPT_KEYS, "string(NULL) AS predicted_pattern"
        )

    # The indexer's label metadata gives the random forest its class count, so any number of patterns is supported.
    indexer = StringIndexer(
        inputCol="true_pattern", outputCol="label", handleInvalid="keep"
    ).fit(train_df)
    depth = min(
        max(_LEAST_DEPTH, 2 * len(indexer.labels).bit_length() - 1), _GREATEST_DEPTH
    )
    estimator = RandomForestClassifier(
        numTrees=20,
        maxDepth=depth,
        maxBins=_LEAST_BINS + 2 * len(indexer.labels),
        seed=0,
    )
    forest = estimator.fit(indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_pattern", labels=indexer.labels
    )
    model = saved_and_reloaded(
        PipelineModel([forest, label_decoder]), f"{output_dir}/pattern_model"
    )
    predictions = storage.store(
        model.transform(holdout_df).select(*_ATTEMPT_KEYS, "predicted_pattern"),
        f"{output_dir}/pattern_predictions",
        held_out="count(*)",
        accuracy="avg(int(predicted_pattern = true_pattern))",
    )
    storage.report(spark, output_dir, "pattern_model", predictions.figures)
    return predictions.frame
