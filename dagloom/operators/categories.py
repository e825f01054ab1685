"""Predict the layer category of tasks from manually labelled examples.

The model is naive Bayes over a task's name, script folder, duration, degrees and the labels of its
neighbours. Training is one aggregation and prediction is one join, so both scale to large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    get,
    lit,
    log2,
    lower,
    regexp_extract_all,
    substring_index,
    transform,
    try_divide,
)

from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.skew import prepare_lookup, skew_join, repartition_by_keys
from dagloom.scratch import materialize, save

# Labelled tasks whose id is a multiple of this value are held out of training to measure accuracy.
HOLDOUT_INTERVAL = 5
# Pseudo-count added to each feature, split across labels according to the class priors.
_SMOOTHING = 5.0
# Log weights are scaled to integers by this factor, so summation order cannot change a prediction.
_WEIGHT_SCALE = 1_000_000


def predict_categories(
    tasks: DataFrame, links: DataFrame, attrs: DataFrame
) -> DataFrame:
    """Return ``(task_id, label, held_out, predicted)`` for every task. Held-out labels never affect predictions."""
    is_held_out = f"category IS NOT NULL AND task_id % {HOLDOUT_INTERVAL} = 0"
    # The ``lesson`` column is the training label; it is null for unlabelled and held-out tasks.
    labelled = save(
        tasks.join(
            attrs.selectExpr("node AS task_id", "category"), "task_id", "left"
        ).selectExpr(
            *tasks.columns,
            "category AS label",
            f"{is_held_out} AS held_out",
            f"if({is_held_out}, NULL, category) AS lesson",
        ),
        lessons="count(lesson)",
    )
    task_features = materialize(_extract_features(labelled.rows, graph_edges(links)))
    features = task_features.selectExpr(
        "task_id", "lesson", "explode(features) AS feature"
    )
    weights = prepare_lookup(
        _fit_feature_weights(features, labelled.rows, labelled.totals["lessons"])
    )
    predictions = (
        skew_join(features.drop("lesson"), weights, "feature")
        .groupBy("task_id", "lesson")
        .agg(expr("sum(weight) + max(prior) AS score"))
        .groupBy("task_id")
        .agg(expr("max(struct(score, lesson)).lesson AS predicted"))
    )
    return labelled.rows.join(predictions, "task_id", "left").select(
        "task_id", "label", "held_out", "predicted"
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout set's size, accuracy and majority-class baseline."""
    per_label = predictions.filter("held_out").groupBy("label")
    counts = per_label.agg(
        expr("count(1) AS tasks"), expr("count_if(predicted = label) AS hits")
    )
    return counts.selectExpr(
        "coalesce(sum(tasks), 0) AS held_out_tasks",
        "sum(hits) / sum(tasks) AS accuracy",
        "max(tasks) / sum(tasks) AS majority_share",
    )


def _extract_features(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(task_id, lesson, features)``, where each feature is a string such as ``word=true=load``."""
    adjacency = edges.selectExpr(
        "stack(2, dst, src, true, src, dst, false) AS (task_id, neighbour, upstream)"
    )
    neighbour_stats = (
        skew_join(
            adjacency,
            labelled.selectExpr("task_id AS neighbour", "lesson"),
            "neighbour",
            "left",
        )
        .groupBy("task_id", "upstream", "lesson")
        .count()
        .groupBy("task_id")
        .agg(
            expr("sum(count) FILTER (WHERE upstream) AS predecessors"),
            expr("sum(count) FILTER (WHERE NOT upstream) AS successors"),
            expr(
                "max(struct(count, lesson)) FILTER (WHERE upstream AND lesson IS NOT NULL) AS before"
            ),
            expr(
                "max(struct(count, lesson)) FILTER (WHERE NOT upstream AND lesson IS NOT NULL) AS after"
            ),
        )
    )

    def format_feature(name: str, *values: Column) -> Column:
        return concat_ws(
            "=",
            lit(name),
            *(coalesce(value.cast("string"), lit("")) for value in values),
        )

    def log2_bucket(col_name: str) -> Column:
        return floor(log2(col_name))

    def extract_words(text: Column) -> Column:
        return array_distinct(
            regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)
        )

    folder = substring_index(substring_index("script_path", "/", -2), "/", 1)
    features = concat(
        transform(
            extract_words(col("task_key")),
            lambda word, index: format_feature("word", index == 0, word),
        ),
        array(
            format_feature("folder", get(extract_words(folder), 0)),
            format_feature("duration", log2_bucket("duration_s")),
            format_feature(
                "upstream", log2_bucket("predecessors"), col("before.lesson")
            ),
            format_feature(
                "downstream", log2_bucket("successors"), col("after.lesson")
            ),
            format_feature("task"),
        ),
    )
    enriched_tasks = repartition_by_keys(labelled, "task_id").join(
        neighbour_stats, "task_id", "left"
    )
    return enriched_tasks.select("task_id", "lesson", features.alias("features"))


def _fit_feature_weights(
    features: DataFrame, labelled: DataFrame, training_count: int
) -> DataFrame:
    """Return ``(feature, lesson, weight, prior)``. Unobserved feature-label pairs have weight 0 and are omitted."""
    class_priors = labelled.groupBy("lesson").agg(
        try_divide(count("lesson"), lit(training_count)).alias("share")
    )
    feature_counts = (
        features.filter("lesson IS NOT NULL").groupBy("feature", "lesson").count()
    )
    return skew_join(feature_counts, class_priors, "lesson").selectExpr(
        "feature",
        "lesson",
        f"bigint({_WEIGHT_SCALE} * log1p(count / ({_SMOOTHING} * share))) AS weight",
        f"bigint({_WEIGHT_SCALE} * ln(share)) AS prior",
    )
