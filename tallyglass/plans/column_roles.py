"""Semantic role classification for uploaded columns, trained on user-provided labels.

The inferred type is misleading for numeric codes, numeric columns with a few invalid values and
dates stored as text. A random forest classifies each column by its value patterns and name instead.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, try_divide, when

from tallyglass.operators.placement import sum_counts
from tallyglass.sources.uploads import COLUMN_KEYS, Uploads
from tallyglass.workspace import materialize

# Each cell is assigned the first pattern it matches. Each pattern's match ratio is a feature.
_VALUE_PATTERNS = {
    "binary": r"[01]\z",
    "compact_day": r"(?:19|20)\d\d(?:0[1-9]|1[0-2])[0-3]\d\z",
    "zero_padded": r"0\d++\z",
    "whole": r"\d++\z",
    "signed": r"[+-]\d++\z",
    "day": r"\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}(?:[ T]|\z)",
    "amount": r"[+-]?\p{Sc}?[\d,]*+\.?\d*+(?<=\d)(?:[eE][+-]?\d++)?%?\z",
    "yes_or_no": r"(?i:true|false|yes|no|[yntf])\z",
    "address": r"[^\s@]++@",
    "code": r"[^\s\d]*+\d\S*+\z",
    "phrase": r"\s*+\S++\s++\S",
    "word": r"\p{L}",
}

# The remaining features use only integer sums and min/max, so they do not depend on row order.
_FEATURE_EXPRS = {
    "filled_cells": "filled",
    "distinct_texts": "texts",
    "filled_share": "try_divide(filled, cells)",
    "distinct_share": "try_divide(texts, filled)",
    "top_share": "try_divide(top_count, filled)",
    "mean_length": "try_divide(total_length, filled)",
    "length_spread": "longest - shortest",
    "lowest_number": "lowest",
    "highest_number": "highest",
    "number_density": "try_divide(texts, highest - lowest + 1)",
}

_NUM_NAME_FEATURES = 32
_NUM_TREES = 24
_MAX_TREE_DEPTH = 9
_SMALL_PARTITION_ROWS = 500


@dataclass(frozen=True)
class RoleTrainingResult:
    """The result of `learn_column_roles`.

    Attributes:
        predictions: `job_id`, `ordinal`, `held_out` and `predicted_role` for every column.
        agreement: One row of holdout metrics: the label count (`labels`), the number that match
            the prediction (`agreed`) and the accuracy (`agreement`).
        model: The fitted model, or None if there were no training labels.
    """

    predictions: DataFrame
    agreement: DataFrame
    model: PipelineModel | None


def extract_column_features(uploads: Uploads) -> DataFrame:
    """Return one row per column with numeric features and `name_words`. Missing features are -1."""
    stats = uploads.map_cells(lambda cells, _: _compute_column_stats(cells))
    pattern_ratios = {name: f"try_divide({name}, filled)" for name in _VALUE_PATTERNS}
    return uploads.with_column_names(stats).selectExpr(
        *COLUMN_KEYS,
        "array_remove(split(lower(column_name), '[_0-9]+'), '') AS name_words",
        *(
            f"coalesce(CAST({expr} AS DOUBLE), -1) AS {name}"
            for name, expr in (pattern_ratios | _FEATURE_EXPRS).items()
        ),
    )


def fit_role_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a classifier on rows from `extract_column_features` labeled with `column_role`.

    Returns None if there are no examples.

    The random forest samples per partition. Partitioning and sort order depend only on the
    content and number of the examples, so training is reproducible on any cluster.
    """
    training_cols = [*_VALUE_PATTERNS, *_FEATURE_EXPRS, "name_words", "column_role"]
    examples = materialize(examples.groupBy(*training_cols).count(), "role-examples")
    num_examples = examples.count()
    if not num_examples:
        return None
    # Partition count and partition size both scale with the square root of the example count.
    num_partitions = math.isqrt(num_examples // _SMALL_PARTITION_ROWS) + 1
    indexer = StringIndexer(
        inputCol="column_role", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    stages = [
        HashingTF(
            inputCol="name_words",
            outputCol="name",
            numFeatures=_NUM_NAME_FEATURES,
            binary=True,
        ),
        VectorAssembler(
            inputCols=[*_VALUE_PATTERNS, *_FEATURE_EXPRS, "name"], outputCol="features"
        ),
        RandomForestClassifier(
            weightCol="count",
            numTrees=_NUM_TREES,
            maxDepth=_MAX_TREE_DEPTH,
            featureSubsetStrategy="onethird",
            seed=0,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_role", labels=indexer.labels
        ),
    ]
    training_df = examples.repartition(
        num_partitions, *training_cols
    ).sortWithinPartitions(*training_cols)
    return Pipeline(stages=stages).fit(indexer.transform(training_df))


def learn_column_roles(
    uploads: DataFrame, records: DataFrame, labels: DataFrame, held_out: Column
) -> RoleTrainingResult:
    """Train on the uploads that are not `held_out` and predict the role of every column.

    `labels` has `job_id`, `ordinal` and `column_role`. A column contributes one training example
    per distinct role, regardless of duplicate labels. Labels that match no column are ignored.
    """
    split = uploads.select("job_id", held_out.alias("held_out"))
    features = materialize(
        extract_column_features(Uploads(records)).join(split, "job_id"), "role-features"
    )
    labels = labels.groupBy(*COLUMN_KEYS, "column_role").agg(count("*").alias("given"))
    model = fit_role_classifier(
        features.filter("NOT held_out").join(labels, COLUMN_KEYS)
    )
    if model is None:
        scored_df = features.withColumn("predicted_role", lit(None).cast("string"))
    else:
        scored_df = model.transform(features)
    predictions = materialize(
        scored_df.select(*COLUMN_KEYS, "held_out", "predicted_role"), "roles"
    )
    metrics = (
        predictions.filter("held_out")
        .join(labels, COLUMN_KEYS)
        .selectExpr(
            "coalesce(sum(given), 0) AS labels",
            "coalesce(sum(given) FILTER (WHERE predicted_role = column_role), 0) AS agreed",
        )
        .withColumn("agreement", try_divide("agreed", "labels"))
    )
    return RoleTrainingResult(predictions, metrics, model)


def _compute_column_stats(cells: DataFrame) -> DataFrame:
    cell, cnt = col("cell"), col("cnt")
    pattern_name = coalesce(
        *(
            when(cell.rlike(rf"\A{regex}"), name)
            for name, regex in _VALUE_PATTERNS.items()
        )
    )
    number = when(
        cell.rlike(r"\A[+-]?\d{1,30}(?:\.\d++)?\z"), cell.try_cast("double") + 0.0
    )
    value_counts = sum_counts(cells.select(*COLUMN_KEYS, "cell", "cnt")).withColumns(
        {
            "shape": pattern_name,
            "number": number,
            "length": length(cell),
            "filled": when(cell.isNotNull(), cnt).otherwise(0),
        }
    )
    return value_counts.groupBy(*COLUMN_KEYS).agg(
        F.sum(cnt).alias("cells"),
        F.sum("filled").alias("filled"),
        count(cell).alias("texts"),
        F.max("filled").alias("top_count"),
        F.sum(cnt * col("length")).alias("total_length"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
        *(
            F.expr(f"sum(if(shape = '{name}', cnt, 0))").alias(name)
            for name in _VALUE_PATTERNS
        ),
    )
