"""The two supervised models: a class-balanced random forest and second-order gradient-boosted trees."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, xxhash64

from txrisk.functions.structs import alias_columns
from txrisk.models.boosting import BoostingSettings, boost
from txrisk.models.dataset import LABELS, compute_class_weights
from txrisk.models.forest import Forest, ForestSettings, grow_forest
from txrisk.models.trees import Trees
from txrisk.operators.features import FEATURES, clipped_feature_columns

_WORK_PER_TASK = 60_000
_MAX_ROWS_PER_TASK = 1_000_000


def fit_forest(
    train_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a random forest that predicts the probability of fraud."""
    class_counts, class_weights = _get_class_counts_and_weights(
        train_df, "forest_weight"
    )
    return grow_forest(
        _partition_examples(train_df, sum(class_counts), settings.trees),
        class_counts,
        class_weights,
        settings,
    )


def fit_boosted_trees(
    train_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> Trees:
    """Fit gradient-boosted trees that predict the log-odds of fraud."""
    class_counts, class_weights = _get_class_counts_and_weights(
        train_df, "boosting_weight"
    )
    weight = lit(class_weights)[col("label")]
    columns = alias_columns(
        features=array(*clipped_feature_columns()),
        weight=weight,
        draw=xxhash64(*train_df.columns),
    )
    return boost(train_df.select("label", *columns), sum(class_counts), settings)


def with_fraud_probability(
    features_df: DataFrame, model: Trees, output_col: str
) -> DataFrame:
    """Add the fraud probability predicted by a model from :func:`fit_forest` or :func:`fit_boosted_trees`."""
    scorer = model.scorer()
    is_forest = isinstance(model, Forest)

    @arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        raw_scores = scorer(to_feature_matrix(features))
        return pa.array(raw_scores.clip(0, 1) if is_forest else logistic(raw_scores))

    return features_df.withColumn(
        output_col, predict_probability(array(*clipped_feature_columns()))
    )


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _get_class_counts_and_weights(
    train_df: DataFrame, weight_col: str
) -> tuple[list[int], list[float]]:
    """Return the row counts and the ``weight_col`` class weights, both ordered by label."""
    class_stats = sorted(compute_class_weights(train_df).collect())
    if len(class_stats) < len(LABELS):
        raise ValueError("Training needs both fraud and normal examples")
    return [row.train_rows for row in class_stats], [
        row[weight_col] for row in class_stats
    ]


def _partition_examples(
    train_df: DataFrame, num_rows: int, trees_per_pass: int
) -> DataFrame:
    """Return labels and features, repartitioned according to the workload of one training pass.

    The forest samples by partition and row position. Partitioning and sort order depend only on the row count and
    row content, so the same data yields the same model regardless of input order or cluster.
    """
    # Every task returns statistics for all open nodes, so the useful task count grows with the square root of the work.
    num_partitions = math.ceil(
        max(
            math.sqrt(trees_per_pass * num_rows / _WORK_PER_TASK),
            num_rows / _MAX_ROWS_PER_TASK,
        )
    )
    row_hash = xxhash64(*train_df.columns)
    sorted_df = train_df.repartition(num_partitions, row_hash).sortWithinPartitions(
        row_hash, *FEATURES
    )
    return sorted_df.select(
        col("label").cast("int"), array(*clipped_feature_columns()).alias("features")
    )
