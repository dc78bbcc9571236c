"""Per-feature Shapley attributions that explain alerts to analysts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    expr,
    lit,
)

from txrisk.models.bundle import ModelBundle
from txrisk.models.classifiers import to_feature_matrix
from txrisk.models.trees import Trees
from txrisk.operators.features import FEATURES, clipped_feature_columns
from txrisk.session import estimate_num_partitions


def with_explanations(
    decisions_df: DataFrame, models: ModelBundle, flag_col: str = "is_fraud_predicted"
) -> DataFrame:
    """Add feature attributions to featurized, scored rows where ``flag_col`` is true; other rows get nulls.

    ``rf_contributions`` and ``xgb_contributions`` hold exact Shapley values in the models' feature order. They sum
    with ``rf_base`` to ``rf_score``, and with ``xgb_base`` to the log-odds of ``xgb_score``, respectively.
    ``top_feature`` is the largest contributor in the higher-scoring model; ties go to the forest, then to the
    earlier feature. ``decisions_df`` is scanned three times.
    """
    spark = decisions_df.sparkSession
    is_flagged = col(flag_col).eqNullSafe(True)

    def build_contributions_column(trees: Trees) -> Column:
        trees_bc = spark.sparkContext.broadcast(trees)

        @arrow_udf("array<double>")
        def compute_shapley_values(features: pa.Array) -> pa.Array:
            offsets = np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES)
            return pa.ListArray.from_arrays(
                offsets,
                trees_bc.value.shapley_values(to_feature_matrix(features)).ravel(),
            )

        return compute_shapley_values(array(*clipped_feature_columns()))

    ensembles = {"rf": models.forest, "xgb": models.boosted}
    # Explaining costs far more than scoring and alerts tend to cluster, so repartition them to avoid skew. Rows in
    # a batch share much of the work, so a small set of alerts uses no more tasks than can run concurrently.
    alerts_df = decisions_df.where(is_flagged)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_num_partitions(spark, alerts_df.count()),
    )
    alerts_df = alerts_df.repartition(num_partitions).withColumns(
        {
            f"{name}_base": lit(trees.expected_output())
            for name, trees in ensembles.items()
        }
        | {
            f"{name}_contributions": build_contributions_column(trees)
            for name, trees in ensembles.items()
        }
    )
    top_model_contributions = expr(
        "if(rf_score >= xgb_score, rf_contributions, xgb_contributions)"
    )
    top_feature = element_at(
        lit(list(FEATURES)),
        array_position(
            top_model_contributions, array_max(top_model_contributions)
        ).cast("int"),
    )
    alerts_df = alerts_df.withColumn("top_feature", top_feature)
    return alerts_df.unionByName(
        decisions_df.where(~is_flagged), allowMissingColumns=True
    )
