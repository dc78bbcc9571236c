"""Low-cost approximate metrics for monitoring deployed models: score cutoffs and drift in ranking quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from txrisk.functions.ensemble import max_classifier_score
from txrisk.functions.structs import explode_variants
from txrisk.models import metrics
from txrisk.session import materialize, materialize_with_metrics

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000
_BINS_PER_LOG_ODD = 200


def compute_score_cutoffs(
    votes_df: DataFrame, per_mille: Sequence[int] = (500, 900, 950, 980, 995)
) -> DataFrame:
    """Compute approximate quantiles of each score at the given ``per_mille`` levels."""
    scores = {
        "rf_score": col("rf_score"),
        "xgb_score": col("xgb_score"),
        "max_score": max_classifier_score(),
    }
    quantile_levels = [value / 1000 for value in per_mille]
    quantiles_df = votes_df.agg(
        count("*").alias("row_count"),
        *[
            percentile_approx(score, quantile_levels, _QUANTILE_ACCURACY).alias(name)
            for name, score in scores.items()
        ],
    )
    cutoffs = explode_variants(
        {"score_name": lit(name), "per_mille": lit(value), "cutoff": col(name)[index]}
        for name in scores
        for index, value in enumerate(per_mille)
    )
    cutoffs_df = quantiles_df.where(col("row_count") > 0).select("row_count", cutoffs)
    return cutoffs_df.select("score_name", "per_mille", "row_count", "cutoff")


def approx_ranking_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    roc_error: float = 0.005,
    pr_error: float = 0.01,
) -> DataFrame:
    """Approximate ``roc_auc`` and ``pr_auc`` of probability scores, guaranteed to be within the given errors.

    Scores are binned by log-odds, so each task shuffles only a few thousand counters per group. The bins
    also bound the error caused by the unknown ordering within them; groups whose bound exceeds the tolerance
    fall back to the exact computation.
    """
    bins_df = (
        predictions_df.dropna(subset="score")
        .groupBy(*group_cols, _log_odds_bin(col("score")).alias("bin"))
        .agg(
            *metrics.label_counts(), (F.min("score") < F.max("score")).alias("is_mixed")
        )
        .withColumnRenamed("bin", "score")
    )
    positives, negatives, tp, fp = map(col, ("hits", "misses", "tp", "fp"))
    is_uncertain = col("is_mixed") & (positives > 0)
    best_precision = tp / (tp + fp - negatives)
    worst_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    roc_error_bound = try_divide(
        F.sum(when(is_uncertain, positives / 2 * negatives)),
        F.sum(positives).cast("double") * F.sum(negatives),
    )
    pr_error_bound = try_divide(
        F.sum(when(is_uncertain, positives * (best_precision - worst_precision))),
        F.sum(positives),
    )
    exceeds_tolerance = (
        ((roc_error_bound > roc_error) | (pr_error_bound > pr_error))
        .eqNullSafe(True)
        .alias("too_coarse")
    )
    estimates_df, observed_metrics = materialize_with_metrics(
        metrics.ranked_levels(materialize(bins_df), group_cols)
        .groupBy(*group_cols)
        .agg(*metrics.curve_areas(), exceeds_tolerance),
        doubtful=count_if("too_coarse"),
    )
    result_df = estimates_df.where(~col("too_coarse")).drop("too_coarse")
    if observed_metrics["doubtful"]:
        fallback_df = predictions_df.join(
            estimates_df.where("too_coarse"), list(group_cols), "left_semi"
        )
        result_df = result_df.unionByName(
            metrics.ranking_metrics(fallback_df, group_cols)
        )
    return result_df.drop("thresholds")


def _log_odds_bin(probability: Column) -> Column:
    """Return the log-odds bin index. Bins are narrower near 0 and 1, where a good model's scores concentrate."""
    clipped = least(greatest(probability, lit(1e-12)), lit(1 - 1e-12))
    return floor(log(clipped / (1 - clipped)) * _BINS_PER_LOG_ODD)
