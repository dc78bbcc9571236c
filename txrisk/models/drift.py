"""Daily feature drift of live data relative to the training set. No labels are required."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_from_unix_date,
    greatest,
    lit,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from txrisk.functions.numbers import total
from txrisk.functions.times import utc_date
from txrisk.operators.features import FEATURES
from txrisk.operators.joins import skew_aware_join
from txrisk.operators.ordering import with_running_totals
from txrisk.session import materialize, materialize_with_metrics

# Sentinel days that sort training rows before and after live rows with the same feature value.
_BEFORE, _AFTER = -(2**31), 2**31 - 1


def compute_feature_drift(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute row counts, medians and two drift metrics per feature and UTC day of ``live_df``'s ``received_at``.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic, and ``outside_rows`` counts the live values
    outside the training range. Both are null if there are no training rows. The largest CDF difference occurs at
    or just below a live value, so the training values are ranked once rather than once per day.
    """
    day, row_count = col("day"), col("rows")
    value_counts_df, observed_metrics = materialize_with_metrics(
        _count_feature_values(train_df, lit(_BEFORE)).unionByName(
            _count_feature_values(live_df, unix_date(utc_date("received_at")))
        ),
        trained=total(when((day == _BEFORE) & (col("feature") == 0), row_count)),
    )
    train_count = lit(observed_metrics["trained"]).cast("long")
    with_sentinels_df = value_counts_df.unionByName(
        value_counts_df.where(day == _BEFORE).withColumn("day", lit(_AFTER))
    )
    rank_increments = {
        name: when(day == sentinel, row_count).otherwise(0)
        for name, sentinel in (("up_to", _BEFORE), ("below", _AFTER))
    }
    ranked_df = materialize(
        with_running_totals(
            with_sentinels_df, ["feature"], ["value", "day"], **rank_increments
        )
    )
    train_at_or_below, train_below, live_at_or_below, live_count = map(
        col, ("up_to", "below", "so_far", "live_rows")
    )

    group_cols = ["day", "feature"]
    daily_df = ranked_df.where(~day.isin(_BEFORE, _AFTER))
    group_sizes_df = daily_df.groupBy(*group_cols).agg(
        F.sum(row_count).alias("live_rows"), count("*").alias("count")
    )
    cdf_diffs = [
        F.abs(try_divide(train_rank, train_count) - live_rank / live_count)
        for train_rank, live_rank in (
            (train_at_or_below, live_at_or_below),
            (train_below, live_at_or_below - row_count),
        )
    ]
    drift_df = (
        skew_aware_join(
            with_running_totals(daily_df, group_cols, ["value"], so_far=row_count),
            group_sizes_df,
            group_cols,
            sizes=group_sizes_df,
        )
        .groupBy(*group_cols)
        .agg(
            F.max(live_count).alias("live_rows"),
            _lower_median(live_at_or_below, live_count).alias("live_median"),
            F.max(greatest(*cdf_diffs)).alias("ks_distance"),
            when(
                train_count > 0,
                total(
                    when(
                        (train_at_or_below == 0) | (train_below == train_count),
                        row_count,
                    )
                ),
            ).alias("outside_rows"),
        )
    )
    # Safe to broadcast: there is only one row per feature.
    train_medians_df = (
        ranked_df.where(day == _BEFORE)
        .groupBy("feature")
        .agg(_lower_median(train_at_or_below, train_count).alias("training_median"))
    )
    return drift_df.join(broadcast(train_medians_df), "feature", "left").select(
        date_from_unix_date(day).alias("live_day"),
        lit(list(FEATURES))[col("feature")].alias("feature_name"),
        train_count.alias("training_rows"),
        "live_rows",
        "training_median",
        "live_median",
        "ks_distance",
        "outside_rows",
    )


def _count_feature_values(features_df: DataFrame, day: Column) -> DataFrame:
    values_df = features_df.select(
        day.alias("day"), posexplode(array(*FEATURES)).alias("feature", "value")
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    value = (col("value").cast("float").cast("double") + 0.0).alias("value")
    return values_df.groupBy("feature", value, "day").agg(count("*").alias("rows"))


def _lower_median(cumulative_count: Column, total_count: Column) -> Column:
    """Return an aggregate for the lower median, given each value's inclusive cumulative row count."""
    return F.min(when(2 * cumulative_count >= total_count, col("value"))).cast("float")
