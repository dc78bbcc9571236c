"""Estimate graph growth over time using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
)

from txrisk.functions.times import HOUR, floor_time

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def estimate_graph_growth(transactions: DataFrame) -> DataFrame:
    """Return, per hour, the cumulative edge count and approximate distinct counts of accounts and ordered pairs.

    A single scan builds hourly HyperLogLog sketches. The cumulative union then processes one row per hour,
    regardless of the number of transactions.
    """

    def build_sketch(*columns: str) -> Column:
        # Hash first so that empty ids are counted; the sketch skips empty strings.
        return hll_sketch_agg(xxhash64(*columns), _HLL_PRECISION_BITS)

    hourly_sketches = transactions.groupBy(
        floor_time("created_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("edges"),
        hll_union(build_sketch("sender_id"), build_sketch("receiver_id")).alias(
            "account"
        ),
        build_sketch("sender_id", "receiver_id").alias("pair"),
    )
    cumulative_window = Window.orderBy("hour_start")
    return hourly_sketches.select(
        "hour_start",
        F.sum("edges").over(cumulative_window).alias("edge_count"),
        hll_sketch_estimate(hll_union_agg("account").over(cumulative_window)).alias(
            "account_estimate"
        ),
        hll_sketch_estimate(hll_union_agg("pair").over(cumulative_window)).alias(
            "pair_estimate"
        ),
    )
