"""Follow-up analysis of detector output: hub exposure and detector backtesting."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from txrisk.functions.numbers import safe_divide, round_to_cents
from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.functions.times import resolve_time
from txrisk.graph.bursts import burst_edges
from txrisk.graph.communities import ring_edges
from txrisk.graph.cycle_census import find_cycle_edges
from txrisk.graph.edges import TransferGraph, is_recent_edge
from txrisk.graph.pagerank import HUB_LIMIT, detect_hubs
from txrisk.graph.scan import ScanSettings
from txrisk.schemas import PATTERNS
from txrisk.session import materialize, run_concurrently


def compute_hub_exposure(
    graph: TransferGraph, alerts: DataFrame, limit: int = HUB_LIMIT
) -> DataFrame:
    """Aggregate traffic and alerts per hub, to help distinguish high-volume merchants from money mules."""
    hubs = materialize(detect_hubs(graph, limit))

    def filter_to_hubs(df: DataFrame) -> DataFrame:
        # At most ``limit`` ids are broadcast.
        return df.join(broadcast(hubs.select("account_id")), "account_id", "left_semi")

    is_incoming = col("incoming")
    amount = col("amount")
    endpoints = explode_variants(
        {"account_id": col(endpoint), "incoming": lit(endpoint == "dst")}
        for endpoint in ("src", "dst")
    )
    traffic = (
        filter_to_hubs(graph.edges.select("*", endpoints))
        .groupBy("account_id")
        .agg(
            count_if(is_incoming).alias("in_edges"),
            round_to_cents(F.sum(when(is_incoming, amount))).alias("in_amount"),
            count_distinct(when(is_incoming, col("src"))).alias("distinct_senders"),
            count_if(~is_incoming).alias("out_edges"),
            round_to_cents(F.sum(when(~is_incoming, amount))).alias("out_amount"),
            count_if(is_incoming & col("is_fraud")).alias("flagged_in_edges"),
        )
    )
    parties = explode(array_distinct(array("sender_id", "receiver_id"))).alias(
        "account_id"
    )
    alert_counts = (
        filter_to_hubs(alerts.select(parties, "graph_pattern"))
        .groupBy("account_id")
        .agg(
            count("*").alias("alert_count"),
            count("graph_pattern").alias("confirmed_count"),
        )
    )
    return (
        hubs.join(traffic, "account_id", "left")
        .join(alert_counts, "account_id", "left")
        .fillna(0)
    )


def backtest(
    graph: TransferGraph,
    membership: DataFrame,
    as_of: datetime | None = None,
    hours: float = 24.0,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Compute precision and recall of each detector and the model flag against the ``fraud_pattern`` labels.

    Detectors run on their usual input, without report limits; only edges from the last ``hours`` are evaluated.
    """
    as_of = resolve_time(as_of)
    detectors = {
        "cycle": lambda: find_cycle_edges(graph, as_of, settings.cycles),
        "ring": lambda: ring_edges(graph, membership, settings.rings),
        "burst": lambda: burst_edges(graph, settings.bursts),
    }
    detections = [
        detected.select("transaction_id", lit(name).alias("detector"))
        for name, detected in zip(
            detectors, run_concurrently(graph.edges.sparkSession, *detectors.values())
        )
    ]
    detector_flags = (
        reduce(DataFrame.unionByName, detections)
        .groupBy("transaction_id")
        .agg(*[bool_or(col("detector") == name).alias(name) for name in detectors])
    )
    label = col("fraud_pattern")

    def count_outcomes(name: str, predicted: Column, actual: Column) -> Column:
        counts = alias_columns(
            found=count_if(predicted),
            labelled=count_if(actual),
            hits=count_if(predicted & actual),
        )
        return struct(lit(name).alias("detector"), *counts)

    outcomes = [count_outcomes(name, col(name), label == name) for name in detectors]
    outcomes.append(count_outcomes("model", col("is_fraud"), label.isin(*PATTERNS)))
    true_positives = col("hits")
    return (
        graph.edges.where(is_recent_edge(hours, as_of))
        .join(detector_flags, "transaction_id", "left")
        .agg(array(*outcomes).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumns(
            {
                "precision_score": safe_divide(true_positives, col("found")),
                "recall": safe_divide(true_positives, col("labelled")),
            }
        )
    )
