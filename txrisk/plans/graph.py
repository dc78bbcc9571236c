"""Queries on the stored account graph."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.graph import (
    bursts,
    communities,
    cycle_census,
    cycles,
    edges,
    investigation,
    pagerank,
    pass_through,
)
from txrisk.graph.cases import group_into_cases
from txrisk.graph.edges import DETECTOR_COLUMNS, FLOW_COLUMNS, TransferGraph
from txrisk.graph.growth import estimate_graph_growth
from txrisk.graph.history_features import GRAPH_FEATURES, with_graph_history
from txrisk.graph.louvain import louvain
from txrisk.graph.scan import Scan, scan
from txrisk.graph.tracing import trace_funds
from txrisk.plans.inputs import STORES_AS_OF, read
from txrisk.plans.intake import clean_transfers


def project_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all transfers into a directed, amount-weighted graph."""
    return edges.project_graph(
        edges.deduplicate_edges(read(spark, data_dir, "sent_edges"), FLOW_COLUMNS)
    )


def approx_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts and account pairs by hour, for sizing graph scans."""
    return estimate_graph_growth(read(spark, data_dir, "tx_log"))


def detect_cycles(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Return the 50 largest transfer cycles in the last 24 hours."""
    return cycles.detect_cycles(_load_recent_graph(spark, data_dir, as_of), as_of)


def audit_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 largest transfer cycles over the full history."""
    return cycles.detect_cycles(
        _graph(spark, data_dir), rule=cycles.CycleRule(hours=None)
    )


def accounts_in_cycles(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Return every account involved in a transfer cycle in the last 24 hours."""
    graph = _load_recent_graph(spark, data_dir, as_of)
    return cycle_census.summarize_account_cycles(
        graph, read(spark, data_dir, "fraud_alerts"), as_of
    )


def detect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top senders by transfer count (minimum 20) in the 10 minutes ending at their latest transfer."""
    return bursts.detect_bursts(_graph(spark, data_dir))


def audit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sender with a historical burst, including those the live check misses due to later activity."""
    return bursts.audit_bursts(_graph(spark, data_dir))


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into densely connected communities using the Louvain algorithm."""
    return louvain(_graph(spark, data_dir, FLOW_COLUMNS)).membership


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well grouping accounts by agent matches the transfer graph's community structure."""
    return communities.community_summary(
        _graph(spark, data_dir, FLOW_COLUMNS), load_agent_membership(spark, data_dir)
    )


def detect_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Louvain communities with a high proportion of flagged internal transfers."""
    graph = _graph(spark, data_dir)
    return communities.detect_rings(graph, louvain(graph).membership)


def detect_rings_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fraud rings, treating the accounts opened by each agent as a community."""
    rings = communities.detect_rings(
        _graph(spark, data_dir), load_agent_membership(spark, data_dir)
    )
    return rings.withColumnRenamed("community_id", "agent_id")


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount-weighted PageRank of each account."""
    return pagerank.pagerank(_graph(spark, data_dir, FLOW_COLUMNS))


def detect_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 accounts by amount-weighted PageRank."""
    return pagerank.detect_hubs(_graph(spark, data_dir, FLOW_COLUMNS))


def hub_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transfer activity and alerts of each hub."""
    return investigation.compute_hub_exposure(
        _graph(spark, data_dir), read(spark, data_dir, "fraud_alerts")
    )


def scan_findings(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Return the findings of all four detectors on one snapshot, grouping by agent for ring detection."""
    return scan_by_agent(spark, data_dir, as_of).findings


def backtest_detectors(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Evaluate each detector and the model flag against the labelled patterns from the last 24 hours."""
    graph = _graph(spark, data_dir, (*DETECTOR_COLUMNS, "fraud_pattern"))
    return investigation.backtest(graph, load_agent_membership(spark, data_dir), as_of)


def group_alerts_into_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each alert to a case by transitively linking alerts that share an account within an hour."""
    return group_into_cases(read(spark, data_dir, "fraud_alerts"))


def trace_confirmed_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that funds from graph-confirmed alerts could have reached, and what they forwarded."""
    return trace_funds(_graph(spark, data_dir), read(spark, data_dir, "fraud_alerts"))


def measure_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of its inflow each account forwards and how quickly, to find mules too small to be hubs."""
    return pass_through.compute_pass_through(
        _graph(spark, data_dir, pass_through.COLUMNS)
    )


def graph_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming transfer's label and point-in-time graph features based on earlier transfers."""
    required_cols = [
        "seq",
        "transaction_id",
        "is_fraud",
        "sender_id",
        "receiver_id",
        "amount",
        "received_at",
    ]
    features_df = with_graph_history(
        clean_transfers(spark, data_dir).select(*required_cols)
    )
    return features_df.selectExpr(
        "seq", "transaction_id", "is_fraud AS is_fraud_label", *GRAPH_FEATURES
    )


def scan_by_agent(spark: SparkSession, data_dir: str, as_of: datetime) -> Scan:
    return scan(_graph(spark, data_dir), as_of, load_agent_membership(spark, data_dir))


def load_agent_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return communities.agent_membership(read(spark, data_dir, "accounts"))


def _graph(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DETECTOR_COLUMNS
) -> TransferGraph:
    return TransferGraph.snapshot(read(spark, data_dir, "sent_edges"), columns)


def _load_recent_graph(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> TransferGraph:
    return TransferGraph.snapshot(
        read(spark, data_dir, "sent_edges"), where=cycles.CycleRule().admits(as_of)
    )
