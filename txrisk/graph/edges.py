"""Build the account graph from transfers, and the graph snapshot shared by the detectors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, struct, when

from txrisk.functions.times import HOUR, timestamp_literal
from txrisk.operators.joins import HotKeys
from txrisk.operators.ordering import first_per_key
from txrisk.session import (
    PARTITION_ROWS_CONF,
    bind_to_session,
    create_iteration_session,
    materialize_with_metrics,
    get_size_setting,
)

FLOW_COLUMNS = ("src", "dst", "amount")
DETECTOR_COLUMNS = ("transaction_id", *FLOW_COLUMNS, "event_time", "is_fraud")
LINK_SUM_COLUMNS = ("amount", "edge_count", "fraud_count")

# Once every core has a task, iterative jobs grow tasks to this multiple of the usual row count before adding more.
_MAX_LOOP_TASK_SIZE = 20


@dataclass(frozen=True)
class TransferGraph:
    """An immutable set of directed edges, one per transaction.

    Attributes:
        edges: The edges, with at least ``src`` and ``dst`` columns.
        size: An upper bound on the number of edges.
        busy: The hot keys: accounts with so many edges that joins on them must be salted.
    """

    edges: DataFrame
    size: int
    busy: HotKeys

    @classmethod
    def snapshot(
        cls,
        stored_edges: DataFrame,
        columns: Sequence[str] = DETECTOR_COLUMNS,
        where: Column | None = None,
    ) -> TransferGraph:
        """Materialize a graph from stored edges after applying :func:`deduplicate_edges`."""
        return cls.of(deduplicate_edges(stored_edges, columns, where))

    @classmethod
    def of(cls, edges: DataFrame) -> TransferGraph:
        """Materialize a graph from edges that are already deduplicated."""
        edges, metrics = materialize_with_metrics(edges, size=F.count("*"))
        return cls(
            edges,
            metrics["size"],
            HotKeys.of(edges, "src", "dst", size=metrics["size"]),
        )

    def where(self, condition: Column) -> TransferGraph:
        return replace(self, edges=self.edges.where(condition))

    def for_iteration(self) -> TransferGraph:
        """Return this graph bound to a session sized for iterative algorithms.

        Shuffle blocks per step grow with the square of the task count, so tasks run in a few full waves.
        """
        spark = self.edges.sparkSession
        cores = spark.sparkContext.defaultParallelism
        waves = max(
            1,
            math.ceil(
                self.size
                / (
                    cores
                    * _MAX_LOOP_TASK_SIZE
                    * get_size_setting(spark, PARTITION_ROWS_CONF)
                )
            ),
        )
        return replace(
            self,
            edges=bind_to_session(
                create_iteration_session(spark, self.size, waves * cores), self.edges
            ),
        )


def deduplicate_edges(
    stored_edges: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return each transaction's first edge if it satisfies ``where``, dropping duplicates from redeliveries.

    The filter cannot be pushed below the deduplication, because an edge that fails it still takes precedence
    over its duplicates. Only the ids of such an edge are shuffled.
    """
    edge = struct(*columns) if where is None else when(where, struct(*columns))
    first_edges = stored_edges.groupBy("transaction_id").agg(
        min_by(edge, "edge_id").alias("edge")
    )
    return first_edges.where(col("edge").isNotNull()).select("edge.*")


def is_recent_edge(hours: float, as_of: datetime) -> Column:
    """Return whether an edge is less than ``hours`` old at ``as_of``. Null and later event times do not match."""
    event_time = col("event_time")
    return (event_time > timestamp_literal(as_of, minus=hours * HOUR)) & (
        event_time <= timestamp_literal(as_of)
    )


def distinct_accounts(
    df: DataFrame, sender_col: str = "sender_id", receiver_col: str = "receiver_id"
) -> DataFrame:
    """Return each distinct ``account_id`` that appears as a sender or receiver."""
    return df.select(
        explode(array(sender_col, receiver_col)).alias("account_id")
    ).distinct()


def build_edge_records(
    transfers: DataFrame, fraud_ids: DataFrame | None = None
) -> DataFrame:
    """Build one edge per transaction from its first valid delivery, keeping that delivery's ``seq``.

    ``is_fraud`` is true if the id is in ``fraud_ids`` or, when that is omitted, if the transfer was ``flagged``.
    """
    deliveries = transfers.select(
        "seq",
        "transaction_id",
        col("sender_id").alias("src"),
        col("receiver_id").alias("dst"),
        "amount",
        "event_time",
        "tx_type",
        "fraud_pattern",
        "feed_source",
        *(["flagged"] if fraud_ids is None else []),
    )
    edges = first_per_key(deliveries, ["transaction_id"], "seq")
    if fraud_ids is not None:
        fraud_flags = (
            fraud_ids.select("transaction_id")
            .distinct()
            .withColumn("flagged", lit(True))
        )
        edges = edges.join(fraud_flags, "transaction_id", "left")
    return edges.withColumn("is_fraud", col("flagged").eqNullSafe(True)).drop("flagged")


def as_links(edges: DataFrame) -> DataFrame:
    """Convert each edge to a single-edge link with the additive ``LINK_SUM_COLUMNS``. Links are returned unchanged."""
    if "edge_count" in edges.columns:
        return edges
    return edges.selectExpr(
        "*", "1L AS edge_count", "if(is_fraud, 1L, 0L) AS fraud_count"
    )


def aggregate_weighted_links(edges: DataFrame) -> DataFrame:
    """Aggregate parallel edges into one link per ordered account pair, weighted by total amount."""
    return edges.groupBy("src", "dst").agg(
        F.sum("amount").alias("weight"), F.count("*").alias("edge_count")
    )


def project_graph(edges: DataFrame) -> DataFrame:
    """Return the weighted links, each annotated with the node and edge counts of the whole graph."""
    links, metrics = materialize_with_metrics(
        aggregate_weighted_links(edges), edges=F.sum("edge_count")
    )
    graph_counts = {
        "graph_nodes": distinct_accounts(links, "src", "dst").count(),
        "graph_edges": metrics["edges"],
    }
    return links.withColumns(
        {name: lit(count).cast("long") for name, count in graph_counts.items()}
    )


def get_latest_marks(marks: DataFrame) -> DataFrame:
    """Return each transaction's mark from its latest scan, breaking ties by the greatest ``graph_pattern``."""
    latest_mark = F.max(struct("scan_id", "graph_pattern")).alias("mark")
    return (
        marks.groupBy("transaction_id")
        .agg(latest_mark)
        .select("transaction_id", "mark.*")
    )


def with_marks(edges: DataFrame, marks: DataFrame) -> DataFrame:
    """Flag every marked edge as fraud and overwrite its ``graph_pattern``, even with null. Adds ``was_marked``."""
    latest_marks = get_latest_marks(marks).select(
        "transaction_id", struct("graph_pattern").alias("_mark")
    )
    joined = HotKeys.of(edges, "transaction_id").join(
        edges, latest_marks, ["transaction_id"], "edge_id", "left"
    )
    was_marked = col("_mark").isNotNull()
    return joined.withColumns(
        {
            "is_fraud": col("is_fraud") | was_marked,
            "graph_pattern": when(was_marked, col("_mark.graph_pattern")).otherwise(
                col("graph_pattern")
            ),
            "was_marked": was_marked,
        }
    ).drop("_mark")
