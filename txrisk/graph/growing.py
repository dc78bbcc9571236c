"""A graph updated incrementally with each batch, keeping only the state that a scan needs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.graph.bursts import BurstRule, latest_windows
from txrisk.graph.edges import (
    DETECTOR_COLUMNS,
    LINK_SUM_COLUMNS,
    TransferGraph,
    as_links,
)
from txrisk.operators.joins import HotKeys


@dataclass(frozen=True)
class IncrementalGraph:
    """Incremental graph state: per-link sums (``links``) and the edges in each sender's burst window (``latest``).

    Sums only accumulate, and an edge that has left a window never re-enters it, so earlier edges are never reread.
    """

    links: TransferGraph
    latest: TransferGraph
    rule: BurstRule

    @classmethod
    def of(cls, edges: DataFrame, rule: BurstRule) -> IncrementalGraph:
        return cls._reduced(as_links(edges), edges.select(*DETECTOR_COLUMNS), rule)

    def plus(self, edges: DataFrame) -> IncrementalGraph:
        """Return a new graph with ``edges`` added."""
        links = self.links.edges.unionByName(
            as_links(edges).select(*self.links.edges.columns)
        )
        return self._reduced(
            links,
            self.latest.edges.unionByName(edges.select(*DETECTOR_COLUMNS)),
            self.rule,
        )

    @classmethod
    def _reduced(
        cls, links: DataFrame, edges: DataFrame, rule: BurstRule
    ) -> IncrementalGraph:
        links = TransferGraph.of(
            links.groupBy("src", "dst").agg(
                *[F.sum(name).alias(name) for name in LINK_SUM_COLUMNS]
            )
        )
        sender_graph = TransferGraph(edges, links.size, HotKeys.of(edges, "src"))
        window_edges = latest_windows(
            sender_graph, replace(rule, threshold=1, wrap_days=False)
        )
        return cls(
            links, TransferGraph.of(window_edges.select(*DETECTOR_COLUMNS)), rule
        )
