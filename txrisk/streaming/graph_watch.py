"""Streaming jobs on the edge store: burst detection, cycle detection and the recurring full scan.

A duplicate transaction may arrive at any later time and late edges are never dropped, so no watermark
can bound the state of these jobs. They keep their processed edges in a table partitioned by day, and
read back only the partitions that a batch can affect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import HOUR, timestamp_literal, resolve_time
from txrisk.graph.bursts import BurstRule, bursting_senders, latest_windows
from txrisk.graph.cycle_closures import find_closing_edges
from txrisk.graph.edges import DETECTOR_COLUMNS, TransferGraph, deduplicate_edges
from txrisk.graph.growing import IncrementalGraph
from txrisk.graph.scan import Scan, ScanSettings, scan
from txrisk.jobs.scanning import record_scan
from txrisk.operators.joins import HotKeys
from txrisk.schemas import DOUBLE, EDGES, INT, LONG, TEXT, TIME, build_schema
from txrisk.session import CheckpointScope, materialize, create_single_row_df
from txrisk.sources.keys import LookupKeys
from txrisk.sources.stores import Stores
from txrisk.sources.tables import Table, UpsertTable
from txrisk.streaming.runner import MicroBatch, run_stream


class _EdgeWatch(ABC):
    """Streams the edge store and deduplicates it into ``counted``, keeping the first edge per transaction."""

    def __init__(
        self, spark: SparkSession, store_path: str, job: str, **locations: str
    ) -> None:
        self.stores = Stores(spark, store_path, **locations)
        self.path = self.stores.work_folder(job)
        self.counted = Table(
            spark,
            f"{self.path}/counted_edges",
            EDGES,
            dated_by="event_time",
            key="transaction_id",
        )

    def run(self, interval_seconds: float = 3, drain: bool = False) -> StreamingQuery:
        def process_batch(batch: MicroBatch) -> None:
            self.counted.append_new(
                deduplicate_edges(batch.rows, EDGES.names), batch.name
            )
            if not (new_edges := self.counted.read(batch.name)).isEmpty():
                self._update(new_edges, batch)

        return run_stream(
            self.stores.edges.read_stream(),
            process_batch,
            self.path,
            interval_seconds,
            drain,
        )

    def tables(self) -> list[Table | UpsertTable]:
        return [
            value
            for value in vars(self).values()
            if isinstance(value, Table | UpsertTable)
        ]

    @abstractmethod
    def _update(self, new_edges: DataFrame, batch: MicroBatch) -> None:
        """Process the edges that ``batch`` added to ``counted``. Must be idempotent, as a batch may be retried."""


class BurstWatch(_EdgeWatch):
    """Maintains the watch list of currently bursting senders. Each batch recomputes only the windows it affects."""

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        window_minutes: int = 10,
        threshold: int = 20,
        **locations: str,
    ) -> None:
        super().__init__(spark, store_path, "burst_watch", **locations)
        self.rule = BurstRule(window_minutes, threshold)
        schema = build_schema(
            account_id=TEXT, latest_time=TIME, tx_count=LONG, total_amount=DOUBLE
        )
        # Stores every sender's latest event time. The metrics are null for senders that are not on the watch list.
        self._senders = UpsertTable(
            spark, f"{self.path}/watch_list", schema, ["account_id"]
        )

    def read(self) -> DataFrame:
        return self._senders.read().dropna(subset="tx_count")

    def _update(self, new_edges: DataFrame, batch: MicroBatch) -> None:
        def is_in_window(time_col: str) -> Column:
            return unix_micros(time_col) > unix_micros("time") - self.rule.span

        active_senders = new_edges.groupBy(col("src").alias("account_id")).agg(
            F.max("event_time").alias("newest")
        )
        previous_state = self._senders.look_up(
            sender_keys := LookupKeys.of(new_edges.select("src")), batch.number
        )
        windows = active_senders.join(previous_state, "account_id", "left").withColumn(
            "time", greatest("newest", "latest_time")
        )
        windows = materialize(
            windows.where(is_in_window("newest")).select("account_id", "time")
        )

        stored_edges = self.counted.read_around(windows, self.rule.span, 0).select(
            *DETECTOR_COLUMNS
        )
        sender_edges = HotKeys.of(stored_edges, "src").join(
            stored_edges, windows.toDF("src", "time"), ["src"], "transaction_id"
        )
        graph = TransferGraph.of(
            sender_edges.where(is_in_window("event_time")).drop("time")
        )
        bursts = bursting_senders(latest_windows(graph, self.rule), self.rule).drop(
            "latest_time"
        )
        affected_senders = windows.toDF("account_id", "latest_time")
        self._senders.upsert(
            affected_senders.join(bursts, "account_id", "left"),
            batch.number,
            sender_keys.size,
        )


class CycleWatch(_EdgeWatch):
    """Reports each edge that closes a cycle spanning at most ``hours``, in the batch in which it arrives."""

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        max_depth: int = 5,
        hours: float = 24.0,
        **locations: str,
    ) -> None:
        super().__init__(spark, store_path, "cycle_watch", **locations)
        self.max_depth, self.hours = max_depth, hours
        schema = build_schema(
            edge_id=LONG,
            transaction_id=TEXT,
            cycles_closed=LONG,
            shortest_length=INT,
            max_total_amount=DOUBLE,
        )
        self.closures = Table(spark, f"{self.path}/closures", schema)

    def _update(self, new_edges: DataFrame, batch: MicroBatch) -> None:
        timestamped_count, min_edge_id = new_edges.agg(
            count("event_time"), F.min("edge_id")
        ).first()
        if not timestamped_count or self.closures.has(batch.name):
            return
        window_micros = round(self.hours * HOUR)
        candidate_edges = self.counted.read_around(
            new_edges.select(col("event_time").alias("time")),
            window_micros,
            window_micros,
        )
        is_new = (col("edge_id") >= min_edge_id).alias("is_new")
        graph = TransferGraph.of(
            candidate_edges.select("edge_id", *DETECTOR_COLUMNS, is_new)
        )
        self.closures.append(
            find_closing_edges(graph, self.max_depth, self.hours), batch.name
        )


class ScanWatch(_EdgeWatch):
    """Rescans all edges received so far after each batch, confirms alerts and logs one scan per batch.

    Ring detection uses ``membership`` if given, otherwise the detected communities. The scan time is
    ``as_of`` if given, otherwise the time of each scan. Batches without new edges are skipped.

    Edges are aggregated into links once per start, and each later trigger adds only its new edges. Cycle
    detection reads only the day partitions that overlap its window.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        as_of: datetime | None = None,
        membership: DataFrame | None = None,
        settings: ScanSettings = ScanSettings(),
        **locations: str,
    ) -> None:
        super().__init__(spark, store_path, "scan_watch", **locations)
        self.as_of = as_of
        self.membership = membership
        self.settings = settings
        self._graph: IncrementalGraph | None = None
        self._checkpoints = CheckpointScope()

    def run(self, interval_seconds: float = 60, drain: bool = False) -> StreamingQuery:
        self._graph = None
        return super().run(interval_seconds, drain)

    def last_scan(self) -> str | None:
        """Return the batch name under which this job's last completed scan is stored."""
        return max(
            set(self.counted.batches()) & set(self.stores.scan_log.batches()),
            default=None,
        )

    def _update(self, new_edges: DataFrame, batch: MicroBatch) -> None:
        graph, as_of = self._graph, resolve_time(self.as_of)
        graph = (
            graph.plus(new_edges)
            if graph
            else IncrementalGraph.of(self.counted.read(), self.settings.bursts)
        )
        retained_checkpoints = [
            batch.checkpoints.hand_over(part.edges, self._checkpoints)
            for part in (graph.links, graph.latest)
        ]
        self._checkpoints.release_all_but(*retained_checkpoints)
        self._graph = graph
        record_scan(self.stores, batch.name, as_of, lambda: self._scan(graph, as_of))

    def _scan(self, graph: IncrementalGraph, as_of: datetime) -> Scan:
        links = graph.links
        edges = self.counted.read().select(*DETECTOR_COLUMNS)
        hours = self.settings.cycles.hours
        edge_count = links.edges.agg(F.sum("edge_count")).first()[0]
        full_graph = recent_graph = TransferGraph(
            edges, edge_count, HotKeys.of(edges, "src", "dst", size=edge_count)
        )
        if hours is not None:
            scan_time_df = create_single_row_df(
                self.stores.spark, timestamp_literal(as_of).alias("time")
            )
            recent_graph = TransferGraph.of(
                self.counted.read_around(scan_time_df, round(hours * HOUR), 0).select(
                    *DETECTOR_COLUMNS
                )
            )
        if self.stores.edge_marks.last_batch():
            marked_edges = self.counted.find(
                LookupKeys.of(self.stores.edge_marks.read().select("transaction_id"))
            )
            fraud_count_deltas = marked_edges.where("is_fraud IS NOT TRUE").selectExpr(
                "src", "dst", "0D", "0L", "1L"
            )
            links = replace(links, edges=links.edges.union(fraud_count_deltas))
        latest_graph = None if self.settings.bursts.wrap_days else graph.latest
        return scan(
            full_graph,
            as_of,
            self.membership,
            self.settings,
            links=links,
            recent=recent_graph,
            latest=latest_graph,
        )
