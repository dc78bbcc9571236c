"""Fraud detection jobs for money transfers. Run one with ``python -m txrisk`` or ``spark-submit``.

A TOPIC is ``kafka://SERVERS/NAME`` or a folder. STORES is the root folder of the stores. A streaming
command runs until it is stopped or, with ``--drain``, until it has worked off its input.
"""

from __future__ import annotations

import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.graph.bursts import BurstRule
from txrisk.graph.communities import RingRule
from txrisk.graph.cycles import CycleRule
from txrisk.graph.scan import ScanSettings
from txrisk.jobs.compaction import compact_stores
from txrisk.jobs.dashboard import publish_dashboard
from txrisk.jobs.end_to_end import run_end_to_end
from txrisk.jobs.export import AuditExport, build_audit_ddl
from txrisk.jobs.repair import repair_stores
from txrisk.jobs.scanning import scan_and_confirm
from txrisk.jobs.training import train_and_evaluate
from txrisk.operators.feeds import labelled_feed
from txrisk.operators.rules import Rules
from txrisk.session import build_session
from txrisk.sources.stores import Stores
from txrisk.streaming import consumer
from txrisk.streaming.counters import FeedQuality, MinuteMetrics
from txrisk.streaming.dashboard import refresh_dashboard
from txrisk.streaming.graph_watch import BurstWatch, CycleWatch, ScanWatch
from txrisk.streaming.topic_tools import TopicArchive, TopicMonitor, publish_history

CommandResult = DataFrame | StreamingQuery | None

_MONITORS = {"bursts": BurstWatch, "cycles": CycleWatch, "minutes": MinuteMetrics}
_MAX_DISPLAY_ROWS = 200


def train(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train the three models from the CSV history, evaluate them and save them."""
    return train_and_evaluate(spark, args.csv, args.models, args.row_limit)


def publish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the CSV history to the topic."""
    publish_history(
        spark,
        args.csv,
        args.topic,
        args.work,
        args.rate,
        interval_seconds=args.interval,
        skip=args.skip,
    )


def consume(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score the topic's messages and write them to the stores."""
    return consumer.consume(
        spark,
        args.topic,
        args.stores,
        args.models,
        alert_source="label" if args.test_mode else "model",
        sinks=consumer.ALERT_FILE_ONLY if args.alert_file_only else consumer.ALL_STORES,
        rules=Rules() if args.rules else None,
        feed=None if args.quiet else consumer.Feed(show=print),
        warm_start=spark.read.parquet(args.warm_start) if args.warm_start else None,
        work_path=args.work,
        drain=args.drain,
        **dict(args.store),
    )


def archive(spark: SparkSession, args: Namespace) -> CommandResult:
    """Drain the topic into a JSON-lines archive."""
    return TopicArchive(spark, args.output).run(args.topic)


def monitor(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show and store the messages labelled fraud and every hundredth other one."""

    def show(messages: DataFrame, batch: str) -> None:
        labelled_feed(messages).orderBy("seq").select("display_line").show(
            _MAX_DISPLAY_ROWS, truncate=False
        )

    return TopicMonitor(spark, args.output).run(
        args.topic, handler=show, drain=args.drain
    )


def quality(spark: SparkSession, args: Namespace) -> CommandResult:
    """Count valid, corrupt and rejected messages per hour."""
    return FeedQuality(spark, args.output).run(args.topic, drain=args.drain)


def scan(spark: SparkSession, args: Namespace) -> CommandResult:
    """Scan the graph, confirm alerts and log the scan: once, or every so many seconds."""
    settings = ScanSettings(
        CycleRule(args.cycle_depth, args.cycle_min_amount, args.cycle_hours or None),
        RingRule(args.ring_senders, args.ring_ratio),
        BurstRule(args.burst_minutes, args.burst_transfers),
        args.hubs,
    )
    if args.every is None:
        findings = scan_and_confirm(
            spark, args.stores, args.as_of, settings, **dict(args.store)
        )
        return findings.orderBy("pattern", "finding_rank")
    return ScanWatch(
        spark, args.stores, args.as_of, settings=settings, **dict(args.store)
    ).run(args.every, args.drain)


def watch(spark: SparkSession, args: Namespace) -> CommandResult:
    """Follow the stores for bursting senders, closing cycles or per-minute counts."""
    return _MONITORS[args.subject](spark, args.stores, **dict(args.store)).run(
        drain=args.drain
    )


def dashboard(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the dashboard document: once, or every so many seconds."""
    if args.every is None:
        return publish_dashboard(
            spark, args.stores, args.as_of, **dict(args.store)
        ).selectExpr("inline(stats)")
    return refresh_dashboard(
        spark, args.stores, args.every, args.as_of, args.drain, **dict(args.store)
    )


def export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export the log and the alerts in typed form, and optionally copy them to a database."""
    stores = Stores(spark, args.stores, **dict(args.store))
    target = AuditExport(spark, args.output)
    alerts = stores.read_alerts()
    target.add(stores.transactions.read(), alerts)
    if args.jdbc_url:
        target.copy_to_database(args.jdbc_url)


def schema(spark: SparkSession, args: Namespace) -> CommandResult:
    """Print the SQL that creates the audit database's tables."""
    print(build_audit_ddl())


def compact(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy the stores to a new root with few, large files. Stop their jobs first, and restart them there."""
    compact_stores(spark, args.stores, args.output, **dict(args.store))


def repair(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy the stores to a new root in which log, graph and alerts agree. Stop their jobs first, as for compact."""
    stores = repair_stores(
        spark, args.stores, args.output, args.as_of, **dict(args.store)
    )
    return (
        stores.repairs.read()
        .groupBy("repaired_at", "store", "change")
        .count()
        .orderBy("repaired_at", "store")
    )


def run(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train if need be, drain the topic, scan the graph and publish the dashboard."""
    return run_end_to_end(
        spark, args.csv, args.topic, args.models, args.stores, args.as_of
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txrisk", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[..., CommandResult],
        *paths: str,
        streams: bool = False,
        dated: bool = False,
    ) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(path, metavar=path.upper())
        if "stores" in paths and job is not run:
            described = {
                "metavar": ("NAME", "PATH"),
                "help": "a store outside STORES, such as alert_lines",
            }
            options.add_argument(
                "--store", nargs=2, action="append", default=[], **described
            )
        if streams:
            options.add_argument(
                "--drain", action="store_true", help="stop when the input is worked off"
            )
        if dated:
            options.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                help="the present; UTC unless it has a zone",
            )
        return options

    command(train, "csv", "models").add_argument(
        "--row-limit", type=int, help="read only so many lines"
    )

    options = command(publish, "csv", "topic", "work")
    options.add_argument("--rate", type=float, default=50, help="messages per second")
    options.add_argument(
        "--interval", type=float, default=10, help="seconds between batches"
    )
    options.add_argument(
        "--skip", type=int, default=0, help="lines to leave out at the start"
    )

    options = command(consume, "topic", "stores", streams=True)
    options.add_argument("--models", help="the folder of the saved models")
    options.add_argument(
        "--test-mode", action="store_true", help="raise alerts from labels"
    )
    options.add_argument(
        "--alert-file-only",
        action="store_true",
        help="skip the log, graph and alert table",
    )
    options.add_argument(
        "--rules", action="store_true", help="also run the rule checks"
    )
    options.add_argument(
        "--quiet", action="store_true", help="run without the live feed"
    )
    options.add_argument(
        "--warm-start",
        metavar="PATH",
        help="a Parquet table of sender histories to start from",
    )
    options.add_argument(
        "--work",
        help="the folder of this consumer's checkpoint; by default inside STORES",
    )

    options = command(scan, "stores", streams=True, dated=True)
    options.add_argument("--every", type=float, nargs="?", const=60, metavar="SECONDS")
    options.add_argument("--cycle-depth", type=int, default=CycleRule.max_depth)
    options.add_argument("--cycle-min-amount", type=float, default=CycleRule.min_amount)
    options.add_argument(
        "--cycle-hours",
        type=float,
        default=CycleRule.hours,
        help="0 searches all history",
    )
    options.add_argument("--ring-senders", type=int, default=RingRule.min_senders)
    options.add_argument("--ring-ratio", type=float, default=RingRule.min_ratio)
    options.add_argument("--burst-minutes", type=int, default=BurstRule.window_minutes)
    options.add_argument("--burst-transfers", type=int, default=BurstRule.threshold)
    options.add_argument("--hubs", type=int, default=ScanSettings.hub_limit)

    options = command(dashboard, "stores", streams=True, dated=True)
    options.add_argument("--every", type=float, nargs="?", const=2, metavar="SECONDS")

    command(watch, "stores", streams=True).add_argument("subject", choices=_MONITORS)
    command(archive, "topic", "output")
    command(monitor, "topic", "output", streams=True)
    command(quality, "topic", "output", streams=True)
    command(export, "stores", "output").add_argument("--jdbc-url")
    command(schema)
    command(compact, "stores", "output")
    command(repair, "stores", "output", dated=True)
    command(run, "csv", "topic", "models", "stores", dated=True)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    outcome = args.job(spark or build_session(), args)
    if isinstance(outcome, StreamingQuery):
        _await_termination(outcome)
    elif outcome is not None:
        outcome.show(_MAX_DISPLAY_ROWS, truncate=40)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a stream to end, and stop it in good order on an interrupt or a request to terminate."""
    if not query.isActive:
        return query.awaitTermination()
    asked_to_stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: asked_to_stop.set())
    while not query.awaitTermination(1):
        if asked_to_stop.is_set():
            query.stop()
