"""Incremental dashboard refresh that avoids rereading the stores.

Each batch is merged into a *digest*, the running aggregates and top-N lists that the eight reports
need, so the cost of a refresh depends only on the new rows.
"""

from __future__ import annotations

from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import resolve_time
from txrisk.jobs.dashboard import publish_dashboard, publish_snapshot
from txrisk.operators.dashboard import DashboardInputs
from txrisk.sources.stores import Stores
from txrisk.sources.tables import Table
from txrisk.streaming.runner import (
    MicroBatch,
    extract_union_part,
    run_stream,
    union_as_structs,
)


def refresh_dashboard(
    spark: SparkSession,
    store_path: str,
    interval_seconds: float = 2,
    as_of: datetime | None = None,
    drain: bool = False,
    **locations: str,
) -> StreamingQuery:
    """Publish a full snapshot after every batch of new transactions, alerts, confirmations and scans.

    The report time is ``as_of`` if given, otherwise the time of each refresh, truncated to the second.
    """
    stores = Stores(spark, store_path, **locations)
    source_tables = (
        stores.transactions,
        stores.alerts,
        stores.confirmations,
        stores.scan_log,
    )
    if not any(table.last_batch() for table in source_tables):
        # No micro-batch runs until the stores have rows, so publish an initial all-zero snapshot now.
        publish_dashboard(spark, store_path, as_of, **locations)
    input_stream = union_as_structs(
        **vars(DashboardInputs.of(*[table.read_stream() for table in source_tables]))
    )
    work_path = stores.work_folder("dashboard")
    digests = Table(spark, f"{work_path}/digests", input_stream.schema.toNullable())

    def process_batch(batch: MicroBatch) -> None:
        report_time = resolve_time(as_of).replace(microsecond=0)
        combined = (
            batch.rows.unionByName(digests.read(batch.previous))
            if batch.previous
            else batch.rows
        )
        digests.append(
            union_as_structs(
                **vars(_unpack_dashboard_inputs(combined).condensed(report_time))
            ),
            batch.name,
        )
        publish_snapshot(
            stores, _unpack_dashboard_inputs(digests.read(batch.name)), report_time
        )

    return run_stream(input_stream, process_batch, work_path, interval_seconds, drain)


def _unpack_dashboard_inputs(digest: DataFrame) -> DashboardInputs:
    return DashboardInputs(
        *[extract_union_part(digest, field.name) for field in fields(DashboardInputs)]
    )
