"""Compact the stores, along with the state and checkpoints that the streaming jobs need to resume."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from txrisk.session import run_concurrently
from txrisk.sources.files import HadoopFileSystem
from txrisk.sources.stores import Stores
from txrisk.sources.tables import Table, UpsertTable
from txrisk.streaming.consumer import CONSUMER
from txrisk.streaming.graph_watch import BurstWatch, CycleWatch, ScanWatch
from txrisk.streaming.history import SenderHistory
from txrisk.streaming.runner import get_checkpoint_path


def compact_stores(
    spark: SparkSession, store_path: str, target_path: str, **locations: str
) -> Stores:
    """Rewrite every store as a few large files under the new root ``target_path``, and return the new stores.

    Stop the jobs, compact, and restart them on the new root. It is published with a single rename, so an
    interrupted compaction is safe to rerun. The old root is never modified; keep it until each job has
    completed one batch, because an interrupted batch rereads its input.

    The checkpoints and state tables of the consumer and the watch jobs are copied too. A watch job then sees
    the compacted edges as new files and skips the edges it has already counted. The dashboard stream and the
    minute metrics depend only on the stores, and catch up from them in their first batch.
    """
    with copying_stores(spark, store_path, target_path, **locations):
        return Stores(spark, target_path)


@contextmanager
def copying_stores(
    spark: SparkSession,
    store_path: str,
    target_path: str,
    left_out: Sequence[str] = (),
    **locations: str,
) -> Iterator[Stores]:
    """Yield a compacted staging copy of the stores not in ``left_out``, and publish it to ``target_path`` on success."""
    fs = HadoopFileSystem(spark)
    if fs.exists(target_path):
        raise FileExistsError(f"{target_path} exists already; write to a new folder")
    tables, checkpoints = _parts(spark, store_path, left_out, **locations)
    with fs.publishing(target_path) as staging_path:
        fs.make_folder(staging_path)
        new_tables, new_checkpoints = _parts(spark, staging_path, left_out)
        run_concurrently(
            spark,
            *[
                partial(table.compact_into, target)
                for table, target in zip(tables, new_tables)
            ],
        )
        for checkpoint, target in zip(checkpoints, new_checkpoints):
            if fs.exists(checkpoint):
                fs.copy(checkpoint, target)
        yield Stores(spark, staging_path)


def _parts(
    spark: SparkSession, root: str, left_out: Sequence[str], **locations: str
) -> tuple[list[Table | UpsertTable], list[str]]:
    """Return the tables and streaming checkpoint paths under ``root``."""
    stores = Stores(spark, root, **locations)
    consumer_path = stores.work_folder(CONSUMER)
    watches = [job_cls(spark, root) for job_cls in (BurstWatch, CycleWatch, ScanWatch)]
    job_tables = [
        SenderHistory(spark, consumer_path).tails,
        *[table for watch in watches for table in watch.tables()],
    ]
    store_tables = [
        table
        for table in stores.tables()
        if not any(table is getattr(stores, name) for name in left_out)
    ]
    return [*store_tables, *job_tables], [
        get_checkpoint_path(path)
        for path in (consumer_path, *[watch.path for watch in watches])
    ]
