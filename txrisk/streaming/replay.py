"""Replay a stored table as an ordered stream, for backfills and test runs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txrisk.operators.ordering import number_rows
from txrisk.schemas import INT, build_schema
from txrisk.sources.batch_source import write_batches
from txrisk.sources.files import HadoopFileSystem
from txrisk.sources.tables import Table
from txrisk.streaming.runner import MicroBatch, run_stream


def write_batched_table(
    df: DataFrame, order: Sequence[str], path: str, rows_per_batch: int
) -> Table:
    """Write ``df`` in one job as a new table of numbered batches of ``rows_per_batch`` rows, sorted by ``order``."""
    write_batches(
        number_rows(df, order, "_number"),
        col("_number") - 1,
        path,
        rows_per_batch,
        df.columns,
    )
    return Table(df.sparkSession, path, df.schema)


def stage_replay(
    df: DataFrame, order: Sequence[str], path: str, rows_per_batch: int
) -> Table:
    """Stage ``df`` at ``path`` so that a stream reads ``rows_per_batch`` rows per trigger, sorted by ``order``.

    An already staged replay is left unchanged, so that a stopped reader can resume.
    """
    if HadoopFileSystem(df.sparkSession).exists(path):
        return Table(df.sparkSession, path, df.schema)
    return write_batched_table(df, order, path, rows_per_batch)


def stage_in_batches(
    df: DataFrame, order: Sequence[str], path: str, num_batches: int
) -> Table:
    """Call :func:`stage_replay` with the batch size that splits ``df`` into at most ``num_batches`` batches."""
    return stage_replay(df, order, path, max(1, math.ceil(df.count() / num_batches)))


def record_stream_deliveries(source: Table, path: str) -> Table:
    """Stream all available rows of ``source`` into a table that records each row's micro-batch as ``batch_no``."""
    sink = Table(source.spark, path, build_schema(source.schema, batch_no=INT))

    def process_batch(batch: MicroBatch) -> None:
        sink.append(
            batch.rows.withColumn("batch_no", lit(batch.number + 1)), batch.name
        )

    run_stream(source.read_stream(), process_batch, path, drain=True)
    return sink
