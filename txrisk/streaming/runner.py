"""Helpers for running a stream through a ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from txrisk.session import (
    CheckpointScope,
    checkpoint_scope,
    bind_to_session,
    materialize,
)


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` of one trigger. After a failure, Spark redelivers them with the same ``number``.

    ``checkpoints`` tracks the rows and everything else materialized for the batch; all are deleted when it ends.
    """

    rows: DataFrame
    number: int
    stream_id: str
    checkpoints: CheckpointScope

    @property
    def name(self) -> str:
        """The name under which to append this batch's output, so that retries are idempotent."""
        return self._name_of(self.number)

    @property
    def previous(self) -> str | None:
        """The name of the previous batch, or ``None`` for the first batch."""
        return self._name_of(self.number - 1) if self.number else None

    def _name_of(self, batch_id: int) -> str:
        return f"{self.stream_id}-{batch_id:012d}"


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    work_path: str,
    interval_seconds: float = 0,
    drain: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for every micro-batch, resuming from the checkpoint in ``work_path``.

    With ``drain``, process all available input and return when done. Otherwise return the running query,
    which triggers every ``interval_seconds``. However long it runs, the shared directory holds the
    intermediate results of only one batch.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with checkpoint_scope() as checkpoints:
            # Materialize the batch so that state is updated only once, however often the batch is read. Then
            # rebind it to the main session, since adaptive query execution is disabled in the stream's session.
            batch_df = bind_to_session(spark, materialize(batch_df))
            process_batch(
                MicroBatch(
                    batch_df,
                    batch_id,
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    checkpoints,
                )
            )

    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{round(interval_seconds * 1000)} milliseconds"}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=get_checkpoint_path(work_path))
    if drain:
        query.awaitTermination()
    return query


def get_checkpoint_path(work_path: str) -> str:
    return f"{work_path}/_checkpoint"


def union_as_structs(**parts: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas, nesting each in a struct column named after its keyword."""
    struct_dfs = [
        df.select(struct(*df.columns).alias(name)) for name, df in parts.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_dfs,
    )


def extract_union_part(combined: DataFrame, name: str) -> DataFrame:
    """Extract the DataFrame called ``name`` from the result of :func:`union_as_structs`."""
    return combined.where(col(name).isNotNull()).select(f"{name}.*")
