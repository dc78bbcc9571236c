"""A streaming source that uses the batch ID as its offset: micro-batch ``n`` reads stored batch ``n``.

The first row of each stored batch is written to a separate marker file. Spark's file source consumes one marker
per trigger, which rate-limits the stream, bounds it and makes it resumable. *Which* marker it consumes is ignored,
so file modification times and listing order don't matter: the rows come from a join to the partition that matches
the current micro-batch ID, and only that partition is read.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    format_string,
    lit,
)
from pyspark.sql.types import StructType

from txrisk.schemas import TEXT, build_schema
from txrisk.session import PARTITION_ROWS_CONF, create_single_row_df, get_size_setting
from txrisk.sources.files import HadoopFileSystem

_BATCH_NAME_FORMAT = "%012d"
_BATCH_START_COLUMN = "opens_batch"


def write_batches(
    df: DataFrame, row_index: Column, path: str, rows_per_batch: int, columns: list[str]
) -> None:
    """Write the ``columns`` of ``df`` in a single job, batched by ranges of the zero-based ``row_index``.

    There is no shuffle, so ``df`` should already be clustered by ``row_index``, as it is after row numbering.
    Row groups are kept small because each one is read and decoded by a single task.
    """
    batch_name = format_string(
        _BATCH_NAME_FORMAT, call_function("div", row_index, lit(rows_per_batch))
    )
    batches_df = df.select(
        *columns,
        batch_name.alias("batch"),
        (row_index % rows_per_batch == 0).alias(_BATCH_START_COLUMN),
    )
    with HadoopFileSystem(df.sparkSession).publishing(path) as staging_path:
        writer = batches_df.write.option(
            "parquet.block.row.count.limit",
            get_size_setting(df.sparkSession, PARTITION_ROWS_CONF),
        )
        writer.partitionBy("batch", _BATCH_START_COLUMN).parquet(
            staging_path, compression="zstd"
        )


def has_batches(spark: SparkSession, path: str) -> bool:
    return HadoopFileSystem(spark).exists(
        f"{path}/batch={_BATCH_NAME_FORMAT % 0}/{_BATCH_START_COLUMN}=true"
    )


def stream_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream one batch per trigger to any number of readers. The deprecated ``once`` trigger is not supported."""

    @arrow_udf("long")
    def get_batch_id(values: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(values),
        )

    current_batch = format_string(_BATCH_NAME_FORMAT, get_batch_id(lit(0))).alias(
        "batch"
    )
    marker_glob = f"{path}/batch=*/{_BATCH_START_COLUMN}=true"
    marker_stream = spark.readStream.load(
        marker_glob, "parquet", schema, maxFilesPerTrigger=1, maxFileAge="365000d"
    )
    batches_df = spark.read.schema(build_schema(schema, batch=TEXT)).parquet(path)
    # A stream-static join doesn't prune partitions, but a scalar subquery does. Each trigger has one marker row.
    batches_df = batches_df.where(
        col("batch") == create_single_row_df(spark, current_batch).scalar()
    )
    return batches_df.join(
        broadcast(marker_stream.select(current_batch)), "batch"
    ).select(*schema.names)
