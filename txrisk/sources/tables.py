"""Append-only tables stored as plain Parquet or JSON Lines directories.

Each append atomically creates one ``batch=NAME`` partition. Appending under an existing name is a
no-op, which makes retries idempotent. A table supports one writer at a time, and any Spark job can
read it as an ordinary partitioned dataset.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, StructType

from txrisk.functions.times import DAY, JSON_TIMESTAMP_OPTIONS, utc_date
from txrisk.schemas import INT, LONG, TEXT, build_schema
from txrisk.session import (
    GROUP_ROWS_CONF,
    PARTITION_ROWS_CONF,
    create_empty_df,
    materialize,
    get_size_setting,
    clone_session,
)
from txrisk.sources.batch_source import has_batches, stream_batches
from txrisk.sources.files import HadoopFileSystem
from txrisk.sources.keys import (
    BUCKET_COLUMN,
    LookupKeys,
    build_bucketed_writer,
    exclude_existing_keys,
)

# The batch that compaction merges older batches into. Its name sorts before all other batch names.
COMPACTED_BATCH = "0"

_MAX_TIME_FILTERS = 32
# Spark's V2 Parquet reader can compute counts and maxima from file footers without scanning any rows.
_AGGREGATE_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": True,
}


class _Layout(NamedTuple):
    """The row count of the largest day partition and the number of buckets. The defaults mean unknown."""

    day_size: int | None = None
    width: int = 0


@dataclass(frozen=True)
class Table:
    """A file-based table with a declared schema, partitioned by the UTC day of ``dated_by`` if given.

    A table with a ``key`` is bucketed for lookups by that column; see :mod:`txrisk.sources.keys`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None
    file_format: str = "parquet"
    key: str | None = None

    def batches(self) -> list[str]:
        """Return the names of the batches written since the last compaction, in ascending order."""
        return [
            path.rpartition("batch=")[2]
            for path in HadoopFileSystem(self.spark).glob(self._folder("*"))
        ]

    def last_batch(self) -> str | None:
        """Return the batch name that sorts last, or ``None`` if there are no batches."""
        last_path = HadoopFileSystem(self.spark).last_match(self._folder("*"))
        return last_path and last_path.rpartition("batch=")[2]

    def has(self, batch: str | None) -> bool:
        return batch is not None and HadoopFileSystem(self.spark).exists(
            self._folder(batch)
        )

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        size: int | None = None,
        day_size: int | None = None,
    ) -> None:
        """Atomically append ``rows``, unless a batch with this name already exists.

        A keyed table first counts the rows to size its buckets and filters, unless given their approximate
        ``size`` or ``day_size``, the row count of their largest day. If ``size`` is small, a single task writes
        the rows without a shuffle.
        """
        self._write(rows, batch, size, _Layout(day_size))

    def _write(
        self,
        rows: DataFrame,
        batch: str | None,
        size: int | None,
        source_layout: _Layout,
    ) -> None:
        if self.has(batch):
            return
        rows = rows.to(self.schema)
        partition_cols = ["day"] if self.dated_by else []
        if self.dated_by:
            rows = rows.withColumn("day", utc_date(self.dated_by))
        fits_one_partition = size is not None and size <= get_size_setting(
            self.spark, PARTITION_ROWS_CONF
        )
        if self.key:
            size = source_layout.day_size if size is None else size
            if size is None:
                size = (
                    rows.groupBy(*partition_cols).count().agg(F.max("count")).first()[0]
                    or 0
                )
            writer = build_bucketed_writer(
                rows,
                self.key,
                size,
                partition_cols,
                fits_one_partition,
                source_layout.width,
            )
        else:
            # Rebalancing coalesces small partitions into few files and splits a skewed day across tasks.
            writer = (
                rows.coalesce(1)
                if fits_one_partition
                else rows.hint("rebalance", *partition_cols)
            ).write.partitionBy(partition_cols)
            # A large file can only be split across read tasks at row group boundaries.
            writer = writer.option(
                "parquet.block.row.count.limit",
                get_size_setting(self.spark, GROUP_ROWS_CONF),
            )
        if self.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        with HadoopFileSystem(self.spark).publishing(
            self._folder(batch or uuid.uuid4().hex)
        ) as staging_path:
            writer.save(staging_path, self.file_format, **self._options())

    def append_new(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append the ``rows`` (unique by key) whose key is not in the table. The first write wins, however old."""
        if not self.has(batch):
            rows = materialize(rows)
            lookup_keys = LookupKeys.of(rows.select(self.key))
            self.append(
                exclude_existing_keys(
                    rows, self.key, self._load(self.path), lookup_keys
                ),
                batch,
                size=lookup_keys.size,
            )

    def find(self, lookup_keys: LookupKeys) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``."""
        return lookup_keys.found_in(self._load(self.path), self.key).select(
            *self.schema.names
        )

    def greatest(self, column: str) -> int | None:
        """Return the maximum of an integer column, using the footer statistics of the table's own files."""
        footers = self._footers()
        row_count, non_null_count = footers.agg(count("*"), count(column)).first()
        # An all-null row group has no maximum in its footer, so scan the column if it contains any nulls.
        return (
            (footers if non_null_count == row_count else self.read())
            .agg(F.max(column))
            .first()[0]
            if non_null_count
            else None
        )

    def compact_into(self, target: Table) -> None:
        """Copy all rows to ``target``, compacting them into few files.

        An interrupted stream retries its last batch, so each writer's latest batch keeps its name. A writer
        is identified by the part of the batch name before the first dash.
        """
        batches = self.batches()
        latest_batches = {
            name[: max(name.find("-"), 0)]: name
            for name in batches
            if name != COMPACTED_BATCH
        }.values()
        layouts = self._layouts(list(latest_batches), target) if batches else {}
        if len(latest_batches) < len(batches):
            older_rows = self.read_with_batch().where(
                ~col("batch").isin(*latest_batches)
            )
            target.append(
                older_rows, COMPACTED_BATCH, day_size=layouts[COMPACTED_BATCH].day_size
            )
        for name in latest_batches:
            self.copy_batch(name, target, layouts[name])

    def copy_batch(
        self, batch: str, target: Table, layout: _Layout | None = None
    ) -> None:
        """Append one batch to ``target`` under the same name, without a shuffle if its layout already matches."""
        target._write(
            self.read(batch),
            batch,
            None,
            layout or self._layouts([batch], target)[batch],
        )

    def _layouts(self, batches: Sequence[str], target: Table) -> dict[str, _Layout]:
        """Return the layout of each of ``batches``, and of all other batches combined as ``COMPACTED_BATCH``.

        Layouts are unknown unless the table is keyed and ``target`` has the same key and date partitioning.
        """
        if not self.key or (self.key, self.dated_by) != (target.key, target.dated_by):
            return dict.fromkeys([COMPACTED_BATCH, *batches], _Layout())
        partition_cols = ["day"] if self.dated_by else []
        # Spark pushes the count down to the footers only when grouping by exactly the partition columns.
        partition_counts = (
            self._footers().groupBy("batch", *partition_cols, BUCKET_COLUMN).count()
        )
        target_batch = (
            when(col("batch").isin(*batches), col("batch"))
            .otherwise(COMPACTED_BATCH)
            .alias("part")
        )
        daily_stats = partition_counts.groupBy(target_batch, *partition_cols).agg(
            F.sum("count").alias("rows"), F.min(BUCKET_COLUMN).alias(BUCKET_COLUMN)
        )
        layouts = dict.fromkeys([COMPACTED_BATCH, *batches], _Layout(day_size=0))
        for name, size, bucket in (
            daily_stats.groupBy("part")
            .agg(F.max("rows"), F.min(BUCKET_COLUMN))
            .collect()
        ):
            layouts[name] = (
                _Layout(size, 2 ** bucket.bit_length() // 2) if bucket else _Layout()
            )
        return layouts

    def read(self, batch: str | None = None) -> DataFrame:
        """Return a snapshot of all rows, or of one batch. Later appends are not visible."""
        return self._load(self.path if batch is None else self._folder(batch)).select(
            *self.schema.names
        )

    def read_with_batch(self) -> DataFrame:
        """Return all rows, each with the name of the ``batch`` that added it."""
        return self._load(self.path).select(*self.schema.names, "batch")

    def split_at_day(self, time: Column) -> tuple[DataFrame, DataFrame]:
        """Return the rows dated before the day of ``time`` and all remaining rows, from a single file listing."""
        rows = self._load(self.path)
        is_earlier = (col("day") < utc_date(time)).eqNullSafe(True)
        return rows.where(is_earlier).select(*self.schema.names), rows.where(
            ~is_earlier
        ).select(*self.schema.names)

    def read_around(
        self, times: DataFrame, before_micros: int, after_micros: int
    ) -> DataFrame:
        """Return a superset of the rows within the given offsets of any ``time``, pruning other day partitions."""
        micros = unix_micros("time")
        daily_bounds = (
            times.dropna(subset="time")
            .groupBy(utc_date("time"))
            .agg(F.min(micros), F.max(micros))
            .collect()
        )
        time_ranges = [
            (start - before_micros, end + after_micros)
            for _, start, end in daily_bounds
        ]
        days = {
            day
            for start, end in time_ranges
            for day in range(start // DAY, end // DAY + 1)
        }
        rows = self._load(self.path).where(unix_date("day").isin(*days))
        if 0 < len(time_ranges) <= _MAX_TIME_FILTERS:
            range_filters = [
                col(self.dated_by).between(
                    *[timestamp_micros(lit(bound)) for bound in time_range]
                )
                for time_range in time_ranges
            ]
            rows = rows.where(reduce(operator.or_, range_filters))
        return rows.select(*self.schema.names)

    def read_stream(self) -> DataFrame:
        """Stream the rows as they are appended or, if the table is a replay, one batch per trigger."""
        if has_batches(self.spark, self.path):
            return stream_batches(self.spark, self.path, self.schema)
        HadoopFileSystem(self.spark).make_folder(self.path)
        options = self._options() | {"recursiveFileLookup": True}
        return self.spark.readStream.load(
            self.path, self.file_format, self.schema, **options
        )

    def _load(self, path: str) -> DataFrame:
        schema = build_schema(
            self.schema, batch=TEXT, day=DateType(), **{BUCKET_COLUMN: INT}
        )
        if not HadoopFileSystem(self.spark).exists(self.path):
            return create_empty_df(self.spark, schema)
        if self.file_format == "text":
            return self.spark.read.text(path)
        return self.spark.read.load(path, self.file_format, schema, **self._options())

    def _footers(self) -> DataFrame:
        """Load the table with aggregate pushdown enabled, for queries that Parquet footers can answer."""
        return replace(
            self, spark=clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONFIG)
        )._load(self.path)

    def _folder(self, batch: str) -> str:
        return f"{self.path}/batch={batch}"

    def _options(self) -> dict:
        return (
            JSON_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}
            if self.file_format == "json"
            else {}
        )


class UpsertTable:
    """A merge-on-read table with upserts by key. Changes are appended, and one ``groupBy`` selects the latest.

    Compaction drops superseded versions. Lookups use the first key column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self._changes = Table(
            spark, path, build_schema(schema, version=LONG), key=key[0]
        )
        self._key = key

    def is_empty(self) -> bool:
        return self._changes.last_batch() is None

    def upsert(self, rows: DataFrame, version: int, size: int | None = None) -> None:
        """Upsert ``rows``, whose approximate count is ``size``. Versions must increase; repeating one is a no-op."""
        self._changes.append(
            rows.withColumn("version", lit(version)), f"{version:012d}", size=size
        )

    def read(self) -> DataFrame:
        return self._newest(self._changes.read()).drop("version")

    def look_up(self, lookup_keys: LookupKeys, version: int) -> DataFrame:
        """Return the rows for ``lookup_keys`` as they were before ``version``."""
        return self._newest(
            self._changes.find(lookup_keys).where(col("version") < version)
        ).drop("version")

    def compact_into(self, target: UpsertTable) -> None:
        """Copy the last version to ``target`` separately, as it may be retried, and compact the state before it."""
        if last_version := self._changes.last_batch():
            target._changes.append(
                self._newest(
                    self._changes.read().where(col("version") < int(last_version))
                ),
                COMPACTED_BATCH,
            )
            self._changes.copy_batch(last_version, target._changes)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*self._key)
            .agg(max_by(struct("*"), "version").alias("row"))
            .select("row.*")
        )
