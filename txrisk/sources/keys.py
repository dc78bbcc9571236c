"""Key lookups on stored tables, with all pruning delegated to Spark and Parquet.

A keyed table is partitioned by ``key_bucket``, a hash of the key, and its files are sorted by the key and
have Bloom filters. A lookup is a semi join. If the keys can be broadcast, the table is never shuffled, and
dynamic partition pruning reads only their buckets. If there are also few keys relative to the table size, they are
pushed down as an IN filter, and Parquet skips row groups whose min/max statistics or Bloom filter exclude them all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
)

from txrisk.functions.numbers import total
from txrisk.operators.joins import fits_broadcast
from txrisk.schemas import TEXT
from txrisk.session import (
    BUCKET_ROWS_CONF,
    GROUP_ROWS_CONF,
    LISTED_BYTES_CONF,
    LISTED_KEYS_CONF,
    get_size_setting,
)

BUCKET_COLUMN = "key_bucket"

# A write uses the largest bucket count it can fill, so a small write produces a single file. Bucket IDs are
# offset by the bucket count, so their ranges never overlap: a key has one candidate bucket per bucket count.
_BUCKET_COUNTS = (1, 16, 256, 4096, 65_536)
_MAX_ROWS_PER_FILE = 1_000_000
# Minimum rows per task when a bucket is written by multiple tasks.
_ROWS_PER_WRITER = 125_000
# Parquet's actual false positive rate is higher: 8,000 absent keys hit 1 in 20 row groups. Costs 5-10 bytes per key.
_BLOOM_FILTER_FPP = 1e-6
# Planning a query with an IN filter costs about as much as pushing the filter down to this many files.
_FILES_PER_PLAN = 64
_BYTES_PER_MATCHED_ROW = 8


def build_bucketed_writer(
    rows: DataFrame,
    key: str,
    size: int,
    partition_cols: list[str],
    is_tiny: bool,
    source_num_buckets: int = 0,
) -> DataFrameWriter:
    """Return a writer that buckets and sorts ``rows`` by ``key``, given about ``size`` rows per table partition.

    If ``is_tiny``, a single task writes the data without a shuffle. The shuffle is also skipped for rows read from
    one earlier write with ``source_num_buckets`` >= the new count, as each source bucket maps to one target bucket.
    """
    num_buckets = max(
        count
        for count in _BUCKET_COUNTS
        if count == 1
        or count * get_size_setting(rows.sparkSession, BUCKET_ROWS_CONF) <= size
    )
    rows, partition_cols = rows.withColumn(BUCKET_COLUMN, _bucket(key, num_buckets)), [
        *partition_cols,
        BUCKET_COLUMN,
    ]
    writers_per_bucket = size // (num_buckets * _ROWS_PER_WRITER)
    if source_num_buckets < num_buckets and writers_per_bucket > 1:
        rows = rows.withColumn("_writer", pmod(F.hash(key), lit(writers_per_bucket)))
        rows = rows.hint("rebalance", *partition_cols, "_writer").drop("_writer")
    elif source_num_buckets < num_buckets:
        rows = rows.coalesce(1) if is_tiny else rows.hint("rebalance", *partition_cols)
    rows_per_row_group = get_size_setting(rows.sparkSession, GROUP_ROWS_CONF)
    options = {
        "maxRecordsPerFile": _MAX_ROWS_PER_FILE,
        "parquet.block.row.count.limit": rows_per_row_group,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": _BLOOM_FILTER_FPP,
        f"parquet.bloom.filter.expected.ndv#{key}": min(
            size // num_buckets + 1, rows_per_row_group
        ),
    }
    return (
        rows.sortWithinPartitions(*partition_cols, key)
        .write.partitionBy(partition_cols)
        .options(**options)
    )


@dataclass(frozen=True)
class LookupKeys:
    """Keys to look up: ``rows`` is a single-column DataFrame of at most ``size`` keys, possibly with duplicates.

    Size statistics are computed once and reused for lookups in any number of tables.
    """

    rows: DataFrame
    size: int
    is_small: bool

    @classmethod
    def of(cls, keys_df: DataFrame) -> LookupKeys:
        """Create an instance from ``keys_df``, which is evaluated several times and should be cheap to compute."""
        keys_df = keys_df.toDF("key")
        key_string = col("key").cast("string")
        size, key_bytes = keys_df.agg(
            F.count("*"), total(octet_length(key_string))
        ).first()
        return cls(
            keys_df,
            size,
            fits_broadcast(
                keys_df, size * len(_BUCKET_COUNTS), key_bytes // max(size, 1) + 1
            ),
        )

    def narrowed_to(self, keys_df: DataFrame, size: int) -> LookupKeys:
        """Return a copy for a subset of at most ``size`` of these keys, without recomputing statistics."""
        return replace(self, rows=keys_df.toDF("key"), size=size)

    def found_in(self, table_df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``table_df`` that match a key. Shuffles only if the keys exceed the broadcast limit."""
        keys_df = self.rows.toDF("_wanted")
        join_condition = col(key) == col("_wanted")
        if not self.is_small:
            return table_df.join(keys_df.distinct(), join_condition, "left_semi")
        if BUCKET_COLUMN in table_df.columns:
            candidate_buckets = explode(
                array(
                    *[_bucket("_wanted", num_buckets) for num_buckets in _BUCKET_COUNTS]
                )
            )
            # Dynamic partition pruning requires a filter on the build side, so add an always-true one.
            keys_df = keys_df.withColumn("_bucket", candidate_buckets).where(
                "_bucket > 0"
            )
            join_condition &= coalesce(BUCKET_COLUMN, lit(1)) == col("_bucket")
        return self._screened(table_df, key).join(
            broadcast(keys_df), join_condition, "left_semi"
        )

    def can_broadcast(self, found: DataFrame) -> bool:
        """Return whether the lookup result ``found``, one narrow row per ``key``, is small enough to broadcast.

        Even a large key set often has only a few matches.
        """
        if self.is_small:
            return True
        size, key_bytes = found.agg(F.count("*"), total(octet_length("key"))).first()
        return fits_broadcast(
            found, size, key_bytes // max(size, 1) + _BYTES_PER_MATCHED_ROW
        )

    def _screened(self, table_df: DataFrame, key: str) -> DataFrame:
        """Push the keys down to ``table_df`` as an IN filter when that is cheaper than scanning the key column.

        A short key list is always cheaper. A long one requires a proportionally large table and is applied only
        to its large files; small files from recent appends are scanned in full.
        """
        key_limit, unit_bytes = (
            get_size_setting(table_df.sparkSession, name)
            for name in (LISTED_KEYS_CONF, LISTED_BYTES_CONF)
        )
        if not key_limit or self.rows.schema[0].dataType != TEXT:
            return table_df
        if self.size <= key_limit:
            return table_df.where(self._lists(col(key)))
        min_table_bytes = self.size * unit_bytes // key_limit
        if (
            BUCKET_COLUMN not in table_df.columns
            or _get_total_file_bytes(table_df) < min_table_bytes
        ):
            return table_df
        is_large_file = col("_metadata.file_size") >= min_table_bytes // _FILES_PER_PLAN
        return table_df.where(is_large_file & self._lists(col(key))).union(
            table_df.where(~is_large_file)
        )

    @cached_property
    def _lists(self) -> Callable[[Column], Column]:
        """A builder for an IN predicate on the keys. They stay in the JVM, as ``isin`` makes one Py4J call per key.

        Spark passes keys to Parquet as decoded strings, which corrupts any that are not valid UTF-8. Such a key
        would never match, so the predicate is always true if one is present.
        """
        agg_row = self.rows.agg(
            collect_set("key"), count_if(~is_valid_utf8("key"))
        )._jdf.first()
        if agg_row.getLong(1):
            return lambda key: lit(True)
        return lambda key: Column(key._jc.isInCollection(agg_row.getList(0)))


def exclude_existing_keys(
    rows: DataFrame,
    key: str,
    table_df: DataFrame,
    lookup_keys: LookupKeys | None = None,
) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not already in ``table_df``. The input should be unique by ``key``."""
    lookup_keys = lookup_keys or LookupKeys.of(rows.select(key))
    existing_keys_df = lookup_keys.found_in(table_df, key).select(key).distinct()
    return rows.join(
        broadcast(existing_keys_df) if lookup_keys.is_small else existing_keys_df,
        key,
        "left_anti",
    )


def _get_total_file_bytes(table_df: DataFrame) -> int:
    """Return the total size in bytes of the files that Spark has listed for ``table_df``."""
    return int(
        str(table_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )


def _bucket(key: str, num_buckets: int) -> Column:
    return expr(f"int({num_buckets} + pmod(xxhash64(string({key})), {num_buckets}))")
