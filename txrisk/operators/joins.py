"""Salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from txrisk.schemas import TEXT
from txrisk.session import (
    BROADCAST_BYTES_CONF,
    HOT_KEY_ROWS_CONF,
    get_size_setting,
    get_shuffle_partitions,
)

_SALTS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_HASH_ENTRY = 32
_ROWS_PER_SALT = 100


@dataclass(frozen=True)
class HotKeys:
    """The most frequent string keys of a table, such as a payout account or a large merchant.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregate
    or a cache, which is the usual case here, so these keys are salted instead. The list affects only how
    a join is distributed across tasks, never its result.
    """

    values: tuple[str, ...] = ()
    salts: int = 1

    @classmethod
    def of(cls, df: DataFrame, *columns: str, size: int | None = None) -> HotKeys:
        """Detect hot keys in any of ``columns`` by sampling.

        The list scales with the number of shuffle partitions, so any omitted key holds less than a quarter
        of an average partition. Passing a ``size`` (row count) below the hot-key threshold skips the scan.
        """
        hot_key_threshold = get_size_setting(df.sparkSession, HOT_KEY_ROWS_CONF)
        if size is not None and size < hot_key_threshold:
            return cls()
        min_sample_count = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        hot_keys_df = (
            df.select(*columns)
            .sample(min_sample_count / hot_key_threshold, seed=0)
            .select(explode(array(*columns)).alias("key"))
            .groupBy("key")
            .count()
            .where(col("count") >= min_sample_count)
            .orderBy(desc("count"), "key")
        )
        num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        return cls(
            tuple(row.key for row in hot_keys_df.take(num_salts * len(columns))),
            num_salts,
        )

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        on: Sequence[str],
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting the hot keys of ``left_df`` across tasks.

        ``salt_by`` is a column of ``left_df`` that varies within a key. ``right_df`` should have few rows
        per hot key, because they are replicated once per salt.
        """
        salted_df = self.spread(left_df, on, salt_by)
        return salted_df.join(
            self.replicate(right_df, on), self.join_key(on), how
        ).drop("_salt")

    def pair(
        self, left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Run an inner join in which both sides may have many rows per hot key.

        ``right_df`` is replicated in proportion to ``left_df``, so the copies stay small relative to the result.
        """
        return (
            skew_aware_join(left_df, right_df, on)
            if self.values
            else left_df.join(right_df, list(on))
        )

    def join_key(self, on: Sequence[str]) -> list[str]:
        """Return the columns for joining the outputs of ``spread`` and ``replicate``."""
        return [*on, "_salt"] if self.values else list(on)

    def spread(
        self, df: DataFrame, on: Sequence[str], salt_by: Column | str
    ) -> DataFrame:
        """Assign a salt to each hot-key row by hashing ``salt_by``."""
        if not self.values:
            return df
        return df.withColumn(
            "_salt", pmod(xxhash64(salt_by), self._salts(df, on)).cast("int")
        )

    def replicate(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate each hot-key row once per salt."""
        if not self.values:
            return df
        return df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts(df, on) - 1))
        )

    def _salts(self, df: DataFrame, on: Sequence[str]) -> Column:
        is_hot = lit(True)
        for name in on:
            if df.schema[name].dataType == TEXT:
                is_hot &= col(name).isin(*self.values)
        return when(is_hot, self.salts).otherwise(1)


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join of ``left_df``, whose keys may be skewed, to ``right_df``.

    The most frequent keys are salted with a hash of the whole row, so any other key holds less than a quarter
    of an average partition. Matching ``right_df`` rows are replicated at most once per hundred ``left_df`` rows.
    Counting the keys takes an extra scan of ``left_df``, unless ``sizes`` provides a ``count`` per key.
    """
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(left_df.sparkSession)
    key_hash = xxhash64(*on)
    row_count = col("count")
    hot_keys_df = (
        (left_df.groupBy(*on).count() if sizes is None else sizes)
        .where(row_count > _ROWS_PER_SALT)
        .select(key_hash.alias("_key"), row_count)
        .orderBy(row_count.desc(), "_key")
        .limit(max_salts)
        .groupBy("_key")
        .agg(
            least(ceil(F.sum(row_count) / _ROWS_PER_SALT), lit(max_salts)).alias(
                "_salts"
            )
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys_df), key_hash == col("_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(
        left_df,
        when(num_salts > 1, pmod(xxhash64(*left_df.columns), num_salts)).otherwise(0),
    )
    replicated_df = add_salt(right_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame, row_count: int, row_bytes: int) -> bool:
    """Return whether ``df``, with ``row_count`` rows of up to ``row_bytes`` each, is within the broadcast limit."""
    return row_count * (row_bytes + _BYTES_PER_HASH_ENTRY) <= get_size_setting(
        df.sparkSession, BROADCAST_BYTES_CONF
    )
