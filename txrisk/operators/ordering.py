"""Skew-resistant window operations that avoid sending a large group, or a whole table, to one task.

Spark evaluates each window partition in a single task, which fails when one sender holds a third of
all rows or when there is no partition key at all. The rows are therefore first range-partitioned into
*slices*: ranges of ``(key, order)`` between sampled split points. Windows run per ``(key, slice)``, and
the state a slice needs from earlier slices is carried over separately. Only keys that span a split point
carry state over, so its size is bounded by the number of split points. A key that does not fill a whole
slice is not split.

``order`` must be unique within a key, and keys must not be null. The input is read three times (for
sampling, carry-over and the window itself), so materialize it first if it is expensive to compute. Pass
``longest`` if an upper bound on rows per key is known; if it fits in one slice, the input is read once.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.functions.times import JSON_TIMESTAMP_OPTIONS
from txrisk.session import (
    SLICE_ROWS_CONF,
    cached,
    create_single_row_df,
    get_size_setting,
    get_shuffle_partitions,
)

MAX_SPLIT_POINTS = 50_000
_SPLIT_POINTS_PER_PARTITION = 32
_SAMPLES_PER_SPLIT_POINT = 16


def with_running_totals(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **sums: Column
) -> DataFrame:
    """Add a per-key running sum, including the current row, for each named non-null expression."""
    return _with_running_aggregates(df, key, order, sums, {}, last_row=0)


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column],
    maxima: dict[str, Column],
) -> DataFrame:
    """Add per-key running ``sums`` and ``maxima``, excluding the current row (0 and null for the first row)."""
    return _with_running_aggregates(df, key, order, sums, maxima, last_row=-1)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    key: Sequence[str] = (),
    longest: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or per key."""
    return _with_running_aggregates(
        df, key, order, {name: lit(1)}, {}, last_row=0, longest=longest
    )


def with_trailing_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    size: int,
    inputs: Sequence[str],
    longest: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add rolling aggregates of the ``inputs`` columns over the ``size`` preceding rows of the same key."""
    sliced_df, is_split = _assign_slices(df, key, order, longest)
    slice_window = Window.partitionBy(*key, "_slice")
    combined_df = sliced_df.withColumn("_borrowed", lit(False))
    if is_split:
        # A slice may hold only one row, so replicate its last rows to the next ``size`` slices.
        descending_window = slice_window.orderBy(*map(desc, order))
        overlap_df = (
            sliced_df.where("_continues")
            .withColumn("_age", F.row_number().over(descending_window))
            .where(col("_age") <= size)
            .select(
                *key,
                *order,
                *inputs,
                explode(sequence(col("_slice") + 1, col("_slice") + size)).alias(
                    "_slice"
                ),
                lit(True).alias("_borrowed"),
            )
        )
        combined_df = combined_df.unionByName(overlap_df, allowMissingColumns=True)
    trailing_window = slice_window.orderBy(*order).rowsBetween(-size, -1)
    return (
        combined_df.withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in aggregates.items()
            }
        )
        .where(~col("_borrowed"))
        .select(*df.columns, *aggregates)
    )


def with_lag_and_lead(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the lag (``previous``) and lead (``next``) of the first ``order`` column, null at key boundaries."""
    sliced_df, is_split = _assign_slices(df, key, order, None)
    slice_key = [*key, "_slice"]
    value_column = order[0]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    result_df = sliced_df.withColumns(
        {
            "previous": lag(value_column).over(slice_window),
            "next": lead(value_column).over(slice_window),
        }
    )
    if is_split:
        # Each split point contributes at most one key and two slices, which bounds both broadcasts.
        split_keys_df = sliced_df.where("_continues").select(*key).distinct()
        key_window = Window.partitionBy(*key).orderBy("_slice")
        boundary_columns = alias_columns(
            _previous=lag(F.max(value_column)).over(key_window),
            _next=lead(F.min(value_column)).over(key_window),
        )
        boundaries_df = (
            sliced_df.join(broadcast(split_keys_df), list(key), "left_semi")
            .groupBy(*slice_key)
            .agg(*boundary_columns)
        )
        result_df = result_df.join(broadcast(boundaries_df), slice_key, "left")
        result_df = result_df.withColumns(
            {name: coalesce(name, f"_{name}") for name in ("previous", "next")}
        )
    return result_df.select(*df.columns, "previous", "next")


def top_n_with_rank(
    df: DataFrame, limit: int, order: Sequence[Column | str], rank: str
) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``rank`` column. Only these rows are ranked in a single task."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias(rank), "*")


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each key.

    Spark pushes a rank limit of up to 1,000 below the shuffle, so each task shuffles at most
    ``limit`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .where(col("_position") <= limit)
        .drop("_position")
    )


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, using partial aggregation before the shuffle."""
    non_key_struct = struct(*[name for name in df.columns if name not in key])
    return (
        df.groupBy(*key)
        .agg(min_by(non_key_struct, order).alias("_first"))
        .select(*key, "_first.*")
    )


def _with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column],
    maxima: dict[str, Column],
    last_row: int,
    longest: int | None = None,
) -> DataFrame:
    sliced_df, is_split = _assign_slices(
        df.withColumns(sums | maxima), key, order, longest
    )
    slice_key = [*key, "_slice"]
    aggregates = {
        name: (F.sum if name in sums else F.max)(name) for name in sums | maxima
    }
    running_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    totals_df = sliced_df.withColumns(
        {name: aggregate.over(running_window) for name, aggregate in aggregates.items()}
    )
    totals_df = totals_df.withColumns({name: zeroifnull(name) for name in sums})
    if is_split:
        key_window = Window.partitionBy(*key).orderBy("_slice")
        carryover = struct(
            *[
                aggregate.over(key_window).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
        carryover_df = (
            sliced_df.where("_continues")
            .groupBy(*slice_key)
            .agg(*alias_columns(**aggregates))
            .select(
                *key, (col("_slice") + 1).alias("_slice"), carryover.alias("_before")
            )
        )
        # At most one row per split point, so at most MAX_SPLIT_POINTS rows are broadcast.
        totals_df = totals_df.join(
            broadcast(carryover_df), slice_key, "left"
        ).withColumns(
            {name: col(name) + zeroifnull(col("_before")[name]) for name in sums}
            | {name: greatest(name, col("_before")[name]) for name in maxima}
        )
    return totals_df.select(*dict.fromkeys([*df.columns, *aggregates]))


def _assign_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[str], longest: int | None
) -> tuple[DataFrame, bool]:
    """Add ``_slice`` and, if split, ``_continues`` (the key extends into the next slice). Return ``(df, is_split)``."""
    sliced_df = df.withColumn("_slice", lit(0))
    slice_index = col("_slice")
    if longest is not None and longest <= get_size_setting(
        df.sparkSession, SLICE_ROWS_CONF
    ):
        return sliced_df, False
    sort_key = struct(*key, *order)
    positions = df.select(sort_key.alias("cut"))
    split_points = _filter_hot_key_split_points(_sample_cuts(positions), key)
    point_type = positions.schema["cut"].dataType
    if not split_points:
        return sliced_df, False

    # Binary search, unrolled so that Spark can compile it. Each step adds one bit of the slice index.
    sliced_df = sliced_df.withColumn("_place", sort_key)
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints = _split_points_literal(
            split_points[2**bit - 1 :: 2 ** (bit + 1)], point_type
        )
        in_upper_half = when(get(midpoints, slice_index) <= col("_place"), 1).otherwise(
            0
        )
        sliced_df = sliced_df.withColumn("_slice", 2 * slice_index + in_upper_half)
    next_split_point = get(_split_points_literal(split_points, point_type), slice_index)
    key_continues = slice_index < len(split_points)
    for name in key:
        key_continues &= next_split_point[name] == col(name)
    # The generator stops the optimizer from inlining the whole search into downstream filters.
    return (
        sliced_df.select(
            *df.columns,
            explode_variants([{"_slice": slice_index, "_continues": key_continues}]),
        ),
        True,
    )


def _filter_hot_key_split_points(
    split_points: list[str], key: Sequence[str]
) -> list[str]:
    """Keep split points whose key occurs more than once. Other keys are under two slices long and need no split."""
    if not key:
        return split_points
    key_values = [
        repr([json.loads(point).get(name) for name in key]) for point in split_points
    ]
    key_counts = Counter(key_values)
    return [
        point
        for point, key_value in zip(split_points, key_values)
        if key_counts[key_value] > 1
    ]


def _split_points_literal(split_points: Sequence[str], point_type: DataType) -> Column:
    return from_json(
        lit(f"[{','.join(split_points)}]"),
        ArrayType(point_type),
        JSON_TIMESTAMP_OPTIONS,
    )


def _sample_cuts(positions: DataFrame) -> list[str]:
    """Sample sorted split points as JSON strings: a few per shuffle partition, or none if the input is small.

    Positions are oversampled by hash and then downsampled at even intervals. The raw, unevenly spaced
    sample is used only when each partition gets many slices anyway.
    """
    spark = positions.sparkSession
    slice_rows = get_size_setting(spark, SLICE_ROWS_CONF)
    max_samples = min(
        MAX_SPLIT_POINTS, _SPLIT_POINTS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    sample_hash = col("draw")
    stride = math.ceil(slice_rows / _SAMPLES_PER_SPLIT_POINT)
    candidates_df = positions.select(
        xxhash64("cut").alias("draw"),
        to_json("cut", JSON_TIMESTAMP_OPTIONS).alias("cut"),
    )
    candidates_df = candidates_df.where(sample_hash % stride == 0)
    sampled_rows = candidates_df.take(max_samples + 1)
    if len(sampled_rows) > max_samples:
        with cached(candidates_df):
            stride *= math.ceil(2 * candidates_df.count() / max_samples)
            sampled_rows = (
                candidates_df.where(sample_hash % stride == 0)
                .orderBy(sample_hash)
                .take(max_samples)
            )
    distinct_points = list({row.cut for row in sampled_rows})
    step = max(slice_rows // stride, 1)
    if len(distinct_points) <= step:
        return []
    sorted_points = sort_array(
        _split_points_literal(distinct_points, positions.schema["cut"].dataType)
    )
    return create_single_row_df(
        spark,
        transform(sorted_points, lambda point: to_json(point, JSON_TIMESTAMP_OPTIONS)),
    ).first()[0][step::step]
