"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector component is treated as a term. The index is split into shards of bounded size, and each shard
into blocks of consecutive documents. A block stores a forward index of its documents and the maximum and
minimum weight of every term, which give an upper bound on any query's score in that block. A query scans
blocks in descending order of upper bound and stops at the first whose bound is below its k-th best score.

Similar vectors are clustered into a *region* of shards, which has the same kind of bounds. Only the queries
are shuffled, never the index. Each query first searches one shard of its most promising region. The k-th
score found there is then used as a threshold, and only regions whose upper bound reaches it are searched.

Results are exact for any data. Pruning efficiency depends on how sparse or clustered the vectors are.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    transform,
    when,
)

from txrisk.functions.numbers import is_finite, total
from txrisk.llm.regions import Regions, to_padded_matrix
from txrisk.session import (
    bind_to_session,
    create_iteration_session,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing: documents per block, term weights per shard, and query weights or bounds per in-memory batch."""

    block_size: int = 16
    shard_weights: int = 2**20
    batch_weights: int = 2**19


class ShardBlocks(NamedTuple):
    """A shard's ``ids`` in block order, its per-block ``forward`` index, and per-block max and min term weights."""

    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardBlocks:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null or not finite."""
    is_valid = forall(vector, is_finite)
    return when(
        is_valid,
        transform(vector, lambda component: floor(component.cast("double") * scale)),
    )


@dataclass(frozen=True)
class BlockMaxIndex:
    """A vector index: serialized ``blocks`` in ``width`` partitions keyed by ``shard``, plus the shards' ``regions``."""

    shards: DataFrame
    width: int
    regions: Regions
    layout: IndexLayout

    @classmethod
    def build(
        cls, vectors: DataFrame, layout: IndexLayout = IndexLayout()
    ) -> BlockMaxIndex:
        """Build an index from the ``vec_id`` and integer ``vector`` columns.

        For both indexed vectors and queries, rows with a null id, vector or component are dropped, duplicate
        ids are deduplicated by keeping the greatest vector, and shorter vectors are zero-padded. Other columns
        are ignored, and an empty table on either side gives no results.
        """
        block_size = layout.block_size

        def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
            # Index vectors of very different lengths separately, so padding at most doubles the shard size.
            _, length_buckets = np.frexp(
                pc.list_value_length(rows["vector"]).to_numpy()
            )
            parts = [
                rows.filter(length_buckets == length_bucket)
                for length_bucket in np.unique(length_buckets)
            ]
            shard_blocks = [
                build_blocks(
                    part["vec_id"].to_numpy(),
                    to_padded_matrix(part["vector"]),
                    block_size,
                )
                for part in parts
            ]
            return pa.table(
                {
                    "shard": [key[0]] * len(shard_blocks),
                    "blocks": [blocks.to_bytes() for blocks in shard_blocks],
                }
            )

        vectors, metrics = materialize_with_metrics(
            _prepare_vectors(vectors), weights=total("weights")
        )
        regions, sharded_vectors = Regions.of(
            vectors, metrics["weights"], layout.shard_weights
        )
        # With adaptive execution disabled, the materialized index keeps its partitioning, so searches never shuffle it.
        spark = create_iteration_session(vectors.sparkSession, metrics["weights"])
        num_partitions = min(regions.shard_count, get_shuffle_partitions(spark))
        shards = (
            bind_to_session(spark, sharded_vectors)
            .groupBy("shard")
            .applyInArrow(build_shard, "shard int, blocks binary")
        )
        return cls(
            materialize(shards.repartition(num_partitions, "shard")),
            num_partitions,
            regions,
            layout,
        )

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Ties are broken by the smaller id, and scores are clamped to the range of a long.
        """

        def select_top_k(candidates: DataFrame) -> DataFrame:
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
            )
            return candidates.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            ).where(col("rank") <= k)

        queries = materialize(
            _prepare_vectors(queries).withColumn(
                "home", self.regions.most_promising_shard()
            )
        )
        first_pass_queries = queries.withColumns(
            {"shard": col("home"), "floor": lit(_INT64_INFO.min)}
        )
        first_pass_results = materialize(
            select_top_k(self._scan(first_pass_queries, k, skip_own_id))
        )
        thresholds = first_pass_results.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        second_pass_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "floor", coalesce("floor", lit(_INT64_INFO.min))
        )
        second_pass_queries = self.regions.at_shards_reaching(
            second_pass_queries, "floor"
        ).where("shard != home")
        return select_top_k(
            first_pass_results.drop("rank").union(
                self._scan(second_pass_queries, k, skip_own_id)
            )
        )

    def _scan(self, routed_queries: DataFrame, k: int, skip_own_id: bool) -> DataFrame:
        """Return each query's top matches in its assigned ``shard`` that score at least its ``floor``.

        A task holds only one shard in memory at a time.
        """
        batch_weights = self.layout.batch_weights

        def search_shard(
            int_blocks: ShardBlocks, float_blocks: ShardBlocks, queries: pa.RecordBatch
        ) -> Iterator[np.ndarray]:
            max_abs_weight = max(
                float_blocks.maxima.max(initial=0), -float_blocks.minima.min(initial=0)
            )
            num_terms = int_blocks.maxima.shape[1]
            for batch in pa.table(queries).to_batches(
                1 + batch_weights // max(num_terms, len(int_blocks.maxima))
            ):
                ids = batch["vec_id"].to_numpy()
                thresholds = batch["floor"].to_numpy()
                vectors = to_padded_matrix(batch["vector"], num_terms)
                # Doubles are much faster, and exact as long as every sum fits in 53 bits.
                fits_double = (
                    np.abs(vectors.astype(float)).sum(axis=1) * max_abs_weight < 2**52
                )
                for mask, blocks, dtype in (
                    (fits_double, float_blocks, float),
                    (~fits_double, int_blocks, object),
                ):
                    if mask.any():
                        skipped_ids = ids[mask] if skip_own_id else None
                        top_k, _ = search_top_k_in_blocks(
                            blocks,
                            vectors[mask].astype(dtype),
                            k,
                            thresholds[mask],
                            skipped_ids,
                        )
                        yield np.vstack([ids[mask][top_k[0]], top_k[1:]])

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_cache = {}
            for batch in batches:
                results = [np.empty((3, 0), dtype=np.int64)]
                for shard, start, size in zip(
                    *np.unique(batch["shard"], return_index=True, return_counts=True)
                ):
                    shard_cache = {shard: shard_cache.get(shard, [])}
                    serialized = batch["blocks"].slice(start, size).drop_null()
                    for int_blocks in map(
                        ShardBlocks.from_bytes, serialized.to_pylist()
                    ):
                        shard_cache[shard].append(
                            (
                                int_blocks,
                                ShardBlocks(
                                    int_blocks.ids,
                                    *[array.astype(float) for array in int_blocks[1:]],
                                ),
                            )
                        )
                    for blocks in shard_cache[shard]:
                        results += search_shard(
                            *blocks,
                            batch.slice(
                                start + len(serialized), size - len(serialized)
                            ),
                        )
                yield pa.record_batch(
                    dict(
                        zip(
                            ("query_id", "vec_id", "score"),
                            np.concatenate(results, axis=1),
                        )
                    )
                )

        routed_queries = routed_queries.select(
            "shard", "vec_id", "vector", "floor"
        ).repartition(self.width, "shard")
        combined = self.shards.unionByName(
            routed_queries, allowMissingColumns=True
        ).repartition(self.width, "shard")
        blocks_first = combined.sortWithinPartitions("shard", isnull("blocks"))
        return blocks_first.mapInArrow(
            scan_partition, "query_id long, vec_id long, score long"
        )


def build_blocks(ids: np.ndarray, weights: np.ndarray, block_size: int) -> ShardBlocks:
    """Reorder documents so similar ones are adjacent, which tightens the bounds, and split them into blocks."""
    leaves, stack = [], [np.argsort(ids)]
    while stack:
        rows = stack.pop()
        if len(rows) <= block_size or not weights.shape[1]:
            leaves.append(rows)
            continue
        rows = rows[
            np.argsort(weights[rows, weights[rows].var(axis=0).argmax()], kind="stable")
        ]
        split_index = block_size * math.ceil(len(rows) / block_size / 2)
        stack += [rows[split_index:], rows[:split_index]]
    order = np.concatenate(leaves)

    min_dtype = np.min_scalar_type(
        min(int(weights.min(initial=0)), ~int(weights.max(initial=0)))
    )
    padded_order = np.pad(order, (0, -len(order) % block_size), mode="edge")
    forward_index = weights[padded_order.reshape(-1, block_size)].astype(min_dtype)
    return ShardBlocks(
        ids[order], forward_index, forward_index.max(axis=1), forward_index.min(axis=1)
    )


def search_top_k_in_blocks(
    blocks: ShardBlocks,
    queries: np.ndarray,
    k: int,
    thresholds: np.ndarray,
    skipped_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` documents at or above its threshold, and the number of (query, block) pairs scored.

    The result array has three rows: query index, document id and score. Each query scans its blocks in
    batches that double in size, and updates its threshold to the k-th score after each batch. A block whose
    upper bound equals the threshold is still scanned, because it may contain a tie with a smaller id.
    """
    upper_bounds = _clip_to_int64(
        np.maximum(queries, 0) @ blocks.maxima.T
        + np.minimum(queries, 0) @ blocks.minima.T
    )
    block_order = np.argsort(~upper_bounds)
    block_size = blocks.forward.shape[1]
    upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)
    thresholds = thresholds.copy()
    top_k = np.empty((3, 0), dtype=np.int64)
    tie_break_ids = np.full(len(queries), _INT64_INFO.max)
    start = 0
    num_scored = 0
    while (
        needs_scoring := upper_bounds[:, start : 2 * start + 1] >= thresholds[:, None]
    ).any():
        query_idx, offsets = np.nonzero(needs_scoring)
        query_idx, block_idx, scores = _score_visited_blocks(
            blocks, queries, query_idx, block_order[query_idx, start + offsets]
        )
        start = 2 * start + 1
        num_scored = num_scored + len(block_idx)

        pair_idx, slot = np.nonzero(scores >= thresholds[query_idx, None])
        hit_query_idx = query_idx[pair_idx]
        rows = block_idx[pair_idx] * block_size + slot
        scores = scores[pair_idx, slot]
        ids = blocks.ids.take(rows, mode="clip")
        is_candidate = (rows < len(blocks.ids)) & (
            (scores > thresholds[hit_query_idx]) | (ids <= tie_break_ids[hit_query_idx])
        )
        if skipped_ids is not None:
            is_candidate &= ids != skipped_ids[hit_query_idx]
        top_k = np.c_[top_k, np.stack([hit_query_idx, ids, scores])[:, is_candidate]]
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        kth_query_idx, kth_ids, kth_scores = top_k[:, ranks == k - 1]
        top_k, tie_break_ids[kth_query_idx], thresholds[kth_query_idx] = (
            top_k[:, ranks < k],
            kth_ids,
            kth_scores,
        )
    return top_k, num_scored


def _score_visited_blocks(
    blocks: ShardBlocks,
    queries: np.ndarray,
    query_idx: np.ndarray,
    block_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, block) pairs sorted by block, with their scores. Each block's forward index is read once."""
    order = np.argsort(block_idx)
    query_idx = query_idx[order]
    block_idx = block_idx[order]
    group_starts = np.flatnonzero(np.diff(block_idx, prepend=-1)).tolist()
    scores = np.empty((len(query_idx), blocks.forward.shape[1]), dtype=queries.dtype)
    for group in map(slice, group_starts, [*group_starts[1:], None]):
        scores[group] = (
            queries.take(query_idx[group], axis=0)
            @ blocks.forward[block_idx[group.start]].T
        )
    return query_idx, block_idx, _clip_to_int64(scores)


def _clip_to_int64(sums: np.ndarray) -> np.ndarray:
    return (
        np.clip(sums, _INT64_INFO.min, _INT64_INFO.max)
        if sums.dtype == object
        else sums
    ).astype(np.int64)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with nulls, deduplicate by ``vec_id``, and add the vector length (at least 1) as ``weights``."""
    valid_vectors = vectors.where(isnotnull("vec_id") & forall("vector", isnotnull))
    valid_vectors = valid_vectors.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(F.max(col("vector").cast("array<long>")).alias("vector"))
    return valid_vectors.withColumn("weights", greatest(F.size("vector"), lit(1)))
