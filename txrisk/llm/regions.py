"""Clustering of integer vectors into regions, with a per-region upper bound on any query's score.

Cluster centres are selected from a bounded sample. The selection affects only how tight the bounds are, since
they are computed over all vectors. A large region, such as one with many duplicates, is split into many shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, pmod, sequence, xxhash64

from txrisk.llm.domains import array_literal
from txrisk.llm.rows import bottom_k_sample, uniform

# These limit the data collected to the driver and sent to tasks. Terms past LEADING_TERMS share one min/max pair.
MAX_REGIONS = 1024
LEADING_TERMS = 256
_SAMPLES_PER_REGION = 16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Regions:
    """Per-region shard offsets (``first_shard``, with a final end offset) and max and min weights per term."""

    first_shard: list[int]
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(
        cls, vectors: DataFrame, total_weights: int, weights_per_shard: int
    ) -> tuple[Regions, DataFrame]:
        """Cluster ``vectors``, which hold ``total_weights`` entries. Return the regions and the vectors with ``shard``."""
        target_regions = min(
            max(math.ceil(total_weights / weights_per_shard), 1), MAX_REGIONS
        )
        truncated = vectors.select(
            "vec_id", F.slice("vector", 1, LEADING_TERMS).alias("vector")
        )
        sample = bottom_k_sample(
            truncated, target_regions * _SAMPLES_PER_REGION, uniform(0, "vec_id")
        ).toArrow()["vector"]
        centres = _select_farthest_first_centres(
            to_padded_matrix(sample).astype(float), target_regions
        )

        def find_nearest_centre(batch: pa.Array) -> pa.Array:
            similarity = 2 * to_padded_matrix(batch, centres.shape[1]) @ centres.T - (
                centres**2
            ).sum(axis=1)
            return pa.array(similarity.argmax(axis=1), pa.int32())

        def compute_region_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            running_max = np.full((len(centres), 2 * (LEADING_TERMS + 1)), -np.inf)
            sizes = np.zeros(len(centres))
            for batch in batches:
                regions, (weights, tail, tail_rows) = find_nearest_centre(
                    batch["vector"]
                ).to_numpy(), _split_leading_weights(batch["vector"])
                signed = np.c_[weights, -weights]
                np.maximum.at(
                    signed,
                    (tail_rows[:, None], [LEADING_TERMS, -1]),
                    np.c_[tail, -tail],
                )
                for region in np.unique(regions):
                    running_max[region] = np.maximum(
                        running_max[region], signed[regions == region].max(axis=0)
                    )
                sizes += np.bincount(regions, batch["weights"].to_numpy(), len(centres))
            regions, terms = np.nonzero(np.isfinite(running_max))
            columns = {
                "region": regions,
                "term": terms,
                "weight": running_max[regions, terms],
                "size": sizes[regions],
            }
            yield pa.record_batch(columns)

        partial_stats = vectors.mapInArrow(
            compute_region_stats, "region long, term long, weight double, size double"
        )
        merged_stats = (
            partial_stats.groupBy("region", "term")
            .agg(F.max("weight"), F.sum("size"))
            .toArrow()
        )
        regions, terms, *values = map(np.asarray, merged_stats)
        stats = np.zeros((2, len(centres), 2 * (LEADING_TERMS + 1)))
        stats[:, regions, terms] = values
        (maxima, negated_minima), sizes = np.hsplit(stats[0], 2), stats[1, :, 0]
        shard_counts = np.maximum(np.ceil(sizes / weights_per_shard), 1).astype(int)
        fitted = cls([0, *np.cumsum(shard_counts).tolist()], maxima, -negated_minima)
        return fitted, vectors.withColumn(
            "shard", fitted._a_shard_of(arrow_udf(find_nearest_centre, "int")("vector"))
        )

    @property
    def shard_count(self) -> int:
        return self.first_shard[-1]

    def bounds(self, queries: pa.Array) -> np.ndarray:
        """Return an upper bound on the score for each query and region, with a margin for rounding error."""
        weights, tail, tail_rows = _split_leading_weights(queries)
        positive = np.maximum(weights, 0)
        negative = np.minimum(weights, 0)
        for part, sign_mask in ((positive, tail > 0), (negative, tail < 0)):
            part[:, -1] = np.bincount(tail_rows, tail * sign_mask, len(weights))
        margin = _ROUNDING_TOLERANCE * (
            positive @ np.abs(self.maxima).T - negative @ np.abs(self.minima).T
        )
        return np.maximum(
            positive @ self.maxima.T + negative @ self.minima.T + margin,
            np.iinfo(np.int64).min,
        )

    def most_promising_shard(self) -> Column:
        """Return one shard of the region with the highest upper bound for each row's ``vector``."""

        @arrow_udf("int")
        def find_best_region(queries: pa.Array) -> pa.Array:
            return pa.array(self.bounds(queries).argmax(axis=1), pa.int32())

        return self._a_shard_of(find_best_region("vector"))

    def at_shards_reaching(self, queries: DataFrame, threshold_col: str) -> DataFrame:
        """Explode each query to one row per ``shard`` of the regions whose bound is at least ``threshold_col``."""

        @arrow_udf("array<int>")
        def find_candidate_regions(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            rows, regions = np.nonzero(
                self.bounds(vectors) >= thresholds.to_numpy()[:, None]
            )
            offsets = np.searchsorted(rows, np.arange(len(vectors) + 1))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), regions.astype(np.int32)
            )

        shard_offsets = array_literal(self.first_shard, "int")
        region = col("region")
        queries = queries.withColumn(
            "region", explode(find_candidate_regions("vector", threshold_col))
        )
        return queries.withColumn(
            "shard",
            explode(sequence(shard_offsets[region], shard_offsets[region + 1] - 1)),
        )

    def _a_shard_of(self, region: Column) -> Column:
        shard_offsets = array_literal(self.first_shard, "int")
        return (
            shard_offsets[region]
            + pmod(
                xxhash64("vec_id"), shard_offsets[region + 1] - shard_offsets[region]
            )
        ).cast("int")


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, num_terms: int | None = None
) -> np.ndarray:
    """Convert vectors to a matrix, zero-padded or truncated to ``num_terms`` columns (default: the longest vector)."""
    if num_terms is not None:
        vectors = pc.list_slice(vectors, 0, max(num_terms, 1))
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=num_terms or 0)), dtype=np.int64
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix[:, :num_terms]


def _split_leading_weights(
    vectors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leading weights with a zero column appended, the flattened tail weights, and their row indices."""
    tail = pc.list_slice(vectors, LEADING_TERMS)
    leading = np.c_[to_padded_matrix(vectors, LEADING_TERMS), np.zeros(len(vectors))]
    return (
        leading,
        np.asarray(pc.list_flatten(tail), dtype=float),
        np.asarray(pc.list_parent_indices(tail)),
    )


def _select_farthest_first_centres(sample: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` distinct centres by farthest-first traversal (Gonzalez, 1985)."""
    if not len(sample):
        return np.zeros((1, 0))
    centre_indices = []
    distances = np.full(len(sample), np.inf)
    while len(centre_indices) < max_centres and distances.max() > 0:
        centre_indices.append(distances.argmax())
        distances = np.minimum(
            distances, ((sample - sample[centre_indices[-1]]) ** 2).sum(axis=1)
        )
    return sample[centre_indices]
