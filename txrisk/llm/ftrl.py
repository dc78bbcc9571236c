"""Logistic regression on hashed text features, trained with FTRL-Proximal (McMahan et al., 2013).

In each epoch, every shard of the training data starts from the global model and runs online updates, one example
at a time. The shard models are then averaged, weighted by the squared gradient each accumulated for the feature.
Shard assignment depends only on the data, so the model is independent of the cluster configuration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from txrisk.functions.numbers import total
from txrisk.llm.rows import sanitize_text
from txrisk.llm.words import with_arrow_batch_limit, iter_chunk_slices

# Fixes the model size, which bounds the amount of data collected or broadcast.
NUM_BUCKETS = 2**18
_SHARD_BYTES = 8 * 1024 * 1024
_BYTES_PER_EXAMPLE = 1024


class SparseFeatures(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with one row per text and one column per hash bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


Featurizer = Callable[[pa.Array], list[SparseFeatures]]


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(n))``; ``passes`` is per shard and epoch."""

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3
    passes: int = 3
    seed: int = 42

    def inertia(self, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the inverse learning rate plus the L2 penalty, given the sum of squared gradients."""
        return (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2

    def weights(self, leader: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights from ``leader``, FTRL's ``z`` accumulator. A weight is exactly 0 unless ``|z| > l1``."""
        return (
            -np.sign(leader)
            * np.maximum(np.abs(leader) - self.l1, 0)
            / self.inertia(grad_sq_sum)
        )


@dataclass(frozen=True)
class LinearClassifier:
    featurize: Featurizer
    weights: np.ndarray

    def transform(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        score: str = "score",
        predicted: str = "predicted",
    ) -> DataFrame:
        """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 when ``score >= threshold``.

        Existing columns with these names are overwritten; pass other names to keep them. Only the text column is
        read, and no shuffle is needed. Each text is processed in full, using memory proportional to its length.
        Null text is scored as an empty string, and an empty input returns an empty DataFrame.
        """
        scored_df = with_arrow_batch_limit(docs).withColumn(score, self.score(docs))
        return scored_df.withColumn(predicted, (col(score) >= threshold).cast("int"))

    def score(self, docs: DataFrame) -> Column:
        """Return the probability of label 1 for each text in ``docs``, computed with a sparse dot product."""
        featurize = self.featurize
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                for rows, buckets, values in featurize(texts[chunk]):
                    margins[chunk] += np.bincount(
                        rows,
                        broadcast_weights.value[buckets] * values,
                        len(margins[chunk]),
                    )
            return pa.array(_sigmoid(margins))

        return predict_probability(sanitize_text())


def build_hashed_features(rows: np.ndarray, hashes: np.ndarray) -> SparseFeatures:
    """Build a feature group from each occurrence's row and hash: square-root frequencies, L2-normalised per row."""
    flat_indices, counts = np.unique(
        rows.astype(np.int64) * NUM_BUCKETS + (hashes % NUM_BUCKETS).view(np.int64),
        return_counts=True,
    )
    row_indices, buckets = np.divmod(flat_indices, NUM_BUCKETS)
    return SparseFeatures(
        row_indices, buckets, np.sqrt(counts / np.bincount(rows)[row_indices])
    )


def fit_classifier(
    examples: DataFrame, featurize: Featurizer, settings: FtrlSettings
) -> LinearClassifier:
    """Train on non-null ``text`` and ``label`` (a probability) columns. With no examples, every score is 0.5."""
    examples = with_arrow_batch_limit(examples)
    estimated_bytes = examples.agg(
        total(octet_length("text") + _BYTES_PER_EXAMPLE)
    ).first()[0]
    num_shards = max(1, math.ceil(estimated_bytes / _SHARD_BYTES))
    sharded = examples.select(
        "text", "label", xxhash64(lit(settings.seed), *examples.columns).alias("draw")
    )
    sharded = sharded.withColumn("shard", pmod("draw", lit(num_shards))).groupBy(
        "shard"
    )
    weights = np.zeros(NUM_BUCKETS)
    grad_sq_sum = np.zeros(NUM_BUCKETS)
    for _ in range(settings.epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(
            (weights, grad_sq_sum)
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            rows = list(
                zip(
                    _iter_sparse_rows(shard["text"].combine_chunks(), featurize),
                    shard["label"].to_pylist(),
                )
            )
            shard_weights, shard_grad_sq = train_online(
                rows * settings.passes, *broadcast_state.value, settings
            )
            updated_buckets = np.flatnonzero(shard_grad_sq > broadcast_state.value[1])
            return pa.table(
                {
                    "bucket": updated_buckets,
                    "weight": shard_weights[updated_buckets],
                    "seen": (shard_grad_sq - broadcast_state.value[1])[updated_buckets],
                }
            )

        updates_df = sharded.applyInArrow(
            train_shard, "bucket long, weight double, seen double"
        )
        averaged_df = updates_df.groupBy("bucket").agg(
            F.sum(col("weight") * col("seen")) / F.sum("seen"), F.sum("seen")
        )
        buckets, avg_weights, grad_sq_delta = (
            column.to_numpy() for column in averaged_df.toArrow().columns
        )
        weights[buckets], grad_sq_sum[buckets] = (
            avg_weights,
            grad_sq_sum[buckets] + grad_sq_delta,
        )
        broadcast_state.destroy()
    return LinearClassifier(featurize, weights)


def train_online(
    examples: list[tuple[tuple[np.ndarray, np.ndarray], float]],
    weights: np.ndarray,
    grad_sq_sum: np.ndarray,
    settings: FtrlSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one update per ``((buckets, values), label)`` and return the weights and sums of squared gradients."""
    z = -weights * settings.inertia(grad_sq_sum) - np.sign(weights) * settings.l1
    grad_sq_sum = grad_sq_sum.copy()
    for (buckets, values), label in examples:
        old_grad_sq = grad_sq_sum[buckets]
        active_weights = settings.weights(z[buckets], old_grad_sq)
        gradient = (_sigmoid((active_weights * values).sum()) - label) * values
        grad_sq_sum[buckets] = new_grad_sq = old_grad_sq + gradient**2
        z[buckets] += (
            gradient
            - (np.sqrt(new_grad_sq) - np.sqrt(old_grad_sq))
            / settings.alpha
            * active_weights
        )
    return settings.weights(z, grad_sq_sum), grad_sq_sum


def _iter_sparse_rows(
    texts: pa.Array, featurize: Featurizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct buckets of each text and their summed values."""
    for chunk in iter_chunk_slices(texts):
        rows, buckets, values = map(np.concatenate, zip(*featurize(texts[chunk])))
        flat_indices, inverse = np.unique(
            rows * NUM_BUCKETS + buckets, return_inverse=True
        )
        row_offsets = np.searchsorted(
            flat_indices, np.arange(1, chunk.stop - chunk.start) * NUM_BUCKETS
        )
        yield from zip(
            np.split(flat_indices % NUM_BUCKETS, row_offsets),
            np.split(np.bincount(inverse, values), row_offsets),
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
