"""PCA whitening of embeddings: centre them, project onto the principal components and scale to unit variance.

The mean and covariance are computed as distributed aggregates. The components are computed with the FEAST
eigensolver, using one task per spectral interval. Only the covariance matrix, whose size depends solely on the
vector dimension, is ever collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    forall,
    lit,
    posexplode,
    when,
)

from txrisk.functions.numbers import is_finite
from txrisk.llm.feast import compute_eigenpairs, find_top_intervals
from txrisk.llm.saved import load_model_parts, save_model_parts


@dataclass(frozen=True)
class WhiteningSettings:
    """Settings for fitting a :class:`Whitener`.

    The top ``components`` are computed ``per_interval`` at a time, with ``nodes`` shifted solves per iteration.
    Shorter vectors are padded to the longest length with ``padding``. Vectors longer than ``max_dimensions`` are
    rejected, which caps the covariance matrix at 128 MB.
    """

    components: int = 32
    per_interval: int = 8
    nodes: int = 8
    padding: float = 0
    max_dimensions: int = 4096


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening model.

    ``count``, ``sums`` and the total ``variance`` summarize the training vectors; ``eigenvalues`` and
    ``components`` are the leading eigenpairs of their covariance matrix.
    """

    count: int
    sums: list
    variance: float
    eigenvalues: np.ndarray
    components: np.ndarray
    padding: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_col: str = "vector",
        settings: WhiteningSettings = WhiteningSettings(),
    ) -> Whitener:
        """Fit on all vectors that pass :func:`is_finite_vector`, without deduplicating them.

        Uses the population covariance (divisor n), centring the vectors before multiplying. Integer sums are exact.
        Zero-variance directions cannot be whitened, so rank-deficient data can yield fewer components than
        requested, and an empty table or a single point yields none. Repeated eigenvalues get an arbitrary
        orthonormal basis of their eigenspace.
        """
        vectors_df = df.where(is_finite_vector(input_col)).select(
            col(input_col).alias("vector")
        )
        count, sums = _compute_count_and_sums(vectors_df, settings)
        covariance = _compute_covariance(
            vectors_df, np.array([value / count for value in sums]), settings.padding
        )
        eigenvalues, components = _compute_principal_components(
            df.sparkSession, covariance, settings
        )
        return cls(
            count,
            sums,
            float(np.trace(covariance)),
            eigenvalues,
            components,
            settings.padding,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later vectors, such as queries, get the same transform."""
        save_model_parts(spark, path, "whitener", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitener:
        return cls(**load_model_parts(spark, path, "whitener"))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.variance

    def transform(
        self, df: DataFrame, input_col: str = "vector", output_col: str = "whitened"
    ) -> DataFrame:
        """Add the whitened vectors as ``output_col``, replacing any existing column of that name.

        The output is null for null or non-finite vectors. Elements beyond the fitted dimension are ignored.
        """
        mean = np.array([value / self.count for value in self.sums])
        projection_bc = df.sparkSession.sparkContext.broadcast(
            self.components.T / np.sqrt(self.eigenvalues)
        )
        padding = self.padding

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            with np.errstate(invalid="ignore"):
                return _to_list_array(
                    (_to_matrix(vectors, len(mean), padding) - mean)
                    @ projection_bc.value
                )

        return df.withColumn(
            output_col, when(is_finite_vector(input_col), whiten(input_col))
        )

    def identity_error(self, df: DataFrame, input_col: str = "vector") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        whitened_df = self.transform(
            df.select(input_col).where(is_finite_vector(input_col)), input_col, "vector"
        ).select("vector")
        covariance = _compute_covariance(
            whitened_df, np.zeros(len(self.eigenvalues)), 0
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its elements are finite."""
    return forall(vector, lambda x: is_finite(x.cast("double"))).eqNullSafe(True)


def _compute_count_and_sums(
    vectors_df: DataFrame, settings: WhiteningSettings
) -> tuple[int, list]:
    # Prepend a dummy element so that position 0 counts every vector, including empty ones.
    elements_df = vectors_df.select(
        posexplode(concat(array(lit(0)), "vector")).alias("place", "entry")
    )
    totals = (
        elements_df.groupBy("place").agg(F.count("*"), F.sum("entry")).orderBy("place")
    )
    if (
        len(totals := totals.take(settings.max_dimensions + 2))
        > settings.max_dimensions + 1
    ):
        raise ValueError(f"Some vectors have over {settings.max_dimensions} dimensions")
    count = totals[0][1] if totals else 0
    return count, [
        value + (count - num_present) * settings.padding
        for _, num_present, value in totals[1:]
    ]


def _compute_covariance(
    vectors_df: DataFrame, mean: np.ndarray, padding: float
) -> np.ndarray:
    """Compute the covariance matrix by summing per-partition Gram matrices of the centred vectors.

    ``mean`` may contain rounding error. An appended column of ones accumulates the row count and the residual
    mean, which is used to correct for that error.
    """
    size = len(mean) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            centred = np.c_[
                _to_matrix(batch["vector"], size - 1, padding) - mean,
                np.ones(len(batch)),
            ]
            gram += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.flat[flat_indices]}
        )

    gram_table = (
        vectors_df.mapInArrow(compute_partial_gram, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    gram = np.zeros((size, size))
    gram.flat[gram_table[0].to_numpy()] = gram_table[1].to_numpy()
    if not np.isfinite(gram).all():
        raise OverflowError(
            "The vectors are too large to be squared in double precision"
        )
    moments = (gram + np.triu(gram, 1).T) / max(gram[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _compute_principal_components(
    spark: SparkSession, covariance: np.ndarray, settings: WhiteningSettings
) -> tuple[np.ndarray, np.ndarray]:
    intervals = find_top_intervals(
        covariance, settings.components, settings.per_interval
    )
    if not intervals:
        return np.empty(0), np.empty((0, len(covariance)))
    covariance_bc = spark.sparkContext.broadcast(covariance)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval in (
            intervals[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            eigenvalues, eigenvectors = compute_eigenpairs(
                covariance_bc.value, interval, settings.nodes
            )
            ranks = interval.above + np.arange(interval.size)
            yield pa.record_batch(
                {
                    "rank": ranks,
                    "value": eigenvalues,
                    "component": _to_list_array(eigenvectors),
                }
            )

    interval_ids_df = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = interval_ids_df.mapInArrow(
        solve_intervals, "rank long, value double, component array<double>"
    )
    eigenpairs = (
        eigenpairs.where(col("rank") < settings.components).toArrow().sort_by("rank")
    )
    covariance_bc.destroy()
    return eigenpairs["value"].to_numpy(), _to_matrix(
        eigenpairs["component"].combine_chunks(), len(covariance), 0
    )


def _to_matrix(vectors: pa.Array, dimensions: int, padding: float) -> np.ndarray:
    vectors = pc.list_slice(vectors, 0, dimensions + 1)
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.full((len(lengths), dimensions + 1), float(padding))
    matrix[np.arange(dimensions + 1) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix[:, :dimensions]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
