"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a sample using
FTRL-Proximal with elastic-net regularization: in each epoch, every shard trains online from the broadcast
state, and the per-shard updates are merged. Most weights stay exactly 0. Finally, temperature scaling
(Guo et al., 2017) is fitted on held-out examples so that scores are calibrated probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from txrisk.functions.numbers import total
from txrisk.llm.char_ngrams import BATCH_BYTES, CharacterTfidf
from txrisk.llm.domains import array_literal, index_of
from txrisk.llm.ftrl import FtrlSettings
from txrisk.llm.rows import uniform, sanitize_text
from txrisk.llm.saved import load_model_parts, save_model_parts
from txrisk.llm.words import with_arrow_batch_limit, iter_chunk_slices
from txrisk.session import as_table

UNDETERMINED = "und"

TEMPERATURES = 2.0 ** np.linspace(-6, 6, 193)
_SHARD_BYTES = 8 * 1024 * 1024
_BYTES_PER_EXAMPLE = 1024
_MAX_PRODUCTS_PER_BATCH = 2**17


@dataclass(frozen=True)
class LanguageSettings:
    """Feature and training settings for language identification.

    N-grams of up to ``order`` characters are hashed into at most ``2**bits`` buckets. The weights are fitted
    on a hash-based sample of about ``max_examples`` distinct texts, stratified equally by language, of which
    ``calibration_share`` is held out for temperature scaling.

    ``max_weights`` and ``max_languages`` bound the data that is collected or broadcast. With many languages,
    the number of buckets is reduced to stay within ``max_weights``. Exceeding ``max_languages`` raises an error.
    """

    order: int = 3
    bits: int = 18
    max_examples: int = 12_000
    calibration_share: float = 0.15
    training: FtrlSettings = FtrlSettings(
        alpha=2.0, beta=0.05, l1=0.01, l2=0.01, epochs=2, passes=2
    )
    max_weights: int = 2**22
    max_languages: int = 2048


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier. ``weights`` has one column per language, one row per bucket and a final bias row."""

    languages: tuple[str, ...]
    features: CharacterTfidf
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_col: str = "lang",
        settings: LanguageSettings = LanguageSettings(),
    ) -> LanguageIdentifier:
        """Train a classifier to predict ``label_col`` using only the full ``text`` column.

        Rows with a null label or no letters are ignored. Duplicate rows count towards the document frequencies
        but are deduplicated for training. If no rows remain, the model predicts ``und`` for every text.
        """
        docs = with_arrow_batch_limit(docs)
        labelled = docs.select(
            sanitize_text().alias("text"),
            col(label_col).cast("string").alias("language"),
        )
        labelled = labelled.where(isnotnull("language") & col("text").rlike(r"\p{L}"))
        counts = dict(
            labelled.groupBy("language")
            .count()
            .orderBy("language")
            .take(settings.max_languages + 1)
        )
        if len(counts) > settings.max_languages:
            raise ValueError(f"{label_col} has over {settings.max_languages} values")
        languages = tuple(counts) or (UNDETERMINED,)
        bits = min(
            settings.bits, (settings.max_weights // len(languages)).bit_length() - 1
        )
        features = CharacterTfidf.fit(labelled, settings.order, bits)

        seed = settings.training.seed
        label_index = col("number")
        examples = labelled.select(
            "text", index_of(languages, "language").alias("number")
        )
        is_sampled = uniform(seed, "text") * array_literal(counts.values())[
            label_index
        ] < settings.max_examples / len(languages)
        examples = as_table(examples.where(is_sampled).distinct())
        is_holdout = uniform(seed + 1, "text") < settings.calibration_share
        weights = _fit_weights(
            examples.where(~is_holdout), features, languages, settings.training
        )
        model = cls(languages, features, weights)
        return replace(
            model, temperature=model._best_temperature(examples.where(is_holdout))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that it can be applied to unlabelled corpora."""
        parts = {
            "languages": self.languages,
            "weights": self.weights,
            "temperature": self.temperature,
        }
        save_model_parts(
            spark, path, "language identifier", **parts, **vars(self.features)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        parts = load_model_parts(spark, path, "language identifier")
        features = CharacterTfidf(parts["order"], parts["idf"])
        return cls(
            tuple(parts["languages"]), features, parts["weights"], parts["temperature"]
        )

    def transform(
        self, docs: DataFrame, prediction_col: str = "lang_pred", score: str = "score"
    ) -> DataFrame:
        """Add the most likely language and its probability to each row. Ties go to the first language in order.

        Texts that are null or have no letters get ``und`` with score 0. Only ``text`` is read, in full, using
        memory proportional to its length, and no shuffle is needed. The two output columns overwrite existing
        columns of the same name; all others are preserved. Empty input gives empty output.
        """
        docs = with_arrow_batch_limit(docs)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("language string, probability double")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            probabilities = np.exp(
                _log_softmax(model.logits(texts) / model.temperature)
            )
            languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [languages, probabilities.max(axis=1)], ["language", "probability"]
            )

        is_classifiable = lit(self.languages != (UNDETERMINED,)) & col("text").rlike(
            r"\p{L}"
        )
        best = when(is_classifiable, predict_language(sanitize_text()))
        return docs.withColumns(
            {
                prediction_col: coalesce(best["language"], lit(UNDETERMINED)),
                score: zeroifnull(best["probability"]),
            }
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the logits before temperature scaling, with one row per text and one column per language.

        The n-gram batch size shrinks as the number of languages grows, which keeps memory usage bounded.
        """
        logits = np.tile(self.weights[-1], (len(texts), 1))
        has_weight = self.weights.any(axis=1)
        batch_size = math.ceil(_MAX_PRODUCTS_PER_BATCH / len(self.languages))
        for chunk in iter_chunk_slices(texts, BATCH_BYTES):
            vectors = self.features.vectors(texts[chunk])
            active_indices = np.flatnonzero(has_weight[vectors.buckets])
            for offset in range(0, len(active_indices), batch_size):
                rows, buckets, values = (
                    entries[active_indices[offset : offset + batch_size]]
                    for entries in vectors
                )
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                logits[chunk.start + rows[starts]] += np.add.reduceat(
                    self.weights[buckets] * values[:, None], starts
                )
        return logits

    def _best_temperature(self, examples: DataFrame) -> float:
        """Return the temperature that minimizes log loss, with label smoothing of 1 / (n + 2) as in Platt scaling."""
        broadcast_model = examples.sparkSession.sparkContext.broadcast(self)

        def compute_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                logits, label_indices = broadcast_model.value.logits(batch["text"]), (
                    np.arange(len(batch)),
                    batch["number"].to_numpy(),
                )
                neg_log_probs = (
                    -_log_softmax(logits / temperature) for temperature in TEMPERATURES
                )
                label_loss, uniform_loss = zip(
                    *[
                        (nll[label_indices].sum(), nll.mean(axis=1).sum())
                        for nll in neg_log_probs
                    ]
                )
                counts = [len(batch)] * len(TEMPERATURES)
                yield pa.record_batch(
                    {
                        "temperature": TEMPERATURES,
                        "n": counts,
                        "label": label_loss,
                        "any": uniform_loss,
                    }
                )

        batch_losses = examples.mapInArrow(
            compute_losses, "temperature double, n long, label double, any double"
        )
        totals = (
            batch_losses.groupBy("temperature")
            .agg(F.sum("label") * (F.sum("n") + 1) + F.sum("any"))
            .collect()
        )
        broadcast_model.destroy()
        return min(
            totals, key=lambda row: (row[1], abs(math.log(row[0]))), default=[1.0]
        )[0]


def train_online(
    examples: Iterable[tuple[np.ndarray, np.ndarray, int]],
    z: np.ndarray,
    n: np.ndarray,
    ftrl: FtrlSettings,
) -> None:
    """Update the FTRL accumulators in place for each ``(buckets, values, label)`` example.

    ``z`` accumulates the adjusted gradients and ``n`` the squared gradients.
    """
    for buckets, values, label in examples:
        old_n = n[buckets]
        weights = ftrl.weights(z[buckets], old_n)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n[buckets] = new_n = old_n + gradient**2
        z[buckets] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / ftrl.alpha * weights
        )


def _fit_weights(
    examples: DataFrame, features: CharacterTfidf, languages: tuple, ftrl: FtrlSettings
) -> np.ndarray:
    """Train FTRL on each shard and average their ``z``, weighted by the squared gradient each accumulated.

    Shard assignment depends only on the examples, not on how they are partitioned.
    """
    total_bytes = examples.agg(
        total(octet_length("text") + _BYTES_PER_EXAMPLE)
    ).first()[0]
    sharded = examples.withColumn(
        "draw", xxhash64(lit(ftrl.seed + 2), "text", "number")
    )
    sharded = sharded.withColumn(
        "shard", pmod("draw", lit(max(1, math.ceil(total_bytes / _SHARD_BYTES))))
    ).groupBy("shard")
    z, n = np.zeros((2, len(features.idf) + 1, len(languages)))
    for _ in range(ftrl.epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast((features, z, n))

        def train_shard(shard: pa.Table) -> pa.Table:
            tfidf, *initial_state = broadcast_state.value
            local_z, local_n = (state.copy() for state in initial_state)
            train_online(
                list(_iter_sparse_rows(shard.sort_by("draw"), tfidf)) * ftrl.passes,
                local_z,
                local_n,
                ftrl,
            )
            indices = np.flatnonzero(delta_n := local_n - initial_state[1])
            return pa.table(
                {
                    "cell": indices,
                    "leader": local_z.flat[indices],
                    "seen": delta_n.flat[indices],
                }
            )

        updates = sharded.applyInArrow(
            train_shard, "cell long, leader double, seen double"
        )
        averages = [
            F.sum(col(name) * col("seen")) / F.sum("seen")
            for name in ("leader", "seen")
        ]
        indices, merged_z, delta_n = (
            column.to_numpy()
            for column in updates.groupBy("cell").agg(*averages).toArrow().columns
        )
        z.flat[indices], n.flat[indices] = merged_z, n.flat[indices] + delta_n
        broadcast_state.destroy()
    return ftrl.weights(z, n)


def _iter_sparse_rows(
    examples: pa.Table, features: CharacterTfidf
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    texts = examples["text"].combine_chunks()
    labels = examples["number"].to_pylist()
    for chunk in iter_chunk_slices(texts, BATCH_BYTES):
        rows, buckets, values = features.vectors(texts[chunk])
        offsets = np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
        for row_buckets, row_values, label in zip(
            np.split(buckets, offsets), np.split(values, offsets), labels[chunk]
        ):
            yield np.append(row_buckets, len(features.idf)), np.append(
                row_values, 1.0
            ), label


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
