"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txrisk.llm.ftrl import (
    SparseFeatures,
    FtrlSettings,
    LinearClassifier,
    build_hashed_features,
    fit_classifier,
)
from txrisk.llm.rows import labelled_sample
from txrisk.llm.words import (
    to_numpy_mask,
    combine_hashes,
    hash_words,
    split_words,
    strip_punctuation,
)

_MAX_PUNCTUATION_MARKS = 3


@dataclass(frozen=True)
class QualitySettings:
    """Settings for training on n-grams of up to ``order`` words, hash-sampling at most ``max_examples`` rows."""

    order: int = 2
    max_examples: int = 20_000
    training: FtrlSettings = FtrlSettings()


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> LinearClassifier:
    """Train a classifier that predicts a document's binary ``label`` from its full text alone.

    ``labels`` is joined on ``doc_id``. Null ids, null labels and ids with conflicting labels are ignored, and
    a duplicate id counts as one example. With no training examples, every text scores 0.5.
    """
    examples = labelled_sample(
        docs, labels, settings.max_examples, settings.training.seed
    )
    return fit_classifier(
        examples, partial(ngram_features, order=settings.order), settings.training
    )


def ngram_features(texts: pa.Array, order: int) -> list[SparseFeatures]:
    """Extract hashed n-grams of lower-cased words and word shapes, plus a text length bucket and a bias term.

    A word shape encodes case, punctuation count, and whether the word repeats the previous one. This lets
    the model detect all-caps text and repetition even in out-of-vocabulary words.
    """
    words = split_words(texts)
    word_hashes = hash_words(pc.utf8_lower(words.distinct))[words.codes]
    has_previous = np.diff(words.owners, prepend=-1) == 0
    is_repeat = has_previous & (word_hashes == np.roll(word_hashes, 1))
    shape_hashes = combine_hashes(
        _hash_word_shapes(words.distinct)[words.codes], is_repeat
    )

    feature_groups = []
    for unigrams in (word_hashes, shape_hashes):
        ngrams = unigrams
        is_complete = np.ones(len(unigrams), dtype=bool)
        for _ in range(order):
            feature_groups.append(
                build_hashed_features(words.owners[is_complete], ngrams[is_complete])
            )
            ngrams = combine_hashes(np.roll(ngrams, 1), unigrams)
            is_complete = has_previous & np.roll(is_complete, 1)

    row_indices = np.arange(len(texts))
    length_bucket = np.log2(1 + words.counts).astype(np.uint64)
    return [
        *feature_groups,
        build_hashed_features(row_indices, combine_hashes(length_bucket, 1)),
        build_hashed_features(row_indices, np.zeros_like(length_bucket)),
    ]


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    stripped = strip_punctuation(words)
    shape = np.minimum(
        pc.utf8_length(words).to_numpy() - pc.utf8_length(stripped).to_numpy(),
        _MAX_PUNCTUATION_MARKS,
    )
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shape = 2 * shape + to_numpy_mask(predicate(stripped))
    return combine_hashes(shape.astype(np.uint64), 2)
