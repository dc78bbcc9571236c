"""TF-IDF vectors of hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txrisk.llm.ftrl import SparseFeatures
from txrisk.llm.rows import sanitize_text
from txrisk.llm.words import to_code_points, iter_chunk_slices

# Small batches keep the n-grams in the CPU cache during sorting.
BATCH_BYTES = 128 * 1024

_SPACE = ord(" ")
# The multipliers of MurmurHash3's 32-bit finalizer.
_STIR = np.uint32(0x85EBCA6B)
_FOLD = np.uint32(0xC2B2AE35)


@dataclass(frozen=True)
class CharacterTfidf:
    """TF-IDF vectorizer for n-grams of 1 to ``order`` characters, with one IDF weight per hash bucket.

    Letters are lowercased, and each run of separators between words is collapsed to a single space.
    """

    order: int
    idf: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, order: int, hash_bits: int) -> CharacterTfidf:
        """Fit IDF weights from the document frequencies of ``2**hash_bits`` buckets over all of ``docs``."""

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra last bucket holds the total document count.
            counts = np.zeros(2**hash_bits + 1, dtype=np.int64)
            for batch in batches:
                counts[-1] += len(batch)
                for chunk in iter_chunk_slices(batch[0], BATCH_BYTES):
                    np.add.at(
                        counts,
                        count_ngrams(batch[0][chunk], order, hash_bits).buckets,
                        1,
                    )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
            )

        partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
            count_doc_frequencies, "bucket long, texts long"
        )
        totals = partial_counts.groupBy("bucket").sum("texts").toArrow()
        counts = np.zeros(2**hash_bits + 1)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return cls(order, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))

    def vectors(self, texts: pa.Array) -> SparseFeatures:
        """Return ``(1 + log count) * idf`` weights, L2-normalised per text and sorted by text, then bucket."""
        rows, buckets, counts = count_ngrams(
            texts, self.order, len(self.idf).bit_length() - 1
        )
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[buckets]
        return SparseFeatures(
            rows, buckets, values / np.sqrt(np.bincount(rows, values * values))[rows]
        )


def count_ngrams(texts: pa.Array, order: int, hash_bits: int) -> SparseFeatures:
    """Count n-grams per text and hash bucket, sorted by text, then bucket."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, pa.scalar("", texts.type))
    key_dtype = np.uint32 if len(texts) << hash_bits <= 2**32 else np.uint64
    rows = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << hash_bits,
        pc.utf8_length(padded).to_numpy(),
    )
    symbols = _build_case_fold_table()[to_code_points(padded)]
    keep_mask = np.ones(len(symbols), dtype=bool)
    keep_mask[1:] = (
        (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE) | (rows[1:] != rows[:-1])
    )
    rows = rows[keep_mask]
    symbols = symbols[keep_mask]

    keys = []
    hashes = np.zeros(len(symbols) + 1, dtype=np.uint32)
    for offset in range(order):
        hashes = (hashes[:-1] + symbols[offset:]) * _STIR
        hashes = (hashes ^ (hashes >> 15)) * _FOLD
        keys.append(
            (rows[offset:] | (hashes >> (32 - hash_bits)))[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    unique_keys = keys[starts].astype(np.int64)
    return SparseFeatures(
        unique_keys >> hash_bits,
        unique_keys & (2**hash_bits - 1),
        np.diff(starts, append=len(keys)),
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to lowercase and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint32)
    # Unicode has no letters beyond its fourth plane.
    for character in map(chr, range(0x40000)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
