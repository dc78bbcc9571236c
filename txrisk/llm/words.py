"""Tokenization of Arrow string arrays, dictionary-encoded so that each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from txrisk.session import bind_to_session, clone_session

# A task's working memory is proportional to this chunk size or to its longest text, whichever is larger.
CHUNK_BYTES = 4 * 1024 * 1024

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of an array of texts.

    ``distinct`` is the vocabulary. ``codes`` and ``owners`` hold each token's vocabulary index and text index,
    and ``counts`` holds the number of tokens per text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session that caps Arrow batches at ``CHUNK_BYTES``, unless a limit is already configured.

    By default a batch can reach 64 MB, and each task holds several copies of it outside the JVM heap. The
    caller's session is not modified.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is not None:
        return df
    return bind_to_session(
        clone_session(df.sparkSession, {_MAX_BATCH_BYTES_KEY: CHUNK_BYTES}), df
    )


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide ``texts`` into even chunks of about ``size`` bytes, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    total_bytes = int(end_offsets.max(initial=1))
    chunk_ids = (end_offsets - 1) * max(1, round(total_bytes / size)) // total_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_non_empty]
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def to_code_points(texts: pa.Array) -> np.ndarray:
    """Return the Unicode code points of the concatenated ``texts``."""
    return np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), dtype="<u4"
    )


def strip_punctuation(words: pa.Array) -> pa.Array:
    """Strip leading and trailing punctuation from each word."""
    return pc.utf8_trim(words, _PUNCTUATION)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each pair of unsigned integers into a 64-bit hash using the SplitMix64 finalizer."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + np.uint64(second)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(len(value_set)).to_numpy()


def to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
