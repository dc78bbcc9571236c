"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from txrisk.llm.rows import sanitize_text
from txrisk.llm.words import iter_chunk_slices, concat_ranges

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 64
_SPLIT_PUNCTUATION = ".,"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``; other columns are dropped.
    Only a document's first piece may be shorter than ``max_length``. A null or empty text yields only the
    end id, and empty input yields no pieces. Rows are processed independently, regardless of ``doc_id``.
    The tokenizer file, in the ``tokenizers`` library format, is read on the driver. Each text is encoded
    in full, so memory use is proportional to its length.
    """
    # Reused Python workers retain broadcast values, so the encoder and its word cache persist across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = CachingTokenizer(
                    broadcast_state.value["definition"], end_id
                )
            for chunk in iter_chunk_slices(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    *broadcast_state.value["encoder"].encode(batch["text"][chunk]),
                    max_length,
                )

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, PIECE_SCHEMA)


class CachingTokenizer:
    """A tokenizer wrapper that caches the token ids of each word.

    The standard byte-level pre-tokenizer always splits at a space after a visible character, and at a
    full stop or comma after a letter, so the words between these boundaries can be encoded independently
    and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        self._by_word = _supports_word_caching(json.loads(definition))
        self._known = [pa.record_batch({"word": [b""], "ids": [self._end]})]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with the end id after each text, and the count per text."""
        if not self._by_word:
            encoded = [
                self._ids(text).tobytes() + self._end for text in texts.to_pylist()
            ]
            return (
                pa.py_buffer(b"".join(encoded)),
                np.array(list(map(len, encoded))) // TOKEN_ID_DTYPE.itemsize,
            )
        words, text_ends = _pre_tokenize(texts)
        words = words.dictionary_encode()
        _, offsets, ids = self._recall(words.dictionary).take(words.indices).buffers()
        return (
            ids,
            np.diff(np.frombuffer(offsets, np.int32)[text_ends + 1], prepend=0)
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of the distinct ``words``. Misses are encoded, and cached until the cache is full."""
        word_indices = pc.index_in(
            pa.chunked_array([cached_batch["word"] for cached_batch in self._known]),
            words,
        )
        ids, start = [], 0
        for cached_batch in self._known:
            ids.append(
                cached_batch["ids"].filter(
                    word_indices.slice(start, len(cached_batch))
                    .is_valid()
                    .combine_chunks()
                )
            )
            start += len(cached_batch)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_batch = pa.record_batch(
            {
                "word": (new_words := words.take(miss_indices)),
                "ids": self._learn(new_words),
            }
        )
        if (
            len(new_words)
            and sum(cached_batch.nbytes for cached_batch in self._known)
            < _MAX_CACHE_BYTES
        ):
            self._known.append(new_batch)
        return pa.concat_arrays([*ids, new_batch["ids"]]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode ``words`` in batches, then split the ids per word using the byte length of each token."""
        texts = words.view(pa.string())
        starts = range(0, len(words), _WORDS_PER_CALL)
        id_batches = [
            self._ids(texts.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in starts
        ]
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *id_batches])
        end_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.cumsum(pc.binary_length(words)),
            side="right",
        )
        return _to_binary_array(pa.py_buffer(ids), end_offsets)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        is_pretokenized = isinstance(text, list)
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _supports_word_caching(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_within_words = all(
        all(
            "!" <= char <= "~" and char not in _SPLIT_PUNCTUATION
            for char in token["content"]
        )
        and not token["rstrip"]
        for token in definition.get("added_tokens", [])
    )
    return bool(
        is_standard and added_tokens_within_words and not definition.get("normalizer")
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` before spaces, full stops and commas, where this does not affect tokenization.

    Returns the words, with an empty sentinel word after each text, and the indices of those sentinels.
    """
    _, offsets, data = pa.concat_arrays([texts.cast(pa.binary())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    text_bytes = np.frombuffer(data, np.uint8, offsets[-1])
    is_candidate = np.append(
        reduce(
            operator.or_,
            [
                text_bytes == delimiter
                for delimiter in f" {_SPLIT_PUNCTUATION}".encode()
            ],
        ),
        False,
    )
    is_candidate[offsets] = False
    split_points = np.flatnonzero(is_candidate)
    prev_byte = text_bytes[split_points - 1]
    lead_byte = text_bytes.take(split_points - 2, mode="clip")
    # Printable ASCII, or a two-byte UTF-8 character from U+00C0 upward: neither range contains whitespace.
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    split_points = split_points[
        is_letter | (is_visible & (text_bytes[split_points] == ord(" ")))
    ]
    starts = np.concatenate([split_points, np.unique(offsets)[:-1], offsets[1:]])
    word_offsets = np.append(np.sort(starts, kind="stable"), offsets[-1]).astype(
        np.int32
    )
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(word_offsets), data]
    )
    return words, np.flatnonzero(np.diff(word_offsets) == 0)


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.Buffer, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": _to_binary_array(ids, np.cumsum(end - start)),
        }
    )


def _to_binary_array(ids: pa.Buffer, end_offsets: np.ndarray) -> pa.Array:
    """Wrap ``ids`` in a binary array, split at ``end_offsets`` (measured in tokens, not bytes)."""
    offsets = pa.array(np.append(0, end_offsets) * TOKEN_ID_DTYPE.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, offsets.buffers()[1], ids]
    )
