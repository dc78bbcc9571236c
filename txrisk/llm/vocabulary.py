"""Language model vocabulary: token keys, token counts, and distributed lookup of token attributes.

A text's tokens are its ASCII-lowercased words followed by a boundary token, which is also the context of
the first word. Each token has a 64-bit *key*. The boundary is 0 and the most frequent words, the *head*,
are numbered from 1, which keeps packed rows small. Any other word's key is its hash with the top bit set.

The head has a bounded size, so its attributes are broadcast. Attributes of all other words are joined to
the tasks that need them. The head size therefore limits neither the vocabulary nor any count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, explode, floor, log2

from txrisk.llm.words import hash_words, lookup_indices, iter_chunk_slices, split_words
from txrisk.session import as_table, materialize

_TOP_BIT = np.uint64(1 << 63)
_BOUNDARY_HASH = np.zeros(1, np.uint64)


@dataclass(frozen=True)
class HeadVocabulary:
    """A broadcast lookup from hash to key for the ``size`` head tokens, sorted by hash."""

    size: int
    entries: Broadcast

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        head_hashes, head_keys = self.entries.value
        indices = np.searchsorted(head_hashes, hashes).clip(max=self.size - 1)
        return np.where(head_hashes[indices] == hashes, head_keys[indices], hashes)

    def bigrams(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys in ``texts``, then each token's text index, context key index and key index."""
        words = split_words(pc.ascii_lower(texts))
        hashes, hash_indices = np.unique(
            hash_words(words.distinct) | _TOP_BIT, return_inverse=True
        )
        keys, key_indices = np.unique(
            np.append(self.keys(hashes), _BOUNDARY_HASH), return_inverse=True
        )
        tokens = np.insert(
            key_indices[hash_indices][words.codes], np.cumsum(words.counts), 0
        )
        return (
            keys,
            np.repeat(np.arange(len(texts)), words.counts + 1),
            np.roll(tokens, 1),
            tokens,
        )


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` per token ``key``, and the number of ``tokens``, ``distinct`` tokens and singletons (``singles``)."""

    counts: DataFrame
    head: HeadVocabulary
    tokens: int
    distinct: int
    singles: int

    @classmethod
    def of(cls, texts_df: DataFrame, max_head_words: int) -> Vocabulary:
        """Count the tokens of every non-null ``text``, keeping at most ``max_head_words`` words in the head."""
        count = col("count")
        counts_df = texts_df.mapInArrow(_count_token_hashes, "hash long, count long")
        counts_df = as_table(counts_df.groupBy("hash").agg(F.sum(count).alias("count")))

        frequency_bucket = floor(8 * log2(count)).alias("band")
        is_word = col("hash") != 0
        histogram = (
            counts_df.groupBy(frequency_bucket)
            .agg(F.count("*"), count_if(is_word), F.sum(count))
            .collect()
        )
        buckets, distinct_counts, word_counts, token_counts = (
            np.array(sorted(histogram, reverse=True), dtype=np.int64).reshape(-1, 4).T
        )
        cutoff_bucket = buckets[np.cumsum(word_counts) > max_head_words].max(initial=-1)
        frequent_words = counts_df.where(
            is_word & (frequency_bucket > int(cutoff_bucket))
        ).toArrow()
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("hash", "ascending")]
        )["hash"].to_numpy()
        hashes_by_key = np.append(_BOUNDARY_HASH, frequent_words.view(np.uint64))
        sort_order = np.argsort(hashes_by_key).astype(np.uint32)
        head = HeadVocabulary(
            len(hashes_by_key),
            texts_df.sparkSession.sparkContext.broadcast(
                (hashes_by_key[sort_order], sort_order)
            ),
        )

        @arrow_udf("long")
        def hash_to_key(hashes: pa.Array) -> pa.Array:
            return pa.array(head.keys(hashes.to_numpy().view(np.uint64)).view(np.int64))

        key_counts_df = as_table(
            counts_df.select(hash_to_key("hash").alias("key"), count)
        )
        return cls(
            key_counts_df,
            head,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
            int(distinct_counts[buckets == 0].sum()),
        )


class TokenIndexer:
    """Assigns contiguous indices, in key order, to the head tokens and one task's ``rare`` keys."""

    def __init__(self, head_size: int, keys: np.ndarray) -> None:
        rare_keys = np.sort(keys[keys >= _TOP_BIT])
        self.rare = rare_keys[np.diff(rare_keys, prepend=_BOUNDARY_HASH) > 0]
        self.head_size, self.size = head_size, head_size + len(self.rare) + 1

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. Keys unknown to this task all map to the last index."""
        indices = keys.astype(np.int64)
        is_rare = indices < 0
        indices[is_rare] = self.head_size + lookup_indices(keys[is_rare], self.rare)
        return indices

    def keys(self, indices: np.ndarray) -> np.ndarray:
        keys = indices.astype(np.uint64)
        is_rare = indices >= self.head_size
        keys[is_rare] = self.rare[indices[is_rare] - self.head_size]
        return keys


def map_with_token_attributes(
    packed_df: DataFrame,
    required_keys_df: DataFrame,
    attributes_df: DataFrame,
    head_size: int,
    func: Callable[[pa.Table, TokenIndexer, dict[str, np.ndarray]], pa.Table],
    schema: str,
    at_once: bool = False,
) -> DataFrame:
    """Apply ``func`` to each ``address`` group of ``packed_df``, passing attributes as arrays indexed by token.

    ``attributes_df`` has one row per ``key``, and ``required_keys_df`` lists the ``rare`` keys of each address.
    Attributes default to 0 for tokens without a row. If ``at_once`` is set, the result is materialized
    eagerly and the broadcast is destroyed.
    """
    attribute_cols = [name for name in attributes_df.columns if name != "key"]
    head_table = attributes_df.where("key >= 0").toArrow()
    head_attributes = {
        name: np.zeros(head_size, head_table[name].type.to_pandas_dtype())
        for name in attribute_cols
    }
    for name in attribute_cols:
        head_attributes[name][head_table["key"].to_numpy()] = head_table[
            name
        ].to_numpy()
    head_broadcast = attributes_df.sparkSession.sparkContext.broadcast(head_attributes)

    def apply_with_attributes(group: pa.Table, rare_attributes: pa.Table) -> pa.Table:
        rare_attributes = rare_attributes.sort_by("key")
        attributes = {
            name: np.append(
                head_broadcast.value[name], rare_attributes[name].fill_null(0)
            )
            for name in attribute_cols
        }
        return func(
            group,
            TokenIndexer(head_size, rare_attributes["key"].to_numpy().view(np.uint64)),
            attributes,
        )

    rare_attributes_df = required_keys_df.select(
        col("address").alias("asker"), explode("rare").alias("key")
    )
    rare_attributes_df = rare_attributes_df.join(
        attributes_df.where("key < 0"), "key", "left"
    )
    result_df = (
        packed_df.groupBy("address")
        .cogroup(rare_attributes_df.groupBy("asker"))
        .applyInArrow(apply_with_attributes, schema)
    )
    if at_once:
        result_df = materialize(result_df)
        head_broadcast.destroy()
    return result_df


def _count_token_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = split_words(pc.ascii_lower(batch["text"][chunk]))
            hashes = np.append(
                hash_words(words.distinct) | _TOP_BIT, _BOUNDARY_HASH
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "hash": hashes,
                    "count": np.append(np.bincount(words.codes), len(words.counts)),
                }
            )
