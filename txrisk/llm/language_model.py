"""Perplexity under a hierarchical Pitman-Yor bigram model (Teh, 2006), fitted by distributed Gibbs sampling.

In the Chinese restaurant process representation, each context token has a restaurant whose customers are the
tokens that follow it. Each table contributes one customer to the parent restaurant shared by all contexts.
The parent's base distribution is uniform over the known tokens plus one out-of-vocabulary class.

Each Gibbs sweep has two stages. First, given the parent distribution and each restaurant's new-table weight
(``openness``), the table counts of all bigrams are resampled independently. Bigrams are sharded by a hash of
both tokens, so frequent words do not cause skew. Second, the table counts are summed per token, and the
parent's table counts and distribution are resampled. A token's probability is its predictive probability
averaged over the last few samples.

Counts are never pruned and the model is never collected: tokens to be scored are shuffled to its shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from txrisk.functions.numbers import total
from txrisk.functions.structs import alias_columns
from txrisk.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    BlockShuffler,
    pack_columns,
    unpack_and_concat,
)
from txrisk.llm.rows import sanitize_text
from txrisk.llm.seating import RestaurantParams
from txrisk.llm.vocabulary import TokenIndexer, Vocabulary, map_with_token_attributes
from txrisk.llm.words import (
    combine_hashes,
    with_arrow_batch_limit,
    lookup_indices,
    iter_chunk_slices,
)
from txrisk.session import (
    as_table,
    bind_to_session,
    create_iteration_session,
    materialize,
    estimate_num_partitions,
)

_BYTES_PER_TOKEN = 6
_SHARDS_PER_FILE = 16
# Partial sums of log probabilities are packed for the shuffle as fixed-point integers in these units.
_SCORE_UNIT, _BASE_UNIT = 2.0**-20, 2.0**-32
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for both model levels, and the number of Gibbs ``samples`` kept after ``burn_in`` sweeps.

    ``shard_tokens`` bounds the work per task, ``fan_out`` the number of blocks a task emits at a time, and
    ``head_words`` the part of the vocabulary that is collected and broadcast.
    """

    contexts: RestaurantParams = RestaurantParams(discount=0.9, strength=10.0)
    parent: RestaurantParams = RestaurantParams(discount=0.7, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    shard_tokens: int = 1_000_000
    fan_out: int = 1024
    head_words: int = 2**20
    seed: int = 42


class _ParentSample(NamedTuple):
    """A Gibbs sample of the parent restaurant: one row per repeated token, plus totals over all tokens."""

    tokens: DataFrame
    customers: int
    tables: int
    mass: float


class _TokenGroups(NamedTuple):
    """Hash partitioning of tokens, used to aggregate per-token counts and resample the parent."""

    size: int
    post: BlockShuffler

    @classmethod
    def of(cls, vocabulary: Vocabulary, settings: ModelSettings) -> _TokenGroups:
        """Create enough groups to keep each one's repeated tokens and incoming sums well below the shard size."""
        estimated_work = (
            10 * (vocabulary.distinct - vocabulary.singles) + vocabulary.tokens // 20
        )
        num_groups = 1 + estimated_work // settings.shard_tokens
        return cls(num_groups, BlockShuffler.to(num_groups, settings.fan_out))

    def parcels(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        return self.post.parcels(combine_hashes(keys, 2) % self.size, keys, *columns)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted bigram language model.

    ``parcels`` holds the packed bigram and table counts by shard, and ``facts`` the per-token statistics.
    ``floors`` holds the parent's out-of-vocabulary probability per sample, and ``loads`` the token count per shard.
    """

    settings: ModelSettings
    vocabulary: Vocabulary
    parcels: DataFrame
    facts: DataFrame
    floors: list[float]
    loads: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Fit on the full ``text`` of every row, including duplicates. A null text adds only a boundary token."""
        texts = docs.select(sanitize_text().alias("text"))
        texts = with_arrow_batch_limit(
            bind_to_session(
                create_iteration_session(
                    docs.sparkSession, _estimate_corpus_size(docs)[1]
                ),
                texts,
            )
        )
        vocabulary = Vocabulary.of(texts, settings.head_words)
        shard_sizes = np.zeros(
            max(1, math.ceil(vocabulary.tokens / settings.shard_tokens))
        )
        shards = as_table(
            _count_pairs(texts, vocabulary, len(shard_sizes), settings),
            _SHARDS_PER_FILE,
        )
        shard_stats = shards.select("address", "tokens").toArrow()
        shard_sizes[shard_stats["address"].to_numpy()] = shard_stats[
            "tokens"
        ].to_numpy()

        # Initialize the chain with one table per customer, which is equivalent to the unigram model.
        groups = _TokenGroups.of(vocabulary, settings)
        counts = materialize(_pack_repeated_tokens(vocabulary, groups))
        table_samples = []
        parent_samples = []
        parent = _sample_parent(vocabulary, counts, vocabulary.distinct, settings, 0)
        for sweep in range(1, settings.burn_in + settings.samples + 1):
            resampled = _resample_pair_tables(
                shards, parent, vocabulary.head.size, groups, settings, sweep
            )
            count_deltas = _tag_payloads(
                groups.post.delivered(resampled.where("kind = 'joiners'")), "joiners"
            )
            parent = _sample_parent(
                vocabulary, counts.union(count_deltas), parent.tables, settings, sweep
            )
            if sweep > settings.burn_in:
                table_samples.append(resampled.where("kind = 'tables'"))
                parent_samples.append(parent)
        blocks = reduce(DataFrame.union, table_samples, _tag_payloads(shards, "pairs"))
        floor_probs = [
            _floor_probability(parent, vocabulary, settings.parent)
            for parent in parent_samples
        ]
        return cls(
            settings,
            vocabulary,
            blocks,
            as_table(_compute_token_stats(vocabulary, parent_samples, settings)),
            floor_probs,
            shard_sizes,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the full text and its boundary token, and ``base_score`` is the same
        under a unigram model with add-one smoothing. Known tokens are those seen in training. A null text is
        scored as just the boundary token, and memory usage is proportional to text length. Rows with duplicate
        or null ids are scored independently, at the cost of materializing one copy of the texts. Other columns
        are dropped. A model fitted on no data gives every token probability 1. Empty input gives empty output.
        """
        docs = with_arrow_batch_limit(
            docs.select("doc_id", sanitize_text().alias("text"))
        )
        if docs.agg(F.count("*") == count_distinct("doc_id")).first()[0]:
            return self._score_by_key(docs)
        keyed_docs = as_table(docs.withColumn("row", monotonically_increasing_id()))
        scores = self._score_by_key(
            keyed_docs.selectExpr("row AS doc_id", "text")
        ).withColumnRenamed("doc_id", "row")
        return keyed_docs.select("row", "doc_id").join(scores, "row").drop("row")

    def _score_by_key(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        vocabulary = self.vocabulary
        settings = self.settings
        num_rows, num_tokens = _estimate_corpus_size(docs)
        # Replicate hot shards, such as one holding a very common bigram, across several tasks to limit skew.
        load_fractions = (self.loads + 1) / (self.loads + 1).sum()
        replicas = np.maximum(
            np.rint(load_fractions * num_tokens / settings.shard_tokens), 1
        ).astype(np.uint64)
        replica_offsets = np.cumsum(replicas) - replicas
        num_doc_groups = max(
            1,
            math.ceil(
                min(num_tokens, num_rows * len(replicas)) * 2 / settings.shard_tokens
            ),
        )
        shard_shuffler, doc_shuffler = (
            BlockShuffler.to(int(count), settings.fan_out)
            for count in (replicas.sum(), num_doc_groups)
        )
        head = vocabulary.head
        floor_probs = self.floors
        smoothed_total = vocabulary.tokens + vocabulary.distinct + 1

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    keys, doc_indices, contexts, words = head.bigrams(
                        batch["text"][chunk]
                    )
                    ids = batch["doc_id"][chunk].to_numpy().view(np.uint64)
                    contexts = keys[contexts]
                    words = keys[words]
                    shard = (combine_hashes(contexts, words) % len(replicas)).view(
                        np.int64
                    )
                    replica = (
                        replica_offsets[shard]
                        + combine_hashes(ids, 0)[doc_indices] % replicas[shard]
                    )
                    yield shard_shuffler.parcels(
                        replica, ids[doc_indices], contexts, words
                    )

        def extract_rare_keys(queries: pa.Table) -> pa.Table:
            rare = TokenIndexer(
                head.size, unpack_and_concat(queries["payload"], 3)[1:]
            ).rare.view(np.int64)
            return pa.table({"address": queries["address"][:1], "rare": [rare]})

        def score_shard(
            blocks: pa.Table, indexer: TokenIndexer, token_stats: dict[str, np.ndarray]
        ) -> pa.Table:
            ids, counts, probs = _predict(
                blocks, indexer, token_stats, settings.contexts, floor_probs
            )
            starts = np.flatnonzero(np.diff(ids, prepend=~ids[:1]))
            terms = (
                counts == 0,
                np.log10(smoothed_total / (counts + 1)) / _BASE_UNIT,
                -np.log10(probs) / _SCORE_UNIT,
            )
            sums = [
                np.rint(np.add.reduceat(term, starts, dtype=float)).clip(min=0)
                for term in terms
            ]
            tokens_per_doc = np.diff(starts, append=len(ids))
            ids = ids[starts]
            return pa.table(
                doc_shuffler.parcels(
                    combine_hashes(ids, 1) % num_doc_groups, ids, tokens_per_doc, *sums
                )
            )

        @arrow_udf("array<long>")
        def get_replica_ids(shards: pa.Array) -> pa.Array:
            replica_ids = [
                replica_offsets[shard] + np.arange(replicas[shard], dtype=np.uint64)
                for shard in shards.to_numpy()
            ]
            return pa.array(
                [ids.view(np.int64) for ids in replica_ids], pa.list_(pa.int64())
            )

        queries = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            build_queries, PACKED_BLOCK_SCHEMA
        )
        num_partitions = estimate_num_partitions(spark, num_tokens)
        queries = shard_shuffler.delivered(queries).repartition(
            num_partitions, "address"
        )
        rare_keys = queries.groupBy("address").applyInArrow(
            extract_rare_keys, "address long, rare array<long>"
        )
        model = bind_to_session(spark, self.parcels).withColumn(
            "address", explode(get_replica_ids("address"))
        )
        blocks = _tag_payloads(queries, "asked").union(
            model.repartition(num_partitions, "address")
        )
        partial_scores = map_with_token_attributes(
            blocks,
            rare_keys,
            bind_to_session(spark, self.facts),
            head.size,
            score_shard,
            PACKED_BLOCK_SCHEMA,
        )
        scores = (
            doc_shuffler.delivered(partial_scores)
            .groupBy("address")
            .applyInArrow(_aggregate_document_scores, _SCORES_SCHEMA)
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def _estimate_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and an estimate of the token count."""
    num_rows, total_bytes = docs.agg(F.count("*"), total(octet_length("text"))).first()
    return num_rows, num_rows + total_bytes // _BYTES_PER_TOKEN


def _count_pairs(
    texts: DataFrame, vocabulary: Vocabulary, num_shards: int, settings: ModelSettings
) -> DataFrame:
    """Return one row per shard: all bigram counts, the ``repeated`` subset, and the ``rare`` keys in that subset."""
    head = vocabulary.head
    shuffler = BlockShuffler.to(num_shards, settings.fan_out)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                keys, _, contexts, words = head.bigrams(batch["text"][chunk])
                pairs, counts = np.unique(
                    contexts * len(keys) + words, return_counts=True
                )
                contexts, words = (
                    keys[indices] for indices in np.divmod(pairs, len(keys))
                )
                yield shuffler.parcels(
                    combine_hashes(contexts, words) % num_shards,
                    contexts,
                    words,
                    counts,
                )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        entries = unpack_and_concat(blocks["payload"], 3)
        indexer = TokenIndexer(head.size, entries[:2])
        pairs = indexer.of(entries[0]) * indexer.size + indexer.of(entries[1])
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        merged = np.vstack(
            [entries[:2, order[starts]], np.add.reduceat(entries[2, order], starts)]
        )
        repeated = merged[:, merged[2] > 1]
        rare = TokenIndexer(head.size, repeated[:2]).rare.view(np.int64)
        shard = {
            "payload": pack_columns(*merged),
            "repeated": pack_columns(*repeated),
            "rare": rare,
            "tokens": int(merged[2].sum()),
        }
        return pa.table(
            {"address": blocks["address"][:1]}
            | {name: [value] for name, value in shard.items()}
        )

    blocks = shuffler.delivered(texts.mapInArrow(count_bigrams, PACKED_BLOCK_SCHEMA))
    return blocks.groupBy("address").applyInArrow(
        merge_counts,
        f"{PACKED_BLOCK_SCHEMA}, repeated binary, rare array<long>, tokens long",
    )


def _pack_repeated_tokens(vocabulary: Vocabulary, groups: _TokenGroups) -> DataFrame:
    """Pack the keys and counts of tokens that occur more than once into ``counts`` blocks, by token group."""

    def pack_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield groups.parcels(
                batch["key"].to_numpy().view(np.uint64), batch["count"].to_numpy()
            )

    return _tag_payloads(
        groups.post.delivered(
            vocabulary.counts.where("count > 1").mapInArrow(
                pack_by_group, PACKED_BLOCK_SCHEMA
            )
        ),
        "counts",
    )


def _resample_pair_tables(
    shards: DataFrame,
    parent: _ParentSample,
    head_size: int,
    groups: _TokenGroups,
    settings: ModelSettings,
    sweep: int,
) -> DataFrame:
    """Resample table counts for repeated bigrams, returning ``tables`` blocks by shard and ``joiners`` by token group.

    A bigram that occurs once always has exactly one table. ``joiners`` holds the count deltas, i.e. customers
    minus tables. These are summed twice per token: over bigrams where it is the context, and where it is the word.
    """
    total_mass = parent.mass

    def resample_shard(
        shard: pa.Table, indexer: TokenIndexer, token_stats: dict[str, np.ndarray]
    ) -> pa.Table:
        contexts, words, counts = unpack_and_concat(shard["payload"], 3)
        contexts, words, counts = (
            indexer.of(contexts),
            indexer.of(words),
            counts.view(np.int64),
        )
        rng = np.random.default_rng(
            [settings.seed, sweep, 0, shard["address"][0].as_py()]
        )
        new_table_weight = (
            token_stats["openness"][contexts].astype(float)
            * token_stats["mass"][words]
            / total_mass
        )
        tables = settings.contexts.draw_tables(counts, new_table_weight, rng)

        token_indices, inverse = np.unique([contexts, words], return_inverse=True)
        count_deltas = [
            np.bincount(indices, counts - tables, len(token_indices))
            for indices in inverse
        ]
        delta_blocks = pa.table(
            groups.parcels(indexer.keys(token_indices), *count_deltas)
        )
        blocks = pa.concat_tables(
            [
                pa.table(
                    {"address": shard["address"], "payload": [pack_columns(tables)]}
                ),
                delta_blocks,
            ]
        )
        return blocks.append_column(
            "kind", [["tables", *["joiners"] * len(delta_blocks)]]
        )

    repeated = shards.select("address", col("repeated").alias("payload"))
    token_stats = parent.tokens.select("key", "openness", "mass")
    return map_with_token_attributes(
        repeated,
        shards,
        token_stats,
        head_size,
        resample_shard,
        f"{PACKED_BLOCK_SCHEMA}, kind string",
        at_once=True,
    )


def _sample_parent(
    vocabulary: Vocabulary,
    count_blocks: DataFrame,
    previous_tables: int,
    settings: ModelSettings,
    sweep: int,
) -> _ParentSample:
    """Sample the parent's tables from token counts and deltas, then its distribution and each context's ``openness``."""
    parent = settings.parent
    rng = np.random.default_rng([settings.seed, sweep, 1])
    new_table_weight = parent.draw_openness(previous_tables, rng) / (
        vocabulary.distinct + 1
    )

    def sample_group(group_key: tuple, blocks: pa.Table) -> pa.Table:
        token_counts = _unpack_payloads(blocks, "counts", 2)
        count_deltas = _unpack_payloads(blocks, "joiners", 3).view(np.int64)
        keys, counts = token_counts.view(np.int64)[:, np.argsort(token_counts[0])]
        # Each token occurrence appears once as a context and once as a word, so both totals start from its count.
        indices = lookup_indices(count_deltas[0], keys)
        context_tables, customers = (
            counts - np.bincount(indices, deltas, len(keys)).astype(np.int64)
            for deltas in count_deltas[1:]
        )

        rng = np.random.default_rng([settings.seed, sweep, 2, group_key[0].as_py()])
        tables = parent.draw_tables(customers, new_table_weight, rng)
        mass = parent.draw_mass(
            customers - parent.discount * tables, new_table_weight, rng
        )
        context_weights = settings.contexts.draw_openness(context_tables, rng)
        sampled = {
            "tables": tables,
            "mass": mass.astype(np.float32),
            "openness": context_weights.astype(np.float32),
        }
        return pa.table(
            {"key": keys, "own_tables": context_tables, "customers": customers}
            | sampled
        )

    schema = "key long, own_tables long, customers long, tables long, mass float, openness float"
    tokens = as_table(
        count_blocks.groupBy("address").applyInArrow(sample_group, schema)
    )

    num_singletons = vocabulary.singles
    customers, tables, mass = tokens.agg(
        total("customers"), total("tables"), total("mass")
    ).first()
    mass += parent.draw_mass(
        num_singletons * (1 - parent.discount),
        (num_singletons + 1) * new_table_weight,
        rng,
    )
    return _ParentSample(
        tokens,
        customers + num_singletons,
        tables + num_singletons,
        float(np.float32(mass)),
    )


def _compute_token_stats(
    vocabulary: Vocabulary, parent_samples: list[_ParentSample], settings: ModelSettings
) -> DataFrame:
    """Return each token's ``count`` and two probabilities per sample.

    ``served_<n>`` is the token's discounted probability in the parent, excluding the floor probability.
    ``handed_<n>`` is its backoff weight as a context: the probability that its restaurant opens a new table.
    """
    token_stats = vocabulary.counts
    context_params = settings.contexts
    parent_params = settings.parent
    customers, tables, context_tables = (
        coalesce(name, lit(1)) for name in ("customers", "tables", "own_tables")
    )
    for sample, parent in enumerate(parent_samples):
        discounted_prob = (customers - parent_params.discount * tables) / (
            parent_params.strength + parent.customers
        )
        backoff_weight = (
            context_params.strength + context_params.discount * context_tables
        ) / (context_params.strength + col("count"))
        new_columns = {
            f"served_{sample}": discounted_prob.cast("float"),
            f"handed_{sample}": backoff_weight.cast("float"),
        }
        token_stats = token_stats.join(parent.tokens, "key", "left").select(
            *token_stats.columns, *alias_columns(**new_columns)
        )
    return token_stats


def _floor_probability(
    parent: _ParentSample, vocabulary: Vocabulary, params: RestaurantParams
) -> float:
    """Return the probability that the parent assigns to any token, known or unknown, through a new table."""
    new_table_prob = (params.strength + params.discount * parent.tables) / (
        params.strength + parent.customers
    )
    return new_table_prob / (vocabulary.distinct + 1)


def _predict(
    blocks: pa.Table,
    indexer: TokenIndexer,
    token_stats: dict[str, np.ndarray],
    params: RestaurantParams,
    floor_probs: list[float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document id, training count and predictive probability of each token queried in a shard."""
    contexts, words, counts = _unpack_payloads(blocks, "pairs", 3)
    known_pairs = indexer.of(contexts) * indexer.size + indexer.of(words)
    tables = np.ones(len(counts))
    tables[counts > 1] = (
        _unpack_payloads(blocks, "tables", 1).reshape(len(floor_probs), -1).mean(axis=0)
    )
    discounted_counts = np.append(counts - params.discount * tables, 0)

    ids, contexts, words = _unpack_payloads(blocks, "asked", 3)
    contexts = indexer.of(contexts)
    words = indexer.of(words)
    probs = discounted_counts[
        lookup_indices(contexts * indexer.size + words, known_pairs)
    ] / (params.strength + token_stats["count"][contexts])
    for sample, floor_prob in enumerate(floor_probs):
        backoff_weights = np.where(
            token_stats["count"] > 0, token_stats[f"handed_{sample}"], 1
        )
        probs += (
            backoff_weights[contexts]
            * (token_stats[f"served_{sample}"][words].astype(float) + floor_prob)
            / len(floor_probs)
        )
    return ids, token_stats["count"][words], probs


def _tag_payloads(blocks: DataFrame, kind: str) -> DataFrame:
    return blocks.select("address", "payload", lit(kind).alias("kind"))


def _unpack_payloads(blocks: pa.Table, kind: str, num_columns: int) -> np.ndarray:
    return unpack_and_concat(
        blocks["payload"].filter(pc.equal(blocks["kind"], kind)), num_columns
    )


def _aggregate_document_scores(answers: pa.Table) -> pa.Table:
    columns = unpack_and_concat(answers["payload"], 5).view(np.int64)
    ids, doc_indices = np.unique(columns[0], return_inverse=True)
    num_tokens, num_unknown, base_score, score = (
        np.bincount(doc_indices, column) for column in columns[1:]
    )
    return pa.table(
        {
            "doc_id": ids,
            "n_tokens": num_tokens.astype(np.int64),
            "n_known": (num_tokens - num_unknown).astype(np.int64),
            "base_score": -base_score * _BASE_UNIT,
            "score": -score * _SCORE_UNIT,
        }
    )
