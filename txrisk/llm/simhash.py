"""Near-duplicate detection using SimHash (Charikar, 2002) and sharded BK-trees.

Two fingerprints within Hamming distance ``radius`` match exactly in at least one of ``radius + 1`` bit blocks.
Each distinct fingerprint is therefore assigned to one bucket per block, and whole buckets are hash-partitioned
into shards, each with its own tree. Oversized buckets are split recursively on their remaining bits in the same
way, which bounds the size of every tree without missing any matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from txrisk.graph.components import connected_components, merge_component_labels
from txrisk.llm.bk_tree import build_tree, search_tree
from txrisk.llm.rows import (
    ROW_KEY_COLUMNS,
    row_key_columns,
    filter_kept_rows,
    dedup_sort_key,
    sanitize_text,
)
from txrisk.llm.words import combine_hashes, with_arrow_batch_limit
from txrisk.operators.joins import skew_aware_join
from txrisk.session import materialize, materialize_with_metrics, get_shuffle_partitions

_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: words per shingle (``shingle_words``), hash ``seed`` and maximum Hamming distance (``radius``).

    The other settings only affect performance. ``shard_size`` is the average tree size and the maximum bucket
    size. The trees are broadcast if they total at most ``broadcast_nodes`` nodes (16 bytes each); otherwise
    each tree is shuffled to the task that probes it.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    shard_size: int = 2048
    broadcast_nodes: int = 2**17


def compute_simhash(
    text: Column, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Return the SimHash of a non-null text as a long: the bits set in more than half of its shingles' XXH64 hashes.

    A-Z are lowercased and the text is tokenized on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle, and a text with no words hashes to 0.
    """
    shingle_size = settings.shingle_words
    seed = settings.seed

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash_text(text.as_py(), shingle_size, seed) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns one row per row of ``docs``, with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id``
    (the smallest id in the group), ``group_size`` and ``kept``. Null and blank texts have fingerprint 0 and
    are matched like any other. Exactly one row per group is marked ``kept``, even among identical rows;
    ``component_id`` is null only if every id in the group is null. Other columns are dropped, time and memory
    are linear in text length, and an empty input returns no rows.
    """
    rows = with_arrow_batch_limit(docs).select(
        *row_key_columns(),
        compute_simhash(sanitize_text(), settings).alias("fingerprint"),
    )
    rows = materialize(
        rows.select(
            "fingerprint", dedup_sort_key(monotonically_increasing_id()).alias("claim")
        )
    )
    fingerprint_stats = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("claim").alias("claim"), count("*").alias("count")
        )
    )

    components = connected_components(
        build_spanning_edges(fingerprint_stats.select("fingerprint"), settings)
    )
    matched = materialize(
        fingerprint_stats.join(
            components.withColumnRenamed("vertex", "fingerprint"), "fingerprint"
        )
    )
    component_stats = matched.groupBy("component").agg(
        F.min("claim").alias("keeper"), F.sum("count").alias("group_size")
    )
    component_members = skew_aware_join(
        matched.select("fingerprint", "component"), component_stats, ["component"]
    )
    fingerprint_groups = fingerprint_stats.join(
        component_members, "fingerprint", "left"
    ).select(
        "fingerprint",
        coalesce("keeper", "claim").alias("keeper"),
        coalesce("group_size", "count").alias("group_size"),
    )
    return skew_aware_join(
        rows, fingerprint_groups, ["fingerprint"], sizes=fingerprint_stats
    ).select(
        *[col("claim")[name].alias(name) for name in ROW_KEY_COLUMNS],
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "group_size",
        (col("claim") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their original columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, settings))


def build_spanning_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``src``/``dst`` edges between distinct fingerprints with the same connectivity as all near-duplicate pairs.

    Each shard merges matching pairs incrementally and emits at most one edge per fingerprint.
    """
    radius = settings.radius

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, members in zip(
                batch["shard"], map(_to_uint64, batch["members"])
            ):
                nodes, edges = build_tree(
                    members[np.argsort(combine_hashes(members, 0))]
                )
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "nodes": [nodes.view(np.int64)],
                        "edges": [edges],
                    }
                )

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, nodes, edges in zip(
                batch["members"], batch["nodes"], batch["edges"]
            ):
                yield _link_matching_probes(
                    np.sort(_to_uint64(members)),
                    _to_uint64(nodes),
                    edges.values.to_numpy(),
                    radius,
                )

    shards = materialize(_build_shards(fingerprints, settings))
    trees = shards.mapInArrow(
        build_trees, "shard long, nodes array<long>, edges array<long>"
    )
    trees, metrics = materialize_with_metrics(trees, nodes=F.sum(size("nodes")))
    if (metrics["nodes"] or 0) <= settings.broadcast_nodes:
        trees = broadcast(trees)
    return shards.join(trees, "shard").mapInArrow(probe_trees, "src long, dst long")


def _build_shards(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return the ``members`` of each ``shard``. Fingerprints with the same ``bits`` under a ``mask`` share a bucket."""
    bucket_keys = ["mask", "bits"]
    num_blocks = settings.radius + 1
    pending, masks = fingerprints.withColumn("mask", lit(0).cast("long")), {0}
    assigned_dfs, num_entries = [], 0
    while masks:
        extended_masks = create_map(
            *[
                _long_literal(part)
                for mask in masks
                for part in (mask, _extend_mask(mask, num_blocks))
            ]
        )
        bucketed = pending.select(
            "fingerprint", explode(extended_masks[col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        # A bucket with at most ``radius`` unmasked bits cannot be split, and all its pairs are near-duplicates.
        is_oversized = (col("count") > settings.shard_size) & (
            64 - bit_count("mask") >= num_blocks
        )
        oversized = bucketed.groupBy(*bucket_keys).count().where(is_oversized)
        oversized, metrics = materialize_with_metrics(
            oversized, masks=collect_set("mask")
        )
        num_entries += num_blocks * pending.count()
        if masks := set(metrics["masks"]):
            flagged = materialize(
                skew_aware_join(
                    bucketed, oversized, bucket_keys, "left", sizes=oversized
                )
            )
            bucketed = flagged.where("count IS NULL")
            pending = flagged.where("count IS NOT NULL").distinct()
        assigned_dfs.append(bucketed.select("fingerprint", *bucket_keys))

    num_shards = max(1, math.ceil(num_entries / settings.shard_size))
    sharded = reduce(DataFrame.union, assigned_dfs).withColumn(
        "shard", pmod(xxhash64(*bucket_keys), lit(num_shards))
    )
    sharded = sharded.repartition(
        min(num_shards, get_shuffle_partitions(sharded.sparkSession)), "shard"
    )
    return sharded.groupBy("shard").agg(collect_set("fingerprint").alias("members"))


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``num_blocks`` blocks and return ``mask`` extended with each block."""
    unset_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], dtype=np.uint64
    ).view(np.int64)
    return [
        mask | int(np.bitwise_or.reduce(block))
        for block in np.array_split(unset_bits, num_blocks)
    ]


def _long_literal(value: int | list[int]) -> Column:
    return (
        array(*map(_long_literal, value))
        if isinstance(value, list)
        else lit(value).cast("long")
    )


def _to_uint64(numbers: pa.ListScalar) -> np.ndarray:
    return numbers.values.to_numpy().view(np.uint64)


def _link_matching_probes(
    probes: np.ndarray, nodes: np.ndarray, edges: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each probe to the smallest one in its connected component. ``probes`` must be the tree's nodes, sorted."""
    labels = np.arange(len(probes))
    node_to_probe = np.searchsorted(probes, nodes)
    for probe_idx, node_idx in search_tree(nodes, edges, probes, radius):
        labels = merge_component_labels(labels, probe_idx, node_to_probe[node_idx])
    signed_probes = probes.view(np.int64)
    is_linked = labels != np.arange(len(probes))
    return pa.record_batch(
        {"src": signed_probes[is_linked], "dst": signed_probes[labels[is_linked]]}
    )


def _simhash_text(text: bytes, shingle_size: int, seed: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    bit_votes = np.zeros(64, dtype=np.int64)
    while len(batch := np.fromiter(islice(digests, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )
