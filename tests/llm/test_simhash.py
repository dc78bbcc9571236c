import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    load_texts_by_id,
    sort_null_safe,
    with_conflicting_columns,
    split_words,
)
from tests.support import parametrize_query, collect_tuples, watching_checkpoints
from txrisk.llm import queries
from txrisk.llm.bk_tree import build_tree, search_tree
from txrisk.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    build_spanning_edges,
)


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    digests = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(digests >> bit & 1) > len(digests)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_duplicate_groups(fingerprints, radius=2):
    distinct = set(fingerprints)
    return reference_components(
        distinct,
        [(a, b) for a in distinct for b in distinct if (a ^ b).bit_count() <= radius],
    )


def make_clustered_fingerprints(seed, num_clusters, cluster_size):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)] * cluster_size
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
            for centre in centres
        }
    )


@parametrize_query(queries.near_duplicate_groups)
def test_query_matches_all_pairs_comparison(result, data_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in sorted(load_texts_by_id(data_dir).items())
    }
    components = brute_force_near_duplicate_groups(fingerprints.values())
    assert collect_tuples(
        result, "doc_id", "fingerprint", "component_id", by="doc_id"
    ) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            next(
                other_id
                for other_id, other in fingerprints.items()
                if other in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_exactly_the_pairs_within_radius(radius):
    values = np.array(
        [0, 2**64 - 1, *make_clustered_fingerprints(1, 10, 40)], dtype=np.uint64
    )
    nodes, edges = build_tree(values)
    matches = search_tree(nodes, edges, values, radius)
    actual = [
        pair for probe, node in matches for pair in zip(values[probe], nodes[node])
    ]
    assert sorted(actual) == sorted(
        (a, b) for a in values for b in values if int(a ^ b).bit_count() <= radius
    )


@pytest.mark.parametrize("radius, broadcast_nodes", [(2, 0), (3, 10**6)])
def test_splitting_oversized_buckets_preserves_components(
    spark, radius, broadcast_nodes
):
    values = [
        *make_clustered_fingerprints(2, 1, 600),
        *make_clustered_fingerprints(3, 30, 6),
    ]
    signed_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "fingerprint long"
    )
    settings = SimHashSettings(
        radius=radius, shard_size=80, broadcast_nodes=broadcast_nodes
    )
    with watching_checkpoints(
        spark, lambda _, checkpointed_df: checkpointed_df
    ) as checkpoints:
        edges = [
            (src % 2**64, dst % 2**64)
            for src, dst in collect_tuples(build_spanning_edges(signed_df, settings))
        ]
    assert reference_components(values, edges) == brute_force_near_duplicate_groups(
        values, radius
    )
    assert checkpoints[0].count() > 0, "some bucket must have been crowded"


def test_edge_case_rows_are_deduplicated_to_one_row_per_component(spark):
    text = random_text(random.Random(4), 3000)
    rows = [
        *edge_case_rows(),
        (5, text),
        (3, text.upper() + " more"),
        (7, "two words"),
        (8, "Two\nwords"),
    ]
    rows += [(100 + i, text[50 * i :]) for i in range(1, 12)]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = brute_force_near_duplicate_groups(fingerprints)
    ids_by_component = defaultdict(list)
    assert any(
        (a ^ b).bit_count() > 2 for a in components for b in components[a]
    ), "some texts must be linked only by a chain"
    for row, fingerprint in zip(rows, fingerprints):
        ids_by_component[min(components[fingerprint])].append(row[0])
    min_ids = {
        key: min(ids, key=lambda doc_id: (doc_id is None, doc_id))
        for key, ids in ids_by_component.items()
    }

    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_tuples(
        find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    expected = [
        (row[0], fingerprint, min_ids[min(components[fingerprint])])
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert sort_null_safe(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_null_safe(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sort_null_safe(
        row[0] for row in collect_tuples(deduped_df)
    ) == sort_null_safe(min_ids.values())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
