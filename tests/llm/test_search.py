import random
import re
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    column,
    get_query_plan,
    parametrize_query,
    collect_tuples,
)
from txrisk.llm import queries, queries_sql
from txrisk.llm.search import (
    BlockMaxIndex,
    IndexLayout,
    search_top_k_in_blocks,
    build_blocks,
    quantize_vector,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        dot_products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        del dot_products[query_id]
        scores = [
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for vec_id, score in dot_products.items()
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@parametrize_query(queries.nearest_embeddings)
def test_query_matches_reference_sql(result, data_dir):
    assert_same_rows(result, run_corpus_sql(queries_sql.NEAREST_EMBEDDINGS, data_dir))


def test_tie_breaking_is_exact_across_blocks_shards_and_batches(spark):
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(3)]
        for vec_id in rng.sample(range(-999, 999), 400)
    }
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    index = BlockMaxIndex.build(
        vectors_df, IndexLayout(block_size=4, shard_weights=250, batch_weights=40)
    )
    actual = sorted(
        collect_tuples(index.search(vectors_df.where("vec_id % 10 = 0"), k=7))
    )
    assert actual == list(
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 7
        )
    )


def test_clustered_queries_prune_most_shards_without_shuffling_index(spark):
    rng = np.random.default_rng(3)
    weights = rng.integers(-100, 100, (12, 24))[
        rng.integers(12, size=1200)
    ] + rng.integers(-5, 5, (1200, 24))
    vectors = dict(enumerate(weights.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    index = BlockMaxIndex.build(
        vectors_df, IndexLayout(shard_weights=1200, batch_weights=24)
    )
    with mock.patch.object(
        BlockMaxIndex, "_scan", autospec=True, side_effect=BlockMaxIndex._scan
    ) as scan_spy:
        result_df = index.search(vectors_df.where("vec_id < 60"), k=5)
    assert sorted(collect_tuples(result_df)) == list(
        brute_force_top_k(vectors, range(60), 5)
    )
    assert (
        sum(call.args[1].count() for call in scan_spy.call_args_list)
        < 0.2 * 60 * index.regions.shard_count
    )
    assert index.width > 1 and not re.search(
        r"Exchange\nInput.*blocks", get_query_plan(result_df)
    )


def test_search_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [5, 0, 7],
        4: [2**53 + 1, 1],
        5: [2**63 - 1, -(2**63)],
        6: [-(2**62), 0],
    }
    valid_vectors[9] = [3] * 100_000
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (3, [4, 9]),
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    index = BlockMaxIndex.build(vectors_df)
    assert sorted(collect_tuples(index.search(vectors_df, k=10))) == list(
        brute_force_top_k(valid_vectors, valid_vectors, 10)
    )
    assert index.search(vectors_df.limit(0), k=3).count() == 0
    assert BlockMaxIndex.build(vectors_df.limit(0)).search(vectors_df, 3).count() == 0


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [-float("inf")]]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, vector array<float>"
    )
    vectors_df = vectors_df.withColumn("vector", quantize_vector("vector", 1024))
    assert column(vectors_df, "vector", "vec_id") == [[512, -1], [], *[None] * 4]


@pytest.mark.parametrize("kind", ["sparse", "clustered"])
def test_search_prunes_most_blocks(kind):
    rng = np.random.default_rng(2)
    if kind == "sparse":
        weights = rng.integers(1, 100, (4000, 200)) * (rng.random((4000, 200)) < 0.01)
    else:
        weights = rng.integers(-100, 100, (40, 32))[
            rng.integers(40, size=4000)
        ] + rng.integers(-9, 9, (4000, 32))
    query = weights[np.abs(weights).sum(axis=1).argsort()[2000]]
    blocks = build_blocks(np.arange(4000), weights, 16)
    no_threshold = np.array([-(2**63)])
    (_, ids, scores), blocks_visited = search_top_k_in_blocks(
        blocks, query[None], 10, no_threshold
    )
    assert list(zip(-scores, ids)) == sorted(zip(-weights @ query, range(4000)))[:10]
    assert blocks_visited < 0.2 * 4000 / 16


def test_batched_queries_apply_thresholds_and_prune_blocks_independently():
    rng = np.random.default_rng(4)
    weights = rng.integers(-9, 9, (8, 6))[rng.integers(8, size=501)] + rng.integers(
        -1, 2, (501, 6)
    )
    blocks = build_blocks(np.arange(501), weights, 8)
    ids = np.arange(40)
    thresholds = rng.integers(0, 250, 40)
    top_k, blocks_visited = search_top_k_in_blocks(
        blocks, weights[ids], 5, thresholds, ids
    )
    expected = brute_force_top_k(dict(enumerate(weights.tolist())), range(40), 5)
    assert top_k.T.tolist() == [
        [n, vec_id, score] for n, _, vec_id, score in expected if score >= thresholds[n]
    ]
    assert blocks_visited == sum(
        search_top_k_in_blocks(blocks, weights[[n]], 5, thresholds[[n]], ids[[n]])[1]
        for n in ids
    )
