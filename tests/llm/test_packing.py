import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    load_texts_by_id,
    get_tokenizer_path,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import collect_dicts, parametrize_query, collect_tuples
from txrisk.llm import queries
from txrisk.llm.bin_evolution import Island
from txrisk.llm.packing import PackingSettings, assemble_sequences, pack
from txrisk.llm.tokens import TOKEN_ID_DTYPE, CachingTokenizer, tokenize_into_pieces


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence ID, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert piece["offset"] + piece["length"] <= capacity
        sequences[piece["sequence_id"]].append(piece)
    return sequences


def make_triplet_sizes(seed, num_bins):
    """Generate sizes that exactly fill `num_bins` bins of 100 with three items each, a hard case for best-fit decreasing."""
    rng, sizes = random.Random(seed), []
    for _ in range(num_bins):
        first = rng.randint(38, 49)
        sizes += [
            first,
            second := rng.randint(25, (100 - first) // 2),
            100 - first - second,
        ]
    return sorted(sizes)


@parametrize_query(queries.packed_pieces)
def test_query_matches_reference_tokenization_with_little_padding(result, data_dir):
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(load_texts_by_id(data_dir).items(), 1024)
    ]
    assert sorted(row[:5] for row in collect_tuples(result)) == sorted(expected)
    assert len(
        validate_and_group_sequences(collect_dicts(result), 1024)
    ) < 1.005 * math.ceil(sum(piece[3] for piece in expected) / 1024)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *"    \n\t\r\0\x1c\x7f\x85\xa0\u2003\u3000aAé1.,'ß中😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = CachingTokenizer(tokenizer.to_str(), end_id=2)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
        ]
        ids, sizes = encoder.encode(pa.array(["left out", *texts])[1:])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [
            text_ids.tolist()
            for text_ids in np.split(
                np.frombuffer(ids, TOKEN_ID_DTYPE), sizes.cumsum()
            )[:-1]
        ] == expected


def test_crossover_assigns_each_item_once_and_preserves_donor_bins():
    sizes = np.array([3, 3, 3, 3, 4, 4])
    island = Island(sizes, 10, np.random.default_rng(0))
    donor = np.array([0, 0, 1, 1, 0, 1])
    receiver = island.founders(1)[0]
    assert (island.fitness(receiver)[0], island.fewest_bins()) == (-3, 2)
    child = island.crossover(receiver, donor)
    assert sorted(
        np.flatnonzero(child == bin_id).tolist() for bin_id in set(child)
    ) == [[0, 1, 4], [2, 3, 5]]


def test_sharded_island_model_beats_best_fit_decreasing(spark, as_if_large):
    sizes = make_triplet_sizes(2, 150)
    pieces = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long")
    packed = collect_dicts(pack(pieces, 100, PackingSettings(shard_pieces=100)))
    greedy_bin_count = (
        Island(np.array(sizes), 100, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    assert sorted((row["doc_id"], row["length"]) for row in packed) == list(
        enumerate(sizes)
    )
    assert (
        len(validate_and_group_sequences(packed, 100))
        <= 150 + (greedy_bin_count - 150) / 2
    )


def fewest_bins(sizes, capacity, loads=()):
    """Return the minimum number of bins by trying every item in every bin."""
    if not sizes:
        return len(loads)
    candidates = [
        (*loads[:n], load + sizes[0], *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(sizes[1:], capacity, new_loads)
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def test_small_input_matches_exhaustive_search_optimum(spark):
    sizes = [51, 51, 27, 27, 26, 26, 23, 23, 23, 23]
    greedy_bin_count = (
        Island(np.array(sorted(sizes)), 100, np.random.default_rng(0))
        .founders(1)[0]
        .max()
        + 1
    )
    packed = collect_dicts(
        pack(
            spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long"),
            100,
        )
    )
    assert (
        len(validate_and_group_sequences(packed, 100))
        == fewest_bins(sizes, 100)
        < greedy_bin_count
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())),
        get_tokenizer_path(),
        64,
        end_id=2,
    )
    packed = pack(with_conflicting_columns(pieces), 64)
    assert sort_null_safe(row[:5] for row in collect_tuples(packed)) == sort_null_safe(
        expected_pieces(edge_case_rows(), 64)
    )
    assert dict(collect_tuples(assemble_sequences(packed), "sequence_id", "ids")) == {
        sequence_id: b"".join(piece["ids"] for piece in sequence)
        for sequence_id, sequence in validate_and_group_sequences(
            collect_dicts(packed), 64
        ).items()
    }


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces = spark.createDataFrame(
        [(1, None), (2, 0), (3, 11), (4, 10)], "doc_id long, length long"
    )
    assert collect_tuples(pack(pieces, 10), "offset", by="doc_id") == [
        (None,),
        (None,),
        (None,),
        (0,),
    ]
    assert (
        pack(
            tokenize_into_pieces(
                make_documents_df(spark, []), get_tokenizer_path(), 10, end_id=2
            ),
            10,
        ).count()
        == 0
    )
