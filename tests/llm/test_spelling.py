import itertools
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from txrisk.llm import spelling
from txrisk.llm.acceptors import Acceptor
from txrisk.llm.spelling import (
    SpellingSettings,
    group_spellings,
    find_single_edit_pairs,
    find_spelling_variants,
)

UNFILTERED_SETTINGS = SpellingSettings(min_length=1, min_count=1)


def find_edit_neighbours(words):
    """Map each word to the words one character insertion, deletion or substitution away."""
    neighbours = {word: set() for word in words}
    deletion_index = {}
    for word in words:
        for position in range(len(word)):
            variant = word[:position] + word[position + 1 :]
            for other in [
                *deletion_index.setdefault((position, variant), []),
                *([variant] if variant in neighbours else []),
            ]:
                neighbours[word].add(other)
                neighbours[other].add(word)
            deletion_index[position, variant].append(word)
    return neighbours


def brute_force_corrections(counts, settings=SpellingSettings()):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= settings.min_length and n >= settings.min_count
    }
    neighbours = find_edit_neighbours(counts)
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= settings.ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word in sorted(counts)
    ]


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr("explode(array_repeat(word, n)) AS word")


@pytest.mark.parametrize("most", [20_000, 6], ids=["roomy", "crowded"])
def test_finds_each_single_edit_pair_exactly_once(spark, most):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("ab>é😀", [5, 4, 1, 1, 1], k=rng.randint(0, 9)))
        for _ in range(4000)
    }
    vocabulary = spark.createDataFrame(
        [(word, len(word)) for word in words], "word string, n long"
    )
    actual = collect_tuples(
        find_single_edit_pairs(
            vocabulary, SpellingSettings(shard_words=3000, partition_words=most)
        )
    )
    expected = [
        [word, other]
        for word, others in find_edit_neighbours(words).items()
        for other in others
        if word < other
    ]
    assert sorted(sorted([word, other]) for word, _, other, _ in actual) == sorted(
        expected
    )
    assert all(
        (len(word), len(other)) == (n, other_n) for word, n, other, other_n in actual
    )


def test_words_with_long_common_prefix_are_split_across_partitions(spark):
    words = [
        "international" + "".join(suffix)
        for suffix in itertools.product("abcd", repeat=4)
    ]
    vocabulary = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n long"
    )
    partitioned_df, row_count = spelling._partition_vocabulary(vocabulary, 64)
    partition_sizes = Counter(
        partition for (partition,) in collect_tuples(partitioned_df, "partition")
    )
    assert max(partition_sizes.values()) <= 64 and partition_sizes.total() == row_count


def test_minimal_acceptor_has_one_state_per_distinct_suffix_set():
    rng = random.Random(2)
    word_lists = [
        sorted({"".join(rng.choices("abc", k=length)) for _ in range(60)})
        for length in (4, 5, 5)
    ]
    words = [word for word_list in word_lists for word in word_list]
    offsets = np.cumsum([0, *map(len, word_lists[:-1])])
    acceptor = Acceptor.minimal(
        np.array([*map(ord, "".join(words))]), np.array([*map(len, words)]), offsets
    )
    suffix_sets = {
        frozenset(
            other[prefix_len:]
            for other in word_list
            if other[:prefix_len] == word[:prefix_len]
        )
        for word_list in word_lists
        for word in word_list
        for prefix_len in range(len(word) + 1)
    }
    assert len(acceptor.first_arc) - 1 == len(suffix_sets)


def test_corrections_break_ties_by_code_point_and_resolve_to_root(spark):
    chain = {"a" * (9 - step) + "b" * step: 2**step for step in range(10)}
    counts = chain | {"colour": 3, "colouz": 6, "colouä": 6, "color": 5, "lonely": 1}
    settings = replace(UNFILTERED_SETTINGS, ratio=2)
    actual = collect_tuples(
        group_spellings(make_occurrences_df(spark, counts | {None: 3}), settings),
        by="word",
    )
    assert actual == brute_force_corrections(counts, settings)
    assert (
        actual[0][:3] == ("a" * 9, "a" * 8 + "b", "b" * 9)
        and ("colour", "colouz", "colouz", 3, 3, 6) in actual
    )
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(make_occurrences_df(spark, counts), SpellingSettings(ratio=1))


def test_edge_case_rows_are_not_truncated_and_only_ascii_is_lowercased(spark):
    rows = [
        *edge_case_rows(),
        (
            1,
            "ÉCOLE École école Ã×b "
            + "x" * 5_001
            + " "
            + "x" * 2_500
            + "y"
            + "x" * 2_499,
        ),
    ]
    words_per_doc = (
        re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())
        for _, text, *_ in rows
    )
    actual = collect_tuples(
        find_spelling_variants(
            with_conflicting_columns(make_documents_df(spark, rows)),
            UNFILTERED_SETTINGS,
        ),
        by="word",
    )
    assert actual == brute_force_corrections(
        Counter(itertools.chain(*words_per_doc)), UNFILTERED_SETTINGS
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_spelling_variants(make_documents_df(spark, []))
    assert (
        result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result_df.count() == 0
    )
