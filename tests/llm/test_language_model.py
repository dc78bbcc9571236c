import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    WORDS,
    make_documents_df,
    edge_case_rows,
    random_text,
    load_texts_by_id,
    sort_null_safe,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, parametrize_query, collect_tuples
from txrisk.llm import queries
from txrisk.llm.language_model import LanguageModel, ModelSettings
from txrisk.llm.parcels import pack_columns, unpack_columns
from txrisk.llm.seating import MAX_TABULATED_CUSTOMERS, RestaurantParams

END_TOKEN = " "


def tokenize_with_end_token(text):
    return [*split_words(text), END_TOKEN]


def fit_baseline_model(training_texts):
    counts = Counter(
        token for text in training_texts for token in tokenize_with_end_token(text)
    )
    denominator = counts.total() + len(counts) + 1

    def score_text(text):
        token_counts = [counts[token] for token in tokenize_with_end_token(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((n + 1) / denominator) for n in token_counts), rel=1e-9
            ),
        )

    return counts.total(), score_text


def table_count_distribution(customers, new_table_weight, discount):
    """Return the distribution of a dish's table count, computed by seating customers sequentially."""
    probs = np.array([0.0, 1.0])
    for seated in range(1, customers):
        probs = np.append(
            probs * (seated - discount * np.arange(len(probs))), 0
        ) + np.append(0, probs * new_table_weight)
        probs /= probs.sum()
    return probs


@parametrize_query(queries.language_model_scores)
def test_query_has_exact_counts_and_beats_baseline_on_held_out_texts(result, data_dir):
    texts = load_texts_by_id(data_dir)
    rows = collect_dicts(result)
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_tokens, score_text = fit_baseline_model(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    assert {
        row["doc_id"]: (row["n_tokens"], row["n_known"], row["base_score"])
        for row in rows
    } == {doc_id: score_text(text) for doc_id, text in texts.items()}
    assert all(
        row["train_tokens"] == train_tokens
        and row["held_out"] == (row["doc_id"] in held_out)
        for row in rows
    )
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


@pytest.mark.parametrize(
    "customers, appeal",
    [
        (2, 0.3),
        (7, 2.0),
        (40, 9.0),
        *[(MAX_TABULATED_CUSTOMERS + 88, appeal) for appeal in (0.01, 4.0, 300.0, 1e5)],
    ],
)
def test_sampled_table_counts_match_conditional_distribution(customers, appeal):
    samples = RestaurantParams(0.8, 1.0).draw_tables(
        np.full(20_000, customers), appeal, np.random.default_rng(0)
    )
    probs = table_count_distribution(customers, appeal, 0.8)
    tables = np.arange(customers + 1)
    assert samples.mean() == pytest.approx(mean := probs @ tables, rel=0.02)
    assert samples.var() == pytest.approx(probs @ (tables - mean) ** 2, rel=0.1)
    assert np.bincount(
        samples, minlength=customers + 1
    ).cumsum() / 20_000 == pytest.approx(probs.cumsum(), abs=0.012)


@pytest.mark.parametrize("discount", [0.1, 0.7, 0.9])
def test_stirling_integral_matches_recurrence(discount):
    params = RestaurantParams(discount, 1.0)
    customers = 3 * MAX_TABULATED_CUSTOMERS
    integrated = params.log_stirling(
        np.array(customers), np.arange(1.0, customers + 1)
    ) + math.lgamma(customers)
    assert integrated == pytest.approx(
        params._stirling_table(customers)[1:, customers], abs=1e-7
    )


@pytest.mark.filterwarnings("error")
def test_table_sampling_handles_large_customer_counts():
    rng = np.random.default_rng(5)
    customers = (10 ** rng.uniform(3, 11, 2000)).astype(np.int64)
    new_table_weights = 10 ** rng.uniform(-12, 11, 2000)
    samples = RestaurantParams(0.9, 1.0).draw_tables(customers, new_table_weights, rng)
    assert ((samples >= 1) & (samples <= customers)).all()


def test_gibbs_sampler_converges_to_exact_restaurant_posterior():
    params = RestaurantParams(0.5, 2.0)
    rng = np.random.default_rng(1)
    customers = np.array([5, 3])
    parent_probs = np.array([0.3, 0.05])
    exact = np.outer(
        *[
            table_count_distribution(count, prob, params.discount)
            for count, prob in zip(customers, parent_probs)
        ]
    )
    for table_counts in np.ndindex(exact.shape):
        exact[table_counts] *= math.prod(
            params.strength + params.discount * n_tables
            for n_tables in range(sum(table_counts))
        )

    tables = np.ones((30_000, 2), dtype=int)
    for _ in range(10):
        new_table_weights = (
            params.draw_openness(tables.sum(axis=1), rng)[:, None] * parent_probs
        )
        tables = params.draw_tables(
            np.tile(customers, len(tables)), new_table_weights.ravel(), rng
        ).reshape(-1, 2)
    empirical = np.bincount(
        np.ravel_multi_index(tables.T, exact.shape), minlength=exact.size
    ) / len(tables)
    assert empirical == pytest.approx(exact.ravel() / exact.sum(), abs=0.01)


def test_scores_match_predictive_rule_without_repeated_bigrams(spark):
    settings = ModelSettings(
        RestaurantParams(0.5, 1.0), RestaurantParams(0.25, 2.0), burn_in=0, samples=1
    )
    model = LanguageModel.fit(make_documents_df(spark, [(1, "a b")]), settings)
    unknown_prob = (2 + 0.25 * 3) / 5 / 4
    known_prob = unknown_prob + 0.75 / 5
    expected = [
        (0.25 + 0.75 * known_prob) ** 3,
        0.75 * unknown_prob * known_prob,
        0.75 * known_prob,
    ]
    scores = model.score(make_documents_df(spark, [(1, "A\tb"), (2, "new"), (3, None)]))
    assert [
        10 ** row["score"] for row in collect_dicts(scores, "doc_id")
    ] == pytest.approx(expected, rel=1e-5)


def sequential_gibbs_scores(
    training_texts, texts, context_params, parent_params, sweeps=300
):
    """Score texts with Teh's Gibbs sampler, reseating one customer at a time and averaging predictions over sweeps."""
    rng = random.Random(0)
    seating = defaultdict(lambda: defaultdict(list))
    bigrams = [
        bigram
        for text in training_texts
        for bigram in pairwise([END_TOKEN, *tokenize_with_end_token(text)])
    ]
    uniform_prob = 1 / (len({word for _, word in bigrams}) + 1)

    def seating_weights(context, word):
        params = parent_params if context is None else context_params
        tables = sum(seating[context].values(), [])
        new_table_weight = (params.strength + params.discount * len(tables)) * (
            sum(seating_weights(None, word)) if context else uniform_prob
        )
        discounted_sizes = [size - params.discount for size in seating[context][word]]
        return [
            weight / (params.strength + sum(tables))
            for weight in (*discounted_sizes, new_table_weight)
        ]

    def update_seating(context, word, delta):
        tables = [*seating[context][word], 0]
        (table,) = rng.choices(
            range(len(tables)), seating_weights(context, word) if delta > 0 else tables
        )
        tables[table] += delta
        seating[context][word] = list(filter(None, tables))
        if context and tables[table] == max(delta, 0):
            update_seating(None, word, delta)

    bigrams_by_text = [
        list(pairwise([END_TOKEN, *tokenize_with_end_token(text)])) for text in texts
    ]
    probs_by_text = [np.zeros(len(text_bigrams)) for text_bigrams in bigrams_by_text]
    for sweep in range(sweeps):
        for bigram, delta in product(bigrams, (-1, 1) if sweep else (1,)):
            update_seating(*bigram, delta)
        for text_bigrams, probs in zip(bigrams_by_text, probs_by_text):
            probs += [sum(seating_weights(*bigram)) / sweeps for bigram in text_bigrams]
    return [np.log10(probs).sum() for probs in probs_by_text]


def test_scores_match_sequential_sampler_with_repeated_bigrams(spark):
    rng = random.Random(4)
    words = [word for rank, word in enumerate(WORDS[:9], 1) for _ in range(18 // rank)]
    training_texts = [random_text(rng, 12, words) for _ in range(30)]
    texts = [random_text(rng, 60, words) for _ in range(5)]
    settings = ModelSettings(RestaurantParams(0.5, 2.0), RestaurantParams(0.3, 1.0))
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate(training_texts)), settings
    )
    scores = model.score(make_documents_df(spark, enumerate(texts)))
    expected = sequential_gibbs_scores(
        training_texts, texts, settings.contexts, settings.parent
    )
    assert [row["score"] for row in collect_dicts(scores, "doc_id")] == pytest.approx(
        expected, rel=0.01
    )


@pytest.mark.parametrize(
    "head_words, fan_out",
    [(1, 1024), (100, 3)],
    ids=["joined words", "relayed parcels"],
)
def test_text_probabilities_sum_to_one(spark, head_words, fan_out):
    rng, words = random.Random(2), WORDS[:5]
    training_rows = [
        (n, random_text(rng, rng.randrange(9), words[:1] * 4 + words[:4]))
        for n in range(80)
    ] + [(80, words[4])]
    symbols = [*words, "unknown"]
    texts = [
        "",
        *symbols,
        *[f"{first} {second}" for first in symbols for second in symbols],
        " ".join(words[:1] * 2000),
    ]
    docs = make_documents_df(spark, enumerate(texts)).repartition(5)
    settings = ModelSettings(
        burn_in=0, samples=2, shard_tokens=100, head_words=head_words, fan_out=fan_out
    )
    scores = LanguageModel.fit(make_documents_df(spark, training_rows), settings).score(
        docs
    )

    # Texts of up to two words determine the Markov chain: each further word multiplies the probability by its bigram's ratio.
    probs = np.array([10 ** row["score"] for row in collect_dicts(scores, "doc_id")])
    one_word_probs = probs[1 : 1 + len(symbols)]
    two_word_probs = probs[1 + len(symbols) : -1].reshape(len(symbols), -1)
    non_empty_probs = one_word_probs @ np.linalg.inv(
        np.eye(len(symbols)) - two_word_probs / one_word_probs[:, None]
    )
    assert probs[0] + non_empty_probs.sum() == pytest.approx(1, abs=1e-4)


def test_edge_case_rows_are_scored_on_their_own_text(spark):
    rows = edge_case_rows()
    docs, (_, score_text) = with_conflicting_columns(
        make_documents_df(spark, rows)
    ), fit_baseline_model(row[1] for row in rows)
    scores = collect_dicts(
        LanguageModel.fit(docs, ModelSettings(burn_in=0, samples=1)).score(docs)
    )
    actual = [
        (row["doc_id"], row["n_tokens"], row["n_known"], row["base_score"])
        for row in scores
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        (doc_id, *score_text(text)) for doc_id, text, _ in rows
    )
    assert all(
        row["perplexity"] == pytest.approx(10 ** (-row["score"] / row["n_tokens"]))
        for row in scores
    )


def test_model_fit_on_empty_corpus_gives_every_token_probability_one(spark):
    model = LanguageModel.fit(
        make_documents_df(spark, []), ModelSettings(burn_in=0, samples=1)
    )
    assert collect_tuples(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0, 1)
    ]
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 1000])
def test_pack_columns_round_trip(rows):
    rng = np.random.default_rng(3)
    columns = rng.integers(2**64, size=(3, rows), dtype=np.uint64) >> rng.integers(
        64, size=(3, rows), dtype=np.uint64
    )
    assert np.array_equal(unpack_columns(pack_columns(*columns)), columns)
