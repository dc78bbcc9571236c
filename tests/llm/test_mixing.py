import itertools
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    WORDS,
    run_corpus_sql,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    get_query_plan,
    collect_dicts,
    parametrize_query,
    collect_tuples,
    watching_checkpoints,
)
from txrisk.llm import mixing, queries
from txrisk.llm.domains import POOLED_FRACTION, WORD_BUCKETS, DomainClassifier
from txrisk.llm.mixing import (
    MixSettings,
    fit_sampling_rates,
    mix_sources,
    plan_mix,
    plan_source_mix,
)
from txrisk.llm.rows import apply_copy_counts
from txrisk.session import as_table

TOPIC_VOCABULARIES = {"web": WORDS[:40], "books": WORDS[30:70], "code": WORDS[60:]}
MEMBERSHIPS_SCHEMA = (
    "doc_id long, text_hash long, rows long, n_tokens long, posterior array<double>"
)


def make_corpus_rows(seed, size):
    rng = random.Random(seed)
    topics = rng.choices(list(TOPIC_VOCABULARIES), [7, 2, 1], k=size)
    return [
        (
            doc_id,
            random_text(rng, rng.randint(20, 60), TOPIC_VOCABULARIES[topic]),
            topic,
        )
        for doc_id, topic in enumerate(topics)
    ]


def make_labelled_df(spark):
    return make_documents_df(spark, make_corpus_rows(1, 150)).withColumnRenamed(
        "source", "domain"
    )


def expected_tokens(plan):
    return sum(
        row["rate"] * row.get("rows", 1) * row["n_tokens"] * np.array(row["posterior"])
        for row in plan
    )


def bounded_least_squares(matrix, targets, upper_bound):
    """Return the minimum squared error by trying every variable at its lower bound, at its upper bound and free."""
    min_error = np.inf
    for candidate in map(
        np.array, itertools.product([0, upper_bound, np.nan], repeat=matrix.shape[1])
    ):
        is_free = np.isnan(candidate)
        candidate[is_free] = np.linalg.lstsq(
            matrix[:, is_free], targets - matrix[:, ~is_free] @ candidate[~is_free]
        )[0]
        if (candidate >= 0).all() and (candidate <= upper_bound).all():
            min_error = min(min_error, ((matrix @ candidate - targets) ** 2).sum())
    return min_error


@parametrize_query(queries.source_mix)
def test_query_matches_temperature_scaled_weights(result, data_dir):
    def token_targets(column):
        sizes_sql = f"SELECT sum(strlen(text))::DOUBLE FROM documents GROUP BY {column} ORDER BY {column}"
        weights = np.sqrt(run_corpus_sql(sizes_sql, data_dir)[0])
        return weights / weights.sum() * sum(row["n_tokens"] for row in plan)

    plan = collect_dicts(result, "doc_id")
    docs = run_corpus_sql("FROM documents ORDER BY doc_id", data_dir).to_pandas()
    assert [row["doc_id"] for row in plan] == list(docs.doc_id)
    assert expected_tokens(plan) == pytest.approx(token_targets("lang"), rel=1e-3)
    tokens_by_source = (
        docs.assign(tokens=[row["rate"] * row["n_tokens"] for row in plan])
        .groupby("source")
        .tokens.sum()
    )
    assert tokens_by_source.to_numpy() == pytest.approx(
        token_targets("source"), rel=1e-3
    )
    assert (docs.lang == [row["domain"] for row in plan]).mean() > 0.95


def test_posteriors_match_reference_naive_bayes(spark):
    classifier = DomainClassifier.fit(make_labelled_df(spark), TOPIC_VOCABULARIES)
    words_df = spark.createDataFrame([(word,) for word in WORDS], "word string")
    bucket_by_word = dict(
        collect_tuples(
            words_df.selectExpr("word", f"pmod(xxhash64(word), {WORD_BUCKETS})")
        )
    )
    counts = {topic: Counter() for topic in TOPIC_VOCABULARIES}
    for _, text, topic in make_corpus_rows(1, 150):
        counts[topic].update(map(bucket_by_word.get, text.split()))
    pooled_counts = sum(counts.values(), Counter())
    rng = random.Random(5)

    def likelihood(word, topic_counts):
        pooled_prob, topic_prob = (
            counter[bucket_by_word[word]] / counter.total()
            for counter in (pooled_counts, topic_counts)
        )
        return POOLED_FRACTION * pooled_prob + (1 - POOLED_FRACTION) * topic_prob

    rows = [(doc_id, random_text(rng, doc_id)) for doc_id in range(60)]
    for (_, text), row in zip(
        rows,
        collect_dicts(
            classifier.memberships(make_documents_df(spark, rows * 2)), "doc_id"
        ),
        strict=True,
    ):
        odds = np.array(
            [
                np.prod([likelihood(word, topic_counts) for word in text.split()])
                for topic_counts in counts.values()
            ]
        )
        odds **= 1 / classifier.temperature
        assert row["posterior"] == pytest.approx(odds / odds.sum(), abs=1e-6)


def test_temperature_increases_for_repetitive_texts(spark):
    rng = random.Random(6)
    topics = [rng.choice(["web", "books"]) for _ in range(600)]
    noisy_words = [
        topic if rng.random() < 0.8 else rng.choice(["web", "books"])
        for topic in topics
    ]
    rows = [
        (n, f"{word} " * 50 + f"n{n}", topic)
        for n, (word, topic) in enumerate(zip(noisy_words, topics))
    ]
    labelled_df = make_documents_df(spark, rows).withColumnRenamed("source", "domain")
    classifier = DomainClassifier.fit(labelled_df, ["web", "books"])
    [membership] = collect_dicts(
        classifier.memberships(make_documents_df(spark, [(1, "web " * 50)]))
    )
    assert classifier.temperature > 10 and membership["posterior"][0] == pytest.approx(
        0.9, abs=0.06
    )


@pytest.mark.parametrize(
    "source_weights", [(), (1, 3)], ids=["domains", "domains and sources"]
)
def test_capped_rates_reach_bounded_optimum_with_one_materialization(
    spark, source_weights
):
    rng = np.random.default_rng(7)
    tokens = rng.integers(20, 200, 7)
    posteriors = rng.dirichlet([0.5, 0.3, 0.2], 7)
    weights = np.array([1, 2, 3])
    rows = [(n, 0, 1, int(tokens[n]), posteriors[n].tolist(), n % 2) for n in range(7)]
    memberships = spark.createDataFrame(
        rows, f"{MEMBERSHIPS_SCHEMA}, source_number int"
    )
    with mock.patch.object(
        mixing, "as_table", wraps=as_table
    ) as as_table_spy, watching_checkpoints(spark, print) as checkpoints:
        rates_df = fit_sampling_rates(
            memberships, weights.tolist(), MixSettings(max_rate=1), source_weights
        )
    assert as_table_spy.call_count == 1 and not checkpoints

    shares = posteriors
    targets = weights / weights.sum() * tokens.sum()
    if source_weights:
        shares = np.c_[shares, np.eye(2)[np.arange(7) % 2]]
        targets = np.r_[targets, tokens.sum() * np.r_[0.25, 0.75]]
    scale = 1 / np.sqrt(tokens @ shares)
    matrix = (tokens[:, None] * shares * scale).T
    rates = [row["rate"] for row in collect_dicts(rates_df, "doc_id")]
    error = ((matrix @ rates - targets * scale) ** 2).sum()
    assert error == pytest.approx(
        bounded_least_squares(matrix, targets * scale, 1), rel=1e-4
    )


def test_fit_raises_when_not_converged(spark):
    memberships = spark.createDataFrame(
        [(1, 0, 1, 100, [0.6, 0.4]), (2, 0, 1, 100, [0.4, 0.6])], MEMBERSHIPS_SCHEMA
    )
    with pytest.raises(RuntimeError, match="not converged"):
        fit_sampling_rates(memberships, [11, 9], MixSettings(max_steps=3))


def test_unlabelled_documents_are_mixed_by_predicted_domain(spark):
    docs = make_documents_df(spark, make_corpus_rows(2, 15_000))
    weights = {"web": 0.3, "books": 0.4, "code": 0.3}
    with watching_checkpoints(spark, lambda df, _: get_query_plan(df)) as query_plans:
        plan = plan_mix(
            docs.drop("source"),
            make_labelled_df(spark),
            weights,
            settings=MixSettings(budget=500_000),
        )
        mixed = collect_dicts(apply_copy_counts(docs, plan))
    assert expected_tokens(collect_dicts(plan)) == pytest.approx(
        [150_000, 200_000, 150_000], rel=1e-3
    )
    tokens_by_topic = {
        topic: sum(len(row["text"].split()) for row in mixed if row["source"] == topic)
        for topic in TOPIC_VOCABULARIES
    }
    assert tokens_by_topic == pytest.approx(
        {topic: 500_000 * weight for topic, weight in weights.items()}, rel=0.04
    )
    memberships = DomainClassifier.fit(
        make_labelled_df(spark), TOPIC_VOCABULARIES
    ).memberships(docs)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*query_plans, get_query_plan(memberships)])
    )


def test_unambiguous_text_overrides_declared_source_but_empty_text_does_not(spark):
    rng = random.Random(3)
    rows = [
        (1, random_text(rng, 50, WORDS[70:]), "web"),
        (2, "", "books"),
        (3, WORDS[35], None),
        (4, None, "other"),
    ]
    memberships = DomainClassifier.fit(
        make_labelled_df(spark), TOPIC_VOCABULARIES
    ).memberships(make_documents_df(spark, rows), "source")
    code, blank, ambiguous, unknown = (
        row["posterior"] for row in collect_dicts(memberships, "doc_id")
    )
    assert (
        code[2] > 0.99
        and blank[1] == pytest.approx(0.9 + 0.1 / 3)
        and unknown == pytest.approx([1 / 3] * 3)
    )
    assert min(ambiguous[:2]) > 0.25 > ambiguous[2]


def test_each_long_tail_source_gets_its_own_target(spark):
    lengths = [400 if i % 10 == 0 else 40 + i for i in range(70)]
    rows = [(i, f"w{i:02d} " * length, f"s{i:02d}") for i, length in enumerate(lengths)]
    plan = collect_dicts(plan_source_mix(make_documents_df(spark, rows)), "doc_id")
    weights = np.sqrt(lengths)
    assert [row["domain"] for row in plan] == [source for _, _, source in rows]
    assert expected_tokens(plan) == pytest.approx(
        weights / weights.sum() * sum(lengths), rel=1e-3
    )


@pytest.mark.parametrize("max_rate", [1, 4])
def test_small_source_is_capped_at_max_rate_without_reducing_others(
    spark, caplog, max_rate
):
    rows = [
        (0, "rare " * 50, "tiny"),
        *[(doc_id, "common " * 50, "large") for doc_id in range(1, 401)],
    ]
    tiny, *large = collect_dicts(
        plan_source_mix(
            make_documents_df(spark, rows), settings=MixSettings(max_rate=max_rate)
        ),
        "doc_id",
    )
    weights = np.sqrt([len("rare "), 400 * len("common ")])
    tiny_target, large_target = 401 * 50 * weights / weights.sum()
    assert sum(50 * row["rate"] for row in large) == pytest.approx(
        large_target, rel=1e-3
    )
    assert tiny["rate"] == tiny["copies"] == max_rate
    assert (
        f"'tiny' expects {50 * max_rate} of {tiny_target:.0f} tokens" in caplog.text
        and "'large'" not in caplog.text
    )


def test_balanced_corpus_is_unchanged(spark, caplog):
    rows = [
        (doc_id, f"{source} " * 50, source)
        for doc_id, source in enumerate(["news", "code"] * 100)
    ]
    mixed = collect_tuples(
        mix_sources(make_documents_df(spark, rows), settings=MixSettings(max_rate=1)),
        by="doc_id",
    )
    assert (
        len(mixed) == len(rows)
        and mixed == rows
        and "misses its targets" not in caplog.text
    )


def test_infeasible_targets_clamp_rates_to_bounds(spark, caplog):
    memberships = spark.createDataFrame(
        [(1, 0, 1, 100, [0.8, 0.2]), (2, 0, 2, 50, [0.0, 1.0])], MEMBERSHIPS_SCHEMA
    )
    rates_df = fit_sampling_rates(
        memberships, [1, 0], MixSettings(budget=1000, max_rate=2)
    )
    assert collect_tuples(rates_df, "rate", "copies", by="doc_id") == [(2, 2), (0, 0)]
    assert "misses its targets" in caplog.text
    with pytest.raises(ValueError, match="negative"):
        fit_sampling_rates(memberships, [2, -1])


def test_edge_case_rows_are_sampled_as_planned_and_keep_all_columns(spark, as_if_large):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*edge_case_rows(), *make_corpus_rows(4, 40)])
    )
    plan = plan_source_mix(docs)
    mixed = apply_copy_counts(docs, plan)
    planned_copies = Counter()
    for row in collect_dicts(plan):
        planned_copies[row["doc_id"]] += row["copies"]
        assert 0 <= row["rate"] <= 4 and sum(row["posterior"]) == pytest.approx(1)
        assert row["rows"] == 1 + (row["doc_id"] == 9001)
    assert (
        mixed.columns == docs.columns
        and Counter(row[0] for row in collect_tuples(mixed)) == planned_copies
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b", None), (2, "c", None)]], ids=["empty", "no sources"]
)
def test_corpus_without_sources_is_unchanged(spark, rows):
    assert (
        collect_tuples(
            mix_sources(
                make_documents_df(spark, rows), settings=MixSettings(max_rate=1)
            ),
            by="doc_id",
        )
        == rows
    )
