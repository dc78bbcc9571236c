"""Tests for the quality and toxicity classifiers. All abusive text is synthetic."""

import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    run_corpus_sql,
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    random_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import column, collect_dicts, parametrize_query, collect_tuples
from txrisk.llm import ftrl, queries
from txrisk.llm.ftrl import NUM_BUCKETS, FtrlSettings, train_online
from txrisk.llm.label_model import LabelModel
from txrisk.llm.quality import QualitySettings, fit_quality, ngram_features
from txrisk.llm.rows import labelled_sample
from txrisk.llm.toxicity import ToxicitySettings, fit_toxicity
from txrisk.llm.voters import (
    PATTERNS,
    VoterEnsemble,
    build_voter_ensemble,
    split_normalized_words,
)


def insert_words(rng, text, extra_words):
    words = text.split() + extra_words
    return " ".join(rng.sample(words, len(words)))


@pytest.mark.parametrize(
    "label, threshold, least_recall",
    [
        pytest.param(
            "toxic", 0.7, 0.75, marks=parametrize_query(queries.toxicity_scores)
        ),
        pytest.param(
            "quality", 0.5, 0.98, marks=parametrize_query(queries.quality_scores)
        ),
    ],
)
def test_query_meets_precision_and_recall_on_held_out_labels(
    result, data_dir, label, threshold, least_recall
):
    scored = result.toPandas()
    assert (
        len(scored) == run_corpus_sql("FROM documents", data_dir).num_rows
        and scored.score.between(0, 1).all()
    )
    assert (scored.predicted == (scored.score >= threshold)).all()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    holdout = scored[scored.held_out].merge(
        run_corpus_sql("FROM labels", data_dir).to_pandas()
    )
    assert holdout[holdout.predicted == 1][label].mean() > 0.97
    assert holdout[holdout[label] == 1].predicted.mean() > least_recall


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    training_ids = column(
        queries.load_training_labels(spark, data_dir, "toxic"), "doc_id"
    )
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 3 != 1 for doc_id in training_ids
    )


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    settings = FtrlSettings(alpha=0.3, beta=1.0, l1=0.4, l2=0.1)
    examples = [
        ((rng.permutation(30)[:4], rng.random(4)), rng.random()) for _ in range(200)
    ]
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1.0 + math.sqrt(n[i])) / 0.3 + 0.1)
        )

    for (features, values), label in examples:
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(features, values))
                )
            )
            - label
        )
        for i, x in zip(features, values):
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += (error * x) ** 2
    weights, _ = train_online(examples, np.zeros(30), np.zeros(30), settings)
    assert (
        weights == pytest.approx(list(map(compute_weight, range(30))))
        and 0 < np.count_nonzero(weights) < 30
    )


def test_quality_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{random_text(rng, 4)} {'well said' if n % 2 else 'said well'} {random_text(rng, 4)}",
        )
        for n in range(400)
    ]
    docs = make_documents_df(spark, [*rows, *edge_case_rows()])
    labels = make_labels_df(spark, [(n, n % 2) for n in range(300)])
    model = fit_quality(with_conflicting_columns(docs), labels)
    assert np.allclose(
        fit_quality(docs.repartition(7), labels.repartition(3)).weights, model.weights
    )
    scored = collect_dicts(model.transform(with_conflicting_columns(docs)))
    assert len(scored) == docs.count() and all(
        0 <= row["score"] <= 1 and row["count"] == "mine" for row in scored
    )
    assert all(
        row["predicted"] == row["doc_id"] % 2
        for row in scored
        if row["doc_id"] in range(300, 400)
    )
    assert len({row["score"] for row in scored if not (row["text"] or "").strip()}) == 1


def test_quality_scores_match_reference_shard_averaging(spark, monkeypatch):
    monkeypatch.setattr(ftrl, "_SHARD_BYTES", 25_000)
    rng = random.Random(5)
    settings = FtrlSettings(epochs=2, passes=1)
    docs = make_documents_df(
        spark, [(n, random_text(rng, 9) + " WOW!" * (n % 2)) for n in range(60)]
    )
    labelled_df = docs.selectExpr("doc_id", "double(doc_id % 2) AS label", "text")
    examples = collect_dicts(
        labelled_df.selectExpr(
            "*", f"xxhash64({settings.seed}, doc_id, label, text) AS draw"
        ),
        "draw",
    )
    for example in examples:
        _, buckets, values = map(
            np.concatenate, zip(*ngram_features(pa.array([example["text"]]), 2))
        )
        dense = np.bincount(buckets, values, NUM_BUCKETS)
        example["features"] = np.flatnonzero(dense), dense[dense > 0]

    weights, grad_sq_sum = np.zeros((2, NUM_BUCKETS))
    for _ in range(settings.epochs):
        shards = [
            [
                (row["features"], row["label"])
                for row in examples
                if row["draw"] % 3 == n
            ]
            for n in range(3)
        ]
        shard_weights, shard_grad_sq = np.stack(
            [train_online(shard, weights, grad_sq_sum, settings) for shard in shards],
            axis=1,
        )
        shard_grad_sq -= grad_sq_sum
        weights, grad_sq_sum = (shard_weights * shard_grad_sq).sum(
            axis=0
        ) / shard_grad_sq.sum(axis=0).clip(1e-300), grad_sq_sum + shard_grad_sq.sum(
            axis=0
        )
    model = fit_quality(docs, labelled_df, QualitySettings(training=settings))
    scores = dict(collect_tuples(model.transform(docs), "doc_id", "score"))
    for example in examples:
        buckets, values = example["features"]
        assert scores[example["doc_id"]] == pytest.approx(
            1 / (1 + math.exp(-weights[buckets] @ values))
        )


def test_labelled_sample_respects_limit_and_drops_invalid_labels(spark):
    docs = make_documents_df(
        spark, [*[(n, "text") for n in range(500)], (1, "again"), (None, "text")]
    )
    invalid_labels = [(None, 1), (2, None), (3, 7), (4, 0), (4, 1), (777, 1)]
    examples = labelled_sample(
        docs, make_labels_df(spark, [(1, 1), (1, 1), *invalid_labels]), limit=50, seed=0
    )
    assert collect_tuples(examples, "doc_id", "text", "label") == [(1, "again", 1)]
    assert (
        labelled_sample(
            docs, make_labels_df(spark, [(n, 0) for n in range(900)]), limit=50, seed=0
        ).count()
        == 50
    )


def test_score_is_one_half_without_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "text")])
    for model in (
        fit_quality(single_doc_df, make_labels_df(spark, [])),
        fit_toxicity(empty_df),
    ):
        assert (
            column(model.transform(single_doc_df), "score") == [0.5]
            and model.transform(empty_df).count() == 0
        )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(2)
    y_true = rng.random(200_000) < 0.2
    tpr = np.linspace(0.9, 0.55, 8)
    fpr = np.linspace(0.02, 0.1, 8)
    votes = rng.random((len(y_true), 8)) < np.where(y_true[:, None], tpr, fpr)
    votes = np.column_stack([votes, votes[:, 7], votes[:, 7]]).astype(np.uint8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies[:8] == pytest.approx(
        np.column_stack([1 - fpr, tpr]), abs=0.02
    )
    assert model.correlations[7, 9] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0] * 7 + [1] * 3, [1] * 3 + [0] * 7])
    )
    assert correlated_posterior < 0.05 < 0.8 < independent_posterior
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.99


def test_label_model_matches_brute_force_em_over_all_trees():
    rng = np.random.default_rng(6)
    y_true = rng.random(4000) < 0.3
    votes = (
        rng.random((4000, 3))
        < np.where(y_true[:, None], [0.9, 0.7, 0.6], [0.05, 0.1, 0.2])
    ).astype(np.uint8)
    votes[::2, 2] = votes[::2, 1]
    labels = np.where(np.arange(4000) < 1000, y_true, np.nan)
    posterior = votes.sum(axis=1) >= 2

    def tree_likelihood(weight, root):
        def marginal_counts(*voters):
            cells = votes[:, voters] @ 2 ** np.arange(len(voters))
            return np.bincount(cells, weight)[cells]

        return np.prod(
            [marginal_counts(root, leaf) for leaf in {0, 1, 2} - {root}], axis=0
        ) / marginal_counts(root)

    for _ in range(200):
        weights = np.stack(
            [
                1 - (positive_prob := np.where(np.isnan(labels), posterior, labels)),
                positive_prob,
            ]
        )
        tree_joints = [
            np.stack([tree_likelihood(weight, root) for weight in weights])
            for root in range(3)
        ]
        best_joint = max(tree_joints, key=lambda joint: (weights * np.log(joint)).sum())
        posterior = best_joint[1] / best_joint.sum(axis=0)
    assert LabelModel.fit(votes, np.ones(4000), labels).posterior(
        votes
    ) == pytest.approx(posterior, abs=0.005)


def test_term_mining_does_not_limit_term_count_or_length(spark):
    words = [
        "".join(letters)
        for letters in itertools.product("abcdefghijklmnopqrs", repeat=3)
    ] + ["z" * 99]
    rows = [(n, f"{word} " * 3, 1.0) for n, word in enumerate(words * 2)]
    ensemble = build_voter_ensemble(
        spark.createDataFrame(rows, "doc_id long, text string, label double"), {}, {}
    )
    assert ensemble.mined["mined_words"] == words


def test_each_pattern_and_term_type_votes_on_matching_texts():
    texts = [
        "You're such a total fool",
        "we will hurt you",
        "Just SHUT UP.",
        "what the f*ck",
        "YOU NEVER LEARN!",
    ]
    texts = pa.array([*texts, "(Grub), grubs!", "blarg", "blargs", "you are welcome"])
    votes = VoterEnsemble({"own": ["grub*", "blarg+"]}, {}, PATTERNS).vote(
        texts, split_normalized_words(texts)
    )
    matched_rows = {
        name: np.flatnonzero(votes[name]).tolist()
        for name in (*PATTERNS, "own", "given_twice")
    }
    assert matched_rows == {name: [index] for index, name in enumerate(PATTERNS)} | {
        "own": [5, 7],
        "given_twice": [5],
    }


def test_drops_toxic_documents_without_labels(spark):
    rng = random.Random(3)
    toxic_terms = ["idiot", "morons", "scum", "worthless", "shut up", "you stupid fool"]
    rows = [
        (
            n,
            insert_words(
                rng, random_text(rng, 40), rng.sample(toxic_terms, 3 * (n % 8 == 0))
            ),
            None,
        )
        for n in range(400)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, *edge_case_rows()])
    )
    filtered_df = fit_toxicity(docs).drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert sort_null_safe(
        row[:3] for row in collect_tuples(filtered_df)
    ) == sort_null_safe([*[row for row in rows if row[0] % 8], *edge_case_rows()])


def test_labels_add_mined_stems_and_prune_benign_terms(spark):
    rng = random.Random(4)

    def make_extra_words(doc_id):
        return (
            [f"grobz{random_text(rng, 1)}" for _ in range(3)]
            if doc_id % 8 == 0
            else ["garbage"] * 2 * (doc_id % 3 == 0)
        )

    docs = make_documents_df(
        spark,
        [
            (n, insert_words(rng, random_text(rng, 40), make_extra_words(n)))
            for n in range(600)
        ],
    )
    model = fit_toxicity(
        docs, make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(120)])
    )
    assert (
        model.panel.mined["mined_stems"] == ["grobz+"]
        and "garbage" not in model.panel.given["contempt"]
    )
    assert column(model.transform(docs).where("predicted = 1"), "doc_id") == list(
        range(0, 600, 8)
    )


def test_rejects_too_many_voters(spark):
    with pytest.raises(ValueError, match="voters"):
        fit_toxicity(
            make_documents_df(spark, []),
            settings=ToxicitySettings(patterns={str(n): "x" for n in range(20)}),
        )
