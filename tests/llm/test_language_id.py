import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    WORDS,
    run_corpus_sql,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, parametrize_query, collect_tuples
from txrisk.llm import queries
from txrisk.llm.char_ngrams import CharacterTfidf
from txrisk.llm.ftrl import FtrlSettings
from txrisk.llm.language_id import LanguageIdentifier, LanguageSettings, train_online
from txrisk.llm.whitening import Whitener

# Synthetic languages. The first two share a third of their vocabulary.
LANGUAGE_VOCABULARIES = {
    "aa": WORDS[:60],
    "bb": WORDS[40:],
    "ru": ["да", "нет", "было"],
    "zh": ["中文", "你好", "世界"],
}


def make_corpus_df(spark, seed, num_docs, words):
    rng = random.Random(seed)
    languages = rng.choices(list(LANGUAGE_VOCABULARIES), [10, 10, 1, 1], k=num_docs)
    rows = [
        (n, f"{random_text(rng, words, LANGUAGE_VOCABULARIES[language])} {n}", language)
        for n, language in enumerate(languages)
    ]
    return make_documents_df(spark, rows).withColumnRenamed("source", "lang")


@parametrize_query(queries.predicted_languages)
def test_query_predicts_language_of_held_out_documents(result, data_dir):
    docs = run_corpus_sql(
        "SELECT doc_id, lang, text FROM documents ORDER BY doc_id", data_dir
    ).to_pylist()
    predictions = collect_dicts(result, "doc_id")
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in docs
    ]
    assert [row["lang_pred"] == "und" for row in predictions] == [
        not any(map(str.isalpha, doc["text"])) for doc in docs
    ]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(predictions, docs)
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97 and all(
        0 <= row["score"] <= 1 for row in predictions
    )


def test_vectors_match_reference_tfidf(spark):
    texts = [
        "The cat,  THE hat!",
        "ÉTÉ 中文 हिंदी",
        "",
        "12 ?",
        "the the the",
        "the the the",
    ]
    normalized = [re.sub(r"[\s\d,!?]+", " ", f" {text.lower()} ") for text in texts]
    ngram_counts = [
        Counter(
            text[n : n + size]
            for size in (1, 2, 3)
            for n in range(len(text) - size + 1)
        )
        for text in normalized
    ]
    doc_freq = Counter(ngram for counts in ngram_counts for ngram in counts)

    rows, _, values = CharacterTfidf.fit(
        make_documents_df(spark, enumerate(texts)), 3, 20
    ).vectors(pa.array(texts))
    for row, counts in enumerate(ngram_counts):
        expected = np.array(
            [
                (1 + math.log(n)) * (1 + math.log(7 / (1 + doc_freq[ngram])))
                for ngram, n in counts.items()
            ]
        )
        assert np.sort(values[rows == row]) == pytest.approx(
            np.sort(expected) / np.linalg.norm(expected), rel=1e-6
        )


def test_online_update_matches_closed_form_ftrl():
    rng = np.random.default_rng(1)
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    examples = [
        (rng.choice(6, 3, replace=False), rng.random(3), rng.integers(3))
        for _ in range(40)
    ]
    weights = np.zeros((6, 3))
    gradients = []
    proximal_sum = np.zeros((6, 3))
    sigma_sum = np.zeros((6, 3))
    for buckets, values, label in examples:
        dense = np.bincount(buckets, values, 6)
        exp_logits = np.exp(dense @ weights)
        gradients.append(
            np.outer(dense, exp_logits / exp_logits.sum() - np.eye(3)[label])
        )
        sigma = (
            np.sqrt(np.sum(np.square(gradients), axis=0)) / settings.alpha - sigma_sum
        )
        proximal_sum = proximal_sum + sigma * weights
        sigma_sum = sigma_sum + sigma
        neg_z = proximal_sum - np.sum(gradients, axis=0)
        weights = (
            np.sign(neg_z)
            * np.maximum(np.abs(neg_z) - settings.l1, 0)
            / (sigma_sum + settings.beta / settings.alpha + settings.l2)
        )

    z, grad_sq_sum = np.zeros((2, 6, 3))
    train_online(examples, z, grad_sq_sum, settings)
    assert (
        settings.weights(z, grad_sq_sum) == pytest.approx(weights)
        and 0 < np.count_nonzero(weights) < weights.size
    )


def test_scores_are_calibrated_on_ambiguous_texts_and_rare_languages_are_learned(spark):
    settings = LanguageSettings(max_examples=6000, calibration_share=0.3)
    model = LanguageIdentifier.fit(
        make_corpus_df(spark, 2, 8000, words=1), settings=settings
    )
    predictions = model.transform(make_corpus_df(spark, 3, 4000, words=1)).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    is_low_confidence = predictions.score < 0.8
    assert (
        is_correct[predictions.lang.isin(["ru", "zh"])].all()
        and is_correct.mean() > 0.8
    )
    assert (
        predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.04)
        and is_correct[is_low_confidence].mean() < 0.7
    )
    assert (
        model.temperature != 1
        and np.count_nonzero(model.weights) < 0.01 * model.weights.size
    )


def test_edge_case_rows_keep_columns_and_texts_without_letters_are_undetermined(spark):
    rows = [
        *edge_case_rows(),
        (1, "123 ... €", "web"),
        (2, "да " * 5 + "中文 " * 90_000, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).withColumnRenamed("source", "lang")
    )
    model = LanguageIdentifier.fit(
        make_corpus_df(spark, 4, 400, words=8).unionByName(
            docs.select("doc_id", "text", "lang")
        )
    )
    predictions_df = model.transform(docs, score="confidence")
    predictions_by_id = {
        doc_id: rest
        for doc_id, *rest in collect_tuples(
            predictions_df, "doc_id", "lang_pred", "confidence"
        )
    }
    assert predictions_df.columns == [
        *docs.columns,
        "lang_pred",
        "confidence",
    ] and predictions_df.count() == len(rows)
    assert [predictions_by_id[doc_id] for doc_id in (1, 9002, 9003, 9004)] == [
        ["und", 0]
    ] * 4 and predictions_by_id[2][0] == "zh"


def test_logits_for_many_languages_match_dense_product_within_memory_limit():
    rng = random.Random(6)
    vectorizer = CharacterTfidf(3, np.ones(2**12))
    weights = np.random.default_rng(6).standard_normal((2**12 + 1, 300))
    weights[:-1:3] = 0
    model = LanguageIdentifier(tuple(map(str, range(300))), vectorizer, weights)
    texts = pa.array(
        [
            "",
            random_text(rng, 5_000, WORDS),
            *[random_text(rng, 15, WORDS) for _ in range(1_500)],
        ]
    )
    rows, buckets, values = vectorizer.vectors(texts)
    dense = np.zeros((len(texts), len(weights)))
    dense[rows, buckets], dense[:, -1] = values, 1

    tracemalloc.start()
    logits = model.logits(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(logits, dense @ weights) and peak_bytes < 50 * 2**20


def test_size_limited_model_round_trips_through_save_and_load(spark, tmp_path):
    docs = make_corpus_df(spark, 7, 300, words=8)
    path = str(tmp_path / "model")
    model = LanguageIdentifier.fit(docs, settings=LanguageSettings(max_weights=2**12))
    model.save(spark, path)
    loaded = LanguageIdentifier.load(spark, path)
    assert loaded.weights.shape == (2**10 + 1, 4)
    assert collect_dicts(loaded.transform(docs), "doc_id") == collect_dicts(
        model.transform(docs), "doc_id"
    )
    with pytest.raises(ValueError, match="holds no whitener"):
        Whitener.load(spark, path)
    with pytest.raises(ValueError, match="over 3 values"):
        LanguageIdentifier.fit(docs, settings=LanguageSettings(max_languages=3))


def test_language_is_undetermined_without_training_examples(spark):
    docs = make_corpus_df(spark, 5, 3, words=2)
    model = LanguageIdentifier.fit(docs.limit(0))
    assert (
        collect_tuples(model.transform(docs), "lang_pred", "score") == [("und", 0)] * 3
    )
    assert model.transform(docs.limit(0)).count() == 0
