"""A toxicity classifier trained with weak supervision.

Lexicon and regex voters (labelling functions) are applied to every document. A generative label model
estimates their accuracies and correlations from the corpus's vote patterns, and maps each pattern to a
probability. A linear classifier is then trained on these soft labels. Its features include the words as
well as the votes, so it also learns words that co-occur with lexicon terms.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from txrisk.llm.ftrl import (
    SparseFeatures,
    FtrlSettings,
    LinearClassifier,
    build_hashed_features,
    fit_classifier,
)
from txrisk.llm.label_model import LabelModel
from txrisk.llm.rows import labelled_sample, sanitize_text
from txrisk.llm.voters import (
    LEXICONS,
    PATTERNS,
    VoterEnsemble,
    build_voter_ensemble,
    split_normalized_words,
)
from txrisk.llm.words import hash_words, with_arrow_batch_limit, iter_chunk_slices

# There are at most 2 ** MAX_VOTERS vote patterns, and only their counts are collected to the driver.
MAX_VOTERS = 22


@dataclass(frozen=True)
class ToxicitySettings:
    """Voter definitions and the score threshold at or above which a text is classified as toxic.

    Lexicon mining and classifier training each use a hash-based sample of at most ``max_examples``
    documents. The label model is fitted on the votes for all documents.
    """

    lexicons: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            name: terms.split() for name, terms in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    threshold: float = 0.7
    max_examples: int = 20_000
    training: FtrlSettings = FtrlSettings(epochs=2)


@dataclass(frozen=True)
class ToxicityModel:
    panel: VoterEnsemble
    label_model: LabelModel
    classifier: LinearClassifier
    threshold: float

    def transform(
        self, docs: DataFrame, score: str = "score", prediction_col: str = "predicted"
    ) -> DataFrame:
        """Add score and prediction columns. See :meth:`LinearClassifier.transform`."""
        return self.classifier.transform(docs, self.threshold, score, prediction_col)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns and duplicate rows."""
        return with_arrow_batch_limit(docs).where(
            self.classifier.score(docs) < self.threshold
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``. Optional ``labels`` provide a ``label`` (1 for toxic) per ``doc_id``.

    Labels are only used to mine lexicons and anchor the label model; the classifier is not trained on them.
    Null ids, null labels and ids with conflicting labels are treated as unlabelled. Rows with a null id
    contribute votes but are not sampled, and duplicate ids are sampled once. If the sample is empty, every
    text scores 0.5.
    """
    docs = with_arrow_batch_limit(docs.select("doc_id", sanitize_text().alias("text")))
    placeholder_labels_df = docs.select("doc_id", lit(0).alias("label"))
    sample_docs = partial(labelled_sample, docs, limit=settings.max_examples)
    labelled_df = sample_docs(
        placeholder_labels_df.limit(0) if labels is None else labels,
        seed=settings.training.seed,
    )
    ensemble = build_voter_ensemble(
        with_arrow_batch_limit(labelled_df), settings.lexicons, settings.patterns
    )
    num_voters = len(ensemble.names)
    if num_voters > MAX_VOTERS:
        raise ValueError(
            f"The lexicons and patterns make {num_voters} voters; merge some, as {MAX_VOTERS} is the most"
        )

    @arrow_udf("long")
    def compute_vote_bitmask(texts: pa.Array) -> pa.Array:
        bitmasks = np.zeros(len(texts), dtype=np.int64)
        for chunk in iter_chunk_slices(texts):
            for voter_index, votes in enumerate(
                ensemble.vote(
                    texts[chunk], split_normalized_words(texts[chunk])
                ).values()
            ):
                bitmasks[chunk] |= votes.astype(np.int64) << voter_index
        return pa.array(bitmasks)

    def unpack_votes(bitmasks: pa.Array) -> np.ndarray:
        return (bitmasks.to_numpy()[:, None] >> np.arange(num_voters) & 1).astype(
            np.uint8
        )

    votes_df = docs.unionByName(labelled_df, allowMissingColumns=True).select(
        compute_vote_bitmask("text").alias("ballot"), "label"
    )
    vote_counts = votes_df.groupBy("ballot", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    label_model = LabelModel.fit(
        unpack_votes(vote_counts["ballot"]),
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
    )

    @arrow_udf("double")
    def compute_posterior(bitmasks: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(unpack_votes(bitmasks)))

    training_df = sample_docs(
        placeholder_labels_df, seed=settings.training.seed + 1
    ).withColumn("label", compute_posterior(compute_vote_bitmask("text")))
    classifier = fit_classifier(
        training_df, partial(_build_features, panel=ensemble), settings.training
    )
    return ToxicityModel(ensemble, label_model, classifier, settings.threshold)


def _build_features(texts: pa.Array, panel: VoterEnsemble) -> list[SparseFeatures]:
    """Build hashed word features, plus a bias term and the votes in the first buckets."""
    words = split_normalized_words(texts)
    buckets, rows = np.nonzero(
        [np.ones(len(texts), dtype=bool), *panel.vote(texts, words).values()]
    )
    return [
        build_hashed_features(words.owners, hash_words(words.distinct)[words.codes]),
        SparseFeatures(rows, buckets, np.ones(len(rows))),
    ]
