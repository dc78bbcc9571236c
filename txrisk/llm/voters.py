"""Cheap, noisy toxicity voters (labelling functions): word lists, regexes, and lexicons mined from labelled texts.

A lexicon term is a lowercase word or a stem. ``idiot*`` matches every word with that prefix, while
``idiot+`` requires at least one more character.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sqrt, struct, xxhash64

from txrisk.llm.words import (
    TokenizedTexts,
    to_numpy_mask,
    iter_chunk_slices,
    split_words,
    strip_punctuation,
)
from txrisk.operators.ordering import top_n_per_key
from txrisk.session import materialize

# Common abusive English terms by category. Other languages and slang come from labelled examples or the caller.
LEXICONS = {
    "insults": "bastard* clown clowns cretin* dumb dumbass idiot* imbecile* jerk loser losers moron* stupid",
    "contempt": "despicable disgusting filth garbage pathetic scum scumbag* subhuman trash vermin vile worthless",
    "profanity": "asshole* bitch* bullshit cunt* dickhead* fuck* motherfuck* shit shitty slut whore* wanker*",
    "violence": "behead* exterminate* lynch massacre* murder slaughter* strangle* torture*",
}
# Regexes for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:\w+ )?(?:idiot|moron|loser|stupid|fool|pig)",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy|shoot) you\b",
    "dismissal": r"(?i)\b(?:kill yourself|go to hell|drop dead|shut up|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
    "shouting_at_someone": r"\bYOU(?: [A-Z']{2,}){2,}!",
}

STEM_LENGTHS = range(4, 9)

_DENSE_SHARE_THRESHOLD = 0.008
_MAX_HITS_PER_TEXT = 3
_VOTES_PER_TEXT = 2
_MIN_PRECISION = 0.55


@dataclass(frozen=True)
class VoterEnsemble:
    """An ensemble with one voter per pattern, one per supplied lexicon, and three per lexicon group.

    The groups are the supplied lexicons (``given``), each mined lexicon, and all lexicons combined. A group's
    voters fire on at least one hit, at least two hits, and at least two hits that also meet a density threshold.
    """

    given: Mapping[str, Sequence[str]]
    mined: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return list(
            self.vote(
                empty_texts := pa.array([], pa.string()),
                split_normalized_words(empty_texts),
            )
        )

    def vote(self, texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
        """Return each voter's boolean mask over ``texts``, given their ``words`` from :func:`split_normalized_words`."""
        matches = _match_lexicons(words.distinct, {**self.given, **self.mined})

        def count_hits(*lexicon_names: str) -> np.ndarray:
            is_match = np.any(
                [
                    np.zeros(len(words.distinct), dtype=bool),
                    *map(matches.get, lexicon_names),
                ],
                axis=0,
            )
            return np.bincount(
                words.owners[is_match[words.codes]], minlength=len(texts)
            )

        votes = {}
        for group, lexicon_names in (
            {"all": matches, "given": self.given}
            | {name: [name] for name in self.mined}
        ).items():
            hit_counts = count_hits(*lexicon_names)
            thresholds = {
                "once": 1,
                "twice": 2,
                "densely": np.maximum(2, _DENSE_SHARE_THRESHOLD * words.counts),
            }
            votes |= {
                f"{group}_{suffix}": hit_counts >= min_hits
                for suffix, min_hits in thresholds.items()
            }
        votes |= {name: count_hits(name) > 0 for name in self.given}
        return votes | {
            name: to_numpy_mask(pc.match_substring_regex(texts, regex))
            for name, regex in self.patterns.items()
        }


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into lowercase words with leading and trailing punctuation stripped."""
    words = split_words(texts)
    normalized = strip_punctuation(pc.utf8_lower(words.distinct)).dictionary_encode()
    return words._replace(
        distinct=normalized.dictionary, codes=normalized.indices.to_numpy()[words.codes]
    )


def build_voter_ensemble(
    labelled_df: DataFrame,
    lexicons: Mapping[str, Sequence[str]],
    patterns: Mapping[str, str],
) -> VoterEnsemble:
    """Build the voters for a corpus from a sample of its texts, where ``label`` is 1 for toxic ones.

    Two lexicons are mined from the sample. A supplied term that occurs mostly in non-toxic texts is
    removed, as it may be domain jargon or a word in another language.
    """
    counts_df = labelled_df.mapInArrow(
        _count_terms, "term string, texts long, toxic long, hits long"
    )
    counts_df = counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("texts", "toxic", "hits")]
    )
    is_supplied = col("term").isin(
        *[term for terms in lexicons.values() for term in terms]
    )
    counts_df = materialize(counts_df.where(is_supplied | (col("texts") >= 2)))
    benign_df = counts_df.where(
        is_supplied & (col("hits") >= 2 * col("toxic") + _MAX_HITS_PER_TEXT)
    )
    excluded_terms = {row.term for row in benign_df.collect()}
    filtered_lexicons = {
        name: [term for term in terms if term not in excluded_terms]
        for name, terms in lexicons.items()
    }
    return VoterEnsemble(
        filtered_lexicons, _mine_lexicons(labelled_df, counts_df), patterns
    )


def _mine_lexicons(
    labelled_df: DataFrame, counts_df: DataFrame
) -> dict[str, list[str]]:
    """Mine the words and stems that are predictive of toxic examples.

    A candidate must occur in at least two toxic texts and have a high Wilson lower bound on its precision.
    Each toxic text then contributes the best candidate for each of its two top-ranked words, using a stem
    only if it outranks the word itself. This excludes benign words that merely co-occur with abuse, as in a
    heavily duplicated text. It also limits the driver to two terms per example; candidates are not collected.
    """
    toxic_hits, hits = col("toxic"), col("hits")
    precision_bound = (
        toxic_hits + 2 - 2 * sqrt(toxic_hits * (hits - toxic_hits) / hits + 1)
    ) / (hits + 4)
    rank = struct(
        -precision_bound, col("term").endswith("+"), -length("term"), "term"
    ).alias("rank")
    candidates_df = counts_df.where(
        (col("texts") >= 2) & (precision_bound >= _MIN_PRECISION)
    ).select("term", rank)
    terms_df = labelled_df.where("label = 1").select(
        xxhash64("doc_id").alias("example"), "text"
    )
    terms_df = terms_df.mapInArrow(
        _explode_word_terms, "example long, word long, term string"
    )
    best_per_word_df = (
        terms_df.join(candidates_df, "term")
        .groupBy("example", "word")
        .agg(F.min("rank").alias("rank"))
    )
    top_terms_df = top_n_per_key(
        best_per_word_df, ["example"], ["rank"], _VOTES_PER_TEXT
    )
    selected_terms = sorted(
        term for (term,) in top_terms_df.select("rank.term").distinct().collect()
    )
    return {
        "mined_words": [term for term in selected_terms if not term.endswith("+")],
        "mined_stems": [term for term in selected_terms if term.endswith("+")],
    }


def _match_lexicons(
    words: pa.Array, lexicons: Mapping[str, Sequence[str]]
) -> dict[str, np.ndarray]:
    """Return, for each lexicon, a boolean mask of the ``words`` that match it exactly or by stem."""
    matches = {}
    stems_by_length = defaultdict(lambda: defaultdict(list))
    for name, terms in lexicons.items():
        matches[name] = to_numpy_mask(
            pc.is_in(
                words, pa.array([term.removesuffix("*") for term in terms], pa.string())
            )
        )
        for term in terms:
            if term.endswith(("*", "+")):
                stems_by_length[len(term) - 1][name].append(term[:-1])
    lengths = pc.utf8_length(words).to_numpy()
    for stem_length, stems_by_lexicon in stems_by_length.items():
        prefixes = pc.utf8_slice_codeunits(words, 0, stem_length)
        for name, stems in stems_by_lexicon.items():
            matches[name] = matches[name] | (
                to_numpy_mask(pc.is_in(prefixes, pa.array(stems)))
                & (lengths > stem_length)
            )
    return matches


def _generate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words themselves, then their stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, stem_length, np.iinfo(np.int32).max, "+")
        yield pc.if_else(pc.greater(lengths, stem_length), stems, None)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's toxic ``texts``, ``toxic`` hits and total ``hits``, capping the hits per text."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = split_normalized_words(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            for terms in _generate_terms(words.distinct):
                terms = terms.dictionary_encode(null_encoding="encode")
                pair_keys = (
                    terms.indices.to_numpy().astype(np.int64)[words.codes] * len(labels)
                    + words.owners
                )
                pair_keys, hits = np.unique(pair_keys, return_counts=True)
                term_indices, is_toxic, hits = (
                    pair_keys // len(labels),
                    labels[pair_keys % len(labels)],
                    np.minimum(hits, _MAX_HITS_PER_TEXT),
                )
                sums = [
                    np.bincount(term_indices, weights).astype(np.int64)
                    for weights in (is_toxic, is_toxic * hits, hits)
                ]
                yield pa.record_batch(
                    [terms.dictionary, *sums], ["term", "texts", "toxic", "hits"]
                ).drop_null()


def _explode_word_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per term of each distinct word in each example. Word ids are only unique within an example."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = split_normalized_words(batch["text"][chunk])
            pair_keys = np.unique(
                words.codes.astype(np.int64) * len(words.counts) + words.owners
            )
            word_codes, text_indices = np.divmod(pair_keys, len(words.counts))
            for terms in _generate_terms(words.distinct):
                columns = {
                    "example": batch["example"][chunk].take(text_indices),
                    "word": word_codes,
                    "term": terms.take(word_codes),
                }
                yield pa.record_batch(columns).drop_null()
