"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Matching pairs are found by composing the vocabulary's minimal acceptor with a single-edit transducer and with
itself. A single edit leaves either the first or the second half of a word unchanged, so the composition splits
into *partitions*: for each length, the states reached by reading a first half, or a second half in reverse.
Oversized partitions are split recursively in the same way. Each task builds one acceptor with the initial
states of many partitions and enumerates their pairs. Every pair comes from exactly one partition, and no task
needs the whole vocabulary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from txrisk.functions.numbers import total
from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.llm.acceptors import (
    TO_INSERT,
    TO_INSERT_OR_APPEND,
    TO_REPLACE,
    Acceptor,
    find_accepted_pairs,
)
from txrisk.llm.rows import sanitize_text
from txrisk.llm.words import to_code_points
from txrisk.operators.joins import skew_aware_join
from txrisk.session import as_table, materialize_with_metrics, get_shuffle_partitions

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PAIR_SCHEMA = "word string, n long, other string, other_n long"


@dataclass(frozen=True)
class SpellingSettings:
    """Thresholds and partition sizes for grouping spelling variants.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences, and its preferred form must
    be at least ``ratio`` times as frequent. The other two settings only affect performance: a task processes
    about ``shard_words`` words at a time, from partitions of at most ``partition_words`` words.
    """

    min_length: int = 6
    min_count: int = 5
    ratio: float = 5
    shard_words: int = 100_000
    partition_words: int = 20_000


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated. A null text yields no words, and duplicate rows yield duplicate words.
    """
    tokens = regexp_extract_all(
        sanitize_text(), lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    is_ascii = octet_length("run") == length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def find_spelling_variants(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Extract the words from ``docs`` and group them with :func:`group_spellings`."""
    return group_spellings(
        extract_word_occurrences(docs, settings.min_length), settings
    )


def group_spellings(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Map each ``word`` that meets the length and count thresholds to its preferred spelling.

    Returns one row per word. ``n`` is its occurrence count, and ``n_near`` is its number of neighbours: words
    one code point insertion, deletion or substitution away. ``form`` is the most frequent neighbour, with ties
    broken by the smallest, and ``form_n`` is its count; both are null unless it is at least ``ratio`` times as
    frequent as the word. ``root`` is the word reached by following ``form`` transitively. Null words and all
    other columns are dropped, and an empty input returns no rows.
    """
    if settings.ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, so the ratio must be above 1"
        )
    word_counts = (
        occurrences.where(length("word") >= settings.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = as_table(word_counts.where(col("n") >= settings.min_count))

    def build_neighbour_columns(
        word_col: str, neighbour_col: str, count_col: str
    ) -> dict:
        return {
            "word": col(word_col),
            "near": struct(
                (-col(count_col)).alias("rarity"), col(neighbour_col).alias("form")
            ),
        }

    symmetric_pairs = find_single_edit_pairs(vocabulary, settings).select(
        explode_variants(
            [
                build_neighbour_columns("word", "other", "other_n"),
                build_neighbour_columns("other", "word", "n"),
            ]
        )
    )
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), F.min("near").alias("near")
    )
    form = when(-col("near.rarity") >= settings.ratio * col("n"), col("near"))
    columns = alias_columns(
        form=form["form"], n_near=zeroifnull("n_near"), form_n=-form["rarity"]
    )
    words = as_table(
        vocabulary.join(neighbour_stats, "word", "left").select("word", "n", *columns)
    )
    words_with_roots = words.join(_resolve_roots(words), "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return words_with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_single_edit_pairs(
    vocabulary: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``vocabulary`` must have one row per distinct ``word``, with its count in ``n``.
    """
    members, num_rows = _partition_vocabulary(vocabulary, settings.partition_words)
    num_shards = max(1, math.ceil(num_rows / settings.shard_words))
    members = members.withColumn(
        "shard", pmod(xxhash64("partition"), lit(num_shards)).cast("int")
    )
    num_partitions = min(num_shards, get_shuffle_partitions(vocabulary.sparkSession))
    return (
        members.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(_find_pairs_in_shard, _WORD_PAIR_SCHEMA)
    )


def _partition_vocabulary(
    vocabulary: DataFrame, max_partition_size: int
) -> tuple[DataFrame, int]:
    """Assign each word to every ``partition`` that may contain a match, and return the rows and their count.

    ``rest`` is the part of the word not fixed by the partition key: ``span`` code points, or one more for the
    longer word of a pair. Partitions with a span of 1 are not split further; they contain at most one word
    per pair of alphabet symbols.
    """
    span = explode(
        sequence(greatest(length("word") - 1, lit(0)), length("word"))
    ).alias("span")
    pending = vocabulary.select(
        "word", "n", col("word").alias("rest"), span, lit(True).alias("may_append")
    )
    pending = pending.withColumn("partition", format_string("%d:", "span"))
    assigned_dfs = []
    num_rows = 0
    while True:
        members = _split_partitions_by_half(pending)
        partition_sizes = members.groupBy("partition", "span").count()
        is_oversized = (col("count") > max_partition_size) & (col("span") > 1)
        oversized_row_count = total(when(is_oversized, col("count")))
        partition_sizes, metrics = materialize_with_metrics(
            partition_sizes, crowded=oversized_row_count, all=total("count")
        )
        num_rows += metrics["all"] - metrics["crowded"]
        if not metrics["crowded"]:
            return reduce(DataFrame.union, assigned_dfs, members), num_rows
        partition_sizes = partition_sizes.where(is_oversized).select(
            "partition", "count"
        )
        flagged = as_table(
            skew_aware_join(
                members, partition_sizes, ["partition"], "left", partition_sizes
            )
        )
        assigned_dfs.append(flagged.where("count IS NULL").select(*members.columns))
        pending = flagged.where("count IS NOT NULL")


def _split_partitions_by_half(members: DataFrame) -> DataFrame:
    """Emit each row twice: keyed by its prefix to find edits in the suffix, and by its suffix for the reverse."""
    rest = col("rest")
    span = col("span")
    prefix_length = ceil(col("span") / 2).cast("int")
    by_prefix = {
        "partition": concat("partition", lit(">"), F.left(rest, prefix_length)),
        "rest": substr(rest, prefix_length + 1),
        "span": span - prefix_length,
        "may_append": col("may_append"),
    }
    by_suffix = {
        "partition": concat("partition", lit("<"), F.right(rest, span - prefix_length)),
        "rest": F.left(rest, length(rest) - span + prefix_length),
        "span": prefix_length,
        # An insertion right after the prefix is already covered by the prefix partition.
        "may_append": lit(False),
    }
    return members.select("word", "n", explode_variants([by_prefix, by_suffix]))


def _find_pairs_in_shard(members: pa.Table) -> pa.Table:
    """Match each partition's shorter words with each other (substitutions) and with its longer words (insertions)."""
    members = members.append_column("length", pc.utf8_length(members["rest"]))
    members = members.append_column(
        "number", members["partition"].combine_chunks().dictionary_encode().indices
    )
    members = members.sort_by(
        [(name, "ascending") for name in ("number", "length", "rest")]
    )
    partition_ids, lengths, spans, may_append = map(
        np.asarray, members.select(["number", "length", "span", "may_append"])
    )
    group_starts = np.flatnonzero(
        np.diff(partition_ids, prepend=-1) | np.diff(lengths, prepend=-1)
    )
    acceptor = Acceptor.minimal(
        to_code_points(members["rest"].combine_chunks()), lengths, group_starts
    )

    substitution_groups = np.flatnonzero(
        (lengths == spans)[group_starts]
        & (np.diff(group_starts, append=len(members)) > 1)
    )
    insertion_groups = np.flatnonzero(np.diff(partition_ids[group_starts]) == 0)
    left = np.r_[substitution_groups, insertion_groups]
    right = np.r_[substitution_groups, insertion_groups + 1]
    edit_state = np.where(
        left == right,
        TO_REPLACE,
        np.where(may_append[group_starts[left]], TO_INSERT_OR_APPEND, TO_INSERT),
    )
    start_states = np.stack(
        [acceptor.initial[left], edit_state, acceptor.initial[right]], axis=1
    )
    state_idx, left_rank, right_rank = find_accepted_pairs(
        acceptor, start_states, lengths[group_starts[left]]
    ).T
    words = members.select(["word", "n"])
    left_words = words.take(group_starts[left[state_idx]] + left_rank)
    right_words = words.take(group_starts[right[state_idx]] + right_rank)
    return left_words.append_column("other", right_words["word"]).append_column(
        "other_n", right_words["n"]
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form`` by pointer jumping, doubling the hops each iteration."""
    edges = words.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        joined = skew_aware_join(edges, edges.toDF("root", "further"), ["root"], "left")
        joined, metrics = materialize_with_metrics(joined, moved=count("further"))
        edges = joined.select("word", coalesce("further", "root").alias("root"))
        if not metrics["moved"]:
            return edges
