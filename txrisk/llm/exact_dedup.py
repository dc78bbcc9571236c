"""Exact deduplication by a tree merge of sorted digest runs, using only Spark built-in functions.

Each input partition starts as a numbered run of digests. In round ``k`` of a binomial tree of radix
``fan_in``, each run is merged into the run with the same number but digit ``k`` cleared. Entries are
merged in digest order, and equal entries are reduced to their smallest ID and count. A duplicate group
therefore contributes at most ``fan_in`` entries to any later merge. Each run is partitioned across
tasks by digest, so the last round has the same parallelism as the first.

A matching digest only identifies candidate duplicates. Candidates are merged again with their text in the
key, so no row is dropped without a full text comparison. Rows with a unique digest skip this second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
)

from txrisk.llm.rows import (
    ROW_KEY_COLUMNS,
    row_key_columns,
    filter_kept_rows,
    dedup_sort_key,
    sanitize_text,
)
from txrisk.operators.joins import fits_broadcast, skew_aware_join
from txrisk.session import as_table, materialize

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
_DIGEST_BYTES = 96


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class MergeTree:
    """A merge tree over ``fan_in ** rounds`` runs. Input partitions beyond that number share runs."""

    fan_in: int = 4
    rounds: int = 3

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.rounds < 1:
            raise ValueError(
                "A merge tree needs a fan-in of 2 or more and at least one round"
            )

    def merge(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Group by ``key_cols`` and return the minimum ``claim`` as ``keeper`` and the row count as ``count``."""
        run_id = spark_partition_id() % self.fan_in**self.rounds
        runs = df.select(
            *key_cols,
            run_id.alias("run"),
            col("claim").alias("keeper"),
            lit(1).alias("count"),
        )
        for level in range(1, self.rounds + 1):
            parent_run_id = col("run") - col("run") % self.fan_in**level
            # Taking the minimum of a struct uses a sort-based aggregate, which merges sorted runs into one.
            runs = runs.groupBy(parent_run_id.alias("run"), *key_cols).agg(
                F.min("keeper").alias("keeper"), F.sum("count").alias("count")
            )
        return runs.drop("run")


def find_exact_duplicates(
    docs: DataFrame,
    tree: MergeTree = MergeTree(),
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``text_hash``, the binary ``digest`` of the normalised
    text, ``keep_id`` (the group's smallest ID), ``group_size`` and ``kept``. Null and empty texts form one
    group. Exactly one row per group is kept, even among identical rows; ``keep_id`` is null only if every
    ID in the group is null. Other columns are dropped, and empty input returns no rows. Texts of any length
    are hashed in full, and a text is shuffled only if another row has the same digest.
    """
    texts = docs.select(
        *row_key_columns(),
        regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    texts = texts.withColumn("digest", digest(col("text")))
    digest_groups = materialize(
        tree.merge(texts.withColumn("claim", dedup_sort_key()), ["digest"])
    )
    unique_docs = digest_groups.where("count = 1").withColumn("claim", col("keeper"))

    duplicate_digests = digest_groups.where("count > 1").select("digest", "count")
    if fits_broadcast(duplicate_digests, duplicate_digests.count(), _DIGEST_BYTES):
        candidates = texts.join(broadcast(duplicate_digests), "digest", "left_semi")
    else:
        candidates = skew_aware_join(
            texts, duplicate_digests, ["digest"], "left_semi", sizes=duplicate_digests
        )
    sort_key = dedup_sort_key(monotonically_increasing_id().alias("row"))
    candidates = as_table(candidates.select("digest", "text", sort_key.alias("claim")))
    text_groups = as_table(tree.merge(candidates, ["digest", "text"]))
    verified_docs = skew_aware_join(
        candidates, text_groups, ["digest", "text"], sizes=text_groups
    )
    return _select_dedup_results(unique_docs).union(
        _select_dedup_results(verified_docs)
    )


def drop_exact_duplicates(docs: DataFrame, tree: MergeTree = MergeTree()) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, tree))


def _select_dedup_results(df: DataFrame) -> DataFrame:
    return df.select(
        *[col("claim")[name].alias(name) for name in ROW_KEY_COLUMNS],
        "digest",
        col("keeper.doc_id").alias("keep_id"),
        col("count").alias("group_size"),
        (col("claim") == col("keeper")).alias("kept"),
    )
