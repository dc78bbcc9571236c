"""Shared helpers for keying and sampling documents, and for applying operator decisions to full rows.

Decisions are computed on narrow rows keyed by ``ROW_KEY_COLUMNS``, the id plus a hash of the text, so rows
with a null or duplicate id can still be distinguished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from txrisk.operators.joins import fits_broadcast
from txrisk.session import as_table, materialize, materialize_with_metrics

ROW_KEY_COLUMNS = ("doc_id", "text_hash")
_DECISION_ROW_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def dedup_sort_key(*tie_breakers: Column | str) -> Column:
    """Return a struct that sorts by ascending ``doc_id``, nulls last, and contains the row key."""
    return struct(isnull("doc_id").alias("unnamed"), *ROW_KEY_COLUMNS, *tie_breakers)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic, hash-based uniform value in [0, 1)."""
    return pmod(xxhash64(lit(seed), *columns), lit(2**53)) / 2**53


def bottom_k_sample(df: DataFrame, limit: int, sample_key: Column) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``sample_key``. Most others are filtered out before the shuffle."""
    oversample_fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return df.where(sample_key < oversample_fraction).orderBy(sample_key).limit(limit)


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    valid = labels.select("doc_id", col("label").cast("double")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents as ``doc_id``, ``text`` and ``label``, with one text per id."""
    matched_labels = materialize(
        get_valid_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = bottom_k_sample(matched_labels, limit, uniform(seed, "doc_id"))
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return as_table(
        examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``keep_flags``, which must have one row per input row."""
    decisions = keep_flags.groupBy(*ROW_KEY_COLUMNS).agg(
        count("*").alias("rows"), count_if("kept").alias("copies")
    )
    return apply_copy_counts(docs, decisions)


def apply_copy_counts(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop or replicate rows so each row key's count goes from ``rows`` to ``copies``, preserving all columns.

    Only decisions that change a count are joined. If they are small enough to broadcast, no text is
    shuffled; otherwise each text is shuffled once.
    """
    changes = decisions.where("rows != copies").select(
        *ROW_KEY_COLUMNS, "rows", "copies"
    )
    changes, metrics = materialize_with_metrics(
        changes, size=count("*"), repeated=count_if(col("rows") > 1)
    )
    if not metrics["size"]:
        return docs
    if fits_broadcast(changes, metrics["size"], _DECISION_ROW_BYTES):
        changes = broadcast(changes)

    join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64("row.text") == col("text_hash")
    )
    joined = (
        docs.select(struct("*").alias("row"))
        .join(changes, join_condition, "left")
        .fillna(1, ["rows", "copies"])
    )
    source_rows = joined.where("rows = 1 AND copies > 0").select("row", "copies")
    if metrics["repeated"]:
        representative_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = (
            joined.where("rows > 1 AND copies > 0")
            .groupBy(*ROW_KEY_COLUMNS, "copies")
            .agg(representative_row)
        )
        source_rows = source_rows.union(deduplicated.select("row", "copies"))
    return source_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
