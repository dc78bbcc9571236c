"""Helpers for building small test corpora. All texts, including the abusive ones, are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df
from txrisk.llm.queries import TOKENIZER_FILE

SYLLABLES = "ba de ki lo mu na pe ri so tu".split()
WORDS = [first + second for first in SYLLABLES for second in SYLLABLES]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "count rows copies row key claim digest fingerprint text_hash domain rate score label bucket word".split()


def random_text(
    rng: random.Random, num_words: int, vocabulary: list[str] = WORDS
) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    columns = ("doc_id", "text", "source")
    return make_df(
        spark,
        "doc_id long, text string, source string",
        [dict(zip(columns, row)) for row in rows],
    )


def make_labels_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return make_df(
        spark,
        "doc_id long, label int",
        [{"doc_id": doc_id, "label": label} for doc_id, label in pairs],
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, a duplicate row, and an id shared by two texts."""
    rng = random.Random(0)
    duplicate_row = (9001, random_text(rng, 30), "web")
    blank_rows = [(9002, None, None), (9003, "", "web"), (9004, " \t\n", "books")]
    shared_id_rows = [
        (None, random_text(rng, 20), "web"),
        (None, random_text(rng, 20), None),
    ]
    shared_id_rows += [(9005, "Éa 中文\xa0x", "web"), (9005, "one", "web")]
    return [
        duplicate_row,
        duplicate_row,
        *blank_rows,
        *shared_id_rows,
        (-(2**40), random_text(rng, 60_000), "books"),
        (9006, "x" * 5_000, "books"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        | {"a.b": create_map(lit(1), lit(2))}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def sort_null_safe(rows: Iterable) -> list:
    """Sort rows by ``repr`` so that rows containing nulls can be compared."""
    return sorted(rows, key=repr)


def get_tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "labels", "embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return conn.sql(sql).to_arrow_table()


def load_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in run_corpus_sql("FROM documents", data_dir).to_pylist()
    }
