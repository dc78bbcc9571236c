"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove exact and near duplicates, rebalance sources, then tokenize and
pack. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents`` and
``labels`` tables. Every stage except the last returns a subset of the rows of ``docs``, unchanged and with
all their columns. Null text is treated as empty, and every stage accepts an empty table. Extra columns,
regardless of name, pass through unchanged until the packing stage, which drops them. Texts are never
truncated, so time and memory grow linearly with text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.exact_dedup import drop_exact_duplicates
from txrisk.llm.mixing import MixSettings, mix_sources
from txrisk.llm.packing import pack
from txrisk.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    read,
    load_training_labels,
)
from txrisk.llm.simhash import drop_near_duplicates
from txrisk.llm.toxicity import fit_toxicity
from txrisk.session import as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7. Duplicate rows are kept or dropped together."""
    return fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic")).drop_toxic(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text after collapsing runs of whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and languages towards their target weights.

    Nothing is upsampled, since that would reintroduce duplicates. Languages are predicted from the text, so
    a null ``lang`` only excludes the row from training. A document without a source is sampled by language
    alone. The shortfall is logged for any source or language with too little data to reach its target.
    """
    return mix_sources(docs, domain="lang", settings=MixSettings(max_rate=1.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, returning each piece's position and token ``ids``."""
    packed = pack(tokenize_with_checksums(docs), SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", even_out_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs
