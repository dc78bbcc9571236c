"""Predefined queries that run each corpus operator, with default settings, on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Models are fitted on a training split of the ids only,
and their results flag the remaining rows as ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from txrisk.functions.structs import with_pushdown_barrier
from txrisk.llm.domains import array_literal
from txrisk.llm.exact_dedup import find_exact_duplicates
from txrisk.llm.html_text import extract_text
from txrisk.llm.language_id import LanguageIdentifier
from txrisk.llm.language_model import LanguageModel
from txrisk.llm.mixing import plan_source_mix
from txrisk.llm.packing import pack
from txrisk.llm.quality import fit_quality
from txrisk.llm.rows import get_valid_labels
from txrisk.llm.search import BlockMaxIndex, quantize_vector
from txrisk.llm.simhash import find_near_duplicates
from txrisk.llm.tokens import tokenize_into_pieces
from txrisk.llm.toxicity import fit_toxicity
from txrisk.llm.url_filter import (
    HostReputation,
    UrlRule,
    parse_host_and_path,
    classify_urls,
)
from txrisk.llm.whitening import Whitener, WhiteningSettings, is_finite_vector
from txrisk.operators.joins import skew_aware_join

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Embeddings are quantized to integers before whitening, in steps of 1/64 offset by this origin.
EMBEDDING_STEPS = 64
EMBEDDING_ORIGIN = 1_000_000

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its prediction at a threshold of 0.7."""
    docs = read(spark, data_dir, "documents")
    return _select_predictions(
        fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic")).transform(
            docs
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its prediction at a threshold of 0.5."""
    docs = read(spark, data_dir, "documents")
    return _select_predictions(
        fit_quality(docs, load_training_labels(spark, data_dir, "quality")).transform(
            docs
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th id, quantizing in steps of 1/1024."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return BlockMaxIndex.build(vectors).search(
        vectors.where(col("vec_id") % 100 == 0), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count in a mix that balances sources and languages.

    Languages serve as the domains, and a document's ``posterior`` over them is inferred from its text alone.
    """
    mix_plan = plan_source_mix(read(spark, data_dir, "documents"), domain="lang")
    return mix_plan.select(
        "doc_id", "n_tokens", "domain", "posterior", "rate", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 6/7 of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to its host's reputation.

    A page's URL path ends in its document id. The outcome is bad if that document is labelled toxic or low
    quality, and unknown if the id or label is missing or the labels conflict.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = regexp_extract(
        parse_host_and_path(col("url"))[1], r"/([0-9]++)[^/0-9]*+/?\z", 1
    ).try_cast("long")
    labels = get_valid_labels(
        read(spark, data_dir, "labels").selectExpr(
            "doc_id", "toxic = 1 OR quality = 0 AS label"
        )
    )
    labels = labels.selectExpr("doc_id", "label = 1 AS bad")
    outcomes = skew_aware_join(
        pages.select("page_id", "url", doc_id.alias("doc_id")), labels, ["doc_id"]
    )
    classified = classify_urls(pages, HostReputation.fit(outcomes), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_bound"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text."""
    return extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", fingerprint_hex, "component_id", "kept"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document kept from it."""
    dedup_results = find_exact_duplicates(read(spark, data_dir, "documents"))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its position in a training sequence and a checksum of its token ids."""
    return pack(
        tokenize_with_checksums(read(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 32 whitened components of each finite embedding, one per row, with validation metrics.

    ``deviation`` is the exact squared distance between ``n`` times the vector and the sum of all ``n``
    vectors, or null if that overflows a long.
    """
    quantized = transform(
        quantize_vector("embedding", EMBEDDING_STEPS),
        lambda x: try_add(x, lit(EMBEDDING_ORIGIN)),
    )
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", with_pushdown_barrier(quantized).alias("vector")
    )
    vectors = vectors.where(is_finite_vector("vector"))
    model = Whitener.fit(vectors, settings=WhiteningSettings(padding=EMBEDDING_ORIGIN))

    def scale_and_centre(value: Column, total: Column) -> Column:
        return try_subtract(
            try_multiply(coalesce(value, lit(EMBEDDING_ORIGIN)), lit(model.count)),
            total,
        )

    centred = zip_with("vector", array_literal(model.sums, "long"), scale_and_centre)
    zero = lit(0).cast("long")
    deviation = aggregate(
        centred, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened = model.transform(vectors).select(
        "vec_id", "whitened", with_pushdown_barrier(deviation).alias("deviation")
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        array_literal(model.explained.tolist())[col("place")].alias("explained"),
        lit(model.identity_error(vectors)).alias("identity_error"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, from a model trained on 4/5 of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).transform(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` as the training label, excluding the held-out third of the ids."""
    return (
        read(spark, data_dir, "labels")
        .where(~_is_in_fold(1, of=3))
        .select("doc_id", col(label_col).alias("label"))
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", _is_in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )
