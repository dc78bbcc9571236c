"""Generate alerts from model votes and confirm them with graph scan findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    min_by,
    nullif,
    struct,
    substring,
    upper,
    when,
)

from txrisk.functions.ensemble import Ensemble, round_score
from txrisk.functions.numbers import format_money, percent
from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.schemas import PATTERNS

# Alerts are triggered by the model decision or, for testing the downstream stages, by the ground-truth label.
ALERT_SOURCES = ("model", "label")


def with_decision(votes_df: DataFrame, ensemble: Ensemble = Ensemble()) -> DataFrame:
    """Add ``is_fraud_predicted``, ``confidence`` and ``reason``. The model scores are left unrounded."""
    return votes_df.withColumns(
        {
            "is_fraud_predicted": ensemble.decision(),
            "confidence": ensemble.confidence(),
            "reason": ensemble.reason(),
        }
    )


def with_rounded_scores(decisions_df: DataFrame) -> DataFrame:
    """Round ``rf_score`` and ``xgb_score``. Apply this after the decision, which uses the exact values."""
    return decisions_df.withColumns(
        {name: round_score(name) for name in ("rf_score", "xgb_score")}
    )


def with_alert_flag(decisions_df: DataFrame, *alert_sources: str) -> DataFrame:
    """Add ``alert_source`` and ``flagged``, producing one row per transfer and alert source."""
    variants = (
        {"alert_source": lit(source), "flagged": _is_flagged(source)}
        for source in alert_sources
    )
    return decisions_df.select("*", explode_variants(variants))


def _is_flagged(alert_source: str) -> Column:
    if alert_source not in ALERT_SOURCES:
        raise ValueError(
            f"alert_source must be one of {ALERT_SOURCES}, not {alert_source!r}"
        )
    return col(
        "is_fraud_predicted" if alert_source == "model" else "is_fraud"
    ).eqNullSafe(True)


def run_counts(alert_source: str) -> dict[str, Column]:
    """Return aggregate expressions that summarize a scoring run. The input needs the decisions and ``is_valid``."""
    is_valid = col("is_valid")
    is_fraud = col("is_fraud")
    is_flagged = is_valid & _is_flagged(alert_source)
    return {
        "processed": count("*"),
        "labeled_fraud": count_if(is_valid & is_fraud),
        "flagged": count_if(is_flagged),
        "true_positives": count_if(is_flagged & is_fraud),
        "false_positives": count_if(is_flagged & ~is_fraud),
    }


def summarize_run(decisions_df: DataFrame) -> DataFrame:
    """Compute the run counts for each alert source. Invalid rows count as processed, which lowers the flag rate."""
    counts_df = decisions_df.agg(
        *[
            struct(*alias_columns(**run_counts(source))).alias(source)
            for source in ALERT_SOURCES
        ]
    )
    return (
        counts_df.select(
            explode_variants(
                {"alert_source": lit(source), "run": col(source)}
                for source in ALERT_SOURCES
            )
        )
        .select("alert_source", "run.*")
        .withColumn("flag_rate_pct", percent(col("flagged"), col("processed")))
    )


def build_alert_records(flagged_df: DataFrame) -> DataFrame:
    """Project flagged transfers onto the alert table schema, keeping the delivery sequence number ``seq``."""
    return with_rounded_scores(flagged_df).select(
        "seq",
        "transaction_id",
        "event_time",
        "sender_id",
        "receiver_id",
        "amount",
        "confidence",
        "reason",
        "rf_score",
        "xgb_score",
        col("iso_flag").cast("int"),
        col("is_fraud").cast("int").alias("is_fraud_label"),
        "fraud_pattern",
        lit(None).cast("string").alias("graph_pattern"),
        col("received_at").alias("created_at"),
    )


def find_new_confirmations(alerts_df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Return the alerts newly confirmed by ``marks_df``, with their ``graph_pattern`` and ``confirmed_by_scan``.

    The earliest scan takes precedence, then the highest-priority pattern within it. Hub marks are ignored.
    """
    pattern_priority = array_position(lit(list(PATTERNS)), col("graph_pattern"))
    confirmations_df = (
        marks_df.where(col("graph_pattern").isin(*PATTERNS))
        .groupBy("transaction_id")
        .agg(
            min_by("graph_pattern", struct("scan_id", pattern_priority)).alias(
                "graph_pattern"
            ),
            F.min("scan_id").alias("confirmed_by_scan"),
        )
    )
    return (
        alerts_df.where(col("graph_pattern").isNull())
        .drop("graph_pattern")
        .join(confirmations_df, "transaction_id")
    )


def with_confirmations(alerts_df: DataFrame, confirmations_df: DataFrame) -> DataFrame:
    """Left-join confirmations onto alerts. Each alert is expected to have at most one confirmation."""
    lookup_df = confirmations_df.select(
        "transaction_id", col("graph_pattern").alias("_found"), "confirmed_by_scan"
    )
    return (
        alerts_df.join(lookup_df, "transaction_id", "left")
        .withColumn("graph_pattern", coalesce("graph_pattern", "_found"))
        .drop("_found")
    )


def format_alerts_for_display(alerts_df: DataFrame) -> DataFrame:
    """Format alerts for the analyst view, with truncated sender IDs, formatted values and confidence bands."""
    confidence = coalesce("confidence", lit(0.0))
    # Rounding before scaling keeps 0.565 from becoming 56.4999... percent.
    confidence_pct = F.round(F.round(confidence, 2) * 100)
    confidence_band = (
        when(confidence >= 0.8, "high")
        .when(confidence >= 0.5, "medium")
        .otherwise("low")
    )
    return alerts_df.select(
        "transaction_id",
        concat(substring("sender_id", 1, 10), lit("...")).alias("sender_short"),
        format_money("amount", half_even=False).alias("amount_text"),
        format_string("%.0f%%", confidence_pct).alias("confidence_text"),
        confidence_band.alias("confidence_band"),
        upper(coalesce(nullif("fraud_pattern", lit("")), lit("unknown"))).alias(
            "pattern_label"
        ),
    )
