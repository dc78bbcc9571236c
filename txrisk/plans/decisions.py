"""Queries that derive decisions and alerts from stored model votes and evaluate them against the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.functions.ensemble import CLASSIFIER_SCORE_COLUMNS, round_score
from txrisk.functions.times import utc_date
from txrisk.models import metrics, monitoring
from txrisk.operators import alerts, cleaning, feeds
from txrisk.operators.features import featurize
from txrisk.operators.ordering import number_rows
from txrisk.operators.rules import compute_rule_quality
from txrisk.plans.inputs import read
from txrisk.plans.intake import clean_transfers


def model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the valid transfers flagged by the stored model votes."""
    predicted_fraud = _load_decisions(spark, data_dir).where("is_fraud_predicted")
    return alerts.with_alert_flag(
        clean_transfers(spark, data_dir).join(predicted_fraud, "seq"), "model"
    )


def ensemble_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble decision and confidence for each set of model votes."""
    return alerts.with_rounded_scores(_load_decisions(spark, data_dir)).select(
        "seq", "is_fraud_predicted", "confidence", "rf_score", "xgb_score", "iso_flag"
    )


def explain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable reason listing the models that fired for each scored transfer."""
    return _load_decisions(spark, data_dir).select("seq", "reason")


def select_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged transfers for each alert source (model decision and label)."""
    with_decisions = clean_transfers(spark, data_dir).join(
        _load_decisions(spark, data_dir), "seq", "left"
    )
    flagged = alerts.with_alert_flag(with_decisions, *alerts.ALERT_SOURCES).where(
        "flagged"
    )
    return flagged.select(
        "alert_source",
        "seq",
        "transaction_id",
        "sender_id",
        "receiver_id",
        "amount",
        col("is_fraud").alias("is_fraud_label"),
        "fraud_pattern",
        "confidence",
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed messages, alerts, and true and false positives for each alert source."""
    validated = cleaning.validate(read(spark, data_dir, "raw_transactions"))
    return alerts.summarize_run(
        validated.join(_load_decisions(spark, data_dir), "seq", "left")
    ).select(
        "alert_source",
        "processed",
        "labeled_fraud",
        "flagged",
        "flag_rate_pct",
        "true_positives",
        "false_positives",
    )


def monitor_scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring feed for a scoring run: every alert and every 500th message."""
    validated = cleaning.validate(read(spark, data_dir, "raw_transactions"))
    numbered = number_rows(validated, ["seq"], "feed_position")
    return feeds.scored_feed(
        numbered.where("is_valid").join(_load_decisions(spark, data_dir), "seq")
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each model."""
    metrics_df = metrics.binary_metrics(_load_model_cases(spark, data_dir))
    return metrics_df.withColumns(
        {name: round_score(name) for name in metrics.MEASURES}
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics, accuracy and averages for each model."""
    return metrics.classification_report(_load_model_cases(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each classifier."""
    return _compute_curve_area(spark, data_dir, "roc_auc", ["positives", "negatives"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact average precision, a ranking metric suited to imbalanced fraud data."""
    return _compute_curve_area(spark, data_dir, "pr_auc", ["positives", "thresholds"])


def ensemble_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ensemble over a grid of decision and anomaly thresholds to help choose an operating point."""
    return metrics.threshold_sweep(
        _load_labelled_votes(spark, data_dir), col("is_fraud")
    )


def rule_check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule against the labels to help decide which rules to run alongside the models."""
    return compute_rule_quality(featurize(clean_transfers(spark, data_dir)))


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoffs that would produce given alert rates."""
    return monitoring.compute_score_cutoffs(read(spark, data_dir, "model_votes"))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per day and classifier for drift monitoring."""
    predictions = _load_model_cases(spark, data_dir).withColumn(
        "ingest_date", utc_date("received_at")
    )
    return monitoring.approx_ranking_metrics(predictions, ["ingest_date", "model_name"])


def _load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.with_decision(read(spark, data_dir, "model_votes"))


def _load_labelled_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "model_votes").join(
        read(spark, data_dir, "raw_transactions"), "seq"
    )


def _load_model_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.model_cases(_load_labelled_votes(spark, data_dir), col("is_fraud"))


def _compute_curve_area(
    spark: SparkSession, data_dir: str, auc_col: str, count_cols: list[str]
) -> DataFrame:
    metrics_df = metrics.for_each_model(
        metrics.ranking_metrics(_load_model_cases(spark, data_dir)),
        CLASSIFIER_SCORE_COLUMNS,
        count_cols,
    )
    return metrics_df.select(
        "model_name", *count_cols, round_score(auc_col).alias(auc_col)
    )
