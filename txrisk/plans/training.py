"""Queries that train the models on the CSV history and use them for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest

from txrisk.jobs.training import retrain_with_feedback, train_and_evaluate
from txrisk.models import dataset, drift
from txrisk.models.bundle import ModelBundle, ModelSettings
from txrisk.models.classifiers import (
    fit_boosted_trees,
    fit_forest,
    with_fraud_probability,
)
from txrisk.models.explanations import with_explanations
from txrisk.models.isolation import fit_isolation_forest
from txrisk.operators.alerts import with_decision
from txrisk.operators.cleaning import clean
from txrisk.operators.features import FEATURES, featurize
from txrisk.plans.inputs import export_history_csv, read
from txrisk.plans.intake import clean_transfers
from txrisk.session import materialize, new_scratch_path
from txrisk.sources.messages import decode_messages

_SCORE_TOLERANCE = 1e-9
_VOTE_COLUMNS = (
    "seq",
    "transaction_id",
    "is_fraud AS is_fraud_label",
    "rf_score",
    "xgb_score",
    "iso_flag",
)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels from the labelled history."""
    return dataset.training_set(read(spark, data_dir, "history_lines")).rows


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 80/20 train/test split, with total and test row counts for each row's class."""
    split_df = _load_split_history(spark, data_dir)
    class_counts_df = split_df.groupBy("label").agg(
        count("*").alias("class_rows"),
        count_if(col("split_name") == "test").alias("class_test_rows"),
    )
    # Broadcast the class counts, which have only one row per label.
    joined_df = split_df.join(broadcast(class_counts_df), "label")
    return joined_df.select(
        "line_pos", "label", "split_name", "class_rows", "class_test_rows"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights to correct for class imbalance, since fraud is rare."""
    return dataset.compute_class_weights(
        dataset.part(_load_split_history(spark, data_dir), "train")
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit a random forest on the train split and score both splits."""
    split_df = _load_split_history(spark, data_dir)
    forest_model = fit_forest(dataset.part(split_df, "train"), settings.forest)
    return with_fraud_probability(split_df, forest_model, "rf_score").select(
        "line_pos", "label", "split_name", "rf_score"
    )


def train_boosted_trees(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit gradient-boosted trees on the train split and score both splits."""
    split_df = _load_split_history(spark, data_dir)
    boosted_model = fit_boosted_trees(
        dataset.part(split_df, "train"), settings.boosting
    )
    return with_fraud_probability(split_df, boosted_model, "xgb_score").select(
        "line_pos", "label", "split_name", "xgb_score"
    )


def train_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the train split and score both splits."""
    split_df = _load_split_history(spark, data_dir)
    scored_df = fit_isolation_forest(
        dataset.part(split_df, "train"), "line_pos"
    ).transform(split_df)
    return scored_df.select(
        "line_pos", "label", "split_name", "anomaly_score", "iso_flag"
    )


def detect_unlabelled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the live transfers, without labels, and score the same transfers."""
    features_df = featurize(clean_transfers(spark, data_dir))
    transfers_df = materialize(
        features_df.select("seq", "transaction_id", "amount", *FEATURES)
    )
    return (
        fit_isolation_forest(transfers_df, "seq")
        .transform(transfers_df)
        .drop(*FEATURES)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of the live features from the training set, to indicate when to retrain."""
    return drift.compute_feature_drift(
        build_training_set(spark, data_dir), featurize(clean_transfers(spark, data_dir))
    )


def score_topic_backlog(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score all valid messages in one batch and return the three model outputs and the ensemble decision."""
    decisions_df = _score_backlog(
        spark, data_dir, fit_models(spark, data_dir, settings)
    )
    return decisions_df.selectExpr(
        *_VOTE_COLUMNS, "is_fraud_predicted", "confidence", "reason"
    )


def explain_alert_features(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score the backlog and, for each alert, add the per-feature contributions to both classifier scores."""
    models = fit_models(spark, data_dir, settings)
    explained_df = with_explanations(
        materialize(_score_backlog(spark, data_dir, models)), models
    )
    return explained_df.selectExpr(
        *_VOTE_COLUMNS,
        "rf_base",
        "xgb_base",
        "rf_contributions",
        "xgb_contributions",
        "top_feature",
    )


def save_and_load_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compare model outputs on the training set before and after a save/load round trip."""
    scored_df = _load_split_history(spark, data_dir)
    model_path = new_scratch_path(spark, "models")
    fitted_models = ModelBundle.fit(dataset.part(scored_df, "train"), settings)
    fitted_models.save(spark, model_path)
    for suffix, models in (
        ("before", fitted_models),
        ("after", ModelBundle.load(spark, model_path)),
    ):
        column_mapping = {
            "rf_score": f"rf_{suffix}",
            "xgb_score": f"xgb_{suffix}",
            "iso_flag": f"iso_{suffix}",
        }
        scored_df = models.vote(scored_df).withColumnsRenamed(column_mapping)
    max_score_diff = greatest(
        *[
            F.abs(col(f"{model}_after") - col(f"{model}_before"))
            for model in ("rf", "xgb")
        ]
    )
    return scored_df.select(
        "line_pos",
        "label",
        *[
            f"{model}_{suffix}"
            for model in ("rf", "xgb", "iso")
            for suffix in ("before", "after")
        ],
        (
            (max_score_diff <= _SCORE_TOLERANCE)
            & (col("iso_before") == col("iso_after"))
        ).alias("unchanged"),
    )


def train_and_evaluate_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train the three models on the CSV history, save them and return their test set metrics."""
    csv_path = export_history_csv(spark, data_dir)
    model_path = new_scratch_path(spark, "models")
    return train_and_evaluate(
        spark, csv_path, model_path, settings=settings, numbered=True
    )


def retrain_with_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest metrics before and after retraining with graph-confirmed alerts as fraud examples."""
    input_dfs = [
        read(spark, data_dir, name)
        for name in ("history_lines", "tx_log", "fraud_alerts")
    ]
    return retrain_with_feedback(*input_dfs, new_scratch_path(spark, "models")).select(
        "variant",
        "feedback_rows",
        "train_rows",
        "test_rows",
        "precision_score",
        "recall",
        "roc_auc",
    )


def fit_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> ModelBundle:
    return ModelBundle.fit(
        dataset.part(_load_split_history(spark, data_dir), "train"), settings
    )


def _score_backlog(
    spark: SparkSession, data_dir: str, models: ModelBundle
) -> DataFrame:
    transfers_df = materialize(
        clean(decode_messages(read(spark, data_dir, "topic_messages"))).drop(
            "msg_value"
        )
    )
    return with_decision(models.vote(featurize(transfers_df)))


def _load_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.split_history(read(spark, data_dir, "history_lines"))
