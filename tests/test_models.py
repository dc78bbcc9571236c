import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    NOON,
    assert_same_rows,
    column,
    make_df,
    collect_dicts,
    parametrize_query,
    collect_tuples,
)
from txrisk.models import dataset
from txrisk.models.drift import compute_feature_drift
from txrisk.operators.features import FEATURES
from txrisk.plans import training
from txrisk.schemas import HISTORY_LINES
from txrisk.session import PARTITION_ROWS_CONF


def make_training_df(spark, amounts):
    """Build training rows whose features differ only in amount, with every tenth row labelled as fraud."""
    rows = [
        {"line_pos": 3 * n, "label": int(n % 10 == 0), "amount": amount}
        for n, amount in enumerate(amounts)
    ]
    base_df = make_df(spark, "line_pos long, label int, amount float", rows)
    return base_df.withColumns(
        dict.fromkeys(FEATURES, lit(0).cast("float")) | {"amount_norm": col("amount")}
    )


def roc_auc(pdf, label, score):
    labelled_pdf = pdf.dropna(subset=label)
    is_positive = labelled_pdf[label].astype(bool)
    return (
        labelled_pdf[score].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, as_if_large):
    df = make_training_df(spark, [1.0] * 125)
    split_df = dataset.stratified_split(df)
    assert dataset.count_rows_by_label(dataset.part(split_df, "test")) == {0: 22, 1: 3}
    assert_same_rows(dataset.stratified_split(df.repartition(7)), split_df)
    weights = collect_dicts(
        dataset.compute_class_weights(dataset.part(split_df, "train")), "label"
    )
    assert [tuple(row.values()) for row in weights] == [
        (0, 90, 5 / 9, 1),
        (1, 10, 5, 9),
    ]


@parametrize_query(training.stratified_split)
def test_stratified_split_reports_class_sizes(result):
    for _, class_pdf in result.toPandas().groupby("label"):
        assert set(class_pdf.class_rows) == {len(class_pdf)}
        assert (
            set(class_pdf.class_test_rows)
            == {(class_pdf.split_name == "test").sum()}
            == {round(len(class_pdf) / 5)}
        )


def test_training_set_counts_skipped_lines_and_converts_steps_to_timestamps(spark):
    csv_lines = [
        f"{step},{tx_type},5,A,9,4,B,0,5,0,0"
        for step, tx_type in enumerate(["CASH OUT", "REFUND", "DEBIT", "Cash_In"])
    ]
    csv_lines += ["", "1,2"]
    lines_df = make_df(
        spark,
        HISTORY_LINES,
        [{"line_pos": n, "csv_line": line} for n, line in enumerate(csv_lines)],
    )
    training_set = dataset.training_set(lines_df, step_origin=NOON)
    assert (training_set.malformed_lines, training_set.invalid_lines) == (2, 1)
    assert column(
        training_set.rows, "sender_tx_frequency", "line_pos"
    ) == pytest.approx([0, 0, 2 / 180])


def average_path_length(n_samples):
    return (
        2 * (np.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
        if n_samples > 2
        else n_samples - 1
    )


def reference_isolation_depths(values, sample, rng, depth=0):
    """Compute path lengths for a single feature using the standard recursive isolation tree algorithm."""
    if depth == 8 or len(sample) == 1:
        return np.full(len(values), depth + average_path_length(len(sample)))
    threshold = rng.uniform(sample.min(), sample.max())
    left_depths = reference_isolation_depths(
        values, sample[sample <= threshold], rng, depth + 1
    )
    right_depths = reference_isolation_depths(
        values, sample[sample > threshold], rng, depth + 1
    )
    return np.where(values > threshold, right_depths, left_depths)


@parametrize_query(training.train_and_evaluate_models)
def test_trained_models_meet_metric_thresholds_on_test_set(result):
    anomaly_metrics, *classifier_metrics = collect_dicts(result, "model_name")
    for row in (anomaly_metrics, *classifier_metrics):
        assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["test_rows"]
        assert row["fn"] + row["tp"] == row["test_fraud"]
    assert [row["roc_auc"] > 0.9 and row["f1"] > 0.6 for row in classifier_metrics] == [
        True,
        True,
    ]
    assert anomaly_metrics["roc_auc"] is None


@parametrize_query(training.train_isolation_forest)
def test_isolation_forest_flags_two_percent_of_training_rows(result):
    history_pdf = result.toPandas()
    assert history_pdf[
        history_pdf.split_name == "train"
    ].iso_flag.mean() == pytest.approx(0.02, abs=0.002)


@parametrize_query(training.detect_unlabelled_anomalies)
def test_large_amounts_get_high_anomaly_scores_in_unlabelled_data(result):
    live_pdf = result.toPandas()
    assert live_pdf.iso_flag.mean() == pytest.approx(0.02, abs=0.002)
    assert live_pdf.nlargest(
        len(live_pdf) // 100, "amount"
    ).anomaly_score.mean() > live_pdf.anomaly_score.quantile(0.75)


@parametrize_query(training.score_topic_backlog)
def test_models_generalize_to_topic_backlog(result):
    scored_pdf = result.toPandas()
    assert (
        min(
            roc_auc(scored_pdf, "is_fraud_label", score)
            for score in ("rf_score", "xgb_score")
        )
        > 0.85
    )
    assert (scored_pdf.is_fraud_predicted == (scored_pdf.reason != "none")).all()


@parametrize_query(training.retrain_with_confirmed_alerts)
def test_feedback_is_added_to_train_split_only(result):
    baseline, retrained = collect_dicts(result, "variant")
    assert retrained["feedback_rows"] > baseline["feedback_rows"] == 0
    assert (
        retrained["train_rows"] == baseline["train_rows"] + retrained["feedback_rows"]
    )
    assert retrained["test_rows"] == baseline["test_rows"]
    assert min(baseline["roc_auc"], retrained["roc_auc"]) > 0.85


def test_feature_drift_is_the_kolmogorov_smirnov_statistic(spark, as_if_large):
    def collect_drift(train_amounts, live_amounts):
        drift_df = compute_feature_drift(
            make_training_df(spark, train_amounts),
            make_training_df(spark, live_amounts).withColumn("received_at", lit(NOON)),
        )
        return collect_tuples(
            drift_df.where("feature_name = 'amount_norm'").drop(
                "live_day", "feature_name"
            )
        )

    assert collect_drift([0.0, 1.0, 2.0, 3.0], [-0.0, 3.0, 3.0, 4.0, float("inf")]) == [
        (4, 5, 1, 3, pytest.approx(0.55), 2)
    ]
    assert collect_drift([], [1.0, 2.0]) == [(0, 2, None, 1, None, None)]
