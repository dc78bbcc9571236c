import random

import pytest

from tests.support import make_df, collect_dicts, run_sql, parametrize_query
from txrisk.models import monitoring
from txrisk.plans import decisions

PREDICTIONS_SCHEMA = "model_name string, label boolean, score double"


def reference_auc_metrics(labelled_scores):
    """Compute ROC AUC and PR AUC directly from their definitions."""
    positives = [score for label, score in labelled_scores if label]
    negatives = [score for label, score in labelled_scores if not label]
    u_statistic = sum(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in positives
        for neg_score in negatives
    )
    precisions = [
        sum(s >= threshold for s in positives)
        / sum(s >= threshold for s in positives + negatives)
        for threshold in positives
    ]
    return u_statistic / len(positives) / len(negatives), sum(precisions) / len(
        positives
    )


def make_predictions_df(spark, **scores_by_model):
    rows = [
        {"model_name": name, "label": label, "score": score}
        for name in scores_by_model
        for label, score in scores_by_model[name]
    ]
    return make_df(spark, PREDICTIONS_SCHEMA, rows)


def test_auc_is_exact_when_scores_fall_into_one_bin(spark):
    clustered_scores = [(i % 7 == 0 or i > 80, 0.4 + i * 1e-9) for i in range(100)]
    rescaled_scores = [
        (label, (score - 0.4) * 1e7) for label, score in clustered_scores
    ]
    predictions_df = make_predictions_df(
        spark, crowded=clustered_scores, spread=rescaled_scores
    )
    estimates = collect_dicts(
        monitoring.approx_ranking_metrics(predictions_df, ["model_name"])
    )
    assert [(row["roc_auc"], row["pr_auc"]) for row in estimates] == [
        pytest.approx(reference_auc_metrics(clustered_scores))
    ] * 2


@parametrize_query(decisions.approx_ranking_metrics)
def test_daily_auc_estimates_are_within_tolerance(result, data_dir):
    labelled_votes_sql = """
        SELECT received_at::DATE AS day, *
        FROM model_votes JOIN raw_transactions USING (seq) WHERE is_fraud IS NOT NULL
    """
    votes = run_sql(labelled_votes_sql, data_dir).to_pylist()
    estimates = collect_dicts(result)
    assert len(estimates) == 2 * len({vote["day"] for vote in votes})
    for estimate in estimates:
        score_col = {"RandomForest": "rf_score", "XGBoost": "xgb_score"}[
            estimate["model_name"]
        ]
        labelled_scores = [
            (vote["is_fraud"], vote[score_col])
            for vote in votes
            if vote["day"] == estimate["ingest_date"]
        ]
        roc_auc, pr_auc = reference_auc_metrics(labelled_scores)
        assert estimate["positives"] + estimate["negatives"] == len(labelled_scores)
        assert estimate["roc_auc"] == pytest.approx(roc_auc, abs=0.005)
        assert estimate["pr_auc"] == pytest.approx(pr_auc, abs=0.01)


@parametrize_query(decisions.approx_score_cutoffs)
def test_cutoffs_match_target_quantiles(result, data_dir):
    votes = run_sql(
        "SELECT *, greatest(rf_score, xgb_score) AS max_score FROM model_votes",
        data_dir,
    )
    cutoffs = collect_dicts(result)
    assert len(cutoffs) == 15
    for row in cutoffs:
        scores = votes[row["score_name"]].to_numpy()
        target_quantile = row["per_mille"] / 1000
        assert row["row_count"] == len(scores) and row["cutoff"] in scores
        assert (
            (scores < row["cutoff"]).mean() - 0.001
            <= target_quantile
            <= (scores <= row["cutoff"]).mean() + 0.001
        )
