"""DuckDB reference SQL for the decision, alert and model evaluation queries."""

from __future__ import annotations

from txrisk.plans.intake_sql import (
    VALID_TRANSFERS,
    build_features_sql,
    round_half_even_sql,
)


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def build_rule_checks_sql(transfers_sql: str) -> str:
    return f"""
    SELECT seq, transaction_id, sender_id, receiver_id, amount, received_at, is_fraud,
           unnest(['large_transfer', 'account_drained', 'unbalanced_books', 'amount_spike', 'rapid_fire']) AS rule,
           unnest([
               CASE WHEN tx_type IN ('transfer', 'cash_out') THEN amount END,
               CASE WHEN sender_balance_after = 0 THEN sender_balance_before END,
               abs(sender_balance_after - sender_balance_before - if(tx_type = 'cash_in', amount, -amount)),
               CASE WHEN sender_tx_count >= 5 THEN amount_norm / nullif(sender_max_amount::FLOAT, 0) END,
               CASE WHEN sender_tx_count >= 5 THEN sender_tx_frequency::FLOAT END
           ]) AS observed,
           unnest([10000, 100, 1, 5, 5])::DOUBLE AS threshold
    FROM ({build_features_sql(transfers_sql)})
    """


DECISIONS = f"""
SELECT seq, top >= 0.5 OR (iso_flag AND top >= 0.3) AS is_fraud_predicted,
       {round_half_even_sql("if(iso_flag, greatest(top, 0.3), top)", 4)} AS confidence,
       {round_half_even_sql("rf", 4)} AS rf_score, {round_half_even_sql("xgb", 4)} AS xgb_score, iso_flag,
       coalesce(nullif(concat_ws(' + ',
           CASE WHEN rf >= 0.5 THEN printf('RandomForest(%.2f)', {round_half_even_sql("rf", 2)}) END,
           CASE WHEN xgb >= 0.5 THEN printf('XGBoost(%.2f)', {round_half_even_sql("xgb", 2)}) END,
           CASE WHEN iso_flag AND top >= 0.3 THEN 'IsolationForest(anomaly)' END), ''), 'none') AS reason
FROM (SELECT seq, rf_score AS rf, xgb_score AS xgb, iso_flag, greatest(rf_score, xgb_score) AS top FROM model_votes)
"""

MODEL_ALERTS = f"SELECT * FROM ({VALID_TRANSFERS}) JOIN ({DECISIONS}) USING (seq) WHERE is_fraud_predicted"

ENSEMBLE_DECISION = f"SELECT * EXCLUDE (reason) FROM ({DECISIONS})"

EXPLAIN_DECISION = f"SELECT seq, reason FROM ({DECISIONS})"

SELECT_ALERTS = f"""
SELECT alert_source, seq, transaction_id, sender_id, receiver_id, amount, is_fraud AS is_fraud_label,
       fraud_pattern, confidence
FROM (SELECT *, unnest(['model', 'label']) AS alert_source FROM ({VALID_TRANSFERS}))
LEFT JOIN ({DECISIONS}) USING (seq)
WHERE if(alert_source = 'model', is_fraud_predicted, is_fraud)
"""

RUN_SUMMARY = f"""
SELECT alert_source,
       (SELECT count(*) FROM raw_transactions) AS processed,
       (SELECT count(*) FROM ({VALID_TRANSFERS}) WHERE is_fraud) AS labeled_fraud,
       count(seq) AS flagged,
       100.0 * count(seq) / (SELECT greatest(count(*), 1) FROM raw_transactions) AS flag_rate_pct,
       count(*) FILTER (is_fraud_label) AS true_positives,
       count(*) FILTER (NOT is_fraud_label) AS false_positives
FROM (SELECT unnest(['model', 'label']) AS alert_source) LEFT JOIN ({SELECT_ALERTS}) USING (alert_source)
GROUP BY alert_source
"""

MONITOR_SCORED_FEED = f"""
SELECT seq, feed_position, if(is_fraud_predicted, 'fraud', 'normal') AS kind, transaction_id[:8] AS short_id,
       sender_id, receiver_id, format('${{:,.2f}}', {round_half_even_sql("amount", 2)}) AS amount_text,
       confidence, rf_score, xgb_score, reason
FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS feed_position FROM raw_transactions)
JOIN ({VALID_TRANSFERS}) USING (seq)
JOIN ({DECISIONS}) USING (seq)
WHERE is_fraud_predicted OR feed_position % 500 = 0
"""

RULE_CHECK_QUALITY = f"""
SELECT rule, count(*) FILTER (observed >= threshold) AS fired,
       count(*) FILTER (observed >= threshold AND is_fraud) AS true_positives,
       count(*) FILTER (observed >= threshold AND NOT is_fraud) AS false_positives,
       {ratio("true_positives", "true_positives + false_positives")} AS precision_score,
       {ratio("true_positives", "count(*) FILTER (is_fraud)")} AS recall
FROM ({build_rule_checks_sql(VALID_TRANSFERS)}) GROUP BY rule
"""

_LABELLED_VOTES = """
SELECT rf_score, xgb_score, iso_flag, is_fraud
FROM model_votes JOIN raw_transactions USING (seq) WHERE is_fraud IS NOT NULL
"""

_CASES = f"""
SELECT model_name, is_fraud, score, if(model_name = 'IsolationForest', iso_flag, score >= 0.5) AS predicted
FROM (SELECT unnest(['RandomForest', 'XGBoost', 'IsolationForest']) AS model_name)
LEFT JOIN (
    SELECT *, unnest(['RandomForest', 'XGBoost', 'IsolationForest']) AS model_name,
           unnest([rf_score, xgb_score, NULL]) AS score
    FROM ({_LABELLED_VOTES})
) USING (model_name)
"""

_CONFUSION_COUNTS = """
count(*) FILTER (NOT is_fraud AND NOT predicted) AS tn, count(*) FILTER (NOT is_fraud AND predicted) AS fp,
count(*) FILTER (is_fraud AND NOT predicted) AS fn, count(*) FILTER (is_fraud AND predicted) AS tp
"""

_METRIC_EXPRESSIONS = f"""
{ratio("tp", "tp + fp")} AS precision_score, {ratio("tp", "tp + fn")} AS recall,
{ratio("2 * tp", "2 * tp + fp + fn")} AS f1
"""

BINARY_METRICS = f"""
SELECT * REPLACE ({round_half_even_sql("precision_score", 4)} AS precision_score, {round_half_even_sql("recall", 4)} AS recall,
                  {round_half_even_sql("f1", 4)} AS f1)
FROM (SELECT *, {_METRIC_EXPRESSIONS} FROM (SELECT model_name, {_CONFUSION_COUNTS} FROM ({_CASES}) GROUP BY model_name))
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (SELECT model_name, {_CONFUSION_COUNTS} FROM ({_CASES}) GROUP BY model_name),
classes AS (
    SELECT model_name, report_row, {_METRIC_EXPRESSIONS}, tp + fn AS support, tp
    FROM (SELECT model_name, 'Fraud' AS report_row, tp, fp, fn FROM counts
          UNION ALL SELECT model_name, 'Normal', tn, fn, fp FROM counts)
)
SELECT * EXCLUDE (tp) FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, {ratio("sum(tp)", "sum(support)")}, sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', {ratio("sum(precision_score * support)", "sum(support)")},
       {ratio("sum(recall * support)", "sum(support)")}, {ratio("sum(f1 * support)", "sum(support)")},
       sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

# Compute ROC AUC with the rank-sum (Mann-Whitney U) formula, assigning tied scores their mean rank.
ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM ({_CASES}) WHERE model_name <> 'IsolationForest'
), sums AS (
    SELECT model_name, count(*) FILTER (is_fraud) AS positives, count(*) FILTER (NOT is_fraud) AS negatives,
           sum(mean_rank) FILTER (is_fraud) AS rank_sum
    FROM ranked GROUP BY model_name
)
SELECT model_name, positives, negatives,
       {round_half_even_sql("(rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)", 4)} AS roc_auc
FROM sums
"""

# Average the precision over all positive examples, using each example's score as the threshold.
AVERAGE_PRECISION = f"""
SELECT model_name, count(*) FILTER (is_fraud) AS positives, count(DISTINCT score) AS thresholds,
       CASE WHEN NOT bool_and(is_fraud) THEN {round_half_even_sql("avg(precision_here) FILTER (is_fraud)", 4)} END AS pr_auc
FROM (
    SELECT *, avg(is_fraud::INTEGER) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM ({_CASES}) WHERE model_name <> 'IsolationForest'
)
GROUP BY model_name
"""

ENSEMBLE_THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT threshold_pct::INTEGER AS threshold_pct, unnest(generate_series(5, threshold_pct, 5))::INTEGER AS gate_pct
    FROM generate_series(5, 95, 5) AS thresholds(threshold_pct)
), decided AS (
    SELECT *, greatest(rf_score, xgb_score) >= threshold_pct / 100
              OR (iso_flag AND greatest(rf_score, xgb_score) >= gate_pct / 100) AS predicted
    FROM grid LEFT JOIN ({_LABELLED_VOTES}) ON true
)
SELECT *, {_METRIC_EXPRESSIONS} FROM (SELECT threshold_pct, gate_pct, {_CONFUSION_COUNTS} FROM decided GROUP BY ALL)
"""
