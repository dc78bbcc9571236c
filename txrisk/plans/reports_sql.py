"""DuckDB SQL for the monitoring queries."""

from __future__ import annotations

from txrisk.plans.intake_sql import round_half_even_sql

AS_OF_TIMESTAMP = "TIMESTAMPTZ '2025-03-07 12:00:00Z'"


def _created_within_sql(interval: str) -> str:
    return f"created_at BETWEEN {AS_OF_TIMESTAMP} - INTERVAL {interval} AND {AS_OF_TIMESTAMP}"


def _unpivot_report_sql(section: str, report_sql: str, order: str) -> str:
    """Build a query that unpivots a report to one row per field value.

    Each column is wrapped in a struct of its type name and text value so that all columns share one type.
    """
    return f"""
    SELECT '{section}' AS section, row_no, field_name,
           CASE WHEN cell.kind IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(cell.text AS DOUBLE) END
               AS number_value,
           CASE WHEN cell.kind = 'VARCHAR' THEN cell.text END AS text_value,
           CASE WHEN cell.kind LIKE 'TIMESTAMP%' THEN try_cast(cell.text AS TIMESTAMPTZ) END AS time_value
    FROM (
        SELECT row_number() OVER (ORDER BY {order})::INTEGER AS row_no,
               {{'kind': typeof(COLUMNS('(.*)')), 'text': COLUMNS('(.*)')::VARCHAR}} AS "\\1"
        FROM ({report_sql})
    ) UNPIVOT (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_no))))
    """


SUMMARY_STATS = f"""
SELECT total_transactions, total_alerts,
       {round_half_even_sql("100.0 * total_alerts / greatest(total_transactions, 1)", 3)} AS fraud_rate_pct,
       (SELECT count(*) FROM fraud_alerts WHERE {_created_within_sql("1 HOUR")}) AS alerts_last_hour,
       (SELECT count(*) FROM fraud_alerts WHERE {_created_within_sql("1 MINUTE")}) AS alerts_last_minute,
       (SELECT count(*) FROM tx_log WHERE {_created_within_sql("1 MINUTE")}) AS tx_per_minute
FROM (SELECT count(*) AS total_transactions, (SELECT count(*) FROM fraud_alerts) AS total_alerts FROM tx_log)
"""

PATTERN_BREAKDOWN = """
SELECT pattern, row_number() OVER (ORDER BY count(*) DESC, pattern)::INTEGER AS list_rank,
       count(*) AS alert_count, avg(confidence) AS avg_confidence, sum(amount) AS total_amount
FROM (SELECT *, coalesce(fraud_pattern, 'unknown') AS pattern FROM fraud_alerts)
GROUP BY pattern
"""

ALERTS_OVER_TIME = f"""
SELECT date_trunc('minute', created_at) AS bucket, count(*) AS alert_count
FROM fraud_alerts WHERE {_created_within_sql("6 HOUR")} GROUP BY bucket
"""

VOLUME_OVER_TIME = f"""
SELECT date_trunc('minute', created_at) AS bucket, count(*) AS tx_count
FROM tx_log WHERE {_created_within_sql("6 HOUR")} GROUP BY bucket
"""

ALERT_TIMELINE = f"""
SELECT bucket, tx_count, coalesce(alert_count, 0) AS alert_count
FROM ({VOLUME_OVER_TIME}) LEFT JOIN ({ALERTS_OVER_TIME}) USING (bucket)
"""

MODEL_PERFORMANCE = """
SELECT avg(rf_score) AS avg_rf_score, avg(xgb_score) AS avg_xgb_score, avg(confidence) AS avg_confidence,
       sum(iso_flag)::BIGINT AS iso_flags,
       sum(if(is_fraud_label = 1, 1, 0))::BIGINT AS true_positives,
       sum(if(is_fraud_label = 0, 1, 0))::BIGINT AS false_positives,
       sum(if(is_fraud_label IS NULL, 1, 0))::BIGINT AS unlabeled,
       count(*) AS total
FROM fraud_alerts
"""

_RECENCY_RANK = (
    "row_number() OVER (ORDER BY created_at DESC, transaction_id)::INTEGER AS list_rank"
)

RECENT_ALERTS = f"""
SELECT {_RECENCY_RANK}, transaction_id, event_time, sender_id, receiver_id, amount, confidence, reason,
       rf_score, xgb_score, iso_flag, fraud_pattern, graph_pattern, created_at
FROM fraud_alerts QUALIFY list_rank <= 20
"""

CONFIRMED_ALERTS = f"""
SELECT {_RECENCY_RANK}, transaction_id, sender_id, receiver_id, amount, confidence, fraud_pattern,
       graph_pattern, created_at
FROM fraud_alerts WHERE graph_pattern IS NOT NULL QUALIFY list_rank <= 50
"""

LAST_SCAN = "SELECT * FROM scan_log ORDER BY scanned_at DESC, scan_id DESC LIMIT 1"

ALERT_DISPLAY = """
SELECT transaction_id, sender_id[:10] || '...' AS sender_short,
       format('${:,.2f}', round(amount::VARCHAR::DECIMAL(32, 12), 2)::DOUBLE) AS amount_text,
       round(coalesce(confidence, 0)::VARCHAR::DECIMAL(32, 18) * 100)::BIGINT || '%' AS confidence_text,
       CASE WHEN confidence >= 0.8 THEN 'high' WHEN confidence >= 0.5 THEN 'medium' ELSE 'low' END AS confidence_band,
       upper(coalesce(nullif(fraud_pattern, ''), 'unknown')) AS pattern_label
FROM fraud_alerts
"""

DASHBOARD_SNAPSHOT = " UNION ALL ".join(
    [
        _unpivot_report_sql("stats", SUMMARY_STATS, "total_alerts"),
        _unpivot_report_sql("alerts", RECENT_ALERTS, "list_rank"),
        _unpivot_report_sql("volume", VOLUME_OVER_TIME, "bucket"),
        _unpivot_report_sql("alert_volume", ALERTS_OVER_TIME, "bucket"),
        _unpivot_report_sql("patterns", PATTERN_BREAKDOWN, "list_rank"),
        _unpivot_report_sql("model", MODEL_PERFORMANCE, "total"),
        _unpivot_report_sql("scan", LAST_SCAN, "scan_id"),
        _unpivot_report_sql("graph_confirmed", CONFIRMED_ALERTS, "list_rank"),
    ]
)

RECONCILE_STORES = """
WITH graph AS (
    SELECT transaction_id, count(*) AS edges, bool_or(is_fraud) AS has_flag, list(amount) AS amounts
    FROM sent_edges GROUP BY transaction_id
), facts AS (
    SELECT transaction_id, tx_log.amount IS NOT NULL AS in_log, coalesce(edges, 0) AS edge_count,
           fraud_alerts.amount IS NOT NULL AS has_alert, has_flag,
           list_unique(list_concat(amounts, [tx_log.amount, fraud_alerts.amount])) AS different_amounts
    FROM tx_log FULL JOIN graph USING (transaction_id) FULL JOIN fraud_alerts USING (transaction_id)
), problems AS (
    SELECT transaction_id,
           unnest([CASE WHEN NOT in_log THEN 'not_logged' END,
                   CASE WHEN edge_count = 0 THEN 'no_edge' END,
                   CASE WHEN edge_count > 1 THEN 'repeated_edge' END,
                   CASE WHEN different_amounts > 1 THEN 'amount_differs' END,
                   CASE WHEN has_flag AND NOT has_alert THEN 'flag_without_alert' END,
                   CASE WHEN has_alert AND NOT has_flag THEN 'alert_without_flag' END]) AS problem,
           in_log, edge_count, has_alert
    FROM facts
)
SELECT * FROM problems WHERE problem IS NOT NULL
"""

AUDIT_TOPIC_DELIVERIES = """
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS deliveries, count(*) FILTER (step = 0) AS redeliveries,
       count(*) FILTER (step > 1) AS gaps, avg(step - 1) FILTER (step > 1) AS mean_gap,
       max(step - 1) FILTER (step > 1) AS largest_gap
FROM (
    SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS step
    FROM topic_messages
)
GROUP BY kafka_partition
"""
