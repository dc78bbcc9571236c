"""DuckDB queries for the expected final output of the streaming queries, regardless of micro-batch boundaries."""

from txrisk.plans.decisions_sql import build_rule_checks_sql
from txrisk.plans.graph_sql import BURSTS, EDGES, SCAN_FINDINGS, build_all_cycles_sql
from txrisk.plans.intake_sql import (
    DECODE_MESSAGES,
    REJECT_REASON,
    VALID_TRANSFERS,
    build_features_sql,
)
from txrisk.plans.storage_sql import CONFIRM_ALERTS, deduplicate_deliveries_sql

_RECEIVED_MESSAGES = f"SELECT * FROM ({DECODE_MESSAGES}) JOIN (SELECT seq, received_at FROM topic_messages) USING (seq)"
_VALID_MESSAGES = f"SELECT * FROM ({_RECEIVED_MESSAGES}) WHERE {REJECT_REASON} IS NULL"

REPLAY_AS_STREAM = """
SELECT seq, ceil(row_number() OVER (ORDER BY seq) / ceil(count(*) OVER () / 8))::INTEGER AS batch_no,
       transaction_id, sender_id, event_time, received_at
FROM raw_transactions
"""

VALIDATION_COUNTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       if(is_corrupt, 'corrupt', coalesce({REJECT_REASON}, 'valid')) AS outcome, count(*) AS message_count
FROM ({_RECEIVED_MESSAGES}) GROUP BY ALL
"""

RULE_CHECKS = f"SELECT * EXCLUDE (is_fraud) FROM ({build_rule_checks_sql(_VALID_MESSAGES)}) WHERE observed >= threshold"

LABELS_TO_STORES = f"""
WITH valid AS ({_VALID_MESSAGES}),
firsts AS ({deduplicate_deliveries_sql("FROM valid")}),
log AS (
    SELECT transaction_id, amount, tx_type, created_at, false AS is_new FROM tx_log
    UNION ALL
    SELECT transaction_id, amount, tx_type, received_at, true FROM firsts ANTI JOIN tx_log USING (transaction_id)
), flags AS (
    SELECT transaction_id, is_fraud AS edge_flag FROM ({EDGES})
    UNION ALL
    SELECT transaction_id, is_fraud IS TRUE FROM firsts ANTI JOIN sent_edges USING (transaction_id)
), lines AS (
    SELECT transaction_id, count(*) AS written FROM valid WHERE is_fraud GROUP BY transaction_id
)
SELECT log.*, edge_flag,
       written IS NOT NULL OR transaction_id IN (SELECT transaction_id FROM fraud_alerts) AS has_alert,
       coalesce(written, 0) AS alert_lines
FROM log LEFT JOIN flags USING (transaction_id) LEFT JOIN lines USING (transaction_id)
"""

_ARCHIVE_AND_LIVE_TRANSFERS = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY is_live, seq) AS seq), seq AS own_seq
FROM (SELECT *, false AS is_live FROM ({VALID_TRANSFERS}) UNION ALL BY NAME
      SELECT *, true AS is_live FROM ({_VALID_MESSAGES}))
"""
WARM_START = f"""
SELECT own_seq AS seq, sender_id, sender_tx_count, sender_avg_amount, sender_max_amount, sender_tx_frequency
FROM ({build_features_sql(_ARCHIVE_AND_LIVE_TRANSFERS)}) WHERE is_live
"""

COMPACTED_STORES = f"""
WITH valid AS ({_VALID_MESSAGES}),
firsts AS ({deduplicate_deliveries_sql("FROM valid")}),
held (store_name, record_id, amount, graph_pattern) AS (
    SELECT 'alerts', transaction_id, amount, graph_pattern FROM ({CONFIRM_ALERTS})
    UNION ALL
    SELECT 'alerts', transaction_id, amount, NULL
    FROM ({deduplicate_deliveries_sql("FROM valid WHERE is_fraud")}) ANTI JOIN fraud_alerts USING (transaction_id)
    UNION ALL SELECT 'log', transaction_id, amount, NULL FROM tx_log
    UNION ALL SELECT 'log', transaction_id, amount, NULL FROM firsts ANTI JOIN tx_log USING (transaction_id)
    UNION ALL SELECT 'edges', transaction_id, amount, NULL FROM sent_edges
    UNION ALL SELECT 'edges', transaction_id, amount, NULL FROM firsts ANTI JOIN sent_edges USING (transaction_id)
    UNION ALL SELECT 'alert_file', transaction_id, amount, NULL FROM valid WHERE is_fraud
    UNION ALL SELECT 'quarantine', seq::VARCHAR, NULL, NULL FROM topic_messages ANTI JOIN valid USING (seq)
)
SELECT store_name, record_id, count(*) AS row_count, sum(amount) AS total_amount,
       max(graph_pattern) AS graph_pattern, (SELECT count(*) FROM topic_messages) AS processed
FROM held GROUP BY store_name, record_id
"""

MINUTE_METRICS = """
SELECT date_trunc('minute', created_at) AS bucket, count(*) FILTER (NOT is_alert) AS tx_count,
       count(*) FILTER (is_alert) AS alert_count
FROM (SELECT created_at, false AS is_alert FROM tx_log UNION ALL SELECT created_at, true FROM fraud_alerts)
GROUP BY bucket
"""

BURST_WATCH = f"SELECT * EXCLUDE (transaction_ids) FROM ({BURSTS})"

CYCLE_WATCH = f"""
SELECT closer.edge_id, closer.transaction_id, count(*) AS cycles_closed, min(cycle_length) AS shortest_length,
       max(total_amount) AS max_total_amount
FROM (
    SELECT *, list_max(path) AS closer, [epoch_us(hop.event_time) FOR hop IN path] AS times
    FROM ({build_all_cycles_sql("event_time IS NOT NULL")})
)
WHERE list_max(times) - list_min(times) < 24 * 3600e6
GROUP BY ALL
"""

LAST_GRAPH_SCAN = f"""
SELECT *, (SELECT count(*) FROM fraud_alerts WHERE list_contains(transaction_ids, transaction_id)) AS confirmed_alerts,
       (count(*) OVER (PARTITION BY pattern))::INTEGER AS logged_count
FROM ({SCAN_FINDINGS})
"""
