"""DuckDB queries for the expected store contents after each write operation."""

from __future__ import annotations

from txrisk.plans.decisions_sql import MODEL_ALERTS
from txrisk.plans.graph_sql import EDGES, SCAN_FINDINGS
from txrisk.plans.intake_sql import VALID_TRANSFERS
from txrisk.plans.reports_sql import AS_OF_TIMESTAMP

_BALANCE_COLUMNS = "sender_balance_before, sender_balance_after, receiver_balance_before, receiver_balance_after"


def deduplicate_deliveries_sql(source_sql: str) -> str:
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1"


def _cast_decimal_sql(column: str, decimal_type: str = "DECIMAL(18, 2)") -> str:
    return f"try_cast({column}::VARCHAR AS {decimal_type})"


def _overflow_check_sql(columns: str, decimal_type: str = "DECIMAL(18, 2)") -> str:
    return " OR ".join(
        f"({name} IS NOT NULL AND {_cast_decimal_sql(name, decimal_type)} IS NULL)"
        for name in columns.split(", ")
    )


_TX_LOG_COLUMNS = f"""
transaction_id, event_time, tx_type, amount, sender_id, receiver_id, {_BALANCE_COLUMNS},
feed_source, kafka_partition, kafka_offset
"""

APPEND_TRANSACTIONS = f"""
SELECT {_TX_LOG_COLUMNS}, created_at, false AS is_new FROM tx_log
UNION ALL
SELECT {_TX_LOG_COLUMNS}, received_at, true FROM ({deduplicate_deliveries_sql(VALID_TRANSFERS)}) ANTI JOIN tx_log USING (transaction_id)
"""

_ALERT_COLUMNS = "transaction_id, event_time, sender_id, receiver_id, amount, confidence, reason, rf_score, xgb_score"

APPEND_ALERTS = f"""
SELECT {_ALERT_COLUMNS}, iso_flag, is_fraud_label, fraud_pattern, graph_pattern, created_at, false AS is_new FROM fraud_alerts
UNION ALL
SELECT {_ALERT_COLUMNS}, iso_flag::INTEGER, is_fraud::INTEGER, fraud_pattern, NULL, received_at, true
FROM ({deduplicate_deliveries_sql(MODEL_ALERTS)}) ANTI JOIN fraud_alerts USING (transaction_id)
"""

WRITE_ALERTS_JSONL = f"""
SELECT seq, transaction_id, event_time, sender_id, receiver_id, amount, feed_source, is_fraud AS is_fraud_label,
       fraud_pattern, false AS test_mode, 'model' AS alert_source, kafka_partition, kafka_offset,
       is_fraud_predicted, confidence, reason, rf_score, xgb_score, iso_flag
FROM ({MODEL_ALERTS})
"""

MERGE_ACCOUNTS = f"""
SELECT account_id, opening_balance, agent_id, accounts.account_id IS NULL AS is_new
FROM accounts
FULL JOIN (SELECT DISTINCT unnest([sender_id, receiver_id]) AS account_id FROM ({VALID_TRANSFERS})) USING (account_id)
"""

BUILD_EDGES = f"""
SELECT transaction_id, sender_id AS src, receiver_id AS dst, amount, event_time, tx_type,
       transaction_id IN (SELECT transaction_id FROM ({MODEL_ALERTS})) AS is_fraud, fraud_pattern, feed_source
FROM ({deduplicate_deliveries_sql(VALID_TRANSFERS)})
"""

APPEND_SCAN_LOG = f"""
SELECT *, false AS is_new FROM scan_log
UNION ALL
SELECT (SELECT coalesce(max(scan_id), 0) + 1 FROM scan_log),
       count(*) FILTER (pattern = 'cycle')::INTEGER, count(*) FILTER (pattern = 'ring')::INTEGER,
       count(*) FILTER (pattern = 'burst')::INTEGER, count(*) FILTER (pattern = 'hub')::INTEGER, {AS_OF_TIMESTAMP}, true
FROM ({SCAN_FINDINGS})
"""

CONFIRM_ALERTS = """
WITH winners AS (
    SELECT * FROM pattern_marks WHERE graph_pattern IN ('cycle', 'ring', 'burst')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY scan_id, list_position(['cycle', 'ring', 'burst'], graph_pattern)
    ) = 1
)
SELECT alert.transaction_id, amount, created_at,
       coalesce(alert.graph_pattern, winners.graph_pattern) AS graph_pattern, scan_id AS confirmed_by_scan
FROM fraud_alerts AS alert
LEFT JOIN winners ON winners.transaction_id = alert.transaction_id AND alert.graph_pattern IS NULL
"""

MARK_FRAUD_EDGES = """
WITH winners AS (
    SELECT * FROM pattern_marks
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scan_id DESC, graph_pattern DESC NULLS LAST) = 1
)
SELECT edge_id, transaction_id, is_fraud OR scan_id IS NOT NULL AS is_fraud,
       if(scan_id IS NULL, sent_edges.graph_pattern, winners.graph_pattern) AS graph_pattern,
       scan_id IS NOT NULL AS was_marked
FROM sent_edges LEFT JOIN winners USING (transaction_id)
"""

EXPORT_AUDIT_TABLES = f"""
WITH transactions AS (
    SELECT *, if({_overflow_check_sql(f"amount, {_BALANCE_COLUMNS}")}, 'overflow', 'exported') AS status FROM tx_log
), alerts AS (
    SELECT *, CASE
        WHEN {_overflow_check_sql("amount")} OR {_overflow_check_sql("confidence, rf_score, xgb_score", "DECIMAL(5, 4)")} THEN 'overflow'
        WHEN transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE status = 'exported') THEN 'orphan'
        ELSE 'exported' END AS status
    FROM fraud_alerts
)
SELECT 'transactions' AS table_name, transaction_id, status, {_cast_decimal_sql("amount")} AS amount,
       {_cast_decimal_sql("receiver_balance_after")} AS receiver_balance_after
FROM transactions WHERE status = 'exported'
UNION ALL BY NAME
SELECT 'fraud_alerts' AS table_name, transaction_id, status, {_cast_decimal_sql("amount")} AS amount,
       {_cast_decimal_sql("confidence", "DECIMAL(5, 4)")} AS confidence, iso_flag <> 0 AS iso_flag,
       is_fraud_label <> 0 AS is_fraud_label
FROM alerts WHERE status = 'exported'
UNION ALL BY NAME
SELECT 'transactions' AS table_name, transaction_id, status FROM transactions WHERE status <> 'exported'
UNION ALL BY NAME
SELECT 'fraud_alerts' AS table_name, transaction_id, status FROM alerts WHERE status <> 'exported'
"""

RUNNING_BALANCES = f"""
WITH legs AS (
    SELECT transaction_id, created_at, unnest([sender_id, receiver_id]) AS account_id,
           unnest(if(tx_type = 'cash_in', [1, 0], [-1, 1])) * {_cast_decimal_sql("amount")} AS change
    FROM tx_log
), ledger AS (
    SELECT transaction_id, account_id, change,
           coalesce({_cast_decimal_sql("opening_balance")}, 0)
               + sum(change) OVER (PARTITION BY account_id ORDER BY created_at, transaction_id) AS balance
    FROM (SELECT transaction_id, created_at, account_id, sum(change) AS change FROM legs GROUP BY ALL)
    LEFT JOIN accounts USING (account_id)
)
SELECT tx_log.transaction_id,
       (sender.balance - sender.change)::DECIMAL(18, 2) AS sender_balance_before,
       sender.balance::DECIMAL(18, 2) AS sender_balance_after,
       (receiver.balance - receiver.change)::DECIMAL(18, 2) AS receiver_balance_before,
       receiver.balance::DECIMAL(18, 2) AS receiver_balance_after
FROM tx_log
JOIN ledger AS sender ON sender.transaction_id = tx_log.transaction_id AND sender.account_id = sender_id
JOIN ledger AS receiver ON receiver.transaction_id = tx_log.transaction_id AND receiver.account_id = receiver_id
"""

REPAIRED_STORES = f"""
WITH masters AS (
    FROM (
        SELECT 1 AS precedence, transaction_id, 'log' AS master_store, sender_id, receiver_id, amount, tx_type,
               event_time, created_at
        FROM tx_log
        UNION ALL SELECT 2, transaction_id, 'edges', src, dst, amount, tx_type, event_time, {AS_OF_TIMESTAMP} FROM ({EDGES})
        UNION ALL SELECT 3, transaction_id, 'alerts', sender_id, receiver_id, amount, 'unknown', event_time, {AS_OF_TIMESTAMP}
        FROM fraud_alerts
    )
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY precedence) = 1
)
SELECT m.* EXCLUDE (precedence), 1::BIGINT AS edge_count, m.amount AS edge_amount,
       a.transaction_id IS NOT NULL OR flagged_id IS NOT NULL AS edge_flag,
       CASE WHEN edge_flag THEN m.amount END AS alert_amount, confidence
FROM masters m LEFT JOIN fraud_alerts a ON a.transaction_id = m.transaction_id
LEFT JOIN (SELECT DISTINCT transaction_id AS flagged_id FROM sent_edges WHERE is_fraud) ON flagged_id = m.transaction_id
"""
