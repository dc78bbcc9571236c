"""DuckDB SQL for the intake queries, plus SQL fragments shared with other modules."""

from __future__ import annotations

_TX_TYPES_SQL = "['transfer', 'payment', 'cash_out', 'cash_in', 'debit']"
_MONEY_COLUMNS = "amount sender_balance_before sender_balance_after receiver_balance_before receiver_balance_after".split()


def parse_event_time_sql(expr: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{1,10}}(\.\d{{1,6}})?')
            THEN make_timestamp((try_cast({expr} AS DECIMAL(28, 6)) * 1000000)::BIGINT)::TIMESTAMPTZ
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d|{datetime_pattern}(Z|[+-]\d\d:\d\d)?')
            THEN try_cast({expr} AS TIMESTAMPTZ)
    END"""


def round_half_even_sql(expr: str, places: int) -> str:
    """Build a half-even rounding expression, using decimals because binary doubles would round ties incorrectly."""
    scaled = f"(({expr})::VARCHAR::DECIMAL(32, 18) * {10**places})"
    return f"((CASE WHEN {scaled} % 2 = 0.5 THEN floor({scaled}) ELSE round({scaled}) END)::DOUBLE / {10**places})"


def _parse_double_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN try_cast({expr} AS INTEGER) END"


def build_features_sql(transfers_sql: str) -> str:
    """Build a query that computes all features in double precision.

    ``transfers_sql`` must select valid transfers with ``event_time`` already parsed as a timestamp.
    """
    return f"""
    SELECT *,
           (list_position({_TX_TYPES_SQL}, tx_type) - 1)::INTEGER AS type_encoded,
           amount / 1e6 AS amount_norm,
           sender_balance_before / 1e6 AS sender_bal_before_norm,
           sender_balance_after / 1e6 AS sender_bal_after_norm,
           receiver_balance_before / 1e6 AS receiver_bal_before_norm,
           receiver_balance_after / 1e6 AS receiver_bal_after_norm,
           (sender_balance_after - sender_balance_before) / 1e6 AS balance_delta_sender,
           (receiver_balance_after - receiver_balance_before) / 1e6 AS balance_delta_receiver,
           (sender_balance_after = 0 AND sender_balance_before > 0)::INTEGER AS sender_balance_drained,
           if(sender_balance_before = -1, 10, least(amount / (sender_balance_before + 1), 10))
               AS amount_to_balance_ratio,
           (count(*) OVER history)::INTEGER AS sender_tx_count,
           coalesce(avg(amount) OVER history / 1e6, 0) AS sender_avg_amount,
           coalesce(max(amount) OVER history / 1e6, 0) AS sender_max_amount,
           CASE WHEN count(*) OVER history >= 2 AND event_epoch > first_value(event_epoch) OVER history
                THEN least(count(*) OVER history / ((event_epoch - first_value(event_epoch) OVER history) / 60), 1000)
                ELSE 0 END AS sender_tx_frequency
    FROM (SELECT *, coalesce(epoch_us(event_time) / 1e6, 0) AS event_epoch FROM ({transfers_sql}))
    WINDOW history AS (PARTITION BY sender_id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    """


_TRANSFER_FEATURES = (
    "type_encoded, amount_norm, sender_bal_before_norm, sender_bal_after_norm, receiver_bal_before_norm, "
    "receiver_bal_after_norm, balance_delta_sender, balance_delta_receiver, sender_balance_drained, "
    "amount_to_balance_ratio"
)
_HISTORY_FEATURES = (
    "sender_tx_count, sender_avg_amount, sender_max_amount, sender_tx_frequency"
)
_FEATURES = f"{_TRANSFER_FEATURES}, {_HISTORY_FEATURES}".split(", ")
FLOAT_FEATURES = ", ".join(f"{name}::FLOAT AS {name}" for name in _FEATURES)

REJECT_REASON = f"""CASE
    WHEN transaction_id IS NULL THEN 'missing_transaction_id'
    WHEN tx_type IS NULL THEN 'missing_tx_type'
    WHEN amount IS NULL THEN 'missing_amount'
    WHEN sender_id IS NULL THEN 'missing_sender_id'
    WHEN sender_balance_before IS NULL THEN 'missing_sender_balance_before'
    WHEN sender_balance_after IS NULL THEN 'missing_sender_balance_after'
    WHEN receiver_id IS NULL THEN 'missing_receiver_id'
    WHEN receiver_balance_before IS NULL THEN 'missing_receiver_balance_before'
    WHEN receiver_balance_after IS NULL THEN 'missing_receiver_balance_after'
    WHEN amount < 0 THEN 'negative_amount'
    WHEN NOT list_contains({_TX_TYPES_SQL}, tx_type) THEN 'unknown_type'
    WHEN NOT ({" AND ".join(f"isfinite({name})" for name in _MONEY_COLUMNS)}) THEN 'bad_number'
END"""

VALID_TRANSFERS = f"""
SELECT * REPLACE ({parse_event_time_sql("event_time")} AS event_time, coalesce(feed_source, 'unknown') AS feed_source)
FROM raw_transactions WHERE {REJECT_REASON} IS NULL
"""

VALIDATE_TRANSACTIONS = f"""
SELECT seq, transaction_id, {REJECT_REASON} IS NULL AS is_valid, {REJECT_REASON} AS reject_reason
FROM raw_transactions
"""

VALIDATION_STATS = f"""
SELECT count(*) AS total,
       count(*) FILTER (is_valid) AS valid,
       count(*) FILTER (NOT is_valid) AS dropped,
       count(*) FILTER (starts_with(reject_reason, 'missing_')) AS missing_field,
       count(*) FILTER (reject_reason = 'negative_amount') AS negative_amount,
       count(*) FILTER (reject_reason = 'unknown_type') AS unknown_type,
       count(*) FILTER (reject_reason = 'bad_number') AS bad_number
FROM ({VALIDATE_TRANSACTIONS})
"""

PARSE_EVENT_TIMES = f"""
SELECT *, coalesce(epoch_us(event_time) / 1e6, 0) AS event_epoch
FROM (SELECT seq, {parse_event_time_sql("event_time")} AS event_time FROM raw_transactions)
"""

CLEAN_TRANSACTIONS = f"""
SELECT seq, transaction_id, sender_id, receiver_id, event_time, feed_source, tx_type, type_encoded, amount,
       amount_norm, sender_balance_before AS sender_bal_before, sender_balance_after AS sender_bal_after,
       receiver_balance_before AS receiver_bal_before, receiver_balance_after AS receiver_bal_after,
       is_fraud, fraud_pattern, kafka_partition, kafka_offset
FROM ({build_features_sql(VALID_TRANSFERS)})
"""

TRANSACTION_FEATURES = (
    f"SELECT seq, {_TRANSFER_FEATURES} FROM ({build_features_sql(VALID_TRANSFERS)})"
)

SENDER_HISTORY_FEATURES = f"SELECT seq, sender_id, {_HISTORY_FEATURES} FROM ({build_features_sql(VALID_TRANSFERS)})"

ASSEMBLE_FEATURES = f"SELECT seq, transaction_id, {FLOAT_FEATURES} FROM ({build_features_sql(VALID_TRANSFERS)})"

SENDER_HISTORY_STATE = f"""
SELECT sender_id, row_number() OVER (PARTITION BY sender_id ORDER BY seq)::INTEGER AS slot, seq, amount,
       coalesce(epoch_us(event_time) / 1e6, 0) AS event_epoch
FROM (FROM ({VALID_TRANSFERS}) QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY seq DESC) <= 10)
"""

FEED_PROGRESS = """
SELECT sent, seq, fraud_sent, 100.0 * fraud_sent / sent AS fraud_pct
FROM (
    SELECT seq, row_number() OVER so_far AS sent, count(*) FILTER (is_fraud) OVER so_far AS fraud_sent
    FROM raw_transactions WINDOW so_far AS (ORDER BY seq)
)
WHERE sent % 1000 = 0 OR sent = (SELECT count(*) FROM raw_transactions)
"""

READ_HISTORY_CSV = f"""
WITH split AS (
    SELECT line_pos,
           [if(regexp_full_match(cell, '".*"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM history_lines
), typed AS (
    SELECT line_pos, line_pos::VARCHAR AS transaction_id, {_parse_integer_sql("cells[1]")} AS step,
           lower(cells[2]) AS tx_type, {_parse_double_sql("cells[3]")} AS amount,
           cells[4] AS sender_id, cells[7] AS receiver_id,
           {_parse_double_sql("cells[5]")} AS sender_balance_before, {_parse_double_sql("cells[6]")} AS sender_balance_after,
           {_parse_double_sql("cells[8]")} AS receiver_balance_before, {_parse_double_sql("cells[9]")} AS receiver_balance_after,
           {_parse_integer_sql("cells[10]")} <> 0 AS is_fraud, {_parse_integer_sql("cells[11]")} <> 0 AS is_flagged_fraud,
           'paysim' AS feed_source
    FROM split
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

VALID_HISTORY = f"""
SELECT *, line_pos AS seq, NULL::TIMESTAMPTZ AS event_time
FROM (SELECT * REPLACE (replace(tx_type, ' ', '_') AS tx_type) FROM ({READ_HISTORY_CSV}))
WHERE amount >= 0 AND list_contains({_TX_TYPES_SQL}, tx_type)
"""

RESUME_HISTORY_FEED = f"""
SELECT line_pos, row_no, step, tx_type, amount, sender_id, receiver_id, is_fraud
FROM (SELECT line_pos, row_number() OVER (ORDER BY line_pos) AS row_no FROM history_lines WHERE csv_line <> '')
JOIN ({READ_HISTORY_CSV}) USING (line_pos)
WHERE row_no BETWEEN 101 AND 100100
"""

_LABEL_COUNTS = "count(*) AS total_rows, count(*) FILTER (is_fraud) AS fraud_rows"
LABEL_PREVALENCE = f"""
SELECT *, 100.0 * fraud_rows / greatest(total_rows, 1) AS fraud_pct
FROM (
    SELECT 'feed' AS dataset, {_LABEL_COUNTS} FROM raw_transactions
    UNION ALL SELECT 'history', {_LABEL_COUNTS} FROM ({READ_HISTORY_CSV})
    UNION ALL SELECT 'training', {_LABEL_COUNTS} FROM ({VALID_HISTORY})
)
"""

_MESSAGE_MONEY_EXPRS = [
    f"""{_parse_double_sql(f"(body ->> '{name}')")} AS {name}"""
    for name in _MONEY_COLUMNS
]
DECODE_MESSAGES = f"""
SELECT seq, kafka_partition, kafka_offset, body IS NULL AS is_corrupt,
       body ->> 'transaction_id' AS transaction_id,
       {parse_event_time_sql("(body ->> 'timestamp')")} AS event_time,
       body ->> 'type' AS tx_type, {_MESSAGE_MONEY_EXPRS[0]},
       body ->> 'sender_id' AS sender_id, body ->> 'receiver_id' AS receiver_id, {", ".join(_MESSAGE_MONEY_EXPRS[1:])},
       CASE WHEN json_type(body, 'is_fraud') = 'BOOLEAN' THEN (body ->> 'is_fraud') = 'true' END AS is_fraud,
       body ->> 'fraud_pattern' AS fraud_pattern, body ->> 'source' AS feed_source
FROM (
    SELECT *, CASE WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN try_cast(msg_value AS JSON) END AS body
    FROM topic_messages
)
"""
