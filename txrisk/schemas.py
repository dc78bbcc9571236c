"""Explicit schemas for the inputs and stores. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG, TIME = BooleanType(), TimestampType()

# Transaction types. Order matters: each type's index is its encoded value in the model features.
TX_TYPES = ("transfer", "payment", "cash_out", "cash_in", "debit")

# Fraud patterns that can confirm an alert, in descending order of precedence.
PATTERNS = ("cycle", "ring", "burst")

BALANCES = (
    "sender_balance_before",
    "sender_balance_after",
    "receiver_balance_before",
    "receiver_balance_after",
)
MONEY_COLUMNS = ("amount", *BALANCES)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``base_schemas`` into a schema of nullable fields, with ``fields`` adding columns or overriding types."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_BALANCE_FIELDS = dict.fromkeys(BALANCES, DOUBLE)

# Decoded transfers before validation; ``seq`` is the arrival order.
RAW_TRANSACTIONS = build_schema(
    seq=LONG,
    transaction_id=TEXT,
    event_time=TEXT,
    tx_type=TEXT,
    amount=DOUBLE,
    sender_id=TEXT,
    receiver_id=TEXT,
    **_BALANCE_FIELDS,
    is_fraud=FLAG,
    fraud_pattern=TEXT,
    feed_source=TEXT,
    kafka_partition=INT,
    kafka_offset=LONG,
    received_at=TIME,
)

MODEL_VOTES = build_schema(seq=LONG, rf_score=DOUBLE, xgb_score=DOUBLE, iso_flag=FLAG)

TOPIC_MESSAGES = build_schema(
    seq=LONG,
    kafka_partition=INT,
    kafka_offset=LONG,
    msg_key=TEXT,
    msg_value=TEXT,
    received_at=TIME,
)

QUARANTINED_MESSAGES = build_schema(TOPIC_MESSAGES, reject_reason=TEXT)

# ``feed_position`` is null unless the consumer runs with a feed.
SCORED_DELIVERIES = build_schema(
    MODEL_VOTES,
    transaction_id=TEXT,
    is_fraud=FLAG,
    sender_tx_count=INT,
    feed_position=LONG,
)

FEED_LINES = build_schema(seq=LONG, feed_position=LONG, kind=TEXT, display_line=TEXT)

RUN_COUNTS = build_schema(
    processed=LONG,
    labeled_fraud=LONG,
    flagged=LONG,
    true_positives=LONG,
    false_positives=LONG,
)

HISTORY_LINES = build_schema(line_pos=LONG, csv_line=TEXT)

TRANSACTIONS = build_schema(
    transaction_id=TEXT,
    event_time=TIME,
    tx_type=TEXT,
    amount=DOUBLE,
    sender_id=TEXT,
    receiver_id=TEXT,
    **_BALANCE_FIELDS,
    feed_source=TEXT,
    kafka_partition=INT,
    kafka_offset=LONG,
    created_at=TIME,
)

ALERTS = build_schema(
    transaction_id=TEXT,
    event_time=TIME,
    sender_id=TEXT,
    receiver_id=TEXT,
    amount=DOUBLE,
    confidence=DOUBLE,
    reason=TEXT,
    rf_score=DOUBLE,
    xgb_score=DOUBLE,
    iso_flag=INT,
    is_fraud_label=INT,
    fraud_pattern=TEXT,
    graph_pattern=TEXT,
    created_at=TIME,
)

CONFIRMATIONS = build_schema(ALERTS, confirmed_by_scan=LONG)

# ``edge_id`` is the write order. ``is_fraud`` is the flag set at scoring time, not the ground-truth label.
EDGES = build_schema(
    edge_id=LONG,
    transaction_id=TEXT,
    src=TEXT,
    dst=TEXT,
    amount=DOUBLE,
    event_time=TIME,
    tx_type=TEXT,
    is_fraud=FLAG,
    fraud_pattern=TEXT,
    graph_pattern=TEXT,
    feed_source=TEXT,
)

ACCOUNTS = build_schema(account_id=TEXT, opening_balance=DOUBLE, agent_id=LONG)

PATTERN_MARKS = build_schema(scan_id=LONG, transaction_id=TEXT, graph_pattern=TEXT)

# Audit log of rows that a repair inserted, updated or deleted in ``store``, with before and after values as JSON.
REPAIRS = build_schema(
    transaction_id=TEXT,
    master_store=TEXT,
    store=TEXT,
    change=TEXT,
    old_row=TEXT,
    new_row=TEXT,
    repaired_at=TIME,
)

COMMUNITIES = build_schema(account_id=TEXT, community_id=TEXT, community_size=LONG)

FINDINGS = build_schema(
    pattern=TEXT,
    finding_rank=INT,
    subject=TEXT,
    score=DOUBLE,
    transaction_ids=ArrayType(TEXT),
)

SCAN_LOG = build_schema(
    scan_id=LONG,
    cycles_found=INT,
    communities_found=INT,
    bursts_found=INT,
    hubs_found=INT,
    scanned_at=TIME,
)
