"""Audit checks: store reconciliation, missing and duplicate deliveries, and typed schema validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from txrisk.operators.ordering import with_trailing_aggregates
from txrisk.operators.tallies import SCORES
from txrisk.schemas import ALERTS, FLAG, MONEY_COLUMNS, TRANSACTIONS, build_schema
from txrisk.session import materialize

_MONEY = DecimalType(18, 2)
_SCORE = DecimalType(5, 4)

TYPED_TRANSACTIONS = build_schema(TRANSACTIONS, **dict.fromkeys(MONEY_COLUMNS, _MONEY))
TYPED_ALERTS = build_schema(
    ALERTS,
    amount=_MONEY,
    **dict.fromkeys(SCORES, _SCORE),
    iso_flag=FLAG,
    is_fraud_label=FLAG,
)

REQUIRED_COLUMNS = (
    "transaction_id",
    "tx_type",
    "amount",
    "sender_id",
    "receiver_id",
    "created_at",
)


def reconcile(
    transactions: DataFrame, edges: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compare the log, graph and alert stores, and return one row per transaction and type of discrepancy."""

    def tag_with_store(df: DataFrame, store: str, flag: Column) -> DataFrame:
        return df.select(
            "transaction_id", "amount", lit(store).alias("store"), flag.alias("flag")
        )

    tagged_dfs = [
        tag_with_store(transactions, "log", lit(False)),
        tag_with_store(edges, "graph", col("is_fraud")),
        tag_with_store(alerts, "alerts", lit(False)),
    ]
    store = col("store")
    summary_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("transaction_id")
        .agg(
            bool_or(store == "log").alias("in_log"),
            count_if(store == "graph").alias("edge_count"),
            bool_or(store == "alerts").alias("has_alert"),
            bool_or("flag").alias("has_flag"),
            (F.min("amount") != F.max("amount")).alias("amounts_differ"),
        )
    )
    in_log, edge_count, has_alert, has_flag = map(
        col, ("in_log", "edge_count", "has_alert", "has_flag")
    )
    checks = {
        "not_logged": ~in_log,
        "no_edge": edge_count == 0,
        "repeated_edge": edge_count > 1,
        "amount_differs": col("amounts_differ"),
        "flag_without_alert": has_flag & ~has_alert,
        "alert_without_flag": has_alert & (edge_count > 0) & ~has_flag,
    }
    problems = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return summary_df.select(
        "transaction_id",
        explode(problems).alias("problem"),
        in_log,
        edge_count,
        has_alert,
    )


def audit_deliveries(messages: DataFrame) -> DataFrame:
    """Report redeliveries and the number and size of offset gaps for each Kafka partition.

    Redeliveries explain duplicate history entries and alert lines. Gaps are normal in a compacted or
    transactional topic, so the sign of message loss is a ``largest_gap`` far above the ``mean_gap``.
    """
    offset = col("kafka_offset")
    offsets_df = materialize(messages.groupBy("kafka_partition", offset).count())
    lagged_df = with_trailing_aggregates(
        offsets_df, ["kafka_partition"], ["kafka_offset"], 1, [], previous=F.max(offset)
    )
    gap_size = nullif(offset - col("previous") - 1, lit(0))
    return lagged_df.groupBy("kafka_partition").agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.sum("count").alias("deliveries"),
        (F.sum("count") - count("*")).alias("redeliveries"),
        count(gap_size).alias("gaps"),
        avg(gap_size).alias("mean_gap"),
        F.max(gap_size).alias("largest_gap"),
    )


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """Validate against the typed log schema. Return one row per ID, with a rejection reason or null in ``refusal``."""
    return _validate_rows(transactions, TYPED_TRANSACTIONS)


def validate_alerts(alerts: DataFrame, exported_transactions: DataFrame) -> DataFrame:
    """Like :func:`validate_transactions`, but also reject alerts with no exported transaction as ``orphan``."""
    parent_ids_df = exported_transactions.select(
        "transaction_id", lit(True).alias("_has_parent")
    )
    return (
        _validate_rows(alerts, TYPED_ALERTS)
        .join(parent_ids_df, "transaction_id", "left")
        .withColumn(
            "refusal", coalesce("refusal", when(col("_has_parent").isNull(), "orphan"))
        )
        .drop("_has_parent")
    )


def cast_valid_rows(validated_df: DataFrame, schema: StructType) -> DataFrame:
    """Keep the valid rows and cast them to ``schema``. Decimals are rounded half away from zero."""
    typed_columns = [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    return validated_df.where(col("refusal").isNull()).select(*typed_columns)


def _validate_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate by ID and flag conflicting duplicates, nulls in required columns and decimal overflow."""
    row_struct = struct(*schema.names)
    deduplicated_df = (
        df.groupBy("transaction_id")
        .agg(
            F.min(row_struct).alias("row"),
            (F.min(row_struct) != F.max(row_struct)).alias("_conflicting"),
        )
        .select("row.*", "_conflicting")
    )
    reasons = [
        when(col(name).isNull(), f"missing_{name}")
        for name in REQUIRED_COLUMNS
        if name in schema.names
    ]
    reasons.append(when(col("_conflicting"), "duplicate"))
    for field in schema:
        if isinstance(field.dataType, DecimalType):
            value = col(field.name)
            reasons.append(
                when(
                    value.isNotNull() & value.try_cast(field.dataType).isNull(),
                    "overflow",
                )
            )
    return deduplicated_df.withColumn("refusal", coalesce(*reasons)).drop(
        "_conflicting"
    )
