"""Validation and cleaning of incoming transfers, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import parse_event_time
from txrisk.schemas import MONEY_COLUMNS, TEXT, TX_TYPES

# Divisor that normalizes amounts and balances for model input.
MONEY_SCALE = 1_000_000.0

# Required transfer fields, in validation order.
REQUIRED_FIELDS = (
    "transaction_id",
    "tx_type",
    "amount",
    "sender_id",
    "sender_balance_before",
    "sender_balance_after",
    "receiver_id",
    "receiver_balance_before",
    "receiver_balance_after",
)


def reject_reason() -> Column:
    """Return the name of the first validation rule a transfer fails, or null if it is valid.

    Zero amounts, negative balances, self-transfers, missing labels and unparseable timestamps are allowed.
    """
    max_abs_value = greatest(*[F.abs(name) for name in MONEY_COLUMNS])
    rules = {f"missing_{name}": col(name).isNull() for name in REQUIRED_FIELDS} | {
        "negative_amount": col("amount") < 0,
        "unknown_type": ~col("tx_type").isin(*TX_TYPES),
        "bad_number": ~is_finite(max_abs_value),
    }
    return coalesce(
        *[when(is_violated, reason) for reason, is_violated in rules.items()]
    )


def validate(transfers: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reject_reason`` to every transfer."""
    return transfers.withColumn("reject_reason", reject_reason()).withColumn(
        "is_valid", col("reject_reason").isNull()
    )


def clean(transfers: DataFrame) -> DataFrame:
    """Drop invalid transfers and standardize the rest."""
    return standardize(transfers.where(reject_reason().isNull()))


def standardize(transfers: DataFrame) -> DataFrame:
    """Parse ``event_time``, fill in a missing ``feed_source``, and add ``type_encoded`` and ``amount_norm``."""
    if transfers.schema["event_time"].dataType == TEXT:
        transfers = transfers.withColumn(
            "event_time", parse_event_time(col("event_time"))
        )
    return transfers.withColumns(
        {
            "feed_source": coalesce("feed_source", lit("unknown")),
            "type_encoded": (
                array_position(lit(list(TX_TYPES)), col("tx_type")) - 1
            ).cast("int"),
            "amount_norm": col("amount") / MONEY_SCALE,
        }
    )


def validation_stats(validated_df: DataFrame) -> DataFrame:
    """Return one row of valid and dropped counts. Each dropped transfer counts under its first failed rule."""
    reason = col("reject_reason")
    return validated_df.agg(
        count("*").alias("total"),
        count_if(reason.isNull()).alias("valid"),
        count(reason).alias("dropped"),
        count_if(reason.startswith("missing_")).alias("missing_field"),
        *[
            count_if(reason == name).alias(name)
            for name in ("negative_amount", "unknown_type", "bad_number")
        ],
    )
