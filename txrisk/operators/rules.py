"""Rule-based fraud checks. They need no labels or trained model, so they cover the cold-start period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from txrisk.functions.numbers import safe_divide
from txrisk.functions.structs import explode_variants
from txrisk.operators.cleaning import MONEY_SCALE
from txrisk.schemas import DOUBLE, LONG, TEXT, TIME, build_schema

RULE_HITS_SCHEMA = build_schema(
    seq=LONG,
    transaction_id=TEXT,
    sender_id=TEXT,
    receiver_id=TEXT,
    amount=DOUBLE,
    received_at=TIME,
    rule=TEXT,
    observed=DOUBLE,
    threshold=DOUBLE,
)


@dataclass(frozen=True)
class Rules:
    """Thresholds at or above which each rule fires.

    Attributes:
        large_transfer: Amount of a transfer or cash-out. Defaults to the common reporting limit.
        account_drained: Sender's balance before a transaction that leaves it at zero.
        unbalanced_books: Absolute difference between the sender's actual and expected balance change.
        amount_spike: Ratio of the amount to the sender's historical maximum.
        rapid_fire: Sender's recent transfers per minute.
        min_history: Minimum number of prior transfers for ``amount_spike`` and ``rapid_fire`` to apply.
    """

    large_transfer: float = 10_000.0
    account_drained: float = 100.0
    unbalanced_books: float = 1.0
    amount_spike: float = 5.0
    rapid_fire: float = 5.0
    min_history: int = 5


def rule_hits(features_df: DataFrame, thresholds: Rules = Rules()) -> DataFrame:
    """Return one row per transfer and triggered rule, with the ``observed`` value. Labels are not used."""
    return (
        _evaluate_rules(features_df, thresholds)
        .where("fired")
        .select(*RULE_HITS_SCHEMA.names)
    )


def compute_rule_quality(
    features_df: DataFrame, thresholds: Rules = Rules()
) -> DataFrame:
    """Compute each rule's hit count, plus its precision and recall on the transfers labelled so far."""
    fired, label = col("fired"), col("is_fraud")
    true_positives = count_if(fired & label)
    false_positives = count_if(fired & ~label)
    return (
        _evaluate_rules(features_df, thresholds)
        .groupBy("rule")
        .agg(
            count_if(fired).alias("fired"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            safe_divide(true_positives, true_positives + false_positives).alias(
                "precision_score"
            ),
            safe_divide(true_positives, count_if(label)).alias("recall"),
        )
    )


def _evaluate_rules(features_df: DataFrame, thresholds: Rules) -> DataFrame:
    amount, balance_before, balance_after = map(
        col, ("amount", "sender_balance_before", "sender_balance_after")
    )
    expected_change = when(col("tx_type") == "cash_in", amount).otherwise(-amount)
    has_min_history = col("sender_tx_count") >= thresholds.min_history
    observed_by_rule = {
        "large_transfer": when(col("tx_type").isin("transfer", "cash_out"), amount),
        "account_drained": when(balance_after == 0, balance_before),
        "unbalanced_books": F.abs(balance_after - balance_before - expected_change),
        "amount_spike": when(
            has_min_history, try_divide(amount / MONEY_SCALE, "sender_max_amount")
        ),
        "rapid_fire": when(has_min_history, col("sender_tx_frequency").cast("double")),
    }
    checks = explode_variants(
        {
            "rule": lit(name),
            "observed": observed,
            "threshold": lit(float(getattr(thresholds, name))),
        }
        for name, observed in observed_by_rule.items()
    )
    return features_df.select("*", checks).withColumn(
        "fired", col("observed") >= col("threshold")
    )
