"""Derive before and after balances for a feed that contains only amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros, when

from txrisk.functions.structs import explode_variants
from txrisk.operators.ordering import with_running_totals

_EXACT_MONEY_TYPE = "decimal(26,2)"
_STORED_MONEY_TYPE = "decimal(18,2)"


def compute_running_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute sender and receiver balances before and after each transfer, ordered by ``created_at`` and ID.

    A ``cash_in`` credits the sender only; any other type moves the amount to the receiver. Accounts
    start at their ``opening_balance``, or at 0. A balance that overflows the result type is null, as are
    all of an account's balances after a change too large to sum exactly (1e24 or more).
    """
    # Treat the opening balance as the account's first posting to avoid a join on the skewed account ID.
    opening_postings_df = accounts.select(
        "account_id",
        lit(-(2**63)).alias("posted_at"),
        lit("").alias("transaction_id"),
        coalesce("opening_balance", lit(0)).try_cast(_EXACT_MONEY_TYPE).alias("change"),
    )
    change = coalesce("change", lit(0))
    is_overflow = isnull("change").cast("int")
    ledger_df = with_running_totals(
        _build_postings(transactions).unionByName(
            opening_postings_df, allowMissingColumns=True
        ),
        key=["account_id"],
        order=["posted_at", "transaction_id"],
        after=change,
        lost=is_overflow,
    )

    def get_party_balance(party: str, value: Column) -> Column:
        return F.max(when(col(f"is_{party}"), value.try_cast(_STORED_MONEY_TYPE)))

    balance_after = col("after")
    overflow_count = col("lost")
    balance_exprs = {
        "before": when(overflow_count == is_overflow, balance_after - change),
        "after": when(overflow_count == 0, balance_after),
    }
    balance_columns = [
        get_party_balance(party, value).alias(f"{party}_balance_{suffix}")
        for party in ("sender", "receiver")
        for suffix, value in balance_exprs.items()
    ]
    return (
        ledger_df.where(col("is_sender") | col("is_receiver"))
        .groupBy("transaction_id")
        .agg(*balance_columns)
    )


def _build_postings(transactions: DataFrame) -> DataFrame:
    """Return one posting per transfer and account, with the balance ``change`` (null on overflow)."""
    is_self_transfer = col("sender_id") == col("receiver_id")
    parties = explode_variants(
        [
            {
                "account_id": col("sender_id"),
                "is_sender": lit(True),
                "is_receiver": is_self_transfer,
            },
            {
                "account_id": col("receiver_id"),
                "is_sender": lit(False),
                "is_receiver": ~is_self_transfer,
            },
        ]
    )
    sender_flag = col("is_sender").cast("int")
    receiver_flag = col("is_receiver").cast("int")
    sign = when(col("tx_type") == "cash_in", sender_flag).otherwise(
        receiver_flag - sender_flag
    )
    return (
        transactions.select("*", parties)
        .where(col("is_sender") | col("is_receiver"))
        .select(
            "account_id",
            unix_micros("created_at").alias("posted_at"),
            "transaction_id",
            (col("amount") * sign).try_cast(_EXACT_MONEY_TYPE).alias("change"),
            "is_sender",
            "is_receiver",
        )
    )
