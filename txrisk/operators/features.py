"""The fourteen model features: ten from the transfer itself and four from its sender's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    first,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from txrisk.functions.times import epoch_seconds
from txrisk.operators.cleaning import MONEY_SCALE
from txrisk.operators.ordering import top_n_per_key, with_trailing_aggregates
from txrisk.schemas import BALANCES

# Feature names, in model input order.
TRANSFER_FEATURES = (
    "type_encoded",
    "amount_norm",
    "sender_bal_before_norm",
    "sender_bal_after_norm",
    "receiver_bal_before_norm",
    "receiver_bal_after_norm",
    "balance_delta_sender",
    "balance_delta_receiver",
    "sender_balance_drained",
    "amount_to_balance_ratio",
)
HISTORY_FEATURES = (
    "sender_tx_count",
    "sender_avg_amount",
    "sender_max_amount",
    "sender_tx_frequency",
)
FEATURES = TRANSFER_FEATURES + HISTORY_FEATURES

HISTORY_SIZE = 10
MAX_BALANCE_RATIO = 10.0
MAX_TRANSFERS_PER_MINUTE = 1000.0
_SENTINEL_SLOT = 2**31 - 1
_FLOAT32_MAX = 3.4028234663852886e38


def with_transfer_features(transfers: DataFrame) -> DataFrame:
    """Add the row-level features, which depend only on the cleaned transfer."""
    sender_before, sender_after, receiver_before, receiver_after = map(col, BALANCES)
    # Division by zero yields null, which ``least`` ignores, so the ratio falls back to the cap.
    ratio = least(try_divide("amount", sender_before + 1), lit(MAX_BALANCE_RATIO))
    return transfers.withColumns(
        {
            "sender_bal_before_norm": sender_before / MONEY_SCALE,
            "sender_bal_after_norm": sender_after / MONEY_SCALE,
            "receiver_bal_before_norm": receiver_before / MONEY_SCALE,
            "receiver_bal_after_norm": receiver_after / MONEY_SCALE,
            "balance_delta_sender": (sender_after - sender_before) / MONEY_SCALE,
            "balance_delta_receiver": (receiver_after - receiver_before) / MONEY_SCALE,
            "sender_balance_drained": ((sender_after == 0) & (sender_before > 0)).cast(
                "int"
            ),
            "amount_to_balance_ratio": ratio,
        }
    )


def with_history_features(
    transfers: DataFrame,
    history_state: DataFrame | None = None,
    order: Sequence[str] = ("seq",),
    history_size: int = HISTORY_SIZE,
    batch_size: int | None = None,
) -> DataFrame:
    """Add the count, mean, maximum and rate of the sender's previous ``history_size`` transfers.

    ``order`` defines arrival order. ``history_state`` holds rows in the :func:`build_history_state` format
    that precede all of ``transfers``. Skewed senders are split across tasks; passing a small
    ``batch_size`` skips skew detection.
    """
    df = transfers.withColumns(
        {"_slot": lit(_SENTINEL_SLOT), "_epoch": epoch_seconds("event_time")}
    )
    if history_state is not None:
        history_df = history_state.select(
            "sender_id",
            col("slot").alias("_slot"),
            "amount",
            col("event_epoch").alias("_epoch"),
        )
        df = df.unionByName(history_df, allowMissingColumns=True)
    df = with_trailing_aggregates(
        df,
        key=["sender_id"],
        order=["_slot", *order],
        size=history_size,
        inputs=["amount", "_epoch"],
        longest=None if batch_size is None else batch_size + history_size,
        _count=F.count("amount"),
        _mean=avg("amount"),
        _max=F.max("amount"),
        _since=first("_epoch"),
    )
    count = col("_count")
    elapsed_minutes = (col("_epoch") - col("_since")) / 60
    rate = when(
        (count >= 2) & (elapsed_minutes > 0),
        least(count / elapsed_minutes, lit(MAX_TRANSFERS_PER_MINUTE)),
    )
    return df.where(col("_slot") == _SENTINEL_SLOT).select(
        *transfers.columns,
        count.cast("int").alias("sender_tx_count"),
        coalesce(col("_mean") / MONEY_SCALE, lit(0.0)).alias("sender_avg_amount"),
        coalesce(col("_max") / MONEY_SCALE, lit(0.0)).alias("sender_max_amount"),
        rate.otherwise(0.0).alias("sender_tx_frequency"),
    )


def build_history_state(
    transfers: DataFrame, history_size: int = HISTORY_SIZE
) -> DataFrame:
    """Return each sender's latest ``history_size`` cleaned transfers as lookback state, oldest in ``slot`` 1."""
    history_df = transfers.select(
        "sender_id", "seq", "amount", epoch_seconds("event_time").alias("event_epoch")
    )
    slot = row_number().over(Window.partitionBy("sender_id").orderBy("seq"))
    return top_n_per_key(history_df, ["sender_id"], [desc("seq")], history_size).select(
        "sender_id", slot.alias("slot"), "seq", "amount", "event_epoch"
    )


def featurize(
    transfers: DataFrame,
    history_state: DataFrame | None = None,
    order: Sequence[str] = ("seq",),
    batch_size: int | None = None,
) -> DataFrame:
    """Add all features as single-precision floats. Shared by training, batch scoring and streaming."""
    features_df = with_transfer_features(
        with_history_features(transfers, history_state, order, batch_size=batch_size)
    )
    return features_df.withColumns({name: col(name).cast("float") for name in FEATURES})


def clipped_feature_columns() -> list[Column]:
    """Return the feature columns for model input, with infinities clipped to the float32 range.

    Tables always keep the infinite value. Tree models only compare values, so both rank the same.
    """
    return [
        expr(f"greatest(least({name}, {_FLOAT32_MAX}D), -{_FLOAT32_MAX}D) AS {name}")
        for name in FEATURES
    ]


def with_feature_vector(features_df: DataFrame, finite: bool = True) -> DataFrame:
    """Assemble the ``features`` vector. ``finite`` clips infinities, which the classifiers require."""
    vector = array_to_vector(
        array(*(clipped_feature_columns() if finite else FEATURES))
    )
    return features_df.select(
        "*",
        vector.alias("features", metadata={"ml_attr": {"num_attrs": len(FEATURES)}}),
    )
