"""Point-in-time graph features for each transfer, computed as of its arrival to avoid leaking future data.

Transfers are never joined to their history. Each feature is a counter per account or account pair that earlier
transfers increment or decrement at known times, and a transfer reads the running totals at its own timestamp.
Running totals spread a hot account or pair over many tasks. Only shared partners need a join, to find triangles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    unix_micros,
    when,
)

from txrisk.functions.numbers import round_to_cents
from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.functions.times import HOUR
from txrisk.operators.joins import HotKeys
from txrisk.operators.ordering import (
    with_preceding_aggregates,
    first_per_key,
    with_lag_and_lead,
)
from txrisk.session import materialize, run_concurrently

GRAPH_FEATURES = "pair_count reverse_count shared_partners sender_fan_out receiver_fan_in sender_inflow".split()

_PAIR_KEY = ["low", "high"]
# Row roles: a transfer sent or received by the key's first account, or a counter delta. Deltas sort last on ties.
_SENDS, _RECEIVES, _CHANGES = range(3)
# Amounts are added on entering a window and subtracted on leaving it, so the sum must be exact to avoid drift.
# The rare amounts that overflow this type are summed separately in floating point.
_MONEY_DECIMAL_TYPE = "decimal(28,10)"


def with_graph_history(transfers: DataFrame, hours: float = 24) -> DataFrame:
    """Deduplicate clean transfers, keeping the first delivery, and add features from those received strictly earlier.

    ``pair_count`` and ``reverse_count`` count transfers from the sender to the receiver and in reverse, and
    ``shared_partners`` counts the other accounts that transacted with both. Over a lookback of less than ``hours``,
    ``sender_fan_out`` and ``receiver_fan_in`` count the accounts that the sender paid and that paid the receiver,
    and ``sender_inflow`` sums what the sender received, rounded to cents. Self-transfers are included.
    """
    deduplicated = materialize(first_per_key(transfers, ["transaction_id"], "seq"))
    edges = deduplicated.select(
        "seq",
        "sender_id",
        "receiver_id",
        "amount",
        unix_micros("received_at").alias("time"),
    )
    pair_features, rolling_features = run_concurrently(
        transfers.sparkSession,
        lambda: _compute_pair_features(edges),
        lambda: _compute_rolling_features(edges, round(hours * HOUR)),
    )
    return (
        deduplicated.join(pair_features, "seq")
        .join(rolling_features, "seq")
        .select(*transfers.columns, *GRAPH_FEATURES)
    )


def _compute_pair_features(edges: DataFrame) -> DataFrame:
    sender = col("sender_id")
    receiver = col("receiver_id")
    edges = edges.withColumns(
        {"low": least(sender, receiver), "high": greatest(sender, receiver)}
    )
    counts = alias_columns(
        upward=(sender <= receiver).cast("long"),
        downward=(sender >= receiver).cast("long"),
    )
    pairs = materialize(edges.groupBy(*_PAIR_KEY).agg(F.min("time").alias("time")))
    deltas = [
        edges.select(*_PAIR_KEY, "time", *counts),
        _find_shared_partner_events(pairs),
    ]
    role = when(sender <= receiver, _SENDS).otherwise(_RECEIVES)
    totals = _with_prior_totals(
        edges.select(*_PAIR_KEY, "time", "seq", role.alias("role")), deltas, _PAIR_KEY
    )
    return totals.selectExpr(
        "seq",
        f"if(role = {_SENDS}, upward, downward) AS pair_count",
        f"if(role = {_SENDS}, downward, upward) AS reverse_count",
        "shared_partners",
    )


def _find_shared_partner_events(pairs: DataFrame) -> DataFrame:
    """Return a row for each time a pair gained a shared partner, given the time of each pair's first transfer.

    Each triangle is enumerated from its lowest-degree vertex, so a hub's partners are never cross joined.
    """
    is_self = col("low") == col("high")
    hot_keys = HotKeys.of(pairs, *_PAIR_KEY)
    endpoints = pairs.select(
        explode(array(*_PAIR_KEY)).alias("account"), is_self.alias("is_self")
    )
    degrees = materialize(
        endpoints.groupBy("account").agg(count_if(~col("is_self")), bool_or("is_self"))
    )
    ranked = pairs.where(~is_self)
    for endpoint, other in (_PAIR_KEY, _PAIR_KEY[::-1]):
        ranked = hot_keys.join(
            ranked,
            degrees.toDF(endpoint, f"{endpoint}_partners", f"{endpoint}_pays_itself"),
            [endpoint],
            other,
        )
    ranked = materialize(ranked)
    oriented = ranked.selectExpr(
        "if(low_partners <= high_partners, low, high)",
        "if(low_partners <= high_partners, high, low)",
        "time",
    )

    wedges = oriented.toDF("account", "low", "to_low").join(
        oriented.toDF("account", "high", "to_high"), "account"
    )
    triangles = hot_keys.join(wedges.where("low < high"), pairs, _PAIR_KEY, "account")

    def build_event(left: str, right: str, *time_cols: str) -> dict[str, Column]:
        return {
            "low": least(left, right),
            "high": greatest(left, right),
            "time": greatest(*time_cols),
        }

    events = [
        build_event(*_PAIR_KEY, "to_low", "to_high"),
        build_event("account", "low", "to_high", "time"),
    ]
    events = triangles.select(
        explode_variants([*events, build_event("account", "high", "to_low", "time")])
    )
    # For a self-transfer, every partner of the account counts as shared.
    self_events = [
        ranked.where(f"{endpoint}_pays_itself").select(endpoint, endpoint, "time")
        for endpoint in _PAIR_KEY
    ]
    return reduce(DataFrame.union, self_events, events).withColumn(
        "shared_partners", lit(1)
    )


def _compute_rolling_features(edges: DataFrame, window_micros: int) -> DataFrame:
    time = col("time")
    link_key = ["sender_id", "receiver_id"]
    payments = with_lag_and_lead(edges.dropna(subset="time"), link_key, ["time", "seq"])
    # Sessionize payments so each link counts once, from a session's first payment until its last leaves the window.
    starts_session, ends_session = (
        ~(gap < window_micros).eqNullSafe(True)
        for gap in (time - col("previous"), col("next") - time)
    )
    overflows = (decimal_amount := col("amount").try_cast(_MONEY_DECIMAL_TYPE)).isNull()
    increments = {
        "exact": decimal_amount,
        "rough": when(overflows, col("amount")),
        "rough_count": overflows.cast("int"),
    }
    decrements = {name: -value for name, value in increments.items()}
    expires_at = time + window_micros - 1

    def build_delta(
        account_col: str, timestamp: Column, **values: Column | int
    ) -> dict[str, Column]:
        counters = {
            name: lit(values.get(name)) for name in ("paid", "paid_by", *increments)
        }
        return {"account": col(account_col), "time": timestamp} | counters

    candidate_deltas = [
        build_delta("sender_id", when(starts_session, time), paid=1),
        build_delta("sender_id", when(ends_session, expires_at), paid=-1),
        build_delta("receiver_id", time, paid_by=when(starts_session, 1), **increments),
        build_delta(
            "receiver_id", expires_at, paid_by=when(ends_session, -1), **decrements
        ),
    ]
    # Drop deltas with a null time, which don't apply, and those at or after the last arrival, which are never read.
    last_arrival = edges.agg(F.max(time)).first()[0]
    deltas = payments.select(explode_variants(candidate_deltas)).where(
        time < last_arrival
    )

    parties = explode_variants(
        {"account": col(endpoint), "role": lit(role)}
        for endpoint, role in zip(link_key, (_SENDS, _RECEIVES))
    )
    totals = _with_prior_totals(
        edges.select("seq", time, parties), [deltas], ["account"]
    )
    inflow = round_to_cents("exact").cast("double") + expr(
        "if(rough_count > 0, rough, 0)"
    )
    is_sender = col("role") == _SENDS
    return totals.groupBy("seq").agg(
        F.max(when(is_sender, col("paid"))).alias("sender_fan_out"),
        F.max(when(~is_sender, col("paid_by"))).alias("receiver_fan_in"),
        F.max(when(is_sender, inflow)).alias("sender_inflow"),
    )


def _with_prior_totals(
    df: DataFrame, deltas: list[DataFrame], key: list[str]
) -> DataFrame:
    """Add to each row of ``df`` the sum of each counter column in ``deltas`` for its key at strictly earlier times."""
    deltas = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), deltas
    )
    counters = {
        name: col(name) for name in deltas.columns if name not in (*key, "time")
    }
    # Deltas also get a sequence number, so that a hot key's many deltas at one timestamp can be split into slices.
    deltas = deltas.withColumns(
        {"role": lit(_CHANGES), "seq": monotonically_increasing_id()}
    )
    combined = materialize(df.unionByName(deltas, allowMissingColumns=True))
    return with_preceding_aggregates(
        combined, key, ["time", "role", "seq"], counters, {}
    ).where(col("role") != _CHANGES)
