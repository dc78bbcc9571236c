"""Inject labelled synthetic fraud scenarios into a user's transaction log to backtest the detectors.

All random values are derived by hashing the seed and the scenario, so results don't depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from txrisk.functions.times import SECOND
from txrisk.operators.ordering import number_rows
from txrisk.session import materialize, materialize_with_metrics

_CYCLE_ACCOUNTS = 3
_RING_ACCOUNTS = 6
_SECONDS_PER_HOP = 2


@dataclass(frozen=True)
class _PatternSpec:
    pattern: str
    percent: int
    transfers: int
    min_amount: int
    max_amount: int


# Each pattern's percentage of all scenarios, transfers per scenario and amount range.
_PATTERN_SPECS = (
    _PatternSpec("cycle", 40, 3, 500, 5_000),
    _PatternSpec("ring", 35, 12, 100, 3_000),
    _PatternSpec("burst", 25, 20, 10, 500),
)


def inject_patterns(
    transactions: DataFrame, per_mille: int = 20, seed: int = 42
) -> DataFrame:
    """Append ``per_mille`` synthetic scenarios per thousand transactions, leaving existing rows unchanged.

    Injected rows populate ``fraud_pattern``, ``scenario_no`` and ``hop``, which are null for the original rows.
    Each scenario uses existing accounts and starts at the ``created_at`` of a sampled transaction. Nothing
    is injected if there are too few accounts to form a ring.
    """
    account_ids = transactions.select(
        explode(array("sender_id", "receiver_id")).alias("account_id")
    )
    accounts, metrics = materialize_with_metrics(
        account_ids.distinct(), size=count("*")
    )
    num_rows, fingerprint = transactions.agg(
        count("*"), bit_xor(xxhash64("transaction_id"))
    ).first()
    if metrics["size"] < _RING_ACCOUNTS:
        per_mille = 0
    num_accounts = max(metrics["size"], _RING_ACCOUNTS)

    scenario_transfers = reduce(
        DataFrame.unionByName,
        (
            _plan_scenario_transfers(
                transactions.sparkSession, spec, num_rows, num_accounts, per_mille, seed
            )
            for spec in _PATTERN_SPECS
        ),
    )
    start_times = _with_random_index(
        transactions.select("transaction_id", "created_at"), "transaction_id", seed
    )
    scenario_transfers = scenario_transfers.join(
        start_times.select(col("index").alias("start"), "created_at"), "start"
    )
    accounts = materialize(_with_random_index(accounts, "account_id", seed))
    for role in ("sender", "receiver"):
        account_lookup = accounts.select(
            col("index").alias(role), col("account_id").alias(f"{role}_id")
        )
        scenario_transfers = scenario_transfers.join(account_lookup, role)

    # Including a fingerprint of the existing IDs avoids collisions, even if the log already has injected rows.
    key_cols = ["fraud_pattern", "scenario_no", "hop"]
    new_id = concat_ws(
        "-", lit(f"injected-{seed}-{(fingerprint or 0) % 2**64:016x}"), *key_cols
    )
    event_time = timestamp_micros(
        unix_micros("created_at") + (col("hop") - 1) * _SECONDS_PER_HOP * SECOND
    )
    injected = scenario_transfers.select(
        *key_cols,
        new_id.alias("transaction_id"),
        "sender_id",
        "receiver_id",
        "amount",
        event_time.alias("event_time"),
        event_time.alias("created_at"),
        lit("transfer").alias("tx_type"),
        lit("synthetic").alias("feed_source"),
        lit(True).alias("is_fraud"),
    )
    return transactions.unionByName(injected, allowMissingColumns=True)


def _with_random_index(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add a zero-based ``index`` column that numbers the rows in pseudo-random order."""
    hashed = df.withColumn("draw", xxhash64(lit(seed), key))
    return number_rows(hashed, ["draw", key], "index").withColumn(
        "index", col("index") - 1
    )


def _plan_scenario_transfers(
    spark: SparkSession,
    spec: _PatternSpec,
    num_rows: int,
    num_accounts: int,
    per_mille: int,
    seed: int,
) -> DataFrame:
    """Generate the transfers for one pattern's scenarios, referencing accounts and start rows by index."""
    hop = col("hop")

    def random_int(upper_bound: int, *salt: Column | str | int) -> Column:
        hash_inputs = map(lit, (seed, spec.pattern, col("scenario_no"), *salt))
        return pmod(xxhash64(*hash_inputs), lit(upper_bound))

    def sample_other_index(index: Column, upper_bound: int) -> Column:
        return (index + 1 + random_int(upper_bound - 1, "partner", hop)) % upper_bound

    def sample_member(position: Column, group_size: int) -> Column:
        """Sample an account index from a disjoint range for each position, so group members are distinct."""
        range_size = num_accounts // group_size
        return (
            random_int(num_accounts, "offset")
            + position * range_size
            + random_int(range_size, "seat", position.cast("long"))
        ) % num_accounts

    if spec.pattern == "burst":
        sender = random_int(num_accounts, "sender")
        receiver = sample_other_index(sender, num_accounts)
    else:
        # The first hops form a cycle through all group members; any remaining hops connect random pairs.
        group_size = _CYCLE_ACCOUNTS if spec.pattern == "cycle" else _RING_ACCOUNTS
        sender_pos = when(hop <= group_size, hop - 1).otherwise(
            random_int(group_size, "payer", hop)
        )
        receiver_pos = when(hop <= group_size, hop % group_size).otherwise(
            sample_other_index(sender_pos, group_size)
        )
        sender = sample_member(sender_pos, group_size)
        receiver = sample_member(receiver_pos, group_size)

    amount_salt = 0 if spec.pattern == "cycle" else hop
    cents = spec.min_amount * 100 + random_int(
        (spec.max_amount - spec.min_amount) * 100 + 1, "amount", amount_salt
    )
    num_scenarios = -(-num_rows * per_mille * spec.percent // 100_000)
    return (
        spark.range(1, num_scenarios + 1)
        .toDF("scenario_no")
        .withColumn("hop", explode(sequence(lit(1), lit(spec.transfers))))
        .select(
            lit(spec.pattern).alias("fraud_pattern"),
            "scenario_no",
            "hop",
            random_int(max(num_rows, 1), "start").alias("start"),
            sender.alias("sender"),
            receiver.alias("receiver"),
            (cents / 100).alias("amount"),
        )
    )
