"""Test point-in-time graph features against a brute-force scan of each transfer's history."""

import random
import re
from datetime import timedelta

from tests.support import (
    NOON,
    make_df,
    get_query_plan,
    collect_tuples,
    watching_checkpoints,
)
from txrisk.graph.history_features import GRAPH_FEATURES, with_graph_history

SCHEMA = "seq long, transaction_id string, sender_id string, receiver_id string, amount double, received_at timestamp"
DAY = timedelta(hours=24)


def make_transfer(seq, sender, receiver, received_at, amount=1.0):
    return dict(
        zip(
            re.findall(r"(\w+) \w+", SCHEMA),
            (seq, f"t{seq}", sender, receiver, float(amount), received_at),
        )
    )


def collect_graph_features(spark, transfers):
    return collect_tuples(
        with_graph_history(make_df(spark, SCHEMA, transfers)),
        "seq",
        *GRAPH_FEATURES,
        by="seq",
    )


def brute_force_graph_features(transfer, transfers):
    sender = transfer["sender_id"]
    receiver = transfer["receiver_id"]
    as_of = transfer["received_at"]
    history = [
        (row["sender_id"], row["receiver_id"], row)
        for row in transfers
        if row["received_at"] < as_of
    ]
    recent = [
        (src, dst, row["amount"])
        for src, dst, row in history
        if as_of - row["received_at"] < DAY
    ]

    def get_counterparties(account):
        return {
            endpoint
            for src, dst, _ in history
            if account in (src, dst)
            for endpoint in (src, dst)
        } - {sender, receiver}

    return (
        transfer["seq"],
        sum((src, dst) == (sender, receiver) for src, dst, _ in history),
        sum((src, dst) == (receiver, sender) for src, dst, _ in history),
        len(get_counterparties(sender) & get_counterparties(receiver)),
        len({dst for src, dst, _ in recent if src == sender}),
        len({src for src, dst, _ in recent if dst == receiver}),
        sum(amount for _, dst, amount in recent if dst == sender),
    )


def test_features_are_exact_with_skewed_pairs_tied_timestamps_and_duplicates(
    spark, as_if_large
):
    rng = random.Random(5)
    accounts = ["hub"] * 6 + ["shop"] * 4 + ["", *"ABCDEFGHIJ"]
    transfers = []
    for seq in range(300):
        received_at = NOON + timedelta(
            hours=12 * rng.choice([0, 1, 2, 4, 6, 9]), microseconds=rng.randrange(3)
        )
        transfers.append(
            make_transfer(
                seq, *rng.choices(accounts, k=2), received_at, rng.randrange(99)
            )
        )
    redeliveries = [
        row | {"seq": row["seq"] + 1000, "amount": 5000.0} for row in transfers[:20]
    ]
    assert collect_graph_features(spark, transfers + transfers[:20] + redeliveries) == [
        brute_force_graph_features(row, transfers) for row in transfers
    ]


def test_transfer_with_null_timestamp_has_no_history_and_is_never_recent(spark):
    transfers = [
        make_transfer(1, "A", "B", None, 1e30),
        make_transfer(2, "B", "A", NOON),
        make_transfer(3, "A", "B", NOON + DAY / 2),
    ]
    assert collect_graph_features(spark, transfers) == [
        (1, 0, 0, 0, 0, 0, 0),
        (2, 0, 1, 0, 0, 0, 0),
        (3, 1, 1, 0, 0, 0, 1),
    ]
    assert collect_graph_features(spark, transfers[:1]) == [(1, 0, 0, 0, 0, 0, 0)]
    assert collect_graph_features(spark, []) == []


def test_deltas_are_not_shuffled_by_time_before_aggregation(spark):
    transfers = [
        make_transfer(seq, "A", "B", NOON + timedelta(hours=seq)) for seq in range(100)
    ]
    with watching_checkpoints(
        spark,
        lambda df, checkpointed_df: (
            get_query_plan(df, "simple"),
            checkpointed_df.count(),
        ),
    ) as checkpoints:
        collect_graph_features(spark, transfers)
    assert not any(
        re.search(r"hashpartitioning\([^)]*\btime#", plan) for plan, _ in checkpoints
    )
    # Each transfer yields four rows: one lookup per account, plus entering and leaving the inflow window.
    # The account pair becomes active only once.
    assert max(row_count for _, row_count in checkpoints) <= 4 * len(transfers)
