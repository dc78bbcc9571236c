"""Trace funds forward in time from confirmed fraud."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from txrisk.functions.numbers import round_to_cents
from txrisk.functions.structs import alias_columns
from txrisk.graph.edges import TransferGraph
from txrisk.session import (
    CheckpointScope,
    cached,
    bind_to_session,
    materialize,
    materialize_with_metrics,
)


def trace_funds(graph: TransferGraph, alerts: DataFrame) -> DataFrame:
    """Return every account that funds from a confirmed alert could have reached.

    A path starts at a confirmed alert's edge and follows any number of edges with non-decreasing times; edges
    with a null time are ignored. Each reachable account has its minimum ``hops``, the time it was
    ``first_reached`` by any path, and the count and amount of its outgoing edges from that time on.

    Iteration ``n`` finds the earliest arrivals over ``n`` edges and expands only accounts whose arrival time
    improved. The edges are partitioned once, with hot senders salted, and are never shuffled again.
    """
    edges = graph.for_iteration().edges.dropna(subset="event_time")
    hot_keys = graph.busy
    confirmed = alerts.dropna(subset="graph_pattern").select("transaction_id")
    time, first_reached, hops = map(col, ("event_time", "first_reached", "hops"))
    join_key = hot_keys.join_key(["src"])
    salted_edges = hot_keys.spread(edges, ["src"], "transaction_id").select(
        *join_key, "dst", "amount", time
    )

    with cached(
        salted_edges.repartition(*join_key)
    ) as partitioned_edges, CheckpointScope() as checkpoints:

        def get_onward_edges(accounts: DataFrame) -> DataFrame:
            return partitioned_edges.join(
                hot_keys.replicate(accounts, ["src"]).hint("shuffle_hash"), join_key
            ).where(time >= first_reached)

        frontier_edges, reached = (
            edges.join(confirmed, "transaction_id", "left_semi"),
            None,
        )
        for iteration in itertools.count(1):
            arrivals = frontier_edges.select("dst", lit(iteration), time).toDF(
                "src", "hops", "first_reached"
            )
            candidates = (
                arrivals
                if reached is None
                else arrivals.unionByName(reached.drop("improved"))
            )
            is_improved = F.min(struct(first_reached, hops))["hops"] == iteration
            aggregations = alias_columns(
                hops=F.min(hops),
                first_reached=F.min(first_reached),
                improved=is_improved,
            )
            merged = candidates.groupBy("src").agg(*aggregations)
            reached, metrics = materialize_with_metrics(
                merged, improved=count_if("improved")
            )
            checkpoints.release_all_but(checkpoints.own(reached))
            if not metrics["improved"]:
                break
            frontier_edges = get_onward_edges(reached.where("improved"))

        onward_totals = (
            get_onward_edges(reached)
            .groupBy("src")
            .agg(
                count("*").alias("onward_edges"),
                round_to_cents(F.sum("amount")).alias("onward_amount"),
            )
        )
        traced = materialize(
            reached.drop("improved").join(onward_totals, "src", "left").fillna(0)
        )
    return bind_to_session(
        graph.edges.sparkSession, traced.withColumnRenamed("src", "account_id")
    )
