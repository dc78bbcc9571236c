import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.support import (
    before_noon,
    alert,
    column,
    make_edge,
    parse_edges,
    make_df,
    make_graph,
    collect_dicts,
    run_sql,
    parametrize_query,
    session_settings,
    collect_tuples,
)
from txrisk.graph.cases import group_into_cases
from txrisk.graph.components import connected_components
from txrisk.graph.edges import TransferGraph
from txrisk.graph.tracing import trace_funds
from txrisk.plans import graph as graph_queries
from txrisk.plans import graph_sql
from txrisk.schemas import ALERTS
from txrisk.session import get_shuffle_partitions
from txrisk.streaming.runner import extract_union_part, union_as_structs


def groups(membership_df):
    members = defaultdict(list)
    for row in collect_dicts(membership_df, "account_id"):
        members[row["community_id"]].append(row["account_id"])
    return members


def build_adjacency(edges):
    adjacency = defaultdict(Counter)
    for edge in edges:
        adjacency[edge["src"]][edge["dst"]] += edge["amount"]
        adjacency[edge["dst"]][edge["src"]] += edge["amount"]
    return adjacency


def contract_communities(adjacency, community):
    contracted = defaultdict(Counter)
    for node, neighbours in adjacency.items():
        for neighbour, weight in neighbours.items():
            contracted[community[node]][community[neighbour]] += weight
    return contracted


def singleton_modularity(adjacency):
    total_weight = sum(neighbours.total() for neighbours in adjacency.values())
    return sum(
        neighbours[node] / total_weight - (neighbours.total() / total_weight) ** 2
        for node, neighbours in adjacency.items()
    )


def sequential_louvain_modularity(adjacency):
    """Return the modularity reached by the standard sequential Louvain algorithm."""
    strength = {node: neighbours.total() for node, neighbours in adjacency.items()}
    total_weight = sum(strength.values())
    volume = dict(strength)
    community = {node: node for node in adjacency}
    changed = True
    while changed:
        changed = False
        for node in sorted(adjacency):
            volume[community[node]] -= strength[node]
            weight_to_community = Counter({community[node]: 1e-9})
            for neighbour, weight in adjacency[node].items():
                weight_to_community[community[neighbour]] += weight * (
                    neighbour != node
                )
            best = max(
                weight_to_community,
                key=lambda candidate: weight_to_community[candidate]
                - strength[node] * volume[candidate] / total_weight,
            )
            changed |= best != community[node]
            community[node] = best
            volume[best] += strength[node]
    contracted = contract_communities(adjacency, community)
    return (
        singleton_modularity(contracted)
        if len(contracted) == len(adjacency)
        else sequential_louvain_modularity(contracted)
    )


def test_iteration_uses_one_partition_per_core_until_partitions_grow_large(spark):
    graph = make_graph(spark, parse_edges("AB"))
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": 100 * cores}):
        iteration_graphs = [
            TransferGraph(graph.edges, cores * size, graph.busy).for_iteration()
            for size in (300_000, 1_000_000)
        ]
    assert [
        get_shuffle_partitions(iteration_graph.edges.sparkSession)
        for iteration_graph in iteration_graphs
    ] == [cores, 3 * cores]


@parametrize_query(graph_queries.louvain_communities)
def test_modularity_is_close_to_sequential_louvain(result, data_dir):
    adjacency = build_adjacency(run_sql(graph_sql.EDGES, data_dir).to_pylist())
    members = groups(result)
    community = {
        account: community_id
        for community_id, accounts in members.items()
        for account in accounts
    }
    assert community.keys() == adjacency.keys()
    assert all(
        community_id == accounts[0] for community_id, accounts in members.items()
    )
    assert all(
        row["community_size"] == len(members[row["community_id"]])
        for row in collect_dicts(result)
    )
    assert singleton_modularity(
        contract_communities(adjacency, community)
    ) >= 0.98 * sequential_louvain_modularity(adjacency)


def rings_and_members(spark, data_dir):
    rings_df = graph_queries.detect_rings(spark, data_dir)
    membership_df = graph_queries.louvain_communities(spark, data_dir)
    return union_as_structs(rings=rings_df, membership=membership_df)


@parametrize_query(rings_and_members)
def test_detected_rings_are_consistent_with_communities(result, data_dir):
    community = dict(
        collect_tuples(
            extract_union_part(result, "membership"), "account_id", "community_id"
        )
    )
    internal_edges, expected = defaultdict(list), []
    for edge in run_sql(graph_sql.EDGES, data_dir).to_pylist():
        if community[edge["src"]] == community[edge["dst"]]:
            internal_edges[community[edge["src"]]].append(edge)
    for community_id, edges in internal_edges.items():
        senders = sorted({edge["src"] for edge in edges})
        fraud_count = sum(edge["is_fraud"] for edge in edges)
        amount = round(sum(edge["amount"] for edge in edges), 2)
        ids = sorted(edge["transaction_id"] for edge in edges)
        if len(senders) >= 4 and fraud_count / len(edges) >= 0.3:
            counts = len(senders), len(edges), fraud_count
            expected.append(
                (
                    -fraud_count / len(edges),
                    community_id,
                    *counts,
                    amount,
                    senders[:10],
                    ids[:50],
                )
            )
    rings = collect_tuples(
        extract_union_part(result, "rings").drop("fraud_ratio"), by="finding_rank"
    )
    assert len(rings) >= 5 and [ring[1:] for ring in rings] == [
        ring[1:] for ring in sorted(expected)[:20]
    ]


@pytest.mark.parametrize("vertex", [int, str])
def test_connected_components_handles_long_chains_and_high_degree_vertices(
    spark, as_if_large, vertex
):
    rng = random.Random(8)
    edges = (
        [(n, n + 1) for n in range(250)]
        + [(1000, 1000 + n) for n in range(150)]
        + [(7, 8), (2000, 2000)]
    )
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(130)
    ]
    expected = {endpoint: {vertex(endpoint)} for edge in edges for endpoint in edge}
    for src, dst in edges:
        merged = expected[src] | expected[dst]
        expected |= dict.fromkeys(map(int, merged), merged)
    actual = defaultdict(set)
    edges_df = spark.createDataFrame(
        [tuple(map(vertex, edge)) for edge in edges], ["src", "dst"]
    )
    for member, component in collect_tuples(connected_components(edges_df)):
        actual[component].add(member)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_alerts_are_grouped_into_cases_by_shared_sender_or_receiver(spark, as_if_large):
    alert_specs = [("b", "A", "B", 0), ("a", "C", "B", 3600), ("c", "C", "C", 7200)]
    alert_specs += [("d", "C", "A", 10_801), ("", "", "Z", 0)]
    alerts = [
        alert(
            transaction_id,
            sender_id=src,
            receiver_id=dst,
            created_at=before_noon(seconds=age),
        )
        for transaction_id, src, dst, age in alert_specs
    ]
    cases_df = group_into_cases(make_df(spark, ALERTS, alerts))
    expected = [("", 1, 2), *[("a", 3, 3)] * 3, ("d", 1, 2)]
    assert (
        collect_tuples(
            cases_df, "case_id", "case_alerts", "case_accounts", by="transaction_id"
        )
        == expected
    )


def test_trace_funds_tracks_shortest_and_earliest_paths_separately(spark, as_if_large):
    edge_specs = [
        ("SA", 9),
        ("AD", 1),
        ("AB", 9),
        ("BC", 8),
        ("CD", 7),
        ("DE", 5),
        ("AX", 10),
        ("EE", 5),
        ("AY", None),
    ]
    edges = [
        make_edge(n, *pair, event_time=hours and before_noon(hours=hours))
        for n, (pair, hours) in enumerate(edge_specs)
    ]
    alerts_df = make_df(
        spark, ALERTS, [alert("t000", graph_pattern="ring"), alert("t006")]
    )
    assert collect_tuples(
        trace_funds(make_graph(spark, edges), alerts_df), by="account_id"
    ) == [
        ("A", 1, before_noon(hours=9), 2, 200),
        ("B", 2, before_noon(hours=9), 1, 100),
        ("C", 3, before_noon(hours=8), 1, 100),
        ("D", 2, before_noon(hours=7), 1, 100),
        ("E", 5, before_noon(hours=5), 1, 100),
    ]


@parametrize_query(graph_queries.approx_graph_growth)
def test_growth_estimates_are_close_to_exact_counts(result, data_dir):
    transactions = run_sql(
        "SELECT date_trunc('hour', created_at) AS hour, * FROM tx_log", data_dir
    ).to_pylist()
    estimates = collect_dicts(result)
    assert {row["hour_start"] for row in estimates} == {
        row["hour"] for row in transactions
    }
    for estimate in estimates:
        pairs = [
            (row["sender_id"], row["receiver_id"])
            for row in transactions
            if row["hour"] <= estimate["hour_start"]
        ]
        assert estimate["edge_count"] == len(pairs)
        assert estimate["pair_estimate"] == pytest.approx(
            len(set(pairs)), rel=0.05, abs=2
        )
        assert estimate["account_estimate"] == pytest.approx(
            len(set().union(*pairs)), rel=0.05, abs=2
        )
