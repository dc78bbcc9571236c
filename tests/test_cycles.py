"""Test the cycle detectors against a brute-force enumeration of all cycles."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    before_noon,
    column,
    make_edge,
    make_graph,
    track_checkpoint_sizes,
    collect_tuples,
)
from txrisk.graph import halves
from txrisk.graph.cycle_census import summarize_account_cycles
from txrisk.graph.cycle_closures import find_closing_edges
from txrisk.graph.edges import TransferGraph
from txrisk.graph.wedges import Wedges
from txrisk.schemas import ALERTS


def make_dense_multigraphs(seed, num_graphs, amounts, size=11):
    """Generate the edges of small, dense, disjoint multigraphs with self-loops and parallel edges."""
    rng = random.Random(seed)
    edges = []
    for graph_index in range(num_graphs):
        accounts = [f"{name}{graph_index}" for name in "ABCDEF"[: 1 + graph_index % 6]]
        weights = [rng.choice([1, 1, 3]) for _ in accounts]
        for _ in range(min(size, 5 * len(accounts))):
            src, dst = rng.choices(accounts, weights, k=2)
            transaction_id = f"{rng.getrandbits(40):010x}"
            event_time = before_noon(hours=rng.choice([1, 2, 3, 12, 25, 26]))
            edges.append(
                make_edge(
                    0,
                    src,
                    dst,
                    rng.choice(amounts),
                    transaction_id=transaction_id,
                    event_time=event_time,
                )
            )
    rng.shuffle(edges)
    return [edge | {"edge_id": edge_id} for edge_id, edge in enumerate(edges)]


def brute_force_cycles(edges, max_depth=5):
    out_edges = defaultdict(list)
    for edge in edges:
        out_edges[edge["src"]].append(edge)

    def extend_path(path):
        if len(path) > 1 and path[-1]["dst"] == path[0]["src"]:
            yield path
        for edge in out_edges[path[-1]["dst"]] if len(path) < max_depth else ():
            if edge["transaction_id"] > path[0]["transaction_id"] and edge not in path:
                yield from extend_path([*path, edge])

    return [cycle for edge in edges for cycle in extend_path([edge])]


def total(cycle):
    return round(sum(edge["amount"] for edge in cycle), 2)


def expected_top_cycles(edges, rule):
    cycles = [
        (
            -total(cycle),
            [edge["transaction_id"] for edge in cycle],
            [edge["src"] for edge in [*cycle, cycle[0]]],
        )
        for cycle in brute_force_cycles(edges, rule.max_depth)
    ]
    return sorted(cycles)[: rule.limit]


def make_bidirectional_hub(partners, amounts=(1,), hubs=("hub",), extra=()):
    rng = random.Random(3)
    pairs = [
        pair
        for hub in hubs
        for n in range(partners)
        for pair in ((hub, f"p{n}"), (f"p{n}", hub))
    ] + list(extra)
    rng.shuffle(pairs)
    return [
        make_edge(edge_id, *pair, rng.choice(amounts))
        for edge_id, pair in enumerate(pairs)
    ]


def closures(spark, edges, first_new_id=0, **settings):
    graph = TransferGraph.of(
        make_graph(spark, edges).edges.withColumn(
            "is_new", col("edge_id") >= first_new_id
        )
    )
    return collect_tuples(
        find_closing_edges(graph, **settings).drop("transaction_id"), by="edge_id"
    )


def brute_force_closures(edges, first_new_id=0, max_depth=5):
    cycles_by_closing_edge = defaultdict(list)
    for cycle in brute_force_cycles(edges, max_depth):
        event_times = [edge["event_time"] for edge in cycle]
        closing_edge_id = max(edge["edge_id"] for edge in cycle)
        if (
            max(event_times) - min(event_times) < timedelta(hours=24)
            and closing_edge_id >= first_new_id
        ):
            cycles_by_closing_edge[closing_edge_id].append(cycle)
    return [
        (edge_id, len(cycles), min(map(len, cycles)), max(map(total, cycles)))
        for edge_id, cycles in sorted(cycles_by_closing_edge.items())
    ]


TWO_HUBS = ("G", "H")
EXTRA_LINKS = ("GH", "HG", "HH", ("p1", "p2"), ("p3", "p3"), ("G", "p4"), ("p5", "H"))


@pytest.mark.parametrize(
    "new_edges, max_depth", [(400, 5), (30, 5), (400, 4), (100, 6)]
)
def test_cycles_within_time_window_are_attributed_to_newest_edge(
    spark, as_if_large, new_edges, max_depth
):
    edges = (
        make_dense_multigraphs(7, 60, [1, 2.5, 40, 77], size=14)
        if max_depth <= 5
        else make_dense_multigraphs(8, 18, [1, 2.5, 40], size=9)
    )
    edges += [
        make_edge(len(edges) + step, f"long{step}", f"long{(step + 1) % 5}")
        for step in range(5)
    ]
    first_new_id = len(edges) - new_edges
    assert closures(
        spark, edges, first_new_id, max_depth=max_depth
    ) == brute_force_closures(edges, first_new_id, max_depth)


def test_closures_are_exact_when_all_edges_are_within_time_window(spark):
    edges = [
        edge | {"event_time": before_noon(minutes=edge["edge_id"])}
        for edge in make_dense_multigraphs(9, 60, range(1, 99), size=16)
    ]
    assert closures(spark, edges, 300) == brute_force_closures(edges, 300)


def test_closures_between_linked_hubs_avoid_quadratic_row_growth(spark):
    def make_linked_hubs(partners):
        partner_links = [(f"p{n}", f"p{n + 1}") for n in range(0, partners - 1, 2)]
        return make_bidirectional_hub(
            partners, [1, 5, 9], TWO_HUBS, [*EXTRA_LINKS, *partner_links]
        )

    multi_day_edges = [
        edge | {"event_time": before_noon(hours=1 + n % 3 if n % 9 else 26)}
        for n, edge in enumerate(make_linked_hubs(8))
    ]
    assert closures(spark, multi_day_edges) == brute_force_closures(multi_day_edges)
    with track_checkpoint_sizes(spark) as sizes:
        assert len(closures(spark, make_linked_hubs(2_000))) > 2 * 2_000
    assert max(sizes) < 2_000**2 / 4


def test_closures_on_hub_and_parallel_edges_are_counted_without_enumeration(spark):
    peak_sizes = []
    for partners, num_parallel in ((2_500, 1_000), (5_000, 2_000)):
        pairs = [
            pair
            for n in range(partners)
            for pair in (("hub", f"p{n}"), (f"p{n}", "hub"))
        ]
        pairs += ["XY", "YX"] * num_parallel
        with track_checkpoint_sizes(spark) as sizes:
            actual = closures(
                spark,
                [
                    make_edge(n, *pair, 1, event_time=before_noon(seconds=n))
                    for n, pair in enumerate(pairs)
                ],
            )
        # Each edge closes a 2-cycle with one reverse edge, or a 4-cycle with two of them and an earlier parallel edge.
        prior_edge_counts = [(n // 2, (n + 1) // 2) for n in range(1, 2 * num_parallel)]
        parallel_cycle_counts = [
            reverse + forward * reverse * (reverse - 1)
            for forward, reverse in prior_edge_counts
        ]
        assert [num_cycles for _, num_cycles, _, _ in actual] == [
            *range(1, partners + 1),
            *parallel_cycle_counts,
        ]
        peak_sizes.append(max(sizes))
    assert peak_sizes[1] < 2.3 * peak_sizes[0]


def make_out_of_order_edges(partners, num_parallel, **hub_kwargs):
    """Generate hub and parallel edges that arrive out of event-time order, some exactly 24 hours apart."""
    rng = random.Random(partners)
    edges = make_bidirectional_hub(
        partners,
        range(1, 99),
        extra=["XY", "YX"] * num_parallel + hub_kwargs.pop("extra", []),
        **hub_kwargs,
    )
    return [
        edge
        | {
            "event_time": before_noon(
                hours=rng.randrange(37), microseconds=rng.randrange(2)
            )
        }
        for edge in edges
    ]


def test_multi_day_closures_are_exact_when_path_strategy_is_forced(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(halves, "ROWS_PER_PATH", 0)
    repeated_links = [
        pair
        for n in range(4)
        for pair in (("H", f"p{n}"), (f"p{n}", "H"), (f"p{n}", f"p{n + 1}"))
    ]
    edges = make_out_of_order_edges(
        12, 12, hubs=TWO_HUBS, extra=[*EXTRA_LINKS, *repeated_links]
    ) + make_dense_multigraphs(10, 60, range(1, 99), size=14)
    edges = [edge | {"edge_id": edge_id} for edge_id, edge in enumerate(edges)]
    assert closures(spark, edges, 30) == brute_force_closures(edges, 30)


def test_intermediate_rows_scale_linearly_for_36_hour_batch(spark):
    small_batch = make_out_of_order_edges(60, 20)
    assert closures(spark, small_batch) == brute_force_closures(small_batch)
    peak_sizes = []
    for size in (800, 1_600):
        with track_checkpoint_sizes(spark) as sizes:
            assert (
                len(closures(spark, make_out_of_order_edges(size, size))) > 2.5 * size
            )
        peak_sizes.append(max(sizes))
    assert peak_sizes[1] < 2.5 * peak_sizes[0] and peak_sizes[1] < 30 * 1_600


def test_half_cycles_are_built_only_from_wedges_on_cycles(spark):
    links = [
        *zip("ABCDE", "BCDEA"),
        *[(f"line {n}", f"line {n + 1}") for n in range(50)],
    ]
    wedges = Wedges(
        make_graph(spark, [make_edge(n, *link) for n, link in enumerate(links)]), 5
    )
    with track_checkpoint_sizes(spark) as sizes:
        half_cycles = wedges.halves()
    assert sizes[0] > 40 and sizes[-1] == 2
    assert collect_tuples(half_cycles, "is_trip", "accounts") == [
        (False, list("EABC")),
        (True, list("CDE")),
    ]
