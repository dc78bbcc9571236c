"""Find the new edges that close a cycle. Cycles are counted in arrival order without being enumerated.

On a given route, an edge closes one cycle for each way of assigning earlier edges to the other hops. That
number is a product of running counts, and the maximum total is a sum of running maxima.

This holds only if all of the route's edges fit in the time window. Other routes are counted by
:mod:`txrisk.graph.timely_sets`, and the many routes around hubs by :mod:`txrisk.graph.halves`.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    call_function,
    col,
    count,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    unix_micros,
    when,
)

from txrisk.functions.numbers import round_to_cents, total
from txrisk.functions.times import HOUR
from txrisk.graph import routes
from txrisk.graph.cycle_census import MAX_CENSUS_DEPTH
from txrisk.graph.edges import TransferGraph
from txrisk.graph.halves import (
    count_disjoint_pair_closures,
    build_half_paths,
    list_uncounted_half_pairs,
    get_path_links,
)
from txrisk.graph.timely_sets import count_windowed_edge_sets
from txrisk.graph.wedges import Wedges
from txrisk.operators.ordering import with_preceding_aggregates
from txrisk.session import (
    PARTITION_ROWS_CONF,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    get_size_setting,
)

# Below this fraction of new edges, pruning the graph to their neighborhood saves more than it costs.
_INCREMENTAL_EDGE_FRACTION = 0.05
# Counting strategies for a route: running products, a tree in a single task, or a tree distributed across tasks.
_FITTING = "fitting"
_SPREAD = "spread"
_CROWDED = "crowded"


class _RouteEdges(NamedTuple):
    """The result of joining routes to the graph's edges once, shared by all counting strategies.

    Attributes:
        laid: The edges of every route.
        sizes: An upper bound on the number of those edges, by route ``kind``.
        most_uses: The maximum number of times that any route traverses a single link.
        on_links: The edges of the extra links that were requested independently of any route.
    """

    laid: DataFrame
    sizes: dict[str, int]
    most_uses: int
    on_links: DataFrame


def find_closing_edges(
    graph: TransferGraph, max_depth: int = 5, hours: float = 24.0
) -> DataFrame:
    """For each edge marked ``is_new``, summarize the cycles on which it has the highest ``edge_id``.

    New edges have higher ids than all others. A cycle counts only if its event times are less than ``hours`` apart.
    """
    window_micros = round(hours * HOUR)
    if graph.edges.where("is_new").count() < _INCREMENTAL_EDGE_FRACTION * graph.size:
        graph = _extract_new_edge_subgraph(graph, max_depth)
    may_fit_window = (
        array_max("hops.earliest") - array_min("hops.latest") < window_micros
    )
    has_new_edge = array_max("hops.newest").isNotNull()
    full_route_flag = lit(False).alias("is_half")
    if max_depth > MAX_CENSUS_DEPTH:
        loops = routes.find_loops(graph, max_depth, _aggregate_link_times).where(
            may_fit_window
        )
        chains = routes.chained(loops, max_depth, graph.busy, may_fit_window)
        candidate_routes = (
            loops.unionByName(chains)
            .where(has_new_edge)
            .select("hops", full_route_flag)
        )
        closures = _count_route_closures(
            _join_route_edges(candidate_routes, graph, window_micros),
            max_depth,
            window_micros,
        )
    else:
        wedges = Wedges(graph, max_depth)
        loops, wide_halves = run_concurrently(
            graph.edges.sparkSession,
            lambda: routes.as_routes(
                wedges.short_loops(), graph, _aggregate_link_times
            ).where(may_fit_window),
            lambda: materialize(
                routes.with_hops(wedges.halves(), graph, _aggregate_link_times).where(
                    may_fit_window
                )
            ),
        )
        halves = build_half_paths(
            routes.lobes_of(loops, max_depth), wide_halves, window_micros, graph.busy
        )
        full_routes = (
            loops.where(has_new_edge)
            .select("hops")
            .union(list_uncounted_half_pairs(halves, graph.busy).where(may_fit_window))
        )
        in_window_halves = (
            halves.where("counted AND NOT by_paths")
            .select("hops", lit(True))
            .distinct()
        )
        edges = _join_route_edges(
            full_routes.select("hops", full_route_flag).union(in_window_halves),
            graph,
            window_micros,
            get_path_links(halves),
        )
        route_closures = materialize(
            _count_route_closures(edges, max_depth, window_micros)
        )
        pair_closures = count_disjoint_pair_closures(
            halves,
            route_closures.where("is_half"),
            edges.on_links,
            window_micros,
            graph.busy,
        )
        closures = (
            route_closures.where("NOT is_half")
            .select(*pair_closures.columns)
            .union(pair_closures)
        )
    return (
        closures.dropna(subset="closer")
        .groupBy("closer.edge_id", "closer.transaction_id")
        .agg(
            F.sum("cycles").alias("cycles_closed"),
            F.min("length").alias("shortest_length"),
            round_to_cents(F.max("total")).alias("max_total_amount"),
        )
    )


def _extract_new_edge_subgraph(graph: TransferGraph, max_depth: int) -> TransferGraph:
    """Return the subgraph induced by accounts on a path of under ``max_depth`` hops from a new edge to a new edge."""
    arcs = graph.edges.select(routes.both_directions(), "transaction_id", "is_new")
    next_origin = col("target").alias("origin")
    distances = (
        arcs.where("is_new")
        .select(next_origin, "forward", lit(0).alias("distance"))
        .distinct()
    )
    for _ in range(max_depth - 1):
        next_arcs = graph.busy.join(
            arcs, distances, ["origin", "forward"], "transaction_id"
        )
        distances = distances.unionByName(
            next_arcs.select(
                next_origin, "forward", (col("distance") + 1).alias("distance")
            )
        )
        distances = materialize(
            distances.groupBy("origin", "forward").agg(
                F.min("distance").alias("distance")
            )
        )
    is_near = (count("*") == 2) & (F.sum("distance") < max_depth)
    nearby_accounts = (
        distances.groupBy("origin")
        .agg(is_near.alias("is_near"))
        .where("is_near")
        .select("origin")
    )
    edges = graph.edges
    for endpoint in routes.LINK:
        edges = graph.busy.join(
            edges,
            nearby_accounts.toDF(endpoint),
            [endpoint],
            "transaction_id",
            "left_semi",
        )
    return TransferGraph.of(edges)


def _aggregate_link_times(edges: DataFrame) -> DataFrame:
    event_micros = unix_micros("event_time")
    return edges.groupBy(*routes.LINK).agg(
        count("*").alias("edges"),
        F.min(event_micros).alias("earliest"),
        F.max(event_micros).alias("latest"),
        F.max(when(col("is_new"), event_micros)).alias("newest"),
    )


def _count_route_closures(
    route_edges: _RouteEdges, max_depth: int, window_micros: int
) -> DataFrame:
    """Count the ``cycles`` closed, with their maximum ``total``, per route (``accounts``, ``length``) and ``closer``.

    ``closer`` is the closing edge, or null if that edge is not new. Half-paths (``is_half``) are handled the same way.
    """
    joined_edges, sizes, max_link_uses, _ = route_edges
    columns = ["accounts", "is_half", "closer", "cycles", "total"]
    kind = col("kind")
    closures = _count_closures_by_running_product(
        joined_edges.where(kind == _FITTING), max_depth, max_link_uses
    ).select(*columns)
    # Within an edge set, the edges of one link can be assigned to that link's hops in any order.
    cycle_count = expr(
        "aggregate(needs, sets, (so_far, need) -> so_far * factorial(need)) DIV symmetry"
    )
    for strategy in filter(sizes.get, (_SPREAD, _CROWDED)):
        edges = joined_edges.where(kind == strategy).drop("kind", "slots", "ranks")
        edge_sets = count_windowed_edge_sets(
            edges, window_micros, sizes[strategy], is_crowded=strategy == _CROWDED
        )
        closures = closures.union(
            edge_sets.withColumn("cycles", cycle_count).select(*columns)
        )
    return closures.groupBy(
        "accounts", "is_half", "closer", (size("accounts") - 1).alias("length")
    ).agg(F.sum("cycles").alias("cycles"), F.max("total").alias("total"))


def _count_closures_by_running_product(
    edges: DataFrame, max_depth: int, max_link_uses: int
) -> DataFrame:
    """Return the route edges that close any ``cycles``, with the maximum ``total``. Event times are ignored."""
    positions, slot = range(max_depth), col("slot")
    # Each pass finds the running amount at zero-based ``rank`` per link, largest first. The candidate for the
    # next rank is the current amount if a larger one preceded it, and otherwise the maximum that it replaces.
    counts, candidate = {
        f"count_{n}": (slot == n).cast("long") for n in positions
    }, col("amount")
    ranks = range(min(max_link_uses, max_depth - 1))
    for rank in ranks:
        maxima = {f"largest_{n}_{rank}": when(slot == n, candidate) for n in positions}
        edges = materialize(edges) if rank else edges
        edges = with_preceding_aggregates(
            edges, ["route"], ["edge_id"], {} if rank else counts, maxima
        )
        preceding_max = array(*maxima)[slot]
        candidate = when(preceding_max.isNotNull(), least(candidate, preceding_max))

    preceding_counts = array(*counts)
    top_amounts = array(
        *[array(*[f"largest_{n}_{rank}" for rank in ranks]) for n in positions]
    )
    choices, max_total = [], col("amount")
    for position in positions:
        link, rank = get("slots", position), get("ranks", position)
        # The closing edge can fill any of its link's hops, and is counted at the last one.
        is_other_hop = (link != slot) | (rank < col("uses") - 1)
        choices.append(when(is_other_hop, preceding_counts[link] - rank).otherwise(1))
        max_total += when(is_other_hop, get(top_amounts[link], rank)).otherwise(0)
    cycle_count = call_function(
        "div", reduce(operator.mul, choices, col("uses").cast("long")), col("symmetry")
    )
    return edges.withColumns({"cycles": cycle_count, "total": max_total}).where(
        "cycles > 0"
    )


def _join_route_edges(
    routes_df: DataFrame,
    graph: TransferGraph,
    window_micros: int,
    extra_links: DataFrame | None = None,
) -> _RouteEdges:
    """Join ``routes_df`` and any distinct ``extra_links`` to their timestamped edges, shuffling the graph only once.

    An edge's ``slot`` is the index of the route's first hop on its link, and ``uses`` is the number of hops on that
    link. Each route carries the ``slots`` of all its hops and their ``ranks`` among the hops on the same link.
    """
    links = arrays_zip("hops.src", "hops.dst")
    edge_count = routes.edge_count()
    fits_window = array_max("hops.latest") - array_min("hops.earliest") < window_micros
    fits_partition = edge_count <= get_size_setting(
        routes_df.sparkSession, PARTITION_ROWS_CONF
    )
    kind = when(fits_window, _FITTING).when(fits_partition, _SPREAD).otherwise(_CROWDED)
    route_metadata = routes_df.where(routes.is_walkable()).select(
        monotonically_increasing_id().alias("route"),
        "is_half",
        routes.accounts().alias("accounts"),
        transform(
            links, lambda link: array_position(links, link).cast("int") - 1
        ).alias("slots"),
        routes.per_hop(lambda _, prior_uses: prior_uses).alias("ranks"),
        routes.symmetry().alias("symmetry"),
        kind.alias("kind"),
        edge_count.alias("size"),
    )
    size_aggs = {
        strategy: total(when(col("kind") == strategy, col("size")))
        for strategy in (_SPREAD, _CROWDED)
    }
    route_metadata, metrics = materialize_with_metrics(
        route_metadata, last_rank=F.max(array_max("ranks")), **size_aggs
    )

    link_uses_expr = "transform(array_distinct(slots), slot -> size(filter(slots, other -> other = slot))) AS needs"
    slots = route_metadata.drop("size").selectExpr(
        "*", link_uses_expr, "posexplode(array_distinct(slots)) AS (link, slot)"
    )
    slots = slots.selectExpr(
        "*", "accounts[slot] AS src", "accounts[slot + 1] AS dst", "needs[link] AS uses"
    )
    if extra_links is not None:
        slots = slots.unionByName(extra_links, allowMissingColumns=True)
    closer_expr = "if(is_new, struct(edge_id, transaction_id), null) AS closer"
    edges = graph.edges.selectExpr(
        *routes.LINK,
        "edge_id",
        "amount",
        "unix_micros(event_time) AS time",
        closer_expr,
    )
    joined = materialize(
        graph.busy.pair(edges.dropna(subset="time"), slots, routes.LINK)
    )
    route_edges = joined.where("route IS NOT NULL").drop(*routes.LINK)
    extra_edges = joined.where("route IS NULL")
    return _RouteEdges(
        route_edges,
        metrics,
        (metrics["last_rank"] or 0) + 1,
        extra_edges.select(*edges.columns),
    )
