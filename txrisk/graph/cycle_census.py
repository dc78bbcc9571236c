"""Find the accounts and edges that lie on a cycle. Cycles are counted without being enumerated.

A route of up to five hops is one of three kinds. *Short loops* visit at most three accounts and are few enough
to enumerate. *Figure-eights* are two short loops that share an account. *Wide loops* visit four or five accounts
once each. The number of routes of the last two kinds can be quadratic, so they are counted from aggregates.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from txrisk.functions.numbers import round_to_cents
from txrisk.functions.structs import explode_variants
from txrisk.graph import routes
from txrisk.graph.cycles import CycleRule
from txrisk.graph.edges import TransferGraph
from txrisk.graph.wedges import Wedges
from txrisk.operators.joins import HotKeys
from txrisk.operators.ordering import top_n_per_key
from txrisk.session import materialize

# Up to this depth, a chain of loops is always one two-hop round trip plus one loop of two or three hops.
MAX_CENSUS_DEPTH = 5

_STEP_KEY = ("start", "end")


def find_cycle_edges(
    graph: TransferGraph, as_of: datetime | None = None, rule: CycleRule = CycleRule()
) -> DataFrame:
    """Return the edges that lie on at least one cycle."""
    graph = graph.where(rule.admits(as_of))
    links = routes.ranked_links(graph, rule.max_depth)
    is_self_loop = col("src") == col("dst")
    loop_links = materialize(
        _find_loop_links(links.where(~is_self_loop), rule.max_depth, graph.busy)
    )
    # A self-transfer is on a cycle only if its account has a second one, or is on a loop shorter than max_depth.
    min_lengths = loop_links.groupBy("src").agg(F.min("length").alias("length"))
    self_loops = (
        links.where(is_self_loop)
        .select("src.account", "dst.account", "edges")
        .toDF(*routes.LINK, "edges")
    )
    self_loops = self_loops.join(min_lengths, "src", "left").where(
        (col("edges") > 1) | (col("length") < rule.max_depth)
    )
    return routes.edges_on(graph, loop_links.unionByName(self_loops.drop("edges")))


def summarize_account_cycles(
    graph: TransferGraph,
    alerts: DataFrame,
    as_of: datetime | None = None,
    rule: CycleRule = CycleRule(),
) -> DataFrame:
    """Return the cycle count, minimum cycle length and maximum cycle total for each account on a cycle,
    along with how many of its outgoing edges lie on a cycle and how many of those have an alert.
    """
    if rule.max_depth > MAX_CENSUS_DEPTH:
        raise ValueError(
            f"Cycles per account are counted up to a depth of {MAX_CENSUS_DEPTH}"
        )
    graph = TransferGraph.of(find_cycle_edges(graph, as_of, rule))
    wedges = Wedges(graph, rule.max_depth)
    loops = routes.as_routes(
        wedges.short_loops(),
        graph,
        partial(_aggregate_link_amounts, max_depth=rule.max_depth),
    )
    cycle_stats = (
        _attribute_cycles_to_accounts(loops, _route_cycle_count())
        .unionByName(
            _count_figure_eight_cycles(loops, rule.max_depth, graph.busy),
            allowMissingColumns=True,
        )
        .unionByName(wedges.wide_loop_credits(), allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            F.sum("cycles").alias("cycle_count"),
            F.min("length").alias("shortest_length"),
            round_to_cents(F.max("total")).alias("max_total_amount"),
        )
    )
    alert_flags = alerts.select("transaction_id", lit(True).alias("alerted"))
    outgoing_counts = (
        graph.edges.join(alert_flags, "transaction_id", "left")
        .groupBy(col("src").alias("account_id"))
        .agg(count("*").alias("cycle_edges"), count("alerted").alias("alerted_edges"))
    )
    return cycle_stats.join(outgoing_counts, "account_id")


def _find_loop_links(links: DataFrame, max_depth: int, hot_keys: HotKeys) -> DataFrame:
    """Return the links on a loop of up to ``max_depth`` hops, with the ``length`` of one or more such loops.

    Runs a bidirectional breadth-first search from each root. The frontier is deduplicated per account at every
    step, so only distances are stored, never paths. The deepest steps get their distance back to the root
    (``home``) from the search in the opposite direction, and propagate it to the preceding steps.
    """
    first_arcs, next_arcs = routes.arcs_of(links)
    end = col("target.account").alias("end")
    return_distance = col("home")
    levels = [
        first_arcs.select(
            "root",
            "forward",
            col("root.account").alias("start"),
            end,
            lit(1).alias("depth"),
        )
    ]
    for depth in range(2, (max_depth + 1) // 2 + 1):
        frontier = (
            levels[-1]
            .where(routes.half_length(max_depth) >= depth)
            .select(*routes.BUNDLE)
            .distinct()
        )
        steps = hot_keys.join(next_arcs, frontier, ["end", "forward"], "target").where(
            col("target") < col("root")
        )
        levels.append(
            steps.select(
                "root",
                "forward",
                col("end").alias("start"),
                end,
                lit(depth).alias("depth"),
            )
        )
    steps = materialize(reduce(DataFrame.union, levels))

    distances = steps.select("root", ~col("forward"), "end", "depth").toDF(
        *routes.BUNDLE, "home"
    )
    loop_steps = []
    for depth in range(len(levels), 0, -1):
        min_distances = (
            distances.where(depth + return_distance <= max_depth)
            .groupBy(*routes.BUNDLE)
            .agg(F.min(return_distance).alias("home"))
        )
        loop_steps.append(
            materialize(
                hot_keys.join(
                    steps.where(col("depth") == depth),
                    min_distances,
                    routes.BUNDLE,
                    "start",
                )
            )
        )
        distances = distances.union(
            loop_steps[-1].select("root", "forward", "start", return_distance + 1)
        )
    src, dst = (
        when(col("forward"), col(fwd_col)).otherwise(col(rev_col))
        for fwd_col, rev_col in (_STEP_KEY, _STEP_KEY[::-1])
    )
    return (
        reduce(DataFrame.union, loop_steps)
        .select(src, dst, col("depth") + return_distance)
        .toDF(*routes.LINK, "length")
    )


def _aggregate_link_amounts(edges: DataFrame, max_depth: int) -> DataFrame:
    top_edges = top_n_per_key(
        edges.select(*routes.LINK, "amount"), routes.LINK, [desc("amount")], max_depth
    )
    amounts = top_edges.groupBy(*routes.LINK).agg(
        sort_array(collect_list("amount"), False).alias("amounts")
    )
    return routes.count_edges(edges).join(amounts, routes.LINK)


def _route_cycle_count() -> Column:
    """Return the number of ways to assign distinct edges to a route's hops, counting rotations only once."""
    choices = routes.per_hop(lambda hop, prior_uses: hop["edges"] - prior_uses)
    assignment_count = aggregate(
        choices, lit(1).cast("long"), lambda product, factor: product * factor
    )
    return call_function("div", assignment_count, routes.symmetry())


def _attribute_cycles_to_accounts(
    routes_df: DataFrame, cycle_count: Column
) -> DataFrame:
    """Return one row per account on each route, with ``cycle_count`` and the route's length and maximum total."""
    route_stats = routes_df.select(
        array_distinct("hops.src").alias("accounts"),
        cycle_count.alias("cycles"),
        size("hops").alias("length"),
        routes.best_total().alias("total"),
    )
    return route_stats.withColumn("account_id", explode("accounts")).drop("accounts")


def _count_figure_eight_cycles(
    loops: DataFrame, max_depth: int, hot_keys: HotKeys
) -> DataFrame:
    """Return per-account cycle statistics for routes of two loops (*lobes*), without cross joining a hub's lobes.

    Lobes that overlap in an account other than the root may compete for edges. Such pairs are rare, so they are
    enumerated. All other pairs are counted from per-root sums. Their maximum totals come from pairing every
    lobe with a few top-ranked lobes, which always include the highest-total lobe disjoint from any given one.
    """
    length = size("hops")
    lobes = materialize(
        routes.lobes_of(loops, max_depth).withColumns(
            {
                "away": array_except("hops.src", array("root")),
                "is_return_trip": length == routes.MIN_LENGTH,
                "ways": _route_cycle_count(),
                "total": routes.best_total(),
            }
        )
    )
    round_trips = lobes.where("is_return_trip").select(
        "root", col("away")[0].alias("via"), struct("hops", "ways").alias("trip")
    )

    def join_overlapping_trips(lobes_df: DataFrame) -> DataFrame:
        return hot_keys.join(
            lobes_df.withColumn("via", explode("away")),
            round_trips,
            ["root", "via"],
            "away",
        )

    overlapping_pairs = join_overlapping_trips(lobes)
    # Such a route visits both accounts of the round trip twice, so it appears under both roots. Keep one copy.
    overlapping_routes = overlapping_pairs.where("root < via").select(
        concat("trip.hops", "hops").alias("hops")
    )

    # A lobe overlaps at most two round trips, so one of the top three is always disjoint from it.
    top_lobes = top_n_per_key(
        lobes, ["root", "is_return_trip"], [desc("total"), "hops.src"], 3
    )
    candidates = top_lobes.select("root", "hops").unionByName(
        join_overlapping_trips(top_lobes).select("root", "trip.hops")
    )
    return (
        _attribute_cycles_to_accounts(
            overlapping_routes.where(routes.is_walkable()), _route_cycle_count()
        )
        .unionByName(
            _attribute_cycles_to_accounts(
                routes.chains_from(lobes, candidates, max_depth, hot_keys), lit(0)
            )
        )
        .unionByName(
            _count_disjoint_lobe_pairs(lobes, overlapping_pairs, hot_keys),
            allowMissingColumns=True,
        )
    )


def _count_disjoint_lobe_pairs(
    lobes: DataFrame, overlapping_pairs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count the ``cycles`` per account on figure-eights whose lobes share only the root."""
    cycle_count = col("ways")
    is_round_trip = col("is_return_trip")
    root_totals = lobes.groupBy("root").agg(
        F.sum(cycle_count).alias("all_ways"),
        F.sum(when(is_round_trip, cycle_count).otherwise(0)).alias("trip_ways"),
    )
    # A round trip paired with itself appears on both sides of its row and must be counted only once.
    both_sides = explode_variants(
        [
            {"stops": col("hops.src"), "blocked": col("trip.ways")},
            {
                "stops": col("trip.hops.src"),
                "blocked": when(is_round_trip, 0).otherwise(cycle_count),
            },
        ]
    )
    overlap_counts = (
        overlapping_pairs.select(both_sides)
        .groupBy("stops")
        .agg(F.sum("blocked").alias("blocked"))
    )
    candidate_count = when(is_round_trip, col("all_ways")).otherwise(col("trip_ways"))
    lobe_counts = (
        hot_keys.join(
            lobes.withColumn("stops", col("hops.src")), root_totals, ["root"], "stops"
        )
        .join(overlap_counts, "stops", "left")
        .select(
            "root",
            "away",
            (cycle_count * (candidate_count - coalesce("blocked", lit(0)))).alias(
                "cycles"
            ),
        )
    )
    # Halve the root's count, because each figure-eight was counted once per lobe.
    root_counts = lobe_counts.groupBy(col("root").alias("account_id")).agg(
        call_function("div", F.sum("cycles"), lit(2)).alias("cycles")
    )
    return lobe_counts.select(
        explode("away").alias("account_id"), "cycles"
    ).unionByName(root_counts)
