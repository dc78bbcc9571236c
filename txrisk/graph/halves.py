"""Count the four- and five-hop cycles that new edges close around hubs, without cross joining all paths between hubs.

Such a route consists of two half-paths (*halves*): a two-hop outbound path (``is_trip``) from ``start`` to ``end``,
which may be the same account, and a return path. The (``start``, ``end``) pair is their *junction*. Two halves of a
junction that share no other account are *disjoint* and combine freely, provided that their edges fit in the time
window. Such pairs are counted from range sums over event time and arrival order. Halves are split into *segments*
so that, for any two segments, either all or none of their edge combinations fit in the window:

- On a live stream nearly all halves are *in-window*: their edges lie in the window that ends at the junction's
  newest edge. Each of these is a single segment, regardless of how many parallel edges it has.
- When many are not, as in a multi-day batch, the junction is counted *by paths*: every combination of edges
  along a half is its own segment.

Only pairs that include one of the remaining halves are enumerated as routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from txrisk.functions.numbers import total
from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.graph import routes
from txrisk.operators.joins import HotKeys, skew_aware_join
from txrisk.operators.ordering import with_preceding_aggregates, with_running_totals
from txrisk.operators.ranges import explode_ancestor_nodes, explode_covering_nodes
from txrisk.session import materialize

# Approximate cost of counting one path, relative to the per-edge row cost of enumerating a route.
ROWS_PER_PATH = 16

_JUNCTION_KEY = ["start", "end"]
_MIN_EDGE_ID = -(2**63)


def build_half_paths(
    lobes: DataFrame, wide_halves: DataFrame, span: int, hot_keys: HotKeys
) -> DataFrame:
    """Return all halves of each junction that has a new edge, with their intermediate accounts in ``away``.

    ``has_new`` marks the halves with a new edge. ``by_paths`` (per junction) and ``counted`` (per half) select the
    counting strategy and affect only the cost. Each of the ``lobes`` is a return path to its root, and also an
    outbound path if it has two hops. ``wide_halves`` holds the halves of wide loops, each with ``is_trip``. Hops
    carry the ``earliest`` and ``latest`` time of their edges, and the ``newest`` time among their new edges.
    """
    is_outbound = col("is_trip")
    endpoints = (routes.accounts()[0], element_at(routes.accounts(), -1))
    lobe_halves = lobes.select(
        "hops", explode(array(lit(False), lit(True))).alias("is_trip")
    )
    halves = lobe_halves.where(
        ~is_outbound | (size("hops") == routes.MIN_LENGTH)
    ).union(wide_halves.select("hops", is_outbound))
    halves = halves.withColumns(
        {
            "start": when(is_outbound, endpoints[0]).otherwise(endpoints[1]),
            "end": when(is_outbound, endpoints[1]).otherwise(endpoints[0]),
            "earliest": array_min("hops.earliest"),
            "newest": array_max("hops.newest"),
            "edges": routes.edge_count(),
            "paths": aggregate(
                "hops.edges", lit(1.0), lambda acc, edge_count: acc * edge_count
            ),
        }
    )
    window_end = when(
        F.max("newest").isNotNull(),
        greatest(F.max("newest"), F.min("earliest") + span - 1),
    )
    junctions = (
        halves.groupBy(*_JUNCTION_KEY)
        .agg(*alias_columns(horizon=window_end, partners=count("*")))
        .dropna()
    )
    window_end = col("horizon")
    path_count = col("paths")
    enumeration_cost = col("partners") * col("edges").cast("double")
    is_in_window = (col("earliest") > window_end - span) & (
        array_max("hops.latest") <= window_end
    )
    # The paths of one half must be checked against each other, so with too many it is cheaper to enumerate its routes.
    has_few_paths = path_count * path_count <= enumeration_cost
    halves = materialize(hot_keys.join(halves, junctions, _JUNCTION_KEY, "hops.src"))

    by_paths_cost = total(
        when(has_few_paths, ROWS_PER_PATH * path_count).otherwise(enumeration_cost)
    )
    strategies = halves.groupBy(*_JUNCTION_KEY).agg(
        (by_paths_cost < total(when(~is_in_window, enumeration_cost))).alias("by_paths")
    )
    return materialize(
        hot_keys.join(halves, strategies, _JUNCTION_KEY, "hops.src").select(
            *_JUNCTION_KEY,
            is_outbound,
            "hops",
            "by_paths",
            array_except("hops.src", array(*_JUNCTION_KEY)).alias("away"),
            isnotnull("newest").alias("has_new"),
            when(col("by_paths"), has_few_paths)
            .otherwise(is_in_window)
            .alias("counted"),
        )
    )


def list_uncounted_half_pairs(halves: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the ``hops`` of each pair of halves with a new edge, unless the two are both counted and disjoint."""
    is_counted = col("counted")
    has_new = col("has_new")
    via = col("via")
    return_paths = halves.where("NOT is_trip")
    outbound_paths = halves.where("is_trip").select(
        *_JUNCTION_KEY,
        *alias_columns(
            via=col("away")[0],
            trip=col("hops"),
            trip_counted=is_counted,
            trip_new=has_new,
        ),
    )
    # Overlapping halves form either a route that visits two accounts twice, or a figure-eight of another junction.
    overlapping = return_paths.withColumn("via", explode("away")).where(
        "start = end AND start < via"
    )
    overlapping = hot_keys.join(
        overlapping, outbound_paths, [*_JUNCTION_KEY, "via"], "away"
    ).where(has_new | col("trip_new"))

    flag_values = lit(False), lit(True)
    flag_combinations = explode_variants(
        {"trip_counted": counted, "trip_new": new}
        for counted in flag_values
        for new in flag_values
    )
    candidates = return_paths.select("*", flag_combinations).where(
        (has_new | col("trip_new")) & ~(is_counted & col("trip_counted"))
    )
    uncounted = hot_keys.pair(
        candidates, outbound_paths, [*_JUNCTION_KEY, "trip_counted", "trip_new"]
    )
    uncounted = uncounted.where(
        ~array_contains("away", via) & (~_is_round_trip() | (col("away")[0] > via))
    )
    return overlapping.unionByName(uncounted).select(
        concat("hops", "trip").alias("hops")
    )


def get_path_links(halves: DataFrame) -> DataFrame:
    """Return the distinct links of the halves that are counted by paths."""
    return (
        halves.where("counted AND by_paths")
        .select(inline("hops"))
        .select(*routes.LINK)
        .distinct()
    )


def count_disjoint_pair_closures(
    halves: DataFrame, closed: DataFrame, edges: DataFrame, span: int, hot_keys: HotKeys
) -> DataFrame:
    """Return the ``closer``, ``length``, ``cycles`` and maximum ``total`` for disjoint pairs of counted halves.

    ``closed`` has the same columns for individual in-window halves, keyed by ``accounts``. The segment that is
    completed later closes the pair, combining with every path that the other segment has completed by then.

    ``edges`` are those on the links from :func:`get_path_links`. Each has a ``time`` and, if it is new, its own
    ids as ``closer``.
    """
    assignments = _assign_tree_nodes(
        _split_into_segments(halves.where("counted"), edges, span, hot_keys),
        span,
        hot_keys,
    )
    is_query = col("seeks")
    node_key = [*_JUNCTION_KEY, "among_trips", "node"]
    arrival_order = coalesce("closer.edge_id", lit(_MIN_EDGE_ID))
    half_rows = skew_aware_join(
        closed,
        assignments.where("path IS NULL").select(*node_key, is_query, "accounts"),
        ["accounts"],
    )
    path_rows = assignments.dropna(subset="path").select(
        *node_key, is_query, "path.*", lit(1).alias("cycles")
    )
    length, cycles, amount = map(col, ("length", "cycles", "total"))
    node_rows = path_rows.union(half_rows.select(*path_rows.columns)).withColumn(
        "arrival", arrival_order
    )
    closer_aggs = alias_columns(
        length=F.min(length), cycles=F.sum(cycles), total=F.max(amount)
    )
    node_rows = node_rows.groupBy(*node_key, is_query, "closer", "arrival").agg(
        *closer_aggs
    )

    def split_by_side(name: str, value: Column) -> dict[str, Column]:
        return {
            f"{name}_{side}": when(is_query == side, value) for side in (False, True)
        }

    def get_other_side(name: str) -> Column:
        return when(is_query, col(f"{name}_False")).otherwise(col(f"{name}_True"))

    sums = split_by_side("cycles", cycles)
    maxima = split_by_side("total", amount) | split_by_side("brevity", -length)
    running_stats = with_preceding_aggregates(
        materialize(node_rows), node_key, ["arrival", "seeks"], sums, maxima
    )
    pair_columns = alias_columns(
        length=length - get_other_side("brevity"),
        cycles=cycles * get_other_side("cycles"),
        total=amount + get_other_side("total"),
    )
    return running_stats.where(get_other_side("cycles") > 0).select(
        "closer", *pair_columns
    )


def _split_into_segments(
    halves: DataFrame, edges: DataFrame, span: int, hot_keys: HotKeys
) -> DataFrame:
    """Return each segment with its ``first`` and ``last`` time and its ``path``, which is null for an unsplit half."""
    is_return_path = ~col("is_trip") | _is_round_trip()
    halves = halves.where(col("is_trip") | ~_is_round_trip()).withColumns(
        {"is_way_back": is_return_path, "accounts": routes.accounts()}
    )
    columns = [*_JUNCTION_KEY, "is_trip", "is_way_back", "away", "accounts"]
    time_bounds = alias_columns(
        first=array_min("hops.earliest"), last=array_max("hops.latest")
    )
    unsplit_halves = halves.where("NOT by_paths").select(*columns, *time_bounds)
    halves_to_split = halves.where("by_paths")
    if halves_to_split.isEmpty():
        halves_to_split = halves_to_split.limit(0)

    edges = edges.select(
        *routes.LINK, struct("edge_id", "closer", "amount", "time").alias("edge")
    )
    first_time = array_min("taken.time")
    last_time = array_max("taken.time")
    hop_count = size("taken")
    is_complete = hop_count == size("accounts") - 1

    def extend_paths(paths: DataFrame) -> DataFrame:
        paths = paths.withColumns(
            {"src": col("accounts")[hop_count], "dst": col("accounts")[hop_count + 1]}
        )
        path_edges = array_append("taken", col("edge")).alias("taken")
        return (
            hot_keys.pair(edges, paths, routes.LINK)
            .select(*columns, path_edges)
            .where(last_time - first_time < span)
        )

    empty_path = array().cast(f"array<{edges.schema['edge'].dataType.simpleString()}>")
    paths = materialize(
        extend_paths(
            extend_paths(halves_to_split.select(*columns, empty_path.alias("taken")))
        )
    )
    paths = paths.where(is_complete).union(extend_paths(paths.where(~is_complete)))
    path_fields = alias_columns(
        closer=array_max("taken")["closer"],
        length=hop_count,
        total=aggregate("taken.amount", lit(0.0), lambda acc, amount: acc + amount),
    )
    paths = paths.select(
        *columns,
        *alias_columns(first=first_time, last=last_time, path=struct(*path_fields)),
    )
    return unsplit_halves.unionByName(paths, allowMissingColumns=True)


def _assign_tree_nodes(segments: DataFrame, span: int, hot_keys: HotKeys) -> DataFrame:
    """Assign segments to range tree nodes so that any two that form cycles within the window share exactly one node.

    A junction's segments are ranked by their last time. Each one queries (``seeks``) the higher ranks, up to the
    last segment that ends within ``span`` of its own first time, skipping the segments that it shares an
    intermediate account with.
    """
    segments = materialize(
        segments.select(
            *_JUNCTION_KEY,
            *alias_columns(piece=struct("*"), id=monotonically_increasing_id()),
        )
    )
    time_bounds = {False: col("piece.last"), True: col("piece.first") + span - 1}
    events = segments.select(
        "*",
        explode_variants(
            {"time": time, "is_limit": lit(is_limit)}
            for is_limit, time in time_bounds.items()
        ),
    )
    events = with_running_totals(
        events,
        _JUNCTION_KEY,
        ["time", "is_limit", "id"],
        rank=(~col("is_limit")).cast("long"),
    )
    rank_aggs = alias_columns(
        piece=first("piece"), rank=F.min("rank"), beyond=F.max("rank") + 1
    )
    ranked = materialize(
        events.groupBy("id").agg(*rank_aggs).select("piece.*", "rank", "beyond")
    )

    def explode_via_accounts(role_col: str) -> DataFrame:
        return ranked.where(role_col).select(
            *_JUNCTION_KEY, explode("away").alias("via"), struct("*").alias(role_col)
        )

    overlapping = hot_keys.pair(
        explode_via_accounts("is_way_back"),
        explode_via_accounts("is_trip"),
        [*_JUNCTION_KEY, "via"],
    )
    lower_ranked = when(
        expr("is_trip.rank < is_way_back.rank"), col("is_trip")
    ).otherwise(col("is_way_back"))
    gaps = overlapping.select(
        *alias_columns(
            lower=lower_ranked, gap=greatest("is_trip.rank", "is_way_back.rank")
        )
    )
    gaps = (
        gaps.select("lower.*", "gap")
        .where("gap > rank AND gap < beyond")
        .union(ranked.select("*", "beyond"))
    )
    previous_gap = coalesce(
        lag("gap").over(Window.partitionBy(*_JUNCTION_KEY, "rank").orderBy("gap")),
        "rank",
    )

    query_nodes = explode_covering_nodes(
        gaps.withColumn("previous", previous_gap), "previous", "gap"
    )
    query_nodes = query_nodes.withColumns(
        {"seeks": lit(True), "among_trips": ~col("is_trip")}
    )
    direction_flag = explode(array_distinct(array("is_trip", ~col("is_way_back"))))
    index_nodes = explode_ancestor_nodes(
        ranked.withColumn("among_trips", direction_flag), "rank"
    ).withColumn("seeks", lit(False))
    columns = [*_JUNCTION_KEY, "among_trips", "node", "seeks", "accounts", "path"]
    return query_nodes.select(*columns).union(index_nodes.select(*columns))


def _is_round_trip() -> Column:
    """Return whether a half is both an outbound and a return path of its junction. Two of these pair in one order only."""
    return (col("start") == col("end")) & (size("hops") == routes.MIN_LENGTH)
