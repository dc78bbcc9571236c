"""Derive loops of up to five accounts from two-hop paths, without joining those paths pairwise.

A *wedge* is a two-hop path from a ``root``, ``forward`` or backward, ``via`` one account to an ``end``, both
ranked below the root. A *bundle* groups the wedges with the same root, direction and end. A *wide loop* (four or
five accounts) consists of one wedge in each direction, which either share an end or have their ends connected by
a *bridge* link. The loops through a wedge can therefore be computed from aggregates over the opposite bundles,
minus the paths that reuse the wedge's own accounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.graph import routes
from txrisk.graph.edges import TransferGraph
from txrisk.graph.routes import BUNDLE
from txrisk.operators.ordering import top_n_per_key
from txrisk.session import materialize

_WEDGE_KEY = [*BUNDLE, "via"]


class Wedges:
    """The wedges of a graph, each with its number of edge combinations (``ways``) and maximum ``total``."""

    def __init__(self, graph: TransferGraph, max_depth: int) -> None:
        links = routes.ranked_links(graph, max_depth)
        is_self = col("src") == col("dst")
        self._busy = graph.busy
        self._max_depth = max_depth
        self._spinning = links.where(is_self)
        first_hops, self._onward = routes.arcs_of(links.where(~is_self))
        self._first = first_hops.withColumnsRenamed(
            {"target": "via", "edges": "ways", "amount": "total"}
        )
        self._rows = materialize(
            self._stepped(self._first.withColumn("end", col("via.account"))).select(
                "root",
                "forward",
                "via",
                "target",
                col("target.account").alias("end"),
                (col("ways") * col("edges")).alias("ways"),
                (col("total") + col("amount")).alias("total"),
            )
        )

    def short_loops(self) -> DataFrame:
        """Return the ``stops`` of every loop over one, two or three accounts, including any self-transfers."""
        base_loops = (
            self._spinning.select(array("src").alias("nodes")),
            self._trips(),
            self._triangles(),
        )
        loops = reduce(DataFrame.union, [df.select("nodes") for df in base_loops])
        remaining_hops = self._max_depth - size("nodes")
        segments = []
        loops = loops.where(remaining_hops >= 0)
        for index in range(3):
            node = get("nodes", index)
            self_hops = col(f"spins_{index}")
            loops = loops.withColumn(
                f"spins_{index}", routes.spin_counts(node, remaining_hops)
            )
            remaining_hops = remaining_hops - self_hops
            segments.append(array_repeat(node["account"], self_hops + 1))
        stops = loops.select(array_compact(concat(*segments)).alias("stops"))
        return stops.where(size("stops") >= routes.MIN_LENGTH)

    def wide_loop_credits(self) -> DataFrame:
        """Return partial ``cycles`` counts that sum, per ``account_id``, to the account's cycles on wide loops.

        ``length`` and ``total`` come from actual cycles through the account, including its best wide ones.
        """
        opposite = self._rows.withColumn("forward", ~col("forward"))
        reverse_wedges = opposite.select(*_WEDGE_KEY, col("ways").alias("twin_ways"))
        bundles = materialize(_aggregate_bundles(opposite))
        wedges = self._busy.join(self._rows, bundles, BUNDLE, "via", "left").join(
            reverse_wedges, _WEDGE_KEY, "left"
        )
        zero_if_null = zeroifnull
        nodes = [col(name) for name in ("root", "via", "target")]
        direct_count, bridged_count, best_total = (
            zero_if_null("all_ways") - zero_if_null("twin_ways"),
            lit(0),
            get("leaders", 0)["total"],
        )

        allows_fifth_hop = self._max_depth > 4
        if allows_fifth_hop:
            bridges = materialize(self._bridges(bundles, reverse_wedges))
            bridge_totals = bridges.groupBy(*BUNDLE).agg(
                *alias_columns(all_bridged=F.sum("bridged"), best_bridged=F.max("best"))
            )
            wedges = self._busy.join(
                wedges.join(bridges, _WEDGE_KEY, "left"),
                bridge_totals,
                BUNDLE,
                "via",
                "left",
            )
            bridged_count = zero_if_null("all_bridged") - zero_if_null("bridged")
            # The fifth hop can also be a self-transfer, at one of the wedge's accounts or on the return path.
            return_self_transfer_count = zero_if_null("spun_ways") - zero_if_null(
                "twin_ways"
            ) * col("via.self_transfers")
            direct_count = (
                direct_count * (1 + sum(node["self_transfers"] for node in nodes))
                + return_self_transfer_count
            )
            best_total = greatest(
                best_total,
                *[best_total + node["self_amount"] for node in nodes],
                "best_spun",
                "best_bridged",
            )

        # A loop's two wedges share its root and, unless it is bridged, its end. Only the forward wedge counts these.
        forward_weight = col("forward").cast("int")
        node_counts = (
            forward_weight * (direct_count + bridged_count),
            direct_count + bridged_count,
            forward_weight * direct_count + bridged_count,
        )
        partial_counts = wedges.where(
            lit(self._max_depth >= 4) & best_total.isNotNull()
        ).select(
            explode_variants(
                {"account_id": node["account"], "cycles": col("ways") * n}
                for node, n in zip(nodes, node_counts)
            ),
            when(isnull("leaders"), 5).otherwise(4).alias("length"),
            (col("total") + best_total).alias("total"),
        )
        return (
            partial_counts.unionByName(self._refunds(), allowMissingColumns=True)
            if allows_fifth_hop
            else partial_counts
        )

    def halves(self) -> DataFrame:
        """Return the ``accounts`` of half-loop paths, such that exactly one pair of them forms each wide loop.

        The half flagged ``is_trip`` is a plain wedge. The other is the return wedge, plus the loop's self-transfer or
        bridge, if any. A bridge is attached to the smaller of its two bundles to avoid fanning out the larger one.
        """

        def order_by_direction(*nodes: Column | str) -> Column:
            return when(col("forward"), array(*nodes)).otherwise(
                array(*reversed(nodes))
            )

        # Join bundles on the root's account, which is much cheaper to shuffle and sort than its node struct.
        wedges = self._rows.withColumns(
            {"top": col("root"), "root": col("root.account")}
        )
        bundle_sizes = materialize(wedges.groupBy(*BUNDLE, "top.degree").count())
        opposite_sizes = bundle_sizes.select(
            "root", ~col("forward"), "end", "count"
        ).toDF(*BUNDLE, "other")

        # A hop that ends in an opposite bundle already ranks below the root, so the degree filter only prunes early.
        hops = self._onward.selectExpr(
            "end", "forward", "target.account AS beyond", "target.degree AS rank"
        )
        extended = self._busy.join(
            hops, bundle_sizes, ["end", "forward"], "beyond"
        ).where("rank <= degree AND beyond != root")
        reachable = extended.select(*BUNDLE, "beyond", "count").union(
            bundle_sizes.select(*BUNDLE, "end", "count")
        )
        matches = self._busy.join(
            reachable.toDF("root", "forward", "foot", "end", "count"),
            opposite_sizes,
            BUNDLE,
            "foot",
        )
        matches = matches.where(
            "foot = end OR count < other OR count = other AND forward"
        )
        matches = materialize(
            matches.select("root", "forward", "foot", "end").toDF(*BUNDLE, "beyond")
        )
        direct_bundles = matches.where("end = beyond").select(*BUNDLE)
        bridges = matches.where("end != beyond")
        outbound_bundles = direct_bundles.union(
            bridges.select("root", ~col("forward"), "beyond")
        )

        # Most wedges are not on any loop, so filter them out with a single semi join first.
        loop_bundles = outbound_bundles.union(bridges.select(*BUNDLE)).distinct()
        wedges = materialize(
            self._busy.join(wedges, loop_bundles, BUNDLE, "via", "left_semi")
        )
        nodes = order_by_direction("top", "via", "target")
        accounts = nodes["account"]
        ends_at_root = nodes[0] < nodes[2]
        self_transfer_paths = [
            when(
                allows_self_transfer & (nodes[n]["self_transfers"] > 0),
                array_insert(accounts, n + 1, accounts[n]),
            )
            for n, allows_self_transfer in enumerate(
                (ends_at_root, lit(True), ends_at_root)
            )
        ]
        direct_paths = self._busy.join(
            wedges, direct_bundles, BUNDLE, "via", "left_semi"
        )
        direct_paths = direct_paths.select(
            explode(
                array_compact(array(when(ends_at_root, accounts), *self_transfer_paths))
            ).alias("accounts")
        )
        bridged_paths = self._busy.pair(wedges, bridges, BUNDLE).where(
            "via.account != beyond"
        )
        return_paths = direct_paths.union(
            bridged_paths.select(
                order_by_direction("root", "via.account", "end", "beyond")
            )
        )

        outbound_paths = self._busy.join(
            wedges, outbound_bundles.distinct(), BUNDLE, "via", "left_semi"
        ).select(accounts, lit(True))
        halves = return_paths.withColumn("is_trip", lit(False)).union(outbound_paths)
        return halves.where(size("accounts") - 1 + routes.MIN_LENGTH <= self._max_depth)

    def _bridges(self, bundles: DataFrame, reverse_wedges: DataFrame) -> DataFrame:
        """Return the path count and best total, per bundle, of hopping to ``via`` and back to the root in two hops.

        The return path must not pass through the bundle's end.
        """
        bundle_ends = self._rows.select(*BUNDLE, col("target").alias("via")).distinct()
        extended = self._stepped(bundle_ends).withColumn("end", col("target.account"))
        extended = self._busy.join(extended, bundles, BUNDLE, "via").join(
            reverse_wedges, _WEDGE_KEY, "left"
        )
        best_return_total = get(
            F.filter("leaders", lambda wedge: wedge["via"] != col("via")), 0
        )["total"]
        return extended.select(
            "root",
            "forward",
            col("via.account").alias("end"),
            "target",
            (col("edges") * (col("all_ways") - zeroifnull("twin_ways"))).alias(
                "bridged"
            ),
            (col("amount") + best_return_total).alias("best"),
        ).withColumnRenamed("target", "via")

    def _refunds(self) -> DataFrame:
        """Return negative counts that cancel figure-eights: bridged loops whose wedges share a ``via`` account."""
        triangle_vertices = self._triangles().select(
            "*", explode("nodes.account").alias("end")
        )
        round_trips = self._trips().select(
            col("nodes.account")[1].alias("end"), struct("nodes", "ways").alias("trip")
        )
        root = col("trip.nodes")[0]
        figure_eights = self._busy.join(
            triangle_vertices, round_trips, ["end"], "nodes"
        ).where(root > col("nodes")[0])
        account_id = explode(concat("nodes.account", "trip.nodes.account")).alias(
            "account_id"
        )
        return figure_eights.select(
            account_id, (-col("ways") * col("trip.ways")).alias("cycles")
        )

    def _trips(self) -> DataFrame:
        return self._closed(self._first, "root", "via")

    def _triangles(self) -> DataFrame:
        return self._closed(self._rows, "root", "via", "target")

    def _closed(self, paths: DataFrame, *node_cols: str) -> DataFrame:
        """Return the ``nodes`` and ``ways`` of the forward ``paths`` whose last node links back to the root."""
        return_links = (
            self._first.where(~col("forward"))
            .select("root", "via.account", "ways")
            .toDF("root", "end", "back")
        )
        forward_paths = paths.where("forward").withColumn(
            "end", col(node_cols[-1])["account"]
        )
        closed_paths = self._busy.join(
            forward_paths, return_links, ["root", "end"], "via"
        )
        return closed_paths.select(
            array(*node_cols).alias("nodes"), (col("ways") * col("back")).alias("ways")
        )

    def _stepped(self, paths: DataFrame) -> DataFrame:
        """Extend each path by one hop to every ``target`` ranked below its root. Expects one path per bundle."""
        return self._busy.join(self._onward, paths, ["end", "forward"], "target").where(
            col("target") < col("root")
        )


def _aggregate_bundles(wedges: DataFrame) -> DataFrame:
    """Aggregate per bundle: path count, top two wedges by total, and count and best total with a self-transfer."""
    totals = wedges.groupBy(*BUNDLE).agg(
        F.sum("ways").alias("all_ways"),
        F.sum(col("ways") * col("via.self_transfers")).alias("spun_ways"),
        F.max(col("total") + col("via.self_amount")).alias("best_spun"),
    )
    top_wedges = sort_array(collect_list(struct("total", "via")), False).alias(
        "leaders"
    )
    return totals.join(
        top_n_per_key(wedges, BUNDLE, [desc("total"), "via"], 2)
        .groupBy(*BUNDLE)
        .agg(top_wedges),
        BUNDLE,
    )
