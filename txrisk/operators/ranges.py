"""Convert range conditions to equality keys, so that range sums and maxima need no range join.

Positions are the leaves of a segment tree. A point maps to all of its ancestor nodes, and a range to the few nodes
that cover it exactly. The two share exactly one ``node`` if the point lies in the range, and none otherwise.
Running aggregates per node add a second dimension, such as arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_TREE_LEVELS = 64


def explode_ancestor_nodes(df: DataFrame, position_column: str) -> DataFrame:
    """Explode each row into one row per ``node`` on the path from its 1-based position to the root."""
    levels_df = df.selectExpr(
        "*", f"explode(sequence(0, length(bin({position_column})) - 1)) AS _level"
    )
    return levels_df.selectExpr(
        "*",
        f"shiftright({position_column}, _level) * {_MAX_TREE_LEVELS} + _level AS node",
    ).drop("_level")


def explode_covering_nodes(
    df: DataFrame, lower_bound: str, upper_bound: str
) -> DataFrame:
    """Explode each row into one row per ``node`` covering the positions strictly between the two bound columns."""
    levels_df = df.where(f"{upper_bound} - {lower_bound} > 1").selectExpr(
        "*",
        f"explode(sequence(0, length(bin({upper_bound} - {lower_bound} - 1)) - 1)) AS _level",
    )
    # Walking up the tree from both bounds, the inner siblings lie in the range until the two paths converge.
    low_index = f"shiftright({lower_bound}, _level)"
    high_index = f"shiftright({upper_bound}, _level)"
    siblings_sql = f"explode(array(if({low_index} % 2 = 0, {low_index} + 1, null), if({high_index} % 2 = 1, {high_index} - 1, null))) AS _index"
    nodes_df = (
        levels_df.where(f"{high_index} - {low_index} > 1")
        .selectExpr("*", siblings_sql)
        .dropna(subset="_index")
    )
    return nodes_df.selectExpr(
        "*", f"_index * {_MAX_TREE_LEVELS} + _level AS node"
    ).drop("_level", "_index")
