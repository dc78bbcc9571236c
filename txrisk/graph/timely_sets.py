"""Count the cycles that each edge closes on a route whose parallel edges cover more than the time span.

Time is bucketed into periods of one span. A *timely* edge set fits within the span. It starts in one period,
the *frame*, where its edges are *early*, and may extend into the next, where they are *late*. With both kinds
sorted together by *phase*, the offset within their own period, a set is timely if and only if all its late
edges precede its early ones.

The timely sets of a range of edges can therefore be derived from those of its two halves. A range's state is
three polynomials: for late-only sets, early-only sets, and timely sets with an early edge. Their terms encode
how many edges of each link a set contains. A segment tree over the phases is aggregated bottom-up, and at each
level an edge's state is merged with the sibling node's state as of that edge's arrival. This is a 2D range
count over phase and arrival, in logarithmic time per edge; maxima use the same algorithm with another semiring.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from txrisk.operators.ordering import number_rows
from txrisk.schemas import DOUBLE, LONG, build_schema
from txrisk.session import (
    PARTITION_ROWS_CONF,
    materialize,
    get_size_setting,
    get_shuffle_partitions,
)

_FRAME_KEY = ["route", "frame"]
_PHASE_ORDER = ["phase", "is_late", "edge_id"]
_SO_FAR, _WITH_EDGE = 0, 1
_LATE, _TIMELY, _EARLY = 0, 1, 2


class _Semiring(NamedTuple):
    """Semiring addition (``either``) and multiplication (``both``), with their identities ``none`` and ``empty``."""

    either: np.ufunc
    both: np.ufunc
    none: np.number
    empty: float


# The exact set count, the same count in floating point to detect overflow, and the maximum total amount.
_SEMIRINGS = (
    _Semiring(np.add, np.multiply, np.int64(0), 1),
    _Semiring(np.add, np.multiply, np.float64(0), 1),
    _Semiring(np.maximum, np.add, np.float64(-np.inf), 0),
)


def count_windowed_edge_sets(
    edges: DataFrame, span: int, num_edges: int, is_crowded: bool
) -> DataFrame:
    """Return partial counts of the timely ``sets`` that each ``closer`` completes, with their maximum ``total``.

    ``edges`` has ``num_edges`` rows with ``route``, ``edge_id``, ``time``, ``amount``, ``closer`` (null if no count
    is needed) and ``link``. ``link`` is an index into ``needs``, the number of edges a set requires from each
    link. Other columns are passed through.

    Set ``is_crowded`` for skewed routes, so that no task receives all of a route's edges: the lower tree levels are
    then partitioned by phase range, and the upper levels by arrival range.
    """
    framed = edges.selectExpr(
        "*", f"pmod(time, {span}) AS phase", "explode(array(0, 1)) AS is_late"
    )
    framed = framed.selectExpr("*", f"(time - phase) DIV {span} - is_late AS frame")
    if not is_crowded:
        return _aggregate_frame_trees(
            framed.withColumn("part", lit(0)),
            num_edges,
            _init_leaves_from_edges,
            to_the_top=True,
        )

    max_rows = get_size_setting(edges.sparkSession, PARTITION_ROWS_CONF)
    framed = materialize(number_rows(framed, _PHASE_ORDER, "part", _FRAME_KEY))
    framed = number_rows(framed, ["edge_id"], "turn", _FRAME_KEY)
    framed = framed.withColumns(
        {name: expr(f"({name} - 1) DIV {max_rows}") for name in ("part", "turn")}
    )
    lower_states = materialize(
        _aggregate_frame_trees(
            framed, num_edges, _init_leaves_from_edges, to_the_top=False
        ).withColumnRenamed("part", "leaf")
    )
    upper_input = lower_states.withColumn("part", col("turn")).unionByName(
        _snapshot_range_states(lower_states)
    )
    return _aggregate_frame_trees(
        upper_input, num_edges, _init_leaves_from_states, to_the_top=True
    ).drop("leaf", "turn")


def _snapshot_range_states(lower_states: DataFrame) -> DataFrame:
    """Snapshot every phase range at the start of each arrival range by carrying its latest earlier edge forward."""
    latest = (
        lower_states.groupBy(*_FRAME_KEY, "leaf", "turn")
        .agg(max_by(struct("*"), "edge_id").alias("row"))
        .select("row.*")
    )
    next_range = lead("turn").over(
        Window.partitionBy(*_FRAME_KEY, "leaf").orderBy("turn")
    )
    last_ranges = lower_states.groupBy(*_FRAME_KEY).agg(F.max("turn").alias("until"))
    latest = (
        latest.join(last_ranges, _FRAME_KEY)
        .withColumn("until", coalesce(next_range, "until"))
        .where("until > turn")
    )
    latest = latest.withColumn("closer", when(lit(False), col("closer")))
    return latest.withColumn("part", explode(sequence(col("turn") + 1, "until"))).drop(
        "until"
    )


def _aggregate_frame_trees(
    df: DataFrame, num_edges: int, init_leaves: Callable, to_the_top: bool
) -> DataFrame:
    """Aggregate one segment tree per frame and ``part``. Parts with the same ``needs`` are batched within a task."""
    passthrough_schema = df.drop("state").schema
    schema = build_schema(
        passthrough_schema,
        **(
            {"sets": LONG, "total": DOUBLE}
            if to_the_top
            else {"state": ArrayType(LONG)}
        ),
    )

    def aggregate_shard(edges: pa.Table) -> pa.Table:
        edges = edges.sort_by(
            [(name, "ascending") for name in (*_FRAME_KEY, "part", *_PHASE_ORDER)]
        )
        keys = np.stack([edges[name].to_numpy() for name in (*_FRAME_KEY, "part")])
        trees = np.r_[0, np.cumsum(np.diff(keys).any(axis=0))]
        shape = [required + 1 for required in edges["needs"][0].as_py()]
        leaves, states = init_leaves(edges, trees, shape)
        _propagate_to_root(trees, leaves, edges["edge_id"].to_numpy(), states, shape)
        edges = edges.select(passthrough_schema.names)
        if not to_the_top:
            packed = (
                np.stack([state.view(np.int64) for state in states])
                .reshape(-1, len(edges))
                .T
            )
            offsets = np.arange(len(edges) + 1, dtype=np.int32) * packed.shape[1]
            return edges.append_column(
                "state", pa.ListArray.from_arrays(offsets, packed.ravel())
            )
        counts, approx_counts, totals = (
            state[_WITH_EDGE, _TIMELY, -1] for state in states
        )
        if approx_counts.max() >= 2**63:
            raise OverflowError("An edge closes more cycles than a long can count")
        edges = edges.append_column("sets", pa.array(counts)).append_column(
            "total", pa.array(totals)
        )
        return edges.filter((counts > 0) & np.asarray(edges["closer"].is_valid()))

    spark = df.sparkSession
    num_shards = math.ceil(2 * num_edges / get_size_setting(spark, PARTITION_ROWS_CONF))
    sharded = df.withColumn(
        "shard", pmod(xxhash64(*_FRAME_KEY, "part"), lit(num_shards))
    )
    sharded = sharded.repartition(
        min(num_shards, get_shuffle_partitions(spark)), "shard", "needs"
    ).groupBy("shard", "needs")
    return sharded.applyInArrow(aggregate_shard, schema)


def _init_leaves_from_edges(
    edges: pa.Table, trees: np.ndarray, shape: list[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Create one leaf per edge. State axes are scope (``_SO_FAR`` or ``_WITH_EDGE``), kind, term and edge."""
    rows = np.arange(len(edges))
    is_late = edges["is_late"].to_numpy() == 1
    terms = np.array([math.prod(shape[link + 1 :]) for link in range(len(shape))])[
        edges["link"].to_numpy()
    ]
    states = [
        np.full((2, 3, math.prod(shape), len(edges)), semiring.none)
        for semiring in _SEMIRINGS
    ]
    for state, semiring, leaf_value in zip(
        states, _SEMIRINGS, (1, 1, edges["amount"].to_numpy())
    ):
        state[_SO_FAR, [_LATE, _EARLY], 0] = semiring.empty
        for kind in (_TIMELY, _EARLY):
            state[:, np.where(is_late, _LATE, kind), terms, rows] = leaf_value
    return rows - np.searchsorted(trees, trees), states


def _init_leaves_from_states(
    edges: pa.Table, trees: np.ndarray, shape: list[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    packed = (
        edges["state"].combine_chunks().flatten().to_numpy().reshape(len(edges), -1).T
    )
    packed = packed.copy().reshape(len(_SEMIRINGS), 2, 3, math.prod(shape), len(edges))
    return edges["leaf"].to_numpy(), [
        state.view(semiring.none.dtype) for state, semiring in zip(packed, _SEMIRINGS)
    ]


def _propagate_to_root(
    trees: np.ndarray,
    nodes: np.ndarray,
    arrivals: np.ndarray,
    states: list,
    shape: list[int],
) -> None:
    """Update ``states`` in place from each edge's leaf state to its tree's root state, as of that edge's arrival."""
    while nodes.any():
        order = np.lexsort((arrivals, nodes >> 1, trees))
        is_new_parent = np.r_[
            True, (np.diff(trees[order]) | np.diff(nodes[order] >> 1)) != 0
        ]
        # The edge just before a run of edges in one child is the latest edge of its sibling.
        is_new_run = is_new_parent | np.r_[True, np.diff(nodes[order]) != 0]
        run_starts = np.maximum.accumulate(
            np.where(is_new_run, np.arange(len(order)), 0)
        )
        rows = order[~is_new_parent[run_starts]]
        siblings = order[run_starts[~is_new_parent[run_starts]] - 1]
        is_right = nodes[rows] % 2 == 1
        for state, semiring in zip(states, _SEMIRINGS):
            node_state = state.take(rows, axis=-1)
            sibling_state = state[[_SO_FAR]].take(siblings, axis=-1)
            state[..., rows] = _merge_adjacent_states(
                np.where(is_right, sibling_state, node_state),
                np.where(is_right, node_state, sibling_state),
                semiring,
                shape,
            )
        nodes = nodes >> 1


def _merge_adjacent_states(
    left: np.ndarray, right: np.ndarray, semiring: _Semiring, shape: list[int]
) -> np.ndarray:
    """Merge the states of two adjacent ranges. A timely set's first early edge is in either the right or the left."""
    left = left.take([_LATE, _LATE, _TIMELY, _EARLY], 1)
    right = right.take([_LATE, _TIMELY, _EARLY, _EARLY], 1)
    products = np.full_like(left, semiring.none)
    terms = list(enumerate(np.ndindex(*shape)))
    for (i, left_powers), (j, right_powers) in itertools.product(terms, terms):
        if all(a + b < limit for a, b, limit in zip(left_powers, right_powers, shape)):
            term = products[:, :, i + j]
            semiring.either(
                term, semiring.both(left[:, :, i], right[:, :, j]), out=term
            )
    return np.stack(
        [
            products[:, 0],
            semiring.either(products[:, 1], products[:, 2]),
            products[:, 3],
        ],
        axis=1,
    )
