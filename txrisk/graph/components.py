"""Connected components by iterative graph contraction.

Each task finds the local components of its edge partition and labels each with one of its vertices. Local
components that share a vertex form the edges of the next, smaller graph. Edges are hash-partitioned on both
endpoints, so neither a high-degree vertex nor a giant component is concentrated in a single task.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from txrisk.operators.joins import skew_aware_join
from txrisk.schemas import build_schema
from txrisk.session import PARTITION_ROWS_CONF, materialize, get_size_setting

_LINKS_PER_PARTITION_ROW = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component``, given undirected edges with non-null ``src`` and ``dst``.

    Each component is labelled with one of its vertices, chosen deterministically from the data.
    """
    edges_per_task = _LINKS_PER_PARTITION_ROW * get_size_setting(
        edges.sparkSession, PARTITION_ROWS_CONF
    )
    edges = materialize(edges.select("src", "dst"))
    level_mappings = []
    for level in itertools.count():
        num_partitions = math.ceil(edges.count() / edges_per_task)
        components = materialize(
            _find_local_components(edges, max(num_partitions, 1), level)
        )
        if num_partitions <= 1:
            break
        representative = F.min(struct(xxhash64(lit(level), "component"), "component"))[
            "component"
        ]
        level_mappings.append(
            materialize(components.groupBy("vertex").agg(representative.alias("part")))
        )
        overlaps = components.join(level_mappings[-1], "vertex").select(
            col("part").alias("src"), col("component").alias("dst")
        )
        edges = materialize(overlaps.where("src != dst").distinct())

    for mapping in reversed(level_mappings):
        merged = skew_aware_join(
            mapping, components.withColumnRenamed("vertex", "part"), ["part"], "left"
        )
        components = materialize(
            merged.select("vertex", coalesce("component", "part").alias("component"))
        )
    return components


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components connected by ``src``-``dst`` edges. Each label is its component's smallest vertex index."""
    labels = labels.copy()
    while (unmerged_mask := labels[src] != labels[dst]).any():
        src = labels[src[unmerged_mask]]
        dst = labels[dst[unmerged_mask]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed_labels := labels[labels]) != labels).any():
            labels = compressed_labels
    return labels


def _find_local_components(
    edges: DataFrame, num_partitions: int, level: int
) -> DataFrame:
    """Return each ``vertex`` with its local ``component`` in every edge partition that contains it.

    Components are labelled with their lowest-ranked vertex. Ranks are rehashed at each level, so a
    path of ascending ids contracts as fast as any other.
    """

    def label_partition(partition: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*partition["src"].chunks, *partition["dst"].chunks]
        )
        rank_order = np.argsort(
            np.concatenate([partition["src_rank"], partition["dst_rank"]])
        )
        encoded = endpoints.take(rank_order).dictionary_encode()
        vertex_indices = np.empty(len(endpoints), dtype=np.intp)
        vertex_indices[rank_order] = encoded.indices
        labels = merge_component_labels(
            np.arange(len(encoded.dictionary)), *vertex_indices.reshape(2, -1)
        )
        return pa.table(
            {"vertex": encoded.dictionary, "component": encoded.dictionary.take(labels)}
        )

    rank_columns = {
        f"{endpoint}_rank": xxhash64(lit(level), endpoint)
        for endpoint in ("src", "dst")
    }
    partitioned_edges = edges.withColumns(
        rank_columns | {"hand": pmod(xxhash64("src", "dst"), lit(num_partitions))}
    )
    vertex_type = edges.schema["src"].dataType
    return partitioned_edges.groupBy("hand").applyInArrow(
        label_partition, build_schema(vertex=vertex_type, component=vertex_type)
    )
