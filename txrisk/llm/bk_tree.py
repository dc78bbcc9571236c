"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, built and searched level by level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from txrisk.llm.words import concat_ranges

# Edges are encoded as ``parent * _EDGE_KEYS_PER_NODE + distance``, so siblings are contiguous and sorted by distance.
_EDGE_KEYS_PER_NODE = 65
_PROBE_BATCH_SIZE = 256


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree from distinct ``fingerprints``. Return its nodes, root first, and their sorted incoming edge keys.

    The result is the same as inserting the fingerprints one at a time in the given order.
    """
    nodes = [fingerprints[:1]]
    edges = [np.array([-1])]
    num_nodes = 1
    pending = fingerprints[1:]
    parents = np.zeros(len(fingerprints) - 1, dtype=np.int64)
    while len(pending):
        edge_keys = (
            num_nodes - len(nodes[-1]) + parents
        ) * _EDGE_KEYS_PER_NODE + np.bitwise_count(pending ^ nodes[-1][parents])
        level_edges, first_indices, parents = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        nodes.append(pending[first_indices])
        edges.append(level_edges)
        num_nodes += len(level_edges)
        pending = np.delete(pending, first_indices)
        parents = np.delete(parents, first_indices)
    return np.concatenate(nodes), np.concatenate(edges)


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, node indices) for pairs within Hamming distance ``radius``.

    By the triangle inequality, only edges ``d - radius`` to ``d + radius`` need to be followed from a node
    at distance ``d``.
    """
    first_child = np.cumsum(
        np.bincount(edges + 1, minlength=len(nodes) * _EDGE_KEYS_PER_NODE + 1),
        dtype=np.int32,
    )
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_ids = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
        node_ids = np.zeros_like(probe_ids)
        while len(probe_ids):
            distance = np.bitwise_count(probes[probe_ids] ^ nodes[node_ids]).astype(
                np.int64
            )
            is_match = distance <= radius
            yield probe_ids[is_match], node_ids[is_match]
            low = first_child[
                node_ids * _EDGE_KEYS_PER_NODE + np.maximum(distance - radius, 0)
            ]
            high = first_child[
                node_ids * _EDGE_KEYS_PER_NODE
                + np.minimum(distance + radius + 1, _EDGE_KEYS_PER_NODE)
            ]
            probe_ids = np.repeat(probe_ids, high - low)
            node_ids = concat_ranges(low, high - low)
