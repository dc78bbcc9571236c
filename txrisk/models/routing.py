"""Vectorized decision tree traversal using bitmasks with one bit per row.

Both the rows at a node and the rows that exceed a threshold are stored as bitmasks. A split is then a bitwise AND
that routes 64 rows per word, whereas row-by-row traversal would need several random memory accesses per level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPLIT_BATCH_SIZE = 16
_ROW_BATCH_SIZE = 2**14
_ROWS_PER_SUM = 256

# One tree level: each node's split condition index, and the indices of the children that remain active
# (all left children are numbered before the right children).
TraversalStep = tuple[np.ndarray, np.ndarray]


class SplitConditions:
    """The deduplicated ``feature > threshold`` conditions of a set of nodes, shared across trees."""

    def __init__(self, features: np.ndarray, thresholds: np.ndarray) -> None:
        self._pairs = np.unique(_pairs(features, thresholds))
        self._threshold_type = thresholds.dtype

    def numbers(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._pairs, _pairs(features, thresholds))

    def answers(self, columns: np.ndarray) -> np.ndarray:
        """Return a bitmask of the rows that go right for each condition, given one array per feature."""
        features = self._pairs.real.astype(int)
        thresholds = self._pairs.imag.astype(self._threshold_type)
        masks = [pack_bitmasks(np.empty((0, columns.shape[1]), bool))]
        for feature in np.unique(features):
            feature_thresholds = thresholds[features == feature, None]
            for start in range(0, len(feature_thresholds), _SPLIT_BATCH_SIZE):
                masks.append(
                    pack_bitmasks(
                        columns[feature]
                        > feature_thresholds[start : start + _SPLIT_BATCH_SIZE]
                    )
                )
        return np.concatenate(masks)


class TreeRouter:
    """A scoring-only representation of a tree ensemble. Both ``children`` of a leaf point to the leaf itself."""

    def __init__(
        self,
        roots: np.ndarray,
        children: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        value: np.ndarray,
    ) -> None:
        # A node with an infinite threshold always routes left, so replace it with its left child.
        node_ids = np.arange(len(children))
        resolved_ids = np.where(threshold == np.inf, children[:, 0], node_ids)
        while (resolved_ids != (next_ids := resolved_ids[resolved_ids])).any():
            resolved_ids = next_ids
        children, is_split = resolved_ids[children], (children[:, 0] != node_ids) & (
            resolved_ids == node_ids
        )
        self._questions = SplitConditions(feature[is_split], threshold[is_split])
        self._trees = []
        condition_ids = self._questions.numbers(feature, threshold)
        for nodes_by_path in resolved_ids[roots, None]:
            level_nodes = nodes_by_path[is_split[nodes_by_path]]
            steps = []
            while len(level_nodes):
                child_nodes = children[level_nodes].T.ravel()
                nodes_by_path = children[nodes_by_path].T.ravel()
                steps.append(
                    (condition_ids[level_nodes], np.flatnonzero(is_split[child_nodes]))
                )
                level_nodes = child_nodes[is_split[child_nodes]]
            self._trees.append((steps, value[nodes_by_path]))

    def leaf_values(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the value of the leaf reached by each row of ``feature_matrix``."""
        condition_masks = self._questions.answers(
            np.ascontiguousarray(feature_matrix.T, dtype=float)
        )
        root_mask = pack_bitmasks(np.ones((1, len(feature_matrix)), bool))
        for steps, values_by_path in self._trees:
            paths, _ = traverse_levels(root_mask, steps, condition_masks)
            yield gather(values_by_path, paths[: len(feature_matrix)])

    def total(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values. Pairwise summation keeps the result independent of the other rows."""
        totals = [np.empty(0)]
        for start in range(0, len(feature_matrix), _ROW_BATCH_SIZE):
            leaf_matrix = np.stack(
                list(self.leaf_values(feature_matrix[start : start + _ROW_BATCH_SIZE]))
            ).T
            for offset in range(0, len(leaf_matrix), _ROWS_PER_SUM):
                totals.append(
                    np.ascontiguousarray(
                        leaf_matrix[offset : offset + _ROWS_PER_SUM]
                    ).sum(axis=1)
                )
        return np.concatenate(totals)


def traverse_levels(
    node_masks: np.ndarray, steps: Sequence[TraversalStep], condition_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route the rows in a root's mask through ``steps``, returning their paths and the remaining active nodes' masks.

    Bit ``n`` of a path is set if the row went right at step ``n``. The paths array is padded to a multiple of 64 rows.
    """
    went_right_by_level = np.empty((len(steps), node_masks.shape[1]), np.uint64)
    for went_right, (condition_ids, active_children) in zip(went_right_by_level, steps):
        child_masks = np.empty((2 * len(node_masks), node_masks.shape[1]), np.uint64)
        right_masks = condition_masks.take(
            condition_ids, axis=0, out=child_masks[len(node_masks) :], mode="wrap"
        )
        right_masks &= node_masks
        np.bitwise_xor(node_masks, right_masks, out=child_masks[: len(node_masks)])
        np.bitwise_or.reduce(right_masks, out=went_right)
        node_masks = child_masks.take(active_children, axis=0)
    paths = _bitmasks_to_row_bytes(went_right_by_level[:8])
    for offset in range(8, len(went_right_by_level), 8):
        paths = (
            paths
            | _bitmasks_to_row_bytes(went_right_by_level[offset : offset + 8]).astype(
                np.min_scalar_type(255 << offset)
            )
            << offset
        )
    return paths, node_masks


def pack_bitmasks(is_set: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into a bitmask of 64-bit words."""
    masks = np.zeros((len(is_set), -(-is_set.shape[1] // 64)), np.uint64)
    bits = np.packbits(is_set, axis=1)
    masks.view(np.uint8)[:, : bits.shape[1]] = bits
    return masks


def bitmasks_to_row_indices(masks: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the rows that are set in any of the masks."""
    return np.flatnonzero(
        np.unpackbits(np.bitwise_or.reduce(masks).view(np.uint8)).view(bool)
    )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without bounds checking, which is about twice as fast. Indices must be in range."""
    return values.take(indices, mode="wrap")


def _bitmasks_to_row_bytes(masks: np.ndarray) -> np.ndarray:
    """Return one byte per row, with bit ``n`` set if the row is in mask ``n``."""
    bits = np.unpackbits(masks.view(np.uint8), axis=1).view(np.uint64)
    bits <<= np.arange(len(bits), dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(bits).view(np.uint8)


def _pairs(features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Encode (feature, threshold) pairs as complex numbers, which sort by feature and then by threshold."""
    return np.stack([features, thresholds], axis=1, dtype=float).view(complex).ravel()
