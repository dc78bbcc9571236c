"""Minimal finite-state acceptors for word lists, and their composition with a single-edit transducer.

An acceptor has one initial state per list. All words in a list have the same length, so each state has a
fixed *height*, the number of symbols left to read. Both minimisation (Revuz, 1992) and composition are
vectorised over all states of the same height. The only state of height 0 is the accepting state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txrisk.llm.words import concat_ranges

_ALPHABET_SIZE = 0x110000

# Transducer states. The transducer copies the common prefix, applies one edit at the first mismatch, and copies
# the suffix, so each word pair has at most one path. It only substitutes a symbol with a greater one and never
# deletes, because the omitted edits would produce the same pairs in reverse order.
EDITED, TO_REPLACE, TO_INSERT, TO_INSERT_OR_APPEND = range(4)


class Acceptor(NamedTuple):
    """Arcs sorted by state and symbol, with each state's ``first_arc`` offset and each list's ``initial`` state.

    ``skips`` holds each arc's rank offset: the number of words its source state accepts via smaller symbols.
    Summing the offsets along a path gives the word's rank in its list, even though paths share states.
    """

    initial: np.ndarray
    first_arc: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    @classmethod
    def minimal(
        cls, symbols: np.ndarray, lengths: np.ndarray, list_starts: np.ndarray
    ) -> Acceptor:
        """Build a minimal acceptor from the concatenated code points of distinct words, sorted within each list."""
        ends = np.cumsum(lengths)
        is_list_start = np.isin(np.arange(len(lengths)), list_starts)
        prefix_lengths = np.where(
            is_list_start, -1, _common_prefix_lengths(symbols, lengths)
        )
        word_states = np.zeros(len(lengths), dtype=np.int64)
        word_ids = np.arange(len(lengths))
        num_states = 1
        arcs = [np.empty((3, 0), dtype=np.int64)]
        for height in range(1, lengths.max(initial=0) + 1):
            # In a trie, a word only adds arcs after its common prefix with the previous word.
            word_ids = word_ids[
                np.maximum(prefix_lengths[word_ids], 0) <= lengths[word_ids] - height
            ]
            symbol = symbols[ends[word_ids] - height].astype(np.int64)
            target = word_states[word_ids]
            is_node_start = prefix_lengths[word_ids] < lengths[word_ids] - height
            node = np.cumsum(is_node_start) - 1
            node_starts = np.flatnonzero(is_node_start)
            classes = _factorize_runs(target * _ALPHABET_SIZE + symbol, node_starts)
            is_representative = (
                np.diff(np.maximum.accumulate(classes), prepend=-1) > 0
            )[node]
            key = (num_states + classes[node]) * _ALPHABET_SIZE + symbol
            arcs.append(
                np.stack([key, target, word_ids - word_ids[node_starts][node]])[
                    :, is_representative
                ]
            )
            word_states[word_ids[node_starts]], num_states = (
                num_states + classes,
                num_states + classes.max() + 1,
            )
        keys, targets, skips = np.concatenate(arcs, axis=1)
        return cls(
            word_states[list_starts],
            np.searchsorted(keys, np.arange(num_states + 1) * _ALPHABET_SIZE),
            keys,
            targets,
            skips,
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for every outgoing arc of ``states``, its source's index in ``states`` and its arc index."""
        degrees = self.first_arc[states + 1] - self.first_arc[states]
        return np.repeat(np.arange(len(states)), degrees), concat_ranges(
            self.first_arc[states], degrees
        )

    def like(
        self, arcs: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each arc's symbol in the corresponding state, and return a match mask and the matching arcs."""
        lookup_keys = states * _ALPHABET_SIZE + self.keys[arcs] % _ALPHABET_SIZE
        positions = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return (exists := self.keys[positions] == lookup_keys), positions[exists]


class _CompositionLayer(NamedTuple):
    """The composition at one height: the ``problems`` starting here, their ``entries`` states, and arcs by source."""

    states: int
    problems: np.ndarray
    entries: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    skips: np.ndarray


def find_accepted_pairs(
    acceptor: Acceptor, problems: np.ndarray, heights: np.ndarray
) -> np.ndarray:
    """Return all paths of acceptor o transducer o acceptor as (problem index, left rank, right rank) rows.

    Each problem is an initial state of the composition: a (left state, transducer state, right state) row,
    with the left state's height in ``heights``. Only reachable states are built, once each regardless of how
    many paths share them, and dead-end states are pruned before paths are enumerated.
    """
    layers = []
    states = np.empty((0, 3), dtype=np.int64)
    for height in range(heights.max(initial=0), -1, -1):
        problem_ids = np.flatnonzero(heights == height)
        entries = len(states) + np.arange(len(problem_ids))
        states = np.concatenate([states, problems[problem_ids]])
        sources, successors, skips = _expand_states(acceptor, states)
        state_keys = np.ravel_multi_index(
            successors.T, (len(acceptor.first_arc), 4, len(acceptor.first_arc))
        )
        _, unique_indices, targets = np.unique(
            state_keys, return_index=True, return_inverse=True
        )
        layers.append(
            _CompositionLayer(
                len(states), problem_ids, entries, sources, targets, skips
            )
        )
        final_states = states
        states = successors[unique_indices]

    # At the end of the left word, the edit has either been applied or appends any final symbol of the right word.
    append_counts = np.diff(acceptor.first_arc)[final_states[:, 2]]
    match_counts = np.select(
        [final_states[:, 1] == EDITED, final_states[:, 1] == TO_INSERT_OR_APPEND],
        [1, append_counts],
    )
    is_live = match_counts > 0
    for layer_index in reversed(range(len(layers) - 1)):
        layer = layers[layer_index]
        live_arcs = np.flatnonzero(is_live[layer.targets])
        live_arcs = live_arcs[np.argsort(layer.sources[live_arcs])]
        sources = layer.sources[live_arcs]
        targets = layer.targets[live_arcs]
        skips = layer.skips[live_arcs]
        layers[layer_index] = layer._replace(
            sources=sources, targets=targets, skips=skips
        )
        is_live = np.bincount(sources, minlength=layer.states) > 0

    paths = np.empty((0, 3), dtype=np.int64)
    path_states = np.empty(0, dtype=np.int64)
    for layer in layers:
        paths = np.concatenate([paths, layer.problems[:, None] * np.array([1, 0, 0])])
        path_states = np.concatenate([path_states, layer.entries])
        if layer is not layers[-1]:
            degrees = np.bincount(layer.sources, minlength=layer.states)
            arcs = concat_ranges(
                (np.cumsum(degrees) - degrees)[path_states], degrees[path_states]
            )
            paths = np.repeat(paths, degrees[path_states], axis=0)
            path_states = layer.targets[arcs]
            paths[:, 1:] += layer.skips[arcs]
    pairs = np.repeat(paths, match_counts[path_states], axis=0)
    pairs[:, 2] = concat_ranges(paths[:, 2], match_counts[path_states])
    return pairs


def _expand_states(
    acceptor: Acceptor, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source, target state and both rank offsets of each composed arc that consumes one left symbol."""
    (left, edit, right), targets, skips = states.T, acceptor.targets, acceptor.skips
    source, input_arc = acceptor.arcs_from(left)
    can_copy, output_arc = acceptor.like(input_arc, right[source])
    copy_arcs = (
        source[can_copy],
        input_arc[can_copy],
        edit[source[can_copy]],
        targets[output_arc],
        skips[output_arc],
    )

    unedited = np.flatnonzero(edit[source] != EDITED)
    pair_index, right_arc = acceptor.arcs_from(right[source[unedited]])
    source = source[unedited[pair_index]]
    input_arc = input_arc[unedited[pair_index]]
    symbol_order = np.sign(
        acceptor.keys[right_arc] % _ALPHABET_SIZE
        - acceptor.keys[input_arc] % _ALPHABET_SIZE
    )
    edited = np.full(len(source), EDITED)
    replaces = np.flatnonzero((edit[source] == TO_REPLACE) & (symbol_order > 0))
    replace_arcs = (
        source[replaces],
        input_arc[replaces],
        edited[replaces],
        targets[right_arc[replaces]],
        skips[right_arc[replaces]],
    )

    inserts = np.flatnonzero((edit[source] != TO_REPLACE) & (symbol_order != 0))
    next_matches, output_arc = acceptor.like(
        input_arc[inserts], targets[right_arc[inserts]]
    )
    inserts = inserts[next_matches]
    insert_arcs = (
        source[inserts],
        input_arc[inserts],
        edited[inserts],
        targets[output_arc],
        skips[right_arc[inserts]] + skips[output_arc],
    )

    source, input_arc, edit, right, right_skips = map(
        np.concatenate, zip(copy_arcs, replace_arcs, insert_arcs)
    )
    return (
        source,
        np.stack([targets[input_arc], edit, right], axis=1),
        np.stack([skips[input_arc], right_skips], axis=1),
    )


def _common_prefix_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each word's common prefix length with the previous word, valid if they are distinct and equal in length."""
    starts = np.cumsum(lengths) - lengths
    positions = np.arange(len(symbols))
    mismatches = np.append(
        np.flatnonzero(symbols != symbols[positions - np.repeat(lengths, lengths)]),
        len(symbols),
    )
    return mismatches[np.searchsorted(mismatches, starts)] - starts


def _factorize_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Dictionary-encode the runs of ``values``, assigning IDs in order of first appearance."""
    offsets = np.append(starts, len(values)) * values.itemsize
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    return runs.dictionary_encode().indices.to_numpy().astype(np.int64)
