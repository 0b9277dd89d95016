"""Vectorized multi-pattern matching that finds all occurrences of many short sequences."""

from collections.abc import Iterator

import numpy as np


class Trie:
    """Trie of non-empty patterns with symbols below ``2**32``. Each level is a sorted array of (parent, symbol) keys.

    Duplicate patterns are reported under one canonical ID. ``stand_in`` maps each pattern ID to its canonical ID.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds)
        self.stand_in = np.arange(len(sizes))
        self._levels = []
        active_ids = np.arange(len(sizes))
        nodes = np.zeros(len(sizes), np.int64)
        for depth in range(sizes.max(initial=0)):
            keys, nodes = np.unique(
                nodes << 32 | symbols[bounds[active_ids] + depth], return_inverse=True
            )
            is_terminal = sizes[active_ids] == depth + 1
            terminal_ids = np.full(len(keys), -1, np.int32)
            terminal_ids[nodes[is_terminal]] = active_ids[is_terminal]
            self.stand_in[active_ids[is_terminal]] = terminal_ids[nodes[is_terminal]]
            self._levels.append((keys, terminal_ids))
            active_ids = active_ids[~is_terminal]
            nodes = nodes[~is_terminal]

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern IDs of the matches in ``text`` for each length, starting at 1."""
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        for depth, (keys, terminal_ids) in enumerate(self._levels):
            starts = starts[: np.searchsorted(starts, len(text) - depth)]
            lookup_keys = nodes[: len(starts)] << 32 | text[depth:][starts]
            nodes = np.searchsorted(keys[:-1], lookup_keys)
            matched_indices = np.flatnonzero(keys[nodes] == lookup_keys)
            if not matched_indices.size:
                return
            starts = starts[matched_indices]
            nodes = nodes[matched_indices]
            pattern_ids = terminal_ids[nodes]
            yield starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]
