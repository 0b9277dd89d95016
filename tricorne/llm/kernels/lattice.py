"""Word probabilities under a unigram subword model, marginalized over all segmentations."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tricorne.llm.kernels.ragged import sizes_to_offsets, utf8_bytes
from tricorne.llm.kernels.trie import Trie

WORD_START = b" "

_BATCH_BYTES = 1 << 18


class PieceModel:
    """Unigram model of byte-string pieces and their natural log probabilities. Every single byte must be a piece."""

    def __init__(self, pieces: list[bytes], log_weights: np.ndarray):
        self._trie = Trie(*utf8_bytes(pa.array(pieces, pa.binary())))
        # The last entry is a sentinel for missing arcs.
        self._log_weights = np.append(log_weights, -np.inf)

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the log marginal probability of each word, including its ``WORD_START`` prefix."""
        return np.concatenate(
            [
                [],
                *(
                    lattice.forward()[lattice.ends]
                    for _, lattice in self._lattices(words)
                ),
            ]
        )

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece under the model, weighting the words by ``word_counts``."""
        return sum(
            lattice.expected_uses(word_counts[batch_slice])
            for batch_slice, lattice in self._lattices(words)
        )[:-1]

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, "_Lattice"]]:
        data, offsets = utf8_bytes(words)
        data = np.insert(data, offsets[:-1], WORD_START[0])
        offsets = offsets + np.arange(len(offsets))
        _, batch_starts = np.unique(offsets[:-1] // _BATCH_BYTES, return_index=True)
        for start, stop in pairwise([*batch_starts, len(words)]):
            batch_data = data[offsets[start] : offsets[stop]]
            sizes = np.diff(offsets[start : stop + 1])
            yield slice(start, stop), _Lattice(
                batch_data, sizes, self._trie, self._log_weights
            )


class _Lattice:
    """Segmentation lattices for a batch of words, processed one byte position at a time and vectorized across words.

    A word of n bytes has n + 1 nodes. ``_arcs[b, l]`` is the ID of the piece of ``l + 1`` bytes that ends at byte b.
    ``WORD_START`` can only appear at the start of a piece, so no arc crosses a word boundary.
    """

    def __init__(
        self, data: np.ndarray, sizes: np.ndarray, trie: Trie, log_weights: np.ndarray
    ):
        matches_by_length = list(trie.find(data))
        self._arcs = np.full(
            (len(data), len(matches_by_length)), len(log_weights) - 1, np.int32
        )
        for length_index, (starts, piece_ids) in enumerate(matches_by_length):
            self._arcs[starts + length_index, length_index] = piece_ids
        self._log_weights = log_weights
        self._first_bytes = sizes_to_offsets(sizes)[:-1]
        self._first_nodes = self._first_bytes + np.arange(len(sizes))
        self._sizes = sizes
        self.ends = self._first_nodes + sizes

    def forward(self) -> np.ndarray:
        """Return each node's forward log probability, summed over all paths from the start of its word."""
        log_alpha = np.zeros(self.ends[-1] + 1)
        for nodes, source_nodes, piece_ids in self._steps(range(self._sizes.max())):
            path_scores = log_alpha[source_nodes] + self._log_weights[piece_ids]
            max_scores = path_scores.max(axis=0)
            log_alpha[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_alpha

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return expected piece counts by propagating word counts backward, split by incoming arc probability."""
        log_alpha = self.forward()
        node_counts = np.zeros(len(log_alpha))
        piece_counts = np.zeros(len(self._log_weights))
        node_counts[self.ends] = word_counts
        for nodes, source_nodes, piece_ids in self._steps(
            range(self._sizes.max())[::-1]
        ):
            arc_counts = node_counts[nodes] * np.exp(
                log_alpha[source_nodes]
                + self._log_weights[piece_ids]
                - log_alpha[nodes]
            )
            node_counts[source_nodes] += arc_counts
            np.add.at(piece_counts, piece_ids.ravel(), arc_counts.ravel())
        return piece_counts

    def _steps(
        self, positions: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (target nodes, source nodes, piece IDs) for the arcs ending at each byte position, across all words."""
        size_order = np.argsort(self._sizes)
        first_bytes = self._first_bytes[size_order]
        first_nodes = self._first_nodes[size_order]
        length_indices = np.arange(self._arcs.shape[1])[:, None]
        for position, num_too_short in zip(
            positions, np.searchsorted(self._sizes[size_order], positions, "right")
        ):
            prev_nodes = first_nodes[num_too_short:] + position
            piece_ids = self._arcs[
                first_bytes[num_too_short:] + position, : position + 1
            ].T
            yield prev_nodes + 1, prev_nodes - length_indices[
                : position + 1
            ], np.ascontiguousarray(piece_ids)
