"""Learned binary codes and exact Hamming-distance search using multi-index hashing."""

from itertools import pairwise

import numpy as np

from tricorne.llm.kernels.ragged import sizes_to_offsets, concat_ranges

_ITQ_ITERATIONS = 30


def learn_projection(sample: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Learn a projection for sign-coding centred vectors by iterative quantisation (Gong and Lazebnik, CVPR 2011).

    The principal axes are rotated so the sample lies close to the vertices of the binary hypercube. If ``bits``
    exceeds the vector dimension, several rotations are learned, each from a different random initialisation.
    """
    rng = np.random.default_rng(seed)
    principal_axes = np.linalg.eigh(sample.T @ sample).eigenvectors[:, -bits:]
    reduced = sample @ principal_axes
    num_components = principal_axes.shape[1]
    projections = []
    for _ in range(0, bits, num_components):
        rotation = np.linalg.qr(rng.normal(size=(num_components, num_components))).Q
        for _ in range(_ITQ_ITERATIONS):
            u, _, vt = np.linalg.svd(
                reduced.T @ np.where(reduced @ rotation > 0, 1.0, -1.0)
            )
            rotation = u @ vt
        projections.append(principal_axes @ rotation)
    return np.hstack(projections)[:, :bits]


class MultiIndex:
    """Index that splits codes into m substrings, with one hash table per substring (Norouzi et al., CVPR 2012).

    Two codes within Hamming distance r differ by at most ``r // m`` bits in at least one substring. Probing each table
    within that radius of the query's substring therefore finds every such code.
    """

    def __init__(self, codes: np.ndarray):
        """Index ``codes``, one row of 64-bit words per code. The substring width targets a few codes per bucket."""
        self._codes = codes
        num_bits = 64 * codes.shape[1]
        self._width = max(4, len(codes).bit_length() - 3)
        self._cuts = (
            np.linspace(0, num_bits, -(-num_bits // self._width) + 1)
            .round()
            .astype(int)
        )
        buckets = self.buckets(codes).ravel()
        self._entries = (
            np.argsort(buckets, kind="stable") // (len(self._cuts) - 1)
        ).astype(np.int32)
        self._sizes = np.bincount(
            buckets, minlength=(len(self._cuts) - 1) << self._width
        )
        self._starts = sizes_to_offsets(self._sizes)
        self._words_by_entry = np.ascontiguousarray(codes[self._entries].T)
        self._probes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket id for each code and table: the table index followed by the substring's bits."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        substrings = [
            bits[:, start:stop] @ (1 << np.arange(stop - start))
            for start, stop in pairwise(self._cuts)
        ]
        return np.stack(substrings, axis=1) | np.arange(len(substrings)) << self._width

    def within(
        self, query_code: np.ndarray, buckets: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return the sorted indices of all codes within ``radius`` bits of ``query_code``, given its ``buckets``."""
        if radius >= self._cuts[-1]:
            return np.arange(len(self._codes))
        tables, flip_masks = self._probes_for(radius)
        probed_buckets = buckets[tables] ^ flip_masks
        candidates = concat_ranges(
            self._starts[probed_buckets], self._sizes[probed_buckets]
        )
        distances = np.zeros(len(candidates), np.int16)
        for indexed_words, query_word in zip(
            self._words_by_entry, query_code, strict=True
        ):
            distances += np.bitwise_count(indexed_words[candidates] ^ query_word)
        matches = np.sort(self._entries[candidates[distances <= radius]])
        return matches[np.diff(matches, prepend=-1) > 0]

    def _probes_for(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the tables and bit-flip masks to probe. The per-table radii, each plus one, sum to ``radius + 1``."""
        if radius not in self._probes:
            widths = np.diff(self._cuts)
            flip_masks = np.arange(1 << self._width)
            table_radii = (radius - np.arange(len(widths))) // len(widths)
            is_probe = (np.bitwise_count(flip_masks) <= table_radii[:, None]) & (
                flip_masks < 1 << widths[:, None]
            )
            self._probes[radius] = np.nonzero(is_probe)
        return self._probes[radius]
