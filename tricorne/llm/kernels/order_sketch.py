"""Order MinHash sketches (Marcais et al., Bioinformatics 2019) and exact checks of the edit similarity they estimate."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tricorne.llm.kernels.alignment import is_within_edit_distance
from tricorne.llm.kernels.ragged import DictionaryEncodedWords

# Constants from the SplitMix64 generator.
_STEP, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_MAX_RANKS = 1 << 21
_MAX_COMPARED_WORDS = 1 << 17
_MIN_BITMAP_BITS = 512


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection with a configurable similarity threshold and sketch size.

    Each text is represented as a sequence of k-mers: shingles of ``k`` lowercased words, split on ASCII whitespace. A
    text with fewer words is a single k-mer. Two texts are near-duplicates if their edit similarity, defined as
    ``1 - edit_distance / max_length`` over their k-mer sequences, is at least ``similarity``. Moved passages count as
    edits.

    Each of the ``sketches`` ranks the k-mers with a different hash function and keeps the ``samples`` lowest in text
    order. With the defaults, the false negative rate (near-duplicates sharing no sketch) is below 1 in 1,000 at the
    threshold and below 1 in a billion at a similarity of 0.9 or higher.
    """

    k: int = 5
    similarity: float = 0.8
    samples: int = 3
    sketches: int = 32

    def __post_init__(self):
        if min(self.k, self.samples, self.sketches) < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                f"counts must be positive and the similarity above 0 and at most 1, got {self}"
            )

    def kmers(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the 64-bit k-mer hashes of each text, in text order."""
        words = DictionaryEncodedWords.split(texts)
        lowercase_words = (
            pc.utf8_lower(words.distinct)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_words),
            np.uint64,
            len(lowercase_words),
        )[words.codes]
        padded_hashes = np.append(word_hashes, np.zeros(self.k, np.uint64))
        kmer_hashes = _combine_hashes(
            np.lib.stride_tricks.sliding_window_view(padded_hashes, self.k)
        )
        for start, stop in pairwise(words.bounds.tolist()):
            yield (
                kmer_hashes[start : stop - self.k + 1]
                if stop - start >= self.k
                else _combine_hashes(word_hashes[None, start:stop])
            )

    def profiles(self, texts: pa.Array) -> tuple[list[int], list[bytes], np.ndarray]:
        """Return the k-mer count, the ``parity_bitmap`` and one key per sketch for each text."""
        seeds = _xorshift(np.arange(1, self.sketches + 1, dtype=np.uint64) * _STEP)
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        sizes, bitmaps, sampled_kmers = [], [], []
        for kmers in self.kmers(texts):
            labeled_kmers = label_occurrences(kmers)
            sizes.append(len(kmers))
            bitmaps.append(parity_bitmap(labeled_kmers))
            sampled_kmers.append(
                kmers[
                    self._lowest_places(
                        (labeled_kmers >> 32).astype(np.uint32), multipliers
                    )
                ]
            )
        return (
            sizes,
            bitmaps,
            (_combine_hashes(np.array(sampled_kmers)) ^ seeds).view(np.int64),
        )

    def budget(self, size: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance between near-duplicates when the longer text has ``size`` k-mers."""
        return np.floor(size * (1 - self.similarity) + 1e-6).astype(np.int64)

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two k-mer sequences are near-duplicates. An overlap filter rejects most non-matches early."""
        max_length = max(len(left), len(right))
        max_edits = int(self.budget(max_length))
        common_kmers = np.intersect1d(
            label_occurrences(left), label_occurrences(right), assume_unique=True
        )
        if max_length - len(common_kmers) > max_edits:
            return False
        for _ in ("start", "end"):
            min_length = min(len(left), len(right))
            prefix_length = np.append(
                left[:min_length] != right[:min_length], True
            ).argmax()
            left = left[prefix_length:][::-1]
            right = right[prefix_length:][::-1]
        return is_within_edit_distance(left.tolist(), right.tolist(), max_edits)

    def least_distances(
        self, sizes: np.ndarray, bitmaps: list[bytes], query_indices: np.ndarray
    ) -> np.ndarray:
        """Return lower bounds on the edit distance from each query text to every text, normalized by the longer size.

        Pairs that cannot be near-duplicates get infinity. Texts must be sorted by ascending size. An edit removes at
        most one k-mer and adds at most one, so twice the edit distance is at least the size of the symmetric difference
        plus the difference in size. The Hamming distance between two bitmaps never exceeds that symmetric difference.
        """
        bitmap_words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        max_edits = self.budget(sizes)
        starts = np.searchsorted(sizes, sizes - max_edits)
        stops = np.searchsorted(sizes - max_edits, sizes, "right")
        # Compare each query at the bitmap width of its shortest possible near-duplicate.
        query_widths = np.array(
            [
                _bitmap_size_bits(size) // 64
                for size in (sizes - max_edits)[query_indices].tolist()
            ],
            int,
        )
        lower_bounds = np.full((len(query_indices), len(sizes)), np.inf, np.float32)
        for width in np.unique(query_widths):
            rows = np.flatnonzero(query_widths == width)
            base = starts[query_indices[rows[0]]]
            folded = np.array(
                [
                    _fold_bitmap(bitmap, width)
                    for bitmap in bitmap_words[base : stops[query_indices[rows[-1]]]]
                ]
            )
            for batch_rows in np.array_split(
                rows, min(len(rows), 1 + len(rows) * folded.size // _MAX_COMPARED_WORDS)
            ):
                queries = query_indices[batch_rows, None]
                candidates = np.arange(starts[queries[0, 0]], stops[queries[-1, 0]])
                hamming_distances = np.bitwise_count(
                    folded[queries - base] ^ folded[candidates - base]
                ).sum(axis=2, dtype=np.int32)
                min_edits = (
                    hamming_distances + np.abs(sizes[queries] - sizes[candidates])
                ) / 2
                longer_indices = np.maximum(queries, candidates)
                lower_bounds[batch_rows[:, None], candidates] = np.where(
                    min_edits <= max_edits[longer_indices],
                    min_edits / sizes[longer_indices],
                    np.inf,
                )
        return lower_bounds

    def _lowest_places(self, hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the sorted positions of the lowest-ranked k-mers for each sketch."""
        positions = np.zeros((self.sketches, self.samples), np.int64)
        batch_size = max(1, _MAX_RANKS // len(hashes))
        for start in range(0, self.sketches, batch_size):
            ranks = multipliers[start : start + batch_size] * hashes
            for sample_index in range(min(self.samples, len(hashes))):
                min_positions = positions[start : start + batch_size, sample_index] = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
        positions.sort(axis=1)
        return positions


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a distinct hash for each occurrence of a k-mer, so that repeats count toward similarity."""
    sorted_kmers = np.sort(kmers)
    if not (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        return kmers
    occurrence_indices = np.empty(len(kmers), np.uint64)
    occurrence_indices[np.argsort(kmers, kind="stable")] = np.arange(
        len(kmers)
    ) - np.searchsorted(sorted_kmers, sorted_kmers)
    return np.where(
        occurrence_indices == 0, kmers, _xorshift(kmers + occurrence_indices * _STEP)
    )


def parity_bitmap(labeled_kmers: np.ndarray) -> bytes:
    """Build a bitmap in which each k-mer flips one bit (Sandes et al., 2020).

    It uses four to eight bits per k-mer and can be folded into a smaller bitmap by XORing its halves.
    """
    num_bits = _bitmap_size_bits(len(labeled_kmers))
    return np.packbits(
        np.bincount(labeled_kmers.view(np.int64) & (num_bits - 1), minlength=num_bits)
        & 1
    ).tobytes()


def _bitmap_size_bits(size: int) -> int:
    return max(_MIN_BITMAP_BITS, 4 << (size - 1).bit_length())


def _fold_bitmap(bitmap: np.ndarray, width: int) -> np.ndarray:
    return (
        bitmap
        if len(bitmap) == width
        else np.bitwise_xor.reduce(bitmap.reshape(-1, width))
    )


def _combine_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence along the last axis into a single hash."""
    combined = np.zeros(hashes.shape[:-1], np.uint64)
    for position in range(hashes.shape[-1]):
        combined *= _STEP
        combined += hashes[..., position]
    return _xorshift(combined)


def _xorshift(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
