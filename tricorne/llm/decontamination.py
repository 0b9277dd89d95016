"""Benchmark decontamination: find benchmark items in documents using approximate string matching.

An item with a budget of k edits is split into k + 1 segments. By the pigeonhole principle, every occurrence contains
at least one segment unchanged. Exact segment matches therefore generate all candidates, and each is verified with a
bit-parallel edit distance. The result is identical to aligning every item with every document.

Long items, such as reading comprehension tests, often leak only partially, so their overlapping passages are searched
for in the same way.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, sort_array, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tricorne.llm.kernels.alignment import find_best_substring_match
from tricorne.llm.kernels.ragged import (
    DictionaryEncodedWords,
    sizes_to_offsets,
    concat_ranges,
)
from tricorne.llm.kernels.trie import Trie
from tricorne.llm.tasks import PerWorker, sliced_udf, to_valid_text, unique_column_name
from tricorne.plans.materialize import frees_scratch, materialize

DEFAULT_ERROR_RATE = 0.2
DEFAULT_MIN_WORDS = 5
DEFAULT_PASSAGE_WORDS = 64
DEFAULT_BLOCK_BYTES = 16 << 20

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


@frees_scratch
def with_matches(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    output: str = "matches",
    error_rate: float = DEFAULT_ERROR_RATE,
    min_words: int = DEFAULT_MIN_WORDS,
    block_bytes: int = DEFAULT_BLOCK_BYTES,
    passage_words: int = DEFAULT_PASSAGE_WORDS,
) -> DataFrame:
    """Add an array column listing the benchmark items (``item_id, text`` rows) found in each document.

    Texts are compared word by word, ignoring case and punctuation. An item of n words matches if some span of the
    document is within ``floor(error_rate * n)`` word insertions, deletions or substitutions. Each entry contains the
    ``item_id``, the minimum ``distance``, and the ``end_word`` of the first span at that distance. Entries are sorted
    by ascending distance.

    An item longer than ``passage_words`` words also matches if one of its passages of that length does. Passages
    overlap by half, so any excerpt 1.5 times that length contains one. The entry describes the whole-item match if
    there is one, and the closest passage otherwise.

    An item shorter than ``min_words`` words would cause false positives, so it only matches a document with no other
    words. Null, empty and wordless texts never match, on either side. Duplicate items are counted once, a null id is
    reported as null, and each document row is evaluated independently and without truncation.

    Documents are not shuffled. The items are broadcast in blocks of about ``block_bytes``, with one pass per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"the error rate must be at least 0 and below 1, got {error_rate}"
        )
    if passage_words < max(min_words, 2):
        raise ValueError(
            f"a passage needs at least {max(min_words, 2)} words, got {passage_words}"
        )
    distinct_items = materialize(
        items.select("item_id", to_valid_text("text").alias("text")).distinct(),
        size="coalesce(sum(octet_length(text) + 16), 1)",
    )
    num_blocks = math.ceil(distinct_items.metrics["size"] / block_bytes)

    def match_block(block: int) -> Column:
        block_items = distinct_items.df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        return _find_benchmark_matches(
            docs, text, block_items, error_rate, min_words, passage_words
        )

    matches_col = unique_column_name(docs, "found")
    previous = None
    docs = docs.withColumn(matches_col, match_block(0))
    for block in range(1, num_blocks):
        # Materialize between passes so a task never holds several blocks in memory at once.
        current = materialize(docs)
        if previous:
            previous.release()
        previous, docs = current, current.df.withColumn(
            matches_col, concat(matches_col, match_block(block))
        )
    result_df = docs.withColumn(matches_col, sort_array(matches_col))
    return (
        result_df
        if matches_col == output
        else result_df.drop(output).withColumnRenamed(matches_col, output)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents in which ``with_matches``, given the same options, finds a match. Columns are unchanged."""
    matches_col = unique_column_name(docs, "matches")
    return (
        with_matches(docs, items, output=matches_col, **options)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _find_benchmark_matches(
    docs: DataFrame,
    text: str,
    items: pa.Table,
    error_rate: float,
    min_words: int,
    passage_words: int,
) -> Column:
    matcher = PerWorker(
        docs.sparkSession,
        _BenchmarkMatcher,
        items,
        error_rate,
        min_words,
        passage_words,
    )
    return_type = pa.list_(
        pa.struct(
            {
                "distance": pa.int32(),
                "item_id": items["item_id"].type,
                "end_word": pa.int32(),
            }
        )
    )

    def benchmark_matches(texts: pa.Array) -> pa.Array:
        return pa.array(matcher.get().match(texts), return_type)

    return sliced_udf(benchmark_matches, from_arrow_type(return_type))(
        to_valid_text(text)
    )


def _normalize_words(texts: pa.Array) -> DictionaryEncodedWords:
    words = DictionaryEncodedWords.split(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return words._replace(distinct=normalized).split_at(_NON_WORD_PATTERN)


def _append_passages(
    items: DictionaryEncodedWords, size: int
) -> tuple[DictionaryEncodedWords, np.ndarray]:
    """Append the overlapping passages of long items, and return the patterns with the source item index of each."""
    excess = np.diff(items.bounds) - size
    stride = size // 2
    counts = np.where(excess > 0, -(-excess // stride) + 1, 0)
    item_idx = np.repeat(np.arange(len(counts)), counts)
    starts = items.bounds[item_idx] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, excess[item_idx]
    )
    sizes = np.full(len(starts), size)
    codes = np.append(items.codes, items.codes[concat_ranges(starts, sizes)])
    offsets = sizes_to_offsets(np.append(excess + size, sizes))
    return DictionaryEncodedWords(items.distinct, codes, offsets), np.append(
        np.arange(len(counts)), item_idx
    )


class _BenchmarkMatcher:
    """Approximate matcher that indexes the segments of a block's *patterns*: its items and their passages."""

    def __init__(
        self, items: pa.Table, error_rate: float, min_words: int, passage_words: int
    ):
        self._ids = items["item_id"].to_pylist()
        self._min_words = min_words
        self._patterns, self._item_of = _append_passages(
            _normalize_words(items["text"].combine_chunks()), passage_words
        )
        self._sizes = np.diff(self._patterns.bounds)
        self._budgets = np.floor(np.round(error_rate * self._sizes, 9)).astype(np.int64)

        segment_counts = np.minimum(self._budgets + 1, self._sizes)
        self._pattern_of = np.repeat(np.arange(len(segment_counts)), segment_counts)
        segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        self._offset_of = (
            segment_idx
            * self._sizes[self._pattern_of]
            // segment_counts[self._pattern_of]
        )
        starts = self._patterns.bounds[self._pattern_of] + self._offset_of
        self._trie = Trie(
            self._patterns.codes, np.append(starts, len(self._patterns.codes))
        )
        self._by_stand_in = np.argsort(self._trie.stand_in)
        self._twins = np.bincount(self._trie.stand_in, minlength=len(starts))
        self._first_twin = np.cumsum(self._twins) - self._twins

    def match(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the ``(distance, item_id, end_word)`` of every matching item, for each text."""
        words = _normalize_words(texts)
        unknown_code = len(self._patterns.distinct)
        vocabulary = self._patterns.distinct.cast(words.distinct.type)
        symbols = (
            pc.index_in(words.distinct, vocabulary)
            .fill_null(unknown_code)
            .to_numpy()[words.codes]
        )
        occurrences = defaultdict(list)
        for (doc_idx, pattern_idx), starts in self._candidates(
            symbols, words.bounds
        ).items():
            if hit := self._verify(
                pattern_idx,
                symbols[words.bounds[doc_idx] : words.bounds[doc_idx + 1]],
                starts,
            ):
                is_passage = pattern_idx >= len(self._ids)
                occurrences[doc_idx, self._item_of[pattern_idx]].append(
                    (is_passage, *hit)
                )
        matches = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), hits in occurrences.items():
            _, distance, end = min(hits)
            matches[doc_idx].append((distance, self._ids[item_idx], end))
        return matches

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (document, pattern) pair sharing a segment to the pattern's start positions, assuming no edits."""
        candidates = defaultdict(set)
        for positions, canonical_ids in self._trie.find(symbols):
            segments = self._by_stand_in[
                concat_ranges(
                    self._first_twin[canonical_ids], self._twins[canonical_ids]
                )
            ]
            positions = np.repeat(positions, self._twins[canonical_ids])
            docs = np.searchsorted(offsets, positions, "right") - 1
            starts = positions - offsets[docs] - self._offset_of[segments]
            for doc_idx, pattern_idx, start in np.column_stack(
                [docs, self._pattern_of[segments], starts]
            ).tolist():
                candidates[doc_idx, pattern_idx].add(start)
        return candidates

    def _verify(
        self, pattern_idx: int, doc: np.ndarray, starts: set[int]
    ) -> tuple[int, int] | None:
        """Return a pattern's minimum edit distance and the first end position at it, or None if over the budget."""
        size = int(self._sizes[pattern_idx])
        max_edits = int(self._budgets[pattern_idx])
        if size < self._min_words and len(doc) > size:
            return None
        windows = []
        for start in sorted(starts):
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + size + max_edits
        pattern = self._patterns.codes[self._patterns.bounds[pattern_idx] :][
            :size
        ].tolist()
        alignments = (
            (*find_best_substring_match(pattern, doc[left:right].tolist()), left)
            for left, right in windows
        )
        distance, end = min(
            (distance, left + end) for distance, end, left in alignments
        )
        return (distance, end) if distance <= max_edits else None
