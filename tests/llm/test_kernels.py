"""Tests that check the executor-side kernels against reference implementations."""

import math
import random
from itertools import combinations, pairwise, permutations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    edit_matrix_last_row,
    tokenizer,
    words,
)
from tricorne.llm import tasks
from tricorne.llm.kernels import alignment, encoder
from tricorne.llm.kernels.bins import best_fit, lower_bound
from tricorne.llm.kernels.hamming import MultiIndex
from tricorne.llm.kernels.lattice import PieceModel
from tricorne.llm.kernels.order_sketch import OrderMinHash
from tricorne.llm.kernels.planes import ShardReader, ShardWriter
from tricorne.llm.kernels.ragged import DictionaryEncodedWords, utf8_bytes
from tricorne.llm.kernels.trie import Trie
from tricorne.llm.vocabularies import BYTE_LEVEL_TOKENIZER, read_vocabulary

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
abc_text_strategy = st.text("abc", max_size=30)


def test_slices_are_bounded_and_preserve_all_rows():
    texts = pa.array(
        ["x" * size for size in (10, tasks.SLICE_BYTES + 1, 3 << 20, 3 << 20, 5, 5)]
    )
    slices = list(tasks.slice_batches([texts, texts[:0]]))
    assert pa.concat_arrays(slices) == texts
    assert all(len(part) == 1 or part.nbytes <= tasks.SLICE_BYTES for part in slices)


@hypothesis_settings
@given(st.lists(st.text("aé, \t\n\v\f\r\x1c "), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    def decode_words(encoded):
        flat_words = encoded.distinct.cast(pa.binary()).take(encoded.codes).to_pylist()
        return [flat_words[start:stop] for start, stop in pairwise(encoded.bounds)]

    encoded_words = DictionaryEncodedWords.split(pa.array(["skipped", *texts])[1:])
    assert decode_words(encoded_words) == [text.encode().split() for text in texts]
    assert decode_words(encoded_words.split_at(",")) == [
        text.replace(",", " ").encode().split() for text in texts
    ]


@hypothesis_settings
@given(st.lists(st.text("abc", min_size=1, max_size=4)), abc_text_strategy)
def test_trie_finds_every_occurrence(pieces, text):
    trie = Trie(*utf8_bytes(pa.array(pieces, pa.string())))
    hits = trie.find(np.frombuffer(text.encode(), np.uint8))
    actual = sorted(
        (start, pieces[piece_id]) for level in hits for start, piece_id in zip(*level)
    )
    assert actual == sorted(
        {
            (pos, piece)
            for piece in pieces
            for pos in range(len(text))
            if text.startswith(piece, pos)
        }
    )
    assert [pieces[piece_id] for piece_id in trie.stand_in] == pieces


@hypothesis_settings
@given(abc_text_strategy, abc_text_strategy, st.integers(0, 30))
def test_banded_edit_distance_is_exact_within_band(left, right, band):
    distance = edit_matrix_last_row(left, right)[-1]
    with patch.object(alignment, "_STRIP_ROWS", 4):
        banded_distance = alignment.banded_edit_distance(left, right, band)
        assert (
            banded_distance == distance
            if distance <= band
            else banded_distance >= distance
        )
        assert alignment.is_within_edit_distance(left, right, band) == (
            distance <= band
        )


@hypothesis_settings
@given(abc_text_strategy.filter(len), abc_text_strategy)
def test_finds_best_substring_match(pattern, text):
    last_row = edit_matrix_last_row(pattern, text, free_start=True)
    assert alignment.find_best_substring_match(pattern, text) == (
        min(last_row),
        last_row.index(min(last_row)),
    )


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return encoder.TokenEncoder(read_vocabulary(request.param).decode()), tokenizer(
        request.param
    )


fragment_strategy = st.sampled_from(
    [*" \n\t\r,.!'sé1東  \u0085\x1c", "  ", "the", "'ll", "<|endoftext|>"]
)


@hypothesis_settings
@given(
    st.lists(
        st.lists(fragment_strategy).map("".join)
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_encoder_matches_reference_tokenizer_under_cache_eviction(encoders, texts):
    token_encoder, reference_tokenizer = encoders
    with patch.object(encoder, "_REMEMBERED_WORDS", 40):
        ids, offsets = token_encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), min_size=1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
)
def test_shards_round_trip_arbitrary_ranges(documents, chunk_ids, plane_bits):
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, chunk_ids, plane_bits)
    starts = []
    for ids in documents:
        starts.append(writer.size)
        writer.append(np.array(ids, np.uint32))
    writer.finish()
    reader = ShardReader(pa.BufferReader(sink.getvalue()))
    for start, ids in reversed([*zip(starts, documents)]):
        assert reader.read(start, start + len(ids)).tolist() == ids


def reference_best_fit(sizes, capacity):
    loads = []
    for size in sizes:
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


@hypothesis_settings
@given(
    st.integers(1, 13).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=6))
    )
)
def test_best_fit_matches_reference_and_lower_bound_holds(case):
    capacity, sizes = case
    loads = np.bincount(best_fit(sizes, capacity), sizes)
    assert sorted(loads[loads > 0]) == reference_best_fit(sizes, capacity)
    optimum = min(
        len(reference_best_fit(order, capacity)) for order in set(permutations(sizes))
    )
    assert (
        math.ceil(sum(sizes) / capacity)
        <= lower_bound(np.array(sizes, int), capacity)
        <= optimum
    )


@pytest.mark.parametrize(
    ("sizes", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_size_bound(sizes, bins):
    assert lower_bound(np.array(sizes), 100) == bins > math.ceil(sum(sizes) / 100)


@pytest.mark.parametrize(("rows", "code_words"), [(1, 1), (300, 1), (5000, 2)])
def test_multi_index_finds_exactly_the_codes_within_hamming_radius(rows, code_words):
    rng = np.random.default_rng(0)
    bits = rng.random((rows, 64 * code_words)) < rng.random((rows, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes)
    for query, buckets in enumerate(index.buckets(codes[:5])):
        for radius in (0, 1, 7, 13, 30, 63, 64, 127, 128):
            expected = np.flatnonzero((bits != bits[query]).sum(axis=1) <= radius)
            assert (
                index.within(codes[query], buckets, radius).tolist()
                == expected.tolist()
            )


@hypothesis_settings
@given(st.lists(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(input_words):
    pieces = [
        *(bytes([byte]) for byte in range(256)),
        b" a",
        b"ab",
        b"aba",
        b" ab",
        b"bb",
        "éa".encode(),
    ]
    weights = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))

    def enumerate_segmentations(suffix):
        if not suffix:
            return [[]]
        prefix_ids = [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if suffix.startswith(piece)
        ]
        return [
            [head, *tail]
            for head in prefix_ids
            for tail in enumerate_segmentations(suffix[len(pieces[head]) :])
        ]

    word_probs = []
    expected_counts = np.zeros(len(pieces))
    for count, word in enumerate(input_words, 1):
        paths = enumerate_segmentations(f" {word}".encode())
        word_probs.append(sum(weights[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * weights[path].prod() / word_probs[-1]
            )
    model = PieceModel(pieces, np.log(weights))
    assert np.allclose(
        model.log_probabilities(pa.array(input_words)), np.log(word_probs)
    )
    assert np.allclose(
        model.expected_uses(pa.array(input_words), np.arange(len(input_words)) + 1),
        expected_counts,
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(0)
    minhash = OrderMinHash(sketches=400)
    blocks = [words(rng, 200) for _ in range(6)]
    variants = [
        blocks,
        blocks[::-1],
        blocks * 3,
        [apply_random_edits(rng, block, 1) for block in blocks],
    ]
    original_keys, *variant_keys = minhash.profiles(
        pa.array([" ".join(sum(variant, [])) for variant in variants])
    )[2]
    reordered_sim, repeated_sim, edited_sim = (
        (keys == original_keys).mean() for keys in variant_keys
    )
    assert reordered_sim < 0.1 and repeated_sim < 0.1 and edited_sim > 0.8


def test_bitmap_filter_prunes_dissimilar_pairs_without_false_negatives():
    rng, minhash = random.Random(0), OrderMinHash()
    originals = [words(rng, size) for size in (6, 30, 66, 68, 70, 130, 134, 260)] + [
        ["ka", "lo"] * 33
    ]
    variants = sorted(
        (
            apply_random_edits(rng, text, edits)
            for text in originals
            for edits in range(8)
        ),
        key=len,
    )
    texts = pa.array([" ".join(variant) for variant in variants])
    (sizes, bitmaps, _), kmers = minhash.profiles(texts), list(minhash.kmers(texts))
    lower_bounds = minhash.least_distances(
        np.array(sizes), bitmaps, np.arange(len(texts))
    )
    candidate_pairs = set(
        zip(*np.nonzero(np.triu(np.isfinite(lower_bounds + lower_bounds.T), 1)))
    )
    near_pairs = {
        pair
        for pair in combinations(range(len(texts)), 2)
        if minhash.are_near(kmers[pair[0]], kmers[pair[1]])
    }
    assert (
        len(near_pairs) > 50
        and near_pairs <= candidate_pairs
        and len(candidate_pairs) < 2 * len(near_pairs)
    )
