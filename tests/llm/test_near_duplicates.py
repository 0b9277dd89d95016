"""Tests for near-duplicate detection. All duplicates are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.texts import (
    apply_random_edits,
    edit_matrix_last_row,
    random_text,
    table,
    words,
)
from tricorne.llm import near_duplicates
from tricorne.llm.near_duplicates import drop_near_duplicates, group_near_duplicates

CONFLICTING_COLUMNS = ["digest", "row_key", "node", "class_id", "a.b"]


def brute_force_clusters(texts):
    """Return the smallest index in each text's cluster, computed by comparing all pairs."""
    kmers = [
        [*zip(*(text[shift:] for shift in range(5)))] or [tuple(text)] for text in texts
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        max_length = max(len(kmers[i]), len(kmers[j]))
        if labels[i] == labels[j] or 5 * len({*kmers[i]} - {*kmers[j]}) > max_length:
            continue
        if 5 * edit_matrix_last_row(kmers[i], kmers[j])[-1] <= max_length:
            merged = {labels[i], labels[j]}
            labels = [min(merged) if label in merged else label for label in labels]
    return labels


@pytest.fixture
def alignments(monkeypatch):
    """Record the number of candidate pairs and matching pairs in each verification step."""
    counts = []
    original_verify = near_duplicates._verify

    def verify_spy(pairs, *args):
        matches = original_verify(pairs, *args)
        counts.append((pairs.rows, matches.rows))
        return matches

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return counts


def test_clusters_match_brute_force(spark, as_if_large, monkeypatch, alignments):
    monkeypatch.setattr(near_duplicates, "_FIRST_QUOTA", 1)
    monkeypatch.setattr(near_duplicates, "_QUOTA_GROWTH", 12)
    rng = random.Random(0)
    originals = (words(rng, size) for size in (20, 60, 140))
    texts = [
        apply_random_edits(rng, original, num_edits)
        for original in originals
        for num_edits in range(9)
    ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    passage = words(rng, 70)
    halves = [words(rng, 50), words(rng, 50)]
    texts += [
        words(rng, rng.randint(0, 25)) + passage + words(rng, rng.randint(0, 25))
        for _ in range(150)
    ]
    texts += [
        halves[0] + halves[1],
        halves[1] + halves[0],
        ["ka"] * 50,
        ["ka"] * 55,
        ["ka"] * 90,
        ["ka", "lo"],
        ["ka"],
    ]
    rng.shuffle(texts)
    result_df = group_near_duplicates(
        table(spark, [(n, " ".join(text)) for n, text in enumerate(texts)]),
        block_nodes=16,
    )
    expected = [
        (doc_id, label, doc_id != label)
        for doc_id, label in enumerate(brute_force_clusters(texts))
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert alignments[1][1] > 0


def test_large_buckets_need_few_alignments(spark, alignments):
    rng = random.Random(0)
    original = words(rng, 150)
    passage = words(rng, 80)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1000)] + [
        original
    ] * 1000
    texts += [passage + words(rng, 60) for _ in range(1000)]
    result_df = group_near_duplicates(
        table(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    assert [row.class_id for row in sorted(result_df.collect())] == [0] * 2000 + [
        *range(2000, 3000)
    ]
    assert sum(num_pairs for num_pairs, _ in alignments) < 4 * len(texts)


def test_bucket_pruning_drops_texts_sharing_only_a_passage_without_losing_matches(
    spark, as_if_large, monkeypatch
):
    node_counts = []
    original_prune = near_duplicates._thin_out_crowds

    def prune_spy(entries, *args):
        pruned = original_prune(entries, *args)
        node_counts.append(
            [
                materialized.df.select("node").distinct().count()
                for materialized in (entries, pruned)
            ]
        )
        return pruned

    monkeypatch.setattr(near_duplicates, "_thin_out_crowds", prune_spy)
    monkeypatch.setattr(near_duplicates, "_CROWD_BLOCKS", 4)
    rng = random.Random(0)
    passage = words(rng, 84)
    texts = [passage + words(rng, 40) for _ in range(200)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:10]]
    # Threshold cases: the first three share exactly 80 of their 100 k-mers; the last is one word too long to match.
    texts += [passage + [f"own{i}"] * size for i, size in enumerate([20, 20, 20, 21])]
    result_df = group_near_duplicates(
        table(spark, [(n, " ".join(text)) for n, text in enumerate(texts)]),
        block_nodes=1,
    )
    labels = [row.class_id for row in sorted(result_df.collect())]
    assert labels == brute_force_clusters(texts) and labels[-4:] == [210, 210, 210, 213]
    nodes_before, nodes_after = node_counts[0]
    assert nodes_before > 200 and nodes_after < 100


def test_edge_case_rows(spark):
    rng = random.Random(0)
    text = random_text(rng, 40)
    other_text = random_text(rng, 40)
    long_doc = words(rng, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, text),
        (5, text),
        (5, text),
        (6, text.upper().replace(" ", "\n ")),
    ]
    rows += [
        (None, other_text),
        (None, other_text),
        (5, "same id"),
        (7, " ".join(long_doc)),
        (8, " ".join(apply_random_edits(rng, long_doc, 30))),
    ]
    rows += [(9, " ".join(long_doc[:100_000] + words(rng, 50_000)))]
    docs_df = table(spark, rows, clashing=CONFLICTING_COLUMNS)
    labels = [1, 1, 1, 5, 5, 5, 5, None, None, 5, 7, 7, 9]
    expected = [
        (doc_id, label, doc_id != label)
        for (doc_id, _), label in zip(rows, labels, strict=True)
    ]
    assert sorted(
        map(tuple, group_near_duplicates(docs_df).collect()), key=str
    ) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[n] for n in (0, 4, 7, 9, 10, 12)
    )


def test_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
