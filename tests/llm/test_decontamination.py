"""Tests for benchmark decontamination. All benchmark items and their edited copies are synthetic."""

import random

import pytest

from tests.llm.texts import (
    apply_random_edits,
    edit_matrix_last_row,
    random_text,
    table,
    words,
)
from tricorne.llm.decontamination import drop_contaminated, with_matches

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.2, 1 << 20), (0.5, 500), (0, 1 << 20)]
)
def test_matches_agree_with_brute_force_alignment(spark, error_rate, block_bytes):
    rng = random.Random(0)
    items = [words(rng, rng.randint(5, 30)) for _ in range(8)] + [["ka", "lo"] * 6]
    items.append(items[0] + items[1])
    docs = [
        sum(
            (
                words(rng, n % 9) + apply_random_edits(rng, rng.choice(items), n % 12)
                for _ in range(n % 3)
            ),
            [],
        )
        for n in range(150)
    ]
    input_dfs = (
        table(
            spark,
            [(row_id, " ".join(text)) for row_id, text in enumerate(texts)],
            schema,
        )
        for texts, schema in [
            (docs, "doc_id BIGINT, text STRING"),
            (items, ITEMS_SCHEMA),
        ]
    )
    actual = (
        with_matches(*input_dfs, error_rate=error_rate, block_bytes=block_bytes)
        .orderBy("doc_id")
        .collect()
    )

    def expected_matches(doc):
        last_rows = [edit_matrix_last_row(item, doc, free_start=True) for item in items]
        return sorted(
            (min(r), n, r.index(min(r)))
            for n, r in enumerate(last_rows)
            if min(r) <= error_rate * len(items[n])
        )

    assert [[*map(tuple, row.matches)] for row in actual] == [
        *map(expected_matches, docs)
    ]
    assert 10 < sum(bool(row.matches) for row in actual) < 140


def test_excerpt_matches_agree_with_brute_force_passage_alignment(spark):
    rng = random.Random(0)
    items = [words(rng, size) for size in (9, 10, 11, 20, 43)]
    excerpts = [
        item[rng.randrange(len(item) - 4) :][: rng.randint(5, 25)]
        for item in items * 20
    ] + items
    docs = [
        words(rng, 5) + apply_random_edits(rng, excerpt, n % 3) + words(rng, 5)
        for n, excerpt in enumerate(excerpts)
    ]
    input_dfs = (
        table(
            spark,
            [(row_id, " ".join(text)) for row_id, text in enumerate(texts)],
            schema,
        )
        for texts, schema in [
            (docs, "doc_id BIGINT, text STRING"),
            (items, ITEMS_SCHEMA),
        ]
    )
    actual = with_matches(*input_dfs, passage_words=10).orderBy("doc_id").collect()

    def expected_matches(doc):
        for item_id, item in enumerate(items):
            passages = [
                item[start : start + 10] for start in range(0, len(item) - 10, 5)
            ] + [item[-10:]]
            for patterns in ([item], passages):
                last_rows = [
                    edit_matrix_last_row(pattern, doc, free_start=True)
                    for pattern in patterns
                ]
                distance, end = min(
                    (min(row), row.index(min(row))) for row in last_rows
                )
                if distance <= len(patterns[0]) // 5:
                    yield distance, item_id, end
                    break

    assert [[*map(tuple, row.matches)] for row in actual] == [
        sorted(expected_matches(doc)) for doc in docs
    ]
    assert 20 < sum(bool(row.matches) for row in actual) < 90


def test_defaults_drop_long_excerpts_and_keep_short_quotations(spark):
    item = words(random.Random(0), 1000)
    docs = table(spark, [(1, " ".join(item[333:429])), (2, " ".join(item[333:360]))])
    benchmark = table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [2]
    with pytest.raises(ValueError, match="at least 5 words"):
        with_matches(docs, benchmark, passage_words=4)


def test_handles_edge_case_rows(spark):
    question = "What is the café’s name, and who owns it?"
    items = [
        (1, question),
        (1, question),
        (None, "no id but enough words"),
        (2, None),
        (3, "?!"),
        (4, "Yes."),
    ]
    benchmark = table(
        spark, [*items, (5, "東京は日本の首都ですか")], ITEMS_SCHEMA, clashing=["size"]
    )
    rows = [
        (
            1,
            f"{random_text(random.Random(0), 300_000)} WHAT is\nthe CAFÉ's name -- and who runs it",
            [1],
        ),
        (2, "Here: no id, but enough words.", [None]),
        (3, "yes", [4]),
        (4, "問：東京は日本の首府ですか。", [5]),
        (5, "yes and no", []),
        (6, None, []),
        (7, "", []),
        (7, "", []),
        (None, "?! What is the name?", []),
    ]
    docs = table(spark, [row[:2] for row in rows], clashing=["matches", "found"])
    actual = {
        row.doc_id: [match.item_id for match in row.matches]
        for row in with_matches(docs, benchmark).collect()
    }
    assert actual == {doc_id: item_ids for doc_id, _, item_ids in rows}
    clean_rows = sorted(
        map(tuple, drop_contaminated(docs, benchmark).collect()), key=str
    )
    assert clean_rows == [(*row[:2], "extra", "extra") for row in rows[4:]]


def test_handles_empty_tables_and_avoids_shuffle(spark):
    docs = spark.range(2).selectExpr("id AS doc_id", "'some text' AS text")
    clean_df = drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA))
    assert (
        clean_df.count() == 2
        and "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        with_matches(
            table(spark, []), table(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
