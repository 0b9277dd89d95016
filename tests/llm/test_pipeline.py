"""Tests for the corpus pipeline. All documents are synthetic."""

import random

import corpus_pipeline
from tests.llm.texts import (
    encode_document,
    apply_random_edits,
    random_text,
    table,
    unpack_token_ids,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CONFLICTING_COLUMNS = ["score", "rejected", "matches", "digest", "length"]


def write_input_tables(spark, folder, rows, benchmark_text):
    table(spark, rows, DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(
        spark, [(1, benchmark_text), (2, None)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 25)
    rows = [(n, random_text(rng, 90), "aa", "web", 1) for n in range(15)]
    rows += [
        (n, random_text(rng, 90, "sch ver ung ei dt"), "bb", None, None)
        for n in range(15, 30)
    ]
    rows += [
        (None, random_text(rng, 90), None, None, None),
        (30, random_text(rng, 30_000), None, "web", 1),
    ]
    clean = list(rows)
    unknown_language = [
        (40, None, "aa"),
        (41, "", "aa"),
        (42, "1 2 3", "bb"),
        (43, "qq", None),
    ]
    duplicates = [
        rows[0],
        (50, rows[1][1], "aa"),
        (51, " ".join(apply_random_edits(rng, rows[2][1].split(), 2)), "aa"),
    ]
    contaminated = [
        (60, f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}", "aa")
    ]
    write_input_tables(
        spark,
        tmp_path,
        rows + unknown_language + duplicates + contaminated,
        benchmark_text,
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + duplicates + contaminated, clean + contaminated, clean],
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        filtered_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert filtered_df.schema == docs_df.schema
        assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
            (row[:2] for row in expected), key=str
        )
        docs_df = filtered_df

    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(unpack_token_ids(row.ids))
    assert tokens_by_doc == {row[0]: encode_document(row[1]) for row in clean}


def test_empty_input(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], "")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
