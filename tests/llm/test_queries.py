"""Tests for the built-in queries on the sample tables."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import encode_document
from tricorne.llm import queries, queries_sql


def read(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(medium_dir):
    return {row["doc_id"]: row for row in read(medium_dir, "documents")}


def test_page_texts_strip_markup_and_scripts(spark, medium_dir):
    texts = [row.text for row in queries.page_texts(spark, medium_dir).collect()]
    assert len(texts) == len(read(medium_dir, "pages"))
    assert all(
        "©" in text and "<p>" not in text and "track(" not in text for text in texts
    )


def test_archived_pages_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
    actual = queries.archived_pages(spark, medium_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        connection.sql(queries_sql.ARCHIVED_PAGES).fetchall()
    )


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, medium_dir, docs
):
    actual = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs[row.doc_id]["lang"]
                for row in actual
                if row.held_out
            ]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in actual]) < 0.02


def test_similar_embeddings_meet_recall_target(spark, medium_dir):
    rows = read(medium_dir, "embeddings")
    ids, vectors = (
        np.array([row[column] for row in rows]) for column in ("vec_id", "embedding")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[query], ids[neighbor])
        for query in query_indices
        for neighbor in np.argsort(-(unit_vectors @ unit_vectors[query]))[1:6]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.similar_embeddings(spark, medium_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_likelihood_model_is_fit_on_training_fold_only(spark, medium_dir, docs):
    actual = queries.document_likelihoods(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in docs
    }
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert {row.held_out for row in actual if row.n_known < row.n_tokens} == {True}


def test_duplicates_share_a_cluster(spark, medium_dir, docs):
    actual = queries.near_duplicate_classes(spark, medium_dir).collect()
    num_distinct_texts = len({doc["text"] for doc in docs.values()})
    assert len(actual) == len(docs)
    assert (
        len({(docs[row.doc_id]["text"], row.class_id) for row in actual})
        == num_distinct_texts
    )
    assert (
        0.8 * num_distinct_texts
        < len({row.class_id for row in actual})
        < num_distinct_texts
    )


def test_flags_documents_containing_benchmark_items(spark, medium_dir, docs):
    items = [row["text"] for row in read(medium_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(contaminated_ids)
    )


def test_token_checksums_and_packing(spark, medium_dir, docs):
    tokens_by_doc = {
        doc_id: encode_document(docs[doc_id]["text"]) for doc_id in sorted(docs)
    }
    starts = np.cumsum([0, *map(len, tokens_by_doc.values())])
    expected = [
        (doc_id, start, len(tokens), checksum(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, medium_dir).collect()))
        == expected
    )

    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert all(
        row.ids_crc32 == checksum(tokens_by_doc[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert (
        sum(row.length for row in pieces)
        == starts[-1]
        > 0.97 * 1024 * len({row.sequence_id for row in pieces})
    )
