"""Predefined queries over a folder of corpus tables. Each query takes ``(spark, data_dir)``.

Queries write their files to scratch space; call the underlying operator directly to choose the output folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tricorne.llm.decontamination import with_matches
from tricorne.llm.html_extraction import extract_text
from tricorne.llm.language_id import LanguageIdentifier
from tricorne.llm.lm_scoring import LatticeModel
from tricorne.llm.near_duplicates import group_near_duplicates
from tricorne.llm.nearest_neighbors import HammingIndex
from tricorne.llm.packing import split_into_pieces, pack_pieces
from tricorne.llm.token_files import read_token_files, write_token_files
from tricorne.llm.warc import describe_payloads, read_warc, write_warc
from tricorne.plans.materialize import frees_scratch, scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in ``fold``, using an id hash portable across engines. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving the layout of blocks, lists and tables."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


@frees_scratch
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, with duplicate payloads as revisit records, then read back each record's metadata."""
    folder = scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    records = describe_payloads(read_warc(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents are held out to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


@frees_scratch
def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return HammingIndex.build(vectors, k=5).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


@frees_scratch
def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword model. A tenth of the documents are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    scored = LatticeModel.fit(docs.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


@frees_scratch
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece's placement and a checksum of its token ids."""
    pieces = split_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).placements


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items and list their matches."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    summary_exprs = ("size(matches) > 0 AS contaminated", "size(matches) AS n_items")
    return with_matches(docs, items).selectExpr(
        "doc_id", *summary_exprs, "to_json(matches) AS matches"
    )


@frees_scratch
def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and return each document's position and checksum."""
    folder = scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
