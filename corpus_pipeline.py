"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``benchmark`` tables. The filtering stages return retained rows unchanged,
including any extra columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tricorne.llm.decontamination import drop_contaminated
from tricorne.llm.language_id import LanguageIdentifier
from tricorne.llm.near_duplicates import drop_near_duplicates
from tricorne.llm.packing import split_into_pieces, pack_pieces
from tricorne.llm.queries import read_corpus_table
from tricorne.plans.materialize import frees_scratch, materialize, shuffle_cleanup


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including null or empty texts and texts with no letters.

    The identifier is trained on the rows that have a ``lang`` label. If no row is labeled, all documents are dropped.
    """
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the row with the smallest ID per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens.

    Returns the columns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``. Every row is packed; a
    null or empty text yields only the end token. Use ``packing.assemble_sequences`` to concatenate the pieces.
    """
    placements = pack_pieces(split_into_pieces(docs)).placements.withColumn(
        "ids_crc32", crc32("ids")
    )
    return placements.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized as Parquet and read by the next stage."""

    @frees_scratch
    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize(stage(spark, run_stages(upstream_stages), sf_dir)).df

    with shuffle_cleanup(spark):
        return run_stages(STAGES)
