"""Score documents by their likelihood under a unigram subword language model, alongside a word-count baseline.

The model samples pieces independently from an existing vocabulary until it samples the end-of-document token. A text
has many possible segmentations, and its probability is the sum over all of them. No piece crosses a word boundary, so
that sum factorizes over words and each distinct word's lattice only needs to be computed once.

Texts are ASCII-lowercased and split into words on ASCII whitespace.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from tricorne.functions.columns import aliased_exprs
from tricorne.llm.kernels.lattice import WORD_START, PieceModel
from tricorne.llm.kernels.ragged import DictionaryEncodedWords, to_list_array
from tricorne.llm.model_files import load_model, save_model
from tricorne.llm.tasks import PerWorker, slice_batches, to_valid_text
from tricorne.llm.vocabularies import SCORED_VOCABULARY, read_vocabulary
from tricorne.plans.joins import lookup_join
from tricorne.plans.materialize import Stored, materialize, shuffle_cleanup

SMOOTHING = 0.1

_MAX_COMMON_WORD_BYTES = 48

RecordBatches = Iterable[pa.RecordBatch]


def read_scored_pieces(vocabulary: str) -> tuple[list[bytes], np.ndarray]:
    """Return the SentencePiece pieces that can occur within a word, with probabilities derived from their scores.

    A unigram model's scores are log probabilities. A BPE model's are merge ranks, so the piece at rank r gets weight
    1/r, following Zipf's law. Single bytes missing from the vocabulary get the minimum weight, so that every word has a
    segmentation.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(vocabulary)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    raw_weights = (
        1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
    )

    weights = {bytes([byte]): raw_weights.min() for byte in range(256)}
    for piece_id, weight in zip(piece_ids, raw_weights, strict=True):
        piece = model.id_to_piece(piece_id).encode().replace("▁".encode(), WORD_START)
        if WORD_START not in piece[1:] and piece == piece.lower():
            weights[piece] = weight
    return list(weights), np.array([*weights.values()]) / sum(weights.values())


@dataclass(frozen=True)
class LatticeModel:
    """Unigram subword language model.

    ``words`` holds ``word, count`` for every training word. It grows with the corpus, so it stays distributed.
    """

    words: Stored
    documents: int
    pieces: list[bytes]
    log_weights: np.ndarray
    log_end: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        vocabulary: str = SCORED_VOCABULARY,
        passes: int = 2,
        prior_uses: float = 10_000,
    ) -> Self:
        """Count the words in the corpus and fit the vocabulary's piece weights to those counts.

        The set of pieces is fixed. Each expectation-maximization (EM) pass scans the distinct words, with the
        vocabulary's own scores as a prior worth ``prior_uses`` pseudo-counts. With zero passes or empty input, the
        weights equal the prior. Every row counts as a document, including duplicate and empty ones.
        """
        partial_counts_df = docs.select(to_valid_text(text).alias("text")).mapInArrow(
            _count_words, "word STRING, count BIGINT"
        )
        with shuffle_cleanup(docs.sparkSession):
            # The empty string is the end-of-document token.
            word_counts = materialize(
                partial_counts_df.groupBy("word").agg(expr("sum(count) AS count")),
                tokens="coalesce(sum(count), 0)",
                documents="coalesce(sum(if(word = '', count, 0)), 0)",
            )
        num_docs = word_counts.metrics["documents"]
        pieces, prior = read_scored_pieces(vocabulary)
        weights = prior
        total_count = word_counts.metrics["tokens"] - num_docs
        for _ in range(passes):
            expected_counts = _compute_expected_counts(
                word_counts.df.filter("word <> ''"), pieces, np.log(weights)
            )
            total_count = expected_counts.sum()
            weights = (expected_counts + prior_uses * prior) / (
                total_count + prior_uses
            )
        end_probability = (num_docs + 1) / (total_count + num_docs + 2)
        return cls(
            word_counts,
            num_docs,
            pieces,
            np.log(weights * (1 - end_probability)),
            math.log(end_probability),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. The word counts are read in place, not copied."""
        parameters, word_counts = load_model(spark, path, cls)
        pieces = [bytes.fromhex(piece) for piece in parameters["pieces"]]
        return cls(
            word_counts,
            parameters["documents"],
            pieces,
            np.array(parameters["log_weights"]),
            parameters["log_end"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new folder. Unsaved word counts are lost when the Spark application ends."""
        parameters = {
            "documents": self.documents,
            "pieces": [piece.hex() for piece in self.pieces],
            "log_weights": self.log_weights.tolist(),
            "log_end": self.log_end,
        }
        save_model(spark, path, type(self), parameters, self.words)

    def score(
        self,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        common_words: int = 250_000,
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

        ``score`` is the log10 marginal probability of the whole text. A text's tokens are its words plus the
        end-of-document token, and ``n_known`` of them were seen in training. ``base_score`` sums ``log10((c + 0.1) /
        (N + 0.1 * (V + 1)))`` over the tokens, where c is the token's training count, N is ``train_tokens`` and V is
        the number of distinct training tokens.

        A null or empty text has only the end-of-document token. Rows are scored independently, even if their ids are
        null or duplicated. At most ``common_words`` short words are broadcast, and the remaining counts are looked up
        with a join; this setting does not affect the results.
        """
        input_df = docs.select(
            col(doc_id).alias("doc_id"), to_valid_text(text).alias("text")
        )
        scorer = PerWorker(
            docs.sparkSession,
            _TextScorer,
            self.pieces,
            self.log_weights,
            self._commonest(common_words),
        )
        schema = (
            f"doc_id {dict(input_df.dtypes)['doc_id']}, n_words BIGINT, log_probability DOUBLE, known BIGINT,"
            " log_counts DOUBLE, rare ARRAY<STRUCT<word STRING, times BIGINT>>"
        )
        scored_df = input_df.mapInArrow(
            lambda batches: map(scorer.get().score, slice_batches(batches)), schema
        )
        scored_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        ).df

        rare_words_df = lookup_join(
            scored_df.selectExpr("row", "inline(rare)"), self.words.df, ["word"], "left"
        )
        rare_totals_df = rare_words_df.groupBy("row").agg(
            *aliased_exprs(
                rare_known="sum(if(count > 0, times, 0))",
                rare_log_counts=f"sum(times * log10(coalesce(count, 0) + {SMOOTHING}D))",
            )
        )
        train_tokens = self.words.metrics["tokens"]
        n_tokens = col("n_words") + 1
        log_counts = expr("log_counts + coalesce(rare_log_counts, 0)") + math.log10(
            self.documents + SMOOTHING
        )
        return scored_df.join(rare_totals_df, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (expr("known + coalesce(rare_known, 0)") + min(self.documents, 1)).alias(
                "n_known"
            ),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - n_tokens
                * math.log10(train_tokens + SMOOTHING * (self.words.rows + 1))
            ).alias("base_score"),
            ((col("log_probability") + self.log_end) / math.log(10)).alias("score"),
        )

    def _commonest(self, most: int) -> pa.Table:
        """Collect up to ``most`` of the most frequent short words.

        Words are selected in whole log-frequency buckets, of which there are at most a few hundred.
        """
        short_words_df = self.words.df.filter(
            octet_length("word").between(1, _MAX_COMMON_WORD_BYTES)
        )
        frequency_bucket = floor(8 * log2("count"))
        running_total, min_bucket = 0, math.inf
        for bucket, bucket_size in sorted(
            short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
        ):
            if (running_total := running_total + bucket_size) <= most:
                min_bucket = bucket
        return short_words_df.filter(frequency_bucket >= min_bucket).toArrow()


def _words(texts: pa.Array) -> DictionaryEncodedWords:
    return DictionaryEncodedWords.split(pc.ascii_lower(texts))


def _count_words(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _words(batch["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch(
            {"word": pa.array([""], words.distinct.type), "count": [len(batch)]}
        )


def _compute_expected_counts(
    words: DataFrame, pieces: list[bytes], log_weights: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece, summed over all words (the E-step)."""
    model = PerWorker(words.sparkSession, PieceModel, pieces, log_weights)
    partial_counts_df = words.mapInArrow(
        partial(_accumulate_expected_counts, model=model, size=len(pieces)),
        "piece BIGINT, uses DOUBLE",
    )
    totals = (
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(pieces)
    )


def _accumulate_expected_counts(
    batches: RecordBatches, model: PerWorker[PieceModel], size: int
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(size)
    for batch in slice_batches(batches):
        expected_counts += model.get().expected_uses(
            batch["word"], batch["count"].to_numpy()
        )
    yield pa.record_batch(
        {
            "piece": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }
    )


class _TextScorer:
    def __init__(
        self, pieces: list[bytes], log_weights: np.ndarray, common_word_counts: pa.Table
    ):
        self._model = PieceModel(pieces, log_weights)
        self._common = common_word_counts["word"].combine_chunks()
        # The last element of each array is a placeholder for rare words.
        self._log_probabilities = np.append(
            self._model.log_probabilities(self._common), 0
        )
        self._log_counts = np.append(
            np.log10(common_word_counts["count"].to_numpy() + SMOOTHING), 0
        )

    def score(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's log probability, baseline sums over its common words, and remaining ``rare`` words."""
        words = _words(rows["text"])
        row_indices = words.owners()
        num_distinct = len(words.distinct)
        lookup_indices = (
            pc.index_in(words.distinct, self._common)
            .fill_null(len(self._common))
            .to_numpy()
        )
        is_rare = lookup_indices == len(self._common)
        log_probabilities = self._log_probabilities[lookup_indices]
        log_probabilities[is_rare] = self._model.log_probabilities(
            words.distinct.filter(is_rare)
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, values[words.codes], len(rows)).astype(
                values.dtype
            )

        rare_positions = np.flatnonzero(is_rare[words.codes])
        row_word_keys, counts = np.unique(
            row_indices[rare_positions] * num_distinct + words.codes[rare_positions],
            return_counts=True,
        )
        rare_row_indices, rare_codes = np.divmod(row_word_keys, max(num_distinct, 1))
        rare_words = pa.StructArray.from_arrays(
            [words.distinct.take(rare_codes), counts], ["word", "times"]
        )
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_words": np.diff(words.bounds),
                "log_probability": sum_per_text(log_probabilities),
                "known": sum_per_text((~is_rare).astype(np.int64)),
                "log_counts": sum_per_text(self._log_counts[lookup_indices]),
                "rare": to_list_array(
                    rare_words,
                    np.searchsorted(rare_row_indices, np.arange(len(rows) + 1)),
                ),
            }
        )
