"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    create_map,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from tricorne.llm.kernels.ragged import DictionaryEncodedWords, to_list_array
from tricorne.llm.model_files import load_model, save_model
from tricorne.llm.tasks import PerWorker, sliced_udf, to_valid_text

UNDETERMINED = "und"
MAX_LANGUAGES = 500
DEFAULT_MIN_MARGIN = 0.02

_PREDICTION_COLUMN_TYPES = {
    "lang_pred": "STRING",
    "score": "DOUBLE",
    "rejected": "BOOLEAN",
}
_WORD = r"[\p{L}\p{M}]+"
_NOT_WORD = r"[^\p{L}\p{M}]+"
_LETTER = r"\p{L}"
# Compress in windows of this many bytes. In a long text, back-references to the text itself outweigh any dictionary.
_WINDOW_BYTES = 2048
# Without compressible padding, a short window would be stored uncompressed regardless of the dictionary.
_TAIL_PADDING = bytes(64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one zstandard raw-content dictionary per language, by descending training text count."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        sample_docs: int = 1000,
        dictionary_bytes: int = 1 << 16,
    ) -> Self:
        """Train on a hash-based sample of at most ``sample_docs`` distinct texts per language.

        Each dictionary holds the words with the highest document frequency in the sample. The most frequent come last,
        where back-references are cheapest. Rows with a null label or no letters are ignored. Raises ``ValueError`` if
        there are more than ``MAX_LANGUAGES`` labels.
        """
        labelled_df = docs.select(
            col(label).cast("string").alias("lang"), to_valid_text(text).alias("text")
        )
        labelled_df = labelled_df.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        labelled_df = labelled_df.withColumn(
            "draw", pmod(xxhash64("text"), lit(2**53)) / 2**53
        )
        doc_counts = dict(
            labelled_df.groupBy("lang")
            .agg(approx_count_distinct("draw"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"column {label} holds more than {MAX_LANGUAGES} languages"
            )
        if not doc_counts:
            return cls({})

        words = explode(
            array_distinct(regexp_extract_all(lower("text"), lit(_WORD), 0))
        ).alias("word")
        frequency_window = Window.partitionBy("lang").orderBy(
            desc("count"), length("word"), "word"
        )
        word_lists_df = (
            _sample_per_language(labelled_df, doc_counts, sample_docs)
            .select("lang", words)
            .groupBy("lang", "word")
            .count()
            .withColumn("end", F.sum(octet_length("word") + 1).over(frequency_window))
            .filter(col("end") < dictionary_bytes)
            .groupBy("lang")
            .agg(
                expr(
                    "array_join(sort_array(collect_list(struct(end, word)), false).word, ' ')"
                )
            )
        )
        words_by_lang = dict(word_lists_df.collect())
        sorted_langs = sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
        return cls(
            {lang: f" {words_by_lang.get(lang, '')} ".encode() for lang in sorted_langs}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        dictionaries, _ = load_model(spark, path, cls)
        return cls({lang: words.encode() for lang, words in dictionaries.items()})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the dictionaries to a new folder."""
        save_model(
            spark,
            path,
            type(self),
            {lang: words.decode() for lang, words in self.dictionaries.items()},
        )

    def identify(
        self,
        docs: DataFrame,
        text: str = "text",
        min_margin: float = DEFAULT_MIN_MARGIN,
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` to each row, in one pass without a shuffle.

        Each text is lowercased, stripped of digits and punctuation, and compressed in full. ``lang_pred`` is the
        language with the smallest compressed size; ties go to the one with more training texts. ``score`` is the
        margin: the fraction of bytes saved relative to the runner-up, or to no dictionary if there is only one
        language. A text is ``rejected`` if its margin is below ``min_margin``, for example when it is very short, mixes
        languages evenly or is in an unknown language.

        A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if the
        model is empty. Rows are classified independently.
        """
        prediction = self._verdict(docs, text, min_margin)
        return docs.withColumns(
            {name: prediction[name] for name in _PREDICTION_COLUMN_TYPES}
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        text: str = "text",
        min_margin: float = DEFAULT_MIN_MARGIN,
    ) -> DataFrame:
        """Filter out the rows that ``identify`` rejects, leaving the schema unchanged."""
        return docs.filter(~self._verdict(docs, text, min_margin)["rejected"])

    def _verdict(self, docs: DataFrame, text: str, min_margin: float) -> Column:
        classifier = PerWorker(
            docs.sparkSession, _CompressionClassifier, self.dictionaries
        )

        def predict_language(texts: pa.Array) -> pa.Array:
            languages, margins = classifier.get().judge(texts)
            rejected = (margins < min_margin) | (languages == UNDETERMINED)
            return pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), margins, rejected],
                list(_PREDICTION_COLUMN_TYPES),
            )

        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in _PREDICTION_COLUMN_TYPES.items()
        )
        return sliced_udf(predict_language, schema)(to_valid_text(text))


def _sample_per_language(
    labelled_df: DataFrame, doc_counts: dict[str, int], size: int
) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest ``draw`` per language, shuffling only about twice as many."""
    fractions = create_map(
        *(
            lit(item)
            for lang, count in doc_counts.items()
            for item in (lang, (2 * size + 50) / count)
        )
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    prefiltered_df = labelled_df.filter(col("draw") < fractions[col("lang")]).distinct()
    return prefiltered_df.withColumn("place", row_number).filter(col("place") <= size)


class _CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self._languages = np.array([*dictionaries, UNDETERMINED], object)
        self._compressors = [_compressor(words) for words in dictionaries.values()]
        self._plain = _compressor(b" ")

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its margin for each text."""
        if not self._compressors:
            return np.repeat(self._languages, len(texts)), np.zeros(len(texts))
        words = DictionaryEncodedWords.split(pc.utf8_lower(texts)).split_at(_NOT_WORD)
        joined = pc.binary_join(
            to_list_array(
                words.distinct.cast(pa.binary()).take(words.codes), words.bounds
            ),
            b" ",
        )
        normalized_texts = [b" %b " % text for text in joined.to_pylist()]
        sizes = np.array(
            [
                _compressed_sizes(compressor, normalized_texts)
                for compressor in self._compressors
            ]
        )
        runner_up = (
            np.sort(sizes, axis=0)[1]
            if len(sizes) > 1
            else _compressed_sizes(self._plain, normalized_texts)
        )
        margins = np.clip(
            (runner_up - sizes.min(axis=0)) / np.maximum(runner_up, 1), 0, 1
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        return (
            self._languages[np.where(has_letter, sizes.argmin(axis=0), -1)],
            margins * has_letter,
        )


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    # Short words distinguish languages, and the fast compression levels miss matches that short.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=4,
        hash_log=16,
        chain_log=16,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        words, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, texts: list[bytes]
) -> np.ndarray:
    overhead = len(compressor.compress(_TAIL_PADDING))

    def compressed_size(text: bytes) -> int:
        windows = (
            text[start : start + _WINDOW_BYTES]
            for start in range(0, len(text), _WINDOW_BYTES)
        )
        return sum(
            len(compressor.compress(window + _TAIL_PADDING)) - overhead
            for window in windows
        )

    return np.array([compressed_size(text) for text in texts])
