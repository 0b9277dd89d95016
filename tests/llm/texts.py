"""Synthetic test data and plain Python reference implementations of the operators."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tricorne.llm.vocabularies import BYTE_LEVEL_TOKENIZER, read_vocabulary

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "a",
    "It's  John's,\r\nisn't it?!  \n\n  Yes.",
    "naïve café   　x \u0085 ÉTÉ, été. 東京 🙂\x00\x1c end ",
    "<|endoftext|> x<|endoftext|>, <|endoftext|>\ny",
    "z" * 5000,
]


def table(spark, rows, schema=DOCS_SCHEMA, clashing=()):
    """Create a DataFrame with three partitions, adding a column for each name in `clashing` to test name conflicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in clashing)
    )


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ne su ra ti po an el"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, *syllables: str) -> str:
    return " ".join(words(rng, count, *syllables))


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def edit_matrix_last_row(pattern, text, free_start=False) -> list[int]:
    """Return the last row of the Levenshtein distance matrix."""
    row = [0 if free_start else column for column in range(len(text) + 1)]
    for pattern_symbol in pattern:
        previous_row, row = row, [row[0] + 1]
        for column, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[column] + (pattern_symbol != text_symbol),
                    previous_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@cache
def tokenizer(name: str = BYTE_LEVEL_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary(name).decode())


def encode_document(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
