"""Read tokenizer files on the driver and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tricorne.llm.kernels.encoder import TokenEncoder
from tricorne.llm.tasks import PerWorker

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SCORED_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def read_vocabulary(path: str) -> bytes:
    """Return the contents of a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def broadcast_encoder(
    spark: SparkSession, tokenizer: str, plain_specials: bool = False
) -> PerWorker[TokenEncoder]:
    return PerWorker(
        spark, TokenEncoder, read_vocabulary(tokenizer).decode(), plain_specials
    )
