"""Load a tokenizer file and broadcast it to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_TOKENIZER_BYTES = 128 * 2**20


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file, raising ``ValueError`` if it is too large for every task to hold in memory."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return Path(path).read_text(encoding="utf-8")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON definition so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(read_tokenizer(path))
