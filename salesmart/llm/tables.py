"""Job input helpers for reading Parquet tables and locating the tokenizer model."""

import os

from pyspark.sql import DataFrame, SparkSession

DEFAULT_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def resolve_model_path(path: str | None = None) -> str:
    """Return ``path``, falling back to the default SentencePiece model in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
