"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage and outlives any executor. Unlike a checkpoint it also tells the
planner its size, and is read by column.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import is_single_process
from salesmart.storage.files import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only single-process sessions default to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir(), "salesmart").path
    )
    return context.getCheckpointDir()


class Scratch:
    """A private folder for intermediate tables.

    It is deleted when its ``with`` block exits, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "salesmart")
        self.path = self._folder.path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame backed by those files."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that a lazy result can read it repeatedly without recomputing it."""
    return Scratch(df.sparkSession).keep(df)
