"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "root",
    "at",
    "runs",
    "score",
    "count",
    "bucket",
    "is_first",
    "a.b",
)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def with_task_failures(df: DataFrame) -> DataFrame:
    """Simulate executor loss by failing the first attempt of every task that reads ``df``."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(fail_after_last_batch, df.schema)


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return {row.doc_id: row[column] for row in df.collect()}


class TextGenerator:
    """Seeded generator of random text in which words rarely repeat."""

    def __init__(self, seed: int = 0, letters: str = "abcdefghijklmnopqrstuvwxyz"):
        self.random = random.Random(seed)
        self._letters = letters

    def word(self) -> str:
        return "".join(self.random.choices(self._letters, k=self.random.randint(5, 9)))

    def words(self, num_words: int) -> list[str]:
        return [self.word() for _ in range(num_words)]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` randomly chosen words replaced."""
        words = text.split()
        for i in self.random.sample(range(len(words)), num_edits):
            words[i] = self.word()
        return " ".join(words)
