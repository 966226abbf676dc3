"""Five-stage pipeline from raw documents to token IDs. Each stage reads the previous one's output.

A stage takes the session, the documents and the input table directory. All stages but the last
preserve the input columns, regardless of their names, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.language import fit_languages
from salesmart.llm.line_dedup import delete_repeated_runs
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.piece_encoding import round_trip
from salesmart.llm.tables import resolve_model_path, read_table
from salesmart.storage.scratch import Scratch

# Low enough to accept a document that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.4


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ID and text, and pack all columns into a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``lang``.

    Null texts and texts without letters are dropped, as are all rows if none has a ``lang``. A null
    ``lang`` is filled with the predicted language. Duplicate rows are kept or dropped together.
    """
    predictions = fit_languages(docs).identify(_wrap_rows(docs), keep=["row"])
    labelled_row = (
        F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")
    )
    return (
        predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select(labelled_row)
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is updated when the text changes. Null texts, already empty texts and duplicate rows
    pass through.
    """
    deduplicated = delete_repeated_runs(_wrap_rows(docs))
    is_unchanged = F.col("lines_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", n_chars)
    remaining = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return remaining.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any existing columns with those names.

    ``text`` is replaced with the decoded tokens, which is what a model will see. A null text yields
    no tokens and becomes an empty string.
    """
    encoded = round_trip(
        docs.select("text", F.struct("*").dropFields("text").alias("row")),
        resolve_model_path(),
        ["row"],
    )
    row = (
        F.col("row")
        .withField("text", F.col("decoded"))
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
    )
    return encoded.select(row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet for the next to read.

    Each result is stored in the session's checkpoint directory until the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
