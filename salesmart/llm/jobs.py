"""Jobs that each apply one corpus operator to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import find_contamination
from salesmart.llm.language import fit_languages
from salesmart.llm.line_dedup import delete_repeated_runs
from salesmart.llm.near_duplicates import near_duplicate_classes
from salesmart.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from salesmart.llm.piece_encoding import round_trip
from salesmart.llm.sharding import ShardMap, record_size, with_positions
from salesmart.llm.similar_texts import SimilarityConfig
from salesmart.llm.tables import resolve_model_path, read_table
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.top_k import top_k
from salesmart.llm.toxicity import fit_toxicity
from salesmart.storage.scratch import materialize
from salesmart.storage.store import Store


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC32 of ``doc_id``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels.

    The remaining third is flagged ``held_out`` for evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return hashes of its token ids and decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return round_trip(
        read_table(spark, data_dir, "documents"), resolve_model_path(model)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages with a model trained on three quarters of the corpus.

    The remaining quarter is flagged ``held_out`` for evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    scored = fit_languages(docs.filter(~held_out)).identify(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data (PII) in every document.

    The counts and ``base_sha256`` cover the four core kinds, and ``spans`` lists all kinds.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign every document to a class of exact and near duplicates."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Count the tokens in every document using a unigram vocabulary."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), resolve_model_path(model)
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Assign every document to a shard, balancing the shards by size in bytes.

    ``slot`` is the document's position in its shard. The virtual slot map is stored in
    ``output_dir``, and rerunning the job with the same directory rebalances it. ``law`` records
    that assignment is byte-based, so ``grown_shard``, a document's shard after scaling out, is not
    known in advance.
    """
    records = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            record_size().alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        )
    )
    shard_map = ShardMap(Store(spark, output_dir))
    version = shard_map.rebalance(records, shards)
    return with_positions(shard_map.assign(records, version)).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain a benchmark item, verbatim or with numbers and names changed."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def line_run_dedup(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = 2,
    min_chars: int = 50,
    min_copies: int = 10,
) -> DataFrame:
    """Return every document after removing runs of lines that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_runs(docs, min_lines, min_chars, min_copies)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Run an exact top-k search over all embeddings for each id divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)
