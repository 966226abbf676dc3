"""Group near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Two texts are linked if their signatures share a band and their probability Jaccard similarity
meets the threshold. A class is a connected component of these links. Buckets are not capped, so no
link is lost, and the pairs in a bucket are never materialized:

1. Deduplicate identical texts.
2. Verify each text against the most central text in each of its buckets. This resolves most
   buckets in time linear in their size.
3. In buckets that still contain multiple classes, prune texts with too few cross-class shingles,
   since only those shingles can link a text to another class.
4. Compare the remaining candidates in bounded-size tiles, emitting only links between classes.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import flat_map_texts, map_texts, sanitized_text
from salesmart.llm.documents import select_keyed_text, pack_rows, join_on_doc
from salesmart.llm.probminhash import similarity_bound
from salesmart.llm.similar_texts import BYTES_PER_MINHASH, SimilarityConfig
from salesmart.operators.components import component_roots
from salesmart.operators.joins import lookup
from salesmart.storage.scratch import Scratch, materialize

# Target number of shingles on each side of a tile, including a fixed overhead per text.
TILE_SHINGLES = 1 << 19
_SHINGLES_PER_TEXT = 256
_TILE_KEYS = ("bucket", "seeker_block", "partner_block")


def _find_shared_buckets(unique_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row per text and shared bucket; ``company`` sums the text's shared bucket sizes."""
    length = config.band_size * BYTES_PER_MINHASH
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * length + 1, F.lit(length))
    )
    bucketed = (
        unique_docs.filter(F.isnotnull("signature"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1))))
        .select("doc", "band", bucket.alias("bucket"))
    )
    shared = lookup(
        bucketed, bucketed.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc"))
    return shared.withColumn("company", total_bucket_size).drop("count")


def _link_to_centres(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.expr("max(struct(company, doc)).doc as centre")
    )
    pairs = (
        lookup(members, centres, "bucket")
        .filter("doc != centre")
        .select("doc", "centre")
    )
    with_doc_text = lookup(pairs.distinct(), texts, "doc")
    with_both_texts = lookup(
        with_doc_text, texts.toDF("centre", "central_text"), "centre"
    )
    return with_both_texts.mapInArrow(config.verify, pairs.schema.toNullable())


def _filter_mixed_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-class buckets with their ``root`` and its hash, ``label``."""
    labelled = lookup(members, roots, "doc", how="left").selectExpr(
        "doc",
        "band",
        "bucket",
        "nvl(root, doc) as root",
        "xxhash64(nvl(root, doc)) as label",
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        F.expr("min(label) != max(label) as mixed")
    )
    return lookup(labelled, bucket_flags.filter("mixed"), "bucket", how="left_semi")


def _compute_overlap_bounds(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count and weight, and upper bounds on its cross-class overlap."""
    shingles = flat_map_texts(
        texts, config.list_shingles, "shingle long, weight double", ["doc", "label"]
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(label) != max(label) as crosses")
    )
    return (
        lookup(
            shingles.drop("label"),
            shingle_flags.filter("crosses"),
            "shingle",
            how="left",
        )
        .groupBy("doc")
        .agg(
            F.count("*").alias("shingles"),
            F.sum("weight").alias("weight"),
            F.count("crosses").alias("crossing"),
            F.expr("sum(weight) filter (where crosses) / sum(weight) as share"),
        )
        .filter(F.col("share") >= config.least)
    )


def _prune_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep members that could meet the threshold against a best-case partner in their bucket.

    Every weight is at least 1, so a partner's shared weight is at most one per cross-class shingle
    plus the extra weight of all its repeated shingles.
    """
    stats = members.groupBy("bucket").agg(
        F.expr("max(share) as best_share"),
        F.expr("min(weight) as lightest"),
        F.expr("max(1 - shingles / weight) as most_repeats"),
    )
    partner_share = F.expr("least(best_share, crossing / lightest + most_repeats)")
    bound = similarity_bound(F.col("share"), partner_share)
    return (
        lookup(members, stats, "bucket")
        .filter(bound >= config.least)
        .select(*members.columns)
    )


def _link_within_tiles(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare members outside each bucket's largest class against all members of that bucket."""

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / TILE_SHINGLES)

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block = F.pmod(F.xxhash64("doc"), F.col(f"{block_col}s"))
        other_blocks = F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1))
        tiled = df.withColumn(block_col, block).withColumn(
            other_block_col, other_blocks
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        columns = [*_TILE_KEYS, "band", "root", "label", "signature", "text"]
        return (
            lookup(tiled, texts, "doc")
            .select(columns)
            .toDF(*columns)
            .groupBy(*_TILE_KEYS)
        )

    def link_tile(queries: pa.Table, partners: pa.Table) -> pa.Table:
        return config.link_classes(queries, partners)

    load = F.sum(F.col("shingles") + _SHINGLES_PER_TEXT).alias("load")
    tile_plans = (
        members.groupBy("bucket", "label")
        .agg(load)
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(load, label)).label as largest"),
            count_blocks(F.sum("load") - F.max("load")).alias("seeker_blocks"),
            count_blocks(F.sum("load")).alias("partner_blocks"),
        )
    )
    with_plan = materialize(
        lookup(members, tile_plans.filter("seeker_blocks > 0"), "bucket")
    )
    queries = group_by_tile(
        with_plan.filter("label != largest"), "seeker_block", "partner_block"
    )
    partners = group_by_tile(with_plan, "partner_block", "seeker_block")
    link_schema = members.selectExpr("root as one", "root as other").schema
    return queries.cogroup(partners).applyInArrow(link_tile, link_schema)


def _find_roots(
    docs: DataFrame, unique_docs: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Map each distinct text to ``root``, the first in its class. Roots themselves are omitted."""
    members = scratch.keep(_find_shared_buckets(unique_docs, config))
    member_keys = scratch.keep(members.select("doc").distinct())
    member_texts = join_on_doc(
        select_keyed_text(docs), member_keys, "left_semi"
    ).select("doc", sanitized_text())
    texts = scratch.keep(member_texts.distinct())
    roots = component_roots(_link_to_centres(members, texts, config)).toDF(
        "doc", "root"
    )

    unresolved = scratch.keep(_filter_mixed_buckets(members, roots))
    if unresolved.isEmpty():
        return roots
    labelled = scratch.keep(
        texts.join(unresolved.select("doc", "label").distinct(), "doc")
    )
    with_bounds = scratch.keep(
        unresolved.join(_compute_overlap_bounds(labelled, config), "doc")
    )
    candidates = scratch.keep(_prune_candidates(with_bounds, config))
    with_signatures = labelled.join(unique_docs, "doc").select(
        "doc", "signature", "text"
    )
    merged = component_roots(
        _link_within_tiles(candidates, with_signatures, config)
    ).toDF("root", "new_root")
    remapped = lookup(roots, merged, "root", how="left")
    return remapped.select("doc", F.coalesce("new_root", "root").alias("root")).union(
        merged
    )


def _assign_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``doc`` key and class ``root`` for every input row."""
    content_hash = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    fingerprinted = select_keyed_text(docs).withColumn("content", content_hash)
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.keep(
            map_texts(
                fingerprinted, config.sign, "signature binary", ["doc", "content"]
            )
        )
        min_exprs = (F.min(name).alias(name) for name in ("doc", "signature"))
        unique_docs = scratch.keep(signatures.groupBy("content").agg(*min_exprs))
        with_roots = unique_docs.join(
            _find_roots(docs, unique_docs, config, scratch), "doc", "left"
        )
        roots_by_content = with_roots.selectExpr("content", "nvl(root, doc) as root")
        classes = lookup(
            signatures.select("doc", "content"), roots_by_content, "content"
        )
        return materialize(classes.drop("content"))


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_first`` for every input row.

    ``class_id`` is the lowest ``doc_id`` in the class, nulls first, and ``is_first`` flags that
    document. Texts without words match only identical texts, and null text is treated as empty.
    Duplicate rows get the same result, and other columns are ignored.
    """
    classes = _assign_classes(docs, config)
    return classes.selectExpr(
        "doc.id as doc_id", "root.id as class_id", "doc = root as is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each class's first document unchanged, breaking ties on id and text arbitrarily."""
    row_counts = _assign_classes(docs, config).groupBy("doc", "root").count()
    duplicates = materialize(
        row_counts.filter("doc != root or count > 1").selectExpr(
            "doc", "doc = root as is_first"
        )
    )
    retained = join_on_doc(pack_rows(docs), duplicates, "left_anti")
    repeated_roots = duplicates.filter("is_first")
    if not repeated_roots.isEmpty():
        deduped = join_on_doc(
            pack_rows(docs), repeated_roots, "left_semi"
        ).dropDuplicates(["doc"])
        retained = retained.union(deduped)
    return retained.select("row.*")
