"""Data mining jobs. ``data_dir`` is the landing directory or a warehouse loaded from CSV."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.mining import baskets
from salesmart.mining.accounts import group_accounts
from salesmart.sources.csv_records import open_sources


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling."""
    return baskets.compute_pair_affinity(
        baskets.build_basket_members(open_sources(spark, data_dir))
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product sets of any size that are frequently bought together, for bundling."""
    return baskets.find_frequent_product_sets(
        baskets.build_basket_members(open_sources(spark, data_dir))
    )


def product_basket_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph to identify anchor products."""
    return baskets.compute_product_centrality(
        baskets.build_basket_members(open_sources(spark, data_dir))
    )


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked transitively by shared email addresses, to deduplicate customers."""
    return group_accounts(open_sources(spark, data_dir).customers)
