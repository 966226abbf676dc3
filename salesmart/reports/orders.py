"""Order-level reports: value percentiles, payment mix and audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.domain import CANCELLED, COMPLETED, RETURNED
from salesmart.functions.channels import channel_name
from salesmart.functions.money import ratio, sum_columns, total
from salesmart.operators.joins import lookup
from salesmart.operators.quantiles import compute_distribution, percentile
from salesmart.operators.sampling import stratified_sample
from salesmart.plans.current import current_orders
from salesmart.plans.mart import LandedMart, Mart
from salesmart.sources.landing import Sources, landed_table
from salesmart.sources.layouts import ORDER_ITEMS, ORDERS
from salesmart.storage.store import Snapshot, Store, Table

SAMPLED_ORDERS = Table(
    "sampled_orders",
    {
        **landed_table(ORDERS).columns,
        "channel_name": "string",
        "stratum_size": "bigint",
        "weight": "double",
    },
)
SAMPLED_ITEMS = Table("sampled_order_items", landed_table(ORDER_ITEMS).columns)


def value_percentiles(mart: Mart) -> DataFrame:
    """Compute the mean and exact percentiles of completed order value per year and channel."""
    group_keys = ["year", "channel_id"]
    orders = mart.completed().orders().withColumn("year", F.year("order_date"))
    histogram = compute_distribution(
        orders, "net_revenue", group_keys, *sum_columns("sale_rows")
    )
    order_count = F.sum("rows")
    return histogram.groupBy("year", channel_name()).agg(
        order_count.alias("total_orders"),
        ratio(F.sum(F.col("net_revenue") * F.col("rows")), order_count).alias(
            "mean_value"
        ),
        ratio(F.sum("sale_rows"), order_count).alias("mean_lines"),
        *(
            percentile("net_revenue", percent).alias(f"p{percent}")
            for percent in (50, 90, 99)
        ),
    )


def payment_mix(mart: LandedMart) -> DataFrame:
    """Summarize orders with sales and their status shares per payment method and channel."""
    status = F.col("status")
    status_shares = (
        F.avg((status == name).cast("int")).alias(f"{name}_share")
        for name in (RETURNED, CANCELLED)
    )
    orders = mart.orders("payment_method")
    return orders.groupBy("payment_method", channel_name()).agg(
        F.count("*").alias("total_orders"),
        total("net_revenue", where=status == COMPLETED).alias("completed_net"),
        *status_shares,
    )


def draw_audit_sample(
    store: Store, sources: Sources, one_in_n: int = 50, seed: int = 0
) -> None:
    """Store a deterministic order sample, stratified by channel and status, with all its items."""
    orders = current_orders(sources.orders).withColumn("channel_name", channel_name())
    sample = stratified_sample(
        orders, "order_id", ["channel_name", "status"], one_in_n, seed
    )
    with store.update() as transaction:
        transaction.replace(SAMPLED_ORDERS, sample)
        sampled_ids = transaction.read(SAMPLED_ORDERS).select("order_id")
        transaction.replace(
            SAMPLED_ITEMS, lookup(sources.order_items, sampled_ids, "order_id")
        )


def audit_sample_listing(snapshot: Snapshot) -> DataFrame:
    """List each sampled order with its stratum, item count and sampling weight."""
    item_counts = snapshot.read(SAMPLED_ITEMS).groupBy("order_id").count()
    return (
        snapshot.read(SAMPLED_ORDERS)
        .join(item_counts, "order_id", "left")
        .selectExpr(
            "order_id",
            "channel_name",
            "status",
            "stratum_size as stratum_orders",
            "coalesce(count, 0) as item_rows",
            "weight",
        )
    )
