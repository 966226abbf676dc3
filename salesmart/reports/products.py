"""Reports on products, categories and suppliers.

The catalogue is unbounded and may be skewed towards one category, so no window partition here holds
all the products of a category or of the catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.domain import COMPLETED, RETURNED, STATUSES
from salesmart.functions.calendar import year_and_month
from salesmart.functions.money import TOTAL_AMOUNT, percent, ratio, sum_columns, total
from salesmart.operators.frames import explode_rows
from salesmart.operators.joins import lookup
from salesmart.operators.ordered import running_totals
from salesmart.operators.winners import top_per_group
from salesmart.plans.mart import Mart
from salesmart.storage.scratch import materialize
from salesmart.warehouse.history import join_as_of_order_date

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold exceeds
# the combined share of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}


def top_products_by_category(mart: Mart, count: int = 3) -> DataFrame:
    """Return the top products per category and month, with their share of its completed revenue."""
    group_keys = ["year", "month", "category"]
    product_sales = mart.completed().product_totals(
        "category", per=year_and_month("order_date")
    )
    # The second grouping set adds the category subtotal as a row with a null product_id.
    totals = product_sales.groupingSets(
        [[*group_keys, "product_id"], group_keys], *group_keys, "product_id"
    ).agg(F.sum("quantity").alias("units_sold"), *sum_columns("net_revenue"))
    top_rows = top_per_group(
        totals.withColumn("is_total", F.isnull("product_id")),
        [*group_keys, "is_total"],
        [F.desc("net_revenue"), "product_id"],
        count,
        rank="product_rank",
    )
    subtotal = F.max(F.when(F.col("is_total"), F.col("net_revenue"))).over(
        Window.partitionBy(*group_keys)
    )
    return (
        top_rows.withColumn("share_pct", percent("net_revenue", subtotal))
        .filter("not is_total")
        .select(
            *group_keys,
            "product_rank",
            "product_id",
            "units_sold",
            "net_revenue",
            "share_pct",
        )
    )


def abc_classes(mart: Mart) -> DataFrame:
    """Rank and classify all products by completed revenue; only positive revenue gets a rank."""
    product_sales = (
        mart.completed()
        .uncosted_sales()
        .groupBy("product_id")
        .agg(*sum_columns("net_revenue"))
    )
    net_revenue = F.coalesce("net_revenue", F.lit(0)).cast(TOTAL_AMOUNT)
    catalogue = (
        mart.products()
        .join(product_sales, "product_id", "left")
        .select(
            "product_id",
            net_revenue.alias("net_revenue"),
            F.greatest(net_revenue, F.lit(0)).alias("earned"),
            F.lit(1).alias("products"),
        )
    )
    ranked = running_totals(
        catalogue, ["earned", "products"], [F.desc("earned"), "product_id"]
    )
    has_revenue = F.col("earned") > 0
    preceding_revenue = F.col("earned_before")
    total_revenue = F.col("earned_overall")
    abc_class = F.when(~has_revenue, "none")
    for name, threshold in ABC_LIMITS.items():
        abc_class = abc_class.when(
            preceding_revenue * 100 < total_revenue * threshold, name
        )
    return ranked.select(
        "product_id",
        "net_revenue",
        F.when(has_revenue, F.col("products_before") + 1).alias("revenue_rank"),
        F.when(
            has_revenue, ratio(preceding_revenue + F.col("earned"), total_revenue)
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def return_rates(mart: Mart) -> DataFrame:
    """Count each product's orders by status and compute product and category return rates."""
    status = F.col("status")
    orders = (
        mart.sales("category")
        .filter(status.isin(*STATUSES))
        .groupBy("product_id", "category", "order_id", "status")
        .agg(*sum_columns("net_revenue"))
    )
    products = materialize(
        orders.groupBy("product_id", "category").agg(
            *(F.count_if(status == name).alias(f"{name}_orders") for name in STATUSES),
            total("net_revenue", where=status == RETURNED).alias("returned_net"),
        )
    )
    return_rate = ratio(
        "returned_orders", F.col("completed_orders") + F.col("returned_orders")
    )
    category_rates = (
        products.groupBy("category")
        .agg(*sum_columns("completed_orders", "returned_orders"))
        .select("category", return_rate.alias("category_return_rate"))
    )
    return lookup(
        products.withColumn("return_rate", return_rate), category_rates, "category"
    )


def discount_levels(mart: Mart) -> DataFrame:
    """Compute each discount level's cost, margin and uplift per category, over completed sales."""
    sales = mart.completed().sales("category")
    discount_stats = sales.groupBy("category", "discount").agg(
        F.count("*").alias("sale_rows"),
        F.avg("quantity").alias("units_per_line"),
        (F.sum("gross_revenue") - F.sum("net_revenue")).alias("discount_given"),
        *sum_columns("net_revenue", "gross_margin"),
        F.count_if(F.col("gross_margin") < 0).alias("loss_rows"),
    )
    # Discounts have four digits of precision, which bounds the size of each window partition.
    full_price_units = F.max(F.when(F.col("discount") == 0, F.col("units_per_line")))
    uplift = ratio(
        "units_per_line", full_price_units.over(Window.partitionBy("category"))
    )
    return discount_stats.withColumn("units_uplift", uplift)


def supplier_ranking(mart: Mart) -> DataFrame:
    """Rank suppliers per year by completed margin and total their returns. Ties share a rank."""
    is_completed = F.col("status") == COMPLETED
    sales = mart.sales("supplier").filter(F.col("status").isin(COMPLETED, RETURNED))
    suppliers = materialize(
        sales.groupBy(F.year("order_date").alias("year"), "supplier").agg(
            F.count_distinct(F.when(is_completed, F.col("product_id"))).alias(
                "products_sold"
            ),
            F.count_distinct(F.when(is_completed, F.col("order_id"))).alias(
                "total_orders"
            ),
            total("net_revenue", where=is_completed).alias("net_revenue"),
            total("gross_margin", where=is_completed).alias("gross_margin"),
            total("net_revenue", where=~is_completed).alias("returned_net"),
        )
    )
    margins = suppliers.groupBy("year", "gross_margin").agg(
        F.count("*").alias("suppliers")
    )
    ranks = running_totals(
        margins, ["suppliers"], [F.desc("gross_margin")], ["year"]
    ).selectExpr("year", "gross_margin", "suppliers_before + 1 as margin_rank")
    return lookup(suppliers, ranks, "year", "gross_margin")


def revenue_bridge(mart: Mart) -> DataFrame:
    """Decompose each category's year-over-year change in completed revenue.

    For a product with positive units in both years, the change in units at the prior-year price is
    the volume effect and the remainder is the price effect. Other products form the range effect.
    """
    year_keys = [F.year("order_date").alias("sold_in")]
    yearly_totals = mart.completed().product_totals("category", per=year_keys)
    sale_year = F.col("sold_in")
    units = F.col("quantity")
    net = F.col("net_revenue")
    # Emit each year's totals twice: for that year, and as the baseline for the next.
    comparison_rows = [
        {
            "year": sale_year,
            "units": units,
            "net": net,
            "old_units": None,
            "old_net": None,
        },
        {
            "year": sale_year + 1,
            "units": None,
            "net": None,
            "old_units": units,
            "old_net": net,
        },
    ]
    products = (
        yearly_totals.select("product_id", "category", explode_rows(comparison_rows))
        .groupBy("year", "category", "product_id")
        .agg(*sum_columns("units", "net", "old_units", "old_net"))
    )
    sold_in_both_years = F.expr("(units > 0 and old_units > 0) is true")
    net_change = F.expr("coalesce(net, 0) - coalesce(old_net, 0)")
    volume_effect = (F.col("units") - F.col("old_units")) * ratio(
        "old_net", "old_units"
    )
    categories = products.groupBy("year", "category").agg(
        total(net_change).alias("net_change"),
        F.sum(F.when(sold_in_both_years, volume_effect).otherwise(0.0)).alias(
            "volume_effect"
        ),
        total(net_change, where=sold_in_both_years).alias("steady_change"),
        F.count("net").alias("sold_now"),
        F.count("old_net").alias("sold_before"),
    )

    def has_sales(count_column: str) -> Column:
        return F.sum(count_column).over(Window.partitionBy("year")) > 0

    flagged = categories.withColumn(
        "comparable", has_sales("sold_now") & has_sales("sold_before")
    )
    return flagged.filter("comparable").selectExpr(
        "year",
        "category",
        "net_change",
        "volume_effect",
        "double(steady_change) - volume_effect as price_effect",
        "net_change - steady_change as range_effect",
    )


def recosted_margins(mart: Mart, product_history: DataFrame) -> DataFrame:
    """Compute completed margin per year and category at current and at order-date unit cost."""
    sales = mart.completed().sales("category")
    daily = sales.groupBy("product_id", "category", "unit_cost", "order_date").agg(
        F.count("*").alias("sale_rows"), *sum_columns("quantity", "net_revenue")
    )

    def compute_margin(cost_column: str) -> Column:
        return total("net_revenue") - total(F.col("quantity") * F.col(cost_column))

    recosted_rows = F.expr("if(historic_cost != unit_cost, sale_rows, 0)")
    cost_history = product_history.filter("unit_cost is not null")
    return (
        join_as_of_order_date(
            daily, cost_history, "product_id", "unit_cost", "historic_cost"
        )
        .groupBy(F.year("order_date").alias("year"), "category")
        .agg(
            total("net_revenue").alias("net_revenue"),
            compute_margin("unit_cost").alias("current_margin"),
            compute_margin("historic_cost").alias("historic_margin"),
            F.sum(recosted_rows).alias("recosted_rows"),
        )
    )
