"""Warehouse table definitions, including constraints for the five star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from salesmart.domain import CHANNEL_TYPES, SEGMENTS
from salesmart.functions.money import LINE_AMOUNT, LINE_DISCOUNT, LINE_MEASURES
from salesmart.sources import layouts
from salesmart.sources.landing import STATUS_CHANGES, landed_table
from salesmart.storage.ranges import range_partitioned_table
from salesmart.storage.store import Table

# The source row number and fact partition key are needed by later loads but are not in the model.
_BOOKKEEPING_COLUMNS = ("row_no", "month_id")


@dataclass(frozen=True, kw_only=True)
class StarTable(Table):
    """A table with constraints. Each foreign key has the same name as its parent's key column."""

    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: tuple["StarTable", ...] = ()

    @property
    def model_columns(self) -> list[str]:
        return [name for name in self.columns if name not in _BOOKKEEPING_COLUMNS]

    @property
    def required(self) -> list[str]:
        return [name for name in self.model_columns if name not in self.optional]


DIM_DATE = StarTable(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "week_of_year": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
    key="date_id",
)
DIM_CUSTOMER = StarTable(
    "dim_customer",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "full_name": "string",
        "email": "string",
        "city": "string",
        "segment": "string",
        "row_no": "bigint",
    },
    key="customer_id",
    sort_by="customer_id",
    optional=("email", "city", "segment"),
    allowed={"segment": SEGMENTS},
)
DIM_PRODUCT = StarTable(
    "dim_product",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_cost": layouts.COST.sql_type,
        "supplier": "string",
        "row_no": "bigint",
    },
    key="product_id",
    sort_by="product_id",
    optional=("supplier",),
)
DIM_CHANNEL = StarTable(
    "dim_channel",
    {"channel_id": "int", "channel_name": "string", "channel_type": "string"},
    key="channel_id",
    optional=("channel_type",),
    unique=("channel_name",),
    allowed={"channel_type": CHANNEL_TYPES},
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_CHANNEL)

FACT_SALES = StarTable(
    "fact_sales",
    {
        "sale_id": "bigint",
        "order_id": "bigint",
        "order_item_id": "bigint",
        "date_id": "int",
        "customer_id": "bigint",
        "product_id": "bigint",
        "channel_id": "int",
        "quantity": "int",
        "unit_price": layouts.PRICE.sql_type,
        "unit_cost": layouts.COST.sql_type,
        "discount": layouts.FRACTION.sql_type,
        "gross_revenue": LINE_AMOUNT,
        "net_revenue": LINE_AMOUNT,
        "cogs": LINE_AMOUNT,
        "gross_margin": LINE_AMOUNT,
        "status": "string",
        "row_no": "bigint",
        "month_id": "int",
    },
    partition_by="month_id",
    generated={"discount": LINE_DISCOUNT, **LINE_MEASURES},
    key="sale_id",
    # Parquet v2 uses delta encoding, which stores increasing ids compactly.
    write_options={"compression": "zstd", "parquet.writer.version": "v2"},
    parents=DIMENSIONS,
)

# In dependency order: parent tables first.
STAR_TABLES = (*DIMENSIONS, FACT_SALES)


def _quarantine_table(
    name: str, layout: layouts.SourceLayout, key: str = "row_no"
) -> Table:
    """Define a table of rejected source rows with a rejection reason column."""
    return Table(name, {**landed_table(layout).columns, "reason": "string"}, key=key)


REJECTED_CUSTOMERS = _quarantine_table(
    "refused_customers", layouts.CUSTOMERS, "customer_id"
)
REJECTED_CUSTOMER_UPDATES = _quarantine_table(
    "refused_customer_updates", layouts.CUSTOMERS
)
REJECTED_PRODUCTS = _quarantine_table(
    "refused_products", layouts.PRODUCTS, "product_id"
)
REJECTED_ITEMS = _quarantine_table("refused_items", layouts.ORDER_ITEMS)

# Used to validate items. Each delivery appends its orders; an order's highest row_no is current.
ORDER_HEADERS = range_partitioned_table(
    "order_headers",
    {
        "order_id": "bigint",
        "row_no": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "channel_id": "int",
        "status": "string",
    },
)

# Latest status event per order across all merges, so late-arriving older events are ignored.
LATEST_STATUS_CHANGES = Table(
    "newest_status_changes", STATUS_CHANGES.columns, sort_by="order_id"
)
UNMATCHED_CHANGES = Table("unmatched_status_changes", STATUS_CHANGES.columns)

LOAD_AUDIT = Table(
    "load_audit", {"stage": "string", "table_name": "string", "row_count": "bigint"}
)
