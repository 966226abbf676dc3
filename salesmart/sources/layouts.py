"""Explicit schemas for the four sources. No reader in the library uses schema inference."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FieldFormat:
    """A field's SQL type and the regex that its raw text must fully match."""

    sql_type: str
    pattern: str | None = None


# Numbers may have leading and trailing spaces; dates may not.
TEXT = FieldFormat("string")
ID = FieldFormat("bigint", r" *[0-9]{1,18} *")
QUANTITY = FieldFormat("int", r" *-?[0-9]{1,9} *")
PRICE = FieldFormat("decimal(12,2)", r" *-?[0-9]{1,10}(\.[0-9]{1,2})? *")
COST = FieldFormat("decimal(18,4)", r" *-?[0-9]{1,10}(\.[0-9]{1,4})? *")
FRACTION = FieldFormat("decimal(4,2)", r" *-?[0-9]{1,2}(\.[0-9]{1,2})? *")
DATE = FieldFormat("date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")


@dataclass(frozen=True)
class Field:
    """A field in a source schema.

    An empty CSV field is read as ``default``. A record is rejected if a ``required`` field still
    has no valid value; any other field that cannot be cast becomes null. A ``dispensable`` field is
    not used by the warehouse, so files may omit it.
    """

    name: str
    format: FieldFormat
    required: bool = False
    default: str | None = None
    dispensable: bool = False


@dataclass(frozen=True)
class SourceLayout:
    """A source's fields in file order. The first field is the source's natural key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> dict[str, str]:
        return {field.name: field.format.sql_type for field in self.fields}

    @property
    def needed(self) -> list[str]:
        return [field.name for field in self.fields if not field.dispensable]

    @property
    def header(self) -> str:
        return ",".join(self.columns)


CUSTOMERS = SourceLayout(
    "customers",
    (
        Field("customer_id", ID, required=True),
        Field("first_name", TEXT, default=""),
        Field("last_name", TEXT, default=""),
        Field("email", TEXT),
        Field("city", TEXT),
        Field("segment", TEXT),
        Field("registered_at", DATE, dispensable=True),
    ),
)
PRODUCTS = SourceLayout(
    "products",
    (
        Field("product_id", ID, required=True),
        Field("product_name", TEXT, default=""),
        Field("category", TEXT, default=""),
        Field("unit_price", PRICE, dispensable=True),
        Field("unit_cost", COST, required=True),
        Field("supplier", TEXT),
    ),
)
ORDERS = SourceLayout(
    "orders",
    (
        Field("order_id", ID, required=True),
        Field("customer_id", ID, required=True),
        Field("order_date", DATE, required=True),
        Field("status", TEXT, default=""),
        Field("channel", TEXT),
        Field("payment_method", TEXT, dispensable=True),
        Field("order_total", PRICE, dispensable=True),
    ),
)
ORDER_ITEMS = SourceLayout(
    "order_items",
    (
        Field("order_item_id", ID, required=True),
        Field("order_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("quantity", QUANTITY, required=True),
        Field("unit_price", PRICE, required=True),
        Field("discount", FRACTION, required=True, default="0"),
        Field("subtotal", PRICE, dispensable=True),
    ),
)
LAYOUTS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
