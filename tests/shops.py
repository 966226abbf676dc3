"""Small shop datasets for tests. All names, addresses and malformed records are synthetic."""

import csv
import io
import os
import random
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.sources.landing import (
    CSV_RECORDS,
    STATUS_CHANGES,
    landed_path,
    landed_table,
)
from salesmart.sources.layouts import (
    CUSTOMERS,
    LAYOUTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SourceLayout,
)
from salesmart.storage.store import Table

LANDED_TABLES = (*map(landed_table, LAYOUTS), STATUS_CHANGES, CSV_RECORDS)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def write_landed_file(data_dir: str | Path, table: Table, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a landed table, with a later mtime than its existing files.

    Values may be given as strings and are cast to the table's schema.
    """
    rows = list(rows)
    columns = {}
    for name, data_type in table.columns.items():
        string_values = [
            None if row.get(name) is None else str(row[name]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(
            _ARROW_TYPES[data_type]
        )
    table_dir = Path(landed_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:03d}.parquet"
    pq.write_table(pa.table(columns), path)
    landed_at = datetime(2025, 1, 1).timestamp() + 60 * part_number
    os.utime(path, (landed_at, landed_at))


class Shop:
    """Build source rows in arrival order, using valid defaults for omitted fields."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self._row_numbers = count(2**40, 7)

    def of(self, layout: SourceLayout) -> list[dict]:
        return self.rows[landed_table(layout).name]

    def _add(self, layout: SourceLayout, values: tuple, overrides: dict) -> dict:
        row = dict(zip(layout.columns, values, strict=False))
        row |= {
            "row_no": next(self._row_numbers),
            "load_date": "2023-06-02",
            **overrides,
        }
        self.of(layout).append(row)
        return row

    def customer(
        self, customer_id, first_name="Ana", last_name="Ruiz", **overrides
    ) -> dict:
        values = (customer_id, first_name, last_name, None, "Lima", "Retail")
        return self._add(CUSTOMERS, values, overrides)

    def product(
        self, product_id, name="Rug", category="Home", unit_cost="4", **overrides
    ) -> dict:
        return self._add(
            PRODUCTS, (product_id, name, category, "10", unit_cost, "Acme"), overrides
        )

    def order(
        self, order_id, customer_id=1, day="2023-06-01", status="completed", **overrides
    ) -> dict:
        return self._add(
            ORDERS, (order_id, customer_id, day, status, "online", "cash"), overrides
        )

    def item(
        self, order_id, product_id=1, quantity=1, price="10", discount="0", **overrides
    ) -> dict:
        values = (
            len(self.of(ORDER_ITEMS)) + 1,
            order_id,
            product_id,
            quantity,
            price,
            discount,
        )
        return self._add(ORDER_ITEMS, values, overrides)

    def change(
        self, change_id, order_id, status, changed_at, published_at=None
    ) -> None:
        values = (change_id, order_id, status, changed_at, published_at or changed_at)
        self.rows[STATUS_CHANGES.name].append(dict(zip(STATUS_CHANGES.columns, values)))

    def record(self, source_name: str, text: str) -> None:
        values = (next(self._row_numbers), source_name, text)
        self.rows[CSV_RECORDS.name].append(dict(zip(CSV_RECORDS.columns, values)))

    def land(self, data_dir: str | Path) -> str:
        """Write each table as one file, shuffled so row order does not reflect arrival order."""
        for table in LANDED_TABLES:
            rows = self.rows[table.name]
            write_landed_file(data_dir, table, random.Random(0).sample(rows, len(rows)))
        return str(data_dir)

    def write_csv_files(self, output_dir: Path) -> str:
        for layout in LAYOUTS:
            with open(
                output_dir / f"{layout.name}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(file, layout.columns, extrasaction="ignore")
                writer.writeheader()
                writer.writerows(self.of(layout))
        return str(output_dir)


def build_tiny_shop() -> Shop:
    """Build a dataset of ten order items for tests with hand-calculated results."""
    shop = Shop()
    shop.customer(1, "Ana", "Ruiz", city="Bogotá")
    shop.customer(2, "Bo", "Li", segment="Wholesale")
    shop.customer(3, "Cy", "Dee", segment="Online", city="Austin")
    shop.customer(3, "Cy", "Doe", segment="Online", city="Dallas")
    shop.product(1, "Laptop", "Electronics", "60.10")
    shop.product(2, "Yoga Mat", "Sports", "5.05")
    shop.product(3, "Rug", "Home & Garden", "20")
    shop.order(10, 1, "2022-01-01")
    shop.order(11, 2, "2022-01-03", channel="store")
    shop.order(12, 3, "2022-01-31", "returned", channel="mobile_app")
    shop.order(13, 1, "2023-12-31", channel="kiosk")
    shop.order(14, 2, "2024-12-31", "cancelled", channel="store")
    shop.order(15, 3, "2024-12-30", channel="mobile_app")
    shop.order(16, 1, "2024-06-15")
    shop.item(10, 1, 2, "100")
    shop.item(10, 2, 3, "9.99", "0.05")
    shop.item(11, 2, 4, "9.99", "0.10")
    shop.item(11, 3, 1, "40")
    shop.item(12, 1, 1, "100", "0.15")
    shop.item(13, 1, 1, "100")
    shop.item(13, 3, 2, "40", "0.15")
    shop.item(14, 3, 3, "40")
    shop.item(15, 2, 1, "9.99")
    shop.item(99, 1, 1, "100")
    return shop


_EDGE_CASE_TEXTS = (
    "",
    " ",
    "NULL",
    " Zoë ",
    'say "hi", twice',
    "a\\",
    "l\nf",
    "c\r\nl",
    "東\r京",
)
_EDGE_CASE_FIELDS = (
    "",
    " ",
    " 7 ",
    "A-17",
    "2.0",
    "1.234",
    "-0",
    "nan",
    "٣",
    "2023-02-30",
    "2023-2-3",
)
_MAX_PRICE = "9999999999.99"


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        """Return the default 92% of the time, otherwise null or one of the edge cases."""
        return default if self.random() < 0.92 else self.choice((None, *edge_cases))

    def skewed_id(self, max_id: int) -> int:
        """Return a random ID, with hot key 1 accounting for about a third of the samples."""
        return 1 if self.random() < 1 / 3 else self.randint(-1, max_id)

    def day(self) -> date:
        return date(2025, 1, 20) - timedelta(int(self.triangular(0, 1100, 0)))


def _add_customers(shop: Shop, dice: _RandomDataGenerator) -> None:
    for _ in range(150):
        email = f"user{dice.randint(1, 250)}@example.com"
        shop.customer(
            dice.skewed_id(40),
            dice.mostly("Ana", *_EDGE_CASE_TEXTS),
            dice.choice(("Ruiz", None, *_EDGE_CASE_TEXTS)),
            email=dice.choice((email, email, f" {email.upper()} ", "n/a", None)),
            city=dice.mostly(dice.choice(("Lima", "Quito")), *_EDGE_CASE_TEXTS),
            segment=dice.mostly(
                dice.choice(("Retail", "Online", None)), "retail", "", " Online"
            ),
            registered_at=dice.mostly(dice.day(), "1500-03-01"),
            load_date=dice.day().replace(day=1),
        )


def _add_products(shop: Shop, dice: _RandomDataGenerator) -> None:
    for _ in range(70):
        shop.product(
            dice.skewed_id(14),
            dice.mostly("Rug", "long " * 2000),
            dice.choice(("Home", "Home", "home ", "Toys", "", None)),
            dice.mostly(Decimal(dice.randint(1, 200_000)) / 10_000, "0", "-1"),
            supplier=dice.choice(("Acme", "Bolt", "", None)),
            load_date=dice.day().replace(day=1),
        )
    shop.product(1, load_date="2024-11-01")


def _add_orders_and_items(shop: Shop, dice: _RandomDataGenerator) -> None:
    order_dates = {order_id: dice.day() for order_id in range(-1, 301)}
    for _ in range(900):
        order_id = dice.skewed_id(300)
        status = dice.choice(("completed",) * 4 + ("returned", "cancelled"))
        shop.order(
            order_id,
            dice.mostly(dice.skewed_id(42), 2**63 - 1),
            dice.mostly(order_dates[order_id], dice.day(), "2019-01-01", "2024-02-29"),
            dice.mostly(status, "Completed", "completed ", ""),
            channel=dice.mostly(
                dice.choice(("online", "store", "mobile_app")), "STORE", ""
            ),
            payment_method=dice.choice(("cash", "card", None)),
            order_total=dice.choice(("10", "20.01", "20.03", None)),
            load_date=order_dates[order_id]
            + timedelta(dice.choice((0, 1, 1, 7, 8, 90))),
        )
    shop.order(1, day=order_dates[1], load_date="2024-12-01")
    for _ in range(1500):
        order_id = dice.skewed_id(300)
        shop.item(
            dice.mostly(order_id, -(2**63)),
            dice.mostly(dice.skewed_id(15), 2**62),
            dice.mostly(dice.randint(1, 3), 0, -2, 1000),
            dice.mostly(dice.choice(("10", "10", "19.99", "0.05")), "0", "-3"),
            dice.mostly(dice.choice(("0", "0", "0.05", "0.15")), "1", "1.5", "-0.1"),
            order_item_id=dice.skewed_id(4000),
            subtotal=dice.choice(("10", "10.01", "10.02", _MAX_PRICE, None)),
            load_date=order_dates[order_id]
            + timedelta(dice.choice((-8, -7, 0, 1, 1, 40))),
        )


def _add_status_changes(shop: Shop, dice: _RandomDataGenerator) -> None:
    for change_id in range(200):
        changed_at = datetime(2024, 3, 9) + timedelta(
            hours=dice.choice((0, 23.99, 26.5, 5000))
        )
        delay = timedelta(
            seconds=dice.choice((-0.5, -60, 0, 86_400, 86_400.000001, 10**6))
        )
        message = (
            dice.mostly(dice.skewed_id(320)),
            dice.mostly(dice.choice(("returned", "cancelled")), "Returned", ""),
            dice.mostly(changed_at),
            changed_at + delay,
        )
        for _ in range(dice.choice((1, 1, 3))):
            shop.change(change_id, *message)


def _add_csv_records(shop: Shop, dice: _RandomDataGenerator) -> None:
    for layout in LAYOUTS:
        for row in shop.of(layout):
            fields = [row.get(name) for name in layout.columns]
            if dice.random() < 0.15:
                fields[dice.randrange(len(fields))] = dice.choice(_EDGE_CASE_FIELDS)
            buffer = io.StringIO()
            quoting = dice.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
            csv.writer(buffer, quoting=quoting).writerow(fields)
            text = buffer.getvalue().removesuffix("\r\n")
            malformed_records = (
                layout.header,
                text[:-9],
                f"{text},more",
                f'{text},"open',
                f'"a"b,{text}',
            )
            shop.record(layout.name, dice.mostly(text, *malformed_records) or "")
    shop.record("suppliers", "1,Acme")


def build_messy_shop(seed: int) -> Shop:
    """Build a randomized dataset with data quality issues.

    Includes nulls, duplicates, ties, unknown and extreme IDs, edge-case strings, and a hot key in
    every table.
    """
    shop, dice = Shop(), _RandomDataGenerator(seed)
    for add_rows in (
        _add_customers,
        _add_products,
        _add_orders_and_items,
        _add_status_changes,
        _add_csv_records,
    ):
        add_rows(shop, dice)
    shop.customer(1, load_date="2024-10-01")
    return shop
