"""Tests for CSV reading and writing. All malformed records here are synthetic."""

import csv
import io
import random
import re
from decimal import Decimal
from pathlib import Path

import pytest

from salesmart.sources import jobs
from salesmart.sources.csv_export import csv_path, current_export_path, export_sources
from salesmart.sources.csv_files import HeaderError, parse_landed_files, read_csv_files
from salesmart.sources.landing import CSV_FILES, Sources, read_landed
from salesmart.sources.layouts import CUSTOMERS, LAYOUTS, ORDERS
from salesmart.storage.upkeep import SPARE_EXPORTS, find_unused_folders
from salesmart.warehouse.jobs import csv_files_load, csv_to_warehouse_load
from tests.compare import assert_matches_statement, assert_rows
from tests.shops import Shop, build_messy_shop, build_tiny_shop

pytestmark = pytest.mark.side_by_side


@pytest.fixture
def csv_dir(tmp_path):
    """A directory with header-only CSV files for the four sources."""
    return Path(Shop().write_csv_files(tmp_path))


def read_customer_records(spark, input_dir: Path) -> list[str]:
    records_df = read_csv_files(spark, str(input_dir)).filter(
        "source_name = 'customers'"
    )
    return [row.record_text for row in sorted(records_df.collect())]


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def parse_raw_records(text: str) -> list[list[str]]:
    """Parse CSV text sequentially and return each record's raw fields, with quoting intact."""
    field_pattern = re.compile(r'((?:"(?:[^"]++|"")*+"?)?[^,\r\n]*)(,|\r\n|\r|\n|\Z)')
    records, offset = [], 0
    while offset < len(text):
        fields, delimiter = [], ","
        while delimiter == ",":
            match = field_pattern.match(text, offset)
            fields.append(match[1])
            delimiter, offset = match[2], match.end()
        records.append(fields)
    return records


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_multiline_records_are_preserved_across_input_splits(
    spark, settings, csv_dir, line_end
):
    rng = random.Random(5)
    tokens = ["\n", "\n", "\r\n", '"', ",", '","', "é", "plain text"]
    records = [
        CUSTOMERS.header,
        csv_line([0, "spans many splits\n" * 100]),
        '1,5" nail,x',
    ]
    for customer_id in range(150):
        values = ("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3))
        records.append(csv_line([customer_id, *values]))
    (csv_dir / "customers.csv").write_bytes(line_end.join(records).encode("utf-8-sig"))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    assert read_customer_records(spark, csv_dir) == records


def test_large_quoted_field_with_record_like_lines_parses_as_one_field(
    spark, settings, csv_dir
):
    city = "\n".join(f"{i},Bo,Li" for i in range(20_003))
    lines = [CUSTOMERS.header, csv_line([1, "Ana", "Ruiz", "", city]), "2,Cy,Doe,,Lima"]
    (csv_dir / "customers.csv").write_text("\n".join(lines))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "30k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    loaded_df = jobs.csv_extract_customers(spark, str(csv_dir))

    assert_rows(
        loaded_df.select("customer_id", "city").collect(), [(1, city), (2, "Lima")]
    )


def test_unclosed_quote_quarantines_rest_of_file(spark, settings, csv_dir):
    trailing_lines = [f"{i},Bo,Li" for i in range(10, 300)]
    lines = [
        CUSTOMERS.header,
        '1,"two\nlines"',
        '2,"a\nb"x,y',
        "3,Cy",
        '4,"open',
        *trailing_lines,
    ]
    (csv_dir / "customers.csv").write_text("\n".join(lines))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    loaded_df = jobs.csv_extract_customers(spark, str(csv_dir))
    rejected = sorted(jobs.csv_reject_report(spark, str(csv_dir)).collect())

    malformed, head, *chunks = (row.record_text for row in rejected)
    assert sorted(row.customer_id for row in loaded_df.collect()) == [1, 3]
    assert {row.reason for row in rejected} == {
        "broken_quoting"
    } and malformed == lines[2]
    assert chunks and "\n".join([head, *(chunk[1:] for chunk in chunks)]) == "\n".join(
        lines[4:]
    )


def test_record_boundaries_match_sequential_parser_on_fuzzed_files(spark):
    rng = random.Random(3)
    tokens = ['"', '"', ",", ",", "\n", "\r", "\r\n", "a", "b"]
    texts = [
        f"{ORDERS.header}\n{''.join(rng.choices(tokens, k=30))}." for _ in range(300)
    ]
    files_df = spark.createDataFrame(
        [(i, "orders", t) for i, t in enumerate(texts)], CSV_FILES.ddl
    )

    actual = sorted(parse_landed_files(files_df).records.collect())

    expected = [
        ",".join(fields) for text in texts for fields in parse_raw_records(text)
    ]
    assert [row.record_text for row in actual] == expected


def test_large_landed_file_is_parsed_in_splits_without_data_loss(spark):
    valid = [CUSTOMERS.header, csv_line([0, "spans many splits\n" * 10_000])]
    valid += [csv_line([i, 'a\r\n"b"\nc']) for i in range(1, 5000)]
    unclosed = ['5000,"open', *(f"{i},Bo,Li" for i in range(20_000))]
    files = [(1, "customers", "\r\n".join(valid + unclosed))]

    rows = sorted(
        parse_landed_files(
            spark.createDataFrame(files, CSV_FILES.ddl)
        ).records.collect()
    )

    texts = [row.record_text for row in rows]
    head, *chunks = texts[len(valid) :]
    assert texts[: len(valid)] == valid
    assert max(chunk.count("\n") for chunk in [head, *chunks]) < 5000
    assert (
        "\r\n".join([head, *(chunk[1:] for chunk in chunks)]).split("\r\n") == unclosed
    )


def test_landed_file_load_matches_load_of_preparsed_records(
    spark, medium_dir, store, tmp_path
):
    shop = Shop()
    bad_files = set()
    layouts = {layout.name: layout for layout in LAYOUTS}
    is_valid = re.compile(r'"(?:[^"]++|"")*+"|(?!").*', re.DOTALL).fullmatch
    for file_no, source, text in sorted(
        read_landed(spark, medium_dir, CSV_FILES).collect()
    ):
        if source not in layouts or not text:
            continue
        header, *records = parse_raw_records(text)
        positions = {name.strip('"'): i for i, name in enumerate(header)}
        if not all(map(is_valid, header)) or not set(layouts[source].needed) <= set(
            positions
        ):
            bad_files.add(str(file_no))
            continue
        for fields in records:
            if fields != header and all(map(is_valid, fields)):
                by_position = dict(enumerate(fields))
                values = (
                    by_position.get(positions.get(name))
                    for name in layouts[source].columns
                )
                shop.record(source, ",".join(value or "" for value in values))

    loaded_df = csv_files_load(spark, medium_dir, store.root)

    assert_matches_statement(
        loaded_df, csv_to_warehouse_load, shop.land(tmp_path / "records")
    )
    snapshot = store.beside("files").snapshot()
    assert {
        row.file for row in snapshot.read(*snapshot.tables.values()).collect()
    } == bad_files


def test_loads_files_with_only_required_columns(spark, tmp_path):
    for layout in LAYOUTS:
        columns = layout.needed
        rows = (
            [row.get(name) for name in columns] for row in build_tiny_shop().of(layout)
        )
        (tmp_path / f"{layout.name}.csv").write_text(
            "\n".join(map(csv_line, [columns, *rows]))
        )

    totals_df = csv_to_warehouse_load(spark, str(tmp_path), strict=True)

    assert totals_df.filter("table_name = 'fact_sales'").first()[1:] == (
        9,
        Decimal("687.4255"),
    )


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    for layout in LAYOUTS:
        source_dir = tmp_path / f"{layout.name}.csv"
        source_dir.mkdir()
        for part_no in (10, 9, 100):
            (source_dir / f"part-{part_no}.csv").write_text(
                f"{layout.header}\n{part_no}\n"
            )

    assert read_customer_records(spark, tmp_path)[1::2] == ["9", "10", "100"]


def test_fields_are_mapped_by_header_name(spark, csv_dir):
    header = 'note,"city",customer_id,last_name,first_name,email,segment,registered_at'
    lines = [
        header,
        'x,"Lima,\nPeru",1,Ruiz,Ana,,Retail,2020-01-01',
        "",
        "y,Quito,2",
        '"a"b,,3',
    ]
    (csv_dir / "customers.csv").write_text("\r\n".join(lines))

    assert read_customer_records(spark, csv_dir) == [
        '1,Ana,Ruiz,,"Lima,\nPeru",Retail,2020-01-01',
        "",
        "2,,,,Quito,,",
        '"a"b,,3',
    ]


def test_missing_required_column_raises_header_error(spark, csv_dir):
    (csv_dir / "orders.csv").write_text("customer_id,order_id\n1,2\n")

    with pytest.raises(HeaderError, match="orders.csv"):
        read_csv_files(spark, str(csv_dir))


def test_rejected_records_report_first_validation_error(spark, tmp_path):
    expected_errors = {
        '1,2,3,4,"5': ("broken_quoting", None),
        'x,2,3,4,5,0,1,"a"b': ("broken_quoting", None),
        "1,,x,4,5": ("missing", "order_id"),
        '1,2,"",4,5': ("missing", "product_id"),
        "1,2,3,4": ("missing", "unit_price"),
        "1,2, ,4,5": ("ill_formed", "product_id"),
        "-1,2,3,4,5": ("ill_formed", "order_item_id"),
        "1234567890123456789,2,3,4,5": ("ill_formed", "order_item_id"),
        '1,2,3,"4\n",5': ("ill_formed", "quantity"),
        "1,2,3,4,5.001": ("ill_formed", "unit_price"),
        "1,2,3,4,5,100": ("ill_formed", "discount"),
    }
    shop = Shop()
    for text in [*expected_errors, ' 1 ,"2",3,-4, 5.5 ,,nan,surplus']:
        shop.record("order_items", text)
    data_dir = shop.land(tmp_path)

    rejected = jobs.csv_reject_report(spark, data_dir).collect()
    accepted = jobs.csv_extract_order_items(spark, data_dir).drop("record_no").collect()

    assert {
        row.record_text: (row.reason, row.field_name) for row in rejected
    } == expected_errors
    assert_rows(accepted, [(1, 2, 3, -4, Decimal("5.50"), Decimal("0.00"), None)])


def test_million_character_field_is_not_truncated(spark, tmp_path):
    name = 'a "b", c\n' * 120_000
    shop = Shop()
    shop.record("products", csv_line([1, name, "Home", "1", "1"]))

    assert (
        jobs.csv_extract_products(spark, shop.land(tmp_path)).first().product_name
        == name
    )


def test_export_overwrites_previous_and_reads_back_in_order_with_stdlib_csv(
    spark, store, tiny_dir, messy_dir
):
    first_path = export_sources(store, Sources.read(spark, tiny_dir))
    second_path = export_sources(store, Sources.read(spark, messy_dir), keep_order=True)

    assert first_path == second_path == current_export_path(store)
    assert find_unused_folders(store) == [f"{store.root}/{SPARE_EXPORTS}"]
    for layout, column in ((CUSTOMERS, "last_name"), (ORDERS, "order_date")):
        actual = []
        for path in sorted(
            Path(csv_path(current_export_path(store), layout)).glob("*.csv")
        ):
            with open(path, newline="", encoding="utf-8") as file:
                reader = csv.DictReader(file)
                actual += [row[column] for row in reader]
                assert reader.fieldnames == list(layout.columns)
        assert actual == [
            str(row[column] or "") for row in build_messy_shop(seed=1).of(layout)
        ]
