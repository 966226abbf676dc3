"""Tests for the command-line interface."""

import pytest

from salesmart.catalog import get_all_jobs
from salesmart.cli import main
from salesmart.warehouse.incremental import DELIVERY_LOG
from tests.shops import Shop


def test_every_job_is_listed_and_has_help(capsys):
    main(["list"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())

    for name in get_all_jobs():
        with pytest.raises(SystemExit, match="0"):
            main(["run", name, "--help"])


def test_job_accepts_parameters_as_cli_options(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "result")

    main(
        [
            "run",
            "dim_product_insert_missing",
            tiny_dir,
            "--cutoff",
            "2020-01-01",
            "--save",
            output_path,
        ]
    )

    assert [row.inserted for row in spark.read.parquet(output_path).collect()] == [
        True
    ] * 3


def test_loads_directory_as_single_incremental_batch(warehouse, tmp_path):
    shop = Shop()
    shop.item(16, row_no=2**50)
    options = ["--output-dir", warehouse.root, "--cutoffs", "--first-step", "7"]

    main(["run", "fact_incremental_load", shop.land(tmp_path / "delivery"), *options])

    assert [row[:4] for row in warehouse.read(DELIVERY_LOG).collect()] == [
        (7, 10, 1, 0)
    ]


def test_sql_command_queries_store_tables(warehouse, capsys):
    query = """
        SELECT c.channel_name, sum(f.net_revenue) FROM fact_sales f
        JOIN dim_channel c USING (channel_id) JOIN dim_date d USING (date_id)
        WHERE d.is_weekend GROUP BY ALL
    """

    main(["sql", warehouse.root, query])

    assert "|online|396.4715|" in capsys.readouterr().out.replace(" ", "")


def test_new_warehouse_needs_no_maintenance(warehouse, capsys):
    main(["compact", warehouse.root])
    main(["unused", warehouse.root])
    assert capsys.readouterr().out == ""

    main(["tables", warehouse.root])
    assert "month_id=202201" in capsys.readouterr().out
