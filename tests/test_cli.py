"""Test the command-line interface."""

import json

import pytest

from tests.support import collect_sorted, write_csv
from tillwright.cli import main
from tillwright.streaming.live_reports import read_live_report


@pytest.fixture
def run(spark):
    def run_command(command: str, *flags: str, **options: object) -> int:
        option_args = (
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        )
        return main([command, *flags, *option_args], spark)

    return run_command


def test_loads_validates_and_queries_warehouse(spark, run, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    sale = {
        "transaction_id": 1,
        "order_date": "2024-05-01",
        "store_id": "S1",
        "city": "-",
        "price": 4,
        "quantity": 2,
    }
    export_dir = write_csv(tmp_path / "in" / "sales.csv", list(sale), [sale])
    assert (
        run("merge-sales", sales=export_dir, warehouse=warehouse, null_token="-") == 0
    )
    assert run("check", warehouse=warehouse) == 0
    assert not any(json.loads(capsys.readouterr().out).values())

    statement = "SELECT city, revenue FROM fact_sales JOIN dim_store USING (store_id) WHERE store_id = :store"
    parameters = json.dumps({"store": "S1"})
    assert (
        run(
            "sql",
            warehouse=warehouse,
            statement=statement,
            parameters=parameters,
            output=tmp_path / "out",
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [(None, 8)]


def test_runs_predefined_query_by_name(run, odd_dir, capsys):
    assert run("query", name="reports.top_products", data_dir=odd_dir) == 0
    assert "total_revenue" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query", name="reports.top_prodcuts", data_dir=odd_dir)
    assert "has no query reports.top_prodcuts" in capsys.readouterr().err


def test_stream_with_once_flag_processes_available_data(spark, run, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert run("import", data_dir=odd_dir, warehouse=tmp_path / "warehouse") == 0
    paths = {name: tmp_path / name for name in ("inbox", "warehouse", "output")}
    assert run("stream-top-products", "--once", **paths) == 0
    assert (
        read_live_report(spark, str(tmp_path / "output"), "top_products").count() == 10
    )


@pytest.mark.parametrize(
    ("command", "options", "message"),
    [
        ("load", "sales payments warehouse", "no export files"),
        ("append", "feed warehouse", "no Parquet data"),
        ("sql", "warehouse statement", "no tables are published"),
        ("train", "warehouse models results", "has no table fact_sales"),
    ],
)
def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    run, tmp_path, caplog, command, options, message
):
    assert run(command, **dict.fromkeys(options.split(), tmp_path / "absent")) == 1
    assert message in caplog.text and not (tmp_path / "absent").exists()
