"""Tests for full loads, incremental merges and the warehouse bootstrap."""

from datetime import date

import pytest

from tests.support import make_df, collect_sorted, crash_before_publish, write_csv
from tillwright.errors import ConstraintError, MissingInputError
from tillwright.jobs import load, merge
from tillwright.jobs.bootstrap import bootstrap_warehouse
from tillwright.jobs.sql import run_sql
from tillwright.operators import reports, star
from tillwright.schemas import (
    NUMBERED_SALES_EXPORT_SCHEMA,
    PAYMENTS_SCHEMA,
    SALES_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from tillwright.session import create_local_dataframe
from tillwright.sources.csv_exports import read_payments_export
from tillwright.sources.snapshots import Snapshot

COLUMNS = "transaction_id order_date customer_id customer_name city product_id price store_id quantity".split()
CLEAN_SALES = [
    dict(zip(COLUMNS, values, strict=True))
    for values in [
        (1, "2024-01-03", "C1", "Ann", "Lyon", "PA", "10.00", "SA", 1),
        (2, "2024-01-01", "C1", "Anne", "Nice", "PA", "12.00", "SA", 4),
        (3, "2024-01-01", "C1", "Ann", "Lyon", "PB", "5.00", "SB", 2),
        (4, "2024-01-03", "C2", "Bo", "Oslo", "PA", "10.00", "SB", 3),
        (5, "2024-01-07", "C2", "Bo", "Oslo", "PB", "5.00", "SA", 1),
        (6, "2024-01-07", "C3", "Cy", "Rome", "PC", "20.00", "SA", 5),
        (None, "2024-01-05", "C4", "Di", "Bern", "PC", "20.00", "SB", 1),
    ]
]
DIRTY_SALES = [
    CLEAN_SALES[0] | {"order_date": "2024-02-30", "customer_name": "Never"},
    *CLEAN_SALES,
    CLEAN_SALES[1] | {"quantity": 9},
    CLEAN_SALES[2] | {"transaction_id": 8, "store_id": "S" * 11, "quantity": 40123457},
]
CLEAN_PAYMENTS = [
    {"transaction_id": 1, "amount": 5},
    {"transaction_id": None, "amount": 6},
]
DIRTY_PAYMENTS = [
    *CLEAN_PAYMENTS * 2,
    {"transaction_id": 1, "payment_method": "m" * 51},
    {"transaction_id": 2, "is_fraud": 0},
    {"transaction_id": 2, "is_fraud": 1},
]


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def exports(tmp_path) -> tuple[str, str]:
    return (
        write_csv(tmp_path / "sales" / "1.csv", COLUMNS, DIRTY_SALES),
        write_csv(
            tmp_path / "payments" / "1.csv", PAYMENTS_SCHEMA.names, DIRTY_PAYMENTS
        ),
    )


def make_sales_df(spark, rows):
    return make_df(
        spark,
        NUMBERED_SALES_EXPORT_SCHEMA,
        (row | {"line_no": i} for i, row in enumerate(rows)),
    )


def test_load_builds_star_schema_and_quarantines_invalid_rows(
    spark, exports, warehouse
):
    snapshot = load.load_star_schema(spark, *exports, warehouse)
    assert collect_sorted(snapshot.read("dim_customer"), "name", "city") == [
        ("Ann", "Lyon"),
        ("Bo", "Oslo"),
        ("Cy", "Rome"),
        ("Di", "Bern"),
    ]
    assert collect_sorted(snapshot.read("dim_date"), "date_id", "day", "weekday") == [
        (1, 1, "Monday"),
        (2, 3, "Wednesday"),
        (3, 5, "Friday"),
        (4, 7, "Sunday"),
    ]
    tables = map(
        snapshot.read,
        ("fact_sales", "dim_date", "dim_customer", "dim_product", "dim_store"),
    )
    enriched_sales = reports.enrich_sales_with_dimensions(*tables)
    assert collect_sorted(
        enriched_sales, "sale_id", "date_id", "revenue", "list_price", "store_city"
    ) == [
        (1, 2, 10, 10, "Lyon"),
        (2, 1, 48, 10, "Lyon"),
        (3, 1, 10, 5, "Lyon"),
        (4, 2, 30, 10, "Lyon"),
        (5, 4, 5, 5, "Lyon"),
        (6, 4, 100, 20, "Lyon"),
    ]
    assert collect_sorted(
        snapshot.read("quarantine_sales"), "transaction_id", "reason"
    ) == [
        (1, "bad_date:order_date"),
        (2, "repeated_key"),
        (8, "too_long:store_id,overflow:revenue"),
    ]
    assert collect_sorted(
        snapshot.read("fact_transactions"), "transaction_id", "amount"
    ) == [(1, 5)]
    assert collect_sorted(
        snapshot.read("quarantine_payments"), "transaction_id", "reason"
    ) == [
        (1, "too_long:payment_method"),
        (2, "key_conflict"),
        (2, "key_conflict"),
    ]


def test_missing_export_fails_before_any_write(spark, exports, tmp_path):
    with pytest.raises(MissingInputError):
        load.load_star_schema(
            spark, exports[0], str(tmp_path / "absent"), str(tmp_path / "warehouse")
        )
    assert not (tmp_path / "warehouse").exists()


def test_interrupted_load_preserves_snapshot_and_can_be_retried(
    spark, exports, warehouse
):
    before = bootstrap_warehouse(spark, warehouse)
    with crash_before_publish():
        load.load_payments(spark, exports[1], warehouse)
    assert Snapshot.open(spark, warehouse) == before
    after = load.load_payments(spark, exports[1], warehouse)
    assert after.row_counts(["fact_transactions", "dim_store"]) == {
        "fact_transactions": 1,
        "dim_store": 2,
    }


def test_constraint_violation_prevents_publish(spark, exports, warehouse, monkeypatch):
    members = star.members
    monkeypatch.setattr(
        star,
        "members",
        lambda sales, dimension: members(sales.filter("store_id = 'SA'"), dimension),
    )
    with pytest.raises(ConstraintError, match="fact_sales.store_id"):
        load.load_star_schema(spark, *exports, warehouse)
    assert Snapshot.open(spark, warehouse).version == 0


def test_counts_violations_per_constraint(spark, warehouse):
    sales = make_df(
        spark,
        SALES_SCHEMA,
        [{"sale_id": 1}, {"sale_id": 1, "date_id": 9}, {"customer_id": "C" * 11}],
    )
    violations = load.check_warehouse(
        bootstrap_warehouse(spark, warehouse).stage(append={"fact_sales": sales})
    )
    assert {name: count for name, count in violations.items() if count} == {
        "fact_sales.primary_key": 2,
        "fact_sales.text_length": 1,
        "fact_sales.customer_id": 1,
        "fact_sales.date_id": 1,
    }


def test_strict_load_commits_valid_exports_and_aborts_on_any_violation(
    spark, warehouse, tmp_path
):
    # The name length limit applies only to the row selected for the dimension table.
    sales = make_sales_df(
        spark,
        [
            *CLEAN_SALES,
            CLEAN_SALES[0] | {"transaction_id": 9, "customer_name": "n" * 256},
        ],
    )
    accepted = load.load_star_schema_strict(
        sales, make_df(spark, PAYMENTS_SCHEMA, CLEAN_PAYMENTS), warehouse
    )
    assert accepted.committed and list(accepted.rows_after.values()) == [
        4,
        3,
        2,
        4,
        7,
        1,
    ]
    snapshot = Snapshot.open(spark, warehouse)
    assert not any(load.check_warehouse(snapshot).values())

    malformed = read_payments_export(
        spark, write_csv(tmp_path / "in" / "1.csv", ["amount"], [{"amount": "lots"}])
    )
    rejected = load.load_star_schema_strict(
        sales.filter("line_no = 0"), malformed, warehouse
    )
    assert not rejected.committed and list(rejected.violations.values()) == [
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert (
        rejected.rows_after == accepted.rows_after
        and Snapshot.open(spark, warehouse) == snapshot
    )


def test_bootstrap_seeds_empty_warehouse_and_is_idempotent(spark, warehouse):
    initial = bootstrap_warehouse(spark, warehouse)
    assert list(initial.row_counts(WAREHOUSE_SCHEMAS).values()) == [5, 5, 2, 2, 0, 0]
    assert collect_sorted(initial.read("dim_date"))[0] == (
        1,
        date(2024, 1, 1),
        1,
        1,
        2024,
        "Monday",
    )
    assert bootstrap_warehouse(spark, warehouse) == initial


def test_merge_sales_preserves_existing_ids_and_is_idempotent(spark, warehouse):
    before = bootstrap_warehouse(spark, warehouse)
    sales = make_sales_df(spark, DIRTY_SALES)
    with crash_before_publish():
        merge.merge_sales(sales, warehouse)
    assert Snapshot.open(spark, warehouse) == before

    merged = merge.merge_sales(sales, warehouse)
    assert collect_sorted(merged.read("dim_date"), "date_id", "day") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 5),
        (5, 7),
    ]
    assert merged.row_counts(["fact_sales", "quarantine_sales"]) == {
        "fact_sales": 6,
        "quarantine_sales": 2,
    }
    assert not any(load.check_warehouse(merged).values())
    assert merge.merge_sales(sales, warehouse) == merged
    assert merge.extend_date_dimension(sales, warehouse) == merged


def test_merge_payments_preserves_existing_rows_and_is_idempotent(spark, warehouse):
    merged = merge.merge_payments(
        make_df(spark, PAYMENTS_SCHEMA, DIRTY_PAYMENTS), warehouse
    )
    assert list(
        merged.row_counts(["fact_transactions", "quarantine_payments"]).values()
    ) == [1, 3]
    relabelled = [*DIRTY_PAYMENTS, {"transaction_id": 1, "is_fraud": 1}]
    assert (
        merge.merge_payments(make_df(spark, PAYMENTS_SCHEMA, relabelled), warehouse)
        == merged
    )


def test_insert_missing_supports_arbitrary_tables(spark, warehouse):
    def insert(*rows):
        return merge.insert_missing(
            create_local_dataframe(spark, rows, "label string, code int"),
            warehouse,
            "codes",
            "code",
        )

    insert((None, 1))
    assert collect_sorted(
        insert(("x", 1), ("b", 2), ("a", 2), ("c", None)).read("codes")
    ) == [(None, 1), ("a", 2)]


def test_sql_parameters_are_bound_as_literals(spark, warehouse):
    bootstrap_warehouse(spark, warehouse)
    named_query = (
        "SELECT store_id FROM dim_store WHERE store_id = :store AND '{}' != ''"
    )
    assert collect_sorted(run_sql(spark, warehouse, named_query, {"store": "1"})) == [
        ("1",)
    ]
    assert (
        collect_sorted(
            run_sql(spark, warehouse, named_query, {"store": "x' OR '1'='1"})
        )
        == []
    )
    positional_query = "SELECT day FROM dim_date WHERE order_date > ?"
    assert collect_sorted(
        run_sql(spark, warehouse, positional_query, [date(2024, 1, 1)])
    ) == [(2,)]
