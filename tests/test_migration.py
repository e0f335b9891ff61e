"""Tests for migrating a warehouse with integer keys."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted, crash_before_publish
from tillwright.errors import ConstraintError
from tillwright.jobs.migration import (
    migrate_warehouse,
    read_migrated_sales,
    reconcile_facts,
)
from tillwright.session import create_local_dataframe
from tillwright.sources.snapshots import Snapshot

SALES_SCHEMA = "sale_id int, product_id int, customer_id int, store_id int, date_id int, revenue double"


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Snapshot:
    tables = {
        f"dim_{name}": create_local_dataframe(spark, [(1,)], f"{name}_id int")
        for name in ("product", "customer", "store")
    }
    tables |= {
        "dim_date": create_local_dataframe(
            spark, [(1, date(2024, 1, 1))], "date_id int, order_date date"
        ),
        "fact_sales": create_local_dataframe(
            spark,
            [(1, 1, 1, 1, 1, 0.1 + 0.2), (2, 7, None, 1, 9, 19.999)],
            SALES_SCHEMA,
        ),
        "fact_transactions": create_local_dataframe(
            spark, [(1, 5, 2.5)], "transaction_id int, customer_id int, amount double"
        ),
    }
    return (
        Snapshot.open(spark, str(tmp_path_factory.mktemp("source")))
        .stage(replace=tables)
        .publish()
    )


def test_migration_preserves_all_sales_and_can_be_retried(spark, source, tmp_path):
    with crash_before_publish():
        migrate_warehouse(spark, source.location, str(tmp_path))
    migrated = migrate_warehouse(spark, source.location, str(tmp_path))
    assert migrated.version == 1 and Snapshot.open(spark, source.location) == source
    assert collect_sorted(
        read_migrated_sales(migrated),
        "product_id",
        "order_date",
        "revenue",
        "missing_keys",
    ) == [
        ("1", date(2024, 1, 1), Decimal("0.30"), 0),
        ("7", None, Decimal("20.00"), 2),
    ]
    assert collect_sorted(migrated.read("dim_date"), "date_id", "weekday") == [
        (1, "Monday"),
        (9, None),
    ]
    violations = collect_sorted(
        migrated.read("source_violations").filter("violations > 0")
    )
    assert violations == [("fact_sales.date_id", 1), ("fact_sales.product_id", 1)]


def test_duplicate_facts_fail_reconciliation_and_migration(spark, source, tmp_path):
    tables = {table: source.read(table) for table in source.tables}
    tables["fact_sales"] = tables["fact_sales"].union(
        tables["fact_sales"].filter("sale_id = 1")
    )
    invalid_snapshot = (
        Snapshot.open(spark, str(tmp_path / "faulty")).stage(replace=tables).publish()
    )
    assert list(reconcile_facts(source, invalid_snapshot).values()) == [1, 1, 0]
    with pytest.raises(ConstraintError, match="fact_sales.primary_key"):
        migrate_warehouse(spark, invalid_snapshot.location, str(tmp_path / "target"))
