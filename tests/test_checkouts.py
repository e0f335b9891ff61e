"""Test checkout appends and incremental updates to running totals."""

from decimal import Decimal

import pytest

from tests.support import make_df, collect_sorted, crash_before_publish, write_csv
from tillwright.jobs.bootstrap import bootstrap_warehouse
from tillwright.jobs.checkouts import (
    append_checkouts,
    append_feed_batches,
    read_appended_checkouts,
)
from tillwright.jobs.load import import_tables, load_payments
from tillwright.jobs.merge import insert_missing
from tillwright.jobs.running_totals import (
    CUSTOMER_TOTALS,
    RunningTotals,
    rebuild_customer_totals,
    upsert_customer_totals,
)
from tillwright.operators.checkouts import checkouts_to_sales
from tillwright.operators.joins import union_all
from tillwright.operators.reports import customer_activity
from tillwright.schemas import CHECKOUT_FEED_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from tillwright.session import create_local_dataframe
from tillwright.sources import snapshots
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import read_table


@pytest.fixture
def warehouse(spark, tmp_path) -> str:
    return bootstrap_warehouse(spark, str(tmp_path / "warehouse")).location


def test_batch_append_is_atomic_and_idempotent(spark, warehouse, tmp_path):
    rows = [
        {"feed_id": 9, "batch_id": 1, "quantity": -1},
        {"feed_id": 1, "batch_id": 1, "product_id": None},
        {"feed_id": 2, "batch_id": 2},
        {"feed_id": 3, "batch_id": 2, "product_id": "new"},
        {"feed_id": 4, "batch_id": 3, "payment_method": "m" * 51},
    ]
    feed_dir = str(tmp_path / "feed")
    defaults = {
        "product_id": "1",
        "quantity": 1,
        "unit_price": "0.05",
        "discount": "0.10",
    }
    make_df(spark, CHECKOUT_FEED_SCHEMA, rows * 2, **defaults).write.parquet(feed_dir)
    with crash_before_publish():
        append_feed_batches(spark, feed_dir, warehouse)
    assert not any(
        Snapshot.open(spark, warehouse)
        .row_counts(["fact_sales", "fact_transactions"])
        .values()
    )

    snapshot = append_feed_batches(spark, feed_dir, warehouse)
    assert collect_sorted(
        read_appended_checkouts(snapshot),
        "feed_id",
        "sale_id",
        "transaction_id",
        "revenue",
    ) == [
        (1, 10001, 1001, Decimal("0.05")),
        (9, 10002, 1002, Decimal("-0.05")),
    ]
    assert collect_sorted(
        snapshot.read("quarantine_checkouts"), "batch_id", "reason"
    ) == [
        *[(2, "unknown_key:product_id")] * 2,
        (3, "too_long:payment_method"),
    ]
    assert append_feed_batches(spark, feed_dir, warehouse) == snapshot

    insert_missing(
        make_df(spark, PRODUCTS_SCHEMA, [{"product_id": "new"}]),
        warehouse,
        "dim_product",
        "product_id",
    )
    ledger_df = append_feed_batches(spark, feed_dir, warehouse).read("checkout_ledger")
    assert collect_sorted(ledger_df, "sale_id", "feed_id") == [
        (10001, 1),
        (10002, 9),
        (10003, 2),
        (10004, 3),
    ]


def test_id_sequence_continues_after_inserts_by_another_job(spark, warehouse):
    append_checkouts(make_df(spark, CHECKOUT_FEED_SCHEMA, [{"feed_id": 1}]), warehouse)
    insert_missing(
        make_df(spark, SALES_SCHEMA, [{"sale_id": 2**40}]),
        warehouse,
        "fact_sales",
        "sale_id",
    )
    snapshot = append_checkouts(
        make_df(spark, CHECKOUT_FEED_SCHEMA, [{"feed_id": 2}]), warehouse
    )
    assert collect_sorted(snapshot.read("checkout_ledger")) == [
        (1, 10001, 1001),
        (2, 2**40 + 1, 1002),
    ]
    assert (
        append_checkouts(make_df(spark, CHECKOUT_FEED_SCHEMA, []), warehouse)
        == snapshot
    )


def test_checkouts_can_be_replayed_after_fact_tables_are_overwritten(
    spark, odd_dir, warehouse
):
    checkout_df = make_df(spark, CHECKOUT_FEED_SCHEMA, [{"feed_id": 1}])
    append_checkouts(checkout_df, warehouse).mark(
        loaded_from="earlier exports"
    ).publish()
    snapshot = import_tables(spark, odd_dir, warehouse)
    assert snapshot.marks["loaded_from"] is None
    max_sale_id = max(collect_sorted(snapshot.read("fact_sales"), "sale_id"))[0]
    assert collect_sorted(
        read_appended_checkouts(append_checkouts(checkout_df, warehouse)), "sale_id"
    ) == [(max_sale_id + 1,)]


def test_overwriting_payments_unlinks_checkouts_without_duplicating_sales(
    spark, warehouse, tmp_path
):
    feed_df = make_df(
        spark,
        CHECKOUT_FEED_SCHEMA,
        [{"feed_id": 1, "amount": 11}, {"feed_id": 2, "amount": 22}],
    )
    append_checkouts(feed_df.filter("feed_id = 1"), warehouse)
    export_dir = write_csv(
        tmp_path / "payments" / "1.csv", ["transaction_id"], [{"transaction_id": 1000}]
    )
    load_payments(spark, export_dir, warehouse)
    snapshot = append_checkouts(feed_df, warehouse)
    assert collect_sorted(read_appended_checkouts(snapshot), "feed_id", "amount") == [
        (1, None),
        (2, 22),
    ]
    assert snapshot.read("fact_sales").count() == 2


def test_upserted_totals_match_full_recompute_with_overlapping_batches(
    spark, odd_dir, tmp_path
):
    sales_df, feed_df = (
        read_table(spark, odd_dir, name) for name in ("wh_sales", "checkout_feed")
    )
    rebuild_customer_totals(sales_df, str(tmp_path))
    upsert_customer_totals(feed_df.filter("feed_id >= 20"), str(tmp_path))
    with crash_before_publish():
        upsert_customer_totals(feed_df, str(tmp_path))
    snapshot = upsert_customer_totals(feed_df.filter("feed_id < 50"), str(tmp_path))
    assert upsert_customer_totals(feed_df, str(tmp_path)) == snapshot
    expected_df = customer_activity(
        union_all([sales_df, checkouts_to_sales(feed_df.distinct())])
    )
    assert collect_sorted(CUSTOMER_TOTALS.read(snapshot)) == collect_sorted(expected_df)


def test_update_writes_only_affected_keys_until_compaction(
    spark, tmp_path, monkeypatch
):
    def make_totals_df(*rows):
        return create_local_dataframe(spark, rows, "key string, total long")

    monkeypatch.setattr(snapshots, "MAX_PARTS", 4)
    totals = RunningTotals("totals", ("key",), ("total",))
    snapshot = totals.start(
        Snapshot.open(spark, str(tmp_path)),
        make_totals_df(("a", 1), ("b", None), (None, 5)),
    ).publish()
    snapshot = totals.add(snapshot, make_totals_df((None, -5), ("c", None))).publish()
    assert collect_sorted(
        snapshot.read("totals", snapshot.parts("totals")[1:]), "key"
    ) == [(None,), ("c",)]
    assert collect_sorted(totals.read(snapshot)) == [
        (None, 0),
        ("a", 1),
        ("b", None),
        ("c", None),
    ]

    for _ in range(4):
        snapshot = totals.add(snapshot, make_totals_df(("c", 2))).publish()
    assert len(snapshot.parts("totals")) == 4
    assert collect_sorted(totals.read(snapshot)) == [
        (None, 0),
        ("a", 1),
        ("b", None),
        ("c", 8),
    ]
