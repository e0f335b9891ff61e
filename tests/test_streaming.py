"""Tests that streaming results match batch results despite late data, duplicates, failures and restarts."""

import os
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import make_df, collect_sorted, crash_before_publish, write_csv
from tillwright.errors import MissingModelError
from tillwright.jobs.checkouts import append_checkouts, read_appended_checkouts
from tillwright.jobs.load import check_warehouse
from tillwright.jobs.running_totals import RunningTotals
from tillwright.jobs.serving import score_requests
from tillwright.models.fraud import FraudModel
from tillwright.models.revenue import TabulatedForest
from tillwright.models.segments import SegmentModel
from tillwright.models.store import Models, save_models
from tillwright.operators import reports, star
from tillwright.operators.checkouts import checkouts_to_sales, validate_checkouts
from tillwright.operators.joins import union_all
from tillwright.operators.ordering import get_first_row_per_key
from tillwright.schemas import (
    CHECKOUT_FEED_SCHEMA,
    NUMBERED_SALES_EXPORT_SCHEMA,
    SALES_EXPORT_SCHEMA,
)
from tillwright.session import create_local_dataframe
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import attach_warehouse, read_table
from tillwright.streaming import ingest, live_reports, scoring
from tillwright.streaming.sources import (
    read_checkout_stream,
    read_request_stream,
    read_sales_export_stream,
)

MODELS = Models(
    sales_model=TabulatedForest([2.0], [], [10.0, 30.0], trees=1),
    kmeans_model=SegmentModel([[0.0, 0.0], [3000.0, 20.0], [1e8, 0.0]]),
    fraud_model=FraudModel([0.0, 1000.0], [0.7, 0.4, 0.8], threshold=0.7, trees=1),
)

# The second batch contains late-arriving rows and duplicates of rows from the first.
DELIVERY_FILTERS = ("feed_id >= 25", "feed_id < 45")


@pytest.fixture
def odd(spark, odd_dir):
    return partial(read_table, spark, odd_dir)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def models(spark, tmp_path) -> str:
    save_models(spark, str(tmp_path / "models"), MODELS)
    return str(tmp_path / "models")


@pytest.fixture
def run_feed(spark, odd, inbox):
    """Return a function that streams the feed in two batches, crashing on the second and then restarting."""

    def run(start_query, *locations: str) -> None:
        process_available = partial(
            start_query, read_checkout_stream(spark, inbox), *locations, interval=None
        )
        odd("checkout_feed").filter(DELIVERY_FILTERS[0]).write.parquet(f"{inbox}/1")
        process_available().awaitTermination()
        odd("checkout_feed").filter(DELIVERY_FILTERS[1]).write.parquet(f"{inbox}/2")
        with crash_before_publish():
            process_available().awaitTermination()
        process_available().awaitTermination()

    return run


@pytest.fixture
def all_sales(odd):
    return union_all(
        [odd("wh_sales"), checkouts_to_sales(odd("checkout_feed").distinct())]
    )


def test_ingest_appends_checkouts_exactly_once_with_consecutive_ids(
    spark, odd, run_feed, output
):
    run_feed(ingest.start_feed_ingest, output)
    warehouse = Snapshot.open(spark, output)
    validated_df = validate_checkouts(odd("checkout_feed").distinct())
    appended_df = read_appended_checkouts(warehouse)
    columns = [
        name
        for name in appended_df.columns
        if name not in ("sale_id", "transaction_id")
    ]
    expected = collect_sorted(validated_df.filter("reason IS NULL"), *columns)
    assert collect_sorted(appended_df, *columns) == expected
    assert collect_sorted(appended_df, "sale_id", "transaction_id") == [
        (10001 + n, 1001 + n) for n in range(len(expected))
    ]
    assert set(warehouse.row_counts(["fact_sales", "fact_transactions"]).values()) == {
        len(expected)
    }
    rejected_df = validated_df.filter("reason IS NOT NULL").drop("revenue")
    assert (
        collect_sorted(warehouse.read("quarantine_checkouts"))
        == collect_sorted(rejected_df)
        != []
    )


def test_daily_revenue_counts_late_checkouts(
    spark, odd, odd_dir, all_sales, run_feed, output
):
    run_feed(
        live_reports.start_revenue_by_date, attach_warehouse(spark, odd_dir), output
    )
    expected = reports.daily_revenue(all_sales, odd("wh_dates"))
    assert collect_sorted(
        live_reports.read_live_report(spark, output, "revenue_by_date")
    ) == collect_sorted(expected)


def test_daily_fraud_does_not_double_count_warehouse_checkouts(
    spark, odd, odd_dir, run_feed, output
):
    warehouse_path = attach_warehouse(spark, odd_dir)
    append_checkouts(odd("checkout_feed").filter("feed_id < 60"), warehouse_path)
    run_feed(live_reports.start_fraud_by_date, warehouse_path, output)
    expected = reports.daily_fraud(
        union_all([odd("wh_transactions"), odd("checkout_feed").distinct()])
    )
    assert collect_sorted(
        live_reports.read_live_report(spark, output, "fraud_by_date")
    ) == collect_sorted(expected)


def test_streaming_top_products_match_batch(
    spark, odd_dir, all_sales, run_feed, output
):
    run_feed(live_reports.start_top_products, attach_warehouse(spark, odd_dir), output)
    top_products = live_reports.read_live_report(spark, output, "top_products")
    assert collect_sorted(top_products) == collect_sorted(
        reports.top_products(all_sales)
    )


def test_top_products_full_scan_runs_only_when_returns_leave_too_few_candidates(
    spark, output, monkeypatch
):
    monkeypatch.setattr(live_reports, "LEADERS", 12)
    totals, schema = {
        f"P{n:02}": n for n in range(40)
    }, "product_id string, total_revenue long"
    snapshot = live_reports.PRODUCT_REVENUE.start(
        Snapshot.open(spark, output),
        create_local_dataframe(spark, totals.items(), schema),
    )
    snapshot = live_reports.stage_top_products(snapshot).publish()
    for deltas, expected_scans in [
        ({"P03": 100, "P39": -39}, 0),
        ({"P03": -100, "P38": -38, "P37": -37}, 1),
    ]:
        totals |= {
            product_id: totals[product_id] + delta
            for product_id, delta in deltas.items()
        }
        staged = live_reports.PRODUCT_REVENUE.add(
            snapshot, create_local_dataframe(spark, deltas.items(), schema)
        )
        with mock.patch.object(
            RunningTotals, "read", autospec=True, side_effect=RunningTotals.read
        ) as read_spy:
            snapshot = live_reports.stage_top_products(staged).publish()
        expected = sorted(totals, key=totals.get, reverse=True)[:10]
        assert [
            row[1] for row in collect_sorted(snapshot.read("top_products"))
        ] == expected and read_spy.call_count == expected_scans


def test_streaming_segments_match_batch_and_pick_up_new_model(
    spark, odd_dir, all_sales, run_feed, inbox, models, output
):
    locations = attach_warehouse(spark, odd_dir), models, output
    run_feed(live_reports.start_customer_segments, *locations)
    totals = reports.customer_totals(all_sales)
    assigned_df = live_reports.read_live_report(spark, output, "customer_segments")
    assert collect_sorted(assigned_df) == collect_sorted(
        MODELS.kmeans_model.assign(totals)
    )

    new_model = SegmentModel([[5.0, 5.0], [9000.0, 5.0]])
    save_models(spark, models, Models(kmeans_model=new_model))
    live_reports.start_customer_segments(
        read_checkout_stream(spark, inbox), *locations, interval=None
    ).awaitTermination()
    assert collect_sorted(
        live_reports.read_live_report(spark, output, "customer_segments")
    ) == collect_sorted(new_model.assign(totals))


def test_each_suspicious_payment_emits_one_alert(spark, odd, run_feed, models, output):
    run_feed(scoring.start_payment_alerts, models, output)
    snapshot = Snapshot.open(spark, output)
    feed = odd("checkout_feed").distinct()
    assert collect_sorted(
        snapshot.read("checked_payments"), "feed_id"
    ) == collect_sorted(feed.dropna(subset="amount"), "feed_id")
    assert collect_sorted(snapshot.read("payment_alerts"), "feed_id") == collect_sorted(
        feed.filter("amount >= 1000"), "feed_id"
    )


def test_replay_of_published_batch_is_skipped(
    spark, inbox, models, output, monkeypatch
):
    def process_checkouts(*feed_ids: int) -> None:
        checkouts = make_df(
            spark, CHECKOUT_FEED_SCHEMA, ({"feed_id": n} for n in feed_ids), amount=5000
        )
        checkouts.write.parquet(f"{inbox}/{len(feed_ids)}")
        scoring.start_payment_alerts(
            read_checkout_stream(spark, inbox), models, output, interval=None
        ).awaitTermination()

    def publish_then_crash(staged: Snapshot, original_publish=Snapshot.publish) -> None:
        original_publish(staged)
        raise RuntimeError("stopped after publishing")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after publishing"
    ):
        patch.setattr(Snapshot, "publish", publish_then_crash)
        process_checkouts(1)
    process_checkouts(1, 2)
    assert collect_sorted(
        Snapshot.open(spark, output).read("payment_alerts"), "feed_id"
    ) == [(1,), (2,)]


def test_deduplication_state_uses_rocksdb_without_changing_session_conf(
    spark, odd, inbox, models, output
):
    odd("checkout_feed").write.parquet(f"{inbox}/1")
    query = scoring.start_payment_alerts(
        read_checkout_stream(spark, inbox), models, output, interval=None
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_files_are_processed_regardless_of_modification_time(
    spark, inbox, models, output
):
    for feed_id, file_times in ((1, None), (2, (10**9, 10**9))):
        make_df(
            spark, CHECKOUT_FEED_SCHEMA, [{"feed_id": feed_id}] * 20, amount=5000
        ).write.parquet(f"{inbox}/{feed_id}")
        for path in Path(inbox, str(feed_id)).iterdir():
            os.utime(path, file_times)
        scoring.start_payment_alerts(
            read_checkout_stream(spark, inbox), models, output, interval=None
        ).awaitTermination()
    assert collect_sorted(
        Snapshot.open(spark, output).read("payment_alerts"), "feed_id"
    ) == [(1,), (2,)]


def test_streaming_request_scoring_matches_batch(spark, odd, inbox, models, output):
    requests = odd("score_requests")
    for index, condition in enumerate(["request_id >= 30", "request_id < 30"]):
        requests.filter(condition).write.parquet(f"{inbox}/{index}")
        scoring.start_request_scoring(
            read_request_stream(spark, inbox), models, output, interval=None
        ).awaitTermination()
    responses = collect_sorted(scoring.read_score_responses(spark, output))
    assert responses == collect_sorted(score_requests(requests, models))
    outcomes = {
        (status, revenue is not None, fraud is not None)
        for _, status, revenue, fraud in responses
    }
    assert outcomes == {
        ("ok", True, False),
        ("ok", False, True),
        ("invalid", False, False),
        ("unknown", False, False),
    }


def test_scoring_does_not_start_without_both_models(spark, inbox, output, tmp_path):
    save_models(spark, str(tmp_path / "models"), Models(sales_model=MODELS.sales_model))
    with pytest.raises(MissingModelError, match="fraud_model"):
        scoring.start_request_scoring(
            read_request_stream(spark, inbox), str(tmp_path / "models"), output
        )


def test_restart_scores_with_latest_models(spark, inbox, models, output):
    for feed_id in (1, 2):
        checkouts = make_df(
            spark,
            CHECKOUT_FEED_SCHEMA,
            [{"feed_id": 1}, {"feed_id": feed_id}],
            quantity=1,
            discount=0,
            amount=5,
        )
        checkouts.write.parquet(f"{inbox}/{feed_id}")
        scoring.start_scored_ingest(
            read_checkout_stream(spark, inbox), output, models, interval=None
        ).awaitTermination()
        save_models(
            spark, models, Models(sales_model=TabulatedForest([], [], [99.0], trees=1))
        )
    scores = Snapshot.open(spark, output).read("checkout_scores")
    assert collect_sorted(
        scores, "sale_id", "model_version", "predicted_revenue", "fraud"
    ) == [
        (10001, 1, 10, 0),
        (10002, 2, 99, 0),
    ]


def test_out_of_order_exports_build_same_star_schema_as_batch_load(
    spark, odd, tmp_path, inbox, output
):
    rows = sorted(
        generate_edge_case_tables()["sales_raw"], key=lambda row: row["line_no"]
    )
    previous_dates = set()
    for index, batch in enumerate([rows[60:150], rows[150:], rows[:60]]):
        write_csv(
            tmp_path / "inbox" / f"{index}.csv",
            NUMBERED_SALES_EXPORT_SCHEMA.names,
            batch,
        )
        ingest.start_export_load(
            read_sales_export_stream(spark, inbox), output, interval=None
        ).awaitTermination()
        warehouse = Snapshot.open(spark, output)
        dates = set(collect_sorted(warehouse.read("dim_date"), "date_id", "order_date"))
        assert previous_dates <= dates and sorted(dict(dates)) == list(
            range(1, len({day for _, day in dates}) + 1)
        )
        previous_dates = dates

    valid_sales = star.with_day_and_revenue(odd("sales_raw")).filter(
        "order_day IS NOT NULL"
    )
    expected_facts = get_first_row_per_key(
        star.to_sales_fact_rows(valid_sales, warehouse.read("dim_date")),
        "sale_id",
        "line_no",
    )
    assert collect_sorted(warehouse.read("fact_sales")) == collect_sorted(
        expected_facts
    )
    for dimension in star.DIMENSIONS:
        expected_dim = get_first_row_per_key(
            star.to_dimension_rows(valid_sales, dimension), dimension.key, "line_no"
        )
        assert collect_sorted(warehouse.read(dimension.table)) == collect_sorted(
            expected_dim
        )
    assert warehouse.read("quarantine_sales").count() == len(rows) - valid_sales.count()


def test_upserting_one_sale_writes_one_row(spark, tmp_path, inbox, output):
    sales = [
        {
            "line_no": 10 + n,
            "transaction_id": n,
            "order_date": "2025-01-01",
            "quantity": 1,
        }
        for n in range(50)
    ]
    for name, batch in (
        ("all", sales),
        ("earlier", [sales[7] | {"line_no": 1, "quantity": 9}]),
    ):
        write_csv(tmp_path / "inbox" / f"{name}.csv", list(sales[0]), batch)
        ingest.start_export_load(
            read_sales_export_stream(spark, inbox), output, interval=None
        ).awaitTermination()
    warehouse = Snapshot.open(spark, output)
    assert [
        warehouse.read("fact_sales", [part]).count()
        for part in warehouse.parts("fact_sales")
    ] == [50, 1]
    assert collect_sorted(warehouse.read("fact_sales"), "sale_id", "quantity") == [
        (n, 9 if n == 7 else 1) for n in range(50)
    ]


def test_export_load_deduplicates_within_batch(spark, tmp_path, inbox, output):
    base_sale = {"order_date": "2025-01-01", "store_id": "S1"}
    sales = [
        base_sale | {"line_no": line, "transaction_id": key}
        for line, key in ((3, 1), (2, 1), (2, 1), (4, 2))
    ]
    write_csv(tmp_path / "inbox" / "sales.csv", list(sales[0]), sales)
    ingest.start_export_load(
        read_sales_export_stream(spark, inbox), output, interval=None
    ).awaitTermination()
    warehouse = Snapshot.open(spark, output)
    assert collect_sorted(warehouse.read("fact_sales"), "sale_id", "line_no") == [
        (1, 2),
        (2, 4),
    ]
    assert collect_sorted(warehouse.read("dim_store"), "store_id", "line_no") == [
        ("S1", 2)
    ]


def test_export_load_tolerates_missing_line_numbers_and_malformed_files(
    spark, tmp_path, inbox, output
):
    # Two synthetic files that are not valid exports.
    (tmp_path / "inbox" / "broken.csv").write_text('"never closed\n1,2\n')
    (tmp_path / "inbox" / "notes [1].txt").write_text("remember\nthe milk\n")
    base_sale = {
        "transaction_id": 1,
        "order_date": "2025-01-01",
        "store_id": "S1",
        "price": 2,
    }
    for quantities, columns in (
        ([3, 4], SALES_EXPORT_SCHEMA.names),
        ([5], SALES_EXPORT_SCHEMA.names[::-1]),
    ):
        write_csv(
            tmp_path / "inbox" / f"{quantities[0]}.csv",
            columns,
            [base_sale | {"quantity": n} for n in quantities],
        )
        ingest.start_export_load(
            read_sales_export_stream(spark, inbox), output, interval=None
        ).awaitTermination()
    warehouse = Snapshot.open(spark, output)
    assert collect_sorted(warehouse.read("fact_sales"), "sale_id", "revenue") == [
        (1, 6)
    ]
    assert collect_sorted(warehouse.read("quarantine_sales"), "reason") == [
        ("bad_date:order_date",),
        ("malformed_header",),
    ]
    assert not any(check_warehouse(warehouse).values())
