"""Tests for the model trials and the hourly job."""

from unittest import mock

import pytest

from tests.laws import (
    assert_close_fit,
    assert_flags_outliers,
    assert_flags_above_p95,
    assert_kmeans_converged,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import SimulatedCrash, write_csv
from tillwright.jobs import hourly, trials
from tillwright.schemas import PAYMENTS_SCHEMA, SALES_EXPORT_SCHEMA


def test_revenue_trial_is_evaluated_on_holdout_set(given):
    sales = given("sales_raw")
    trial = trials.revenue_trial(sales)
    rows = trial.rows.join(
        sales.select("line_no", "quantity", "discount"), "line_no"
    ).toPandas()
    train = rows[rows.subset == "train"]
    test = rows[rows.subset == "test"].astype({"revenue": float})
    assert (
        len(rows)
        == trial.row_count
        == sales.dropna(subset=["price", "quantity", "discount"]).count()
    )
    assert abs(len(test) - 0.2 * len(rows)) <= 2 * len(rows) ** 0.5
    assert_close_fit(train)
    errors = test.predicted_revenue - test.revenue
    assert (
        errors.abs().mean()
        < (train.revenue.astype(float).mean() - test.revenue).abs().mean()
    )
    assert trial.outcome == pytest.approx((errors**2).mean() ** 0.5)


def test_fraud_trial_reports_anomaly_count(given):
    trial = trials.run_fraud_trial(given("transactions_raw"))
    rows = trial.rows.toPandas()
    assert (
        len(rows)
        == trial.row_count
        == given("transactions_raw").dropna(subset="amount").count()
    )
    assert set(rows.anomaly) == {-1, 1} and set(rows.anomaly_count) == {
        trial.outcome
    } == {rows.anomaly.eq(-1).sum()}
    assert_flags_above_p95(rows.amount, rows.anomaly_score, rows.anomaly == -1)
    assert_flags_outliers(rows.amount, rows.anomaly == -1, rows.amount)


def test_segment_trial_clusters_summed_unit_prices(given):
    trial = trials.run_price_segments_trial(given("sales_raw"))
    rows = trial.rows.toPandas()
    price_totals = (
        given("sales_raw")
        .select("customer_id", "price")
        .toPandas()
        .groupby("customer_id")
        .price.sum()
    )
    assert rows.set_index("customer_id").total_price.to_dict() == price_totals.to_dict()
    assert_kmeans_converged(
        rows, ["total_price", "total_quantity"], ["centre_price", "centre_quantity"]
    )
    assert (trial.row_count, trial.outcome) == (
        len(rows),
        rows.segment.value_counts().max(),
    )


def test_trials_return_no_rows_when_export_is_missing(spark, tmp_path):
    sales = trials.read_trial_sales(spark, str(tmp_path / "absent"))
    sales_trials = (
        trials.revenue_trial,
        trials.run_price_segments_trial,
        trials.run_similar_products_trial,
    )
    results = [run_trial(sales) for run_trial in sales_trials]
    results.append(
        trials.run_fraud_trial(
            trials.read_trial_payments(spark, str(tmp_path / "absent"))
        )
    )
    assert all(trial.row_count == 0 and trial.rows.isEmpty() for trial in results)


def test_trial_validates_only_required_columns_and_counts_rejected_rows(
    spark, tmp_path, caplog
):
    sales = [
        {
            "customer_id": f"C{n}",
            "product_id": "P",
            "age": "30.0",
            "price": n,
            "quantity": 1,
        }
        for n in range(9)
    ]
    sales += [
        sales[0] | {"customer_id": "C9", "discount": "none"},
        sales[0] | {"customer_id": "X", "price": "12,50"},
    ]
    export_path = write_csv(
        tmp_path / "sales" / "1.csv", SALES_EXPORT_SCHEMA.names, sales
    )
    trial = trials.run_price_segments_trial(trials.read_trial_sales(spark, export_path))
    assert (trial.row_count, trial.refused) == (
        10,
        1,
    ) and "bad_value:price" in caplog.text

    payments = [
        {"amount": amount, "transaction_time": "2025-01-01T10:00:00"}
        for amount in (5, 6, "lots")
    ]
    export_path = write_csv(
        tmp_path / "payments" / "1.csv", PAYMENTS_SCHEMA.names, payments
    )
    trial = trials.run_fraud_trial(trials.read_trial_payments(spark, export_path))
    assert (trial.row_count, trial.refused) == (2, 1)


@pytest.fixture
def locations(odd_dir, tmp_path) -> dict[str, str]:
    tables = generate_edge_case_tables()
    return {
        "warehouse": str(tmp_path / "warehouse"),
        "feed": f"{odd_dir}/checkout_feed.parquet",
        "sales_export": write_csv(
            tmp_path / "sales" / "1.csv", SALES_EXPORT_SCHEMA.names, tables["sales_raw"]
        ),
        "payments_export": write_csv(
            tmp_path / "payments" / "1.csv",
            PAYMENTS_SCHEMA.names,
            tables["transactions_raw"],
        ),
    }


def test_failed_trial_is_retried_once_and_does_not_block_other_trials(spark, locations):
    with mock.patch.object(
        trials, "revenue_trial", side_effect=SimulatedCrash
    ) as mock_trial:
        reports = hourly.run_hourly_tasks(spark, **locations)
    assert mock_trial.call_count == 2
    assert [report.status for report in reports] == [
        "done",
        "done",
        "failed",
        "done",
        "done",
        "done",
    ]
    assert reports[0] == ("bootstrap", "done", 14, None, None)


def test_append_retry_after_publish_is_idempotent(spark, locations, tmp_path):
    locations |= {
        "sales_export": str(tmp_path / "absent"),
        "payments_export": str(tmp_path / "absent"),
    }
    original_append = hourly.append_checkouts
    snapshots = []

    def append_then_fail_once(*args):
        snapshots.append(original_append(*args))
        if len(snapshots) == 1:
            raise SimulatedCrash
        return snapshots[-1]

    with mock.patch.object(hourly, "append_checkouts", append_then_fail_once):
        reports = hourly.run_hourly_tasks(spark, **locations)
    assert [report.status for report in reports] == ["done"] * 2 + ["skipped"] * 4
    assert (
        snapshots[0] == snapshots[1]
        and reports[1].row_count == 2 * snapshots[0].read("checkout_ledger").count()
    )


def test_failed_append_blocks_downstream_tasks(spark, locations, tmp_path):
    reports = hourly.run_hourly_tasks(
        spark, **locations | {"feed": str(tmp_path / "absent")}
    )
    assert [report.status for report in reports] == ["done", "failed"] + ["blocked"] * 4
