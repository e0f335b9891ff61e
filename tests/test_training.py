"""Tests for training runs, the model store, the dashboard and the end-to-end pipeline."""

from datetime import datetime
from unittest import mock

import numpy as np
import pytest

from tests.laws import silhouette_scores
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    crash_before_publish,
    write_csv,
)
from tillwright.errors import MissingModelError
from tillwright.jobs import serving
from tillwright.jobs.checkouts import append_checkouts
from tillwright.jobs.dashboard import refresh_dashboard
from tillwright.jobs.end_to_end import run_end_to_end
from tillwright.jobs.training import (
    Metric,
    log_metrics,
    train_and_score,
    train_recommender,
)
from tillwright.models.fraud import FraudModel
from tillwright.models.segments import SegmentModel
from tillwright.models.store import (
    Models,
    load_models,
    publish_with_models,
    save_models,
)
from tillwright.operators import recommendations
from tillwright.plans import reports
from tillwright.plans.recommendations import PRODUCT_RECOMMENDATIONS_SQL
from tillwright.schemas import PAYMENTS_SCHEMA, SALES_EXPORT_SCHEMA
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import attach_warehouse, read_table


def test_training_results_match_logged_metrics_and_saved_models(
    spark, given_dir, given, tmp_path
):
    models_dir = str(tmp_path / "models")
    results = train_and_score(
        spark, attach_warehouse(spark, given_dir), models_dir, str(tmp_path / "results")
    )
    metrics = dict(
        collect_sorted(results.read("model_metrics"), "metric_name", "metric_value")
    )

    predictions = (
        results.read("predictions_sales").join(given("wh_sales"), "sale_id").toPandas()
    )
    errors = predictions.predicted_revenue - predictions.revenue.astype(float)
    assert errors.notna().all()
    assert (metrics["rmse"], metrics["mae"]) == pytest.approx(
        (np.sqrt((errors**2).mean()), errors.abs().mean())
    )

    customers = results.read("customer_segments").toPandas()
    exact_scores = silhouette_scores(
        customers[["total_revenue", "total_quantity"]].to_numpy(float),
        customers.segment.to_numpy(),
    )
    assert metrics["silhouette_score"] == pytest.approx(exact_scores.mean(), abs=0.002)

    expected_recommendations = (
        connect_duckdb(given_dir).sql(PRODUCT_RECOMMENDATIONS_SQL).fetchall()
    )
    assert_same_rows(
        results.read("product_recommendations").collect(), expected_recommendations
    )

    loaded_models = load_models(spark.newSession(), models_dir)
    flagged_df = loaded_models.fraud_model.flag(
        given("wh_transactions").dropna(subset="amount")
    )
    assert collect_sorted(results.read("fraud_predictions")) == collect_sorted(
        flagged_df, "transaction_id", "fraud", "anomaly_score"
    )
    assert (
        results.read("fraud_report").count() == 5
        and results.marks["model_version"] == loaded_models.version
    )


def test_failed_retraining_preserves_previous_results_and_can_be_retried(
    spark, odd_dir, tmp_path
):
    locations = (
        attach_warehouse(spark, odd_dir),
        str(tmp_path / "models"),
        str(tmp_path / "results"),
    )
    first_results = train_and_score(spark, *locations)
    first_models = load_models(spark, locations[1])
    append_checkouts(read_table(spark, odd_dir, "checkout_feed"), locations[0])
    with crash_before_publish():
        train_and_score(spark, *locations)
    assert Snapshot.open(spark, locations[2]) == first_results
    assert load_models(spark, locations[1]) == first_models

    second_results = train_and_score(spark, *locations)
    assert (
        second_results.read("predictions_sales").count()
        > first_results.read("predictions_sales").count()
    )
    assert load_models(spark, locations[1]).sales_model != first_models.sales_model
    metrics = collect_sorted(second_results.read("model_metrics"))
    assert len(metrics) == 6 and set(
        collect_sorted(first_results.read("model_metrics"))
    ) < set(metrics)


def test_models_and_results_are_published_atomically(spark, tmp_path, monkeypatch):
    def publish_model(centre: int) -> None:
        results = Snapshot.open(spark, str(tmp_path / "results"))
        publish_with_models(
            results, str(tmp_path), Models(kmeans_model=SegmentModel([[centre, 0]]))
        )

    def load_current_centre() -> int:
        return load_models(spark, str(tmp_path), "kmeans_model").kmeans_model.centres[
            0
        ][0]

    def publish_then_crash(staged: Snapshot, original_publish=Snapshot.publish) -> None:
        original_publish(staged)
        raise SimulatedCrash

    publish_model(1)
    with crash_before_publish():
        publish_model(2)
    log_metrics(spark, str(tmp_path / "results"), [Metric("m", "rmse", 2.0, 9)])
    save_models(
        spark, str(tmp_path), Models(fraud_model=FraudModel([], [], None, trees=1))
    )
    assert load_current_centre() == 1
    monkeypatch.setattr(Snapshot, "publish", publish_then_crash)
    with pytest.raises(SimulatedCrash):
        publish_model(3)
    assert load_current_centre() == 3


def test_metric_log_is_append_only(spark, tmp_path):
    log_metrics(
        spark,
        str(tmp_path),
        [Metric("m", "rmse", 2.0, 9)],
        at=datetime(2025, 3, 9, 2, 30),
    )
    snapshot = log_metrics(
        spark,
        str(tmp_path),
        [Metric("m", "rmse", None, 0), Metric("m", "mae", None, 0)],
    )
    first, second, third = (
        timestamp
        for (timestamp,) in collect_sorted(snapshot.read("model_metrics"), "timestamp")
    )
    assert first == datetime(2025, 3, 9, 2, 30) and second == third


def test_saving_one_model_preserves_others_and_loading_missing_model_raises(
    spark, tmp_path
):
    fraud_model = FraudModel([0.1], [0.4, 0.7], 0.5, trees=1)
    save_models(
        spark,
        str(tmp_path),
        Models(fraud_model=fraud_model, kmeans_model=SegmentModel([[0, 0]])),
    )
    save_models(spark, str(tmp_path), Models(kmeans_model=SegmentModel([[1, 1]])))
    loaded_models = load_models(spark, str(tmp_path), "fraud_model", "kmeans_model")
    assert loaded_models == Models(
        fraud_model=fraud_model, kmeans_model=SegmentModel([[1, 1]]), version=2
    )
    with pytest.raises(MissingModelError, match="sales_model"):
        load_models(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("serve", "name"),
    [
        (serving.score_revenue_requests, "sales_model"),
        (serving.score_fraud_requests, "fraud_model"),
        (serving.assign_segments, "kmeans_model"),
    ],
)
def test_serving_raises_when_model_is_missing(spark, tmp_path, serve, name):
    with pytest.raises(MissingModelError, match=name):
        serve(spark.range(0), str(tmp_path))


def test_dashboard_panels_match_reports(spark, odd_dir):
    def build_panel_rows(
        name: str, report_fn, item_col: str, value_col: str
    ) -> list[tuple]:
        rows = collect_sorted(report_fn(spark, odd_dir), item_col, value_col)
        return [(name, None if key is None else str(key), total) for key, total in rows]

    expected = [
        *build_panel_rows(
            "revenue_by_date", reports.revenue_by_date, "order_date", "total_revenue"
        ),
        *build_panel_rows(
            "fraud_by_date", reports.fraud_by_date, "txn_date", "fraud_count"
        ),
        *build_panel_rows(
            "top_products", reports.top_products, "product_id", "total_revenue"
        ),
        *build_panel_rows(
            "customer_segments", reports.customer_totals, "customer_id", "total_revenue"
        ),
    ]
    panels = reports.dashboard_refresh(spark, odd_dir).collect()
    assert_same_rows((row[:3] for row in panels), expected)
    assert all(
        (row.segment is not None) == (row.panel == "customer_segments")
        for row in panels
    )


def test_dashboard_handles_missing_model_and_data(spark, odd_dir, tmp_path):
    panels = refresh_dashboard(spark, attach_warehouse(spark, odd_dir), str(tmp_path))
    assert {row.panel for row in panels.collect()} == {
        "revenue_by_date",
        "fraud_by_date",
        "top_products",
    }
    assert refresh_dashboard(spark, str(tmp_path), str(tmp_path)).isEmpty()


def test_pipeline_resumes_from_failed_step_and_reruns_on_new_exports(spark, tmp_path):
    tables = generate_edge_case_tables()
    sales_path = write_csv(
        tmp_path / "sales" / "1.csv", SALES_EXPORT_SCHEMA.names, tables["sales_raw"]
    )
    payments_path = write_csv(
        tmp_path / "payments" / "1.csv",
        PAYMENTS_SCHEMA.names,
        tables["transactions_raw"],
    )
    args = (spark, sales_path, payments_path, str(tmp_path / "root"))
    with crash_before_publish("dashboard"):
        run_end_to_end(*args)
    resumed = run_end_to_end(*args)
    assert (
        resumed.steps_run == ["dashboard"]
        and resumed.panels.select("panel").distinct().count() == 4
    )
    assert run_end_to_end(*args).steps_run == []

    late_fraud = {
        "transaction_id": 999,
        "transaction_time": datetime(2020, 5, 5),
        "is_fraud": 1,
    }
    write_csv(tmp_path / "payments" / "2.csv", PAYMENTS_SCHEMA.names, [late_fraud])
    rerun = run_end_to_end(*args)
    assert rerun.steps_run == ["load", "train", "dashboard"]
    assert collect_sorted(
        rerun.panels.where("item = '2020-05-05'"), "panel", "value"
    ) == [("fraud_by_date", 1)]


def test_recommender_training_prunes_candidates_before_ranking(spark):
    key_exprs = (
        "string(id % 100) AS customer_id",
        "string(pmod(xxhash64(id), 200)) AS product_id",
    )
    sales = spark.range(4000).selectExpr(*key_exprs, "int(1 + id % 7) AS quantity")
    with mock.patch.object(
        recommendations, "_complete_lists", wraps=recommendations._complete_lists
    ) as ranking_spy:
        assert (
            train_recommender(sales).tables["product_recommendations"].count()
            == 5 * 200
        )
    assert ranking_spy.call_args.args[0].count() <= 15 * 200
