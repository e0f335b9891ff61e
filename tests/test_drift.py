"""Test Kolmogorov-Smirnov distances and the model drift report."""

import numpy as np
import pytest
from tillwright.jobs.drift import report_drift
from tillwright.operators.distributions import compute_ks_distances
from tillwright.plans.training import model_drift_report


def test_ks_distance_is_none_when_column_is_all_null_on_one_side(spark):
    baseline_df = spark.range(4).selectExpr("id AS a", "id AS b")
    current_df = spark.range(2).selectExpr("NULL AS a", "id AS b")
    assert compute_ks_distances(baseline_df, current_df, ["a", "b"]) == {
        "a": (4, 0, None),
        "b": (4, 2, 0.5),
    }


def test_drift_report_model_metrics_are_within_expected_bounds(spark, given_dir, given):
    report = {
        row.feature: row for row in model_drift_report(spark, given_dir).collect()
    }
    assert report["amount"][-2:] == pytest.approx((0.05, 0.05), abs=0.03)
    assert (
        report["revenue"].stored_metric
        < given("wh_sales").selectExpr("stddev_pop(revenue)").first()[0]
    )
