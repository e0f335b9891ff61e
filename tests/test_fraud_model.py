"""Tests for the isolation forest fraud model and its reports."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.laws import assert_flags_outliers, assert_flags_above_p95
from tests.support import assert_same_rows, collect_sorted
from tillwright.models.fraud import FraudModel, average_path_length, fit_fraud_model
from tillwright.operators.metrics import classification_report
from tillwright.plans import fraud
from tillwright.session import create_local_dataframe


@pytest.fixture(scope="module")
def flagged(spark, given_dir, given) -> pd.DataFrame:
    scores = fraud.fraud_forest_scores(spark, given_dir)
    return scores.join(
        given("wh_transactions").drop("amount"), "transaction_id"
    ).toPandas()


def make_amounts_df(spark, values):
    return create_local_dataframe(spark, enumerate(values), "n int, amount double")


def test_flags_top_five_percent_of_anomaly_scores(flagged):
    assert (flagged.anomaly_score.isna() == flagged.amount.isna()).all()
    assert (flagged.fraud_prediction.isna() == flagged.amount.isna()).all()
    scored = flagged.dropna(subset="amount")
    assert_flags_above_p95(scored.amount, scored.anomaly_score, scored.fraud_prediction)
    assert_flags_outliers(scored.amount, scored.fraud_prediction, scored.amount)
    assert scored.fraud_prediction.mean() > 0.04
    assert (
        scored.sort_values("amount").anomaly_score.iloc[0]
        > scored.anomaly_score.median()
    )


def test_scores_match_reference_isolation_forest(spark):
    values = np.array([*range(10, 40), 41.5, 300])
    rng = np.random.default_rng(0)

    def simulate_path_length(value: float) -> float:
        node_values, depth = values, 0
        while depth < 5 and len(node_values) > 1:
            split = rng.uniform(node_values.min(), node_values.max())
            node_values = node_values[(node_values < split) == (value < split)]
            depth = depth + 1
        return depth + average_path_length(len(node_values))

    mean_path_lengths = np.array(
        [[simulate_path_length(value) for _ in range(1500)] for value in values]
    ).mean(axis=1)
    expected = 2 ** -(mean_path_lengths / average_path_length(32))
    df = make_amounts_df(spark, values)
    scores = collect_sorted(
        fit_fraud_model(df, trees=1000).score(df), "n", "anomaly_score"
    )
    np.testing.assert_allclose([score for _, score in scores], expected, atol=0.012)


def test_score_join_maps_each_amount_to_its_interval(spark):
    splits = [-1e300, -5.0, 0.0, 1.0, math.nextafter(1.0, 2), 1e300]
    model = FraudModel(
        splits, [interval / 10 for interval in range(7)], threshold=0.3, trees=1
    )
    values = [
        *splits,
        *(math.nextafter(split, -math.inf) for split in splits),
        -0.0,
        1.7e308,
        -1.7e308,
    ]
    intervals = np.searchsorted(splits, values, side="right").tolist()
    scored = (
        model.flag(make_amounts_df(spark, [*values, math.inf, math.nan, None]))
        .orderBy("n")
        .collect()
    )
    expected = [(interval / 10, int(interval > 3)) for interval in intervals] + [
        (None, None)
    ] * 3
    assert [(row.anomaly_score, row.fraud) for row in scored] == expected


def test_frequent_amount_is_not_flagged(spark):
    payments = spark.range(30_000).selectExpr(
        "double(if(id % 3 = 0, 900, id % 500)) AS amount"
    )
    assert (
        fit_fraud_model(payments)
        .flag(payments)
        .where("amount = 900 AND fraud = 1")
        .isEmpty()
    )


@pytest.mark.parametrize("values", [[7.0], [7.0] * 9, [1.0, 2.0]])
def test_amounts_with_equal_scores_are_not_flagged(spark, values):
    df = make_amounts_df(spark, values)
    predictions = fit_fraud_model(df).flag(df).select("anomaly_score", "fraud")
    assert_same_rows(predictions.collect(), [(0.5, 0)] * len(values))


def test_model_depends_on_seed_but_not_partitioning(given):
    model = fit_fraud_model(given("wh_transactions"), trees=10)
    assert (
        fit_fraud_model(
            given("wh_transactions").repartition(5).select("amount"), trees=10
        )
        == model
    )
    assert fit_fraud_model(given("wh_transactions"), trees=10, seed=7) != model


def test_approximate_threshold_is_within_rank_error_tolerance(spark, given_dir):
    rows = fraud.fraud_flags_approx_threshold(spark, given_dir).toPandas()
    (threshold,) = set(rows.threshold)
    assert (rows.anomaly_score <= threshold).mean() >= 0.949 and (
        rows.anomaly_score < threshold
    ).mean() <= 0.951
    assert (rows.fraud_prediction == (rows.anomaly_score > threshold)).all()


def test_serving_uses_training_threshold(spark, given_dir, given, flagged):
    responses = (
        fraud.serve_fraud_requests(spark, given_dir)
        .join(given("score_requests"), "request_id")
        .toPandas()
    )
    assert responses.threshold.unique() == pytest.approx(
        [flagged.anomaly_score.quantile(0.95)]
    )
    assert ((responses.status == "ok") == np.isfinite(responses.amount)).all()
    assert ((responses.status == "ok") == responses.fraud.notna()).all()
    valid = responses[responses.status == "ok"]
    assert_flags_outliers(valid.amount, valid.fraud, flagged.amount)


def test_reports_are_consistent_with_fraud_flags(spark, given_dir, flagged):
    anomalies = flagged[flagged.fraud_prediction == 1]
    by_date = fraud.fraud_flags_by_date(spark, given_dir).toPandas()
    assert by_date.payment_count.sum() == flagged.amount.count()
    assert by_date.agreed_count.sum() == anomalies.is_fraud.eq(1).sum()
    daily_counts = (
        by_date[by_date.flagged_count > 0].dropna().set_index("txn_date").flagged_count
    )
    assert (
        daily_counts.to_dict()
        == anomalies.transaction_time.dt.date.value_counts().to_dict()
    )

    by_customer = fraud.fraud_flags_by_customer(spark, given_dir).where(
        "flagged_count > 0 AND customer_id IS NOT NULL"
    )
    flagged_amounts = anomalies.groupby("customer_id").amount.sum().to_dict()
    assert (
        dict(collect_sorted(by_customer, "customer_id", "flagged_amount"))
        == flagged_amounts
    )

    metrics = fraud.fraud_model_report(spark, given_dir).where("label = '1'").first()
    assert metrics.precision == pytest.approx(
        anomalies.is_fraud.eq(1).sum() / anomalies.is_fraud.isin([0, 1]).sum()
    )
    assert metrics.f1 > 0.7


def test_classification_report_matches_hand_computed_metrics(spark):
    predictions = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1), (None, 1), (1, None)]
    assert_same_rows(
        classification_report(
            create_local_dataframe(spark, predictions, "is_fraud int, fraud int")
        ).collect(),
        [
            ("0", 2 / 3, 2 / 3, 2 / 3, 3, 3),
            ("1", 0.5, 0.5, 0.5, 2, 2),
            ("accuracy", 0.6, 0.6, 0.6, 5, 5),
            ("macro avg", 7 / 12, 7 / 12, 7 / 12, 5, 5),
            ("weighted avg", 0.6, 0.6, 0.6, 5, 5),
        ],
    )
