"""Measure data drift and model performance on new checkouts to indicate whether retraining is needed."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from tillwright.jobs.checkouts import read_feed
from tillwright.models.store import Models, load_models
from tillwright.operators.checkouts import deduplicate_checkouts, validate_checkouts
from tillwright.operators.constraints import REVENUE_OVERFLOW
from tillwright.operators.distributions import compute_ks_distances
from tillwright.operators.metrics import regression_metrics
from tillwright.schemas import DRIFT_LOG_SCHEMA
from tillwright.session import create_local_dataframe, run_concurrently
from tillwright.sources.scratch import materialize, temporary_materializations
from tillwright.sources.snapshots import Snapshot


def report_drift(
    spark: SparkSession, warehouse: str, feed_path: str, models: str, report_path: str
) -> DataFrame:
    """Append one row per feature to ``model_drift`` at ``report_path`` and return those rows. No models are trained.

    ``distance`` is the Kolmogorov-Smirnov distance between the fact tables and the feed. The metrics are the revenue
    model's RMSE for 'revenue' and the fraction of rows flagged by the fraud detector for 'amount'.
    """
    stored_models = load_models(spark, models, "sales_model", "fraud_model")
    snapshot = Snapshot.open(spark, warehouse)
    with temporary_materializations(spark):
        validated_df = validate_checkouts(
            deduplicate_checkouts(read_feed(spark, feed_path)), [REVENUE_OVERFLOW]
        )
        new_df = materialize(
            validated_df.filter("reason IS NULL").select(
                "quantity", "discount", "revenue", "amount"
            )
        )
        comparisons = {
            "sales": partial(
                _sales_drift, snapshot.read("fact_sales"), new_df, stored_models
            ),
            "payments": partial(
                _payment_drift,
                snapshot.read("fact_transactions"),
                new_df,
                stored_models,
            ),
        }
        results = run_concurrently(spark, comparisons)
    now = datetime.now(UTC).replace(tzinfo=None)
    drift_df = create_local_dataframe(
        spark,
        [(*row, now) for row in results["sales"] + results["payments"]],
        DRIFT_LOG_SCHEMA,
    )
    Snapshot.open(spark, report_path).stage(
        append={"model_drift": drift_df.coalesce(1)}
    ).publish()
    return drift_df


def _sales_drift(stored: DataFrame, new: DataFrame, models: Models) -> list[tuple]:
    ks_results = compute_ks_distances(stored, new, ["quantity", "discount", "revenue"])
    rmses = [
        regression_metrics(models.sales_model.predict(df)).first().rmse
        for df in (stored, new)
    ]
    return [
        (feature, *result, *(rmses if feature == "revenue" else (None, None)))
        for feature, result in ks_results.items()
    ]


def _payment_drift(stored: DataFrame, new: DataFrame, models: Models) -> list[tuple]:
    flag_rates = [
        models.fraud_model.flag(df).agg(avg("fraud")).first()[0] for df in (stored, new)
    ]
    return [
        (
            "amount",
            *compute_ks_distances(stored, new, ["amount"])["amount"],
            *flag_rates,
        )
    ]
