"""Train models on the warehouse, save them, publish their results and log evaluation metrics."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwright.models.fraud import fit_fraud_model
from tillwright.models.revenue import fit_revenue_model, filter_training_sales
from tillwright.models.segments import FEATURES, fit_segment_model
from tillwright.models.store import Models, publish_with_models, save_models
from tillwright.operators.baskets import basket
from tillwright.operators.correlation import PurchaseMatrix
from tillwright.operators.metrics import classification_report, regression_metrics
from tillwright.operators.recommendations import recommend_products
from tillwright.operators.reports import customer_totals
from tillwright.operators.silhouette import estimate_silhouette
from tillwright.schemas import METRIC_LOG_SCHEMA, RESULT_SCHEMAS
from tillwright.session import create_local_dataframe, run_concurrently
from tillwright.sources.scratch import checkpoint
from tillwright.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


class Metric(NamedTuple):
    """One row of the metric log, without its timestamp."""

    model_name: str
    metric_name: str
    metric_value: float | None
    rows_scored: int


@dataclass(frozen=True)
class TrainingResult:
    """Output of one training run: the scored input, tables to publish, models to save and metrics to log."""

    scored: DataFrame
    tables: dict[str, DataFrame]
    models: dict[str, object] = field(default_factory=dict)
    metrics: Sequence[Metric] = ()


def error_metrics(model_name: str, predictions: DataFrame) -> list[Metric]:
    """Return the RMSE and MAE of revenue predictions as metric log rows."""
    errors = regression_metrics(predictions).first()
    return [
        Metric(model_name, name, errors[name], errors.rows_scored)
        for name in ("rmse", "mae")
    ]


def train_revenue(sales: DataFrame, seed: int = 42) -> TrainingResult:
    """Fit the revenue model and score every sale."""
    model = fit_revenue_model(sales, seed=seed)
    scored = model.predict(sales)
    metrics = error_metrics("sales_model", scored)
    return TrainingResult(
        scored,
        _select_result_table("predictions_sales", scored),
        {"sales_model": model},
        metrics,
    )


def train_segments(
    sales: DataFrame, seed: int = 42, with_silhouette: bool = True
) -> TrainingResult:
    """Cluster the customers by their totals."""
    customers = checkpoint(customer_totals(sales))
    model = fit_segment_model(customers, seed=seed)
    scored = model.assign(customers)
    metrics = []
    if with_silhouette:
        estimate = estimate_silhouette(scored, FEATURES).first()
        metrics.append(
            Metric(
                "segmentation",
                "silhouette_score",
                estimate.silhouette,
                estimate.customer_count,
            )
        )
    return TrainingResult(
        scored,
        _select_result_table("customer_segments", scored),
        {"kmeans_model": model},
        metrics,
    )


def train_fraud(payments: DataFrame, seed: int = 42) -> TrainingResult:
    """Fit the fraud model, score the payments, and evaluate the predictions against the labels for ``fraud_report``."""
    model = fit_fraud_model(payments, seed=seed)
    scored = model.flag(payments).withColumnRenamed("fraud", "fraud_prediction")
    report = classification_report(scored, flag="fraud_prediction")
    return TrainingResult(
        scored,
        _select_result_table("fraud_predictions", scored) | {"fraud_report": report},
        {"fraud_model": model},
    )


def train_recommender(sales: DataFrame) -> TrainingResult:
    """Compute recommendations for every product. There is no separate model artifact."""
    recs = recommend_products(PurchaseMatrix.of(basket(sales)))
    return TrainingResult(recs, _select_result_table("product_recommendations", recs))


def _select_result_table(table: str, scored: DataFrame) -> dict[str, DataFrame]:
    return {table: scored.select(*RESULT_SCHEMAS[table].names)}


def train_all(
    sales: DataFrame, payments: DataFrame, seed: int = 42
) -> list[TrainingResult]:
    """Train the three models and the recommender concurrently."""
    tasks = {
        "revenue": lambda: train_revenue(filter_training_sales(sales), seed),
        "segments": lambda: train_segments(sales, seed),
        "fraud": lambda: train_fraud(payments.filter("amount IS NOT NULL"), seed),
        "recommender": lambda: train_recommender(sales),
    }
    return list(run_concurrently(sales.sparkSession, tasks).values())


def train_and_score(
    spark: SparkSession,
    warehouse: str,
    models_path: str,
    results_path: str,
    seed: int = 42,
) -> Snapshot:
    """Train the three models and the recommender on one warehouse snapshot, and publish them together."""
    source = Snapshot.open(spark, warehouse)
    training_results = train_all(
        source.read("fact_sales"), source.read("fact_transactions"), seed
    )
    return publish_training_results(
        spark,
        training_results,
        models_path,
        results_path,
        trained_on=[source.version, seed],
    )


def retrain_scoring_models(
    spark: SparkSession, warehouse: str, models_path: str, seed: int = 42
) -> int:
    """Refit and save only the revenue and fraud models, and return the new model store version."""
    source = Snapshot.open(spark, warehouse)
    tasks = {
        "sales_model": lambda: fit_revenue_model(source.read("fact_sales"), seed=seed),
        "fraud_model": lambda: fit_fraud_model(
            source.read("fact_transactions"), seed=seed
        ),
    }
    return save_models(spark, models_path, Models(**run_concurrently(spark, tasks)))


def publish_training_results(
    spark: SparkSession,
    training_results: Iterable[TrainingResult],
    models_path: str,
    results_path: str,
    **metadata: object
) -> Snapshot:
    """Atomically replace the models and result tables and append to the metric log."""
    tables, fitted_models, metrics = {}, {}, []
    for result in training_results:
        tables |= result.tables
        fitted_models |= result.models
        metrics += result.metrics
    snapshot = Snapshot.open(spark, results_path).create_missing(RESULT_SCHEMAS)
    staged = snapshot.stage(replace=tables, append=_build_metric_log(spark, metrics))
    return publish_with_models(
        staged.mark(**metadata), models_path, Models(**fitted_models)
    )


def log_metrics(
    spark: SparkSession,
    results_path: str,
    metrics: Sequence[Metric],
    at: datetime | None = None,
) -> Snapshot:
    """Append metrics to ``model_metrics`` with a shared timestamp, which defaults to the current UTC time."""
    snapshot = Snapshot.open(spark, results_path).create_missing(
        {"model_metrics": METRIC_LOG_SCHEMA}
    )
    return snapshot.stage(append=_build_metric_log(spark, metrics, at)).publish()


def _build_metric_log(
    spark: SparkSession, metrics: Sequence[Metric], at: datetime | None = None
) -> dict[str, DataFrame]:
    if not metrics:
        return {}
    for metric in metrics:
        log.info("%s %s = %s over %d rows", *metric)
    at = at or datetime.now(UTC).replace(tzinfo=None)
    return {
        "model_metrics": create_local_dataframe(
            spark, [(*metric, at) for metric in metrics], METRIC_LOG_SCHEMA
        ).coalesce(1)
    }
