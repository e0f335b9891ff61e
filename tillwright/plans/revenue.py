"""Revenue model training, evaluation and serving on the warehouse sales."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.jobs import serving, training
from tillwright.models.revenue import (
    fit_revenue_model,
    pair_mean_baseline,
    filter_training_sales,
)
from tillwright.models.store import Models, save_models
from tillwright.operators.metrics import errors_by_category
from tillwright.sources.scratch import new_scratch_location
from tillwright.sources.tables import read_table


def predict_revenue_with_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue for each sale, save the model, publish the predictions and log the error metrics."""
    training_result = training.train_revenue(read_table(spark, data_dir, "wh_sales"))
    training.publish_training_results(
        spark,
        [training_result],
        new_scratch_location(spark, "models"),
        new_scratch_location(spark, "results"),
    )
    return training_result.scored.select(
        "sale_id", "quantity", "discount", "revenue", "predicted_revenue"
    )


def revenue_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and read back RMSE and MAE for a baseline that predicts mean revenue per (quantity, discount) pair."""
    metrics = training.error_metrics(
        "pair_mean", pair_mean_baseline(read_table(spark, data_dir, "wh_sales"))
    )
    results = training.log_metrics(
        spark, new_scratch_location(spark, "results"), metrics
    )
    return results.read("model_metrics").drop("timestamp")


REVENUE_ERROR_METRICS_SQL = """
WITH errors AS (
    SELECT avg(revenue) OVER (PARTITION BY quantity, discount) - revenue AS miss
    FROM wh_sales
    WHERE quantity IS NOT NULL AND discount IS NOT NULL AND revenue IS NOT NULL
)
SELECT 'pair_mean' AS model_name, unnest(['rmse', 'mae']) AS metric_name,
       unnest([sqrt(avg(miss * miss)), avg(abs(miss))]) AS metric_value, count(*) AS rows_scored
FROM errors
"""


def revenue_errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction errors by product category, showing where the model over- or underpredicts."""
    sales_df = filter_training_sales(read_table(spark, data_dir, "wh_sales"))
    return errors_by_category(
        fit_revenue_model(sales_df).predict(sales_df),
        read_table(spark, data_dir, "wh_products"),
    )


def serve_revenue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the revenue requests with a saved and reloaded model."""
    models_dir = new_scratch_location(spark, "models")
    save_models(
        spark,
        models_dir,
        Models(sales_model=fit_revenue_model(read_table(spark, data_dir, "wh_sales"))),
    )
    return serving.score_revenue_requests(
        read_table(spark, data_dir, "score_requests"), models_dir
    )
