"""End-to-end training runs on the prebuilt warehouse tables."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from tillwright.errors import MissingModelError
from tillwright.jobs import drift, training
from tillwright.jobs.checkouts import append_checkouts
from tillwright.models.fraud import fit_fraud_model
from tillwright.models.revenue import fit_revenue_model, filter_training_sales
from tillwright.models.segments import fit_segment_model
from tillwright.models.store import Models, load_models, save_models
from tillwright.operators.constraints import REVENUE_OVERFLOW
from tillwright.operators.joins import union_all
from tillwright.operators.reports import customer_totals
from tillwright.plans.recommendations import TOP_FIVE_SQL
from tillwright.plans.warehouse import PRICED_CHECKOUTS_SQL
from tillwright.schemas import RESULT_SCHEMAS
from tillwright.session import create_local_dataframe, run_concurrently
from tillwright.sources.scratch import checkpoint, new_scratch_location
from tillwright.sources.tables import attach_warehouse, read_table

# Source expressions for the long-format (item, other, value) columns of each result table.
_LONG_FORMAT_COLUMNS = {
    "predictions_sales": ("sale_id", "NULL", "predicted_revenue"),
    "customer_segments": ("customer_id", "NULL", "segment"),
    "fraud_predictions": ("transaction_id", "NULL", "fraud_prediction"),
    "product_recommendations": ("product_id", "recommended_product", "score"),
    "model_metrics": ("model_name", "metric_name", "metric_value"),
}


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and return the union of all five published result tables in long format."""
    warehouse = attach_warehouse(spark, data_dir, "fact_sales", "fact_transactions")
    models_dir = new_scratch_location(spark, "models")
    results = training.train_and_score(
        spark, warehouse, models_dir, new_scratch_location(spark, "results")
    )
    return union_all(
        results.read(table).selectExpr(
            f"'{table}' AS result",
            f"string({item}) AS item",
            f"string({other}) AS other",
            f"double({value}) AS value",
        )
        for table, (item, other, value) in _LONG_FORMAT_COLUMNS.items()
    )


def retrain_and_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result table's row count after initial training and after retraining with the checkout feed."""
    warehouse = attach_warehouse(spark, data_dir, "fact_sales", "fact_transactions")
    models_dir = new_scratch_location(spark, "models")
    results_dir = new_scratch_location(spark, "results")
    initial_counts = training.train_and_score(
        spark, warehouse, models_dir, results_dir
    ).row_counts(RESULT_SCHEMAS)
    append_checkouts(
        read_table(spark, data_dir, "checkout_feed"),
        warehouse,
        rules=[REVENUE_OVERFLOW],
    )
    retrained_counts = training.train_and_score(
        spark, warehouse, models_dir, results_dir
    ).row_counts(RESULT_SCHEMAS)
    rows = [
        (table, initial_counts[table], retrained_counts[table])
        for table in RESULT_SCHEMAS
    ]
    return create_local_dataframe(
        spark, rows, "table_name string, rows_after_first long, rows_after_second long"
    )


RESULT_SIZES_SQL = f"""
SELECT 'predictions_sales' AS table_name, count(*) AS size
FROM {{sales}}
WHERE quantity IS NOT NULL AND discount IS NOT NULL AND revenue IS NOT NULL
UNION ALL SELECT 'customer_segments', count(DISTINCT customer_id) FROM {{sales}}
UNION ALL SELECT 'fraud_predictions', count(amount) FROM {{payments}}
UNION ALL SELECT 'product_recommendations', count(*) FROM ({TOP_FIVE_SQL})
UNION ALL SELECT 'model_metrics', 3 * {{runs}}
"""

RETRAIN_AND_REPUBLISH_SQL = f"""
WITH added AS (SELECT * FROM ({PRICED_CHECKOUTS_SQL}) WHERE revenue_fits),
later_sales AS (SELECT * FROM wh_sales UNION ALL BY NAME SELECT * FROM added),
later_payments AS (SELECT amount FROM wh_transactions UNION ALL SELECT amount FROM added)
SELECT table_name, earlier.size AS rows_after_first, later.size AS rows_after_second
FROM ({RESULT_SIZES_SQL.format(sales="wh_sales", payments="wh_transactions", runs=1)}) earlier
JOIN ({RESULT_SIZES_SQL.format(sales="later_sales", payments="later_payments", runs=2)}) later USING (table_name)
"""


def model_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between the training fact tables and the checkout feed, with model metrics on both."""
    warehouse = attach_warehouse(spark, data_dir, "fact_sales", "fact_transactions")
    models_dir = new_scratch_location(spark, "models")
    report_dir = new_scratch_location(spark, "drift")
    training.retrain_scoring_models(spark, warehouse, models_dir)
    return drift.report_drift(
        spark, warehouse, f"{data_dir}/checkout_feed.parquet", models_dir, report_dir
    ).drop("timestamp")


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model, count predictions changed by a save/load round trip and report if loading fails without it."""
    sales_df = read_table(spark, data_dir, "wh_sales")
    payments_df = read_table(spark, data_dir, "wh_transactions").filter(
        "amount IS NOT NULL"
    )
    customers_df = checkpoint(customer_totals(sales_df))
    fit_actions = {
        "sales_model": lambda: fit_revenue_model(sales_df),
        "kmeans_model": lambda: fit_segment_model(customers_df),
        "fraud_model": lambda: fit_fraud_model(payments_df),
    }
    fitted = Models(**run_concurrently(spark, fit_actions))
    models_dir = new_scratch_location(spark, "models")
    save_models(spark, models_dir, fitted)
    loaded = load_models(spark, models_dir)

    fraud_predictions_df = fitted.fraud_model.flag(payments_df).selectExpr(
        "amount", "fraud AS before"
    )
    revenue_predictions_df = fitted.sales_model.predict(
        filter_training_sales(sales_df)
    ).withColumnRenamed("predicted_revenue", "before")
    comparisons = {
        "sales_model": loaded.sales_model.predict(revenue_predictions_df).select(
            "before", "predicted_revenue"
        ),
        "kmeans_model": customers_df.select(
            fitted.kmeans_model.segment(), loaded.kmeans_model.segment()
        ),
        "fraud_model": loaded.fraud_model.flag(fraud_predictions_df).select(
            "before", "fraud"
        ),
    }
    return union_all(
        comparison_df.toDF("before", "after").selectExpr(
            f"'{name}' AS model_name",
            "count(*) AS rows_scored",
            "count_if(NOT before <=> after) AS rows_changed",
            f"{_load_fails_on_missing_model(spark, dataclasses.replace(fitted, **{name: None}), name)} AS refused_without",
        )
        for name, comparison_df in comparisons.items()
    )


MODEL_STORE_ROUND_TRIP_SQL = """
SELECT 'sales_model' AS model_name, count(*) AS rows_scored, 0::BIGINT AS rows_changed, true AS refused_without
FROM wh_sales
WHERE quantity IS NOT NULL AND discount IS NOT NULL AND revenue IS NOT NULL
UNION ALL SELECT 'kmeans_model', count(DISTINCT customer_id), 0, true FROM wh_sales
UNION ALL SELECT 'fraud_model', count(amount), 0, true FROM wh_transactions
"""


def _load_fails_on_missing_model(
    spark: SparkSession, incomplete_models: Models, missing_model_name: str
) -> bool:
    """Save the incomplete models and return whether loading raises a ``MissingModelError`` naming the missing one."""
    models_dir = new_scratch_location(spark, "models")
    save_models(spark, models_dir, incomplete_models)
    try:
        load_models(spark, models_dir)
    except MissingModelError as error:
        return missing_model_name in str(error)
    return False
