"""Regression and classification metrics. Each metric is a single aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwright.schemas import MONEY_TOTAL_TYPE


def _prediction_error() -> Column:
    return col("predicted_revenue") - col("revenue").cast("double")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with ``rmse``, ``mae`` and ``rows_scored``, ignoring rows with null actual or predicted revenue."""
    return predictions.select(_prediction_error().alias("error")).selectExpr(
        "sqrt(avg(error * error)) AS rmse",
        "avg(abs(error)) AS mae",
        "count(error) AS rows_scored",
    )


def errors_by_category(predictions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue bias, MAE and RMSE per product category. Errors are aggregated per product before the join."""
    product_errors = (
        predictions.withColumn("error", _prediction_error())
        .groupBy("product_id")
        .agg(
            expr("count(*) AS sales"),
            expr("sum(revenue) AS revenue"),
            expr("sum(error) AS signed"),
            expr("sum(abs(error)) AS absolute"),
            expr("sum(error * error) AS squared"),
        )
    )
    return (
        product_errors.join(products, "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("actual_revenue"),
            expr("sum(signed) / sum(sales) AS mean_error"),
            expr("sum(absolute) / sum(sales) AS mae"),
            expr("sqrt(sum(squared) / sum(sales)) AS rmse"),
        )
    )


def classification_report(
    df: DataFrame, label: str = "is_fraud", flag: str = "fraud"
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy.

    Only rows whose label and flag are both 0 or 1 are evaluated. A ratio with a zero denominator is reported as 0.
    """

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0)"

    count_exprs = ["count(*) AS total"]
    metric_exprs = []
    for c in (0, 1):
        count_exprs += [
            f"count_if(actual = {c}) AS support{c}",
            f"count_if(flagged = {c}) AS predicted{c}",
            f"count_if(actual = {c} AND flagged = {c}) AS correct{c}",
        ]
        metric_exprs += [
            f"{safe_divide(f'correct{c}', f'predicted{c}')} AS precision{c}",
            f"{safe_divide(f'correct{c}', f'support{c}')} AS recall{c}",
            f"{safe_divide(f'2 * correct{c}', f'predicted{c} + support{c}')} AS f{c}",
        ]
    metrics = ("precision", "recall", "f")
    report_rows = {
        "0": [f"{name}0" for name in (*metrics, "support", "predicted")],
        "1": [f"{name}1" for name in (*metrics, "support", "predicted")],
        "accuracy": [safe_divide("correct0 + correct1", "total")] * 3 + ["total"] * 2,
        "macro avg": [f"({name}0 + {name}1) / 2" for name in metrics] + ["total"] * 2,
        "weighted avg": [
            safe_divide(f"{m}0 * support0 + {m}1 * support1", "total") for m in metrics
        ]
        + ["total"] * 2,
    }
    stack_args = ", ".join(
        f"'{row_label}', {', '.join(values)}"
        for row_label, values in report_rows.items()
    )
    return (
        df.select(col(label).alias("actual"), col(flag).alias("flagged"))
        .filter("actual IN (0, 1) AND flagged IN (0, 1)")
        .selectExpr(*count_exprs)
        .selectExpr("*", *metric_exprs)
        .selectExpr(
            f"stack({len(report_rows)}, {stack_args}) AS (label, precision, recall, f1, support, predicted)"
        )
    )
