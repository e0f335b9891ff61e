"""Run four model trials on the raw CSV exports. Nothing is saved, and a missing export is treated as empty."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillwright.functions.csv_fields import Dialect
from tillwright.functions.money import gross_revenue
from tillwright.functions.numbers import anomaly_label
from tillwright.models.fraud import fit_fraud_model
from tillwright.models.revenue import fit_revenue_model, filter_training_sales
from tillwright.models.segments import fit_segment_model
from tillwright.operators.baskets import basket
from tillwright.operators.correlation import PurchaseMatrix, similar_products
from tillwright.operators.csv_lines import is_readable
from tillwright.operators.metrics import regression_metrics
from tillwright.operators.reports import customer_price_totals
from tillwright.operators.sampling import preview, split_holdout
from tillwright.sources.csv_exports import read_payments_export, read_sales_export
from tillwright.sources.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrialResult:
    """A trial's full output, the number of rows, customers or products processed, and its primary metric.

    ``refused`` counts the records rejected because the record or a required value could not be parsed.
    """

    rows: DataFrame
    row_count: int
    outcome: float | None
    refused: int


def read_trial_sales(
    spark: SparkSession, sales_export: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse the sales export once and return the columns used by the trials."""
    columns = [
        "line_no",
        "customer_id",
        "product_id",
        "price",
        "quantity",
        "discount",
        "reason",
    ]
    return read_sales_export(
        spark,
        sales_export,
        dialect,
        missing_ok=True,
        prepare=lambda rows: rows[columns],
    )


def read_trial_payments(
    spark: SparkSession, payments_export: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse the payments export once and return the columns used by the fraud trial."""
    columns = ["transaction_id", "amount", "reason"]
    return read_payments_export(
        spark,
        payments_export,
        dialect,
        missing_ok=True,
        prepare=lambda rows: rows[columns],
    )


def revenue_trial(
    sales: DataFrame, test_share: float = 0.2, seed: int = 42
) -> TrialResult:
    """Fit the revenue model on a training split of the sales. The outcome is its RMSE on the holdout set."""
    sales, rejected_count = _filter_parseable_rows(
        sales, "revenue trial", "line_no", "price", "quantity", "discount"
    )
    split = split_holdout(
        filter_training_sales(sales.withColumn("revenue", gross_revenue())),
        "line_no",
        test_share,
        seed,
    )
    model = fit_revenue_model(
        split.filter("subset = 'train'"), key="line_no", seed=seed
    )
    predictions = model.predict(split).select(
        "line_no", "subset", "revenue", "predicted_revenue"
    )
    errors = regression_metrics(predictions.filter("subset = 'test'")).first()
    log.info("revenue trial: RMSE %s and MAE %s on %d held-out rows", *errors)
    return TrialResult(predictions, split.count(), errors.rmse, rejected_count)


def run_fraud_trial(payments: DataFrame, seed: int = 42) -> TrialResult:
    """Run unsupervised anomaly detection on payment amounts. The outcome is the number of anomalies."""
    payments, rejected_count = _filter_parseable_rows(payments, "fraud trial", "amount")
    valid_payments = payments.filter("amount IS NOT NULL")
    scored = fit_fraud_model(valid_payments, seed=seed).flag(valid_payments)
    row_count, anomaly_count = scored.selectExpr(
        "count(*)", "count_if(fraud = 1)"
    ).first()
    rows = scored.select(
        "transaction_id",
        "amount",
        "anomaly_score",
        anomaly_label("fraud").alias("anomaly"),
        lit(anomaly_count).cast("long").alias("anomaly_count"),
    )
    _log_rows(
        f"fraud trial: {anomaly_count} anomalies",
        preview(rows, ["transaction_id", "amount"]),
    )
    return TrialResult(rows, row_count, float(anomaly_count), rejected_count)


def run_price_segments_trial(sales: DataFrame, seed: int = 42) -> TrialResult:
    """Cluster the customers by summed unit price and quantity. The outcome is the size of the largest segment."""
    sales, rejected_count = _filter_parseable_rows(
        sales, "segment trial", "price", "quantity"
    )
    features = ("total_price", "total_quantity")
    customers = checkpoint(customer_price_totals(sales))
    model = fit_segment_model(customers, features, seed=seed)
    rows = model.assign(customers, features, ("centre_price", "centre_quantity"))
    segment_sizes = [size for _, size in rows.groupBy("segment").count().collect()]
    _log_rows("segment trial", preview(rows, ["customer_id"]))
    return TrialResult(
        rows,
        sum(segment_sizes),
        float(max(segment_sizes)) if segment_sizes else None,
        rejected_count,
    )


def run_similar_products_trial(
    sales: DataFrame, target: str | None = None
) -> TrialResult:
    """Find the five products most similar to ``target``, which defaults to the smallest product id."""
    sales, rejected_count = _filter_parseable_rows(
        sales, "similar products", "quantity"
    )
    matrix = PurchaseMatrix.of(basket(sales))
    matches = checkpoint(similar_products(matrix, target))
    _log_rows("similar products", preview(matches, ["rank"]))
    return TrialResult(
        matches,
        matrix.basket.select("product_id").distinct().count(),
        None,
        rejected_count,
    )


def _filter_parseable_rows(
    rows: DataFrame, trial_name: str, *columns: str
) -> tuple[DataFrame, int]:
    """Return the rows whose ``columns`` parsed successfully and the rejected row count. Log rejections by reason."""
    if "reason" not in rows.columns:
        return rows, 0
    rejected_by_reason = dict(
        rows.filter(~is_readable(*columns)).groupBy("reason").count().collect()
    )
    if rejected_by_reason:
        log.warning(
            "%s: left out %d records: %s",
            trial_name,
            sum(rejected_by_reason.values()),
            rejected_by_reason,
        )
    return rows.filter(is_readable(*columns)).drop("reason"), sum(
        rejected_by_reason.values()
    )


def _log_rows(title: str, rows: list[Row]) -> None:
    log.info("\n  ".join([title, *(str(row.asDict()) for row in rows)]))
