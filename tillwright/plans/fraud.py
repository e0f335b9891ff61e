"""Fraud detection queries on the warehouse payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwright.jobs import serving, training
from tillwright.models.fraud import fit_fraud_model
from tillwright.models.store import Models, save_models
from tillwright.operators import reports
from tillwright.operators.metrics import classification_report
from tillwright.sources.scratch import new_scratch_location
from tillwright.sources.tables import read_table


def store_fraud_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the fraud model, save it to a new model directory and return the path."""
    models_dir = new_scratch_location(spark, "models")
    save_models(
        spark,
        models_dir,
        Models(
            fraud_model=fit_fraud_model(read_table(spark, data_dir, "wh_transactions"))
        ),
    )
    return models_dir


def _fit_and_flag_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = read_table(spark, data_dir, "wh_transactions").filter(
        "amount IS NOT NULL"
    )
    return fit_fraud_model(payments).flag(payments)


def fraud_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fraud model, publish its flags and return each payment's anomaly score and flag."""
    result = training.train_fraud(read_table(spark, data_dir, "wh_transactions"))
    training.publish_training_results(
        spark,
        [result],
        new_scratch_location(spark, "models"),
        new_scratch_location(spark, "results"),
    )
    return result.scored.select(
        "transaction_id", "amount", "anomaly_score", "fraud_prediction"
    )


def fraud_flags_approx_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores, flags and the threshold, which is derived from the training histogram to avoid sorting scores."""
    return _fit_and_flag_payments(spark, data_dir).selectExpr(
        "transaction_id",
        "amount",
        "anomaly_score",
        "threshold",
        "fraud AS fraud_prediction",
    )


def fraud_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a classification report evaluating the unsupervised fraud model against the labels."""
    return classification_report(_fit_and_flag_payments(spark, data_dir))


def fraud_cutoff_report(
    spark: SparkSession, data_dir: str, cutoff: int = 1000
) -> DataFrame:
    """Return a classification report for a baseline that flags every amount at or above ``cutoff``."""
    payments = read_table(spark, data_dir, "wh_transactions")
    return classification_report(
        payments.withColumn("fraud", (col("amount") >= cutoff).cast("int"))
    )


FRAUD_CUTOFF_REPORT_SQL = """
WITH judged AS (
    SELECT is_fraud, (amount >= 1000)::INT AS flag FROM wh_transactions WHERE amount IS NOT NULL AND is_fraud IN (0, 1)
),
classes AS (
    SELECT class::TEXT AS label, (SELECT count(*) FROM judged WHERE is_fraud = class) AS support,
           (SELECT count(*) FROM judged WHERE flag = class) AS predicted,
           (SELECT count(*) FROM judged WHERE flag = class AND is_fraud = class) AS correct
    FROM (VALUES (0), (1)) AS both_classes(class)
),
scores AS (
    SELECT *, correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f, (SELECT count(*) FROM judged) AS total
    FROM classes
)
SELECT label, p AS "precision", r AS recall, f AS f1, support, predicted FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), total, total FROM scores GROUP BY total
UNION ALL SELECT 'weighted avg', sum(p * support) / greatest(total, 1), sum(r * support) / greatest(total, 1),
                 sum(f * support) / greatest(total, 1), total, total FROM scores GROUP BY total
UNION ALL SELECT 'accuracy', sum(correct) / greatest(total, 1), sum(correct) / greatest(total, 1),
                 sum(correct) / greatest(total, 1), total, total FROM scores GROUP BY total
"""


def fraud_flags_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts of flagged and labelled payments."""
    return reports.flags_by_date(_fit_and_flag_payments(spark, data_dir))


def fraud_flags_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of flagged payments per customer."""
    return reports.flags_by_customer(
        _fit_and_flag_payments(spark, data_dir),
        read_table(spark, data_dir, "wh_customers"),
    )


def serve_fraud_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fraud requests with a saved and reloaded model."""
    models_dir = store_fraud_model(spark, data_dir)
    return serving.score_fraud_requests(
        read_table(spark, data_dir, "score_requests"), models_dir
    )
