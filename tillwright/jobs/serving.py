"""Score batches of requests with the saved models."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillwright.functions.numbers import is_finite
from tillwright.models.store import Models, load_models
from tillwright.operators.reports import customer_spend, customer_totals

# Required input columns for each endpoint.
ENDPOINT_INPUTS = {
    "predict_sales": ("quantity", "discount"),
    "detect_fraud": ("amount",),
}

SERVED_FEATURES = ("feature_1", "feature_2")


def with_status(requests: DataFrame) -> DataFrame:
    """Add ``status``: 'unknown' (unsupported endpoint), 'invalid' (a required input is not a finite number) or 'ok'."""
    status = lit("unknown")
    for endpoint, inputs in ENDPOINT_INPUTS.items():
        input_status = when(is_finite(*inputs), "ok").otherwise("invalid")
        status = when(col("endpoint") == endpoint, input_status).otherwise(status)
    return requests.withColumn("status", status)


def score_revenue_requests(requests: DataFrame, models: str) -> DataFrame:
    """Return the ``predicted_revenue`` for each 'predict_sales' request."""
    model = load_models(requests.sparkSession, models, "sales_model").sales_model
    revenue_requests = with_status(requests.filter("endpoint = 'predict_sales'"))
    return model.predict(revenue_requests).select(
        "request_id", "status", "predicted_revenue"
    )


def score_fraud_requests(requests: DataFrame, models: str) -> DataFrame:
    """Score and verdict for each 'detect_fraud' request. The threshold is that of training, whatever is asked."""
    model = load_models(requests.sparkSession, models, "fraud_model").fraud_model
    fraud_requests = with_status(requests.filter("endpoint = 'detect_fraud'"))
    return model.flag(fraud_requests).select(
        "request_id", "status", "anomaly_score", "threshold", "fraud"
    )


def score_requests(requests: DataFrame, models: str) -> DataFrame:
    """Score requests for any endpoint, returning one row per request with the prediction in its endpoint's column."""
    return score_with_models(
        load_models(requests.sparkSession, models, "sales_model", "fraud_model"),
        requests,
    )


def score_with_models(loaded_models: Models, requests: DataFrame) -> DataFrame:
    """Score requests like ``score_requests``, using preloaded models."""
    return loaded_models.fraud_model.flag(
        loaded_models.sales_model.predict(with_status(requests))
    ).selectExpr(
        "request_id",
        "status",
        "if(endpoint = 'predict_sales', predicted_revenue, NULL) AS predicted_revenue",
        "if(endpoint = 'detect_fraud', fraud, NULL) AS fraud",
    )


def assign_segments(
    sales: DataFrame,
    models: str,
    second_feature: Literal["quantity", "frequency"] = "quantity",
) -> DataFrame:
    """Assign each customer to the nearest saved segment centroid, by spend (``feature_1``) and a second feature.

    The model is trained on total quantity. 'frequency' substitutes the purchase count, for compatibility with
    consumers that rely on it, and also keeps anonymous sales as one group.
    """
    model = load_models(sales.sparkSession, models, "kmeans_model").kmeans_model
    totals = {"quantity": customer_totals, "frequency": customer_spend}[second_feature](
        sales
    )
    return model.assign(totals.toDF("customer_id", *SERVED_FEATURES), SERVED_FEATURES)


def get_segment_transitions(
    training_sales: DataFrame, new_sales: DataFrame, models: str
) -> DataFrame:
    """Return each customer's segment after ``new_sales`` and original ``trained_segment`` (null for new customers)."""
    model = load_models(new_sales.sparkSession, models, "kmeans_model").kmeans_model
    training_totals = customer_totals(training_sales)
    increments = customer_totals(new_sales).toDF(
        "customer_id", "added_revenue", "added_quantity"
    )
    return (
        training_totals.join(increments, "customer_id", "full")
        .select(
            "customer_id",
            expr(
                "CAST(coalesce(total_revenue, 0) + coalesce(added_revenue, 0) AS decimal(20,2)) AS feature_1"
            ),
            expr(
                "coalesce(total_quantity, 0) + coalesce(added_quantity, 0) AS feature_2"
            ),
            model.segment().alias("trained_segment"),
        )
        .transform(model.assign, SERVED_FEATURES)
        .select(
            "customer_id",
            *SERVED_FEATURES,
            "segment",
            "trained_segment",
            "centre_revenue",
            "centre_quantity"
        )
    )
