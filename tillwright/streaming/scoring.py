"""Streaming model inference. Each query loads its models once at startup and fails fast if any are missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillwright.jobs.serving import score_with_models
from tillwright.models.store import load_models
from tillwright.schemas import (
    SCORE_RESPONSES_SCHEMA,
    CHECKED_PAYMENTS_SCHEMA,
    CHECKOUT_SCORES_SCHEMA,
)
from tillwright.sources.snapshots import Snapshot
from tillwright.streaming.ingest import start_feed_ingest
from tillwright.streaming.sinks import DEFAULT_TRIGGER_INTERVAL, publish_batches
from tillwright.streaming.sources import deduplicate_checkouts


def start_request_scoring(
    requests: DataFrame,
    models: str,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append one scoring response per request to ``answers``. The query is stateless."""
    loaded_models = load_models(
        requests.sparkSession, models, "sales_model", "fraud_model"
    )
    Snapshot.open(requests.sparkSession, output).create_missing(
        {"answers": SCORE_RESPONSES_SCHEMA}
    ).publish()

    def stage_batch(batch_df: DataFrame, current: Snapshot) -> Snapshot:
        return current.stage(
            append={"answers": score_with_models(loaded_models, batch_df)}
        )

    return publish_batches(requests, output, "answers", interval, stage_batch)


def read_score_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses that ``start_request_scoring`` has published so far."""
    return Snapshot.open(spark, output).read("answers")


def start_payment_alerts(
    feed: DataFrame,
    models: str,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each payment's fraud prediction to ``checked_payments``, and flagged ones also to ``payment_alerts``."""
    model = load_models(feed.sparkSession, models, "fraud_model").fraud_model
    table_schemas = dict.fromkeys(
        ("checked_payments", "payment_alerts"), CHECKED_PAYMENTS_SCHEMA
    )
    Snapshot.open(feed.sparkSession, output).create_missing(table_schemas).publish()

    def stage_batch(batch_df: DataFrame, current: Snapshot) -> Snapshot:
        scored_df = model.flag(batch_df)
        return current.stage(
            append={
                "checked_payments": scored_df,
                "payment_alerts": scored_df.filter("fraud = 1"),
            }
        )

    payments_df = deduplicate_checkouts(
        feed.select("feed_id", "customer_id", "amount").filter("amount IS NOT NULL")
    )
    return publish_batches(payments_df, output, "alerts", interval, stage_batch)


def start_scored_ingest(
    feed: DataFrame,
    warehouse: str,
    models: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Ingest checkouts and append their scores and ``model_version`` to ``checkout_scores`` in the same commit.

    Training may replace the stored models at any time. A running query keeps the version it loaded; a restart loads
    the latest.
    """
    loaded_models = load_models(feed.sparkSession, models, "sales_model", "fraud_model")
    Snapshot.open(feed.sparkSession, warehouse).create_missing(
        {"checkout_scores": CHECKOUT_SCORES_SCHEMA}
    ).publish()

    def score_checkouts(checkouts_df: DataFrame) -> dict[str, DataFrame]:
        scored_df = loaded_models.fraud_model.flag(
            loaded_models.sales_model.predict(checkouts_df)
        )
        return {
            "checkout_scores": scored_df.withColumn(
                "model_version", lit(loaded_models.version)
            )
        }

    return start_feed_ingest(feed, warehouse, interval, score_checkouts)
