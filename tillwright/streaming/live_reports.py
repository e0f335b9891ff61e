"""Dashboard reports, updated incrementally from the checkout stream.

On its first run, a report is initialized from a baseline snapshot of the warehouse. After that, it only adds each
micro-batch to its stored totals. There is no watermark: a late checkout counts toward its event date, however old.
Each report needs its own output location.
"""

import dataclasses
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillwright.jobs.checkouts import filter_new_checkouts
from tillwright.jobs.running_totals import RunningTotals
from tillwright.models.segments import FEATURES
from tillwright.models.store import load_models
from tillwright.operators import reports
from tillwright.operators.checkouts import checkouts_to_sales
from tillwright.operators.joins import union_all
from tillwright.schemas import INT_TYPE
from tillwright.session import create_local_dataframe
from tillwright.sources.snapshots import Snapshot
from tillwright.streaming.sinks import DEFAULT_TRIGGER_INTERVAL, publish_batches
from tillwright.streaming.sources import deduplicate_checkouts

# The daily tables have one row per date, so they are small enough to rewrite in full.
DAILY_REVENUE = RunningTotals(
    "revenue_by_date", ("order_date",), ("total_revenue",), layered=False
)
DAILY_FRAUD = RunningTotals(
    "fraud_by_date", ("txn_date",), ("fraud_count",), layered=False
)
PRODUCT_REVENUE = RunningTotals("product_revenue", ("product_id",), ("total_revenue",))
CUSTOMER_SEGMENTS = RunningTotals("customer_segments", ("customer_id",), FEATURES)

# Top products come from a longer leaderboard, which provides a buffer when returns lower a product's rank.
TOP_PRODUCTS_LIMIT = 10
LEADERS = 1000


def start_revenue_by_date(
    feed: DataFrame,
    warehouse: str,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Incrementally update ``revenue_by_date``. Each batch rereads the date dimension to pick up new dates."""

    def aggregate(df: DataFrame) -> DataFrame:
        return reports.daily_revenue(
            df, Snapshot.open(df.sparkSession, warehouse).read("dim_date")
        )

    sales_df = checkouts_to_sales(feed).select("feed_id", "date_id", "revenue")
    return _start_live_report(
        sales_df, warehouse, "fact_sales", aggregate, DAILY_REVENUE, output, interval
    )


def start_fraud_by_date(
    feed: DataFrame,
    warehouse: str,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Incrementally update ``fraud_by_date``, the daily count of payments labelled as fraud."""
    payments_df = feed.select("feed_id", "transaction_time", "is_fraud")
    return _start_live_report(
        payments_df,
        warehouse,
        "fact_transactions",
        reports.daily_fraud,
        DAILY_FRAUD,
        output,
        interval,
    )


def start_top_products(
    feed: DataFrame,
    warehouse: str,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Incrementally update ``top_products``. All product totals are stored, since returns can move any product up."""
    sales_df = checkouts_to_sales(feed).select("feed_id", "product_id", "revenue")
    aggregate = reports.product_revenue
    return _start_live_report(
        sales_df,
        warehouse,
        "fact_sales",
        aggregate,
        PRODUCT_REVENUE,
        output,
        interval,
        stage_top_products,
    )


def stage_top_products(draft: Snapshot) -> Snapshot:
    """Stage ``top_products`` by merging the changed product totals into the stored leaderboard.

    The previous leaderboard's last entry is the cutoff. Unchanged products outside the leaderboard rank below it, so
    the ranking is exact up to the cutoff. A full scan of the totals is needed only if too few products make the cutoff.
    """
    leaders = []
    if "product_leaders" in draft.tables:
        previous_df = draft.read("product_leaders")
        changed_df = PRODUCT_REVENUE.last_changed(draft)
        cutoff_df = (
            previous_df.orderBy(desc("rank"))
            .limit(1)
            .withColumn("is_border", lit(True))
        )
        unchanged_df = previous_df.join(
            changed_df,
            previous_df.product_id.eqNullSafe(changed_df.product_id),
            "left_anti",
        )
        ranked_df = union_all([changed_df, unchanged_df, cutoff_df]).orderBy(
            *reports.revenue_ranking_order(), "is_border"
        )
        leaders = list(
            takewhile(lambda row: not row.is_border, ranked_df.take(LEADERS))
        )
    if len(leaders) < TOP_PRODUCTS_LIMIT:
        leaders = (
            PRODUCT_REVENUE.read(draft)
            .orderBy(*reports.revenue_ranking_order())
            .take(LEADERS)
        )
    totals_schema = draft.schema(PRODUCT_REVENUE.table)
    schema = StructType(
        [
            StructField("rank", INT_TYPE),
            totals_schema["product_id"],
            totals_schema["total_revenue"],
        ]
    )
    ranked_rows = [
        (rank, row.product_id, row.total_revenue) for rank, row in enumerate(leaders, 1)
    ]
    rows_by_table = {
        "product_leaders": ranked_rows,
        "top_products": ranked_rows[:TOP_PRODUCTS_LIMIT],
    }
    dfs = {
        name: create_local_dataframe(draft.spark, rows, schema).coalesce(1)
        for name, rows in rows_by_table.items()
    }
    return draft.stage(replace=dfs)


def start_customer_segments(
    feed: DataFrame,
    warehouse: str,
    models: str,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Incrementally update each customer's totals and segment, using the segmentation model loaded at startup.

    If the model has changed since the previous run, all customers are reassigned to segments first.
    """
    spark = feed.sparkSession
    model = load_models(spark, models, "kmeans_model").kmeans_model
    totals = dataclasses.replace(CUSTOMER_SEGMENTS, describe=model.assign)

    def record_centroids(draft: Snapshot) -> Snapshot:
        return draft.mark(centres=model.centres)

    current = Snapshot.open(spark, output)
    if current.marks.get("centres", model.centres) != model.centres:
        record_centroids(totals.start(current, totals.read(current))).publish()
    sales_df = checkouts_to_sales(feed).select(
        "feed_id", "customer_id", "revenue", "quantity"
    )
    return _start_live_report(
        sales_df,
        warehouse,
        "fact_sales",
        reports.customer_totals,
        totals,
        output,
        interval,
        record_centroids,
    )


def read_live_report(spark: SparkSession, output: str, report: str) -> DataFrame:
    """Read the latest 'revenue_by_date', 'fraud_by_date', 'top_products' or 'customer_segments' from ``output``."""
    current = Snapshot.open(spark, output)
    totals_by_table = {
        totals.table: totals
        for totals in (DAILY_REVENUE, DAILY_FRAUD, CUSTOMER_SEGMENTS)
    }
    return (
        totals_by_table[report].read(current)
        if report in totals_by_table
        else current.read(report)
    )


def _start_live_report(
    stream_df: DataFrame,
    warehouse: str,
    fact_table: str,
    aggregate: Callable[[DataFrame], DataFrame],
    totals: RunningTotals,
    output: str,
    interval: str | None,
    before_publish: Callable[[Snapshot], Snapshot] = lambda draft: draft,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    current = Snapshot.open(spark, output)
    baseline = Snapshot.open(spark, warehouse, current.marks.get("baseline_version"))
    if totals.table not in current.tables:
        before_publish(
            totals.start(current, aggregate(baseline.read(fact_table)))
        ).mark(baseline_version=baseline.version).publish()

    def stage_batch(batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        if baseline.parts("checkout_ledger"):
            # Checkouts in the baseline snapshot are already included in the totals.
            batch_df = filter_new_checkouts(batch_df, baseline)
        updated = totals.add(snapshot, aggregate(batch_df))
        return before_publish(updated) if updated.is_draft else updated

    return publish_batches(
        deduplicate_checkouts(stream_df), output, totals.table, interval, stage_batch
    )
