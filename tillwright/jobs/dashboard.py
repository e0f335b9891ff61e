"""Compute the data for the four dashboard panels from one consistent warehouse snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping

from tillwright.errors import MissingModelError
from tillwright.jobs.serving import assign_segments
from tillwright.operators import reports
from tillwright.operators.joins import union_all
from tillwright.schemas import WAREHOUSE_SCHEMAS
from tillwright.sources.scratch import checkpoint
from tillwright.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


def refresh_dashboard(
    spark: SparkSession, warehouse: str, models_path: str
) -> DataFrame:
    """Return one row per ``panel`` and ``item`` with its ``value``. Customer rows also have a quantity and a segment.

    No models are trained. If the segment model is missing, the other three panels are still returned.
    """
    snapshot = Snapshot.open(spark, warehouse).create_missing(WAREHOUSE_SCHEMAS)
    by_date, by_product, by_customer = _aggregate_by_each_key(
        snapshot.read("fact_sales"), "date_id", "product_id", "customer_id"
    )
    panels = [
        _build_panel(
            "revenue_by_date",
            reports.daily_revenue(by_date, snapshot.read("dim_date")),
            "order_date",
            "total_revenue",
        ),
        _build_panel(
            "fraud_by_date",
            reports.daily_fraud(snapshot.read("fact_transactions")),
            "txn_date",
            "fraud_count",
        ),
        _build_panel(
            "top_products",
            reports.top_products(by_product),
            "product_id",
            "total_revenue",
        ),
    ]
    try:
        segments_df = assign_segments(by_customer, models_path)
    except MissingModelError as error:
        log.warning("leaving out the segment panel: %s", error)
    else:
        panels.append(
            _build_panel(
                "customer_segments",
                segments_df,
                "customer_id",
                "feature_1",
                "feature_2",
                "segment",
            )
        )
    return union_all(panels)


def _aggregate_by_each_key(sales_df: DataFrame, *keys: str) -> list[DataFrame]:
    """Sum revenue and quantity by each key in a single pass, using grouping sets.

    Returns one DataFrame per key, which the reports accept in place of unaggregated sales.
    """
    sums = (F.sum(name).alias(name) for name in ("revenue", "quantity"))
    grouping_flags = (grouping(key).alias(f"across_{key}") for key in keys)
    totals_df = checkpoint(
        sales_df.groupingSets([[key] for key in keys], *keys).agg(
            *sums, *grouping_flags
        )
    )
    return [totals_df.filter(f"across_{key} = 0") for key in keys]


def _build_panel(
    name: str,
    df: DataFrame,
    item_col: str,
    value_col: str,
    quantity_col: str = "NULL",
    segment_col: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS panel",
        f"string({item_col}) AS item",
        f"CAST({value_col} AS decimal(20,2)) AS value",
        f"bigint({quantity_col}) AS total_quantity",
        f"int({segment_col}) AS segment",
    )
