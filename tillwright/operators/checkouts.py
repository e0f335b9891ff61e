"""Checkout feed transformations. Each checkout is one sale and one payment, and may be delivered more than once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwright.functions.money import net_revenue
from tillwright.operators.constraints import (
    REVENUE_OVERFLOW,
    ValidationRule,
    violates_any,
    length_rules,
    find_orphan_rows,
    rejection_reason,
)
from tillwright.schemas import MONEY_TYPE

CHECKOUT_RULES = (*length_rules(["payment_method"]), REVENUE_OVERFLOW)


def deduplicate_checkouts(feed: DataFrame) -> DataFrame:
    """Keep one row per ``feed_id``. Rows sharing an id are exact duplicates, and are deduplicated map-side first."""
    return feed.distinct()


def validate_checkouts(
    feed: DataFrame, rules: Sequence[ValidationRule] = CHECKOUT_RULES
) -> DataFrame:
    """Add the discounted ``revenue`` and, if the checkout violates a fact table constraint, a rejection ``reason``."""
    return feed.withColumn("revenue", net_revenue("unit_price")).withColumn(
        "reason", rejection_reason(rules)
    )


def find_rejected_batches(
    validated_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one ``reason`` and the ``fault_count`` per ``batch_id`` with a rejected row or unknown dimension key."""
    unknown_keys_df = find_orphan_rows(validated_df, "batch_id", dimensions).selectExpr(
        "batch_id", "'unknown_key:' || key_column"
    )
    violations_df = (
        validated_df.select("batch_id", "reason").dropna().union(unknown_keys_df)
    )
    return violations_df.groupBy("batch_id").agg(
        F.min("reason").alias("reason"), count("*").alias("fault_count")
    )


def checkouts_to_sales(feed: DataFrame) -> DataFrame:
    """Convert checkouts to sales with discounted revenue, dropping rows whose revenue would overflow the fact column."""
    priced_df = feed.withColumn("revenue", net_revenue("unit_price")).filter(
        ~violates_any([REVENUE_OVERFLOW])
    )
    key_columns = ["feed_id", "product_id", "customer_id", "store_id", "date_id"]
    return priced_df.select(
        *key_columns, "quantity", col("revenue").cast(MONEY_TYPE), "discount"
    )
