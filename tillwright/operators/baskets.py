"""The customer-by-product purchase matrix, kept in sparse long format where a missing pair means 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, when

BASKET_KEY = ("customer_id", "product_id")


def filter_valid_purchases(sales: DataFrame) -> DataFrame:
    """Select the customer, product and quantity of each sale, dropping rows where any is missing."""
    return sales.select(*BASKET_KEY, "quantity").dropna()


def basket_totals(sales: DataFrame) -> DataFrame:
    """Sum ``quantity`` and count ``sales`` per customer and product. Unlike means, these can be merged incrementally."""
    return (
        filter_valid_purchases(sales)
        .groupBy(*BASKET_KEY)
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("sales"))
    )


def compute_mean_quantities(totals_df: DataFrame) -> DataFrame:
    """Compute the mean-quantity matrix from the output of ``basket_totals``."""
    return totals_df.selectExpr(*BASKET_KEY, "quantity / sales AS mean_quantity")


def basket(sales: DataFrame) -> DataFrame:
    """Return ``mean_quantity`` per customer and purchased product, including returns and zero quantities."""
    return compute_mean_quantities(basket_totals(sales))


def get_best_sellers(sales: DataFrame, count: int) -> list:
    """Return the top ``count`` product ids by descending purchase count; ties go to the smaller id."""
    ranked_df = (
        filter_valid_purchases(sales)
        .groupBy("product_id")
        .count()
        .orderBy(desc("count"), "product_id")
    )
    return [row.product_id for row in ranked_df.take(count)]


def pivot_baskets(
    sales: DataFrame, product_ids: Sequence, width: int | None = None
) -> DataFrame:
    """Pivot to one row per customer, with the mean quantity of each listed product in ``q1``, ``q2`` and so on.

    Each column stores its product id in its metadata. The result is padded with zero columns up to ``width``.
    """
    padded_ids = [*product_ids, *[None] * ((width or 0) - len(product_ids))]

    def build_column(position: int, product_id):
        mean = avg(when(col("product_id") == product_id, col("quantity")))
        return coalesce(mean, lit(0.0)).alias(
            f"q{position}", metadata={"product_id": product_id}
        )

    return (
        filter_valid_purchases(sales)
        .groupBy("customer_id")
        .agg(*(build_column(*entry) for entry in enumerate(padded_ids, 1)))
    )
