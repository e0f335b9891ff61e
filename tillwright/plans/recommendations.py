"""Purchase matrix, product correlation and recommendation queries on the warehouse sales."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwright.jobs import recommendations as jobs
from tillwright.operators import baskets, correlation, recommendations
from tillwright.operators.correlation import PurchaseMatrix
from tillwright.sources.scratch import new_scratch_location
from tillwright.sources.tables import read_table

log = logging.getLogger(__name__)

PURCHASES_SQL = """
SELECT customer_id, product_id, quantity FROM {sales}
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
"""

# Brute-force scoring of all product pairs; only feasible for a small catalogue.
ALL_CORRELATIONS_SQL = f"""
WITH cells AS (SELECT customer_id, product_id, avg(quantity) AS q FROM ({PURCHASES_SQL}) GROUP BY ALL),
moments AS (
    SELECT product_id, (SELECT count(DISTINCT customer_id) FROM cells) AS n, sum(q) AS s, sum(q * q) AS ss
    FROM cells
    GROUP BY product_id
    HAVING min(q) != max(q) OR (count(*) < n AND max(q) != 0)
),
common AS (
    SELECT x.product_id, y.product_id AS other_id, count(*) AS common_buyers, sum(x.q * y.q) AS xy
    FROM cells x JOIN cells y USING (customer_id)
    GROUP BY ALL
)
SELECT x.product_id, y.product_id AS other_id, common_buyers,
       (x.n * coalesce(xy, 0) - x.s * y.s) / sqrt((x.n * x.ss - x.s * x.s) * (y.n * y.ss - y.s * y.s)) AS score
FROM moments x JOIN moments y USING (n)
LEFT JOIN common ON common.product_id = x.product_id AND common.other_id = y.product_id
"""

TOP_FIVE_SQL = f"""
SELECT * FROM (
    SELECT product_id, other_id AS recommended_product,
           row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, other_id)::INT AS rank, score
    FROM ({ALL_CORRELATIONS_SQL})
    WHERE product_id != other_id
)
WHERE rank <= 5
"""

BEST_SELLERS_SQL = f"""
SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
FROM ({PURCHASES_SQL.format(sales="wh_sales")})
GROUP BY product_id
"""


def _build_purchase_matrix(spark: SparkSession, data_dir: str) -> PurchaseMatrix:
    return PurchaseMatrix.of(basket_mean_quantity(spark, data_dir))


def basket_mean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase matrix in long format: mean quantity per customer and product."""
    return baskets.basket(read_table(spark, data_dir, "wh_sales"))


BASKET_MEAN_QUANTITY_SQL = f"""
SELECT customer_id, product_id, avg(quantity) AS mean_quantity
FROM ({PURCHASES_SQL.format(sales="wh_sales")})
GROUP BY ALL
"""


def basket_matrix_best_sellers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Pivot the purchase matrix to wide format, with one column per best seller."""
    sales = read_table(spark, data_dir, "wh_sales")
    product_ids = baskets.get_best_sellers(sales, count)
    log.info(
        "matrix columns: %s",
        {f"q{rank}": product_id for rank, product_id in enumerate(product_ids, 1)},
    )
    return baskets.pivot_baskets(sales, product_ids, count)


BASKET_MATRIX_BEST_SELLERS_SQL = f"""
SELECT customer_id, {", ".join(f"coalesce(avg(quantity) FILTER (place = {n}), 0) AS q{n}" for n in range(1, 11))}
FROM ({PURCHASES_SQL.format(sales="wh_sales")}) JOIN ({BEST_SELLERS_SQL}) USING (product_id)
GROUP BY customer_id
"""


def cobought_product_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of products with at least one common buyer."""
    return correlation.cobought_correlation(_build_purchase_matrix(spark, data_dir))


COBOUGHT_PRODUCT_CORRELATION_SQL = f"""
SELECT * FROM ({ALL_CORRELATIONS_SQL.format(sales="wh_sales")}) WHERE product_id < other_id AND common_buyers > 0
"""


def best_seller_correlation_matrix(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Compute the full correlation matrix for the top ``count`` best sellers."""
    sales = read_table(spark, data_dir, "wh_sales")
    product_ids = baskets.get_best_sellers(sales, count)
    customer_count = (
        baskets.filter_valid_purchases(sales).select("customer_id").distinct().count()
    )
    matrix = PurchaseMatrix.of(
        baskets.basket(sales.filter(sales.product_id.isin(*product_ids))),
        customers=customer_count,
    )
    return correlation.correlation_matrix(matrix, product_ids)


BEST_SELLER_CORRELATION_MATRIX_SQL = f"""
WITH listed AS (SELECT product_id FROM ({BEST_SELLERS_SQL}) WHERE place <= 100)
SELECT product_id, other_id, score
FROM (SELECT product_id, unnest((SELECT list(product_id) FROM listed)) AS other_id FROM listed)
LEFT JOIN ({ALL_CORRELATIONS_SQL.format(sales="wh_sales")}) USING (product_id, other_id)
"""


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top five recommendations per product and return the published table."""
    sales = read_table(spark, data_dir, "wh_sales")
    return jobs.publish_recommendations(
        sales, new_scratch_location(spark, "results")
    ).read(jobs.RECOMMENDATIONS_TABLE)


PRODUCT_RECOMMENDATIONS_SQL = TOP_FIVE_SQL.format(sales="wh_sales")


def product_recommendations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend strongly correlated products using a bounded sample of each product's buyers; a few may be missed."""
    return recommendations.recommend_strong_products(
        _build_purchase_matrix(spark, data_dir)
    )


def recommendations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh recommendations with the checkout feed and return them with their previous ranks."""
    results_dir = new_scratch_location(spark, "results")
    previous = jobs.initialize_recommendations(
        read_table(spark, data_dir, "wh_sales"), results_dir
    )
    refreshed = jobs.refresh_recommendations(
        read_table(spark, data_dir, "checkout_feed"), results_dir
    )
    return jobs.with_previous_rank(previous, refreshed)


_SALES_AND_CHECKOUTS = (
    "(SELECT * FROM wh_sales UNION ALL BY NAME SELECT DISTINCT * FROM checkout_feed)"
)

RECOMMENDATIONS_REFRESH_SQL = f"""
SELECT later.*, earlier.rank AS previous_rank
FROM ({TOP_FIVE_SQL.format(sales=_SALES_AND_CHECKOUTS)}) later
LEFT JOIN ({PRODUCT_RECOMMENDATIONS_SQL}) earlier USING (product_id, recommended_product)
"""


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five products per customer, excluding those already purchased."""
    matrix = _build_purchase_matrix(spark, data_dir)
    return recommendations.recommend_to_customers(
        matrix.basket, recommendations.recommend_products(matrix)
    )


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH bought AS ({BASKET_MEAN_QUANTITY_SQL}),
candidates AS (
    SELECT customer_id, recommended_product, max(score) AS score
    FROM bought JOIN ({PRODUCT_RECOMMENDATIONS_SQL}) USING (product_id)
    GROUP BY ALL
)
SELECT customer_id, recommended_product,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, recommended_product)::INT AS rank,
       score
FROM candidates
ANTI JOIN (SELECT customer_id, product_id AS recommended_product FROM bought) USING (customer_id, recommended_product)
QUALIFY rank <= 5
"""
