"""Reports on the prebuilt warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from tillwright.jobs.dashboard import refresh_dashboard
from tillwright.jobs.sql import run_sql
from tillwright.operators import reports
from tillwright.operators.joins import union_all
from tillwright.operators.sampling import sample_rows
from tillwright.plans.segments import train_and_save_segment_model
from tillwright.sources.tables import attach_warehouse, read_table


def revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per day, ordered by date."""
    daily_revenue_df = reports.daily_revenue(
        read_table(spark, data_dir, "wh_sales"), read_table(spark, data_dir, "wh_dates")
    )
    return daily_revenue_df.orderBy(asc_nulls_last("order_date"))


REVENUE_BY_DATE_SQL = """
SELECT order_date, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM wh_sales JOIN wh_dates USING (date_id)
GROUP BY order_date
ORDER BY order_date NULLS LAST
"""


def fraud_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments labelled as fraud per day."""
    return reports.daily_fraud(read_table(spark, data_dir, "wh_transactions")).orderBy(
        asc_nulls_last("txn_date")
    )


FRAUD_BY_DATE_SQL = """
SELECT transaction_time::DATE AS txn_date, count(*) FILTER (is_fraud = 1) AS fraud_count
FROM wh_transactions
GROUP BY txn_date
ORDER BY txn_date NULLS LAST
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(read_table(spark, data_dir, "wh_sales"))


TOP_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, product_id NULLS LAST)::INT AS rank,
       product_id, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM wh_sales
GROUP BY product_id
QUALIFY rank <= 10
"""


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each store."""
    return reports.top_products_per_store(
        *(read_table(spark, data_dir, name) for name in ("wh_sales", "wh_products"))
    )


TOP_PRODUCTS_PER_STORE_SQL = """
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY sum(revenue) DESC NULLS LAST, product_id)::INT AS rank,
       product_id, product_name, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM wh_sales LEFT JOIN wh_products USING (product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id, product_name
QUALIFY rank <= 10
"""


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and quantity per customer, the features used to train the segment model."""
    return reports.customer_totals(read_table(spark, data_dir, "wh_sales"))


CUSTOMER_TOTALS_SQL = """
SELECT customer_id, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM wh_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend and purchase count per customer."""
    return reports.customer_spend(read_table(spark, data_dir, "wh_sales"))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, sum(revenue)::DECIMAL(20, 2) AS total_spent, count(*) AS frequency
FROM wh_sales
GROUP BY customer_id
"""


def monthly_revenue_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, store region and product category."""
    table_names = ("wh_sales", "wh_dates", "wh_stores", "wh_products")
    return reports.monthly_revenue(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


MONTHLY_REVENUE_BY_REGION_CATEGORY_SQL = """
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, region, category, count(*) AS sale_count,
       sum(quantity)::BIGINT AS total_quantity, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM wh_sales JOIN wh_dates USING (date_id) JOIN wh_stores USING (store_id) JOIN wh_products USING (product_id)
GROUP BY ALL
"""


def fraud_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labelled fraud by month and payment method."""
    return reports.fraud_by_payment_method(
        read_table(spark, data_dir, "wh_transactions")
    )


FRAUD_BY_PAYMENT_METHOD_SQL = """
SELECT date_trunc('month', transaction_time)::DATE AS month_start, payment_method, count(*) AS payment_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count, count(*) FILTER (is_fraud = 1) / count(*) AS fraud_share,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0)::DECIMAL(20, 2) AS fraud_amount
FROM wh_transactions
GROUP BY month_start, payment_method
"""


def customer_sales_and_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, payment and labelled fraud totals per customer."""
    table_names = ("wh_customers", "wh_sales", "wh_transactions")
    return reports.customer_sales_and_payments(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


CUSTOMER_SALES_AND_PAYMENTS_SQL = """
WITH everything AS (
    SELECT customer_id, true AS known, name FROM wh_customers
    UNION ALL BY NAME SELECT customer_id, sale_id, revenue FROM wh_sales
    UNION ALL BY NAME SELECT customer_id, transaction_id, amount, is_fraud FROM wh_transactions
)
SELECT customer_id, count(known) > 0 AS known, max(name) AS name,
       count(sale_id) AS sale_count, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
       count(transaction_id) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_paid,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM everything
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def random_sales_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of the sales."""
    sales_df = read_table(spark, data_dir, "wh_sales").select(
        "sale_id", "product_id", "customer_id", "date_id", "revenue"
    )
    return sample_rows(sales_df, "sale_id", size, seed)


CATEGORY_SALES_BY_STORE = """
SELECT store_id, count(*) AS sale_count, sum(revenue) AS total_revenue
FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_product USING (product_id)
WHERE category = :category AND order_date BETWEEN :first_day AND :last_day
GROUP BY store_id
"""

# The last category is a SQL injection attempt. As a bound parameter, it simply matches no product.
CATEGORY_QUERY_PARAMS = (
    {
        "category": "Kitchen",
        "first_day": date(2024, 1, 1),
        "last_day": date(2024, 12, 31),
    },
    {"category": "Audio", "first_day": date(2025, 1, 1), "last_day": date(2025, 3, 31)},
    {
        "category": "x' OR '1'='1",
        "first_day": date(2024, 1, 1),
        "last_day": date(2024, 12, 31),
    },
)


def bound_parameter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query sales by store for a category and date range, running one statement with three parameter sets."""
    warehouse = attach_warehouse(
        spark, data_dir, "fact_sales", "dim_product", "dim_date"
    )
    return union_all(
        run_sql(spark, warehouse, CATEGORY_SALES_BY_STORE, params).select(
            lit(call_no).alias("call_no"), "*"
        )
        for call_no, params in enumerate(CATEGORY_QUERY_PARAMS, 1)
    )


BOUND_PARAMETER_QUERY_SQL = """
WITH calls(call_no, category, first_day, last_day) AS (
    VALUES (1, 'Kitchen', DATE '2024-01-01', DATE '2024-12-31'),
           (2, 'Audio', DATE '2025-01-01', DATE '2025-03-31'),
           (3, 'x'' OR ''1''=''1', DATE '2024-01-01', DATE '2024-12-31')
)
SELECT call_no, store_id, count(*) AS sale_count, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM wh_sales JOIN wh_products USING (product_id) JOIN wh_dates USING (date_id) JOIN calls USING (category)
WHERE order_date BETWEEN first_day AND last_day
GROUP BY call_no, store_id
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the segment model, then return the four dashboard panels."""
    warehouse = attach_warehouse(
        spark, data_dir, "fact_sales", "fact_transactions", "dim_date"
    )
    return refresh_dashboard(
        spark, warehouse, train_and_save_segment_model(spark, data_dir)
    )
