"""Reports built on the fact tables.

Facts are aggregated before joining, so a hot key (a best seller or a frequent customer) is shuffled as one row per
task, and dimensions of any size can be joined without a broadcast hint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_last,
    expr,
    month,
    trunc,
    year,
)

from tillwright.functions.money import sum_or_zero
from tillwright.operators.ordering import get_top_rows, get_top_rows_per_group
from tillwright.schemas import MONEY_TOTAL_TYPE


def payment_day() -> Column:
    """Return the payment date as ``txn_date``, without time zone conversion."""
    return col("transaction_time").cast("date").alias("txn_date")


def labelled_fraud_count() -> Column:
    """Count payments where ``is_fraud`` is exactly 1."""
    return expr("count_if(is_fraud = 1)")


def revenue_ranking_order() -> list[Column]:
    """Return the sort order for product rankings: revenue descending, then product ID ascending, nulls last."""
    return [desc_nulls_last("total_revenue"), asc_nulls_last("product_id")]


def daily_revenue(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return total revenue for each day with sales, excluding sales with an unmatched ``date_id``."""
    return (
        sales.groupBy("date_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(dates, "date_id")
        .groupBy("order_date")
        .agg(F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue"))
    )


def daily_fraud(payments: DataFrame) -> DataFrame:
    """Count payments labelled as fraud for each day with payments."""
    return payments.groupBy(payment_day()).agg(
        labelled_fraud_count().alias("fraud_count")
    )


def product_revenue(sales: DataFrame) -> DataFrame:
    """Return ``total_revenue`` per product. Sales with a null ``product_id`` form one group."""
    return sales.groupBy("product_id").agg(F.sum("revenue").alias("total_revenue"))


def top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    ranked_products = get_top_rows(
        product_revenue(sales), revenue_ranking_order(), count
    )
    return ranked_products.select("rank", "product_id", "total_revenue")


def top_products_per_store(
    sales: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue per store. Product names are joined after the top-N filter."""
    valid_sales = sales.dropna(subset=["store_id", "product_id"])
    totals = valid_sales.groupBy("store_id", "product_id").agg(
        F.sum("revenue").alias("total_revenue")
    )
    return (
        get_top_rows_per_group(totals, ["store_id"], revenue_ranking_order(), count)
        .join(products, "product_id", "left")
        .select("store_id", "rank", "product_id", "product_name", "total_revenue")
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Return the segmentation features: total revenue and quantity per non-null customer ID, treating nulls as 0."""
    return customer_activity(sales).drop("frequency")


def customer_activity(sales: DataFrame) -> DataFrame:
    """Return the segmentation features plus ``frequency``, the number of sales per customer."""
    return (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            sum_or_zero("revenue").alias("total_revenue"),
            sum_or_zero("quantity").alias("total_quantity"),
            F.count("*").alias("frequency"),
        )
    )


def customer_price_totals(sales_export: DataFrame) -> DataFrame:
    """Sum unit prices (not revenue) and quantities per customer in the export, treating nulls as 0."""
    return (
        sales_export.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            sum_or_zero("price").alias("total_price"),
            sum_or_zero("quantity").alias("total_quantity"),
        )
    )


def customer_spend(sales: DataFrame) -> DataFrame:
    """Return spend and purchase count per customer. Null IDs form one group; spend is null if all revenue is null."""
    return sales.groupBy("customer_id").agg(
        F.sum("revenue").alias("total_spent"), F.count("*").alias("frequency")
    )


def monthly_revenue(
    sales: DataFrame, dates: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by month, store region and product category.

    The date and store dimensions are joined first because grouping by month and region keeps the aggregate small.
    The product dimension, which grows with the business, is joined only to that aggregate.
    """
    months = dates.select(
        "date_id", year("order_date").alias("year"), month("order_date").alias("month")
    )
    return (
        sales.join(months, "date_id")
        .join(stores, "store_id")
        .groupBy("year", "month", "region", "product_id")
        .agg(
            F.count("*").alias("sales"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
        .join(products, "product_id")
        .groupBy("year", "month", "region", "category")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        )
    )


def fraud_by_payment_method(payments: DataFrame) -> DataFrame:
    """Return the count, rate and amount of labelled fraud by month and payment method."""
    return payments.groupBy(
        trunc(payment_day(), "month").alias("month_start"), "payment_method"
    ).agg(
        F.count("*").alias("payment_count"),
        labelled_fraud_count().alias("fraud_count"),
        (labelled_fraud_count() / F.count("*")).alias("fraud_share"),
        sum_or_zero(expr("if(is_fraud = 1, amount, NULL)")).alias("fraud_amount"),
    )


def customer_payments(payments: DataFrame) -> DataFrame:
    """Return ``payment_count``, ``total_paid`` and ``fraud_count`` per non-null customer ID."""
    return (
        payments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("payment_count"),
            sum_or_zero("amount").alias("total_paid"),
            labelled_fraud_count().alias("fraud_count"),
        )
    )


def customer_sales_and_payments(
    customers: DataFrame, sales: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return sales, payment and labelled fraud totals for every customer in the dimension or either fact table."""
    return (
        customer_activity(sales)
        .join(customer_payments(payments), "customer_id", "full")
        .join(
            customers.selectExpr("customer_id", "true AS known", "name"),
            "customer_id",
            "full",
        )
        .selectExpr(
            "customer_id",
            "known IS NOT NULL AS known",
            "name",
            "coalesce(frequency, 0) AS sale_count",
            "coalesce(total_revenue, 0) AS total_revenue",
            "coalesce(payment_count, 0) AS payment_count",
            "coalesce(total_paid, 0) AS total_paid",
            "coalesce(fraud_count, 0) AS fraud_count",
        )
    )


def flags_by_date(scored_payments: DataFrame) -> DataFrame:
    """Compare the model's ``fraud`` flags with the ``is_fraud`` labels for each day."""
    return scored_payments.groupBy(payment_day()).agg(
        F.count("*").alias("payment_count"),
        labelled_fraud_count().alias("labelled_count"),
        expr("count_if(fraud = 1) AS flagged_count"),
        expr("count_if(fraud = 1 AND is_fraud = 1) AS agreed_count"),
    )


def flags_by_customer(scored_payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the count and total amount of payments the model flagged as ``fraud``, per customer."""
    return (
        scored_payments.groupBy("customer_id")
        .agg(
            F.count("*").alias("payment_count"),
            expr("count_if(fraud = 1) AS flagged_count"),
            sum_or_zero(expr("if(fraud = 1, amount, NULL)")).alias("flagged_amount"),
        )
        .join(customers, "customer_id", "left")
        .select(
            "customer_id", "name", "payment_count", "flagged_count", "flagged_amount"
        )
    )


def segment_profiles(
    segmented_customers: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return size, revenue, mean age and labelled fraud per segment. The input must include the centroid columns."""
    return (
        segmented_customers.join(customers, "customer_id", "left")
        .join(customer_payments(payments), "customer_id", "left")
        .groupBy("segment", "centre_revenue", "centre_quantity")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("total_revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
            avg("age").alias("mean_age"),
            sum_or_zero("payment_count").alias("payment_count"),
            sum_or_zero("fraud_count").alias("fraud_count"),
        )
    )


def enrich_sales_with_dimensions(
    sales: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Add the order date, customer name, product list price and store city to each sale.

    The output is row-level, so sales cannot be pre-aggregated; adaptive query execution splits skewed partitions.
    """
    return (
        sales.join(dates.select("date_id", "order_date"), "date_id", "left")
        .join(
            customers.selectExpr("customer_id", "name AS customer_name"),
            "customer_id",
            "left",
        )
        .join(
            products.selectExpr("product_id", "price AS list_price"),
            "product_id",
            "left",
        )
        .join(stores.selectExpr("store_id", "city AS store_city"), "store_id", "left")
        .select(
            *sales.columns, "order_date", "customer_name", "list_price", "store_city"
        )
    )


def union_sales_and_payments(
    sales: DataFrame, dates: DataFrame, payments: DataFrame
) -> DataFrame:
    """Union both fact tables into a common schema with the source ``table_name``, timestamp and monetary ``value``."""
    sale_rows = sales.join(dates, "date_id", "left").selectExpr(
        "'fact_sales'",
        "sale_id",
        "customer_id",
        "CAST(order_date AS timestamp_ntz)",
        "quantity",
        "revenue",
        "NULL",
    )
    payment_rows = payments.selectExpr(
        "'fact_transactions'",
        "transaction_id",
        "customer_id",
        "transaction_time",
        "NULL",
        "amount",
        "is_fraud",
    )
    return sale_rows.union(payment_rows).toDF(
        "table_name",
        "id",
        "customer_id",
        "happened_at",
        "quantity",
        "value",
        "is_fraud",
    )
