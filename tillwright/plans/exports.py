"""Profiling queries and data quality checks on the raw exports, before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwright.functions.money import net_revenue
from tillwright.operators import constraints, reports, star
from tillwright.operators.csv_lines import audit_files
from tillwright.operators.joins import union_all
from tillwright.schemas import PAYMENTS_SCHEMA, SALES_EXPORT_SCHEMA
from tillwright.sources.tables import read_table

DATED_SALES_SQL = r"""
SELECT *, price::DECIMAL(21, 2) * quantity AS revenue,
       CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}') AND order_date NOT LIKE '0000%'
            THEN try_cast(order_date[:10] AS DATE) END AS order_day
FROM sales_raw
"""

ACCEPTED_SALES_SQL = f"""
SELECT * FROM ({DATED_SALES_SQL})
WHERE order_day IS NOT NULL AND coalesce(abs(revenue), 0) < 100000000
  AND greatest(0, length(customer_id), length(product_id), length(store_id), length(gender)) <= 10
  AND greatest(0, length(customer_name), length(city), length(product_name), length(category), length(brand),
               length(store_name), length(region)) <= 255
"""


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the first export row per customer."""
    return star.members(read_table(spark, data_dir, "sales_raw"), star.CUSTOMER)


CUSTOMER_DIMENSION_SQL = """
SELECT customer_id, customer_name AS name, age, gender, city
FROM sales_raw
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
"""


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, including price, from the first export row per product."""
    return star.members(read_table(spark, data_dir, "sales_raw"), star.PRODUCT)


PRODUCT_DIMENSION_SQL = """
SELECT product_id, product_name, category, brand, price
FROM sales_raw
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
"""


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from the first export row per store."""
    return star.members(read_table(spark, data_dir, "sales_raw"), star.STORE)


STORE_DIMENSION_SQL = """
SELECT store_id, store_name, region, city
FROM sales_raw
WHERE store_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY line_no) = 1
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with surrogate keys and calendar attributes, from the dates in the sales export."""
    return star.build_date_dimension(
        star.with_day_and_revenue(read_table(spark, data_dir, "sales_raw"))
    )


DATE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY order_day) AS date_id, order_day AS order_date, day(order_day)::INT AS day,
       month(order_day)::INT AS month, year(order_day)::INT AS year, dayname(order_day) AS weekday
FROM (SELECT DISTINCT order_day FROM ({DATED_SALES_SQL}) WHERE order_day IS NOT NULL)
"""


def sales_fact_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fact row with revenue before and after discount for each export row with an ID and a valid date."""
    sales = star.with_day_and_revenue(read_table(spark, data_dir, "sales_raw"))
    return star.with_date_id(
        sales.filter("transaction_id IS NOT NULL"), star.build_date_dimension(sales)
    ).select(
        "line_no",
        col("transaction_id").alias("sale_id"),
        *("product_id", "customer_id", "store_id", "date_id", "quantity", "discount"),
        col("revenue").alias("gross_revenue"),
        net_revenue().alias("net_revenue"),
    )


SALES_FACT_REVENUE_SQL = f"""
SELECT line_no, transaction_id AS sale_id, product_id, customer_id, store_id,
       dense_rank() OVER (ORDER BY order_day) AS date_id, quantity, discount,
       revenue::DECIMAL(21, 2) AS gross_revenue, round(revenue * (1 - discount), 2)::DECIMAL(30, 2) AS net_revenue
FROM ({DATED_SALES_SQL})
WHERE order_day IS NOT NULL
QUALIFY transaction_id IS NOT NULL
"""


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the sales export that violate the warehouse column types."""
    sales = star.with_day_and_revenue(read_table(spark, data_dir, "sales_raw"))
    return constraints.find_type_violations(sales, "line_no", star.SALES_RULES)


TYPE_VIOLATIONS_SQL = f"""
WITH dated AS ({DATED_SALES_SQL}),
texts AS (
    UNPIVOT sales_raw
    ON customer_id, product_id, store_id, gender, customer_name, city, product_name, category, brand, store_name, region
    INTO NAME column_name VALUE content
)
SELECT line_no, column_name, 'too_long' AS rule, length(content)::INT AS char_count
FROM texts
WHERE length(content) > if(column_name IN ('customer_id', 'product_id', 'store_id', 'gender'), 10, 255)
UNION ALL SELECT line_no, 'order_date', 'bad_date', NULL FROM dated WHERE order_day IS NULL
UNION ALL SELECT line_no, 'revenue', 'overflow', NULL FROM dated WHERE abs(revenue) >= 100000000
"""


def customer_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unit prices and quantities per customer in the export, as training data for the segmentation experiment."""
    return reports.customer_price_totals(read_table(spark, data_dir, "sales_raw"))


CUSTOMER_PRICE_TOTALS_SQL = """
SELECT customer_id, coalesce(sum(price), 0)::DECIMAL(20, 2) AS total_price,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM sales_raw
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate IDs in both exports, distinguishing exact duplicates from conflicting versions."""
    return union_all(
        constraints.find_key_violations(
            read_table(spark, data_dir, source).drop("line_no"), "transaction_id"
        ).select(lit(source).alias("source"), "*")
        for source in ("sales_raw", "transactions_raw")
    )


PRIMARY_KEY_VIOLATIONS_SQL = """
WITH versions AS (
    SELECT 'sales_raw' AS source, * EXCLUDE (line_no), count(*) AS copies FROM sales_raw GROUP BY ALL
    UNION ALL BY NAME SELECT 'transactions_raw' AS source, *, count(*) AS copies FROM transactions_raw GROUP BY ALL
)
SELECT source, transaction_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM versions
GROUP BY source, transaction_id
HAVING row_count > 1 OR transaction_id IS NULL
"""


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension attributes that lose values when deduplication keeps the first row per key."""
    return star.find_dimension_conflicts(read_table(spark, data_dir, "sales_raw"))


DIMENSION_CONFLICTS_SQL = """
WITH cells AS (
    SELECT 'customer' AS dimension, customer_id AS member_key, line_no,
           unnest(['customer_name', 'age', 'gender', 'city']) AS attribute,
           unnest([customer_name, age::TEXT, gender, city]) AS content
    FROM sales_raw
    UNION ALL
    SELECT 'product', product_id, line_no, unnest(['product_name', 'category', 'brand', 'price']),
           unnest([product_name, category, brand, price::TEXT])
    FROM sales_raw
    UNION ALL
    SELECT 'store', store_id, line_no, unnest(['store_name', 'region', 'city']), unnest([store_name, region, city])
    FROM sales_raw
),
compared AS (
    SELECT *, first_value(content) OVER (PARTITION BY dimension, member_key, attribute ORDER BY line_no) AS kept
    FROM cells
    WHERE member_key IS NOT NULL
)
SELECT dimension, member_key, attribute, count(DISTINCT [content]) AS value_count,
       count(*) FILTER (content IS DISTINCT FROM kept) AS rows_overruled
FROM compared
GROUP BY ALL
HAVING value_count > 1
"""


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify exported sales as new, unchanged or changed relative to the existing fact table."""
    return star.reconcile_sales(
        read_table(spark, data_dir, "sales_raw"),
        read_table(spark, data_dir, "wh_sales"),
    )


EXPORT_RECONCILIATION_SQL = f"""
WITH exported AS (
    SELECT * FROM ({DATED_SALES_SQL})
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
),
compared AS (
    SELECT e.transaction_id, s.sale_id IS NULL AS is_new, (e.revenue - s.revenue)::DECIMAL(22, 2) AS revenue_gap,
           concat_ws(',', if(e.customer_id IS DISTINCT FROM s.customer_id, 'customer_id', NULL),
                          if(e.discount IS DISTINCT FROM s.discount, 'discount', NULL),
                          if(e.product_id IS DISTINCT FROM s.product_id, 'product_id', NULL),
                          if(e.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
                          if(e.revenue IS DISTINCT FROM s.revenue, 'revenue', NULL),
                          if(e.store_id IS DISTINCT FROM s.store_id, 'store_id', NULL)) AS differences
    FROM exported e LEFT JOIN wh_sales s ON e.transaction_id = s.sale_id
)
SELECT transaction_id AS sale_id, if(is_new, 'new', if(differences = '', 'same', 'changed')) AS status,
       if(status = 'changed', differences, NULL) AS changed_columns, revenue_gap
FROM compared
"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export file's header and line structure against the declared schema."""
    return audit_files(
        read_table(spark, data_dir, "export_lines").withColumn(
            "file_path", col("file_name")
        )
    )


SPLIT_LINES_SQL = """
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
        list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                       lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM export_lines
)
SELECT *, line_id = min(line_id) OVER file AS is_header, first_value(line_text) OVER file AS header_text,
       coalesce(first_value(fields) OVER file, []) AS header_fields
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
"""

CSV_FILE_AUDIT_SQL = f"""
WITH counted AS (
    SELECT file_name, header_fields,
           if(starts_with(file_name, 'sales_'), {SALES_EXPORT_SCHEMA.names}, {PAYMENTS_SCHEMA.names}) AS expected,
           count(*) FILTER (NOT is_header AND line_text != '') AS data_lines,
           count(*) FILTER (NOT is_header AND line_text = '') AS empty_lines,
           count(*) FILTER (NOT is_header AND line_text != '' AND len(fields) IS DISTINCT FROM len(header_fields))
               AS broken_lines,
           count(*) FILTER (NOT is_header AND line_text != '' AND line_text = header_text) AS repeated_headers
    FROM ({SPLIT_LINES_SQL})
    GROUP BY file_name, header_fields
)
SELECT file_name,
       array_to_string(list_sort(list_filter(expected, lambda c: c NOT IN header_fields)), ',') AS missing_columns,
       array_to_string(list_sort(list_distinct(list_filter(header_fields, lambda c: c NOT IN expected))), ',')
           AS spare_columns,
       data_lines, empty_lines, broken_lines, repeated_headers
FROM counted
"""
