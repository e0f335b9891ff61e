"""Transform flat export rows into the dimension and fact tables of the star schema.

``line_no``, a row's unique position in the sales export, orders rows for deduplication. Validation adds a rejection
``reason`` column, which is null for valid rows. Any reason already set by the CSV reader is preserved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, row_number

from tillwright import schemas
from tillwright.functions.dates import calendar_parts, parse_date_prefix
from tillwright.functions.money import gross_revenue
from tillwright.operators.constraints import (
    BAD_DATE,
    REVENUE_OVERFLOW,
    ValidationRule,
    length_rules,
    rejection_reason,
)
from tillwright.operators.joins import skew_aware_join, find_new_rows
from tillwright.operators.ordering import get_first_row_per_key
from tillwright.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension derived from the sales export. Source columns are listed in the target table's column order."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        """The dimension's warehouse table name."""
        return f"dim_{self.name}"


CUSTOMER = Dimension(
    "customer", "customer_id", ("customer_name", "age", "gender", "city")
)
PRODUCT = Dimension(
    "product", "product_id", ("product_name", "category", "brand", "price")
)
STORE = Dimension("store", "store_id", ("store_name", "region", "city"))
DIMENSIONS = (CUSTOMER, PRODUCT, STORE)

SALES_RULES = (
    *length_rules(schemas.SALES_EXPORT_SCHEMA.names),
    BAD_DATE,
    REVENUE_OVERFLOW,
)
PAYMENT_RULES = tuple(length_rules(schemas.PAYMENTS_SCHEMA.names))

_IS_DUPLICATE = "transaction_id = repeated_id AND line_no > first_line"


def with_day_and_revenue(sales: DataFrame) -> DataFrame:
    """Add the parsed ``order_day`` and the undiscounted ``revenue`` to export rows."""
    return sales.withColumns(
        {"order_day": parse_date_prefix("order_date"), "revenue": gross_revenue()}
    )


def validate_sales(
    sales: DataFrame, rules: Sequence[ValidationRule] = SALES_RULES
) -> DataFrame:
    """Add ``order_day``, ``revenue`` and a rejection ``reason``. The default rules enforce warehouse column types."""
    return _with_rejection_reason(with_day_and_revenue(sales), rejection_reason(rules))


def validate_payments(payments: DataFrame) -> DataFrame:
    """Drop null IDs unless already rejected, remove exact duplicates and set ``reason`` for length violations."""
    filtered = _with_rejection_reason(payments, lit(None).cast("string")).filter(
        "transaction_id IS NOT NULL OR reason IS NOT NULL"
    )
    return _with_rejection_reason(filtered, rejection_reason(PAYMENT_RULES)).distinct()


def reject_conflicting_payments(validated: DataFrame) -> DataFrame:
    """Set ``reason`` to 'key_conflict' on all otherwise valid payments that share a transaction ID."""
    conflicts = _payment_ids_with_conflict_flag(validated).filter(
        "conflict IS NOT NULL"
    )
    return _with_rejection_reason(
        skew_aware_join(validated, conflicts, "transaction_id", "left"), col("conflict")
    ).drop("conflict")


def find_new_payments(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return valid payments whose ID is not in ``existing``, marking IDs with multiple versions as 'key_conflict'."""
    new_ids = find_new_rows(
        _payment_ids_with_conflict_flag(validated),
        existing,
        "transaction_id",
        keys=validated,
    )
    new_payments = skew_aware_join(
        validated.filter("reason IS NULL"), new_ids, "transaction_id"
    )
    return _with_rejection_reason(new_payments, col("conflict")).drop("conflict")


def _payment_ids_with_conflict_flag(validated: DataFrame) -> DataFrame:
    grouped_by_id = validated.filter("reason IS NULL").groupBy("transaction_id")
    return grouped_by_id.agg(expr("if(count(*) > 1, 'key_conflict', NULL) AS conflict"))


def _with_rejection_reason(rows: DataFrame, reason: Column) -> DataFrame:
    return rows.withColumn(
        "reason", coalesce("reason", reason) if "reason" in rows.columns else reason
    )


def to_dimension_rows(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Project each export row to the dimension's schema, followed by ``line_no``."""
    projected = sales.select(dimension.key, *dimension.attributes, "line_no")
    return projected.toDF(*schemas.WAREHOUSE_SCHEMAS[dimension.table].names, "line_no")


def members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the dimension from the first export row per key. Later rows never fill nulls or overwrite values."""
    return get_first_row_per_key(
        to_dimension_rows(sales, dimension), dimension.key, "line_no"
    ).drop("line_no")


def build_date_dimension(
    sales: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Assign surrogate keys to the distinct ``order_day`` values in date order and add calendar attributes.

    If ``existing`` is given, only new dates are returned, numbered after its maximum ID so that existing keys stay
    stable. The unpartitioned window is safe: four-digit years span fewer than 3.7 million days.
    """
    dates = sales.select(col("order_day").alias("order_date")).distinct().dropna()
    date_id = row_number().over(Window.orderBy("order_date")).cast("bigint")
    if existing is not None:
        dates = dates.join(existing, "order_date", "left_anti")
        date_id += coalesce(existing.select(F.max("date_id")).scalar(), lit(0))
    return dates.select(date_id.alias("date_id"), "order_date").withColumns(
        calendar_parts("order_date")
    )


def with_date_id(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Join each row to the lowest ``date_id`` for its ``order_day``. The broadcast is bounded at one row per date."""
    date_lookup = dates.groupBy(col("order_date").alias("order_day")).agg(
        F.min("date_id").alias("date_id")
    )
    return sales.join(broadcast(date_lookup), "order_day")


def to_sales_fact_rows(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Project export rows with a non-null ID to the sales fact schema, followed by ``line_no``."""
    dated_sales = with_date_id(sales.filter("transaction_id IS NOT NULL"), dates)
    return dated_sales.withColumnRenamed("transaction_id", "sale_id").select(
        *schemas.SALES_SCHEMA.names, "line_no"
    )


def find_duplicate_ids(valid_sales: DataFrame) -> DataFrame:
    """Return each duplicate ID as ``repeated_id`` with its ``first_line``. Shuffles only two numbers per row."""
    grouped_by_id = valid_sales.filter("transaction_id IS NOT NULL").groupBy(
        col("transaction_id").alias("repeated_id")
    )
    id_counts = grouped_by_id.agg(
        F.min("line_no").alias("first_line"), count("*").alias("copies")
    )
    return id_counts.filter("copies > 1").drop("copies")


def build_star_schema(
    valid_sales: DataFrame, duplicate_ids: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the four dimensions and the sales fact table, keyed by table name.

    Transaction IDs must be unique if ``duplicate_ids`` is omitted. Rows excluded from the fact table for a null or
    duplicate ID still contribute to the dimensions.
    """
    dates = materialize(build_date_dimension(valid_sales))
    unique_sales = valid_sales.filter("transaction_id IS NOT NULL")
    if duplicate_ids is not None:
        unique_sales = unique_sales.join(
            duplicate_ids, expr(_IS_DUPLICATE), "left_anti"
        )
    tables = {
        dimension.table: members(valid_sales, dimension) for dimension in DIMENSIONS
    }
    return tables | {
        "dim_date": dates,
        "fact_sales": to_sales_fact_rows(unique_sales, dates).to(schemas.SALES_SCHEMA),
    }


def find_duplicate_rows(valid_sales: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return rows excluded from the fact table for duplicating an earlier ID, with ``reason`` 'repeated_key'."""
    return valid_sales.join(duplicate_ids, expr(_IS_DUPLICATE), "left_semi").withColumn(
        "reason", lit("repeated_key")
    )


def find_dimension_conflicts(sales: DataFrame) -> DataFrame:
    """Find attributes with conflicting values for a key, and count the rows that differ from the first value."""

    def build_member_struct(dimension: Dimension) -> str:
        values_sql = ", ".join(
            f"string({col_name})" for col_name in dimension.attributes
        )
        key_fields_sql = (
            f"'{dimension.name}' AS dimension, string({dimension.key}) AS member_key"
        )
        return f"struct({key_fields_sql}, array({values_sql}) AS value)"

    when_clauses = " ".join(
        f"WHEN '{dimension.name}' THEN array{dimension.attributes}"
        for dimension in DIMENSIONS
    )
    group_cols = ["dimension", "member_key", "attribute"]
    return (
        sales.selectExpr(
            f"inline(array({', '.join(map(build_member_struct, DIMENSIONS))}))",
            "line_no",
        )
        .filter("member_key IS NOT NULL")
        .groupBy("dimension", "member_key", "value")
        .agg(count("*").alias("rows"), F.min("line_no").alias("line_no"))
        .withColumn("attribute", expr(f"CASE dimension {when_clauses} END"))
        .selectExpr(
            "dimension",
            "member_key",
            "inline(arrays_zip(attribute, value))",
            "rows",
            "line_no",
        )
        .groupBy(*group_cols, "value")
        .agg(F.sum("rows").alias("rows"), F.min("line_no").alias("line_no"))
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS value_count"),
            expr("sum(rows) - min_by(rows, line_no) AS rows_overruled"),
        )
        .filter("value_count > 1")
    )


def reconcile_sales(sales: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Classify each exported sale as 'new', 'same' or 'changed' against the fact table, listing changed columns."""
    compare_cols = [
        "customer_id",
        "discount",
        "product_id",
        "quantity",
        "revenue",
        "store_id",
    ]
    exported_sales = sales.withColumns(
        {"sale_id": col("transaction_id"), "revenue": gross_revenue()}
    )
    unique_sales = get_first_row_per_key(
        exported_sales.select("sale_id", *compare_cols, "line_no"), "sale_id", "line_no"
    )
    diff_sql = ", ".join(
        f"if(export.{col_name} <=> stored.{col_name}, NULL, '{col_name}')"
        for col_name in compare_cols
    )
    return (
        unique_sales.alias("export")
        .join(
            fact_sales.alias("stored"), expr("export.sale_id = stored.sale_id"), "left"
        )
        .selectExpr(
            "export.sale_id",
            f"if(stored.sale_id IS NULL, NULL, concat_ws(',', {diff_sql})) AS differences",
            "export.revenue - stored.revenue AS revenue_gap",
        )
        .selectExpr(
            "sale_id",
            "CASE WHEN differences IS NULL THEN 'new' WHEN differences = '' THEN 'same' ELSE 'changed' END AS status",
            "nullif(differences, '') AS changed_columns",
            "revenue_gap",
        )
    )
