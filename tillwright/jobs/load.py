"""Fully reload the warehouse from the sales and payments exports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by

from tillwright.errors import ConstraintError
from tillwright.functions.csv_fields import Dialect
from tillwright.operators import star
from tillwright.operators.constraints import (
    BAD_DATE,
    REVENUE_OVERFLOW,
    ValidationRule,
    violates_any,
    count_constraint_violations,
    length_rules,
    find_mistyped_columns,
)
from tillwright.operators.joins import union_all
from tillwright.schemas import PAYMENTS_SCHEMA, SALES_SCHEMA, WAREHOUSE_SCHEMAS
from tillwright.session import run_concurrently
from tillwright.sources.csv_exports import (
    read_payments_export,
    read_sales_export,
    require_exports,
)
from tillwright.sources.scratch import materialize, temporary_materializations
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import read_warehouse_source_tables

log = logging.getLogger(__name__)


def load_star_schema(
    spark: SparkSession,
    sales_export: str,
    payments_export: str,
    warehouse: str,
    dialect: Dialect = Dialect(),
) -> Snapshot:
    """Load the two CSV export directories into the six warehouse tables, quarantining invalid rows.

    The tables are replaced atomically with ``quarantine_sales`` and ``quarantine_payments``, and only after the staged
    data has passed every constraint check.
    """
    return stage_star_schema(
        Snapshot.open(spark, warehouse), sales_export, payments_export, dialect
    ).publish()


def stage_star_schema(
    warehouse: Snapshot,
    sales_export: str,
    payments_export: str,
    dialect: Dialect = Dialect(),
) -> Snapshot:
    """Stage and validate the tables for ``load_star_schema``, and return the unpublished snapshot."""
    spark = warehouse.spark
    require_exports(spark, sales_export, payments_export)
    tasks = {
        "sales": lambda: _build_sales_tables(spark, sales_export, dialect),
        "payments": lambda: _build_payment_tables(spark, payments_export, dialect),
    }
    with temporary_materializations(spark):
        tables_by_export = run_concurrently(spark, tasks)
        staged = warehouse.stage(
            replace=tables_by_export["sales"] | tables_by_export["payments"]
        )
    if violations := {
        name: count for name, count in check_warehouse(staged).items() if count
    }:
        raise ConstraintError(f"the load was not published: {violations}")
    return clear_load_history(staged)


def load_payments(
    spark: SparkSession,
    payments_export: str,
    warehouse: str,
    dialect: Dialect = Dialect(),
) -> Snapshot:
    """Replace ``fact_transactions`` and ``quarantine_payments`` from a directory of CSV files.

    Appended checkouts stay in the ledger because their sales remain, but their ``transaction_id`` is set to null.
    """
    snapshot = Snapshot.open(spark, warehouse)
    with temporary_materializations(spark):
        tables = _build_payment_tables(spark, payments_export, dialect)
        if snapshot.parts("checkout_ledger"):
            ledger = snapshot.read("checkout_ledger")
            tables["checkout_ledger"] = ledger.drop("transaction_id").to(ledger.schema)
        return snapshot.stage(replace=tables).mark(loaded_from=None).publish()


def import_tables(spark: SparkSession, data_dir: str, warehouse: str) -> Snapshot:
    """Replace the six warehouse tables with those in ``data_dir``, without transforming them."""
    return clear_load_history(
        Snapshot.open(spark, warehouse).stage(
            replace=read_warehouse_source_tables(spark, data_dir)
        )
    ).publish()


def _build_sales_tables(
    spark: SparkSession, export_path: str, dialect: Dialect
) -> dict[str, DataFrame]:
    """Build the dimensions, sales fact and quarantine table from the sales export.

    The CSV is parsed once; each table then reads only the columns it needs from the materialized rows. Duplicate ids
    are also materialized so that Spark knows their size and, if they are few, writes the fact table without a shuffle.
    """
    validated = read_sales_export(
        spark, export_path, dialect, prepare=star.validate_sales
    )
    accepted = validated.filter("reason IS NULL")
    duplicate_ids = materialize(star.find_duplicate_ids(accepted))
    rejected = validated.filter("reason IS NOT NULL").unionByName(
        star.find_duplicate_rows(accepted, duplicate_ids)
    )
    return star.build_star_schema(accepted, duplicate_ids) | {
        "quarantine_sales": rejected.drop("order_day", "revenue")
    }


def _build_payment_tables(
    spark: SparkSession, export_path: str, dialect: Dialect
) -> dict[str, DataFrame]:
    validated = read_payments_export(
        spark, export_path, dialect, prepare=star.validate_payments
    )
    conflict_checked = star.reject_conflicting_payments(validated)
    return {
        "fact_transactions": conflict_checked.filter("reason IS NULL").drop("reason"),
        "quarantine_payments": conflict_checked.filter("reason IS NOT NULL"),
    }


def clear_load_history(staged: Snapshot) -> Snapshot:
    """Clear the checkout ledger and ``loaded_from`` metadata, which are stale once the fact tables are replaced."""
    return staged.emptied("checkout_ledger").mark(loaded_from=None)


def check_warehouse(warehouse: Snapshot) -> dict[str, int]:
    """Return violation counts by constraint, raising ``ConstraintError`` if a column has an incompatible type.

    Keys may be strings or integers, and monetary columns any fractional type. Extra columns are ignored. Missing
    tables and attributes are treated as empty, except for ``fact_sales``, which is required.
    """
    optional_schemas = {
        table: schema
        for table, schema in WAREHOUSE_SCHEMAS.items()
        if table != "fact_sales"
    }
    snapshot = warehouse.create_missing(optional_schemas)
    tables = {table: snapshot.read(table) for table in WAREHOUSE_SCHEMAS}
    if mistyped_columns := find_mistyped_columns(tables):
        raise ConstraintError(
            f"missing, or not of a usable type: {', '.join(mistyped_columns)}"
        )
    return count_constraint_violations(tables)


@dataclass(frozen=True)
class StrictLoadResult:
    """Result of an all-or-nothing load, with violation counts and post-load row counts by table."""

    committed: bool
    violations: dict[str, int]
    rows_after: dict[str, int]


def load_star_schema_strict(
    sales: DataFrame, payments: DataFrame, warehouse: str
) -> StrictLoadResult:
    """Replace the six warehouse tables only if no row to be stored violates a constraint; otherwise change nothing.

    A malformed CSV record counts as a violation in its fact table.
    """
    snapshot = Snapshot.open(sales.sparkSession, warehouse).create_missing(
        WAREHOUSE_SCHEMAS
    )
    sales = star.with_day_and_revenue(sales)
    violations = _count_strict_violations(sales, payments)
    committed = not any(violations.values())
    if committed:
        tables = star.build_star_schema(sales)
        tables["fact_transactions"] = payments.filter("transaction_id IS NOT NULL").to(
            PAYMENTS_SCHEMA
        )
        snapshot = clear_load_history(snapshot.stage(replace=tables)).publish()
    else:
        log.warning("load refused; offending rows by table: %s", violations)
    return StrictLoadResult(
        committed, violations, snapshot.row_counts(WAREHOUSE_SCHEMAS)
    )


def _count_strict_violations(sales: DataFrame, payments: DataFrame) -> dict[str, int]:
    def count_fact_violations(
        df: DataFrame, rules: Sequence[ValidationRule]
    ) -> DataFrame:
        is_malformed = (
            col("reason").isNotNull() if "reason" in df.columns else lit(False)
        )
        by_id = df.filter(col("transaction_id").isNotNull() | is_malformed).groupBy(
            "transaction_id"
        )
        counts = by_id.agg(
            F.count("*").alias("copies"),
            count_if(violates_any(rules) | is_malformed).alias("broken"),
        )
        return counts.selectExpr("if(copies > 1, copies, broken) AS offending")

    violations = {
        "dim_date": sales.filter(BAD_DATE.broken).selectExpr("1L AS offending"),
        "fact_sales": count_fact_violations(
            sales, [*length_rules(SALES_SCHEMA.names), REVENUE_OVERFLOW]
        ),
        "fact_transactions": count_fact_violations(
            payments, length_rules(PAYMENTS_SCHEMA.names)
        ),
    }
    for dimension in star.DIMENSIONS:
        too_long = violates_any(length_rules([dimension.key, *dimension.attributes]))
        by_key = sales.filter(col(dimension.key).isNotNull()).groupBy(dimension.key)
        violations[dimension.table] = by_key.agg(
            min_by(too_long.cast("long"), "line_no").alias("offending")
        )
    combined = union_all(
        df.selectExpr(f"'{table}' AS name", "offending")
        for table, df in violations.items()
    )
    return dict.fromkeys(WAREHOUSE_SCHEMAS, 0) | dict(
        combined.groupBy("name").agg(F.sum("offending")).collect()
    )
