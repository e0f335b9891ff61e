"""Migrate a warehouse with integer keys and floating-point amounts to the string-keyed star schema."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwright.errors import ConstraintError
from tillwright.functions.dates import calendar_parts
from tillwright.jobs.load import check_warehouse, clear_load_history
from tillwright.operators.constraints import find_orphan_rows
from tillwright.operators.joins import count_rows_per_frame
from tillwright.schemas import FOREIGN_KEYS, MONEY_TYPE, WAREHOUSE_SCHEMAS
from tillwright.session import create_local_dataframe
from tillwright.sources.scratch import materialize, temporary_materializations
from tillwright.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


def migrate_warehouse(
    spark: SparkSession, source_path: str, target_path: str
) -> Snapshot:
    """Replace the six tables at ``target_path`` with those at ``source_path``, leaving the source unchanged.

    Keys are cast to base-10 strings, amounts are rounded to cents, and attributes missing from the source are null.
    No sale is dropped: an orphaned foreign key becomes an inferred dimension member. ``source_violations`` counts the
    source's constraint violations, and ``source_orphans`` lists the sales with orphaned keys. Nothing is published
    unless the key constraints hold and the migrated fact tables reconcile with the source.
    """
    source = Snapshot.open(spark, source_path)
    violations = check_warehouse(source)
    if failed_constraints := _nonzero(violations):
        log.warning("the source breaks its constraints: %s", failed_constraints)
    tables = {
        table: _cast_to_target_schema(source.read(table), table)
        for table in WAREHOUSE_SCHEMAS
    }
    with temporary_materializations(spark):
        dimensions = {key: source.read(table) for key, table in FOREIGN_KEYS.items()}
        tables["source_orphans"] = materialize(
            find_orphan_rows(source.read("fact_sales"), "sale_id", dimensions)
        )
        tables["source_violations"] = create_local_dataframe(
            spark, violations.items(), "constraint string, violations long"
        )
        for key, table in FOREIGN_KEYS.items():
            members = (
                tables["source_orphans"]
                .filter(col("key_column") == key)
                .select(col("key_value").alias(key))
            )
            tables[table] = tables[table].union(
                _cast_to_target_schema(members.distinct(), table)
            )
        staged = Snapshot.open(spark, target_path).stage(replace=tables)
    key_violations = {
        name: count
        for name, count in check_warehouse(staged).items()
        if not name.endswith("text_length")
    }
    if failed_checks := _nonzero(key_violations | reconcile_facts(source, staged)):
        raise ConstraintError(f"the migration was not published: {failed_checks}")
    return clear_load_history(staged).publish()


def reconcile_facts(source: Snapshot, target: Snapshot) -> dict[str, int]:
    """Count the products and customers whose row counts or monetary totals differ between two warehouses."""

    def find_mismatches(fact_table: str, key: str, amount_col: str) -> DataFrame:
        def read_signed_measures(warehouse: Snapshot, sign: int) -> DataFrame:
            columns = (
                col(key).cast("string"),
                lit(sign),
                col(amount_col).cast(MONEY_TYPE) * sign,
            )
            return (
                warehouse.read(fact_table)
                .select(*columns)
                .toDF("member", "rows", "money")
            )

        by_member = (
            read_signed_measures(source, 1)
            .union(read_signed_measures(target, -1))
            .groupBy("member")
        )
        return by_member.agg(
            expr("sum(rows) != 0 OR sum(money) != 0 AS differs")
        ).filter("differs")

    return count_rows_per_frame(
        {
            "sales by product": find_mismatches("fact_sales", "product_id", "revenue"),
            "sales by customer": find_mismatches(
                "fact_sales", "customer_id", "revenue"
            ),
            "payments by customer": find_mismatches(
                "fact_transactions", "customer_id", "amount"
            ),
        }
    )


def read_migrated_sales(warehouse: Snapshot) -> DataFrame:
    """Return each migrated sale with its order date and ``missing_keys``, its orphaned key count in the source."""
    orphans = (
        warehouse.read("source_orphans")
        .groupBy("sale_id")
        .agg(F.count("*").cast("int").alias("missing_keys"))
    )
    sales_with_dates = warehouse.read("fact_sales").join(
        warehouse.read("dim_date"), "date_id", "left"
    )
    columns = [
        "sale_id",
        *FOREIGN_KEYS,
        "order_date",
        "quantity",
        "revenue",
        "discount",
        "missing_keys",
    ]
    return (
        sales_with_dates.join(orphans, "sale_id", "left")
        .fillna({"missing_keys": 0})
        .select(*columns)
    )


def _cast_to_target_schema(df: DataFrame, table: str) -> DataFrame:
    if "order_date" in df.columns:
        df = df.withColumns(calendar_parts("order_date"))
    columns = {name: col(name) for name in df.columns}
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(
        *(
            columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def _nonzero(counts: Mapping[str, int]) -> dict[str, int]:
    return {name: count for name, count in counts.items() if count}
