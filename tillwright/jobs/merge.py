"""Insert-only merges of exports into an existing warehouse. Only new rows are written; none are updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillwright.operators import star
from tillwright.operators.joins import find_new_rows, union_all
from tillwright.operators.ordering import get_first_row_per_key
from tillwright.schemas import DATES_SCHEMA, PAYMENTS_SCHEMA, WAREHOUSE_SCHEMAS
from tillwright.sources.scratch import materialize, temporary_materializations
from tillwright.sources.snapshots import Snapshot


def insert_missing(df: DataFrame, location: str, table: str, key: str) -> Snapshot:
    """Insert rows whose non-null key is not yet in ``table``, deduplicating to the smallest row per key."""
    snapshot = Snapshot.open(df.sparkSession, location).create_missing(
        {table: df.schema.toNullable()}
    )
    deduplicated = (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*")
    )
    return snapshot.stage(
        append={table: find_new_rows(deduplicated, snapshot.read(table), key)}
    ).publish()


def extend_date_dimension(sales: DataFrame, warehouse: str) -> Snapshot:
    """Append the export's new dates to ``dim_date`` with new ids, even if they precede the existing dates."""
    snapshot = Snapshot.open(sales.sparkSession, warehouse).create_missing(
        {"dim_date": DATES_SCHEMA}
    )
    new_dates = star.build_date_dimension(
        star.with_day_and_revenue(sales), snapshot.read("dim_date")
    )
    return snapshot.stage(append={"dim_date": new_dates}).publish()


def merge_sales(sales: DataFrame, warehouse: str) -> Snapshot:
    """Atomically insert new dimension members, dates and sales, and append rejected rows to ``quarantine_sales``."""
    snapshot = Snapshot.open(sales.sparkSession, warehouse).create_missing(
        WAREHOUSE_SCHEMAS
    )
    with temporary_materializations(snapshot.spark):
        return snapshot.stage(
            append=_build_sales_inserts(
                materialize(star.validate_sales(sales)), snapshot
            )
        ).publish()


def merge_payments(payments: DataFrame, warehouse: str) -> Snapshot:
    """Insert payments with a new id and no conflicting versions; append rejected rows to ``quarantine_payments``."""
    snapshot = Snapshot.open(payments.sparkSession, warehouse).create_missing(
        {"fact_transactions": PAYMENTS_SCHEMA}
    )
    with temporary_materializations(snapshot.spark):
        return snapshot.stage(
            append=_build_payment_inserts(
                materialize(star.validate_payments(payments)), snapshot
            )
        ).publish()


def exclude_already_quarantined(
    rejected: DataFrame, warehouse: Snapshot, table: str
) -> DataFrame:
    """Exclude rows that a previous run already wrote to the given quarantine table."""
    if not warehouse.parts(table):
        return rejected
    return rejected.to(warehouse.schema(table)).exceptAll(warehouse.read(table))


def _build_sales_inserts(
    validated: DataFrame, warehouse: Snapshot
) -> dict[str, DataFrame]:
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL").drop("order_day", "revenue")
    new_dates = star.build_date_dimension(accepted, warehouse.read("dim_date"))
    dates = union_all([warehouse.read("dim_date"), new_dates])
    deduplicated_sales = get_first_row_per_key(
        star.to_sales_fact_rows(accepted, dates), "sale_id", "line_no"
    )
    sale_ids = accepted.selectExpr("transaction_id AS sale_id")
    return {
        **{
            d.table: find_new_rows(
                star.members(accepted, d), warehouse.read(d.table), d.key
            )
            for d in star.DIMENSIONS
        },
        "dim_date": new_dates,
        "fact_sales": find_new_rows(
            deduplicated_sales, warehouse.read("fact_sales"), "sale_id", sale_ids
        ),
        "quarantine_sales": exclude_already_quarantined(
            rejected, warehouse, "quarantine_sales"
        ),
    }


def _build_payment_inserts(
    validated: DataFrame, warehouse: Snapshot
) -> dict[str, DataFrame]:
    new_payments = star.find_new_payments(
        validated, warehouse.read("fact_transactions")
    )
    rejected = validated.unionByName(new_payments).filter("reason IS NOT NULL")
    return {
        "fact_transactions": new_payments.filter("reason IS NULL"),
        "quarantine_payments": exclude_already_quarantined(
            rejected, warehouse, "quarantine_payments"
        ),
    }
