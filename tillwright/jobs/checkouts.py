"""Append checkouts to both fact tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwright.jobs.merge import exclude_already_quarantined
from tillwright.operators.checkouts import (
    CHECKOUT_RULES,
    deduplicate_checkouts,
    find_rejected_batches,
    validate_checkouts,
)
from tillwright.operators.constraints import ValidationRule
from tillwright.operators.joins import find_new_rows
from tillwright.operators.ordering import number_rows
from tillwright.schemas import (
    CHECKOUT_FEED_SCHEMA,
    CHECKOUT_LEDGER_SCHEMA,
    FOREIGN_KEYS,
    WAREHOUSE_SCHEMAS,
)
from tillwright.sources.scratch import materialize, temporary_materializations
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import read_parquet

# Generated IDs start after these values when the fact table is empty.
SALE_ID_FLOOR = 10000
TRANSACTION_ID_FLOOR = 1000

_APPENDED_TABLES = ("fact_sales", "fact_transactions", "checkout_ledger")

DeriveTables = Callable[[DataFrame], dict[str, DataFrame]]


def read_feed(spark: SparkSession, feed: str) -> DataFrame:
    """Read the checkout feed from a Parquet file or directory."""
    return read_parquet(spark, feed, CHECKOUT_FEED_SCHEMA)


def append_feed_batches(spark: SparkSession, feed: str, warehouse: str) -> Snapshot:
    """Append each batch in the feed atomically.

    A single row with an unknown dimension key or an invalid value rejects its whole batch. Rejected rows are written to
    ``quarantine_checkouts`` with the batch's rejection reason, and are retried if the batch is redelivered.
    """
    draft = open_checkout_draft(spark, warehouse)
    dimensions = {key: draft.read(table) for key, table in FOREIGN_KEYS.items()}
    with temporary_materializations(spark):
        validated_df = materialize(
            validate_checkouts(filter_new_checkouts(read_feed(spark, feed), draft))
        )
        rejected_batches_df = materialize(
            find_rejected_batches(validated_df, dimensions).drop("fault_count")
        )
        return _append(
            validated_df.drop("reason").join(rejected_batches_df, "batch_id", "left"),
            draft,
        )


def append_checkouts(
    feed: DataFrame,
    warehouse: str,
    derive: DeriveTables | None = None,
    rules: Sequence[ValidationRule] = CHECKOUT_RULES,
) -> Snapshot:
    """Append checkouts with row-level validation, writing rows that fail a rule to ``quarantine_checkouts``.

    Dimension keys are not checked. If given, ``derive`` receives the new checkouts with their assigned IDs and returns
    rows for additional tables, which are published in the same commit.
    """
    draft = open_checkout_draft(feed.sparkSession, warehouse)
    with temporary_materializations(draft.spark):
        return _append(
            materialize(validate_checkouts(filter_new_checkouts(feed, draft), rules)),
            draft,
            derive,
        )


def read_appended_checkouts(warehouse: Snapshot) -> DataFrame:
    """Return the checkout ledger inner-joined to its sales and left-joined to its payments."""
    payments_df = warehouse.read("fact_transactions").drop("customer_id")
    sales_df = warehouse.read("fact_sales")
    return (
        warehouse.read("checkout_ledger")
        .join(sales_df, "sale_id")
        .join(payments_df, "transaction_id", "left")
    )


def filter_new_checkouts(
    feed: DataFrame, snapshot: Snapshot, ledger_table: str = "checkout_ledger"
) -> DataFrame:
    """Return the deduplicated checkouts whose ``feed_id`` is not in the ledger table.

    The ledger is filtered to the feed's ID range. IDs increase over time, so Parquet min/max statistics let the scan
    skip most of a large ledger.
    """
    if not snapshot.parts(ledger_table):
        return deduplicate_checkouts(feed)
    min_id, max_id = feed.agg(F.min("feed_id"), F.max("feed_id")).first()
    processed_df = snapshot.read(ledger_table).filter(
        col("feed_id").between(min_id, max_id)
    )
    return find_new_rows(
        deduplicate_checkouts(feed), processed_df, "feed_id", keys=feed
    )


def open_checkout_draft(spark: SparkSession, warehouse: str) -> Snapshot:
    """Open a draft snapshot, creating the six warehouse tables and the checkout ledger if they are missing."""
    return Snapshot.open(spark, warehouse).create_missing(
        WAREHOUSE_SCHEMAS | {"checkout_ledger": CHECKOUT_LEDGER_SCHEMA}
    )


def _append(
    validated_df: DataFrame, warehouse: Snapshot, derive: DeriveTables | None = None
) -> Snapshot:
    max_sale_id, max_transaction_id = _get_max_ids(warehouse)
    valid_df = validated_df.filter("reason IS NULL")
    if not derive:
        # Row numbering sorts entire rows, so project and cast to the target columns first.
        target_fields = {
            field.name: field
            for table in _APPENDED_TABLES
            for field in warehouse.schema(table)
        }
        valid_df = valid_df.to(
            StructType(
                [
                    target_fields[name]
                    for name in valid_df.columns
                    if name in target_fields
                ]
            )
        )
    numbered = number_rows(valid_df, ["feed_id"], "sale_id", start=max_sale_id + 1)
    accepted_df = numbered.rows.withColumn(
        "transaction_id", col("sale_id") - max_sale_id + max_transaction_id
    )

    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *CHECKOUT_FEED_SCHEMA.names, "reason"
    )
    appends = {
        "quarantine_checkouts": exclude_already_quarantined(
            rejected_df, warehouse, "quarantine_checkouts"
        )
    }
    if numbered.count:
        # Each table keeps only the columns in its own schema.
        appends |= dict.fromkeys(_APPENDED_TABLES, accepted_df)
        appends |= derive(accepted_df) if derive else {}
    draft = warehouse.stage(append=appends)
    last_ids = [max_sale_id + numbered.count, max_transaction_id + numbered.count]
    return draft.mark(
        last_ids={"ids": last_ids, "as_of": _latest_fact_parts(draft)}
    ).publish()


def _get_max_ids(warehouse: Snapshot) -> list[int]:
    """Return the maximum sale and transaction IDs.

    The fact tables are scanned only if no IDs are cached or another job has written to the tables since.
    """
    cached = warehouse.marks.get("last_ids")
    if cached and cached["as_of"] == _latest_fact_parts(warehouse):
        return cached["ids"]
    facts_df = warehouse.read("fact_sales").unionByName(
        warehouse.read("fact_transactions"), allowMissingColumns=True
    )
    max_exprs = (
        f"coalesce(max(sale_id), {SALE_ID_FLOOR})",
        f"coalesce(max(transaction_id), {TRANSACTION_ID_FLOOR})",
    )
    return list(facts_df.selectExpr(*max_exprs).first())


def _latest_fact_parts(warehouse: Snapshot) -> list[str]:
    return (
        warehouse.parts("fact_sales")[-1:] + warehouse.parts("fact_transactions")[-1:]
    )
