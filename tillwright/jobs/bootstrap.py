"""Initialize the warehouse with any missing tables and seed rows."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillwright.functions.dates import calendar_parts
from tillwright.operators.joins import union_all
from tillwright.schemas import DATE_KEYS_SCHEMA, PRIMARY_KEYS, WAREHOUSE_SCHEMAS
from tillwright.session import create_local_dataframe
from tillwright.sources.snapshots import Snapshot

# Seed dimension rows for every warehouse, so that checkouts can be ingested before the first export is loaded.
SEED_DATES = {1: date(2024, 1, 1), 2: date(2024, 1, 2)}
SEED_KEYS = {
    "dim_product": ("1", "2", "3", "4", "5"),
    "dim_customer": ("1", "2", "3", "4", "5"),
    "dim_store": ("1", "2"),
    "dim_date": tuple(SEED_DATES),
}


def bootstrap_warehouse(spark: SparkSession, warehouse: str) -> Snapshot:
    """Create missing tables and insert missing seed rows. Existing data is never modified."""
    draft = Snapshot.open(spark, warehouse).create_missing(WAREHOUSE_SCHEMAS)
    existing_keys_df = union_all(
        draft.read(table)
        .filter(col(PRIMARY_KEYS[table]).isin(*keys))
        .selectExpr(
            f"'{table}' AS table_name", f"string({PRIMARY_KEYS[table]}) AS member_key"
        )
        for table, keys in SEED_KEYS.items()
    )
    existing_keys = set(existing_keys_df.collect())

    appends = {}
    for table, keys in SEED_KEYS.items():
        missing_keys = [key for key in keys if (table, str(key)) not in existing_keys]
        if missing_keys and table == "dim_date":
            dates_df = create_local_dataframe(
                spark,
                [(key, SEED_DATES[key]) for key in missing_keys],
                DATE_KEYS_SCHEMA,
            )
            appends[table] = dates_df.withColumns(
                calendar_parts("order_date")
            ).coalesce(1)
        elif missing_keys:
            appends[table] = create_local_dataframe(
                spark, zip(missing_keys), WAREHOUSE_SCHEMAS[table][:1]
            ).coalesce(1)
    return draft.stage(append=appends).publish()
