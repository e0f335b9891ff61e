"""Read a data directory of named Parquet tables: the exports, the feeds and an existing warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwright import schemas
from tillwright.errors import MissingInputError
from tillwright.functions.dates import calendar_parts
from tillwright.sources import files
from tillwright.sources.scratch import new_scratch_location
from tillwright.sources.snapshots import Snapshot

SOURCE_TABLE_SCHEMAS = {
    "sales_raw": schemas.NUMBERED_SALES_EXPORT_SCHEMA,
    "transactions_raw": schemas.PAYMENTS_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
    "wh_customers": schemas.CUSTOMERS_SCHEMA,
    "wh_products": schemas.PRODUCTS_SCHEMA,
    "wh_stores": schemas.STORES_SCHEMA,
    "wh_dates": schemas.DATE_KEYS_SCHEMA,
    "wh_sales": schemas.SALES_SCHEMA,
    "wh_transactions": schemas.PAYMENTS_SCHEMA,
    "checkout_feed": schemas.CHECKOUT_FEED_SCHEMA,
    "score_requests": schemas.SCORE_REQUESTS_SCHEMA,
}

# Maps each warehouse table to its source table name in the data directory.
WAREHOUSE_SOURCE_TABLES = {
    "dim_customer": "wh_customers",
    "dim_product": "wh_products",
    "dim_store": "wh_stores",
    "dim_date": "wh_dates",
    "fact_sales": "wh_sales",
    "fact_transactions": "wh_transactions",
}


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or a directory recursively, with an explicit schema."""
    if not files.exists(spark, location):
        raise MissingInputError(f"no Parquet data at {location}")
    return spark.read.schema(schema).parquet(location, recursiveFileLookup=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SOURCE_TABLE_SCHEMAS[name])


def read_warehouse_source_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read the given warehouse tables (default: all) from ``data_dir``, with their warehouse names and schemas."""
    dfs = {
        table: read_table(spark, data_dir, WAREHOUSE_SOURCE_TABLES[table])
        for table in tables or WAREHOUSE_SOURCE_TABLES
    }
    if "dim_date" in dfs:
        dfs["dim_date"] = dfs["dim_date"].withColumns(calendar_parts("order_date"))
    return dfs


def copy_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Publish a copy of the given tables (default: all) as a scratch warehouse and return its location."""
    warehouse = Snapshot.open(spark, new_scratch_location(spark, "warehouse"))
    return (
        warehouse.stage(replace=read_warehouse_source_tables(spark, data_dir, *tables))
        .publish()
        .location
    )


def attach_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Publish a scratch warehouse that reads the given tables (default: all) in place and return its location."""
    warehouse = Snapshot.open(spark, new_scratch_location(spark, "warehouse"))
    for table in tables or WAREHOUSE_SOURCE_TABLES:
        source_name = WAREHOUSE_SOURCE_TABLES[table]
        warehouse = warehouse.attach(
            table,
            f"{data_dir}/{source_name}.parquet",
            SOURCE_TABLE_SCHEMAS[source_name],
        )
    return warehouse.publish().location
