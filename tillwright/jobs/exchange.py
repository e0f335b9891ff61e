"""Train on fact tables from a relational database and write the results back to it."""

from pyspark.sql import SparkSession

from tillwright.jobs.training import publish_training_results, train_all
from tillwright.schemas import PAYMENTS_SCHEMA, PRIMARY_KEYS, RESULT_KEYS, SALES_SCHEMA
from tillwright.sources.database import Database, read_columns, replace_table
from tillwright.sources.scratch import materialize, temporary_materializations
from tillwright.sources.snapshots import Snapshot

TABLE_KEYS = {table: (key,) for table, key in PRIMARY_KEYS.items()} | RESULT_KEYS

# Columns required for training, by fact table.
_TRAINING_COLUMNS = {
    "fact_sales": [
        SALES_SCHEMA[name]
        for name in (
            "sale_id",
            "product_id",
            "customer_id",
            "quantity",
            "revenue",
            "discount",
        )
    ],
    "fact_transactions": [
        PAYMENTS_SCHEMA[name] for name in ("transaction_id", "amount", "is_fraud")
    ],
}


def copy_to_database(snapshot: Snapshot, table: str, database: Database) -> int:
    """Overwrite a warehouse or result table in the database with its published version and return the row count."""
    return replace_table(snapshot.read(table), database, table, *TABLE_KEYS[table])


def train_from_database(
    spark: SparkSession,
    database: Database,
    models_path: str,
    results_path: str,
    seed: int = 42,
) -> Snapshot:
    """Read both fact tables from the database once, train and publish, then copy the result tables to the database.

    Key and monetary columns may have any source type that casts to the warehouse type. Each result table is replaced in
    its own transaction, so an interrupted run may leave some tables stale until the job is rerun.
    """
    with temporary_materializations(spark):
        fact_dfs = []
        for table, fields in _TRAINING_COLUMNS.items():
            source_df = read_columns(
                spark,
                database,
                table,
                [field.name for field in fields],
                PRIMARY_KEYS[table],
            )
            fact_dfs.append(
                materialize(
                    source_df.select(
                        *(
                            source_df[field.name].cast(field.dataType)
                            for field in fields
                        )
                    )
                )
            )
        snapshot = publish_training_results(
            spark,
            train_all(*fact_dfs, seed),
            models_path,
            results_path,
            trained_on=None,
        )
    for table in RESULT_KEYS:
        copy_to_database(snapshot, table, database)
    return snapshot
