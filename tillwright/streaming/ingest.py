"""Streaming ingestion into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.csv_fields import Dialect
from tillwright.jobs.checkouts import (
    DeriveTables,
    append_checkouts,
    open_checkout_draft,
)
from tillwright.operators import star
from tillwright.operators.constraints import BAD_DATE
from tillwright.operators.joins import broadcast_if_small
from tillwright.operators.ordering import number_rows, get_top_rows_per_group
from tillwright.schemas import (
    DATES_SCHEMA,
    NUMBERED_SALES_EXPORT_SCHEMA,
    PRIMARY_KEYS,
    REJECTED_SALES_SCHEMA,
)
from tillwright.session import create_local_dataframe
from tillwright.sources.csv_exports import read_export_files
from tillwright.sources.scratch import materialize
from tillwright.sources.snapshots import Snapshot
from tillwright.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    start_foreach_batch,
    publish_batches,
)


def start_feed_ingest(
    feed: DataFrame,
    warehouse: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    derive: DeriveTables | None = None,
) -> StreamingQuery:
    """Append incoming checkouts to both fact tables with newly assigned IDs.

    Checkouts are deduplicated against the warehouse's checkout ledger. Duplicates, replayed batches and checkouts
    already loaded by the hourly job are therefore all skipped, even if the stream's checkpoint is lost.
    """
    open_checkout_draft(feed.sparkSession, warehouse).publish()
    append_batch = partial(append_checkouts, warehouse=warehouse, derive=derive)
    return start_foreach_batch(
        feed,
        warehouse,
        "checkouts",
        interval,
        lambda batch_df, _: append_batch(batch_df),
    )


def start_export_load(
    arrivals: DataFrame,
    warehouse: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Incrementally load a dedicated star schema from sales files that may arrive out of order.

    For each dimension key and sale ID, the row with the lowest ``line_no`` takes precedence even if it arrives last,
    so the tables retain that column. Batches are append-only and deduplicated on read. Rows without a ``line_no`` are
    numbered after the highest one so far. No limits are enforced on string length or revenue. Malformed rows, rows
    without a date and all lines of files that are not sales exports go to ``quarantine_sales``.
    """
    spark = arrivals.sparkSession
    current = Snapshot.open(spark, warehouse).create_missing(
        {"dim_date": DATES_SCHEMA, "quarantine_sales": REJECTED_SALES_SCHEMA}
    )
    empty_sales_df = star.with_day_and_revenue(
        create_local_dataframe(spark, [], NUMBERED_SALES_EXPORT_SCHEMA)
    )
    for table, df in _build_upsert_candidates(empty_sales_df, current).items():
        current = current.create_missing({table: df.schema.toNullable()})
        current = current.keyed(table, [PRIMARY_KEYS[table]], "line_no")
    current.publish()
    return publish_batches(
        arrivals,
        warehouse,
        "exports",
        interval,
        partial(_stage_export_batch, dialect=dialect),
    )


def _build_upsert_candidates(
    sales_df: DataFrame, warehouse: Snapshot
) -> dict[str, DataFrame]:
    """Build the candidate rows for each keyed table from sales export rows."""
    dimension_dfs = {
        dimension.table: star.to_dimension_rows(sales_df, dimension)
        for dimension in star.DIMENSIONS
    }
    return dimension_dfs | {
        "fact_sales": star.to_sales_fact_rows(sales_df, warehouse.read("dim_date"))
    }


def _stage_export_batch(
    arrivals: DataFrame, current: Snapshot, dialect: Dialect
) -> Snapshot:
    uris = [row.file_path for row in arrivals.collect()]
    if not uris:
        return current
    sales_df = read_export_files(
        current.spark, uris, NUMBERED_SALES_EXPORT_SCHEMA, dialect
    )
    validated_df = materialize(star.validate_sales(sales_df, [BAD_DATE]))
    accepted_df, last_line_no = _fill_missing_line_numbers(
        validated_df.filter("reason IS NULL"), current.marks.get("last_line_no", 0)
    )
    draft = current.stage(
        append={
            "dim_date": star.build_date_dimension(accepted_df, current.read("dim_date"))
        }
    )
    candidates = _build_upsert_candidates(accepted_df, draft)
    appends = {
        "fact_sales": _deduplicate_sales(candidates.pop("fact_sales"), accepted_df)
    }
    appends |= {
        table: _deduplicate_by_key(df, PRIMARY_KEYS[table])
        for table, df in candidates.items()
    }
    appends["quarantine_sales"] = validated_df.filter("reason IS NOT NULL")
    return draft.stage(append=appends).mark(last_line_no=last_line_no)


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the lowest ``line_no`` for each non-null key. ``line_no`` must not be null."""
    return get_top_rows_per_group(
        df.filter(col(key).isNotNull()), [key], [asc("line_no")], 1
    ).drop("rank")


def _deduplicate_sales(sales_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Keep the first row per sale. Duplicate IDs are usually few enough to broadcast, so other rows avoid a shuffle."""
    duplicate_ids_df = materialize(
        star.find_duplicate_ids(accepted_df).selectExpr("repeated_id AS sale_id")
    )
    duplicate_ids_df = broadcast_if_small(
        duplicate_ids_df, 4 * duplicate_ids_df.count()
    )
    deduped_df = _deduplicate_by_key(
        sales_df.join(duplicate_ids_df, "sale_id", "left_semi"), "sale_id"
    )
    return sales_df.join(duplicate_ids_df, "sale_id", "left_anti").unionByName(
        deduped_df
    )


def _fill_missing_line_numbers(
    sales_df: DataFrame, last_line_no: int
) -> tuple[DataFrame, int]:
    """Fill null ``line_no`` values in file order. Return all rows and the highest line number so far."""
    max_line_no, null_count = sales_df.agg(
        F.max("line_no"), count_if(isnull("line_no"))
    ).first()
    last_line_no = max(last_line_no, max_line_no or 0)
    if not null_count:
        return sales_df, last_line_no
    unnumbered_df = sales_df.filter("line_no IS NULL").drop("line_no")
    numbered = number_rows(
        unnumbered_df, ["file_path", "line_id"], "line_no", start=last_line_no + 1
    )
    return (
        sales_df.filter("line_no IS NOT NULL").unionByName(numbered.rows),
        last_line_no + numbered.count,
    )
