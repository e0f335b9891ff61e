"""Readers for directories of CSV files with headers, mapping columns by name to an explicit schema.

``read_export`` handles regular exports, which may contain multiline quoted fields. ``read_export_with_quarantine``
handles files with one record per line, and rejects lines that have a quote outside a quoted field.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from tillwright.errors import MissingInputError
from tillwright.functions.csv_fields import NULL_TOKENS, Dialect, parse_record
from tillwright.operators.csv_lines import bind_columns, parse_lines, parse_typed_rows
from tillwright.operators.csv_records import FileScan
from tillwright.operators.joins import broadcast_if_small
from tillwright.operators.ordering import POSITION_MASK, add_running_total
from tillwright.schemas import NUMBERED_SALES_EXPORT_SCHEMA, PAYMENTS_SCHEMA
from tillwright.session import set_conf_if_unset
from tillwright.sources import files
from tillwright.sources.scratch import materialize
from tillwright.sources.snapshots import Snapshot

_LINE_ID_EXPR = f"""
struct(_metadata.file_block_start AS split, monotonically_increasing_id() & {POSITION_MASK} AS position) AS line_id
"""


def require_exports(spark: SparkSession, *locations: str) -> None:
    """Raise ``MissingInputError`` unless each location contains at least one file."""
    for location in locations:
        if not has_export(spark, location):
            raise MissingInputError(f"no export files at {location}")


def has_export(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file or a directory containing files."""
    return files.exists(spark, location) and bool(
        read_lines(spark, location).inputFiles()
    )


def compute_export_fingerprint(spark: SparkSession, *locations: str) -> str:
    """Hash file paths, sizes and modification times to detect export changes without reading file contents."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    summary = listing_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()


def read_lines(
    spark: SparkSession, location: str, name_prefix: str = "", missing_ok: bool = False
) -> DataFrame:
    """Read lines from files whose names start with ``name_prefix``. ``line_id`` orders the lines within a file."""
    if not files.exists(spark, location):
        if not missing_ok:
            raise MissingInputError(f"no export files at {location}")
        return _scan_lines(spark, [])
    return _scan_lines(
        spark, location, recursiveFileLookup=True, pathGlobFilter=f"{name_prefix}*"
    )


def read_export_with_quarantine(
    spark: SparkSession,
    export_dir: str,
    schema: StructType,
    quarantine_dir: str,
    *,
    name_prefix: str = "",
    null_tokens: Sequence[str] = NULL_TOKENS,
    missing_ok: bool = False,
) -> DataFrame:
    """Return the valid lines as typed rows with their ``file_name``.

    Invalid lines are published to the ``rejected_lines`` table in ``quarantine_dir`` with their file name and reason.
    """
    parsed_df = parse_lines(
        read_lines(spark, export_dir, name_prefix, missing_ok), schema, null_tokens
    )
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_text", "reason"
    )
    Snapshot.open(spark, quarantine_dir).stage(
        replace={"rejected_lines": rejected_df}
    ).publish()
    return parsed_df.filter("reason IS NULL").select("file_name", *schema.names)


def read_sales_export(
    spark: SparkSession, location: str, dialect: Dialect = Dialect(), **options
) -> DataFrame:
    """Read the sales export with ``read_export``, including a ``line_no`` for each row."""
    return read_export(
        spark, location, NUMBERED_SALES_EXPORT_SCHEMA, dialect, **options
    )


def read_payments_export(
    spark: SparkSession, location: str, dialect: Dialect = Dialect(), **options
) -> DataFrame:
    """Read the payments export with ``read_export``."""
    return read_export(spark, location, PAYMENTS_SCHEMA, dialect, **options)


def read_export(
    spark: SparkSession,
    location: str,
    schema: StructType,
    dialect: Dialect = Dialect(),
    *,
    missing_ok: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a CSV file or directory as typed rows. Malformed records are kept with a ``reason`` and ``line_text``.

    Column order may differ between files; extra columns are ignored and missing ones are null. An empty field is null
    and a quoted empty field is an empty string. An unclosed quote invalidates only its own line. If the schema has
    ``line_no`` and any file lacks that column, it is generated for all rows, with files ordered by name.

    The text is parsed once and materialized in the scratch directory. ``prepare`` transforms the rows before the write.
    """
    records_df, headers_df, file_stats = _parse_lines(
        read_lines(spark, location, missing_ok=missing_ok), schema, dialect
    )
    if not file_stats.files and not missing_ok:
        raise MissingInputError(f"no export files at {location}")
    if file_stats.malformed:
        raise ValueError(f"{file_stats.malformed} has a malformed header")
    if "line_no" in schema.names and file_stats.unnumbered:
        records_df = _with_line_numbers(records_df, headers_df, file_stats)
    return materialize(prepare(records_df.select(*schema.names, "reason", "line_text")))


def read_export_files(
    spark: SparkSession, uris: Sequence[str], schema: StructType, dialect: Dialect
) -> DataFrame:
    """Read a list of files like ``read_export``, adding ``file_path`` and ``line_id`` but not generating ``line_no``.

    Malformed content never raises: if a file has a malformed header, all of its lines get that as their reason.
    """
    return _parse_lines(
        _scan_lines(spark, [files.uri_to_escaped_path(uri) for uri in uris]),
        schema,
        dialect,
    )[0]


def _parse_lines(
    lines_df: DataFrame, schema: StructType, dialect: Dialect
) -> tuple[DataFrame, DataFrame, Row]:
    """Return the typed records, the header of each file and summary statistics across all files."""
    spark = lines_df.sparkSession
    # Every scan must use the same file splits, even if executors are added or removed in between.
    set_conf_if_unset(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    # The JVM does not JIT-compile methods above this size, and converting a wide row in one method would exceed it.
    set_conf_if_unset(spark, "spark.sql.codegen.hugeMethodLimit", 8000)
    file_scan = FileScan.of(lines_df)
    headers_df = file_scan.headers().withColumn("columns", parse_record(col("header")))
    headers_df = materialize(
        headers_df.withColumns(bind_columns(col("columns"), schema))
    )
    file_stats = headers_df.selectExpr(
        "count(*) AS files",
        "sum(file_size) AS bytes",
        "sum(mark_count) AS marks",
        f"coalesce(sum(length(file_path) div 8 + {len(schema)}), 0) AS values",
        "min(if(columns IS NULL, file_path, NULL)) AS malformed",
        "count_if(array_position(columns, 'line_no') = 0) AS unnumbered",
    ).first()
    column_mappings_df = broadcast_if_small(
        headers_df.select("file_path", "header_id", "width", "places"),
        file_stats.values,
    )
    records_df = file_scan.records(column_mappings_df) if file_stats.marks else lines_df
    data_rows_df = records_df.join(column_mappings_df, "file_path").filter(
        "line_text != '' AND line_id != header_id"
    )
    tokenized_df = data_rows_df.withColumn("fields", parse_record(col("line_text")))
    return (
        parse_typed_rows(tokenized_df, schema, dialect, ["file_path", "line_id"]),
        headers_df,
        file_stats,
    )


def _scan_lines(
    spark: SparkSession, paths: str | list[str], **options: object
) -> DataFrame:
    is_crlf = col("value").endswith("\r")
    return spark.read.text(paths, lineSep="\n", **options).select(
        "_metadata.file_path",
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        "_metadata.file_size",
        expr(_LINE_ID_EXPR),
        when(is_crlf, expr("left(value, length(value) - 1)"))
        .otherwise(col("value"))
        .alias("line_text"),
        when(is_crlf, "\r\n").otherwise("\n").alias("line_end"),
    )


def _with_line_numbers(
    records_df: DataFrame, headers_df: DataFrame, file_stats: Row
) -> DataFrame:
    """Add a ``line_no`` that increases monotonically across files, with gaps, without sorting or shuffling the rows.

    The upper bits hold the offset of the row's split within the concatenated files, in units small enough to
    distinguish any two splits. The lower bits hold the row's position within its partition.
    """
    bytes_per_unit = file_stats.bytes // 2**29 + 1
    file_sizes_df = headers_df.selectExpr(
        "file_path", f"file_size div {bytes_per_unit} + 1 AS units"
    )
    file_offsets_df = add_running_total(
        file_sizes_df, ["file_path"], "units", "end"
    ).rows.selectExpr("file_path", "end - units AS start")
    line_no = expr(
        f"(start + line_id.split div {bytes_per_unit}) * {POSITION_MASK + 1} + line_id.position"
    )
    return records_df.join(
        broadcast_if_small(file_offsets_df, file_stats.values), "file_path"
    ).withColumn("line_no", line_no)
