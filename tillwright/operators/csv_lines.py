"""Audit and parse CSV files loaded as rows of ``file_path``, ``file_name``, ``line_id`` and ``line_text``.

Each file's header is the line with its lowest ``line_id``. Headers are joined to the lines, so any number of
schemas can be handled in one scan and a large file never has to be processed by a single task.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    min_by,
    sort_array,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillwright.functions.csv_fields import NULL_TOKENS, Dialect, split_fields
from tillwright.operators.joins import broadcast_if_small
from tillwright.schemas import PAYMENTS_SCHEMA, SALES_EXPORT_SCHEMA
from tillwright.sources.scratch import checkpoint, materialize

SALES_FILE_PREFIX = "sales_"
PAYMENT_FILE_PREFIX = "transactions_"


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its missing and unexpected columns and its counts of data and invalid lines."""
    header = col("header")
    actual_columns = _header_columns()
    is_sales_file = col("file_name").startswith(SALES_FILE_PREFIX)
    expected_columns = when(
        is_sales_file, _layout_column_names(SALES_EXPORT_SCHEMA)
    ).otherwise(_layout_column_names(PAYMENTS_SCHEMA))
    counts = (
        _with_headers(lines, {"width": array_size(actual_columns)})
        .withColumn("fields", array_size(split_fields(col("line_text"))))
        .groupBy("file_path", "file_name", "header", "width")
        .agg(
            expr("count_if(line_text != '') AS filled"),
            expr("count_if(line_text = '') AS empty"),
            expr("count_if(line_text != '' AND NOT fields <=> width) AS broken"),
            expr("count_if(line_text != '' AND line_text = header) AS headers"),
        )
    )
    # The counts above include the header line, so subtract it.
    header_has_text = (header != "").cast("int")
    return counts.select(
        "file_name",
        array_join(
            sort_array(array_except(expected_columns, actual_columns)), ","
        ).alias("missing_columns"),
        array_join(
            sort_array(array_except(actual_columns, expected_columns)), ","
        ).alias("spare_columns"),
        (col("filled") - header_has_text).alias("data_lines"),
        (col("empty") - (1 - header_has_text)).alias("empty_lines"),
        (col("broken") - (col("width") == 0).cast("int")).alias("broken_lines"),
        (col("headers") - header_has_text).alias("repeated_headers"),
    )


def parse_lines(
    lines: DataFrame, schema: StructType, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse each non-empty data line into ``file_name``, the schema's columns, ``reason`` and ``line_text``.

    Columns are matched by header name; missing ones are null. ``reason`` and ``line_text`` are null for valid lines.
    """
    non_empty = _with_headers(lines, bind_columns(_header_columns(), schema)).filter(
        "line_text != ''"
    )
    tokenized = non_empty.withColumns(
        {
            "fields": split_fields(col("line_text")),
            "is_header": expr("line_text = header"),
        }
    )
    dialect = Dialect(null_tokens, whole_seconds=True, value_null_tokens=())
    parsed = materialize(
        parse_typed_rows(
            tokenized, schema, dialect, ["file_path", "file_name", "is_header"]
        )
    )
    # Drop exactly one header line per file; any other lines identical to it are treated as data.
    header_matches = parsed.filter("is_header")
    data_rows = parsed.filter("NOT is_header").unionByName(
        header_matches.exceptAll(header_matches.distinct())
    )
    return data_rows.drop("file_path", "is_header")


def bind_columns(header_columns: Column, schema: StructType) -> dict[str, Column]:
    """Return the header's column count (``width``) and each schema column's index in it (``places``), -1 if missing."""
    indices = transform(
        _layout_column_names(schema),
        lambda name: array_position(header_columns, name).cast("int") - 1,
    )
    return {"width": array_size(header_columns), "places": indices}


def parse_typed_rows(
    tokenized: DataFrame,
    schema: StructType,
    dialect: Dialect,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Convert tokenized lines to the schema's typed columns, keeping ``passthrough_columns``.

    Input rows need ``line_text``, its ``fields`` and the columns from ``bind_columns``. ``reason`` reports a structural
    error, or else lists every value that failed conversion, e.g. 'bad_value:age,bad_value:price'. Those values become
    null. Only rows with a reason keep their ``line_text``.
    """
    structural_error_sql = """CASE WHEN width IS NULL THEN 'malformed_header' WHEN fields IS NULL THEN 'malformed_quoting'
                    WHEN size(fields) != width THEN 'field_count' END AS fault"""

    def extract_fields(df: DataFrame, names: Collection[str]) -> DataFrame:
        raw_df = df.withColumns(
            {
                name: expr(f"get(fields, places[{schema.names.index(name)}])")
                for name in names
            }
        )
        return raw_df.withColumns(
            {name: dialect.present(schema[name]) for name in names}
        )

    conversions = {
        field.name: dialect.converted(field)
        for field in schema
        if dialect.converts(field)
    }
    extracted = extract_fields(
        tokenized.selectExpr(
            *passthrough_columns, "fields", "places", structural_error_sql, "line_text"
        ),
        conversions,
    )
    conversion_errors = [
        f"if(`{name}` IS NOT NULL AND `_typed_{name}` IS NULL, 'bad_value:{name}', NULL)"
        for name in conversions
    ]
    validated = extracted.withColumns(
        {f"_typed_{name}": value for name, value in conversions.items()}
    ).selectExpr(
        *passthrough_columns,
        "fields",
        "places",
        *(f"`_typed_{name}` AS `{name}`" for name in conversions),
        f"coalesce(fault, concat_ws(',', {', '.join(conversion_errors) or 'NULL'})) AS reason",
        "line_text",
    )
    # Extract plain string columns from the array last, so each conversion step does not copy them column by column.
    parsed = extract_fields(
        validated, [name for name in schema.names if name not in conversions]
    )
    parsed = parsed.select(
        *passthrough_columns,
        *(f"`{name}`" for name in schema.names),
        "reason",
        "line_text",
    )
    return parsed.withColumns(
        {name: when(col("reason") != "", col(name)) for name in ("reason", "line_text")}
    )


def is_readable(*columns: str) -> Column:
    """Return whether a row's ``reason`` is null or only reports bad values outside the given columns."""
    has_bad_value = arrays_overlap(
        split("reason", ","), lit([f"bad_value:{name}" for name in columns])
    )
    return isnull("reason") | col("reason").startswith("bad_value:") & ~has_bad_value


def _layout_column_names(schema: StructType) -> Column:
    return split(lit(",".join(schema.names)), ",")


def _header_columns() -> Column:
    """Return the header's column names, or an empty array if the header is malformed."""
    return coalesce(split_fields(col("header")), array())


def _with_headers(lines: DataFrame, derived_columns: dict[str, Column]) -> DataFrame:
    """Join each line to its file's ``header`` and to ``derived_columns``, which are computed once per file."""
    first_lines = lines.groupBy("file_path").agg(
        min_by("line_text", "line_id").alias("header")
    )
    headers = checkpoint(first_lines.withColumns(derived_columns))
    estimated_value_count = headers.selectExpr(
        "sum(length(header) + length(file_path)) div 4"
    ).first()[0]
    return lines.join(
        broadcast_if_small(headers, estimated_value_count or 0), "file_path"
    )
