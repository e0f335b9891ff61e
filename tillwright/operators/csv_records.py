"""Reassemble CSV records with multiline quoted fields while keeping files splittable across tasks.

Most lines are complete records. A first pass collects markers for the few that leave a quoted field open or could close
one. The markers alone determine record boundaries: a record spans from an opening line to the next closing line,
provided it is correctly quoted and has as many fields as the header. Otherwise only the opening line is malformed.

Lines are rows of ``file_path``, ``file_size``, ``line_id`` (a ``split`` and a ``position``), ``line_text`` and
``line_end``. They are read more than once, so their ids must be deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwright.functions.csv_fields import (
    complete_record_field_count,
    partial_record_field_count,
)
from tillwright.operators.joins import broadcast_if_small
from tillwright.sources.scratch import materialize

# Approximate size of a file path plus a line's ids, measured in numeric values.
_VALUES_PER_LINE = 20

_SPLIT_KEY = ["file_path", "split"]
_LINE_KEY = ["file_path", "line_id"]


@dataclass(frozen=True)
class FileScan:
    """The ``lines`` of a set of files, with first-pass metadata for each of their ``splits``."""

    lines: DataFrame
    splits: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> FileScan:
        """Run the first pass. Only one row per split is shuffled."""
        non_empty_position = when(col("line_text") != "", col("line_id.position"))
        splits = lines.groupBy("file_path", "file_size", "line_id.split").agg(
            F.min("line_id.position").alias("first_position"),
            F.max("line_id.position").alias("last_position"),
            F.min(non_empty_position).alias("position"),
            min_by("line_text", non_empty_position).alias("header"),
            collect_list(_classify_line()).alias("marks"),
        )
        return cls(lines, materialize(splits.withColumn("mark_count", size("marks"))))

    def headers(self) -> DataFrame:
        """Return ``header``, ``header_id`` and ``mark_count`` for each file that has a non-empty line."""
        return (
            self.splits.filter("header IS NOT NULL")
            .groupBy("file_path", "file_size")
            .agg(
                min_by("header", "split").alias("header"),
                F.min(struct("split", "position")).alias("header_id"),
                F.sum("mark_count").alias("mark_count"),
            )
        )

    def records(self, headers: DataFrame) -> DataFrame:
        """Return ``file_path``, ``line_id`` and ``line_text`` for all lines, merging multiline records into one row."""
        spans = _drop_overlapping_spans(
            materialize(_find_candidate_spans(self.splits, headers))
        )
        span_lines = materialize(_expand_spans_to_lines(spans, self.splits))
        span_lines = broadcast_if_small(
            span_lines, _VALUES_PER_LINE * span_lines.count()
        )
        single_line_records = self.lines.join(
            span_lines, _LINE_KEY, "left_anti"
        ).select(*_LINE_KEY, "line_text")
        return single_line_records.union(
            _merge_span_lines(self.lines.join(span_lines, _LINE_KEY))
        )


def _classify_line() -> Column:
    """Build a line's marker by parsing it both as a record start and as the continuation of a quoted field.

    ``opened`` is the field count of a line that ends inside a quoted field. ``closing`` and ``passing`` count the
    fields a line starts after closing the continued field: ``closing`` if it then ends the record, ``passing`` if it
    leaves another field open. The marker is null if none of these apply.
    """
    text = col("line_text")
    continuation = concat(lit('"'), text)
    field_counts = {
        "opened": partial_record_field_count(text),
        "closing": complete_record_field_count(continuation) - 1,
        "passing": nullif(partial_record_field_count(continuation) - 1, lit(0)),
    }
    marker = struct(
        "line_id", *(count.alias(name) for name, count in field_counts.items())
    )
    return when(
        text.contains('"') & coalesce(*field_counts.values()).isNotNull(), marker
    )


def _find_candidate_spans(splits: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line of every span whose field count matches the header's."""

    def following_rows_window(order_by: str, *partition_by: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(desc(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    markers = splits.select(*_SPLIT_KEY, inline("marks"))
    boundary = when(isnull("passing"), struct("line_id", "closing"))
    first_boundaries = markers.groupBy(*_SPLIT_KEY).agg(F.min(boundary).alias("stop"))
    next_boundaries = first_boundaries.select(
        *_SPLIT_KEY,
        F.min("stop").over(following_rows_window("split", "file_path")).alias("beyond"),
    )
    inner_field_count = coalesce(
        F.sum("passing").over(following_rows_window("line_id", "file_path", "stop")),
        lit(0),
    )
    return (
        markers.join(next_boundaries, _SPLIT_KEY)
        .withColumn(
            "stop",
            coalesce(
                F.min(boundary).over(following_rows_window("line_id", *_SPLIT_KEY)),
                "beyond",
            ),
        )
        .filter("stop.closing IS NOT NULL")
        .withColumn("fields", col("opened") + inner_field_count + col("stop.closing"))
        .join(headers, "file_path")
        .filter("fields = width")
        .selectExpr("file_path", "line_id AS first", "stop.line_id AS last")
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Resolve overlaps as a sequential parser would: a line that closes one record cannot open the next."""

    def get_end_lines(df: DataFrame) -> DataFrame:
        return df.selectExpr("file_path", "last AS first")

    join_keys = ["file_path", "first"]
    while not spans.join(get_end_lines(spans), join_keys, "left_semi").isEmpty():
        confirmed_spans = spans.join(get_end_lines(spans), join_keys, "left_anti")
        spans = materialize(
            spans.join(get_end_lines(confirmed_spans), join_keys, "left_anti")
        )
    return spans.groupBy("file_path", "last").agg(F.min("first").alias("first"))


def _expand_spans_to_lines(spans: DataFrame, splits: DataFrame) -> DataFrame:
    """Explode spans into lines, each with its span's ``first`` line. At most one span crosses each split boundary."""
    within_split = spans.filter("first.split = last.split").selectExpr(
        "file_path",
        "first",
        "first.split",
        "sequence(first.position, last.position) AS positions",
    )
    across_splits = (
        spans.filter("first.split != last.split")
        .join(splits, "file_path")
        .filter("split BETWEEN first.split AND last.split")
        .selectExpr(
            "file_path",
            "first",
            "split",
            "sequence(if(split = first.split, first.position, first_position),"
            " if(split = last.split, last.position, last_position))",
        )
    )
    lines = within_split.union(across_splits).withColumn(
        "position", explode("positions")
    )
    return lines.select(
        "file_path", struct("split", "position").alias("line_id"), "first"
    )


def _merge_span_lines(span_lines: DataFrame) -> DataFrame:
    """Concatenate each span's lines into one record, or keep them separate if the result has invalid quoting."""
    grouped = span_lines.groupBy("file_path", "first").agg(
        sort_array(collect_list(struct("line_id", "line_text", "line_end"))).alias(
            "lines"
        )
    )
    line_texts_sql = "transform(lines, (line, place) -> line.line_text || if(place + 1 < size(lines), line.line_end, ''))"
    merged_record = array(
        struct(col("first").alias("line_id"), col("text").alias("line_text"))
    )
    separate_lines = transform("lines", lambda line: line.dropFields("line_end"))
    records = when(
        complete_record_field_count(col("text")).isNotNull(), merged_record
    ).otherwise(separate_lines)
    return grouped.withColumn("text", array_join(expr(line_texts_sql), "")).select(
        "file_path", inline(records)
    )
