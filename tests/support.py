"""Helpers for building test DataFrames and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from tillwright.session import create_local_dataframe
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import SOURCE_TABLE_SCHEMAS


def get_data_dir(scale: str) -> str:
    """Return the directory under TEST_DATA_DIR for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Build a DataFrame from dicts. Omitted columns use `defaults` or null; decimals may be strings or integers."""
    return create_local_dataframe(
        spark, [dict_to_row(schema, defaults | row) for row in rows], schema
    )


def dict_to_row(schema: StructType, row: dict) -> list:
    """Return the dict's values in schema order, converting decimal fields to Decimal."""
    assert set(row) <= set(schema.names)
    values = ((field.dataType, row.get(field.name)) for field in schema)
    return [
        (
            Decimal(value)
            if isinstance(dtype, DecimalType) and value is not None
            else value
        )
        for dtype, value in values
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or only the given columns, as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, then by their floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats within 1e-9 and all other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each source table in the data directory."""
    connection = duckdb.connect()
    for name in SOURCE_TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame's column names, types and rows match DuckDB's result for the query."""
    expected = connect_duckdb(data_dir).sql(query)
    duckdb_to_spark = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    duckdb_types = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
    assert df.columns == list(expected.columns)
    assert [dtype for _, dtype in df.dtypes] == [
        duckdb_to_spark.get(dtype, dtype) for dtype in duckdb_types
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def write_csv(
    path: Path, columns: Sequence[str], rows: Iterable[dict], line_end: str = "\n"
) -> str:
    """Write a CSV file with a header, quoted strings and nulls as empty fields. Return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        dialect = {"quoting": csv.QUOTE_STRINGS, "lineterminator": line_end}
        writer = csv.DictWriter(file, columns, extrasaction="ignore", **dialect)
        writer.writeheader()
        writer.writerows(rows)
    return str(path.parent)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_before_publish(location: str = "") -> Iterator[None]:
    """Inject and expect a crash on the first attempt to publish a draft snapshot to a path ending in `location`."""
    original_publish = Snapshot.publish

    def publish_or_crash(snapshot: Snapshot) -> Snapshot:
        if snapshot.is_draft and snapshot.location.endswith(location):
            raise SimulatedCrash("stopped before publishing")
        return original_publish(snapshot)

    with mock.patch.object(Snapshot, "publish", publish_or_crash), pytest.raises(
        Exception, match="stopped before publishing"
    ):
        yield
