"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.odd_tables import generate_edge_case_tables
from tests.support import dict_to_row, get_data_dir
from tillwright.sources.tables import SOURCE_TABLE_SCHEMAS, read_table


@pytest.fixture(scope="session")
def spark():
    """A local Spark session. Uses a time zone with daylight saving to expose shifts in timezone-naive timestamps."""
    # Thousands of tiny jobs run faster without the optimizing JIT compiler and without large memory pages.
    os.environ.setdefault(
        "_JAVA_OPTIONS", "-Xmx3g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _write_data_dir(data_dir, tables: dict[str, list[dict]]) -> str:
    for name, schema in SOURCE_TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, dict_to_row(schema, row), strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema=to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def given_dir() -> str:
    """A generated data directory with a few thousand sales."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def given(spark, given_dir):
    """A function that reads a table from `given_dir` by name."""
    return partial(read_table, spark, given_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small data directory with many edge-case values."""
    return _write_data_dir(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory in which every table is empty."""
    return _write_data_dir(tmp_path_factory.mktemp("empty"), {})
