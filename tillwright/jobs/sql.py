"""Run ad hoc SQL against published tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwright.errors import MissingInputError
from tillwright.sources.snapshots import Snapshot


def run_sql(
    spark: SparkSession,
    location: str,
    statement: str,
    parameters: Mapping[str, object] | Sequence | None = None,
) -> DataFrame:
    """Run a parameterized SQL statement with ``:name`` or ``?`` markers.

    Spark binds the values after parsing, so they are never interpreted as SQL. The current tables at ``location`` are
    registered as temporary views under their own names, replacing any existing views with those names.
    """
    snapshot = Snapshot.open(spark, location)
    if not snapshot.tables:
        raise MissingInputError(f"no tables are published at {location}")
    for name in snapshot.tables:
        snapshot.read(name).createOrReplaceTempView(name)
    return spark.sql(
        statement,
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters or ()),
    )
