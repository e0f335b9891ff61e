"""Numeric helpers shared by the models."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def is_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    checks = (
        f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('Infinity')"
        for name in columns
    )
    return expr(" AND ".join(checks))


def unit_hash(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is deterministic across retries and repartitioning."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def sql_double(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def constant_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of per element and then constant-folded."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def interval_index(column: str, boundaries: Sequence[float]) -> Column:
    """Return the bucket index, i.e. the number of boundaries below the value.

    Uses an unrolled binary search, so ``boundaries`` must be short and sorted in ascending order.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"double(`{column}`) <= {sql_double(boundaries[mid])}"
        return f"if({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return expr(build_search_sql(0, len(boundaries)))


def anomaly_label(flag_col: str) -> Column:
    """Recode a 1/0 fraud flag as the conventional outlier label: -1 for an anomaly, 1 otherwise."""
    return 1 - 2 * col(flag_col)
