"""Measure distribution drift between matching columns of two tables."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tillwright.functions.numbers import constant_array
from tillwright.operators.ordering import add_running_total
from tillwright.sources.scratch import checkpoint

_SIDES = ("stored", "new")


def compute_ks_distances(
    stored_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple]:
    """Return each numeric column's non-null count in each table and its exact Kolmogorov-Smirnov distance.

    The distance is the maximum absolute difference between the two empirical CDFs, or None if either side is empty.
    Each table is scanned once to build a histogram, which is then ordered with a distributed sort.
    """
    stack_args = ", ".join(
        f"{index}, double(`{name}`)" for index, name in enumerate(columns)
    )
    unpivot_sql = f"stack({len(columns)}, {stack_args}) AS (number, value)"
    combined_df = stored_df.selectExpr(unpivot_sql, "1 AS stored", "0 AS new").union(
        new_df.selectExpr(unpivot_sql, "0", "1")
    )
    sums = [F.sum(side).alias(side) for side in _SIDES]
    histogram = checkpoint(combined_df.dropna().groupBy("number", "value").agg(*sums))
    totals = {
        row.number: row for row in histogram.groupBy("number").agg(*sums).collect()
    }
    counts = {
        side: [totals[i][side] if i in totals else 0 for i in range(len(columns))]
        for side in _SIDES
    }

    def compute_ecdf(side: str) -> Column:
        column_offset = constant_array(accumulate(counts[side], initial=0), "bigint")[
            col("number")
        ]
        total = constant_array(counts[side], "bigint")[col("number")]
        return try_divide(col(f"{side}_so_far") - column_offset, total)

    for side in _SIDES:
        histogram = add_running_total(
            histogram, ["number", "value"], side, f"{side}_so_far"
        ).rows
    distances = dict(
        histogram.groupBy("number")
        .agg(F.max(F.abs(compute_ecdf("stored") - compute_ecdf("new"))))
        .collect()
    )
    return {
        name: (counts["stored"][i], counts["new"][i], distances.get(i))
        for i, name in enumerate(columns)
    }
