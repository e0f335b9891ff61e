"""Tests for row numbering, order statistics and sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import collect_sorted
from tillwright.operators.ordering import (
    number_rows,
    rank_values,
    lookup_values_at_ranks,
)
from tillwright.operators.sampling import sample_rows, split_holdout
from tillwright.session import create_local_dataframe


@pytest.fixture(autouse=True)
def many_ranges(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_ordered_and_contiguous_across_partitions(spark):
    keys = [-(2**63), *range(500), *range(2**62, 2**62 + 500)]
    shuffled = create_local_dataframe(spark, zip(keys), "key long").repartition(5)
    numbered = number_rows(shuffled, ["key"], "number", start=2**40)
    assert (
        numbered.count == len(keys)
        and numbered.rows.select(spark_partition_id()).distinct().count() == 8
    )
    assert collect_sorted(numbered.rows) == [
        (key, 2**40 + offset) for offset, key in enumerate(keys)
    ]


def test_number_rows_handles_empty_input(spark):
    numbered = number_rows(spark.range(0), ["id"], "number")
    assert numbered.count == 0 and numbered.rows.isEmpty()


def test_rank_lookup_matches_sorted_values(spark):
    rng = np.random.default_rng(0)
    values = np.sort(rng.normal(size=300))
    counts = rng.integers(1, 5, 300)
    counts[150] = 400
    ranks = [
        0,
        0,
        int(counts.sum()) - 1,
        *rng.integers(counts.sum(), size=100).tolist(),
    ]
    ranked = rank_values(
        create_local_dataframe(
            spark, zip(values, counts, strict=True), "value double, rows long"
        )
    )
    actual = lookup_values_at_ranks(
        ranked, create_local_dataframe(spark, zip(ranks), "rank long"), len(ranks)
    )
    assert collect_sorted(actual) == sorted(
        (rank, values.repeat(counts)[rank]) for rank in ranks
    )


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample = collect_sorted(sample_rows(df, "id", 500))
    assert len(set(sample)) == 500
    assert all(
        20 <= count <= 80 for count in np.bincount([row[0] // 2000 for row in sample])
    )
    assert (
        collect_sorted(sample_rows(df.orderBy(desc("id")).repartition(3), "id", 500))
        == sample
    )
    assert (
        len(set(collect_sorted(sample_rows(df, "id", 500, seed=7))) & set(sample)) < 50
    )


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    assert sample_rows(spark.range(7), "id", 500).count() == 7


def test_holdout_split_has_expected_fraction_and_is_deterministic(spark):
    def collect_test_rows(df):
        return collect_sorted(split_holdout(df, "id").filter("subset = 'test'"))

    test_rows = collect_test_rows(spark.range(10_000))
    assert (
        abs(len(test_rows) - 2000) <= 200
        and collect_test_rows(spark.range(10_000).repartition(3)) == test_rows
    )
