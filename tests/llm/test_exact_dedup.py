"""Tests for exact deduplication against a SQL reference, and for the structure of its hash directory."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tests.llm.samples import documents, edge_case_documents, random_text
from tests.support import assert_same_rows, collect_sorted
from tillwright.llm import queries
from tillwright.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)
from tillwright.session import create_local_dataframe


def expected_rows(df):
    connection = duckdb.connect()
    connection.register("documents", df.select("doc_id", "text").toArrow())
    return connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()


def actual_rows(df, **options):
    return (
        find_exact_duplicates(df, **options)
        .withColumn("digest", lower(F.hex("digest")))
        .collect()
    )


def test_query_matches_reference_sql(spark, given_dir):
    expected = expected_rows(queries.read_documents(spark, given_dir))
    assert_same_rows(queries.exact_duplicates(spark, given_dir).collect(), expected)


def test_deduplicates_edge_case_rows(spark):
    df = edge_case_documents(spark)
    expected = expected_rows(df)
    assert_same_rows(actual_rows(df), expected)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_same_rows(
        collect_sorted(deduped_df, "doc_id"), [row[:1] for row in expected if row[3]]
    )


@pytest.mark.parametrize("key_bits", [1, 5])
def test_hash_collisions_are_resolved_by_comparing_bytes(spark, key_bits):
    df = documents(
        spark, [(doc_id, random_text(doc_id % 40, 5)) for doc_id in range(100)]
    )
    assert_same_rows(
        actual_rows(df, bucket_capacity=2, key_bits=key_bits), expected_rows(df)
    )


def test_only_buckets_over_capacity_are_split(spark):
    keys = [*range(12), 100, 200, 201]
    directory = grow_directory(
        create_local_dataframe(spark, [(key,) for key in keys], "key long"),
        capacity=4,
        key_bits=8,
    )
    bucket_sizes = Counter(
        directory.slots[key >> (8 - directory.depth)] for key in keys
    )
    assert directory.depth == 6 and sorted(bucket_sizes.values()) == [1, 2, 4, 4, 4]
    assert set(directory.slots[32:]) == {32}


def test_empty_input(spark):
    assert actual_rows(documents(spark, [])) == []
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
