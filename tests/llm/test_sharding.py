"""Test the balance, locality and numbering of k-d tree shards."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.llm.samples import EDGE_CASE_ROWS, documents, edge_case_documents
from tests.support import sort_rows, collect_sorted
from tillwright.llm import queries
from tillwright.llm.sharding import assign_shards


def shard_bytes(rows) -> Counter:
    """Assert that each shard's slots are contiguous from zero and return the total bytes per shard."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_query_produces_forty_balanced_shards(spark, given_dir):
    texts = dict(
        collect_sorted(queries.read_documents(spark, given_dir), "doc_id", "text")
    )
    rows = queries.metadata_shards(spark, given_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sort_rows(row[:3] for row in rows) == expected
    sizes = shard_bytes(rows)
    mean_size = sizes.total() / 40
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - mean_size) <= max(row.size for row in rows)
        for size in sizes.values()
    )
    rows_by_text = defaultdict(list)
    for row in rows:
        rows_by_text[texts[row.doc_id]].append(row)
    small_groups = [
        group
        for group in rows_by_text.values()
        if sum(row.size for row in group) <= mean_size / 4
    ]
    assert all(len({row.shard for row in group}) == 1 for group in small_groups)


def test_partitions_grid_into_quadrants_of_target_size(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id", "lpad(id, 4, '0') AS text", "id % 8 AS x", "id div 8 * 1e6 AS y"
    )
    rows = assign_shards(
        grid_df, ["x", "y"], target_bytes=16 * 20, carry=["x", "y"]
    ).collect()
    assert all(
        row.shard == 2 * (row.carried.x >= 4) + (row.carried.y >= 4e6) for row in rows
    )


def test_splits_identical_documents_evenly_regardless_of_partitioning(spark):
    df = documents(spark, [(doc_id, "same") for doc_id in range(90)])
    first, second = (
        assign_shards(df.repartition(count), ["source"], shards=3).collect()
        for count in (2, 5)
    )
    assert shard_bytes(first) == {0: 600, 1: 600, 2: 600}
    assert sort_rows(first) == sort_rows(second)


def test_assigns_slot_to_every_edge_case_row(spark):
    df = edge_case_documents(spark).withColumn(
        "ratio", when(col("doc_id") > 4, float("nan")).otherwise(0.5)
    )
    rows = assign_shards(
        df, ["lang", "n_chars", "ratio"], shards=3, carry=["shard"]
    ).collect()
    expected_sizes = [
        (row[0], len((row[1] or "").encode()) + 16) for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected_sizes)
    assert set(shard_bytes(rows)) <= {0, 1, 2} and {
        row.carried.shard for row in rows
    } == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), ["lang"], shards=4).count() == 0


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 100}]
)
def test_requires_exactly_one_valid_sizing_option(spark, options):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["lang"], **options)
