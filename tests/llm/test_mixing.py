"""Tests for source mixing: per-source targets, proportional interleaving and determinism."""

from collections import Counter
from itertools import cycle

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted
from tillwright.llm import queries
from tillwright.llm.mixing import plan_mix
from tillwright.session import create_local_dataframe


def expected_rows(rows: list[tuple]) -> list[tuple]:
    """Compute size, source size and target per (doc_id, text, source) row, iteratively redistributing excess budget."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        unit_budget = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if unit_budget * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            break
        capped |= over_cap
    targets = {source: unit_budget * weights[source] for source in uncapped} | capped
    return [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]


def make_weights_df(spark, **weights):
    return create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def test_query_meets_source_targets(spark, given_dir):
    rows = collect_sorted(
        queries.read_documents(spark, given_dir), "doc_id", "text", "source"
    )
    usage = queries.source_mix(spark, given_dir).collect()
    assert_same_rows([row[:4] for row in usage], expected_rows(rows))
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sampled_sizes = Counter()
    for row in usage:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    max_doc_size = max(row.size for row in usage)
    assert all(
        abs(sampled_sizes[source_by_id[row.doc_id]] - row.target) <= max_doc_size
        for row in usage
    )
    assert (
        0 <= 1.5 * sum(row.size for row in usage) - sampled_sizes.total() < max_doc_size
    )


def test_prefixes_match_weights_and_order_depends_only_on_seed(spark):
    df = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 10), "en", "abc"[doc_id % 3])
            for doc_id in range(120)
        ],
    )
    weights_df = make_weights_df(spark, a=3.0, b=1.0)
    rows, same_seed_rows, other_seed_rows = (
        plan_mix(df.repartition(n_partitions), weights_df, 1 / 3, seed=seed)
        .documents()
        .collect()
        for n_partitions, seed in [(2, 0), (7, 0), (2, 1)]
    )
    assert rows == same_seed_rows and rows != other_seed_rows
    assert Counter(row.source for row in rows) == {"a": 30, "b": 10}
    assert all(
        abs(sum(row.source == "a" for row in rows[:end]) - 0.75 * end) <= 1
        for end in range(40)
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    df = documents(
        spark, [(doc_id, random_text(doc_id, 3 + doc_id)) for doc_id in range(5)]
    )
    usage = (
        plan_mix(df, make_weights_df(spark, web=0.7), 10, max_epochs=3)
        .usage()
        .collect()
    )
    assert all(row.taken == 3 * row.size for row in usage)


def test_edge_case_rows(spark):
    df = edge_case_documents(spark)
    mix = queries.plan_training_mix(df)
    usage = mix.usage().collect()
    mixed_df = mix.documents()
    assert_same_rows(
        [row[:4] for row in usage],
        expected_rows([(row[0], row[1], row[3]) for row in EDGE_CASE_ROWS]),
    )
    assert mixed_df.dtypes == df.dtypes
    assert sum(len(split_words(row.text)) for row in mixed_df.collect()) == sum(
        row.taken for row in usage
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = queries.plan_training_mix(documents(spark, rows))
    assert collect_sorted(mix.usage()) == [(row[0], 0, 0, 0.0, 0) for row in rows]
    assert mix.documents().count() == 0
