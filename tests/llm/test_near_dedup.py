"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import documents, edge_case_documents, random_text, split_words
from tests.support import sort_rows, collect_sorted
from tillwright.llm import near_dedup, queries
from tillwright.llm.batches import BATCH_BYTES_CONF
from tillwright.llm.components import connected_components
from tillwright.llm.minhash import HASH_DTYPE, MinHash
from tillwright.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillwright.session import create_local_dataframe


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(rows):
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        } - {()}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, b), n_shared in Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    ).items():
        if 100 * n_shared >= 75 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_brute_force(spark, given_dir):
    expected = brute_force_near_duplicates(
        collect_sorted(queries.read_documents(spark, given_dir), "doc_id", "text")
    )
    assert collect_sorted(queries.near_duplicates(spark, given_dir)) == expected


def test_large_buckets_miss_no_matches_near_threshold(spark, monkeypatch, settings):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 8)
    monkeypatch.setattr(near_dedup, "SEAT_BYTES", 200)
    settings({BATCH_BYTES_CONF: "5000"})
    words = random_text(1, 700).split()
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 600, 10)
    ]
    variants = [
        apply_random_edits(random_text(2, 150), seed, 2 + seed % 4)
        for seed in range(150)
    ]
    rows = list(enumerate(random.Random(0).sample(overlapping_texts + variants, 210)))
    expected = brute_force_near_duplicates(rows)
    assert 2 < sum(row[3] for row in expected) < 150
    assert collect_sorted(find_near_duplicates(documents(spark, rows))) == expected


def test_near_misses_are_not_shuffled_once_per_cluster_member(spark):
    rows = [
        (seed, apply_random_edits(random_text(3, 100), seed, 1 if seed < 300 else 3))
        for seed in range(360)
    ]
    with mock.patch.object(
        near_dedup, "compare_in_tiles", wraps=near_dedup.compare_in_tiles
    ) as compare_spy:
        result = collect_sorted(find_near_duplicates(documents(spark, rows)))
    assert result == brute_force_near_duplicates(rows)
    assert (
        sum(
            call.args[0].count()
            for call in compare_spy.call_args_list
            if "text" in call.args[0].columns
        )
        < 3000
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e f g h",
        "A b  c d e f g",
        "a b c d e f g h i j",
        "x y",
        "X\ny",
        "x y z",
        "Ä",
        "ä",
        "",
        None,
    ]
    result = collect_sorted(find_near_duplicates(documents(spark, enumerate(texts))))
    assert result == brute_force_near_duplicates(list(enumerate(texts)))
    assert [row[2] for row in result] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9]


def test_minhash_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash()

    def compute_signatures(n_words: int) -> np.ndarray:
        texts = pa.array(
            " ".join(f"{seed}-{position}" for position in range(n_words))
            for seed in range(2000)
        )
        return np.array(
            [
                np.frombuffer(row, HASH_DTYPE)
                for row in minhash.sketch(texts)["signature"].to_pylist()
            ]
        )

    base = compute_signatures(104)
    similar = compute_signatures(79)
    dissimilar = compute_signatures(44)
    pairs = np.arange(2000).repeat(2).reshape(-1, 2)
    assert (
        len(minhash.plausible(base, similar, pairs)) == 2000
        and len(minhash.plausible(base, dissimilar, pairs)) == 0
    )
    matches = (base == similar).sum(axis=1)
    assert (matches.mean(), matches.var()) == (
        pytest.approx(180, rel=0.01),
        pytest.approx(45, rel=0.15),
    )
    assert (base == similar).reshape(2000, 48, 5).all(axis=2).any(axis=1).all()
    thresholds = minhash.matches_needed.items()
    assert (
        sum(
            math.comb(n, m) * 0.75**m * 0.25 ** (n - m)
            for n, min_matches in thresholds
            for m in range(min_matches)
        )
        < 1e-5
    )


def test_deduplicates_edge_case_rows(spark):
    df = edge_case_documents(spark)
    rows = find_near_duplicates(df).collect()
    dropped = [(row.doc_id, row.component_id) for row in rows if not row.kept]
    assert len(rows) == df.count() and sort_rows(dropped) == [
        (None, None),
        (None, 3),
        (1, 1),
        (2, 1),
        (8, 7),
    ]
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes and collect_sorted(
        deduped_df, "doc_id"
    ) == sort_rows(row[:1] for row in rows if row.kept)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_long_path_and_star_graphs_form_two_components(spark):
    edges = [*pairwise(range(200)), *((1000, leaf) for leaf in range(1001, 1300))]
    components = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(200)),
        set(range(1000, 1300)),
    ]
