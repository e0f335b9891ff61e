"""Tests for correlations and recommendations against a dense matrix reference implementation."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_sorted,
    crash_before_publish,
)
from tillwright.jobs import recommendations as jobs
from tillwright.operators import (
    bulk_baskets,
    joins,
    leading_pairs,
    level_search,
    recommendations,
)
from tillwright.operators.baskets import basket, pivot_baskets
from tillwright.operators.correlation import (
    PurchaseMatrix,
    cobought_correlation,
    correlation_matrix,
    similar_products,
)
from tillwright.operators.level_search import LevelIndex
from tillwright.operators.recommendations import (
    recommend_products,
    recommend_strong_products,
)
from tillwright.session import create_local_dataframe
from tillwright.sources.snapshots import Snapshot
from tillwright.sources.tables import read_table

SALES_SCHEMA = "customer_id long, product_id long, quantity int"


def random_sales(
    seed: int,
    num_customers: int,
    num_products: int,
    size: int,
    bulk_buyers: int = 0,
    returns: float = 0.1,
) -> list:
    rng = np.random.default_rng(seed)
    pairs = [
        (int(rng.integers(num_customers)), int(num_products * rng.random() ** 2))
        for _ in range(size)
    ]
    for buyer in range(bulk_buyers):
        pairs += [
            (-1 - buyer, product)
            for product in range(num_products)
            if rng.random() < 0.7
        ]
    return [
        (*pair, int(rng.integers(4)) * (-1 if rng.random() < returns else 1))
        for pair in pairs
    ]


def build_purchase_matrix(spark, sales: list, piece_size: int = 512) -> PurchaseMatrix:
    return PurchaseMatrix.of(
        basket(create_local_dataframe(spark, sales, SALES_SCHEMA)), piece_size
    )


def dense_correlation(sales: list) -> pd.DataFrame:
    sales_pdf = pd.DataFrame(
        sales, columns=["customer", "product", "quantity"]
    ).dropna()
    matrix = (
        sales_pdf.groupby(["customer", "product"]).quantity.mean().unstack(fill_value=0)
    )
    return (matrix - matrix.min()).corr()


def best(scores: pd.Series, count: int = 5) -> list[tuple]:
    ranked = sorted(
        scores.dropna().items(), key=lambda entry: (-round(entry[1], 9), entry[0])
    )
    return [
        (product, rank, score)
        for rank, (product, score) in enumerate(ranked[:count], 1)
    ]


def dense_recommendations(sales: list) -> list[tuple]:
    scores = dense_correlation(sales)
    return [
        (product, *entry)
        for product in scores
        for entry in best(scores[product].drop(product))
    ]


@pytest.mark.parametrize(
    "sales",
    [
        pytest.param(random_sales(1, 400, 300, 450), id="few common buyers"),
        pytest.param(random_sales(2, 12, 40, 150, returns=0.5), id="many returns"),
        pytest.param(random_sales(3, 5, 4, 60), id="fewer products than places"),
        pytest.param(
            [(n, 50 - n, 1 + n % 3) for n in range(50)] + [(0, 99, 1), (1, 99, -1)],
            id="ties everywhere",
        ),
        pytest.param(
            [(n, p, 10**8 + (n * p) % 3) for n in range(7) for p in range(1, 9)],
            id="nearly constant",
        ),
    ],
)
def test_recommendations_match_dense_reference(spark, sales):
    assert_same_rows(
        recommend_products(build_purchase_matrix(spark, sales)).collect(),
        dense_recommendations(sales),
    )


@pytest.mark.parametrize(
    ("bulk_buyers", "block"), [(1, 16), (4, 16), (40, 100), (200, 1024)]
)
def test_recommendations_are_exact_without_pairing_large_baskets(
    spark, monkeypatch, bulk_buyers, block
):
    monkeypatch.setattr(bulk_baskets, "BLOCK_PRODUCTS", block)
    sales = random_sales(bulk_buyers, 150, 300, 500, bulk_buyers)
    with mock.patch.object(
        PurchaseMatrix, "pairs", autospec=True, side_effect=PurchaseMatrix.pairs
    ) as pairs_spy:
        assert_same_rows(
            recommend_products(
                build_purchase_matrix(spark, sales, piece_size=32)
            ).collect(),
            dense_recommendations(sales),
        )
    assert [
        call.args[1].where("customer_id < 0").count()
        for call in pairs_spy.call_args_list
    ] == [0]


def test_recommendations_are_exact_with_broadcast_disabled(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    sales = random_sales(9, 150, 300, 500, bulk_buyers=2)
    assert_same_rows(
        recommend_products(
            build_purchase_matrix(spark, sales, piece_size=32)
        ).collect(),
        dense_recommendations(sales),
    )


def test_candidates_are_pruned_before_ranking(spark):
    sales = random_sales(10, 100, 200, 4000)
    with mock.patch.object(
        recommendations, "_complete_lists", wraps=recommendations._complete_lists
    ) as ranking_spy:
        assert_same_rows(
            recommend_products(build_purchase_matrix(spark, sales)).collect(),
            dense_recommendations(sales),
        )
    assert ranking_spy.call_args.args[0].count() <= 15 * 200


@pytest.mark.parametrize(("bulk_buyers", "returns"), [(0, 0.5), (2, 0.1)])
def test_recommendations_are_exact_with_popular_products_and_small_arrow_batches(
    spark, monkeypatch, settings, bulk_buyers, returns
):
    monkeypatch.setattr(leading_pairs, "POPULAR_BUYERS", 8)
    settings(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "5" if bulk_buyers else "50"}
    )
    sales = random_sales(11, 80, 150, 900, bulk_buyers, returns)
    assert_same_rows(
        recommend_products(
            build_purchase_matrix(spark, sales, piece_size=32)
        ).collect(),
        dense_recommendations(sales),
    )


def sum_shuffle_metric(plan, metric: str) -> int:
    """Return the sum of a metric over all shuffle exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return sum_shuffle_metric(plan.executedPlan(), metric)
    if plan.nodeName().endswith("QueryStage"):
        return sum_shuffle_metric(plan.plan(), metric)
    node_value = (
        plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
    )
    return node_value + sum(
        sum_shuffle_metric(plan.children().apply(i), metric)
        for i in range(plan.children().size())
    )


def test_pair_generation_limits_shuffle_records_and_bytes(spark):
    num_baskets, size = 50, 100
    sales = [
        (buyer, (7 * buyer + item) % 200, 1 + item % 3)
        for buyer in range(num_baskets)
        for item in range(size)
    ]
    matrix = build_purchase_matrix(spark, sales)
    index = LevelIndex.of(matrix.products().selectExpr("*", "false AS in_bulk"))
    pairs = leading_pairs.find_top_pair_candidates(matrix, index, 5)
    assert len({pair.product_id for pair in pairs.collect()}) == 200
    plan = pairs._jdf.queryExecution().executedPlan()
    assert 0 < sum_shuffle_metric(plan, "dataSize") < 16 * num_baskets * size**2
    assert sum_shuffle_metric(plan, "shuffleRecordsWritten") < 2 * len(sales)


def test_fallback_search_skips_products_resolved_by_copurchases(spark):
    isolated_sales = [(n, n, 1) for n in range(1000, 1003)]
    sales = random_sales(12, 100, 60, 1500, returns=0) + isolated_sales
    with mock.patch.object(
        recommendations, "_complete_lists", wraps=recommendations._complete_lists
    ) as ranking_spy:
        assert_same_rows(
            recommend_products(build_purchase_matrix(spark, sales)).collect(),
            dense_recommendations(sales),
        )
    assert collect_sorted(
        ranking_spy.call_args.args[0].select("product_id").distinct()
    ) == [(1000,), (1001,), (1002,)]


def test_recommendations_are_exact_with_wide_bands_and_small_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(level_search, "BAND_RESOLUTION", 1)
    for name, value in {
        "POPULAR_BUYERS": 12,
        "TERMS_PER_GROUP": 300,
        "TERMS_PER_BUCKET": 100,
    }.items():
        monkeypatch.setattr(leading_pairs, name, value)
    sales = random_sales(13, 60, 150, 900, returns=0.3)
    assert_same_rows(
        recommend_products(build_purchase_matrix(spark, sales)).collect(),
        dense_recommendations(sales),
    )


def test_candidates_are_bounded_for_products_returned_by_best_seller_buyers(
    spark, monkeypatch
):
    best_sellers = [
        (buyer, product, 1 + (buyer + product) % 3)
        for buyer in range(30)
        for product in range(8)
    ]
    returned_sales = [(buyer, 100 + buyer, -1) for buyer in range(20)]
    sales = best_sellers + returned_sales + [(n, n, 1) for n in range(1000, 1400)]
    original_search = LevelIndex.challengers
    candidate_dfs = []

    def record_candidates(*args):
        candidate_dfs.append(original_search(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(LevelIndex, "challengers", record_candidates)
    assert_same_rows(
        recommend_products(build_purchase_matrix(spark, sales)).collect(),
        dense_recommendations(sales),
    )
    assert candidate_dfs[0].where("product_id BETWEEN 100 AND 119").count() <= 20 * len(
        returned_sales
    )


def test_recommends_perfectly_correlated_products_and_excludes_zero_variance_products(
    spark,
):
    sales = [(1, 10, 2), (1, 11, 2), (1, 12, 3), (2, 12, 3), (2, 13, 0)]
    assert_same_rows(
        recommend_products(build_purchase_matrix(spark, sales)).collect(),
        [(10, 11, 1, 1.0), (11, 10, 1, 1.0)],
    )
    assert collect_sorted(
        correlation_matrix(build_purchase_matrix(spark, sales), [10, 12])
    ) == [
        (10, 10, 1.0),
        (10, 12, None),
        (12, 10, None),
        (12, 12, None),
    ]


def test_correlation_matrix_supports_more_products_than_chunk_size(spark):
    sales = random_sales(8, 30, 40, 100, bulk_buyers=2)
    scores = dense_correlation(sales).iloc[:25, :25]
    expected = [
        (x, y, None if np.isnan(score) else score)
        for x in scores
        for y, score in scores[x].items()
    ]
    assert_same_rows(
        correlation_matrix(
            build_purchase_matrix(spark, sales, piece_size=6), list(scores)
        ).collect(),
        expected,
    )


def test_chunked_baskets_produce_each_pair_once(spark):
    sales = random_sales(4, 30, 60, 100, bulk_buyers=3)
    scores = dense_correlation(sales)
    buyers = {
        product: {customer for customer, item, _ in sales if item == product}
        for product in scores
    }
    expected = [
        (x, y, len(buyers[x] & buyers[y]), score)
        for x in scores
        for y, score in scores[x].dropna().items()
        if x < y and buyers[x] & buyers[y]
    ]
    assert_same_rows(
        cobought_correlation(
            build_purchase_matrix(spark, sales, piece_size=6)
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("target", [None, 7])
def test_similar_products_include_target(spark, target):
    sales = random_sales(5, 6, 25, 90)
    expected = [
        (target or 0, *entry) for entry in best(dense_correlation(sales)[target or 0])
    ]
    assert_same_rows(
        similar_products(build_purchase_matrix(spark, sales), target).collect(),
        expected,
    )


def test_zero_variance_or_unknown_target_has_no_matches(spark):
    matrix = build_purchase_matrix(spark, [(1, 1, 2), (2, 1, 2), (2, 2, 1)])
    assert similar_products(matrix).isEmpty() and similar_products(matrix, 99).isEmpty()


def assert_finds_strong_pairs(actual: list, sales: list) -> None:
    scores = dense_correlation(sales)
    assert all(
        abs(score - scores[product][recommended]) < 1e-8
        for product, recommended, _, score in actual
    )
    strong_pairs = {
        entry[:2] for entry in dense_recommendations(sales) if entry[3] >= 0.3
    }
    assert (
        len(strong_pairs & {tuple(entry[:2]) for entry in actual})
        >= 0.95 * len(strong_pairs)
        > 0
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sampling_has_high_recall_for_strong_pairs(spark, scale):
    sales = read_table(spark, get_data_dir(scale), "wh_sales").select(
        "customer_id", "product_id", "quantity"
    )
    assert_finds_strong_pairs(
        recommend_strong_products(PurchaseMatrix.of(basket(sales))).collect(),
        sales.collect(),
    )


def test_sampling_finds_strong_pairs_among_products_with_many_buyers(spark):
    rng = np.random.default_rng(6)
    sales = []
    for product in range(0, 60, 2):
        buyers = rng.choice(20_000, 1600, replace=False).tolist()
        sales += [(buyer, product, 1) for buyer in buyers[:1000]] + [
            (buyer, product + 1, 2) for buyer in buyers[600:]
        ]
    assert_finds_strong_pairs(
        recommend_strong_products(build_purchase_matrix(spark, sales)).collect(), sales
    )


def test_sampling_finds_pairs_copurchased_only_by_bulk_buyers(spark):
    sales = random_sales(7, 150, 200, 500, bulk_buyers=2, returns=0.02)
    assert_finds_strong_pairs(
        recommend_strong_products(
            build_purchase_matrix(spark, sales, piece_size=32)
        ).collect(),
        sales,
    )


def test_pivot_stores_product_ids_in_metadata_and_zero_fills_unused_columns(spark):
    pivoted = pivot_baskets(
        create_local_dataframe(spark, [(1, 7, 1), (1, 7, 4), (2, 8, 1)], SALES_SCHEMA),
        [7],
        width=2,
    )
    assert collect_sorted(pivoted) == [(1, 2.5, 0.0), (2, 0.0, 0.0)] and pivoted.schema[
        "q1"
    ].metadata == {"product_id": 7}


def test_refresh_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "checkout_feed")
    initial = jobs.initialize_recommendations(
        read_table(spark, odd_dir, "wh_sales"), str(tmp_path)
    )
    with crash_before_publish():
        jobs.refresh_recommendations(feed, str(tmp_path))
    assert Snapshot.open(spark, str(tmp_path)) == initial
    refreshed = jobs.refresh_recommendations(feed, str(tmp_path))
    assert (
        refreshed != initial
        and jobs.refresh_recommendations(feed, str(tmp_path)) == refreshed
    )
