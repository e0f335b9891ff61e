"""Build recommendation lists from the correlation of purchase patterns.

No cross join of products is needed. ``leading_pairs`` selects the top-k candidates among pairs with a common non-bulk
buyer. Large baskets are never expanded into pairs; ``bulk_baskets`` searches among their products instead.
``level_search`` finds the candidates with no common buyer, for the lists that they could still enter. The results are
exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from tillwright.functions.numbers import unit_hash
from tillwright.operators.bulk_baskets import BulkBaskets
from tillwright.operators.correlation import (
    SCORE_SCALE,
    PurchaseMatrix,
    clamp_score,
    recommendation_order,
    pair_score,
)
from tillwright.operators.joins import skew_aware_join, union_all
from tillwright.operators.leading_pairs import find_top_pair_candidates
from tillwright.operators.level_search import LevelIndex
from tillwright.operators.ordering import get_top_rows_per_group
from tillwright.sources.scratch import checkpoint, materialize

_PAIR_KEY = ["product_id", "other_id"]
_RECOMMENDATION_KEY = ["product_id", "recommended_product"]


def recommend_products(matrix: PurchaseMatrix, count: int = 5) -> DataFrame:
    """Return the ``count`` most correlated other products for each product, with ``rank`` and ``score``.

    Negative scores and pairs without a common buyer are also eligible. Products with zero variance have no score.
    """
    products, regular_matrix, bulk = _split_large_baskets(matrix)
    index = LevelIndex.of(products)
    copurchased = materialize(
        find_top_pair_candidates(regular_matrix, index, count)
    ).withColumn("score", expr(clamp_score("shared + from_levels")))
    index = index.for_open_lists(copurchased, count)
    resolved, unresolved = (
        copurchased.join(index.seekers, "product_id", how)
        for how in ("left_anti", "left_semi")
    )
    scored = (
        union_all([unresolved, index.promising_pairs(count)])
        .withColumnRenamed("other_id", "recommended_product")
        .groupBy(*_RECOMMENDATION_KEY)
        .agg(pair_score(), F.sum("shared").alias("shared"))
    )
    if bulk:
        scored = checkpoint(bulk.described(scored))
        scored = union_all(
            [
                scored.filter("own IS NULL OR other IS NULL"),
                bulk.best_partners(scored, count),
            ]
        )
    resolved_lists = _rank_recommendations(
        resolved.withColumnRenamed("other_id", "recommended_product"), count
    )
    return resolved_lists.union(_complete_lists(scored, index, count))


def recommend_strong_products(
    matrix: PurchaseMatrix,
    count: int = 5,
    min_score: float = 0.3,
    sampled_buyers: int = 64,
    seed: int = 42,
) -> DataFrame:
    """Return nearly all recommendations that score at least ``min_score``, without generating every co-purchased pair.

    Scores are estimated from about ``sampled_buyers`` buyers per product, however many it has, drawn by threshold
    sampling (Daliri et al., "Sampling Methods for Inner Product Sketching", VLDB 2024): all products use the same
    random number for a customer, so co-purchased products sample the same buyers. The pairs that could reach
    ``min_score``, allowing for two standard errors and four missed buyers, are then scored exactly.
    """
    products, regular_matrix, bulk = _split_large_baskets(matrix)
    products = checkpoint(products)
    sample = (
        regular_matrix.entries(products)
        .withColumn("chance", expr(f"least(1D, {sampled_buyers} * weight * weight)"))
        .filter(unit_hash("customer_id", seed) < col("chance"))
    )
    estimate = "sum(shared / chance) + max(from_levels)"
    standard_error = "sqrt(sum(shared * shared * (1 - chance) / (chance * chance)))"
    estimated_scores = (
        regular_matrix.pairs(sample, extra=["least(a.chance, b.chance) AS chance"])
        .groupBy(*_PAIR_KEY)
        .agg(expr(f"{estimate} + 2 * {standard_error} + 4 / {sampled_buyers} AS score"))
    )
    if bulk:
        estimated_scores = _adjust_for_bulk_buyers(
            estimated_scores, bulk, count, min_score
        )
    candidates = (
        estimated_scores.filter(F.round("score", 9) >= min_score)
        .select(*_PAIR_KEY)
        .distinct()
    )
    scored = _compute_exact_scores(matrix, products, candidates).withColumn(
        "score", F.round("score", 9)
    )
    return _rank_recommendations(
        _add_reverse_pairs(scored.filter(col("score") >= min_score)), count
    )


def recommend_to_customers(
    basket: DataFrame, recommendations: DataFrame, count: int = 5
) -> DataFrame:
    """Return each customer's top unpurchased products, taken from the recommendations for the products they bought."""
    key_cols = ["customer_id", "recommended_product"]
    recommended = skew_aware_join(basket, recommendations, "product_id").select(
        *key_cols, "score"
    )
    purchased = basket.selectExpr(
        "customer_id", "product_id AS recommended_product", "true AS bought"
    )
    candidates = (
        union_all([recommended, purchased])
        .groupBy(*key_cols)
        .agg(F.max("score").alias("score"), F.count("bought").alias("bought"))
        .filter("bought = 0")
    )
    ranked = get_top_rows_per_group(
        candidates, ["customer_id"], recommendation_order("recommended_product"), count
    )
    return ranked.select(*key_cols, "rank", "score")


def _split_large_baskets(
    matrix: PurchaseMatrix,
) -> tuple[DataFrame, PurchaseMatrix, BulkBaskets | None]:
    """Return the products (flagged ``in_bulk`` if in a large basket), the regular baskets and any large baskets."""
    if not matrix.large_baskets:
        return matrix.products().withColumn("in_bulk", lit(False)), matrix, None
    products, (regular_matrix, bulk_matrix) = (
        checkpoint(matrix.products()),
        matrix.by_basket_size(),
    )
    bulk = BulkBaskets.of(bulk_matrix.entries(products))
    flagged_products = products.join(
        bulk.products.selectExpr("product_id", "true AS in_bulk"), "product_id", "left"
    )
    return flagged_products.fillna({"in_bulk": False}), regular_matrix, bulk


def _complete_lists(scored: DataFrame, index: LevelIndex, count: int) -> DataFrame:
    """Rank the scored pairs, then merge in any other pair whose level-only score beats the top-k cutoff.

    The search treats a pair's level-only score as its full score. For pairs not in ``scored``, that is either exact or
    too low to qualify. Scored pairs that exceed their level-only score and still missed the top k cannot beat the
    cutoff either. That leaves pairs that score below it because of product returns: all of these are kept, each in its
    own window partition, so that the search can account for them.
    """
    flagged_pairs = scored.withColumn(
        "opposed", expr("if(shared < 0, recommended_product, NULL)")
    )
    top_pairs = get_top_rows_per_group(
        flagged_pairs,
        ["product_id", "opposed"],
        recommendation_order("recommended_product"),
        count,
    )
    top_pairs = checkpoint(
        top_pairs.selectExpr(
            *_RECOMMENDATION_KEY, "score", "opposed IS NOT NULL AS opposed"
        )
    )
    known_pairs = top_pairs.drop("opposed")
    candidates = index.challengers(
        _rank_recommendations(known_pairs, count).filter(col("rank") == count),
        top_pairs.filter("opposed"),
        count,
    )
    return _rank_recommendations(
        known_pairs.unionByName(
            candidates.join(known_pairs, _RECOMMENDATION_KEY, "left_anti")
        ),
        count,
    )


def _adjust_for_bulk_buyers(
    estimated_scores: DataFrame, bulk: BulkBaskets, count: int, min_score: float
) -> DataFrame:
    """Raise estimates by the maximum bulk contribution, and add pairs that reach ``min_score`` on bulk buyers alone."""
    upper_bound_expr = "score + coalesce(own.bulk * other.bulk, 0) AS score"
    adjusted = bulk.described(estimated_scores, "other_id").selectExpr(
        *_PAIR_KEY, upper_bound_expr
    )
    empty_pairs = bulk.described(
        _add_reverse_pairs(estimated_scores.withColumn("shared", lit(0.0)).limit(0))
    )
    bulk_pairs = _rank_recommendations(
        bulk.best_partners(empty_pairs, count, min_score - 1 / SCORE_SCALE), count
    )
    return adjusted.union(
        bulk_pairs.select(
            least(*_RECOMMENDATION_KEY), greatest(*_RECOMMENDATION_KEY), "score"
        )
    )


def _compute_exact_scores(
    matrix: PurchaseMatrix, products: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Score the given pairs exactly by joining the buyers of the less popular product to those of the other."""
    product_stats = products.selectExpr(
        "product_id", "struct(buyers, product_id, shift, scale, level)"
    )
    pairs_with_stats = (
        pairs.join(product_stats.toDF("product_id", "one"), "product_id")
        .join(product_stats.toDF("other_id", "another"), "other_id")
        .selectExpr(
            *_PAIR_KEY,
            "least(one, another) AS rare",
            "greatest(one, another) AS common",
        )
    )
    purchases = matrix.basket.select("customer_id", "product_id", "mean_quantity")
    return (
        pairs_with_stats.join(
            purchases.toDF("buyer", "rare_id", "rare_quantity"),
            expr("rare.product_id = rare_id"),
        )
        .join(
            purchases.toDF("common_buyer", "common_id", "common_quantity"),
            expr("buyer = common_buyer AND common.product_id = common_id"),
            "left",
        )
        .selectExpr(
            *_PAIR_KEY,
            "coalesce((rare_quantity - rare.shift) * rare.scale * (common_quantity - common.shift) * common.scale, 0)"
            " AS shared",
            "-rare.level * common.level AS from_levels",
        )
        .groupBy(*_PAIR_KEY)
        .agg(pair_score())
    )


def _add_reverse_pairs(pairs: DataFrame) -> DataFrame:
    stack_expr = "stack(2, product_id, other_id, other_id, product_id) AS (product_id, recommended_product)"
    return pairs.selectExpr(
        stack_expr, *(name for name in pairs.columns if name not in _PAIR_KEY)
    )


def _rank_recommendations(candidates: DataFrame, count: int) -> DataFrame:
    ranked = get_top_rows_per_group(
        candidates, ["product_id"], recommendation_order("recommended_product"), count
    )
    return ranked.select(*_RECOMMENDATION_KEY, "rank", "score")
