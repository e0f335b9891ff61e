"""Pearson correlation between product columns of the purchase matrix, over all customers, zeros included.

Each column is divided by the square root of its sum of squared deviations; the scaled entries are its weights. Then

    correlation(x, y) = sum of weight(x) * weight(y) over common buyers  -  level(x) * level(y)

where ``level`` is a column's mean-correction term: the sum of its weights divided by the square root of the customer
count. This keeps the matrix sparse, and a pair without common buyers still has a score.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, expr, lit, struct, when

from tillwright.operators.joins import skew_aware_join
from tillwright.operators.ordering import get_top_rows
from tillwright.session import estimate_partition_count
from tillwright.sources.scratch import checkpoint, materialize

# Baskets with more products than this are split into chunks, and each pair of chunks is a separate unit of work.
BASKET_CHUNK_SIZE = 512

PAIRS_PER_TASK = 4_000_000

# Scores are rounded to nine decimal places for ranking.
SCORE_SCALE = 10**9


def clamp_score(score_sql: str) -> str:
    """Return SQL that clamps a correlation to [-1, 1] to guard against rounding errors."""
    return f"greatest(-1D, least(1D, {score_sql}))"


def score_key(score_sql: str = "score") -> str:
    """Return SQL that converts a score to its integer sort key."""
    return f"bigint(rint(({score_sql}) * {SCORE_SCALE}))"


def recommendation_order(product_column: str) -> list[Column]:
    """Return the sort order for recommendations: score descending, then product id ascending."""
    return [expr(score_key()).desc(), asc(product_column)]


@dataclass(frozen=True)
class PurchaseMatrix:
    """A materialized basket table, with the statistics used to plan pair generation."""

    basket: DataFrame
    customers: int
    large_baskets: int
    pair_count: float
    ordinary_pair_count: float
    everyone_buys_thousands: bool
    piece_size: int

    @classmethod
    def of(
        cls,
        basket: DataFrame,
        chunk_size: int = BASKET_CHUNK_SIZE,
        customers: int | None = None,
    ) -> PurchaseMatrix:
        """Materialize and profile the basket table. If it omits products, pass the total number of ``customers``."""
        basket = materialize(basket)
        customer_stats = basket.groupBy("customer_id").agg(
            expr("count(*) AS size"), expr("max(abs(mean_quantity)) AS most")
        )
        buyer_count, *stats = customer_stats.selectExpr(
            "count(*)",
            f"count_if(size > {chunk_size})",
            "coalesce(sum(double(size) * size / 2), 0)",
            f"coalesce(sum(double(size) * size / 2) FILTER (WHERE size <= {chunk_size}), 0)",
            "(min(most) > 1000) IS TRUE",
        ).first()
        return cls(basket, customers or buyer_count, *stats, chunk_size)

    def large_basket_sizes(self) -> DataFrame:
        """Return the product ``count`` for each customer whose basket exceeds one chunk."""
        return (
            self.basket.groupBy("customer_id")
            .count()
            .filter(f"count > {self.piece_size}")
        )

    def by_basket_size(self) -> tuple[PurchaseMatrix, PurchaseMatrix]:
        """Split the matrix into single-chunk and multi-chunk baskets, for use with ``entries`` and ``pairs``."""
        bulk_buyers = checkpoint(self.large_basket_sizes())
        small, large = (
            skew_aware_join(self.basket, bulk_buyers, "customer_id", how)
            for how in ("left_anti", "left_semi")
        )
        return (
            dataclasses.replace(
                self, basket=small, large_baskets=0, pair_count=self.ordinary_pair_count
            ),
            dataclasses.replace(
                self,
                basket=large,
                pair_count=self.pair_count - self.ordinary_pair_count,
            ),
        )

    def products(self) -> DataFrame:
        """Return ``buyers``, ``shift``, ``scale`` and ``level`` for each product whose column is not constant."""
        quantities = self.basket.withColumn("base", lit(0.0))
        if self.everyone_buys_thousands:
            # Only in this case can a column be far enough from zero for a single-pass variance to lose precision.
            min_quantities = self.basket.groupBy("product_id").agg(
                F.min("mean_quantity").alias("base")
            )
            quantities = skew_aware_join(self.basket, min_quantities, "product_id")
        product_stats = quantities.groupBy("product_id").agg(
            expr("count(*) AS buyers"),
            expr("avg(mean_quantity) AS mean"),
            expr("var_pop(mean_quantity - base) AS variance"),
            expr("min(mean_quantity) = max(mean_quantity) AS uniform"),
        )
        n = f"{self.customers}D"
        return (
            product_stats.filter(f"NOT uniform OR (buyers < {n} AND mean != 0)")
            .selectExpr(
                "*",
                # A column without zeros can be centred directly, which avoids cancellation if it is nearly constant.
                f"if(buyers = {n}, mean, 0D) AS shift",
                f"1 / sqrt(buyers * (variance + mean * mean * ({n} - buyers) / {n})) AS scale",
            )
            .selectExpr(
                "product_id",
                "buyers",
                "shift",
                "scale",
                f"coalesce(buyers * (mean - shift) * scale / sqrt({n}), 0D) AS level",
            )
        )

    def entries(self, products: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return the basket rows for ``products`` with their ``weight``, ``level`` and ``passthrough_columns``."""
        return skew_aware_join(self.basket, products, "product_id").selectExpr(
            "customer_id",
            "product_id",
            "(mean_quantity - shift) * scale AS weight",
            "level",
            *passthrough_columns,
        )

    def pairs(self, entries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        """Generate each customer's product pairs, with the product of their weights and the mean-correction term.

        The columns are ``product_id``, the larger ``other_id``, ``shared`` and ``from_levels``, followed by any
        ``extra`` SQL expressions over the two entries ``a`` and ``b``. No array holds more than one basket chunk.
        """
        num_partitions = estimate_partition_count(
            entries.sparkSession, self.pair_count, PAIRS_PER_TASK
        )
        item = struct(*(name for name in entries.columns if name != "customer_id"))
        if self.large_baskets:
            with_sizes = skew_aware_join(
                entries, self.large_basket_sizes(), "customer_id", "left"
            )
            entries = with_sizes.withColumn(
                "pieces", expr(f"coalesce(ceil(count / {self.piece_size}), 1)")
            )
        else:
            entries = entries.withColumn("pieces", lit(1))
        chunks = (
            entries.withColumn("piece", expr("pmod(xxhash64(product_id), pieces)"))
            .repartition(num_partitions, "customer_id", "piece")
            .groupBy("customer_id", "piece", "pieces")
            .agg(collect_list(item).alias("items"))
        )
        item_pairs = chunks.selectExpr(
            "items", "posexplode(items) AS (place, a)"
        ).selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
        if self.large_baskets:
            item_pairs = item_pairs.unionByName(
                _generate_chunk_pairs(chunks, num_partitions)
            )
        return item_pairs.selectExpr(
            "least(a.product_id, b.product_id) AS product_id",
            "greatest(a.product_id, b.product_id) AS other_id",
            "a.weight * b.weight AS shared",
            "-a.level * b.level AS from_levels",
            *extra,
        )


def _generate_chunk_pairs(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Generate item pairs across different chunks of a basket, partitioned by customer and chunk pair."""
    join_keys = ["customer_id", "first", "second"]
    left = chunks.filter("piece < pieces - 1").selectExpr(
        "customer_id",
        "piece AS first",
        "explode(sequence(piece + 1, pieces - 1)) AS second",
        "items",
    )
    right = chunks.filter("piece > 0").selectExpr(
        "customer_id",
        "explode(sequence(0L, piece - 1)) AS first",
        "piece AS second",
        "items AS others",
    )
    chunk_pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return chunk_pairs.selectExpr("explode(items) AS a", "others").selectExpr(
        "a", "explode(others) AS b"
    )


def pair_score() -> Column:
    """Aggregate one product pair's rows from ``PurchaseMatrix.pairs`` into its ``score``."""
    return expr(f"{clamp_score('sum(shared) + max(from_levels)')} AS score")


def cobought_correlation(matrix: PurchaseMatrix) -> DataFrame:
    """Return ``common_buyers`` and ``score`` for every pair of products that share a buyer."""
    pairs = matrix.pairs(matrix.entries(matrix.products()))
    return pairs.groupBy("product_id", "other_id").agg(
        F.count("*").alias("common_buyers"), pair_score()
    )


def correlation_matrix(matrix: PurchaseMatrix, product_ids: Sequence) -> DataFrame:
    """Return the ``score`` for every ordered pair of ``product_ids``; null where a column is constant.

    Baskets are filtered to the requested products. A synthetic basket containing all of them at weight 0 supplies the
    pairs without a common buyer.
    """
    is_requested = col("product_id").isin(*product_ids)
    purchased_ids = matrix.basket.filter(is_requested).select("product_id").distinct()
    products = checkpoint(
        purchased_ids.join(matrix.products().filter(is_requested), "product_id", "left")
    )
    synthetic_basket = products.selectExpr(
        "0 AS customer_id", "product_id", "0D AS weight", "level"
    )
    is_large = len(product_ids) > matrix.piece_size
    synthetic_matrix = dataclasses.replace(
        matrix,
        basket=synthetic_basket,
        large_baskets=is_large,
        pair_count=len(product_ids) ** 2 / 2,
    )
    pairs = matrix.pairs(matrix.entries(products.filter("level IS NOT NULL"))).union(
        synthetic_matrix.pairs(synthetic_basket)
    )
    score = when(F.count("from_levels") > 0, pair_score()).alias("score")
    symmetric_pairs_sql = (
        "stack(2, product_id, other_id, other_id, product_id) AS (product_id, other_id)"
    )
    off_diagonal = (
        pairs.groupBy("product_id", "other_id")
        .agg(score)
        .selectExpr(symmetric_pairs_sql, "score")
    )
    return off_diagonal.union(
        products.selectExpr("product_id", "product_id", "if(level IS NULL, NULL, 1D)")
    )


def similar_products(
    matrix: PurchaseMatrix, target_id=None, count: int = 5
) -> DataFrame:
    """Return the products most correlated with the target, including itself. The target defaults to the smallest id."""
    if target_id is None:
        target_id = matrix.basket.agg(F.min("product_id")).first()[0]
    products = checkpoint(matrix.products())
    is_target = col("product_id") == target_id
    target_stats = products.filter(is_target).first()
    shift, scale, level = (
        (target_stats.shift, target_stats.scale, target_stats.level)
        if target_stats
        else (0.0, 0.0, 0.0)
    )

    target_weight = ((col("mean_quantity") - shift) * scale).alias("target_weight")
    overlaps = (
        matrix.basket.join(
            matrix.basket.filter(is_target).select("customer_id", target_weight),
            "customer_id",
        )
        .groupBy("product_id")
        .agg(
            expr("sum(mean_quantity * target_weight) AS overlap"),
            expr("sum(target_weight) AS reach"),
        )
    )
    scored = (
        products.filter(lit(target_stats is not None))
        .join(overlaps, "product_id", "left")
        .withColumn("target_level", lit(level))
        .withColumn(
            "score",
            expr(
                clamp_score(
                    "coalesce((overlap - shift * reach) * scale, 0) - target_level * level"
                )
            ),
        )
    )
    target_product = (
        lit(target_id)
        .cast(products.schema["product_id"].dataType)
        .alias("target_product")
    )
    return get_top_rows(scored, recommendation_order("product_id"), count).select(
        target_product, "product_id", "rank", "score"
    )
