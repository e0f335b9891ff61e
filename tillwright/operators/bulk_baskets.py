"""Exact top-k similarity search over the products in large baskets, without exploding those baskets into pairs.

By the Cauchy-Schwarz inequality, the bulk buyers add at most bulk(x) * bulk(y) to a score, where a product's ``bulk``
is the L2 norm of its weights for those buyers. Products are partitioned into blocks of similar norm, and each product
probes only the blocks in which that upper bound allows a candidate to enter its top k.

A tile scores the query products from one block against all products of another. Its scores are a sum of outer products,
one per bulk buyer, accumulated by batched matrix multiplication. A task therefore holds one tile in memory regardless
of the number of bulk buyers, and emits only the top k candidates per query product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, row_number, struct

from tillwright.operators.correlation import SCORE_SCALE
from tillwright.operators.joins import broadcast_if_small, skew_aware_join, union_all
from tillwright.operators.ordering import number_rows, get_top_rows_per_group
from tillwright.session import estimate_partition_count
from tillwright.sources.scratch import checkpoint

BLOCK_PRODUCTS = 1024
TERM_BATCH_SIZE = 256
TILES_PER_TASK = 64

_TILE_KEY = ["block", "other_block"]
_CANDIDATES_SCHEMA = (
    "block long, place long, other_block long, other_place long, score double"
)


@dataclass(frozen=True)
class BulkBaskets:
    """The checkpointed ``entries`` of the large baskets, and their ``products``.

    Each product has a ``block`` and a ``place``, its index within the block ordered by id. ``returned`` is the L2 norm
    of its negative weights.
    """

    entries: DataFrame
    products: DataFrame
    blocks: int

    @classmethod
    def of(cls, entries: DataFrame) -> BulkBaskets:
        """Compute each product's norms from ``entries`` and partition the products into blocks."""
        entries = checkpoint(entries)
        norms_df = entries.groupBy("product_id", "level").agg(
            expr("sqrt(sum(weight * weight)) AS bulk"),
            expr("sqrt(sum(pow(least(weight, 0D), 2))) AS returned"),
        )
        numbered = number_rows(norms_df, ["bulk", "product_id"], "slot", start=0)
        blocked_df = numbered.rows.withColumn(
            "block", expr(f"slot div {BLOCK_PRODUCTS}")
        ).drop("slot")
        index_in_block = (
            row_number().over(Window.partitionBy("block").orderBy("product_id")) - 1
        )
        products = checkpoint(blocked_df.withColumn("place", index_in_block))
        return cls(
            entries.drop("level"), products, math.ceil(numbered.count / BLOCK_PRODUCTS)
        )

    def described(
        self, pairs_df: DataFrame, other_id_column: str = "recommended_product"
    ) -> DataFrame:
        """Add each pair's product statistics as ``own`` and ``other``; null for a product in no large basket."""
        stats_df = self.products.select(
            "product_id", struct("block", "place", "level", "bulk", "returned")
        )
        with_own_df = skew_aware_join(
            pairs_df, stats_df.toDF("product_id", "own"), "product_id", "left"
        )
        return skew_aware_join(
            with_own_df,
            stats_df.toDF(other_id_column, "other"),
            other_id_column,
            "left",
        )

    def best_partners(
        self, known_pairs_df: DataFrame, count: int, min_score: float = -1.0
    ) -> DataFrame:
        """Return pairs of these products with their exact ``score``, including all that rank in a product's top ``count``.

        ``known_pairs_df`` must contain every pair with a common non-bulk buyer, in both directions and enriched by
        ``described``; it may also contain other pairs. ``shared`` is the non-bulk buyers' contribution, and ``score``
        excludes the bulk buyers.
        """
        tile_pairs_df = known_pairs_df.filter("own IS NOT NULL AND other IS NOT NULL")
        probes_df = checkpoint(
            self._visits(
                self._searches(known_pairs_df, count, min_score), tile_pairs_df
            )
        )
        num_partitions = estimate_partition_count(
            known_pairs_df.sparkSession, self.blocks**2, TILES_PER_TASK
        )
        terms_df = (
            self._terms(probes_df, tile_pairs_df)
            .repartition(num_partitions, *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
        )
        candidates_df = terms_df.mapInArrow(
            partial(_top_pairs_per_tile, size=BLOCK_PRODUCTS, count=count),
            _CANDIDATES_SCHEMA,
        )
        ids_df = self.products.select("block", "place", "product_id")
        other_ids_df = ids_df.toDF("other_block", "other_place", "recommended_product")
        pairs_df = skew_aware_join(
            candidates_df.join(ids_df, ["block", "place"]),
            other_ids_df,
            ["other_block", "other_place"],
        )
        return pairs_df.select("product_id", "recommended_product", "score").filter(
            col("score") >= min_score
        )

    def _searches(
        self, known_pairs_df: DataFrame, count: int, min_score: float
    ) -> DataFrame:
        """Add each product's pruning threshold ``bar``: a lower bound on its k-th best score, allowing for bulk returns."""
        lower_bound = expr(
            "score - coalesce(own.returned * other.bulk + own.bulk * other.returned, 0) AS at_least"
        )
        lower_bounds_df = known_pairs_df.filter("own IS NOT NULL").select(
            "product_id", lower_bound
        )
        kth_best_df = get_top_rows_per_group(
            lower_bounds_df, ["product_id"], [desc("at_least")], count
        ).filter(col("rank") == count)
        threshold = greatest("at_least", lit(min_score)) - 2 / SCORE_SCALE
        return checkpoint(
            self.products.join(kth_best_df, "product_id", "left").withColumn(
                "bar", threshold
            )
        )

    def _visits(self, thresholds_df: DataFrame, tile_pairs_df: DataFrame) -> DataFrame:
        """Pair each product with every ``other_block`` that could hold a candidate reaching its pruning threshold."""
        block_bounds_df = self.products.groupBy(col("block").alias("other_block")).agg(
            F.max("bulk").alias("most_bulk"),
            F.min("level").alias("low"),
            F.max("level").alias("high"),
        )
        bulk_probes_df = (
            thresholds_df.withColumn(
                "other_block", expr(f"explode(sequence(0L, {self.blocks - 1}L))")
            )
            .join(broadcast_if_small(block_bounds_df, 4 * self.blocks), "other_block")
            .filter("bulk * most_bulk + greatest(-level * low, -level * high) >= bar")
        )
        pair_probes_df = (
            skew_aware_join(tile_pairs_df, thresholds_df, "product_id")
            .filter("shared + bulk * other.bulk - level * other.level >= bar")
            .withColumn("other_block", col("other.block"))
        )
        columns = ["product_id", "level", "place", *_TILE_KEY]
        return (
            bulk_probes_df.select(*columns)
            .union(pair_probes_df.select(*columns))
            .distinct()
        )

    def _terms(self, probes_df: DataFrame, tile_pairs_df: DataFrame) -> DataFrame:
        """Build the sparse vectors ``left`` and ``right`` whose outer products sum to each tile's scores.

        A tile has one term per bulk buyer, one for the levels, and one per query product for its common non-bulk buyers.
        """

        def collect_vector(index_sql: str, weight_sql: str, alias: str) -> Column:
            return expr(
                f"collect_list(struct({index_sql} AS place, {weight_sql} AS weight)) AS {alias}"
            )

        left_grouped = skew_aware_join(self.entries, probes_df, "product_id").groupBy(
            "customer_id", *_TILE_KEY
        )
        right_entries_df = skew_aware_join(
            self.entries,
            self.products.withColumnRenamed("block", "other_block"),
            "product_id",
        )
        right_vectors_df = right_entries_df.groupBy("customer_id", "other_block").agg(
            collect_vector("place", "weight", "right")
        )
        bulk_terms_df = left_grouped.agg(
            collect_vector("place", "weight", "left")
        ).join(right_vectors_df, ["customer_id", "other_block"])

        block_levels_df = self.products.groupBy(col("block").alias("other_block")).agg(
            collect_vector("place", "level", "right")
        )
        level_terms_df = (
            probes_df.groupBy(*_TILE_KEY)
            .agg(collect_vector("place", "-level", "left"))
            .join(block_levels_df, "other_block")
        )

        non_bulk_terms_df = (
            tile_pairs_df.selectExpr(
                "product_id",
                "other.block AS other_block",
                "other.place AS other_place",
                "shared",
            )
            .join(probes_df, ["product_id", "other_block"])
            .groupBy(*_TILE_KEY, "place")
            .agg(collect_vector("other_place", "shared", "right"))
            .withColumn("left", expr("array(struct(place, 1D AS weight))"))
        )
        return union_all(
            df.select(*_TILE_KEY, "left", "right")
            for df in (bulk_terms_df, level_terms_df, non_bulk_terms_df)
        )


def _top_pairs_per_tile(
    batches: Iterable[pa.RecordBatch], size: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Sum the terms one tile at a time and yield each query product's top ``count`` pairs. Ties go to the smaller id."""
    for (block, other_block), chunks in groupby(
        _split_batches_by_tile(batches),
        lambda chunk: [chunk[name][0].as_py() for name in _TILE_KEY],
    ):
        scores, (is_query, is_candidate) = np.zeros((size, size)), np.zeros(
            (2, size), bool
        )
        for chunk in chunks:
            (rows, left), (columns, right) = _to_dense(chunk["left"]), _to_dense(
                chunk["right"]
            )
            scores[np.ix_(rows, columns)] += left.T @ right
            is_query[rows] = is_candidate[columns] = True
        np.clip(scores, -1, 1, out=scores)
        sort_keys = np.where(
            is_query[:, None] & is_candidate, np.rint(scores * SCORE_SCALE), -np.inf
        )
        if block == other_block:
            np.fill_diagonal(sort_keys, -np.inf)
        for _ in range(count):
            rows = np.flatnonzero(sort_keys.max(axis=1) > -np.inf)
            best = sort_keys.argmax(axis=1)[rows]
            sort_keys[rows, best] = -np.inf
            arrays = [
                np.full(len(rows), block),
                rows,
                np.full(len(rows), other_block),
                best,
                scores[rows, best],
            ]
            yield pa.record_batch(
                arrays, names=["block", "place", "other_block", "other_place", "score"]
            )


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into chunks of at most ``TERM_BATCH_SIZE`` rows, each from a single tile."""
    for batch in batches:
        is_chunk_start = np.any(
            [np.diff(batch[name].to_numpy(), prepend=-1) for name in _TILE_KEY], axis=0
        )
        is_chunk_start[::TERM_BATCH_SIZE] = True
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [*np.flatnonzero(is_chunk_start).tolist(), len(batch)]
            )
        )


def _to_dense(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices used by the sparse vectors, and a dense matrix over those indices with one row per vector."""
    items = vectors.flatten()
    indices, columns = np.unique(items.field("place").to_numpy(), return_inverse=True)
    matrix = np.zeros((len(vectors), len(indices)))
    matrix[np.arange(len(vectors)).repeat(vectors.value_lengths()), columns] = (
        items.field("weight").to_numpy()
    )
    return indices, matrix
