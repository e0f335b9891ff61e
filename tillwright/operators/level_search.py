"""Find each product's top partners among those it shares no buyer with, without a cross join.

The score of such a pair is the negated product of its levels. Products are sorted by level and split into nested
blocks, whose minimum and maximum level bound the scores of their members. A branch-and-bound search expands only the
blocks whose upper bound could still reach the top k, and only the best few of those, however low the k-th score is.
Two products that are both ``in_bulk`` may share a bulk buyer, so they are never paired here.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_and, broadcast, col, expr, lit, rank, when

from tillwright.functions.numbers import sql_double
from tillwright.operators.correlation import clamp_score, score_key
from tillwright.operators.joins import broadcast_if_small
from tillwright.operators.ordering import number_rows, get_top_rows_per_group
from tillwright.sources.scratch import materialize

FAN_OUT = 16

# Ratio of a level band's distance from zero to its width.
BAND_RESOLUTION = 256

# Bounds on the level-only score between a product and the members of a block.
_SCORE_UPPER_BOUND = clamp_score("greatest(-level * low, -level * high)")
_SCORE_LOWER_BOUND = clamp_score("least(-level * low, -level * high)")

_ROUNDED_LEVEL = "rint(level * 1e12)"


@dataclass(frozen=True)
class LevelBands:
    """Contiguous slot ranges with nearly equal levels, stored as each range's first slot and min and max level."""

    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, products: DataFrame) -> LevelBands:
        """Bin numbered products by level on a logarithmic scale. A trillion customers give fewer than 30,000 bands."""
        band = expr(
            f"signum({_ROUNDED_LEVEL}) * ceil(log1p(abs({_ROUNDED_LEVEL}) / 1e6) * {BAND_RESOLUTION})"
        )
        aggregates = (
            F.min("slot").alias("start"),
            F.min("level").alias("low"),
            F.max("level").alias("high"),
        )
        bands = (
            products.groupBy("in_bulk", band)
            .agg(*aggregates)
            .toArrow()
            .sort_by("start")
        )
        return cls(*(bands[name].to_numpy() for name in ("start", "low", "high")))

    def holding(self, slots: np.ndarray) -> np.ndarray:
        """Return the index of the band containing each slot."""
        return self.starts.searchsorted(slots, side="right") - 1

    def from_levels(
        self, own: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the level-only score of pairs from these bands, allowing for rounding."""
        midpoints = (self.lows + self.highs) / 2
        max_abs_levels = np.maximum(-self.lows, self.highs) * (1 + 1e-12)
        estimate = -midpoints[own] * midpoints[other]
        max_error = max_abs_levels[own] * max_abs_levels[other] - np.abs(estimate)
        return estimate - max_error, estimate + max_error


@dataclass(frozen=True)
class LevelIndex:
    """Checkpointed products, numbered by ``slot`` in level order. ``seekers`` holds the search's query products."""

    products: DataFrame
    count: int
    bands: LevelBands
    seekers: DataFrame

    @classmethod
    def of(cls, products: DataFrame) -> LevelIndex:
        """Sort and number the products. Rounding removes floating-point noise, so equal levels are ordered by id."""
        numbered = number_rows(
            products, ["in_bulk", expr(_ROUNDED_LEVEL), "product_id"], "slot", start=0
        )
        return cls(
            numbered.rows, numbered.count, LevelBands.of(numbered.rows), numbered.rows
        )

    def for_open_lists(self, scored: DataFrame, count: int) -> LevelIndex:
        """Drop query products that have at least ``count`` partners, all with a ``score`` above any level-only score.

        Products that are ``in_bulk`` are kept, as their scores are incomplete.
        """
        partner_stats = scored.groupBy("product_id").agg(
            F.count("*").alias("partners"), F.min("score").alias("score")
        )
        level_bounds = {
            "low": self.bands.lows.min(initial=0),
            "high": self.bands.highs.max(initial=0),
        }
        query_products = (
            self.seekers.join(partner_stats, "product_id", "left")
            .withColumns(
                {name: lit(float(level)) for name, level in level_bounds.items()}
            )
            .filter(
                f"in_bulk OR (partners >= {count} AND {score_key()} > {score_key(_SCORE_UPPER_BOUND)}) IS NOT TRUE"
            )
        )
        return dataclasses.replace(
            self,
            seekers=materialize(
                query_products.select("product_id", "level", "in_bulk")
            ),
        )

    def promising_pairs(self, count: int) -> DataFrame:
        """Return at least ``count`` initial candidates (``other_id``) per query product, with ``shared`` set to 0.

        Products whose levels have the same sign have the same top partners by level. Their scores provide the search's
        initial pruning threshold.
        """
        candidates = self.products.selectExpr(
            "product_id AS other_id",
            "level AS other_level",
            "explode(if(in_bulk, array(false), array(false, true))) AS in_bulk",
        ).selectExpr("*", "explode(array(-1, 0, 1)) AS sign")
        order_by = [expr("rint(sign * other_level * 1e12)"), asc("other_id")]
        top_candidates = get_top_rows_per_group(
            candidates, ["sign", "in_bulk"], order_by, count + 1
        )
        return (
            self.seekers.withColumn("sign", expr("int(signum(level))"))
            .join(broadcast(top_candidates), ["sign", "in_bulk"])
            .filter("product_id != other_id")
            .selectExpr(
                "product_id",
                "other_id",
                "0D AS shared",
                "-level * other_level AS from_levels",
            )
        )

    def challengers(
        self, cutoffs: DataFrame, negative_shared_pairs: DataFrame, count: int
    ) -> DataFrame:
        """Return the top pairs whose level-only ``score`` outranks a query product's last recommendation.

        A product with no row in ``cutoffs`` has no threshold to beat. ``negative_shared_pairs`` has a row for each
        partner of a ``product_id`` that scores below its level-only score. Enough pairs are returned to fill ``count``
        ranks once those partners are excluded.
        """
        candidate_filter = f"NOT (in_bulk AND all_in_bulk) AND {score_key(_SCORE_UPPER_BOUND)} + if(first_id < bar_id, 1, 0) > bar"
        queries = (
            self.seekers.join(cutoffs, "product_id", "left")
            .join(
                negative_shared_pairs.groupBy("product_id").agg(
                    F.count("*").alias("opponents")
                ),
                "product_id",
                "left",
            )
            .selectExpr(
                "product_id",
                "level",
                "in_bulk",
                f"coalesce({score_key()}, {score_key(sql_double(-1))} - 1) AS bar",
                "recommended_product AS bar_id",
                # Keep two extra blocks: one's bound may come from the product itself, and a mixed block's from its
                # in_bulk members.
                f"{count} + 2 + coalesce(opponents, 0) AS wanted",
            )
            .repartition("product_id")
        )
        block_sizes = [1]
        while block_sizes[-1] * FAN_OUT < self.count:
            block_sizes.append(block_sizes[-1] * FAN_OUT)
        children_expr = f"explode(sequence(block * {FAN_OUT}, block * {FAN_OUT} + {FAN_OUT - 1})) AS block"
        frontier = queries.selectExpr("*", "0L AS block")
        for size in reversed(block_sizes):
            expanded = frontier.selectExpr(*queries.columns, children_expr).join(
                self._blocks(size), "block"
            )
            frontier = _prune_blocks(expanded.filter(candidate_filter))
        candidates = frontier.filter("product_id != first_id")
        return candidates.selectExpr(
            "product_id",
            "first_id AS recommended_product",
            f"{_SCORE_UPPER_BOUND} AS score",
        )

    def _blocks(self, size: int) -> DataFrame:
        """Summarise each block of ``size`` products: minimum id, level range, and whether all are ``in_bulk``."""
        if size == 1:
            blocks = self.products.select(
                "slot", "product_id", "level", "level", "in_bulk"
            )
        else:
            aggregates = (
                F.min("product_id"),
                F.min("level"),
                F.max("level"),
                bool_and("in_bulk"),
            )
            blocks = self.products.groupBy(expr(f"slot div {size}")).agg(*aggregates)
        blocks = blocks.toDF("block", "first_id", "low", "high", "all_in_bulk")
        return broadcast_if_small(
            blocks, (self.count // size + 1) * len(blocks.columns)
        )


def _prune_blocks(opened: DataFrame) -> DataFrame:
    """Prune a product's block if ``wanted`` other blocks each contain a member that outranks all of its members.

    Some member always attains a block's upper bound, but the one with the smallest id is only guaranteed to if all
    members are tied.
    """
    is_tied = expr(f"{score_key(_SCORE_UPPER_BOUND)} = {score_key(_SCORE_LOWER_BOUND)}")
    order_by = [
        expr(score_key(_SCORE_UPPER_BOUND)).desc(),
        when(is_tied, col("first_id")),
    ]
    block_rank = rank().over(
        Window.partitionBy("product_id", is_tied).orderBy(*order_by)
    )
    return opened.withColumn("standing", block_rank).filter("standing <= wanted")
