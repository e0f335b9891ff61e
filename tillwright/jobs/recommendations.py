"""Publish product recommendations and refresh them as new checkouts arrive."""

from pyspark.sql import DataFrame

from tillwright.jobs.checkouts import filter_new_checkouts
from tillwright.jobs.running_totals import RunningTotals
from tillwright.operators.baskets import (
    BASKET_KEY,
    basket,
    basket_totals,
    compute_mean_quantities,
)
from tillwright.operators.correlation import PurchaseMatrix
from tillwright.operators.recommendations import recommend_products
from tillwright.sources.scratch import checkpoint
from tillwright.sources.snapshots import Snapshot

RECOMMENDATIONS_TABLE = "product_recommendations"
BASKET_TOTALS = RunningTotals("basket_totals", BASKET_KEY, ("quantity", "sales"))
_LEDGER_TABLE = "basket_totals_checkouts"


def publish_recommendations(sales: DataFrame, results_path: str) -> Snapshot:
    """Compute recommendations from ``sales`` and replace the published table."""
    recs = recommend_products(PurchaseMatrix.of(basket(sales)))
    return (
        Snapshot.open(sales.sparkSession, results_path)
        .stage(replace={RECOMMENDATIONS_TABLE: recs})
        .publish()
    )


def initialize_recommendations(sales: DataFrame, results_path: str) -> Snapshot:
    """Publish recommendations along with the initial basket totals that ``refresh_recommendations`` updates."""
    snapshot = Snapshot.open(sales.sparkSession, results_path).emptied(_LEDGER_TABLE)
    return _stage_recommendations(
        BASKET_TOTALS.start(snapshot, basket_totals(sales))
    ).publish()


def refresh_recommendations(feed: DataFrame, results_path: str) -> Snapshot:
    """Add unprocessed checkouts to the basket totals and recompute the recommendations.

    The sales history is not rescanned. All recommendations are recomputed, because one new customer slightly changes
    every correlation.
    """
    snapshot = Snapshot.open(feed.sparkSession, results_path)
    new_checkouts = checkpoint(
        filter_new_checkouts(
            feed.select("feed_id", *BASKET_KEY, "quantity"), snapshot, _LEDGER_TABLE
        )
    )
    if new_checkouts.isEmpty():
        return snapshot
    return _stage_recommendations(
        BASKET_TOTALS.add(
            snapshot,
            basket_totals(new_checkouts),
            append={_LEDGER_TABLE: new_checkouts.select("feed_id")},
        )
    ).publish()


def with_previous_rank(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the recommendations in ``after`` with their ``previous_rank`` from ``before`` (null for new entries)."""
    previous = before.read(RECOMMENDATIONS_TABLE).selectExpr(
        "product_id", "recommended_product", "rank AS previous_rank"
    )
    return after.read(RECOMMENDATIONS_TABLE).join(
        previous, ["product_id", "recommended_product"], "left"
    )


def _stage_recommendations(staged: Snapshot) -> Snapshot:
    return staged.stage(
        replace={
            RECOMMENDATIONS_TABLE: recommend_products(
                PurchaseMatrix.of(compute_mean_quantities(BASKET_TOTALS.read(staged)))
            )
        }
    )
