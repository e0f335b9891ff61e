"""Maintain running totals incrementally, without rescanning the fact tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tillwright.jobs.checkouts import filter_new_checkouts
from tillwright.operators.checkouts import checkouts_to_sales
from tillwright.operators.reports import customer_activity
from tillwright.sources.scratch import checkpoint
from tillwright.sources.snapshots import Snapshot

# Number of hash buckets for keys. Also caps the size of the IN list used to prune buckets during an update.
NUM_BUCKETS = 16_384


@dataclass(frozen=True)
class RunningTotals:
    """A table of sums by key. ``describe`` may add columns derived from a row's totals.

    A ``layered`` table is merge-on-read: an update appends a layer with only the affected keys, and reads take the row
    with the lowest ``age`` per key. Layers are sorted by ``bucket``, so an update scans only the row groups containing
    its keys. Tables that stay small can set ``layered=False`` to be fully rewritten instead.
    """

    table: str
    keys: tuple[str, ...]
    sums: tuple[str, ...]
    layered: bool = True
    describe: Callable[[DataFrame], DataFrame] = lambda totals: totals

    def start(self, snapshot: Snapshot, totals: DataFrame) -> Snapshot:
        """Stage ``totals`` as the table's initial contents, replacing any existing rows."""
        staged = snapshot.stage(replace={self.table: self._layer(snapshot, totals)})
        return staged.keyed(self.table, ["bucket", *self.keys], "age")

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        return snapshot.read(self.table).drop("bucket", "age")

    def last_changed(self, snapshot: Snapshot) -> DataFrame:
        """Return the rows written by the latest update."""
        return snapshot.read(self.table, snapshot.parts(self.table)[-1:]).drop(
            "bucket", "age"
        )

    def add(
        self,
        snapshot: Snapshot,
        increments: DataFrame,
        append: dict[str, DataFrame] | None = None,
    ) -> Snapshot:
        """Add ``increments`` to the stored totals and stage the result, along with appends to other tables.

        As in SQL, nulls are ignored and the sum is null if all inputs are null.
        """
        if self.layered:
            increments = checkpoint(increments)
        stored = (
            self.stored_for(snapshot, increments)
            if self.layered
            else snapshot.read(self.table)
        )
        columns = [*self.keys, *self.sums]
        totals = (
            stored.select(*columns)
            .unionByName(increments.select(*columns))
            .groupBy(*self.keys)
            .agg(
                *(
                    F.sum(name).cast(stored.schema[name].dataType).alias(name)
                    for name in self.sums
                )
            )
        )
        layer = {self.table: self._layer(snapshot, totals)}
        return (
            snapshot.stage(append=layer | (append or {}))
            if self.layered
            else snapshot.stage(replace=layer, append=append)
        )

    def stored_for(self, snapshot: Snapshot, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest stored rows matching ``lookup_keys``, which is evaluated twice."""
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in lookup_keys.select(self._bucket()).distinct().collect()
        )
        candidates = snapshot.read(self.table).filter(
            f"bucket IN ({buckets or 'NULL'})"
        )
        join_condition = expr(
            " AND ".join(f"stored.{key} <=> touched.{key}" for key in self.keys)
        )
        return candidates.alias("stored").join(
            lookup_keys.alias("touched"), join_condition, "left_semi"
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), NUM_BUCKETS).cast("int")

    def _layer(self, snapshot: Snapshot, totals: DataFrame) -> DataFrame:
        metadata_columns = {
            "bucket": self._bucket(),
            "age": lit(-snapshot.version).cast("long"),
        }
        df = self.describe(totals.select(*self.keys, *self.sums)).withColumns(
            metadata_columns
        )
        return df.orderBy("bucket") if self.layered else df


CUSTOMER_TOTALS = RunningTotals(
    "customer_totals",
    ("customer_id",),
    ("total_revenue", "total_quantity", "frequency"),
)
_LEDGER_TABLE = "customer_totals_checkouts"


def rebuild_customer_totals(sales: DataFrame, location: str) -> Snapshot:
    """Rebuild the segmentation features from the sales fact table and clear the ledger of processed checkouts."""
    snapshot = Snapshot.open(sales.sparkSession, location).emptied(_LEDGER_TABLE)
    return CUSTOMER_TOTALS.start(snapshot, customer_activity(sales)).publish()


def upsert_customer_totals(batch: DataFrame, location: str) -> Snapshot:
    """Merge a batch of checkouts into the stored features, skipping those processed in any earlier batch."""
    snapshot = Snapshot.open(batch.sparkSession, location)
    sales = checkpoint(
        checkouts_to_sales(filter_new_checkouts(batch, snapshot, _LEDGER_TABLE))
    )
    if sales.isEmpty():
        return snapshot
    return CUSTOMER_TOTALS.add(
        snapshot,
        customer_activity(sales),
        append={_LEDGER_TABLE: sales.select("feed_id")},
    ).publish()
