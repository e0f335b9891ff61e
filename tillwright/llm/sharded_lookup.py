"""Sum word or n-gram weights per document, using a lookup table that is too large to broadcast.

The table stays partitioned by feature and is joined with the documents. A bounded-size broadcast summary keeps most
rows out of the join. Each slot caches its most frequent feature, so that feature is never a hot join key, and holds a
Bloom filter that rules out most features missing from the table. Neither optimisation affects the sums.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwright.llm.batches import SLICE_BYTES, map_batches, slices
from tillwright.llm.corpus import KEY_COLUMNS
from tillwright.llm.tables import store
from tillwright.operators.joins import union_all

# At 24 bytes per slot, the summary never exceeds 24 MB. It has at most one slot for every two features.
MAX_SLOT_BITS = 20
SLOT_DTYPE = np.dtype(
    [("feature", np.int64), ("weight", np.float64), ("filter", np.int64)]
)

# A feature's lowest bits select its slot, and the six bits at each of these offsets select a Bloom filter bit.
FILTER_SHIFTS = (34, 42, 50)

TERMS_SCHEMA = "doc_key long, variant long, feature long, times long, n_tokens long, found long, subtotal double"

# Maps texts to their token counts (at least one each), a flat array of 64-bit features, and per-text offsets into it.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sum_weights(
    texts: DataFrame,
    weight_table: DataFrame,
    featurize: Featurizer,
    num_passes: int = 1,
) -> DataFrame:
    """Return ``n_tokens``, the matched feature count (``found``) and the weight sum (``total``) per key of ``texts``.

    ``weight_table`` must be materialized and have one row per ``feature``, with a ``weight`` and a ``frequency``. With
    multiple passes, each joins a subset of the texts and frees its shuffle files before the next begins.
    """
    summary = texts.sparkSession.sparkContext.broadcast(
        _build_lookup_summary(weight_table)
    )

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES // 4):
            yield from _terms(batch, summary.value, *featurize(batch["text"]))

    splits = (
        texts.filter(pmod(xxhash64(*KEY_COLUMNS), num_passes) == index).select(
            *KEY_COLUMNS, "text"
        )
        for index in range(num_passes)
    )
    return union_all(
        store(
            _join_and_sum_weights(
                map_batches(split, extract_terms, TERMS_SCHEMA), weight_table
            )
        )
        for split in splits
    )


def _join_and_sum_weights(terms: DataFrame, weight_table: DataFrame) -> DataFrame:
    """Look up unresolved features and sum per text. Duplicate rows repeat their terms, so divide by the copy count."""
    weighted_terms = terms.join(
        weight_table.select("feature", "weight"), "feature", "left"
    )
    sums = weighted_terms.groupBy(*KEY_COLUMNS).agg(
        count_if(col("n_tokens") > 0).alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(
            col("found") + when(col("weight").isNotNull(), col("times")).otherwise(0)
        ).alias("found"),
        F.sum(col("subtotal") + col("times") * coalesce("weight", lit(0.0))).alias(
            "total"
        ),
    )
    per_copy_exprs = (
        "n_tokens div copies AS n_tokens",
        "found div copies AS found",
        "total / copies AS total",
    )
    return sums.selectExpr(*KEY_COLUMNS, *per_copy_exprs)


def _build_lookup_summary(weight_table: DataFrame) -> np.ndarray:
    slots = np.zeros(
        1 << min(MAX_SLOT_BITS, max(1, weight_table.count().bit_length() - 2)),
        SLOT_DTYPE,
    )
    # Empty slots hold a sentinel feature that maps to a different slot, so they never match.
    slots["feature"] = np.arange(len(slots)) ^ 1
    bloom_bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(feature, {shift}) & 63))"
        for shift in FILTER_SHIFTS
    )
    occupied_slots = weight_table.groupBy(
        col("feature").bitwiseAND(len(slots) - 1).alias("slot")
    ).agg(
        F.max(struct("frequency", "feature", "weight")).alias("top"),
        bit_or(expr(bloom_bits_expr)).alias("filter"),
    )
    collected = store(
        occupied_slots.select("slot", "top.feature", "top.weight", "filter")
    ).toArrow()
    for name in SLOT_DTYPE.names:
        slots[name][collected["slot"].to_numpy()] = collected[name].to_numpy()
    return slots


def _terms(
    batch: pa.RecordBatch,
    summary: np.ndarray,
    token_counts: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """For each text, yield one row of cached-feature totals and one row per distinct feature that needs the join."""
    slots = summary.take(features & (len(summary) - 1))
    is_cached = slots["feature"] == features
    keys = {name: batch[name].to_numpy() for name in KEY_COLUMNS}
    # These rows need no lookup. Their feature is a dummy join key that spreads them evenly across partitions.
    yield _build_term_batch(
        **keys,
        feature=keys["doc_key"] + np.arange(len(batch)),
        n_tokens=token_counts,
        found=np.add.reduceat(is_cached, offsets[:-1], dtype=np.int64),
        subtotal=np.add.reduceat(slots["weight"] * is_cached, offsets[:-1]),
    )

    bloom_filters = np.ascontiguousarray(slots["filter"])
    may_exist = (
        reduce(
            np.bitwise_and,
            (bloom_filters >> (features >> shift & 63) for shift in FILTER_SHIFTS),
        )
        & 1
    )
    lookup_indices = np.flatnonzero(may_exist.astype(bool) & ~is_cached)
    lookups = pa.table(
        {
            "text": np.searchsorted(offsets, lookup_indices, side="right") - 1,
            "feature": features[lookup_indices],
        }
    )
    lookup_counts = lookups.group_by(["text", "feature"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    yield _build_term_batch(
        **{
            name: values[lookup_counts["text"].to_numpy()]
            for name, values in keys.items()
        },
        feature=lookup_counts["feature"].to_numpy(),
        times=lookup_counts["count_all"].to_numpy(),
    )


def _build_term_batch(**columns: np.ndarray) -> pa.RecordBatch:
    zeros = np.zeros(len(columns["feature"]), np.int64)
    defaults = dict.fromkeys(
        [*KEY_COLUMNS, "feature", "times", "n_tokens", "found"], zeros
    ) | {"subtotal": zeros.view(np.float64)}
    return pa.record_batch(defaults | columns)
