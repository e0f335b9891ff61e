"""Find the co-purchased pairs that can affect a top-k recommendation list, without materializing a row per pair.

A term is one buyer's contribution to one pair. Products are partitioned into buckets, and terms are packed many to a
row and shuffled to the bucket of the product that owns them. Each task therefore sees all pairs of a product,
aggregates them and emits only the top candidates. Levels are not shuffled with the terms: tight bounds are enough for
pruning, and the exact levels are joined onto the selected pairs afterwards.

Popular products own no terms, which limits skew by bounding a task's data for any one product. Scores are symmetric, so
their candidates come from reversing their partners' pairs. Only pairs of two popular products are aggregated across
tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwright.operators.correlation import PAIRS_PER_TASK, SCORE_SCALE, PurchaseMatrix
from tillwright.operators.joins import broadcast_if_small
from tillwright.operators.level_search import LevelBands, LevelIndex
from tillwright.session import estimate_partition_count

# A product with more buyers than this is popular.
POPULAR_BUYERS = 1024

# Target batch sizes: terms generated per customer group, and terms aggregated per product bucket.
TERMS_PER_GROUP = 1_000_000
TERMS_PER_BUCKET = 250_000

# Each product is encoded as one integer for the shuffle: its slot in the high bits and these flags in the low bits.
_POPULAR, _IN_BULK, _FLAG_BITS = 1, 2, 2

_PACKED_SCHEMA = (
    "bucket long, owners binary, sizes binary, partners binary, terms binary"
)
_CANDIDATES_SCHEMA = "slot long, other_slot long, shared double"


def find_top_pair_candidates(
    matrix: PurchaseMatrix, index: LevelIndex, count: int
) -> DataFrame:
    """Return candidate (``product_id``, ``other_id``) pairs with their summed terms as ``shared``, and ``from_levels``.

    A partner is pruned only if ``count`` others exceed both its full score and its level-only score. Pairs of two
    ``in_bulk`` products are always kept, as their score is incomplete. Every basket must fit in a single chunk.
    """
    products = index.products.withColumn("popular", col("buyers") > POPULAR_BUYERS)
    spark = products.sparkSession
    num_slots = index.count
    bands = index.bands
    workload = max(2 * matrix.pair_count, num_slots)
    num_partitions = estimate_partition_count(spark, workload, PAIRS_PER_TASK)
    num_groups, num_buckets = (
        estimate_partition_count(spark, workload, size)
        for size in (TERMS_PER_GROUP, TERMS_PER_BUCKET)
    )

    def pack_group(baskets: pa.Table) -> pa.Table:
        return _pack_terms(baskets, num_slots, num_buckets)

    def select_candidates(packed: pa.Table) -> pa.Table:
        return _select_bucket_candidates(packed, num_slots, num_buckets, bands, count)

    code_expr = f"shiftleft(slot, {_FLAG_BITS}) + if(popular, {_POPULAR}, 0) + if(in_bulk, {_IN_BULK}, 0) AS code"
    encoded_products = broadcast_if_small(
        products.selectExpr("*", code_expr), 4 * num_slots
    )
    candidates = (
        matrix.entries(encoded_products, "code")
        .selectExpr(
            f"int(pmod(xxhash64(customer_id), {num_groups})) AS group",
            "customer_id",
            "code",
            "weight",
        )
        .repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PACKED_SCHEMA)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(select_candidates, _CANDIDATES_SCHEMA)
    )
    lookup = broadcast_if_small(
        products.select("slot", "product_id", "level"), 6 * num_slots
    )
    joined = candidates.join(lookup, "slot").join(
        lookup.toDF("other_slot", "other_id", "other_level"), "other_slot"
    )
    top_pairs = joined.selectExpr(
        "product_id", "other_id", "shared", "-level * other_level AS from_levels"
    )
    return top_pairs.union(_popular_product_pairs(matrix, products))


def _popular_product_pairs(matrix: PurchaseMatrix, products: DataFrame) -> DataFrame:
    """Return every co-purchased pair of two popular products, in both directions."""
    popular = products.filter("popular")
    entries = matrix.entries(broadcast_if_small(popular, 4 * popular.count()))
    pairs = matrix.pairs(entries).groupBy("product_id", "other_id")
    pair_totals = pairs.agg(
        F.sum("shared").alias("shared"), F.max("from_levels").alias("from_levels")
    )
    return pair_totals.selectExpr(
        "stack(2, product_id, other_id, other_id, product_id)", "shared", "from_levels"
    )


def _pack_terms(baskets: pa.Table, num_slots: int, num_buckets: int) -> pa.Table:
    """Pack the pair terms of complete baskets into one row per bucket. ``sizes`` counts each owner's partners."""
    buyer_idx = (
        baskets["customer_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    order = buyer_idx.argsort()
    codes = baskets["code"].to_numpy()[order]
    weights = baskets["weight"].to_numpy()[order]
    basket_sizes = np.bincount(buyer_idx)
    basket_starts, partner_counts = (
        values.repeat(basket_sizes)
        for values in (basket_sizes.cumsum() - basket_sizes, basket_sizes - 1)
    )

    bucket_ids = (codes >> _FLAG_BITS) % num_buckets
    owner_idx = np.flatnonzero((codes & _POPULAR == 0) & (partner_counts > 0))
    owner_idx = owner_idx[bucket_ids[owner_idx].argsort()]
    sizes = partner_counts[owner_idx]
    offsets = np.append(0, sizes.cumsum())
    partner_idx = np.arange(offsets[-1]) + (
        basket_starts[owner_idx] - offsets[:-1]
    ).repeat(sizes)
    partner_idx += partner_idx >= owner_idx.repeat(sizes)

    bucket_starts = _run_starts(bucket_ids[owner_idx])
    boundaries = np.append(bucket_starts, len(owner_idx))
    codes = codes.astype(_code_dtype(num_slots))
    packed = {
        "bucket": bucket_ids[owner_idx[bucket_starts]],
        "owners": _pack_values(codes[owner_idx], boundaries),
        "sizes": _pack_values(sizes.astype(np.int32), boundaries),
        "partners": _pack_values(codes[partner_idx], offsets[boundaries]),
        "terms": _pack_values(
            weights[owner_idx].repeat(sizes) * weights[partner_idx], offsets[boundaries]
        ),
    }
    return pa.table(packed)


def _select_bucket_candidates(
    packed: pa.Table, num_slots: int, num_buckets: int, bands: LevelBands, count: int
) -> pa.Table:
    """Sum a bucket's terms by pair and keep its top-k candidates for each owner and each popular partner."""
    owners, partners = (
        _unpack_values(packed[name], _code_dtype(num_slots)).astype(np.int64)
        for name in ("owners", "partners")
    )
    owners = owners.repeat(_unpack_values(packed["sizes"], np.int32))
    pair_keys = (partners >> _FLAG_BITS) * num_slots + (owners >> _FLAG_BITS)
    order = pair_keys.argsort()
    pair_starts = _run_starts(pair_keys[order])
    shared = np.add.reduceat(
        _unpack_values(packed["terms"], np.float64)[order], pair_starts
    )
    pair_owners = owners[order[pair_starts]]
    pair_partners = partners[order[pair_starts]]
    is_complete = pair_owners & pair_partners & _IN_BULK == 0
    reverse_idx = np.flatnonzero(pair_partners & _POPULAR)
    pair_owners = pair_owners >> _FLAG_BITS
    pair_partners = pair_partners >> _FLAG_BITS

    local_owner_idx = pair_owners // num_buckets
    owner_bands = bands.holding(
        np.arange(packed["bucket"][0].as_py(), num_slots, num_buckets)
    )[local_owner_idx]
    low, high = bands.from_levels(owner_bands, bands.holding(pair_partners))
    lower_bounds = shared + low
    upper_bounds = shared.clip(0) + high
    top_idx = np.flatnonzero(
        _top_k_candidate_mask(
            local_owner_idx, lower_bounds, upper_bounds, is_complete, count
        )
    )
    _, popular_idx = np.unique(pair_partners[reverse_idx], return_inverse=True)
    top_reverse_idx = reverse_idx[
        _top_k_candidate_mask(
            popular_idx,
            lower_bounds[reverse_idx],
            upper_bounds[reverse_idx],
            is_complete[reverse_idx],
            count,
        )
    ]
    candidates = {
        "slot": np.append(pair_owners[top_idx], pair_partners[top_reverse_idx]),
        "other_slot": np.append(pair_partners[top_idx], pair_owners[top_reverse_idx]),
        "shared": np.append(shared[top_idx], shared[top_reverse_idx]),
    }
    return pa.table(candidates)


def _top_k_candidate_mask(
    product_idx: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    is_complete: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return a mask of the pairs that are incomplete or could rank in their product's top ``count``.

    A pair could rank if fewer than ``count`` complete pairs of its product have a lower bound above its upper bound.
    Product indices are zero-based. If a product has too few complete pairs, its cutoff lies past all of its sort keys.
    """
    key_span = 2 * SCORE_SCALE + 1
    key_offsets = product_idx * key_span + SCORE_SCALE

    def to_sort_key(score: np.ndarray) -> np.ndarray:
        return key_offsets - np.rint(score.clip(-1, 1) * SCORE_SCALE).astype(np.int64)

    sorted_keys = np.append(
        np.sort(to_sort_key(lower_bounds)[is_complete]), np.iinfo(np.int64).max
    )
    product_starts = sorted_keys.searchsorted(
        np.arange(product_idx.max(initial=0) + 1) * key_span
    )
    cutoffs = sorted_keys.take(product_starts + count - 1, mode="clip")
    return ~is_complete | (to_sort_key(upper_bounds) <= cutoffs[product_idx])


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)


def _code_dtype(num_slots: int) -> np.dtype:
    return np.min_scalar_type(num_slots << _FLAG_BITS)


def _pack_values(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Pack the values into a binary array, with one element per slice between consecutive boundaries."""
    offsets = pa.array(boundaries * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _unpack_values(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
