"""Near-duplicate detection: MinHash LSH candidates, pruned by Bayesian comparison and verified on the full texts.

Connected components can be found without every edge, so none of the three steps enumerates all pairs of a large group:

1. Collapse documents with identical shingle sets into one node.
2. Compare each node with the most central node of each of its buckets. This is linear and merges most groups.
3. In buckets that still span multiple components, compare all cross-component pairs in tiles of bounded size.

Candidate pairs are not materialized either. Similar nodes are packed into blocks of 64 slots, and each candidate row
holds a bitmask (``seats``) of the slots in one block that a node may match. Exact verification therefore shuffles a
text once per candidate block rather than once per pair.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwright.llm.batches import (
    SLICE_BYTES,
    map_batches,
    replace_columns,
    slices,
    unpack,
)
from tillwright.llm.components import connected_components, relabel
from tillwright.llm.corpus import (
    KEY_COLUMNS,
    Corpus,
    doc_id,
    flag_duplicate_keys,
    valid_utf8_text,
    text_or_empty,
    with_dedup_flags,
)
from tillwright.llm.minhash import HASH_DTYPE, MinHash
from tillwright.llm.tables import with_join_hint, store, store_with_row_ids
from tillwright.llm.tiles import compare_in_tiles
from tillwright.operators.ordering import add_running_total

# Approximate number of signatures on each side of a tile.
TILE_SIDE = 256

# A text occupies one block slot per SEAT_BYTES bytes, which bounds the byte size of a text tile.
BLOCK_SIZE = 64
SEAT_BYTES = 16_384

CANDIDATE_SCHEMA = "node long, block long, seats long"


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicate documents into connected components, ignoring ASCII case.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and
    ``kept``. A text without words has no shingles and matches nothing. Exactly one row per group is kept, even if
    that row is duplicated, and a row with a null id is kept only if the group has no non-null id. Rows with the same
    id but different texts are treated as different documents.
    """
    return _flag_duplicates(Corpus.of(documents), minhash).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    corpus = Corpus.of(documents)
    return (
        corpus.without(_flag_duplicates(corpus, minhash).filter("NOT is_keeper"))
        .once_each()
        .rows
    )


def _flag_duplicates(corpus: Corpus, minhash: MinHash) -> DataFrame:
    sketches = store_with_row_ids(_compute_sketches(corpus, minhash))
    representative = F.min(
        struct(*KEY_COLUMNS, col("row").alias("node"), "weight", "signature")
    ).alias("first")
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(representative)
        .select("fingerprint", "first.*")
    )
    components = _find_components(corpus, nodes, minhash)

    connected_nodes = nodes.select("node", "fingerprint", *KEY_COLUMNS).join(
        with_join_hint(components), "node"
    )
    canonical_keys = store(
        connected_nodes.groupBy("component").agg(
            F.min(struct(*KEY_COLUMNS)).alias("keeper")
        )
    )
    labelled_nodes = nodes.join(with_join_hint(components), "node", "left").join(
        with_join_hint(canonical_keys), "component", "left"
    )
    canonical_by_fingerprint = store(
        labelled_nodes.select(
            "fingerprint", coalesce("keeper", struct(*KEY_COLUMNS)).alias("keeper")
        )
    )

    rows = flag_duplicate_keys(sketches.drop("signature")).join(
        canonical_by_fingerprint, "fingerprint", "left"
    )
    return with_dedup_flags(
        rows, coalesce("keeper", struct(*KEY_COLUMNS))
    ).withColumnRenamed("keep_id", "component_id")


def _compute_sketches(corpus: Corpus, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES // 2):
            yield replace_columns(batch, "text", **minhash.sketch(batch["text"]))

    weight = least(
        floor(octet_length(text_or_empty()) / SEAT_BYTES) + 1, lit(BLOCK_SIZE)
    ).alias("weight")
    passthrough_schema = "doc_key long, variant long, doc_id long, weight long"
    schema = (
        f"{passthrough_schema}, n_shingles long, fingerprint binary, signature binary"
    )
    return map_batches(
        corpus.select(doc_id(), weight, valid_utf8_text()), sketch_batches, schema
    )


def _find_components(corpus: Corpus, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute and materialize the connected component of every node that has an edge."""
    texts = corpus.once_each().select(valid_utf8_text())
    signatures = nodes.select("node", "signature")
    members = _bucket_members(nodes, minhash)
    node_slots = _assign_block_slots(members, nodes)
    candidates = _find_centre_candidates(members, node_slots, signatures, minhash)
    centre_components = connected_components(
        _verify_candidates(candidates, node_slots, texts, minhash)
    )

    node_slots = store(relabel(node_slots, "component", centre_components))
    candidates = _find_tile_candidates(
        _build_signature_tiles(members, node_slots, signatures), minhash
    )
    tile_components = connected_components(
        _verify_candidates(candidates, node_slots, texts, minhash)
    )
    return store(
        relabel(centre_components, "component", tile_components).union(
            tile_components.join(with_join_hint(centre_components), "node", "left_anti")
        )
    )


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size`` for the members of every LSH bucket with more than one node."""
    band_bytes = minhash.band_rows * HASH_DTYPE.itemsize

    def hash_band(band: int) -> Column:
        """Hash the band's values to a bucket id. The id modulo the number of bands is the band index."""
        band_hash = xxhash64(substring("signature", band * band_bytes + 1, band_bytes))
        return (
            shiftrightunsigned(band_hash, minhash.bands.bit_length() + 1)
            * minhash.bands
            + band
        )

    node_buckets = nodes.select(
        "node", explode(array(*map(hash_band, range(minhash.bands)))).alias("bucket")
    )
    shared_buckets = store(
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return store(node_buckets.join(with_join_hint(shared_buckets), "bucket"))


def _assign_block_slots(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each member a ``block``, a slot bit within it (``seat``) and a singleton ``component``.

    Members with the same largest bucket get adjacent slots. ``reach`` is the total size of a member's buckets.
    """
    largest_bucket = F.max(struct("size", "bucket")).alias("home")
    node_stats = members.groupBy("node").agg(
        F.sum("size").alias("reach"), largest_bucket
    )
    weighted_nodes = store(
        node_stats.join(nodes.select("node", *KEY_COLUMNS, "weight"), "node")
    )
    with_offsets = add_running_total(
        weighted_nodes, ["home", "node"], "weight", "place"
    ).rows
    slot_exprs = (
        f"place div {BLOCK_SIZE} AS block",
        f"shiftleft(1L, int(place % {BLOCK_SIZE})) AS seat",
    )
    return store(
        with_offsets.selectExpr(
            "node", *KEY_COLUMNS, "weight", "reach", *slot_exprs, "node AS component"
        )
    )


def _find_centre_candidates(
    members: DataFrame, node_slots: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare each member with its bucket's centre: the node with the highest ``reach``, usually the original text."""

    def prune_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_signatures, centre_signatures = (
                _signature_matrix(batch[name], minhash)
                for name in ("signature", "central")
            )
            plausible_pairs = minhash.plausible(
                node_signatures,
                centre_signatures,
                np.arange(len(batch)).repeat(2).reshape(-1, 2),
            )
            yield batch.select(["node", "block", "seats"]).take(
                plausible_pairs[:, 0].copy()
            )

    member_slots = members.join(
        with_join_hint(node_slots.select("node", "reach", "block", "seat")), "node"
    )
    centre = F.max(
        struct(
            "reach", col("node").alias("centre"), "block", col("seat").alias("seats")
        )
    )
    centres = store(
        member_slots.groupBy("bucket")
        .agg(centre.alias("best"))
        .select("bucket", "best.*")
        .drop("reach")
    )
    pairs = (
        members.join(with_join_hint(centres), "bucket")
        .filter("node != centre")
        .drop("bucket", "size")
        .distinct()
    )
    with_signatures = pairs.join(signatures, "node").join(
        signatures.toDF("centre", "central"), "centre"
    )
    return map_batches(with_signatures, prune_candidates, CANDIDATE_SCHEMA)


def _build_signature_tiles(
    members: DataFrame, node_slots: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Build tiles that together cover every cross-component pair in each bucket.

    Every such pair includes a node outside the bucket's largest component (``outsider``), so only those nodes go on
    the probe side, while all nodes go on the build side (``host``). The cost of a very large component is therefore
    linear in its size for each tile of probe nodes.
    """
    labelled_members = members.join(
        with_join_hint(node_slots.select("node", "component", "block", "seat")), "node"
    )
    counts = labelled_members.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))
    probe_count = (F.sum("count") - largest["count"]).alias("outsiders")
    mixed_buckets = store(
        counts.groupBy("bucket")
        .agg(largest["component"].alias("main"), probe_count)
        .filter("outsiders > 0")
    )

    def assign_tiles(is_build: bool, size_col: str, other_size_col: str) -> Column:
        index = pmod(xxhash64("block"), ceil(col(size_col) / TILE_SIDE))
        other_indices = sequence(lit(0), ceil(col(other_size_col) / TILE_SIDE) - 1)
        tiles = transform(
            other_indices,
            lambda other: xxhash64(
                "bucket", *((index, other) if is_build else (other, index))
            ),
        )
        return transform(
            tiles, lambda tile: struct(tile.alias("tile"), lit(is_build).alias("host"))
        )

    is_probe = col("component") != col("main")
    build_side_tiles = assign_tiles(True, "size", "outsiders")
    all_tiles = when(
        is_probe, concat(build_side_tiles, assign_tiles(False, "outsiders", "size"))
    ).otherwise(build_side_tiles)
    with_signatures = (
        labelled_members.join(with_join_hint(mixed_buckets), "bucket")
        .join(signatures, "node")
        .withColumn("outsider", is_probe)
    )
    return with_signatures.select(
        "bucket",
        "node",
        "component",
        "outsider",
        "block",
        "seat",
        "signature",
        inline(all_tiles),
    )


def _find_tile_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare the signatures in each tile. A candidate pair is emitted only for its first shared band."""

    def prune_candidates(
        batch: pa.RecordBatch, pair_chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        names = ("bucket", "node", "component", "outsider", "block", "seat")
        bucket, node, component, outside_largest, block, slot_bit = (
            batch[name].to_numpy(zero_copy_only=False) for name in names
        )
        signatures = _signature_matrix(batch["signature"], minhash)
        band = bucket % minhash.bands
        for pairs in pair_chunks:
            probe_idx, build_idx = pairs.T
            should_compare = (component[probe_idx] != component[build_idx]) & (
                ~outside_largest[build_idx] | (node[probe_idx] < node[build_idx])
            )
            probe_idx, build_idx = minhash.plausible(
                signatures, signatures, pairs[should_compare]
            ).T
            is_first_band = (
                minhash.first_shared_band(signatures[probe_idx], signatures[build_idx])
                == band[probe_idx]
            )
            matches = pa.table(
                {
                    "node": node[probe_idx],
                    "block": block[build_idx],
                    "seats": slot_bit[build_idx],
                }
            ).filter(is_first_band)
            # Each pair appears once, so the slot bits are distinct and their sum equals a bitwise OR.
            candidates = matches.group_by(
                ["node", "block"], use_threads=False
            ).aggregate([("seats", "sum")])
            yield from candidates.rename_columns(matches.column_names).to_batches()

    return compare_in_tiles(tiles, prune_candidates, CANDIDATE_SCHEMA)


def _verify_candidates(
    candidates: DataFrame, node_slots: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the component edges (``a``, ``b``) that pass exact verification. Only candidate texts are fetched."""

    def verify_pairs(
        batch: pa.RecordBatch, pair_chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        component = batch["component"].to_numpy()
        slot_masks = batch["seats"].to_numpy()
        shingle_sets = minhash.shingle_sets(batch["text"])
        for pairs in pair_chunks:
            verified_pairs = minhash.linked(
                shingle_sets,
                pairs[slot_masks[pairs[:, 0]] & slot_masks[pairs[:, 1]] != 0],
            )
            yield pa.record_batch(
                list(np.unique(component[verified_pairs], axis=0).T.copy()),
                names=["a", "b"],
            )

    tiles = texts.join(
        with_join_hint(_build_text_tiles(candidates, node_slots)), KEY_COLUMNS
    ).drop(*KEY_COLUMNS)
    return compare_in_tiles(tiles, verify_pairs, "a long, b long")


def _build_text_tiles(candidates: DataFrame, node_slots: DataFrame) -> DataFrame:
    """Assign document keys to verification tiles.

    A tile's build side holds the members of one block that have candidates. Its probe side holds one split of the
    nodes that may match them.
    """
    merged = candidates.groupBy("node", "block").agg(bit_or("seats").alias("seats"))
    probe_nodes = store(
        merged.join(
            with_join_hint(
                node_slots.select("node", *KEY_COLUMNS, "component", "weight")
            ),
            "node",
        )
    )
    num_splits = ceil(F.sum("weight") / BLOCK_SIZE).alias("shares")
    blocks = with_join_hint(
        store(
            probe_nodes.groupBy("block").agg(
                bit_or("seats").alias("visited"), num_splits
            )
        )
    )
    probe_side = probe_nodes.join(blocks, "block").withColumn(
        "share", pmod(xxhash64("node"), "shares")
    )
    build_side = (
        node_slots.join(blocks, "block")
        .filter("visited & seat != 0")
        .withColumns(
            {
                "seats": col("seat"),
                "share": explode(sequence(lit(0), col("shares") - 1)),
            }
        )
    )
    columns = [
        *KEY_COLUMNS,
        "component",
        "seats",
        xxhash64("block", "share").alias("tile"),
    ]
    return store(
        probe_side.select(*columns, lit(False).alias("host")).union(
            build_side.select(*columns, lit(True))
        )
    )


def _signature_matrix(signatures: pa.Array, minhash: MinHash) -> np.ndarray:
    return unpack(signatures, HASH_DTYPE)[0].reshape(-1, minhash.hashes)
