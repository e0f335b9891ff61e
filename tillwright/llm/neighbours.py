"""Approximate nearest neighbour search by cosine similarity, using distributed multi-probe LSH.

Buckets are hash-partitioned into cells, each small enough for one task. A large bucket is split into slices across
cells, and a query probes all of them, so no candidate is dropped. Each cell merges a query's candidates from its
buckets and ranks them by exact cosine similarity. The per-cell results are then merged into a global top k.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillwright.llm.batches import map_batches
from tillwright.llm.stable_hashing import StableHash
from tillwright.llm.tables import (
    get_shuffle_partitions,
    with_join_hint,
    store,
    store_with_row_ids,
)
from tillwright.operators.ordering import get_top_rows_per_group

MEMBERS_PER_SLICE = 256
VALUES_PER_CELL = 4_000_000
ROW_BATCH_SIZE = 256

# Well above the floating-point difference between two ways of computing the same cosine.
ROUNDING_MARGIN = 1e-10

MATCH_SCHEMA = "query_id long, vec_id long, score double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    count: int,
    recall: float = 0.97,
    tables: int = 16,
    probes: int = 64,
    max_tuning_queries: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query in a table of ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in double precision. Ties
    go to the smaller id. Every row is indexed. The hash width is the smallest at which a sample of at most
    ``max_tuning_queries`` queries reaches ``recall``, measured against a brute-force search of all rows. A query with
    fewer than ``count`` results falls back to a blockwise brute-force search.

    Rows are ignored if their id or vector is null, or the vector is zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows that share an id count as one item with their highest score, and an item is
    never its own neighbour.
    """
    if min(count, tables, probes, max_tuning_queries) < 1:
        raise ValueError("count, tables, probes and fit_queries must be positive")
    vectors = store_with_row_ids(_filter_valid_embeddings(embeddings, is_query))
    num_rows, dimension = vectors.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    initial_hasher = StableHash.draw(
        dimension, tables, max(4, num_rows.bit_length() - 6), probes, seed
    )
    hasher = _tune_hash_width(
        initial_hasher, vectors, dimension, count, recall, max_tuning_queries
    )
    members = store(_drop_excess_duplicates(vectors, count))
    queries = vectors.filter("is_query")
    matches = store(_probe(members, queries, hasher, count))

    complete_ids = matches.filter(col("rank") == count).select("query_id")
    incomplete_queries = store(
        queries.join(complete_ids, col("vec_id") == col("query_id"), "left_anti")
    )
    if incomplete_queries.isEmpty():
        return matches
    single_bucket_hasher = StableHash.draw(
        dimension, tables=1, functions=0, probes=1, seed=seed
    )
    return matches.join(complete_ids, "query_id", "left_semi").union(
        _probe(members, incomplete_queries, single_bucket_hasher, count)
    )


def _probe(
    members: DataFrame, queries: DataFrame, hasher: StableHash, count: int
) -> DataFrame:
    """Index ``members`` and rank the candidates in the buckets that each query probes."""
    tables, _, dimension = hasher.directions.shape
    num_cells = max(
        get_shuffle_partitions(members.sparkSession),
        math.ceil(members.count() * tables * dimension / VALUES_PER_CELL),
    )
    vectors = _union_with_query_flag(members, queries.select(*members.columns))
    assignments = _visits(members, queries, hasher, dimension, num_cells).join(
        vectors, ["row", "is_query"]
    )
    partitioned = assignments.repartitionById(num_cells, "cell").sortWithinPartitions(
        "cell", "is_query"
    )
    return _rank_top_k(
        map_batches(
            partitioned,
            partial(_search_cells, dimension=dimension, count=count),
            MATCH_SCHEMA,
        ),
        count,
    )


class _CellIndex:
    """In-memory index of one cell's vectors, keyed by bucket."""

    def __init__(self, members: pa.RecordBatch, dimension: int):
        members = members.sort_by("vec_id")
        self._ids = members["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(members["vector"], dimension)
        self._units = _units(self._vectors)
        self._buckets = _rows_by_bucket(members)

    def search(self, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Return each query's top ``count`` items across the buckets that it probes in this cell.

        Each bucket is scored against all of its queries in one matrix multiplication. Only rows that could be in a
        query's top ``count``, allowing for rounding error, are passed to the exact ranking.
        """
        vectors = _to_scaled_matrix(queries["vector"], self._vectors.shape[1])
        unit_vectors = _units(vectors)
        thresholds = np.full(len(vectors), -np.inf)
        probed = [
            (self._buckets.get(bucket, ()), query_rows)
            for bucket, query_rows in _rows_by_bucket(queries).items()
        ]
        candidates = [set() for _ in vectors]
        for rows, query_rows in sorted(probed, key=lambda probe: -len(probe[0])):
            if not len(rows):
                break
            cosines = unit_vectors[query_rows] @ self._units[rows].T
            if len(rows) > count:
                thresholds[query_rows] = np.maximum(
                    thresholds[query_rows], self._bars(cosines, rows, count)
                )
            for query, row in zip(
                *np.nonzero(cosines >= thresholds[query_rows, None]), strict=True
            ):
                candidates[query_rows[query]].add(rows[row])
        searches = zip(
            queries["vec_id"].to_pylist(), vectors, map(list, candidates), strict=True
        )
        return _to_record_batch(
            [
                _top_k_for_query(*query, self._ids[rows], self._vectors[rows], count)
                for *query, rows in searches
            ]
        )

    def _bars(
        self, cosines: np.ndarray, rows: np.ndarray, count: int
    ) -> np.ndarray | float:
        """Return a cosine threshold per query that at least ``count`` items exceed, excluding the query itself."""
        first_indices = np.unique(self._ids[rows], return_index=True)[1]
        if len(first_indices) <= count:
            return -np.inf
        return (
            np.partition(cosines.take(first_indices, axis=1), -count - 1, axis=1)[
                :, -count - 1
            ]
            - ROUNDING_MARGIN
        )


def _rows_by_bucket(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    buckets = batch["buckets"].flatten().to_numpy()
    order = np.argsort(buckets, kind="stable")
    rows = np.arange(len(batch)).repeat(batch["buckets"].value_lengths())[order]
    unique_buckets, starts = np.unique(buckets[order], return_index=True)
    spans = pairwise([*starts.tolist(), len(rows)])
    return {
        bucket: rows[start:end]
        for bucket, (start, end) in zip(unique_buckets.tolist(), spans, strict=True)
    }


def _filter_valid_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    columns = (
        col("vec_id").cast("long"),
        col("embedding").cast(vector_type).alias("vector"),
        is_query.alias("is_query"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return embeddings.select(*columns).filter(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _tune_hash_width(
    hasher: StableHash,
    vectors: DataFrame,
    dimension: int,
    count: int,
    recall: float,
    max_queries: int,
) -> StableHash:
    """Find the exact neighbours of a query sample in one pass, then reduce the hash width as far as ``recall`` allows."""
    sample = (
        vectors.filter("is_query")
        .orderBy(xxhash64("vec_id", "vector"))
        .limit(max_queries)
        .toArrow()
    )
    query_ids, first_indices = np.unique(sample["vec_id"].to_numpy(), return_index=True)
    queries = _to_scaled_matrix(sample["vector"].combine_chunks(), dimension)[
        first_indices
    ]

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = batch["vec_id"].to_numpy(), _to_scaled_matrix(
                batch["vector"], dimension
            )
            yield _to_record_batch(
                [
                    _top_k_for_query(*query, ids, matrix, count)
                    for query in zip(query_ids, queries, strict=True)
                ]
            )

    ground_truth = store(
        _rank_top_k(map_batches(vectors, search_brute_force, MATCH_SCHEMA), count)
    )
    pairs = vectors.join(with_join_hint(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    true_matches = pairs.agg(F.min("vector").alias("vector")).toArrow()
    if not len(true_matches):
        return hasher
    neighbours = _to_scaled_matrix(true_matches["vector"].combine_chunks(), dimension)
    examples = queries, neighbours, np.searchsorted(query_ids, true_matches["query_id"])
    tuned = hasher.narrowed(*examples, recall)
    log.info(
        "slot width %.3g has recall %.3f on %d queries",
        tuned.width,
        tuned.recall(*examples),
        len(queries),
    )
    return tuned


def _visits(
    members: DataFrame,
    queries: DataFrame,
    hasher: StableHash,
    dimension: int,
    num_cells: int,
) -> DataFrame:
    """Assign member and query rows to cells, and collect each row's buckets per cell."""
    index = store(_assign_buckets(members, hasher.buckets, dimension))
    slice_counts = with_join_hint(
        store(
            index.groupBy("bucket").agg(
                ceil(F.count("*") / MEMBERS_PER_SLICE).alias("slices")
            )
        )
    )
    member_slices = index.join(slice_counts, "bucket").withColumn(
        "slice", pmod(xxhash64("row"), "slices")
    )
    query_buckets = _assign_buckets(queries, hasher.probe_sequences, dimension).join(
        slice_counts, "bucket"
    )
    combined = _union_with_query_flag(
        member_slices,
        query_buckets.withColumn("slice", explode(sequence(lit(0), col("slices") - 1))),
    )
    cell = pmod(xxhash64("bucket", "slice"), lit(num_cells)).cast("int").alias("cell")
    return combined.groupBy("row", "is_query", cell).agg(
        collect_set("bucket").alias("buckets")
    )


def _union_with_query_flag(members: DataFrame, queries: DataFrame) -> DataFrame:
    return members.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )


def _drop_excess_duplicates(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count + 1`` smallest ids per distinct vector. They win ties, so no other duplicate can be returned."""
    items = vectors.groupBy("vector", "vec_id").agg(F.min("row").alias("row"))
    return get_top_rows_per_group(items, ["vector"], [asc("vec_id")], count + 1).drop(
        "rank"
    )


def _assign_buckets(
    vectors: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray], dimension: int
) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                chunk = batch[start : start + ROW_BATCH_SIZE]
                buckets = bucket_fn(_to_scaled_matrix(chunk["vector"], dimension))
                rows = chunk["row"].to_numpy().repeat(buckets[0].size)
                yield pa.record_batch({"row": rows, "bucket": buckets.ravel()})

    return map_batches(vectors, hash_batches, "row long, bucket long")


def _search_cells(
    batches: Iterable[pa.RecordBatch], dimension: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Index each cell's members, then stream its queries through the index. Queries only reach cells with members."""
    cell_index = None
    groups = groupby(
        _split_by_cell_and_role(batches),
        lambda run: (run["cell"][0].as_py(), run["is_query"][0].as_py()),
    )
    for (_, is_query), runs in groups:
        if is_query:
            yield from (cell_index.search(run, count) for run in runs)
        else:
            cell_index = _CellIndex(pa.concat_batches(list(runs)), dimension)


def _split_by_cell_and_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever ``cell`` or ``is_query`` changes."""
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        boundaries = [
            *np.flatnonzero(np.diff(group_keys, prepend=-1)).tolist(),
            len(batch),
        ]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def _top_k_for_query(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> list[tuple]:
    """Return the top ``count`` items for one query. Rows are summed independently so that equal vectors tie exactly."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * np.sqrt(
        np.einsum("j,j->", query, query)
    )
    scores = np.einsum("ij,j->i", vectors, query) / norms
    top_scores = {}
    for row in np.lexsort((ids, -scores)):
        if ids[row] != query_id:
            top_scores.setdefault(ids[row], scores[row])
            if len(top_scores) == count:
                break
    return [(query_id, *item) for item in top_scores.items()]


def _to_record_batch(matches_per_query: list[list[tuple]]) -> pa.RecordBatch:
    row_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.RecordBatch.from_struct_array(
        pa.array([row for rows in matches_per_query for row in rows], row_type)
    )


def _rank_top_k(matches: DataFrame, count: int) -> DataFrame:
    merged = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = get_top_rows_per_group(
        merged, ["query_id"], [desc("score"), asc("vec_id")], count
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to prevent overflow without changing cosines."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
