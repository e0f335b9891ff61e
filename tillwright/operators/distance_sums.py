"""Sum each point's Euclidean distances to every segment without computing all pairwise distances.

This is a barycentric Lagrange tree code (Wang, Krasny and Tlupova, 2020). Points are sorted in Z-order and split into
nested blocks. A distant block is approximated by a fixed grid of weighted proxy points with a relative error of about
1e-12, comparable to the floating-point error of direct summation. Each point is compared directly only with its near
neighbours, and with a few proxy grids per level for the rest, so the cost is O(n log n).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tillwright.functions.numbers import sql_double
from tillwright.operators.joins import broadcast_if_small, union_all
from tillwright.operators.ordering import NumberedRows, number_rows
from tillwright.session import estimate_partition_count
from tillwright.sources.scratch import checkpoint

LEAF_POINTS = 256
FAN_OUT = 8
PROXIES_PER_AXIS = 14

# Maximum number of source blocks per cogroup, regardless of how many are near the target.
BLOCKS_PER_GROUP = 512
TARGETS_PER_TASK = 16

_SUMS_SCHEMA = "segment int, weight long, sums array<double>"


def compute_distance_sums(points: DataFrame, segment_count: int) -> DataFrame:
    """Return each point's ``segment``, ``weight`` and ``sums``, its weighted sum of distances to each segment.

    Points need ``x``, ``y``, ``weight`` and a ``segment`` below ``segment_count``. They are split into target batches,
    and each batch sums over a set of source blocks that together represent all points.
    """
    masses_sql = f"transform(sequence(0, {segment_count - 1}), index -> if(index = segment, double(weight), 0D)) AS masses"
    points = checkpoint(
        points.selectExpr(
            "double(x) AS x",
            "double(y) AS y",
            "int(segment)",
            "bigint(weight)",
            masses_sql,
        )
    )
    sorted_points = number_rows(points, _z_order(points), "slot", start=0)
    batch_size = LEAF_POINTS * FAN_OUT
    targets = sorted_points.rows.drop("masses").selectExpr(
        "*", f"slot div {batch_size} AS target"
    )
    num_partitions = estimate_partition_count(
        points.sparkSession, sorted_points.count, TARGETS_PER_TASK * batch_size
    )
    levels = _build_levels(sorted_points, num_partitions)

    group_keys = ["target", "level", "share"]
    interactions = _select_blocks(targets, levels).withColumn(
        "share", expr(f"block div {BLOCKS_PER_GROUP}")
    )
    blocks = union_all(
        level.rows.withColumn("level", lit(height))
        for height, level in enumerate(levels)
    )
    group_sources = interactions.join(blocks, ["level", "block"]).selectExpr(
        # Re-alias to avoid ambiguous column references: both sides of the cogroup derive from ``interactions``.
        *(f"{name} AS {name}" for name in (*group_keys, "x", "y", "masses"))
    )
    group_targets = interactions.select(*group_keys).distinct().join(targets, "target")

    def compute_partial_sums(batch: pa.Table, sources: pa.Table) -> pa.Table:
        return batch.select(["slot", "segment", "weight"]).append_column(
            "sums", _sum_distances(batch, sources)
        )

    totals = array(*(F.sum(col("sums")[index]) for index in range(segment_count)))
    return (
        group_targets.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            group_sources.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        )
        .applyInArrow(compute_partial_sums, f"slot long, {_SUMS_SCHEMA}")
        .groupBy("slot", "segment", "weight")
        .agg(totals.alias("sums"))
        .drop("slot")
    )


def _build_levels(
    sorted_points: NumberedRows, num_partitions: int
) -> list[NumberedRows]:
    """Build tree levels of masses by ``block``: points at the leaves, then proxies of the child blocks above them."""
    leaves = sorted_points.rows.selectExpr(
        f"slot div {LEAF_POINTS} AS block", "x", "y", "masses"
    )
    levels = [NumberedRows(leaves, math.ceil(sorted_points.count / LEAF_POINTS))]
    while levels[-1].count > FAN_OUT:
        parents = (
            levels[-1]
            .rows.withColumn("block", expr(f"block div {FAN_OUT}"))
            .repartition(num_partitions, "block")
        )
        proxies = parents.groupBy("block").applyInArrow(
            _compute_proxies, parents.schema.toNullable()
        )
        levels.append(
            NumberedRows(checkpoint(proxies), math.ceil(levels[-1].count / FAN_OUT))
        )
    return levels


def _select_blocks(targets: DataFrame, levels: list[NumberedRows]) -> DataFrame:
    """Return the interaction list per ``target``: ``level`` and ``block`` pairs that cover every point exactly once.

    The tree is traversed top-down. A block is accepted if it is a leaf or at least its own diameter away from the
    target; otherwise it is expanded into its children.
    """
    gap_template = "greatest(0D, target_box.min_{0} - block_box.max_{0}, block_box.min_{0} - target_box.max_{0})"
    diameter = (
        "hypot(block_box.max_x - block_box.min_x, block_box.max_y - block_box.min_y)"
    )
    is_well_separated = expr(
        f"hypot({gap_template.format('x')}, {gap_template.format('y')}) >= {diameter}"
    )
    children = expr(
        f"explode(sequence(block * {FAN_OUT}, block * {FAN_OUT} + {FAN_OUT - 1}))"
    )

    frontier = _bounding_boxes(targets, "target").selectExpr("*", "0L AS block")
    interactions = []
    for height, level in reversed(list(enumerate(levels))):
        boxes = broadcast_if_small(
            _bounding_boxes(level.rows, "block"), 5 * level.count
        )
        pairs = checkpoint(frontier.withColumn("block", children).join(boxes, "block"))
        frontier = pairs.filter(~is_well_separated).drop("block_box")
        interactions.append(
            (pairs.filter(is_well_separated) if height else pairs).selectExpr(
                "target", f"{height} AS level", "block"
            )
        )
    return union_all(interactions)


def _z_order(points: DataFrame) -> list:
    """Return locality-preserving Z-order sort keys: the bits of both coordinates, interleaved into two bigints."""
    min_x, min_y, max_range = points.selectExpr(
        "min(x)", "min(y)", "greatest(max(x) - min(x), max(y) - min(y))"
    ).first()
    scale = sql_double((2**52 - 1) / (max_range or 1.0))
    x, y = (
        f"bigint(({axis} - {sql_double(minimum)}) * {scale})"
        for axis, minimum in (("x", min_x), ("y", min_y))
    )

    def spread_bits(bits: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return f"bigint(conv(bin({bits}), 4, 10))"

    morton_words = (
        f"2 * {spread_bits(f'{x} {part}')} + {spread_bits(f'{y} {part}')}"
        for part in (f"div {2**26}", f"% {2**26}")
    )
    return [*map(expr, morton_words), "x", "y", "segment"]


def _bounding_boxes(rows: DataFrame, key: str) -> DataFrame:
    bounds_sql = "min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y"
    return rows.groupBy(key).agg(expr(f"struct({bounds_sql}) AS {key}_box"))


def _mass_matrix(sources: pa.Table) -> np.ndarray:
    return (
        sources["masses"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sources), -1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _sum_distances(targets: pa.Table, sources: pa.Table) -> pa.Array:
    """Compute mass-weighted distance sums, chunking the targets so the intermediate matrix fits in the CPU cache."""
    x = targets["x"].to_numpy()[:, None]
    y = targets["y"].to_numpy()[:, None]
    source_x = sources["x"].to_numpy()
    source_y = sources["y"].to_numpy()
    masses = _mass_matrix(sources)
    sums = np.empty((len(targets), masses.shape[1]))
    chunk_size = max(1, 2**15 // len(sources))
    for start in range(0, len(targets), chunk_size):
        chunk = slice(start, start + chunk_size)
        sums[chunk] = (
            np.sqrt((x[chunk] - source_x) ** 2 + (y[chunk] - source_y) ** 2) @ masses
        )
    return _to_list_array(sums)


def _compute_proxies(block: pa.Table) -> pa.Table:
    """Project a block's masses onto a Chebyshev grid. The grid includes the corners, preserving the bounding box."""
    (x, x_basis), (y, y_basis) = (
        _lagrange_basis(block[axis].to_numpy()) for axis in "xy"
    )
    masses = np.stack(
        [(x_basis.T * column) @ y_basis for column in _mass_matrix(block).T], axis=-1
    )
    return pa.table(
        {
            "block": np.full(len(x) * len(y), block["block"][0].as_py()),
            "x": x.repeat(len(y)),
            "y": np.tile(y, len(x)),
            "masses": _to_list_array(masses.reshape(len(x) * len(y), -1)),
        }
    )


def _lagrange_basis(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return interpolation nodes spanning the values, and the Lagrange basis evaluated at each value.

    If there are at most ``PROXIES_PER_AXIS`` distinct values, they are used as the nodes.
    """
    nodes = np.unique(values)
    if len(nodes) <= PROXIES_PER_AXIS:
        return nodes, (values[:, None] == nodes).astype(float)
    minimum, width = nodes[0], nodes[-1] - nodes[0]
    nodes = np.unique(
        minimum + width * (1 - np.cos(np.linspace(0, np.pi, PROXIES_PER_AXIS))) / 2
    )
    basis = np.ones((len(values), len(nodes)))
    for index, node in enumerate(nodes):
        is_other_node = np.arange(len(nodes)) != index
        basis[:, is_other_node] *= (values[:, None] - node) / (
            nodes[is_other_node] - node
        )
    return nodes, basis
