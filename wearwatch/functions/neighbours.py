"""Exact k-nearest-neighbour search in three dimensions, using equi-joins on progressively finer grids.

Each grid cell has a candidate count and a bounding box. For each probe, cells are sorted by farthest-corner
distance; the distance at which their running count reaches k is an upper bound for the k-th neighbour. Cells whose
minimum distance exceeds the bound are pruned, and the rest are subdivided until none is dense. No true neighbour
is ever pruned, and each probe joins only the few cells around its neighbours, regardless of point density.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    rint,
    sqrt,
    when,
    xxhash64,
)

from wearwatch.functions.skew import top_per_group
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.sizing import fits_broadcast, get_shuffle_partitions

AXES = ("x", "y", "z")

_SPLITS_PER_AXIS = 4
# Subdivide cells that hold more than this many candidates per requested neighbour.
_DENSE_CELL_THRESHOLD = 16


def find_nearest_neighbours(
    probes: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return up to ``count`` nearest candidates for each probe, with ``match_rank`` and ``distance``.

    Both DataFrames must have finite coordinates in ``AXES``. Their other columns must uniquely identify their rows
    and must not share names. The candidate ID columns break ties.
    """
    probe_id_cols = [name for name in probes.columns if name not in AXES]
    match_id_cols = [name for name in candidates.columns if name not in AXES]
    pairs = find_candidate_pairs(probes, candidates, count).select(
        *probe_id_cols, *match_id_cols, "distance"
    )
    ranked_df = top_per_group(
        pairs, probe_id_cols, ["distance", *match_id_cols], count, "match_rank"
    )
    return ranked_df.select(
        *probe_id_cols, col("match_rank").cast("long"), *match_id_cols, "distance"
    )


def find_candidate_pairs(
    probes: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return pairs with their ``distance``, guaranteed to include each probe's ``count`` nearest neighbours."""
    # Among candidates with identical coordinates, only the first ``count`` can appear in the result.
    match_id_cols = [name for name in candidates.columns if name not in AXES]
    points = top_per_group(candidates, AXES, match_id_cols, count).withColumnsRenamed(
        {axis: f"_{axis}" for axis in AXES}
    )
    points = materialize(points)
    num_points, extent = points.agg(F.count("*"), _extent()).first()
    # Root cells are at least as wide as the point cloud, so at most two per axis cover it.
    cell_size = _root_cell_size(extent or 1.0)
    root_cells = [
        cell for (cell,) in points.select(_cell(cell_size)).distinct().collect()
    ]
    probe_cols = [*(name for name in probes.columns if name not in AXES), *AXES]
    frontier = probes.withColumns(
        {"_cell": explode(lit(root_cells).cast("array<long>")), "_bound": lit(math.inf)}
    )
    extent = extent if num_points > _DENSE_CELL_THRESHOLD * count else None
    while extent is not None:
        child_size = min(cell_size, _root_cell_size(extent)) / _SPLITS_PER_AXIS
        frontier, cell_size = (
            materialize(
                _refine_frontier(
                    frontier,
                    _aggregate_cells(points, cell_size, child_size),
                    probe_cols,
                    count,
                )
            ),
            child_size,
        )
        extent = (
            frontier.filter(col("_size") > _DENSE_CELL_THRESHOLD * count)
            .agg(F.max("_extent"))
            .first()[0]
        )
    pairs = _join_cells(frontier, points.withColumn("_cell", _cell(cell_size)))
    return pairs.withColumn("distance", _euclidean_norm("{0} - _{0}")).filter(
        "distance <= _bound"
    )


def _root_cell_size(extent: float) -> float:
    return 2.0 ** math.ceil(math.log2(extent))


def _cell(cell_size: float) -> Column:
    """Return a point's grid cell ID. Cell sizes are powers of two, so the division is exact and cells nest."""
    scaled = [col(f"_{axis}") / cell_size for axis in AXES]
    return xxhash64(
        *(rint(value) - (rint(value) > value).cast("int") + 0.0 for value in scaled)
    )


def _aggregate_cells(
    points: DataFrame, cell_size: float, child_size: float
) -> DataFrame:
    """Return the point count and bounding box of each ``_child`` cell, along with its parent ``_cell``."""
    bbox_exprs = [
        expr(f"{agg_func}(_{axis}) AS _{agg_func}_{axis}")
        for axis in AXES
        for agg_func in ("min", "max")
    ]
    cells = points.groupBy(
        _cell(cell_size).alias("_cell"), _cell(child_size).alias("_child")
    )
    return materialize(
        cells.agg(F.count("*").alias("_size"), _extent().alias("_extent"), *bbox_exprs)
    )


def _refine_frontier(
    frontier: DataFrame, cells: DataFrame, probe_cols: list[str], count: int
) -> DataFrame:
    """Replace each probe's cells with the child cells that could contain one of its nearest neighbours."""
    distance_bounds = {
        "_near": _euclidean_norm("greatest(_min_{0} - {0}, {0} - _max_{0}, 0)"),
        "_far": _euclidean_norm("greatest({0} - _min_{0}, _max_{0} - {0})"),
    }
    # Repartition by probe before the join fans out, so the windows do not need to shuffle all the child cells.
    parents = frontier.select(*probe_cols, "_cell").repartition(
        get_shuffle_partitions(frontier.sparkSession), probe_cols[0]
    )
    children = _join_cells(parents, cells).withColumns(distance_bounds)
    probe_window = Window.partitionBy(*probe_cols).orderBy("_far")
    flagged_df = children.withColumn(
        "_enough", F.sum("_size").over(probe_window) >= count
    )
    unbounded_window = probe_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounded_df = flagged_df.withColumn(
        "_bound", F.min(when(col("_enough"), col("_far"))).over(unbounded_window)
    )
    return bounded_df.filter("_near <= _bound").selectExpr(
        *probe_cols, "_child AS _cell", "_size", "_extent", "_bound"
    )


def _join_cells(frontier: DataFrame, cell_df: DataFrame) -> DataFrame:
    """Join on ``_cell``, broadcasting if possible. Coarse cells are hot keys, but few enough to broadcast."""
    return frontier.join(
        broadcast(cell_df) if fits_broadcast(cell_df) else cell_df, "_cell"
    )


def _extent() -> Column:
    return greatest(*(F.max(f"_{axis}") - F.min(f"_{axis}") for axis in AXES))


def _euclidean_norm(component_sql: str) -> Column:
    """Return a vector's Euclidean norm, given an SQL template for its components with ``{0}`` for the axis."""
    return sqrt(
        expr(
            " + ".join(
                f"({component_sql}) * ({component_sql})".format(axis) for axis in AXES
            )
        )
    )
