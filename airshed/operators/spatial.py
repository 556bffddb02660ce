"""Spatial joins and neighbour searches. Both sides need a ``position``; see ``functions.geo``.

Space is divided into cubic grid cells, and points are matched only through equi-joins on cells.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.geo import (
    AXES,
    min_box_distance_m,
    great_circle_distance_m,
    is_within_radius,
)
from airshed.operators.joins import TARGETS_PER_SALT, join_dimension, sharded_join
from airshed.workspace import materialize, written

# Ratio of cell side to radius that keeps the cell's diagonal just below the radius.
CLIQUE_CELL_SIDE_RATIO = 0.57

_MIN_SEARCH_RADIUS_M = 1.0
_RADIUS_GROWTH_FACTOR = 3.0


def cube(side_m: Column | float) -> Column:
    """Return the cell of side ``side_m`` containing ``position``, as a struct of three indices."""
    return F.struct(
        *(F.floor(F.col("position")[axis] / side_m).alias(axis) for axis in AXES)
    )


def get_grid_cell(radius_m: Column | float) -> Column:
    """Return the hash of the grid cell containing ``position``. Cells are two radii wide."""
    return F.xxhash64(
        *(F.floor(F.col("position")[axis] / (radius_m * 2)) for axis in AXES)
    )


def _get_block_corner(radius_m: Column | float) -> list[Column]:
    return [F.floor(F.col("position")[axis] / (radius_m * 2) - 0.5) for axis in AXES]


def explode_nearby_cells(radius_m: Column | float) -> Column:
    """Generate a row for each of the eight cells that can contain a point within the radius."""
    cells = product(*((index, index + 1) for index in _get_block_corner(radius_m)))
    return F.explode(F.array(*(F.xxhash64(*cell) for cell in cells)))


def aggregate_bounding_box() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        F.struct(
            *(agg_func(F.col("position")[axis]).alias(axis) for axis in AXES)
        ).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def is_box_within_radius(radius_m: float) -> Column:
    """Check whether the bounding box (``low``, ``high``) is within the radius of ``position``."""
    point = F.col("position")
    return min_box_distance_m(point, point, F.col("low"), F.col("high")) <= radius_m


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: Column | float,
    on: Sequence[str] = (),
    targets_per_salt: int = TARGETS_PER_SALT,
) -> DataFrame:
    """Join each probe to every target within the radius that matches on the ``on`` columns.

    Adds the target as the struct ``near``, along with ``distance_m``. The radius may be an
    expression of the ``on`` columns. Skewed cells are salted across multiple tasks.
    """
    indexed_targets = targets.select(
        *on,
        get_grid_cell(radius_m).alias("_cell"),
        F.struct(*targets.columns).alias("near"),
    )
    probe_cells = probes.withColumn("_cell", explode_nearby_cells(radius_m))
    return (
        sharded_join(probe_cells, indexed_targets, [*on, "_cell"], targets_per_salt)
        .filter(is_within_radius("position", "near.position", radius_m))
        .withColumn("distance_m", great_circle_distance_m("position", "near.position"))
        .select(*probes.columns, "near", "distance_m")
    )


def with_area_totals(
    points: DataFrame, radius_m: float, on: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add sums over each point's area, including the point itself; null if it has no position.

    The area is the surrounding block of cells: it covers the radius and extends at most three radii
    along any axis. Cells are pre-aggregated to avoid a pairwise join of points.
    """
    sums = [F.sum(name).alias(name) for name in totals]
    corners = product(
        *((F.col("_cube")[axis] - 1, F.col("_cube")[axis]) for axis in AXES)
    )
    block_totals = (
        points.filter(F.col("position").isNotNull())
        .withColumns(dict(totals))
        .groupBy(*on, cube(radius_m * 2).alias("_cube"))
        .agg(*sums)
        .withColumn(
            "_block", F.explode(F.array(*(F.xxhash64(*corner) for corner in corners)))
        )
        .groupBy(*on, "_block")
        .agg(*sums)
    )
    points_with_block = points.withColumn(
        "_block", F.xxhash64(*_get_block_corner(radius_m))
    )
    return join_dimension(
        points_with_block, block_totals, [*on, "_block"], points.columns
    ).drop("_block")


def find_k_nearest(
    probes: DataFrame,
    probe_id: str,
    targets: DataFrame,
    target_id: str,
    k: int,
    radius_m: float,
) -> DataFrame:
    """Return each probe's ``k`` nearest target ids within the radius, with rank and ``distance_m``.

    Ties at millimetre precision are broken by ascending id. The search radius adapts per probe: if
    its cell contains ``k`` targets, nothing beyond the cell's diagonal can be in the top ``k``.
    Probes therefore have about as few candidates in dense areas as in sparse ones.
    """
    radii = [float(radius_m)]
    while radii[-1] / _RADIUS_GROWTH_FACTOR >= _MIN_SEARCH_RADIUS_M:
        radii.append(radii[-1] / _RADIUS_GROWTH_FACTOR)

    def assign_cell_per_radius(points: DataFrame) -> DataFrame:
        exploded = points.withColumn("_radius", F.explode(F.lit(radii)))
        return exploded.withColumn(
            "_cube", cube(F.col("_radius") * CLIQUE_CELL_SIDE_RATIO)
        )

    # Among targets at the same position, only the k lowest ids can be in the top k.
    row_number = F.row_number().over(Window.partitionBy("position").orderBy(target_id))
    targets = materialize(
        targets.select(target_id, "position", row_number.alias("_turn"))
        .filter(F.col("_turn") <= k)
        .drop("_turn")
    )
    dense_cells = (
        assign_cell_per_radius(targets)
        .groupBy("_radius", "_cube")
        .count()
        .filter(F.col("count") >= k)
    )
    search_radius = F.when(F.col("count").isNotNull(), F.col("_radius")).otherwise(
        radii[0]
    )
    probes_with_radius = materialize(
        join_dimension(
            assign_cell_per_radius(probes),
            dense_cells,
            ["_radius", "_cube"],
            [probe_id],
        )
        .groupBy(probe_id, "position")
        .agg(F.min(search_radius).alias("_radius"))
    )

    distance_window = Window.partitionBy(probe_id).orderBy(
        F.round("distance_m", 3), target_id
    )
    candidates = targets.withColumn("_radius", F.explode(F.lit(radii)))
    return (
        join_within_radius(
            probes_with_radius, candidates, F.col("_radius"), ["_radius"]
        )
        .select(probe_id, f"near.{target_id}", "distance_m")
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= k)
        .select(probe_id, "rank", target_id, "distance_m")
    )


def lowest_within(
    probes: DataFrame,
    targets: DataFrame,
    label_col: str,
    radius_m: float,
    shortlist: int = 32,
) -> DataFrame:
    """Return the minimum ``label_col`` of the targets within the radius of each probe ``position``.

    Unmatched probes are omitted. Each probe is first compared with the ``shortlist`` lowest labels
    per cell. The rest of a cell is scanned only if it is within the radius and may hold a lower
    label than the best match so far, which is rare in dense areas.
    """
    indexed_targets = targets.select(
        get_grid_cell(radius_m).alias("_cell"), "position", label_col
    )
    row_number = F.row_number().over(
        Window.partitionBy("_cell").orderBy(label_col, F.xxhash64("position"))
    )
    shortlisted = written(
        indexed_targets.withColumn("_turn", row_number).filter(
            F.col("_turn") <= shortlist
        )
    )

    def find_min_label(probe_cells: DataFrame, cell_targets: DataFrame) -> DataFrame:
        candidates = cell_targets.select(
            "_cell", F.col("position").alias("_target"), label_col
        )
        return (
            sharded_join(probe_cells.select("position", "_cell"), candidates, ["_cell"])
            .filter(is_within_radius("position", "_target", radius_m))
            .groupBy("position")
            .agg(F.min(label_col).alias(label_col))
        )

    points = probes.select("position")
    initial_matches = written(
        find_min_label(
            points.withColumn("_cell", explode_nearby_cells(radius_m)), shortlisted
        )
    )

    cutoffs = shortlisted.filter(F.col("_turn") == shortlist).select(
        "_cell", F.col(label_col).alias("_cut")
    )
    full_cells = (
        indexed_targets.groupBy("_cell")
        .agg(*aggregate_bounding_box())
        .join(cutoffs, "_cell")
    )
    probe_cells = points.join(initial_matches, "position", "left").withColumn(
        "_cell", explode_nearby_cells(radius_m)
    )
    unresolved = join_dimension(
        probe_cells, full_cells, ["_cell"], ["position"], "inner"
    ).filter(
        is_box_within_radius(radius_m)
        & (F.col(label_col).isNull() | (F.col("_cut") < F.col(label_col)))
    )
    all_matches = initial_matches.unionByName(
        find_min_label(materialize(unresolved), indexed_targets)
    )
    return all_matches.groupBy("position").agg(F.min(label_col).alias(label_col))
