"""Proximity graphs, in which points within a given radius of each other share an edge.

Dense areas have a quadratic number of edges, so these are never enumerated. As in grid-based DBSCAN
(Gan and Tao, 2015), the points in a cell whose diagonal is below the radius form a clique and are
collapsed into one node. Only the few cells around each node are checked for edges.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    min_box_distance_m,
    chord_distance_m,
    is_within_radius,
)
from airshed.operators.components import with_component
from airshed.operators.joins import join_dimension, sharded_join, split_by_group_size
from airshed.operators.spatial import (
    CLIQUE_CELL_SIDE_RATIO,
    aggregate_bounding_box,
    cube,
    get_grid_cell,
    lowest_within,
    explode_nearby_cells,
    is_box_within_radius,
)
from airshed.workspace import materialize, written

# Maximum number of points in a connected component that one task searches in memory (16 MB).
POINTS_PER_TASK = 500_000

_FRONTIER_CHUNK = 64
_UNREACHED = -1


def build_proximity_graph(
    points: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``node`` id, and the edges (``a``, ``b``) between nodes.

    Two nodes are connected if and only if a path with hops of at most ``radius_m`` connects their
    points. Points that differ in the ``on`` columns are never connected.
    """
    points = materialize(
        points.withColumn("_cube", cube(radius_m * CLIQUE_CELL_SIDE_RATIO))
    )
    nodes = materialize(
        points.groupBy(*on, "_cube")
        .agg(*aggregate_bounding_box(), F.min("position").alias("position"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    points_with_node = join_dimension(
        points,
        nodes.select(*on, "_cube", "node"),
        [*on, "_cube"],
        points.columns,
        "inner",
    ).drop("_cube")
    node_positions = points_with_node.select("node", "position").distinct()
    return points_with_node, _build_edges(
        node_positions, _find_candidate_neighbours(nodes, radius_m, on), radius_m
    )


def with_connected_component(points: DataFrame, radius_m: float) -> DataFrame:
    """Add ``component``, the id of each point's connected component in the proximity graph."""
    return with_component(*build_proximity_graph(points, radius_m))


def _find_candidate_neighbours(
    nodes: DataFrame, radius_m: float, on: Sequence[str]
) -> DataFrame:
    """For each node, collect the nodes whose bounding boxes are within the radius (at most 124)."""
    # A node's representative point is less than one radius from all of its other points.
    search_radius_m = 3 * radius_m
    neighbour = F.struct(F.col("node").alias("other"), "low", "high")
    indexed_nodes = nodes.select(
        *on, get_grid_cell(search_radius_m).alias("_cell"), neighbour.alias("near")
    )
    box_distance = min_box_distance_m(
        F.col("low"), F.col("high"), F.col("near.low"), F.col("near.high")
    )
    return (
        nodes.withColumn("_cell", explode_nearby_cells(search_radius_m))
        .join(indexed_nodes, [*on, "_cell"])
        .filter((F.col("node") != F.col("near.other")) & (box_distance <= radius_m))
        .groupBy("node")
        .agg(F.collect_list("near").alias("neighbours"))
    )


def _build_edges(spots: DataFrame, neighbours: DataFrame, radius_m: float) -> DataFrame:
    """Return the pairs of neighbouring nodes that have points within the radius of each other.

    Checking the point of each node closest to the other's box centre resolves nearly every pair.
    The rest need a pairwise comparison, limited to points within the radius of the other's box.
    """
    box_centre = F.struct(
        *(((F.col("low")[axis] + F.col("high")[axis]) / 2).alias(axis) for axis in AXES)
    )
    boundary_points = materialize(
        join_dimension(spots, neighbours, ["node"], ["position"], "inner")
        .select("node", "position", F.inline("neighbours"))
        .filter(is_box_within_radius(radius_m))
        .select(
            F.least("node", "other").alias("a"),
            F.greatest("node", "other").alias("b"),
            (F.col("node") < F.col("other")).alias("of_a"),
            "position",
            chord_distance_m("position", box_centre).alias("depth"),
        )
    )
    in_node_a = F.col("of_a")
    closest_points = [
        F.min(F.when(side, F.struct("depth", "position")))["position"]
        for side in (in_node_a, ~in_node_a)
    ]
    pairs = materialize(
        boundary_points.groupBy("a", "b").agg(
            is_within_radius(*closest_points, radius_m).alias("touch")
        )
    )
    edges, unresolved_pairs = (
        pairs.filter(F.col("touch") == confirmed).drop("touch")
        for confirmed in (True, False)
    )
    if unresolved_pairs.isEmpty():
        return edges

    candidates = join_dimension(
        boundary_points, unresolved_pairs, ["a", "b"], ["position"], "left_semi"
    )
    points_a = candidates.filter(in_node_a).select("a", "b", "position")
    points_b = candidates.filter(~in_node_a).select(
        "a", "b", F.col("position").alias("opposite")
    )
    matches = sharded_join(points_a, points_b, ["a", "b"]).filter(
        is_within_radius("position", "opposite", radius_m)
    )
    return edges.unionByName(matches.select("a", "b"))


def hops_from_sources(
    spots: DataFrame, radius_m: float, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Run a multi-source breadth-first search (BFS) with hops of at most ``radius_m``.

    In ``spots``, ``source`` is a numeric id for source points and null for the others, whose
    positions must be distinct. Returns the ``position`` of each reachable point, its minimum
    ``hops``, and the lowest ``source`` that reaches it in that many hops.

    Connected components are independent. Large ones advance one hop per iteration, joining only
    the cells around the frontier. The unvisited points are rewritten each time half of them have
    been visited. Once a component is known to be small, a single task finishes it.
    """
    is_visited = F.col("source").isNotNull()
    pending = with_connected_component(spots, radius_m)
    results, hops = [], 0
    while True:
        small, large = split_by_group_size(pending, ["component"], points_per_task)
        results.append(_run_bfs_per_group(small, radius_m, hops))
        if large is None or (frontier := written(large.filter(is_visited))).isEmpty():
            return reduce(DataFrame.unionByName, results)
        unvisited = written(large.filter(~is_visited).drop("source"))
        unvisited_count = unvisited.count()
        min_to_visit = min(unvisited_count // 2, unvisited_count - points_per_task)
        *expanded_levels, last_level = _expand_frontiers(
            frontier, unvisited, radius_m, min_to_visit
        )
        for level in (frontier, *expanded_levels):
            results.append(
                level.select("position", F.lit(hops).alias("hops"), "source")
            )
            hops += 1
        if expanded_levels:
            unvisited = unvisited.join(
                reduce(DataFrame.unionByName, expanded_levels), "position", "left_anti"
            )
        pending = unvisited.join(last_level, "position", "left")


def _expand_frontiers(
    frontier: DataFrame, unvisited: DataFrame, radius_m: float, min_to_visit: int
) -> list[DataFrame]:
    """Return successive BFS levels until ``min_to_visit`` points are visited or a level is empty.

    A neighbour of a level is either unvisited, in that level, or in the previous one. Only those
    two levels need to be excluded, so ``unvisited`` is never updated.
    """
    indexed_points = unvisited.select(
        "position", get_grid_cell(radius_m).alias("_cell")
    )
    levels = []
    while True:
        cells = written(
            frontier.select(explode_nearby_cells(radius_m).alias("_cell")).distinct()
        )
        candidates = join_dimension(
            indexed_points, cells, ["_cell"], ["position"], "left_semi"
        ).drop("_cell")
        for level in levels[-2:]:
            candidates = candidates.join(level, "position", "left_anti")
        frontier = written(
            lowest_within(written(candidates), frontier, "source", radius_m)
        )
        levels.append(frontier)
        frontier_size = frontier.count()
        min_to_visit -= frontier_size
        if not frontier_size or min_to_visit <= 0:
            return levels


def _run_bfs_per_group(
    points: DataFrame, radius_m: float, hop_offset: int
) -> DataFrame:
    max_chord_m = 2 * EARTH_RADIUS_M * np.sin(radius_m / (2 * EARTH_RADIUS_M))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, sources = batch["points"].flatten().flatten()
            coords = np.stack([axis.to_numpy() for axis in positions.flatten()])
            source_ids = np.array(sources.fill_null(0))
            hops = np.where(sources.is_valid(), 0, _UNREACHED).astype(np.int32)
            offsets = np.cumsum(batch["points"].value_lengths().to_numpy())[:-1]
            for component in zip(
                *(
                    np.split(array, offsets, axis=-1)
                    for array in (coords, source_ids, hops)
                )
            ):
                _run_local_bfs(*component, max_chord_m)
            result = pa.record_batch(
                {"position": positions, "hops": hops + hop_offset, "source": source_ids}
            )
            yield result.filter(hops != _UNREACHED)

    components = (
        points.repartition("component")
        .groupBy("component")
        .agg(F.collect_list(F.struct("position", "source")).alias("points"))
        .filter(F.array_max("points.source").isNotNull())
    )
    position_type = points.schema["position"].dataType.simpleString()
    return components.mapInArrow(
        search_batches, f"position {position_type}, hops INT, source BIGINT"
    )


def _run_local_bfs(
    coords: np.ndarray, source_ids: np.ndarray, hops: np.ndarray, max_chord_m: float
):
    """Fill ``source_ids`` and ``hops`` in place for one component, starting from points at hop 0.

    Points are indexed once into cells one hop wide, and each hop checks only the cells around the
    frontier. Each cell is compared with the frontier in chunks, lowest source id first, skipping
    points already visited. In dense areas the first chunk reaches nearly all of them.
    """
    cells = list(zip(*np.floor(coords / max_chord_m).astype(int).tolist()))

    def group_by_cell(points: Iterable[int]) -> dict[tuple, list[int]]:
        points_by_cell = defaultdict(list)
        for point in points:
            points_by_cell[cells[point]].append(point)
        return points_by_cell

    unvisited = group_by_cell(np.flatnonzero(hops == _UNREACHED).tolist())
    frontier = np.flatnonzero(hops == 0).tolist()
    depth = 0
    while frontier and unvisited:
        nearby_frontier = defaultdict(list)
        for centre, points in group_by_cell(frontier).items():
            for cell in unvisited.keys() & product(
                *(range(index - 1, index + 2) for index in centre)
            ):
                nearby_frontier[cell] += points
        frontier, depth = [], depth + 1
        for cell, points in nearby_frontier.items():
            pending, candidates = np.array(unvisited.pop(cell)), np.take(
                points, source_ids[points].argsort()
            )
            for start in range(0, len(candidates), _FRONTIER_CHUNK):
                chunk = candidates[start : start + _FRONTIER_CHUNK]
                squared_distances = sum(
                    np.subtract.outer(axis[pending], axis[chunk]) ** 2
                    for axis in coords
                )
                adjacency = squared_distances <= max_chord_m**2
                is_reached = adjacency.any(axis=1)
                parents = chunk[adjacency[is_reached].argmax(axis=1)]
                source_ids[pending[is_reached]], hops[pending[is_reached]] = (
                    source_ids[parents],
                    depth,
                )
                frontier += pending[is_reached].tolist()
                if not len(pending := pending[~is_reached]):
                    break
            else:
                unvisited[cell] = pending
