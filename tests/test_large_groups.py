"""Tests for data skew handling, triggered by low thresholds and verified by brute force."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from airshed.functions.geo import EARTH_RADIUS_M, to_cartesian
from airshed.jobs import JOBS
from airshed.operators.clipping import sigma_clip
from airshed.operators.components import with_component
from airshed.operators.dedup import get_sorted_first_per_key
from airshed.operators.joins import join_dimension, sharded_join, split_by_group_size
from airshed.operators.pairing import pair_particulate_readings
from airshed.operators.polling import page_events
from airshed.operators.proximity import hops_from_sources, with_connected_component
from airshed.operators.quantiles import Quantile, compute_exact_quantiles
from airshed.operators.sequences import find_consecutive_runs, with_global_row_number
from airshed.operators.spatial import lowest_within, find_k_nearest
from airshed.plans.settings import POLL_CONFIG
from airshed.session import using_settings
from airshed.workspace import written
from tests.comparing import (
    assert_matches_reference,
    assert_rows_equal,
    get_query_plan,
    rows,
)
from tests.made_up import make_input_df, make_page, make_record


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def table(spark):
    return lambda values, schema: written(spark.createDataFrame(list(values), schema))


def get_largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def group_by_label(labeled_nodes) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labeled_nodes:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    table, as_if_large, how
):
    keys = [1] * 600 + [None] * 600 + list(range(20))
    facts = table(enumerate(keys), "id INT, key INT")
    dimension = table(
        ((key, str(key)) for key in range(1, 30, 2)), "key INT, name STRING"
    )
    result = join_dimension(facts, dimension, ["key"], ["id"], how, facts_per_salt=10)
    assert_rows_equal(result, rows(facts.join(dimension, "key", how)))
    assert get_largest_partition_share(result) < 0.5


def test_small_dimension_is_broadcast_without_shuffling_facts(table):
    facts = table([(1, 1)], "id INT, key INT")
    dimension = table([(1, "a")], "key INT, name STRING")
    plan = get_query_plan(join_dimension(facts, dimension, ["key"], ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(("asking", "offered"), [(30, 200), (200, 1), (1, 200)])
def test_sharded_join_matches_plain_join_and_distributes_hot_key(
    table, as_if_large, asking, offered
):
    probes = table(enumerate([1] * asking + [2, 3, None]), "probe INT, key INT")
    targets = table(enumerate([1] * offered + [2, 2, None]), "target INT, key INT")
    result = sharded_join(
        probes, targets, ["key"], targets_per_salt=4, probes_per_salt=4
    )
    assert_rows_equal(result, rows(probes.join(targets, "key")))
    assert get_largest_partition_share(result) < 0.5


def test_large_group_of_identical_rows_is_spread_across_partitions(spark, as_if_large):
    constant_df = spark.range(100_000).select(
        (F.col("id") > 2).alias("key"), F.lit(0.5).alias("value")
    )
    small_groups, large_groups = split_by_group_size(constant_df, ["key"], limit=3)
    assert (small_groups.count(), large_groups.count()) == (3, 99_997)
    assert get_largest_partition_share(large_groups) < 0.5


def test_hot_keys_are_deduplicated_before_range_partitioning(table, as_if_large):
    keys = [7] * 3000 + [None] * 3000 + list(range(200)) * 2
    random.Random(1).shuffle(keys)
    duplicates_df = table(enumerate(keys), "id INT, key INT")
    result = get_sorted_first_per_key(
        duplicates_df, ["key"], ["id"], rows_per_task=1000
    )
    assert result.collect() == [(keys.index(key), key) for key in [None, *range(200)]]
    assert get_largest_partition_share(result) < 0.5


def test_consecutive_runs_are_detected_within_and_across_time_slices(
    table, as_if_large
):
    rng, readings, expected = random.Random(1), [], []
    for key, gaps in [(1, [0, 60, 400]), (2, [900, 3600, 90_000]), (None, [0, 1800])]:
        second, value, series = -7200, 1, []
        for seq_no in range(400):
            second += rng.choice(gaps)
            value = rng.choice([value, value, value, 1, 2, None])
            series.append((key, second, seq_no, value))
        readings += series
        for value, run_readings in groupby(series, lambda reading: reading[3]):
            seconds = [reading[1] for reading in run_readings]
            expected.append((key, value, seconds[0], seconds[-1], len(seconds)))
    readings_df = table(
        readings, "key INT, second INT, number INT, value INT"
    ).withColumn("time", F.timestamp_seconds("second"))
    result = (
        find_consecutive_runs(readings_df, ["key"], ["time", "number"], ["value"])
        .orderBy(F.asc_nulls_last("key"), "first_ts", "turn")
        .select(
            "key",
            "value",
            F.unix_seconds("first_ts"),
            F.unix_seconds("last_ts"),
            "length",
        )
    )
    assert result.collect() == expected


def test_high_volume_sensor_pages_are_parsed_across_partitions(
    spark, table, as_if_large
):
    page_rows = (
        make_page(page_id, 7, [make_record("10:00", 1)]) for page_id in range(400)
    )
    pages = make_input_df(spark, "measurement_pages", page_rows)
    registry = table([(7, 70)], "sensor_id BIGINT, location_id BIGINT")
    assert get_largest_partition_share(page_events(pages, registry, POLL_CONFIG)) < 0.5


@pytest.mark.parametrize(
    "name",
    [
        "discover_all_scopes",
        "ingest_cycle",
        "lateness_what_if",
        "repair_default_coordinates",
        "reporting_gaps",
        "regional_pollution_events",
        "sensor_drift_trends",
        "stream_country_hourly",
        "stream_page_ingest",
    ],
)
def test_job_matches_reference_without_broadcast_joins(
    spark, awkward, as_if_large, name
):
    assert_matches_reference(JOBS[name](spark, awkward), name, awkward)


def test_global_row_numbers_are_consecutive_across_partitions(table, as_if_large):
    keys = random.Random(0).sample(range(-(10**6), 10**6), 500)
    numbered = with_global_row_number(table(zip(keys), "key INT"), "key", "number")
    assert rows(numbered, "number", "key") == list(enumerate(sorted(keys), start=1))
    assert get_largest_partition_share(numbered) < 0.5


@pytest.fixture
def series() -> dict[int, list[float]]:
    """Return long-tailed, discrete, constant, large-offset and small samples, keyed by group."""
    rng = random.Random(1)
    return {
        1: [rng.paretovariate(6) for _ in range(30_000)],
        2: [float(rng.randrange(-2, 3)) for _ in range(999)] + [500.0],
        3: [0.1] * 200,
        4: [9000 + rng.gauss(0, 0.01) for _ in range(500)],
        5: [3.0, -1.0],
        6: [7.0],
    }


def make_series_df(table, series):
    return table(
        ((k, v) for k, values in series.items() for v in values),
        "key INT, value DOUBLE",
    )


def test_quantiles_are_exact_for_any_group_size(table, series):
    quantiles = {f"p{percent}": Quantile(percent) for percent in (0, 50, 95, 100)}
    result = compute_exact_quantiles(
        make_series_df(table, series), ["key"], "value", quantiles, values_per_task=100
    )

    def get_nearest_rank_percentile(values: list[float], percent: int) -> float:
        return sorted(values)[max(math.ceil(len(values) * percent / 100), 1) - 1]

    assert rows(result) == [
        (
            key,
            *(
                get_nearest_rank_percentile(values, quantile.percent)
                for quantile in quantiles.values()
            ),
        )
        for key, values in series.items()
    ]


def test_sigma_clip_matches_reference_for_any_group_size(table, series):
    def compute_clipped_stats(values: list[float], iterations: int = 0) -> tuple:
        mean, stddev = fmean(values), pstdev(values)
        inliers = [value for value in values if abs(value - mean) - 3 * stddev <= 1e-9]
        return (
            (len(inliers), mean, stddev, iterations)
            if inliers == values
            else compute_clipped_stats(inliers, iterations + 1)
        )

    result = sigma_clip(
        make_series_df(table, series), ["key"], 3.0, values_per_task=100
    )
    assert_rows_equal(
        result,
        [
            (key, len(values), *compute_clipped_stats(values))
            for key, values in series.items()
        ],
    )


def test_connected_components_of_chain_star_and_isolated_nodes(table):
    nodes = [-(2**63), 2**63 - 1, *range(400)]
    edges = [
        *pairwise(nodes[:150]),
        *((200, n) for n in range(200, 350)),
        (360, 361),
        (361, 360),
    ]
    result = with_component(
        table(zip(nodes, nodes), "name BIGINT, node BIGINT"),
        table(edges, "a BIGINT, b BIGINT"),
        links_per_task=20,
    )
    assert group_by_label(rows(result)) == find_connected_components(nodes, edges)


def haversine_distance_m(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.fixture
def town() -> dict[int, tuple[float, float]]:
    """Return a cluster with a dense core on the antimeridian, plus a few points near a pole."""
    rng = random.Random(2)
    stddevs = [0.0005] * 150 + [0.012] * 250
    points = [
        (rng.gauss(-20, stddev), rng.gauss(360, stddev) % 360 - 180)
        for stddev in stddevs
    ]
    points += [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(20)]
    rng.shuffle(points)
    return dict(enumerate(points))


@pytest.fixture
def points(table, town):
    coords_df = table(
        ((point_id, *town[point_id]) for point_id in town),
        "id BIGINT, lat DOUBLE, lon DOUBLE",
    )
    return coords_df.select("id", to_cartesian().alias("position"))


def test_spatial_clusters_match_brute_force_components(points, town):
    edges = (
        pair
        for pair in combinations(town, 2)
        if haversine_distance_m(*map(town.get, pair)) <= 250
    )
    assert group_by_label(
        rows(with_connected_component(points, 250), "id", "component")
    ) == find_connected_components(town, edges)


def test_finds_k_nearest_targets_in_dense_and_sparse_regions(points, town):
    targets = points.filter("id < 100").withColumnRenamed("id", "target")
    expected = []
    for point_id, coords in town.items():
        by_distance = sorted(
            (haversine_distance_m(coords, town[target]), target)
            for target in range(100)
        )
        ranked = enumerate(by_distance[:3], start=1)
        expected += [
            (point_id, rank, target, distance)
            for rank, (distance, target) in ranked
            if distance <= 900
        ]
    assert_rows_equal(find_k_nearest(points, "id", targets, "target", 3, 900), expected)


def test_finds_lowest_label_outside_candidate_shortlist(points, town):
    targets = points.filter("id >= 200").withColumnRenamed("id", "label")
    result = lowest_within(points, targets, "label", 400, shortlist=2).join(
        points, "position"
    )
    labels_in_radius = {
        a: [
            b
            for b in town
            if b >= 200 and haversine_distance_m(town[a], town[b]) <= 400
        ]
        for a in town
    }
    assert rows(result, "id", "label") == [
        (a, min(labels)) for a, labels in labels_in_radius.items() if labels
    ]


@pytest.mark.parametrize("points_per_task", [150, 1000])
def test_distributed_and_single_task_hop_counts_match_bfs(
    points, town, points_per_task
):
    visited = frontier = {point_id: (0, point_id) for point_id in range(4)}
    while frontier:
        candidates = defaultdict(list)
        for parent_id, (hops, source) in frontier.items():
            for point_id in town.keys() - visited.keys():
                if haversine_distance_m(town[parent_id], town[point_id]) <= 600:
                    candidates[point_id].append((hops + 1, source))
        frontier = {point_id: min(paths) for point_id, paths in candidates.items()}
        visited = visited | frontier

    nodes = points.select(
        "position", F.when(F.col("id") < 4, F.col("id")).alias("source")
    )
    result = hops_from_sources(nodes, 600, points_per_task).join(points, "position")
    assert rows(result, "id", "hops", "source") == [
        (n, *visited[n]) for n in sorted(visited)
    ]


def test_hop_count_has_no_depth_limit_on_long_chain(spark):
    node_ids = spark.range(6_000)
    nodes = node_ids.select(
        to_cartesian(F.lit(0.0), F.col("id") / 40).alias("position"),
        F.when(F.col("id") == 0, F.col("id")).alias("source"),
    )
    assert rows(hops_from_sources(nodes, 3_000), "hops") == rows(node_ids)


def test_bfs_in_large_group_probes_only_points_near_frontier(spark, monkeypatch):
    def spy_lowest_within(probes, *args):
        probe_counts.append(probes.count())
        return lowest_within(probes, *args)

    probe_counts = []
    monkeypatch.setattr("airshed.operators.proximity.lowest_within", spy_lowest_within)
    cluster_id = F.ceil(F.col("id") / 100)
    nodes = spark.range(1_201).select(
        to_cartesian(F.col("id") % 100 / 1e5, cluster_id / 40).alias("position"),
        F.when(F.col("id") == 0, F.col("id")).alias("source"),
    )
    result = hops_from_sources(nodes, 3_000, points_per_task=800)
    assert rows(result.groupBy("hops").count()) == [
        (0, 1),
        *((n, 100) for n in range(1, 13)),
    ]
    assert len(probe_counts) >= 4 and max(probe_counts) <= 400


def test_bfs_traverses_fifty_hop_chain_into_large_cluster(spark):
    degrees_per_m = math.degrees(1 / EARTH_RADIUS_M)
    node_id = F.col("id")
    nodes = spark.range(60_000).select(
        F.when(node_id == 0, 0).cast("long").alias("source"),
        (F.least(node_id, F.lit(50)) * 2_500 * degrees_per_m).alias("lon"),
        (node_id / 60 * degrees_per_m).alias("lat"),
    )
    result = hops_from_sources(
        nodes.select(to_cartesian().alias("position"), "source"), 3_000
    )
    assert rows(result.groupBy("hops").count()) == [
        *((n, 1) for n in range(50)),
        (50, 59_950),
    ]


@pytest.mark.parametrize(
    "name", ["colocated_sites", "calibration_hops", "regional_pollution_events"]
)
def test_graph_job_matches_reference_with_distributed_iterations(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(with_component, "__defaults__", (10,))
    monkeypatch.setattr(hops_from_sources, "__defaults__", (10,))
    assert_matches_reference(JOBS[name](spark, awkward), name, awkward)


def test_pairs_in_high_volume_minute_are_spread_across_partitions(spark, as_if_large):
    readings = spark.range(8_200).select(
        F.lit(70).alias("location_id"),
        F.col("id").alias("sensor_id"),
        F.when(F.col("id") < 10, 1).otherwise(2).alias("parameter_id"),
        F.timestamp_millis("id").alias("event_ts"),
        F.lit(1.0).alias("value"),
    )
    pairs = pair_particulate_readings(readings, readings, timedelta(seconds=30))
    assert pairs.count() == 10 * 8_190 and get_largest_partition_share(pairs) < 0.5
