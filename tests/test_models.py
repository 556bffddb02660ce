"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.functions.quantities import POLLUTANTS
from airshed.functions.times import to_timestamp_literal
from airshed.plans.loading import load_locations, load_readings
from airshed.plans.models import mixtures, patterns, regressions
from airshed.plans.settings import TRAINING_CUTOFF
from airshed.sources.inputs import read_input
from tests.comparing import (
    assert_rows_equal,
    connect_duckdb,
    query_reference_result,
    rows,
)
from tests.made_up import (
    make_archive_rows,
    parse_ts,
    make_event,
    write_input_tables,
    make_location,
)

HOUR = timedelta(hours=1)
HOLDOUT_QUERY = "SELECT * FROM result WHERE hour_start >= '2025-03-08'"


@pytest.fixture
def week(samples) -> str:
    return f"{samples}/sf0.1"


def perturb_readings(readings_df, condition, since=TRAINING_CUTOFF):
    """Halve the in-range values of readings that match ``condition`` at or after ``since``."""
    value = F.col("value")
    should_perturb = (
        condition
        & (F.col("event_ts") >= to_timestamp_literal(since))
        & value.between(0, 1000)
    )
    return readings_df.withColumn(
        "value", F.when(should_perturb, value / 2).otherwise(value)
    )


def assert_valid_levels(df, column: str) -> None:
    values = [value for (value,) in rows(df, column)]
    assert values and all(0 <= value < math.inf for value in values)


def test_calibration_reduces_error_against_colocated_monitors(spark, week):
    nearest_monitor_query = """
        SELECT a, arg_min(b, distance_m) FROM result
        WHERE NOT a_is_monitor AND b_is_monitor AND distance_m <= 100 GROUP BY a
    """
    nearest_monitor = dict(
        query_reference_result(week, "location_distances", nearest_monitor_query)
    )
    hourly_means = {
        (location_id, hour): mean
        for location_id, hour, mean in query_reference_result(week, "hourly_pm25")
    }
    errors = [
        (abs(raw - reference), abs(calibrated - reference))
        for location_id, hour, raw, calibrated in rows(
            regressions.calibrate_low_cost_sensors(spark, week)
        )
        if (reference := hourly_means.get((nearest_monitor.get(location_id), hour)))
        is not None
    ]
    raw_mae, calibrated_mae = np.mean(errors, axis=0)
    assert calibrated_mae <= 0.85 * raw_mae


def test_calibration_ignores_monitor_readings_after_cutoff(spark, awkward):
    readings_df = load_readings(spark, awkward)
    locations_df = load_locations(spark, awkward)
    is_monitor = dict(rows(locations_df, "location_id", "is_monitor"))
    perturbed_df = perturb_readings(
        readings_df,
        F.col("location_id").isin([loc for loc in is_monitor if is_monitor[loc]]),
    )
    result_df = regressions.calibrated(readings_df, locations_df, TRAINING_CUTOFF)

    holdout_rows = query_reference_result(awkward, "hourly_pm25", HOLDOUT_QUERY)
    assert_rows_equal(
        result_df.drop("calibrated_pm25"),
        [row for row in holdout_rows if is_monitor.get(row[0]) is False],
    )
    assert_valid_levels(result_df, "calibrated_pm25")
    assert_rows_equal(
        regressions.calibrated(perturbed_df, locations_df, TRAINING_CUTOFF),
        rows(result_df),
    )


def test_forecast_beats_persistence_baseline(spark, week):
    forecasts = rows(regressions.forecast_next_hour(spark, week))
    hourly_means = {
        (location_id, hour): mean for location_id, hour, mean, _ in forecasts
    }
    squared_errors = [
        ((mean - observed) ** 2, (forecast - observed) ** 2)
        for location_id, hour, mean, forecast in forecasts
        if (observed := hourly_means.get((location_id, hour + HOUR))) is not None
    ]
    baseline_mse, forecast_mse = np.mean(squared_errors, axis=0)
    assert forecast_mse < baseline_mse


def test_forecast_ignores_future_readings(spark, awkward):
    readings_df = load_readings(spark, awkward)
    perturb_from = TRAINING_CUTOFF + 10 * HOUR
    result_df = regressions.next_hour_forecasts(readings_df, TRAINING_CUTOFF)
    perturbed_df = regressions.next_hour_forecasts(
        perturb_readings(readings_df, F.lit(True), perturb_from), TRAINING_CUTOFF
    )

    assert_rows_equal(
        result_df.drop("forecast"),
        query_reference_result(awkward, "hourly_pm25", HOLDOUT_QUERY),
    )
    assert_valid_levels(result_df, "forecast")
    before_perturbation = F.col("hour_start") < to_timestamp_literal(perturb_from)
    assert_rows_equal(
        perturbed_df.where(before_perturbation),
        rows(result_df.where(before_perturbation)),
    )


def test_pm10_estimates_beat_mean_baseline(spark, week):
    training_mean_query = """
        SELECT avg(mean) FROM (
            SELECT avg(value) AS mean FROM result
            WHERE parameter_id = 2 AND value BETWEEN 0 AND 1000 AND event_ts < '2025-03-08'
            GROUP BY location_id, date_trunc('hour', event_ts))
    """
    ((training_mean,),) = query_reference_result(
        week, "measurements", training_mean_query
    )
    errors = [
        (abs(training_mean - measured), abs(estimate - measured))
        for *_, measured, estimate in rows(
            regressions.estimate_missing_pm10(spark, week)
        )
        if measured is not None
    ]
    baseline_mae, estimate_mae = np.mean(errors, axis=0)
    assert estimate_mae <= 0.6 * baseline_mae


def test_pm10_estimates_ignore_pm10_readings_after_cutoff(spark, awkward):
    readings_df = load_readings(spark, awkward)
    result_df = regressions.estimate_coarse_particles(
        readings_df, TRAINING_CUTOFF
    ).drop("pm10")
    perturbed_df = perturb_readings(readings_df, F.col("parameter_id") == 2)

    assert_rows_equal(
        result_df.drop("estimated_pm10"),
        query_reference_result(awkward, "hourly_pm25", HOLDOUT_QUERY),
    )
    assert_valid_levels(result_df, "estimated_pm10")
    assert_rows_equal(
        regressions.estimate_coarse_particles(perturbed_df, TRAINING_CUTOFF).drop(
            "pm10"
        ),
        rows(result_df),
    )


def test_clusters_explain_daily_profile_variance(spark, week):
    clusters_pdf = patterns.cluster_daily_shapes(spark, week).toPandas()

    def sum_of_squares(profiles) -> float:
        return np.stack(profiles).var(axis=0).sum() * len(profiles)

    within_cluster_ss = sum(
        sum_of_squares(list(group))
        for _, group in clusters_pdf.groupby("cluster")["profile"]
    )
    assert set(clusters_pdf["cluster"]) <= {0, 1, 2, 3}
    assert within_cluster_ss <= 0.65 * sum_of_squares(list(clusters_pdf["profile"]))


def test_daily_profile_uses_local_time_and_is_scale_invariant(spark, tmp_path):
    def make_day(location_id: int, peak_hour: int, baseline: float, hours: int = 24):
        for hour in range(hours):
            local_time = f"2025-03-10T{hour:02}:00:00-05:00"
            value = baseline * (25 if hour == peak_hour else 1)
            yield make_event(
                "00:00",
                value,
                location_id,
                1,
                location_id,
                datetime_utc=local_time,
                datetime_local=local_time,
            )

    events = [
        *make_day(1, 8, 1),
        *make_day(2, 8, 10),
        *make_day(3, 20, 2),
        *make_day(4, 8, 0),
        *make_day(5, 8, 1, 23),
    ]
    actual = rows(
        patterns.cluster_daily_shapes(
            spark, write_input_tables(tmp_path, readings=make_archive_rows(events))
        )
    )
    (_, profile, first_cluster), (_, _, second_cluster), (_, _, third_cluster) = actual
    assert profile == [0.5] * 8 + [12.5] + [0.5] * 15
    assert first_cluster == second_cluster != third_cluster


def test_fault_classifier_meets_balanced_accuracy_threshold(spark, week):
    labels_query = """
        SELECT sensor_id, inspected_day, arg_max(faulty, inspection_id)
        FROM sensor_inspections WHERE faulty IS NOT NULL GROUP BY ALL
    """
    labels = {
        row[:2]: row[2] for row in connect_duckdb(week).execute(labels_query).fetchall()
    }
    correct_by_label = defaultdict(list)
    for sensor_id, day, _, _, predicted in rows(
        patterns.classify_faulty_days(spark, week)
    ):
        label = labels.get((sensor_id, day))
        correct_by_label[label].append(predicted == label)
    assert (fmean(correct_by_label[True]) + fmean(correct_by_label[False])) / 2 >= 0.75


def test_fault_scores_ignore_labels_after_cutoff(spark, awkward):
    readings_df = load_readings(spark, awkward)
    inspections_df = read_input(spark, awkward, "sensor_inspections")
    result_df = patterns.predict_fault_scores(
        readings_df, inspections_df, TRAINING_CUTOFF
    )
    sensor_days_query = """
        SELECT sensor_id, event_ts::DATE, count(*) FROM result
        WHERE event_ts >= '2025-03-08' GROUP BY ALL HAVING count(*) >= 6
    """
    assert_rows_equal(
        result_df.select("sensor_id", "day", "readings"),
        query_reference_result(awkward, "measurements", sensor_days_query),
    )
    assert all(
        0 <= score <= 1 and faulty == (score >= 0.5)
        for *_, score, faulty in rows(result_df)
    )
    training_inspections_df = inspections_df.where("inspected_day < '2025-03-08'")
    assert_rows_equal(
        patterns.predict_fault_scores(
            readings_df, training_inspections_df, TRAINING_CUTOFF
        ),
        rows(result_df),
    )


def make_pollutant_events(
    location_id: int, hour: int, concentrations: dict[str, float]
):
    time = str(parse_ts("2025-03-03 00:00") + hour * HOUR)
    for name, value in concentrations.items():
        parameter = {"id": POLLUTANTS.index(name), "name": name, "units": "ug/m3"}
        yield make_event(
            time, value, location_id, location_id=location_id, parameter=parameter
        )


def test_local_single_pollutant_spike_has_highest_anomaly_score(spark, tmp_path):
    rng, events = random.Random(4), []
    for hour in range(168):
        regional_level = rng.lognormvariate(3, 0.2) * (4 if hour == 50 else 1)
        for location_id in range(5):
            pm25, pm10 = (
                regional_level * rng.uniform(0.9, 1.1) * scale for scale in (1, 2)
            )
            pm25 *= 4 if (location_id, hour) == (2, 100) else 1
            events += make_pollutant_events(
                location_id, hour, {"pm25": pm25, "pm10": pm10}
            )
    listings = [
        make_location(location_id, 40 + location_id / 1000, -74.0)
        for location_id in range(4)
    ]
    data_dir = write_input_tables(
        tmp_path, readings=make_archive_rows(events), location_listings=listings
    )

    scored_df = mixtures.unusual_location_hours(spark, data_dir)
    top_df = scored_df.orderBy(F.desc("score")).limit(1)
    actual = rows(top_df, "location_id", "hour_start", "leading_quantity", "neighbours")
    assert actual == [(2, parse_ts("2025-03-07 04:00"), "pm25", 3)]
    unlisted_df = scored_df.where("location_id = 4")
    assert set(rows(unlisted_df, "neighbours", "neighbour_score")) == {(0, None)}


def test_recovers_known_source_profiles_from_mixtures(spark, tmp_path):
    rng, events = np.random.default_rng(5), []
    source_profiles = np.array(
        [[20, 30, 0, 0, 10, 0], [1, 0, 40, 0, 300, 0], [0, 2, 0, 50, 0, 8]]
    )
    for hour, concentrations in enumerate(
        rng.gamma(0.7, size=(600, 3)) @ source_profiles
    ):
        observed = {
            name: value
            for name, value in zip(POLLUTANTS, concentrations)
            if rng.random() > 0.1
        }
        events += make_pollutant_events(1, hour, observed)
    listings = [make_location(1, 40.0, -74.0, is_monitor=True)]
    data_dir = write_input_tables(
        tmp_path, readings=make_archive_rows(events), location_listings=listings
    )

    def normalize(profiles) -> np.ndarray:
        scaled = np.array(profiles) / source_profiles.sum(axis=0)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

    factors_df = mixtures.pollution_source_factors(spark, data_dir)
    fitted_profiles = [
        profile for (profile,) in rows(factors_df.select("profile").distinct())
    ]
    assert (
        (normalize(source_profiles) @ normalize(fitted_profiles).T).max(axis=1) > 0.98
    ).all()


def test_mixture_models_return_finite_values_for_edge_cases(spark, awkward):
    scored_df = mixtures.unusual_location_hours(spark, awkward)
    expected_keys = query_reference_result(
        awkward, "location_hour_matrix", "SELECT location_id, hour_start FROM result"
    )
    assert_rows_equal(scored_df.select("location_id", "hour_start"), expected_keys)
    assert_valid_levels(scored_df, "score")
    assert_valid_levels(
        mixtures.pollution_source_factors(spark, awkward), "contribution"
    )
