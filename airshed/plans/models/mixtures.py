"""Multivariate models of hourly location data: anomaly detection and source apportionment."""

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName, clamp, all_not_null
from airshed.functions.quantities import POLLUTANTS, STANDARD_UNITS
from airshed.functions.times import HOUR, to_bucket_index
from airshed.operators.catalog import get_geolocated_locations
from airshed.operators.factorization import fit_profiles, estimate_profile_weights
from airshed.operators.spatial import with_area_totals
from airshed.plans.loading import load_locations, load_readings
from airshed.plans.reports.summaries import build_hour_matrix
from airshed.workspace import materialize

QUANTITIES = tuple(STANDARD_UNITS)

# Eigenvalue floor that keeps scores stable when quantities are highly correlated.
_MIN_VARIANCE = 0.1


def _clip_non_negative(name: str) -> Column:
    return clamp(name, 0.0, float("inf"))


def _count_non_null(columns: Iterable[ColumnOrName]) -> Column:
    return sum(F.isnotnull(column).cast("int") for column in columns)


def _compute_z_scores(matrix: DataFrame) -> DataFrame:
    """Convert each quantity to a z-score against its location's hour-of-day baseline.

    Pollutants are log-transformed first. The baseline is a leave-one-out mean, smoothed toward
    the location's overall mean with the weight of one extra day.
    """
    location_window = Window.partitionBy("location_id")
    hour_of_day_window = Window.partitionBy(
        "location_id", F.pmod(to_bucket_index("hour_start", HOUR), F.lit(24))
    )

    def subtract_baseline(name: str) -> Column:
        smoothed_sum = (
            F.sum(name).over(hour_of_day_window)
            - F.col(name)
            + F.avg(name).over(location_window)
        )
        return F.col(name) - F.try_divide(
            smoothed_sum, F.count(name).over(hour_of_day_window)
        )

    def standardize(name: str) -> Column:
        return F.col(name) / (F.stddev_pop(name).over(location_window) + 1e-6)

    return (
        matrix.withColumns(
            {name: F.log1p(_clip_non_negative(name)) for name in POLLUTANTS}
        )
        .repartition("location_id")
        .withColumns({name: subtract_baseline(name) for name in QUANTITIES})
        .withColumns({name: standardize(name) for name in QUANTITIES})
        .select("location_id", "hour_start", *QUANTITIES)
    )


def _compute_correlation_matrix(z_scores: DataFrame) -> np.ndarray:
    """Estimate the correlation matrix from z-scores, using pairwise-complete observations."""
    pairs = list(combinations(QUANTITIES, 2))
    mean_products = z_scores.agg(
        *(F.avg(F.col(a) * F.col(b)) for a, b in pairs)
    ).first()
    upper_triangle = np.eye(len(QUANTITIES))
    upper_triangle[np.triu_indices(len(QUANTITIES), 1)] = np.nan_to_num(
        np.array(mean_products, dtype=float)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(upper_triangle, UPLO="U")
    return (eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE)) @ eigenvectors.T


def _compute_mahalanobis_score(correlations: np.ndarray) -> Column:
    """Compute the Mahalanobis distance of a row's non-null z-scores, normalized for their count."""

    @F.pandas_udf("double")
    def mahalanobis_udf(batch: pd.DataFrame) -> pd.Series:
        z_scores = batch.to_numpy(float)
        observed_masks, mask_indices = np.unique(
            ~np.isnan(z_scores), axis=0, return_inverse=True
        )
        squared_distances = np.zeros(len(z_scores))
        for i, mask in enumerate(observed_masks):
            observed = z_scores[mask_indices == i][:, mask]
            precision = np.linalg.inv(correlations[np.ix_(mask, mask)])
            squared_distances[mask_indices == i] = (
                observed @ precision * observed
            ).mean(axis=1)
        return pd.Series(np.sqrt(squared_distances))

    return mahalanobis_udf(F.struct(*QUANTITIES))


def score_hourly_anomalies(
    matrix: DataFrame, locations: DataFrame, radius_m: float = 10_000
) -> DataFrame:
    """Compute anomaly scores for each row of the hour matrix; about 1 is typical, above 3 is rare.

    ``history_score`` compares the hour with its location's history. It accounts for correlations,
    so PM2.5 rising alone scores higher than PM2.5 and PM10 rising together.
    ``neighbour_score`` measures how far the z-scores differ from those of the ``neighbours`` in
    the area; it is null if there are none. ``score`` is the root mean square of the two, so an
    area-wide event scores lower than a local one.
    """
    positions = get_geolocated_locations(locations).select("location_id", "position")
    z_scores = materialize(
        _compute_z_scores(matrix).join(positions, "location_id", "left")
    )

    totals = {"area_locations": F.lit(1)}
    for name in QUANTITIES:
        totals |= {
            f"{name}_sum": F.col(name),
            f"{name}_count": all_not_null(name).cast("long"),
        }

    def subtract_neighbour_mean(name: str) -> Column:
        neighbour_mean = F.try_divide(
            F.col(f"{name}_sum") - F.col(name), F.col(f"{name}_count") - 1
        )
        return F.col(name) - neighbour_mean

    def root_mean_square(columns: list[Column]) -> Column:
        sum_of_squares = sum(
            F.coalesce(column * column, F.lit(0.0)) for column in columns
        )
        return F.sqrt(F.try_divide(sum_of_squares, _count_non_null(columns)))

    max_deviation = F.greatest(
        *(
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in QUANTITIES
        )
    )
    scored = with_area_totals(z_scores, radius_m, ["hour_start"], totals).select(
        "location_id",
        "hour_start",
        _count_non_null(QUANTITIES).alias("quantities"),
        F.coalesce(F.col("area_locations") - 1, F.lit(0)).alias("neighbours"),
        max_deviation["name"].alias("leading_quantity"),
        _compute_mahalanobis_score(_compute_correlation_matrix(z_scores)).alias(
            "history_score"
        ),
        root_mean_square([*map(subtract_neighbour_mean, QUANTITIES)]).alias(
            "neighbour_score"
        ),
    )
    component_scores = [F.col("history_score"), F.col("neighbour_score")]
    return scored.withColumn("score", root_mean_square(component_scores))


def unusual_location_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per location and hour from pollutant and weather readings."""
    matrix = build_hour_matrix(load_readings(spark, data_dir))
    return score_hourly_anomalies(matrix, load_locations(spark, data_dir))


def estimate_source_contributions(matrix: DataFrame, num_sources: int = 3) -> DataFrame:
    """Decompose each hour with at least two pollutants into source contributions.

    Returns one row per location, hour and ``source``. A source's ``profile`` holds its µg/m³ of
    pm25, pm10, no2, o3, co and so2 per unit of ``contribution``, so summing contribution times
    profile approximates the hour's concentrations. Pollutants are scaled to a mean of 1 to weight
    them equally, and ``marker`` is the source's dominant pollutant on that scale.
    """
    concentrations = materialize(
        matrix.where(_count_non_null(POLLUTANTS) >= 2).select(
            "location_id",
            "hour_start",
            *(_clip_non_negative(name).alias(name) for name in POLLUTANTS),
        )
    )
    means = [
        mean or 1.0 for mean in concentrations.agg(*map(F.avg, POLLUTANTS)).first()
    ]
    scaled = concentrations.withColumns(
        {name: F.col(name) / mean for name, mean in zip(POLLUTANTS, means)}
    )
    profiles = fit_profiles(scaled, POLLUTANTS, num_sources)

    source = F.col("source")
    contribution = F.col("contribution")
    markers = [POLLUTANTS[i] for i in profiles.argmax(axis=1)]
    total = sum(F.col("mix")[i] for i in range(num_sources))
    return (
        scaled.withColumn("mix", estimate_profile_weights(POLLUTANTS, profiles))
        .select("*", F.posexplode("mix").alias("source", "contribution"))
        .select(
            "location_id",
            "hour_start",
            source,
            F.lit(markers)[source].alias("marker"),
            F.lit((profiles * means).tolist())[source].alias("profile"),
            contribution,
            F.coalesce(F.try_divide(contribution, total), F.lit(0.0)).alias("share"),
        )
    )


def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorize hourly reference monitor readings into source profiles and contributions."""
    monitors = load_locations(spark, data_dir).where("is_monitor")
    matrix = build_hour_matrix(load_readings(spark, data_dir))
    return estimate_source_contributions(
        matrix.join(monitors, "location_id", "left_semi")
    )
