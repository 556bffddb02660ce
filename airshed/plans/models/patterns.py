"""Clustering of daily location profiles and classification of faulty sensor-days."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.columns import clamp, once, all_not_null
from airshed.functions.quantities import PM25
from airshed.functions.times import (
    HOUR,
    to_timestamp_literal,
    to_bucket_index,
    to_utc_date,
    extract_local_hour,
)
from airshed.operators.dedup import get_last_per_key
from airshed.operators.learning import fit_balanced_classifier
from airshed.operators.readings import (
    SERIES_KEY,
    filter_measurements,
    filter_particle_readings,
)
from airshed.operators.windows import hour_start
from airshed.plans.loading import load_readings
from airshed.plans.settings import TRAINING_CUTOFF
from airshed.sources.inputs import read_input
from airshed.workspace import materialize

FAULT_FEATURES = ("stuck", "jumpy", "trendless", "muffled")


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each location's 24 PM2.5 means by local hour, normalized to an average of 1."""
    hourly_means = (
        filter_particle_readings(readings, PM25)
        .withColumn("local_hour", once(extract_local_hour("datetime_local")))
        .filter(all_not_null("local_hour"))
        .groupBy("location_id", "local_hour")
        .agg(F.avg("value").alias("mean"))
    )
    ordered_means = F.sort_array(F.collect_list(F.struct("local_hour", "mean")))["mean"]
    return (
        hourly_means.groupBy("location_id")
        .agg(ordered_means.alias("means"), F.avg("mean").alias("level"))
        .filter((F.size("means") == 24) & (F.col("level") > 0))
        .select(
            "location_id",
            F.transform("means", lambda m: m / F.col("level")).alias("profile"),
        )
    )


def cluster_daily_profiles(
    readings: DataFrame, max_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the daily profiles with k-means, capping k at the number of distinct profiles."""
    profiles = materialize(compute_daily_profiles(readings))
    k = profiles.select("profile").distinct().limit(max_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # Fitting fails unless initialization finds k distinct centroids, and a step may find only one.
    model = KMeans(predictionCol="cluster", k=k, initSteps=k, seed=seed).fit(vectors)
    return model.transform(vectors).drop("features")


def cluster_daily_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by their daily PM2.5 profile, regardless of absolute concentration."""
    return cluster_daily_profiles(load_readings(spark, data_dir))


def build_sensor_day_features(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Build four fault features in [0, 1] for each sensor-day with at least ``min_readings``.

    Each feature is computed from hourly means, taking the maximum over the sensor's series.
    ``stuck`` is the fraction of means that repeat the previous one, ``jumpy`` the median absolute
    change relative to the level, ``trendless`` the mean absolute change relative to the standard
    deviation, and ``muffled`` how far the day's level falls below the series' median daily level.
    """
    mean, abs_change = F.col("mean"), F.col("step")
    previous_mean = F.lag(mean).over(
        Window.partitionBy(*SERIES_KEY, "day").orderBy("hour")
    )
    series_days = (
        filter_measurements(readings)
        .groupBy(*SERIES_KEY, to_bucket_index("event_ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("readings"), F.avg("value").alias("mean"))
        .repartition("sensor_id")
        .withColumn("day", to_utc_date(hour_start()))
        .withColumn("step", F.abs(mean - previous_mean))
        .groupBy(*SERIES_KEY, "day")
        .agg(
            F.sum("readings").alias("readings"),
            F.avg(F.abs(mean)).alias("level"),
            F.avg((abs_change < 1e-9).cast("double")).alias("stuck"),
            F.try_divide(F.median(abs_change), F.avg(F.abs(mean))).alias("jumpy"),
            (F.avg(abs_change) / (2 * F.stddev_pop(mean) + 1e-9)).alias("trendless"),
        )
    )
    median_level = F.median("level").over(Window.partitionBy(*SERIES_KEY))
    feature_columns = (
        F.coalesce(clamp(F.max(name), 0.0, 1.0), F.lit(0.0)).alias(name)
        for name in FAULT_FEATURES
    )
    return (
        series_days.withColumn("muffled", 1 - 3 * F.try_divide("level", median_level))
        .groupBy("sensor_id", "day")
        .agg(F.sum("readings").alias("readings"), *feature_columns)
        .filter(F.col("readings") >= min_readings)
    )


def predict_fault_scores(
    readings: DataFrame, inspections: DataFrame, trained_until: datetime
) -> DataFrame:
    """Train a fault classifier on days before ``trained_until`` and score the remaining days.

    Each training sensor-day is labelled with its latest inspection result.
    """
    in_training = F.col("day") < to_utc_date(to_timestamp_literal(trained_until))
    training_inspections = inspections.withColumnRenamed("inspected_day", "day").filter(
        all_not_null("faulty") & in_training
    )
    labels = get_last_per_key(
        training_inspections, ["sensor_id", "day"], ["inspection_id"]
    )
    daily_features = materialize(build_sensor_day_features(readings))
    training_data = materialize(daily_features.join(labels, ["sensor_id", "day"]))
    score = fit_balanced_classifier(
        training_data, [*map(F.col, FAULT_FEATURES)], F.col("faulty")
    )
    return (
        daily_features.filter(~in_training)
        .select("sensor_id", "day", "readings", score.alias("fault_score"))
        .withColumn("predicted_faulty", F.col("fault_score") >= 0.5)
    )


def classify_faulty_days(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on inspection results to detect days when a sensor was stuck, erratic or blocked."""
    inspections = read_input(spark, data_dir, "sensor_inspections")
    return predict_fault_scores(
        load_readings(spark, data_dir), inspections, trained_until
    )
