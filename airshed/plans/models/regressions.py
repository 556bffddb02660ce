"""Regression models of hourly PM concentrations, trained before a cutoff and applied from then on.

Errors grow with concentration, so each model predicts a change in ``log(1 + concentration)``.
Without training data, the predicted change is 0 and the model returns its input.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.columns import clamp, all_not_null
from airshed.functions.quantities import (
    HUMIDITY,
    MAX_PARTICLES_UG_M3,
    PM10,
    PM25,
    is_valid_humidity,
    is_valid_particulate,
)
from airshed.functions.times import HOUR, to_timestamp_literal, to_bucket_index
from airshed.operators.joins import join_dimension
from airshed.operators.learning import fit_robust_regression
from airshed.operators.windows import hour_start, hourly_pm25
from airshed.plans.geography.network import find_nearest_monitors
from airshed.plans.loading import load_locations, load_readings
from airshed.plans.settings import TRAINING_CUTOFF
from airshed.workspace import materialize, written

# Log concentrations rarely differ by more than this between healthy sensors or consecutive hours.
_TYPICAL_LOG_CHANGE = 0.3

# Shrink each location's bias toward 0 as if it had this many extra hours with zero residual.
_PRIOR_HOURS = 5


def _apply_log_change(column_name: str, log_change: Column) -> Column:
    """Apply a log-space change to a concentration and clamp the result to the valid range."""
    return clamp(F.expm1(F.log1p(column_name) + log_change), 0.0, MAX_PARTICLES_UG_M3)


def _is_in_training_period(trained_until: datetime, hours_ahead: int = 0) -> Column:
    return F.col("hour") + hours_ahead < to_bucket_index(
        to_timestamp_literal(trained_until), HOUR
    )


def _with_location_bias(
    scoring_data: DataFrame, training_data: DataFrame, residual: Column
) -> DataFrame:
    """Add ``own_bias``: the location's regularized mean training residual, or 0 if it has none."""
    residual_sum = F.sum(clamp(residual, -_TYPICAL_LOG_CHANGE, _TYPICAL_LOG_CHANGE))
    biases = training_data.groupBy("location_id").agg(
        (residual_sum / (F.count("*") + _PRIOR_HOURS)).alias("own_bias")
    )
    return scoring_data.join(biases, "location_id", "left").fillna(0.0, ["own_bias"])


def _compute_pm25_with_covariate(
    readings: DataFrame, parameter_id: int, is_valid: Column, name: str
) -> DataFrame:
    """Compute hourly ``pm25`` per location, with the mean of another parameter where available."""
    value = F.col("value")
    is_relevant = all_not_null("sensor_id", "location_id") & F.col("parameter_id").isin(
        PM25, parameter_id
    )
    return (
        readings.filter(is_relevant)
        .groupBy("location_id", to_bucket_index("event_ts", HOUR).alias("hour"))
        .agg(
            F.avg(F.when(is_valid_particulate(PM25), value)).alias("pm25"),
            F.avg(F.when(is_valid, value)).alias(name),
        )
        .filter(all_not_null("pm25"))
    )


def calibrated(
    readings: DataFrame,
    locations: DataFrame,
    trained_until: datetime,
    max_distance_m: float = 100,
) -> DataFrame:
    """Calibrate low-cost sensors, training on those within ``max_distance_m`` of a monitor.

    Optical sensors overestimate, especially in humid air, which swells particles. The correction
    factor depends on the humidity at the sensor, where available. Sensors co-located with a
    reference monitor are also corrected for their own bias.
    """
    hourly_means = written(
        _compute_pm25_with_covariate(
            readings, HUMIDITY, is_valid_humidity(), "humidity"
        ).join(locations.select("location_id", "is_monitor"), "location_id")
    )
    low_cost = hourly_means.filter(~F.col("is_monitor"))
    reference = hourly_means.filter(
        F.col("is_monitor") & _is_in_training_period(trained_until)
    ).select(
        F.col("location_id").alias("monitor_id"), "hour", F.col("pm25").alias("truth")
    )
    colocated = low_cost.join(
        written(find_nearest_monitors(locations, 1, max_distance_m)), "location_id"
    )
    training_data = written(
        join_dimension(
            colocated, reference, ["monitor_id", "hour"], ["location_id"], "inner"
        )
    )

    humidity = F.coalesce(F.col("humidity") / 100, F.lit(0.0))
    log_ratio = F.log1p("truth") - F.log1p("pm25")
    global_prediction = fit_robust_regression(
        training_data,
        [all_not_null("humidity"), humidity, humidity * humidity],
        log_ratio,
        _TYPICAL_LOG_CHANGE,
    )
    scoring_data = low_cost.filter(~_is_in_training_period(trained_until))
    return _with_location_bias(
        scoring_data, training_data, log_ratio - global_prediction
    ).select(
        "location_id",
        hour_start(),
        F.col("pm25").alias("raw_pm25"),
        _apply_log_change("pm25", global_prediction + F.col("own_bias")).alias(
            "calibrated_pm25"
        ),
    )


def calibrate_low_cost_sensors(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Calibrate all low-cost sensors using those co-located with reference monitors."""
    locations = load_locations(spark, data_dir)
    return calibrated(load_readings(spark, data_dir), locations, trained_until)


def next_hour_forecasts(readings: DataFrame, trained_until: datetime) -> DataFrame:
    """Forecast each location's next hourly mean from its own history, which may contain gaps.

    Small changes tend to persist and large ones to revert, so each lagged change is used both raw
    and clipped. The seasonal feature is the mean change at this hour of day over the previous week.
    """
    log_mean = F.log1p("mean")
    location_window = Window.partitionBy("location_id").orderBy("hour")
    hour_of_day_window = Window.partitionBy(
        "location_id", F.pmod("hour", F.lit(24))
    ).orderBy("hour")

    def compute_log_change(start_offset: int, end_offset: int) -> Column:
        return (
            F.avg(log_mean).over(location_window.rangeBetween(start_offset, end_offset))
            - log_mean
        )

    def clip_change(column_name: str) -> Column:
        return clamp(column_name, -_TYPICAL_LOG_CHANGE, _TYPICAL_LOG_CHANGE)

    lag_features = {
        f"last_{hours}h": compute_log_change(-hours, -1) for hours in (1, 3, 24)
    }
    seasonal_change = F.avg(clip_change("next_hour")).over(
        hour_of_day_window.rangeBetween(-7 * 24, -24)
    )
    hourly_features = materialize(
        hourly_pm25(readings)
        .withColumns({**lag_features, "next_hour": compute_log_change(1, 1)})
        .withColumn("usual", seasonal_change)
        .fillna(0.0, [*lag_features, "usual"])
    )
    predicted_change = fit_robust_regression(
        hourly_features.filter(
            _is_in_training_period(trained_until, hours_ahead=1)
            & all_not_null("next_hour")
        ),
        features=[
            *map(F.col, lag_features),
            *map(clip_change, lag_features),
            F.col("usual"),
        ],
        label=F.col("next_hour"),
        noise=_TYPICAL_LOG_CHANGE,
        refits=0,
    )
    return hourly_features.filter(~_is_in_training_period(trained_until)).select(
        "location_id",
        hour_start(),
        F.col("mean").alias("pm25"),
        _apply_log_change("mean", predicted_change).alias("forecast"),
    )


def forecast_next_hour(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each location's PM2.5 concentration one hour ahead."""
    return next_hour_forecasts(load_readings(spark, data_dir), trained_until)


def estimate_coarse_particles(
    readings: DataFrame, trained_until: datetime
) -> DataFrame:
    """Estimate PM10 from PM2.5, including at locations with no PM10 sensor.

    A global model predicts the log ratio across the network. Locations with training hours that
    have both measurements are also adjusted by their own mean residual.
    """
    hourly_means = materialize(
        _compute_pm25_with_covariate(readings, PM10, is_valid_particulate(PM10), "pm10")
    )
    training_data = hourly_means.filter(
        _is_in_training_period(trained_until) & all_not_null("pm10")
    )
    log_ratio = F.log1p("pm10") - F.log1p("pm25")
    global_prediction = fit_robust_regression(
        training_data, [1 / (1 + F.col("pm25"))], log_ratio, _TYPICAL_LOG_CHANGE
    )
    scoring_data = hourly_means.filter(~_is_in_training_period(trained_until))
    return _with_location_bias(
        scoring_data, training_data, log_ratio - global_prediction
    ).select(
        "location_id",
        hour_start(),
        "pm25",
        "pm10",
        _apply_log_change("pm25", global_prediction + F.col("own_bias")).alias(
            "estimated_pm10"
        ),
    )


def estimate_missing_pm10(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate PM10 concentrations for all locations that measure PM2.5."""
    return estimate_coarse_particles(load_readings(spark, data_dir), trained_until)
