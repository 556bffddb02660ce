"""Pair PM2.5 and PM10 readings to distinguish smoke from dust."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.quantities import PM10, PM25
from airshed.functions.times import add_duration, to_bucket_index
from airshed.operators.joins import sharded_join


def pair_particulate_readings(
    fine_source: DataFrame, coarse_source: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join the PM2.5 readings in ``fine_source`` to the PM10 readings in ``coarse_source``.

    Paired readings share a location and are at most ``tolerance`` apart. The join key includes a
    short time bucket, so only readings close in time are compared, and skewed buckets are sharded.
    ``inconsistent`` flags PM2.5 above PM10, which is impossible because PM10 includes PM2.5.
    """

    def select_parameter(
        readings: DataFrame, parameter_id: int, prefix: str, value_alias: str
    ) -> DataFrame:
        return readings.filter(F.col("parameter_id") == parameter_id).select(
            "location_id",
            F.col("sensor_id").alias(f"{prefix}_sensor_id"),
            F.col("event_ts").alias(f"{prefix}_ts"),
            F.col("value").alias(value_alias),
        )

    bucket_width = max(2 * tolerance, timedelta(seconds=1))
    earliest = add_duration("coarse_ts", -tolerance)
    latest = add_duration("coarse_ts", tolerance)
    fine = select_parameter(fine_source, PM25, "fine", "pm25").withColumn(
        "slot", to_bucket_index("fine_ts", bucket_width)
    )
    coarse = select_parameter(coarse_source, PM10, "coarse", "pm10").withColumn(
        "slot",
        F.explode(
            F.sequence(
                to_bucket_index(earliest, bucket_width),
                to_bucket_index(latest, bucket_width),
            )
        ),
    )
    return (
        sharded_join(fine, coarse, ["location_id", "slot"])
        .filter(F.col("fine_ts").between(earliest, latest))
        .withColumn("ratio", F.try_divide("pm25", "pm10"))
        .withColumn("inconsistent", F.col("pm25") > F.col("pm10"))
        .drop("slot")
    )
