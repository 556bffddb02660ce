"""Flatten, validate and deduplicate raw events, keeping each reading's first arrival."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import once, all_not_null
from airshed.functions.quantities import is_valid_measurement, is_valid_particulate
from airshed.functions.times import parse_iso_timestamp, to_utc_date
from airshed.operators.dedup import get_first_per_key, get_sorted_first_per_key

# Deduplication key. Nulls compare equal, as do different representations of the same instant.
READING_KEY = ("sensor_id", "event_ts", "parameter_id")
SERIES_KEY = ("sensor_id", "parameter_id")

# The same key in the column order that sorts fastest, since rows are stored roughly by time.
READING_KEY_TIME_FIRST = ("event_ts", *SERIES_KEY)

# Watermark delay: the streaming application drops readings that lag the latest by more than this.
ALLOWED_LATENESS = timedelta(minutes=15)

# Maps each flattened column name to its path in the nested event.
EVENT_FIELDS = {
    "source": "source",
    "sensor_id": "sensor_id",
    "location_id": "location_id",
    "parameter_id": "parameter.id",
    "parameter_name": "parameter.name",
    "units": "parameter.units",
    "display_name": "parameter.display_name",
    "value": "value",
    "datetime_utc": "datetime_utc",
    "datetime_local": "datetime_local",
    "lat": "coordinates.lat",
    "lon": "coordinates.lon",
    "ingested_at_utc": "ingested_at_utc",
}


def flatten_event(prefix: str = "") -> list[Column]:
    """Return the flattened columns of the event nested under ``prefix``."""
    return [F.col(prefix + path).alias(name) for name, path in EVENT_FIELDS.items()]


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, parsed from ``datetime_utc``; null if parsing fails."""
    return events.withColumn("event_ts", once(parse_iso_timestamp("datetime_utc")))


def is_valid() -> Column:
    """Check that an event has a timestamp and a value. Negative values, NaN and null ids pass."""
    return all_not_null("event_ts", "value")


def filter_valid_readings(archive: DataFrame) -> DataFrame:
    """Return the raw archive's valid rows, flattened and with ``event_ts``, keeping duplicates."""
    events = archive.select("reading_id", *flatten_event(), "broker_ts")
    return with_event_time(events).filter(is_valid())


def clean_readings(archive: DataFrame, by_date: bool = False) -> DataFrame:
    """Deduplicate readings, keeping the valid record with the lowest ``reading_id`` for each.

    Later corrections are discarded. Invalid records are removed first and never mask valid ones.

    ``by_date`` adds ``event_date`` and range-partitions and sorts the rows by time, so that they
    can be written by date without another shuffle or sort. This costs two extra scans.
    """
    valid_readings = filter_valid_readings(archive)
    if by_date:
        dated_readings = valid_readings.withColumn(
            "event_date", to_utc_date("event_ts")
        )
        return get_sorted_first_per_key(
            dated_readings, ["event_date", *READING_KEY_TIME_FIRST], ["reading_id"]
        )
    return get_first_per_key(valid_readings, READING_KEY_TIME_FIRST, ["reading_id"])


def filter_measurements(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null series key and a valid measurement, excluding error codes."""
    return readings.filter(all_not_null(*SERIES_KEY) & is_valid_measurement())


def filter_particle_readings(readings: DataFrame, *parameter_ids: int) -> DataFrame:
    """Keep valid readings of the given particle sizes with non-null sensor and location ids."""
    return readings.filter(
        all_not_null("sensor_id", "location_id") & is_valid_particulate(*parameter_ids)
    )
