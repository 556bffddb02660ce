"""Incrementally extract raw events from landed measurement pages using per-sensor cursors."""

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airshed.functions.json_text import untyped_field
from airshed.functions.times import to_timestamp_literal
from airshed.operators.decoding import page_records, parse_page_results
from airshed.operators.joins import join_dimension
from airshed.operators.readings import with_event_time
from airshed.schemas import API_MEASUREMENT_SCHEMA
from airshed.workspace import written

# A page holds up to a thousand records, so even a few pages from a hot sensor justify a task.
PAGES_PER_SALT = 10

# Requested page ids are pushed down to the scan as roughly this many ranges that cover them all.
_ID_RANGES = 16


@dataclass(frozen=True)
class Poll:
    """Configuration for one polling cycle.

    A sensor without a cursor is read from ``lookback`` before ``as_of``. ``source`` names the
    feed, and ``default_coordinates`` (lat, lon) are the fallback for records without coordinates.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    lookback: timedelta = timedelta(hours=24)
    source: str = "air_api"
    default_coordinates: tuple[float, float] | None = None

    def __post_init__(self):
        if self.as_of.utcoffset() is None:
            raise ValueError(f"as_of {self.as_of} has no time zone")

    @property
    def first_read_from(self) -> datetime:
        """The start time for a sensor without a cursor, truncated to whole seconds."""
        return (self.as_of.astimezone(UTC) - self.lookback).replace(microsecond=0)


def _get_measurement_time() -> Column:
    """Return the end of the record's period, or its start if the end is missing or empty.

    The fallback applies to the whole object: an end of ``{"utc": null}`` counts as present.
    """
    period_end = F.col("record.period.datetimeTo")
    end_json = F.to_json(untyped_field("text", "period.datetimeTo"))
    is_empty = F.coalesce(end_json, F.lit("null")).isin("null", '""', "{}")
    use_start = period_end["utc"].isNull() & is_empty
    return F.when(use_start, F.col("record.period.datetimeFrom")).otherwise(period_end)


def _get_coordinate(name: str, default: float | None) -> Column:
    """Return a coordinate, or ``default`` if the key is missing. An explicit null is preserved."""
    path = f"coordinates.{name}"
    coordinate = F.col(f"record.{path}")
    is_missing = (
        F.col("record.coordinates").isNull() | untyped_field("text", path).isNull()
    )
    return F.when(
        coordinate.isNull() & is_missing, F.lit(default).cast("double")
    ).otherwise(coordinate)


def page_events(
    pages: DataFrame, registry: DataFrame, config: Poll, listed: DataFrame | None = None
) -> DataFrame:
    """Return one flat raw event per record in the pages of registered sensors, batch or streaming.

    Each event keeps its page and registry columns, plus its ``pos`` in the page and its
    ``event_ts``. Duplicates, null values and unparseable timestamps are all retained.

    If given, ``listed`` holds each page's ``sensor_id`` and is used to detect hot sensors.
    """
    registered_pages = join_dimension(
        pages,
        registry,
        ["sensor_id"],
        ["page_id"],
        "inner",
        PAGES_PER_SALT,
        fact_keys=listed,
    )
    default_lat, default_lon = config.default_coordinates or (None, None)
    numeric_fields = ("value", "coordinates.latitude", "coordinates.longitude")
    records = page_records(registered_pages, API_MEASUREMENT_SCHEMA, numeric_fields)
    events = records.withColumn("time", _get_measurement_time()).withColumns(
        {
            "source": F.lit(config.source),
            "parameter_id": F.col("record.parameter.id"),
            "parameter_name": F.col("record.parameter.name"),
            "units": F.col("record.parameter.units"),
            "display_name": F.col("record.parameter.displayName"),
            "value": F.col("record.value"),
            "datetime_utc": F.col("time.utc"),
            "datetime_local": F.col("time.local"),
            "lat": _get_coordinate("latitude", default_lat),
            "lon": _get_coordinate("longitude", default_lon),
            "ingested_at_utc": F.lit(
                f"{config.as_of.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ),
        }
    )
    return with_event_time(events.drop("text", "record", "time"))


def with_start_time(registry: DataFrame, cursors: DataFrame, config: Poll) -> DataFrame:
    """Add ``since``: each sensor's cursor, or the start of the lookback period if it has none."""
    since = F.coalesce("cursor_ts", to_timestamp_literal(config.first_read_from))
    joined = registry.join(cursors, "sensor_id", "left")
    return written(joined.withColumn("since", since).drop("cursor_ts"))


def is_new_event() -> Column:
    """Return a predicate for events to send. The cursor is inclusive, so events at it are not lost."""
    return F.col("event_ts") >= F.col("since")


def extract_new_events(
    pages: DataFrame, registry: DataFrame, cursors: DataFrame, config: Poll
) -> DataFrame:
    """Scan all pages and return the events at or after their sensor's start time."""
    events = page_events(pages, with_start_time(registry, cursors, config), config)
    return events.filter(is_new_event()).drop("since")


def compute_page_spans(pages: DataFrame) -> DataFrame:
    """Compute each page's number of ``records`` and their ``oldest_ts`` and ``newest_ts``."""
    bodies = pages.select("page_id", "body")
    records = page_records(bodies, API_MEASUREMENT_SCHEMA).withColumn(
        "datetime_utc", _get_measurement_time()["utc"]
    )
    min_max_aggs = F.min("event_ts").alias("oldest_ts"), F.max("event_ts").alias(
        "newest_ts"
    )
    counts = parse_page_results(bodies).select(
        "page_id", F.array_size("results").alias("records")
    )
    return counts.join(
        with_event_time(records).groupBy("page_id").agg(*min_max_aggs),
        "page_id",
        "left",
    )


def find_pending_pages(
    pages: DataFrame, start_times: DataFrame, known_spans: DataFrame
) -> DataFrame:
    """Return the id and sensor of each page that may contain new events, without reading bodies.

    For the sensors in ``start_times``, these are the ``unseen`` pages and those whose ``newest_ts``
    in ``known_spans`` is at or after the sensor's start time. A page's fetch time does not indicate
    its event times.
    """
    page_ids = pages.select("page_id", "sensor_id")
    polled_pages = join_dimension(
        page_ids,
        start_times.select("sensor_id", "since"),
        ["sensor_id"],
        ["page_id"],
        "inner",
    )
    spans = known_spans.select("page_id", "newest_ts", F.lit(False).alias("unseen"))
    return (
        polled_pages.join(spans, "page_id", "left")
        .fillna(True, ["unseen"])
        .filter(F.col("unseen") | (F.col("newest_ts") >= F.col("since")))
        .select("page_id", "sensor_id", "unseen")
    )


def filter_pages_by_id(
    pages: DataFrame, page_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pages matching ``page_ids``, along with ``page_ids`` computed once and saved.

    Range predicates let the page scan skip files that fall between the requested ids.
    """
    min_max_aggs = F.min("page_id").alias("lowest"), F.max("page_id").alias("highest")
    bounds = Observation()
    page_ids = written(page_ids.observe(bounds, *min_max_aggs))
    min_id = bounds.get["lowest"]
    max_id = bounds.get["highest"]
    if min_id is None:
        return pages.limit(0), page_ids
    id_bucket = F.call_function(
        "div", F.col("page_id"), F.lit((max_id - min_id) // _ID_RANGES + 1)
    )
    id_ranges = page_ids.groupBy(id_bucket).agg(*min_max_aggs).collect()
    range_filter = reduce(
        or_, (F.col("page_id").between(first, last) for _, first, last in id_ranges)
    )
    return pages.filter(range_filter).join(page_ids, "page_id", "left_semi"), page_ids


def compute_sensor_progress(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each registered sensor's ``events`` count and ``newest_ts``; null if it has no events."""
    event_stats = events.groupBy("sensor_id").agg(
        F.count("*").alias("events"), F.max("event_ts").alias("newest_ts")
    )
    return registry.select("sensor_id").join(event_stats, "sensor_id", "left")


def advanced_cursors(cursors: DataFrame, progress: DataFrame) -> DataFrame:
    """Advance each cursor to its sensor's latest event. Cursors are never dropped or rewound."""
    updates = progress.filter(F.col("newest_ts").isNotNull())
    return cursors.join(updates, "sensor_id", "full").select(
        "sensor_id", F.greatest("cursor_ts", "newest_ts").alias("cursor_ts")
    )


def compute_cycle_totals(progress: DataFrame) -> DataFrame:
    """Return a single row with ``events_sent``, ``sensors_with_data`` and ``sensors_read``."""
    return progress.agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events_sent"),
        F.count("events").alias("sensors_with_data"),
        F.count("*").alias("sensors_read"),
    )
