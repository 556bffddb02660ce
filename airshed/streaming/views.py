"""Streaming materialized views. Each maintains a table from a stream of deduplicated readings.

Results are independent of arrival order and micro-batch boundaries. The work per batch scales with
the readings in that batch, and high-volume sensors are distributed across tasks to limit skew.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import all_not_null
from airshed.functions.quantities import PM10, PM25, is_valid_particulate
from airshed.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    format_interval,
    to_micros,
    add_duration,
    to_bucket_index,
)
from airshed.operators.alerts import ALERT_SCHEMA, detect_threshold_alerts
from airshed.operators.joins import join_dimension
from airshed.operators.pairing import pair_particulate_readings
from airshed.operators.readings import (
    SERIES_KEY,
    filter_measurements,
    filter_particle_readings,
)
from airshed.operators.sequences import get_preceding_frame, so_far
from airshed.operators.windows import WATERMARK_TS
from airshed.sources.tables import COMPACTION_INTERVAL, Batch, KeyedTable, Table
from airshed.streaming.runner import StreamJob
from airshed.workspace import written

LATEST_READING_SCHEMA = """
    sensor_id BIGINT, parameter_id INT, event_ts TIMESTAMP, value DOUBLE, location_id BIGINT,
    previous_ts TIMESTAMP, previous_value DOUBLE
"""
SLIDING_AVERAGE_SCHEMA = """
    location_id BIGINT, parameter_id INT, window_start TIMESTAMP, window_end TIMESTAMP,
    avg_value DOUBLE, max_value DOUBLE, count BIGINT
"""
SESSION_SCHEMA = (
    "sensor_id BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP, readings BIGINT"
)
PARTICLE_READING_SCHEMA = """
    location_id BIGINT, sensor_id BIGINT, parameter_id INT, event_ts TIMESTAMP, value DOUBLE
"""
PARTICLE_PAIR_SCHEMA = """
    location_id BIGINT, fine_sensor_id BIGINT, fine_ts TIMESTAMP, coarse_sensor_id BIGINT,
    coarse_ts TIMESTAMP, pm25 DOUBLE, pm10 DOUBLE, ratio DOUBLE, inconsistent BOOLEAN
"""
SENSOR_HOUR_SCHEMA = """
    country STRING, parameter_id INT, hour_start TIMESTAMP, sensor_id BIGINT, readings BIGINT,
    avg_value DOUBLE
"""
COUNTRY_HOUR_SCHEMA = """
    country STRING, parameter_id INT, hour_start TIMESTAMP, sensors BIGINT, readings BIGINT,
    avg_value DOUBLE, max_sensor_avg DOUBLE
"""

# Per sensor and day, the event time of one stored reading that clears alerts and one that does not.
_SENSOR_DAY_SCHEMA = "sensor_id BIGINT, day BIGINT, clears BOOLEAN, event_ts TIMESTAMP"


class MaterializedView(NamedTuple):
    """A table and the streaming job that maintains it."""

    table: Table
    job: StreamJob


def latest_readings(
    readings: DataFrame, path: str, clock_lead: timedelta = HOUR
) -> MaterializedView:
    """Build a view of the latest and previous reading of each series, by event time.

    Readings timestamped more than ``clock_lead`` after their arrival are ignored, since clock skew
    would otherwise keep them ranked as the latest until real time caught up.
    """
    spark = readings.sparkSession
    table = KeyedTable(spark, f"{path}/latest", LATEST_READING_SCHEMA, SERIES_KEY)
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("event_ts"))

    def get_value_at_rank(rank: int, name: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(name)))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        stored = table.read().join(
            batch_df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
        )
        previous = stored.withColumns(
            {"event_ts": F.col("previous_ts"), "value": F.col("previous_value")}
        )
        existing = (
            stored.unionByName(previous)
            .filter(all_not_null("event_ts"))
            .select(batch_df.columns)
        )
        # Spark also applies the top-2 limit before the shuffle, so few rows per series are shuffled.
        latest = (
            batch_df.unionByName(existing)
            .withColumn("rank", F.row_number().over(recency_window))
            .filter(F.col("rank") <= 2)
            .groupBy(*SERIES_KEY)
            .agg(
                *(
                    get_value_at_rank(1, name).alias(name)
                    for name in ("event_ts", "value", "location_id")
                ),
                get_value_at_rank(2, "event_ts").alias("previous_ts"),
                get_value_at_rank(2, "value").alias("previous_value"),
            )
        )
        table.upsert(latest, batch)

    valid_readings = filter_measurements(readings).filter(
        F.col("event_ts") <= add_duration("broker_ts", clock_lead)
    )
    changes = valid_readings.select(*SERIES_KEY, "event_ts", "value", "location_id")
    return MaterializedView(table, StreamJob(changes, process_batch))


def sliding_averages(
    readings: DataFrame,
    path: str,
    length: timedelta = timedelta(minutes=15),
    step: timedelta = timedelta(minutes=5),
) -> MaterializedView:
    """Build a view of sliding-window mean, max and count per location and parameter.

    Includes windows that are still open.
    """
    keys = ("location_id", "parameter_id", "window_start")
    table = KeyedTable(
        readings.sparkSession, f"{path}/windows", SLIDING_AVERAGE_SCHEMA, keys
    )
    window = F.window(WATERMARK_TS, format_interval(length), format_interval(step))
    changes = (
        filter_measurements(readings)
        .filter(all_not_null("location_id") & _has_unclamped_event_time())
        .groupBy("location_id", "parameter_id", window)
        .agg(
            F.avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
            F.count("*").alias("count"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return MaterializedView(
        table, StreamJob(changes.select(table.columns), table.upsert)
    )


def reporting_sessions(
    readings: DataFrame, path: str, longest_pause: timedelta = timedelta(minutes=90)
) -> MaterializedView:
    """Build a view of open and closed sessions per sensor, split at gaps above ``longest_pause``.

    Spark's session windows emit a session only once the watermark has closed it, so session state
    is kept in the table instead. Each batch is pre-aggregated to one interval per sensor and time
    bucket. Buckets are ``longest_pause`` wide, so an interval cannot cross a session boundary. The
    intervals are then merged with the stored sessions that they may extend or connect.
    """
    key = ("sensor_id", "first_ts")
    table = KeyedTable(readings.sparkSession, f"{path}/sessions", SESSION_SCHEMA, key)
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_ts")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        intervals = batch_df.groupBy(
            "sensor_id", to_bucket_index("event_ts", longest_pause)
        ).agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("readings"),
        )
        is_merge_candidate = add_duration("last_ts", longest_pause) >= F.col("earliest")
        affected = (
            table.read()
            .join(_get_earliest_event_times(batch_df), "sensor_id")
            .filter(is_merge_candidate)
        )

        session_timeout_ts = add_duration(
            F.max("last_ts").over(get_preceding_frame(sensor_window)), longest_pause
        )
        sessions = (
            intervals.select(table.columns)
            .unionByName(affected.select(table.columns))
            .withColumn("starts", F.col("first_ts") > session_timeout_ts)
            .withColumn("session", F.count_if("starts").over(so_far(sensor_window)))
            .groupBy("sensor_id", "session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("readings").alias("readings"),
            )
        )
        table.upsert(sessions, batch, instead_of=affected)

    changes = readings.filter(all_not_null("sensor_id")).select("sensor_id", "event_ts")
    return MaterializedView(table, StreamJob(changes, process_batch))


def pm25_alerts(
    readings: DataFrame, path: str, raise_at: float = 35.0, clear_below: float = 25.0
) -> MaterializedView:
    """Build a view of PM2.5 alerts per sensor, raised and cleared in event-time order.

    In-order readings are processed incrementally from the sensor's stored open alert. A late
    reading can shift, split or add an alert, so the reading history is retained. The sensor's
    alerts are recomputed from the late reading, or from the start of the alert that contains it,
    up to a stored reading that clears any alert. Only the days in those ranges are scanned.
    """
    spark = readings.sparkSession
    table = KeyedTable(
        spark, f"{path}/alerts", ALERT_SCHEMA, ("sensor_id", "raised_at")
    )
    history = _open_history_table(readings, path)
    day_index = KeyedTable(
        spark, f"{path}/days", _SENSOR_DAY_SCHEMA, ("sensor_id", "day", "clears")
    )

    def recompute_alerts(batch_df: DataFrame, batch: Batch) -> None:
        ranges = written(_find_recompute_ranges(batch_df, day_index.read()))
        candidates = join_dimension(
            table.read(), ranges, ["sensor_id"], ["raised_at"], "inner"
        )
        ends_after_range_start = F.col("cleared_at").isNull() | (
            F.col("cleared_at") > F.col("earliest")
        )
        affected = candidates.filter(
            ends_after_range_start & _is_at_or_before_range_end("raised_at")
        )
        is_resumable = F.col("last_ts") < F.col("earliest")
        invalidated = affected.filter(~is_resumable).withColumn(
            "earliest", F.col("raised_at")
        )
        grouped_ranges = (
            invalidated.select(ranges.columns)
            .union(ranges)
            .groupBy("sensor_id", "until")
        )
        extended_ranges = written(
            grouped_ranges.agg(F.min("earliest").alias("earliest"))
        )

        input_readings = batch_df.unionByName(
            _read_history_in_ranges(history, day_index.read(), extended_ranges)
        )
        resumed_alerts = affected.filter(is_resumable).select(table.columns)
        alerts = detect_threshold_alerts(
            input_readings, raise_at, clear_below, resumed_alerts
        )
        table.upsert(alerts, batch, instead_of=affected)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if history.exists():
            recompute_alerts(batch_df, batch)
        else:
            table.upsert(
                detect_threshold_alerts(batch_df, raise_at, clear_below), batch
            )
        day = to_bucket_index("event_ts", DAY)
        clears_alert = F.col("value") < clear_below
        sensor_days = batch_df.groupBy(
            "sensor_id", day.alias("day"), clears_alert.alias("clears")
        )
        # Write these after the alerts, so a replayed batch that is already in them changes no alerts.
        day_index.upsert(sensor_days.agg(F.max("event_ts").alias("event_ts")), batch)
        history.append(batch_df, batch)

    changes = readings.filter(
        all_not_null("sensor_id") & is_valid_particulate(PM25)
    ).select(history.columns)
    return MaterializedView(table, StreamJob(changes, process_batch))


def fine_coarse_pairs(
    readings: DataFrame, path: str, tolerance: timedelta = timedelta(seconds=30)
) -> MaterializedView:
    """Build a view of all PM2.5 and PM10 reading pairs at the same location within ``tolerance``.

    A pair is appended by the batch that contains its second reading, however late that arrives.
    Spark supports stream-stream joins only in append mode, so each batch is instead joined with
    the stored readings for the days that it overlaps.
    """
    table = Table(readings.sparkSession, f"{path}/pairs", PARTICLE_PAIR_SCHEMA)
    history = _open_history_table(readings, path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        history_df = _read_rows_near_batch(history, batch_df, "event_ts", tolerance)
        pairs = pair_particulate_readings(
            batch_df, batch_df.unionByName(history_df), tolerance
        )
        if history.exists():
            pairs = pairs.unionByName(
                pair_particulate_readings(history_df, batch_df, tolerance)
            )
        # Write the history last, so a replayed batch is never paired with its own stored rows.
        table.append(pairs, batch)
        history.append(batch_df, batch)

    changes = filter_particle_readings(readings, PM25, PM10).select(history.columns)
    return MaterializedView(table, StreamJob(changes, process_batch))


def country_hourly(
    readings: DataFrame, path: str, locations: DataFrame
) -> MaterializedView:
    """Build a view of hourly aggregates per country and parameter, weighting sensors equally.

    The stream maintains an hourly mean per sensor. Each batch upserts the changed means and
    re-aggregates the affected country hours.
    """
    keys = ("hour_start", "country", "parameter_id")
    spark = readings.sparkSession
    table = KeyedTable(spark, f"{path}/country_hours", COUNTRY_HOUR_SCHEMA, keys)
    day = to_bucket_index("hour_start", DAY)
    sensor_hours = KeyedTable(
        spark, f"{path}/sensor_hours", SENSOR_HOUR_SCHEMA, (*keys, "sensor_id"), day=day
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        sensor_hours.upsert(batch_df, batch)
        aggregates = (
            _read_rows_near_batch(sensor_hours, batch_df, "hour_start")
            .groupBy(F.struct(*keys).alias("key"))
            .agg(
                F.count("*").alias("sensors"),
                F.sum("readings").alias("readings"),
                F.avg("avg_value").alias("avg_value"),
                F.max("avg_value").alias("max_sensor_avg"),
            )
        )
        affected_keys = batch_df.select(F.struct(*keys).alias("key")).distinct()
        table.upsert(
            aggregates.join(affected_keys, "key", "left_semi").select("key.*", "*"),
            batch,
        )

    countries = locations.select("location_id", "country")
    changes = (
        join_dimension(
            filter_measurements(readings), countries, ["location_id"], ["event_ts"]
        )
        .groupBy(
            "country",
            "parameter_id",
            floor_timestamp("event_ts", HOUR).alias("hour_start"),
            "sensor_id",
            F.window(WATERMARK_TS, format_interval(HOUR)),
        )
        .agg(F.count("*").alias("readings"), F.avg("value").alias("avg_value"))
    )
    return MaterializedView(
        table, StreamJob(changes.select(sensor_hours.columns), process_batch)
    )


def _has_unclamped_event_time() -> Column:
    """Return false for pre-1970 readings clamped for watermarking, whose windows would be wrong."""
    return (F.col("event_ts") == F.col(WATERMARK_TS)) | (F.unix_micros("event_ts") >= 0)


def _get_earliest_event_times(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id").agg(F.min("event_ts").alias("earliest"))


def _open_history_table(readings: DataFrame, path: str) -> Table:
    day = to_bucket_index("event_ts", DAY)
    return Table(
        readings.sparkSession,
        f"{path}/readings",
        PARTICLE_READING_SCHEMA,
        COMPACTION_INTERVAL,
        day,
    )


def _find_recompute_ranges(batch_df: DataFrame, day_index: DataFrame) -> DataFrame:
    """Return the time ranges to recompute for each sensor, from ``earliest`` to ``until``.

    New readings are grouped by ``until``, the time of the next indexed clearing reading, or null
    if there is none. A clearing reading resets the alert state, so nothing after it is affected.
    """
    clearing_readings = day_index.filter("clears").join(
        _get_earliest_event_times(batch_df), "sensor_id"
    )
    later_clears = clearing_readings.filter(
        F.col("event_ts") > F.col("earliest")
    ).groupBy("sensor_id")
    range_ends = written(later_clears.agg(F.collect_list("event_ts").alias("ends")))
    until = F.array_min(F.filter("ends", lambda end: end > F.col("event_ts"))).alias(
        "until"
    )
    joined = join_dimension(batch_df, range_ends, ["sensor_id"], ["event_ts"])
    return joined.groupBy("sensor_id", until).agg(F.min("event_ts").alias("earliest"))


def _is_at_or_before_range_end(time_col: str) -> Column:
    return F.col("until").isNull() | (F.col(time_col) <= F.col("until"))


def _read_history_in_ranges(
    history: Table, day_index: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Read the stored readings in ``ranges``, scanning only days with data for those sensors."""
    day = F.col("day")
    is_day_in_range = day.between(
        to_bucket_index("earliest", DAY), F.coalesce(to_bucket_index("until", DAY), day)
    )
    history_df = history.read(
        history.days_of(day_index.join(ranges, "sensor_id").filter(is_day_in_range))
    )
    # Use a literal for the global lower bound, so the scan can skip earlier files within those days.
    lower_bound = ranges.agg(F.unix_micros(F.min("earliest"))).first()[0]
    recent = history_df.filter(
        F.col("event_ts") >= F.timestamp_micros(F.lit(lower_bound))
    )
    joined = join_dimension(recent, ranges, ["sensor_id"], ["event_ts"], "inner")
    is_in_range = (F.col("event_ts") >= F.col("earliest")) & _is_at_or_before_range_end(
        "event_ts"
    )
    return joined.filter(is_in_range).select(history.columns)


def _read_rows_near_batch(
    table: Table, batch_df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Read a superset of the stored rows within ``margin`` of the batch's rows, pruning by day."""
    if not table.exists():
        return table.read()
    ts_us = F.unix_micros(time_col)
    margin_us = to_micros(margin)
    day_us = to_micros(DAY)
    ranges = (
        batch_df.groupBy(to_bucket_index(time_col, DAY))
        .agg(F.min(ts_us) - margin_us, F.max(ts_us) + margin_us)
        .collect()
    )
    _, starts, ends = zip(*ranges)
    days = {
        day
        for _, start, end in ranges
        for day in range(start // day_us, end // day_us + 1)
    }
    bounds = (F.timestamp_micros(F.lit(bound)) for bound in (min(starts), max(ends)))
    return table.read(days).filter(F.col(time_col).between(*bounds))
