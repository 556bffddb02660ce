"""The polling cycle: read landed pages from each sensor's cursor, publish events, save cursors.

Delivery is at-least-once: cursors are saved only after the events are stored. After a crash between
the two steps, the next cycle republishes those events and deduplication removes the extra copies.

A cycle records each page's maximum event time when it first parses the page. Later cycles reparse
it only if that time is at or after the sensor's current cursor, even if the cursor was rewound.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.times import to_timestamp_literal
from airshed.operators.discovery import Scope
from airshed.operators.joins import fits_broadcast
from airshed.operators.messages import parse_events, raw_messages
from airshed.operators.polling import (
    Poll,
    advanced_cursors,
    compute_cycle_totals,
    find_pending_pages,
    is_new_event,
    extract_new_events,
    filter_pages_by_id,
    page_events,
    compute_sensor_progress,
    with_start_time,
)
from airshed.operators.readings import EVENT_FIELDS, READING_KEY
from airshed.plans.ingest.catalog import discover_sensors
from airshed.plans.loading import load_cursors, load_page_spans, load_registry
from airshed.plans.settings import CYCLE_SCOPE, POLL_CONFIG
from airshed.schemas import CURSOR_SCHEMA
from airshed.sources.inputs import read_input
from airshed.sources.tables import COMPACTION_INTERVAL, Table
from airshed.sources.topics import FolderTopic, Topic
from airshed.workspace import materialize, make_scratch_path

log = logging.getLogger(__name__)

FIRST_CYCLE_AT = datetime(2025, 3, 11, 6, tzinfo=UTC)

_PARSED_PAGE_SCHEMA = "page_id BIGINT, newest_ts TIMESTAMP"


@dataclass(frozen=True)
class CycleReport:
    """Totals for one polling cycle. Event counts include null values and duplicates."""

    events_sent: int
    sensors_with_data: int
    sensors_read: int


@dataclass(frozen=True)
class Poller:
    """Publishes new measurements from the sensors in ``registry`` to ``topic``.

    ``parsed`` and ``loaded`` hold each page's ``newest_ts``, as recorded by polling cycles and
    landing loads respectively.
    """

    registry: DataFrame
    cursors: Table
    parsed: Table
    loaded: DataFrame
    topic: Topic
    poll: Poll

    @classmethod
    def resumed(
        cls, registry: DataFrame, data_dir: str, work_dir: str, topic: Topic, poll: Poll
    ) -> "Poller":
        """Create a poller that resumes from the state in ``work_dir``."""
        spark = registry.sparkSession
        parsed_pages = Table(
            spark, f"{work_dir}/parsed_pages", _PARSED_PAGE_SCHEMA, COMPACTION_INTERVAL
        )
        loaded_pages = load_page_spans(spark, data_dir).select(parsed_pages.columns)
        return cls(
            registry,
            open_cursor_table(spark, data_dir, work_dir),
            parsed_pages,
            loaded_pages,
            topic,
            poll,
        )

    def run_cycle(self, pages: DataFrame) -> CycleReport:
        """Publish the new events in ``pages``, and then save the cursors."""
        progress = self.publish(pages)
        self.cursors.replace(advanced_cursors(self.cursors.read(), progress))
        report = CycleReport(**compute_cycle_totals(progress).first().asDict())
        log.info("Finished a polling cycle: %s", report)
        return report

    def publish(self, pages: DataFrame) -> DataFrame:
        """Publish the new events and return each sensor's progress, without saving the cursors."""
        starts = with_start_time(self.registry, self.cursors.read(), self.poll)
        pending_pages, events = self._parse_due(pages, starts)
        messages = raw_messages(
            events.withColumn("new", is_new_event()), "sensor_id", "event_ts", "new"
        )
        messages = messages.withColumn(
            "payload", F.when(F.col("new"), F.col("payload"))
        ).persist()
        try:
            new_messages = messages.filter("new")
            self.topic.append(new_messages.drop("sensor_id", "event_ts", "new"))
            by_page = messages.groupBy(F.col("msg_id").alias("page_id"))
            max_ts_per_page = by_page.agg(F.max("event_ts").alias("newest_ts"))
            self.parsed.append(
                pending_pages.filter("unseen").join(max_ts_per_page, "page_id", "left")
            )
            return materialize(compute_sensor_progress(new_messages, self.registry))
        finally:
            messages.unpersist()

    def _parse_due(
        self, pages: DataFrame, starts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the list of pages that may contain new events, and all events in those pages."""
        known_pages = self.parsed.read().unionByName(self.loaded)
        pending_pages = find_pending_pages(pages, starts, known_pages)
        if known_pages.inputFiles():
            pages, pending_pages = filter_pages_by_id(pages, pending_pages)
            if not fits_broadcast(starts):
                # A non-broadcast join needs page counts per sensor; the saved list avoids a scan.
                return pending_pages, page_events(
                    pages, starts, self.poll, listed=pending_pages
                )
        return pending_pages, page_events(pages, starts, self.poll)


def open_cursor_table(spark: SparkSession, data_dir: str, work_dir: str) -> Table:
    """Open the cursor table in ``work_dir``, seeding it from ``data_dir`` on first use."""
    cursor_table = Table(spark, f"{work_dir}/cursors", CURSOR_SCHEMA)
    cursor_table.start_from(load_cursors(spark, data_dir))
    return cursor_table


def poll_once(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    topic: Topic,
    scope: Scope,
    poll: Poll,
) -> CycleReport:
    """Discover the scope's sensors and run one cycle, keeping all state in ``work_dir``."""
    registry = discover_sensors(spark, data_dir, work_dir, scope)
    poller = Poller.resumed(registry, data_dir, work_dir, topic, poll)
    return poller.run_cycle(read_input(spark, data_dir, "measurement_pages"))


def ingest_cycle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scope: Scope = CYCLE_SCOPE,
    poll: Poll = POLL_CONFIG,
) -> DataFrame:
    """Run one full polling cycle, publishing to a raw topic in ``work_dir``, and return its events."""
    work_dir = work_dir or make_scratch_path(spark, "cycle")
    raw_topic = FolderTopic(spark, f"{work_dir}/raw")
    poll_once(spark, data_dir, work_dir, raw_topic, scope, poll)
    return parse_events(raw_topic.read()).select(*EVENT_FIELDS)


def ingest_crash_recovery(
    spark: SparkSession,
    data_dir: str,
    first_cycle_at: datetime = FIRST_CYCLE_AT,
    poll: Poll = POLL_CONFIG,
) -> DataFrame:
    """Simulate a crash between publishing and saving cursors, to show that no reading is lost.

    The first cycle completes on the pages fetched before ``first_cycle_at``, the second stops after
    publishing, and the third restarts from persisted state only. Returns each sensor's count of
    distinct ``readings`` in the topic, its earliest event time and its final cursor.
    """
    work_dir = make_scratch_path(spark, "recovery")
    pages = read_input(spark, data_dir, "measurement_pages")

    def start_poller() -> Poller:
        topic = FolderTopic(spark, f"{work_dir}/raw")
        return Poller.resumed(
            load_registry(spark, data_dir), data_dir, work_dir, topic, poll
        )

    start_poller().run_cycle(
        pages.filter(F.col("fetched_at") < to_timestamp_literal(first_cycle_at))
    )
    start_poller().publish(pages)
    restarted_poller = start_poller()
    restarted_poller.run_cycle(pages)

    return (
        parse_events(restarted_poller.topic.read(), fields=())
        .select(*READING_KEY)
        .distinct()
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), F.min("event_ts").alias("first_ts"))
        .join(restarted_poller.cursors.read(), "sensor_id", "left")
    )


def normalize_measurements(
    spark: SparkSession, data_dir: str, poll: Poll = POLL_CONFIG
) -> DataFrame:
    """Flatten all landed measurement pages of registered sensors into raw events."""
    pages = read_input(spark, data_dir, "measurement_pages")
    events = page_events(pages, load_registry(spark, data_dir), poll)
    return events.select("page_id", "pos", *EVENT_FIELDS)


def incremental_readings(
    spark: SparkSession, data_dir: str, poll: Poll = POLL_CONFIG
) -> DataFrame:
    """List the measurements that a cycle over the whole network would send, without publishing."""
    pages = read_input(spark, data_dir, "measurement_pages")
    events = extract_new_events(
        pages, load_registry(spark, data_dir), load_cursors(spark, data_dir), poll
    )
    return events.select("page_id", "pos", *READING_KEY, "location_id", "value")


def _compute_network_progress(
    spark: SparkSession, data_dir: str, cursors: DataFrame, poll: Poll
) -> DataFrame:
    registry = load_registry(spark, data_dir)
    pages = read_input(spark, data_dir, "measurement_pages")
    return compute_sensor_progress(
        extract_new_events(pages, registry, cursors, poll), registry
    )


def advance_cursors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll: Poll = POLL_CONFIG,
) -> DataFrame:
    """Advance each sensor's cursor to its latest measurement, and save the cursor table."""
    cursor_table = open_cursor_table(
        spark, data_dir, work_dir or make_scratch_path(spark, "cursors")
    )
    previous_cursors = cursor_table.read()
    cursor_table.replace(
        advanced_cursors(
            previous_cursors,
            _compute_network_progress(spark, data_dir, previous_cursors, poll),
        )
    )
    return (
        cursor_table.read()
        .join(
            previous_cursors.withColumnRenamed("cursor_ts", "previous_ts"),
            "sensor_id",
            "left",
        )
        .select("sensor_id", "previous_ts", "cursor_ts")
    )


def sensor_poll_progress(
    spark: SparkSession, data_dir: str, poll: Poll = POLL_CONFIG
) -> DataFrame:
    """Report each sensor's backlog: the number of pending events and their latest event time."""
    progress = _compute_network_progress(
        spark, data_dir, load_cursors(spark, data_dir), poll
    )
    return progress.fillna(0, ["events"])


def ingest_stats(
    spark: SparkSession, data_dir: str, poll: Poll = POLL_CONFIG
) -> DataFrame:
    """Report the totals of a polling cycle over the whole network, without publishing."""
    return compute_cycle_totals(
        _compute_network_progress(spark, data_dir, load_cursors(spark, data_dir), poll)
    )
