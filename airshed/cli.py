"""Ingest, clean, serve and analyse air-quality sensor readings on Apache Spark."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from airshed.functions.scopes import DEFAULT_RADIUS_M
from airshed.functions.times import HOUR, MINUTE
from airshed.jobs import JOBS
from airshed.operators.discovery import Scope
from airshed.operators.polling import Poll
from airshed.operators.readings import ALLOWED_LATENESS
from airshed.plans.ingest.cycle import poll_once
from airshed.plans.ingest.landing import load_landed_pages
from airshed.plans.loading import CLEAN_READINGS_CONF_KEY
from airshed.schemas import DEAD_LETTER_SCHEMA, MESSAGE_SCHEMA
from airshed.session import build_session, using_settings
from airshed.sources.serving import ItemStore, create_dynamodb_store, open_serving_table
from airshed.sources.topics import FolderTopic, KafkaTopic, Topic
from airshed.streaming.application import Outputs, build_application


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    options.command(options)


def jobs(options: Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in JOBS.items():
        print(f"{name:30} {_get_doc_summary(job)}")


def run(options: Namespace) -> None:
    """Run one job over the input tables, and save or show its result."""
    job = JOBS[options.job]
    if options.work:
        if "work_dir" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} keeps nothing from run to run; leave out --work."
            )
        job = partial(job, work_dir=options.work)
    spark = build_session()
    conf = (
        {CLEAN_READINGS_CONF_KEY: options.clean_readings}
        if options.clean_readings
        else {}
    )
    with using_settings(spark, conf):
        result_df = job(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def load(options: Namespace) -> None:
    """Append newly landed API responses to the input tables."""
    load_landed_pages(build_session(), options.landing, options.data, options.work)


def poll(options: Namespace) -> None:
    """Run one polling cycle: discover sensors, publish their new events, save the cursors."""
    scope = Scope(options.centre, options.radius_m, options.bbox, options.codes)
    config = Poll(
        as_of=options.as_of or datetime.now(UTC),
        lookback=options.lookback_hours * HOUR,
        source=options.source,
        default_coordinates=scope.centre_coordinates,
    )
    spark = build_session()
    raw_topic = _open_topic(spark, options, options.raw_topic)
    print(poll_once(spark, options.data, options.work, raw_topic, scope, config))


def stream(options: Namespace) -> None:
    """Turn the raw topic into clean records, window revisions, serving items and dead letters."""
    spark = build_session()
    sinks = Outputs(
        clean=_open_topic(spark, options, options.clean_topic),
        revisions=_open_topic(spark, options, options.revision_topic),
        serving=_open_serving_store(spark, options),
        dead_letters=_open_topic(
            spark, options, options.dead_letter_topic, DEAD_LETTER_SCHEMA
        ),
    )
    lead_minutes = options.clock_lead_minutes
    job = build_application(
        _open_topic(spark, options, options.raw_topic).read_stream(),
        sinks,
        lateness=options.lateness_minutes * MINUTE,
        window=options.window_minutes * MINUTE,
        clock_lead=None if lead_minutes is None else lead_minutes * MINUTE,
    )
    checkpoint = options.checkpoint or f"{options.work}/checkpoint"
    if options.once:
        print(job.catch_up(checkpoint))
    else:
        job.start(
            checkpoint, timedelta(seconds=options.every_seconds)
        ).awaitTermination()


def compact(options: Namespace) -> None:
    """Fold all upserts into one copy of the Parquet serving store. Stop the stream first."""
    open_serving_table(build_session(), f"{options.work}/serving").compact()


def _open_topic(
    spark: SparkSession, options: Namespace, name: str, schema: str = MESSAGE_SCHEMA
) -> Topic:
    if options.kafka:
        kafka_options = dict(option.split("=", 1) for option in options.kafka_option)
        return KafkaTopic(spark, options.kafka, name, kafka_options)
    return FolderTopic(spark, f"{options.work}/{name}", schema)


def _open_serving_store(spark: SparkSession, options: Namespace) -> ItemStore:
    if options.dynamodb_table:
        return create_dynamodb_store(
            options.dynamodb_table,
            region_name=options.dynamodb_region,
            endpoint_url=options.dynamodb_endpoint,
        )
    return open_serving_table(spark, f"{options.work}/serving")


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airshed",
        description=__doc__,
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_groups in {
        jobs: (),
        run: (_data_option, _run_options),
        load: (_landing_option, _data_option, _work_option),
        poll: (_data_option, _work_option, _broker_options, _poll_options),
        stream: (_work_option, _broker_options, _stream_options, _output_options),
        compact: (_work_option,),
    }.items():
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser.add_argument)
    return parser


def _landing_option(add: Callable) -> None:
    add("--landing", required=True, help="folder of landed API responses")


def _data_option(add: Callable) -> None:
    add("--data", required=True, help="folder of the input tables")


def _work_option(add: Callable) -> None:
    add("--work", required=True, help="folder of all that lasts from run to run")


def _run_options(add: Callable) -> None:
    add("job", choices=JOBS, metavar="JOB", help="a name from `airshed jobs`")
    add(
        "--output",
        help="new folder for the result as Parquet; without it, a few rows are shown",
    )
    add(
        "--work",
        help="folder in which the job keeps its tables, and from which it resumes",
    )
    add(
        "--clean-readings",
        help="table of backfill_clean_readings to read instead of the archive",
    )


def _broker_options(add: Callable) -> None:
    add(
        "--kafka",
        metavar="SERVERS",
        help="brokers; without them, topics are folders in --work",
    )
    add(
        "--kafka-option",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="repeatable",
    )
    add("--raw-topic", default="raw")


def _poll_options(add: Callable) -> None:
    add(
        "--centre",
        metavar="LAT,LON",
        help="also stands in for coordinates that a record lacks",
    )
    add("--radius-m", type=float, default=DEFAULT_RADIUS_M, help="default: %(default)s")
    add(
        "--bbox",
        metavar="WEST,SOUTH,EAST,NORTH",
        help="overrides the radius; write --bbox=...",
    )
    add(
        "--codes",
        help="poll only locations that measure one of these, such as pm25,no2",
    )
    add(
        "--lookback-hours",
        type=float,
        default=Poll.lookback / HOUR,
        help="default: %(default)s",
    )
    add(
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO 8601 time with a zone; default: now",
    )
    add("--source", default=Poll.source, help="name of the feed; default: %(default)s")


def _stream_options(add: Callable) -> None:
    default_lateness = ALLOWED_LATENESS / MINUTE
    add("--once", action="store_true", help="process what is waiting, then stop")
    add(
        "--every-seconds",
        type=float,
        default=0,
        help="time between batches; default: none",
    )
    add("--checkpoint", help="default: checkpoint in --work")
    add(
        "--lateness-minutes",
        type=float,
        default=default_lateness,
        help="default: %(default)s",
    )
    add("--window-minutes", type=float, default=1, help="default: %(default)s")
    add(
        "--clock-lead-minutes",
        type=float,
        help="reject readings timed this far after arrival",
    )


def _output_options(add: Callable) -> None:
    add("--clean-topic", default="clean")
    add("--revision-topic", default="revisions")
    add("--dead-letter-topic", default="dead_letters")
    add("--dynamodb-table", help="without it, the serving store is Parquet in --work")
    add("--dynamodb-region")
    add("--dynamodb-endpoint")
