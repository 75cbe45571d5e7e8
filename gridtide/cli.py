"""Command-line interface: one subcommand per job, with input and output locations as options."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtide import schemas
from gridtide.jobs.backfill import backfill
from gridtide.jobs.documents import export_histories, export_snapshots
from gridtide.jobs.end_to_end import run_pipeline
from gridtide.jobs.maintenance import archive_minutes, compact_log
from gridtide.jobs.master import load_cities
from gridtide.jobs.producer import ReadingsProducer
from gridtide.jobs.read_service import ReadService
from gridtide.jobs.repair import repair_feed
from gridtide.operators.sliding import POWER_WINDOW, SlidingWindow
from gridtide.plans import catalog
from gridtide.serving.lookups import StoreReader
from gridtide.serving.write_log import WriteLog, get_latest_writes
from gridtide.session import build_session
from gridtide.sources import requests as routes
from gridtide.sources.city_file import read_city_file
from gridtide.sources.tables import read_table, stream_files, stream_table
from gridtide.sources.topics import Topic, open_topic
from gridtide.storage.store import RETENTION_SECONDS, PowerStore
from gridtide.storage.table import publish
from gridtide.streaming.activity import ActivitySessions, SilenceAlerts
from gridtide.streaming.commits import CommittedWindows
from gridtide.streaming.consumer import BATCH_MESSAGES, ConsumerGroup
from gridtide.streaming.event_time import EventTimeWindows
from gridtide.streaming.leaders import MinuteLeaderboard
from gridtide.streaming.live import LiveStream
from gridtide.streaming.power import PowerStream
from gridtide.streaming.readings import (
    CityTotalsAggregator,
    ReadingEnricher,
    ReadingDeduplicator,
)

# Maps each ``follow`` job name to its streaming job class and source tables.
_STREAMING_JOBS = {
    "event-time-windows": (EventTimeWindows, ["meter_readings"]),
    "first-deliveries": (ReadingDeduplicator, ["meter_readings"]),
    "enriched-readings": (ReadingEnricher, ["meter_readings"]),
    "city-totals": (CityTotalsAggregator, ["meter_readings"]),
    "activity-sessions": (ActivitySessions, ["meter_readings"]),
    "silence-alerts": (SilenceAlerts, ["meter_readings"]),
    "minute-leaders": (MinuteLeaderboard, ["topic_messages"]),
    "committed-windows": (CommittedWindows, ["window_writes", "pointer_writes"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(), args)


def _load_cities(spark: SparkSession, args: Namespace) -> None:
    """Upsert a city master file into the store, creating the store if needed."""
    report = load_cities(
        read_city_file(spark, args.file), PowerStore(spark, args.store)
    )
    report.groupBy("action").count().show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish unsent readings to the topic, enriched with the store's master data."""
    cities = PowerStore(spark, args.store).cities.read()
    job = ReadingsProducer(cities, _open_topic(args), f"{args.store}/producer")
    readings = stream_files(spark, args.readings, schemas.METER_READINGS)
    job.run(readings, every_seconds=args.every)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the topic into the store, windowed by message timestamp."""
    store = PowerStore(spark, args.store)
    job = PowerStream(store, _window(args), args.grace, args.ttl)
    job.run(_open_topic(args).subscribe(spark), every_seconds=args.every)


def _live(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the topic into the store by processing time, expiring old windows."""
    job = LiveStream(PowerStore(spark, args.store), _window(args), args.ttl)
    with job.running(_open_topic(args).subscribe(spark)) as query:
        query.awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a named streaming job over a data folder."""
    job_class, tables = _STREAMING_JOBS[args.job]
    lookup_tables = (
        [read_table(spark, args.data, "cities")] if job_class is ReadingEnricher else []
    )
    job = job_class(spark, args.output, *lookup_tables)
    streams = (stream_table(spark, args.data, name) for name in tables)
    job.run(*streams, every_seconds=args.every)


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Archive a consumer group's unread messages from a stored topic and show its lag."""
    reader = spark.read.schema(schemas.TOPIC_MESSAGES).options(
        **dict(args.topic_option)
    )
    messages = reader.parquet(args.topic, recursiveFileLookup=True)
    group = ConsumerGroup(spark, args.output, args.group)
    group.consume(messages, args.batch_limit, args.start_offset)
    group.progress.read().orderBy("batch_no", ascending=False).show()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate readings, impute missing values and compute 15-minute totals per city."""
    repair_feed(_load_readings(spark, args), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute windows from archived readings and upsert them into the store."""
    store = PowerStore(spark, args.store)
    report = backfill(
        _load_readings(spark, args), store.cities.read(), store, _window(args)
    )
    report.groupBy("action").count().show()


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Compact the store to its unexpired windows and list the unreferenced folders."""
    print(*PowerStore(spark, args.store).expire(args.ttl, args.as_of), sep="\n")


def _get(spark: SparkSession, args: Namespace) -> None:
    """Print the JSON response for a single request."""
    if (args.number is None) == (args.route in (routes.BY_TIMESTAMP, routes.BY_CITY)):
        raise SystemExit(
            "by-timestamp and by-city take a number; the other routes take none"
        )
    reader = StoreReader(PowerStore(spark, args.store), args.ttl, args.as_of)
    match args.route:
        case routes.MOST_RECENT_TIMESTAMP:
            response = reader.latest_timestamp()
        case routes.RECENT:
            response = reader.latest_snapshot()
        case routes.BY_TIMESTAMP:
            response = reader.snapshot_at(args.number)
        case _:
            response = reader.city_history(args.number, args.limit)
    sys.stdout.writelines(response)
    print()


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Generate responses for every request in a request log."""
    requests = spark.read.schema(schemas.API_REQUESTS).parquet(args.requests)
    write_log = _load_write_log(spark, args, ttl_seconds=args.ttl, as_of=args.as_of)
    publish(
        ReadService(write_log, args.output).answer_all(requests),
        f"{args.output}/summary",
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export all snapshots and histories as JSON lines."""
    writes = _load_write_log(spark, args).writes
    export_snapshots(writes, f"{args.output}/snapshots")
    export_histories(writes, f"{args.output}/histories")


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Roll up the stored windows into an archive of minute totals."""
    archive_minutes(
        get_latest_writes(_load_write_log(spark, args).writes), args.output, args.window
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the live rows of a write log to a new table."""
    write_log = _load_write_log(spark, args, ttl_seconds=args.ttl, as_of=args.as_of)
    compact_log(write_log, args.output).groupBy().sum(
        "superseded", "expired", "retained"
    ).show()


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from a master file and readings to the histories of all cities."""
    lines = read_city_file(spark, args.file)
    histories = run_pipeline(lines, _load_readings(spark, args), args.output, args.ttl)
    publish(histories, f"{args.output}/histories")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder, write its result and show the first rows."""
    publish(catalog()[args.name](spark, args.data), args.output).show()


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.METER_READINGS).parquet(args.readings)


def _open_topic(args: Namespace) -> Topic:
    return open_topic(args.topic, dict(args.topic_option))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _window(args: Namespace) -> SlidingWindow:
    return SlidingWindow(args.window, args.slide)


def _load_write_log(spark: SparkSession, args: Namespace, **expiry_options) -> WriteLog:
    if args.store:
        return WriteLog.from_store(PowerStore(spark, args.store), **expiry_options)
    return WriteLog.from_tables(spark, args.data, **expiry_options)


def _build_option_parser(*flags: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    store = _build_option_parser(
        "--store", required=True, help="folder of the power store"
    )
    data = _build_option_parser(
        "--data", required=True, help="folder of the input tables"
    )
    output = _build_option_parser("--output", required=True, help="folder to write to")
    file = _build_option_parser("--file", required=True, help="city master file")
    readings = _build_option_parser(
        "--readings", required=True, help="Parquet table of meter readings"
    )
    requests = _build_option_parser(
        "--requests", required=True, help="Parquet table of requests"
    )
    topic = _build_option_parser(
        "--topic", required=True, help="folder or kafka://host/name"
    )
    topic.add_argument(
        "--topic-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    grace = _build_option_parser(
        "--grace", type=int, default=0, help="seconds to wait before closing a window"
    )
    optional_ttl = _build_option_parser(
        "--ttl", type=int, help="seconds to keep a window; default: for ever"
    )
    window = _build_option_parser(
        "--window", type=int, default=POWER_WINDOW.length_seconds, help="in seconds"
    )
    slide = _build_option_parser(
        "--slide", type=int, default=POWER_WINDOW.slide_seconds, help="in seconds"
    )
    every = _build_option_parser(
        "--every", type=int, help="seconds between batches; default: stop when done"
    )
    ttl = _build_option_parser(
        "--ttl", type=int, default=RETENTION_SECONDS, help="seconds to keep a window"
    )
    as_of = _build_option_parser(
        "--as-of", type=datetime.fromisoformat, help="default: time of the newest data"
    )
    limit = _build_option_parser(
        "--limit", type=int, default=routes.HISTORY_LENGTH, help="length of a history"
    )
    route = _build_option_parser("route", choices=routes.ROUTES)
    number = _build_option_parser(
        "number", type=int, nargs="?", help="epoch milliseconds or city id"
    )
    job = _build_option_parser("job", choices=_STREAMING_JOBS)
    query_name = _build_option_parser(
        "name", choices=catalog(), metavar="name", help="one of: %(choices)s"
    )

    consumer = _build_option_parser(
        "--group", required=True, help="name of the consumer group"
    )
    consumer.add_argument(
        "--start-offset", type=int, help="for a new group; default: the earliest"
    )
    consumer.add_argument(
        "--batch-limit", type=int, default=BATCH_MESSAGES, help="in messages"
    )

    log_source = argparse.ArgumentParser(add_help=False)
    source_group = log_source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="folder of the power store")
    source_group.add_argument(
        "--data", help="folder with the tables window_writes and pointer_writes"
    )

    commands = {
        "load-cities": (_load_cities, [file, store]),
        "publish": (_publish, [readings, store, topic, every]),
        "stream": (_stream, [topic, store, window, slide, grace, optional_ttl, every]),
        "live": (_live, [topic, store, window, slide, ttl]),
        "follow": (_follow, [job, data, output, every]),
        "consume": (_consume, [topic, consumer, output]),
        "repair": (_repair, [readings, output]),
        "backfill": (_backfill, [readings, store, window, slide]),
        "expire": (_expire, [store, ttl, as_of]),
        "get": (_get, [route, number, limit, store, ttl, as_of]),
        "answer": (_answer, [requests, log_source, output, ttl, as_of]),
        "export": (_export, [log_source, output]),
        "archive": (_archive, [log_source, output, window]),
        "compact": (_compact, [log_source, output, ttl, as_of]),
        "run-all": (_run_all, [file, readings, output, ttl]),
        "query": (_query, [query_name, data, output]),
    }
    parser = argparse.ArgumentParser(prog="gridtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (handler, parents) in commands.items():
        subparser = subparsers.add_parser(
            command, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
    return parser
