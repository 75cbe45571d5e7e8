"""Queries that run a streaming job over the stored tables and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, unix_millis

from gridtide.files import create_scratch_folder
from gridtide.jobs.end_to_end import run_pipeline
from gridtide.schemas import ATTRIBUTES
from gridtide.serving.lookups import StoreReader
from gridtide.sources.tables import read_table, stream_table
from gridtide.storage.store import RETENTION_SECONDS, PowerStore
from gridtide.streaming.activity import ActivitySessions, SilenceAlerts
from gridtide.streaming.commits import CommittedWindows
from gridtide.streaming.consumer import ConsumerGroup
from gridtide.streaming.drill import run_restart_drill
from gridtide.streaming.event_time import EventTimeWindows
from gridtide.streaming.leaders import MinuteLeaderboard
from gridtide.streaming.live import LiveStream
from gridtide.streaming.polls import replay_with_polls
from gridtide.streaming.power import PowerStream
from gridtide.streaming.readings import (
    CityTotalsAggregator,
    ReadingEnricher,
    ReadingDeduplicator,
)
from gridtide.streaming.replay import Replay


def power_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the topic and return the by-time table, flagging rows at the pointer."""
    store = PowerStore(spark, create_scratch_folder(spark))
    PowerStream(store).catch_up(stream_table(spark, data_dir, "topic_messages"))
    pointer = store.pointer.read().agg(F.max("timewindow")).scalar()
    return store.by_time.read().withColumn("is_latest", col("timewindow") == pointer)


def power_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the main job before a pointer write, restart it, and return the by-city table."""
    messages = read_table(spark, data_dir, "topic_messages")
    return run_restart_drill(messages, create_scratch_folder(spark)).all_series()


def power_stream_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of polling the store every five minutes while the main job runs."""
    return replay_with_polls(
        read_table(spark, data_dir, "topic_messages"), create_scratch_folder(spark)
    )


def power_stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with a one-hour TTL and a restart.

    Returns the retained and expired power for each city.
    """
    replay = Replay.in_parts(read_table(spark, data_dir, "topic_messages"), 3)
    store = PowerStore(spark, create_scratch_folder(spark))
    with PowerStream(store, ttl_seconds=RETENTION_SECONDS).running(
        replay.stream
    ) as query:
        for _ in replay.waiting[:-1]:
            replay.deliver(query)
    return (
        PowerStream(store, ttl_seconds=RETENTION_SECONDS)
        .catch_up(replay.release())
        .accounts()
    )


def topic_consumer_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in four batches, restarting after two, and return each message's batch."""
    messages = read_table(spark, data_dir, "topic_messages")
    batch_size = max(-(-messages.count() // 4), 1)
    folder = create_scratch_folder(spark)
    ConsumerGroup(spark, folder, "archiver").consume(
        messages, batch_size, max_batches=2
    )
    archived = (
        ConsumerGroup(spark, folder, "archiver")
        .consume(messages, batch_size)
        .archived()
    )
    return archived.select(
        "msg_offset",
        "msg_time",
        md5("msg_value").alias("value_md5"),
        "batch_no",
        "run_no",
        "lag",
    )


def power_stream_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic to the live job in five bursts, let it drain, and return the live rows."""
    job = LiveStream(PowerStore(spark, create_scratch_folder(spark)))
    job.play(Replay.in_parts(read_table(spark, data_dir, "topic_messages"), 5))
    return job.store.by_time.read(job.retained())


def stream_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's sliding windows with a 30 s grace period to reduce late corrections."""
    job = PowerStream(PowerStore(spark, create_scratch_folder(spark)), grace_seconds=30)
    return job.catch_up(
        stream_table(spark, data_dir, "topic_messages")
    ).store.by_time.read()


def topic_to_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, then read the snapshot at the store's pointer, as a dashboard poll does."""
    store = PowerStore(spark, create_scratch_folder(spark))
    PowerStream(store).catch_up(stream_table(spark, data_dir, "topic_messages"))
    reader = StoreReader(store)
    return reader.window(reader.pointer_ms).select(
        unix_millis("timewindow").alias("timestamp_ms"), "city_id", *ATTRIBUTES, "power"
    )


def master_file_to_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the master file and raw readings to each city's latest 60 windows."""
    lines = read_table(spark, data_dir, "city_file_lines")
    return run_pipeline(
        lines,
        read_table(spark, data_dir, "meter_readings"),
        create_scratch_folder(spark),
    )


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum readings by event-time window, allowing 10 s of lateness after the window ends."""
    job = EventTimeWindows(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "meter_readings")).windows.read()


def stream_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings, keeping the first delivery of each."""
    job = ReadingDeduplicator(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "meter_readings")).readings.read()


def stream_readings_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed reading with its city's attributes."""
    job = ReadingEnricher(
        spark, create_scratch_folder(spark), read_table(spark, data_dir, "cities")
    )
    return job.catch_up(stream_table(spark, data_dir, "meter_readings")).readings.read()


def stream_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's running total, its latest reading, and whether it is still reporting."""
    job = CityTotalsAggregator(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "meter_readings")).with_activity()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's readings with a maximum gap of 15 s."""
    job = ActivitySessions(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "meter_readings")).sessions.read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's reporting gaps longer than five minutes, including ongoing ones."""
    job = SilenceAlerts(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "meter_readings")).alerts.read()


def stream_minute_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by power usage for each minute of the topic."""
    job = MinuteLeaderboard(spark, create_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).board.read()


def stream_committed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window writes whose batch wrote its pointer within a minute, with the commit time."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("window_writes", "pointer_writes")
    )
    job = CommittedWindows(spark, create_scratch_folder(spark)).catch_up(*streams)
    return job.committed.read().drop("written_at")
