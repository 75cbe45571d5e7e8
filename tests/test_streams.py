"""Tests that streaming jobs match batch results under reordering, batching, failure and restart."""

import random
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gridtide import schemas
from gridtide.files import OwnFolder
from gridtide.jobs.producer import ReadingsProducer
from gridtide.operators.ordered import top_per_group
from gridtide.operators.sliding import SlidingWindow
from gridtide.plans import streams_sql
from gridtide.serving.lookups import StoreReader
from gridtide.sources.tables import read_table, stream_table
from gridtide.sources.topics import FolderTopic
from gridtide.storage.store import PowerStore
from gridtide.streaming import drill, polls
from gridtide.streaming.activity import ActivitySessions, SilenceAlerts
from gridtide.streaming.commits import CommittedWindows
from gridtide.streaming.consumer import ConsumerGroup
from gridtide.streaming.drill import run_restart_drill, run_until_stopped
from gridtide.streaming.event_time import EventTimeWindows
from gridtide.streaming.leaders import MinuteLeaderboard
from gridtide.streaming.live import LiveStream
from gridtide.streaming.power import PowerStream
from gridtide.streaming.readings import (
    CityTotalsAggregator,
    ReadingEnricher,
    ReadingDeduplicator,
)
from gridtide.streaming.replay import Replay
from tests.example import (
    CITIES,
    MESSAGES,
    READINGS,
    EXPECTED_WINDOWS,
    make_message,
    make_window_row,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    append_table_file,
    assert_matches_sql,
    at,
    document,
    make_df,
    to_epoch_millis,
    collect_tuples,
)

NUM_BATCHES = 3


def read_window_sums(table):
    return collect_tuples(table.read().select("timewindow", "city_id", "power"))


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a table and returns its streaming DataFrame."""

    def append_and_stream(table_name, rows):
        append_table_file(tmp_path, table_name, rows)
        return stream_table(spark, str(tmp_path), table_name)

    return append_and_stream


@pytest.fixture
def rough_ride(feed, monkeypatch):
    """Return a function that runs a job on randomly ordered input, restarting it for each batch.

    In the middle batch, a failure is injected after every write and the job is restarted.
    """
    original_rename = OwnFolder.rename

    def rename_and_fail(folder, target):
        original_rename(folder, target)
        raise OSError("Made to fail")

    def run_with_failures(job_factory, *table_names):
        tables = generate_edge_case_tables()
        for name in table_names:
            random.Random(name).shuffle(tables[name])
        failures = 0
        for batch in range(NUM_BATCHES):
            streams = [
                feed(name, tables[name][batch::NUM_BATCHES]) for name in table_names
            ]
            monkeypatch.setattr(
                OwnFolder, "rename", rename_and_fail if batch == 1 else original_rename
            )
            while True:
                try:
                    job = job_factory().catch_up(*streams)
                    break
                except (StreamingQueryException, OSError) as error:
                    failures += 1
                    assert "Made to fail" in str(error) and failures < 20
        assert failures
        return job

    return run_with_failures


def test_power_stream_matches_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(lambda: PowerStream(PowerStore(spark, output)), "topic_messages")
    by_time_sql = f"SELECT * EXCLUDE (is_latest) FROM ({streams_sql.POWER_STREAM_JOB})"
    assert_matches_sql(job.store.by_time.read(), by_time_sql, odd_dir)
    assert_matches_sql(
        job.store.all_series(), streams_sql.POWER_STREAM_RESTART, odd_dir
    )
    offsets = [row[0] for row in collect_tuples(job.rejected.read())]
    assert len(offsets) == len(set(offsets)) == 46


def test_power_stream_enforces_store_ttl(spark, rough_ride, output, odd_dir):
    job = rough_ride(
        lambda: PowerStream(PowerStore(spark, output), ttl_seconds=3600),
        "topic_messages",
    )
    assert_matches_sql(job.accounts(), streams_sql.POWER_STREAM_RETENTION, odd_dir)
    assert job.accounts().filter("expired_power > 0").count()
    for table in (job.panes, job.closed, job.dropped, *job.store.window_tables):
        assert not table.replaced_folders()


def test_windows_expire_while_job_runs(spark, output):
    messages_df = make_df(
        spark,
        [make_message(n, 100 * n, 1, 1.0) for n in range(4)],
        schemas.TOPIC_MESSAGES,
    )
    job = PowerStream(PowerStore(spark, output), ttl_seconds=150)
    replay = Replay.by_offset(messages_df, 1)
    with job.running(replay.stream) as query:
        while replay.waiting:
            replay.deliver(query)
        assert (
            read_window_sums(job.store.by_time)[0]
            == read_window_sums(job.store.by_city)[0]
            == (at(101), 1, 1.0)
        )


def test_consumer_group_resumes_after_failure_and_tracks_own_offsets(spark, output):
    def fail(*_):
        raise OSError("Made to fail")

    messages_df = make_df(spark, MESSAGES, schemas.TOPIC_MESSAGES)
    failing_group = ConsumerGroup(spark, output, "one")
    failing_group.progress.append = fail
    with pytest.raises(StreamingQueryException, match="Made to fail"):
        failing_group.consume(messages_df, batch_limit=4)
    for _ in range(2):
        group = ConsumerGroup(spark, output, "one").consume(messages_df, batch_limit=4)
    assert collect_tuples(group.topic.read(spark)) == MESSAGES
    assert collect_tuples(group.progress.read().drop("run_no")) == [
        (1, 0, 3, 4, 2),
        (2, 4, 5, 2, 0),
    ]
    other_group = ConsumerGroup(spark, output, "other").consume(
        messages_df, start_offset=5
    )
    assert collect_tuples(other_group.topic.read(spark)) == MESSAGES[5:]
    job = PowerStream(PowerStore(spark, f"{output}/store")).catch_up(
        group.topic.subscribe(spark)
    )
    assert read_window_sums(job.store.by_time) == EXPECTED_WINDOWS


def test_event_time_windows_match_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(lambda: EventTimeWindows(spark, output), "meter_readings")
    assert_matches_sql(
        job.windows.read(), streams_sql.STREAM_EVENT_TIME_WINDOWS, odd_dir
    )
    late_df = job.late_readings.read().drop("missed_windows")
    assert_matches_sql(late_df, streams_sql.LATE_READINGS, odd_dir)


def test_deduplicated_readings_match_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(lambda: ReadingDeduplicator(spark, output), "meter_readings")
    assert_matches_sql(job.readings.read(), streams_sql.STREAM_READINGS_DEDUP, odd_dir)


def test_enriched_readings_match_batch(spark, rough_ride, output, odd_dir):
    cities_df = read_table(spark, odd_dir, "cities")
    job = rough_ride(
        lambda: ReadingEnricher(spark, output, cities_df), "meter_readings"
    )
    assert_matches_sql(job.readings.read(), streams_sql.STREAM_READINGS_ENRICH, odd_dir)


def test_city_totals_match_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(lambda: CityTotalsAggregator(spark, output), "meter_readings")
    assert_matches_sql(job.with_activity(), streams_sql.STREAM_CITY_TOTALS, odd_dir)


def test_activity_sessions_match_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(lambda: ActivitySessions(spark, output), "meter_readings")
    assert_matches_sql(
        job.sessions.read(), streams_sql.STREAM_ACTIVITY_SESSIONS, odd_dir
    )


def test_silence_alerts_match_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(lambda: SilenceAlerts(spark, output), "meter_readings")
    assert_matches_sql(job.alerts.read(), streams_sql.STREAM_SILENCE_ALERTS, odd_dir)
    all_versions_df = job.alerts.scan(job.alerts.commits()).drop("commit")
    assert all_versions_df.count() == all_versions_df.distinct().count()


def test_minute_leaderboard_matches_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(lambda: MinuteLeaderboard(spark, output), "topic_messages")
    assert_matches_sql(job.board.read(), streams_sql.STREAM_MINUTE_LEADERS, odd_dir)


def test_committed_windows_match_batch(spark, rough_ride, output, odd_dir):
    job = rough_ride(
        lambda: CommittedWindows(spark, output), "window_writes", "pointer_writes"
    )
    committed_df = job.committed.read()
    uncommitted_df = job.uncommitted.read()
    assert_matches_sql(
        committed_df.drop("written_at"), streams_sql.STREAM_COMMITTED_WINDOWS, odd_dir
    )
    assert_matches_sql(
        uncommitted_df.select("write_id"), streams_sql.UNCOMMITTED_WRITES, odd_dir
    )


def test_silence_alert_opens_after_threshold_and_closes_when_city_resumes(
    spark, feed, output
):
    def process_readings(*readings):
        rows = [
            (second, None, city_id, None, at(second)) for second, city_id in readings
        ]
        job = SilenceAlerts(spark, output).catch_up(feed("meter_readings", rows))
        return collect_tuples(job.alerts.read())

    assert process_readings((0, 1), (300, 2)) == []
    assert process_readings((301, None)) == [(1, at(0), None)]
    assert process_readings((400, 1)) == [(1, at(0), at(400))]
    spells_table = SilenceAlerts(spark, output).spells
    assert collect_tuples(
        spells_table.scan(spells_table.commits()[-1:]).select("city_id")
    ) == [(1,)]
    assert process_readings((600, 1)) == [(1, at(0), at(400))]
    assert process_readings((601, 1)) == [(1, at(0), at(400)), (2, at(300), None)]


def test_pointer_advances_only_for_valid_input_after_both_layouts_are_written(
    spark, feed, output
):
    store = PowerStore(spark, output)
    PowerStream(store).catch_up(feed("topic_messages", MESSAGES[:3]))
    assert not run_until_stopped(
        feed("topic_messages", [(8, at(99), None, None)]), output
    )
    assert run_until_stopped(feed("topic_messages", MESSAGES[3:]), output)
    assert (
        read_window_sums(store.by_time)
        == read_window_sums(store.by_city)
        == EXPECTED_WINDOWS[:45]
    )
    assert StoreReader(store).pointer_ms == to_epoch_millis(16)

    PowerStream(store).catch_up(feed("topic_messages", [(9, at(99), None, None)]))
    assert (
        read_window_sums(store.by_time)
        == read_window_sums(store.by_city)
        == EXPECTED_WINDOWS
    )
    assert collect_tuples(store.pointer.read()) == [
        (at(end),) for end in (1, 16, 30, 55)
    ]


def test_restart_drill_raises_if_job_is_never_stopped(spark, output, monkeypatch):
    monkeypatch.setattr(drill, "run_until_stopped", lambda *_: False)
    with pytest.raises(RuntimeError, match="did not stop"):
        run_restart_drill(make_df(spark, MESSAGES, schemas.TOPIC_MESSAGES), output)


def test_running_job_serves_complete_sums_and_writes_each_window_once(
    spark, feed, output
):
    job = PowerStream(PowerStore(spark, output))
    for seconds in ([0.5, 1.5], [2.5, 3.5, 4.5, 5.0]):
        messages_df = feed(
            "topic_messages", [make_message(int(10 * s), s, 1, 1.0) for s in seconds]
        )
        job.start(messages_df).awaitTermination()
    snapshot = document(StoreReader(job.store).latest_snapshot())
    assert snapshot == {
        "timestamp": to_epoch_millis(5),
        "power": [{"city": {"cityId": 1}, "power": 5.0}],
    }
    by_time = job.catch_up(messages_df).store.by_time
    assert by_time.scan(by_time.commits()).count() == by_time.read().count() == 20


def test_poll_ranks_old_windows_only_for_cities_that_need_them(
    spark, output, monkeypatch
):
    ranked_row_counts = []

    def spy_top_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(polls, "top_per_group", spy_top_per_group)
    window_ends = {1: range(1, 501), 2: (1, 2, 3, 500), 3: (7,)}
    rows = [
        make_window_row(at(end), city, float(end))
        for city in window_ends
        for end in window_ends[city]
    ]
    store = PowerStore(spark, output)
    store.write_windows(make_df(spark, rows, schemas.BY_TIME))
    result = collect_tuples(polls.poll_store(store, history_length=3))
    assert result == [(1, at(500), 500.0, 3, 1497.0), (2, at(500), 500.0, 3, 505.0)]
    assert ranked_row_counts == [7 + 4]


def test_replayed_batches_are_deduplicated_per_producer(spark, feed, output):
    topic = FolderTopic(f"{output}/topic")
    cities_df = make_df(spark, CITIES, schemas.CITIES)
    readings_df = feed("meter_readings", READINGS)
    for producer in ("one", "other", "one"):
        ReadingsProducer(cities_df, topic, f"{output}/{producer}").catch_up(readings_df)
    assert topic.read(spark).count() == 2 * len(READINGS)


def test_window_length_and_slide_are_configurable(spark, feed, output):
    job = PowerStream(PowerStore(spark, output), SlidingWindow(20, 10))
    job.catch_up(
        feed(
            "topic_messages",
            [make_message(1, 9.9, 1, 1.0), make_message(2, 10, 1, 2.0)],
        )
    )
    assert read_window_sums(job.store.by_time) == [
        (at(10), 1, 1.0),
        (at(20), 1, 3.0),
        (at(30), 1, 2.0),
    ]


def test_job_with_grace_period_counts_every_message_regardless_of_batching(
    spark, tmp_path, odd_dir
):
    for batch in range(NUM_BATCHES):
        append_table_file(
            tmp_path,
            "topic_messages",
            generate_edge_case_tables()["topic_messages"][batch::NUM_BATCHES],
        )
    topic = FolderTopic(
        f"{tmp_path}/topic_messages.parquet", {"maxFilesPerTrigger": "1"}
    )
    job = PowerStream(PowerStore(spark, f"{tmp_path}/store"), grace_seconds=30)
    job.catch_up(topic.subscribe(spark))
    assert len(job.panes.commits()) == NUM_BATCHES
    assert_matches_sql(
        job.store.by_time.read(), streams_sql.STREAM_SLIDING_WINDOW, odd_dir
    )


def test_live_stream_counts_each_message_in_15_consecutive_windows(spark, output):
    messages_df = make_df(
        spark, [make_message(n, 0, n, 1.0) for n in range(4)], schemas.TOPIC_MESSAGES
    )
    job = LiveStream(PowerStore(spark, output))
    job.play(Replay.by_offset(messages_df, 1))
    rows = read_window_sums(job.store.by_time)
    first_window_ends = {city_id: end for end, city_id, _ in reversed(rows)}
    assert len(first_window_ends) == 4 and len(set(first_window_ends.values())) > 1
    deltas = [timedelta(seconds=second) for second in range(15)]
    assert rows == sorted(
        (end + delta, city, 1.0)
        for city, end in first_window_ends.items()
        for delta in deltas
    )


def test_live_stream_uses_processing_time_and_drains_idle_topic(spark, feed, output):
    start_time = datetime.now(UTC)
    job = LiveStream(PowerStore(spark, output), SlidingWindow(3, 1))
    job.run_until_idle(feed("topic_messages", [*MESSAGES, (9, at(0), None, None)]))

    rows = read_window_sums(job.store.by_time)
    window_ends = [rows[0][0] + timedelta(seconds=second) for second in range(3)]
    assert start_time < window_ends[0]
    assert rows == [
        (end, *total) for end in window_ends for total in [(1, 18.0), (2, 24.0)]
    ]
    assert collect_tuples(job.store.pointer.read())[-1] == (window_ends[-1],)
    assert spark.read.parquet(job.store.quarantine_path("live_messages")).count() == 1
    assert spark.streams.active == []


def test_live_stream_completes_open_windows_after_restart(spark, feed, output):
    messages_df = feed("topic_messages", MESSAGES[:1])
    window = SlidingWindow(6, 1)
    store = PowerStore(spark, output)
    with LiveStream(store, window).running(messages_df) as query:
        wait_until(lambda: query.lastProgress)
    LiveStream(store, window).run_until_idle(messages_df)
    assert [power for _, _, power in read_window_sums(store.by_time)] == [10.0] * 6


def test_live_stream_purges_expired_commits(spark, feed, output):
    store = PowerStore(spark, output)
    tables = (store.by_time, store.by_city, store.pointer)
    job = LiveStream(store, SlidingWindow(1, 1), ttl_seconds=5)
    with job.running(feed("topic_messages", MESSAGES)):
        wait_until(store.by_time.commits)
        wait_until(lambda: not any(table.commits() for table in tables))
