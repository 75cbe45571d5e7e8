"""Tests for the side outputs and idempotency of the batch jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from gridtide import schemas
from gridtide.analytics.windows import aggregate_window_runs
from gridtide.jobs.backfill import backfill
from gridtide.jobs.decoder import decode_topic
from gridtide.jobs.documents import unnest_snapshots
from gridtide.jobs.maintenance import (
    archive_minutes,
    compact_log,
    merge_writes,
    open_merged_log,
)
from gridtide.jobs.master import load_cities
from gridtide.jobs.producer import publish_readings
from gridtide.jobs.read_service import ReadService
from gridtide.jobs.repair import repair_feed
from gridtide.operators import sizing
from gridtide.serving.answers import requested_cities, requested_windows
from gridtide.serving.write_log import WriteLog
from gridtide.session import overridden
from gridtide.sources.topics import FolderTopic
from gridtide.storage.store import PowerStore
from tests.example import (
    ALTHEIM,
    CITIES,
    CITY_CSV,
    MESSAGES,
    READINGS,
    EXPECTED_WINDOWS,
    make_window_row,
)
from tests.support import (
    at,
    make_df,
    to_epoch_millis,
    get_physical_plan,
    collect_tuples,
)

INVALID_READINGS = [
    (10, None, 1, 1.0, at(0)),
    (11, at(0), None, 1.0, at(0)),
    (12, at(0), 1, float("nan"), at(0)),
    (13, at(0), 99, 1.0, at(0)),
]


def read_output_rows(spark, path, *columns):
    return collect_tuples(spark.read.parquet(str(path)).select(*columns))


def documents(path):
    files = Path(path).glob("*/*.json")
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    return [json.loads(line) for line in sorted(lines)]


@pytest.fixture
def cities(spark):
    return make_df(spark, CITIES, schemas.CITIES)


@pytest.fixture
def readings(spark):
    return make_df(spark, READINGS + INVALID_READINGS, schemas.METER_READINGS)


@pytest.fixture
def log(spark):
    """Return a write log with each example window written at its end time and the pointer at 30 s."""
    writes = [
        (index, index, row[0], *make_window_row(*row))
        for index, row in enumerate(EXPECTED_WINDOWS)
    ]
    pointers = make_df(spark, [(1, 1, at(30), at(30))], schemas.POINTER_WRITES)
    return WriteLog(make_df(spark, writes, schemas.WINDOW_WRITES), pointers)


def test_load_cities_creates_store_and_is_idempotent(spark, tmp_path):
    lines = make_df(
        spark, list(enumerate([*CITY_CSV.splitlines(), "4,x"])), schemas.CITY_FILE_LINES
    )
    store = PowerStore(spark, str(tmp_path))
    for action in ("inserted", "unchanged"):
        assert collect_tuples(load_cities(lines, store)) == [
            (*city, action) for city in CITIES
        ]
    assert len(store.cities.commits()) == 1
    assert collect_tuples(store.cities.read()) == CITIES
    assert all((tmp_path / name).is_dir() for name in ("by_time", "by_city", "pointer"))
    quarantined = read_output_rows(
        spark, store.quarantine_path("city_lines"), "line_no", "reason"
    )
    assert set(quarantined) == {(3, "wrong_field_count")}


def test_publish_requires_known_city_and_valid_power_but_not_timestamp(
    spark, tmp_path, readings, cities
):
    topic = FolderTopic(f"{tmp_path}/topic")
    publish_readings(readings, cities, topic, f"{tmp_path}/quarantine")
    assert topic.read(spark).count() == len(READINGS) + 1
    reasons = read_output_rows(spark, tmp_path / "quarantine", "seq", "reason")
    assert reasons == [(11, "no_city"), (12, "bad_power"), (13, "unknown_city")]


def test_publish_reuses_cached_join_for_both_outputs(
    spark, tmp_path, readings, cities, written_plans
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        publish_readings(
            readings, cities, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/aside"
        )
    plans_above_cache = [
        plan.partition("InMemoryRelation")[0] for plan in written_plans
    ]
    assert len(plans_above_cache) == 2 and "Join" not in "".join(plans_above_cache)


def test_publish_does_not_cache_broadcast_join(
    tmp_path, readings, cities, written_plans
):
    publish_readings(
        readings, cities, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/aside"
    )
    assert ["BroadcastHashJoin" in plan for plan in written_plans] == [True, True]
    assert "InMemoryRelation" not in "".join(written_plans)


def test_rejected_messages_preserve_raw_payload(spark, tmp_path):
    # The malformed payload is synthetic test data.
    messages = make_df(
        spark, [*MESSAGES, (9, at(0), None, b"\xff{")], schemas.TOPIC_MESSAGES
    )
    decode_topic(messages, str(tmp_path))
    rejected = read_output_rows(
        spark, tmp_path / "rejected", "msg_offset", "status", "msg_value"
    )
    assert rejected == [(9, "malformed", b"\xff{")]


def test_quarantines_malformed_responses_but_not_empty_snapshots(spark, tmp_path):
    # The response bodies are synthetic test data.
    bodies = ['{"timestamp":0,"power":[]}', '{"timestamp":0,"pow', None]
    bodies += [
        bodies[0] + suffix for suffix in ('],"x":[1', '],"values":[{}', "]} junk")
    ]
    rows = [
        (response_id, 1, at(0), "/api/recent", body)
        for response_id, body in enumerate(bodies)
    ]
    responses = make_df(spark, rows, schemas.DASHBOARD_RESPONSES)
    assert unnest_snapshots(responses, str(tmp_path)).isEmpty()
    assert (
        read_output_rows(spark, tmp_path, "response_id", "body")
        == list(enumerate(bodies))[1:]
    )


def test_unnest_handles_duplicate_extra_fields_and_stringified_objects(spark, tmp_path):
    # The response body is synthetic test data.
    entry = '{"x":1,"x":2,"city":{"cityId":1,"name":"7 Oaks"},"power":2}'
    body = f'{{"timestamp":9,"power":[{entry},{json.dumps(entry)}]}}'
    responses = make_df(
        spark, [(0, 1, at(0), "/api/recent", body)], schemas.DASHBOARD_RESPONSES
    )
    entries = unnest_snapshots(responses, str(tmp_path)).select(
        "position", "name", "power"
    )
    assert collect_tuples(entries) == [(1, "7 Oaks", 2.0), (2, None, None)]


def test_backfill_is_idempotent(spark, tmp_path, readings, cities):
    store = PowerStore(spark, str(tmp_path))
    for action in ("inserted", "replaced"):
        report = backfill(readings, cities, store)
        assert collect_tuples(report) == [
            (*make_window_row(*row), action) for row in EXPECTED_WINDOWS
        ]
        for table in (store.by_time, store.by_city):
            assert (
                collect_tuples(table.read().select("timewindow", "city_id", "power"))
                == EXPECTED_WINDOWS
            )
        assert store.newest_window() == to_epoch_millis(55) * 1000
    reasons = {
        reason
        for (reason,) in read_output_rows(
            spark, store.quarantine_path("backfill"), "reason"
        )
    }
    assert reasons == {"no_time", "no_city", "bad_power", "unknown_city"}


def test_panes_are_shuffled_before_explode_and_partitions_scale_with_input(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "_INPUT_BYTES_PER_SORT", 1000)

    def build_runs(row_count):
        columns = (
            "id AS city_id",
            "timestamp_seconds(id) AS ts",
            "double(id) AS power_diff",
        )
        return aggregate_window_runs(spark.range(row_count).selectExpr(*columns))

    row_count = 50 * spark.sparkContext.defaultParallelism
    assert (
        build_runs(4 * row_count).rdd.getNumPartitions()
        >= 4 * build_runs(row_count).rdd.getNumPartitions()
    )
    plan = get_physical_plan(build_runs(row_count))
    assert plan.index("Generate") < plan.index("Exchange")


def test_missing_value_is_imputed_with_mean_of_measured_neighbours(spark, tmp_path):
    values = [(1, None), (1, 2.0), (1, float("nan")), (1, None), (1, 6.0), (2, None)]
    rows = [(seq, at(seq), *value, at(seq)) for seq, value in enumerate(values)]
    rows += [rows[1], (4, at(4), 1, 99.0, at(50)), *INVALID_READINGS[:2]]
    for _ in range(2):
        periods = repair_feed(
            make_df(spark, rows, schemas.METER_READINGS), str(tmp_path)
        )
        assert collect_tuples(periods) == [
            (1, at(0), 2, 3, 0, 8.0, 10.0),
            (2, at(0), 0, 0, 1, 0.0, 0.0),
        ]
    reasons = set(read_output_rows(spark, tmp_path / "quarantine", "seq", "reason"))
    assert reasons == {(1, "resent"), (4, "resent"), (10, "no_time"), (11, "no_city")}


def test_merge_ignores_stale_and_duplicate_writes(spark, tmp_path, log):
    table = open_merged_log(spark, str(tmp_path))
    stale_writes = log.writes.withColumns(
        {"write_id": col("write_id") - 100, "power": lit(0.0)}
    )
    for writes in (log.writes, stale_writes, log.writes):
        merge_writes(writes, table)
    assert len(table.commits()) == 1
    assert collect_tuples(table.read()) == collect_tuples(log.writes)


def test_compaction_respects_ttl_and_as_of_and_is_idempotent(spark, tmp_path, log):
    for _ in range(2):
        report = compact_log(
            WriteLog(log.writes, ttl_seconds=70, as_of=at(100)), str(tmp_path)
        )
        assert collect_tuples(
            report.groupBy().sum("superseded", "expired", "retained")
        ) == [(0, 45, 15)]
    assert open_merged_log(spark, str(tmp_path)).read().count() == 15


def test_rearchiving_a_minute_overwrites_all_its_rows(spark, tmp_path):
    def archive(rows):
        windows = make_df(
            spark, [make_window_row(*row) for row in rows], schemas.BY_TIME
        )
        return collect_tuples(archive_minutes(windows, str(tmp_path)))

    next_minute = (3, at(60), 1, 8.0, 8.0)
    initial_rows = archive([*EXPECTED_WINDOWS, (at(120), 3, 8.0)])
    assert initial_rows == [
        (1, at(0), 30, 16.0, 18.0),
        (2, at(0), 30, 20.0, 24.0),
        next_minute,
    ]
    assert archive([(at(60), 1, 7.0)]) == [(1, at(0), 1, 7.0, 7.0), next_minute]


def test_read_service_deduplicates_responses(spark, tmp_path, log):
    request_params = [
        ("/api/recent", None),
        (f"/api/by-timestamp/{to_epoch_millis(30)}", None),
        ("/api/by-timestamp/5", None),
        ("/api/by-city/1", "1"),
        ("/api/by-city/01", "01"),
        ("/api/by-city/3", None),
        ("/api/by-city/3", "none"),
    ]
    requests = make_df(
        spark,
        [(n, at(0), *row) for n, row in enumerate(request_params)],
        schemas.API_REQUESTS,
    )
    ReadService(log, str(tmp_path)).answer_all(requests)

    assert documents(tmp_path / "most_recent_timestamp") == [
        {"timestamp": to_epoch_millis(30)}
    ]
    assert documents(tmp_path / "snapshots") == [
        {"timestamp": to_epoch_millis(30), "power": [{"city": ALTHEIM, "power": 2.0}]},
        {"timestamp": 5, "power": []},
    ]
    latest_entry = {"timestamp": to_epoch_millis(30), "power": 2.0}
    assert documents(tmp_path / "histories") == [
        {"url": "/api/by-city/1?limit=1", "city": ALTHEIM, "power": [latest_entry]},
        {"url": "/api/by-city/3?limit=60", "power": []},
    ]
    rejected = read_output_rows(
        spark, tmp_path / "rejected_requests", "request_id", "reason"
    )
    assert rejected == [(6, "bad_limit")]


def test_expired_pointer_returns_empty_snapshot_at_timestamp_zero(tmp_path, log):
    expired_log = WriteLog(log.writes, log.pointers, ttl_seconds=25)
    assert collect_tuples(ReadService(expired_log, str(tmp_path)).recent()) == [
        (0, 0, *[None] * 7)
    ]
    assert documents(tmp_path / "recent") == [{"timestamp": 0, "power": []}]


def test_large_snapshot_is_written_as_single_document(spark, tmp_path):
    writes = spark.range(100_001).selectExpr(
        "id AS write_id",
        "id * 7919 % 100001 AS city_id",
        "timestamp_seconds(9) AS written_at",
        "timestamp_seconds(9) AS timewindow",
    )
    pointers = writes.limit(1).withColumnRenamed("write_id", "pointer_id")
    ReadService(
        WriteLog(writes.to(schemas.WINDOW_WRITES), pointers), str(tmp_path)
    ).recent()
    entries = [{"city": {"cityId": city_id}} for city_id in range(100_001)]
    assert documents(tmp_path / "recent") == [{"timestamp": 9000, "power": entries}]


def test_documents_are_written_as_json_lines(spark, tmp_path, log):
    request_rows = [
        (n, at(0), f"/api/by-timestamp/{to_epoch_millis(n)}", None) for n in range(60)
    ]
    ReadService(log, str(tmp_path)).by_timestamp(
        make_df(spark, request_rows, schemas.API_REQUESTS)
    )
    snapshots = documents(tmp_path / "snapshots")
    assert [snapshot["timestamp"] for snapshot in snapshots] == [
        to_epoch_millis(n) for n in range(60)
    ]
    assert sum(len(snapshot["power"]) for snapshot in snapshots) == len(
        EXPECTED_WINDOWS
    )


@pytest.mark.parametrize(
    ("requested", "key"),
    [(requested_windows, "timestamp_ms"), (requested_cities, "city_id")],
)
def test_log_is_filtered_to_requested_keys_before_deduplication(
    spark, log, requested, key
):
    df = requested(log, spark.range(3).toDF(key))
    optimized_plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized_plan.rindex("Window") < optimized_plan.index("Join")
