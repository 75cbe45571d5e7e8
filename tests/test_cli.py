"""End-to-end tests that run the CLI commands in sequence on the example dataset."""

import json

import pytest

from gridtide.cli import main
from tests.example import ALTHEIM, CITIES, CITY_CSV, READINGS, EXPECTED_WINDOWS
from tests.support import at, to_epoch_millis, collect_tuples, write_tables


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("cli")
    (data_dir / "cities.csv").write_text(CITY_CSV, encoding="utf-8")
    requests = [(1, at(0), "/api/recent", None), (2, at(0), "/api/by-city/1", "3")]
    return write_tables(
        data_dir, cities=CITIES, meter_readings=READINGS, api_requests=requests
    )


@pytest.fixture(scope="module")
def run(spark, home):
    """Return a CLI runner that expands ``~`` to the example data directory."""
    return lambda command: main(
        [arg.replace("~", home) for arg in command.split()], spark
    )


@pytest.fixture(scope="module", autouse=True)
def filled_store(run):
    """Populate the store, running ``publish`` and ``stream`` twice to exercise idempotency."""
    run("load-cities --file ~/cities.csv --store ~/store")
    for _ in range(2):
        run(
            "publish --readings ~/meter_readings.parquet --store ~/store --topic ~/topic"
        )
        run("stream --topic ~/topic --store ~/store")


@pytest.mark.parametrize(
    ("request_words", "expected"),
    [
        ("most-recent-timestamp", {"timestamp": to_epoch_millis(55)}),
        ("recent --as-of 2024-01-02", {"timestamp": 0, "power": []}),
        (
            f"by-timestamp {to_epoch_millis(30)}",
            {
                "timestamp": to_epoch_millis(30),
                "power": [{"city": ALTHEIM, "power": 2.0}],
            },
        ),
        (
            "by-city 1 --limit 1",
            {
                "city": ALTHEIM,
                "power": [{"timestamp": to_epoch_millis(30), "power": 2.0}],
            },
        ),
    ],
)
def test_get_prints_json_response(run, capsys, request_words, expected):
    run(f"get {request_words} --store ~/store")
    assert json.loads(capsys.readouterr().out) == expected


def test_get_by_city_requires_city_id(run):
    with pytest.raises(SystemExit, match="take a number"):
        run("get by-city --store ~/store")


def test_bulk_commands_read_from_store(spark, run, home):
    run("answer --requests ~/api_requests.parquet --store ~/store --output ~/answers")
    run("export --store ~/store --output ~/export")
    run("archive --store ~/store --output ~/archive")
    run("compact --store ~/store --output ~/compacted --ttl 20")
    summary_df = spark.read.parquet(f"{home}/answers/summary").select(
        "entries", "total_power"
    )
    assert collect_tuples(summary_df) == [(1, 4.0), (3, 8.0)]
    assert spark.read.json(f"{home}/export/snapshots").count() == 45
    assert collect_tuples(
        spark.read.parquet(f"{home}/archive").select("minute_power")
    ) == [(18,), (24,)]
    assert spark.read.parquet(f"{home}/compacted").count() == 15


def test_backfill_and_expire(run, capsys):
    run("load-cities --file ~/cities.csv --store ~/other")
    run("backfill --readings ~/meter_readings.parquet --store ~/other")
    run("expire --store ~/other --ttl 20")
    run("get by-city 1 --store ~/other")
    assert capsys.readouterr().out.splitlines()[-1] == '{"power":[]}'


def test_consume_and_repair(spark, run, home):
    run("consume --topic ~/topic --group backup --batch-limit 4 --output ~/groups")
    run(
        "stream --topic ~/groups/backup/archive --topic-option maxFilesPerTrigger=9 --store ~/copy"
    )
    run("repair --readings ~/meter_readings.parquet --output ~/repaired")
    assert spark.read.parquet(f"{home}/copy/by_time").count() == len(EXPECTED_WINDOWS)
    assert collect_tuples(
        spark.read.parquet(f"{home}/repaired/periods").select("measured")
    ) == [(2,), (4,)]


def test_run_all_is_idempotent(spark, run, home):
    for _ in range(2):
        run(
            "run-all --file ~/cities.csv --readings ~/meter_readings.parquet --output ~/all"
        )
    histories_df = spark.read.parquet(f"{home}/all/histories/commit=00000002*")
    assert (
        collect_tuples(histories_df.select("timewindow", "city_id", "power"))
        == EXPECTED_WINDOWS
    )


def test_named_queries_and_streaming_jobs_write_to_output_path(spark, run, home):
    run("query windowed_power --data ~ --output ~/windows")
    run("follow enriched-readings --data ~ --output ~/enriched")
    assert spark.read.parquet(f"{home}/windows").count() == len(EXPECTED_WINDOWS)
    assert spark.read.parquet(f"{home}/enriched/readings").filter(
        "known"
    ).count() == len(READINGS)
