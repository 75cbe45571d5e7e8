"""Tests for table idempotency and failure recovery, and for store lookups and file pruning."""

import os
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from gridtide import schemas
from gridtide.files import create_scratch_folder
from gridtide.functions.clock import to_epoch_micros
from gridtide.operators.sliding import POWER_WINDOW
from gridtide.schemas import LONG, STRING, TIMESTAMP, build_schema
from gridtide.serving.answers import query_histories
from gridtide.serving.lookups import StoreReader
from gridtide.serving.write_log import WriteLog
from gridtide.session import overridden
from gridtide.storage import table as tables
from gridtide.storage.store import PowerStore
from gridtide.storage.table import Span, Table, find_span_overlaps
from tests.example import ALTHEIM, CITIES, EXPECTED_WINDOWS, make_window_row
from tests.support import (
    at,
    document,
    make_df,
    to_epoch_millis,
    get_physical_plan,
    collect_tuples,
)

NOTES_SCHEMA = build_schema(time=TIMESTAMP, id=LONG, text=STRING)


def make_notes_table(spark, folder):
    return Table(spark, str(folder), NOTES_SCHEMA, keys=["time", "id"], time="time")


def make_notes_df(spark, *rows):
    return make_df(
        spark, [(at(second), 1, text) for second, text in rows], NOTES_SCHEMA
    )


def texts(df):
    return [text for _, _, text in collect_tuples(df)]


def since(second):
    return Span(first=to_epoch_micros(at(second)))


def write(store, rows):
    store.write_windows(
        make_df(store.spark, [make_window_row(*row) for row in rows], schemas.BY_TIME)
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = PowerStore(spark, str(tmp_path_factory.mktemp("store")))
    write(store, [row for row in EXPECTED_WINDOWS if row[0] <= at(35)])
    write(store, [(*row, "Neustadt") for row in EXPECTED_WINDOWS if row[0] > at(35)])
    return store


def test_append_upserts_by_key_including_null_values(spark, tmp_path):
    table = make_notes_table(spark, tmp_path)
    table.append(make_notes_df(spark, (1, "a"), (2, "b"), (3, "c")))
    before_df = table.read()
    table.append(
        make_notes_df(spark, (2, None), (4, "d")),
        removing=make_notes_df(spark, (2, "b"), (3, "c")),
    )
    assert texts(table.read()) == ["a", None, "d"]
    assert texts(table.read(since(3))) == ["d"]
    assert texts(before_df) == ["a", "b", "c"]


def test_append_is_idempotent_per_label_and_skips_empty_input(spark, tmp_path):
    first_commit = make_notes_table(spark, tmp_path).append(
        make_notes_df(spark, (1, "a")), "batch-0"
    )
    table = make_notes_table(spark, tmp_path)
    assert (
        table.append(make_notes_df(spark, (1, "replayed")), "batch-0") == first_commit
    )
    assert table.append(make_notes_df(spark), "batch-1") is None
    assert os.listdir(tmp_path) == [first_commit.folder]
    with pytest.raises(ValueError, match="label"):
        table.append(make_notes_df(spark), "../elsewhere")


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = make_notes_table(spark, tmp_path)
    df = make_notes_df(spark, (1, "a"), (2, "b")).repartition(2)
    failing_col = when(col("text") == "a", "a").otherwise(raise_error("Made to fail"))
    with pytest.raises(PySparkException):
        table.append(df.withColumn("text", failing_col), "batch-0")
    assert texts(table.read()) == []
    table.append(df, "batch-0")
    assert texts(table.read()) == ["a", "b"]


def test_replace_hides_earlier_commits_without_deleting_them(spark, tmp_path):
    table = make_notes_table(spark, tmp_path)
    table.append(make_notes_df(spark, (1, "a")))
    table.replace(make_notes_df(spark))
    table.append(make_notes_df(spark, (2, "b")))
    assert texts(table.read()) == ["b"]
    assert [os.path.isdir(folder) for folder in table.replaced_folders()] == [True]


def test_compaction_preserves_rows_deletes_and_commit_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 2)
    table = make_notes_table(spark, tmp_path)
    folder_counts = []
    for second in range(7):
        deletes_df = make_notes_df(spark, (0, None)) if second == 5 else None
        table.append(
            make_notes_df(spark, (second, "once"), (99, f"take {second}")),
            removing=deletes_df,
        )
        table.merge_recent()
        table.purge()
        folder_counts.append(len(os.listdir(tmp_path)))
    assert texts(table.read()) == ["once"] * 6 + ["take 6"]
    commits = [row[-1] for row in collect_tuples(table.versions())]
    assert commits[:-1] == sorted(set(commits))
    assert max(folder_counts) <= 3


def test_find_span_overlaps_returns_only_shared_time_ranges():
    spans = [Span(0, 20), Span(15, 40), Span(18, 25), Span(38, 60), Span(70, 80)]
    assert find_span_overlaps(spans) == [Span(15, 25), Span(38, 40)]


def test_purge_removes_only_expired_commits_from_current_run(
    spark, tmp_path, monkeypatch
):
    make_notes_table(spark, tmp_path).append(make_notes_df(spark, (1, "earlier run")))
    monkeypatch.setattr(tables, "_OWN_COMMITS", {})
    table = make_notes_table(spark, tmp_path)
    table.append(make_notes_df(spark, (2, "expired")))
    table.append(make_notes_df(spark, (3, "partly expired"), (9, "retained")))
    table.purge(since(5))
    assert texts(table.read()) == ["earlier run", "partly expired", "retained"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_snapshot_requires_exact_timestamp_match(store):
    reader = StoreReader(store)
    snapshot = document(reader.snapshot_at(to_epoch_millis(15)))
    assert snapshot["power"][0] == {"city": ALTHEIM, "power": 16.0}
    assert [entry["city"]["name"] for entry in snapshot["power"]] == [
        "Altheim",
        "Süd, Ost",
    ]
    for missing_ms in (to_epoch_millis(15.5), 2**63 - 1):
        assert document(reader.snapshot_at(missing_ms)) == {
            "timestamp": missing_ms,
            "power": [],
        }


def test_history_limit_counts_rows_across_gaps_and_uses_latest_name(store):
    history = document(StoreReader(store).city_history(2, limit=16))
    assert history["city"]["name"] == "Neustadt"
    window_ends = [*range(55, 40, -1), 16]
    assert [point["timestamp"] for point in history["power"]] == [
        to_epoch_millis(end) for end in window_ends
    ]


def test_history_uses_last_written_name_even_from_older_window(spark, tmp_path):
    store = PowerStore(spark, str(tmp_path))
    write(store, [(at(1), 1, 1.0, "Old"), (at(2), 1, 1.0, "Old")])
    write(store, [(at(1), 1, 2.0, "New")])
    requests_df = spark.sql("SELECT 1L AS city_id, 1 AS row_limit")
    for _ in range(2):
        assert (
            document(StoreReader(store).city_history(1, limit=1))["city"]["name"]
            == "New"
        )
        assert (
            query_histories(WriteLog.from_store(store), requests_df).first().city.name
            == "New"
        )
        store.expire()


def test_lookups_are_read_only(store, written_plans):
    reader = StoreReader(store)
    assert (
        document(reader.latest_snapshot())["power"]
        and document(reader.city_history(1))["power"]
    )
    assert written_plans == []


def test_city_without_windows_has_empty_history_and_no_panel(store):
    reader = StoreReader(store)
    assert document(reader.city_history(3)) == {"power": []}
    assert collect_tuples(reader.city_panel(1)) == []
    assert collect_tuples(reader.city_panel(2)) == [
        (2, "Neustadt", "4.00 kW", "375", "40.00 km²")
    ]


def test_windows_and_pointer_expire_after_exactly_one_hour(store):
    assert (
        len(document(StoreReader(store, as_of=at(3629)).city_history(1))["power"]) == 1
    )
    assert document(StoreReader(store, as_of=at(3630)).city_history(1)) == {"power": []}
    assert StoreReader(store, as_of=at(3654)).pointer_ms == to_epoch_millis(55)
    reader_at_expiry = StoreReader(store, as_of=at(3655))
    assert document(reader_at_expiry.latest_snapshot()) == {"timestamp": 0, "power": []}


def test_latest_timestamp_is_zero_for_empty_store(spark, tmp_path):
    store = PowerStore(spark, str(tmp_path))
    write(store, [])
    assert document(StoreReader(store).latest_timestamp()) == {"timestamp": 0}


def test_single_row_is_written_to_correct_partition(spark, tmp_path):
    write(PowerStore(spark, str(tmp_path)), [(at(7200), 1, 1.0)])
    by_time_df, by_city_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("by_time", "by_city")
    )
    assert by_time_df.first().window_hour == to_epoch_millis(7200) // 3_600_000
    assert by_city_df.filter("city_bucket = pmod(xxhash64(city_id), 16)").count() == 1


def test_lookup_prunes_non_matching_commits(store):
    (file,) = store.snapshot(to_epoch_micros(at(50))).inputFiles()
    assert "commit=00000002" in file


def test_large_commit_is_partitioned_and_sorted_for_lookups(spark, tmp_path):
    store = PowerStore(spark, str(tmp_path))
    windows_df = spark.range(60_000).selectExpr(
        "timestamp_seconds(id div 10) AS timewindow",
        "id % 10 AS city_id",
        "double(id) AS power",
    )
    store.write_windows(windows_df.to(schemas.BY_TIME))

    snapshot_df = store.snapshot(4000 * 10**6)
    series_df = store.series(2)
    assert (snapshot_df.count(), series_df.count()) == (10, 6000)
    assert re.search(
        r"PartitionFilters: .*\(window_hour\S+ = 1\)", get_physical_plan(snapshot_df)
    )
    assert re.search(
        r"PartitionFilters: .*\(city_bucket\S+ = \d+\)", get_physical_plan(series_df)
    )
    assert "EqualTo(city_id,2)" in get_physical_plan(series_df)
    assert len(list(tmp_path.glob("by_time/*/window_hour=*"))) == 2
    files = list(tmp_path.glob("by_city/*/*/*.parquet"))
    assert len({file.parent for file in files}) > 2
    for file in files:
        arrow_table = pq.ParquetFile(file).read()
        assert arrow_table == arrow_table.sort_by(
            [("city_id", "ascending"), ("timewindow", "descending")]
        )


def test_expire_compacts_both_layouts_and_preserves_pointer(spark, tmp_path):
    store = PowerStore(spark, str(tmp_path))
    write(store, EXPECTED_WINDOWS[:-5])
    write(store, EXPECTED_WINDOWS[-5:])
    write(store, [(at(41), 2, 99.0)])
    assert len(store.expire(as_of=at(3630))) == 9
    expected = [(at(41), 2, 99.0), *EXPECTED_WINDOWS[-14:]]
    for table in (store.by_time, store.by_city):
        assert len(table.commits()) == 1
        assert (
            collect_tuples(table.read().select("timewindow", "city_id", "power"))
            == expected
        )
    assert collect_tuples(
        WriteLog.from_store(store).latest_snapshot().select("timewindow")
    ) == [(at(55),)]


def test_runs_are_sorted_before_explode_and_stay_contiguous(
    spark, tmp_path, written_plans
):
    runs_df = spark.range(8).selectExpr(
        "id % 2 + 1 AS city_id",
        "id div 2 * 10 AS first_window",
        "first_window + 9 AS last_window",
        "double(id) AS power",
    )
    runs_df = runs_df.join(make_df(spark, CITIES, schemas.CITIES), "city_id")
    PowerStore(spark, str(tmp_path)).write_runs(runs_df, POWER_WINDOW)

    explode_plans = [plan for plan in written_plans if "Generate" in plan]
    assert [plan.index("Generate") < plan.index("Sort") for plan in explode_plans] == [
        True,
        True,
    ]
    (by_time_file,) = tmp_path.glob("by_time/*/*/*.parquet")
    assert (
        pq.ParquetFile(by_time_file).read()["city_id"].to_pylist()
        == [1] * 40 + [2] * 40
    )
    for file in tmp_path.glob("by_city/*/*/*.parquet"):
        arrow_table = pq.ParquetFile(file).read()
        assert arrow_table == arrow_table.sort_by(
            [("city_id", "ascending"), ("timewindow", "descending")]
        )


def test_large_commits_are_shuffled_only_where_they_overlap(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(tables, "_LARGE_COMMIT_BYTES", 0)
    store = PowerStore(spark, str(tmp_path))
    write(store, EXPECTED_WINDOWS[:-5])
    write(store, EXPECTED_WINDOWS[-5:])
    written_plans.clear()
    store.expire(as_of=at(3630))
    assert len(written_plans) == 3 and not re.search(
        "Exchange|Sort", "".join(written_plans)
    )

    write(store, [(at(41), 2, 99.0)])
    store.expire(as_of=at(3630))
    expected = [(at(41), 2, 99.0), *EXPECTED_WINDOWS[-14:]]
    for table in (store.by_time, store.by_city):
        assert (
            collect_tuples(table.read().select("timewindow", "city_id", "power"))
            == expected
        )


def test_all_series_joins_attributes_without_sorting_windows(
    spark, store, written_plans
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        series_df = store.all_series()
        assert "Sort" not in get_physical_plan(series_df)
        assert set(collect_tuples(series_df.select("city_id", "name"))) == {
            (1, "Altheim"),
            (2, "Neustadt"),
        }
    (plan,) = written_plans
    operator_tree = plan.partition("\n\n")[0]
    assert "Sort" not in operator_tree[operator_tree.index("HashAggregate") :]
