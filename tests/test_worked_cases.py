"""Tests for store views on synthetic inputs small enough to verify by hand."""

import json
import math

from gridtide.plans import dashboard, serving, store
from tests.example import make_window_row
from tests.support import at, to_epoch_millis, collect_tuples, write_tables


def create_write_log(folder, *writes, **extra_tables):
    """Create a write log from ordered (write second, window second, city, power, name) tuples."""
    rows = [
        (index, index, at(write_second), *make_window_row(at(window_second), *row))
        for index, (write_second, window_second, *row) in enumerate(writes)
    ]
    return write_tables(folder, window_writes=rows, **extra_tables)


def test_city_rename_in_older_window_applies_to_entire_history(spark, tmp_path):
    folder = create_write_log(
        tmp_path, (1, 1, 1, 5.0, "Old"), (2, 2, 1, 6.0, "Old"), (3, 1, 1, 7.0, "New")
    )
    history_df = store.static_attributes(spark, folder).select(
        "timewindow", "name", "power"
    )
    assert collect_tuples(history_df) == [(at(1), "New", 7.0), (at(2), "New", 6.0)]


def test_city_missing_from_window_at_pointer_is_inactive(spark, tmp_path):
    writes = (10, 10, 1, 1.0), (11, 11, 1, 2.0), (11, 11, 2, 3.0), (12, 12, 2, 4.0)
    folder = create_write_log(
        tmp_path, *writes, pointer_writes=[(1, 3, at(12), at(12))]
    )
    last_known_df = dashboard.last_known_by_city(spark, folder).select(
        "city_id", "power", "active"
    )
    assert collect_tuples(last_known_df) == [(1, 2.0, False), (2, 4.0, True)]
    assert collect_tuples(
        dashboard.inactive_cities(spark, folder).select("city_id")
    ) == [(1,)]


def test_marker_keeps_last_radius_when_city_is_missing_from_snapshot(spark, tmp_path):
    def make_response(second, city_powers):
        entries = [
            {"city": {"cityId": city_id, "lat": 1, "lon": 2}, "power": power}
            for city_id, power in city_powers
        ]
        body = json.dumps({"timestamp": to_epoch_millis(second), "power": entries})
        return second, 7, at(second), "/api/recent", body

    responses = [make_response(1, [(1, 4), (2, 1)]), make_response(2, [(2, 9)])]
    markers_df = dashboard.dashboard_replay(
        spark, write_tables(tmp_path, dashboard_responses=responses)
    )
    result = collect_tuples(markers_df.select("city_id", "radius_m", "visible"))
    assert result == [(1, 3000, False), (2, 4500, True)]


def test_history_includes_only_versions_visible_at_request_time(spark, tmp_path):
    writes = (1, 1, 1, 1e18), (2, 2, 1, 7.0), (5, 1, 1, 5.0), (30, 30, 1, math.nan)
    request_params = [
        (0, None),
        (1, None),
        (5, None),
        (5, "1"),
        (30, None),
        (3602, None),
        (3630, None),
    ]
    requests = [
        (n, at(second), "/api/by-city/1", limit)
        for n, (second, limit) in enumerate(request_params)
    ]
    history_df = serving.history_at_request_time(
        spark, create_write_log(tmp_path, *writes, api_requests=requests)
    )
    totals = [
        row[1:]
        for row in collect_tuples(
            history_df.select("request_id", "entries", "total_power")
        )
    ]
    assert totals == [(0, 0), (1, 1e18), (2, 12), (1, 7), (3, 12), (2, 5), (0, 0)]
