"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

import importlib

import pytest

from gridtide.plans import catalog
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = catalog()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_reference_sql(name):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CORE_QUERIES = [
    "city_master_load",
    "windowed_power",
    "power_stream_job",
    "read_service_answers",
    "dashboard_replay",
]
CASES = [(name, "odd_dir") for name in QUERIES_WITH_SQL] + [
    (name, "sample_dir") for name in CORE_QUERIES
]


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(spark, request, written_plans, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    assert assert_matches_sql(
        result, get_reference_sql(name), data_dir
    ), "an empty result shows nothing"
    plans = "".join([*written_plans, get_physical_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
