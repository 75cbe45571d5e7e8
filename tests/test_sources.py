"""Tests for reading and validating each input source. The malformed inputs are synthetic test data."""

import json
import math

import pytest

from gridtide import schemas
from gridtide.plans import ingest, ingest_sql
from gridtide.schemas import BINARY, INT, LONG, TIMESTAMP, build_schema
from gridtide.session import overridden
from gridtide.sources.city_file import parse_city_lines, read_city_file
from gridtide.sources.messages import decode_messages
from gridtide.sources.requests import route_requests
from gridtide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    to_kafka_records,
    from_kafka_records,
    open_topic,
)
from tests.example import MESSAGES
from tests.support import assert_matches_sql, at, make_df, collect_tuples


def test_invalid_city_lines_have_rejection_reason(spark):
    reasons = {
        '1,2,3,4,"a ""b"", c",5': None,
        "1,,,,,": None,
        " ": "blank",
        '1,2,3,4,"open,5': "bad_quotes",
        "1,2,3,4,name": "wrong_field_count",
        ",2,3,4,name,5": "no_city_id",
        "city_id,area,lat,lon,name,population": "bad_city_id",
        "1,Altheim,50.5,8.25,125,12.5": "bad_area",
        "1,2,3,4,name,61k": "bad_population",
    }
    lines = make_df(spark, list(enumerate(reasons)), schemas.CITY_FILE_LINES)
    assert (
        dict(collect_tuples(parse_city_lines(lines).select("line", "reason")))
        == reasons
    )


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [
        f"line {number * 7919 % 1000}" if number % 50 else "" for number in range(600)
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.csv").write_text("\r\n".join(lines[100:]))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        assert collect_tuples(read_city_file(spark, str(tmp_path))) == list(
            enumerate(lines, start=1)
        )


def test_decode_assigns_first_matching_status(spark):
    statuses = {
        b'{"id":1,"powerConsumptionDiff":2,"lat":"north"}': "ok",
        None: "empty",
        b"": "empty",
        b"{oops": "malformed",
        b'{"id":1,"powerConsumptionDiff":2,}': "malformed",
        b'{"id":1,"powerConsumptionDiff":NaN}': "malformed",
        b'{"id":1,"powerConsumptionDiff":2}{}': "malformed",
        b'{"id":1,"powerConsumptionDiff":2}],"x":[1': "malformed",
        b'{"id":1,"powerConsumptionDiff":2}],"closed":true} junk': "malformed",
        b'{}],"values":[{"id":1,"powerConsumptionDiff":2}': "malformed",
        b'{"id":1,"powerConsumptionDiff":2,"x":[{}],"name":"]"}': "ok",
        '{"id":1,"powerConsumptionDiff":2}'.encode("utf-16"): "malformed",
        b"{}": "bad_id",
        b'{"id":"1","powerConsumptionDiff":"2"}': "bad_id",
        b'{"id":1}': "bad_power",
    }
    rows = [(offset, at(0), None, value) for offset, value in enumerate(statuses)]
    decoded_df = decode_messages(make_df(spark, rows, schemas.TOPIC_MESSAGES))
    assert dict(collect_tuples(decoded_df.select("msg_value", "status"))) == statuses


def test_name_is_decoded_only_from_json_strings_even_with_duplicate_extra_fields(spark):
    names = {
        '"7 Oaks"': "7 Oaks",
        '"7"': "7",
        r'"\u0037"': "7",
        '"true"': "true",
        '"{}"': "{}",
    }
    names |= dict.fromkeys(["7", "-1e3", "true", '["7"]', '{"7":"7"}'])
    payloads = [
        f'{{"x":1,"x":2,"id":1,"name":{name},"powerConsumptionDiff":2}}'
        for name in names
    ]
    rows = [
        (offset, at(0), None, payload.encode())
        for offset, payload in enumerate(payloads)
    ]
    decoded_df = decode_messages(make_df(spark, rows, schemas.TOPIC_MESSAGES))
    assert collect_tuples(decoded_df.select("msg_offset", "name")) == list(
        enumerate(names.values())
    )


def test_requests_are_routed_or_rejected_with_a_reason(spark):
    cases = [
        ("/api/recent", "all", "recent", None, None, None),
        ("/api/by-timestamp/007", "0", "by-timestamp", 7, None, None),
        ("/api/by-city/7", None, "by-city", 7, 60, None),
        ("/api/by-city/7", "015", "by-city", 7, 15, None),
        ("/api/by-city/7", "0", "rejected", 7, None, "bad_limit"),
        ("/api/by-city/" + "9" * 19, None, "rejected", None, 60, "number_too_large"),
        ("/index.html", None, "rejected", None, None, "unknown_path"),
    ]
    rows = [(request_id, at(0), *case[:2]) for request_id, case in enumerate(cases)]
    routed_df = route_requests(make_df(spark, rows, schemas.API_REQUESTS))
    assert [row[2:] for row in collect_tuples(routed_df)] == cases


def test_published_readings_round_trip_through_json(spark, data_dir):
    published_df = ingest.readings_publish(spark, data_dir)
    assert_matches_sql(
        published_df.drop("payload"), ingest_sql.PUBLISHED_READINGS, data_dir
    )

    fields = ("id", *schemas.ATTRIBUTES, "powerConsumptionDiff")
    for _, _, payload, *values in collect_tuples(published_df):
        parsed = json.loads(payload, parse_constant=lambda _: math.nan)
        assert [parsed.get(name) for name in fields] == values


def test_folder_topic_assigns_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for messages in (MESSAGES[:3], MESSAGES[3:]):
        topic.publish(
            make_df(spark, messages, schemas.TOPIC_MESSAGES).drop("msg_offset")
        )
    stored_rows = collect_tuples(topic.read(spark))
    assert [row[1:] for row in stored_rows] == [row[1:] for row in MESSAGES]
    assert len({row[0] for row in stored_rows}) == len(MESSAGES)


def test_kafka_records_get_unique_offsets_across_partitions(spark):
    schema = build_schema(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    messages = from_kafka_records(
        make_df(spark, [(None, b"a", n, 5, at(1)) for n in (0, 1)], schema)
    )
    assert messages.dtypes == make_df(spark, [], schemas.TOPIC_MESSAGES).dtypes
    assert len({row[0] for row in collect_tuples(messages)}) == 2
    assert collect_tuples(to_kafka_records(messages)) == [(None, b"a")] * 2


def test_kafka_batch_size_has_default_limit_that_options_override():
    assert (
        int(open_topic("kafka://one/power").consumer_options(8)["maxOffsetsPerTrigger"])
        > 0
    )
    overrides = {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
        "kafka.group.id": "map",
    }
    options = open_topic("kafka://one/power", overrides).consumer_options(8)
    assert options == {
        "kafka.bootstrap.servers": "one",
        "subscribe": "power",
        **overrides,
    }


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://one:9092,two:9092/power") == KafkaTopic(
        "one:9092,two:9092", "power"
    )
    assert open_topic("hdfs:///topics/power") == FolderTopic("hdfs:///topics/power")
    with pytest.raises(ValueError, match="kafka://<servers>/<name>"):
        open_topic("kafka://one:9092")
