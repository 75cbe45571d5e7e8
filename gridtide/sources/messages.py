"""Encode and decode messages: UTF-8 JSON objects with one reading and its city's attributes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, struct, to_json, when

from gridtide.functions.numbers import is_finite
from gridtide.functions.strict_json import (
    json_safe_attributes,
    null_unless_string,
    parse_json,
    with_json_object,
)
from gridtide.operators.sizing import spread
from gridtide.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    BINARY,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from gridtide.scratch import cached

# Payload schema, using the field names of the wire format.
PAYLOAD = build_schema(id=LONG, **ATTRIBUTE_TYPES, powerConsumptionDiff=DOUBLE)
REJECTED_MESSAGES = build_schema(
    msg_offset=LONG, msg_time=TIMESTAMP, status=STRING, msg_value=BINARY
)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each enriched reading as a keyless message, timestamped with its arrival time."""
    payload = struct(
        col("city_id").alias("id"),
        *json_safe_attributes(),
        col("power_diff").alias("powerConsumptionDiff"),
    )
    return readings.select(
        col("arrived_at").alias("msg_time"),
        lit(None).cast(BINARY).alias("msg_key"),
        to_json(payload).cast(BINARY).alias("msg_value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message, adding a ``status`` and, if that is ``ok``, the parsed reading.

    The other statuses are ``empty``, ``malformed``, ``bad_id`` and ``bad_power``. A missing or
    mistyped attribute is null and does not reject the message. Supports batch and streaming input.
    """
    text = col("msg_value").cast(STRING)
    payload = col("payload")
    status = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(payload.isNull(), "malformed")
        .when(payload["id"].isNull(), "bad_id")
        .when(~is_finite(payload["powerConsumptionDiff"]), "bad_power")
        .otherwise("ok")
    )
    reading_columns = {
        "city_id": payload["id"],
        **{name: payload[name] for name in ATTRIBUTES},
        "name": null_unless_string(
            payload["name"], text, lambda json: parse_json(json, PAYLOAD)["name"]
        ),
        "power_diff": payload["powerConsumptionDiff"],
    }
    is_accepted = col("status") == "ok"
    return (
        with_json_object(spread(messages), "payload", text, PAYLOAD)
        .withColumn("status", status)
        .withColumns(
            {name: when(is_accepted, value) for name, value in reading_columns.items()}
        )
        .drop("payload")
    )


def filter_accepted_messages(decoded: DataFrame) -> DataFrame:
    """Return the readings from successfully decoded messages."""
    return decoded.filter(col("status") == "ok").drop("status", "msg_key", "msg_value")


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their raw bytes and the rejection reason in ``status``."""
    return decoded.filter(col("status") != "ok").select(REJECTED_MESSAGES.names)


@contextmanager
def split_messages(messages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a batch's accepted and rejected messages, cached so that decoding runs only once."""
    rejected_value = when(col("status") != "ok", col("msg_value"))
    with cached(
        decode_messages(messages).withColumn("msg_value", rejected_value)
    ) as decoded:
        yield filter_accepted_messages(decoded), filter_rejected_messages(decoded)
