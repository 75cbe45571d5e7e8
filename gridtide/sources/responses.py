"""Parse the JSON responses received by dashboards and explode them into one row per array entry.

Every response produces at least one row. An empty or malformed document produces a single row with
a null ``position``, and a malformed one keeps its ``body`` so that it can be quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer, when
from pyspark.sql.types import ArrayType, StructType

from gridtide.functions.clock import millis_to_timestamp
from gridtide.functions.columns import evaluate_once
from gridtide.functions.strict_json import (
    null_non_objects,
    null_unless_string,
    parse_json,
    with_json_object,
)
from gridtide.operators.sizing import spread
from gridtide.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    DOUBLE,
    LONG,
    STRING,
    build_schema,
)
from gridtide.sources.requests import BY_CITY, RECENT

SNAPSHOT_BODY = build_schema(timestamp=LONG, power=ArrayType(STRING))
HISTORY_BODY = build_schema(city=build_schema(cityId=LONG), power=ArrayType(STRING))
_SNAPSHOT_ENTRY = build_schema(
    city=build_schema(cityId=LONG, **ATTRIBUTE_TYPES), power=DOUBLE
)
_HISTORY_ENTRY = build_schema(timestamp=LONG, power=DOUBLE)


def parse_snapshot_entries(responses: DataFrame) -> DataFrame:
    """Parse snapshot responses into one row per city entry with the document's ``timestamp_ms``."""

    def parse_city_name(text: Column) -> Column:
        return parse_json(text, _SNAPSHOT_ENTRY)["city"]["name"]

    snapshots = responses.filter(col("url_path") == f"/api/{RECENT}")
    fields = {
        "city_id": col("entry.city.cityId"),
        **{name: col(f"entry.city.{name}") for name in ATTRIBUTES},
        "name": null_unless_string(
            col("entry.city.name"), col("text"), parse_city_name
        ),
        "power": col("entry.power"),
    }
    documents = _parse_documents(
        snapshots, SNAPSHOT_BODY, required="timestamp", name="timestamp_ms"
    )
    return _explode_entries(documents, _SNAPSHOT_ENTRY, fields)


def history_entries(responses: DataFrame) -> DataFrame:
    """Parse history responses into one row per data point with the document's ``city_id``."""
    histories = responses.filter(col("url_path").startswith(f"/api/{BY_CITY}/"))
    fields = {
        "timewindow": millis_to_timestamp(col("entry.timestamp")),
        "power": col("entry.power"),
    }
    documents = _parse_documents(
        histories, HISTORY_BODY, required="city.cityId", name="city_id"
    )
    return _explode_entries(documents, _HISTORY_ENTRY, fields)


def filter_malformed_responses(entries: DataFrame) -> DataFrame:
    """Return responses whose body does not match the expected schema."""
    return entries.filter(~col("readable")).select(
        "response_id", "session_id", "received_at", "body"
    )


def _parse_documents(
    responses: DataFrame, schema: StructType, required: str, name: str
) -> DataFrame:
    """Add the parsed ``document``, its ``required`` field as ``name``, and a ``readable`` flag."""
    required_field = col(f"document.{required}")
    is_readable = required_field.isNotNull() & col("document.power").isNotNull()
    parsed = with_json_object(spread(responses), "document", col("body"), schema)
    return parsed.withColumns({name: required_field, "readable": is_readable}).drop(
        "url_path"
    )


def _explode_entries(
    documents: DataFrame, schema: StructType, fields: dict[str, Column]
) -> DataFrame:
    """Explode the array, deriving ``fields`` from each element's ``text`` and parsed ``entry``."""

    def parse_power_array(body: Column) -> Column:
        return parse_json(body, build_schema(power=ArrayType(STRING)))["power"]

    is_readable = col("readable")
    entries = null_non_objects(col("document.power"), col("body"), parse_power_array)
    return (
        documents.withColumn("entries", when(is_readable, entries))
        .withColumn("body", when(~is_readable, col("body")))
        .select("*", posexplode_outer("entries").alias("position", "text"))
        .withColumn("entry", evaluate_once(parse_json(col("text"), schema)))
        .withColumns({"position": col("position") + 1, **fields})
        .drop("document", "entries", "text", "entry")
    )
