"""Strict JSON parsing and serialization. Parsing separates malformed JSON from type mismatches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from gridtide.functions.columns import evaluate_once
from gridtide.functions.numbers import finite_or_null
from gridtide.schemas import ATTRIBUTE_TYPES, DOUBLE, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Possible first characters of a stringified non-string value, literal or escaped. Spark quotes
# numbers that overflow a double.
_VALUE_START_PATTERN = r"[-0-9\[{tf]"
_ESCAPED_VALUE_START_PATTERN = r'\\"|\\u00(?i:22|2d|3[0-9]|5b|7b|74|66)'


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into ``col_name``; null unless it is exactly one valid UTF-8 JSON object.

    Missing and mistyped fields are null, with two exceptions. A STRING field accepts any value, so
    validate it with :func:`null_unless_string`. One mistyped element invalidates its array, so
    declare elements as STRING, apply :func:`null_non_objects`, and parse each one separately.
    """
    # Spark stops after the first value. Wrapping it in an envelope makes trailing text an error.
    envelope = concat(lit('{"values":['), text, lit("]}"))
    parse_expr = parse_json(
        envelope, build_schema(values=ArrayType(schema), flawed=STRING)
    )
    parsed = col(col_name)
    # Type mismatches are flagged like syntax errors, and a bracket could close the envelope early.
    # Only these ambiguous records need a second parse.
    is_unambiguous = parsed["flawed"].isNull() & ~text.contains("]")
    is_valid = (size(parsed["values"]) == 1) & is_valid_utf8(text)
    is_valid &= is_unambiguous | _is_single_json_value(text)
    df = df.withColumn(col_name, evaluate_once(parse_expr))
    return df.withColumn(
        col_name, evaluate_once(when(is_valid, get(parsed["values"], 0)))
    )


def parse_json(text: Column, schema: DataType) -> Column:
    """Parse the first value in ``text`` as strict JSON. Mistyped fields are null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def null_unless_string(
    parsed: Column, text: Column, extract: Callable[[Column], Column]
) -> Column:
    """Return ``parsed``, the STRING field ``extract(text)``, only if it was a JSON string."""
    is_unambiguous = ~parsed.rlike(r'\A(?:[-0-9\[{"]|true|false)')
    return when(
        is_unambiguous | extract(_prefix_ambiguous_strings(text)).startswith("_"),
        parsed,
    )


def null_non_objects(
    parsed: Column, text: Column, extract: Callable[[Column], Column]
) -> Column:
    """Replace non-object elements with null in ``parsed``, the STRING array ``extract(text)``."""
    is_ambiguous = text.contains('"{') | text.contains('"\\u007')
    prefixed = when(is_ambiguous, extract(_prefix_ambiguous_strings(text))).otherwise(
        parsed
    )
    objects = zip_with(parsed, prefixed, lambda x, y: when(y.startswith("{"), x))
    # Unless the input contains "Infinity", it comes from Spark rendering a numeric overflow.
    restored = transform(
        objects, lambda x: regexp_replace(x, '"(-?)Infinity"', r"$1\1e999")
    )
    return when(text.contains("Infinity"), objects).otherwise(restored)


def json_safe_attributes() -> list[Column]:
    """Return city attribute columns, replacing NaN and infinity (invalid in JSON) with null."""
    return [
        finite_or_null(name).alias(name) if data_type == DOUBLE else col(name)
        for name, data_type in ATTRIBUTE_TYPES.items()
    ]


def _is_single_json_value(text: Column) -> Column:
    """Check for exactly one JSON value, using the text's hash as a sentinel it cannot forge."""
    sentinel = xxhash64(text).cast(STRING)
    values = parse_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")), ArrayType(STRING)
    )
    return F.slice(values, 2, 2) == array(sentinel)


def _prefix_ambiguous_strings(text: Column) -> Column:
    """Prefix strings that resemble other JSON types with ``_``. Closing quotes never match."""
    return regexp_replace(
        text, f'"(?={_VALUE_START_PATTERN}|{_ESCAPED_VALUE_START_PATTERN})', '"_'
    )
