"""Read and parse the city master file, a headerless CSV with one city per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    trim,
    when,
)

from gridtide.functions.columns import evaluate_once
from gridtide.functions.numbers import parse_number
from gridtide.operators.ordered import Ordering
from gridtide.schemas import DOUBLE, INT, LONG, STRING, build_schema
from gridtide.scratch import materialize

# Fields are in file order, which differs from the column order of the cities table.
CITY_FILE = build_schema(
    city_id=LONG, area=DOUBLE, lat=DOUBLE, lon=DOUBLE, name=STRING, population=INT
)

# An RFC 4180 field: either quoted with inner quotes doubled, or containing no quotes or commas.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one or more UTF-8 text files as ``line_no`` and ``line``, in file name order."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    lines = materialize(lines)
    ordering = Ordering.of(lines, [], ["file", "split", "row"])
    return ordering.numbered(lines, "line_no").select("line_no", "line")


def parse_city_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason``, null for valid lines.

    Spark's CSV reader would silently repair unclosed quotes and accept padded numbers.
    """
    has_valid_quotes = col("line").rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
    raw_fields = regexp_extract_all(concat("line", lit(",")), lit(rf"\G({_FIELD}),"))
    tokens = col("texts")
    reason = (
        when(trim("line") == "", "blank")
        .when(~has_valid_quotes, "bad_quotes")
        .when(size(tokens) != len(CITY_FILE), "wrong_field_count")
        .when(get(tokens, 0).isNull(), "no_city_id")
    )
    typed_columns = []
    for index, field in enumerate(CITY_FILE):
        token = get(tokens, index)
        value = (
            token if field.dataType == STRING else parse_number(token, field.dataType)
        )
        reason = reason.when(token.isNotNull() & value.isNull(), f"bad_{field.name}")
        typed_columns.append(value.alias(field.name))
    tokenized = lines.withColumn(
        "texts", evaluate_once(transform(raw_fields, _unquote_field))
    )
    return tokenized.select("line_no", "line", *typed_columns, reason.alias("reason"))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"'), unquoted).otherwise(field)
    return when(text != "", text)
