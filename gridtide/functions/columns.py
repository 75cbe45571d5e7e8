"""Small helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not recompute it."""
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), body)[0]


def nested_literal(value: list, schema: str) -> Column:
    """Build a single literal from a nested list. ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def row_index_in_partition() -> Column:
    """Return the row index within its partition: the low bits of a monotonically increasing id."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def array_argmin(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's minimum."""
    indexed = transform(
        values, lambda value, index: struct(value, index.alias("index"))
    )
    return array_min(indexed)["index"]
