"""Numeric guards and strict number parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when
from pyspark.sql.types import DataType, DoubleType

from gridtide.functions.columns import as_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_FLOAT_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinity. Uses plain comparisons to allow Parquet pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), as_column(value))


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is padded, non-numeric or overflows.

    A plain cast is too permissive: it accepts ``" 7"``, ``"NaN"`` and ``"1.5f"``.
    """
    if isinstance(data_type, DoubleType):
        return finite_or_null(
            when(text.rlike(_FLOAT_PATTERN), text.try_cast(data_type))
        )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
