"""Dashboard label formatting: English, UTC and comma thousands separators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    day,
    format_number,
    lit,
    lpad,
    monthname,
    pmod,
    when,
    year,
)

from gridtide.functions.clock import DAY, HOUR, MINUTE, period_index
from gridtide.functions.numbers import finite_or_null


def count_label(value: Column | str) -> Column:
    """Format an integer with thousands separators, e.g. ``1,250,300``."""
    return format_number(value, 0)


def format_measurement(value: Column | str, unit: str) -> Column:
    """Format a value with two decimals and a unit, e.g. ``1,234.50 kW``; null if non-finite.

    Casting to decimal rounds half away from zero in base 10 (1.005 becomes 1.01) and normalizes
    negative zero. Values that overflow the decimal type have no fractional part to round.
    """
    number = finite_or_null(value)
    formatted = coalesce(
        format_number(number.try_cast("decimal(38, 2)"), 2), format_number(number, 2)
    )
    return concat(formatted, lit(f" {unit}"))


def time_label(time: Column | str) -> Column:
    """An instant like ``Feb 12, 2024 3:04:05 PM``.

    Assembled from parts because ``date_format`` would follow the session's time zone.
    """
    date = date_from_unix_date(period_index(time, DAY).cast("int"))
    hour = pmod(period_index(time, HOUR), lit(24))
    minute, second = (
        lpad(pmod(period_index(time, unit), lit(60)).cast("string"), 2, "0")
        for unit in (MINUTE, 1)
    )
    label = concat_ws(
        " ",
        monthname(date),
        concat(day(date), lit(",")),
        year(date),
        concat_ws(":", pmod(hour - 1, lit(12)) + 1, minute, second),
        when(hour < 12, "AM").otherwise("PM"),
    )
    return when(date.isNotNull(), label)
