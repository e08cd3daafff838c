"""Exact arithmetic on quantities.

Quantities remain decimals until a job returns them, so fully returned sales net to exactly zero
and results do not depend on task completion order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

# Fixed-point scale factor: quantities and costs have four decimal places, so one tick is 0.0001.
TICKS_PER_UNIT = 10_000


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(column(value), lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(column(value), lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching the optional `condition`, returning 0 instead of null."""
    return coalesce_zero(
        F.sum(value if condition is None else when(condition, column(value)))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division. Truncating an already rounded quotient could overshoot by one."""
    return call_function("div", numerator, denominator)


def average_per_period(quantity: Column | str, periods: int) -> Column:
    """Average a total over `periods`, treating null as 0. Uses doubles because decimal division loses precision."""
    return coalesce_zero(quantity).cast("double") / periods


def ticks(value: Column | str) -> Column:
    """Convert a quantity or cost to an integer number of ticks.

    Spark reduces the scale when multiplying high-precision decimals. Ticks have scale 0,
    so their products and squares are exact.
    """
    return (column(value) * TICKS_PER_UNIT).cast(DecimalType(38, 0))


def from_ticks(value: Column | str, power: int = 1) -> Column:
    """Convert a product of `power` tick values back to the original units, as a double."""
    return column(value).cast("double") / TICKS_PER_UNIT**power


def scatter(count: Column | int, tick_sum: Column, squared_tick_sum: Column) -> Column:
    """Return the exact population variance multiplied by `count` squared, in squared ticks."""
    return squared_tick_sum * count - tick_sum * tick_sum


def zero_filled(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumns({name: coalesce_zero(name) for name in col_names})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. This is the last step of a job."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
