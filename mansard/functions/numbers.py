"""Column functions for numeric parsing and arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    nanvl,
    replace,
    rint,
    try_divide,
    when,
)

NumberKind = Literal["double", "long"]

# Validate before casting: Spark's cast accepts '1d', '0x1p3' and 'NaN', and incurs an exception per invalid value.
_NUMBER_PATTERN = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_MAX_SAFE_INTEGER = 2**53
_SUM_QUANTIZATION_SCALE = 2.0**20


def decimal_comma_to_point(c: Column) -> Column:
    """Replace every comma with a decimal point. Thousands separators are not supported."""
    return replace(c.cast("string"), lit(","), lit("."))


def to_number(c: Column, kind: NumberKind = "double") -> Column:
    """Parse a decimal string, returning null for malformed or non-finite values.

    A ``long`` must be a whole number exactly representable as a double: '12.0' gives 12 and '12.5' gives null.
    """
    parsed = when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing twice.
    number = nanvl(parsed % float("inf"), lit(None))
    if kind == "double":
        return number
    return when(
        (rint(number) == number) & (F.abs(number) <= _MAX_SAFE_INTEGER), number
    ).cast("long")


def comma_number(c: Column, kind: NumberKind = "double") -> Column:
    """Parse a number that may use a decimal comma: '12,5' gives 12.5, while '1.234,5' and '300 000' give null."""
    return to_number(decimal_comma_to_point(c), kind)


def is_integer_string(c: Column) -> Column:
    """Check whether the string is an integer of at most 18 digits, which always fits in a ``bigint``."""
    return c.rlike(r"\A\s*[+-]?[0-9]{1,18}\s*\z")


def unit_price(c: Column, area: Column) -> Column:
    """Compute the unrounded price per unit area, or null if the area is zero."""
    return try_divide(c, area)


def clip_to_bounds(c: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``. Unlike plain ``least`` and ``greatest``, this preserves nulls."""
    return when(c.isNotNull(), least(greatest(c, lit(float(lower))), lit(float(upper))))


def weighted_sum(weights: Iterable[Column | float], terms: Iterable[Column]) -> Column:
    """Multiply each term by its weight and sum the results."""
    return reduce(
        add, (term * weight for weight, term in zip(weights, terms, strict=True))
    )


def deterministic_sum(c: Column) -> Column:
    """Compute a sum that is independent of row order, so that model fitting is reproducible.

    Values are quantized to multiples of 2^-20, which doubles can add exactly up to a total of 2^33.
    Larger totals behave like an ordinary floating-point sum.
    """
    return F.sum(rint(c * _SUM_QUANTIZATION_SCALE)) / _SUM_QUANTIZATION_SCALE
