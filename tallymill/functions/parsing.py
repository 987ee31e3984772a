"""Strict number and date parsers. Invalid input returns null instead of raising an error.

Spark's casts are more lenient: they trim whitespace and accept ``140f``, ``NaN`` or ``2025-1``.
Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_FIXED_POINT = r"\A[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(number) < float("inf"), number)


def plain_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign as ``data_type``; null on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def is_decimal(text: Column) -> Column:
    """Check whether a string is a decimal number with optional sign, fraction and exponent."""
    return text.rlike(_DECIMAL)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    return when(is_decimal(text), finite_or_null(text.try_cast("double")))


def whole_part(text: Column) -> Column:
    """Parse the integer part of a fixed-point number; null if it overflows 32 bits."""
    return when(text.rlike(_FIXED_POINT), substring_index(text, ".", 1).try_cast("int"))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))
