"""Scalar functions for user-entered names, numbers and arrays. Null input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, transform, when

# Russian text for the greeting and the two parity messages.
GREETING_PREFIX = "Привет, "
GREETING_SUFFIX = "!"
EVEN_MESSAGE_SUFFIX = " - четное число"
ODD_MESSAGE_SUFFIX = " - нечетное число"


def greeting(name: Column) -> Column:
    """Build a greeting that includes ``name`` verbatim."""
    return concat(lit(GREETING_PREFIX), name, lit(GREETING_SUFFIX))


def add_as_long(left: Column, right: Column) -> Column:
    """Add two 32-bit integers as ``bigint`` to avoid overflow."""
    return left.cast("bigint") + right.cast("bigint")


def incremented(numbers: Column, step: int = 1) -> Column:
    """Add ``step`` to each element of a 32-bit integer array, widening to ``bigint``."""
    return transform(numbers, lambda number: number.cast("bigint") + step)


def parity(number: Column, even: str = "even", odd: str = "odd") -> Column:
    """Return the ``even`` or ``odd`` label according to the number's parity."""
    return when(number % 2 == 0, even).when(number.isNotNull(), odd)


def parity_message(number: Column) -> Column:
    """Build a message stating whether the number is even or odd."""
    return concat(
        number.cast("string"), parity(number, EVEN_MESSAGE_SUFFIX, ODD_MESSAGE_SUFFIX)
    )


def joined_words(words: Column) -> Column:
    """Join an array of words with single spaces, skipping nulls."""
    return array_join(words, " ")
