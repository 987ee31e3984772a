"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``select`` expression so that later filters and references do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parse
    would run once per reference. It never pushes a filter below the generator it depends on.
    """
    return explode(array(expr))
