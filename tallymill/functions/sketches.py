"""Fixed-size, mergeable sketches for approximate distinct counts and frequent items."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hll_sketch_agg, lit, when, xxhash64

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

# A Misra-Gries sketch of n values with m counters overestimates a count by at most factor * n / m.
_FREQUENCY_ERROR_FACTOR = 3.5


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for ``hll_sketch_estimate``."""
    # Hash the values first, since the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def frequency_sketch(value: Column, error: float) -> Column:
    """Aggregate values into a frequency sketch.

    Counts are never underestimated, and overestimation is bounded by ``error`` times the total
    number of values.
    """
    num_counters = lit(math.ceil(_FREQUENCY_ERROR_FACTOR / error))
    return call_function("approx_top_k_accumulate", value, num_counters)


def most_frequent(sketch: Column, k: int) -> Column:
    """Aggregate frequency sketches into an array of the top ``k`` (``item``, ``count``) structs."""
    merged = call_function("approx_top_k_combine", sketch)
    return call_function("approx_top_k_estimate", merged, lit(k))
