"""Approximate aggregates with bounded error and fixed memory usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values."""
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))


def approx_quantiles(value: Column, quantiles: Sequence[float]) -> Column:
    """Return an array of approximate quantiles, each of which is an observed value."""
    return percentile_approx(value.cast("double"), list(quantiles), QUANTILE_ACCURACY)
