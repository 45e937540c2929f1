"""Row numbers and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    lit,
    log1p,
    monotonically_increasing_id,
    rint,
    shiftright,
    signum,
    try_divide,
    when,
)

from textgate.functions.logic import any_of, alias_columns
from textgate.operators.joins import join_null_safe
from textgate.sources.scratch import materialize

# `monotonically_increasing_id` stores the per-partition row number in its lower 33 bits.
ROW_BITS = 33
# The first pass bins values on a log scale, with this many bins per factor of e.
BINS_PER_E = 64
# Target bins with too many distinct values to sort in one task are split into equal-width bins.
SORTED_VALUES = 2_000_000
BIN_PARTS = 4096


def row_index(
    frame: DataFrame, order: Sequence[str], name: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    Rows are range-partitioned and numbered within each partition. Only the per-partition row
    counts are collected to the driver, to convert the local indices to global ones.
    """
    numbered_df = (
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_serial", monotonically_increasing_id())
    )
    materialized_df = materialize(numbered_df, "numbered").frame
    partition_id = shiftright("_serial", ROW_BITS).cast("int")
    partition_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_counts, default=0)):
        offsets.append(offsets[-1] + partition_counts.get(i, 0))
    offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    return materialized_df.withColumn(
        name, offset + col("_serial") % 2**ROW_BITS
    ).drop("_serial")


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, regardless of group size.

    A histogram identifies the few bins that contain the target ranks. Those bins are refined
    until each has at most `SORTED_VALUES` distinct values, and only then sorted.

    Args:
        frame: The input DataFrame.
        keys: The grouping columns; null is treated as a valid key value.
        value: The numeric column.
        quantiles: A mapping from output column name to quantile.
        interpolate: Whether to interpolate linearly at the zero-based rank (n - 1)q. If false,
            use the value at the nearest rank, rounding up on ties.
        weight: An optional column of frequency weights, for pre-aggregated input.

    Returns:
        The keys, `samples` and the quantiles for each group with at least one non-null value.
    """
    value_col = col(value)
    log_bin = rint(signum("_value") * log1p(F.abs("_value")) * BINS_PER_E)
    values_df = (
        frame.filter(value_col.isNotNull())
        .groupBy(*keys, value_col.cast("double").alias("_value"))
        .agg((F.sum(weight) if weight else count("*")).alias("_count"))
        .withColumn("_bin", log_bin)
    )
    ranks = {name: _QuantileRank(quantile) for name, quantile in quantiles.items()}
    while True:
        refined_df = _refine_target_bins(values_df, keys, ranks.values())
        materialized = materialize(
            refined_df, "quantile-bins", largest=F.max("_bin_values")
        )
        values_df = materialized.frame.drop("_bin_values")
        if materialized.totals["largest"] <= SORTED_VALUES:
            break
    bin_window = Window.partitionBy(*keys, "_offset").orderBy("_value")
    return (
        values_df.withColumn(
            "_before", col("_offset") + _exclusive_running_count(bin_window)
        )
        .groupBy(*keys, "samples")
        .agg(*(rank.pick(interpolate).alias(name) for name, rank in ranks.items()))
    )


def _refine_target_bins(
    values_df: DataFrame, keys: Sequence[str], ranks: Iterable[_QuantileRank]
) -> DataFrame:
    """Keep values whose `_bin` contains a target rank and assign a finer `_bin` for the next pass.

    The result also includes the group's `samples` and `_offset`, the starting rank of the
    parent bin.
    """
    is_first_pass = "_offset" not in values_df.columns
    partition_cols = list(keys) if is_first_pass else [*keys, "samples", "_offset"]
    partition_window = Window.partitionBy(*partition_cols)
    preceding_count = _exclusive_running_count(partition_window.orderBy("_bin"))
    if is_first_pass:
        rank_cols = {
            "_before": preceding_count,
            "samples": F.sum("_count").over(partition_window),
        }
    else:
        rank_cols = {"_before": col("_offset") + preceding_count}
    bin_stats = alias_columns(
        _bin_values=count("*"), _low=F.min("_value"), _high=F.max("_value")
    )
    target_bins_df = (
        values_df.groupBy(*partition_cols, "_bin")
        .agg(F.sum("_count").alias("_count"), *bin_stats)
        .withColumns(rank_cols)
        .filter(
            any_of(
                _contains_rank(rank.lower) | _contains_rank(rank.upper)
                for rank in ranks
            )
        )
        .drop("_count")
    )
    bin_position = try_divide(col("_value") - col("_low"), col("_high") - col("_low"))
    refined_cols = alias_columns(
        _offset=col("_before"), _bin=rint(bin_position * BIN_PARTS)
    )
    return join_null_safe(values_df, target_bins_df, [*partition_cols, "_bin"]).select(
        *keys, "samples", "_value", "_count", "_bin_values", *refined_cols
    )


class _QuantileRank:
    """The zero-based rank (samples - 1)q, using integer arithmetic to avoid off-by-one errors."""

    def __init__(self, quantile: float) -> None:
        ratio = Fraction(str(quantile))
        scaled_rank = (col("samples") - 1) * ratio.numerator
        self.fraction = (scaled_rank % ratio.denominator) / ratio.denominator
        self.lower = call_function("div", scaled_rank, lit(ratio.denominator))
        self.upper = self.lower + (self.fraction > 0).cast("int")

    def pick(self, interpolate: bool) -> Column:
        """Return the aggregate expression that computes this quantile from the ranked values."""
        lower, upper = (
            F.max(when(_contains_rank(rank), col("_value")))
            for rank in (self.lower, self.upper)
        )
        if not interpolate:
            return when(self.fraction >= 0.5, upper).otherwise(lower)
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * self.fraction
        )


def _contains_rank(rank: Column) -> Column:
    return (col("_before") <= rank) & (rank < col("_before") + col("_count"))


def _exclusive_running_count(order: WindowSpec) -> Column:
    cumulative_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_count").over(cumulative_window) - col("_count")
