"""General-purpose column expressions. Validation checks treat null as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    lower,
    struct,
)


def null_as_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, using three-valued logic."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, using three-valued logic."""
    return reduce(operator.or_, conditions, lit(False))


def hashes_equal(left: Column | str, right: Column | str) -> Column:
    """Compare two hex hashes case-insensitively; false if either is null."""
    return null_as_false(lower(left) == lower(right))


def null_as_zero(value: Column | str) -> Column:
    """Coalesce a null value to zero."""
    return coalesce(value, lit(0))


def translate(value: Column, mapping: Mapping[object, object]) -> Column:
    """Look up a value in a small literal map; null if the key is missing."""
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))[value]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode one row into several, each a mapping of column name to expression or literal.

    Applied to aggregates, this builds a grid that retains zero-count cells without a join.
    """
    structs = (
        struct(*(lit(cell).alias(name) for name, cell in row.items())) for row in rows
    )
    return inline(array(*structs))
