"""Library exceptions. Messages may include columns, paths and counts, but never input text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType


class TextgateError(Exception):
    """Base class for all errors raised explicitly by the library."""


class InputError(TextgateError):
    """An input, column or setting is missing or invalid."""


class GateFailed(TextgateError):
    """A quality gate required by a downstream step failed."""


class BundleError(TextgateError):
    """A saved model bundle is missing, incomplete or modified."""


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise `InputError` if any of the columns is missing. Only inspects the schema."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(f"Missing columns: {', '.join(missing)}")


def require_string_column(df: DataFrame, name: str) -> None:
    """Raise `InputError` if the column is missing or not a string. Only inspects the schema."""
    require_columns(df, name)
    if not isinstance(df.schema[name].dataType, StringType):
        raise InputError(f"The column {name} must hold strings")
