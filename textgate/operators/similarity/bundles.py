"""Pack small rows into compressed batches to reduce shuffle overhead."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textgate.kernels.blocks import bundle


def pack_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Pack rows by `keys` into a `content` column from which `unbundle` restores the other columns.

    For small rows, serialization and sort overhead outweighs the data itself. Batches are built
    within each partition and compressed column by column, so a key may have any number of them.
    """
    schema = f"{df.select(*keys).schema.toDDL()}, content binary"
    return df.mapInArrow(lambda batches: bundle(batches, list(keys)), schema)
