"""A sink for binary file formats that Spark has no writer for."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textgate.session import map_concurrently
from textgate.sources import files


def write_binary_files(
    df: DataFrame, output_dir: str, suffix: str, terminator: str, rows_per_file: int
) -> None:
    """Write a DataFrame's single binary column to a new directory, ending each value with `terminator`.

    The bytes pass through Spark's text writer unchanged, so any file system that Spark supports
    works, and failed or retried tasks leave no orphaned files.
    """
    spark = df.sparkSession
    writer = df.toDF("content").selectExpr("CAST(content AS string)").write
    writer.option("maxRecordsPerFile", rows_per_file).text(
        output_dir, "none", lineSep=terminator
    )

    def rename_part_file(name: str) -> None:
        fs, src_path = files.resolve_hadoop_path(spark, files.join(output_dir, name))
        _, dst_path = files.resolve_hadoop_path(
            spark, files.join(output_dir, name.removesuffix(".txt") + suffix)
        )
        if not fs.rename(src_path, dst_path):
            raise OSError(f"Could not give {name} in {output_dir} the suffix {suffix}")

    map_concurrently(spark, rename_part_file, files.list_names(spark, output_dir))
