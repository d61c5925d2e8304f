"""Named Parquet tables under a base folder (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_location(folder: str, file_name: str) -> str:
    """A table's path for a stream, whether it is one file or a folder of part files.

    Streams take a single file only through a pattern, so the last letter is one.
    """
    return f"{folder.rstrip('/')}/{file_name[:-1]}[{file_name[-1]}]"
