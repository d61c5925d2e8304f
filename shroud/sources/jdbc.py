"""Relational sources over JDBC, read in parallel key ranges.

With a numeric partition column Spark issues one range query per partition;
rows outside ``[lower_bound, upper_bound]`` fall into the first or last range
and NULL keys into the first, so every row is read exactly once whatever the
number of ranges. Bounds default to the key's min and max, fetched with one
aggregate query that runs inside the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None, fetch_size: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def key_bounds(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: Mapping[str, str] | None = None,
    quote: str = '"',
) -> tuple[int | None, int | None]:
    """Min and max of a key column, computed by the database.

    The column is quoted (ANSI double quotes by default), since Spark creates
    tables with quoted, case-preserving column names.
    """
    name = f"{quote}{column}{quote}"
    query = f"SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}"
    row = _reader(spark, url, properties, 10).option("query", query).load().first()
    return (row[0], row[1]) if row else (None, None)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a table; with ``partition_column`` in ``num_partitions`` parallel ranges."""
    reader = _reader(spark, url, properties, fetch_size).option("dbtable", table)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            lo, hi = key_bounds(spark, url, table, partition_column, properties)
            lower_bound = lo if lower_bound is None else lower_bound
            upper_bound = hi if upper_bound is None else upper_bound
        if lower_bound is not None and upper_bound is not None:
            if upper_bound <= lower_bound:
                upper_bound = lower_bound + 1
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(int(lower_bound)))
                .option("upperBound", str(int(upper_bound)))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()
