"""Lake sinks: table paths, managed catalog tables and JDBC tables.

The table format is a parameter. Parquet is built in; ``delta`` or another
format works where its connector is installed, and asking for one that is not
installed fails instead of silently writing something else.

Parquet has no transaction log: an overwrite is not atomic and concurrent
writers are not isolated. Jobs therefore never overwrite the path their own
plan reads (``assert_not_reading``); merges write a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from shroud.session import qualified_path


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Write ``df`` to ``path``; optionally partitioned into directories.

    Rows are first gathered by partition (a REBALANCE hint, which splits large partitions), so that each
    directory gets a few well-sized files; without ``rebalance`` it gets one file per task.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def assert_not_reading(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a path that the frame's own plan reads.

    Overwriting deletes the files before the plan has read them.
    """
    target = _location(qualified_path(df.sparkSession, path))
    for source in map(_location, df.inputFiles()):
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the plan reads it")


def _location(uri: str) -> str:
    """One spelling for a path: ``file:/a`` and ``file:///a`` name the same file."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}"


def publish_table(
    spark: SparkSession,
    path: str,
    table: str,
    database: str = "default",
    fmt: str = "parquet",
    location: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Copy a table path into a managed catalog table, replacing an older one.

    The database is created if missing (at ``location`` when given). ``schema`` lets an
    empty table without files be published, too. Names are
    passed as identifiers (``IDENTIFIER(:name)``) or quoted, never pasted into
    SQL text.
    """
    if location:
        create_database(spark, database, location)
    else:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return replace_catalog_table(reader.load(path), table, database, fmt)


def replace_catalog_table(df: DataFrame, table: str, database: str, fmt: str = "parquet") -> DataFrame:
    """Write a frame as a managed table of an existing database, replacing an older one."""
    df.write.format(fmt).mode("overwrite").saveAsTable(_quoted(database, table))
    return df.sparkSession.table(_quoted(database, table))


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at a location unless it exists."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc", args={"db": database, "loc": location})


def _quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def jdbc_string_types(df: DataFrame, length: int = 32672) -> str:
    """``createTableColumnTypes`` declaring every string column as VARCHAR.

    Some databases map Spark strings to CLOB, which cannot be compared or
    pushed down; variable-length text avoids that.
    """
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return ", ".join(f"{n} VARCHAR({length})" for n in names)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 10000,
    num_partitions: int | None = None,
    varchar_length: int | None = 32672,
) -> None:
    """Write ``df`` to a database table in batches from every partition.

    ``varchar_length`` declares string columns as VARCHAR of that length; None
    keeps the dialect's default text type (needed on Derby, whose dialect binds
    NULL strings as CLOB, which a VARCHAR column refuses).
    """
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode(mode)
    )
    if varchar_length:
        writer = writer.option("createTableColumnTypes", jdbc_string_types(df, varchar_length))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
