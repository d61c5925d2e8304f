"""Streaming sinks with checkpoints, and idempotent per-micro-batch writes.

* ``start_table_sink``: append mode straight into a file table; the file sink
  and its checkpoint commit together, so a restart on the same checkpoint adds
  no rows. A checkpoint belongs to exactly one output path; a replay needs a
  new pair.
* ``start_batch_sink``: any output mode through ``foreachBatch``; the callback
  receives the micro-batch id and must be idempotent for it (a failed batch is
  replayed with the same id).
* ``keyed_upsert_sink``: a ``foreachBatch`` callback merging each micro-batch
  into a ``VersionedTable`` keyed by columns; the version is the batch id, so a
  replayed batch that was already committed is skipped.
* ``start_preview``: preview on the console or in a folder, in append mode.

By default queries run with ``trigger(availableNow=True)``: process the whole
backlog in rate-limited micro-batches, then stop on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shroud.operators.merge import VersionedTable, upsert


def _triggered(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_table_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the stream to a table path, committed with its checkpoint."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _triggered(writer, available_now, processing_time).start()


def start_batch_sink(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch in any output mode."""
    writer = (
        df.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _triggered(writer, available_now, processing_time).start()


def start_preview(
    df: DataFrame, folder: str | None = None, query_name: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Preview the stream in append mode; returns the running query for the caller to stop.

    Rows are shown on the console, or kept in files under ``folder``, so that a topic of any size fits.
    """
    if folder:
        handle = epoch_folder_writer(f"{folder}/rows")
        return start_batch_sink(df, handle, f"{folder}/checkpoint", available_now=available_now, query_name=query_name)
    writer = df.writeStream.format("console").option("truncate", "false").outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    return _triggered(writer, available_now, None).start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish its backlog; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def epoch_folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` callback writing each micro-batch to ``path/batch=<id>``.

    Overwriting the batch's own folder makes a replay idempotent.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(f"{path}/batch={batch_id}")

    return handle


def keyed_upsert_sink(
    table: VersionedTable,
    keys: Sequence[str],
    columns: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    base: DataFrame | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` callback merging each micro-batch into a versioned keyed table.

    ``merge(current, batch)`` defaults to a plain upsert on ``keys``. ``base``
    is the table before the first micro-batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = table.last_version()
        if last is not None and last >= batch_id:
            return
        current = table.read(last) if last is not None else base
        if current is None:
            current = batch.sparkSession.createDataFrame([], batch.select(*columns).schema)
        merged = (
            merge(current, batch)
            if merge
            else upsert(current, batch, keys, columns, check=False, null_safe=True)
        )
        table.commit(merged, batch_id)

    return handle


def start_result_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "complete",
    available_now: bool = True,
) -> StreamingQuery:
    """A stream in ``complete`` or ``update`` mode written per micro-batch.

    Each micro-batch lands in ``path/batch=<id>`` (a replay overwrites its own
    folder). In complete mode the newest folder is the whole result
    (``read_latest_batch``); in update mode the folders hold the changed rows.
    """
    return start_batch_sink(df, epoch_folder_writer(path), checkpoint, output_mode, available_now)


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The newest micro-batch folder written by ``start_result_sink``."""
    batches = spark.read.parquet(path)
    latest = batches.select(F.max("batch")).scalar()
    return batches.filter(F.col("batch") == latest).drop("batch")
