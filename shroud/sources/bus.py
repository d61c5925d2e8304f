"""Message-bus sources: a Kafka topic, or a landed copy of one.

``read_topic_stream`` subscribes to Kafka with explicit starting offsets and
an optional rate limit. Where no broker is reachable, a folder of Parquet files
with the same envelope schema stands in for the topic
(``read_landed_topic_stream``): each file is a slice of the log and
``max_files_per_trigger`` cuts the backlog into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators.envelope import ENVELOPE_SCHEMA
from shroud.session import path_exists
from shroud.sources.tables import stream_location

#: Input of one micro-batch, so that a long backlog is worked off in steps.
MICRO_BATCH_BYTES = 200 << 30


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream (needs the Kafka connector on the classpath).

    ``min_partitions`` splits large topic partitions over more tasks, so a
    topic with few partitions still uses the whole cluster.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_landed_topic_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream the envelope files of a folder, or of one table in it, oldest first (``earliest`` offsets).

    A micro-batch takes ``max_files_per_trigger`` files if given, else about
    ``max_bytes_per_trigger``.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_location(folder, table) if table else folder)


def read_landed_topic(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The same envelope files as a bounded table."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/{table}" if table else folder)


def read_landed_topic_from_latest(
    spark: SparkSession, folder: str, table: str | None, subscription: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream only messages that arrive after subscribing, as a broker's ``latest`` does.

    The first call records the newest offset of every topic partition under ``subscription``; later calls
    go on from there. The stream keeps rows past those offsets; partitions unseen at subscription are read in full.
    """
    if not path_exists(spark, subscription):
        newest = read_landed_topic(spark, folder, table).groupBy("topic", "partition").agg(F.max("offset").alias("start_offset"))
        newest.write.mode("overwrite").parquet(subscription)
    offsets = spark.read.parquet(subscription)
    stream = read_landed_topic_stream(spark, folder, table, max_files_per_trigger)
    newer = stream.join(offsets, ["topic", "partition"], "left").filter(
        F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))
    )
    return newer.select(*ENVELOPE_SCHEMA.names)
