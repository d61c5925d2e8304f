"""Streaming jobs over the message log and the profile change feed.

The topic is read from a folder of envelope files (``raw_messages`` under the
base folder stands for it); on a cluster the same jobs take a Kafka spec.
Every job runs with ``availableNow``: it processes the whole backlog, then
stops, and its output table is read back as a batch frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shroud.functions.text import normalize_category
from shroud.operators import envelope as E
from shroud.operators import layers as L
from shroud.operators import merge as MG
from shroud.operators import messages as M
from shroud.operators import monitoring as MON
from shroud.plans import changes, landing
from shroud.session import new_work_dir
from shroud.sources import bus
from shroud.sources.spec import ingest_stream
from shroud.sources.tables import read_table, stream_location
from shroud.streaming import jobs as J
from shroud.streaming import sinks as S

TOPIC_FILES = "raw_messages.parquet"
CHANGE_FILES = "profile_changes.parquet"


def topic_spec(base_dir: str, max_files_per_trigger: int | None = None) -> dict:
    return {
        "type": "kafka",
        "params": {
            "path": base_dir,
            "file_glob": TOPIC_FILES,
            "max_files_per_trigger": max_files_per_trigger,
            "starting_offsets": "earliest",
        },
    }


def _raw_stream(spark: SparkSession, folder: str, glob: str | None = TOPIC_FILES, max_files: int | None = None) -> DataFrame:
    return bus.read_landed_topic_stream(spark, folder, glob, max_files)


def land(df: DataFrame, root: str, partition_by=None) -> str:
    """Append a stream to ``root/table`` with ``root/checkpoint``; returns the table path."""
    S.run_to_completion(S.start_table_sink(df, f"{root}/table", f"{root}/checkpoint", partition_by=partition_by))
    return f"{root}/table"


def stream_ingest_by_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded envelope stream opened from a kafka spec, landed and read back."""
    stream = ingest_stream(spark, topic_spec(base_dir))
    return spark.read.parquet(land(stream, new_work_dir(spark, "stream_ingest_by_spec")))


def stream_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded stream appended to a table path with its checkpoint."""
    stream = E.decode_envelope(_raw_stream(spark, base_dir))
    return spark.read.parquet(land(stream, new_work_dir(spark, "stream_to_table")))


def preview_topic(spark: SparkSession, folder: str, out: str, glob: str | None = TOPIC_FILES, available_now: bool = False) -> StreamingQuery:
    """Start a preview of the decoded topic into ``out``; the caller stops the query."""
    return S.start_preview(E.decode_envelope(_raw_stream(spark, folder, glob)), out, available_now=available_now)


def read_preview(spark: SparkSession, out: str) -> DataFrame:
    """What a preview has shown so far."""
    return J.read_landed(spark, f"{out}/rows", E.DECODED_SCHEMA).select(*E.DECODED_SCHEMA.names)


def stream_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything the preview received until the stream caught up."""
    out = new_work_dir(spark, "stream_preview")
    S.run_to_completion(preview_topic(spark, base_dir, out, available_now=True))
    return read_preview(spark, out)


def stream_catch_up_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the backlog and stop, then rerun on the same checkpoint: nothing is added."""
    root = new_work_dir(spark, "stream_catch_up_restart")
    for _ in range(2):
        land(E.decode_envelope(_raw_stream(spark, base_dir)), root)
    return spark.read.parquet(f"{root}/table")


WINDOW_COLUMNS = ["window_start", "window_end", "category", "n_messages", "n_sources", "value_sum"]


def land_once(df: DataFrame, root: str, time: str) -> str:
    """Land each message of a stream once; returns the table path."""
    handler = J.LandOnce(f"{root}/table", time)
    S.run_to_completion(S.start_batch_sink(df, handler, f"{root}/checkpoint"))
    return handler.table


def stream_dedup_redeliveries(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """The decoded stream with each (topic, partition, offset) once."""
    decoded = E.decode_envelope(_raw_stream(spark, base_dir, max_files=max_files))
    table = land_once(decoded, new_work_dir(spark, "stream_dedup_redeliveries"), "timestamp")
    return J.read_landed(spark, table, decoded.schema).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def stream_windowed_counts(
    spark: SparkSession, base_dir: str, max_files: int | None = None, root: str | None = None
) -> DataFrame:
    """Hourly event-time counts per category of the stream, each message counted once.

    Messages are landed once, and the landed rows are counted as a stream with a one-hour watermark. The hours of rows
    that came behind the watermark are counted again from the landed rows, so results don't depend
    on how the stream was cut into micro-batches or in which order its files came. A rerun with the same ``root`` resumes.
    """
    root = root or new_work_dir(spark, "stream_windowed_counts")
    parsed = E.parse_envelope(_raw_stream(spark, base_dir, max_files=max_files))
    table = land_once(parsed, root, "broker_time")
    rows = spark.readStream.schema(parsed.schema).parquet(table).select(*parsed.columns)
    counting = S.start_batch_sink(
        J.hourly_counts(rows), S.epoch_folder_writer(f"{root}/counts"), f"{root}/counts_checkpoint", output_mode="update"
    )
    S.run_to_completion(counting)
    counts = spark.read.schema(J.WINDOW_SCHEMA + ", batch INT").parquet(f"{root}/counts")
    return J.complete_hours(counts, spark.read.schema(parsed.schema).parquet(table))


def _quality_landing(spark: SparkSession, base_dir: str, thresholds: DataFrame | None) -> J.QualityLanding:
    root = new_work_dir(spark, "stream_quality")
    handler = J.QualityLanding(root, thresholds)
    parsed = E.parse_envelope(_raw_stream(spark, base_dir), keep_payload=True).drop("payload")
    S.run_to_completion(S.start_batch_sink(parsed, handler, f"{root}/checkpoint"))
    return handler


def stream_quality_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stream quality metrics observed while the stream is landed."""
    return _quality_landing(spark, base_dir, None).metrics(spark)


def stream_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stream quality metrics crossing their thresholds, a static table joined to each micro-batch."""
    thresholds = read_table(spark, base_dir, "alert_thresholds")
    return _quality_landing(spark, base_dir, thresholds).alert_rows(spark)


def protected_stream(spark: SparkSession, folder: str, glob: str | None = TOPIC_FILES, max_files: int | None = None) -> DataFrame:
    """The message stream decoded, parsed and protected like the batch."""
    return M.protect_messages(E.parse_envelope(_raw_stream(spark, folder, glob, max_files)))


def secure_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Protected messages landed with a checkpoint; payload ids hashed, categories masked."""
    table = land(protected_stream(spark, base_dir), new_work_dir(spark, "secure_stream_ingest"))
    return spark.read.parquet(table)


def kappa_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the protected table by replaying the log into a new table and checkpoint."""
    table = land(protected_stream(spark, base_dir), new_work_dir(spark, "kappa_replay"))
    return spark.read.parquet(table)


LAMBDA_COLUMNS = ["origin", "id", "event_time", "value", "category", "is_active"]


def _live_rows(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    parsed = E.parse_envelope(_raw_stream(spark, base_dir)).select(
        "topic", "partition", "offset", "broker_time", "parse_ok",
        "id", "event_time", "value", normalize_category(F.col("category")).alias("category"), "is_active",
    )
    return spark.read.parquet(land(parsed, root))


def lambda_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch history and landed live rows in one table, by column name, duplicates kept."""
    root = new_work_dir(spark, "lambda_view")
    live = _live_rows(spark, base_dir, f"{root}/live").withColumn("origin", F.lit("stream"))
    history = landing.read_csv_records(spark, base_dir).withColumn("origin", F.lit("batch"))
    return history.select(*LAMBDA_COLUMNS).unionByName(live.select(*LAMBDA_COLUMNS), allowMissingColumns=True)


def lambda_view_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record id: the newest live row, else the latest history row."""
    root = new_work_dir(spark, "lambda_view_latest")
    live = _live_rows(spark, base_dir, f"{root}/live").filter(F.col("parse_ok") & F.col("id").isNotNull())
    fields = ["event_time", "value", "category", "is_active"]
    live_latest = live.groupBy("id").agg(
        F.max_by(F.struct(*fields), F.struct("broker_time", "topic", "partition", "offset")).alias("r")
    ).select("id", F.lit("stream").alias("origin"), *[F.col(f"r.{f}").alias(f) for f in fields])
    history = landing.read_csv_records(spark, base_dir).filter(F.col("id").isNotNull())
    batch_latest = history.groupBy("id").agg(
        F.max_by(F.struct(*fields), F.struct("source_file", "line_number")).alias("r")
    ).select("id", F.lit("batch").alias("origin"), *[F.col(f"r.{f}").alias(f) for f in fields])
    cols = ["id", "origin", *fields]
    merged = MG.upsert(batch_latest.select(*cols), live_latest.select(*cols), ["id"], cols, check=False)
    out = f"{root}/view"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def upsert_change_stream(
    spark: SparkSession, profiles: DataFrame, changes_stream: DataFrame, root: str
) -> DataFrame:
    """Apply each micro-batch of changes so that the newest change per person wins.

    A micro-batch stores only its changes. The table carries the order key of the change it holds, so a replayed or
    older change never overwrites a newer one and the result does not depend
    on how the stream is cut into micro-batches.
    """
    table = changes.layered_profiles(spark, profiles, f"{root}/table")
    sink = S.start_batch_sink(changes_stream, lambda batch, n: L.apply_micro_batch(table, batch, n), f"{root}/checkpoint")
    S.run_to_completion(sink)
    return table.read()


def stream_upsert_profiles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Profiles kept current from the change feed read as a stream; a rerun with the same ``root`` resumes."""
    profiles = read_table(spark, base_dir, "profiles")
    changes_schema = read_table(spark, base_dir, "profile_changes").schema
    feed = spark.readStream.schema(changes_schema).parquet(stream_location(base_dir, CHANGE_FILES))
    return upsert_change_stream(spark, profiles, feed, root or new_work_dir(spark, "stream_upsert_profiles"))


def secure_ingest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run: protected batch ingest, then protected stream landing, with a run log."""
    run = landing.SecureBatchRun(new_work_dir(spark, "secure_ingest_run"))
    log = MON.RunLog()
    try:
        landing.run_secure_batch(spark, landing.records_spec(base_dir), run, log)
        stream = log.step("stream_ingestion", lambda: protected_stream(spark, base_dir))

        def store_stream() -> int:
            table = land(stream, f"{run.root}/stream")
            return spark.read.parquet(table).count()

        log.step("store_stream", store_stream, lambda n: n)
    except Exception:
        log.failed = True  # also when a monitoring write fails, which is no step
        raise
    finally:
        log.close()
        log.flush(spark, run.run_log)
    return spark.read.parquet(run.run_log)
