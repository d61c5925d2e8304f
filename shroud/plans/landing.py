"""Jobs over landed CSV records (``landing_records``): typing, landing, protection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.hashing import DEFAULT_SALT, mask_text, salted_sha256
from shroud.operators import monitoring as MON
from shroud.operators import records as R
from shroud.session import new_work_dir, path_exists
from shroud.sinks.lake import write_table
from shroud.sources.spec import ingest_batch
from shroud.sources.tables import table_path

RECORDS = "landing_records"
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20260301


def records_spec(base_dir: str, with_schema: bool = True) -> dict:
    params = {"path": table_path(base_dir, RECORDS)}
    if with_schema:
        params["schema"] = R.RECORD_TEXT_SCHEMA
    return {"type": "parquet", "params": params}


def _text_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_batch(spark, records_spec(base_dir))


def _typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.type_records(_text_records(spark, base_dir))


def batch_ingest_by_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed records read through a parquet spec with the declared text schema."""
    return _text_records(spark, base_dir)


def read_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line typed under the declared schema, with failed fields named."""
    return _typed(spark, base_dir)


def land_records(
    typed: DataFrame, data_path: str, lineage_path: str, spark: SparkSession, run_id: str
) -> MON.ObservedWrite:
    """Write landed rows (partitioned by event date) and quarantined rows in one pass.

    ``data_path/outcome=landed`` is the landed table and
    ``data_path/outcome=quarantined`` the quarantine with its bad columns;
    counts are observed during the write and recorded as lineage.
    """
    folders = ["outcome", "event_date"]
    marked = R.with_event_date(typed).withColumn(
        "outcome", F.when(R.is_landable(), "landed").otherwise("quarantined")
    )
    # Gathered before they are counted: Spark drops what stands before a shuffle without rows, and the counts with it.
    marked = marked.hint("rebalance", *folders)
    written = MON.observed_write(
        marked,
        {
            "rows": F.count(F.lit(1)),
            "landed": F.count_if(F.col("outcome") == "landed"),
            "quarantined": F.count_if(F.col("outcome") == "quarantined"),
        },
        lambda df: write_table(df, data_path, partition_by=folders, rebalance=False),
    )
    MON.record_lineage(
        spark, lineage_path, run_id, "land_csv_records", typed.columns,
        written.metrics["rows"],
        {k: written.metrics[k] for k in ("landed", "quarantined")},
    )
    return written


LANDED_COLUMNS = [
    "id", "event_time", "value", "category", "is_active", "source_file", "line_number", "event_date",
]
LANDED_SCHEMA = (
    "source_file STRING, line_number BIGINT, id STRING, event_time TIMESTAMP, value DOUBLE, "
    "category STRING, is_active BOOLEAN, bad_columns ARRAY<STRING>, event_date DATE"
)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows; none if no line could land."""
    data = spark.read.schema(LANDED_SCHEMA + ", outcome STRING").parquet(data_dir)
    return data.filter(F.col("outcome") == "landed").select(*LANDED_COLUMNS)


def land_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records landed by event date; failing lines quarantined."""
    out = new_work_dir(spark, "land_csv_records")
    land_records(_typed(spark, base_dir), f"{out}/data", f"{out}/lineage", spark, MON.new_run_id())
    return read_landed(spark, f"{out}/data")


def stratified_sample_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 10% sample of typed records within every category."""
    return R.stratified_sample(
        _typed(spark, base_dir), "category", SAMPLE_FRACTION, SAMPLE_SEED, ["source_file", "line_number"]
    )


def write_partitioned_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records written in category directories and read back."""
    out = new_work_dir(spark, "write_partitioned_parquet")
    typed = _typed(spark, base_dir)
    write_table(typed, out, partition_by=["category"])
    back_schema = (
        "source_file STRING, line_number BIGINT, id STRING, event_time TIMESTAMP, value DOUBLE, "
        "is_active BOOLEAN, bad_columns ARRAY<STRING>, category STRING"
    )
    return spark.read.schema(back_schema).parquet(out).select(
        "source_file", "line_number", "id", "event_time", "value", "is_active", "category"
    )


def lineage_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """One lineage row for the batch ingestion of the landed records."""
    out = new_work_dir(spark, "lineage_record")
    frame = _text_records(spark, base_dir)
    MON.record_lineage(
        spark, out, MON.new_run_id(), "batch_ingestion", frame.columns, frame.count(),
        {"source": RECORDS},
    )
    return spark.read.parquet(out)


def protect_records(df: DataFrame, salt: str = DEFAULT_SALT, mask_char: str = "X") -> DataFrame:
    """Salted digest of the id as stored and a masked category; all else unchanged."""
    return df.withColumns(
        {"id": salted_sha256(F.col("id"), salt), "category": mask_text(F.col("category"), mask_char)}
    )


class SecureBatchRun:
    """Folders of one secure batch run: protected table and monitoring tables."""

    def __init__(self, root: str):
        self.root = root
        self.protected = f"{root}/protected"
        self.lineage = f"{root}/lineage"
        self.metrics = f"{root}/stage_metrics"
        self.run_log = f"{root}/run_log"


def run_secure_batch(
    spark: SparkSession, spec: dict, run: SecureBatchRun, log: MON.RunLog, salt: str = DEFAULT_SALT
) -> MON.ObservedWrite:
    """Ingest, protect and store one batch, logging lineage, stage metrics and steps.

    The lineage count and the stage metrics are observed during the write, so
    the data is read once.
    """
    frame = log.step("batch_ingestion", lambda: ingest_batch(spark, spec))
    protected = protect_records(frame, salt)

    def store():
        return MON.observed_write(
            protected,
            {
                "rows_written": F.count(F.lit(1)),
                "null_ids": F.count_if(F.col("id").isNull()),
                "masked_chars": F.coalesce(F.sum(F.char_length("category")), F.lit(0)),
            },
            lambda df: write_table(df, run.protected, mode="overwrite"),
        )

    written = log.step("store_batch", store, lambda w: w.metrics["rows_written"])
    # The ingest step reads nothing until the write; its row count is the write's.
    log.rows[-2] = log.rows[-2][:2] + (written.metrics["rows_written"],) + log.rows[-2][3:]
    MON.record_lineage(
        spark, run.lineage, log.run_id, "batch_ingestion", frame.columns,
        written.metrics["rows_written"], {"source": spec["params"].get("path", spec["type"])},
    )
    MON.append_rows(
        spark,
        [(log.run_id, "store_batch", written.started_at, written.metrics["rows_written"],
          written.metrics["null_ids"], written.metrics["masked_chars"], written.duration_s)],
        MON.STAGE_METRICS_SCHEMA,
        run.metrics,
    )
    return written


def _secure_batch(spark: SparkSession, base_dir: str) -> SecureBatchRun:
    run = SecureBatchRun(new_work_dir(spark, "secure_batch_ingest"))
    log = MON.RunLog()
    try:
        run_secure_batch(spark, records_spec(base_dir), run, log)
    except Exception:
        log.failed = True  # also when a monitoring write fails, which is no step
        raise
    finally:
        log.close()
        log.flush(spark, run.run_log)
    return run


def secure_batch_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The protected batch table: salted id digests and masked categories."""
    run = _secure_batch(spark, base_dir)
    return spark.read.parquet(run.protected)


def stage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics observed while the protected batch was written."""
    run = _secure_batch(spark, base_dir)
    return spark.read.parquet(run.metrics)


def land_new_files(
    spark: SparkSession, text_records: DataFrame, root: str, max_files: int | None = None
) -> int:
    """Land the source files not landed before (oldest names first); returns how many.

    Each run writes under ``root/data/run=<id>`` and then appends its file
    names to ``root/landed_files``, the record that commits the run. Readers
    only see committed runs, so a run stopped before its commit is invisible
    and its files are landed again by the next run.
    """
    files_path = f"{root}/landed_files"
    if path_exists(spark, files_path):
        done = spark.read.parquet(files_path).select("source_file")
    else:
        done = spark.createDataFrame([], "source_file STRING")
    pending = text_records.select("source_file").distinct().join(done, "source_file", "left_anti")
    if max_files:
        pending = pending.orderBy("source_file").limit(max_files)
    run_id = MON.new_run_id()
    staged = f"{root}/runs/{run_id}/files"
    pending.write.mode("overwrite").parquet(staged)
    files = spark.read.parquet(staged)
    n_files = files.count()
    if n_files == 0:
        return 0
    batch = text_records.join(files, "source_file", "left_semi")
    land_records(R.type_records(batch), f"{root}/data/run={run_id}", f"{root}/lineage", spark, run_id)
    files.withColumn("run", F.lit(run_id)).write.mode("append").parquet(files_path)
    return n_files


def read_committed_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landed table over all committed files; empty before the first commit."""
    schema = LANDED_SCHEMA + ", run STRING, outcome STRING"
    if not path_exists(spark, f"{root}/landed_files"):
        return spark.createDataFrame([], schema).select(*LANDED_COLUMNS)
    committed = spark.read.parquet(f"{root}/landed_files").select("run", "source_file")
    data = spark.read.schema(schema).parquet(f"{root}/data")
    return (
        data.filter(F.col("outcome") == "landed")
        .join(committed, ["run", "source_file"], "left_semi")
        .select(*LANDED_COLUMNS)
    )


def incremental_landing(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Land record files as they arrive.

    A rerun with the same ``root`` lands only files not landed yet; without one, a new folder is used.
    """
    root = root or new_work_dir(spark, "incremental_landing")
    text = _text_records(spark, base_dir)
    while land_new_files(spark, text, root):
        pass
    return read_committed_landing(spark, root)
