"""The whole ingest job as a scheduled run: every run continues the tables where the one before stopped."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators import monitoring as MON
from shroud.plans.landing import run_secure_batch
from shroud.plans.streams import protected_stream
from shroud.session import path_exists
from shroud.streaming import sinks as S

RUNS_SCHEMA = "batch_rows BIGINT, stream_rows_added BIGINT, stream_rows_total BIGINT, run_date DATE"


@dataclass
class IngestTables:
    """Where the runs of one job keep their tables; all runs share them."""

    protected: str
    stream: str
    checkpoint: str
    lineage: str
    metrics: str
    run_log: str
    runs: str

    @classmethod
    def under(cls, root: str) -> IngestTables:
        return cls(*(f"{root}/{name}" for name in cls.__dataclass_fields__))


def stored_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if path_exists(spark, path) else 0


def ingest_run(spark: SparkSession, records: dict, topic: str, run_date: dt.date, tables: IngestTables) -> None:
    """One run: store the protected batch, land the messages that have arrived since the last run, log both.

    ``records`` is the batch source's spec and ``topic`` the folder of the message log. A run that was stopped
    can be repeated: the batch is overwritten, the checkpoint knows which messages have landed, and the run's
    row is replaced. A failure is logged with success 0 and raised again.
    """
    log = MON.RunLog()
    try:
        batch = run_secure_batch(spark, records, tables, log)

        def land() -> int:
            S.run_to_completion(S.start_table_sink(protected_stream(spark, topic, None), tables.stream, tables.checkpoint))
            return stored_rows(spark, tables.stream)

        total = log.step("land_stream", land, lambda n: n)
        before = read_runs(spark, tables).filter(F.col("run_date") < F.lit(run_date)) if path_exists(spark, tables.runs) else None
        landed = before.agg(F.coalesce(F.max("stream_rows_total"), F.lit(0))).first()[0] if before is not None else 0
        row = [(batch.metrics["rows_written"], total - landed, total)]
        spark.createDataFrame(row, RUNS_SCHEMA.rsplit(",", 1)[0]).coalesce(1).write.mode("overwrite").parquet(f"{tables.runs}/run_date={run_date}")
    except Exception:
        log.failed = True
        raise
    finally:
        log.close()
        log.flush(spark, tables.run_log)


def read_runs(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """One row for each run date."""
    return spark.read.schema(RUNS_SCHEMA).parquet(tables.runs).select("run_date", "batch_rows", "stream_rows_added", "stream_rows_total")
