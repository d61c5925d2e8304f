"""Run monitoring as tables: lineage rows, observed stage metrics and a run log.

Counts come from the action that writes the data (``DataFrame.observe``), so
monitoring never costs a second pass over the data, and durations are measured
around that action rather than around lazy plan building. Every row written by
one run carries the same ``run_id``.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession

LINEAGE_SCHEMA = (
    "run_id STRING, recorded_at TIMESTAMP, operation STRING, columns ARRAY<STRING>, "
    "row_count BIGINT, metadata MAP<STRING,STRING>"
)
STAGE_METRICS_SCHEMA = (
    "run_id STRING, operation STRING, started_at TIMESTAMP, rows_written BIGINT, "
    "null_ids BIGINT, masked_chars BIGINT, duration_s DOUBLE"
)
RUN_LOG_SCHEMA = "run_id STRING, step STRING, rows BIGINT, success INT, duration_s DOUBLE"


def new_run_id() -> str:
    return uuid.uuid4().hex


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_rows(spark: SparkSession, rows: Sequence[tuple], schema: str, path: str) -> None:
    """Append a few driver-known rows (one per step or run) to a monitoring table."""
    spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(path)


def lineage_row(
    run_id: str,
    operation: str,
    columns: Sequence[str],
    row_count: int,
    metadata: Mapping[str, object] | None = None,
) -> tuple:
    meta = {str(k): str(v) for k, v in (metadata or {}).items()}
    return (run_id, utc_now(), operation, list(columns), int(row_count), meta)


def record_lineage(
    spark: SparkSession,
    path: str,
    run_id: str,
    operation: str,
    columns: Sequence[str],
    row_count: int,
    metadata: Mapping[str, object] | None = None,
) -> None:
    append_rows(spark, [lineage_row(run_id, operation, columns, row_count, metadata)], LINEAGE_SCHEMA, path)


@dataclass
class ObservedWrite:
    """Metrics observed during one write action, with its wall time."""

    metrics: dict
    started_at: dt.datetime
    duration_s: float


def observed_write(
    df: DataFrame,
    metrics: Mapping[str, Column],
    write: Callable[[DataFrame], None],
) -> ObservedWrite:
    """Run ``write`` on ``df`` while aggregating ``metrics`` in the same job."""
    observation = Observation()
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    started = utc_now()
    t0 = time.perf_counter()
    write(observed)
    duration = time.perf_counter() - t0
    return ObservedWrite(dict(observation.get), started, duration)


@dataclass
class RunLog:
    """Per-step outcome log of one run; flushed as rows of ``RUN_LOG_SCHEMA``.

    ``step`` times a block and records success 1, or 0 and re-raises. ``close``
    adds the ``run`` row: success only when every step succeeded.
    """

    run_id: str = field(default_factory=new_run_id)
    rows: list = field(default_factory=list)
    failed: bool = False
    started: float = field(default_factory=time.perf_counter)

    def step(self, name: str, body: Callable[[], object], rows_of: Callable[[object], int | None] = lambda r: None):
        t0 = time.perf_counter()
        try:
            result = body()
        except Exception:
            self.failed = True
            self.rows.append((self.run_id, name, None, 0, time.perf_counter() - t0))
            raise
        self.rows.append((self.run_id, name, rows_of(result), 1, time.perf_counter() - t0))
        return result

    def close(self) -> None:
        self.rows.append(
            (self.run_id, "run", None, 0 if self.failed else 1, time.perf_counter() - self.started)
        )

    def flush(self, spark: SparkSession, path: str) -> None:
        append_rows(spark, self.rows, RUN_LOG_SCHEMA, path)
