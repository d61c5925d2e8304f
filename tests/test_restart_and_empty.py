"""Jobs that resume in a given folder, tables without rows, and failing monitoring writes."""

from __future__ import annotations

import pytest

from shroud.operators import monitoring as MON
from shroud.plans import landing, messages
from shroud.sinks.lake import assert_not_reading, write_table


@pytest.fixture()
def empty_dir(spark, tiny_dir, scratch):
    for name in ("raw_messages", "landing_records"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize(
    "job",
    [messages.payload_quarantine, landing.land_csv_records, landing.incremental_landing],
)
def test_tables_without_rows_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_a_second_landing_run_lands_nothing_twice(spark, tiny_dir, scratch):
    first = landing.incremental_landing(spark, tiny_dir, f"{scratch}/landing").count()
    assert first > 0
    assert landing.incremental_landing(spark, tiny_dir, f"{scratch}/landing").count() == first


def test_overwriting_the_table_being_read_is_refused(spark, scratch):
    write_table(spark.range(3), f"{scratch}/a b")
    frame = spark.read.parquet(f"{scratch}/a b")
    with pytest.raises(ValueError, match="refusing"):
        assert_not_reading(frame, f"{scratch}/a b/")
    assert_not_reading(frame, f"{scratch}/a")


def test_a_failed_lineage_write_marks_the_run_as_failed(spark, tiny_dir, scratch, monkeypatch):
    def fail(*args, **kwargs):
        raise OSError("no space left")

    monkeypatch.setattr(MON, "record_lineage", fail)
    monkeypatch.setattr(landing, "new_work_dir", lambda spark, name: f"{scratch}/run")
    with pytest.raises(OSError, match="no space"):
        landing.secure_batch_ingest(spark, tiny_dir)
    log = spark.read.parquet(f"{scratch}/run/run_log")
    assert [r.success for r in log.where("step = 'run'").collect()] == [0]
