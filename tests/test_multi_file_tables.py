"""Stream jobs over tables stored as a folder of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shroud.plans import streams

JOBS = {
    "to_table": streams.stream_to_table,
    "by_spec": streams.stream_ingest_by_spec,
    "once": lambda spark, d: streams.stream_dedup_redeliveries(spark, d, 1),
    "hourly": lambda spark, d: streams.stream_windowed_counts(spark, d, 1),
    "alerts": streams.stream_threshold_alerts,
    "profiles": streams.stream_upsert_profiles,
}


@pytest.fixture(scope="module")
def split_dir(spark, tiny_dir, tmp_path_factory):
    """The small tables, with messages in one file a group of topic partitions and changes in three."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name, key in (("raw_messages", F.col("partition")), ("profile_changes", F.col("change_id"))):
        df = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        for part in range(3):
            df.where(key % 3 == part).coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
    for name in ("profiles", "alert_thresholds"):
        os.symlink(f"{tiny_dir}/{name}.parquet", f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", JOBS)
def test_same_result_for_one_file_and_for_several(spark, tiny_dir, split_dir, name):
    one, several = (JOBS[name](spark, d) for d in (tiny_dir, split_dir))
    rounded = lambda df: df.select(*(F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes))
    one, several = rounded(one), rounded(several)
    assert one.count() == several.count()
    assert one.exceptAll(several).isEmpty()
    assert name == "alerts" or not one.isEmpty()
