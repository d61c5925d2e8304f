"""Jobs applying the profile change feed (``profile_changes``) to ``profiles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shroud.operators import envelope as E
from shroud.operators import history as H
from shroud.operators import layers as L
from shroud.operators import merge as MG
from shroud.session import new_work_dir
from shroud.sinks.lake import assert_not_reading, write_table
from shroud.sources.tables import read_table

KEY = "person_id"
ORDER = ["changed_at", "change_id"]
#: Later batches win over earlier ones, whatever their changes' times.
BATCH_ORDER = ["batch_id", *ORDER]
BATCH_ORDER_SCHEMA = "batch_id BIGINT, changed_at TIMESTAMP, change_id BIGINT"


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "profiles"), read_table(spark, base_dir, "profile_changes")


def upsert_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles merged with the newest change per person, written to a new location."""
    profiles, changes = _inputs(spark, base_dir)
    source = MG.latest_per_key(changes, KEY, ORDER, once_by="change_id")
    merged = MG.upsert(profiles, source, [KEY], profiles.columns)
    out = new_work_dir(spark, "upsert_profiles")
    assert_not_reading(merged, out)
    write_table(merged, out)
    return spark.read.parquet(out)


def apply_change_batches(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Profiles after merging every change batch in order, one committed version per batch.

    A rerun with the same ``root`` resumes after the last committed batch.
    """
    profiles, changes = _inputs(spark, base_dir)
    table = MG.VersionedTable(spark, root or new_work_dir(spark, "apply_change_batches"))
    return MG.apply_batches(spark, profiles, changes, KEY, profiles.columns, table, order=ORDER)


def upsert_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per change batch: persons inserted and updated, changes superseded."""
    profiles, changes = _inputs(spark, base_dir)
    return MG.change_batch_summary(profiles, changes)


def layered_profiles(spark: SparkSession, profiles: DataFrame, root: str) -> L.LayeredTable:
    """The profiles table as a base with layers of changes under ``root``."""
    return L.LayeredTable(spark, root, profiles, KEY, BATCH_ORDER, "change_id", BATCH_ORDER_SCHEMA)


def apply_change_batches_at_scale(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Profiles after all change batches, without a copy of the table for each batch.

    A rerun with the same ``root`` resumes after the last applied batch.
    """
    profiles, changes = _inputs(spark, base_dir)
    table = layered_profiles(spark, profiles, root or new_work_dir(spark, "layered_profiles"))
    return L.apply_layered_batches(table, changes, "batch_id")


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each person's profile with the period in which it was valid."""
    profiles, changes = _inputs(spark, base_dir)
    return H.row_versions(profiles, changes, KEY, "changed_at", "change_id")


def activity_as_of_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message with the country its sender's profile had at the time, without clear identifiers."""
    parsed = E.parse_envelope(read_table(spark, base_dir, "raw_messages"))
    return H.activity_as_of(parsed, profile_history(spark, base_dir))
