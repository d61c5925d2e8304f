"""Upserts with standard MERGE semantics on formats without a MERGE command.

``upsert`` is ``MERGE ... WHEN MATCHED UPDATE * WHEN NOT MATCHED INSERT *``
expressed as one full outer join on the key:

* a NULL key never matches, so NULL-key source rows are inserted and NULL-key
  target rows kept;
* a matched target row takes every source column, NULLs included;
* every target row sharing a matched key is updated and kept;
* two source rows matching one target row are an error (checked explicitly,
  since the join alone would silently duplicate).

Results are written to a new location; a Parquet path is never overwritten by
a plan that reads it. ``VersionedTable`` keeps one folder per committed
version and an append-only commit log, so a restarted job resumes after the
last committed version and a half-written version is simply rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.session import path_exists


def _key_match(left: str, right: str, keys: Sequence[str], null_safe: bool = False) -> Column:
    """Key equality between two aliased sides (aliases keep self-derived frames unambiguous)."""
    cond = None
    for k in keys:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        c = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = c if cond is None else cond & c
    return cond


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], once_by: str | None = None
) -> DataFrame:
    """Per non-NULL ``key`` the row greatest by ``order``; NULL-key rows all kept.

    ``once_by`` first drops redelivered copies sharing that id. The pick is an
    aggregate (``max_by``), so a key with a very long history is reduced
    map-side instead of being sorted in one task.
    """
    rows = df.dropDuplicates([once_by]) if once_by else df
    cols = rows.columns
    newest = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
        .select("_row.*")
    )
    return newest.unionByName(rows.filter(F.col(key).isNull()))


def check_single_match(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when two source rows would update the same target row."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    repeated = (
        source.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    )
    clash = repeated.join(target.select(*keys), list(keys), "left_semi").limit(1).collect()
    if clash:
        raise ValueError(f"merge source has several rows for key {clash[0].asDict()} that match the target")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    check: bool = True,
    null_safe: bool = False,
) -> DataFrame:
    """Update matched rows with every source column, insert the rest, delete nothing.

    ``null_safe`` makes NULL keys match each other, for result tables whose
    NULL key is a group of its own rather than an unknown.

    The merge is one full outer join, which shuffles both sides on the key. For small
    change sets against a very large table see ``shroud.operators.layers``.
    """
    columns = list(columns or target.columns)
    if check:
        check_single_match(target, source, keys)
    t = target.select(*columns, F.lit(True).alias("_in_target")).alias("_t")
    s = source.select(*columns, F.lit(True).alias("_in_source")).alias("_s")
    joined = t.join(s, _key_match("_t", "_s", keys, null_safe), "full_outer")
    from_source = F.col("_s._in_source").isNotNull()
    return joined.select(
        *[F.when(from_source, F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}")).alias(c) for c in columns]
    )


class VersionedTable:
    """Committed versions of a table under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.parquet(self.log_path)

    def last_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.last_version() if version is None else version
        return None if version is None else self.spark.read.parquet(self.path_of(version))

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write the version's data, then record it; returns the committed data."""
        path = self.path_of(version)
        df.write.mode("overwrite").parquet(path)
        self.spark.range(1).select(
            F.lit(int(version)).cast("bigint").alias("version"),
            F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"),
        ).write.mode("append").parquet(self.log_path)
        return self.spark.read.schema(df.schema).parquet(path)


def apply_batches(
    spark: SparkSession,
    base: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    table: VersionedTable,
    batch_col: str = "batch_id",
    order: Sequence[str] = ("changed_at", "change_id"),
    once_by: str = "change_id",
    stop_after: int | None = None,
) -> DataFrame:
    """Merge change batches in ``batch_col`` order, committing one version per batch.

    Resumes after the last committed batch. The batch list is metadata (one
    value per delivery) and drives one distributed merge per batch.
    ``stop_after`` ends the run after that many batches, as a stop would.
    """
    last = table.last_version()
    current = table.read(last) if last is not None else base.select(*columns)
    pending = changes if last is None else changes.filter(F.col(batch_col) > F.lit(last))
    # Winning change per (batch, key) for every pending batch in one grouped pass.
    once = pending.dropDuplicates([once_by])
    winners = (
        once.filter(F.col(key).isNotNull())
        .groupBy(batch_col, key)
        .agg(F.max_by(F.struct(*once.columns), F.struct(*order)).alias("_row"))
        .select("_row.*")
        .unionByName(once.filter(F.col(key).isNull()))
        .cache()
    )
    batch_ids = [r[0] for r in winners.select(batch_col).distinct().orderBy(batch_col).collect()]
    try:
        for n, b in enumerate(batch_ids):
            if stop_after is not None and n >= stop_after:
                break
            batch = winners.filter(F.col(batch_col) == F.lit(b))
            # Keys are unique per batch by construction, so no duplicate-match check.
            current = table.commit(upsert(current, batch, [key], columns, check=False), b)
    finally:
        winners.unpersist()
    return current


def change_batch_summary(
    base: DataFrame,
    changes: DataFrame,
    key: str = "person_id",
    batch_col: str = "batch_id",
    change_id: str = "change_id",
) -> DataFrame:
    """Per batch: changes, NULL keys, persons, inserted, updated and superseded changes.

    A person is inserted by the first batch that names it unless the base
    table already holds it; computed in one pass without replaying the merges.
    """
    once = changes.select(batch_col, change_id, key).dropDuplicates([change_id])
    per_batch = once.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col(key).isNull()).alias("n_null_key"),
        F.count_distinct(key).alias("n_persons"),
    )
    pairs = once.filter(F.col(key).isNotNull()).select(batch_col, key).distinct()
    first_seen = pairs.groupBy(key).agg(F.min(batch_col).alias("first_batch"))
    known = base.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = pairs.join(first_seen, key).join(known, key, "left")
    inserted = (F.col(batch_col) == F.col("first_batch")) & F.col("_known").isNull()
    per_batch_ins = flagged.groupBy(batch_col).agg(F.count_if(inserted).alias("n_inserted"))
    return per_batch.join(per_batch_ins, batch_col, "left").select(
        batch_col,
        "n_changes",
        "n_null_key",
        "n_persons",
        F.coalesce("n_inserted", F.lit(0)).alias("n_inserted"),
        (F.col("n_persons") - F.coalesce("n_inserted", F.lit(0))).alias("n_updated"),
        (F.col("n_changes") - F.col("n_null_key") - F.col("n_persons")).alias("n_superseded"),
    )
