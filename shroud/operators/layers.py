"""A keyed table kept as a base and layers of changes that are merged when it is read.

Applying changes writes only the changes, however large the table is. Once the
layers hold a good part of the table's rows, they are merged into a new base, so that
readers don't pay for ever more layers and each row is rewritten once in many batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators.merge import latest_per_key
from shroud.operators.monitoring import new_run_id
from shroud.operators.progress import ProgressRecord

#: Changes that a table's layers may hold, as a share of the rows of its base.
COMPACT_AT = 0.5


def merge_changes(base: DataFrame, changes: DataFrame, key: str, order: Sequence[str], row_id: str) -> DataFrame:
    """``base`` with each key's newest change by ``order``; both have the same columns.

    A match takes every column of the change, NULLs included, and all rows of a repeated key in
    ``base`` are updated. Rows of ``base`` whose first order column is NULL are older than any
    change. Changes without a key are inserted once for each ``row_id``. Applying changes again, or in
    another order, gives the same table.
    """
    columns = base.columns
    newest = latest_per_key(changes.select(*columns), key, order, once_by=row_id)
    keyed = newest.filter(F.col(key).isNotNull())
    row = keyed.select(F.col(key).alias("__key"), F.struct(*columns).alias("__new"))
    held = base.join(row, F.col(key) == F.col("__key"), "left")
    newer = F.struct(*(F.col(f"__new.{c}") for c in order)) > F.struct(*order)
    takes = F.col("__key").isNotNull() & (F.col(order[0]).isNull() | newer)
    updated = held.select(*(F.when(takes, F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in columns))
    inserted = keyed.join(base.select(key), key, "left_anti").select(*columns)
    known = base.filter(F.col(key).isNull() & F.col(row_id).isNotNull()).select(row_id)
    without_key = newest.filter(F.col(key).isNull()).join(known, row_id, "left_anti").select(*columns)
    return updated.unionByName(inserted).unionByName(without_key)


class LayeredTable:
    """``table`` with changes applied, stored under ``root``.

    A progress record names the base, the layers and the last applied batch. It is written after a batch's
    layer is complete, so readers always see whole batches, and a stopped job goes on after the last one.
    Replaced files stay until their owner removes them: a reader may still use them.
    """

    def __init__(self, spark: SparkSession, root: str, table: DataFrame, key: str, order: Sequence[str], row_id: str, order_schema: str):
        self.spark, self.root, self.key, self.order, self.row_id = spark, root, key, list(order), row_id
        self.columns = table.columns
        extra = spark.createDataFrame([], order_schema).schema
        self.table = table.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in extra))
        self.progress = ProgressRecord(spark, f"{root}/progress")

    def state(self) -> dict:
        return self.progress.read() or {"last": None, "base": None, "base_rows": None, "layers": [], "changes": 0}

    def _base(self, state: dict) -> DataFrame:
        return self.spark.read.schema(self.table.schema).parquet(state["base"]) if state["base"] else self.table

    def _merged(self, state: dict) -> DataFrame:
        if not state["layers"]:
            return self._base(state)
        changes = self.spark.read.schema(self.table.schema).parquet(*state["layers"])
        return merge_changes(self._base(state), changes, self.key, self.order, self.row_id)

    def read(self) -> DataFrame:
        """The table after the last applied batch."""
        return self._merged(self.state()).select(*self.columns)

    def write_layers(self, changes: DataFrame, batch: str) -> list[tuple[int, str, int]]:
        """Write the newest change of each key in every batch; returns each batch's id, folder and rows, in order.

        They take effect when they are applied.
        """
        folder = f"{self.root}/layers/{new_run_id()}"
        once = changes.select(F.col(batch).cast("bigint").alias("layer"), *self.table.columns).dropDuplicates([self.row_id])
        newest = F.max_by(F.struct(*self.table.columns), F.struct(*self.order)).alias("row")
        keyed = once.filter(F.col(self.key).isNotNull()).groupBy("layer", self.key).agg(newest).select("layer", "row.*")
        rows = keyed.unionByName(once.filter(F.col(self.key).isNull()))
        rows.hint("rebalance", "layer").write.partitionBy("layer").parquet(folder)
        sizes = self.spark.read.schema("layer BIGINT").parquet(folder).groupBy("layer").count().orderBy("layer").collect()
        return [(r["layer"], f"{folder}/layer={r['layer']}", r["count"]) for r in sizes]

    def apply(self, batch_id: int, layer: str, rows: int) -> None:
        """Make a written layer part of the table; merge all layers into a new base when they have grown large."""
        state = self.state()
        if state["base_rows"] is None:
            state["base_rows"] = self.table.count()
        state |= {"last": batch_id, "layers": [*state["layers"], layer], "changes": state["changes"] + rows}
        self.progress.commit(state)
        if state["changes"] > COMPACT_AT * state["base_rows"]:
            self.compact()

    def compact(self) -> None:
        """Merge the layers into a new base. Readers keep the old files until the new ones are complete."""
        state = self.state()
        if state["layers"]:
            base = f"{self.root}/base/{new_run_id()}"
            self._merged(state).write.parquet(base)
            rows = self.spark.read.parquet(base).count()
            self.progress.commit(state | {"base": base, "base_rows": rows, "layers": [], "changes": 0})


def apply_layered_batches(table: LayeredTable, changes: DataFrame, batch: str, stop_after: int | None = None) -> DataFrame:
    """Apply change batches in order, after the last one applied before; returns the table.

    ``stop_after`` ends the run after that many batches, as a stop would.
    """
    last = table.state()["last"]
    pending = changes if last is None else changes.filter(F.col(batch) > last)
    for batch_id, layer, rows in table.write_layers(pending, batch)[:stop_after]:
        table.apply(batch_id, layer, rows)
    return table.read()


def apply_micro_batch(table: LayeredTable, changes: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of a change stream; a replayed one that was applied before is skipped."""
    last = table.state()["last"]
    if last is None or last < batch_id:
        for _, layer, rows in table.write_layers(changes.withColumn("micro_batch", F.lit(batch_id)), "micro_batch"):
            table.apply(batch_id, layer, rows)
