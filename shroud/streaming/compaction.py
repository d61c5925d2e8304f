"""A table that a stream appends to and whose small files are merged while both go on.

Each micro-batch is a folder of its own. A progress record lists the folders that make up the table, so a
reader sees whole micro-batches only, and each row once: a compaction writes new folders first and then
replaces the old ones in the record in one step. Replaced folders are no longer read; they stay until their
owner removes them, as earlier readers may still use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shroud.operators.monitoring import new_run_id
from shroud.operators.progress import ProgressRecord

#: Rows of a day go to one file for each started part of this size.
FILE_BYTES = 256 << 20


class CompactedTable:
    """``foreachBatch`` handler and reader of a table under ``root``; ``day`` gives a row's date."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, day: Column):
        self.spark, self.root, self.schema, self.day = spark, root, schema, day
        self.progress = ProgressRecord(spark, f"{root}/progress")

    def state(self) -> dict:
        """``batches`` lists folders of micro-batches, ``days`` the folder of each compacted day."""
        return self.progress.read() or {"last": -1, "batches": [], "days": {}}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.state()["last"]:
            return  # landed before a restart
        folder = f"{self.root}/batches/{batch_id}"
        batch.select(*self.schema.names).write.mode("overwrite").parquet(folder)
        old = {"last": -1, "batches": [], "days": {}}
        self.progress.update(lambda s: (s or old) | {"last": batch_id, "batches": [*(s or old)["batches"], folder]})

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """All rows landed so far."""
        state = self.state()
        return self._read([*state["days"].values(), *state["batches"]])

    def files_by_day(self) -> DataFrame:
        """``day, n_rows, n_files``: how many data files hold a day's rows."""
        files = self.read().groupBy(self.day.alias("day"), F.col("_metadata.file_path").alias("file"))
        return files.agg(F.count(F.lit(1)).alias("n")).groupBy("day").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))

    def compact(self) -> None:
        """Merge the micro-batches landed since the last compaction into few files a day.

        Only days with new rows are written again. Without new micro-batches nothing happens.
        """
        state = self.state()
        if not state["batches"]:
            return
        new = self._read(state["batches"])
        sizes = new.groupBy(self.day.cast("string").alias("day"), "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
        # A file's bytes are shared out by rows; one small row for each day comes back.
        share = F.col("file_size") * F.col("n") / F.sum("n").over(Window.partitionBy("file_path"))
        touched = {r["day"]: r["bytes"] for r in sizes.withColumn("bytes", share).groupBy("day").agg(F.sum("bytes").alias("bytes")).collect()}
        rows = self._read([*(f for d, f in state["days"].items() if d in touched), *state["batches"]])
        # Each file is written by a task of its own, as a task sorts its rows in memory.
        files, first = 0, []
        for day, size in touched.items():
            n = int(size // FILE_BYTES) + 1
            first += [F.lit(day), F.struct(F.lit(files).alias("first"), F.lit(n).alias("n"))]
            files += n
        of_day = F.create_map(*first)[F.col("__day")]
        folder = f"{self.root}/days/{new_run_id()}"
        dated = rows.withColumn("__day", self.day.cast("string"))
        file = of_day["first"] + F.pmod(F.xxhash64(*self.schema.names), of_day["n"])
        dated.repartitionById(files, file.cast("int")).write.partitionBy("__day").parquet(folder)
        days = {day: f"{folder}/__day={day}" for day in touched}

        def replace(now: dict) -> dict:
            if now["days"] != state["days"] or now["batches"][: len(state["batches"])] != state["batches"]:
                raise RuntimeError(f"another compaction of {self.root} has finished meanwhile")
            return now | {"batches": now["batches"][len(state["batches"]) :], "days": now["days"] | days}

        self.progress.update(replace)

