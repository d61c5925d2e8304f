"""A published daily rollup that each run brings up to date from the newly arrived messages alone.

Counts and sums of new messages are added to the stored rows. Distinct senders and persons can't be added
up, so the digests counted for each day are stored as well, and a run counts only those that are new to a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.hashing import DEFAULT_SALT
from shroud.functions.parsing import cents, utc_date
from shroud.operators.envelope import MESSAGE_KEY, parse_envelope
from shroud.operators.messages import distinct_messages, rollup_fields
from shroud.operators.monitoring import new_run_id
from shroud.operators.progress import ProgressRecord
from shroud.sinks.lake import write_table

GROUP = ["day", "category"]
MEASURES = ["n_messages", "n_sources", "n_persons", "value_cents"]
LOG = ["run_date", *GROUP, "restated", *MEASURES]
_ROLLUP = "run_date DATE, day DATE, category STRING, restated BOOLEAN, " + ", ".join(f"{m} BIGINT" for m in MEASURES)
#: What runs leave for later ones: keys of counted messages by broker date, digests by event date, and the log.
SCHEMAS = {
    "counted": "topic STRING, partition INT, offset BIGINT, run STRING, sent DATE",
    "digests": "category STRING, kind STRING, digest BINARY, run STRING, day DATE",
    "log": f"{_ROLLUP}, run STRING",
}


class RestatedRollup:
    """The rollup by event day and category, and the log of its changes, stored under ``root``.

    A progress record names the finished runs and the current rollup, and is written last. Whatever a stopped
    run has written is therefore never read, and the run can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str, salt: str = DEFAULT_SALT):
        self.spark, self.root, self.salt = spark, root, salt
        self.progress = ProgressRecord(spark, f"{root}/progress")

    def state(self) -> dict:
        return self.progress.read() or {"last": "", "runs": [], "rollup": None}

    def _stored(self, name: str, state: dict) -> DataFrame:
        if not state["runs"]:
            return self.spark.createDataFrame([], SCHEMAS[name])
        rows = self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}")
        return rows.filter(F.col("run").isin(state["runs"]))

    def _rollup(self, state: dict) -> DataFrame:
        """Each row with the date of the run that changed it last."""
        if not state["rollup"]:
            return self.spark.createDataFrame([], _ROLLUP)
        return self.spark.read.schema(_ROLLUP).parquet(state["rollup"])

    def read(self) -> DataFrame:
        """The rollup over all messages that have arrived so far."""
        return self._rollup(self.state()).select(*GROUP, *MEASURES)

    def log(self) -> DataFrame:
        """For each run, the rows it added or restated, as they were after it."""
        return self._stored("log", self.state()).select(*LOG)

    def run(self, arrived: DataFrame, run_date: dt.date) -> None:
        """Count the messages of ``arrived`` (raw envelopes) that no earlier run has counted.

        Runs go in the order of their dates; one whose date is finished changes nothing.
        """
        state = self.state()
        if run_date.isoformat() <= state["last"]:
            return
        run = new_run_id()
        staged = f"{self.root}/staged/{run}"
        try:
            self._stage(arrived, staged, state)
            self._count(self.spark.read.parquet(staged), run, run_date, state)
        finally:
            self.progress.remove(staged)
        runs = [*state["runs"], run]
        self.progress.commit({"last": run_date.isoformat(), "runs": runs, "rollup": f"{self.root}/rollup/{run}"})

    def _stage(self, arrived: DataFrame, staged: str, state: dict) -> None:
        """Write the new messages once, with digests in place of sender keys and person ids."""
        sent = utc_date(F.col("timestamp"))
        dates = [r["sent"] for r in arrived.select(sent.alias("sent")).distinct().collect()]
        counted = self._stored("counted", state).filter(F.col("sent").isin(dates)).select(*MESSAGE_KEY)
        fields = rollup_fields(parse_envelope(arrived), self.salt, utc_date(F.col("broker_time")).alias("sent"))
        distinct_messages(fields).join(counted, MESSAGE_KEY, "left_anti").write.parquet(staged)

    def _count(self, new: DataFrame, run: str, run_date: dt.date, state: dict) -> None:
        def keep(rows: DataFrame, name: str, *partitions: str) -> None:
            write_table(rows.withColumn("run", F.lit(run)), f"{self.root}/{name}", "append", ["run", *partitions])

        keep(new.select("sent", *MESSAGE_KEY), "counted", "sent")
        valid = new.filter(F.col("_ok"))
        days = [r["day"] for r in valid.select("day").distinct().collect()]

        kinds = F.array(*(F.struct(F.lit(k).alias("kind"), F.unhex(f"{k}_digest").alias("digest")) for k in ("source", "person")))
        seen = valid.select(*GROUP, F.inline(kinds)).filter(F.col("digest").isNotNull()).distinct()
        known = self._stored("digests", state).filter(F.col("day").isin(days)).alias("known")
        same = [F.col(f"seen.{c}").eqNullSafe(F.col(f"known.{c}")) for c in (*GROUP, "kind", "digest")]
        keep(seen.alias("seen").join(known, same, "left_anti"), "digests", "day")
        first_seen = self._stored("digests", {"runs": [run]}).groupBy(*GROUP)

        # Old rows, new messages and new digests add up to the new rows.
        added = valid.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_messages"), F.sum(cents(F.col("value"))).alias("value_cents"))
        people = first_seen.agg(F.count_if(F.col("kind") == "source").alias("n_sources"), F.count_if(F.col("kind") == "person").alias("n_persons"))
        parts = self._rollup(state).unionByName(added.withColumn("run_date", F.lit(run_date)), True).unionByName(people, True)
        existed = F.bool_or(F.col("restated").isNotNull())
        changed = F.max("run_date") == F.lit(run_date)
        rows = parts.groupBy(*GROUP).agg(
            F.max("run_date").alias("run_date"),
            F.when(changed, existed).otherwise(F.bool_or("restated")).alias("restated"),
            *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES[:-1]),
            F.sum("value_cents").alias("value_cents"),
        )
        write_table(rows.select(*LOG), f"{self.root}/rollup/{run}")
        after = self._rollup({"rollup": f"{self.root}/rollup/{run}"})
        keep(after.filter(F.col("run_date") == F.lit(run_date)), "log")
