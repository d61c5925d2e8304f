"""Jobs over the landed message log (``raw_messages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.parsing import utc_date
from shroud.operators import drift as D
from shroud.operators import envelope as E
from shroud.operators import messages as M
from shroud.operators import outages as O
from shroud.operators.restatement import RestatedRollup
from shroud.plans.streams import secure_stream_ingest
from shroud.session import new_work_dir
from shroud.sinks.lake import write_table
from shroud.sources.tables import read_table

MESSAGES = "raw_messages"


def _envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MESSAGES)


def _parsed(spark: SparkSession, base_dir: str, keep_payload: bool = False) -> DataFrame:
    return E.parse_envelope(_envelope(spark, base_dir), keep_payload=keep_payload)


def decode_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with key and value bytes decoded as UTF-8 text."""
    return E.decode_envelope(_envelope(spark, base_dir))


def stream_parse_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with its JSON payload typed under the declared schema."""
    return _parsed(spark, base_dir)


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split messages into clean rows and a quarantine with a reason per message.

    Both sides are written from one pass over the parsed log; the quarantine
    table is returned.
    """
    flagged = (
        M.quarantine_reason(_parsed(spark, base_dir, keep_payload=True))
        .drop("payload")
        .withColumn(
            "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
        )
    )
    out = new_work_dir(spark, "payload_quarantine")
    write_table(flagged, out, partition_by=["outcome"])
    written = spark.read.schema(flagged.schema).parquet(out)
    return written.filter(F.col("outcome") == "quarantined").select(
        "topic", "partition", "offset", "broker_time", "reason", "raw_value"
    )


def repair_quarantined_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair quarantined messages that only name or write their value differently.

    The protected stream table is written anew with the repaired values, in all deliveries of a message, and the
    quarantine without the repaired messages.
    """
    out = new_work_dir(spark, "repair_quarantined_messages")
    judged = M.repair_values(M.quarantine_reason(_parsed(spark, base_dir, keep_payload=True)))
    repairs = judged.filter(F.col("reason").isNotNull()).dropDuplicates(E.MESSAGE_KEY).select(
        *E.MESSAGE_KEY, "reason", "reason_left", F.col("repaired").alias("value"), "broker_time", "raw_value"
    )
    write_table(repairs, f"{out}/judged")
    judged = spark.read.schema(repairs.schema).parquet(f"{out}/judged")
    write_table(judged.filter(F.col("reason_left").isNotNull()).select(*E.MESSAGE_KEY, "broker_time", "reason", "raw_value"), f"{out}/quarantine")
    protected = secure_stream_ingest(spark, base_dir)
    write_table(M.with_values(protected, judged.filter(F.col("reason_left").isNull())), f"{out}/protected")
    return judged.drop("broker_time", "raw_value")


def payload_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, which payload field sets arrive and which are new."""
    return M.payload_schema_drift(_parsed(spark, base_dir, keep_payload=True))


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offset range, gaps and redeliveries."""
    return M.offset_gap_report(_envelope(spark, base_dir))


def late_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: late and early messages and the worst lateness."""
    return M.late_message_report(_parsed(spark, base_dir))


def top_message_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty busiest senders and their share of all messages."""
    return M.top_message_keys(_envelope(spark, base_dir))


def heavy_hitter_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders with at least 1% of all messages, from a one-pass sketch."""
    return M.heavy_hitter_keys(_envelope(spark, base_dir))


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: approximate distinct senders and persons."""
    return M.approx_distinct_keys(_parsed(spark, base_dir))


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: approximate median, p90 and p99 of value."""
    return M.approx_value_quantiles(_parsed(spark, base_dir))


def protected_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and category: volumes counted over digests, never clear keys."""
    return M.protected_daily_rollup(_parsed(spark, base_dir))


def restate_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run of the daily rollup for each day of the message log; returns what each run added or restated."""
    messages = _envelope(spark, base_dir)
    rollup = RestatedRollup(spark, new_work_dir(spark, "restate_daily_rollup"))
    days = messages.select(utc_date(F.col("timestamp")).alias("day")).distinct().orderBy("day").collect()
    for day in (r["day"] for r in days):
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        sent = F.col("timestamp")
        rollup.run(messages.filter((sent >= F.lit(start)) & (sent < F.lit(start + dt.timedelta(days=1)))), day)
    return rollup.log()


def pseudonymous_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person token: activity joined to the profile's country."""
    return M.pseudonymous_activity(_parsed(spark, base_dir), read_table(spark, base_dir, "profiles"))


def source_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period in which a source sent nothing for more than a day, open ones included."""
    return O.source_outages(_envelope(spark, base_dir))


def value_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and category: how far the distribution of values has moved from the day before."""
    return D.value_drift(_parsed(spark, base_dir))


def clear_value_leak_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count clear ids, emails and sender keys found in the protected message table as it was landed."""
    return M.clear_value_leaks(secure_stream_ingest(spark, base_dir), _parsed(spark, base_dir))
