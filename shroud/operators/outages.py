"""Periods in which a source that used to send messages was silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions.parsing import utc_date
from shroud.functions.text import utf8_text

SILENT_HOURS = 24


def _longer_than(later: Column, earlier: Column, hours: int) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) > hours * 3_600_000_000


def source_outages(messages: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Each gap of more than ``hours`` between messages of a source: ``source_key, silent_from, silent_to``.

    A source that is silent up to the log's newest message has an open outage, with a NULL end. Messages are first
    reduced to the gaps within each source's days, so no task sorts all messages of a busy source at once.
    """
    rows = messages.select(utf8_text(F.col("key")).alias("source_key"), "timestamp")
    newest = rows.agg(F.max("timestamp").alias("newest"))
    # Within a day no gap exceeds 24 hours, so its first and last message stand for it; shorter limits need all.
    keyed = rows.filter(F.col("source_key").isNotNull())
    if hours >= 24:
        ends = keyed.groupBy("source_key", utc_date(F.col("timestamp")).alias("day")).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        )
    else:
        ends = keyed.distinct().select("source_key", F.col("timestamp").alias("first"), F.col("timestamp").alias("last"))
    following = F.lead("first").over(Window.partitionBy("source_key").orderBy("first"))
    gaps = ends.select("source_key", F.col("last").alias("silent_from"), following.alias("silent_to"))
    # The newest time is a single row.
    until = F.coalesce("silent_to", "newest")
    return gaps.join(F.broadcast(newest)).filter(_longer_than(until, F.col("silent_from"), hours)).select("source_key", "silent_from", "silent_to")
