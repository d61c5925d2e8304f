"""Versions of rows over time, and joins with the version that was valid at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions.hashing import short_token
from shroud.functions.parsing import utc_date
from shroud.operators.messages import keep_after_dedup


def row_versions(table: DataFrame, changes: DataFrame, key: str, changed_at: str, change_id: str) -> DataFrame:
    """Every version of each key's row with its period: ``version, valid_from, valid_to`` and the table's columns.

    The table's row comes first and is valid from the beginning; changes follow in the order of ``changed_at``,
    however late they arrived. Of several changes at one moment the one with the largest ``change_id`` counts.
    Changes without a key take no part.
    """
    columns = table.columns
    once = changes.filter(F.col(key).isNotNull()).groupBy(key, changed_at)
    kept = once.agg(F.max_by(F.struct(*columns), F.col(change_id)).alias("row"))
    versions = table.select(F.lit(None).cast("timestamp").alias("valid_from"), *columns).unionByName(
        kept.select(F.col(changed_at).alias("valid_from"), "row.*")
    )
    in_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    return versions.select(
        F.col(key),
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        *(c for c in columns if c != key),
    )


def activity_as_of(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """Each message with the country its person's profile had when the event happened.

    Versions are first looked up for each day on which a person was active. Messages then join one
    short list by person and day, so neither a person with very many messages nor one with
    very many versions makes the join grow with both.
    """
    dated = F.col("parse_ok") & F.col("event_time").isNotNull() & F.col("person_id").isNotNull()
    messages = keep_after_dedup(parsed, dated).select(
        "topic", "partition", "offset", "event_time", "value", "person_id", utc_date(F.col("event_time")).alias("day")
    )
    periods = versions.select(
        F.col("person_id").alias("__person"), "version", "valid_from", "valid_to", "country"
    )
    active = messages.select("person_id", "day").distinct()
    overlaps = (
        (F.col("person_id") == F.col("__person"))
        & (F.col("valid_from").isNull() | (utc_date(F.col("valid_from")) <= F.col("day")))
        & (F.col("valid_to").isNull() | (utc_date(F.col("valid_to")) >= F.col("day")))
    )
    of_day = active.join(periods, overlaps).groupBy(F.col("person_id").alias("__person"), F.col("day").alias("__day"))
    lists = of_day.agg(F.collect_list(F.struct("valid_from", "valid_to", "version", "country")).alias("versions"))
    valid = F.filter(
        "versions",
        lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= F.col("event_time")))
        & (v["valid_to"].isNull() | (v["valid_to"] > F.col("event_time"))),
    )
    joined = messages.join(lists, (F.col("person_id") == F.col("__person")) & (F.col("day") == F.col("__day")), "left")
    return joined.withColumn("v", F.try_element_at(valid, F.lit(1))).select(
        "topic", "partition", "offset",
        short_token(F.col("person_id")).alias("person_token"),
        "event_time", "value",
        F.col("v.version").alias("profile_version"),
        F.col("v.country").alias("country"),
    )
