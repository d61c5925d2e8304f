"""Typing landed CSV records under the declared record schema.

CSV lines arrive as text (``id, timestamp, value, category, is_active`` plus
``source_file`` and ``line_number``). Each field is trimmed, empty text becomes
NULL, and the typed value is NULL when the text does not parse; ``bad_columns``
names the typed fields whose non-empty text failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.functions.parsing import (
    ISO_TIMESTAMP_T_OR_SPACE,
    parse_boolean,
    parse_decimal,
    parse_timestamp,
    utc_date,
    xxhash_fraction,
)
from shroud.functions.text import clean_text

# The landed record file layout: every field is text.
RECORD_TEXT_SCHEMA = (
    "id STRING, timestamp STRING, value STRING, category STRING, is_active STRING, "
    "source_file STRING, line_number BIGINT"
)
TYPED_COLUMNS = [
    "source_file",
    "line_number",
    "id",
    "event_time",
    "value",
    "category",
    "is_active",
    "bad_columns",
]


def type_records(df: DataFrame) -> DataFrame:
    """One typed row per text row, with the names of fields that failed to parse."""
    ts_text = clean_text(F.col("timestamp"))
    value_text = clean_text(F.col("value"))
    active_text = clean_text(F.col("is_active"))
    event_time = parse_timestamp(ts_text, ISO_TIMESTAMP_T_OR_SPACE)
    value = parse_decimal(value_text)
    is_active = parse_boolean(active_text)

    def failed(text, typed, name):
        return F.when(text.isNotNull() & typed.isNull(), F.lit(name))

    bad = F.filter(
        F.array(
            failed(ts_text, event_time, "event_time"),
            failed(value_text, value, "value"),
            failed(active_text, is_active, "is_active"),
        ),
        lambda x: x.isNotNull(),
    )
    return df.select(
        "source_file",
        "line_number",
        clean_text(F.col("id")).alias("id"),
        event_time.alias("event_time"),
        value.alias("value"),
        F.upper(clean_text(F.col("category"))).alias("category"),
        is_active.alias("is_active"),
        bad.alias("bad_columns"),
    )


def is_landable() -> F.Column:
    """A typed record is landed when it has an id and no field failed."""
    return F.col("id").isNotNull() & (F.size("bad_columns") == 0)


def with_event_date(typed: DataFrame) -> DataFrame:
    return typed.withColumn("event_date", utc_date(F.col("event_time")))


def stratified_sample(
    typed: DataFrame, stratum: str, fraction: float, seed: int, key: list[str]
) -> DataFrame:
    """Bernoulli sample of ``fraction`` within every stratum, reproducible by ``seed``.

    Each row's draw is a hash of its key and the seed, so the same input and
    seed give the same sample whatever the partitioning, every row has the same
    chance, and no shuffle or per-stratum count is needed.
    """
    draw = xxhash_fraction(F.lit(seed), *[F.col(k) for k in key])
    return typed.filter(F.col(stratum).isNotNull() & (draw < F.lit(fraction)))
