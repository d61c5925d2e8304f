"""Message-bus envelope: decode bytes and type the JSON payload.

Both transforms are stateless projections, so the same code serves a batch
table of landed messages and a live stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shroud.functions import payload as P
from shroud.functions.parsing import ISO_TIMESTAMP, parse_timestamp
from shroud.functions.text import utf8_text

# The message-bus envelope as a Kafka source delivers it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
#: The envelope with its bytes decoded.
DECODED_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        *ENVELOPE_SCHEMA.fields[2:],
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
MESSAGE_KEY = ["topic", "partition", "offset"]

PARSED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "broker_time",
    "source_key",
    "parse_ok",
    "id",
    "event_time",
    "value",
    "category",
    "is_active",
    "person_id",
    "email",
    "channel",
]


def decode_envelope(df: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text (invalid bytes become U+FFFD); other fields kept."""
    return df.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def _typed_fields(payload: Column, ok: Column) -> list[Column]:
    def guarded(expr: Column, name: str) -> Column:
        return F.when(ok, expr).alias(name)

    return [
        guarded(P.string_field(payload, "id"), "id"),
        guarded(parse_timestamp(P.string_field(payload, "timestamp"), ISO_TIMESTAMP), "event_time"),
        guarded(P.number_field(payload, "value"), "value"),
        guarded(P.string_field(payload, "category"), "category"),
        guarded(P.boolean_field(payload, "is_active"), "is_active"),
        guarded(P.integer_field(payload, "person_id"), "person_id"),
        guarded(P.string_field(payload, "email"), "email"),
        guarded(P.string_field(payload, "channel"), "channel"),
    ]


def parse_envelope(df: DataFrame, keep_payload: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type each message's JSON payload under the declared record schema.

    ``parse_ok`` is true when the value is present and is a JSON object; when
    false every payload column is NULL. Field names match exactly, unknown
    fields are ignored, and a field of the wrong JSON kind is NULL.

    With ``keep_payload`` the frame also carries ``payload`` (VARIANT) and
    ``raw_value`` (text) for checks that need the untyped fields. Columns of ``keep`` are
    carried as they are.
    """
    raw_value = utf8_text(F.col("value"))
    staged = df.select(
        *keep,
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        utf8_text(F.col("key")).alias("source_key"),
        raw_value.alias("raw_value"),
        P.parse_json_payload(raw_value).alias("payload"),
    )
    payload = F.col("payload")
    ok = P.is_json_object(payload, F.col("raw_value"))
    columns = [
        *keep,
        "topic",
        "partition",
        "offset",
        "broker_time",
        "source_key",
        ok.alias("parse_ok"),
        *_typed_fields(payload, ok),
    ]
    if keep_payload:
        columns += ["payload", "raw_value"]
    return staged.select(*columns)
