"""Analytics over the message log: offsets, lateness, drift, keys and rollups.

Inputs are the raw envelope (``ENVELOPE_SCHEMA``) or its parsed form
(``parse_envelope``). Redeliveries are byte-equal copies sharing
(topic, partition, offset); reports that count messages rather than deliveries
drop them with one hash-partitioned ``dropDuplicates`` on that key, which
spreads evenly even when one sender dominates the log.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions import payload as P
from shroud.functions.hashing import DEFAULT_SALT, mask_text, salted_sha256, short_token
from shroud.functions.parsing import cents, parse_decimal, seconds_between, utc_date
from shroud.functions.text import normalize_category, trim_space, utf8_text
from shroud.operators.envelope import MESSAGE_KEY

LATE_AFTER_SECONDS = 3600


def distinct_messages(parsed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return parsed.dropDuplicates(MESSAGE_KEY)


def keep_after_dedup(rows: DataFrame, cond) -> DataFrame:
    """Each message once, then only rows meeting ``cond``.

    The condition is computed as a column before the dedup and applied after
    it: a filter on parsed fields placed first would be pushed under the
    shuffle into the scan and evaluate the JSON parse a second time. Copies of
    a message are byte-equal, so their flags agree.
    """
    flagged = rows.withColumn("_keep", cond)
    return distinct_messages(flagged).filter(F.col("_keep")).drop("_keep")


def typed_messages(parsed: DataFrame, require: str | None = None) -> DataFrame:
    """Parsed rows with a JSON-object payload (and ``require`` not NULL), each message once."""
    cond = F.col("parse_ok")
    if require:
        cond = cond & F.col(require).isNotNull()
    return keep_after_dedup(parsed, F.coalesce(cond, F.lit(False)))


def offset_gap_report(envelope: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, range, missing offsets, redeliveries, times."""
    return (
        envelope.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("offset").alias("n_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select(
            "topic",
            "partition",
            "n_rows",
            "n_offsets",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
            (F.col("n_rows") - F.col("n_offsets")).alias("n_redelivered"),
            "first_time",
            "last_time",
        )
    )


def late_message_report(parsed: DataFrame) -> DataFrame:
    """Per broker day: messages, late (> 1 h after event time), ahead, worst lateness in seconds."""
    rows = typed_messages(parsed, "event_time")
    lateness = seconds_between(F.col("broker_time"), F.col("event_time"))
    return rows.groupBy(utc_date(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(lateness > LATE_AFTER_SECONDS).alias("n_late"),
        F.count_if(F.col("event_time") > F.col("broker_time")).alias("n_ahead"),
        F.max(lateness).alias("max_lateness_s"),
    )


def payload_schema_drift(parsed: DataFrame) -> DataFrame:
    """Per day, each set of top-level payload fields, and whether the set is new that day."""
    rows = typed_messages(parsed).select(
        utc_date(F.col("broker_time")).alias("day"),
        F.array_join(P.top_level_keys(F.col("raw_value")), ",").alias("field_set"),
    )
    per_day = rows.groupBy("day", "field_set").agg(F.count(F.lit(1)).alias("n_messages"))
    # The window runs over the (day, field set) summary, a few rows per day.
    first = F.min("day").over(Window.partitionBy("field_set"))
    return per_day.select(
        "day",
        "field_set",
        "n_messages",
        first.alias("first_day"),
        (F.col("day") == first).alias("is_new"),
    )


def quarantine_reason(parsed_with_payload: DataFrame) -> DataFrame:
    """Add ``reason``: tombstone, malformed, missing_field, bad_type, or NULL when clean."""
    payload = F.col("payload")
    is_number = F.coalesce(P.field_kind(payload, "value").rlike(P.NUMBER_KINDS), F.lit(False))
    return parsed_with_payload.withColumn("reason", _reason(P.has_field(payload, "value"), is_number))


def repair_values(parsed_with_payload: DataFrame) -> DataFrame:
    """Repair messages that only name or write their value differently.

    A field ``val`` stands for a missing ``value``, and text for a number if it is one by the rules of CSV
    records. Adds ``reason_left``, the reason after the repairs, and ``repaired``, the value if none is left.
    """
    payload = F.col("payload")
    name = F.when(P.has_field(payload, "value"), F.lit("value")).when(P.has_field(payload, "val"), F.lit("val"))
    either = lambda read: F.when(name == "value", read(payload, "value")).when(name == "val", read(payload, "val"))
    value = F.coalesce(either(P.number_field), parse_decimal(trim_space(either(P.string_field))))
    reason = _reason(name.isNotNull(), value.isNotNull())
    return parsed_with_payload.withColumns({"reason_left": reason, "repaired": F.when(reason.isNull(), value)})


def with_values(protected: DataFrame, repaired: DataFrame) -> DataFrame:
    """The protected messages with the ``value`` of repaired ones; all else stays."""
    values = repaired.select(*MESSAGE_KEY, F.col("value").alias("__value"))
    joined = protected.join(values, MESSAGE_KEY, "left")
    return joined.withColumn("value", F.coalesce("__value", "value")).select(*protected.columns)


def _reason(has_value: Column, is_number: Column) -> Column:
    payload = F.col("payload")
    active_kind = P.field_kind(payload, "is_active")
    person_kind = P.field_kind(payload, "person_id")
    bad_type = (
        ~is_number
        | (active_kind.isNotNull() & (active_kind != F.lit("BOOLEAN")))
        | (
            person_kind.isNotNull()
            & (person_kind != F.lit("VOID"))
            & ~person_kind.isin(P.INTEGER_KINDS)
        )
    )
    return (
        F.when(F.col("raw_value").isNull(), F.lit("tombstone"))
        .when(~F.col("parse_ok"), F.lit("malformed"))
        .when(
            F.col("id").isNull() | F.col("event_time").isNull() | ~has_value,
            F.lit("missing_field"),
        )
        .when(bad_type, F.lit("bad_type"))
    )


def top_message_keys(envelope: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` senders by messages (ties by key), with their share of all rows."""
    keyed = envelope.select(utf8_text(F.col("key")).alias("source_key"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("source_key").agg(F.count(F.lit(1)).alias("n_messages"))
    top = (
        counts.filter(F.col("source_key").isNotNull())
        .orderBy(F.col("n_messages").desc(), F.col("source_key").asc())
        .limit(top_n)
    )
    # row_number over at most ``top_n`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("source_key").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "source_key",
        "n_messages",
        (F.col("n_messages") / total).alias("share"),
    )


def heavy_hitter_keys(envelope: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Senders with at least ``min_share`` of all messages, from one frequent-items sketch pass.

    The sketch tracks so many items that a count is off by less than ``0.05 * min_share`` of all
    rows. Reporting estimates from ``0.95 * min_share`` up catches every key at ``min_share``
    and none below ``0.9 * min_share``.
    """
    tracked, reported = math.ceil(100 / min_share), math.ceil(2 / min_share)
    keyed = envelope.select(utf8_text(F.col("key")).alias("source_key"))
    sketch = keyed.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(
            f"approx_top_k(source_key, {reported}, {tracked})"
        ).alias("top"),
    )
    items = sketch.select("n", F.inline("top"))
    est = F.col("count").cast("double")
    return items.filter(
        F.col("item").isNotNull() & (est >= F.lit(0.95 * min_share) * F.col("n"))
    ).select(
        F.col("item").alias("source_key"),
        est.alias("est_messages"),
        (est / F.col("n")).alias("est_share"),
    )


def distinct_estimate(col, lg_k: int = 14):
    """HyperLogLog (DataSketches, 2^lg_k buckets, ~0.8% error at 14) distinct estimate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_keys(parsed: DataFrame) -> DataFrame:
    """Per broker day: exact rows, HyperLogLog estimates of distinct senders and persons."""
    return parsed.groupBy(utc_date(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct_estimate(F.col("source_key")).alias("sources_est"),
        distinct_estimate(F.when(F.col("parse_ok"), F.col("person_id"))).alias("persons_est"),
    )


def approx_value_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact count and approximate p50, p90, p99 of value (rank error 1/accuracy)."""
    rows = typed_messages(parsed, "value")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(normalize_category(F.col("category")).alias("category"))
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "category",
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def rollup_fields(parsed: DataFrame, salt: str, *more: Column) -> DataFrame:
    """What the daily rollup counts, by message: ``_ok`` tells whether it counts at all.

    Sender keys and person ids are replaced by salted digests. The email field is never selected.
    """
    return parsed.select(
        *MESSAGE_KEY,
        F.coalesce(F.col("parse_ok") & F.col("event_time").isNotNull(), F.lit(False)).alias("_ok"),
        utc_date(F.col("event_time")).alias("day"),
        normalize_category(F.col("category")).alias("category"),
        salted_sha256(F.col("source_key"), salt).alias("source_digest"),
        salted_sha256(F.col("person_id"), salt).alias("person_digest"),
        "value",
        *more,
    )


def protected_daily_rollup(parsed: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Per event day and category: messages, senders, persons and value in cents.

    Digests are made before the dedup shuffle, so no stored intermediate holds keys or ids
    in clear; distinct digests count the same as distinct clear values.
    """
    return (
        distinct_messages(rollup_fields(parsed, salt))
        .filter(F.col("_ok"))
        .groupBy("day", "category")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_distinct("source_digest").alias("n_sources"),
            F.count_distinct("person_digest").alias("n_persons"),
            F.sum(cents(F.col("value"))).alias("value_cents"),
        )
    )


def pseudonymous_activity(parsed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per person token: country, messages, value sum, first and last event.

    Messages are aggregated per person before the join, so the join sees one
    row per person on each side whatever the skew of the activity.
    """
    per_person = (
        typed_messages(parsed, "person_id")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.sum("value").alias("value_sum"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    people = profiles.select("person_id", "country").filter(F.col("person_id").isNotNull())
    return per_person.join(people, "person_id").select(
        short_token(F.col("person_id")).alias("person_token"),
        "country",
        "n_messages",
        "value_sum",
        "first_event",
        "last_event",
    )


def protect_messages(
    parsed: DataFrame, salt: str = DEFAULT_SALT, mask_char: str = "X", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The landed, protected form of a message: salted id digest, masked category.

    Person id, email, sender key and the raw payload are dropped; columns of
    ``keep`` are carried as they are.
    """
    return parsed.select(
        *keep,
        "topic",
        "partition",
        "offset",
        "broker_time",
        salted_sha256(F.col("id"), salt).alias("id"),
        "event_time",
        "value",
        mask_text(F.col("category"), mask_char).alias("category"),
        "is_active",
    )


def clear_value_leaks(protected: DataFrame, parsed: DataFrame) -> DataFrame:
    """For each protected column and clear kind, protected values equal to a clear value.

    Every count should be 0; anything else means a clear id, email or sender
    key reached the protected table.
    """
    spark = protected.sparkSession
    clear = (
        parsed.select(
            F.explode(
                F.array(
                    F.struct(F.lit("id").alias("clear_kind"), F.col("id").alias("v")),
                    F.struct(F.lit("email").alias("clear_kind"), F.col("email").alias("v")),
                    F.struct(F.lit("source_key").alias("clear_kind"), F.col("source_key").alias("v")),
                )
            ).alias("c")
        )
        .select("c.*")
        .filter(F.col("v").isNotNull())
        .distinct()
    )
    shown = protected.select(
        F.explode(
            F.array(
                F.struct(F.lit("id").alias("protected_column"), F.col("id").alias("v")),
                F.struct(F.lit("category").alias("protected_column"), F.col("category").alias("v")),
            )
        ).alias("p")
    ).select("p.*").filter(F.col("v").isNotNull())
    # Few masked categories make up many rows, so equal values are counted before the join.
    shown = shown.groupBy("protected_column", "v").agg(F.count(F.lit(1)).alias("n"))
    hits = shown.join(clear, "v").groupBy("protected_column", "clear_kind").agg(F.sum("n").alias("n_matches"))
    grid = spark.createDataFrame(
        [(c, k) for c in ("id", "category") for k in ("id", "email", "source_key")],
        "protected_column string, clear_kind string",
    )
    return grid.join(hits, ["protected_column", "clear_kind"], "left").select(
        "protected_column", "clear_kind", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")
    )


def stream_quality_columns(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-row flags behind the daily stream quality metrics; columns of ``keep`` are carried as they are."""
    late = seconds_between(F.col("broker_time"), F.col("event_time")) > LATE_AFTER_SECONDS
    return parsed.select(
        *keep,
        *MESSAGE_KEY,
        "broker_time",
        utc_date(F.col("broker_time")).alias("day"),
        F.col("raw_value").isNull().alias("is_tombstone"),
        (F.col("raw_value").isNotNull() & ~F.col("parse_ok")).alias("is_malformed"),
        F.coalesce(F.col("parse_ok") & F.col("event_time").isNotNull() & late, F.lit(False)).alias("is_late"),
        (F.col("parse_ok") & F.col("person_id").isNull()).alias("is_missing_person"),
    )


def daily_quality_metrics(flags: DataFrame) -> DataFrame:
    """Daily volume, redeliveries, tombstones, malformed, late and missing-person counts and ratios."""
    agg = flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*MESSAGE_KEY).alias("n_messages"),
        F.count_if("is_tombstone").alias("n_tombstones"),
        F.count_if("is_malformed").alias("n_malformed"),
        F.count_if("is_late").alias("n_late"),
        F.count_if("is_missing_person").alias("n_missing_person"),
    )
    return finish_quality_metrics(agg)


def finish_quality_metrics(agg: DataFrame) -> DataFrame:
    n = F.col("n_rows")
    return agg.select(
        "day",
        "n_rows",
        (n - F.col("n_messages")).alias("n_redelivered"),
        "n_tombstones",
        "n_malformed",
        "n_late",
        "n_missing_person",
        (F.col("n_tombstones") / n).alias("tombstone_ratio"),
        (F.col("n_malformed") / n).alias("malformed_ratio"),
        (F.col("n_late") / n).alias("late_ratio"),
    )
