from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shroud.operators import envelope as E
from shroud.operators import messages as M
from shroud.operators import records as R


def envelope(spark, payloads):
    rows = [
        (b"src-A" if i % 2 else None, None if p is None else p.encode("utf-8"), "t", 0, i, dt.datetime(2026, 3, 1, 12, 0, i), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, E.ENVELOPE_SCHEMA)


def test_payload_typing_is_strict(spark):
    payloads = [
        '{"id": "A1", "timestamp": "2026-03-01T10:00:00.5Z", "value": 12.5, "is_active": true, "person_id": 7}',
        '{"id": 5, "timestamp": "2026-03-01T10:00:00+02:00", "value": "12.5", "is_active": "yes", "person_id": 1.5}',
        '{"id": "A3", "timestamp": "2026-03-01 10:00:00", "val": 3, "person_id": null}',
        '{"id": "A4", "timestamp": "2026-03-01T10:00:00"',
        "[1, 2]",
        None,
        '{"id": "A7", "timestamp": "2026-02-30T10:00:00", "value": 1e2, "person_id": 123456789012345678901}',
    ]
    got = E.parse_envelope(envelope(spark, payloads)).orderBy("offset").collect()
    assert [r["parse_ok"] for r in got] == [True, True, True, False, False, False, True]
    first, second, third = got[0], got[1], got[2]
    assert (first["id"], first["value"], first["is_active"], first["person_id"]) == ("A1", 12.5, True, 7)
    assert first["event_time"] == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert (second["id"], second["value"], second["is_active"], second["person_id"]) == (None, None, None, None)
    assert second["event_time"] == dt.datetime(2026, 3, 1, 8, 0, 0)
    assert third["event_time"] is None and third["value"] is None
    assert all(r["id"] is None for r in got[3:6])
    assert got[6]["event_time"] is None and got[6]["value"] == 100.0 and got[6]["person_id"] is None
    assert got[1]["source_key"] == "src-A" and got[0]["source_key"] is None


def test_quarantine_reasons(spark):
    payloads = [
        None,
        '{"id": "A"',
        '{"id": "A", "timestamp": "2026-03-01T10:00:00", "val": 1}',
        '{"id": "A", "timestamp": "2026-03-01T10:00:00", "value": "1"}',
        '{"id": "A", "timestamp": "2026-03-01T10:00:00", "value": 1, "person_id": "7"}',
        '{"id": "A", "timestamp": "2026-03-01T10:00:00", "value": 1, "person_id": null, "is_active": false}',
    ]
    parsed = E.parse_envelope(envelope(spark, payloads), keep_payload=True)
    got = [r["reason"] for r in M.quarantine_reason(parsed).orderBy("offset").collect()]
    assert got == ["tombstone", "malformed", "missing_field", "bad_type", "bad_type", None]


def test_record_typing_rules(spark):
    rows = [
        (" AB1 ", "2026-03-01T10:00:00Z", " 1.5 ", " b ", "TRUE"),
        ("x", "2026-03-01 10:00:00.123", "1e2", "", "0"),
        ("y", "2026-03-01T10:00:00-05:00", "n/a", "c", "yes"),
        ("z", "2026-13-01T00:00:00", "76,67", None, "maybe"),
        ("", "", "", "", ""),
        (None, "not a time", "-", "D", None),
    ]
    df = spark.createDataFrame(
        [(*r, "landing/f.csv", i + 2) for i, r in enumerate(rows)],
        "id string, timestamp string, value string, category string, is_active string, source_file string, line_number bigint",
    )
    got = R.type_records(df).orderBy("line_number").collect()
    assert (got[0]["id"], got[0]["value"], got[0]["category"], got[0]["is_active"]) == ("AB1", 1.5, "B", True)
    assert got[0]["event_time"] == dt.datetime(2026, 3, 1, 10, 0)
    assert got[1]["event_time"] == dt.datetime(2026, 3, 1, 10, 0, 0, 123000) and got[1]["value"] == 100.0
    assert got[1]["category"] is None and got[1]["is_active"] is False and got[1]["bad_columns"] == []
    assert got[2]["event_time"] == dt.datetime(2026, 3, 1, 15, 0) and got[2]["bad_columns"] == ["value"]
    assert got[3]["bad_columns"] == ["event_time", "value", "is_active"]
    assert got[4]["id"] is None and got[4]["bad_columns"] == []
    assert got[5]["bad_columns"] == ["event_time", "value"]


def test_stratified_sample_is_reproducible_and_fair(spark):
    df = spark.range(0, 20000).select(
        F.lit("f").alias("source_file"), F.col("id").alias("line_number"),
        F.when(F.col("id") % 3 == 0, "A").when(F.col("id") % 3 == 1, "B").otherwise(None).alias("category"),
    )
    one = R.stratified_sample(df, "category", 0.1, 7, ["source_file", "line_number"])
    two = R.stratified_sample(df.repartition(7), "category", 0.1, 7, ["source_file", "line_number"])
    assert sorted(r[1] for r in one.collect()) == sorted(r[1] for r in two.collect())
    counts = {r["category"]: r["count"] for r in one.groupBy("category").count().collect()}
    assert None not in counts
    for cat, n in (("A", 6667), ("B", 6667)):
        assert abs(counts[cat] - 0.1 * n) <= 3 * (0.09 * n) ** 0.5 + 1
