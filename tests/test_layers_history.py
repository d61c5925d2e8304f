"""Tables kept as layers of changes, and versions of rows in time; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shroud.operators import history as H
from shroud.operators import layers as L
from shroud.operators.progress import ProgressRecord

START = dt.datetime(2026, 3, 1)
CHANGES = "change_id bigint, batch_id bigint, changed_at timestamp, k int, v string"


def table(spark, root, base):
    return L.LayeredTable(
        spark, root, base, "k", ["batch_id", "changed_at", "change_id"], "change_id",
        "batch_id BIGINT, changed_at TIMESTAMP, change_id BIGINT",
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_batch_stores_its_changes_only_and_a_stopped_job_resumes(spark, scratch):
    base = spark.range(20_000).select(F.col("id").cast("int").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    feed = spark.createDataFrame(
        [(b * 10 + i, b, START + dt.timedelta(hours=9 - b), i if b < 4 else 30_000 + i, f"{b}.{i}") for b in range(1, 6) for i in range(9)]
        + [(99, 2, START, None, "no key")] * 2,
        CHANGES,
    )
    t = table(spark, scratch, base)
    L.apply_layered_batches(t, feed, "batch_id", stop_after=2)
    assert t.state()["last"] == 2
    final = L.apply_layered_batches(table(spark, scratch, base), feed, "batch_id")
    stored = sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet"))
    base.write.parquet(f"{scratch}-copy")
    assert stored < sum(f.stat().st_size for f in Path(f"{scratch}-copy").rglob("*.parquet")) / 5
    expected = {i: f"3.{i}" for i in range(9)} | {30_000 + i: f"5.{i}" for i in range(9)} | {None: "no key"}
    found = final.filter("k < 9 or k >= 20000 or k is null")
    assert rows(found) == sorted(expected.items(), key=str) and final.count() == 20_010
    assert rows(L.apply_layered_batches(t, feed, "batch_id").filter("k < 9")) == rows(final.filter("k < 9"))


def test_compaction_changes_nothing_and_old_readers_go_on(spark, scratch):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b again"), (None, "old")], "k int, v string")
    feed = spark.createDataFrame([(i, i, START, k, f"c{i}") for i, k in enumerate([2, 3, None, 1, 3, 2, None], 1)], CHANGES)
    t = table(spark, scratch, base)
    layers = t.write_layers(feed, "batch_id")
    for layer in layers[:2]:
        t.apply(*layer)
    before = t.read()
    kept = rows(before)
    for layer in layers[2:]:
        t.apply(*layer)
    assert t.state()["base"] and rows(before) == kept
    final = rows(t.read())
    t.compact()
    assert rows(t.read()) == final == sorted([(1, "c4"), (2, "c6"), (2, "c6"), (3, "c5"), (None, "old"), (None, "c3"), (None, "c7")], key=str)


def test_two_runs_cannot_go_on_from_one_state(spark, scratch, monkeypatch):
    first, second = (ProgressRecord(spark, f"{scratch}/p") for _ in range(2))
    assert first.read() is None
    first.commit({"n": 1})
    monkeypatch.setattr(second, "_newest", lambda: 0)
    with pytest.raises(RuntimeError):
        second.commit({"n": 2})
    assert first.read() == {"n": 1} and not os.path.exists(f"{scratch}/p/2.json")


def test_late_changes_take_their_place_in_time(spark):
    people = spark.createDataFrame([(1, "A"), (2, "B")], "person_id bigint, country string")
    hour = lambda h: START + dt.timedelta(hours=h)
    feed = [(1, hour(5), 1, "C"), (2, hour(2), 1, "late"), (3, hour(5), 1, "D"), (3, hour(5), 1, "D"), (4, hour(1), 7, "new"), (5, hour(1), None, "x")]
    changes = spark.createDataFrame(feed, "change_id bigint, changed_at timestamp, person_id bigint, country string")
    versions = H.row_versions(people, changes, "person_id", "changed_at", "change_id")
    assert rows(versions) == sorted(
        [(1, 1, None, hour(2), "A"), (1, 2, hour(2), hour(5), "late"), (1, 3, hour(5), None, "D"), (2, 1, None, None, "B"), (7, 1, hour(1), None, "new")],
        key=str,
    )

    events = [(p, h) for p in (1, 2, 7, 8) for h in range(0, 60, 1)] * 2 + [(None, 1), (1, None)]
    parsed = spark.createDataFrame(
        [("t", 0, i % 242, True, p, None if h is None else hour(h / 2), 1.0) for i, (p, h) in enumerate(events)],
        "topic string, partition int, offset bigint, parse_ok boolean, person_id bigint, event_time timestamp, value double",
    )
    found = {r.offset: (r.profile_version, r.country) for r in H.activity_as_of(parsed, versions).collect()}
    plain = [tuple(r) for r in versions.collect()]
    for i, (p, h) in enumerate(events[:240]):
        fits = [(v, c) for q, v, a, b, c in plain if q == p and (a is None or a <= hour(h / 2)) and (b is None or hour(h / 2) < b)]
        assert [found[i]] == (fits or [(None, None)])
