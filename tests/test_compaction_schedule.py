"""Streams whose table is compacted meanwhile, and scheduled runs that are stopped and repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shroud.functions.parsing import utc_date
from shroud.operators import envelope as E
from shroud.operators import monitoring as MON
from shroud.operators.messages import protect_messages
from shroud.plans import landing, schedule
from shroud.sources.bus import read_landed_topic_stream
from shroud.streaming import sinks as S
from shroud.streaming.compaction import CompactedTable


def _deliver(messages, topic, first, last):
    messages.filter(F.dayofmonth("timestamp").between(first, last)).repartition(3).write.mode("append").parquet(topic)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_compaction_keeps_every_row_once_while_the_stream_goes_on(spark, tiny_dir, scratch, monkeypatch):
    messages = spark.read.parquet(f"{tiny_dir}/raw_messages.parquet")
    topic = f"{scratch}/topic"
    _deliver(messages, topic, 1, 5)
    decoded = E.decode_envelope(read_landed_topic_stream(spark, topic, None, 1))
    table = CompactedTable(spark, f"{scratch}/table", decoded.schema, utc_date(F.col("timestamp")))
    land = lambda: S.run_to_completion(S.start_batch_sink(decoded, table, f"{scratch}/checkpoint"))
    land()
    expected = E.decode_envelope(messages.filter(F.dayofmonth("timestamp") <= 5))
    reader = table.read()
    assert {r.n_files for r in table.files_by_day().collect()} == {3}

    with monkeypatch.context() as m:
        m.setattr(table.progress, "update", lambda change: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert _same(table.read(), expected)

    table.compact()
    state = table.state()
    assert {r.n_files for r in table.files_by_day().collect()} == {1}
    table.compact()
    assert table.state() == state
    assert _same(table.read(), expected) and _same(reader, expected)

    _deliver(messages, topic, 5, 6)  # day 5 once more
    land()
    table(table.read().limit(5), 0)  # a micro-batch that is handed over again
    more = expected.union(E.decode_envelope(messages.filter(F.dayofmonth("timestamp").between(5, 6))))
    assert _same(table.read(), more)
    untouched = {d: f for d, f in state["days"].items() if d != "2026-03-05"}
    table.compact()
    assert _same(table.read(), more)
    assert untouched.items() <= table.state()["days"].items()


def test_a_stopped_run_is_repeated_without_landing_anything_twice(spark, tiny_dir, scratch, monkeypatch):
    messages = spark.read.parquet(f"{tiny_dir}/raw_messages.parquet")
    topic, tables = f"{scratch}/topic", schedule.IngestTables.under(f"{scratch}/job")
    spec = landing.records_spec(tiny_dir)
    run = lambda day: schedule.ingest_run(spark, spec, topic, dt.date(2026, 3, day), tables)
    _deliver(messages, topic, 1, 1)
    run(1)
    _deliver(messages, topic, 2, 2)
    for step in ("read_runs", "stored_rows", "protected_stream"):
        with monkeypatch.context() as m:
            m.setattr(schedule, step, lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run(2)
    run(2)
    run(2)
    counts = [messages.filter(F.dayofmonth("timestamp") == d).count() for d in (1, 2)]
    records = spark.read.parquet(f"{tiny_dir}/landing_records.parquet").count()
    runs = sorted(tuple(r) for r in schedule.read_runs(spark, tables).collect())
    assert runs == [(dt.date(2026, 3, 1), records, counts[0], counts[0]), (dt.date(2026, 3, 2), records, counts[1], sum(counts))]
    landed = protect_messages(E.parse_envelope(messages.filter(F.dayofmonth("timestamp") <= 2)))
    assert _same(spark.read.parquet(tables.stream), landed)
    outcomes = spark.read.parquet(tables.run_log).filter("step = 'run'").groupBy("success").count().collect()
    assert {r.success: r["count"] for r in outcomes} == {0: 3, 1: 3}
    assert spark.read.schema(MON.LINEAGE_SCHEMA).parquet(tables.lineage).count() >= 3
