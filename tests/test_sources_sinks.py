from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shroud.operators import envelope as E
from shroud.plans import landing
from shroud.sources import bus
from shroud.sources.synthetic import generate_records
from shroud.streaming import sinks as S


def test_parquet_spec_reads_declared_schema(spark, tiny_dir):
    df = landing.batch_ingest_by_spec(spark, tiny_dir)
    raw = spark.read.parquet(f"{tiny_dir}/landing_records.parquet")
    assert df.columns == raw.columns and df.exceptAll(raw).count() == 0 and raw.exceptAll(df).count() == 0


def test_generated_records_ignore_partitioning(spark):
    import datetime as dt

    stamp = dt.datetime(2026, 3, 1)
    one = generate_records(spark, 2000, seed=3, num_partitions=1, as_of=stamp)
    many = generate_records(spark, 2000, seed=3, num_partitions=7, as_of=stamp)
    assert one.exceptAll(many).count() == 0
    row = one.agg(F.min("value"), F.max("value"), F.countDistinct("category"), F.min(F.length("id"))).first()
    assert 0 <= row[0] and row[1] < 100 and row[2] == 4 and row[3] == 10
    assert one.filter(~F.col("id").rlike("^[A-Z0-9]{10}$")).count() == 0


def test_incremental_landing_survives_stops(spark, tiny_dir, scratch):
    text = landing.batch_ingest_by_spec(spark, tiny_dir)
    root = f"{scratch}/inc"
    runs = 0
    while landing.land_new_files(spark, text, root, max_files=7):
        runs += 1
    assert runs > 1
    assert landing.land_new_files(spark, text, root) == 0
    inc = landing.read_committed_landing(spark, root)
    once = landing.land_csv_records(spark, tiny_dir)
    assert inc.exceptAll(once).count() == 0 and once.exceptAll(inc).count() == 0


def test_complete_mode_result_sink(spark, tiny_dir, scratch):
    raw = spark.read.parquet(f"{tiny_dir}/raw_messages.parquet")
    raw.limit(300).write.parquet(f"{scratch}/topic")
    counts = bus.read_landed_topic_stream(spark, f"{scratch}/topic").groupBy("topic").count()
    S.run_to_completion(S.start_result_sink(counts, f"{scratch}/out", f"{scratch}/cp", "complete"))
    raw.limit(300).write.mode("append").parquet(f"{scratch}/topic")
    S.run_to_completion(S.start_result_sink(counts, f"{scratch}/out", f"{scratch}/cp", "complete"))
    got = {r["topic"]: r["count"] for r in S.read_latest_batch(spark, f"{scratch}/out").collect()}
    both = spark.read.parquet(f"{scratch}/topic").groupBy("topic").count()
    assert got == {r["topic"]: r["count"] for r in both.collect()}


def test_decode_keeps_every_row(spark, tiny_dir):
    raw = spark.read.parquet(f"{tiny_dir}/raw_messages.parquet")
    decoded = E.decode_envelope(raw)
    assert decoded.count() == raw.count()
    assert decoded.filter(F.col("value").isNull()).count() == raw.filter(F.col("value").isNull()).count()


def test_rest_pages_are_fetched_on_executors_and_parsed(spark, scratch):
    import json

    from shroud.sources import rest

    pages = {
        "list.json": json.dumps([
            {"id": "A", "timestamp": "2026-03-01T00:00:00Z", "value": 1.5, "category": "B", "is_active": True},
            {"id": 7, "timestamp": "bad", "value": "2", "category": None, "is_active": "yes"},
        ]),
        "cols.json": json.dumps({"id": ["C", "D"], "value": [3, None], "is_active": [False, True]}),
        "uneven.json": json.dumps({"id": ["E"], "value": [1, 2]}),
        "cut.json": '[{"id": "F"',
        "empty.json": "{}",
    }
    urls = []
    for name, body in pages.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
        urls.append(f"file://{scratch}/{name}")
    log = rest.read_rest_pages(spark, urls, endpoint="/v1/records")
    assert log.count() == len(urls) and log.rdd.getNumPartitions() == len(urls)
    parsed = rest.parse_pages(log)
    got = sorted((r["url"].rsplit("/", 1)[1], r["record_index"], r["id"], r["value"], r["is_active"]) for r in parsed.records.collect())
    assert got == [
        ("cols.json", 0, "C", 3.0, False),
        ("cols.json", 1, "D", None, True),
        ("list.json", 0, "A", 1.5, True),
        ("list.json", 1, None, None, None),
    ]
    reasons = {r["url"].rsplit("/", 1)[1]: r["reason"] for r in parsed.pages.collect()}
    assert reasons["uneven.json"] == "unequal_arrays" and reasons["cut.json"] == "invalid_json"
    assert reasons["empty.json"] is None and reasons["list.json"] is None
