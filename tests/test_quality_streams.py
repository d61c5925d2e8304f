from __future__ import annotations

import datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shroud.operators import envelope as E
from shroud.operators import profiling as PF
from shroud.operators import quality as Q
from shroud.plans import  messages, streams
from shroud.sinks.lake import write_table
from shroud.sources import bus

RULES = (
    "rule_id int, table_name string, column_name string, kind string, min_value double, "
    "max_value double, allowed array<string>, pattern string, mostly double"
)


def test_rule_suite_against_brute_force(spark):
    people = spark.createDataFrame(
        [(1, "a@x.io", 10.0, "BR"), (2, None, -5.0, "br"), (2, "bad", 20.0, None), (3, "b@y.io", None, "US")],
        "id bigint, email string, salary double, country string",
    )
    rules = spark.createDataFrame(
        [
            (1, "people", "id", "not_null", None, None, None, None, 1.0),
            (2, "people", "id", "unique", None, None, None, None, 1.0),
            (3, "people", "email", "matches", None, None, None, "^[^@]+@[^@]+$", 0.5),
            (4, "people", "salary", "in_range", 0.0, None, None, None, 0.6),
            (5, "people", "country", "in_set", None, None, ["BR", "US"], None, 1.0),
            (6, "people", "email", "length_between", 1.0, 4.0, None, None, 0.0),
            (7, "people", None, "row_count_between", 1.0, 3.0, None, None, 1.0),
            (8, "people", "salary", "mean_between", 0.0, 10.0, None, None, 1.0),
            (9, "people", "nickname", "not_null", None, None, None, None, 1.0),
        ],
        RULES,
    )
    got = {r["rule_id"]: r for r in Q.evaluate_suite(rules, {"people": people}).collect()}
    assert (got[1]["evaluated"], got[1]["failed"], got[1]["success"]) == (4, 0, True)
    assert (got[2]["evaluated"], got[2]["failed"], got[2]["success"]) == (4, 2, False)
    assert (got[3]["evaluated"], got[3]["failed"], got[3]["success"]) == (3, 1, True)
    assert (got[4]["evaluated"], got[4]["failed"]) == (3, 1) and got[4]["success"] is True
    assert (got[5]["evaluated"], got[5]["failed"], got[5]["success"]) == (3, 1, False)
    assert (got[6]["failed"], got[6]["success"]) == (2, True)
    assert (got[7]["observed"], got[7]["success"], got[7]["evaluated"]) == (4.0, False, None)
    assert abs(got[8]["observed"] - 25.0 / 3) < 1e-9 and got[8]["success"] is True
    assert (got[9]["success"], got[9]["evaluated"], got[9]["observed"]) == (False, None, None)
    summary = {r["table_name"]: r for r in Q.suite_summary(Q.evaluate_suite(rules, {"people": people})).collect()}
    assert summary["*"]["n_rules"] == 9 and summary["people"]["n_passed"] == 5
    refs = {"people": F.col("id").cast("string")}
    bad = sorted((r["rule_id"], r["row_ref"], r["bad_value"]) for r in Q.violations(rules, {"people": people}, refs).collect())
    assert (2, "2", "2") in bad and bad.count((2, "2", "2")) == 2
    assert (4, "2", "-5.0") in bad and (5, "2", "br") in bad


def test_duplicate_and_repeat_reports(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "x"), (None, "x"), (3, None), (3, None)], "k int, v string"
    )
    dup = {r["key_text"]: (r["n_rows"], r["n_distinct_rows"], r["conflicting"]) for r in PF.duplicate_keys(df, "t", ["k"]).collect()}
    assert dup == {"1": (2, 1, False), "2": (2, 2, True), "3": (2, 1, False)}
    rep = PF.repeated_rows(df, "t").first()
    assert (rep["n_rows"], rep["n_distinct_rows"], rep["n_repeats"]) == (8, 5, 3)


def _split_topic(spark, tiny_dir, folder, parts=3):
    """Cut the message log into ``parts`` files in broker-time order."""
    raw = spark.read.parquet(f"{tiny_dir}/raw_messages.parquet").orderBy("timestamp", "topic", "partition", "offset")
    rows = raw.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, E.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return raw


def test_stream_landing_equals_batch_and_restart_adds_nothing(spark, tiny_dir, scratch):
    topic = f"{scratch}/topic"
    raw = _split_topic(spark, tiny_dir, topic)
    root = f"{scratch}/landed"
    for _ in range(2):
        stream = E.decode_envelope(bus.read_landed_topic_stream(spark, topic, None, 1).select(*E.ENVELOPE_COLUMNS))
        streams.land(stream, root)
    landed = spark.read.parquet(f"{root}/table")
    assert landed.exceptAll(E.decode_envelope(raw)).count() == 0
    assert E.decode_envelope(raw).exceptAll(landed).count() == 0


def _duck(base_dir, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and out[c].map(lambda v: hasattr(v, "__len__") and not isinstance(v, (str, bytes))).any():
            out[c] = out[c].map(lambda v: str(list(v)) if v is not None else None)
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c])
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        if not pd.api.types.is_float_dtype(out[c]) and not pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype(object).map(lambda v: None if pd.isna(v) else v).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def test_heavy_hitters_against_exact_counts(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_messages.parquet")
    n = raw.count()
    exact = {r["k"]: r["count"] for r in raw.select(F.col("key").cast("string").alias("k")).groupBy("k").count().collect() if r["k"]}
    got = {r["source_key"]: r["est_messages"] for r in messages.heavy_hitter_keys(spark, small_dir).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in got


def test_write_table_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "k int, category string")
    write_table(df, f"{scratch}/t", partition_by=["category"])
    back = spark.read.schema("k int, category string").parquet(f"{scratch}/t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_a_preview_runs_until_it_is_stopped(spark, tiny_dir, scratch):
    query = streams.preview_topic(spark, tiny_dir, scratch)
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    assert not query.isActive
    raw = spark.read.parquet(f"{tiny_dir}/raw_messages.parquet")
    shown = streams.read_preview(spark, scratch)
    assert shown.exceptAll(E.decode_envelope(raw)).isEmpty() and shown.count() == raw.count()
