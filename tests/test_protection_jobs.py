"""Requests, drift, erasure, anonymity, salts and publishing against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import bisect
import itertools
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shroud.operators import anonymity, drift, outages
from shroud.plans import messages
from shroud.sources import requests as RQ


def test_parameters_are_taken_as_written(spark):
    urls = ["http://a/x?b=2&a=1&b=3=4&&c", "http://a/x", "http://a/y?", "http://a/x?q=%20?z"]
    found = {r.url: (r.address, r.params) for r in RQ.requests_of(spark.createDataFrame([(u,) for u in urls * 2], "url string")).collect()}
    assert found == {
        urls[0]: ("http://a/x", {"b": "3=4", "a": "1", "c": ""}),
        urls[1]: ("http://a/x", {}),
        urls[2]: ("http://a/y", {}),
        urls[3]: ("http://a/x", {"q": "%20?z"}),
    }


def test_headers_and_parameters_reach_the_server_and_dead_addresses_are_reported(spark, tmp_path):
    (tmp_path / "page").write_text("[]")
    requests = RQ.requests_of(spark.createDataFrame([(f"file://{tmp_path}/page",), ("http://host.invalid/x?a=1",), ("no address",)], "url string"))
    found = {r.url[:4]: (r.attempts, r.status) for r in RQ.fetch_requests(requests, max_attempts=2, backoff_s=0).collect()}
    assert found == {"file": (1, 200), "http": (2, None), "no a": (2, None)}

    def echo(request, headers, attempt):
        return 200, f"{dict(request['params'])} {headers}"

    body = RQ.fetch_requests(requests.filter("url like 'http%'"), {"X": "y"}, echo).first().body
    assert body == "{'a': '1'} {'X': 'y'}"


@pytest.mark.parametrize("n", [1, 37, 30_000])
def test_the_gap_of_two_distributions_is_within_a_hundredth(spark, n):
    draw = random.Random(n)
    a = [draw.choice([5.0, draw.random() * 10]) for _ in range(n)]
    b = [draw.choice([5.0, draw.random() * 12]) for _ in range(n + 3)]
    rows = spark.createDataFrame([("a", v) for v in a] + [("b", v) for v in b], "side string, v double")
    parts = {r.side: r.p for r in rows.groupBy("side").agg(drift.part_values(F.kll_sketch_agg_double("v", F.lit(drift.SKETCH_SIZE))).alias("p")).collect()}
    frame = spark.createDataFrame([(parts["a"], parts["b"])], "a array<double>, b array<double>")
    found, same = frame.select(drift.largest_gap(F.col("a"), F.col("b")), drift.largest_gap(F.col("a"), F.col("a"))).first()
    a, b = sorted(a), sorted(b)
    exact = max(abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in a + b)
    assert abs(found - exact) <= 0.01 and same == 0


def test_value_drift_compares_with_the_calendar_day_before(spark, small_dir):
    parsed = messages.stream_parse_payload(spark, small_dir).dropDuplicates(["topic", "partition", "offset"])
    groups = defaultdict(list)
    for r in parsed.filter("parse_ok and value is not null").select(F.unix_seconds("broker_time").alias("s"), "category", "value").collect():
        groups[r.s // 86400, None if r.category is None else r.category.strip().upper()].append(r.value)
    found = {((r.s // 86400), r.category): (r.n_values, r.drift) for r in messages.value_drift_report(spark, small_dir).withColumn("s", F.unix_seconds(F.col("day").cast("timestamp"))).collect()}
    assert found.keys() == groups.keys()
    for (day, category), values in groups.items():
        n, gap = found[day, category]
        before = groups.get((day - 1, category))
        assert n == len(values) and (gap is None) == (before is None)
        if before:
            share = lambda side, x: sum(v <= x for v in side) / len(side)
            assert abs(gap - max(abs(share(values, x) - share(before, x)) for x in values + before)) <= 0.01


def test_every_set_of_columns_is_judged(spark):
    draw = random.Random(2)
    rows = [(draw.choice([1, 2, None]), draw.choice("ab"), draw.randrange(6)) for _ in range(60)]
    found = anonymity.exposure_by_columns(spark.createDataFrame(rows, "x int, y string, z int"), ["x", "y", "z"])
    expected = set()
    for names in (n for k in (1, 2, 3) for n in itertools.combinations("xyz", k)):
        sizes = Counter(tuple(r["xyz".index(c)] for c in names) for r in rows).values()
        expected.add((",".join(names), len(sizes), sum(n == 1 for n in sizes), sum(n for n in sizes if n < 5)))
    assert {tuple(r) for r in found.collect()} == expected
    assert {tuple(r)[1:] for r in anonymity.exposure_by_columns(spark.createDataFrame([], "x int"), ["x"]).collect()} == {(0, 0, 0)}


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as on large tables: none is broadcast by its size, and small partitions stay apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def finished_shuffles(df) -> list:
    """The shuffles that ``df`` has gone through once all its rows are made."""
    df.collect()
    found, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "ShuffleQueryStageExec":
            found.append(plan)
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


@pytest.mark.parametrize("hours", [24, 30, 3])
def test_outages_are_the_gaps_between_messages(spark, hours):
    draw = random.Random(hours)
    times = sorted((draw.choice("ab"), draw.randrange(0, 900_000)) for _ in range(25)) + [("c", 0), ("c", 86_400), ("c", 0)]
    rows = spark.createDataFrame([(k, t) for k, t in times] + [(None, 950_000)], "k string, t int")
    found = outages.source_outages(rows.select(F.col("k").cast("binary").alias("key"), F.timestamp_seconds("t").alias("timestamp")), hours)
    expected = set()
    for source in "abc":
        mine = sorted({t for k, t in times if k == source})
        expected |= {(source, a, b) for a, b in zip(mine, [*mine[1:], None]) if (950_000 if b is None else b) - a > hours * 3600}
    seconds = found.select("source_key", F.unix_seconds("silent_from").alias("a"), F.unix_seconds("silent_to").alias("b"))
    assert {tuple(r) for r in seconds.collect()} == expected


def test_only_values_named_or_written_differently_are_repaired(spark, tmp_path):
    good = '"id": "a", "timestamp": "2026-03-01T00:00:00"'
    cases = {
        f'{{{good}, "value": 1}}': None,
        f'{{{good}, "val": 2.5}}': ("missing_field", None, 2.5),
        f'{{{good}, "val": " 1e1 "}}': ("missing_field", None, 10.0),
        f'{{{good}, "value": "7.5"}}': ("bad_type", None, 7.5),
        f'{{{good}, "value": "7,5"}}': ("bad_type", "bad_type", None),
        f'{{{good}, "value": null, "val": 3}}': ("bad_type", "bad_type", None),
        f'{{{good}, "val": 3, "is_active": 1}}': ("missing_field", "bad_type", None),
        '{"id": "a", "val": 3}': ("missing_field", "missing_field", None),
        f'{{{good}, "val": 3': ("malformed", "malformed", None),
        None: ("tombstone", "tombstone", None),
    }
    rows = [(None if v is None else v.encode(), i) for i, v in enumerate(cases)] * 2
    log = spark.createDataFrame(rows, "value binary, offset bigint").selectExpr("cast(null as binary) as key", "value", "'t' as topic", "0 as partition", "offset", "timestamp '2026-03-01' as timestamp", "0 as timestampType")
    log.write.parquet(f"{tmp_path}/raw_messages.parquet")
    repairs = messages.repair_quarantined_messages(spark, str(tmp_path))
    assert {r.offset: tuple(r)[3:] for r in repairs.collect()} == {i: c for i, c in enumerate(cases.values()) if c}
    root = repairs.inputFiles()[0].rsplit("/judged", 1)[0]
    protected = spark.read.parquet(f"{root}/protected").groupBy("offset").agg(F.count("*").alias("n"), F.max("value").alias("v")).collect()
    assert {r.offset: (r.n, r.v) for r in protected} == {i: (2, c[2] if c else 1.0) for i, c in enumerate(cases.values())}
    assert spark.read.parquet(f"{root}/quarantine").count() == 6
