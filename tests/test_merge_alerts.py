from __future__ import annotations

import math

import pytest
from shroud.operators import layers as L
from shroud.operators import merge as MG

KV = "k int, v string"


def rows(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=lambda t: (t[0] is None, t[0], t[1] or ""))


@pytest.mark.parametrize(
    "target,source,expected",
    [
        ([(1, "a"), (2, "b")], [(2, "B"), (3, "C")], [(1, "a"), (2, "B"), (3, "C")]),
        ([(1, "a")], [(1, None)], [(1, None)]),
        ([(None, "a")], [(None, "b")], [(None, "a"), (None, "b")]),
        ([(1, "a"), (1, "b")], [(1, "c")], [(1, "c"), (1, "c")]),
        ([(1, "a")], [(2, "b"), (2, "c")], [(1, "a"), (2, "b"), (2, "c")]),
    ],
)
def test_upsert_merge_rules(spark, target, source, expected):
    out = MG.upsert(spark.createDataFrame(target, KV), spark.createDataFrame(source, KV), ["k"])
    assert rows(out) == sorted(expected, key=lambda t: (t[0] is None, t[0], t[1] or ""))


def test_upsert_rejects_two_matches(spark):
    with pytest.raises(ValueError):
        MG.upsert(spark.createDataFrame([(1, "a")], KV), spark.createDataFrame([(1, "b"), (1, "c")], KV), ["k"]).collect()


CHANGES = "change_id bigint, batch_id bigint, changed_at timestamp, k int, v string"


def changes(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    later = dt.datetime(2026, 3, 2)
    return spark.createDataFrame(
        [
            (1, 1, later, 1, "one-late-in-batch-1"),
            (2, 2, t, 1, "one-older-but-batch-2"),
            (2, 2, t, 1, "one-older-but-batch-2"),  # redelivered copy
            (3, 1, t, 2, "two"),
            (4, 2, t, None, "no key"),
            (5, 2, t, 3, "three-a"),
            (6, 2, t, 3, "three-b"),  # same changed_at, larger change_id wins
        ],
        CHANGES,
    )


def test_batches_apply_in_order_and_resume(spark, scratch):
    base = spark.createDataFrame([(1, "base"), (9, "kept")], KV)
    table = MG.VersionedTable(spark, f"{scratch}/t")
    MG.apply_batches(spark, base, changes(spark), "k", ["k", "v"], table, stop_after=1)
    assert table.last_version() == 1
    final = MG.apply_batches(spark, base, changes(spark), "k", ["k", "v"], table)
    assert rows(final) == [(1, "one-older-but-batch-2"), (2, "two"), (3, "three-b"), (9, "kept"), (None, "no key")]
    again = MG.apply_batches(spark, base, changes(spark), "k", ["k", "v"], table)
    assert rows(again) == rows(final)


def test_newest_change_wins_whatever_the_cut(spark):
    base = spark.createDataFrame([(1, "base", None, None, None)], "k int, v string, batch_id bigint, changed_at timestamp, change_id bigint")
    c = changes(spark).select("k", "v", "batch_id", "changed_at", "change_id")
    order = ["batch_id", "changed_at", "change_id"]
    whole = L.merge_changes(base, c, "k", order, "change_id")
    first = L.merge_changes(base, c.filter("batch_id = 2"), "k", order, "change_id")
    then = L.merge_changes(first, c.filter("batch_id = 1"), "k", order, "change_id")
    replay = L.merge_changes(then, c, "k", order, "change_id")
    assert rows(whole) == rows(then) == rows(replay)
    assert dict((r["k"], r["v"]) for r in whole.collect() if r["k"] is not None)[1] == "one-older-but-batch-2"
