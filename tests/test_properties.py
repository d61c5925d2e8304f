from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shroud.functions import hashing as H
from shroud.operators import merge as MG
from shroud.plans import landing

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
# Text without surrogates (not valid UTF-8 on their own).
TEXT = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=30)


@FAST
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_mask_keeps_code_points_and_token_is_the_plain_digest(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", H.mask_text(F.col("v")).alias("m"), H.short_token(F.col("v")).alias("t")).collect()
    for row in got:
        assert row["m"] == ("X" * len(row["v"]) if row["v"] else None)
        assert row["t"] == hashlib.sha256(row["v"].encode("utf-8")).hexdigest()[:16]


@FAST
@given(
    st.dictionaries(st.integers(0, 50), st.text(max_size=5), max_size=15),
    st.dictionaries(st.integers(0, 50), st.text(max_size=5), max_size=15),
)
def test_repeating_an_upsert_with_unique_keys_changes_nothing(spark, target, source):
    schema = "k int, v string"
    t = spark.createDataFrame(sorted(target.items()), schema)
    s = spark.createDataFrame(sorted(source.items()), schema)
    once = MG.upsert(t, s, ["k"])
    twice = MG.upsert(once, s, ["k"])
    expected = dict(target)
    expected.update(source)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(expected.items())


def test_category_filter_reads_one_partition(spark, tiny_dir):
    back = landing.write_partitioned_parquet(spark, tiny_dir).filter(F.col("category") == "A")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category" in plan and "(category" in plan
    assert back.count() == landing.read_csv_records(spark, tiny_dir).filter(F.col("category") == "A").count()
