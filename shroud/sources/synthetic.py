"""Distributed generation of demo records.

Rows come from ``spark.range`` and every column is derived from a hash of
(seed, column, row id), so the result is the same whatever the number of
partitions and no row passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.parsing import xxhash_fraction

# Characters of generated record ids, and the category labels.
ID_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
CATEGORIES = ["A", "B", "C", "D"]
ID_LENGTH = 10


def generate_records(
    spark: SparkSession,
    num_records: int = 1000,
    seed: int = 0,
    num_partitions: int | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """``num_records`` rows of id, timestamp (ISO text), value in [0, 100), category, is_active."""
    rows = spark.range(0, num_records, 1, num_partitions)
    row = F.col("id")
    alphabet = F.array(*[F.lit(c) for c in ID_ALPHABET])
    labels = F.array(*[F.lit(c) for c in CATEGORIES])

    def pick(values, size: int, *salt) -> F.Column:
        idx = F.floor(xxhash_fraction(F.lit(seed), *[F.lit(s) for s in salt], row) * size) + 1
        return F.element_at(values, idx.cast("int"))

    stamp = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return rows.select(
        F.concat(*[pick(alphabet, len(ID_ALPHABET), "id", i) for i in range(ID_LENGTH)]).alias("id"),
        F.lit(stamp.isoformat(timespec="microseconds")).alias("timestamp"),
        (xxhash_fraction(F.lit(seed), F.lit("value"), row) * F.lit(100.0)).alias("value"),
        pick(labels, len(CATEGORIES), "category").alias("category"),
        (xxhash_fraction(F.lit(seed), F.lit("is_active"), row) < F.lit(0.5)).alias("is_active"),
    )
