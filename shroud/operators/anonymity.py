"""Releasing rows only where enough persons share the same outward signs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions.text import normalize_category

SMALLEST_GROUP = 5


def k_anonymous_salaries(profiles: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Every profile's ``country, birth_period, salary`` and whether it is ``released``.

    Birth dates are given by year; where fewer than ``k`` profiles share country and year, those left over are
    grouped by decade, and then without a date (``*``). What still has fewer than ``k`` is not released. The levels are
    worked out on counts by country and year, which profiles then join, so no group has to fit in one task.
    """
    rows = profiles.select(normalize_category(F.col("country")).alias("country"), F.year("birth_date").alias("year"), "salary")
    decade = F.concat((F.floor(F.col("year") / 10) * 10).cast("string"), F.lit("s"))
    groups = rows.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n")).withColumn("decade", decade)
    left_1 = F.when(F.col("n") < k, F.col("n")).otherwise(0)
    groups = groups.withColumn("n_decade", F.sum(left_1).over(Window.partitionBy("country", "decade")))
    by_year, by_decade = F.col("n") >= k, F.col("n_decade") >= k
    left_2 = F.when(~by_year & ~by_decade, F.col("n")).otherwise(0)
    groups = groups.withColumn("n_country", F.sum(left_2).over(Window.partitionBy("country")))
    period = F.when(by_year, F.col("year").cast("string")).when(by_decade, F.col("decade")).otherwise("*")
    periods = groups.select(
        F.col("country").alias("__country"), F.col("year").alias("__year"), period.alias("birth_period"),
        (by_year | by_decade | (F.col("n_country") >= k)).alias("released"),
    )
    same = F.col("country").eqNullSafe(F.col("__country")) & F.col("year").eqNullSafe(F.col("__year"))
    return rows.join(periods, same).select("country", "birth_period", "salary", "released")


def exposure_by_columns(rows: DataFrame, columns: list[str], k: int = SMALLEST_GROUP) -> DataFrame:
    """For every set of ``columns``: groups of equal rows, rows alone in theirs, and rows in groups of fewer than ``k``.

    Rows are first counted by all columns together, so the sets are worked out on what is distinct. NULLs equal each other.
    """
    sets = [[c for i, c in enumerate(columns) if n >> i & 1] for n in range(1, 1 << len(columns))]
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    # Columns outside a set become NULL, and the set's number keeps its groups apart.
    views = [
        F.struct(F.lit(i).alias("set"), *((F.col(c) if c in s else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in columns))
        for i, s in enumerate(sets)
    ]
    groups = distinct.select(F.explode(F.array(*views)).alias("v"), "n").groupBy("v").agg(F.sum("n").alias("n"))
    found = groups.groupBy(F.col("v.set").alias("set")).agg(
        F.count(F.lit(1)).alias("n_groups"), F.count_if(F.col("n") == 1).alias("n_alone"), F.sum(F.when(F.col("n") < k, F.col("n")).otherwise(0)).alias("n_exposed")
    )
    names = rows.sparkSession.createDataFrame([(i, ",".join(s)) for i, s in enumerate(sets)], "set int, column_set string")
    return names.join(found, "set", "left").select("column_set", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_groups", "n_alone", "n_exposed")))
