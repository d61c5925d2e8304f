"""How far a distribution has moved from one day to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shroud.functions.parsing import utc_date
from shroud.functions.text import normalize_category
from shroud.operators.messages import keep_after_dedup

#: Size of a sketch. Its ranks are off by about 0.001 at most; groups up to this size are exact.
SKETCH_SIZE = 4000
#: Equal parts of a distribution, each of which its middle value stands for.
PARTS = 1000


def part_values(sketch: Column) -> Column:
    """The middle values of a distribution's ``PARTS`` equal parts."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit([(i + 0.5) / PARTS for i in range(PARTS)]))


def largest_gap(a: Column, b: Column) -> Column:
    """The Kolmogorov-Smirnov distance of two lists of part values.

    One walk over the values of both in order keeps the difference of the parts passed, and the largest
    difference found between two different values.
    """
    signed = lambda values, sign: F.transform(values, lambda v: F.struct(v.alias("v"), F.lit(sign).alias("sign")))
    start = F.struct(F.lit(None).cast("double").alias("at"), F.lit(0).alias("gap"), F.lit(0).alias("most"))
    largest = lambda s: F.greatest(s["most"], F.abs(s["gap"]))
    step = lambda s, x: F.struct(
        x["v"].alias("at"), (s["gap"] + x["sign"]).alias("gap"), F.when(x["v"] == s["at"], s["most"]).otherwise(largest(s)).alias("most")
    )
    return F.aggregate(F.array_sort(F.concat(signed(a, 1), signed(b, -1))), start, step, lambda s: largest(s) / F.lit(float(PARTS)))


def value_drift(parsed: DataFrame) -> DataFrame:
    """Per day and category: values, and their distance from the same category's values on the day before.

    Values are gathered in sketches before they are shuffled, so a group of any size takes a few kilobytes.
    """
    rows = keep_after_dedup(parsed, F.coalesce(F.col("parse_ok") & F.col("value").isNotNull(), F.lit(False)))
    groups = rows.groupBy(utc_date(F.col("broker_time")).alias("day"), normalize_category(F.col("category")).alias("category")).agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    groups = groups.select("day", "category", "n_values", part_values(F.col("sketch")).alias("parts"))
    before = groups.select(
        F.date_add("day", 1).alias("__day"), F.col("category").alias("__category"), F.col("parts").alias("__parts")
    )
    same = (F.col("day") == F.col("__day")) & F.col("category").eqNullSafe(F.col("__category"))
    gap = F.when(F.col("__parts").isNotNull(), largest_gap(F.col("parts"), F.col("__parts")))
    return groups.join(before, same, "left").select("day", "category", "n_values", gap.alias("drift"))
