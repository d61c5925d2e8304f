"""Table profiles and duplicate reports.

Profiles fold every column into one aggregation and unpivot the single wide
row. Duplicate reports group by the whole row first: exact copies collapse in
the map-side partial aggregation, so even a row repeated across a third of the
table shuffles as one partial count per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _unpivot(wide: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(k) for k in fields])
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, NULLs, exact distinct values, longest text in code points."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [
            F.count(F.lit(1)).alias(f"{f.name}__n_rows"),
            F.count_if(c.isNull()).alias(f"{f.name}__n_null"),
            F.count_distinct(c).alias(f"{f.name}__n_distinct"),
            (F.max(F.char_length(c)) if isinstance(f.dataType, StringType) else F.lit(None).cast("int"))
            .alias(f"{f.name}__max_length"),
        ]
    wide = df.agg(*aggs)
    long = _unpivot(wide, df.columns, {"n_rows": "", "n_null": "", "n_distinct": "", "max_length": ""})
    types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    return long.select(
        "column_name",
        F.element_at(types, F.col("column_name")).alias("data_type"),
        "n_rows",
        "n_null",
        "n_distinct",
        F.col("max_length").cast("int").alias("max_length"),
    )


def _sketchable(f) -> F.Column:
    """A value as a type the HLL sketch takes (int, bigint, string, binary), order-free and exact."""
    if f.dataType.simpleString() in ("int", "bigint", "string", "binary"):
        return F.col(f.name)
    return F.col(f.name).cast("string")


def approx_column_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: exact rows and NULLs, HyperLogLog estimate of distinct values.

    DataSketches HLL keeps a compact binary sketch per column (2^lg_k buckets,
    ~0.8% standard error at 14), so all columns fold into one cheap pass.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [
            F.count(F.lit(1)).alias(f"{f.name}__n_rows"),
            F.count_if(c.isNull()).alias(f"{f.name}__n_null"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f), lg_k)).cast("double").alias(f"{f.name}__distinct_est"),
        ]
    wide = df.agg(*aggs)
    return _unpivot(wide, df.columns, {"n_rows": "", "n_null": "", "distinct_est": ""})


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULL = NULL, NaN = NaN) and repeats of one table."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "n_distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).alias("n_repeats"),
    )


def key_text(parts: Sequence[Column]) -> Column:
    """Key parts as text joined by '|'."""
    return F.concat_ws("|", *[p.cast("string") for p in parts])


def duplicate_keys(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key values found in two or more rows, telling exact copies from conflicts."""
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    keyed = df.filter(present)
    copies = keyed.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = copies.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    return per_key.filter(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        key_text([F.col(k) for k in key]).alias("key_text"),
        "n_rows",
        "n_distinct_rows",
        (F.col("n_distinct_rows") > 1).alias("conflicting"),
    )
