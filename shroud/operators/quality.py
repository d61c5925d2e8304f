"""Data-quality rules evaluated as Spark aggregations.

A rule suite is a small configuration table (``rule_id, table_name,
column_name, kind, min_value, max_value, allowed, pattern, mostly``). For each
table every value and table rule is folded into ONE ``agg`` pass; all
uniqueness rules of a table share one extra shuffle (values of every unique
rule exploded into (rule, value) pairs and counted together).

Value rules skip NULLs except ``not_null``. ``pass_fraction = 1 - failed /
evaluated`` and a rule passes when it reaches ``mostly`` (or nothing was
evaluated). Table rules (``row_count_between``, ``mean_between``) report an
``observed`` number and pass inside their bounds; NULL bounds are open. A rule
on a missing column fails with NULL measures. Casts are ``try_cast``, so dirty
input is reported rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

VALUE_KINDS = ("not_null", "unique", "in_range", "in_set", "matches", "length_between")
TABLE_KINDS = ("row_count_between", "mean_between")
ROW_KINDS = VALUE_KINDS
# Upper bound on rules a suite may hold (the suite is configuration, read once).
MAX_RULES = 10_000

MEASURES_SCHEMA = "rule_id INT, evaluated BIGINT, failed BIGINT, observed DOUBLE"


def value_text(df: DataFrame, column: str) -> Column:
    """A column's text form; bytes are read as UTF-8."""
    col = F.col(column)
    if isinstance(df.schema[column].dataType, BinaryType):
        return F.make_valid_utf8(col.cast("string"))
    return col.cast("string")


def _outside(x: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (x < F.lit(float(lo)))
    if hi is not None:
        cond = cond | (x > F.lit(float(hi)))
    return cond


def failure_condition(df: DataFrame, rule) -> Column:
    """The row-level failing condition of a value rule (not for ``unique``)."""
    c = rule["column_name"]
    col = F.col(c)
    kind = rule["kind"]
    if kind == "not_null":
        return col.isNull()
    text = value_text(df, c)
    if kind == "in_range":
        return col.isNotNull() & F.coalesce(_outside(col.try_cast("double"), rule["min_value"], rule["max_value"]), F.lit(True))
    if kind == "in_set":
        return col.isNotNull() & ~text.isin(list(rule["allowed"] or []))
    if kind == "matches":
        return col.isNotNull() & ~text.rlike(rule["pattern"])
    if kind == "length_between":
        return col.isNotNull() & _outside(F.char_length(text), rule["min_value"], rule["max_value"])
    raise ValueError(f"no row condition for rule kind {kind!r}")


def _measure_structs(df: DataFrame, rules: list) -> tuple[list[Column], list[Column]]:
    aggs, structs = [], []
    for r in rules:
        rid, kind = r["rule_id"], r["kind"]
        p = f"r{rid}_"
        if kind in TABLE_KINDS:
            if kind == "row_count_between":
                aggs.append(F.count(F.lit(1)).cast("double").alias(p + "obs"))
            else:
                aggs.append(F.avg(F.col(r["column_name"]).try_cast("double")).alias(p + "obs"))
            structs.append(F.struct(F.lit(rid).alias("rule_id"), F.lit(None).cast("bigint").alias("evaluated"),
                                    F.lit(None).cast("bigint").alias("failed"), F.col(p + "obs").alias("observed")))
            continue
        col = F.col(r["column_name"])
        evaluated = F.count(F.lit(1)) if kind == "not_null" else F.count(col)
        aggs.append(evaluated.alias(p + "eval"))
        if kind != "unique":
            aggs.append(F.count_if(failure_condition(df, r)).alias(p + "fail"))
            failed = F.col(p + "fail")
        else:
            failed = F.lit(None).cast("bigint")
        structs.append(F.struct(F.lit(rid).alias("rule_id"), F.col(p + "eval").alias("evaluated"),
                                failed.alias("failed"), F.lit(None).cast("double").alias("observed")))
    return aggs, structs


def _unique_failures(df: DataFrame, rules: list) -> DataFrame | None:
    """Rows whose value occurs more than once, per unique rule, in one shuffle."""
    uniq = [r for r in rules if r["kind"] == "unique"]
    if not uniq:
        return None
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(r["rule_id"]).alias("rule_id"),
                                     value_text(df, r["column_name"]).alias("v")) for r in uniq])).alias("p")
    ).select("p.*").filter(F.col("v").isNotNull())
    counts = pairs.groupBy("rule_id", "v").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("rule_id").agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("dup_rows"))


def table_measures(df: DataFrame, rules: list) -> DataFrame:
    """Measures of every rule of one table: one aggregation pass (+ one for uniqueness)."""
    aggs, structs = _measure_structs(df, rules)
    wide = df.agg(*aggs)
    measures = wide.select(F.inline(F.array(*structs)))
    dups = _unique_failures(df, rules)
    if dups is not None:
        uniq_ids = [r["rule_id"] for r in rules if r["kind"] == "unique"]
        measures = measures.join(dups, "rule_id", "left").select(
            "rule_id",
            "evaluated",
            F.when(F.col("rule_id").isin(uniq_ids), F.coalesce("dup_rows", F.lit(0)))
            .otherwise(F.col("failed")).cast("bigint").alias("failed"),
            "observed",
        )
    return measures


def collect_rules(rules_df: DataFrame) -> list:
    rules = rules_df.limit(MAX_RULES + 1).collect()
    if len(rules) > MAX_RULES:
        raise ValueError(f"a rule suite may hold at most {MAX_RULES} rules")
    return rules


def _applicable(rule, tables: Mapping[str, DataFrame]) -> bool:
    df = tables.get(rule["table_name"])
    if df is None or rule["kind"] not in VALUE_KINDS + TABLE_KINDS:
        return False
    if rule["kind"] == "row_count_between":
        return True
    return rule["column_name"] is not None and rule["column_name"] in df.columns


def evaluate_suite(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One result row per rule: evaluated, failed, pass_fraction, observed, success."""
    spark = rules_df.sparkSession
    rules = collect_rules(rules_df)
    runnable = [r for r in rules if _applicable(r, tables)]
    parts = []
    for name in sorted({r["table_name"] for r in runnable}):
        parts.append(table_measures(tables[name], [r for r in runnable if r["table_name"] == name]))
    measures = spark.createDataFrame([], MEASURES_SCHEMA)
    for p in parts:
        measures = measures.unionByName(p)
    runnable_ids = [r["rule_id"] for r in runnable]

    evaluated, failed = F.col("evaluated"), F.col("failed")
    pass_fraction = F.when(evaluated > 0, F.lit(1.0) - failed / evaluated)
    observed = F.col("observed")
    lo, hi = F.col("min_value"), F.col("max_value")
    inside = (lo.isNull() | (observed >= lo)) & (hi.isNull() | (observed <= hi))
    success = (
        F.when(~F.col("rule_id").isin(runnable_ids), F.lit(False))
        .when(F.col("kind").isin(list(TABLE_KINDS)), F.coalesce(observed.isNotNull() & inside, F.lit(False)))
        .when(evaluated == 0, F.lit(True))
        .otherwise(F.coalesce(pass_fraction >= F.col("mostly"), F.lit(False)))
    )
    return rules_df.join(measures, "rule_id", "left").select(
        F.col("rule_id").cast("int").alias("rule_id"),
        "table_name",
        "column_name",
        "kind",
        evaluated.cast("bigint").alias("evaluated"),
        failed.cast("bigint").alias("failed"),
        pass_fraction.alias("pass_fraction"),
        observed.alias("observed"),
        success.alias("success"),
    )


def suite_summary(report: DataFrame) -> DataFrame:
    """Per table and for the whole suite ('*'): rules, passed, success percentage."""
    return (
        report.rollup("table_name")
        .agg(F.count(F.lit(1)).alias("n_rules"), F.count_if(F.col("success")).alias("n_passed"))
        .select(
            F.coalesce(F.col("table_name"), F.lit("*")).alias("table_name"),
            "n_rules",
            "n_passed",
            (F.lit(100.0) * F.col("n_passed") / F.col("n_rules")).alias("success_percent"),
        )
    )


def violations(
    rules_df: DataFrame, tables: Mapping[str, DataFrame], row_refs: Mapping[str, Column]
) -> DataFrame:
    """Every (failing row, row-level rule) with a row reference and the offending text.

    One scan of a table finds what breaks any of its rules on single rows, and one
    shuffle of values finds the repeated ones of all its uniqueness rules.
    """
    spark = rules_df.sparkSession
    out = spark.createDataFrame([], "rule_id INT, table_name STRING, row_ref STRING, bad_value STRING")
    broken: dict[str, list[Column]] = {}
    unique: dict[str, list[Column]] = {}
    for r in collect_rules(rules_df):
        if r["kind"] not in ROW_KINDS or not _applicable(r, tables):
            continue
        df, name = tables[r["table_name"]], r["table_name"]
        text = value_text(df, r["column_name"])
        rule_id = F.lit(r["rule_id"]).cast("int").alias("rule_id")
        if r["kind"] != "unique":
            bad = F.lit(None).cast("string") if r["kind"] == "not_null" else text
            broken.setdefault(name, []).append(F.when(failure_condition(df, r), F.struct(rule_id, bad.alias("bad_value"))))
            continue
        unique.setdefault(name, []).append(F.when(text.isNotNull(), F.struct(rule_id, text.alias("bad_value"))))
    for name, rules in unique.items():
        values = tables[name].select(row_refs[name].alias("row_ref"), F.explode(F.array_compact(F.array(*rules))).alias("b"))
        values = values.select("b.rule_id", F.lit(name).alias("table_name"), "row_ref", "b.bad_value")
        repeated = values.groupBy("rule_id", "bad_value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).drop("n")
        out = out.unionByName(values.join(repeated, ["rule_id", "bad_value"], "left_semi"))
    for name, rules in broken.items():
        found = tables[name].select(row_refs[name].alias("row_ref"), F.explode(F.array_compact(F.array(*rules))).alias("b"))
        out = out.unionByName(found.select("b.rule_id", F.lit(name).alias("table_name"), "row_ref", "b.bad_value"))
    return out
