from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from shroud.functions import hashing as H
from shroud.operators import access as A


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_salted_digest_matches_known_values(spark):
    df = one_column(spark, ["id1", None, ""])
    plain = [r[0] for r in df.select(H.salted_sha256(F.col("v"))).collect()]
    salted = [r[0] for r in df.select(H.salted_sha256(F.col("v"), "pepper")).collect()]
    assert plain[0] == "f3436f50b2f7f1613ad142dbce1d24801d9daaabc45ecb2db909251a214c9840"
    assert plain[1] is None and salted[1] is None
    assert plain[2] == hashlib.sha256(b"").hexdigest()
    assert salted[0] == hashlib.sha256(b"pepperid1").hexdigest()


def test_integer_digest_uses_plain_decimal(spark):
    df = spark.createDataFrame([(-42,), (7,)], "v bigint")
    got = [r[0] for r in df.select(H.salted_sha256(F.col("v"), "s")).collect()]
    assert got == [hashlib.sha256(b"s-42").hexdigest(), hashlib.sha256(b"s7").hexdigest()]


def test_strict_pseudonym_nulls_malformed(spark):
    df = one_column(spark, ["plain", "a@b@c", "ann@ex.org"], "email")
    got = [r[0] for r in df.select(H.pseudonymize_email(F.col("email"), malformed_to_null=True)).collect()]
    assert got == [None, None, "49915e0d@ex.org"]


def test_privacy_plan_has_no_python(spark, tiny_dir):
    from shroud.plans import profiles

    plan = profiles.protect_profiles(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def grants(spark, rows):
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


def test_access_control_roles(spark):
    df = spark.createDataFrame([(1, 10.0, "x")], "id int, salary double, ssn string")
    g = grants(spark, [("t", "hr", "salary"), ("t", "hr", "SSN"), ("t", "finance", "salary"),
                       ("t", "finance", "salary"), ("t", "finance", "bonus"), ("other", "x", "id")])
    assert A.access_control(df, g, "t", ["hr"]).columns == ["id", "salary", "ssn"]
    assert A.access_control(df, g, "t", ["finance"]).columns == ["id", "salary"]
    assert A.access_control(df, g, "t", ["nobody"]).columns == ["id"]
    assert A.access_control(df, g, "t", None).columns == ["id"]


def test_denied_columns_are_not_read(spark, scratch):
    path = f"{scratch}/people"
    spark.createDataFrame([(1, 10.0, "x")], "id int, salary double, ssn string").write.parquet(path)
    g = grants(spark, [("t", "hr", "ssn")])
    projected = A.access_control(spark.read.parquet(path), g, "t", ["finance"])
    plan = projected._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read_schema and "ssn" not in read_schema[0].split("ReadSchema")[1]


def test_visibility_matrix_and_users(spark):
    g = grants(spark, [("profiles", "hr", "ssn"), ("profiles", "HR", "salary")])
    members = spark.createDataFrame(
        [("u1", "hr"), ("u1", "hr"), ("u2", None), ("u3", "HR"), ("u3", "ghost")], "user_name string, role string"
    )
    cols = ["id", "salary", "ssn"]
    matrix = {(r["role"], r["column_name"]): r["visible"] for r in A.role_visibility_matrix(cols, g, members, "profiles").collect()}
    assert matrix[("hr", "ssn")] and not matrix[("hr", "salary")] and matrix[("HR", "salary")]
    assert matrix[("ghost", "id")] and not matrix[("ghost", "ssn")]
    users = {r["user_name"]: (r["roles"], r["visible_columns"]) for r in A.user_visible_columns(cols, g, members, "profiles").collect()}
    assert users["u1"] == (["hr"], ["id", "ssn"])
    assert users["u2"] == ([], ["id"])
    assert users["u3"] == (["HR", "ghost"], ["id", "salary"])
