"""Column-level access control from a grant table.

A grant ``(table_name, role, column_name)`` lets a role see a column. A column
that no grant of the table names is public; a column some grant names is
sensitive and visible only through a grant to one of the user's roles. Column
names compare without case, role names exactly; repeated grants and grants on
missing columns change nothing.

The projection for a user is resolved from one row for each sensitive column of the table. The rest (matrices, per-user
lists) is computed as Spark joins over the grant and membership tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def table_grants(grants: DataFrame, table_name: str) -> DataFrame:
    """Distinct (role, lower-case column) grants of one table; one without a role makes its column sensitive."""
    return (
        grants.filter(F.col("table_name") == F.lit(table_name))
        .select("role", F.lower("column_name").alias("column_key"))
        .distinct()
    )


def resolve_visible_columns(
    columns: Sequence[str], grants: DataFrame, table_name: str, roles: Iterable[str] | None
) -> list[str]:
    """The columns, in table order, visible to a holder of ``roles``."""
    held = [r for r in roles or [] if r is not None]
    of_table = table_grants(grants, table_name).filter(F.col("column_key").isin([c.lower() for c in columns]))
    granted = F.bool_or(F.coalesce(F.col("role").isin(held), F.lit(False))) if held else F.lit(False)
    sensitive = {r["column_key"]: r["granted"] for r in of_table.groupBy("column_key").agg(granted.alias("granted")).collect()}
    return [c for c in columns if sensitive.get(c.lower(), True)]


def access_control(
    df: DataFrame, grants: DataFrame, table_name: str, roles: Iterable[str] | None
) -> DataFrame:
    """Project ``df`` to the visible columns; denied columns are pruned from the scan."""
    return df.select(*resolve_visible_columns(df.columns, grants, table_name, roles))


def _column_grid(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach every table column (with its 1-based position) to each row of ``df``."""
    listed = F.array(*[F.lit(c) for c in columns])
    return df.select("*", F.posexplode(listed).alias("pos", "column_name")).select(
        *df.columns,
        "column_name",
        (F.col("pos") + 1).cast("int").alias("column_position"),
        F.lower("column_name").alias("column_key"),
    )


def role_visibility_matrix(
    columns: Sequence[str], grants: DataFrame, members: DataFrame, table_name: str
) -> DataFrame:
    """Every role (from grants or memberships) x every column, with visibility."""
    roles = (
        grants.select("role")
        .unionByName(members.select("role"))
        .filter(F.col("role").isNotNull())
        .distinct()
    )
    granted = table_grants(grants, table_name).withColumn("granted", F.lit(True))
    sensitive = granted.select("column_key").distinct().withColumn("sensitive", F.lit(True))
    grid = _column_grid(roles, columns)
    return (
        grid.join(granted, ["role", "column_key"], "left")
        .join(sensitive, "column_key", "left")
        .select(
            "role",
            "column_name",
            "column_position",
            (
                ~F.coalesce(F.col("sensitive"), F.lit(False))
                | F.coalesce(F.col("granted"), F.lit(False))
            ).alias("visible"),
        )
    )


def user_visible_columns(
    columns: Sequence[str], grants: DataFrame, members: DataFrame, table_name: str
) -> DataFrame:
    """Per user: sorted distinct roles and the columns their union of roles may see."""
    g = table_grants(grants, table_name)
    memberships = members.select("user_name", "role").distinct()
    per_user = (
        memberships.join(g, "role", "left")
        .groupBy("user_name")
        .agg(
            F.array_sort(F.collect_set("role")).alias("roles"),
            F.collect_set("column_key").alias("granted"),
        )
    )
    listed = F.array(*[F.lit(c) for c in columns])
    public = resolve_visible_columns(columns, grants, table_name, None)
    visible = F.filter(
        listed,
        lambda c: c.isin(public) | F.array_contains(F.col("granted"), F.lower(c)),
    )
    return per_user.select(
        "user_name", "roles", visible.alias("visible_columns")
    )
