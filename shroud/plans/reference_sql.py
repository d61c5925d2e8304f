"""DuckDB SQL stating the expected result of jobs whose output SQL can express exactly.

Each ``sql/<job>.sql`` file runs over the input tables registered as views
under their own names; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("shroud.plans").joinpath("sql")
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
