"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import shroud
from shroud.session import new_work_dir


@lru_cache(maxsize=8)
def _ship(application: str) -> None:
    package = os.path.dirname(os.path.abspath(shroud.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shroud-"), "shroud")
    built = shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package))
    SparkSession.active().sparkContext.addPyFile(built)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    _ship(spark.sparkContext.applicationId)


def arrow_function(function: Callable, result: str) -> Callable[..., Column]:
    """A function over Arrow arrays as a column function; executors get the package it lives in."""
    ship_package(SparkSession.active())
    return F.arrow_udf(function, result)


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a frame as Parquet into the session's shared folder and read it back.

    Later steps then read the written rows instead of computing them again, and
    losing an executor does not lose them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Add result columns; a result replaces input columns of its name in any case."""
    names = {n.lower() for n in results}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in names]
    return df.select(*kept, *(c.alias(n) for n, c in results.items()))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
