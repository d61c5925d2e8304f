"""From raw documents to packed training windows.

``STAGES`` run in order; each takes ``(spark, docs, base_dir)`` and gets what the one
before it kept, written as Parquet and read again. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm import packing, quality, similar, substrings
from shroud.llm.bpe import vocabulary_path
from shroud.llm.tables import materialize, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the base rules and their language's cutoffs."""
    return quality.quality_filter(docs, table(spark, base_dir, "labels")).where("kept").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of similar ones."""
    later = similar.similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have."""
    left = substrings.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All tokens in windows that mix the sources in proportion."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("similar documents", drop_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
