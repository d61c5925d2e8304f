"""Packing tokenized documents into fixed windows of a chosen mixture.

Every source is a queue of segments, served by deficit round-robin: each round
adds a source's quantum to its deficit counter, and the source sends segments
while the counter covers them. A round's quanta add up to one window, so that
every window gets its target token proportions up to a segment a source; what a
source is short of in one window, it carries into the next ones.

A queue's k-th segment leaves in the first round whose quanta, summed up, reach
the segment's end in the queue. This needs only running token counts, so the
rounds of all queues are computed side by side, and deficits carry across
partitions just as across windows. Windows are then cut from the stream of
segments in sending order, without padding except in the last one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.bpe import PRE_TOKENS, Encoder, read_vocabulary, vocabulary, vocabulary_path
from shroud.llm.tables import materialize, ship_package, table

WINDOW = 1024
SEGMENT = 256
END_OF_DOCUMENT = 0
#: Blocks of rounds whose token counts are summed up in one place.
MAX_BLOCKS = 20_000
#: Pieces of text whose ids a worker remembers during a task.
REMEMBERED = 200_000


@lru_cache(maxsize=4)
def fast_encoder(content: str) -> Encoder:
    """An encoder with the ids of ``shroud.llm.bpe`` that leaves the merging to a library."""
    v = vocabulary(content)
    if any(a > b for a, b in zip(v.merged_of_rank[1:], v.merged_of_rank[2:])):
        raise ValueError("the vocabulary's ids must be in merge order")
    library = tiktoken.Encoding("bpe", pat_str=PRE_TOKENS.pattern, mergeable_ranks=v.ids, special_tokens={})
    return Encoder(library.encode_ordinary, v.special, whole_chunks=True, remembered=REMEMBERED)


def tokenize(docs: DataFrame, vocabulary_file: str, key: str, source: str, text: str) -> DataFrame:
    """Packed ids of each document with its place in the queue of its source.

    ``part`` and ``row`` name the document, ``source_start`` counts the tokens that
    its source has earlier in the part. A null source counts as an empty name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = fast_encoder(content.value), TaskContext.get().partitionId()
        sent: Counter[str] = Counter()
        row = 0
        for batch in batches:
            ids, starts, lengths = [], [], []
            for name, words in zip(batch["source"].to_pylist(), batch["text"], strict=True):
                ids.append(encoder.encode(words.as_py()) + end)
                starts.append(sent[name])
                lengths.append(len(ids[-1]) // 4)
                sent[name] += lengths[-1]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    batch["source"],
                    pa.array([part] * n, pa.int32()),
                    pa.array(range(row, row + n), pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["key", "source", "part", "row", "source_start", "n_tokens", "ids"],
            )
            row += n
        encoder.forget()  # the worker lives on, and may serve other jobs

    slim = docs.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        F.coalesce(F.col(f"`{source}`").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    schema = "key long, source string, part int, row long, source_start long, n_tokens long, ids binary"
    return slim.mapInArrow(run, schema)


def schedule(tokens: DataFrame, shares: dict[str, float] | None = None) -> DataFrame:
    """Where each piece of a document goes: ``part, row, start, length, sequence_id, offset``."""
    by_source = Window.partitionBy("source")
    queues = (
        tokens.groupBy("source", "part")
        .agg(F.sum("n_tokens").alias("n"))
        .withColumn("base", F.sum("n").over(by_source.orderBy("part")) - F.col("n"))
        .withColumn("queue_tokens", F.sum("n").over(by_source))
    )
    total = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("total"))
    if shares:
        whole = sum(shares.values())
        listed = F.create_map(*(F.lit(x) for s, p in shares.items() for x in (s, WINDOW * p / whole)))
        # A source without a share follows at the pace of the smallest one.
        quantum = F.coalesce(listed[F.col("source")], F.lit(WINDOW * min(shares.values()) / whole))
    else:
        quantum = WINDOW * F.col("queue_tokens") / F.col("total")
    # One row with the total joins every queue.
    queues = queues.join(F.broadcast(total)).select("source", "part", "base", "total", quantum.alias("quantum"))

    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(SEGMENT).cast("long")))
    segments = (
        tokens.select("source", "part", "row", "source_start", "n_tokens")
        .join(queues, ["source", "part"])
        .select("*", first.alias("start"))
        .withColumn("length", F.least(F.lit(SEGMENT), F.col("n_tokens") - F.col("start")))
        .withColumn("queue_end", F.expr("base + source_start + start + length"))
        .withColumn("round", F.ceil(F.col("queue_end") / F.col("quantum")))
        .withColumn("block", F.expr(f"round div greatest({WINDOW}, total div {WINDOW * MAX_BLOCKS})"))
        .select("source", "part", "row", "start", "length", "queue_end", "round", "block")
    )
    blocks = segments.groupBy("block").agg(F.sum("length").alias("n"))
    blocks = blocks.select("block", (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("before"))
    sending = Window.partitionBy("block").orderBy("round", "source", "queue_end")
    placed = (
        segments.withColumn("within", F.sum("length").over(sending) - F.col("length"))
        .join(blocks, "block")
        .withColumn("at", F.col("before") + F.col("within"))
    )
    # A segment is shorter than a window, so it lies in one or two of them.
    pieces = placed.select(
        "part",
        "row",
        "start",
        "length",
        "at",
        F.explode(F.expr(f"sequence(at div {WINDOW}, (at + length - 1) div {WINDOW})")).alias("sequence_id"),
    ).select(
        "part",
        "row",
        "sequence_id",
        F.expr(f"greatest(at, sequence_id * {WINDOW})").alias("from"),
        F.expr(f"least(at + length, (sequence_id + 1) * {WINDOW})").alias("to"),
        (F.col("at") - F.col("start")).alias("shift"),
    )
    # Segments of a document that follow one another in a window become one piece.
    joined = pieces.repartition("part", "row").groupBy("part", "row", "sequence_id", "shift")
    return joined.agg(F.min("from").alias("from"), F.max("to").alias("to")).select(
        "part",
        "row",
        (F.col("from") - F.col("shift")).alias("start"),
        (F.col("to") - F.col("from")).alias("length"),
        "sequence_id",
        (F.col("from") - F.col("sequence_id") * WINDOW).alias("offset"),
    )


def pack(
    docs: DataFrame,
    vocabulary_file: str,
    shares: dict[str, float] | None = None,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into windows of 1024 tokens.

    ``shares`` gives target proportions by source; without it they are the sources'
    own, so that all queues end together. Each row is a piece of a document:
    its ``key``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that window and ``ids`` (packed little-endian
    32-bit). A document ends with id 0, so an empty or null text has one token.
    """
    tokens = materialize(tokenize(docs, vocabulary_file, key, source, text), "tokens", compression="zstd")
    plan = schedule(tokens, shares)
    cut = F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))")
    return tokens.select("part", "row", "key", "n_tokens", "ids").join(plan, ["part", "row"]).select(
        F.col("key").alias(key),
        "start",
        "length",
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        cut.alias("ids"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with the checksum of its ids."""
    pieces = pack(table(spark, base_dir, "documents"), vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
