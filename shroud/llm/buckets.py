"""Moving many small records to their buckets as few compressed rows.

A task collects records as NumPy columns and sends each bucket its share as one
binary row. Spark shuffles and groups the rows by bucket as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shroud.llm.tables import ship_package

PACKED = "bucket int, packed binary"


def take_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of some ranges, one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def scatter(buckets: np.ndarray, columns: list[np.ndarray], text: np.ndarray | None = None, spans: tuple | None = None) -> pa.RecordBatch:
    """One packed row for each bucket that has records.

    ``spans`` gives starts and sizes of the records' bytes in ``text``.
    """
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    cuts = np.flatnonzero(np.diff(ordered, prepend=-1))
    press = zstandard.ZstdCompressor(level=3)
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(order)][: len(cuts)], strict=True):
        some = order[a:b]
        parts = [c[some] for c in columns]
        if spans is not None:
            parts += [spans[1][some].astype(np.int32), take_spans(text, spans[0][some], spans[1][some])]
        head = np.array([len(some), *(p.itemsize for p in parts)], np.int64)
        rows.append(press.compress(head.tobytes() + b"".join(p.tobytes() for p in parts)))
    return pa.RecordBatch.from_arrays([pa.array(ordered[cuts], pa.int32()), pa.array(rows, pa.binary())], ["bucket", "packed"])


def gather(packed: pa.ChunkedArray, types: list[type], with_text: bool = False) -> tuple[list[np.ndarray], pa.Array | None]:
    """The columns of all rows of a bucket, and the records' bytes as an array of their own."""
    unpress = zstandard.ZstdDecompressor()
    parts: list[list[np.ndarray]] = [[] for _ in types]
    sizes, texts = [], []
    for row in packed:
        content = unpress.decompress(row.as_buffer())
        n, at = int(np.frombuffer(content, np.int64, 1)[0]), 8 * (1 + len(types) + 2 * with_text)
        for part, kind in zip(parts, types, strict=True):
            part.append(np.frombuffer(content, kind, n, at))
            at += part[-1].nbytes
        if with_text:
            sizes.append(np.frombuffer(content, np.int32, n, at))
            texts.append(content[at + 4 * n :])
    columns = [np.concatenate(p) for p in parts]
    if not with_text:
        return columns, None
    offsets = np.zeros(len(columns[0]) + 1, np.int64)
    np.cumsum(np.concatenate(sizes), out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]
    return columns, pa.Array.from_buffers(pa.large_binary(), len(columns[0]), buffers)


def by_bucket(
    df: DataFrame,
    send: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    receive: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``send`` over the rows of ``df`` and ``receive`` over each bucket's packed rows."""
    ship_package(df.sparkSession)
    return df.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(receive, schema)
