"""Removal of passages that earlier documents already have.

A window is a run of ``WINDOW`` words. Every window has a minimiser, its short
word sequence of lowest hash, and neighbouring windows mostly share it. A run of
such windows (a super-k-mer) travels as one packed string to the minimiser's bucket.
Equal windows meet there, and sorting them shows the earliest document of each.

Copies are settled early: of equal windows in one slice of a task only those of
its earliest document travel. A minimiser with more than one window in
``HOT_SHARE`` would still crowd its bucket with different windows around it, so
these travel one by one to buckets of their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.buckets import PACKED, by_bucket, gather, scatter
from shroud.llm.tables import arrow_function, materialize, ship_package, table, with_results
from shroud.llm.words import SENT_SLICE_BYTES, Words, repeats, sums, window_hashes, words

WINDOW = 13
MINIMISER = 4
HOT_SHARE = 2_000
#: Windows that a bucket is meant for.
BUCKET_WINDOWS = 1_000_000
_TYPES = [np.int64, np.int32, np.int32, np.int32]


def minimisers(w: Words, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The lowest hash among the short word sequences of each window."""
    short = window_hashes(hashes, np.arange(max(0, len(hashes) - MINIMISER + 1)), MINIMISER)
    lowest = short[at]
    for i in range(1, WINDOW - MINIMISER + 1):
        np.minimum(lowest, short[at + i], out=lowest)
    return lowest


def later_copies(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also occur in a document with a smaller id."""
    out = np.zeros(len(keys), bool)
    some = np.flatnonzero(repeats(keys))
    order = some[np.lexsort((ids[some], keys[some]))]
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    earliest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    out[order] = ids[order] > earliest
    return out


def _runs(together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of runs; ``together`` tells whether a position goes on from the one before."""
    first = np.flatnonzero(~together)
    return first, np.diff(np.append(first, len(together)))


def count_windows(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of windows, and the minimisers with more than one in ``HOT_SHARE`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, often = 0, {}
        for batch in batches:
            for w in words(batch["text"]):
                at = w.windows(WINDOW)
                total += len(at)
                keys, counts = np.unique(minimisers(w, w.hashes(), at), return_counts=True)
                many = counts * 2 * HOT_SHARE > len(at)
                for key, n in zip(keys[many].view(np.int64).tolist(), counts[many].tolist(), strict=True):
                    often[key] = often.get(key, 0) + n
            # Keys that stay rare over the whole task are dropped on the way.
            often = {k: n for k, n in often.items() if n * 4 * HOT_SHARE > total}
        rows = [(None, total), *often.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["key", "n"])

    counts = docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "minimisers")
    total = counts.where("key is null").select("n").collect()
    n = total[0].n if total else 0
    # At most HOT_SHARE keys can pass.
    hot = [r.key for r in counts.where((F.col("n") * HOT_SHARE > n) & F.col("key").isNotNull()).select("key").collect()]
    return n, np.sort(np.array(hot, np.int64).view(np.uint64))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows that an earlier document has: ``id, size, starts, lengths``.

    ``docs`` has ``id``, ``size`` (the text's length in bytes) and ``text``. Rows without an id take no part.
    """
    docs = docs.where("id is not null")
    ship_package(docs.sparkSession)
    n_windows, hot = count_windows(docs)
    n_buckets = max(1, -(-n_windows // BUCKET_WINDOWS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, size = batch["id"].to_numpy(), batch["size"].to_numpy()
            for w in words(batch["text"], slice_bytes=SENT_SLICE_BYTES):
                at, hashes = w.windows(WINDOW), w.hashes()
                if not len(at):
                    continue
                doc = w.text_of_word()[at]
                row = doc + w.row
                keys, low = window_hashes(hashes, at, WINDOW), minimisers(w, hashes, at)
                known = later_copies(keys, ids[row])
                alone = hot[np.minimum(np.searchsorted(hot, low), len(hot) - 1)] == low if len(hot) else np.zeros(len(at), bool)
                goes_on = np.zeros(len(at), bool)
                goes_on[1:] = (np.diff(at) == 1) & (np.diff(doc) == 0) & (known[1:] == known[:-1])
                goes_on[1:] &= known[1:] | ((low[1:] == low[:-1]) & ~alone[1:])
                first, length = _runs(goes_on)
                settled = known[first]
                bucket = np.where(settled, row[first], np.where(alone, keys, low)[first] % np.uint64(n_buckets)) % n_buckets
                begin = w.starts[at[first]]
                # Settled windows need no text: they only pass through.
                extent = np.where(settled, 0, w.ends[at[first] + length + WINDOW - 2] - begin)
                place = (at[first] - w.first[doc[first]]).astype(np.int32)
                columns = [ids[row[first]], size[row[first]], place, np.where(settled, -length, length).astype(np.int32)]
                yield scatter(bucket.astype(np.int32), columns, w.data, (begin, extent))

    def receive(rows: pa.Table) -> pa.Table:
        (ids, size, place, length), texts = gather(rows["packed"], _TYPES, with_text=True)
        keys, source, offset = [], [], []
        for w in words(texts):
            at = w.windows(WINDOW)
            keys.append(window_hashes(w.hashes(), at, WINDOW))
            text = w.text_of_word()[at]
            source.append(text + w.row)
            offset.append(at - w.first[text])
        key, run, step = (np.concatenate(x) for x in (keys, source, offset))
        found = later_copies(key, ids[run])
        settled = np.flatnonzero(length < 0)
        run, step = run[found], step[found]
        ids = np.concatenate([ids[settled], ids[run]])
        size = np.concatenate([size[settled], size[run]])
        starts = np.concatenate([place[settled], place[run] + step]).astype(np.int32)
        lengths = np.concatenate([-length[settled], np.ones(len(run), np.int32)])
        # What a document loses is put together in a bucket of its own.
        return pa.Table.from_batches([scatter((ids % n_buckets).astype(np.int32), [ids, size, starts, lengths])])

    def join_runs(rows: pa.Table) -> pa.Table:
        (ids, size, starts, lengths), _ = gather(rows["packed"], _TYPES)
        order = np.lexsort((starts, size, ids))
        ids, size, starts, lengths = ids[order], size[order], starts[order], lengths[order]
        same = np.zeros(len(ids), bool)
        same[1:] = (ids[1:] == ids[:-1]) & (size[1:] == size[:-1])
        joined = same.copy()
        joined[1:] &= starts[1:] == starts[:-1] + lengths[:-1]
        first, _ = _runs(joined)
        lengths = np.add.reduceat(lengths, first) if len(first) else lengths
        heads, _ = _runs(same[first])
        bounds = pa.array(np.append(heads, len(first)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (starts[first], lengths)]
        docs = first[heads]
        return pa.table([pa.array(ids[docs], pa.int64()), pa.array(size[docs], pa.int32()), *lists], ["id", "size", "starts", "lengths"])

    found = by_bucket(docs, send, receive, PACKED)
    return found.groupBy("bucket").applyInArrow(join_runs, "id long, size int, starts array<int>, lengths array<int>")


def cut_texts(texts: pa.Array, starts: pa.Array, lengths: pa.Array, keep_layout: bool) -> pa.Array:
    """Texts without the words in given runs of windows, as ``n_words, n_removed, text``.

    The words left are joined by single spaces, or with ``keep_layout`` by the
    white space that stood before them. Texts that lose nothing keep their layout whole.
    """
    counts, removed, kept = [], [], []
    for w in words(texts):
        covered = np.zeros(len(w.starts) + 1, np.int64)
        for i in range(w.n_texts):
            runs = starts[w.row + i]
            if runs.is_valid:
                first = w.first[i] + runs.values.to_numpy()
                np.add.at(covered, first, 1)
                np.add.at(covered, first + lengths[w.row + i].values.to_numpy() + WINDOW - 1, -1)
        gone = np.cumsum(covered[:-1]) > 0
        n_gone = sums(gone, w.first)
        stays = np.flatnonzero(~gone)
        text = w.text_of_word()[stays]
        opens = np.diff(text, prepend=-1) != 0
        before = np.append(0, w.ends)[stays] if keep_layout else w.starts[stays] - 1
        begin = np.where(opens, w.starts[stays], before)
        mark = np.zeros(len(w.data) + 1, np.int8)
        np.add.at(mark, begin, 1)
        np.add.at(mark, w.ends[stays], -1)
        keep = np.cumsum(mark[:-1], dtype=np.int8) > 0
        data = w.data
        if keep_layout:
            whole = np.repeat(n_gone == 0, np.diff(w.offsets))
            keep |= whole
        else:
            data = np.where(w.solid, data, np.uint8(32))
        offsets = np.append(0, np.cumsum(sums(keep, w.offsets)))
        counts.append(w.counts)
        removed.append(n_gone)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[keep])]
        kept.append(pa.Array.from_buffers(pa.string(), w.n_texts, buffers))
    numbers = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (counts, removed)]
    return pa.StructArray.from_arrays([*numbers, pa.concat_arrays(kept) if kept else pa.array([], pa.string())], ["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_layout: bool = True) -> DataFrame:
    """Remove every word in a window that also starts in a document with a smaller ``key``.

    Windows are judged on the input, not on what is left. Replaces ``text`` and adds
    ``n_words`` and ``n_removed``. Null texts count as empty. Rows without a key stay as
    they are; rows with the same key and text length count as copies of each other.
    """
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    slim = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.octet_length(content).alias("size"), content.alias("text"))
    found = repeated_windows(slim).select(
        F.col("id").alias("__id"), F.col("size").alias("__size"), F.struct("starts", "lengths").alias("__runs")
    )
    joined = docs.join(found, (F.col(f"`{key}`").cast("long") == F.col("__id")) & (F.octet_length(content) == F.col("__size")), "left")
    cut = arrow_function(lambda t, s, n: cut_texts(t, s, n, keep_layout), "n_words long, n_removed long, text string")
    marked = joined.withColumn("__cut", cut(content, F.col("__runs.starts"), F.col("__runs.lengths")))
    results = {text: F.col("__cut.text"), "n_words": F.col("__cut.n_words"), "n_removed": F.col("__cut.n_removed")}
    return with_results(marked, results).drop("__id", "__size", "__runs", "__cut")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document loses, and a digest of those it keeps."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, keep_layout=False).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
