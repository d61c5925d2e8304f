"""Phrases whose words occur together far more often than chance would have it.

Every word starts a suffix: the phrase of up to five words that begins there and
ends with its piece of text. Suffixes are routed by their leading word, so that a
bucket holds all suffixes that begin alike. Prefixes that would overfill a bucket are
routed by one more word each, up to the whole suffix, and equal suffixes of a
slice of text travel as one with a count.

A bucket sorts pointers to its suffixes by multikey three-way quicksort, one word at a
time. The pointers equal to the pivot are the occurrences of one phrase, so the size
of that partition is the phrase's count; it is then sorted by the next word. Partitions
too small for a frequent phrase are abandoned. All partitions of a bucket are
split side by side, so a round costs a few NumPy steps however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.buckets import gather, scatter
from shroud.llm.tables import materialize, ship_package, table
from shroud.llm.words import SENT_SLICE_BYTES, Words, mix, words

LONGEST = 5
MIN_COUNT = 100
BEST = 2000
NO_LANGUAGE = "und"
#: Text of one bucket's share of the corpus. Each of its words brings a suffix.
BUCKET_BYTES = 6 << 20
#: More buckets than this are not made; they grow instead.
MAX_BUCKETS = 1 << 20

#: Marks that end a piece of text: .,;:!? and line breaks.
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def suffix_lengths(w: Words) -> np.ndarray:
    """How many words each word's suffix has: up to five, within its piece."""
    n = len(w.starts)
    breaks = np.cumsum(_BREAKS[w.data])
    piece_ends = np.ones(n, bool)
    text = w.text_of_word()
    piece_ends[:-1] = (breaks[w.starts[1:]] != breaks[w.starts[:-1]]) | (text[1:] != text[:-1])
    ends = np.flatnonzero(piece_ends)
    return np.minimum(ends[np.searchsorted(ends, np.arange(n))] - np.arange(n) + 1, LONGEST) if n else np.zeros(0, np.int64)


def prefix_hashes(hashes: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each suffix's first word, first two words and so on; a suffix that has ended counts as going on with zeros."""
    total = np.zeros(len(hashes), np.uint64)
    padded = np.append(hashes, np.zeros(LONGEST, np.uint64))
    for k in range(LONGEST):
        total = mix(total * _NEXT + np.where(lengths > k, padded[k : k + len(hashes)], np.uint64(0)))
        yield total


def _among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for w in words(texts, lower=True, slice_bytes=SENT_SLICE_BYTES, gaps=_GAPS):
                yield lang.as_py(), w


def crowded_prefixes(slim: DataFrame, n_buckets: int) -> np.ndarray:
    """Hashes of prefixes that begin more than a bucket's share of all suffixes, in order.

    At each length fewer than ``n_buckets`` prefixes can. They only decide where suffixes are
    sorted, not what is counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, often = 0, {}
        for _, w in _by_language(batches):
            lengths = suffix_lengths(w)
            total += len(lengths)
            left = np.ones(len(lengths), bool)
            for prefix in prefix_hashes(w.hashes(), lengths):
                keys, counts = np.unique(prefix[left], return_counts=True)
                many = (counts * 2 * n_buckets > len(lengths)) & (counts > 1)
                for key, n in zip(keys[many].view(np.int64).tolist(), counts[many].tolist(), strict=True):
                    often[key] = often.get(key, 0) + n
                left &= _among(prefix, keys[many])
            # Prefixes that stay rare over the whole task are dropped on the way.
            often = {k: n for k, n in often.items() if n * 4 * n_buckets > total}
        rows = [(None, total), *often.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["key", "n"])

    counts = materialize(slim.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "prefixes")
    whole = counts.where("key is null").select(F.coalesce(F.sum("n"), F.lit(0)).alias("whole"))
    crowded = counts.join(F.broadcast(whole), (F.col("n") * n_buckets > F.col("whole")) & F.col("key").isNotNull())
    return np.sort(np.array([r.key for r in crowded.select("key").collect()], np.int64).view(np.uint64))


def count_phrases(slim: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n_words, n`` of all phrases that occur at least ``min_count`` times in a language.

    The phrase without words stands for all words of the language. ``slim`` has ``lang`` and ``text``, neither null.
    """
    ship_package(slim.sparkSession)
    size = slim.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_buckets = min(max(1, -(-size // BUCKET_BYTES)), MAX_BUCKETS)
    crowded = slim.sparkSession.sparkContext.broadcast(crowded_prefixes(slim, n_buckets))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, w in _by_language(batches):
            if not len(w.starts):
                continue
            lengths = suffix_lengths(w)
            routed = np.ones(len(lengths), np.int8)
            on = np.ones(len(lengths), bool)
            for k, prefix in enumerate(prefix_hashes(w.hashes(), lengths), 1):
                if k == 1:
                    lead = key = prefix
                else:
                    key = np.where(on, prefix, key)
                    routed[on] = k
                on = on & _among(prefix, crowded.value)
            # Equal suffixes follow one another, after others with the same leading word.
            order = np.argsort(lead >> np.uint64(40) << np.uint64(40) | prefix >> np.uint64(24))
            new = np.ones(len(order), bool)
            new[1:] = prefix[order[1:]] != prefix[order[:-1]]
            heads = np.flatnonzero(new)
            one = order[heads]
            times = np.diff(np.append(heads, len(order))).astype(np.int32)
            begin = w.starts[one]
            extent = w.ends[one + lengths[one] - 1] - begin
            sent = scatter((key[one] % np.uint64(n_buckets)).astype(np.int32), [times, routed[one]], w.data, (begin, extent))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * sent.num_rows, pa.string()), *sent.columns], ["lang", "bucket", "packed"])

    def receive(rows: pa.Table) -> pa.Table:
        (times, routed), texts = gather(rows["packed"], [np.int32, np.int8], with_text=True)
        keys = np.zeros((LONGEST, len(texts)), np.uint64)
        ends = np.zeros((LONGEST, len(texts)), np.int32)
        for w in words(texts, gaps=_GAPS):
            place = np.arange(len(w.starts)) - np.repeat(w.first[:-1], w.counts)
            text = w.text_of_word()
            keys[place, text + w.row] = w.hashes() | np.uint64(1)  # a word is never 0, which ends a suffix
            ends[place, text + w.row] = w.ends - w.offsets[text]
        pointers, lengths, counts = frequent_prefixes(keys, times.astype(np.int64), routed, min_count)
        phrases = [
            b" ".join(texts[i].as_py()[: ends[k - 1, i]].split()).decode("utf-8", "replace")
            for i, k in zip(pointers.tolist(), lengths.tolist(), strict=True)
        ]
        columns = [pa.array([*phrases, ""], pa.string()), pa.array([*lengths, 0], pa.int32()), pa.array([*counts, times.sum()], pa.int64())]
        return pa.table([pa.array([rows["lang"][0].as_py()] * len(columns[0]), pa.string()), *columns], ["lang", "phrase", "n_words", "n"])

    sent = slim.mapInArrow(send, "lang string, bucket int, packed binary")
    parts = sent.groupBy("lang", "bucket").applyInArrow(receive, "lang string, phrase string, n_words int, n long")
    counts = parts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("n_words") == 0))


def frequent_prefixes(
    keys: np.ndarray, times: np.ndarray, routed: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One suffix of each frequent prefix, the prefix's length and its count.

    ``keys[k]`` has the suffixes' words at place k, 0 after the last. A prefix shorter than
    its suffixes are ``routed`` by has others elsewhere, so it is returned however rare it is here.
    """
    pointers = np.arange(keys.shape[1])
    start, depth = np.zeros(min(1, len(pointers)), np.int64), np.zeros(min(1, len(pointers)), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(start):
        size = np.diff(np.append(start, len(pointers)))
        part = np.repeat(np.arange(len(start)), size)
        key = keys[depth[part], pointers]
        pivot = key[start + size // 2][part]
        side = (key >= pivot).astype(np.int64) + (key > pivot)
        pointers = pointers[np.argsort(part * 3 + side, kind="stable")]
        sizes = np.bincount(part * 3 + side, minlength=3 * len(start))
        begin = np.cumsum(sizes) - sizes
        level = np.repeat(depth, 3)
        there = np.flatnonzero(sizes)
        begin, level, equal = begin[there], level[there], there % 3 == 1
        count = np.add.reduceat(times[pointers], begin)
        shared = routed[pointers[begin]] > level + 1
        if not equal.all():
            shared |= np.maximum.reduceat(routed[pointers], begin) > level + 1
        stays = (count >= min_count) | shared
        word = keys[level, pointers[begin]] != 0
        hit = stays & equal & word
        found.append((pointers[begin[hit]], level[hit] + 1, count[hit]))
        stays &= ~equal | (word & (level + 1 < LONGEST))
        kept = np.repeat(stays, np.diff(np.append(begin, len(pointers))))
        sizes = np.diff(np.append(begin, len(pointers)))[stays]
        pointers, start, depth = pointers[kept], np.cumsum(sizes) - sizes, (level + equal)[stays]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def score_phrases(counts: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by their worst cut: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with count a, cut into parts with counts l and r, scores 1000 a n / (l r), rounded down,
    where n counts all words. Phrases that hardly ever occur outside a longer one are left out.
    """
    total = counts.where("n_words = 0").select("lang", F.col("n").alias("whole"))
    parts = counts.where("n_words > 0").select("lang", "phrase", F.col("n").alias("part_n"))
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))

    # What lies in a longer phrase also lies in one that has a single word more and is as frequent at least.
    ends = F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring_index(phrase, ' ', 1 - n_words)"))
    longer = phrases.where("n_words > 2").select("lang", F.explode(ends).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer_a"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where("longer_a is null or longer_a < a")

    cuts = alone.select("lang", "phrase", "n_words", "a", F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cuts = cuts.withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - n_words)")})
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("part_n").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("part_n").alias("r"))
    both = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(total, "lang")
    exact = {c: f"cast({c} as decimal(17, 0))" for c in ("a", "l", "r", "whole")}
    score = F.expr(f"(1000 * {exact['a']} * {exact['whole']}) div ({exact['l']} * {exact['r']})")
    worst = both.groupBy("lang", "phrase", "a", "whole").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = worst.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("whole").alias("n"), "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The best phrases of two to five words in each language.

    Letters A-Z count as a-z. Null texts count as empty; documents without a language form one of their own, ``und``.
    """
    slim = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    return score_phrases(materialize(count_phrases(slim, min_count), "phrases"), best)


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of the documents table."""
    return mine_phrases(table(spark, base_dir, "documents"))
