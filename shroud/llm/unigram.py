"""Token counts under a unigram model, without tokenizing every word anew.

A text's pre-tokens are segmented into the vocabulary pieces of highest total
score. Scores come from how often pieces occur in the corpus. The distinct pre-tokens of a batch form a trie: in sorted order they
visit it depth first, so the forward scores along the current path are kept
and each shared prefix is scored once. The token counts at the ends of words are
remembered, and a text's count is the sum over its words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.bpe import PRE_TOKENS, read_vocabulary, vocabulary, vocabulary_path
from shroud.llm.packing import fast_encoder
from shroud.llm.tables import arrow_function, ship_package, table, with_results

#: Unicode white space, which pre-tokens are cut at.
_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_TEXTS_AT_ONCE = 500
_REMEMBERED = 2_000_000


def piece_counts(docs: DataFrame, vocabulary_file: str, text: str = "text") -> np.ndarray:
    """How often each vocabulary piece occurs in the BPE encoding of all texts.

    Tasks add up their own counts, so no more than one row for each piece and task is shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = fast_encoder(content.value), len(vocabulary(content.value).strings)
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                ids = b"".join(encoder.encode(t or "") for t in batch["text"].slice(start, _TEXTS_AT_ONCE).to_pylist())
                counts += np.bincount(np.frombuffer(ids, np.uint32), minlength=size)
        encoder.forget()
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], ["piece", "n"])

    sums = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(vocabulary(content.value).strings), np.int64)
    for r in sums.collect():  # one row for each piece at most
        counts[r.piece] = r.n
    return counts


def count_scores(pieces: list[bytes], counts: Iterable[int]) -> dict[bytes, float]:
    """Log-probabilities of pieces by their counts. Each counts once more, so that those not seen have one, too."""
    counted = [(piece, n + 1) for piece, n in zip(pieces, counts, strict=True) if piece]
    total = sum(n for _, n in counted)
    return {piece: math.log(n / total) for piece, n in counted}


class ForwardCounter:
    """Numbers of tokens of words and texts. Every single byte needs a score."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores, self.longest = scores, max(map(len, scores))
        self.of_word: dict[str, int] = {}
        self.of_chunk: dict[str, int] = {}

    def insert(self, words: Iterable[bytes]) -> Iterable[int]:
        """Token counts of words that come in sorted order.

        ``best[d]`` and ``count[d]`` are the score and the number of tokens of the
        path's first d bytes; of equal scores the one with the longer last piece counts.
        """
        best, count, path = [0.0], [0], b""
        scores, longest = self.scores.get, self.longest
        for word in words:
            depth, end = 0, min(len(path), len(word))
            while depth < end and path[depth] == word[depth]:
                depth += 1
            del best[depth + 1 :], count[depth + 1 :]
            for d in range(depth + 1, len(word) + 1):
                top, tokens = -math.inf, 0
                for start in range(max(0, d - longest), d):
                    score = scores(word[start:d])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            path = word
            yield count[-1]

    def count_texts(self, texts: list[str]) -> list[int]:
        if len(self.of_chunk) > _REMEMBERED:
            self.of_chunk.clear()
            self.of_word.clear()
        cut = [_CHUNKS.findall(t) for t in texts]
        new = {c: PRE_TOKENS.findall(c) for c in set().union(*cut) - self.of_chunk.keys()}
        words = sorted({w.encode() for ws in new.values() for w in ws if w not in self.of_word})
        for word, n in zip(words, self.insert(words), strict=True):
            self.of_word[word.decode()] = n
        for chunk, ws in new.items():
            self.of_chunk[chunk] = sum(map(self.of_word.__getitem__, ws))
        return [sum(map(self.of_chunk.__getitem__, c)) for c in cut]


@lru_cache(maxsize=1)
def _counter(content: str, counts: bytes) -> ForwardCounter:
    return ForwardCounter(count_scores(vocabulary(content).strings, np.frombuffer(counts, np.int64).tolist()))


def count_tokens(
    docs: DataFrame, vocabulary_file: str, text: str = "text", count: str = "n_tokens", counts: np.ndarray | None = None
) -> DataFrame:
    """Add the number of tokens of each text; null and empty texts have none.

    Pieces are scored by ``counts`` of each id, or else by those in all texts of ``docs``.
    """
    counts = piece_counts(docs, vocabulary_file, text) if counts is None else counts
    model = docs.sparkSession.sparkContext.broadcast((read_vocabulary(vocabulary_file), counts.astype(np.int64).tobytes()))

    def run(texts: pa.Array) -> pa.Array:
        counter, out = _counter(*model.value), []
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            out += counter.count_texts([t or "" for t in texts.slice(start, _TEXTS_AT_ONCE).to_pylist()])
        return pa.array(out, pa.int64())

    return with_results(docs, {count: arrow_function(run, "long")(F.col(f"`{text}`").cast("string"))})


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path()).drop("text")
