"""Byte-level BPE encoding and decoding.

A pre-token's bytes form a doubly linked list of symbols. A priority queue holds
the mergeable neighbours by merge rank; the best pair is merged, its new pairs
are queued, and entries whose symbols have changed since are skipped. A
pre-token of n bytes takes O(n log n) steps, however long it is. Decoding
concatenates the vocabulary's byte strings.

Texts are cut at spaces into pieces that tokenize independently, and each
worker remembers the ids of the pieces it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.tables import arrow_function, table, with_results

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE vocabularies of this family split text before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: White space with the white space before it, or white space at the end of a text.
_CHUNKS = regex.compile(r"\s*\S+|\s+")
#: Pieces that a worker remembers, and the characters of the longest one.
_REMEMBERED, _REMEMBERED_LENGTH = 1_500_000, 64


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Byte strings, merge ranks and special tokens of a tokenizer file."""

    def __init__(self, content: str):
        file = json.loads(content)
        to_byte = _byte_characters()
        plain = lambda token: bytes(to_byte[c] for c in token)
        self.ids = {plain(token): i for token, i in file["model"]["vocab"].items()}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        #: Rank from 1 on, above 32 free bits, of the pair whose ids make up a number.
        self.merges: dict[int, int] = {}
        #: By rank: that number, and the id of the merged pair.
        self.pair_of_rank, self.merged_of_rank = [0], [0]
        for rank, m in enumerate(file["model"]["merges"], 1):
            left, right = (plain(t) for t in (m if isinstance(m, list) else m.split(" ")))
            pair = self.ids[left] << 32 | self.ids[right]
            self.merges[pair] = rank << 32
            self.pair_of_rank.append(pair)
            self.merged_of_rank.append(self.ids[left + right])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.strings = [b""] * size
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.strings[i] = token

    def merge(self, word: bytes) -> list[int]:
        """Ids of one pre-token.

        Queue entries are numbers: the merge rank above the left symbol's position.
        """
        symbols = list(map(self.byte_ids.__getitem__, word))
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank_of, pair_of_rank = self.merges.get, self.pair_of_rank
        ranks = [rank_of(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
        queue = [rank | i for i, rank in enumerate(ranks) if rank]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if j >= end or symbols[i] < 0 or symbols[i] << 32 | symbols[j] != pair_of_rank[rank]:
                continue  # one of the two has been merged since
            symbols[i] = merged = self.merged_of_rank[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if rank := rank_of(merged << 32 | symbols[k]):
                    heapq.heappush(queue, rank | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | merged)):
                heapq.heappush(queue, rank | h)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class _Memory(dict):
    """Values by key, computed when first asked for; those of long keys are not kept."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= _REMEMBERED_LENGTH:
            self[key] = value
        return value


class Encoder:
    """Texts to packed 32-bit ids, with a memory of pieces.

    ``encode_word`` gives the ids of one pre-token, or with ``whole_chunks`` of a
    few that follow one another. ``remembered`` limits the pieces in memory.
    """

    def __init__(
        self,
        encode_word: Callable[[str], list[int]],
        special: dict[str, int],
        whole_chunks: bool = False,
        remembered: int = _REMEMBERED,
    ):
        self.encode_word, self.whole_chunks, self.remembered = encode_word, whole_chunks, remembered
        self.special = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pre_tokens = _Memory(lambda word: array("I", encode_word(word)).tobytes())
        self.pieces = _Memory(self._piece)

    def _chunk(self, chunk: str) -> bytes:
        if self.whole_chunks:
            return array("I", self.encode_word(chunk)).tobytes()
        return b"".join(map(self.pre_tokens.__getitem__, PRE_TOKENS.findall(chunk)))

    def _piece(self, piece: str) -> bytes | None:
        """Ids of a space and the piece; None where white space touches a cut, which then isn't one."""
        if piece[:1] == "\n":  # cut before the line break, where no space was
            return None if piece[1:2].isspace() or piece[-1].isspace() else self._chunk(piece)
        return None if not piece or piece[0].isspace() or piece[-1].isspace() else self._chunk(" " + piece)

    def _plain(self, text: str) -> bytes:
        first, *rest = text.replace("\n", " \n").split(" ")
        if first and not first[0].isspace() and not first[-1].isspace():
            found = list(map(self.pieces.__getitem__, rest))
            if None not in found:
                return self._chunk(first) + b"".join(found)
        return b"".join(map(self._chunk, _CHUNKS.findall(text)))

    def forget(self) -> None:
        self.pieces.clear()
        self.pre_tokens.clear()

    def encode(self, text: str) -> bytes:
        if len(self.pieces) > self.remembered or len(self.pre_tokens) > self.remembered:
            self.forget()
        if self.split_special and any(t in text for t in self.special):
            parts = self.split_special.split(text)
            return b"".join(self.special[p] if p in self.special else self._plain(p) for p in parts if p)
        return self._plain(text) if text else b""


@lru_cache(maxsize=4)
def vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=4)
def _merging_encoder(content: str) -> Encoder:
    v = vocabulary(content)
    return Encoder(lambda word: v.merge(word.encode()), v.special)


def packed_lists(packed: list[bytes]) -> pa.Array:
    """Packed ids as an array of lists."""
    bounds = np.zeros(len(packed) + 1, np.int64)
    np.cumsum([len(p) // 4 for p in packed], out=bounds[1:])
    values = np.frombuffer(b"".join(packed), "<i4")
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def bpe_encode(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column; null and empty texts have none.

    ``vocabulary_file`` is read here and sent to the executors.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _merging_encoder(content.value)
        return packed_lists([encoder.encode(t.as_py() or "") for t in texts])

    return with_results(docs, {ids: arrow_function(encode, "array<int>")(F.col(f"`{text}`").cast("string"))})


def bpe_decode(encoded: DataFrame, vocabulary_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; bytes that aren't UTF-8 become U+FFFD."""
    content = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def decode(lists: pa.Array) -> pa.Array:
        v = vocabulary(content.value)
        return pa.array([v.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.string())

    return with_results(encoded, {text: arrow_function(decode, "string")(F.col(f"`{ids}`"))})


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_path()
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = bpe_decode(bpe_encode(docs, path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
