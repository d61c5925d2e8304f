"""Words, lines and hashes of whole text columns, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Texts are handled a slice of a megabyte at a time, so memory does not depend on
the batch; a text longer than a slice forms one of its own.

Hashes have 64 bits and are the same for equal strings on every machine. Strings of
less than ``LONG_SPAN`` bytes get a sum over random byte values. Such sums are alike
for some regular strings of a thousand bytes or more, so longer ones get a BLAKE2
digest. Two different strings then share a hash with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Slices for what is sent to buckets, where larger ones make fewer rows.
SENT_SLICE_BYTES = 4 << 20
LONG_SPAN = 128

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and its inverse for texts of ``size`` bytes; those for one slice are kept."""
    return _slice_powers() if size <= SLICE_BYTES else _compute_powers(size)


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(SLICE_BYTES)


def _compute_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    n = size + 1
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` holds the texts' bytes and ``offsets`` where each text begins and
    ends; ``starts`` and ``ends`` are the words' byte positions, and text i has
    the words ``first[i]`` to ``first[i + 1]``.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    _prefix: np.ndarray | None = None

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def solid(self) -> np.ndarray:
        """Whether each byte belongs to a word."""
        return ~_SPACE[self.data]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.counts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``starts`` to ``ends``."""
        power, inverse = _powers(len(self.data))
        if self._prefix is None:
            values = _BYTE_VALUES[self.data]
            values *= power[: len(self.data)]
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(values, out=self._prefix[1:])
        hashes = mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts])
        for i in np.flatnonzero(ends - starts >= LONG_SPAN):
            digest = blake2b(self.data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words within one text."""
        last = np.repeat(self.first[1:] - size, self.counts)
        at = np.arange(len(self.starts))
        return at[at <= last]


def window_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive hashes that begin at each of ``at``."""
    if not len(at):
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    factor = 1
    for i in range(size):
        factor = factor * _BASE % (1 << 64)
        total += hashes[i : i + n] * np.uint64(factor)
    return mix(total)[at]


def repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each bound to the next; an empty range gives 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def words(
    texts: pa.Array, lower: bool = False, slice_bytes: int = SLICE_BYTES, gaps: np.ndarray = _SPACE
) -> Iterator[Words]:
    """The words of a string column, a slice of texts at a time; null counts as empty.

    ``lower`` turns A-Z into a-z first. ``gaps`` says of each byte whether it parts words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        data = everything[offsets[row] : offsets[end]]
        data = _LOWER[data] if lower else data
        yield _split(row, data, offsets[row : end + 1] - offsets[row], gaps)
        row = end


def _split(row: int, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Words:
    solid = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    after = np.ones(len(data), bool)
    before[1:] = ~solid[:-1]
    after[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    return Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))
