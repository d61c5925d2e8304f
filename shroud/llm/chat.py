"""Conversations as training text, with a mask of what the model should learn to say.

A turn reads ``<|turn|>role<|says|>text<|end|>``. Wherever a role or text has ``<``, any number of
backslashes and ``|``, one backslash is added, so texts can't hold marks and reading back restores
them exactly.

Texts of a batch are one long buffer. The lengths of all segments give their offsets
in the output, and the offsets give each byte's place there, so that marks and texts are
copied into one preallocated buffer by a few NumPy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm.tables import ship_package

TURN, SAYS, END = b"<|turn|>", b"<|says|>", b"<|end|>"
LEARNED_ROLE = "assistant"
#: A conversation longer than this is returned in several parts, so that none has to fit in memory.
PART_BYTES = 16 << 20
#: Bytes copied at once.
COPIED_BYTES = 1 << 20

FORMATTED = "conv_id long, part int, n_turns long, text string, mask_starts array<int>, mask_ends array<int>"
_ESCAPED = regex.compile(rb"<\\(\\*)\|")


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each string begins; the last offset ends the last one."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def control_bars(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where ``|`` follows ``<`` and any number of backslashes in the same text."""
    bars = np.flatnonzero(data == ord("|"))
    if not len(bars):
        return bars
    others = np.flatnonzero(data != ord("\\"))
    before = np.searchsorted(others, bars) - 1
    opens = others[np.maximum(before, 0)]
    begin = offsets[np.searchsorted(offsets, bars, "right") - 1]
    return bars[(before >= 0) & (opens >= begin) & (data[opens] == ord("<"))]


def _copy(out: np.ndarray, data: np.ndarray, starts: np.ndarray, places: np.ndarray) -> None:
    """Copy ``data``, whose runs begin at ``starts``, to ``places`` in ``out``."""
    for a in range(0, len(data), COPIED_BYTES):
        b = min(a + COPIED_BYTES, len(data))
        first, last = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b)
        begin = np.maximum(starts[first:last], a)
        shift = places[first:last] - starts[first:last]
        out[np.arange(a, b) + np.repeat(shift, np.diff(np.append(begin, b)))] = data[a:b]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, where each turn begins, and where its text begins and ends."""
    n = len(texts)
    parts = [_buffers(roles), _buffers(texts)]
    escapes = [control_bars(*p) for p in parts]
    added = [np.searchsorted(e, o) for e, (_, o) in zip(escapes, parts)]
    sizes = np.zeros((n, 5), np.int64)
    sizes[:, 0::2] = len(TURN), len(SAYS), len(END)
    for column, (_, offsets), extra in zip((1, 3), parts, added):
        sizes[:, column] = np.diff(offsets) + np.diff(extra)
    ends = np.cumsum(sizes.ravel()).reshape(n, 5)
    begins = ends - sizes
    out = np.empty(ends[-1, -1] if n else 0, np.uint8)
    for column, mark in ((0, TURN), (2, SAYS), (4, END)):
        out[begins[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for column, (data, offsets), bars, extra in zip((1, 3), parts, escapes, added):
        # A run ends with its string or before a bar that gets a backslash.
        owner = np.searchsorted(offsets, bars, "right") - 1
        at_bars = begins[owner, column] + bars - offsets[owner] + np.arange(1, len(bars) + 1) - extra[owner]
        starts, places = np.append(offsets[:-1], bars), np.append(begins[:, column], at_bars)
        order = np.argsort(starts, kind="stable")
        last = np.append(np.diff(starts[order]) > 0, True)  # of strings that begin at one place, only the last has bytes
        out[at_bars - 1] = ord("\\")
        _copy(out, data, starts[order][last], places[order][last])
    return out, begins[:, 0], begins[:, 3], ends[:, 3]


def _format(rows: pa.RecordBatch, part: int, learned: str) -> pa.RecordBatch:
    """The turns of whole conversations; the first one's row gets number ``part``."""
    out, turns, begins, ends = assemble(rows["role"], rows["text"])
    conversation = rows["conv_id"].fill_null(-1).to_numpy(), rows["conv_id"].is_null().to_numpy(zero_copy_only=False)
    new = np.ones(len(turns), bool)
    new[1:] = (np.diff(conversation[0]) != 0) | np.diff(conversation[1])
    heads = np.flatnonzero(new)
    bounds = np.append(turns[heads], len(out))
    text = pa.Array.from_buffers(pa.large_string(), len(heads), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    masked = np.flatnonzero([r == learned for r in rows["role"].to_pylist()])
    base = turns[heads][np.cumsum(new)[masked] - 1]
    lists = pa.array(np.searchsorted(masked, np.append(heads, len(turns))), pa.int32())
    masks = [pa.ListArray.from_arrays(lists, pa.array(x[masked] - base, pa.int32())) for x in (begins, ends)]
    numbers = np.zeros(len(heads), np.int32)
    numbers[0] = part
    return pa.RecordBatch.from_arrays(
        [rows["conv_id"].take(pa.array(heads)), pa.array(numbers), pa.array(np.diff(np.append(heads, len(turns)))), text.cast(pa.string()), *masks],
        ["conv_id", "part", "n_turns", "text", "mask_starts", "mask_ends"],
    )


def format_conversations(
    turns: DataFrame, learned_role: str = LEARNED_ROLE, part_bytes: int = PART_BYTES
) -> DataFrame:
    """One row for each conversation: its text, and the byte ranges of the texts that ``learned_role`` says.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as empty, turns with the
    same number are ordered by role and text, and rows without ``conv_id`` make up one conversation. A conversation of
    more than about ``part_bytes`` has several rows, numbered by ``part`` and following one another in the result.
    """
    ship_package(turns.sparkSession)
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", empty("role"), empty("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last conversation so far, which may go on
        part, parted = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            ids = rows["conv_id"]
            if part and ids[0].as_py() != parted:
                part = 0
            parted = ids[len(ids) - 1].as_py()
            cut = len(ids) - (ids.null_count if parted is None else pc.sum(pc.equal(ids, parted)).as_py())
            if cut:
                yield _format(rows.slice(0, cut), part, learned_role)
                part = 0
            held = [rows.slice(cut)]
            if held[0]["text"].nbytes > part_bytes:
                yield _format(held.pop(), part, learned_role)
                part += 1
        if held:
            yield _format(held[0], part, learned_role)

    return ordered.drop("turn").mapInArrow(run, FORMATTED)


def read_turns(text: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The roles and texts of a formatted conversation as they were."""
    for turn in text.split(TURN)[1:]:
        role, _, said = turn.partition(SAYS)
        yield restore(role), restore(said[: -len(END)])


def restore(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"<\1|", text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says, read back from its text.

    Takes the rows of ``format_conversations`` in their order. Parts of a conversation are read one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        state = None
        for batch in batches:
            for conv_id, part, n, text, starts, ends in zip(*(batch[c] for c in batch.schema.names)):
                if not part.as_py():
                    done += [state] if state else []
                    state = [conv_id.as_py(), 0, sha256(), 0, sha256(), 0]
                content = text.as_buffer().to_pybytes()
                for role, said in read_turns(content):
                    state[2].update(role + b"\n" + said + b"\n")
                    state[1] += 1
                for a, b in zip(starts.as_py(), ends.as_py()):
                    learned = restore(content[a:b])
                    state[4].update(learned)
                    state[3] += len(learned.decode())
                state[5] += len(content.decode())
            yield digests(done)
            done = []
        yield digests([state] if state else [])

    def digests(rows: list) -> pa.RecordBatch:
        rows = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in rows]
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(run, schema)
