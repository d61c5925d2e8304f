"""Documents that share most of their word sequences.

A document's set holds its distinct runs of five words. Two sets link when their
Jaccard similarity is at least 0.75. Links are found through signatures that any
two linked sets must share, and every pair found is then checked exactly.

A set's tokens are ordered alike everywhere, rare ones first. Of rare tokens, each
one in the set's prefix (its first quarter) is a signature. Tokens of a frequent class
would bring many unrelated documents together, so for them the prefix is extended
to half of the set and pairs of neighbouring tokens are the signatures: two linked
sets with only frequent tokens in common differ in too few places to break up all
such pairs. Classes come from a count of all tokens in a table of fixed size.

Where many sets share a signature, they are first compared with the two that have
the fewest rare tokens, as a common original does. Only sets that this leaves in
different components are compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.buckets import by_bucket, gather, scatter
from shroud.llm.components import connected_components
from shroud.llm.tables import arrow_function, materialize, ship_package, table
from shroud.llm.words import SENT_SLICE_BYTES, Words, mix, sums, window_hashes, words

SHINGLE = 5
#: Smallest share of common tokens, as a fraction.
SIMILAR, OF = 3, 4
_CELLS = 1 << 20
_CELL_ROWS = 16
_FREQUENT = np.uint64(1 << 63)
#: Sharers of a signature that are all compared with one another at once.
SMALL_GROUP = 24
BUCKET_SIGNATURES = 1_000_000
#: Bits of a set's bitmap for each token.
TOKEN_BITS = 4
#: Sets that are compared with one other set in one task.
COMPARED_AT_ONCE = 2_000


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word runs, and where each text's begin; a shorter text has one, without words none."""
    hashes = w.hashes()
    at = w.windows(SHINGLE)
    runs = window_hashes(hashes, at, SHINGLE)
    counts = sums(np.ones(len(at), np.int64), np.searchsorted(at, w.first))
    short = np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE))
    if len(short):
        # Words are summed up with their places, so that their order counts.
        place = np.arange(len(hashes)) - np.repeat(w.first[:-1], w.counts)
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes + place.astype(np.uint64)), out=total[1:])
        runs = np.insert(runs, np.searchsorted(at, w.first[short]), mix(total[w.first[short + 1]] - total[w.first[short]]))
        counts[short] = 1
    return runs, np.append(0, np.cumsum(counts))


def distinct(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct tokens in order, and where each text's begin."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((tokens, text))
    tokens = tokens[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    return tokens[new], np.append(0, np.cumsum(sums(new, first)))


def _set_names(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set that doesn't depend on the tokens' order."""
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def parities(tokens: np.ndarray, first: np.ndarray) -> pa.Array:
    """A bitmap of each set: whether an odd number of tokens falls on each bit.

    It has a power of two of bits, at least ``TOKEN_BITS`` a token, so that few tokens
    cancel out. Two bitmaps differ in no more bits than the sets have tokens that the other lacks.
    """
    n = np.diff(first)
    bits = 1 << np.maximum(6, np.ceil(np.log2(TOKEN_BITS * np.maximum(n, 1))).astype(np.int64))
    start = np.append(0, np.cumsum(bits))
    at = ((tokens >> np.uint64(20)) & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(at + np.repeat(start[:-1], n), minlength=start[-1]) & 1
    packed = np.packbits(odd.astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(packed)])


def may_link(a: pa.Array, b: pa.Array, n_tokens: pa.Array) -> pa.Array:
    """Whether bitmaps allow two sets with ``n_tokens`` in all to link."""
    out = []
    for x, y, n in zip(a, b, n_tokens.to_pylist(), strict=True):
        x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
        while len(x) > len(y):
            x = x[: len(x) // 2] ^ x[len(x) // 2 :]
        while len(y) > len(x):
            y = y[: len(y) // 2] ^ y[len(y) // 2 :]
        # A similarity of s leaves a share of (1 - s) / (1 + s) of all tokens without a partner.
        out.append((OF + SIMILAR) * int(np.bitwise_count(x ^ y).sum()) <= (OF - SIMILAR) * n)
    return pa.array(out, pa.bool_())


def read_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``id, size, n_shingles, name, bits`` of each document, and which cells of the count table are frequent.

    Equal sets have equal names.
    """
    ship_package(docs.sparkSession)
    width = _CELLS // _CELL_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.uint32)
        names = ["id", "size", "n_shingles", "name", "bits", "part", "cells"]
        for batch in batches:
            for w in words(batch["text"], lower=True):
                tokens, first = distinct(*shingles(w))
                cells += np.bincount((tokens & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS).astype(np.uint32)
                some, n = slice(w.row, w.row + w.n_texts), w.n_texts
                columns = [batch["id"][some], batch["size"][some], pa.array(np.diff(first), pa.int64())]
                columns += [pa.array(_set_names(tokens, first)), parities(tokens, first), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)
        rows = [cells[i * width : (i + 1) * width].tobytes() for i in range(_CELL_ROWS)]
        empty = [pa.nulls(_CELL_ROWS, t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(range(_CELL_ROWS), pa.int32()), pa.array(rows, pa.binary())], names)

    def add_up(rows: pa.Table) -> pa.Table:
        total = np.zeros(width, np.uint64)
        for row in rows["cells"]:
            total += np.frombuffer(row.as_buffer(), np.uint32)
        return pa.table([rows["part"][:1], pa.array([total.tobytes()], pa.binary())], ["part", "cells"])

    schema = "id long, size int, n_shingles long, name long, bits binary, part int, cells binary"
    both = materialize(docs.mapInArrow(run, schema), "sets", compression="zstd")
    counted = both.where("part is not null").select("part", "cells").groupBy("part").applyInArrow(add_up, "part int, cells binary")
    cells = np.zeros(_CELLS, np.uint64)
    for row in counted.collect():  # always the same few megabytes
        cells[row.part * width : (row.part + 1) * width] = np.frombuffer(row.cells, np.uint64)
    mean = cells.mean()
    return both.where("part is null").drop("part", "cells"), cells > mean + 4 * np.sqrt(mean) + 8


def signatures(tokens: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures, the text each belongs to, and each text's number of rare tokens."""
    tokens = tokens & ~_FREQUENT | np.where(frequent[(tokens & np.uint64(_CELLS - 1)).astype(np.int64)], _FREQUENT, np.uint64(0))
    tokens, first = distinct(tokens, first)
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(tokens)) - first[text]
    often = tokens >= _FREQUENT
    prefix = n - -(-SIMILAR * n // OF) + 1
    single = (place < prefix[text]) & ~often
    # With c common tokens, all frequent, and a and b others, 3 (a + b) <= c. Even if each other token parts
    # two neighbours, a pair is left that ends by place a + b + 1 + a, which is at most n // 2 + 1.
    pair = np.zeros(len(tokens), bool)
    pair[:-1] = often[:-1] & (text[1:] == text[:-1]) & (place[1:] < (n // 2 + 2)[text[1:]])
    at = np.flatnonzero(pair)
    both = mix(tokens[at] * np.uint64(3) + tokens[at + 1])
    return np.concatenate([mix(tokens[single]), both]), np.concatenate([text[single], text[at]]), sums(~often, first)


def _all_pairs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within groups of consecutive positions."""
    position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    right = np.repeat(starts, sizes) + position
    left = np.repeat(right - position, position)
    step = np.arange(len(left)) - np.repeat(np.cumsum(position) - position, position)
    return left + step, np.repeat(right, position)


def candidate_pairs(docs: DataFrame, frequent: np.ndarray, n_buckets: int) -> DataFrame:
    """Pairs of set names to compare, and large groups whose rest may have to be: ``a, b, sharers``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch["text"], lower=True, slice_bytes=SENT_SLICE_BYTES):
                tokens, first = distinct(*shingles(w))
                names, n = _set_names(tokens, first), np.diff(first)
                marks, text, rare = signatures(tokens, first, frequent)
                once = np.zeros(len(names), bool)
                once[np.unique(names, return_index=True)[1]] = True  # copies travel once
                marks, text = marks[once[text]], text[once[text]]
                if len(marks):
                    columns = [(marks >> np.uint64(32)).astype(np.uint32), names[text], n[text].astype(np.int32), rare[text].astype(np.int32)]
                    yield scatter((marks % np.uint64(n_buckets)).astype(np.int32), columns)

    def receive(rows: pa.Table) -> pa.Table:
        (mark, name, n, rare), _ = gather(rows["packed"], [np.uint32, np.int64, np.int32, np.int32])
        # Within a signature the likely originals come first.
        order = np.argsort(mark, kind="stable")
        shared = np.zeros(len(mark), bool)
        same = mark[order][1:] == mark[order][:-1]
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        some = np.flatnonzero(shared)
        order = some[np.lexsort((name[some], rare[some], mark[some]))]
        mark, name, n = mark[order], name[order], n[order]
        new = np.ones(len(mark), bool)
        new[1:] = (mark[1:] != mark[:-1]) | (name[1:] != name[:-1])
        mark, name, n = mark[new], name[new], n[new]
        starts = np.flatnonzero(np.diff(mark.astype(np.int64), prepend=-1))
        sizes = np.diff(np.append(starts, len(mark)))
        small = sizes <= SMALL_GROUP
        a, b = _all_pairs(starts[small], sizes[small])
        large = np.flatnonzero(~small)
        seen, groups = set(), []
        for g in large:
            members = np.arange(starts[g], starts[g] + sizes[g])
            key = np.sort(name[members]).tobytes()
            if hash(key) in seen:
                continue  # the same documents share several signatures
            seen.add(hash(key))
            groups.append(name[members])
            a = np.concatenate([a, np.full(len(members) - 1, members[0]), np.full(len(members) - 2, members[1])])
            b = np.concatenate([b, members[1:], members[2:]])
        near = OF * np.minimum(n[a], n[b]) >= SIMILAR * np.maximum(n[a], n[b])
        a, b = name[a[near]], name[b[near]]
        pairs = np.unique(np.stack([a, b], axis=1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
        lists = pa.array([None] * len(pairs) + groups, pa.list_(pa.int64()))
        rest = pa.nulls(len(groups), pa.int64())
        columns = [pa.concat_arrays([pa.array(np.ascontiguousarray(pairs[:, i])), rest]) for i in (0, 1)]
        return pa.table([*columns, lists], ["a", "b", "sharers"])

    return by_bucket(docs, send, receive, "a long, b long, sharers array<long>")


def verified_links(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose sets are similar enough, by comparing the sets themselves."""
    texts = sets.groupBy("name").agg(F.min(F.struct("id", "size")).alias("doc")).select("name", "doc.*")
    # One task compares a set with some of those that it is paired with.
    tasks = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.greatest(F.lit(1), F.col("n_pairs") / COMPARED_AT_ONCE).cast("int")))
    asked = tasks.select("a", "part", F.col("b").alias("name")).union(tasks.select("a", "part", F.col("a").alias("name")).distinct())
    wanted = asked.join(texts, "name")
    rows = wanted.join(docs, ["id", "size"]).select("a", "part", "name", "text")

    def compare(group: pa.Table) -> pa.Table:
        names, centre = group["name"].to_numpy(), group["a"][0].as_py()
        own = int(np.flatnonzero(names == centre)[0])
        tokens, _ = distinct(*shingles(next(words(group["text"].combine_chunks()[own : own + 1], lower=True))))
        linked = []
        for w in words(group["text"], lower=True):
            others, first = distinct(*shingles(w))
            found = tokens[np.minimum(np.searchsorted(tokens, others), len(tokens) - 1)] == others
            common = sums(found, first)
            union = np.diff(first) + len(tokens) - common
            linked.append(names[w.row + np.flatnonzero(OF * common >= SIMILAR * union)])
        b = np.unique(np.concatenate(linked))
        b = b[b != centre]
        return pa.table([pa.array(np.full(len(b), centre)), pa.array(b)], ["a", "b"])

    return rows.groupBy("a", "part").applyInArrow(compare, "a long, b long")


def plausible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs whose sizes and bitmaps allow a link, with the number that their first set is in."""
    known = sets.groupBy("name").agg(F.first(F.struct("n_shingles", "bits")).alias("set"))
    side = lambda c: known.select(F.col("name").alias(c), F.col("set").alias(f"set_{c}"))
    both = pairs.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
    n_a, n_b = F.col("set_a.n_shingles"), F.col("set_b.n_shingles")
    near = both.where(OF * F.least(n_a, n_b) >= SIMILAR * F.greatest(n_a, n_b))
    allowed = arrow_function(may_link, "boolean")(F.col("set_a.bits"), F.col("set_b.bits"), n_a + n_b)
    kept = materialize(near.where(allowed).select("a", "b"), "plausible")
    return kept.join(kept.groupBy("a").agg(F.count(F.lit(1)).alias("n_pairs")), "a")


def _rows_that_fit(bits: np.ndarray, n: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` sizes and bitmaps of equal length allow to link with row ``one``."""
    apart = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1)
    fits = (OF + SIMILAR) * apart <= (OF - SIMILAR) * (n[others] + n[one])
    fits &= OF * np.minimum(n[others], n[one]) >= SIMILAR * np.maximum(n[others], n[one])
    return others[fits]


def pairs_apart(open_groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Plausible pairs of a group's sets that lie in different components.

    Groups are cut into blocks, and each task compares two of them, so that no
    task holds a whole large group.
    """
    known = sets.groupBy("name").agg(F.first(F.struct("n_shingles", "bits")).alias("set")).select("name", "set.*")
    blocks = F.ceil(F.col("members") / COMPARED_AT_ONCE).cast("int")
    block = F.pmod(F.xxhash64("name"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    rows = open_groups.join(known, "name").select("*", block.alias("block"), other.alias("other"))
    rows = rows.select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "name", "component", "main", "n_shingles", "bits")

    def compare(group: pa.Table) -> pa.Table:
        name, component, main, n = (group[c].to_numpy() for c in ("name", "component", "main", "n_shingles"))
        maps = [np.frombuffer(b.as_buffer(), np.uint64) for b in group["bits"]]
        length = np.array([len(m) for m in maps])
        a, b = [], []
        # Sets that can link have bitmaps of the same length, or one twice as long.
        for size in np.unique(length):
            near = np.flatnonzero((length == size) | (length == 2 * size))
            bits = np.stack([maps[i] if length[i] == size else maps[i][:size] ^ maps[i][size:] for i in near])
            for k in np.flatnonzero((component != main)[near]):
                others = np.flatnonzero((component[near] != component[near[k]]) & ((length[near] == size) | (length[near[k]] == size)))
                fit = near[_rows_that_fit(bits, n[near], k, others)]
                a.append(np.minimum(name[near[k]], name[fit]))
                b.append(np.maximum(name[near[k]], name[fit]))
        pairs = np.stack([np.concatenate(a), np.concatenate(b)], axis=1) if a else np.zeros((0, 2), np.int64)
        pairs = np.unique(pairs, axis=0)
        return pa.table([pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1)], ["a", "b"])

    return rows.groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id``: the smallest key that each document reaches by links.

    A-Z count as a-z. Null and empty texts have no word runs and link with nothing,
    as do rows without a key; their component is their own key.
    """
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    slim = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.octet_length(content).alias("size"), content.alias("text"))
    sets, frequent = read_sets(slim)
    linkable = sets.where("id is not null and n_shingles > 0")
    keyed = slim.where("id is not null")
    n_tokens = linkable.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    found = materialize(candidate_pairs(keyed, frequent, 1 + n_tokens // 4 // BUCKET_SIGNATURES), "candidates")
    links = materialize(verified_links(plausible_pairs(found.where("a is not null"), linkable), keyed, linkable), "similar")
    groups = connected_components(links)

    # Large groups: members that the first comparisons left apart are compared with all others.
    sharers = found.where("sharers is not null").select(F.xxhash64("sharers").alias("group"), F.explode("sharers").alias("name"))
    placed = sharers.join(groups, F.col("name") == F.col("node"), "left").select(
        "group", "name", F.coalesce("component", "name").alias("component")
    )
    parts = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("group").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.count(F.lit(1)).alias("parts"),
        F.sum("n").alias("members"),
    )
    open_groups = materialize(placed.join(main.where("parts > 1"), "group"), "open-groups")
    if not open_groups.isEmpty():
        late = materialize(verified_links(plausible_pairs(pairs_apart(open_groups, linkable), linkable), keyed, linkable), "similar")
        if not late.isEmpty():
            groups = connected_components(links.union(late))

    # Equal sets are linked through their common name.
    named = sets.join(groups, (F.col("name") == F.col("node")) & F.col("id").isNotNull() & (F.col("n_shingles") > 0), "left")
    named = named.select("id", "n_shingles", F.coalesce("component", "name").alias("group"))
    smallest = named.where("id is not null and n_shingles > 0").groupBy("group").agg(F.min("id").alias("smallest"))
    joined = named.join(smallest, "group", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document's set and the group of similar documents it belongs to."""
    return similar_documents(table(spark, base_dir, "documents"))
