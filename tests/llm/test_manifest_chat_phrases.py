"""Manifests, formatted conversations and phrases against plain Python on small rows, which are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shroud.llm import chat, manifest, phrases


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("digits", [8, 2])
def test_every_row_proves_its_place_under_the_root(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    rows = [(i, ["en", "fr", None][i % 3 if i < 30 else 0], None if i % 5 == 0 else f"é {i}", "x") for i in range(70)] + [(99, "one", "", None)]
    rows += [(None, "en", None, None)] * 2
    table = spark.createDataFrame(rows, "id long, lang string, text string, LEAF string").repartition(3)
    made = manifest.build_manifest(table, ["id", "lang", "text"], "id", "lang", {"n": F.length("text")})
    found = made.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    by_lang = defaultdict(list)
    for r in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        by_lang[r[1]].append(digest(*map(field, r[:3])))
    subroots = {lang: root_of(leaves) for lang, leaves in by_lang.items()}
    root = root_of([subroots[lang] for lang in (None, "en", "fr", "one")])
    lang_of = {r[0]: r[1] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        assert r.leaf in by_lang[lang_of[r.id]]
        assert (r.subroot, r.root, r.folded) == (subroots[lang_of[r.id]], root, root)
    wrong = made.where("id = 7").select(manifest.folded(F.sha2(F.lit("other"), 256), F.col("proof"))).first()[0]
    assert wrong != root


def test_an_empty_table_has_an_empty_manifest(spark):
    empty = spark.createDataFrame([], "id long, lang string")
    assert manifest.build_manifest(empty, ["id"], "id", "lang").isEmpty()


TEXTS = ["<|turn|>", "<\\|a", "<\\\\|", "|", "<", "\\|", "", "a" * 50 + "<|", "é<|end|>🙂", None, "<", "|x", "### User: </turn>"]


@pytest.mark.parametrize("part_bytes", [chat.PART_BYTES, 60])
@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_conversations_read_back_as_they_were(spark, part_bytes, batch_rows):
    roles = ["user", "assistant", "<|says|>", None]
    rows = [(c, i, roles[(i + (c or 0)) % 4], t) for c in (None, 1, 2, 3) for i, t in enumerate(TEXTS * 3)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string").withColumn("part", F.lit("clash"))
        parts = sorted(chat.format_conversations(turns, part_bytes=part_bytes).collect(), key=lambda r: r.part)
        digests = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns, part_bytes=part_bytes)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for c in (None, 1, 2, 3):
        said = [(r or "", t or "") for conv, _, r, t in rows if conv == c]
        mine = [r for r in parts if r.conv_id == c]
        assert [r.part for r in mine] == list(range(len(mine)))
        read = [(a.decode(), b.decode()) for r in mine for a, b in chat.read_turns(r.text.encode())]
        assert read == said
        learned = [chat.restore(r.text.encode()[a:b]).decode() for r in mine for a, b in zip(r.mask_starts, r.mask_ends)]
        assert learned == [t for r, t in said if r == "assistant"]
        assert digests[c].turns_sha256 == digest(*(f"{r}\n{t}\n" for r, t in said))
        assert (digests[c].n_turns, digests[c].loss_sha256) == (len(said), digest(*learned))


def test_no_conversations_give_no_text(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(empty)).isEmpty()


def expected_phrases(docs: list[tuple], min_count: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for i in range(len(w)) for k in range(1, 6) if i + k <= len(w))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and b >= often[q[i:j]]}
        rows = []
        for p in often.keys() - covered:
            cut = lambda k: 1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]])
            k = min(range(1, len(p)), key=lambda k: (cut(k), k))
            rows.append((-cut(k), -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def test_phrases_match_a_count_of_all(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 2_000)  # many buckets, so that frequent words are parted
    random = np.random.default_rng(3)
    vocabulary = np.array(["the", "The", "of", "a", "é", "zÉ", "x" * 300, "new", "york", "b"])
    docs = []
    for i in range(60):
        w = vocabulary[np.minimum(random.geometric(0.3, 80) - 1, 9)]
        docs.append((["en", "fr", None][i % 3], "".join(x + random.choice([" ", "  ", "\t", ", ", "\n", " ", " "]) for x in w)))
    docs += [("en", None), ("en", ""), ("xx", " ,. \n"), (None, "same words over and over " * 200), ("en", "New York. " * 50)]
    table = spark.createDataFrame(docs, "lang string, text string").withColumn("n", F.lit("clash")).repartition(4)
    for min_count, best in ((10, 2000), (3, 7)):
        found = phrases.mine_phrases(table, min_count=min_count, best=best)
        assert sorted(map(tuple, found.collect())) == expected_phrases(docs, min_count, best)
    assert phrases.mine_phrases(table.limit(0)).isEmpty()
