"""The corpus operators against plain Python on small rows, with odd ones among them.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shroud.llm import bpe, neighbours, packing, quality, similar, substrings, unigram, urls
from shroud.llm.page_text import extract_text, visible_text
from shroud.llm.warc import _derive, derive_records, digest, serialized

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(400))
TEXTS = [
    LONG,
    LONG.replace("w7 ", "x "),
    LONG.upper(),
    "new start " + LONG[:300] + " other end",
    None,
    "",
    " \n ",
    "two words",
    "Two\twords",
    "it's  a\n\n\nb <|endoftext|> é 🙂 " + "a" * 3000,
    LONG,
]
SCHEMA = "doc_id long, text string, lang string, source string, N_WORDS string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", None if i == 2 else f"s{i % 2}", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, LONG, "en", "s0", None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_all_pairs(docs, empty):
    words = [WORD.findall((t or "").lower()) for t in TEXTS]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in similar.similar_documents(docs).collect()}
    assert found.pop(None).component_id is None
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [(len(s), c) for s, c in zip(sets, component)]
    assert similar.similar_documents(empty).isEmpty()


def test_short_texts_with_only_frequent_runs_in_common_link(spark):
    text = " ".join(f"v{i}" for i in range(16))
    rows = [(i, text) for i in range(40)] + [(40, text + " more"), (41, "more " + text), (42, "another text of six words")]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 42 else i for i in range(43)}


def test_linked_sets_of_frequent_tokens_share_a_signature():
    random, frequent = np.random.default_rng(5), np.ones(similar._CELLS, bool)
    for common in range(3, 40):
        for _ in range(40):
            others = random.integers(1, common // 3 + 1)
            tokens = random.choice(1 << 40, common + others, replace=False).astype(np.uint64)
            cut = common + random.integers(0, others + 1)
            a, b = np.sort(tokens[:cut]), np.sort(np.concatenate([tokens[:common], tokens[cut:]]))
            marks, text, _ = similar.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), frequent)
            assert np.isin(marks[text == 0], marks[text == 1]).any()


def test_removed_passages_match_a_search_for_every_window(docs, empty):
    words = [WORD.findall(t or "") for t in TEXTS]
    first: dict = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    found = {r.doc_id: r for r in substrings.remove_repeats(docs, keep_layout=False).collect()}
    assert found.pop(None).n_removed == 0
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert found[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
    assert substrings.remove_repeats(empty).isEmpty()


def test_encoding_is_the_librarys_and_packing_loses_nothing(docs, empty):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    rows = bpe.bpe_decode(bpe.bpe_encode(docs, path), path).where("doc_id is not null").collect()
    assert {r.doc_id: r.ids for r in rows} == expected
    assert all(r.decoded == (r.text or "") for r in rows)

    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for i, ids in expected.items():
        joined = b"".join(bytes(r.ids) for r in sorted(pieces[i], key=lambda r: r.start))
        assert np.frombuffer(joined, "<u4").tolist() == [*ids, 0]
    for n, window in windows.items():
        end = 0
        for r in sorted(window, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end == 1024 or n == max(windows)
    assert packing.pack(empty, path).isEmpty()


def test_trie_counts_equal_the_best_of_all_segmentations():
    random = np.random.default_rng(8)

    def best(word: bytes, scores: dict) -> set[int]:
        """Token counts of all segmentations with the highest score."""
        cuts = {0: [(0.0, 0)]}
        for end in range(1, len(word) + 1):
            cuts[end] = [(s + scores[word[i:end]], n + 1) for i in range(end) if word[i:end] in scores for s, n in cuts[i]]
        top = max(s for s, _ in cuts[len(word)])
        return {n for s, n in cuts[len(word)] if s > top - 1e-9}

    for _ in range(60):
        pieces = {b"a", b"b", b"c"} | {bytes(random.choice([97, 98, 99], random.integers(2, 5)).tolist()) for _ in range(12)}
        scores = unigram.count_scores(sorted(pieces), random.integers(0, 50, len(pieces)).tolist())
        words = sorted({bytes(random.choice([97, 98, 99], random.integers(1, 9)).tolist()) for _ in range(40)})
        for word, n in zip(words, unigram.ForwardCounter(scores).insert(words), strict=True):
            assert n in best(word, scores)


def test_token_counts_use_scores_from_all_texts(docs, empty):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    counts = np.zeros(library.get_vocab_size(), int)
    for text in [*TEXTS, LONG]:
        np.add.at(counts, library.encode(text or "", add_special_tokens=False).ids, 1)
    found = unigram.piece_counts(docs, path)
    assert found[: len(counts)].tolist() == counts.tolist()
    rows = unigram.count_tokens(docs, path, count="n_words").collect()
    assert all((r.n_words == 0) == (not r.text) and r.n_words <= len((r.text or "").encode()) for r in rows)
    assert unigram.count_tokens(empty, path).isEmpty()


def test_quality_counts_and_cutoffs(spark, docs, empty):
    repeated = "one two three four five six\nsame line\nsame line\n ## one two three four five"
    row = quality.measure(spark.createDataFrame([(repeated,)], "text string")).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (16, 2, 1, 10)
    # With no good document rejected, 0.99 ** n has to fall to the error allowed.
    assert quality.strictest_level([0, 0, 9], 300, 0.01, 0.05) == 2
    assert quality.strictest_level([0, 0, 0], 298, 0.01, 0.05) == 0
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 1)], "doc_id long, quality int")
    assert quality.quality_filter(docs, labels).count() == docs.count()
    assert quality.quality_filter(empty, labels.limit(0)).isEmpty()


def test_regular_long_words_and_lines_are_told_apart(spark):
    """Thue-Morse words, for which sums over powers of a base agree."""
    word = "a"
    while len(word) < 4096:
        word += word.translate({97: 98, 98: 97})
    other = word.translate({97: 98, 98: 97})
    row = quality.measure(spark.createDataFrame([(f"{word}\n{other}\n{word}",)], "text string")).first()
    assert row.n_dup_lines == 1
    tail = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{word} {tail}"), (2, f"{other} {tail}"), (3, word), (4, other)], "doc_id long, text string")
    assert {r.n_removed for r in substrings.remove_repeats(docs).collect()} == {0}
    assert all(r.component_id == r.doc_id for r in similar.similar_documents(docs.where("doc_id > 2")).collect())


def test_pipeline_keeps_the_first_of_similar_documents_and_all_their_tokens(spark, tmp_path):
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in "abc"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([texts[0], texts[1], texts[0] + " more", None, "short", texts[2] + " " + texts[1]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(bpe.vocabulary_path())
    kept = {0: texts[0], 1: texts[1], 5: texts[2]}
    assert {r.doc_id: r.doc_tokens for r in pieces} == {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in kept.items()}
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())


def test_url_rules(spark):
    cases = {
        "https://a.example.org/es/1?x": ("example.org/es/", "block"),
        "http://EXAMPLE.org/en/12": ("example.org/en/1", "block"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://x.com/fr/": ("com/fr/", "allow"),
        "http://x.com/fr": (None, "allow"),
        "http://www.cheap-pills.net/": (None, "block"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    judged = urls.judge_urls(pages, urls.rule_table(spark, urls.SITE_RULES, urls.PATTERN_RULES))
    assert {r.url: (r.rule, r.verdict) for r in judged.collect()} == cases
    assert "Python" not in judged._jdf.queryExecution().toString()


def test_unwanted_kinds_of_hosts_are_blocked(spark):
    unwanted = "free-bets.example.com ads-track.example.com poker.example.net m.best-pills.example.org x.spam.example.com "
    unwanted += "sex-chat.example.net mycasino.example.com tracking.example.org lucky.bet"
    others = "alphabet.example.com adsorption.example.org stop-gambling.example.org adult-education.example.com "
    others += "anti-spam.example.com pillsbury.example.com essex.example.org govern.ad specialist.example.com"
    pages = spark.createDataFrame([(f"https://{host}",) for host in f"{unwanted} {others}".split()], "url string")
    rules = urls.rule_table(spark, [], urls.PATTERN_RULES)
    assert all(rule.tokens for rule in rules.collect())
    judged = urls.judge_urls(pages, rules).where("verdict = 'block'")
    assert {r.host for r in judged.collect()} == set(unwanted.split())


def test_neighbours_match_exact_search(spark):
    vectors = np.random.default_rng(1).standard_normal((400, 16))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    rows += [(904, [1e-170] * 16), (905, [2e-170] * 16)]  # their squares are zero
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 3)).collect()
    near_zero = neighbours.nearest_neighbours(table, table.where("vec_id = 904"), 1).first()
    assert near_zero.id == 905
    assert neighbours.nearest_neighbours(table.limit(0), table).isEmpty()
    hits = 0
    for q in range(3, 400, 100):
        others = np.vstack([vectors, np.zeros((2, 16))])
        distance, ids = np.linalg.norm(others - vectors[q], axis=1), np.append(np.arange(400), [904, 905])
        exact = [i for i in ids[np.lexsort((ids, distance))] if i != q][:10]
        hits += len(set(exact) & {r.id for r in found if r.query_id == q})
    assert len(found) == 40 and hits >= 36


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<head><title>T</title><p>Text", "Text"),
        ("<html><head><meta charset=utf-8><style>p {}</style>\n Text <b>bold</b>", "Text bold"),
        ("<head><noscript><img src=a></noscript><title>T</title></head><body>Text", "Text"),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold", "Let x=2 hold"),
        ("<p>A<svg><title/><defs><text>no</text></defs><text x='1'>Label</text><desc>no</desc><g>no</g></svg>B", "A\nLabel\nB"),
        ("<svg><path d='M0'><div>After</div>", "After"),
        ("<p hidden><svg><text>no</text></svg></p>Text", "Text"),
        ("Size:<select><option>S<option selected>M<option>L</select>left", "Size: M left"),
        ("<li><select><option disabled>Choose</option><option>S</option></select>", "- S"),
        ("<select><option selected disabled hidden>Choose<option>S</select>", "Choose"),
        ("<select multiple><option>S<option>L</select>", "S\nL"),
        ("<table><tr><td rowspan=2>A<td>b<td>c<tr><td>d<td>e<tr><td>f</table>", "A  b  c\n   d  e\nf"),
        ("<table><tr><td>A<td rowspan=0>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "A  b  c\nd     e\nf     g"),
        ("<table><tr><td colspan=2 rowspan=2>AB<td>c<tr><td>d</table>", "AB  c\n    d"),
        ("<style>.h, #i {display : none} p{color:red} @media print{.s{display:none}}</style><p class='a h'>no<p id=i>no<p class=s>yes", "yes"),
        ("<style>.h{display:none}.h{display:block}</style><p class=h>yes", "yes"),
        ("<style>em{visibility:hidden}</style><p>a <em>no</em> b <em style='visibility:visible'>c</em>", "a b c"),
    ],
)
def test_page_text_shows_what_readers_see(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    ("headers", "encode"),
    [
        ("Content-Encoding: gzip", gzip.compress),
        ("Content-Encoding: deflate", zlib.compress),
        ("Content-Encoding: deflate", lambda b: zlib.compress(b, wbits=-15)),
        ("Transfer-Encoding: chunked", lambda b: b"5;x=y\r\n" + b[:5] + b"\r\n%X\r\n" % len(b[5:]) + b[5:] + b"\r\n0\r\n\r\n"),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", lambda b: b"%x\r\n" % len(gzip.compress(b, mtime=0)) + gzip.compress(b, mtime=0) + b"\r\n0\r\n\r\n"),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", bytes),
    ],
)
def test_archived_text_is_read_without_its_codings(headers, encode):
    stored = encode(b"<p>Plain text of a page")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + stored
    metadata, conversion = _derive("<urn:1>", block)
    assert conversion[-1] == "Plain text of a page"
    assert metadata[3] == digest(stored)


@pytest.mark.parametrize(
    ("content_type", "payload", "text"),
    [
        ("text/html; charset=windows-1251", "<p>Привет".encode("cp1251"), "Привет"),
        ("text/html", "<meta charset='windows-1251'><p>Привет".encode("cp1251"), "Привет"),
        ("text/html", "<meta http-equiv=a content='text/html; charset=koi8-r'><p>Привет".encode("koi8-r"), "Привет"),
        ("text/html; charset=utf-8", "<meta charset=koi8-r><p>Привет".encode(), "Привет"),
        *((f"text/plain; charset={c}", b"plain +2AA- text", None) for c in ("utf-7", "idna", "undefined", "hex", "punycode", "none", "unicode_escape")),
        ("text/plain; charset=utf-16", b"a", None),
        ("image/png", b"x", None),
    ],
)
def test_no_charset_stops_the_job(content_type, payload, text):
    records = list(_derive("<urn:1>", f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n".encode() + payload))
    assert "source-set-cookie: a\r\nsource-set-cookie: b\r\n" in records[0][-1]
    assert len(records) == 1 + content_type.startswith("text/")
    assert all(r[-1].encode() is not None for r in records)
    assert text is None or records[1][-1] == text


def test_a_record_is_written_with_its_length_and_source(spark):
    rows = [("response", "<urn:1>", "http://a/", None, bytearray("HTTP/1.1 200 OK\r\n\r\n<p>é".encode()), "clash")]
    made = derive_records(spark.createDataFrame(rows, "warc_type string, record_id string, target_uri string, date timestamp, block binary, refers_to string"))
    text = made.select(serialized(made)).where("warc_type = 'conversion'").first()[0]
    head, _, block = text.partition("\r\n\r\n")
    assert head.startswith("WARC/1.1\r\nWARC-Type: conversion\r\n") and "WARC-Refers-To: <urn:1>" in head
    assert "Content-Length: 2" in head and "WARC-Date" not in head and block == "é\r\n\r\n"
    assert derive_records(spark.createDataFrame(rows, "warc_type string, record_id string, target_uri string, date timestamp, block binary, x string").limit(0)).isEmpty()


def test_page_text_and_archived_responses(spark):
    html = "<p>One<p hidden>no</p><ul><li>a<li>b</ul><table><tr><td>Pear<td>1<tr><td>Fig<td>22</table>"
    assert visible_text(html) == "One\n\n- a\n- b\n\nPear  1\nFig   22"
    pages = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r.text for r in extract_text(pages).collect()] == [visible_text(html), None, ""]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Kept: yes\r\n\r\n" + html.encode()
    rows = [("response", "<urn:1>", "http://a/", None, bytearray(block)), ("request", "<urn:2>", None, None, None), ("response", None, None, None, None)]
    made = derive_records(spark.createDataFrame(rows, "warc_type string, record_id string, target_uri string, date timestamp, block binary"))
    by_type = {r.warc_type: r for r in made.collect() if r.refers_to == "<urn:1>"}
    assert by_type["conversion"].block == visible_text(html)
    assert "source-x-kept: yes" in by_type["metadata"].block
    assert made.count() == 4
