"""Quality rules whose cutoffs come with a guarantee.

Rules compare simple rates of a text (symbols per word, share of repeated lines
and so on) with cutoffs. How strict the cutoffs may be is decided on labelled
documents, separately for each stratum such as a language: strictness levels
are tried from the loosest on, and a level is accepted only if an exact binomial
test shows that it rejects less than ``max_false_rejection`` of the good
documents. The first level that fails ends the sequence, so trying several
levels needs no correction; the error probability is divided by the number of
strata, so that with probability ``confidence`` the promise holds in all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.tables import arrow_function, materialize, table, with_results
from shroud.llm.words import repeats, sums, window_hashes, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_IS_CAPITAL = np.zeros(256, bool)
_IS_CAPITAL[65:91] = True
_IS_MARK = np.zeros(256, bool)
_IS_MARK[[ord("!"), ord("?")]] = True

#: Rates of a text as fractions of two counts, and the cutoffs above which each strictness level rejects it, loosest first.
RATES: dict[str, tuple[str, str]] = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "marks_per_word": ("n_marks", "n_words"),
}
LEVELS: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (2.5, 2.0, 1.5, 1.0, 0.7, 0.5, 0.4, 0.3),
    "capital_share": (0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6),
    "repeated_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35),
    "marks_per_word": (2.5, 2.0, 1.5, 1.2, 1.0, 0.8, 0.7, 0.6),
}


def text_counts(texts: pa.Array) -> pa.Array:
    """The ``COUNTS`` of each text, as a struct array."""
    parts: dict[str, list[np.ndarray]] = {c: [] for c in COUNTS}
    for w in words(texts):
        newline = w.data == 10
        first_byte = (w.data & 0xC0) != 0x80
        at = w.windows(REPEAT_WINDOW)
        text_of_word = w.text_of_word()
        salt = (text_of_word[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407)
        again = at[repeats(window_hashes(w.hashes(), at, REPEAT_WINDOW) ^ salt)]
        covered = np.zeros(len(w.starts) + 1, np.int64)
        np.add.at(covered, again, 1)
        np.add.at(covered, again + REPEAT_WINDOW, -1)

        breaks = np.flatnonzero(newline)
        line_starts = np.unique(np.concatenate([w.offsets[:-1], breaks + 1]))
        line_starts = line_starts[line_starts < len(w.data)]
        line_ends = np.append(line_starts, len(w.data))[1:]
        line_ends = line_ends - newline[line_ends - 1] if len(line_ends) else line_ends
        with_word = np.searchsorted(w.starts, line_starts) < np.searchsorted(w.starts, line_ends)
        line_starts, line_ends = line_starts[with_word], line_ends[with_word]
        line_text = np.searchsorted(w.offsets, line_starts, "right") - 1
        keys = w.span_hashes(line_starts, line_ends) ^ (line_text.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
        _, firsts = np.unique(keys, return_index=True)
        n_lines = np.bincount(line_text, minlength=w.n_texts)

        parts["n_words"].append(w.counts)
        parts["word_chars"].append(sums(first_byte & w.solid, w.offsets))
        parts["n_symbols"].append(sums(_IS_SYMBOL[w.data], w.offsets))
        parts["n_dup_lines"].append(n_lines - np.bincount(line_text[firsts], minlength=w.n_texts))
        parts["n_repeat_words"].append(sums(np.cumsum(covered[:-1]) > 0, w.first))
        parts["n_lines"].append(n_lines)
        parts["n_capitals"].append(sums(_IS_CAPITAL[w.data], w.offsets))
        parts["n_marks"].append(sums(_IS_MARK[w.data], w.offsets))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(p) if p else [], pa.int64()) for p in parts.values()], list(COUNTS)
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty.

    ``n_repeat_words`` counts the words in windows of five words that occur at
    least twice in the text, ``n_dup_lines`` the lines equal to an earlier one.
    """
    counts = arrow_function(text_counts, ", ".join(f"{c} long" for c in COUNTS))(F.col(f"`{text}`").cast("string"))
    marked = docs.withColumn("__counts", counts)
    return with_results(marked, {c: F.col(f"__counts.{c}") for c in COUNTS}).drop("__counts")


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def strictest_level(rejected: list[int], n: int, max_rate: float, error: float) -> int:
    """How many levels pass in turn, given the good documents that each one rejects."""
    for level, k in enumerate(rejected):
        if k >= n * max_rate or binomial_at_most(k, n, max_rate) > error:
            return level
    return len(rejected)


def rejected_by(level: int) -> Column:
    """Whether any rate exceeds its cutoff at a level; a rate without a value never does."""
    over = F.lit(False)
    for name, (part, whole) in RATES.items():
        over = over | F.coalesce(F.try_divide(part, whole) > F.lit(LEVELS[name][level]), F.lit(False))
    return over


def fit_levels(
    measured: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    stratum: str = "lang",
    max_false_rejection: float = 0.01,
    confidence: float = 0.95,
) -> DataFrame:
    """The number of accepted strictness levels of each stratum: ``stratum, n_good, level``.

    ``labels`` has ``key`` and ``quality`` (1 for good); of several labels the lowest counts.
    All labelled rows are used. Documents that fail the fixed base rules are left out.
    """
    n_levels = len(next(iter(LEVELS.values())))
    good = (
        labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.min("quality").alias("__quality"))
    ).where("__quality = 1")
    held = measured.where(~base_failed()).join(good, F.col(key) == F.col("__key"), "left_semi")
    counted = held.groupBy(F.col(stratum).cast("string").alias("stratum")).agg(
        F.count(F.lit(1)).alias("n_good"),
        F.array(*(F.count_if(rejected_by(i)) for i in range(n_levels))).alias("rejected"),
    )

    def choose(n: pa.Array, rejected: pa.Array, strata: pa.Array) -> pa.Array:
        rows = zip(n.to_pylist(), rejected.to_pylist(), strata.to_pylist(), strict=True)
        return pa.array([strictest_level(k, m, max_false_rejection, (1 - confidence) / s) for m, k, s in rows], pa.int32())

    # One row a stratum is left here, so counting them in one place is cheap.
    n_strata = F.count(F.lit(1)).over(Window.partitionBy())
    level = arrow_function(choose, "int")("n_good", "rejected", "n_strata")
    return counted.withColumn("n_strata", n_strata).select("stratum", "n_good", level.alias("level"))


def judge(measured: DataFrame, levels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``: whether a document passes the base rules and its stratum's cutoffs.

    A stratum without labelled documents, or with too few to prove anything, has
    no cutoffs: its documents are kept unless they fail the base rules.
    """
    n_levels = len(next(iter(LEVELS.values())))
    chosen = levels.select(F.col("stratum").alias("__stratum"), F.col("level").alias("__level"))
    joined = measured.join(chosen, F.col(f"`{stratum}`").cast("string").eqNullSafe(F.col("__stratum")), "left")
    verdict = F.lit(False)
    for i in range(n_levels):
        verdict = F.when(F.col("__level") == i + 1, rejected_by(i)).otherwise(verdict)
    results = {"base_failed": base_failed(), "kept": ~base_failed() & ~verdict}
    return with_results(joined, results).drop("__stratum", "__level")


def quality_filter(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their counts, ``base_failed`` and ``kept``.

    Texts are measured once: the measured rows are written, then read to fit the cutoffs and to judge.
    """
    return judge_measured(measure(docs), labels)


def judge_measured(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdicts for the rows of ``measure``."""
    written = materialize(measured, "measured", compression="zstd")
    return judge(written, materialize(fit_levels(written, labels), "quality-levels"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    return judge_measured(measure(docs).drop("text"), table(spark, base_dir, "labels"))
