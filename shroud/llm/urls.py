"""URL filters with large rule lists.

A rule is a regular expression with the literal tokens that every address it
fits must contain. The rule is filed under the one of them that the fewest
addresses have. An address's tokens then fetch its candidate rules by an equi-join,
and only those run their expressions. Everything is a DataFrame expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.tables import table, with_results

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict, and host with the beginning of a path; they hold for subdomains too.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Words that give away unwanted hosts when they stand alone between dots and hyphens.
UNWANTED_WORDS = {
    "gambling": "bet bets betting bingo blackjack casino casinos gambling jackpot poker roulette slots sportsbook wager",
    "advertising and tracking": "ad ads adclick adserver advert advertising adverts clicktrack popunder popups tracker trackers tracking",
    "pills": "cialis levitra pill pills tramadol viagra xanax",
    "spam": "linkfarm spam spammer spammers",
    "adult": "adult adults camgirls erotic escort escorts hentai nude nudes porn porno sex xxx",
}
#: Those that also give a host away inside a longer word, as no usual word contains them.
UNWANTED_PARTS = "adserver casino doubleclick freebet gambling jackpot popunder porno sportsbook viagra".split()
#: Top-level domains for one unwanted kind only.
UNWANTED_DOMAINS = "adult bet casino poker porn sex xxx".split()
#: Hosts that fight or explain the thing they name are not of its kind.
_AGAINST = "(?<!(?:anti|quit|stop)-)"
_ABOUT = "(?!-?(?:addiction|awareness|education|help|prevention|recovery|therapy))"
#: Letters of a host's overlapping pieces, by which expressions for parts of longer words are filed.
PIECE = 5


def pieces(part: str) -> list[str]:
    """Tokens of every host that contains ``part``, which has at least ``PIECE`` letters."""
    return [f"*{part[i : i + PIECE]}" for i in range(len(part) - PIECE + 1)]


#: Verdict, expression over host and path, and literal tokens, for addresses without a site rule.
PATTERN_RULES = [
    *(
        ("block", rf"^([^/]*[.-])?{_AGAINST}{word}{_ABOUT}[.-]", [word])
        for words in UNWANTED_WORDS.values()
        for word in words.split()
    ),
    *(("block", rf"^[^/]*[.]{domain}(:[0-9]*)?(/|$)", [domain]) for domain in UNWANTED_DOMAINS),
    *(("block", rf"^[^/]*{_AGAINST}{part}{_ABOUT}[^/]*[.]", pieces(part)) for part in UNWANTED_PARTS),
]
_PATTERN_WEIGHT = 0


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, UPPER, LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://`` and for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def _literal(text: str) -> str:
    return "".join(c if c.isalnum() or c in "/-_" else "[" + c + "]" if c not in "^\\[]" else "\\" + c for c in text)


def site_rule(verdict: str, site: str) -> tuple[str, str, list[str], str, int]:
    """A host and path prefix as a rule; the longer one of two wins."""
    host, _, path = site.partition("/")
    pattern = rf"^([^/]*[.])?{_literal(host)}/{_literal(path)}"
    # The last token may go on in the address, unless the prefix ends behind it.
    tokens = re.findall("[a-z0-9]+(?![a-z0-9]*$)", f"{host}/{path}".lower())
    return verdict, pattern, tokens, site, 1 + len(site)


def rule_table(
    spark: SparkSession, sites: Iterable[tuple[str, str]], patterns: Iterable[tuple[str, str, list[str]]]
) -> DataFrame:
    """Rules as ``verdict, pattern, tokens, rule, weight``; of those that fit, the heaviest wins."""
    rows = [site_rule(v, s) for v, s in sites] + [(v, p, t, None, _PATTERN_WEIGHT) for v, p, t in patterns]
    schema = "array<struct<verdict: string, pattern: string, tokens: array<string>, rule: string, weight: int>>"
    rules = F.array(
        *(F.struct(F.lit(v), F.lit(p), F.array(*map(F.lit, t)), F.lit(r), F.lit(w)) for v, p, t, r, w in rows)
    )
    return spark.range(1).select(F.inline(rules.cast(schema)))


def address_tokens(address: Column) -> Column:
    """Runs of ASCII letters and digits in lower case, the host's pieces, and the empty token that every address has."""
    host = F.substring_index(address, "/", 1)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(host) - F.lit(PIECE - 1)))
    parts = F.transform(starts, lambda i: F.concat(F.lit("*"), F.substring(host, i, F.lit(PIECE))))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(_ascii_lower(address), "[^a-z0-9]+"), parts))


def file_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each rule with the ``token`` it is filed under: its rarest in ``tokens``, or the empty one if it has none."""
    listed = rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    wanted = listed.select("token").distinct()
    counts = tokens.join(F.broadcast(wanted), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    chosen = listed.join(counts, "token", "left").groupBy("verdict", "pattern", "rule", "weight")
    return chosen.agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` names the site rule that decided, if one did. Addresses that no rule
    fits get the verdict ``otherwise``. Each distinct address is judged once. The
    rules are sent to all executors, so their list has to fit into memory.
    """
    host, path = host_and_path(F.col(f"`{url}`").cast("string"))
    parted = with_results(pages, {"host": host, "path": path})
    addresses = parted.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    tokens = addresses.select("*", F.explode(address_tokens(F.col("address"))).alias("token"))
    fitting = tokens.join(F.broadcast(file_rules(rules, tokens)), "token").where(F.expr("address rlike pattern"))
    best = fitting.groupBy(F.col("host").alias("__host"), F.col("path").alias("__path")).agg(
        F.max(F.struct("weight", "verdict", "rule")).alias("__best")
    )
    joined = parted.join(best, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
    results = {"rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(otherwise))}
    return with_results(joined, results).drop("__host", "__path", "__best")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES, PATTERN_RULES)).drop("url")
