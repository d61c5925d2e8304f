"""Text helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (Java regex \s: space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"


def utf8_text(col: Column) -> Column:
    """Bytes (or text) as UTF-8 text; invalid sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(col.cast("string"))


def trim_space(col: Column) -> Column:
    """Strip white space of every kind from both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_text(col: Column) -> Column:
    """Trimmed text with the empty string turned into NULL."""
    return F.nullif(trim_space(col), F.lit(""))


def normalize_name(col: Column) -> Column:
    """Case- and padding-insensitive form of a name: trimmed and lower-cased."""
    return F.lower(trim_space(col))


def normalize_category(col: Column) -> Column:
    """Category label as compared in reports: trimmed and upper-cased."""
    return F.upper(trim_space(col))


def count_char(col: Column, char: str) -> Column:
    """How many times ``char`` (one code point) occurs in the text."""
    return F.char_length(col) - F.char_length(F.replace(col, F.lit(char), F.lit("")))
