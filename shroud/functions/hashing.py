"""Privacy expressions: digests, tokens, masks and email pseudonyms.

All of them are native Spark expressions (``sha2``, ``repeat``, ``substring``),
so they run inside whole-stage code generation with no Python worker, on batch
and streaming frames alike.

Hashing is not anonymity: an unsalted digest of a guessable value can be
reversed by enumeration, and a literal salt is visible in query plans. Token and
pseudonym lengths are parameters so collision risk can be traded against size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shroud.functions.text import count_char, trim_space

# Salt applied to hashed record ids and SSNs when the caller gives none.
DEFAULT_SALT = "default-salt-value"
# Hex characters kept for person tokens and for email pseudonyms.
TOKEN_HEX_CHARS = 16
PSEUDONYM_HEX_CHARS = 8


def salted_sha256(col: Column, salt: str = "") -> Column:
    """Lower-case hex SHA-256 of ``salt`` followed by the value's text form.

    Integers hash as plain decimal digits. NULL stays NULL (``concat`` with a
    NULL is NULL, unlike ``concat_ws`` which would hash the bare salt).
    """
    text = col.cast("string")
    if salt:
        text = F.concat(F.lit(salt), text)
    return F.sha2(text, 256)


def short_token(col: Column, hex_chars: int = TOKEN_HEX_CHARS) -> Column:
    """First ``hex_chars`` hex characters of the unsalted SHA-256 of the text form.

    Unsalted on purpose: equal values give equal tokens in every table, so
    tokens still join.
    """
    return F.substring(F.sha2(col.cast("string"), 256), 1, hex_chars)


def mask_text(col: Column, mask_char: str = "X") -> Column:
    """``mask_char`` repeated once per code point; NULL and '' give NULL.

    Spark counts string length in code points, so an accented letter, an emoji
    or a CJK character each count as one, and spaces are masked too.
    """
    return F.repeat(F.lit(mask_char), F.char_length(F.nullif(col, F.lit(""))))


def pseudonymize_email(
    col: Column,
    hex_chars: int = PSEUDONYM_HEX_CHARS,
    malformed_to_null: bool = False,
) -> Column:
    """Replace the local part of an address by a short hash, keeping the domain.

    NULL or empty gives NULL. Text with exactly one '@' becomes
    ``<hash of local part>@<domain>`` with both parts exactly as stored.
    Other text is returned unchanged, or NULL when ``malformed_to_null``.
    """
    local = F.substring_index(col, "@", 1)
    domain = F.substring_index(col, "@", -1)
    pseudonym = F.concat(F.substring(F.sha2(local, 256), 1, hex_chars), F.lit("@"), domain)
    fallback = F.lit(None).cast("string") if malformed_to_null else col
    return (
        F.when(col.isNull() | (col == F.lit("")), F.lit(None).cast("string"))
        .when(count_char(col, "@") == 1, pseudonym)
        .otherwise(fallback)
    )


def email_domain(col: Column) -> Column:
    """The text after the single '@', trimmed and lower-cased."""
    return F.lower(trim_space(F.substring_index(col, "@", -1)))
