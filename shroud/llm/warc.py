"""Derived WARC records: metadata and plain text for archived HTTP responses.

Every response gives a ``metadata`` record with its source's headers and digest,
and, if its content is text, a ``conversion`` record with the visible text. Both
name the response in WARC-Refers-To. Ids depend only on the response's id, so
building an archive's derivatives again gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shroud.llm.page_text import visible_text
from shroud.llm.tables import ship_package

RECORDS = pa.schema(
    [
        ("warc_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.timestamp("us", "UTC")),
        ("source_headers", pa.string()),
        ("source_payload_digest", pa.string()),
        ("content_type", pa.string()),
        ("content_length", pa.int64()),
        ("block_digest", pa.string()),
        ("block", pa.string()),
    ]
)
_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, date timestamp, source_headers string, "
    "source_payload_digest string, content_type string, content_length long, block_digest string, block string"
)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
#: Where pages name their charset themselves, within the first kilobyte.
_META_CHARSET = re.compile(rb"<meta\b[^>]*?charset\s*=\s*[\"']?\s*([\w.:-]+)", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


Headers = list[tuple[str, str]]


def split_response(block: bytes) -> tuple[str, Headers, bytes]:
    """Header lines, headers by lower-case name in their order, and payload of an HTTP response."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    text = head.decode("latin-1")
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return text, [(name.strip().lower(), value.strip()) for name, _, value in pairs], payload


def header(headers: Headers, name: str) -> str:
    """A header's value; that of a repeated one has all of them, parted by commas."""
    return ",".join(v for n, v in headers if n == name)


def unchunked(payload: bytes) -> bytes:
    """Content of a chunked payload; one that was stored without its chunk sizes stays as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(payload, at):
        end = size.end() + int(size[1], 16)
        if end == size.end():
            break
        parts.append(payload[size.end() : end])
        at = end + 2
    return b"".join(parts) if parts or size else payload


def inflated(payload: bytes) -> bytes:
    """Content of a gzip or deflate payload, as far as it is whole; one that was stored unpacked stays as it is."""
    for bits in (47, -15):  # with a header of gzip or zlib, and without one
        parts, unpack = [], zlib.decompressobj(bits)
        try:
            for start in range(0, len(payload), 4096):
                piece = payload[start : start + 4096]
                while piece:
                    parts.append(unpack.decompress(piece))
                    piece = unpack.unused_data
                    if unpack.eof:
                        unpack = zlib.decompressobj(bits)
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return payload


def decoded(payload: bytes, headers: Headers) -> bytes | None:
    """The payload without its transfer and content codings; None if one of them is unknown."""
    codings = f"{header(headers, 'content-encoding')},{header(headers, 'transfer-encoding')}".lower().split(",")
    for coding in map(str.strip, reversed(codings)):
        if coding == "chunked":
            payload = unchunked(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
        elif coding not in ("", "identity", "utf-8", "none"):
            return None
    return payload


def as_text(payload: bytes, charset: str) -> str:
    """The payload in its charset, or in UTF-8 if that is unknown or isn't one of text; bad bytes become U+FFFD."""
    try:
        text = payload.decode(charset, "replace")
        text.encode()
        return text
    except (LookupError, ValueError):
        return payload.decode("utf-8", "replace")


def payload_text(payload: bytes, content_type: str) -> str | None:
    """Visible text of an HTML page, other text as it is; None for other content.

    The charset is that of the header, else the one that a page names, else UTF-8.
    """
    kind = re.split("[;,]", content_type)[0].strip().lower()
    if kind and not kind.startswith("text/") and kind != "application/xhtml+xml":
        return None
    is_page = kind == "text/html" or not kind.startswith("text/")
    named, own = _CHARSET.search(content_type), _META_CHARSET.search(payload[:1024]) if is_page else None
    text = as_text(payload, named[1] if named else own[1].decode() if own else "utf-8")
    return visible_text(text) if is_page else text


def _derive(source: str | None, block: bytes) -> Iterator[tuple[str, str | None, str, str, str, str]]:
    head, headers, payload = split_response(block)
    payload_digest = digest(payload)
    content = decoded(payload, headers)
    text = None if content is None else payload_text(content, header(headers, "content-type"))
    fields = [("payload-digest", payload_digest), ("payload-length", len(payload)), *headers]
    described = "".join(f"source-{name}: {value}\r\n" for name, value in fields)
    kinds = [("metadata", "application/warc-fields", described)]
    if text is not None:
        kinds.append(("conversion", "text/plain; charset=utf-8", text))
    for kind, content_type, content in kinds:
        name = None if source is None else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{kind}')}>"
        yield kind, name, head, payload_digest, content_type, content


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of WARC responses.

    ``responses`` has ``warc_type, record_id, target_uri, date`` and ``block``, the
    HTTP response as bytes; other columns are ignored, and so are records of
    other types. A null block counts as empty, and a response without an id
    gives records without ids.
    """
    ship_package(responses.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for r in batch.slice(start, 500).to_pylist():
                    for kind, name, head, payload, content_type, text in _derive(r["record_id"], r["block"] or b""):
                        content = text.encode()
                        where = (kind, name, r["record_id"], r["target_uri"], r["date"], head, payload)
                        rows.append((*where, content_type, len(content), digest(content), text))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)

    slim = responses.where(F.lower("warc_type") == "response").select("record_id", "target_uri", "date", "block")
    return slim.mapInArrow(run, _SCHEMA)


def serialized(records: DataFrame) -> Column:
    """A record as it stands in a WARC file; headers without a value are left out."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", records.warc_type),
        line("WARC-Record-ID", records.record_id),
        line("WARC-Refers-To", records.refers_to),
        line("WARC-Target-URI", records.target_uri),
        line("WARC-Date", F.date_format(records.date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Block-Digest", records.block_digest),
        line("Content-Type", records.content_type),
        line("Content-Length", records.content_length.cast("string")),
        F.lit("\r\n"),
        records.block,
        F.lit("\r\n\r\n"),
    )
