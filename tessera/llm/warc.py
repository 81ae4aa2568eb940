"""WARC derivatives: each archived response becomes a metadata record and a plain-text conversion record.

Both name the response they refer to.  The metadata record keeps the response's HTTP headers and digests; the conversion
record holds the page's visible text.  Ids are derived from the response's id, so a second run writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = "warc_type string, record_id string, refers_to string, target_uri string, block_digest string, text string, record binary, problem string"
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head|title)\b.*?</\1\s*>", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_BREAKS = re.compile(r"<(?:br|hr|/?(?:p|div|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|blockquote|pre))\b[^>]*>", re.I)
_TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[\s]*")
_CHARSET = re.compile(rb"charset=[\"']?([A-Za-z0-9_.:-]+)", re.I)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_headers(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and the named fields of a header block, folded lines joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, found, value in (line.partition(":") for line in lines) if found]


def build_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC/1.1 record; length and block digest are added."""
    lines = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    clean = lambda value: re.sub(r"[\r\n]+", " ", value)
    return b"WARC/1.1\r\n" + "".join(f"{n}: {clean(v)}\r\n" for n, v in lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def split_record(record: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Fields and block of one WARC record; ValueError says what is wrong with it."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = split_headers(head)
    if not found or not version.startswith("WARC/"):
        raise ValueError("no WARC header")
    length = {n.lower(): v for n, v in fields}.get("content-length", "")
    if not length.isdecimal() or int(length) > len(rest):
        raise ValueError("block shorter than Content-Length" if length.isdecimal() else "no Content-Length")
    return fields, rest[: int(length)]


def visible_text(page: str) -> str:
    """Title and text of an HTML page, one line for each block element."""
    title = _TITLE.search(page)
    body = _TAGS.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page)))
    whole = html.unescape((title[1] + "\n" if title else "") + body)
    return _LINES.sub("\n", _SPACES.sub(" ", whole)).strip()


def _payload_text(kind: str, coding: str, payload: bytes) -> str | None:
    if coding in ("gzip", "x-gzip"):
        payload = gzip.decompress(payload)
    elif coding == "deflate":
        payload = zlib.decompress(payload)
    if not (kind.startswith("text/") or "html" in kind):
        return None
    charset = _CHARSET.search(kind.encode()) or _CHARSET.search(payload[:1024])
    try:
        page = payload.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    return visible_text(page) if "html" in kind else page


def derive(record: bytes) -> list[tuple]:
    """Rows (in the order of COLUMNS) made from one record."""
    fields, block = split_record(record)
    named = {n.lower(): v for n, v in fields}
    if named.get("warc-type", "").lower() != "response":
        return []
    source = named.get("warc-record-id")
    if not source:
        raise ValueError("no WARC-Record-ID")
    head, _, payload = block.partition(b"\r\n\r\n")
    status, http = split_headers(head)
    web = {n.lower(): v for n, v in http}
    uri, payload_digest = named.get("warc-target-uri", ""), named.get("warc-payload-digest") or digest(payload)
    links = [("WARC-Refers-To", source), ("WARC-Target-URI", uri), ("WARC-Date", named.get("warc-date", "")), ("WARC-Refers-To-Payload-Digest", payload_digest)]

    def row(kind: str, content: str, body: bytes, text: str | None) -> tuple:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source)}>"
        made = build_record([("WARC-Type", kind), ("WARC-Record-ID", own), *links, ("Content-Type", content)], body)
        return kind, own, source, uri, digest(body), text, made, None

    about = [("status", status), *[(f"http-{n.lower()}", v) for n, v in http], ("source-block-digest", named.get("warc-block-digest") or digest(block)), ("source-payload-digest", payload_digest)]
    rows = [row("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in about).encode(), None)]
    try:
        text = _payload_text(web.get("content-type", "text/html").lower(), web.get("content-encoding", "").lower(), payload)
    except (OSError, EOFError, zlib.error) as error:
        return [*rows, ("conversion", None, source, uri, None, None, None, f"payload: {error}")]
    return rows if text is None else [*rows, row("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), text)]


def build_derivatives(records: DataFrame, key: str, record: str = "record") -> DataFrame:
    """``key`` and the columns of COLUMNS for the records made from each response in the binary column ``record``.

    Records of other types give no rows.  A null, broken or nameless record gives one row that states the problem, as
    does a response whose payload cannot be unpacked (beside its metadata).  Other columns of the input are not read.
    """

    @F.arrow_udf(f"array<struct<{COLUMNS.replace(' ', ': ').replace(',:', ',')}>>")
    def convert(column: pa.Array) -> pa.Array:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        shape = pa.list_(pa.struct([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in COLUMNS.split(", ")]))
        out = []
        for value in column:
            try:
                rows = derive(value.as_py() or b"")
            except ValueError as error:
                rows = [(None,) * 7 + (str(error),)]
            out.append([dict(zip(names, r)) for r in rows])
        return pa.array(out, shape)

    return records.select(F.col(key), F.inline(convert(F.col(record))))
