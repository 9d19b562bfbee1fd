"""WARC derivatives: a metadata record and a plain-text conversion record for each response."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.session import ship_by_value

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
REST = r"""\b(?:[^>"']++|"[^"]*"|'[^']*')*+>"""
BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|"
    r"section|table|td|th|title|tr|ul)" + REST,
    re.I,
)
TAG = re.compile(r"""<[/!?a-z](?:[^>"']++|"[^"]*"|'[^']*')*+>|<[/!?a-z][^>]*>""", re.I)
CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)

COLUMNS = "source_id string, record_type string, record_id string, target_uri string, block_digest string, record binary"


def page_text(page: str) -> str:
    """The visible text of an HTML page: a line for each block, white space collapsed."""
    broken = TAG.sub("", BREAK.sub("\n", HIDDEN.sub("", page)))
    lines = (" ".join(line.split()) for line in html.unescape(broken).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_http(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; no blank line means no body."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, found, v in (line.partition(":") for line in lines) if found], body


def joined_chunks(body: bytes) -> bytes:
    """A chunked body in one piece, as far as it was received. A body without chunks stays as it
    is: many archives join them but keep the header."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        end = size.end() + int(size[1], 16)
        if not b"\r\n".startswith(body[end : end + 2]):
            break
        parts.append(body[size.end() : end])
        at = end + 2
        if end == size.end():
            break
    return b"".join(parts) if parts else body


def inflated(body: bytes) -> bytes:
    """What a gzip or deflate body holds, as far as it can be read; another body as it is."""
    parts, rest = [], body
    while len(rest) > 1:
        stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            for start in range(0, len(rest), 1 << 16):
                parts.append(stream.decompress(rest[start : start + (1 << 16)]))
        except zlib.error:
            break
        rest = stream.unused_data
    if parts:
        return b"".join(parts)
    bare = zlib.decompressobj(-zlib.MAX_WBITS)  # some servers leave out the header of deflate
    try:
        page = bare.decompress(body)
    except zlib.error:
        return body
    return page if bare.eof else body


def body_text(body: bytes, content_type: str) -> str:
    """A body decoded as its header says, or as UTF-8; what cannot be decoded is marked."""
    named = CHARSET.search(content_type)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def record(kind: str, source_id: str, uri: str, date: str, content_type: str, block: bytes, more: list[tuple[str, str]]) -> tuple:
    """One record; its id follows from the source's, so that a rerun makes the same records."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", date), ("WARC-Target-URI", uri),
        ("WARC-Refers-To", source_id), *more, ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return source_id, kind, record_id, uri, digest(block), head.encode() + block + b"\r\n\r\n"


def derivatives(source_id: str, uri: str | None, date: str | None, message: bytes | None) -> list[tuple]:
    uri, date = uri or "", date or "1970-01-01T00:00:00Z"
    status, headers, body = split_http(message or b"")
    named = lambda name: ",".join(v for k, v in headers if k.lower() == name).lower()
    content_type = next((v for k, v in headers if k.lower() == "content-type"), "")
    if "chunked" in named("transfer-encoding"):
        body = joined_chunks(body)
    page = body
    for coding in named("content-encoding").split(","):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            page = inflated(page)
    text = body_text(page, content_type)
    title = TITLE.search(text)
    about = [
        ("source-status", status), *[(f"source-header-{k.lower()}", v) for k, v in headers],
        ("source-payload-digest", digest(body)), ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
    ]
    plain = page_text(text) if "html" in content_type.lower() or text.lstrip()[:1] == "<" else text
    source = [("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date)]
    return [
        record("metadata", source_id, uri, date, "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about).encode(), source),
        record("conversion", source_id, uri, date, "text/plain; charset=utf-8", plain.encode("utf-8", "replace"), source),
    ]


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response (``record_id``, ``target_uri``, ``warc_date``, ``http``:
    the whole HTTP message): ``source_id``, ``record_type``, ``record_id``, ``target_uri``,
    ``block_digest`` and ``record``, the bytes to append to a WARC file.

    Both records refer to the response and keep its address and date; the metadata record also
    keeps its status, headers and payload digest (of the body with its chunks joined, still
    compressed). Gzip and deflate bodies are read as far as they go. Null or empty messages give an empty text,
    rows without a record id are left out, and repeated rows give repeated records.
    """
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.binary()]
        names = [column.split()[0] for column in COLUMNS.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256).to_pylist()
                made = [d for r in rows for d in derivatives(r["record_id"], r["target_uri"], r["warc_date"], r["http"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*made), kinds)], names)

    wanted = responses.where("record_id IS NOT NULL").selectExpr(
        "string(record_id)", "string(target_uri)", "string(warc_date)", "binary(http) AS http"
    )
    return wanted.mapInArrow(run, COLUMNS)
