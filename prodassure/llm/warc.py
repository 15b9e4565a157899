"""WARC derivatives: metadata and plain-text conversion records of responses.

Both records refer to their response by its id and carry its target, date and
digest, so that a text can be traced to the bytes it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is never text, and elements that end a line.
HIDDEN = frozenset({"script", "style", "template", "noscript"})
BREAKS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main "
    "nav ol p pre section table td th title tr ul".split())
_NAME = re.compile(r"/?[A-Za-z][A-Za-z0-9]*")
_CHARSET = re.compile(r"charset=\"?([\w-]+)", re.I)
_GZIP = b"\x1f\x8b"
_CHUNK_SIZE = re.compile(rb"[0-9A-Fa-f]{1,15}")
DERIVED = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, source_digest string, "
    "block_digest string, content_length long, warc_headers string, content string"
)


def page_text(page: str) -> str:
    """The readable text of an HTML page, one line for each block; one pass, whatever the markup."""
    head, *parts = page.split("<")
    out, hidden = [head], ""
    for part in parts:
        if not hidden and part.startswith("!--"):
            hidden = "-->"
        if hidden == "-->":
            _, closed, text = part.partition("-->")
            if closed:
                hidden = ""
                out.append(text)
            continue
        found = _NAME.match(part)
        name = found[0].lower() if found else ""
        if hidden:
            if name != f"/{hidden}":
                continue
            hidden = ""
        elif name in HIDDEN:
            hidden = name
            continue
        if not name and part[:1] not in ("!", "?", "/"):
            out.append(f"<{part}")  # a less-than sign, not a tag
            continue
        out += ["\n" if name.strip("/") in BREAKS else "", part.partition(">")[2]]
    lines = (" ".join(line.split()) for line in html.unescape("".join(out)).splitlines())
    return "\n".join(line for line in lines if line)


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def header_fields(block: str) -> list[tuple[str, str]]:
    """All header fields in order, repeated ones included; a folded value is joined to one line."""
    fields: list[tuple[str, str]] = []
    for line in block.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        elif colon:
            fields.append((name.strip(), value.strip()))
    return fields


def _values(fields: list[tuple[str, str]], name: str) -> list[str]:
    return [value for field, value in fields if field.lower() == name]


def _first(fields: list[tuple[str, str]], name: str) -> str:
    return next(iter(_values(fields, name)), "")


def _dechunked(payload: bytes) -> bytes:
    """The data of a chunked body; what is no chunk ends it."""
    data, at = [], 0
    while at < len(payload):
        end = payload.find(b"\r\n", at)
        size = payload[at:end].partition(b";")[0].strip() if end >= 0 else b""
        if not _CHUNK_SIZE.fullmatch(size) or int(size, 16) == 0:
            break
        data.append(payload[end + 2 : end + 2 + int(size, 16)])
        at = end + 2 + int(size, 16) + 2
    return b"".join(data)


def _inflated(payload: bytes, coding: str) -> bytes:
    """Unpacked gzip members or deflate data, as far as a truncated payload goes; raises zlib.error on other bytes."""
    data = []
    while payload:
        raw = coding == "deflate" and (payload[0] & 15 != 8 or int.from_bytes(payload[:2], "big") % 31)
        unpack = zlib.decompressobj(-zlib.MAX_WBITS if raw else zlib.MAX_WBITS | 32)
        data.append(unpack.decompress(payload))
        payload = unpack.unused_data if unpack.unused_data[:2] == _GZIP else b""
    return b"".join(data)


def decoded_payload(payload: bytes, fields: list[tuple[str, str]]) -> bytes | None:
    """The payload without its transfer and content codings; None where one of them is unknown or broken.

    Crawlers often store the unpacked payload under its old headers, so data
    that is not chunked or packed, whatever its headers say, is taken as it is.
    """
    codings = lambda name: [coding.strip().lower() for value in _values(fields, name) for coding in value.split(",")]
    if "chunked" in codings("transfer-encoding") and _CHUNK_SIZE.fullmatch(payload.partition(b"\r\n")[0].partition(b";")[0].strip()):
        payload = _dechunked(payload)
    for coding in reversed(codings("content-encoding")):
        if coding in ("", "identity"):
            continue
        if coding not in ("gzip", "x-gzip", "deflate"):
            return None
        if payload.lstrip()[:1] == b"<" if coding == "deflate" else payload[:2] != _GZIP:
            continue  # stored unpacked
        try:
            payload = _inflated(payload, coding)
        except zlib.error:
            return None
    return payload


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response record."""
    head, parted, block = (record or b"").partition(b"\r\n\r\n")
    source_fields = header_fields(head.decode("utf-8", "replace"))
    source = {name.lower(): value for name, value in reversed(source_fields)}
    if not parted or source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    if source.get("content-length", "").isdecimal():
        block = block[: int(source["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    http_text = http.decode("iso-8859-1")
    http_fields = header_fields(http_text)
    charset = _CHARSET.search(_first(http_fields, "content-type"))
    plain = decoded_payload(payload, http_fields)
    try:
        page = (plain or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = (plain or b"").decode("utf-8", "replace")
    response, source_digest = source["warc-record-id"], source.get("warc-payload-digest") or digest(payload)
    about = json.dumps({
        "status": http_text.split("\r\n")[0], "headers": http_fields, "warc_headers": source_fields, "decoded": plain is not None,
    }, ensure_ascii=False)
    rows = []
    for kind, mime, content in (("metadata", "application/json", about), ("conversion", "text/plain; charset=utf-8", page_text(page))):
        body = content.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response} {kind}')}>"
        fields = {
            "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": response,
            "WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date"),
            "WARC-Source-Payload-Digest": source_digest, "WARC-Block-Digest": digest(body),
            "Content-Type": mime, "Content-Length": str(len(body)),
        }
        rows.append({
            "record_id": record_id, "warc_type": kind, "refers_to": response, "target_uri": fields["WARC-Target-URI"],
            "warc_date": fields["WARC-Date"], "source_digest": source_digest, "block_digest": fields["WARC-Block-Digest"],
            "content_length": len(body), "content": body.decode(),
            "warc_headers": "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value)]),
        })
    return rows


def derivatives(responses: DataFrame) -> DataFrame:
    """Two rows for each response in column ``record``, a whole WARC record: its metadata and its text.

    ``warc_headers``, an empty line and ``content`` make up the new record.
    The metadata hold all HTTP and WARC header fields of the response as pairs
    in their order. Chunked, gzip and deflate payloads are unpacked for the
    text; with a coding that cannot be undone the text is empty and the
    metadata say ``"decoded": false``.
    Ids follow from the response's id, so a repeated run gives the same
    records. A null record, one without an id and one that is no response
    have no derivatives.
    """
    names = [field.split()[0] for field in DERIVED.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [row for record in batch.column(0).slice(start, 500).to_pylist() for row in derive(record)]
                kinds = {"content_length": pa.int64()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[name] for row in rows], kinds.get(name, pa.string())) for name in names], names)

    return responses.select(responses["record"].cast("binary").alias("record")).mapInArrow(work, DERIVED)
