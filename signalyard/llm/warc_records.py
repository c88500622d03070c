"""Encode and parse WARC 1.1 records (ISO 28500), using one gzip member per record for random access."""

import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_PREFIX = "sha256:"
_GZIP_LEVEL = 1
_READ_BYTES = 8 << 10


class Capture(NamedTuple):
    """A record's metadata and file position. Revisits report the original's payload size and digest."""

    page_id: int | None
    url: str
    date: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    offset: int
    length: int


CAPTURE_FIELDS = (
    "page_id bigint, url string, date string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, offset bigint, length bigint"
)


def encode_record(
    page: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    """Encode ``page`` (``page_id``, ``url``, ``date``) as a response, or as a revisit if ``original`` is set."""
    block = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        mtime=0,
    )


def read_records(stream: BinaryIO, offset: int = 0) -> Iterator[tuple[Capture, bytes]]:
    """Yield each record's capture and stored payload from a ``stream`` already positioned at ``offset``.

    Raises ``EOFError`` for a truncated record and ``ValueError`` for a payload digest mismatch.
    """
    for record, length in _iter_gzip_members(stream):
        fields, body = _parse_header(record)
        http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
        digest = fields["WARC-Payload-Digest"].removeprefix(_DIGEST_PREFIX)
        if (
            fields["WARC-Type"] == "response"
            and hashlib.sha256(payload).hexdigest() != digest
        ):
            raise ValueError(f"the payload of the record at byte {offset} is damaged")
        page_id, refers_to = (
            int(fields[name]) if name in fields else None
            for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        metadata = fields["WARC-Target-URI"], fields["WARC-Date"], fields["WARC-Type"]
        payload_bytes = int(http_headers["Content-Length"])
        yield Capture(
            page_id, *metadata, refers_to, payload_bytes, digest, offset, length
        ), payload
        offset += length


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['date']} {page['page_id']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each gzip member."""
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = pending or stream.read(_READ_BYTES)
            if not chunk:
                raise EOFError("the archive ends inside a record")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield b"".join(parts), length
