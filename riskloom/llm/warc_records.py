"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import re
import uuid
from typing import NamedTuple

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_bytes long, payload_digest string, payload binary, "
    "refers_to_record string, refers_to long"
)


class Capture(NamedTuple):
    """A record's identity: the 16-byte key its record id is derived from, its page id and URL."""

    key: bytes
    page_id: int | None
    url: str | None

    @property
    def record_id(self) -> str:
        return f"<{uuid.UUID(bytes=self.key, version=3).urn}>"

    @property
    def target(self) -> str:
        """The target URI, with spaces and control characters percent-encoded."""
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", self.url or _PLACEHOLDER_URL
        )


def format_record(
    capture: Capture, date: str, payload: bytes, original: Capture | None
) -> bytes:
    """Serialize a response record, or a headers-only revisit record if ``original`` is given."""
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return _HEADER_TERMINATOR.join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""]
    )


def parse_record(record: bytes) -> dict:
    """Parse a record into the fields of ``RECORD_SCHEMA``.

    Raises ``ValueError`` if the length is wrong or a response's payload does not match its digest.
    """
    warc_header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = _parse_headers(warc_header)
    block = body[: int(fields.get("Content-Length", 0))]
    if (
        not warc_header.startswith(b"WARC/1.")
        or body[len(block) :] != _HEADER_TERMINATOR
    ):
        raise ValueError(f"Not a whole WARC record: {record[:80]!r}")
    http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_header)["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to": refers_to,
    }


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _parse_headers(header: bytes) -> dict[str, str]:
    return dict(line.partition(": ")[::2] for line in header.decode().split("\r\n")[1:])
