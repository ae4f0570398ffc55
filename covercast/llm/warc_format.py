"""Serialisation of WARC 1.1 records and of Zstandard archives with an embedded dictionary.

An archive starts with a skippable frame containing the dictionary. Each record follows in its own
frame, so a reader needs only the dictionary and a record's offset to decompress it.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# The magic numbers of Zstandard's skippable frames, and the one that marks a WARC dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
EMPTY_FRAME = struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC_RANGE[0], 0)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 64
_READ_BYTES = 16 << 10


class Capture(NamedTuple):
    """The id and URL of a fetched page. Either field may be None."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded to prevent header injection."""
        return quote(self.url, safe=punctuation) if self.url else "about:blank"

    def record_id(self, digest: str) -> str:
        """Return a deterministic id, so a revisit in any task can reference its original."""
        return _make_urn(f"{self.uri} {self.page_id} {digest}")


class Record(NamedTuple):
    """A parsed record, with the byte offset and length of its frame in the archive."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in the base32 format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page: Capture, payload: bytes, warc_date: str, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit with no payload if the page duplicates ``original``."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    if not original:
        return _serialize_record(headers, block + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = original.record_id(digest)
    headers["WARC-Refers-To-Target-URI"] = original.uri
    headers["WARC-Refers-To-Date"] = warc_date
    headers["Refers-To-Page-ID"] = original.page_id
    return _serialize_record(headers, block)


def build_warcinfo_record(archive_name: str, warc_date: str) -> bytes:
    """Build the warcinfo record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_urn(f"{archive_name} {warc_date}"),
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: covercast\r\nformat: WARC File Format 1.1\r\n"
    )


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, repeating the records if there are too few."""
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, steps=1
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def read_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield the records of an archive. A corrupt or truncated frame raises an error."""
    data, offset = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(data):
        start = offset
        magic, size = struct.unpack_from(_FRAME_HEADER, data, offset)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            offset += struct.calcsize(_FRAME_HEADER) + size
            if magic == _DICTIONARY_MAGIC:
                dictionary = bytes(data[offset - size : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        chunks = []
        while not frame_decoder.eof:
            if offset == len(data):
                raise ValueError(f"the archive ends inside the record at byte {start}")
            chunks.append(frame_decoder.decompress(data[offset : offset + _READ_BYTES]))
            offset = min(offset + _READ_BYTES, len(data)) - len(
                frame_decoder.unused_data
            )
        headers, body = parse_message(b"".join(chunks))
        yield Record(
            start, offset - start, headers, body[: int(headers["content-length"])]
        )


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _make_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
