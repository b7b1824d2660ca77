"""Reading WARC archive files record by record (runs inside Spark tasks).

A WARC file is a sequence of records, each a ``WARC/1.x`` line, header lines,
a blank line and ``Content-Length`` bytes of block. Archives are usually
gzipped one record per gzip member; Python's gzip reader walks the members
as one stream, so the whole file is never held in memory. For records whose
block is an HTTP message (``application/http``) the payload is the body
after the HTTP headers, with chunked transfer and gzip/deflate content
encoding undone; a body that is wrongly marked as encoded stays as sent. A
record marked ``WARC-Truncated`` with no body bytes has a NULL payload.
"""

from __future__ import annotations

import gzip
import io
import zlib
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import BinaryIO, Iterator

from linkloom.functions.storage import PatientFile

try:
    import zstandard
except ImportError:  # optional: zstd-encoded bodies are then left as stored
    zstandard = None


#: What decompressing a body that is not compressed, or cut off, can raise.
BAD_BODY = (OSError, EOFError, zlib.error) + ((zstandard.ZstdError,) if zstandard else ())


class ArchiveError(Exception):
    """A file that cannot be read to its end."""


@contextmanager
def open_archive(path: str, start: int = 0, end: int | None = None) -> Iterator[BinaryIO]:
    """Open an archive; gzip is detected by its magic bytes and short storage failures are waited out.

    With ``start`` or ``end`` only the gzip members that begin in that range are read.
    """
    with io.BufferedReader(PatientFile(path), 1 << 20) as raw:
        yield unzipped(raw) if start == 0 and end is None else io.BufferedReader(GzipMembers(raw, start, end))


def unzipped(raw: BinaryIO) -> BinaryIO:
    """The stream itself, or its unpacked bytes when it starts like a gzip file."""
    head = raw.read(2)
    raw.seek(0)
    return gzip.GzipFile(fileobj=raw, mode="rb") if head == b"\x1f\x8b" else raw


class GzipMembers(io.RawIOBase):
    """The unpacked bytes of the gzip members that begin in a range of a file.

    ``ends`` pairs, for each member read to its end, how many bytes were
    unpacked up to there with the place in the file.
    """

    def __init__(self, raw: BinaryIO, start: int = 0, end: int | None = None) -> None:
        raw.seek(start)
        self.raw, self.place, self.end = raw, start, end
        self.unpacker, self.packed, self.ready = None, b"", b""
        self.unpacked, self.ends = 0, []

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.ready:
            self.packed = self.packed or self.raw.read(1 << 16)
            if self.unpacker is None:
                between = len(self.packed) - len(self.packed.lstrip(b"\0"))  # zeros may fill up a file
                self.packed, self.place = self.packed[between:], self.place + between
                if between and not self.packed:
                    continue
                if not self.packed or (self.end is not None and self.place >= self.end):
                    return 0
                self.unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
            if not self.packed:
                raise EOFError("file ends inside a gzip member")
            self.ready = self.unpacker.decompress(self.packed)
            self.place += len(self.packed) - len(self.unpacker.unused_data)
            self.packed = self.unpacker.unused_data
            self.unpacked += len(self.ready)
            if self.unpacker.eof:
                self.ends.append((self.unpacked, self.place))
                self.unpacker = None
        size = min(len(buffer), len(self.ready))
        buffer[:size], self.ready = self.ready[:size], self.ready[size:]
        return size


def next_member(raw: BinaryIO, start: int, end: int) -> int | None:
    """Where the first gzip member that begins with a WARC record starts in a range of a file."""
    magic, step = b"\x1f\x8b\x08", 1 << 20
    for low in range(start, end, step):
        raw.seek(low)
        held = raw.read(min(step, end - low) + len(magic) - 1)
        at = held.find(magic)
        while at >= 0:
            raw.seek(low + at)
            try:
                if zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(raw.read(4096), 5) == b"WARC/":
                    return low + at
            except zlib.error:  # packed data that looks like the start of a member
                pass
            at = held.find(magic, at + 1)
    return None


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict, bytes]]:
    """Yield ``(headers, block)`` per record; headers have lower-case names."""
    while True:
        line = stream.readline()
        if not line:
            return
        if line in (b"\r\n", b"\n"):
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"expected a WARC record header, found {line[:40]!r}")
        headers: dict[str, str] = {}
        while True:
            h = stream.readline()
            if not h:
                raise ArchiveError("file ends inside a record header")
            if h in (b"\r\n", b"\n"):
                break
            name, _, value = h.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        try:
            length = int(headers.get("content-length", "0"))
        except ValueError as e:
            raise ArchiveError("bad Content-Length") from e
        if length < 0:
            raise ArchiveError("bad Content-Length")
        block = stream.read(length)
        if len(block) < length:
            raise ArchiveError(f"file ends inside a record block ({len(block)} of {length} bytes)")
        yield headers, block


def _dechunk(body: bytes) -> bytes:
    """Join the chunks of a body; ValueError if it is not chunked. A body cut off in a chunk keeps its rest."""
    out = bytearray()
    pos = 0
    while pos < len(body):
        end = body.find(b"\r\n", pos)
        digits = body[pos:end].split(b";")[0].strip() if end >= 0 else b""
        if not digits or digits.strip(b"0123456789abcdefABCDEF"):
            raise ValueError("no chunk size")
        size = int(digits, 16)
        if size == 0:
            break
        out += body[end + 2 : end + 2 + size]
        pos = end + 2 + size + 2
    return bytes(out)


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("gzip", "x-gzip"):
        return gzip.decompress(body)
    if encoding == "deflate":
        return _inflate(body)
    if encoding == "zstd" and zstandard is not None:
        return zstandard.ZstdDecompressor().decompressobj().decompress(body)
    return body


def undo_encodings(body: bytes, headers: dict) -> tuple[bytes, bool]:
    """The body without the transfer and content encoding its headers name, and
    whether it had them. An encoding that the body does not have is skipped."""
    fits = True
    if "chunked" in headers.get("transfer-encoding", "").lower():
        try:
            body = _dechunk(body)
        except ValueError:
            fits = False
    try:
        return _decompress(body, headers.get("content-encoding", "").lower()), fits
    except BAD_BODY:
        return body, False


def http_message(block: bytes) -> tuple[dict, bytes, int | None]:
    """Split an HTTP message into (headers, body as sent, status)."""
    split = block.find(b"\r\n\r\n")
    if split < 0:
        return {}, b"", None
    head, body = block[:split], block[split + 4 :]
    lines = head.decode("iso-8859-1").split("\r\n")
    status = None
    first = lines[0].split(" ")
    if first and first[0].startswith("HTTP/") and len(first) > 1 and first[1].isdigit():
        status = int(first[1])
    headers = {}
    for h in lines[1:]:
        name, _, value = h.partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, body, status


def http_body(block: bytes) -> tuple[dict, bytes, int | None]:
    """Split an HTTP message into (headers, decoded body, status)."""
    headers, body, status = http_message(block)
    return headers, undo_encodings(body, headers)[0], status


def _inflate(body: bytes) -> bytes:
    """HTTP 'deflate' is zlib-wrapped by the standard, raw deflate in practice."""
    try:
        return zlib.decompress(body)
    except zlib.error:
        return zlib.decompress(body, -zlib.MAX_WBITS)


def parse_warc_date(text: str | None) -> datetime | None:
    """The date in UTC; None when it is missing or malformed."""
    if not text:
        return None
    try:
        return datetime.fromisoformat(text.strip().replace("Z", "+00:00")).astimezone(timezone.utc)
    except (ValueError, OverflowError):
        return None


class _Counted:
    """A stream of records that counts the bytes read and tells when the two line breaks behind a record are read."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.size, self.breaks, self.closes = stream, 0, 0, None

    def read(self, size: int) -> bytes:
        data = self.stream.read(size)
        self.size += len(data)
        self.breaks = 0
        return data

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.size += len(line)
        self.breaks = self.breaks + 1 if line in (b"\r\n", b"\n") else 3
        if self.breaks == 2 and self.closes:
            self.closes()
        return line


def resume_point(content: bytes) -> tuple[int, int]:
    """Up to which byte a damaged archive can be kept, and how many records lie before it.

    In a plain file that is the end of the last whole record with the two line
    breaks behind it, in a gzipped one the end of the last member at which such
    a record ends too.
    """
    packed = content[:2] == b"\x1f\x8b"
    members = GzipMembers(io.BytesIO(content))
    stream = _Counted(io.BufferedReader(members) if packed else io.BytesIO(content))
    ends = {0: 0}
    try:
        for kept, _ in enumerate(iter_records(stream), 1):
            ends[stream.size] = kept
            stream.closes = lambda kept=kept: ends.update({stream.size: kept})
    except (ArchiveError, *BAD_BODY):
        pass  # the records before this point are known
    places = dict(members.ends) if packed else {end: end for end in ends}
    at = max((end for end in ends if end in places), default=0)
    return places.get(at, 0), ends[at]


def record_row(headers: dict, block: bytes) -> dict:
    """The output fields of one record."""
    truncated = "warc-truncated" in headers
    content_type = None
    status = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, payload, status = http_body(block)
        content_type = http_headers.get("content-type")
    else:
        payload = block
    if truncated and not payload:
        payload = None
    return {
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "warc_date": parse_warc_date(headers.get("warc-date")),
        "content_type": content_type,
        "http_status": status,
        "payload": payload,
    }
