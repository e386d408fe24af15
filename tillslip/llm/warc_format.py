"""Parse an uncompressed or gzipped web archive (WARC, ISO 28500), starting from any record boundary."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from tillslip.llm.batches import BATCH_BYTES, PORTION_BYTES
from tillslip.llm.storage import open_file

DAMAGED = "damaged"

# Maps output columns to WARC header fields.
FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*\n?")
_GZIP_HEADER = re.compile(rb"\x1f\x8b\x08")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Enough bytes of a gzip member to decompress its first line.
_HEAD_BYTES = 4096


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses consecutive gzip members. A single read never spans two members.

    The most recently read member starts at ``member_offset`` in the file, and at ``member_position`` in the
    decompressed stream.
    """

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self._pending = b""
        self._inflater = None
        self._position = self.member_position = 0
        self._read_to = self.member_offset = file.seek(start)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def _refill(self) -> bool:
        """Refill the input buffer. Reads are aligned so corruption surfaces at the same record from any start offset."""
        if not self._pending:
            self._pending = self._file.read(
                PORTION_BYTES - self._read_to % PORTION_BYTES
            )
            self._read_to += len(self._pending)
        return bool(self._pending)

    def _open_member(self) -> bool:
        while self._refill():
            self._pending = self._pending.lstrip(b"\0")
            if self._pending:
                self._inflater = zlib.decompressobj(_GZIP_WBITS)
                self.member_position, self.member_offset = (
                    self._position,
                    self._read_to - len(self._pending),
                )
                return True
        return False

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and (self._inflater or self._open_member()):
            has_input = self._refill()
            content = self._inflater.decompress(self._pending, len(buffer))
            if self._inflater.eof:
                self._pending, self._inflater = self._inflater.unused_data, None
            elif content or has_input:
                self._pending = self._inflater.unconsumed_tail
            else:
                raise zlib.error("the file ends within a member")
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields up to a blank line, lowercasing names and joining folded lines."""
    fields = []
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since a corrupt length may far exceed the file size."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_record(stream: BinaryIO) -> dict:
    fields = dict(_read_fields(stream))
    record = {column: fields.get(name) for column, name in FIELDS.items()}
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(block := _read_block(stream, int(length))) < int(
        length
    ):
        return record | {"warc_type": DAMAGED}
    if not (status := _STATUS_LINE.match(block)):
        return record | {"payload": block}
    message = io.BytesIO(block)
    message.seek(status.end())
    return record | {
        "status": int(status[1]),
        "headers": _read_fields(message),
        "payload": message.read(),
    }


def _stream_records(stream: BinaryIO) -> Iterator[tuple[int | None, dict]]:
    """Yield ``(position, record)`` pairs from the stream. The position is None for a run of invalid data."""
    in_damaged_region = False
    while line := stream.readline(BATCH_BYTES):
        if _VERSION_LINE.fullmatch(line):
            position = stream.tell() - len(line)
            record = _read_record(stream)
        elif line.strip() and not in_damaged_region:
            position, record = None, {"warc_type": DAMAGED}
        else:
            continue
        in_damaged_region = record["warc_type"] == DAMAGED
        yield position, record


def _is_gzipped(file: BinaryIO) -> bool:
    return bool(_GZIP_HEADER.match(file.read(3)))


def _is_gzipped_record_start(head: bytes) -> bool:
    try:
        return bool(
            _VERSION_LINE.match(zlib.decompressobj(_GZIP_WBITS).decompress(head, 16))
        )
    except zlib.error:
        return False


def guess_record_start(path: str, start: int, end: int | None = None) -> int | None:
    """Return the first offset in ``[start, end)`` that looks like a record start. It may be inside a payload."""
    with open_file(path) as file:
        gzipped, end = _is_gzipped(file), min(end or file.size(), file.size())
        for offset in range(start, end, BATCH_BYTES):
            search_bytes = min(BATCH_BYTES, end - offset)
            window = file.read_at(search_bytes + _HEAD_BYTES, offset)
            for pos in map(
                re.Match.start,
                (_GZIP_HEADER if gzipped else _VERSION_LINE).finditer(window),
            ):
                if pos < search_bytes and (
                    not gzipped
                    or _is_gzipped_record_start(window[pos : pos + _HEAD_BYTES])
                ):
                    return offset + pos
    return None


def iter_records(path: str, start: int) -> Iterator[tuple[int | None, dict]]:
    """Yield ``(offset, record)`` pairs from ``start``. The offset is None if a read cannot start at that record."""
    with open_file(path) as unbuffered:
        gzipped = _is_gzipped(unbuffered)
        file = io.BufferedReader(unbuffered, BATCH_BYTES)
        if not gzipped:
            file.seek(start)
            yield from _stream_records(file)
            return
        while start is not None:
            reader = _GzipMemberReader(file, start)
            try:
                for position, record in _stream_records(
                    io.BufferedReader(reader, PORTION_BYTES)
                ):
                    yield (
                        reader.member_offset
                        if position == reader.member_position
                        else None
                    ), record
                return
            except zlib.error:
                yield None, {"warc_type": DAMAGED}
                start = guess_record_start(path, reader.member_offset + 1)
