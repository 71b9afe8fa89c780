"""Finds the records that start in a byte range of an archive, without scanning from the start of the file."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# Gzip member header prefix: two magic bytes and the deflate compression method.
_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
_STEP_BYTES = 16 * 1024
_WINDOW_BYTES = 1024 * 1024

_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record's header fields, with lowercase names, and its content block."""

    fields: dict[str, str]
    block: bytes


class Member(NamedTuple):
    """A gzip member spanning `start` to `end`, or a corrupt byte range if `records` is empty."""

    start: int
    end: int
    records: list[Record]


class Archive:
    """An open `.warc.gz` file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._window_start, self._window = 0, b""

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the members that start in a byte range, each followed by any corrupt range directly after it.

        Reading the file in several ranges yields the same members as reading it in one.
        """
        member = self._first_member(start, end)
        if start == 0 and (member is None or member.start > 0):
            yield from self._damage(0, member or self._next_member(0, self._size))
        while member is not None and member.start < end:
            next_member = self._next_member(member.end, self._size)
            if member.start >= start:
                yield member
                yield from self._damage(member.end, next_member)
            member = next_member

    def _first_member(self, start: int, end: int) -> Member | None:
        """Return a top-level member from which a forward scan reaches every member that starts in the range.

        A payload may itself be an archive, which deflate stores uncompressed, so its nested members
        look valid. However, their chain breaks at the end of the stored block. If a chain breaks that
        early, the search backtracks until it finds an unbroken one; scanning from there skips the payload.
        """
        backtrack_bytes = _STORED_BLOCK_BYTES
        while (
            (member := self._next_member(start, end))
            and start > 0
            and not self._begins_long_chain(member)
        ):
            start = max(start - backtrack_bytes, 0)
            backtrack_bytes = 2 * backtrack_bytes
        return member

    def _begins_long_chain(self, first: Member) -> bool:
        member = first
        while (
            member is not None
            and member.end < self._size
            and member.end - first.start <= _STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _next_member(self, start: int, end: int) -> Member | None:
        for offset in range(start, min(end, self._size), _STEP_BYTES):
            data = self._read(offset, min(_STEP_BYTES, end - offset) + len(_MAGIC) - 1)
            magic_index = data.find(_MAGIC)
            while magic_index >= 0:
                if member := self._member_at(offset + magic_index):
                    return member
                magic_index = data.find(_MAGIC, magic_index + 1)
        return None

    def _member_at(self, start: int) -> Member | None:
        """Return the member at `start` if it decompresses to complete records and passes its checksum, else None."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(offset, _STEP_BYTES)
            offset += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
        records = _parse_records(bytes(content))
        return (
            Member(start, offset - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _damage(self, start: int, next_member: Member | None) -> Iterator[Member]:
        end = self._size if next_member is None else next_member.start
        if start < end:
            yield Member(start, end, [])

    def _read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self._size)
        if offset < self._window_start or end > self._window_start + len(self._window):
            self._window_start, self._window = offset, self._file.read_at(
                _WINDOW_BYTES, offset
            )
        return self._window[offset - self._window_start : end - self._window_start]


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the `Name: value` lines after the first line of a WARC or HTTP header. Duplicate names keep the last value."""
    lines = _FOLDED_LINE.sub(" ", header.decode("utf-8", "replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_records(content: bytes) -> list[Record]:
    """Parse `content` into WARC records, returning an empty list if any part is malformed."""
    records, offset = [], 0
    while offset < len(content):
        header_end = content.find(_BLANK_LINE, offset)
        if header_end < 0 or not _VERSION.match(content, offset):
            return []
        fields = parse_fields(content[offset:header_end])
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            return []
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if not content.startswith(_BLANK_LINE, block_end):
            return []
        records.append(Record(fields, content[block_start:block_end]))
        offset = block_end + len(_BLANK_LINE)
    return records
