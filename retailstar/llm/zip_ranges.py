"""Read members of ZIP packages by byte ranges, without unpacking or reading the rest."""

from __future__ import annotations

import struct
from dataclasses import dataclass

_END, _END64, _LOCATOR64, _ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
#: The end record and its comment, which has a 16-bit length.
_TAIL = 22 + 0xFFFF


@dataclass
class Member:
    """A stored member: where its local header stands and how many bytes it has."""

    name: str
    header: int
    size: int


class RangeReader:
    """Counted range reads on an open file that can seek."""

    def __init__(self, file, size: int):
        self.file, self.size, self.bytes_read = file, size, 0

    def read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        data = self.file.read(length)
        if len(data) != length:
            raise ValueError(f"file ends at {start + len(data)}, wanted {start + length} bytes")
        self.bytes_read += length
        return data


def _directory(reader: RangeReader) -> tuple[int, int]:
    """Start and size of the central directory, also where only the 64-bit end record can state them."""
    start = max(0, reader.size - _TAIL)
    tail = reader.read(start, reader.size - start)
    end = tail.rfind(_END)
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(_END, 0, end)
    if end < 0:
        raise ValueError("not a ZIP package: no end record")
    size, offset = struct.unpack("<II", tail[end + 12 : end + 20])
    locator = start + end - 20
    if locator >= 0 and (found := reader.read(locator, 20))[:4] == _LOCATOR64:
        end64 = reader.read(int.from_bytes(found[8:16], "little"), 56)
        if end64[:4] != _END64:
            raise ValueError("damaged ZIP package: no 64-bit end record")
        size, offset = struct.unpack("<QQ", end64[40:56])
    return offset, size


def members(reader: RangeReader) -> dict[str, Member]:
    """All members by name; each must be stored, since a range of compressed bytes cannot be read alone."""
    offset, size = _directory(reader)
    data, at, found = reader.read(offset, size), 0, {}
    while at < size:
        if data[at : at + 4] != _ENTRY:
            raise ValueError("damaged ZIP package: bad directory entry")
        method = int.from_bytes(data[at + 10 : at + 12], "little")
        packed, full, name_size, extra_size, comment_size = struct.unpack("<IIHHH", data[at + 20 : at + 34])
        header = int.from_bytes(data[at + 42 : at + 46], "little")
        name = data[at + 46 : at + 46 + name_size].decode()
        extra = data[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # 64-bit values follow for exactly those fields that overflow, in this order.
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + length :]
        if method:
            raise ValueError(f"{name} is compressed as a whole and cannot be read in ranges")
        found[name] = Member(name, header, full)
        at += 46 + name_size + extra_size + comment_size
    return found


def data_start(reader: RangeReader, member: Member) -> int:
    """First byte of the member's data, after its local header."""
    header = reader.read(member.header, 30)
    return member.header + 30 + sum(struct.unpack("<HH", header[26:30]))
