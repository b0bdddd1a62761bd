"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can read the file as a regular
stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, flag and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Builds a seekable file in memory, one frame at a time."""

    def __init__(self, level: int) -> None:
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self.frames: list[bytes] = []

    def add_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self.frames.append(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))

    def finish(self) -> bytes:
        footer = _FOOTER.pack(len(self.frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        return b"".join(
            [*self.frames, _HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)), seek_table]
        )


class SeekableReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = file.read_at(
            num_frames * _ENTRY.size, footer_offset - num_frames * _ENTRY.size
        )
        self._file = file
        self._entries = list(_ENTRY.iter_unpack(seek_table))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[index]
        content = zstandard.decompress(
            self._file.read_at(compressed_size, self._starts[index]), content_size
        )
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} does not match its checksum")
        return content
