"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any zstd tool can decompress the whole file. The seek table stores frame sizes and checksums, so a
reader can locate and verify a single frame without reading the others.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# The format's magic numbers and layouts.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")
SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class DamagedFileError(ValueError):
    """Raised when a file is truncated or a frame doesn't match its checksum."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. The file is complete after ``finish``."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[tuple[int, int, int]] = []

    def __len__(self) -> int:
        return len(self._entries)

    def add(self, content: bytes) -> None:
        """Write one frame that can be decompressed independently."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` in a skippable frame, followed by the seek table."""
        compressed = self._compressor.compress(metadata)
        self._write(
            SKIPPABLE_HEADER.pack(SKIPPABLE_MAGIC, len(compressed)) + compressed, b""
        )
        seek_table = np.array(self._entries, SEEK_ENTRY_DTYPE).tobytes()
        seek_table += FOOTER.pack(len(self), CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            SKIPPABLE_HEADER.pack(SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Reads individual frames from a stream of ``size`` bytes finalized by a ``FrameWriter``."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        num_frames, flags, magic = FOOTER.unpack(
            self._read(size - FOOTER.size, FOOTER.size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise DamagedFileError("the file doesn't end with a seek table")
        table_size = num_frames * SEEK_ENTRY_DTYPE.itemsize
        self._table = np.frombuffer(
            self._read(size - FOOTER.size - table_size, table_size), SEEK_ENTRY_DTYPE
        )
        self._ends = np.cumsum(self._table["stored"], dtype=np.int64)

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after verifying its size and checksum."""
        content = self._decompress(self._stored(index))
        entry = self._table[index]
        if (len(content), _checksum(content)) != (entry["plain"], entry["checksum"]):
            raise DamagedFileError(f"frame {index} doesn't match its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata that was passed to ``FrameWriter.finish``."""
        return self._decompress(self._stored(-1)[SKIPPABLE_HEADER.size :])

    def _stored(self, index: int) -> bytes:
        length = int(self._table["stored"][index])
        return self._read(int(self._ends[index]) - length, length)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFileError(str(error)) from error

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise DamagedFileError("the file is shorter than its seek table says")
        self._stream.seek(offset)
        return self._stream.read(length)
