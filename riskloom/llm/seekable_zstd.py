"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table.

The seek table is a skippable frame, so any Zstandard tool can read the file as a regular stream.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from riskloom.llm.arrays import lengths_to_offsets

# Magic numbers for the skippable frame that holds the seek table, and for the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
# Footer layout: frame count, flags, magic number.
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._content = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        location = len(self._entries), len(self._content)
        self._content += record
        if len(self._content) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._content:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._content)
        self._stream.write(frame)
        self._entries.append(struct.pack("<II", len(frame), len(self._content)))
        self._content = bytearray()


class SeekableReader:
    """Reads individual frames, locating them with the seek table at the end of the file."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = max(stream.size() - _FOOTER_BYTES, 0)
        footer = stream.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file has no seek table; it may have been cut short.")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        table_bytes = 4 * n_fields * n_frames
        seek_table = np.frombuffer(
            stream.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        )
        self._offsets = lengths_to_offsets(seek_table[::n_fields])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._stream.read_at(end - start, start))
