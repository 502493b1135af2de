"""Read and write seekable Zstandard files: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file as one stream. The seek table lists frame sizes to allow random access.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Magic numbers, and struct layouts for the skippable frame header, seek table entry and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Appends checksummed Zstandard frames to a stream."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames from a file finalised by ``SeekableWriter``."""

    def __init__(self, file: BinaryIO):
        footer_start = max(file.seek(0, 2) - struct.calcsize(_FOOTER), 0)
        file.seek(footer_start)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read().rjust(struct.calcsize(_FOOTER))
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a plain seek table")
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        file.seek(footer_start - table_bytes)
        self._file = file
        self._starts = [
            0,
            *accumulate(
                size for size, _ in struct.iter_unpack(_ENTRY, file.read(table_bytes))
            ),
        ]

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at ``index``."""
        self._file.seek(self._starts[index])
        return zstandard.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
