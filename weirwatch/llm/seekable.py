"""Read and write token files in the Zstandard seekable format, with one independent frame per document.

    document frames | index frame | seek table

The index is a skippable frame that stores the token ID width and each frame's document ID. The trailing
seek table stores each frame's compressed size, decompressed size and checksum. Any Zstandard decoder can
read the whole file as concatenated token IDs; a random-access reader decompresses only the frames it needs.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and struct layouts for the Zstandard seekable format and the index frame.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_INDEX_MAGIC = 0x184D2A50
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_SEEK_TABLE_FOOTER = struct.Struct("<IBI")
_INDEX_HEADER = struct.Struct("<II")


class CorruptTokenFile(ValueError):
    """Raised when a file is truncated, has the wrong format, or contains a corrupt frame."""


class FrameWriter:
    """Writes one frame per document. Documents must be added in ascending ID order, nulls first."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._doc_ids = array("q")
        self._unnamed = 0

    def add(self, doc_id: int | None, content: bytes) -> None:
        """Append one document's token IDs as a frame."""
        if doc_id is None:
            self._unnamed += 1
        else:
            self._doc_ids.append(doc_id)
        self._write_frame(self._compressor.compress(content), content)

    def finish(self) -> None:
        """Append the index and the seek table."""
        index = (
            _INDEX_HEADER.pack(self._id_bytes, self._unnamed)
            + np.asarray(self._doc_ids, "<i8").tobytes()
        )
        self._write_frame(_pack_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = _SEEK_TABLE_FOOTER.pack(
            len(self._entries) // _SEEK_TABLE_ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads a file's seek table and index eagerly and reads its documents on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _SEEK_TABLE_FOOTER.size
        num_frames, flags, magic = _SEEK_TABLE_FOOTER.unpack(
            self._read(footer_offset, _SEEK_TABLE_FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end in a seek table")
        seek_table = self._read(
            footer_offset - num_frames * _SEEK_TABLE_ENTRY.size,
            num_frames * _SEEK_TABLE_ENTRY.size,
        )
        self._entries = np.frombuffer(seek_table, "<u4").reshape(num_frames, 3)
        self._starts = (
            np.cumsum(self._entries[:, 0], dtype=np.int64) - self._entries[:, 0]
        )
        index = self._read(int(self._starts[-1]), int(self._entries[-1, 0]))[
            _SKIPPABLE_HEADER.size :
        ]
        id_bytes, self._unnamed = _INDEX_HEADER.unpack_from(index)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._named = np.frombuffer(index, "<i8", offset=_INDEX_HEADER.size)
        self.token_counts = self._entries[:-1, 1].astype(np.int64) // id_bytes

    def doc_id(self, frame_index: int) -> int | None:
        """Return the document ID for a frame, or ``None`` if it is null."""
        return (
            int(self._named[frame_index - self._unnamed])
            if frame_index >= self._unnamed
            else None
        )

    def frames_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the frames containing any of ``doc_ids``, in ascending order."""
        return self._unnamed + np.flatnonzero(np.isin(self._named, doc_ids))

    def token_ids(self, frame_index: int) -> np.ndarray:
        """Read, decompress and validate one frame, and return its token IDs."""
        compressed_size, decompressed_size, checksum = self._entries[
            frame_index
        ].tolist()
        try:
            content = self._decompressor.decompress(
                self._read(int(self._starts[frame_index]), compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise CorruptTokenFile(f"frame {frame_index} fails its checksum")
        return np.frombuffer(content, self._id_type)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("the file is shorter than its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
