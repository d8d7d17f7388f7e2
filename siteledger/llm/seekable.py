"""Reader and writer for token files in the Zstandard seekable format.

    frame per document   little-endian token ids, compressed independently of other frames
    skippable frame      metadata: bytes per token id, count of leading null `doc_id`s, and the remaining `doc_id`s
    skippable frame      seek table: compressed size, decompressed size and checksum of every preceding frame

Any Zstandard tool can decompress the file to the concatenated token ids of all documents. The seek table lets a reader
fetch and decompress only the frames it needs.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from siteledger.llm.batches import lengths_to_offsets

# Magic numbers and the descriptor flag of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_HEADER_BYTES = 8
_ENTRY_BYTES = 12
_FOOTER_BYTES = 9


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or corrupted."""


def checksum(content: bytes) -> int:
    """Compute the seekable format's checksum: the low 32 bits of XXH64."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends compressed documents to a stream. They must be added in ascending `doc_id` order, nulls first."""

    def __init__(self, stream: BinaryIO, id_bytes: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.tokens = self.size = 0

    def add(self, doc_id: int | None, frame: bytes) -> None:
        """Append a frame. It must include its content size and end in a checksum; both are copied to the seek table."""
        decompressed_size = zstandard.frame_content_size(frame)
        self._stream.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), decompressed_size, int.from_bytes(frame[-4:], "little")
        )
        self.doc_ids.append(doc_id)
        self.tokens += decompressed_size // self._id_bytes
        self.size += len(frame)

    def finish(self) -> None:
        """Write the metadata frame and the seek table."""
        null_count = self.doc_ids.count(None)
        metadata = (
            struct.pack("<II", self._id_bytes, null_count)
            + np.array(self.doc_ids[null_count:], "<i8").tobytes()
        )
        meta_entry = struct.pack(
            "<III", _HEADER_BYTES + len(metadata), 0, checksum(b"")
        )
        table = (
            self._entries
            + meta_entry
            + struct.pack("<IBI", len(self.doc_ids) + 1, HAS_CHECKSUMS, SEEKABLE_MAGIC)
        )
        for magic, content in ((SKIPPABLE_MAGIC, metadata), (SEEK_TABLE_MAGIC, table)):
            self._stream.write(struct.pack("<II", magic, len(content)) + content)


class SeekableReader:
    """Reads individual documents from a token file. `doc_ids` and `starts` (token offsets) are in frame order."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = self._seek_table().T
        self._offsets = lengths_to_offsets(compressed_sizes)

        metadata = self._frame(len(compressed_sizes) - 1)[_HEADER_BYTES:]
        id_bytes, null_count = struct.unpack_from("<II", metadata)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.doc_ids = [None] * null_count + np.frombuffer(
            metadata, "<i8", offset=_HEADER_BYTES
        ).tolist()
        self.starts = lengths_to_offsets(decompressed_sizes[:-1]) // id_bytes

    def read(self, frame_index: int) -> np.ndarray:
        """Return the token ids in the given frame, after verifying its checksum against the seek table."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} of {self._name} is damaged: {error}"
            ) from error
        if checksum(content) != self._checksums[frame_index]:
            raise CorruptTokenFile(
                f"Frame {frame_index} of {self._name} does not match its checksum."
            )
        return np.frombuffer(content, self._id_type)

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._file.read_at(end - start, start)

    def _seek_table(self) -> np.ndarray:
        table_end = self._file.size() - _FOOTER_BYTES
        if table_end >= 0:
            num_frames, descriptor, magic = struct.unpack(
                "<IBI", self._file.read_at(_FOOTER_BYTES, table_end)
            )
            table_start = table_end - num_frames * _ENTRY_BYTES
            if (magic, descriptor) == (
                SEEKABLE_MAGIC,
                HAS_CHECKSUMS,
            ) and 0 <= table_start < table_end:
                table = np.frombuffer(
                    self._file.read_at(table_end - table_start, table_start), "<u4"
                ).reshape(-1, 3)
                if table[:, 0].sum(dtype=np.int64) + _HEADER_BYTES == table_start:
                    return table
        raise CorruptTokenFile(
            f"{self._name} does not end in a seek table that fits it."
        )
