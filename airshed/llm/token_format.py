"""Token file layout, based on the Zstandard seekable format. All integers are little-endian.

    one Zstandard frame per document    token ids, as uint16 if all fit and uint32 otherwise
    skippable frame: the catalogue      per document: doc_id, null flag, token count
    skippable frame: the seek table     per frame above: compressed size, uncompressed size, checksum;
                                        then the frame count, a flag byte and a magic number

Each checksum is the low 32 bits of the XXH64 of the frame's uncompressed bytes. The catalogue ends
with its own checksum.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from airshed.llm.tokenizing import TOKEN_ID_DTYPE

# Magic numbers and the checksum flag of the Zstandard frame and seekable formats.
_CATALOGUE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM = struct.Struct("<I")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_CATALOGUE_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


class CorruptTokenFileError(Exception):
    """Raised when a token file fails an integrity check."""


class DocumentFrame(NamedTuple):
    """A compressed document and its metadata, ready to be written."""

    doc_id: int | None
    n_tokens: int
    plain_size: int
    checksum: int
    stored: bytes


def compress(
    doc_id: int | None, token_ids: np.ndarray, compressor: zstandard.ZstdCompressor
) -> DocumentFrame:
    """Compress a document into a frame. ``token_ids`` must not be empty."""
    payload = token_ids.astype(
        "<u2" if token_ids.max() < 1 << 16 else TOKEN_ID_DTYPE
    ).tobytes()
    return DocumentFrame(
        doc_id,
        len(token_ids),
        len(payload),
        _compute_checksum(payload),
        compressor.compress(payload),
    )


def build_trailer(frames: Sequence[DocumentFrame]) -> bytes:
    """Serialize the catalogue and seek table that follow the document frames."""
    payload = np.array(
        [(f.doc_id or 0, f.doc_id is None, f.n_tokens) for f in frames],
        _CATALOGUE_ENTRY,
    ).tobytes()
    catalogue = _build_skippable_frame(
        _CATALOGUE_MAGIC, payload + _CHECKSUM.pack(_compute_checksum(payload))
    )
    entries = [
        *((len(f.stored), f.plain_size, f.checksum) for f in frames),
        (len(catalogue), 0, _compute_checksum(b"")),
    ]
    footer = _FOOTER.pack(len(entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    return catalogue + _build_skippable_frame(
        _SEEK_TABLE_MAGIC, np.array(entries, _SEEK_ENTRY).tobytes() + footer
    )


def read_frames(
    file: pa.NativeFile, doc_ids: Sequence[int] | None = None
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Yield each document's id, token offset within the file and token ids.

    If ``doc_ids`` is given, frames of other documents are neither read nor decompressed.
    """
    entries = _read_seek_table(file)
    byte_offsets = np.cumsum(entries["stored"], dtype=np.int64) - entries["stored"]
    catalogue = _read_catalogue(
        file.read_at(int(entries["stored"][-1]), int(byte_offsets[-1]))
    )
    token_offsets = (
        np.cumsum(catalogue["n_tokens"], dtype=np.int64) - catalogue["n_tokens"]
    )
    frame_indices = np.arange(len(catalogue))
    if doc_ids is not None:
        frame_indices = frame_indices[
            np.isin(catalogue["doc_id"], doc_ids) & ~catalogue["is_null"]
        ]
    decompressor = zstandard.ZstdDecompressor()
    for i in frame_indices:
        (compressed_size, payload_size, checksum), (doc_id, is_null, n_tokens) = (
            entries[i].item(),
            catalogue[i].item(),
        )
        try:
            payload = decompressor.decompress(
                file.read_at(compressed_size, int(byte_offsets[i]))
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"The frame of document {doc_id} can't be decompressed."
            ) from error
        if len(payload) != payload_size or _compute_checksum(payload) != checksum:
            raise CorruptTokenFileError(
                f"The frame of document {doc_id} fails its checksum."
            )
        yield None if is_null else doc_id, int(token_offsets[i]), np.frombuffer(
            payload, f"<u{payload_size // n_tokens}"
        ).astype(TOKEN_ID_DTYPE)


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    end = file.size() - _FOOTER.size
    num_frames, flags, magic = (
        _FOOTER.unpack(file.read_at(_FOOTER.size, end)) if end > 0 else (0, 0, 0)
    )
    start = end - num_frames * _SEEK_ENTRY.itemsize
    if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) or start < 0:
        raise CorruptTokenFileError("The file doesn't end in a seek table.")
    entries = np.frombuffer(file.read_at(end - start, start), _SEEK_ENTRY)
    if entries["stored"].sum(dtype=np.int64) != start - _SKIPPABLE_HEADER.size:
        raise CorruptTokenFileError(
            "The seek table doesn't account for the file's size."
        )
    return entries


def _read_catalogue(frame: bytes) -> np.ndarray:
    payload = frame[_SKIPPABLE_HEADER.size : -_CHECKSUM.size]
    if not frame.endswith(_CHECKSUM.pack(_compute_checksum(payload))):
        raise CorruptTokenFileError("The catalogue fails its checksum.")
    return np.frombuffer(payload, _CATALOGUE_ENTRY)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _compute_checksum(payload: bytes) -> int:
    return xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF
