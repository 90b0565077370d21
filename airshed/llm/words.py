"""Vectorized word splitting for Arrow text arrays, without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def byte_mask_excluding(separators: bytes) -> np.ndarray:
    """Build a lookup table that is true for every byte value except ``separators``."""
    mask = np.ones(256, bool)
    mask[list(separators)] = False
    return mask


NON_WHITESPACE_MASK = byte_mask_excluding(b" \t\n\v\f\r")


@dataclass
class Words:
    """Flattened UTF-8 words of a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the words in each text for which ``mask`` is true."""
        return count_per_segment(mask, self.bounds)


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each segment ``mask[bounds[i]:bounds[i + 1]]``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their boundary offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes``, without splitting any text.

    This limits memory use, since intermediate arrays are many times larger than the input.
    """
    _, offsets = flatten_to_bytes(texts)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1),
        len(texts),
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]
        # Release unused memory so an idle worker doesn't retain its peak allocations between tasks.
        pa.default_memory_pool().release_unused()


def split_words(
    texts: pa.Array,
    word_byte_mask: np.ndarray = NON_WHITESPACE_MASK,
    lower: bool = False,
) -> Words:
    """Split each text into maximal runs of bytes allowed by ``word_byte_mask``, optionally lowercasing ASCII first."""
    data, offsets = flatten_to_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_word_byte = word_byte_mask[data]
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_data = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_data)
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_data)]
    values = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return Words(values, np.searchsorted(np.flatnonzero(is_word_start), offsets))
