"""Shingle sets, bottom-k sketches and similarity comparison of a bounded-size cell within a single task.

A set is stored as a sorted array of 63-bit shingle hashes, so its sketch is its first ``k`` values.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from airshed.llm.words import flatten_to_bytes, iter_slices, split_words

HASH_DTYPE = np.dtype("<i8")

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``percent``.

    ``miss_chance`` bounds the sketch filter's false-negative probability at exactly that threshold; it falls
    steeply for more similar pairs. Every match is verified against the full sets.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    @cached_property
    def least_overlap(self) -> int:
        """Minimum number of shared hashes required among the ``sketch_size`` smallest in a pair's union."""
        k, p = self.sketch_size, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each ASCII-lowercased text's shingle set. Fewer than ``width`` words give one shingle; zero give none."""
    for batch in iter_slices(texts):
        words = split_words(batch, lower=True)
        encoded = words.values.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        # Zero-pad each text to fill out short ones and stop shingles from spanning two texts.
        padded = np.zeros(len(encoded) + width * (len(batch) + 1), np.uint64)
        padded[np.arange(len(encoded)) + width * words.owners] = word_hashes[
            encoded.indices.to_numpy()
        ]
        mixed = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            mixed = (
                mixed ^ (mixed >> np.uint64(32)) ^ padded[offset : offset + len(mixed)]
            ) * _HASH_MULTIPLIER
        hashes = (mixed >> np.uint64(1)).astype(HASH_DTYPE)
        for text_idx, (start, word_count) in enumerate(
            zip(words.bounds.tolist(), words.counts.tolist())
        ):
            shingles = np.sort(
                hashes[start + width * text_idx :][
                    : max(word_count - width + 1, min(word_count, 1))
                ]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def find_cell_edges(cell: pa.Table, config: Similarity) -> pa.Table:
    """Compare a cell's probe rows with its candidate rows, and return edges ``(a, b)`` connecting matched labels.

    Rows have ``shingles``, ``is_visitor`` (probe), ``is_host`` (candidate), ``is_leader`` and a component
    ``label``. Rows already in the same component aren't compared, so a cluster of near duplicates costs about
    one comparison per row. Each label emits at most one edge, which points to the leader where possible.
    """
    cell = cell.sort_by([("is_leader", "descending"), ("label", "ascending")])
    sets = _RankEncodedSets(cell["shingles"].combine_chunks(), config)
    labels = cell["label"].to_numpy()
    is_candidate = cell["is_host"].to_numpy().copy()
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    for probe in np.flatnonzero(cell["is_visitor"].to_numpy()):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[probe]))
        for predicate in (
            sets.similar_in_size,
            sets.similar_by_sketch,
            sets.similar_exactly,
        ):
            candidates = (
                candidates[predicate(probe, candidates)]
                if len(candidates)
                else candidates
            )
        if len(candidates):
            merged_roots = np.append(roots[candidates], roots[probe])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    relabelled = first_indices[roots[first_indices] != first_indices]
    return pa.table({"a": labels[relabelled], "b": labels[roots[relabelled]]})


class _RankEncodedSets:
    """A cell's shingle sets, with each hash encoded as its dense rank so that membership is an array lookup."""

    def __init__(self, shingles: pa.Array, config: Similarity):
        buffer, offsets = flatten_to_bytes(shingles)
        unique_hashes, self._ranks = np.unique(
            buffer.view(HASH_DTYPE), return_inverse=True
        )
        self._starts = offsets[:-1] // HASH_DTYPE.itemsize
        self._sizes = np.diff(offsets) // HASH_DTYPE.itemsize
        self._marks = np.zeros(len(unique_hashes) + 1, bool)
        self._similarity = config
        positions = np.arange(config.sketch_size)
        sketches = self._ranks.take(self._starts[:, None] + positions, mode="clip")
        self._sketches = np.where(
            positions < self._sizes[:, None], sketches, len(unique_hashes)
        )

    def similar_in_size(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_size = self._sizes[probe]
        sizes = self._sizes[candidates]
        return 100 * np.minimum(
            probe_size, sizes
        ) >= self._similarity.percent * np.maximum(probe_size, sizes)

    def similar_by_sketch(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Check each pair's union sketch for the minimum overlap. Unions smaller than the sketch size always pass."""
        k = self._similarity.sketch_size
        probe_sketch = self._sketches[probe, : self._sizes[probe]]
        candidate_sketches = self._sketches[candidates]
        is_shared = self._among(candidate_sketches, probe_sketch)
        shared_cumsum = is_shared.cumsum(axis=1)
        union_rank = (
            np.arange(1, k + 1)
            + np.searchsorted(probe_sketch, candidate_sketches, "right")
            - shared_cumsum
        )
        union_size = (
            len(probe_sketch)
            + np.minimum(self._sizes[candidates], k)
            - shared_cumsum[:, -1]
        )
        return (union_size < k) | (
            (is_shared & (union_rank <= k)).sum(axis=1)
            >= self._similarity.least_overlap
        )

    def similar_exactly(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        offsets = sizes.cumsum() - sizes
        candidate_ranks = self._ranks[
            np.arange(sizes.sum())
            + np.repeat(self._starts[candidates] - offsets, sizes)
        ]
        probe_ranks = self._ranks[self._starts[probe] :][: self._sizes[probe]]
        overlap = np.add.reduceat(
            self._among(candidate_ranks, probe_ranks), offsets, dtype=np.int64
        )
        return 100 * overlap >= self._similarity.percent * (
            len(probe_ranks) + sizes - overlap
        )

    def _among(self, ranks: np.ndarray, probe_ranks: np.ndarray) -> np.ndarray:
        self._marks[probe_ranks] = True
        is_member = self._marks[ranks]
        self._marks[probe_ranks] = False
        return is_member
