"""Word shingling, MinHash signatures and exact Jaccard similarity for the texts within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.batches import (
    hash_strings,
    build_list_array,
    sizes_to_offsets,
    split_words,
)

_MATRIX_COLUMNS = 4096


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent`` percent. Each set holds the 64-bit hashes of all its shingles.

    Candidate search uses ``collections`` groups of ``hashes_per_collection`` MinHash functions. Each pair
    of collections forms an LSH table, so by default 112 functions yield 378 tables with 8-hash keys.
    Independent bands would need 3,024 functions.
    """

    shingle_words: int = 5
    min_percent: int = 80
    collections: int = 28
    hashes_per_collection: int = 4

    def miss_probability(self, jaccard: float) -> float:
        """Return the false negative probability for a pair with the given Jaccard similarity.

        A pair is missed if it matches in fewer than two collections, and therefore collides in no table.
        """
        p_match = jaccard**self.hashes_per_collection
        return (1 - p_match) ** (self.collections - 1) * (
            1 - p_match + self.collections * p_match
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than ``shingle_words`` yields a single shingle, and a text with no words yields none.
        """
        words = split_words(texts)
        offsets = sizes_to_offsets(words.sizes)
        hashes = np.pad(
            hash_strings(words.vocabulary).view(np.uint64)[words.codes],
            (0, self.shingle_words),
        )
        words_left = np.repeat(offsets[1:], words.sizes) - np.arange(offsets[-1])
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles = _splitmix64(
                shingles + hashes[shift : shift + len(shingles)] * (shift < words_left)
            )
        counts = np.maximum(words.sizes - self.shingle_words + 1, words.sizes > 0)
        return [
            _sorted_unique(shingles[start : start + count])
            for start, count in zip(offsets, counts)
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return the result of ``sets`` as an Arrow list array."""
        sets = self.sets(texts)
        return build_list_array(
            [len(shingles) for shingles in sets], np.concatenate(sets).view(np.int64)
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and per-collection MinHash keys of each text's shingle set.

        Empty sets have no keys.
        """
        sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        seeds = np.arange(
            1, self.collections * self.hashes_per_collection + 1, dtype=np.uint64
        )
        multipliers = (_splitmix64(seeds).astype(np.uint32) | 1).reshape(
            self.collections, -1
        )
        keys = np.empty((len(starts), self.collections), np.uint64)
        for collection, collection_multipliers in enumerate(multipliers):
            key = np.full(len(starts), collection << 32, np.uint64)
            for multiplier in collection_multipliers:
                key = _splitmix64(
                    key + np.minimum.reduceat(values * multiplier, starts)
                )
            keys[:, collection] = key
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        )
        key_lists = build_list_array(
            (sizes > 0) * self.collections, keys.ravel().view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), digests, key_lists], ["n_shingles", "digest", "keys"]
        )

    def _suffices(self, intersection_size, size_sum):
        return 100 * intersection_size >= self.min_percent * np.maximum(
            size_sum - intersection_size, 1
        )

    def are_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether the texts in ``left`` and ``right`` are near duplicates, element-wise."""
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self.sets(texts.dictionary)
        pairs = [
            (sets[a], sets[b]) for a, b in texts.indices.to_numpy().reshape(2, -1).T
        ]
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        return pa.array(
            self._suffices(
                intersection_sizes, np.array([len(a) + len(b) for a, b in pairs])
            )
        )

    def spanning_links(
        self, texts: pa.Array, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over the groups that contain near duplicates of each other."""
        sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        adjacency = self._suffices(
            _pairwise_intersection_sizes(sets, sizes), sizes[:, None] + sizes
        )
        groups = groups.copy()
        for row, is_neighbor in enumerate(adjacency):
            for other_group in np.unique(groups[is_neighbor & (groups != groups[row])]):
                yield int(groups[row]), int(other_group)
                groups[groups == other_group] = groups[row]


def _pairwise_intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only the off-diagonal entries are valid.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles[order], return_counts=True)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        counts = doc_freqs[start : start + _MATRIX_COLUMNS]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
