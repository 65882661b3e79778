"""Task-local word shingling and fast similarity sketching for a batch of texts.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). As with MinHash, the probability that two
sketches match in a coordinate equals the Jaccard similarity of their sets, and the fraction of matching coordinates
obeys Chernoff bounds. However, a size-t sketch of n elements needs about n + t log t hashes instead of n t.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cupel.llm.blocks import (
    hash_words,
    splitmix64_finalize,
    lengths_to_offsets,
    split_words,
)

_EMPTY_SENTINEL = np.uint64(2**64 - 1)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `width`-word shingles of the ASCII-lowercased text. Shorter texts yield one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


@dataclass(frozen=True)
class HashedSets:
    """Shingle sets for a batch of texts, as 64-bit hashes. Set `i` is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "HashedSets":
        words = split_words(texts)
        word_hashes = hash_words(words.distinct)[words.codes]
        doc_indices = words.owners
        words_remaining = words.offsets[1:][doc_indices] - np.arange(len(doc_indices))
        hashes = np.zeros(len(doc_indices), np.uint64)
        for offset in range(width):
            hashes = hashes * np.uint64(_GOLDEN_RATIO_64) + np.where(
                words_remaining > offset, np.roll(word_hashes, -offset), 0
            )
        is_shingle_start = (
            words_remaining >= np.minimum(words.counts, width)[doc_indices]
        )
        hashes = splitmix64_finalize(hashes[is_shingle_start])
        doc_indices = doc_indices[is_shingle_start]

        dedup_keys = hashes + doc_indices.astype(np.uint64) * np.uint64(
            _GOLDEN_RATIO_64
        )
        order = np.argsort(dedup_keys)
        keep_mask = np.ones(len(hashes), bool)
        keep_mask[order[1:]] = np.diff(dedup_keys[order]) != 0
        return cls(
            hashes[keep_mask],
            lengths_to_offsets(
                np.bincount(doc_indices[keep_mask], minlength=len(texts))
            ),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return an order-independent digest of each set, made of two 64-bit sums."""
        terms = np.stack([self.hashes, splitmix64_finalize(self.hashes)], axis=1)
        prefix_sums = np.concatenate(
            [np.zeros((1, 2), np.uint64), np.cumsum(terms, axis=0)]
        )
        return np.diff(prefix_sums[self.offsets], axis=0)

    def sketches(self, sketch_size: int) -> np.ndarray:
        """Return a matrix with one sketch of `sketch_size` coordinates per set.

        The first `sketch_size` rounds hash every element into a random bin. Round `sketch_size + i` uses bin `i`,
        which guarantees that every bin of a non-empty set is filled. Each bin keeps its minimum value. The round
        number is stored in the value's high bits, so a sketch is final as soon as all its bins are filled.
        """
        sketches = np.full((len(self.sizes), sketch_size), _EMPTY_SENTINEL)
        round_bits = (2 * sketch_size).bit_length()
        pending = np.flatnonzero(self.sizes)
        elements, sizes = self.hashes, self.sizes[pending]
        for round_idx in range(2 * sketch_size):
            if not len(pending):
                break
            hashes = splitmix64_finalize(
                elements + np.uint64((round_idx + 1) * _GOLDEN_RATIO_64 % 2**64)
            )
            bins = (
                ((hashes & 0xFFFFFFFF) * sketch_size >> 32).view(np.int64)
                if round_idx < sketch_size
                else round_idx - sketch_size
            )
            values = hashes >> round_bits | np.uint64(round_idx << 64 - round_bits)
            np.minimum.at(
                sketches.reshape(-1),
                np.repeat(pending * sketch_size, sizes) + bins,
                values,
            )
            has_empty_bin = sketches[pending].max(axis=1) == _EMPTY_SENTINEL
            elements = elements[np.repeat(has_empty_bin, sizes)]
            pending = pending[has_empty_bin]
            sizes = sizes[has_empty_bin]
        return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each sketch into one LSH key per equal-sized band. Different bands don't share keys."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = splitmix64_finalize(keys * np.uint64(_GOLDEN_RATIO_64) + coordinates)
    return keys.view(np.int64)
