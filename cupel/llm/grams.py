"""Task-side word n-gram tables that support a vocabulary of any size.

A frequent word's id is a 16-bit code. Any other word's id is its 40-bit hash followed by the code `HASHED`.

A table is a 2D array with one column per n-gram: id rows first, then value rows. The trigram `u v w` is stored in
the order `v`, `u`, `w`, so `ids[:2]` is its context and `ids[::2]` is its bigram.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np

from cupel.llm.memory import apply_in_chunks, release_memory

CODE_BITS, HASH_BITS = 16, 40
CODE_MASK = (1 << CODE_BITS) - 1
# `BOUNDARY` marks the start and end of each text.
HASHED, BOUNDARY, FIRST_WORD = 0, 1, 2

# Odd multipliers for mixing the word hashes, one per n-gram position.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_MAX_UNMERGED_NGRAMS = 1 << 20


def is_hashed(ids: np.ndarray) -> np.ndarray:
    return ids & CODE_MASK == HASHED


def build_trigrams(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one trigram per word and per end of text from concatenated word `ids`. All `lengths` must be positive."""
    words = np.insert(ids, np.cumsum(lengths), BOUNDARY)
    prev_words = np.roll(words, 1)
    return np.stack(
        [
            prev_words,
            np.where(prev_words == BOUNDARY, BOUNDARY, np.roll(words, 2)),
            words,
        ]
    )


def compute_ngram_keys(grams: np.ndarray) -> np.ndarray:
    """Compute an integer key per n-gram by bit-packing its codes and mixing its hashes into the low 47 bits.

    The first code is left intact, so n-grams that sort close together by code mostly do so by key as well.
    """
    return apply_in_chunks(_compute_chunk_keys, grams)


def _compute_chunk_keys(grams: np.ndarray) -> np.ndarray:
    codes = np.zeros(grams.shape[1], np.int64)
    hashes = np.zeros(grams.shape[1], np.uint64)
    for position, ids in enumerate(grams):
        codes |= (ids & CODE_MASK) << 63 - CODE_BITS * (position + 1)
        hashes += (ids >> CODE_BITS).view(np.uint64) * _HASH_MULTIPLIERS[position]
    return codes ^ (hashes >> CODE_BITS + 1).view(np.int64)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's index into them. Overwrites `keys` with the indices."""
    sort_indices, is_first = _sort_keys_in_place(keys)
    distinct = keys[is_first]
    ranks = is_first.astype(np.int64)
    ranks[:1] = 0
    keys[sort_indices] = np.cumsum(ranks, out=ranks)
    return distinct, keys


def _sort_keys_in_place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort `keys` in place. Return their original indices and a mask of each value's first occurrence."""
    sort_indices = np.argsort(keys)
    keys[:] = keys[sort_indices]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return sort_indices, is_first


def sum_in_place(table: np.ndarray, order: int) -> np.ndarray:
    """Aggregate a single table like `sum_by_ngram`, overwriting the input."""
    sort_indices, is_first = _sort_keys_in_place(compute_ngram_keys(table[:order]))
    group_starts = np.flatnonzero(is_first)
    for i, row in enumerate(table):
        row[:] = row[sort_indices]
        row[: len(group_starts)] = (
            row[group_starts] if i < order else np.add.reduceat(row, group_starts)
        )
    return table[:, : len(group_starts)]


def sum_by_ngram(tables: Iterable[np.ndarray], order: int) -> np.ndarray:
    """Group one or more tables by n-gram and sum their values. The result is sorted by key.

    Memory usage scales with the number of distinct n-grams, not the length of the stream.
    """
    buffered, num_unmerged = [], 0

    def merge_buffered() -> np.ndarray:
        # Release freed memory, since a large table cannot reuse the heap fragments left by smaller ones.
        release_memory()
        table = np.hstack(buffered)
        buffered.clear()
        release_memory()
        return sum_in_place(table, order)

    for next_table in tables:
        if buffered and num_unmerged > max(_MAX_UNMERGED_NGRAMS, buffered[0].shape[1]):
            buffered.append(merge_buffered())
            num_unmerged = 0
        buffered.append(next_table)
        num_unmerged += next_table.shape[1]
    return merge_buffered()


def to_columns(table: np.ndarray, order: int) -> list[np.ndarray]:
    """Split a table into columns that compress well: sorted context codes, word codes, hashes, and values.

    Only hashed words have an entry in the hashes column. Overwrites `table`.
    """
    sort_indices = np.argsort(apply_in_chunks(_pack_codes, table[:order]))
    for row in table:
        row[:] = row[sort_indices]
    del sort_indices
    hashes = table[:order][np.stack([is_hashed(ids) for ids in table[:order]])]
    hashes >>= CODE_BITS
    table[0] = apply_in_chunks(_pack_codes, table[: order - 1])
    table[order - 1] &= CODE_MASK
    return [table[0], table[order - 1], hashes, *table[order:]]


def _pack_codes(grams: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, code: acc << CODE_BITS | code, grams & CODE_MASK)


def from_columns(columns: Sequence[np.ndarray], order: int) -> np.ndarray:
    """Rebuild a bigram or trigram table from `to_columns` output. Mutates `columns`, so they cannot be reused."""
    contexts, words, hashes, *values = columns
    table = np.stack([contexts, contexts, words][-order:] + values)
    ids = table[:order]
    ids[:-2] >>= CODE_BITS
    ids[-2] &= CODE_MASK
    ids[ids == HASHED] = np.left_shift(hashes, CODE_BITS, out=hashes)
    return table
