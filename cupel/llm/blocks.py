"""Task-side helpers that rebatch Arrow text batches into size-bounded blocks and tokenize them into words."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cupel.llm.memory import BLOCK_BYTES, block_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# Cap the rows per block, since a row uses memory even when its text is empty.
_BLOCK_ROWS = 10_000


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], budget: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `budget` bytes in the `text` column. Texts are never split."""
    buffered, used_bytes = [], 0
    for batch in batches:
        sizes = pc.max_element_wise(
            pc.binary_length(batch["text"]), budget // _BLOCK_ROWS + 1
        )
        for row_slice in block_ranges(sizes, budget, used_bytes):
            buffered.append(batch[row_slice])
            used_bytes += pc.sum(sizes[row_slice]).as_py()
            if used_bytes >= budget:
                block = pa.concat_batches(buffered)
                buffered = []
                used_bytes = used_bytes % budget
                yield block
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets: each text's start, then the total length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a block of texts. Text `i` is `distinct.take(codes[offsets[i]:offsets[i + 1]])`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts into words on the ASCII `separators`, lowercasing only A-Z."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    word_mask = np.concatenate([[False], is_word_byte[data], [False]])
    prev_in_word = word_mask[:-1]
    in_word = word_mask[1:]
    is_boundary = prev_in_word != in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    words = to_binary_array(
        data[in_word[:-1]], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
