"""Byte-level BPE encoding and decoding of text columns, matching the output of the tokenizers library.

Spark streams each partition through Arrow without a shuffle. Each task deduplicates the words in a block of texts,
encodes those missing from the worker's cache by traversing their trie, and maps the token ids back to the texts.
"""

import gc
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from cupel.llm.blocks import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from cupel.llm.bpe_trie import TrieEncoder
from cupel.llm.bpe_vocabulary import Vocabulary
from cupel.llm.memory import block_ranges, frugal, limit_arrow_batch_size

# Byte-level BPE pre-tokenization pattern. A token never spans two matches.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# From this code point on, which characters are letters depends on the Unicode version.
_FALLBACK_CHAR_START = "\u0500"
_SINGLE_LATIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# Encoding a block uses about 30 times its size in memory.
_BLOCK_BYTES = 1 << 20
_BLOCK_TOKENS = 1 << 20
_REMEMBERED_BYTES = 16 << 20
# Each chunk uses about 400 bytes of Python objects during a trie traversal.
_CHUNKS_PER_WALK = 1 << 13


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation.

    Special tokens are not inserted, but any that appear literally in a text are encoded to their ids.
    Null or empty texts produce an empty array. Duplicate rows are preserved.
    """
    vocab_broadcast = _broadcast_vocabulary(docs, vocabulary)

    @arrow_udf("array<int>")
    @frugal
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_blocks(batches, vocab_broadcast)

    return docs.withColumn(output, bpe_encode(text))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each array of token ids, including special tokens.

    Null arrays decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocab_broadcast = _broadcast_vocabulary(docs, vocabulary)

    @arrow_udf("string")
    @frugal
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = _get_token_bytes(vocab_broadcast)
        for id_arrays in batches:
            for row_slice in block_ranges(
                pc.list_value_length(id_arrays), _BLOCK_TOKENS
            ):
                yield _decode_token_arrays(id_arrays[row_slice], token_bytes)

    return docs.withColumn(output, bpe_decode(ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded`, like `encode` followed by `decode` but in one Python worker instead of two."""
    vocab_broadcast = _broadcast_vocabulary(docs, vocabulary)

    @arrow_udf("ids array<int>, text string")
    @frugal
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = _get_token_bytes(vocab_broadcast)
        for ids in _encode_blocks(batches, vocab_broadcast):
            yield pa.StructArray.from_arrays(
                [ids, _decode_token_arrays(ids, token_bytes)], ["ids", "text"]
            )

    with_struct = docs.withColumn("token_ids", bpe_round_trip(text))
    return with_struct.withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.text")}
    )


def _broadcast_vocabulary(docs: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    limit_arrow_batch_size(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast({"vocabulary": vars(vocabulary)})


def _get_token_bytes(vocab_broadcast: Broadcast) -> pa.Array:
    """Return the bytes of each token, indexed by id, with a trailing empty entry for unknown ids."""
    return pa.array(
        [*vocab_broadcast.value["vocabulary"]["spellings"], b""], pa.large_binary()
    )


def _encode_blocks(
    batches: Iterator[pa.Array], vocab_broadcast: Broadcast
) -> Iterator[pa.ListArray]:
    """Encode texts block by block.

    The encoder is stored in the worker's copy of the broadcast value, so its cache is reused across tasks.
    """
    worker_state = vocab_broadcast.value
    if "encoder" not in worker_state:
        # An earlier job's encoder has reference cycles in its tables, so only garbage collection frees them.
        gc.collect()
        worker_state["encoder"] = BlockEncoder(Vocabulary(**worker_state["vocabulary"]))
    for block in rebatch_by_text_size(
        (pa.record_batch({"text": texts}) for texts in batches), _BLOCK_BYTES
    ):
        yield worker_state["encoder"].encode(block["text"])


class BlockEncoder:
    """Encodes blocks of texts, caching the token ids of each chunk up to a fixed cache size, with no eviction."""

    def __init__(self, vocabulary: Vocabulary):
        self._added = vocabulary.added
        self._id_of_rank = np.array(
            [*vocabulary.ids, *vocabulary.added.values()], np.int32
        )
        self._added_ranks = {
            token: [rank]
            for rank, token in enumerate(vocabulary.added, len(vocabulary.ids))
        }
        self._trie = TrieEncoder(vocabulary.merges)
        self._find_words = regex.compile(_WORD).findall
        self._library_splitter = ByteLevel(add_prefix_space=False)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._split_at_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split
        self._memory = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(texts)
        boundaries = _find_chunk_boundaries(data, offsets, self._added)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encodings = self._ids_of(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            encodings.offsets.take(np.searchsorted(boundaries, offsets)),
            encodings.values,
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        cached_chunks, cached_ids = self._memory
        chunk_indices = (
            pc.index_in(cached_chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(chunk_indices >= 0)
        result_indices = np.full(len(distinct_chunks), -1)
        result_indices[chunk_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(result_indices < 0)
        # Sort the cache misses so that chunks with a common prefix are encoded in the same trie traversal.
        misses = misses[pc.sort_indices(distinct_chunks.take(misses)).to_numpy()]
        result_indices[misses] = len(hits) + np.arange(len(misses))
        uncached = distinct_chunks.take(misses)
        new_ids = [
            self._encoded(uncached.slice(i, _CHUNKS_PER_WALK))
            for i in range(0, len(uncached), _CHUNKS_PER_WALK)
        ]
        if (
            sum(array.nbytes for array in (cached_chunks, cached_ids, *new_ids))
            < _REMEMBERED_BYTES
        ):
            self._memory = pa.concat_arrays(
                [cached_chunks, uncached]
            ), pa.concat_arrays([cached_ids, *new_ids])
        return pa.concat_arrays([cached_ids.take(hits), *new_ids]).take(result_indices)

    def _encoded(self, chunks: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(
            chunks.cast(pa.large_string()), _SINGLE_LATIN_WORD_PATTERN
        )
        flagged_chunks = zip(
            *(
                values.to_numpy(zero_copy_only=False).tolist()
                for values in (chunks, is_word)
            )
        )
        parts = [
            (chunk,) if single_word else self._parts(chunk.decode())
            for chunk, single_word in flagged_chunks
        ]
        words = list(chain.from_iterable(parts))
        ranks_by_word = self._trie.encode(set(words).difference(self._added))
        ranks_by_word.update(self._added_ranks)
        ranks = [ranks_by_word[word] for word in words]
        word_offsets, rank_offsets = (
            lengths_to_offsets(np.fromiter(map(len, lists), np.int64))
            for lists in (parts, ranks)
        )
        ids = self._id_of_rank[np.fromiter(chain.from_iterable(ranks), np.int32)]
        return pa.ListArray.from_arrays(rank_offsets[word_offsets], ids)

    def _parts(self, chunk: str) -> list[bytes | str]:
        """Pre-tokenize a chunk into words (as bytes) and added tokens (as strings)."""
        parts: list[bytes | str] = []
        for i, part in enumerate(self._split_at_added(chunk)):
            if i % 2:
                parts.append(part)
            elif part.isascii() or max(part) < _FALLBACK_CHAR_START:
                parts += map(str.encode, self._find_words(part))
            else:
                parts += [
                    part[start:end].encode()
                    for _, (start, end) in self._library_splitter.pre_tokenize_str(part)
                ]
        return parts


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, added: Iterable[str]
) -> np.ndarray:
    """Return the offsets of guaranteed word boundaries, so that each chunk can be pre-tokenized independently.

    These are text boundaries, an ASCII non-letter after a Latin letter, and a space after a visible character.
    """
    is_ascii = data < 0x80
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Match the second UTF-8 byte of U+00C0 to U+00FF, which are all letters except U+00D7 and U+00F7.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_visible = is_ascii & (data > 0x20)
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & (is_ascii & ~is_letter)[1:] | is_visible[
        :-1
    ] & (data[1:] == 0x20)
    for token in added:
        for match in regex.finditer(
            regex.escape(token.encode()), data.data, overlapped=True
        ):
            is_boundary[match.start() + 1 : match.end()] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_token_arrays(id_arrays: pa.Array, spellings: pa.Array) -> pa.Array:
    ids = id_arrays.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where((ids >= 0) & (ids < len(spellings)), ids, len(spellings) - 1)
    data, token_offsets = flatten_to_bytes(spellings.take(lookup_ids))
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_arrays).fill_null(0).to_numpy()
    )
    raw_texts = to_binary_array(data, token_offsets[row_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in raw_texts], pa.string())
