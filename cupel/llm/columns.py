"""Native Spark column expressions for text processing, with cost linear in the text length."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    concat,
    element_at,
    explode_outer,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_TOTALS_PER_BLOCK = 256


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` as a top-level column that Spark evaluates once instead of inlining into downstream expressions."""
    return explode_outer(array(value))


def index_array(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def contains_any_word(text: Column, words: Iterable[str]) -> Column:
    """Check whether `text` contains any of `words` as a whole word, ignoring case. Words are not regex-escaped."""
    alternation = "|".join(words)
    return (
        text.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")
        if alternation
        else lit(False)
    )


def accumulate_array(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the prefix scan of the integer array `values` under `combine`, starting with 0.

    Appending to an array copies it, so the results are accumulated in blocks.
    """

    def append_block(acc: Column, block_index: Column, numbers: Column) -> Column:
        totals = aggregate(
            F.slice(numbers, block_index * _TOTALS_PER_BLOCK + 1, _TOTALS_PER_BLOCK),
            array(element_at(acc, -1)),
            lambda block_acc, x: array_append(
                block_acc, combine(element_at(block_acc, -1), x)
            ),
        )
        return concat(acc, F.slice(totals, 2, _TOTALS_PER_BLOCK))

    return let(
        values,
        lambda numbers: aggregate(
            index_array(ceil(size(numbers) / _TOTALS_PER_BLOCK).cast("int")),
            array(lit(0)),
            lambda acc, block_index: append_block(acc, block_index, numbers),
        ),
    )


def ngram_hashes(words: Column, n: int) -> Column:
    """Return the rolling hash of each word n-gram. A non-empty array of fewer than `n` words produces one hash.

    The hash is a polynomial of the word hashes over GF(2), updated as `(hash ^ outgoing << n - 1) << 1 ^ incoming`.
    Spark cannot carry state between array elements, so this uses the closed form of that recurrence.
    """

    def hash_window(hashes: Column, start: Column) -> Column:
        terms = (hashes[start + offset] for offset in range(n))
        return reduce(lambda acc, term: shiftleft(acc, 1).bitwiseXOR(term), terms)

    def pad_hashes(hashes: Column) -> Column:
        pad_length = when(size(hashes) > 0, n - size(hashes)).otherwise(0)
        return concat(hashes, array_repeat(lit(0).cast("long"), pad_length))

    return let(
        let(transform(words, lambda word: xxhash64(word)), pad_hashes),
        lambda hashes: transform(
            index_array(size(hashes) - n + 1), lambda start: hash_window(hashes, start)
        ),
    )


def find_match_spans(text: Column, pattern: str, context_chars: int) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct of `start` and `end` (zero-based code point offsets, end exclusive), the matched `value`,
    and up to `context_chars` characters `before` and `after` it, truncated at the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return let(
            accumulate_array(strides, lambda acc, stride: acc + stride),
            lambda ends: transform(
                matches,
                lambda value, i: struct(
                    (ends[i + 1] - length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    right(gaps[i], lit(context_chars)).alias("before"),
                    left(gaps[i + 1], lit(context_chars)).alias("after"),
                ),
            ),
        )

    return let(
        extract_all_matches(text, pattern),
        lambda matches: let(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        ),
    )
