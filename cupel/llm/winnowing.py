"""Document fingerprinting with the winnowing algorithm, using only built-in functions.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Every word
n-gram is hashed, and the minimum of each sliding window of `window_size` hashes is selected for the fingerprint.
Texts that share `ngram_size + window_size - 1` consecutive words are guaranteed to share a selected hash; overlaps
shorter than `ngram_size` words are not detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_union,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from cupel.llm.columns import (
    extract_all_matches,
    ngram_hashes,
    index_array,
    let,
    null_to_empty,
    accumulate_array,
)

NGRAM_SIZE = 5
WINDOW_SIZE = 8

# Fingerprints ignore case, punctuation and whitespace.
_WORD = r"[\p{L}\p{N}\p{M}]+"


def with_fingerprint(
    docs: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    window_size: int = WINDOW_SIZE,
    text_col: str = "text",
) -> DataFrame:
    """Add a `fingerprint` column to every row, including duplicates."""
    return docs.withColumn(
        "fingerprint", fingerprint(text_col, ngram_size, window_size)
    )


def fingerprint(
    text: Column | str, ngram_size: int = NGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Return the selected n-grams in order, as structs of `hash` and the zero-based `position` of the first word.

    A text shorter than one window, or even one n-gram, yields a single entry. A text with no words yields none.
    """
    return winnow(
        ngram_hashes(
            extract_all_matches(lower(null_to_empty(text)), _WORD), ngram_size
        ),
        window_size,
    )


def winnow(hashes: Column, window_size: int) -> Column:
    """Select the minimum hash in each sliding window (rightmost on ties), deduplicated by position."""

    def rightmost_argmin(window: Column) -> Column:
        return size(window) - array_position(reverse(window), array_min(window)).cast(
            "int"
        )

    def select_minima(values: Column) -> Column:
        num_windows = greatest(
            size(values) - window_size + 1, least(size(values), lit(1))
        )
        min_positions = transform(
            index_array(num_windows),
            lambda start: start
            + let(F.slice(values, start + 1, window_size), rightmost_argmin),
        )
        return transform(
            array_distinct(min_positions),
            lambda pos: struct(values[pos].alias("hash"), pos.alias("position")),
        )

    return let(hashes, select_minima)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(intersection_size, size(array_union(left["hash"], right["hash"]))),
        lit(1.0),
    )


def find_matching_positions(left: Column, right: Column) -> Column:
    """For each entry in `left` whose hash also occurs in `right`, return its `position` and the first matching
    position in `right` as `other_position`.
    """

    def tag_side(entries: Column, is_left: bool) -> Column:
        return transform(
            entries,
            lambda entry: struct(
                entry["hash"].alias("hash"),
                lit(is_left).alias("asked"),
                entry["position"].alias("position"),
            ),
        )

    def match_by_hash(sorted_entries: Column) -> Column:
        group_starts = transform(
            sorted_entries,
            lambda entry, i: when(
                entry["hash"] == get(sorted_entries, i - 1)["hash"], 0
            ).otherwise(i),
        )
        return let(
            accumulate_array(group_starts, greatest),
            lambda first_indices: transform(
                sorted_entries,
                lambda entry, i: build_match(
                    entry, sorted_entries[first_indices[i + 1]]
                ),
            ),
        )

    def build_match(entry: Column, first_entry: Column) -> Column:
        positions = struct(
            entry["position"].alias("position"),
            first_entry["position"].alias("other_position"),
        )
        return when(entry["asked"] & ~first_entry["asked"], positions)

    matches = let(
        sort_array(concat(tag_side(left, True), tag_side(right, False))), match_by_hash
    )
    return sort_array(array_compact(matches))


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` pairs, with hashes in hexadecimal."""
    return concat_ws(
        ",",
        transform(
            entries,
            lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
    )
