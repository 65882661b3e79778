"""Detect license names and notices, including reworded ones, using diagonal voting.

Rolling hashes of each document's word n-grams are joined to those of the templates. A hit at word `position` in the
text and word `offset` in the template votes for the diagonal `position - offset`. An exact copy puts all its votes
on one diagonal. Each insertion or deletion shifts later votes to an adjacent one, so nearby diagonals are merged.
Spans with enough votes are then verified word by word. Only the hits are shuffled, never the full texts.
"""

import re
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    lag,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from cupel.functions.frames import BROADCAST_ROWS, create_small_df
from cupel.llm.columns import (
    extract_all_matches,
    ngram_hashes,
    evaluate_once,
    null_to_empty,
)
from cupel.llm.license_templates import TEMPLATES, Template

# Matches runs of letters and digits. All non-ASCII characters count as letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are matched on 4-grams, or on bigrams if they have fewer than four words.
_NGRAM_SIZES = (2, 4)
# Number of words stored with each hit, starting at its position. Used to reconstruct the span.
_WORDS_PER_HIT = 16


def tokenize_column(text: Column | str) -> Column:
    return extract_all_matches(lower(null_to_empty(text)), WORD)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per template match in the `text` of each `doc_id`.

    Each row has the `template` index, its `label`, the span from `start_word` to `end_word` (zero-based, end
    exclusive), and `coverage`, the fraction of the template's words found in the span. Spans of different templates
    may overlap. Null and empty texts have no matches. Rows with the same id, including null, are treated as one
    document, and a span found in several of them is reported once.
    """
    hits = _find_ngram_hits(docs, _build_template_ngrams(docs.sparkSession, templates))
    candidates = _merge_diagonals(hits).filter("votes >= min_votes")
    spans = candidates.withColumn(
        "span", evaluate_once(_span_words(col("hits"), col("end_word")))
    )
    verified = spans.withColumn(
        "coverage", evaluate_once(_build_span_verifier(templates)("template", "span"))
    ).dropna(subset="coverage")
    label = lit([template.label for template in templates]).cast("array<string>")[
        col("template")
    ]
    return verified.select(
        "doc_id", "template", label.alias("label"), "start_word", "end_word", "coverage"
    )


def _tokenize_string(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per template n-gram, with its `hash`, `offset` and the template's maximum diagonal `drift`."""
    rows = []
    for template_index, template in enumerate(templates):
        words = _tokenize_string(template.text)
        if len(words) < min(_NGRAM_SIZES):
            raise ValueError(
                f"the template {template.text!r} has fewer than {min(_NGRAM_SIZES)} words"
            )
        ngram_size = max(size for size in _NGRAM_SIZES if size <= len(words))
        max_missing = len(words) - ceil(template.min_coverage * len(words))
        # Each missing word removes at most `ngram_size` votes.
        min_votes = max(1, len(words) - ngram_size + 1 - max_missing * ngram_size)
        rows.append(
            {
                "template": template_index,
                "words": words,
                "gram": ngram_size,
                "drift": max_missing,
                "min_votes": min_votes,
            }
        )
    if sum(len(row["words"]) for row in rows) > BROADCAST_ROWS:
        raise ValueError(
            f"templates are broadcast; scan for at most {BROADCAST_ROWS} words of them at a time"
        )
    templates_df = create_small_df(
        spark,
        rows,
        "template int, words array<string>, gram int, drift int, min_votes int",
    )
    return templates_df.select(
        "*", posexplode(_hashes_by_ngram_size()).alias("offset", "hash")
    ).drop("words")


def _hashes_by_ngram_size() -> Column:
    return coalesce(
        *(
            when(col("gram") == size, ngram_hashes(col("words"), size))
            for size in _NGRAM_SIZES
        )
    )


def _find_ngram_hits(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    tokenized = docs.select("doc_id", tokenize_column("text").alias("words"))
    hashed = tokenized.select(
        "*", explode(lit(list(_NGRAM_SIZES))).alias("gram")
    ).withColumn("hashes", _hashes_by_ngram_size())
    # Whole-stage codegen fuses everything from here to the slice into one loop, so `words` is not copied per n-gram.
    ngrams = hashed.select(
        "doc_id", "words", "gram", posexplode_outer("hashes").alias("position", "hash")
    )
    hit_words = F.slice("words", col("position") + 1, _WORDS_PER_HIT)
    return (
        ngrams.join(broadcast(template_ngrams), ["hash", "gram"])
        .withColumn("words", hit_words)
        .drop("hash")
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Count the votes per diagonal, and merge diagonals that are within the template's drift of each other."""
    group_keys = ["doc_id", "template", "gram", "drift", "min_votes"]
    diagonals = (
        hits.repartition("doc_id")
        .groupBy(*group_keys, (col("position") - col("offset")).alias("diagonal"))
        .agg(collect_set(struct("position", "words")).alias("hits"))
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("drift")
    bands = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(window)
    )
    merged = bands.groupBy(*group_keys, "band").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )
    positions = col("hits.position")
    return merged.withColumns(
        {
            "votes": F.size("hits"),
            "start_word": positions[0],
            "end_word": array_max(positions) + col("gram"),
        }
    )


def _span_words(hits: Column, end: Column) -> Column:
    """Reconstruct a span's text from its sorted hits, taking each hit's words up to the next hit."""

    def slice_hit_words(hit: Column, i: Column) -> Column:
        stop = coalesce(get(hits, i + 1)["position"], end)
        return F.slice(hit["words"], 1, stop - hit["position"])

    return concat_ws(" ", flatten(transform(hits, slice_hit_words)))


def _build_span_verifier(templates: Sequence[Template]):
    """Build a UDF that maps a template index and span text to the coverage, or null if verification fails."""
    criteria = [
        (
            _tokenize_string(t.text),
            t.min_coverage,
            " ".join(["", *_tokenize_string(t.key_phrase), ""]),
        )
        for t in templates
    ]

    def verify_span(template_index: int, span: str) -> float | None:
        words, min_coverage, key_phrase = criteria[template_index]
        coverage = lcs_length(words, span.split(" ")) / len(words)
        return (
            coverage if coverage >= min_coverage and key_phrase in f" {span} " else None
        )

    @arrow_udf("double")
    def verified_coverage(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for template_indexes, spans in batches:
            yield pa.array(
                map(verify_span, template_indexes.to_pylist(), spans.to_pylist()),
                pa.float64(),
            )

    return verified_coverage


def lcs_length(template: Sequence[str], span: Sequence[str]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one bit per template word."""
    word_masks: dict[str, int] = {}
    for position, word in enumerate(template):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(template)) - 1
    for word in span:
        matches = unmatched & word_masks.get(word, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(template) - unmatched.bit_count()
