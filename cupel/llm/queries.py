"""Predefined reports, each applying one operator to the entire `documents` or `pages` table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cupel.functions.frames import BROADCAST_ROWS, create_small_df
from cupel.llm import (
    bpe,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    url_filter,
)
from cupel.llm.bpe_vocabulary import read_vocabulary
from cupel.llm.joins import filter_by_ids
from cupel.llm.license_templates import CORE_NAMES
from cupel.session import materialize
from cupel.sources.feeds import read_source

URL_RULES = (
    {"action": "allow", "host": "org", "path": "/"},
    {"action": "block", "host": "example.org", "path": "/es/"},
    {"action": "block", "host": "example.org", "path": "/en/1"},
    {"action": "allow", "host": "com", "path": "/fr/"},
    {"action": "block", "host": "com", "path": "/de/"},
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table. Rebalance a single file, as it may be one row group that only one task can read."""
    docs = read_source(spark, folder, "documents")
    return docs.hint("rebalance") if len(docs.inputFiles()) == 1 else docs


def filter_trusted_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Return the rows of `docs` with `quality = 1` in the folder's `labels` table."""
    labels = read_source(spark, folder, "labels").filter("quality = 1")
    trusted = filter_by_ids(docs, labels)
    # Training scans these rows several times. Recomputing them is cheap only if a broadcast join avoids the shuffle.
    return (
        trusted if labels.count() <= BROADCAST_ROWS else materialize(trusted, "trusted")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's match positions for the four core licenses, all license labels, and maximum coverage."""
    docs = read_documents(spark, folder)
    is_core = col("template") < len(CORE_NAMES)
    core_start = when(is_core, col("start_word").cast("long"))
    match_stats = (
        licenses.find_licenses(docs)
        .groupBy("doc_id")
        .agg(
            count(core_start).alias("n_base"),
            F.min(core_start).alias("first_word"),
            F.max(core_start).alias("last_word"),
            _concat_sorted_distinct(when(is_core, col("label"))).alias("base_labels"),
            _concat_sorted_distinct(col("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    word_counts = docs.select(
        "doc_id", size(licenses.tokenize_column("text")).cast("long").alias("n_words")
    )
    return word_counts.join(match_stats, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's perplexity under a model trained on the trusted documents, and whether it passes."""
    docs = read_documents(spark, folder)
    return quality_classifier.classify(
        docs, quality_classifier.fit(filter_trusted_documents(spark, docs, folder))
    )


def url_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's matching rule in `URL_RULES`, and whether it is blocked directly or through an alias."""
    rules = create_small_df(spark, URL_RULES, "action string, host string, path string")
    results = url_filter.filter_urls(read_source(spark, folder, "pages"), rules)
    return results.select("page_id", "host", "path", "rule", "verdict", "blocked_via")


def pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's span count per core PII kind, a digest of those spans, and all detected spans."""
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return pii.detect_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
        array_max("pii.score").alias("top_score"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` with the default vocabulary and assign them to batches by token count."""
    encoded = bpe.encode(docs.select("doc_id", "text"), read_vocabulary())
    return packing.pack(encoded.select("doc_id", size("token_ids").alias("n_tokens")))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Report the length bucket and batch slot of each document piece."""
    return pack_documents(read_documents(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, and whether deduplication retains it."""
    return near_duplicates.find_near_duplicates(read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, folder), read_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main counts, whether it is too short or repetitive, and all failed rules."""
    results = quality_rules.with_quality_result(read_documents(spark, folder)).select(
        "doc_id", "quality.*"
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repeated_passages"])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def _concat_sorted_distinct(value: Column) -> Column:
    return concat_ws(",", sort_array(collect_set(value)))
