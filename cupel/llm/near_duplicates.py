"""Cluster near-duplicate documents by the similarity of their word shingle sets, and keep one per cluster.

1. Sketch each text and split the sketch into LSH bands. Texts with identical shingle sets are reduced to one.
2. Texts that match in a band share a bucket. Compare each with at most two of its buckets' most central texts,
   which resolves a typical cluster of duplicates regardless of its size.
3. Buckets that still span several components are not expanded into all pairs. Their texts go through a prefix
   filter, which generates only cross-component candidate pairs and has no false negatives.

Every edge between different sets is verified on the full, unhashed sets. Clusters are the connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    mode,
    row_number,
    size,
    struct,
)

from cupel.llm.blocks import to_binary_array, rebatch_by_text_size
from cupel.llm.components import connected_components
from cupel.llm.joins import skew_join_aggregate, filter_by_ids, exclude_by_ids
from cupel.llm.memory import BLOCK_BYTES, frugal, limit_arrow_batch_size
from cupel.llm.sketches import HashedSets, band_keys, shingle_set
from cupel.operators.dedup import first_per_key
from cupel.session import materialize

# Hashing a block's shingles takes about 20 times the block's size in memory.
_SHINGLE_BLOCK_BYTES = BLOCK_BYTES // 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their shingles of `words` words have a Jaccard similarity of at least `percent`. With the
    default `bands` and `rows` per band, LSH misses a pair at exactly 75% about twice in a million.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept` for each row of `docs`.

    A text shorter than the shingle width has one shingle. Texts with no words, including null, match nothing. Rows
    with a null id also match nothing and are kept. Rows with the same id are one document with all their edges.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialize(
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node")),
        "sets",
    )
    distinct_sketches = sketches.join(
        representatives.withColumnRenamed("node", "doc_id"),
        ["doc_id", "digest"],
        "left_semi",
    )
    components = _find_components(
        docs,
        materialize(_find_bucket_collisions(distinct_sketches), "sharers"),
        similarity,
    )

    digest_components = representatives.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("least")
    )
    # Documents with identical sets look up their component by digest. An id with several texts can merge clusters.
    edges = (
        sketches.filter(is_eligible)
        .join(digest_components, "digest")
        .select("doc_id", "least")
    )
    doc_components = connected_components(edges).withColumnRenamed("node", "doc_id")
    labelled = sketches.join(doc_components, "doc_id", "left")
    component_id = coalesce("component", "doc_id").alias("component_id")
    return labelled.select(
        "doc_id", "n_shingles", component_id, col("component").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, with all its columns.

    If several rows have that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicates = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "duplicates"
    )
    unique_docs = exclude_by_ids(docs, duplicates)
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        first_per_key(filter_by_ids(docs, repeated_ids), ["doc_id"], ["text"])
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @frugal
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _SHINGLE_BLOCK_BYTES):
            shingle_sets = HashedSets.of(block["text"], similarity.words)
            bucket_keys = band_keys(
                shingle_sets.sketches(similarity.bands * similarity.rows),
                similarity.bands,
            )
            digests = shingle_sets.digests().view(np.uint8)
            row_offsets = np.arange(len(block) + 1)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": to_binary_array(
                        digests.ravel(), row_offsets * digests.shape[1]
                    ).cast(pa.binary()),
                    "buckets": pa.ListArray.from_arrays(
                        row_offsets * similarity.bands, bucket_keys.ravel()
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        f"{_id_field_ddl(docs)}, n_shingles long, digest binary, buckets array<long>",
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with those `buckets` and the sum of their sizes as `centrality`."""
    doc_buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    by_document = skew_join_aggregate(doc_buckets, shared_buckets, "bucket").groupBy(
        "doc_id"
    )
    return by_document.agg(
        collect_set("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )


def _pair_with_centres(collisions: DataFrame) -> DataFrame:
    """Pair each document with its highest-centrality bucket centre and with its most frequent bucket centre.

    The first connects a cluster. The second handles a cluster that overlaps with a larger, similar one.
    """
    doc_buckets = collisions.select(
        "doc_id", "centrality", explode("buckets").alias("bucket")
    )
    centres = doc_buckets.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id")).alias("centre")
    )
    by_document = (
        skew_join_aggregate(doc_buckets, centres, "bucket")
        .filter("doc_id <> centre.doc_id")
        .groupBy("doc_id")
    )
    candidates = by_document.agg(
        array(
            F.max("centre")["doc_id"], mode("centre.doc_id", deterministic=True)
        ).alias("others")
    )
    return candidates.select(
        "doc_id", explode(array_distinct("others")).alias("other_id")
    )


def _find_components(
    docs: DataFrame, collisions: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = materialize(filter_by_ids(docs, collisions).distinct(), "texts")
    initial_components = connected_components(
        _confirmed(_pair_with_centres(collisions), texts, similarity)
    )

    bucket_members = collisions.join(
        initial_components, col("doc_id") == col("node"), "left"
    ).select(
        "doc_id",
        coalesce("component", "doc_id").alias("group"),
        explode("buckets").alias("bucket"),
    )
    mixed_buckets = (
        bucket_members.groupBy("bucket")
        .agg(_has_multiple_groups().alias("mixed"))
        .filter("mixed")
    )
    unresolved = (
        skew_join_aggregate(bucket_members, mixed_buckets, "bucket", "left_semi")
        .select("doc_id", "group")
        .distinct()
    )
    candidates = _prefix_filter_pairs(texts.join(unresolved, "doc_id"), similarity)
    return connected_components(
        initial_components.union(_confirmed(candidates, texts, similarity))
    )


def _prefix_filter_pairs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate pairs of `texts` from different `group`s that could meet the similarity threshold.

    Shingles are ordered by ascending document frequency. Starting at the first shingle two sets share, each must
    have enough `remaining` to reach the required overlap, so only a few rare shingles per text are joined. Shingles
    confined to one group can never match across groups, and boilerplate common to many texts sorts last. See
    Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    percent = similarity.percent
    shingle_sets = materialize(_hash_shingle_sets(texts, similarity.words), "shingles")
    with_size = shingle_sets.withColumn("size", size("shingles").cast("long"))
    doc_shingles = with_size.select(
        "doc_id", "group", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), _has_multiple_groups().alias("shared")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    ranked = skew_join_aggregate(
        doc_shingles, shingle_stats.filter("shared"), "shingle"
    ).select(
        *doc_shingles.columns,
        row_number().over(frequency_window).cast("long").alias("remaining"),
    )
    prefixes = materialize(
        ranked.filter(100 * col("remaining") >= percent * col("size")), "prefixes"
    )

    # The required overlap is a larger fraction of the smaller set, so its prefix is shorter.
    smaller = prefixes.filter(
        (100 + percent) * col("remaining") >= 2 * percent * col("size")
    )
    larger = prefixes.toDF(
        "other_id", "other_group", "other_size", "shingle", "other_remaining"
    )
    # Join to per-group bounds first, so that pairs within a group are never generated.
    group_bounds = larger.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_remaining").alias("most_remaining"),
    )

    def can_meet_threshold(remaining_col: str, size_col: str) -> Column:
        scaled_min_overlap = percent * (col("size") + greatest("size", size_col))
        return (100 + percent) * least("remaining", remaining_col) >= scaled_min_overlap

    cross_group = smaller.join(group_bounds, "shingle").filter(
        col("group") != col("other_group")
    )
    joined = cross_group.filter(
        can_meet_threshold("most_remaining", "least_size")
    ).join(larger, ["shingle", "other_group"])
    is_smaller = expr("size < other_size OR size = other_size AND doc_id < other_id")
    candidates = joined.filter(
        is_smaller & can_meet_threshold("other_remaining", "other_size")
    )
    return candidates.select("doc_id", "other_id").distinct()


def _has_multiple_groups() -> Column:
    return F.min("group") < F.max("group")


def _hash_shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    @frugal
    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _SHINGLE_BLOCK_BYTES):
            shingle_sets = HashedSets.of(block["text"], words)
            shingles = pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "group": block["group"],
                    "shingles": shingles,
                }
            )

    return texts.mapInArrow(
        hash_sets,
        f"{_id_field_ddl(texts)}, {_id_field_ddl(texts, 'group')}, shingles array<long>",
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`doc_id`, `other_id`) pairs whose full, unhashed shingle sets meet the Jaccard threshold."""

    @arrow_udf("boolean")
    @frugal
    def are_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Pairs with the same `other_text` are adjacent after the join, so a small cache is enough.
        get_shingles = lru_cache(4)(partial(shingle_set, width=similarity.words))

        def meets_threshold(text: pa.Scalar, other_text: pa.Scalar) -> bool:
            left = get_shingles(text.as_py())
            right = get_shingles(other_text.as_py())
            overlap = len(left & right)
            return overlap > 0 and 100 * overlap >= similarity.percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            yield pa.array(
                map(
                    meets_threshold,
                    *(
                        column.cast(pa.large_binary()).fill_null(b"")
                        for column in batch
                    ),
                ),
                pa.bool_(),
            )

    other_texts = texts.select(
        col("doc_id").alias("other_id"), col("text").alias("other_text")
    )
    text_pairs = pairs.join(texts, "doc_id").join(other_texts, "other_id")
    return text_pairs.filter(are_similar("text", "other_text")).select(
        "doc_id", "other_id"
    )


def _id_field_ddl(rows: DataFrame, name: str = "doc_id") -> str:
    return f"`{name}` {rows.schema[name].dataType.simpleString()}"
