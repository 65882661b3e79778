"""Pack sequences into padded batches with a fixed token budget, using length buckets that minimize padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cupel.functions.frames import broadcast_if_small
from cupel.functions.ranges import range_index
from cupel.llm.columns import index_array
from cupel.session import materialize, get_shuffle_partitions

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65536


def pack(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    length_col: str = "n_tokens",
) -> DataFrame:
    """Assign every token of every document (`doc_id`, with its token count in `length_col`) to exactly one batch.

    Documents are split into pieces of at most `max_length` tokens, one row each: `doc_id`, `piece`, `first_token` and
    `n_tokens`. Each piece gets a `bucket`, which determines its `padded_length`, and a `slot` in batch `batch_id`.
    Batch ids are consecutive from 0, and each batch holds as many padded pieces as `token_budget` allows; only a
    bucket's last batch may hold fewer. Within a bucket, pieces are shuffled by `seed`, reproducibly on any cluster.

    A document with a null or non-positive length gets one empty piece with no bucket or batch. Duplicate rows are
    packed once per occurrence, and a null id is treated like any other id.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and the longest sequence must fit the token budget"
        )
    pieces = materialize(_split_documents(docs, length_col, max_length), "pieces")
    non_empty = pieces.filter("n_tokens > 0")
    # Safe to collect: at most one row per length up to `max_length`, regardless of the number of documents.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    bounds = compute_bucket_boundaries(histogram, buckets) or [max_length]
    batch_sizes = [token_budget // bound for bound in bounds]
    bucket_counts = np.zeros(len(bounds), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(bounds, list(histogram)),
        np.fromiter(histogram.values(), np.int64),
    )
    batch_offsets = np.cumsum([0, *(-(-bucket_counts // batch_sizes))]).tolist()

    def lookup_by_bucket(values: list[int]) -> Column:
        return lit(values)[col("bucket")]

    bucketed = non_empty.withColumn("bucket", range_index(col("n_tokens") - 1, bounds))
    batch_in_bucket = call_function("div", col("rank"), lookup_by_bucket(batch_sizes))
    assignments = _rank_within_buckets(bucketed, seed).select(
        *bucketed.columns,
        lookup_by_bucket(bounds).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + batch_in_bucket).alias("batch_id"),
        (col("rank") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )
    return assignments.unionByName(
        pieces.filter("n_tokens = 0"), allowMissingColumns=True
    )


def fill_batches(
    assignments: DataFrame,
    encoded: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Return one row per batch from `pack`, with padded `input_ids`, `doc_ids` and unpadded `lengths` in slot order.

    `encoded` must have one row of `token_ids` per `doc_id`. The token budget bounds the size of each output row.
    """
    num_pieces = ceil(size("token_ids") / max_length).cast("int")
    pieces = transform(
        index_array(num_pieces),
        lambda i: F.slice("token_ids", i * max_length + 1, max_length),
    )
    tokens = encoded.select(
        col("doc_id").alias("of"), posexplode(pieces).alias("part", "ids")
    )
    joined = assignments.join(
        tokens, col("doc_id").eqNullSafe(col("of")) & (col("piece") == col("part"))
    )
    padded = concat(
        "ids", array_repeat(lit(pad_id), col("padded_length") - size("ids"))
    ).alias("ids")
    slots = sort_array(
        collect_list(struct("slot", "doc_id", "n_tokens", padded))
    ).alias("slots")
    fields = [
        "slots.ids AS input_ids",
        "slots.doc_id AS doc_ids",
        "slots.n_tokens AS lengths",
    ]
    return joined.groupBy("batch_id").agg(slots).selectExpr("batch_id", *fields)


def compute_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` padded lengths, in ascending order, that minimize total padding for `histogram`.

    Uses dynamic programming: `costs[j]` is the minimum token count, including padding, for the `j` shortest lengths.
    Each iteration allows one more bucket and tries every split point at which the last bucket could start.
    """
    lengths = sorted(histogram)
    prefix_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    costs = np.array([0, *lengths]) * prefix_counts
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_costs = costs
        costs = costs.copy()
        splits = np.zeros(len(prefix_counts), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = prev_costs[:end] + length * (
                prefix_counts[end] - prefix_counts[:end]
            )
            splits[end] = candidate_costs.argmin()
            costs[end] = candidate_costs[splits[end]]
        backpointers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _split_documents(docs: DataFrame, length_col: str, max_length: int) -> DataFrame:
    doc_lengths = docs.select(
        "doc_id", greatest(col(length_col).cast("long"), lit(0)).alias("total")
    )
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    pieces = doc_lengths.select("*", posexplode(starts).alias("piece", "first_token"))
    piece_length = least(col("total") - col("first_token"), lit(max_length))
    return pieces.select(
        "doc_id", "piece", "first_token", piece_length.alias("n_tokens")
    )


def _rank_within_buckets(pieces: DataFrame, seed: int) -> DataFrame:
    """Assign each piece a zero-based rank within its bucket, ordered by a seeded hash.

    Buckets can be heavily skewed, so each is split into hash ranges that are ranked in parallel and then
    offset by the cumulative row count of the preceding ranges.
    """
    sort_hash = xxhash64("doc_id", "piece", lit(seed))
    range_bits = get_shuffle_partitions(pieces.sparkSession).bit_length() + 1
    hashed = pieces.withColumns(
        {"lot": sort_hash, "lot_range": shiftright(sort_hash, 64 - range_bits)}
    )
    cum_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("lot_range"))
    sizes = hashed.groupBy("bucket", "lot_range").count()
    offsets = materialize(
        sizes.select("bucket", "lot_range", (cum_count - col("count")).alias("shift")),
        "ranges",
    )
    range_window = Window.partitionBy("bucket", "lot_range").orderBy(
        "lot", "doc_id", "piece", "n_tokens"
    )
    with_offsets = hashed.join(broadcast_if_small(offsets), ["bucket", "lot_range"])
    return with_offsets.withColumn(
        "rank", col("shift") + row_number().over(range_window) - 1
    )
