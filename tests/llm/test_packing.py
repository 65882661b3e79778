import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cupel.functions.frames import create_small_df
from cupel.llm import queries
from cupel.llm.packing import fill_batches, compute_bucket_boundaries, pack
from tests.compare import collect_rows


def make_token_counts_df(spark, rows):
    records = [{"doc_id": doc_id, "n_tokens": n_tokens} for doc_id, n_tokens in rows]
    return create_small_df(spark, records, "doc_id long, n_tokens int")


def compute_total_padding(histogram, bounds):
    padding_by_length = {
        length: min(bound for bound in bounds if bound >= length) - length
        for length in histogram
    }
    return sum(count * padding_by_length[length] for length, count in histogram.items())


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    bounds = compute_bucket_boundaries(histogram, num_buckets)
    candidates = (
        [*inner_bounds, max(histogram)]
        for size in range(num_buckets)
        for inner_bounds in combinations(histogram, size)
    )
    assert len(bounds) <= num_buckets and bounds == sorted(set(bounds))
    assert compute_total_padding(histogram, bounds) == min(
        compute_total_padding(histogram, candidate) for candidate in candidates
    )


def test_packs_every_token_once_into_full_batches_within_budget(spark):
    rng = random.Random(0)
    lengths = {doc_id: rng.choice([7, rng.randint(1, 250)]) for doc_id in range(900)}
    packed_rows = pack(
        make_token_counts_df(spark, lengths.items()),
        max_length=100,
        buckets=4,
        token_budget=400,
    ).collect()

    token_counts = Counter(
        (row.doc_id, row.first_token + offset)
        for row in packed_rows
        for offset in range(row.n_tokens)
    )
    assert token_counts == Counter(
        (doc_id, offset)
        for doc_id, length in lengths.items()
        for offset in range(length)
    )
    histogram = Counter(row.n_tokens for row in packed_rows)
    assert sum(
        row.padded_length - row.n_tokens for row in packed_rows
    ) == compute_total_padding(histogram, compute_bucket_boundaries(histogram, 4))
    batches = defaultdict(list)
    for row in packed_rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    last_batch_by_bucket = {
        row.bucket: row.batch_id
        for row in sorted(packed_rows, key=lambda row: row.batch_id)
    }
    for batch_id, rows in batches.items():
        (padded_length,) = {row.padded_length for row in rows}
        assert (
            sorted(row.slot for row in rows) == list(range(len(rows)))
            and len(rows) * padded_length <= 400
        )
        assert (
            len(rows) == 400 // padded_length
            or batch_id in last_batch_by_bucket.values()
        )


def test_batches_do_not_depend_on_partitioning(spark):
    rows = [(doc_id, doc_id % 17 + 1) for doc_id in range(300)]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 37)
    repartitioned_df = make_token_counts_df(session, rows[::-1]).repartition(3)
    assert collect_rows(
        pack(make_token_counts_df(spark, rows), 16, 3, 64)
    ) == collect_rows(pack(repartitioned_df, 16, 3, 64))


def test_handles_empty_null_and_duplicate_rows(spark):
    docs_df = make_token_counts_df(
        spark, [(1, None), (2, 0), (3, -4), (4, 5), (4, 5), (None, 5)]
    ).withColumn("bucket", lit("x"))
    packed_df = pack(docs_df)
    assert collect_rows(packed_df, "doc_id", "n_tokens", "batch_id") == [
        (None, 5, 0),
        *((doc_id, 0, None) for doc_id in (1, 2, 3)),
        *[(4, 5, 0)] * 2,
    ]
    assert collect_rows(packed_df.dropna(subset="slot"), "slot") == [(0,), (1,), (2,)]


def test_fill_batches_includes_and_pads_every_chunk(spark):
    encoded_df = spark.range(1, 12).selectExpr(
        "id AS doc_id", "sequence(1, int(id)) AS token_ids", "id AS n_tokens"
    )
    tokens_by_doc = defaultdict(list)
    for batch in fill_batches(
        pack(encoded_df, 4, 2, 12), encoded_df, pad_id=0, max_length=4
    ).collect():
        assert (
            len({len(ids) for ids in batch.input_ids}) == 1
            and sum(map(len, batch.input_ids)) <= 12
        )
        for ids, doc_id, length in zip(batch.input_ids, batch.doc_ids, batch.lengths):
            tokens_by_doc[doc_id] += ids[:length]
            assert not any(ids[length:])
    assert {doc_id: sorted(ids) for doc_id, ids in tokens_by_doc.items()} == dict(
        collect_rows(encoded_df, "doc_id", "token_ids")
    )


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token budget"):
        pack(make_token_counts_df(spark, []), max_length=10, token_budget=9)


def test_report_packs_all_tokens_of_all_documents(spark, any_corpus):
    token_totals_df = (
        queries.packed_batches(spark, any_corpus).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_rows(token_totals_df) == collect_rows(
        queries.token_round_trip(spark, any_corpus), "doc_id", "n_tokens"
    )
