import os
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm import grams, ngram_model
from cupel.llm.blocks import rebatch_by_text_size
from cupel.llm.kneser_ney import Smoothing
from cupel.llm.memory import (
    ARROW_BATCH_BYTES_KEY,
    BLOCK_BYTES,
    block_ranges,
    checkpoint_and_free,
    limit_arrow_batch_size,
)
from cupel.llm.packets import Packet, to_packets
from tests.compare import collect_values


@given(st.lists(st.one_of(st.none(), st.integers(0, 30))))
def test_blocks_cover_all_rows_and_exceed_budget_only_on_last_row(sizes):
    blocks = [
        sizes[row_slice]
        for row_slice in block_ranges(pa.array(sizes, pa.int32()), budget=10)
    ]
    assert [size for block in blocks for size in block] == sizes
    assert all(block and sum(size or 0 for size in block[:-1]) < 10 for block in blocks)


def test_arrow_batches_of_long_texts_are_bounded_by_block_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('a', 100000) AS text"
    )
    assert (
        max(collect_values(texts_df.mapInArrow(get_batch_sizes, "bytes long"), "bytes"))
        < BLOCK_BYTES + 200_000
    )


def test_arrow_batches_are_much_smaller_than_rebatched_blocks(spark):
    def get_batch_stats(batches):
        batches = list(batches)
        yield pa.record_batch(
            {
                "bytes": [max(b.nbytes for b in batches)],
                "blocks": [len([*rebatch_by_text_size(batches)])],
            }
        )

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(1000, numPartitions=1).selectExpr(
        "repeat('a', 10000) AS text"
    )
    stats = texts_df.mapInArrow(get_batch_stats, "bytes long, blocks long").first()
    assert stats.bytes < BLOCK_BYTES // 8 and stats.blocks == 3


@given(st.lists(st.lists(st.one_of(st.none(), st.text("aé", max_size=15)))))
def test_rebatching_is_independent_of_input_batch_boundaries(text_batches):
    def rebatch(text_batches):
        batches = (
            pa.record_batch({"text": pa.array(texts, pa.string())})
            for texts in text_batches
        )
        return [
            block["text"].to_pylist()
            for block in rebatch_by_text_size(batches, budget=10)
        ]

    blocks = rebatch(text_batches)
    texts = [text for texts in text_batches for text in texts]
    assert blocks == rebatch([texts])
    assert [text for block in blocks for text in block] == texts
    assert all(
        0 < len(block) <= 10 and len("".join(filter(None, block[:-1])).encode()) < 10
        for block in blocks
    )


def test_worker_returns_freed_memory_to_os_after_task(spark):
    def read_rss_kb(pid):
        return int(
            re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
        )

    def fragment_heap(batches):
        list(batches)
        # Freed memory between two live arrays is not returned to the OS automatically.
        arrays = [np.ones(8000) for _ in range(3200)]
        retained_arrays.value.extend(arrays[::100])
        yield Packet(os.getpid(), read_rss_kb("self"), b"")

    retained_arrays = spark.sparkContext.broadcast([])
    [(pid, peak_rss_kb, _)] = to_packets(
        spark.range(1, numPartitions=1), fragment_heap
    ).collect()
    assert read_rss_kb(pid) < peak_rss_kb - 100_000


def test_loading_shard_of_rare_words_uses_under_130_bytes_per_word():
    num_words = 400_000
    ids = (
        np.random.default_rng(0).integers(1, 2**grams.HASH_BITS, (3, num_words))
        << grams.CODE_BITS
    )
    ids[0], ones = ids[0, np.arange(num_words) // 2], np.ones(num_words, np.int64)
    query_columns = grams.to_columns(np.vstack([ids[:, :1], [0]]), 3)
    packets = [
        ngram_model._table_to_packet(
            0, ngram_model._BIGRAMS, np.vstack([ids[::2], ones, ones])
        ),
        ngram_model._table_to_packet(0, ngram_model._TRIGRAMS, np.vstack([ids, ones])),
        Packet.of(0, ngram_model._QUESTIONS, *query_columns, np.array([7])),
    ]
    score_shard = ngram_model._build_shard_scorer(
        Smoothing.of(np.zeros(2, int), [{1: num_words}] * 3), collectors=1
    )
    tracemalloc.start()
    try:
        [score_packet] = score_shard(0, iter(packets))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert score_packet.columns()[0].tolist() == [7]
    assert peak_bytes / num_words < 130


def test_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_checkpoint_removes_shuffle_files(spark):
    def list_shuffle_files():
        files = (
            spark._jsc.env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString("\n")
        )
        return {name for name in files.splitlines() if "/shuffle_" in name}

    files_before = list_shuffle_files()
    digits_df = (
        spark.range(1000).repartition(3).selectExpr("id % 10 AS digit").distinct()
    )
    checkpointed_df = checkpoint_and_free(digits_df)
    assert list_shuffle_files() <= files_before
    assert sorted(checkpointed_df.collect()) == sorted(
        digits_df.select("digit").collect()
    )
    assert list_shuffle_files() - files_before
