"""Train a Kneser-Ney trigram model on a corpus of any size, and score documents by joining them to its shards.

All words, bigrams and trigrams are counted, with no pruning. The counts are stored in a table sharded by context and
never collected to the driver. Scoring routes each document's trigrams to the shards that hold their contexts, and
each shard returns a partial sum. Only the dictionary-encoded words and a few numbers per code or shard are collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exp

from cupel.functions.frames import create_small_df, union_all
from cupel.llm import grams
from cupel.llm.blocks import (
    WHITE_SPACE,
    hash_words,
    splitmix64_finalize,
    lengths_to_offsets,
    split_words,
    rebatch_by_text_size,
)
from cupel.llm.grams import CODE_BITS, CODE_MASK, FIRST_WORD, HASH_BITS, HASHED
from cupel.llm.kneser_ney import Shard, Smoothing, get_hashed_contexts
from cupel.llm.memory import (
    BLOCK_BYTES,
    checkpoint_and_free,
    free_shuffle_files,
    frugal,
    limit_arrow_batch_size,
    apply_in_chunks,
    release_memory,
)
from cupel.llm.packets import (
    Packet,
    group_indexes_by_shard,
    deliver,
    iter_packets,
    partial_sums,
    map_shards,
    to_packets,
)
from cupel.session import materialize, get_shuffle_partitions

MAX_CODED_WORDS = CODE_MASK + 1 - FIRST_WORD
# Each task holds one shard's counts in memory, using up to about 100 bytes per training word.
WORDS_PER_SHARD = 1_000_000
PASSES = 3

# Punctuation between words is not modelled. Other symbols are kept, so that noisy words are out of vocabulary.
_SEPARATORS = WHITE_SPACE + b'.,;:"()'
# Fixed-point units per nat. Costs are summed as integers so that the result does not depend on summation order.
_COST_SCALE = 4096
# Fraction of documents sampled to estimate the load on each shard. Only affects load balancing.
_LOAD_SAMPLE_FRACTION = 0.02
# Number of consecutive document ids that share a routing key, which keeps packets large.
_IDS_PER_ROUTE = 256
# A block's trigrams take several times the memory of its text.
_TRIGRAM_BLOCK_BYTES = BLOCK_BYTES // 2

# Packet kinds, in the order a shard must process them.
_BIGRAMS, _SHARED_BIGRAMS, _TRIGRAMS, _QUESTIONS, _ANSWERS = range(5)


@dataclass(frozen=True)
class Lexicon:
    """The frequent, dictionary-encoded `words`, and the shard assignment for contexts that end in each code.

    Codes are assigned to shards by frequency. A word that is too frequent for one shard is split across several,
    salted by the preceding word. Words without a code are partitioned by their own hash.
    """

    words: pa.Array
    shards: int
    first_shard: np.ndarray
    spread: np.ndarray

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigrams of `texts` and each trigram's text index, skipping texts with no words."""
        words = split_words(texts, _SEPARATORS)
        vocab_indexes = pc.index_in(words.distinct, self.words)
        word_ids = (
            vocab_indexes.fill_null(HASHED - FIRST_WORD).to_numpy().astype(np.int64)
            + FIRST_WORD
        )
        word_ids[word_ids == HASHED] = (
            hash_words(words.distinct.filter(vocab_indexes.is_null()))
            >> 64 - HASH_BITS
            << CODE_BITS
        )
        nonempty_indexes = np.flatnonzero(words.counts)
        lengths = words.counts[nonempty_indexes]
        return grams.build_trigrams(word_ids[words.codes], lengths), np.repeat(
            nonempty_indexes, lengths + 1
        )

    def home_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return, for each word, the first shard that holds contexts ending in it."""
        return apply_in_chunks(
            lambda chunk: self._shard(chunk, chunk >> CODE_BITS), word_ids
        )

    def shards_with(self, word_ids: np.ndarray) -> np.ndarray:
        """Return, for each word, the number of shards that hold contexts ending in it."""
        return apply_in_chunks(
            lambda chunk: np.where(
                grams.is_hashed(chunk), 1, self.spread[chunk & CODE_MASK]
            ),
            word_ids,
        )

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        salt_ids = np.where(grams.is_hashed(trigrams[0]), trigrams[0], trigrams[1])
        return self._shard(trigrams[0], salt_ids >> CODE_BITS | salt_ids & CODE_MASK)

    def _shard(self, word_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        codes = word_ids & CODE_MASK
        return self.first_shard[codes] + salts % self.spread[codes]


@dataclass(frozen=True)
class NgramModel:
    """A trained trigram model. `counts` holds packets of trigram counts and bigram continuation counts."""

    lexicon: Lexicon
    counts: DataFrame
    smoothing: Smoothing


def train(
    texts: DataFrame,
    coded_words: int = MAX_CODED_WORDS,
    words_per_shard: int = WORDS_PER_SHARD,
) -> NgramModel:
    """Train a trigram model on the `text` column. Null and empty texts are ignored, and duplicates are all counted.

    The vocabulary includes every word in the texts. The `coded_words` most frequent are encoded as short codes and
    the rest as hashes. There is one shard per `words_per_shard` words, and at least one per shuffle partition.
    Neither parameter affects scores. A shard stores every distinct word that follows its contexts, so the shards of
    the most frequent words also grow with the vocabulary.
    """
    if not 0 <= coded_words <= MAX_CODED_WORDS:
        raise ValueError(f"there are codes for up to {MAX_CODED_WORDS} words")
    limit_arrow_batch_size(texts.sparkSession)
    texts = texts.select("text")
    lexicon = _build_lexicon(texts, coded_words, words_per_shard)
    trigrams = materialize(_count_trigrams(texts, lexicon), "trigrams")
    free_shuffle_files(texts.sparkSession)
    counts = trigrams.union(
        materialize(_count_continuations(trigrams, lexicon), "bigrams")
    )
    return NgramModel(lexicon, counts, _smoothing(counts, len(lexicon.spread)))


def save(model: NgramModel, path: str) -> None:
    """Write a model to a new directory."""
    metadata = vars(model.lexicon) | vars(model.smoothing)
    words = pa.ListArray.from_arrays(
        [0, len(model.lexicon.words)], model.lexicon.words.cast(pa.binary())
    )
    metadata_table = pa.table(
        {name: [value] for name, value in metadata.items()} | {"words": words}
    )
    model.counts.write.parquet(f"{path}/counts")
    model.counts.sparkSession.createDataFrame(metadata_table).write.parquet(
        f"{path}/lexicon"
    )


def load(spark: SparkSession, path: str) -> NgramModel:
    metadata = spark.read.parquet(f"{path}/lexicon").first()
    words = pa.array(map(bytes, metadata.words), pa.large_binary())
    lexicon = Lexicon(
        words,
        metadata.shards,
        np.array(metadata.first_shard),
        np.array(metadata.spread),
    )
    smoothing = Smoothing(
        metadata.discounts,
        np.array(metadata.predecessors),
        metadata.bigrams,
        metadata.unseen,
    )
    return NgramModel(lexicon, spark.read.parquet(f"{path}/counts"), smoothing)


def compute_perplexities(
    docs: DataFrame, model: NgramModel, passes: int = PASSES
) -> DataFrame:
    """Return `n_words` and `perplexity` for the `text` of each integer `doc_id`.

    Perplexity is per token, including the end-of-text token. Texts with no words and rows with a null id are
    dropped. Rows with the same id are scored as one document.

    The texts are scanned `passes` times, each time against a different subset of shards. This reduces executor disk
    usage by the same factor and does not affect scores.
    """
    if passes < 1:
        raise ValueError("scoring takes at least one pass")
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), "text")
    tasks_per_shard = _estimate_tasks_per_shard(docs, model.lexicon)
    partial_costs = []
    for pass_index in range(min(passes, len(tasks_per_shard))):
        is_in_pass = np.arange(len(tasks_per_shard)) % passes == pass_index
        free_shuffle_files(docs.sparkSession)
        partial_costs.append(
            checkpoint_and_free(
                _compute_partial_costs(docs, model, tasks_per_shard * is_in_pass)
            )
        )
    mean_cost = F.sum("cost") / F.sum("trigrams") / _COST_SCALE
    by_document = union_all(partial_costs).groupBy("doc_id")
    return by_document.agg(
        (F.sum("trigrams") - 1).alias("n_words"), exp(mean_cost).alias("perplexity")
    )


def _build_lexicon(texts: DataFrame, coded_words: int, words_per_shard: int) -> Lexicon:
    @frugal
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches):
            words = split_words(block["text"], _SEPARATORS)
            yield pa.record_batch(
                {
                    "word": words.distinct.cast(pa.binary()),
                    "uses": np.bincount(words.codes),
                }
            )

    partial_counts = texts.mapInArrow(count_words, "word binary, uses long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
    )
    top_words = word_counts.orderBy(desc("uses"), "word").limit(coded_words).collect()
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 0
    frequencies = [row.uses for row in top_words]
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession), ceil(total_words / words_per_shard)
    )
    shards_per_code = np.array([total_words - sum(frequencies), 1, *frequencies]) * (
        num_shards / (total_words + 1)
    )
    first_shard = np.minimum(
        np.cumsum(shards_per_code) - shards_per_code, num_shards - 1
    ).astype(np.int32)
    spread = np.clip(np.ceil(shards_per_code), 1, num_shards - first_shard).astype(
        np.int32
    )
    return Lexicon(
        pa.array([bytes(row.word) for row in top_words], pa.large_binary()),
        num_shards,
        first_shard,
        spread,
    )


def _count_trigrams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
        for block in rebatch_by_text_size(batches, _TRIGRAM_BLOCK_BYTES):
            trigrams, doc_indexes = lexicon.trigrams(block["text"])
            counts = grams.sum_in_place(
                np.vstack([trigrams, np.ones_like(doc_indexes)]), 3
            )
            yield from _partition_into_packets(
                counts, lexicon.shard_of(counts), _TRIGRAMS
            )

    def merge_counts(shard: int, packets: Iterator[Packet]) -> Iterator[Packet]:
        yield _table_to_packet(
            shard, _TRIGRAMS, grams.sum_by_ngram(map(_packet_to_table, packets), 3)
        )

    return map_shards(to_packets(texts, count_per_block), lexicon.shards, merge_counts)


def _count_continuations(trigrams: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the distinct predecessors of each bigram, and of its last word if that word is hashed.

    If a word is split across several shards, all its bigrams are replicated to each of them.
    """

    # Both of the following helpers modify their input trigram table in place.
    def count_hashed_predecessors(table: np.ndarray) -> np.ndarray:
        last_words, previous_words = get_hashed_contexts(table)
        table = table[:, : len(last_words)]
        table[0], table[1], table[2] = previous_words, last_words, 0
        word_indexes = grams.factorize_keys(last_words)[1]
        table[3] = np.bincount(word_indexes)[word_indexes]
        return table

    def count_bigram_predecessors(table: np.ndarray) -> np.ndarray:
        table[1] = table[2]
        table[2], table[3] = 1, 0
        return grams.sum_in_place(table, 2)

    def partition_bigrams(bigrams: np.ndarray) -> Iterator[Packet]:
        return _partition_into_packets(bigrams, lexicon.home_of(bigrams[0]), _BIGRAMS)

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
        for packet in iter_packets(batches):
            for count_predecessors in (
                count_hashed_predecessors,
                count_bigram_predecessors,
            ):
                yield from partition_bigrams(
                    count_predecessors(_packet_to_table(packet))
                )
                release_memory()

    def merge_counts(shard: int, packets: Iterator[Packet]) -> Iterator[Packet]:
        table = grams.sum_by_ngram(map(_packet_to_table, packets), 2)
        replica_counts = lexicon.shards_with(table[0])
        for offset in range(1, replica_counts.max()):
            yield _table_to_packet(
                shard + offset,
                _SHARED_BIGRAMS,
                _take_ngrams(table, np.flatnonzero(replica_counts > offset)),
            )
        yield _table_to_packet(shard, _BIGRAMS, table)

    return map_shards(
        to_packets(trigrams, count_per_shard), lexicon.shards, merge_counts
    )


def _smoothing(counts: DataFrame, num_codes: int) -> Smoothing:
    """Estimate the Kneser-Ney smoothing parameters.

    Uses each code's predecessor count (order 0) and the counts of counts for hashed words, bigrams and trigrams.
    """

    def compute_packet_histograms(packet: Packet) -> Iterator[pa.RecordBatch]:
        table = _packet_to_table(packet)
        order = _ngram_order(packet.kind)
        values_by_order = {}
        if order == 3:
            values_by_order[1] = np.unique(
                get_hashed_contexts(table)[0], return_counts=True
            )[1]
        else:
            values_by_order[0] = table[1][~grams.is_hashed(table[1])]
        values_by_order[order] = table[order][table[order] <= 4]
        for order, values in values_by_order.items():
            distinct, frequencies = np.unique(values, return_counts=True)
            yield pa.record_batch(
                {
                    "order": np.full(len(distinct), order),
                    "value": distinct,
                    "times": frequencies,
                }
            )

    @frugal
    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packet in iter_packets(batches):
            yield from compute_packet_histograms(packet)
            release_memory()

    partial_histograms = counts.filter(col("kind") != _SHARED_BIGRAMS).mapInArrow(
        compute_histograms, "order long, value long, times long"
    )
    histograms: list[dict[int, int]] = [{}, {}, {}, {}]
    for order, value, frequency in (
        partial_histograms.groupBy("order", "value").sum("times").collect()
    ):
        histograms[order][value] = frequency
    return Smoothing.of(
        np.array([histograms[0].get(code, 0) for code in range(num_codes)]),
        histograms[1:],
    )


def _estimate_tasks_per_shard(docs: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Estimate how many scoring tasks each shard needs, so that hot contexts in `docs` do not cause stragglers."""

    @frugal
    def measure_load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _TRIGRAM_BLOCK_BYTES):
            shards, counts = np.unique(
                lexicon.shard_of(lexicon.trigrams(block["text"])[0]), return_counts=True
            )
            yield pa.record_batch({"shard": shards, "load": counts})

    partial_loads = (
        docs.select("text")
        .sample(_LOAD_SAMPLE_FRACTION, seed=0)
        .mapInArrow(measure_load, "shard long, load long")
    )
    loads = np.ones(lexicon.shards)
    for shard, shard_load in partial_loads.groupBy("shard").sum("load").collect():
        loads[shard] += shard_load
    return np.maximum(
        1, np.rint(loads / loads.sum() * get_shuffle_partitions(docs.sparkSession))
    ).astype(int)


def _compute_partial_costs(
    docs: DataFrame, model: NgramModel, tasks_per_shard: np.ndarray
) -> DataFrame:
    """Compute partial sums of `cost` and `trigrams` per document, over the shards with nonzero `tasks_per_shard`."""
    collectors = get_shuffle_partitions(docs.sparkSession)
    assignments = [
        {"of": shard, "task": task}
        for task, shard in enumerate(
            np.repeat(range(len(tasks_per_shard)), tasks_per_shard).tolist()
        )
    ]
    tasks = broadcast(
        create_small_df(docs.sparkSession, assignments, "of int, task int")
    )
    counts = model.counts.join(tasks, col("shard") == col("of")).selectExpr(
        "task AS shard", "kind", "payload"
    )
    packets = counts.union(_build_score_requests(docs, model.lexicon, tasks_per_shard))
    return _sum_partial_costs(
        map_shards(
            packets, len(assignments), _build_shard_scorer(model.smoothing, collectors)
        ),
        collectors,
    )


def _compute_routing_keys(doc_ids: np.ndarray) -> np.ndarray:
    """Return the key that routes each document to its tasks. It depends only on the id, so task retries are safe."""
    return (splitmix64_finalize((doc_ids // _IDS_PER_ROUTE).view(np.uint64)) >> 1).view(
        np.int64
    )


def _build_score_requests(
    docs: DataFrame, lexicon: Lexicon, tasks_per_shard: np.ndarray
) -> DataFrame:
    """Build scoring request packets, each routed to one of its shard's tasks.

    A packet holds trigrams, the index of each trigram's document id, and those document ids.
    """
    task_offsets = lengths_to_offsets(tasks_per_shard)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
        for block in rebatch_by_text_size(batches, _TRIGRAM_BLOCK_BYTES):
            doc_ids = block["doc_id"].to_numpy()
            trigrams, doc_indexes = lexicon.trigrams(block["text"])
            shards = lexicon.shard_of(trigrams)
            selected = np.flatnonzero(tasks_per_shard[shards])
            shards = shards[selected]
            doc_indexes = doc_indexes[selected]
            for task, indexes in group_indexes_by_shard(
                task_offsets[shards]
                + _compute_routing_keys(doc_ids)[doc_indexes] % tasks_per_shard[shards]
            ):
                is_doc_start = np.diff(doc_indexes[indexes], prepend=-1) > 0
                table = np.vstack(
                    [
                        trigrams.take(selected[indexes], axis=1),
                        np.cumsum(is_doc_start) - 1,
                    ]
                )
                yield Packet.of(
                    task,
                    _QUESTIONS,
                    *grams.to_columns(table, 3),
                    doc_ids[doc_indexes[indexes[is_doc_start]]],
                )

    return to_packets(docs, build_requests)


def _build_shard_scorer(
    smoothing: Smoothing, collectors: int
) -> Callable[[int, Iterator[Packet]], Iterator[Packet]]:
    """Build a function that loads a shard's counts, then streams its requests and sums their costs per document."""

    def score_request(request: Packet, shard: Shard) -> list[np.ndarray]:
        *columns, doc_ids = request.columns()
        table = grams.from_columns(columns, 3)
        costs = np.rint(shard.costs(table[:3]) * _COST_SCALE)
        return [
            doc_ids,
            np.bincount(table[3], costs).astype(np.int64),
            np.bincount(table[3]),
        ]

    def iter_count_tables(
        count_packets: list[Packet], order: int
    ) -> Iterator[np.ndarray]:
        yield from (
            _packet_to_table(packet)
            for packet in count_packets
            if _ngram_order(packet.kind) == order
        )
        yield np.zeros((4, 0), np.int64)

    def score_shard(_task: int, packets: Iterator[Packet]) -> Iterator[Packet]:
        count_packets = []
        for kind, group in groupby(packets, attrgetter("kind")):
            if kind != _QUESTIONS:
                count_packets.extend(group)
                continue
            shard = Shard(
                iter_count_tables(count_packets, 2),
                iter_count_tables(count_packets, 3),
                smoothing,
            )
            count_packets.clear()
            for doc_ids, costs, trigram_counts in partial_sums(
                score_request(request, shard) for request in group
            ):
                for collector, indexes in group_indexes_by_shard(
                    _compute_routing_keys(doc_ids) % collectors
                ):
                    yield Packet.of(
                        collector,
                        _ANSWERS,
                        doc_ids[indexes],
                        costs[indexes],
                        trigram_counts[indexes],
                    )

    return score_shard


def _sum_partial_costs(responses: DataFrame, collectors: int) -> DataFrame:
    @frugal
    def sum_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in partial_sums(packet.columns() for packet in iter_packets(batches)):
            yield pa.record_batch(sums, names=["doc_id", "cost", "trigrams"])

    return deliver(responses, collectors).mapInArrow(
        sum_costs, "doc_id long, cost long, trigrams long"
    )


def _ngram_order(kind: int) -> int:
    return 3 if kind == _TRIGRAMS else 2


def _table_to_packet(shard: int, kind: int, table: np.ndarray) -> Packet:
    return Packet.of(shard, kind, *grams.to_columns(table, _ngram_order(kind)))


def _packet_to_table(packet: Packet) -> np.ndarray:
    return grams.from_columns(packet.columns(), _ngram_order(packet.kind))


def _partition_into_packets(
    table: np.ndarray, shards: np.ndarray, kind: int
) -> Iterator[Packet]:
    return (
        _table_to_packet(shard, kind, _take_ngrams(table, indexes))
        for shard, indexes in group_indexes_by_shard(shards)
    )


def _take_ngrams(table: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Select the n-grams at `indexes` row by row, since NumPy would otherwise copy a sliced table in full first."""
    result = np.empty((len(table), len(indexes)), np.int64)
    for i, row in enumerate(table):
        result[i] = row[indexes]
    return result
