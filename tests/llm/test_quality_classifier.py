import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, expr, lit

from cupel.functions.frames import create_small_df
from cupel.llm import grams, kneser_ney, ngram_model, quality_classifier, queries
from cupel.llm.packets import Packet, partial_sums
from cupel.session import SHUFFLE_PARTITIONS, clone_session
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, read_texts

WORD_IDS = [grams.BOUNDARY, grams.FIRST_WORD, grams.CODE_MASK]
WORD_IDS += [
    word_hash << grams.CODE_BITS for word_hash in (0, 1, 2, 2**grams.HASH_BITS - 1)
]
word_ids = st.sampled_from(WORD_IDS)


def make_matrix(columns, num_rows):
    return np.array(columns, np.int64).reshape(-1, num_rows).T


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, using dictionaries keyed by word tuples."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in self.words(text)}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def words(text):
        return re.findall(rb'[^ \t-\r.,;:"()]+', (text or "").encode().lower())

    def trigrams(self, text):
        padded = [
            "edge",
            "edge",
            *(word if word in self.known else "unknown" for word in self.words(text)),
            "edge",
        ]
        return list(zip(padded, padded[1:], padded[2:])) if len(padded) > 3 else []

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(frequency, 3)] for frequency in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        trigrams = self.trigrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in trigrams)
            / len(trigrams)
        )


@pytest.fixture(scope="module")
def classifier(spark):
    return quality_classifier.fit(
        make_documents_df(spark, [*map(prose, range(400)), None, ""]).drop("doc_id")
    )


@pytest.mark.parametrize(
    "shards, coded_words", [(1, ngram_model.MAX_CODED_WORDS), (23, 3000), (4, 0)]
)
def test_sharded_model_matches_full_vocabulary_reference(
    spark, small_dir, shards, coded_words
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shards)
    texts = [*read_texts(small_dir).values(), *EDGE_CASE_TEXTS]
    train_texts = (
        texts[:150]
        + EDGE_CASE_TEXTS
        + [text.replace(" ", " the ") for text in texts[120:150]]
    )
    eval_texts = (
        [text[:300] for text in texts[140:160]]
        + EDGE_CASE_TEXTS
        + ["of the " * 99] * 200
    )
    model = ngram_model.train(make_documents_df(session, train_texts), coded_words)
    reference_model = ReferenceKneserNeyModel(train_texts)
    assert (
        shards < 23 or model.lexicon.spread[[grams.HASHED, grams.FIRST_WORD]].min() > 1
    )
    for order, discounts in enumerate(model.smoothing.discounts, 1):
        assert discounts == pytest.approx(reference_model.discounts[order])
    expected = {
        text: reference_model.perplexity(text)
        for text in set(eval_texts)
        if reference_model.words(text)
    }
    actual = dict(
        ngram_model.compute_perplexities(make_documents_df(session, eval_texts), model)
        .drop("n_words")
        .collect()
    )
    assert actual == pytest.approx(
        {
            doc_id: expected[text]
            for doc_id, text in enumerate(eval_texts)
            if text in expected
        },
        rel=2e-4,
    )


@given(st.dictionaries(st.tuples(word_ids, word_ids), st.integers(1, 6)))
def test_conditional_probabilities_sum_to_one(counts):
    table = grams.sum_by_ngram(
        [make_matrix([(*ngram, count) for ngram, count in counts.items()], 3)], 2
    )
    level = kneser_ney.NgramLevel(
        table[:2], table[2], kneser_ney.estimate_discounts(Counter(counts.values()))
    )
    for context in WORD_IDS:
        probabilities = level.interpolate(
            make_matrix([(context, word) for word in WORD_IDS], 2), 1 / len(WORD_IDS)
        )
        assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)


@given(
    st.lists(st.lists(st.tuples(word_ids, word_ids, word_ids)), min_size=1),
    st.sampled_from([2, 3]),
)
def test_aggregation_and_serialization_preserve_counts_for_coded_and_hashed_words(
    blocks, order
):
    tables = [
        make_matrix([(*ngram[:order], 1) for ngram in block], order + 1)
        for block in blocks
    ]
    packet = Packet.of(
        0, 0, *grams.to_columns(grams.sum_by_ngram(tables, order), order)
    )
    expected = Counter(ngram[:order] for block in blocks for ngram in block)
    actual = grams.from_columns(packet.columns(), order).T.tolist()
    assert sorted(actual) == sorted(
        [*ngram, count] for ngram, count in expected.items()
    )


def test_aggregates_long_stream_with_few_distinct_ngrams():
    table = np.tile(make_matrix([(word, word, 1) for word in WORD_IDS], 3), 50_000)
    assert grams.sum_by_ngram((table for _ in range(9)), 2)[2].tolist() == [
        450_000
    ] * len(WORD_IDS)


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=3))
def test_packet_columns_round_trip(columns):
    packet = Packet.of(0, 0, *(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in packet.columns()] == columns


@given(st.lists(st.lists(st.integers(-20, 20), max_size=4), max_size=40))
def test_partial_sums_have_bounded_size_and_correct_totals(key_lists):
    tables = [
        [np.array(keys, np.int64), np.ones(len(keys), np.int64)] for keys in key_lists
    ]
    totals = Counter()
    for keys, sums in partial_sums(tables, max_keys=5):
        assert len(keys) <= 2 * 5 + 4
        totals.update(dict(zip(keys.tolist(), sums.tolist())))
    assert totals == Counter(key for keys in key_lists for key in keys)


def test_shard_count_scales_to_keep_shard_size_bounded(spark):
    train_df = make_documents_df(spark, map(prose, range(300)))
    eval_df = make_documents_df(spark, map(prose, range(290, 310)))
    default_model = ngram_model.train(train_df)
    small_shard_model = ngram_model.train(train_df, words_per_shard=1000)
    assert (default_model.lexicon.shards, small_shard_model.lexicon.shards) == (8, 36)
    assert (
        max(
            len(Packet(*packet).columns()[0])
            for packet in small_shard_model.counts.collect()
        )
        < 2000
    )
    assert collect_rows(
        ngram_model.compute_perplexities(eval_df, small_shard_model)
    ) == collect_rows(
        ngram_model.compute_perplexities(eval_df, default_model, passes=1)
    )


def test_vocabulary_is_not_limited_to_coded_words(spark):
    texts = [
        " ".join(f"w{number}" for number in range(start, start + 1000))
        for start in range(0, 101_000, 1000)
    ]
    model = ngram_model.train(make_documents_df(spark, texts[:100]))
    *train_perplexities, held_out_perplexity = (
        row[1]
        for row in collect_rows(
            ngram_model.compute_perplexities(
                make_documents_df(spark, texts), model
            ).drop("n_words")
        )
    )
    assert len(model.lexicon.words) < 100_000
    assert (
        len(set(train_perplexities)) == 1
        and train_perplexities[0] < 2
        and held_out_perplexity > 100_000
    )


def test_computes_quantiles_per_language(spark):
    scales = {"en": 1, None: 50}
    rows = [
        {"lang": lang, "perplexity": scale * step}
        for lang, scale in scales.items()
        for step in range(1, 101)
    ]
    quantiles_df = quality_classifier.compute_language_quantiles(
        create_small_df(spark, rows, "lang string, perplexity double"), 0.9
    )
    assert dict(quantiles_df.collect()) == pytest.approx(
        {"en": 90, None: 4500}, rel=0.011
    )


def test_filter_keeps_held_out_prose_and_drops_low_quality_text(spark, classifier):
    # The low-quality texts are synthetic.
    low_quality_texts = [prose(1).replace(" ", "### "), prose(2)[::-1], None, " "]
    clean_texts = [*map(prose, range(1000, 1100)), prose(7, 100_000)]
    docs_df = make_documents_df(
        spark,
        [*clean_texts, clean_texts[0], *low_quality_texts, low_quality_texts[0]],
        ids=[*range(101), 0, -1, -2, -3, 2**62, None],
    )
    unknown_lang_df = make_documents_df(
        spark, [prose(seed)[::-1] for seed in range(5)], ids=range(200, 205), lang=None
    )
    colliding_df = docs_df.union(unknown_lang_df).withColumns(
        {"perplexity": lit("mine"), "kept": lit(False)}
    )
    filtered_df = quality_classifier.filter_by_perplexity(colliding_df, classifier)
    assert filtered_df.columns == colliding_df.columns
    assert collect_rows(filtered_df, "doc_id") == list(
        zip([None, 0, *range(101), *range(200, 205)])
    )


def test_allowance_keeps_short_text_with_out_of_vocabulary_name(spark, classifier):
    docs_df = make_documents_df(spark, ["Ola Brin"])
    assert quality_classifier.classify(docs_df, classifier).first().kept
    assert (
        not quality_classifier.classify(docs_df, classifier, allowance=0).first().kept
    )


def test_reloaded_classifier_gives_same_results_with_more_shuffle_partitions(
    spark, classifier, tmp_path
):
    quality_classifier.save(classifier, str(tmp_path))
    session = clone_session(spark, {SHUFFLE_PARTITIONS: 20})
    texts = list(map(prose, range(50)))
    ids = range(0, 50_000, 1000)
    actual_df = quality_classifier.classify(
        make_documents_df(session, texts, ids),
        quality_classifier.load(session, str(tmp_path)),
    )
    assert collect_rows(actual_df) == collect_rows(
        quality_classifier.classify(make_documents_df(spark, texts, ids), classifier)
    )


def test_classifier_keeps_high_quality_held_out_documents(spark, medium_dir):
    docs_df = queries.read_documents(spark, medium_dir)
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    classifier = quality_classifier.fit(
        queries.filter_trusted_documents(spark, docs_df, medium_dir).filter(
            "doc_id % 3 > 0"
        )
    )
    held_out_df = (
        quality_classifier.classify(docs_df, classifier)
        .join(labels_df, "doc_id")
        .filter("doc_id % 3 = 0 OR quality = 0")
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(expr("int(kept)"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.4


@pytest.mark.parametrize("source", ["odd_corpus", "empty_corpus"])
def test_report_has_one_row_per_document(spark, request, source):
    corpus_dir = request.getfixturevalue(source)
    scored_df = queries.perplexity_filter(spark, corpus_dir).select(
        "doc_id", col("perplexity").isNotNull()
    )
    assert collect_rows(scored_df) == [
        (doc_id, bool(ReferenceKneserNeyModel.words(text)))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
