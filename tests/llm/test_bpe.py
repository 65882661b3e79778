import hashlib
import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cupel.llm import bpe, queries
from cupel.llm.bpe_trie import BYTE_TOKENS, TrieEncoder
from cupel.llm.bpe_vocabulary import DEFAULT_FILE, read_vocabulary
from tests.compare import get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_texts

FRAGMENTS = [
    *"'s 'll ' a é × ÷ Z { 7 ! <|endoftext|> <| \u0558 😀 the".split(),
    "  ",
    *" \n\t\u00a0\u2003\x85\x1c",
]


@cache
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@cache
def encoder():
    return bpe.BlockEncoder(read_vocabulary())


def assert_matches_reference_encoder(texts):
    expected = [
        encoding.ids
        for encoding in library().encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder().encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_report_matches_reference_tokenizer(spark, any_corpus):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in sorted(read_texts(any_corpus).items()):
        ids = library().encode(text, add_special_tokens=False).ids
        decoded = library().decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(decoded))
        )
    assert collect_rows(queries.token_round_trip(spark, any_corpus)) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_matches_reference_encoder(texts)


def test_encoding_matches_reference_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 0)
    for _ in range(2):
        assert_matches_reference_encoder(["the unremembered words", "the words"])


def test_encodes_very_long_words_and_character_runs():
    assert_matches_reference_encoder(
        ["a" * 100_001, "ab" * 30_000, "=" * 5_003, " " * 20_000 + "x", "0" * 999]
    )


@given(st.data())
def test_trie_encoder_matches_rank_order_merging_for_arbitrary_rules(data):
    tokens, merges = {97: b"a", 98: b"b"}, []
    for _ in range(data.draw(st.integers(0, 12))):
        left, right = (data.draw(st.sampled_from(sorted(tokens))) for _ in range(2))
        if tokens[left] + tokens[right] not in tokens.values():
            tokens[BYTE_TOKENS + len(merges)] = tokens[left] + tokens[right]
            merges.append((left, right))

    def apply_merges(word):
        symbols = word.decode()
        for rank, (left, right) in enumerate(merges, BYTE_TOKENS):
            symbols = symbols.replace(chr(left) + chr(right), chr(rank))
        return list(map(ord, symbols))

    words = data.draw(st.lists(st.text("ab", min_size=1, max_size=14).map(str.encode)))
    assert TrieEncoder(merges).encode(words) == {
        word: apply_merges(word) for word in words
    }


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_emoji_id = library().encode("😀", add_special_tokens=False).ids[0]
    ids_df = spark.sql(
        f"SELECT explode(array(array(64, -1, NULL, 99999, {partial_emoji_id}, 50256), NULL)) AS token_ids"
    )
    assert collect_rows(bpe.decode(ids_df, read_vocabulary()), "decoded") == [
        ("",),
        ("a\ufffd<|endoftext|>",),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = make_documents_df(spark, ["a", "a", None], ids=[1, 1, None]).withColumn(
        "token_ids", lit("old")
    )
    assert collect_rows(
        bpe.encode(docs_df, read_vocabulary()), "doc_id", "token_ids"
    ) == [(None, []), (1, [64]), (1, [64])]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="supported"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_matches_encode_then_decode_with_one_udf_and_no_shuffle(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    vocabulary = read_vocabulary()
    fused_df = bpe.round_trip(docs_df, vocabulary)
    chained_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert collect_rows(fused_df) == collect_rows(chained_df)
    assert get_query_plan(fused_df).count(
        "bpe_round_trip("
    ) == 1 and "Exchange" not in get_query_plan(fused_df) + get_query_plan(chained_df)
