import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cupel.llm import queries
from cupel.llm.expected_sql import CORE_LICENSE_MATCHES_SQL
from cupel.llm.license_templates import CORE_NAMES, NOTICES, Template
from cupel.llm.licenses import lcs_length, find_licenses
from tests.compare import collect_rows
from tests.llm.corpus import assert_sql_columns_match, make_documents_df, prose

GREEK = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"


def test_core_license_names_match_reference_sql(spark, any_corpus):
    assert_sql_columns_match(
        queries.license_scan(spark, any_corpus), CORE_LICENSE_MATCHES_SQL, any_corpus
    )


def test_report_includes_core_and_additional_labels(spark, odd_corpus):
    labelled_df = queries.license_scan(spark, odd_corpus).filter("score > 0")
    assert collect_rows(labelled_df, "base_labels", "labels") == [
        ("cc-by", "cc-by,cc-by-nc"),
        ("gpl,mit", "gpl,mit"),
    ]


def test_each_notice_matches_only_its_own_license(spark):
    docs_df = make_documents_df(
        spark, [f"{prose(1, 50)}\n * {notice.text}\n{prose(2)}" for notice in NOTICES]
    )
    actual = collect_rows(
        find_licenses(docs_df, NOTICES), "doc_id", "label", "start_word", "coverage"
    )
    assert actual == [
        (doc_id, notice.label, 50, 1.0) for doc_id, notice in enumerate(NOTICES)
    ]


def test_tolerates_insertions_and_deletions_but_not_large_gaps_or_reordering(spark):
    template_words = GREEK.split()
    edited = [
        *template_words[:6],
        "two",
        "more",
        *template_words[6:12],
        *template_words[13:],
    ]
    with_gap = [*template_words[:10], prose(1), *template_words[10:]]
    reordered = [*template_words[10:], *template_words[:10]]
    docs_df = make_documents_df(
        spark,
        [
            " ".join(["intro", *parts])
            for parts in (edited, with_gap, reordered, template_words + template_words)
        ],
    )
    matches_df = find_licenses(docs_df, [Template("greek", GREEK, min_coverage=0.7)])
    expected = [(0, 1, 22, 0.95), (3, 1, 21, 1), (3, 21, 41, 1)]
    assert (
        collect_rows(matches_df, "doc_id", "start_word", "end_word", "coverage")
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark, ["MIT License"] * 3 + [None], ids=[1, 1, None, 2]
    )
    colliding_df = docs_df.withColumns(
        {name: lit("x") for name in ("words", "hash", "gram", "label", "template")}
    )
    assert collect_rows(find_licenses(colliding_df), "doc_id", "label") == [
        (None, "mit"),
        (1, "mit"),
    ]


def test_finds_all_consecutive_matches_in_very_long_text(spark):
    assert (
        find_licenses(make_documents_df(spark, ["cc by " * 50_000]), CORE_NAMES).count()
        == 50_000
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="fewer than 2 words"):
        find_licenses(make_documents_df(spark, []), [Template("gpl", "GPL")])


@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming_reference(template, span):
    row = [0] * (len(span) + 1)
    for template_word in template:
        previous_row = row[:]
        for index, span_word in enumerate(span):
            row[index + 1] = (
                previous_row[index] + 1
                if template_word == span_word
                else max(row[index], previous_row[index + 1])
            )
    assert lcs_length(template, span) == row[-1]
