"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from cupel.llm import pii, queries
from tests.compare import get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    make_documents_table,
    read_texts,
    write_corpus,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def assert_matches_reference_spans(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    report_rows = queries.pii_scan(spark, corpus_dir).collect()
    assert len(report_rows) == len(texts)
    for row in report_rows:
        expected = find_reference_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), texts[row.doc_id]
        assert row.spans.startswith(",".join(expected))
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            ",".join(expected).count(kind) for kind in REFERENCE_DETECTORS
        ]


def collect_pii_spans(spark, *texts):
    rows = pii.detect_pii(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.pii]
        for row in rows
    ]


def test_report_matches_reference_regexes(spark, any_corpus):
    assert_matches_reference_spans(spark, any_corpus)


def test_report_matches_reference_regexes_on_random_fragments(spark, tmp_path):
    fragments = [
        *"a@b.c _ @ . - + ( ) 0 7 255 256 0000012 é 😀 1.2.3.4 +49 4111111111111111 version order".split(),
        *(" ", "\n", "4111 1111 1111 1111", "+1 (202) 555-0143"),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    assert_matches_reference_spans(
        spark, write_corpus(tmp_path, make_documents_table(texts))
    )


def test_validates_card_and_iban_checksums(spark):
    texts = [
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32 EUR",
        "GB83WEST12345698765432",
    ]
    assert collect_pii_spans(spark, *texts) == [
        [("card", texts[0], 0.7)],
        [],
        [("iban", texts[2][:-4], 0.8)],
        [],
    ]


def test_context_words_adjust_confidence_score(spark):
    scores = [
        spans[0][2]
        for spans in collect_pii_spans(
            spark, "at 10.0.0.1", "Client IP: 10.0.0.1", "version 10.0.0.1"
        )
    ]
    assert scores == [0.6, 0.9, 0.5]


def test_low_confidence_patterns_require_context_word(spark):
    ambiguous_values = {
        "ssn": "078-05-1120",
        "national_phone": "(202) 555-0143",
        "short_card": "3782 822463 10005",
    }
    assert (
        collect_pii_spans(
            spark,
            *(f"hotel {value}" for value in ambiguous_values.values()),
            "SSN 666-05-1120",
        )
        == [[]] * 4
    )
    spans_with_context = collect_pii_spans(
        spark,
        *(
            f"{word}: {value}"
            for word, value in zip(("SSN", "Tel", "Amex"), ambiguous_values.values())
        ),
    )
    assert [spans[0][:2] for spans in spans_with_context] == list(
        ambiguous_values.items()
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    text = "😀 a@b.co,\ufeff x1.2.3.4@c.de é +1 202 555 0143"
    docs_df = make_documents_df(spark, [text, *EDGE_CASE_TEXTS]).withColumn(
        "pii", lit(1)
    )
    redacted_df = pii.redact(docs_df)
    expected = ["😀 [EMAIL],\ufeff [EMAIL] é [PHONE]", *EDGE_CASE_TEXTS]
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == expected
    assert redacted_df.columns == pii.detect_pii(docs_df).columns == docs_df.columns


def test_redaction_preserves_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_df(spark, ["a@b.co"] * 3, ids=[1, 1, None])
    assert collect_rows(pii.redact(docs_df), "doc_id", "text") == [
        (None, "[EMAIL]"),
        (1, "[EMAIL]"),
        (1, "[EMAIL]"),
    ]


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "a",
        "é a@b.co " * 20_000,
    ]
    redacted_rows = (
        pii.redact(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted_rows] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_plan_has_no_shuffle_or_python_udfs(spark, small_dir):
    assert_no_python_udfs(queries.pii_scan(spark, small_dir))
    assert "Exchange" not in get_query_plan(
        pii.redact(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
