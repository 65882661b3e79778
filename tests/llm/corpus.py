"""Synthetic documents and assertion helpers for the tests."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "two words",
    "ÉCOLE école İstanbul ß \u212a",
    "no\u00a0break\u2003space \x1c \x85 \ufeff \x00 nul",
    "😀 astral 𝒳 characters 漢字かな 😀",
    "a a a a a a a a a a a a",
    "line\n\nline\r\nline\n \nline",
    "### $$$ <b>|</b> 100% & *",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se".split()
_WORDS = ["the", "of", "and", "to", "in"]
_WORDS += [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def prose(seed: int, count: int = 120) -> str:
    return " ".join(words(seed, count))


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    """Replace `num_changes` randomly chosen words in `text` with words that occur nowhere else."""
    parts = text.split()
    for index in random.Random(seed).sample(range(len(parts)), num_changes):
        parts[index] = f"x{seed}y{index}"
    return " ".join(parts)


def make_documents_table(
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    lang: str | None = "en",
):
    texts = list(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": "web",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in zip(
            range(len(texts)) if ids is None else ids, texts, strict=True
        )
    ]
    return pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], ids=None, lang: str | None = "en"
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, ids, lang))


def write_corpus(
    corpus_dir: Path,
    documents: pa.Table,
    trusted: Iterable[int] = (),
    urls: Sequence[str | None] = (),
) -> str:
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in trusted]
    pages = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    pq.write_table(documents, corpus_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(pages, PAGES_SCHEMA), corpus_dir / "pages.parquet"
    )
    return str(corpus_dir)


def read_texts(corpus_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


def assert_sql_columns_match(df: DataFrame, sql: str, corpus_dir: str) -> None:
    """Assert that `df` matches the DuckDB result of `sql` on the columns the query selects."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus_dir}/{name}.parquet')"
            )
        expected = connection.execute(sql).fetchall()
        assert_same_rows(
            collect_rows(df, *(column[0] for column in connection.description)),
            expected,
        )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "InPandas", "InArrow"))
