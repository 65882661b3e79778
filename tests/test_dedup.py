import pytest

from cupel.operators.dedup import first_per_key, latest_per_key
from tests.compare import collect_rows
from tests.made_up import make_df

SCHEMA = {"key": "string", "at": "int", "tiebreak": "int", "value": "string"}
ROWS = [
    ("a", 2, 1, "second"),
    ("a", 2, 2, "last"),
    ("a", 2, 2, "last"),
    ("a", 1, 9, "first"),
    ("a", None, 0, "undated"),
    ("A", 5, 5, None),
    (None, 1, 1, "first"),
    (None, 2, 1, "last"),
]


@pytest.mark.parametrize(
    ("pick", "expected"), [(latest_per_key, "last"), (first_per_key, "first")]
)
def test_deduplicates_by_exact_key_and_ranks_null_timestamps_last(
    spark, pick, expected
):
    deduplicated_df = pick(
        make_df(spark, SCHEMA, ROWS).repartition(3), ["key"], ["at", "tiebreak"]
    )
    assert deduplicated_df.columns == list(SCHEMA)
    assert collect_rows(deduplicated_df, "key", "value") == [
        (None, expected),
        ("A", None),
        ("a", expected),
    ]
