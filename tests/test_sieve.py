import pytest

from cupel.operators.sieve import NUM_HASH_SLOTS, KeyHashFilter
from tests.compare import collect_values
from tests.made_up import make_df

BATCH_KEYS = [None, 3, 3, 70, 500]


@pytest.mark.parametrize(
    ("slots", "most_passed"), [(1, 100), (16, 50), (NUM_HASH_SLOTS, 3)]
)
def test_hash_filter_keeps_batch_keys_and_all_rows_per_matched_key(
    spark, slots, most_passed
):
    stored_df = spark.range(300).selectExpr("nullif(id % 100, 0) AS key", "id")
    key_filter = KeyHashFilter(
        make_df(spark, {"key": "int"}, [(key,) for key in BATCH_KEYS]), ["key"], slots
    )
    matched_df = key_filter.passed(stored_df)
    matched_keys = set(collect_values(matched_df, "key"))
    assert {None, 3, 70} <= matched_keys and len(matched_keys) <= most_passed
    assert matched_df.count() == 3 * len(matched_keys)
