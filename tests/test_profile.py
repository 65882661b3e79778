import math
from bisect import bisect_left, bisect_right

from cupel.operators import profile
from cupel.queries import country_quality, country_tables
from cupel.sources.feeds import COUNTRY_ACCOUNT_SCHEMA
from tests.compare import connect_duckdb, collect_rows
from tests.made_up import make_df

SCHEMA = {"text": "string", "amount": "double", "unfilled": "int"}
ROWS = [
    (None, 0.0),
    ("", -0.0),
    ("  ", None),
    ("\t", float("nan")),
    ("a", float("nan")),
    ("A", 1.0),
    ("A", 1.0),
]


def test_null_profile_distinguishes_blanks_from_nulls(spark):
    assert collect_rows(
        profile.null_profile(make_df(spark, SCHEMA, ROWS), list(SCHEMA))
    ) == [
        ("amount", 7, 1, 0, False),
        ("text", 7, 1, 2, False),
        ("unfilled", 7, 7, 0, False),
    ]


def test_cardinality_counts_empty_string_signed_zero_and_nan_once_each(spark):
    profile_df = profile.cardinality_profile(make_df(spark, SCHEMA, ROWS), list(SCHEMA))
    assert collect_rows(profile_df) == [
        ("amount", 6, 3),
        ("text", 6, 5),
        ("unfilled", 0, 0),
    ]


def test_cardinality_estimate_is_within_five_percent(spark, medium_dir):
    estimates = country_quality.column_cardinality(spark, medium_dir).collect()
    assert [row.column_name for row in estimates] == list(COUNTRY_ACCOUNT_SCHEMA)
    with connect_duckdb(medium_dir) as connection:
        for name, non_null_count, estimate in estimates:
            exact = connection.execute(
                f"SELECT count({name}), count(DISTINCT {name}) FROM country_feed"
            ).fetchone()
            assert non_null_count == exact[0] and abs(estimate - exact[1]) <= max(
                0.05 * exact[1], 2
            )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    sql = f"""
        SELECT country, list(sales_amount ORDER BY sales_amount) FILTER (sales_amount IS NOT NULL)
        FROM ({country_tables.SILVER_SQL}) GROUP BY ALL
    """
    with connect_duckdb(medium_dir) as connection:
        amounts = dict(connection.execute(sql).fetchall())
    rows = collect_rows(country_quality.sales_quantiles(spark, medium_dir))
    assert [row[:2] for row in rows] == [
        (country, pct) for country in sorted(amounts) for pct in (25, 50, 75, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for country, pct, count, quantile in rows:
        min_rank = bisect_left(amounts[country], quantile) + 1
        max_rank = bisect_right(amounts[country], quantile)
        tolerance = 0.005 * count + 1
        assert count == len(amounts[country]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_quantiles_treat_nan_as_largest_value(spark):
    df = make_df(
        spark,
        SCHEMA,
        [("a", amount) for amount in (float("nan"), 3.0, None, -1.0, 2.0)],
    )
    p25, p75, p99 = (
        row[-1]
        for row in collect_rows(
            profile.quantile_profile(df, ["text"], "amount", [25, 75, 99])
        )
    )
    assert (p25, p75) == (-1.0, 3.0) and math.isnan(p99)
