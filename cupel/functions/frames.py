"""Helpers for building DataFrames and handling results that are known to be small."""

import json
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, inline, lit, trunc
from pyspark.sql.types import StructType

# A hash table with this many rows and a few numeric columns stays below about 100 MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most `max_rows` rows. Larger ones use a shuffle join.

    This triggers a count, so `df` should be read directly from files.
    """
    return broadcast(df) if df.count() <= max_rows else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(expression: str) -> Column:
    """Wrap an expensive SQL expression in a generator so Spark does not inline it into every filter that uses it."""
    return expr(f"explode_outer(array({expression}))")


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few dictionaries. Unlike `createDataFrame`, this starts no Python worker."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    rows_json = json.dumps(list(rows), default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<{row_type}>"))
    )


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in `column`, ascending. Result size is bounded by the date range, not row count."""
    days_df = (
        df.select(col(column).cast("date").alias("day"))
        .filter("day IS NOT NULL")
        .distinct()
    )
    return sorted(row.day for row in days_df.collect())


def distinct_months(df: DataFrame, column: str) -> list[date]:
    """Collect the first day of each distinct month in `column`, ascending."""
    return distinct_days(df.select(trunc(column, "month").alias(column)), column)


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a small report so that later writes to its source tables don't change it."""
    return create_small_df(
        report_df.sparkSession,
        (row.asDict() for row in report_df.collect()),
        report_df.schema,
    )
