"""Deduplicate rows by key.

Spark plans `row_number() = 1` with a window group limit on both sides of the shuffle. Each map task
emits only its top row per key, so even a key with a third of all rows shuffles one row per task.
Unlike `max_by` over a struct, this also lets unused columns be pruned from the scan.

`sequence_by` should end in a tiebreaker that only duplicates share; otherwise ties resolve arbitrarily.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], sequence_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `sequence_by`, regardless of arrival order."""
    return _deduplicate_by_key(rows, keys, [desc(name) for name in sequence_by])


def first_per_key(
    rows: DataFrame, keys: Sequence[str], sequence_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key according to `sequence_by`."""
    return _deduplicate_by_key(
        rows, keys, [asc_nulls_last(name) for name in sequence_by]
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")
