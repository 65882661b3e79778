"""Snapshot-based change data capture and history for a customer register that is overwritten in place.

Each account has at most one row per deduplicated snapshot, so hot keys cannot skew the window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, broadcast, col, inline, lag, lead, struct, when

from cupel.functions.frames import distinct_days, create_small_df
from cupel.operators.changes import CHANGE_TYPE, DELETE, PREIMAGE, changes_between
from cupel.operators.dedup import latest_per_key
from cupel.operators.history import END, IS_CURRENT, START
from cupel.sources.feeds import COUNTRY_ACCOUNT_SCHEMA

SOURCE = "customer_snapshots"
KEYS = ("snapshot_date", "customer_id")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and account, keeping the highest `record_id`."""
    valid_df = snapshots.filter("customer_id IS NOT NULL")
    return latest_per_key(valid_df, KEYS, ["record_id"]).select(
        "snapshot_date", *COUNTRY_ACCOUNT_SCHEMA
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Diff each snapshot against the previous one. All accounts in the first snapshot are inserts."""
    account_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    values = struct(*(name for name in COUNTRY_ACCOUNT_SCHEMA if name not in KEYS))
    in_previous_snapshot = lag("snapshot_date").over(account_window) == col(
        "previous_date"
    )
    in_next_snapshot = (
        lead("snapshot_date").over(account_window).eqNullSafe(col("next_date"))
    )
    window_cols = {
        "old": when(in_previous_snapshot, lag(values).over(account_window)),
        "stays": in_next_snapshot,
    }
    # Each row yields two candidate changes: an upsert in its snapshot, and a delete if the next lacks the account.
    upsert_candidate = struct("snapshot_date", "old", values.alias("new"))
    delete_candidate = struct(
        col("next_date").alias("snapshot_date"),
        values.alias("old"),
        when(col("stays"), values).alias("new"),
    )
    return (
        deduplicate_snapshots(snapshots)
        .join(_build_snapshot_calendar(snapshots), "snapshot_date")
        .withColumns(window_cols)
        .select("customer_id", inline(array(upsert_candidate, delete_candidate)))
        .select(*KEYS, inline(changes_between(col("old"), col("new"))))
        .select(*KEYS, CHANGE_TYPE, "image.*")
    )


def build_scd2_history(change_feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from the change feed. A delete closes a version; a reinserted account has a gap."""
    next_change_date = lead("snapshot_date").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    return (
        change_feed.filter(col(CHANGE_TYPE) != PREIMAGE)
        .withColumn(END, next_change_date)
        .filter(col(CHANGE_TYPE) != DELETE)
        .select(
            *COUNTRY_ACCOUNT_SCHEMA,
            col("snapshot_date").alias(START),
            END,
            col(END).isNull().alias(IS_CURRENT)
        )
    )


def _build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Map each snapshot date to the previous and next one. At most one row per day, so it is safe to broadcast."""
    dates = distinct_days(snapshots, "snapshot_date")
    calendar_rows = [
        {
            "previous_date": previous_date,
            "snapshot_date": snapshot_date,
            "next_date": next_date,
        }
        for previous_date, snapshot_date, next_date in zip(
            [None, *dates], dates, [*dates[1:], None]
        )
    ]
    schema = "previous_date date, snapshot_date date, next_date date"
    return broadcast(create_small_df(snapshots.sparkSession, calendar_rows, schema))
