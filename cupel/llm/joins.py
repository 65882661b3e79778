"""Join helpers that handle skewed keys and avoid shuffling texts when the other side can be broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from cupel.functions.frames import broadcast_if_small


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `key`, allowing Spark to split skewed keys across tasks.

    Spark's skew join optimization only applies when both sides come directly from a shuffle. The aggregate's
    partitioning would normally be reused, so the join key is wrapped in an expression to force a shuffle.
    """
    join_condition = greatest(key, key) == greatest("_key", "_key")
    return df.join(agg_df.withColumnRenamed(key, "_key"), join_condition, how).drop(
        "_key"
    )


def filter_by_ids(docs: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `materialized_ids`."""
    return _join_on_ids(docs, materialized_ids, "left_semi")


def exclude_by_ids(docs: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is null or not in `materialized_ids`."""
    return _join_on_ids(docs, materialized_ids, "left_anti")


def _join_on_ids(docs: DataFrame, materialized_ids: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(
        materialized_ids.select(col("doc_id").alias("listed_id"))
    )
    return docs.join(lookup_df, docs["doc_id"] == lookup_df["listed_id"], how)
