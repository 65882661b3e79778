"""Process the country feed incrementally with chained streaming queries.

    feed -> watched_bronze -> watched_rejects, running_sales

Each table has its own streaming query and checkpoint. Spark's file sink writes the first two, so
downstream queries can consume them with `readStream.table`. The per-table functions accept any stream of
`bronze` rows, identified by `origin`.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.checks import COUNTRIES
from cupel.plans import country
from cupel.session import SHUFFLE_PARTITIONS, run_concurrently, clone_session
from cupel.sources.feeds import (
    COUNTRY_FEED_SCHEMA,
    require_columns,
    with_arrival_columns,
)
from cupel.sources.warehouse import Warehouse
from cupel.streaming.lineage import Lineage, TargetTable
from cupel.streaming.trigger import append_new_rows, for_each_new_batch

TABLES = ("watched_bronze", "watched_rejects", "running_sales")


def refresh_all(
    warehouse: Warehouse,
    feed: DataFrame,
    origin: str = country.SOURCE,
    full_refresh: bool = False,
) -> None:
    """Refresh all `TABLES` with new rows from the `feed` stream.

    A `full_refresh` reprocesses the entire feed and keeps the existing tables until it succeeds.
    """
    with warehouse.drafting(TABLES if full_refresh else ()) as target_warehouse:
        bronze_stream = refresh_bronze(target_warehouse, feed, origin)
        table = target_warehouse["watched_bronze"]
        bronze_generation = Lineage.of(table).generation
        sales_stream = create_sales_session(warehouse.spark).readStream.table(
            table.sql_name
        )
        run_concurrently(
            warehouse.spark,
            lambda: refresh_rejects(target_warehouse, bronze_stream, bronze_generation),
            lambda: refresh_running_sales(
                target_warehouse, sales_stream, bronze_generation
            ),
        )


def refresh_bronze(
    warehouse: Warehouse, feed: DataFrame, origin: str = country.SOURCE
) -> DataFrame:
    """Append the feed's new rows to `watched_bronze`, partitioned by load date, and return a stream over it."""
    table = warehouse["watched_bronze"]
    df = require_columns(
        with_arrival_columns(feed, COUNTRY_FEED_SCHEMA), COUNTRY_FEED_SCHEMA
    )
    append_new_rows(TargetTable(table, country.bronze(df), ["load_date"]), origin)
    return warehouse.spark.readStream.table(table.sql_name)


def refresh_rejects(
    warehouse: Warehouse, bronze_stream: DataFrame, origin: str = country.SOURCE
) -> DataFrame:
    """Append new rows with an invalid email or country to `watched_rejects`, and return that table."""
    table = warehouse["watched_rejects"]
    append_new_rows(
        TargetTable(table, country.get_rejected_rows(bronze_stream)), origin
    )
    return table.read()


def create_sales_session(spark: SparkSession) -> SparkSession:
    """Create the session used to read the input stream of `refresh_running_sales`.

    Each shuffle partition writes state files in every micro-batch, and a handful of countries needs few partitions.
    """
    return clone_session(spark, {SHUFFLE_PARTITIONS: len(COUNTRIES)})


def refresh_running_sales(
    warehouse: Warehouse, bronze_stream: DataFrame, origin: str = country.SOURCE
) -> DataFrame:
    """Aggregate new valid rows into the per-country sales totals in `running_sales`, and return that table.

    Spark's state store holds one row per country, and the table is overwritten after every micro-batch.
    """
    table = warehouse["running_sales"]
    valid_df = country.with_validity_flags(bronze_stream).filter(
        country.ACCEPTED_CONDITION
    )
    totals_df = country.country_sales(valid_df).withColumnRenamed(
        "total_customers", "accepted_rows"
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.overwrite(batch_df, properties=table.properties())

    for_each_new_batch(
        totals_df,
        [TargetTable(table, totals_df)],
        write_batch,
        origin,
        output_mode="complete",
    )
    return table.read()
