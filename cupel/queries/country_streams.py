"""Tables of the country layout, built by replaying `country_feed` as a stream.

Each replay period is processed by a separate run that resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.functions.frames import distinct_months
from cupel.operators.changes import CHANGE_TYPE
from cupel.plans import country
from cupel.queries.country_tables import (
    COUNTRY_LAYERS_SQL,
    read_feed,
    rename_account_columns,
)
from cupel.sources.warehouse import Warehouse
from cupel.streaming import country_watch
from cupel.streaming.batches import BATCH_ID
from cupel.streaming.country_refresh import CountryRefresh
from cupel.streaming.replay import replay, replay_evenly


def _run_refreshes(
    spark: SparkSession, feeds: list[DataFrame], table_name: str
) -> CountryRefresh:
    refresh = CountryRefresh(
        Warehouse.scratch(spark, "country_stream"), tables=[table_name]
    )
    for feed in feeds:
        refresh.run(feed)
    return refresh


def rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the rejects table with two chained streams: one writes bronze and the other reads from it."""
    warehouse = Warehouse.scratch(spark, "country_stream")
    for feed in replay_evenly(read_feed(spark, sf_dir), "delivered_on"):
        country_watch.refresh_rejects(
            warehouse, country_watch.refresh_bronze(warehouse, feed)
        )
    return warehouse["watched_rejects"].read()


def running_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales per country over all valid rows, including duplicates and superseded rows."""
    warehouse = Warehouse.scratch(spark, "country_stream")
    feed = read_feed(country_watch.create_sales_session(spark), sf_dir)
    selected_df = feed.select(
        "customer_id", "email", "country", "sales_amount", "delivered_on"
    )
    for stream in replay_evenly(selected_df, "delivered_on"):
        country_watch.refresh_running_sales(warehouse, country.bronze(stream))
    return warehouse["running_sales"].read()


RUNNING_SALES_SQL = f"""{COUNTRY_LAYERS_SQL}
SELECT country, count(*) AS accepted_rows, sum(sales_amount) AS total_sales, avg(sales_amount) AS average_sales,
    min(sales_amount) AS minimum_sales, max(sales_amount) AS maximum_sales
FROM accepted GROUP BY country
"""


def dim_type1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 1 dimension with upserts. Matches the batch build even with late-arriving rows."""
    refresh = _run_refreshes(
        spark, replay_evenly(read_feed(spark, sf_dir), "delivered_on"), "dim_type1"
    )
    return country.build_dim_type1(refresh.dim_type1.read())


def dim_type1_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change feed produced by merging each month's loads into the SCD Type 1 dimension."""
    feed = read_feed(spark, sf_dir)
    months = distinct_months(feed, "delivered_on")
    changes = _run_refreshes(
        spark, replay(feed, "delivered_on", months[1:]), "dim_type1"
    ).dim_type1_changes()
    load_month = (
        lit(list(map(str, months)))
        .cast("array<date>")[col(BATCH_ID)]
        .alias("load_month")
    )
    return rename_account_columns(
        changes.select(load_month, CHANGE_TYPE, *country.KEYS, *country.TRACKED_COLUMNS)
    )


DIM_TYPE1_CHANGES_SQL = f"""{COUNTRY_LAYERS_SQL}, months AS (
    SELECT DISTINCT date_trunc('month', delivered_on)::DATE AS load_month FROM country_feed
), states AS (
    SELECT DISTINCT ON (load_month, customer_id) load_month, customer_id, [customer_name, email, country, city] AS held
    FROM months JOIN accepted ON date_trunc('month', load_date) <= load_month
    ORDER BY ingestion_timestamp DESC, record_id DESC
), steps AS (
    SELECT *, lag(held) OVER (PARTITION BY customer_id ORDER BY load_month) AS earlier
    FROM states QUALIFY held IS DISTINCT FROM earlier
), images (load_month, change_type, account_id, image) AS (
    SELECT load_month, if(earlier IS NULL, 'insert', 'update_postimage'), customer_id, held FROM steps
    UNION ALL SELECT load_month, 'update_preimage', customer_id, earlier FROM steps WHERE earlier IS NOT NULL
)
SELECT * EXCLUDE (image), image[1] AS account_name, image[2] AS email, image[3] AS country, image[4] AS city FROM images
"""


def dim_type2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 dimension incrementally. Matches the batch build even with late-arriving rows."""
    return _run_refreshes(
        spark, replay_evenly(read_feed(spark, sf_dir), "delivered_on"), "dim_type2"
    ).dim_type2.read()
