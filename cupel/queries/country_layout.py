"""Compaction and clustering of the tables built from the feeds."""

from dataclasses import asdict
from functools import partial
from itertools import groupby
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, xxhash64

from cupel.functions.frames import distinct_days, create_small_df
from cupel.jobs import country_bronze, country_build, country_silver, state_tasks
from cupel.operators.clustering import skipping_report, write_clustered
from cupel.operators.layout import (
    compact,
    file_statistics,
    count_scanned_rows,
    is_first_row_in_file,
)
from cupel.plans import country, state
from cupel.queries.country_tables import bronze, read_feed
from cupel.session import run_concurrently
from cupel.sources.feeds import get_source_path
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse

# Earlier loads are merged in monthly batches.
NUM_NIGHTLY_MERGES = 3
NUM_PROBE_ACCOUNTS = 5

_MAINTENANCE_REPORT_SCHEMA = """
    first_load date, load_date date, ranges bigint, ranges_rewritten bigint, ranges_still_due bigint, files bigint,
    files_rewritten bigint, loose_rows bigint, rows_rewritten bigint, silver_rows bigint, total_sales double
"""
_SKIPPING_REPORT_SCHEMA = """
    layout string, table_name string, row_count bigint, files bigint, rows_read double, skipped_share double
"""


def bronze_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write bronze with one file per export file, compact it, and report totals and file counts per load date."""
    table = Warehouse.scratch(spark, "compaction")["bronze"]
    country_bronze.load(table, read_feed(spark, sf_dir), files_per_export=True)
    before_df = compact(table).selectExpr("load_date", "files AS files_before")
    after_df = file_statistics(table).selectExpr("load_date", "files AS files_after")
    return (
        country.summarize_loads(table.read())
        .join(before_df, "load_date")
        .join(after_df, "load_date")
    )


def bronze_two_column_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write bronze clustered by account and country, and report how many files a filter on either column skips."""
    table = Warehouse.scratch(spark, "two_column_layout")["bronze"]
    write_clustered(table, bronze(spark, sf_dir), country_bronze.CLUSTER_COLUMNS)
    return skipping_report(table)


def silver_cluster_upkeep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all loads into a clustered silver table in monthly, then nightly batches, with maintenance after each.

    Returns one row per merge, for loads from `first_load` to `load_date`: the key ranges, files and unclustered rows
    that maintenance found, what it rewrote, and the resulting silver totals. The first merge creates the table.
    """
    warehouse = Warehouse.scratch(spark, "cluster_upkeep")
    bronze_df = bronze(spark, sf_dir)
    load_dates = distinct_days(bronze_df, "load_date")
    report_rows = []
    nightly_dates = load_dates[-NUM_NIGHTLY_MERGES:]
    for _, period in groupby(
        load_dates, lambda day: day if day in nightly_dates else (day.year, day.month)
    ):
        batch_dates = list(period)
        batch_df = bronze_df.filter(
            f"load_date BETWEEN DATE '{batch_dates[0]}' AND DATE '{batch_dates[-1]}'"
        )
        silver = country_silver.merge(warehouse, batch_df)
        report_row = {
            "first_load": batch_dates[0],
            "load_date": batch_dates[-1],
            **asdict(silver.upkeep()),
        }
        totals_df = silver.read().selectExpr(
            "count(*) AS silver_rows", "sum(sales_amount) AS total_sales"
        )
        totals, pending_ranges = run_concurrently(
            spark, totals_df.first, silver.due_ranges
        )
        report_rows.append(
            {**report_row, **totals.asDict(), "ranges_still_due": len(pending_ranges)}
        )
    return create_small_df(spark, report_rows, _MAINTENANCE_REPORT_SCHEMA)


def built_tables_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build both layouts and measure data skipping for a single-account filter on each clustered table.

    `rows_read` is the actual output row count of Spark's scan, averaged over a few accounts from that table.
    """
    country_warehouse = Warehouse.scratch(spark, "country_build")
    state_warehouse = Warehouse.scratch(spark, "task_chain")
    attempt = state_tasks.Attempt(source=get_source_path(sf_dir, state.SOURCE))
    run_concurrently(
        spark,
        lambda: country_build.build(country_warehouse, read_feed(spark, sf_dir)),
        lambda: state_tasks.run_chain(
            spark, state_warehouse.catalog, state_warehouse.schema, attempt
        ),
    )
    tasks = [
        *(
            partial(_measure_data_skipping, "country", country_warehouse[name])
            for name in ("bronze", "silver", "dim_type1", "dim_type2")
        ),
        *(
            partial(_measure_data_skipping, "state", state_warehouse[name])
            for name in ("bronze", "silver")
        ),
    ]
    return create_small_df(
        spark, run_concurrently(spark, *tasks), _SKIPPING_REPORT_SCHEMA
    )


def _measure_data_skipping(layout: str, table: Table) -> dict:
    row_count, file_count = (
        table.read()
        .select(is_first_row_in_file().alias("first"))
        .agg(count("*"), count_if("first"))
        .first()
    )
    report_row = {
        "layout": layout,
        "table_name": table.name,
        "row_count": row_count,
        "files": file_count,
    }
    if not row_count:
        return report_row
    accounts = (
        table.read()
        .select("customer_id")
        .distinct()
        .orderBy(xxhash64("customer_id"))
        .take(NUM_PROBE_ACCOUNTS)
    )
    rows_read = fmean(
        count_scanned_rows(table, col("customer_id") == customer_id)
        for (customer_id,) in accounts
    )
    return {
        **report_row,
        "rows_read": rows_read,
        "skipped_share": 1 - rows_read / row_count,
    }
