"""Simulated runs of the state layout's jobs on `state_feed`: refresh modes, restarts and resumed runs."""

from collections.abc import Collection
from contextlib import suppress
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from cupel.functions.checks import EMAIL_PATTERN, STATUSES
from cupel.functions.frames import (
    materialize_report,
    distinct_days,
    create_small_df,
    union_all,
)
from cupel.jobs.state_tasks import (
    Attempt,
    TaskChainError,
    get_completed_tasks,
    run_chain,
)
from cupel.operators.layout import file_statistics
from cupel.operators.profile import row_counts, combine_group_counts
from cupel.plans import state
from cupel.queries.state_tables import STATE_LAYERS_SQL, read_feed, run_time
from cupel.sources.feeds import get_source_path
from cupel.sources.warehouse import Warehouse
from cupel.streaming.replay import replay, replay_evenly
from cupel.streaming.state_refresh import TABLES, StateRefresh

MARCH, MAY = date(2025, 3, 1), date(2025, 5, 1)
COMPACTED_BATCHES, BATCHES_PER_COMPACTION = 12, 6

_RUN_REPORT_TABLES = ("bronze", "silver", "quarantine")
_RUN_REPORT_SCHEMA = "run_no int, rows_read bigint, bronze_added bigint, silver_added bigint, quarantine_added bigint"


class InjectedFailure(Exception):
    """Raised deliberately to test failure recovery."""


def _create_scratch_refresh(spark: SparkSession, **options) -> StateRefresh:
    return StateRefresh(Warehouse.scratch(spark, "state_refresh"), **options)


def incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rows read and added by four triggered runs: before March, before May, the remainder, and no new data."""
    refresh = _create_scratch_refresh(spark)
    feeds = replay(read_feed(spark, sf_dir), "delivered_on", [MARCH, MAY])
    reports = [refresh.run(feed, _RUN_REPORT_TABLES) for feed in [*feeds, feeds[-1]]]
    report_rows = [
        {"run_no": run_no, **asdict(report)} for run_no, report in enumerate(reports, 1)
    ]
    return create_small_df(spark, report_rows, _RUN_REPORT_SCHEMA)


ADDED_PER_RUN_SQL = f"""{STATE_LAYERS_SQL}, places (delivered_on, place) AS (
    SELECT delivered_on, 'source' FROM state_feed
    UNION ALL SELECT delivered_on, 'bronze' FROM bronze
    UNION ALL SELECT delivered_on, 'silver' FROM silver
    UNION ALL SELECT delivered_on, 'quarantine' FROM quarantine
)
SELECT run_no, count(*) FILTER (place = 'source') AS rows_read, count(*) FILTER (place = 'bronze') AS bronze_added,
    count(*) FILTER (place = 'silver') AS silver_added, count(*) FILTER (place = 'quarantine') AS quarantine_added
FROM (VALUES (1), (2), (3), (4)) AS runs (run_no) LEFT JOIN places
    ON run_no = CASE WHEN delivered_on < DATE '{MARCH}' THEN 1 WHEN delivered_on < DATE '{MAY}' THEN 2 ELSE 3 END
GROUP BY run_no
"""


def _count_rows_before_and_after_refresh(
    spark: SparkSession, sf_dir: str, tables: Collection[str], full: bool
) -> DataFrame:
    """Load all tables up to May, then count rows before and after refreshing `tables` from the complete feed."""
    refresh = _create_scratch_refresh(spark)
    feed_before_may, complete_feed = replay(
        read_feed(spark, sf_dir), "delivered_on", [MAY]
    )

    def count_stored_rows(count_column: str) -> DataFrame:
        return row_counts(
            {name: refresh.read(name) for name in TABLES}
        ).withColumnRenamed("row_count", count_column)

    refresh.run(feed_before_may)
    before_df = materialize_report(count_stored_rows("rows_before"))
    refresh.run(complete_feed, tables, full)
    return combine_group_counts(
        [before_df, count_stored_rows("rows_after")], ["table_name"]
    )


def selected_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per table after loading all tables up to May, and again after refreshing only bronze and silver."""
    selected_tables = ["bronze", "silver"]
    counts_df = _count_rows_before_and_after_refresh(
        spark, sf_dir, selected_tables, full=False
    )
    is_refreshed = col("table_name").isin(selected_tables).alias("refreshed")
    return counts_df.select("table_name", is_refreshed, "rows_before", "rows_after")


ROW_COUNTS_BEFORE_AND_AFTER_SQL = f"""{STATE_LAYERS_SQL}, places (delivered_on, table_name) AS (
    SELECT delivered_on, 'bronze' FROM bronze
    UNION ALL SELECT delivered_on, unnest(['silver', 'current', 'history']) FROM silver
    UNION ALL SELECT delivered_on, 'quarantine' FROM quarantine
    UNION ALL SELECT min(delivered_on), 'by_state' FROM silver GROUP BY state, status
    UNION ALL SELECT NULL, unnest({list(TABLES)})
)
SELECT table_name, count(*) FILTER (delivered_on < DATE '{MAY}') AS rows_before, count(delivered_on) AS rows_after
FROM places GROUP BY table_name
"""

SELECTED_REFRESH_SQL = f"""
SELECT table_name, table_name IN ('bronze', 'silver') AS refreshed, rows_before,
    if(refreshed, counts.rows_after, rows_before) AS rows_after
FROM ({ROW_COUNTS_BEFORE_AND_AFTER_SQL}) AS counts
"""


def full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per table after loading up to May, and again after a full refresh reprocesses the entire feed."""
    return _count_rows_before_and_after_refresh(spark, sf_dir, TABLES, full=True)


def streamed_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver table after three incremental runs. The result matches a single batch build."""
    refresh = _create_scratch_refresh(spark, now=run_time())
    for feed in replay_evenly(read_feed(spark, sf_dir), "delivered_on"):
        refresh.run(feed, ["bronze", "silver"])
    return refresh.read("silver")


def restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail the second of three batches after its bronze write, restart, and count the stored rows per load."""

    def inject_failure(batch_id: int) -> None:
        raise InjectedFailure(f"stopping inside batch {batch_id}")

    refresh = _create_scratch_refresh(spark)
    feed = read_feed(spark, sf_dir)
    first_feed, second_feed, third_feed = replay_evenly(feed, "delivered_on")
    refresh.run(first_feed, _RUN_REPORT_TABLES)
    with suppress(InjectedFailure):
        StateRefresh(refresh.warehouse, after_bronze=inject_failure).run(
            second_feed, _RUN_REPORT_TABLES
        )
        if len(distinct_days(feed, "delivered_on")) > 1:
            raise RuntimeError("the middle batch ran to its end instead of stopping")
    refresh.run(third_feed, _RUN_REPORT_TABLES)
    bronze, silver, quarantine = (
        refresh.read(name).groupBy("delivered_on") for name in _RUN_REPORT_TABLES
    )
    count_dfs = [
        bronze.agg(
            count("*").alias("bronze_rows"),
            count_distinct("record_id").alias("bronze_records"),
        ),
        silver.agg(count("*").alias("silver_rows")),
        quarantine.agg(count("*").alias("quarantine_rows")),
    ]
    return combine_group_counts(count_dfs, ["delivered_on"])


STORED_PER_LOAD_SQL = f"""{STATE_LAYERS_SQL}
SELECT delivered_on, count(*) AS bronze_rows, count(DISTINCT record_id) AS bronze_records,
    (SELECT count(*) FROM silver WHERE silver.delivered_on = bronze.delivered_on) AS silver_rows,
    (SELECT count(*) FROM quarantine WHERE quarantine.delivered_on = bronze.delivered_on) AS quarantine_rows
FROM bronze GROUP BY delivered_on
"""


def stream_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream twelve batches into three tables, compact after every sixth, and report row, account and file counts."""
    refresh = _create_scratch_refresh(spark, compact_every=None)

    def aggregate_file_stats(*agg_exprs: str) -> DataFrame:
        stats_dfs = (
            file_statistics(refresh.warehouse[name]).withColumn("table_name", lit(name))
            for name in _RUN_REPORT_TABLES
        )
        return materialize_report(
            union_all(stats_dfs).groupBy("table_name").agg(*map(expr, agg_exprs))
        )

    count_dfs = []
    for batch_no, feed in enumerate(
        replay_evenly(read_feed(spark, sf_dir), "delivered_on", COMPACTED_BATCHES), 1
    ):
        refresh.run(feed, _RUN_REPORT_TABLES)
        if batch_no % BATCHES_PER_COMPACTION == 0:
            count_dfs.append(aggregate_file_stats("sum(files) AS files_appended"))
            refresh.compact(_RUN_REPORT_TABLES)
            if batch_no < COMPACTED_BATCHES:
                count_dfs.append(aggregate_file_stats("-sum(files) AS files_appended"))
    row_counts_df = union_all(
        refresh.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT customer_id) AS accounts",
        )
        for name in _RUN_REPORT_TABLES
    )
    final_stats_df = aggregate_file_stats(
        "sum(files) AS files_after", "sum(bytes) AS bytes_after"
    )
    return combine_group_counts(
        [row_counts_df, *count_dfs, final_stats_df], ["table_name"]
    )


COMPACTED_CONTENTS_SQL = STATE_LAYERS_SQL + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS accounts FROM {name}"
    for name in _RUN_REPORT_TABLES
)


def rule_metrics_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pass and fail counts that the streams logged for the four drop rules, per nightly load."""
    refresh = _create_scratch_refresh(spark)
    for feed in replay_evenly(read_feed(spark, sf_dir), "delivered_on"):
        refresh.run(feed, ["bronze", "silver"])
    return refresh.rule_metrics()


RULE_METRICS_SQL = f"""{STATE_LAYERS_SQL}, verdicts (delivered_on, rule_name, judged, met) AS (
    SELECT delivered_on, 'valid_customer_id', true, customer_id IS NOT NULL FROM state_feed
    UNION ALL SELECT delivered_on, 'valid_email_format', true, regexp_full_match(email, '{EMAIL_PATTERN}')
        FROM state_feed
    UNION ALL SELECT delivered_on, 'valid_phone', true, length(phone) >= 10 FROM first_rows
    UNION ALL SELECT delivered_on, 'valid_status', true, status IN {STATUSES} FROM first_rows
    UNION ALL SELECT delivered_on, unnest(['valid_phone', 'valid_status']), false, false FROM state_feed
)
SELECT delivered_on, rule_name, count(*) FILTER (met) AS passed, count(*) FILTER (judged) - passed AS failed
FROM verdicts GROUP BY delivered_on, rule_name
"""


def task_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each batch task's successful attempt and row count when the history task fails on the first attempt."""

    def fail_history_publish(table_name: str) -> None:
        if table_name == "history":
            raise InjectedFailure("history is written but kept from being published")

    warehouse = Warehouse.scratch(spark, "task_chain")
    source_path = get_source_path(sf_dir, state.SOURCE)
    with suppress(TaskChainError):
        run_chain(
            spark,
            warehouse.catalog,
            warehouse.schema,
            Attempt("rehearsal", 1, source_path, fail_history_publish),
        )
    run_chain(
        spark, warehouse.catalog, warehouse.schema, Attempt("rehearsal", 2, source_path)
    )
    return union_all(
        warehouse[task]
        .read()
        .select(
            lit(task).alias("task"),
            lit(attempt).alias("finished_in"),
            count("*").alias("row_count"),
        )
        for task, attempt in get_completed_tasks(warehouse, "rehearsal").items()
    )


TASK_CHAIN_SQL = f"""
SELECT table_name AS task, if(table_name IN ('history', 'by_state'), 2, 1) AS finished_in, rows_after AS row_count
FROM ({ROW_COUNTS_BEFORE_AND_AFTER_SQL}) WHERE table_name <> 'quarantine'
"""
