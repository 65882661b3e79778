"""Validate each predefined query against its reference SQL or independently computed results."""

from functools import partial

import pytest
from cupel.queries import (
    country_layout,
    country_quality,
    country_streams,
    country_tables,
    landing,
    register,
    state_runs,
    state_tables,
)
from cupel.session import run_concurrently
from cupel.sources.feeds import COUNTRY_ACCOUNT_SCHEMA
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

REFERENCE_SQL_BY_QUERY = {
    country_tables.bronze: country_tables.BRONZE_SQL,
    country_tables.silver: country_tables.SILVER_SQL,
    country_tables.rejects: country_tables.REJECTS_SQL,
    country_tables.dim_type1: country_tables.DIM_TYPE1_SQL,
    country_tables.dim_type2: country_tables.DIM_TYPE2_SQL,
    country_tables.dim_as_of: country_tables.DIM_AS_OF_SQL,
    country_tables.dim_time_join: country_tables.DIM_TIME_JOIN_SQL,
    country_tables.sales: country_tables.SALES_SQL,
    country_tables.sales_view: country_tables.SALES_VIEW_SQL,
    country_tables.silver_changes: country_tables.SILVER_CHANGES_SQL,
    country_tables.full_build: country_tables.BUILT_ROW_COUNTS_SQL,
    country_quality.rule_metrics: country_quality.RULE_METRICS_SQL,
    country_quality.validity: country_quality.VALIDITY_SQL,
    country_quality.fail_gate: country_quality.FAIL_GATE_SQL,
    country_quality.file_gate: country_quality.FILE_GATE_SQL,
    country_quality.null_profile: country_quality.NULL_PROFILE_SQL,
    country_streams.rejects: country_tables.REJECTS_SQL,
    country_streams.running_sales: country_streams.RUNNING_SALES_SQL,
    country_streams.dim_type1: country_tables.DIM_TYPE1_SQL,
    country_streams.dim_type1_changes: country_streams.DIM_TYPE1_CHANGES_SQL,
    country_streams.dim_type2: country_tables.DIM_TYPE2_SQL,
    state_tables.bronze: state_tables.BRONZE_SQL,
    state_tables.silver: state_tables.SILVER_SQL,
    state_tables.quarantine: state_tables.QUARANTINE_SQL,
    state_tables.current: state_tables.CURRENT_SQL,
    state_tables.history: state_tables.HISTORY_SQL,
    state_tables.by_state: state_tables.BY_STATE_SQL,
    state_tables.dim_type1: state_tables.DIM_TYPE1_SQL,
    state_tables.dim_type2: state_tables.DIM_TYPE2_SQL,
    state_tables.failed_rules: state_tables.FAILED_RULES_SQL,
    state_tables.value_profile: state_tables.VALUE_PROFILE_SQL,
    state_tables.layer_counts: state_tables.LAYER_COUNTS_SQL,
    state_tables.layer_reconciliation: state_tables.LAYER_RECONCILIATION_SQL,
    state_runs.incremental_refresh: state_runs.ADDED_PER_RUN_SQL,
    state_runs.selected_refresh: state_runs.SELECTED_REFRESH_SQL,
    state_runs.full_refresh: state_runs.ROW_COUNTS_BEFORE_AND_AFTER_SQL,
    state_runs.streamed_silver: state_tables.SILVER_SQL,
    state_runs.restart_after_stop: state_runs.STORED_PER_LOAD_SQL,
    state_runs.rule_metrics_stream: state_runs.RULE_METRICS_SQL,
    state_runs.task_chain: state_runs.TASK_CHAIN_SQL,
    landing.malformed_records: landing.MALFORMED_RECORDS_SQL,
    landing.file_log: landing.FILE_LOG_SQL,
    landing.country_sales: landing.COUNTRY_SALES_SQL,
    landing.silver_export: landing.SILVER_EXPORT_SQL,
    register.change_feed: register.CHANGE_FEED_SQL,
    register.history: register.HISTORY_SQL,
}


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def on_all_folders(spark, small_dir, odd_dir, empty_dir):
    """Return a function that runs a check concurrently on all three data directories."""
    return lambda check: run_concurrently(
        spark,
        *(partial(check, data_dir) for data_dir in (small_dir, odd_dir, empty_dir)),
    )


@pytest.mark.parametrize(
    "query",
    REFERENCE_SQL_BY_QUERY,
    ids=lambda query: f"{query.__module__.rpartition('.')[2]}.{query.__name__}",
)
def test_query_matches_reference_sql(spark, on_all_folders, query):
    on_all_folders(
        lambda data_dir: assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )
    )


def test_stream_compaction_preserves_rows_in_single_file(spark, on_all_folders):
    def check_compaction(data_dir: str) -> None:
        report_df = state_runs.stream_compaction(spark, data_dir)
        counts_df = report_df.select("table_name", "row_count", "accounts")
        assert_matches_sql(counts_df, state_runs.COMPACTED_CONTENTS_SQL, data_dir)
        for row in report_df.collect():
            assert (
                row.files_after
                == min(row.row_count, 1)
                == min(row.bytes_after, 1)
                <= row.files_appended
            )
            assert row.table_name != "bronze" or row.files_appended >= min(
                row.row_count, 12
            )

    on_all_folders(check_compaction)


def test_clustering_skips_most_rows_for_single_account_filter(
    spark, medium_dir, empty_dir
):
    report_builders = [
        partial(country_layout.built_tables_clustering, spark, data_dir)
        for data_dir in (medium_dir, empty_dir)
    ]
    medium_report_df, empty_report_df = run_concurrently(spark, *report_builders)
    assert medium_report_df.filter("rows_read > 0 AND skipped_share > 0.6").count() == 6
    assert (
        collect_rows(empty_report_df, "row_count", "skipped_share") == [(0, None)] * 6
    )


def test_compaction_preserves_totals_and_writes_one_file_per_date(spark, folder):
    sql = f"""{country_tables.COUNTRY_LAYERS_SQL}
        SELECT load_date, count(*) AS row_count, count(DISTINCT record_id) AS records, sum(sales_amount) AS total_sales,
            count(DISTINCT source_file_name) AS files_before, 1 AS files_after
        FROM bronze GROUP BY load_date
    """
    assert_matches_sql(country_layout.bronze_compaction(spark, folder), sql, folder)


def test_layout_report_covers_all_bronze_rows_per_filter_column(spark, folder):
    report_df = country_layout.bronze_two_column_layout(spark, folder)
    row_count = country_tables.bronze(spark, folder).count()
    expected = [("country", row_count), ("customer_id", row_count)] if row_count else []
    assert collect_rows(report_df.groupBy("filter_column").sum("rows_read")) == expected
    assert report_df.filter("skipped_share <= 0.5").count() == 0


def test_clustering_maintenance_merges_all_loads_and_leaves_no_pending_ranges(
    spark, on_all_folders
):
    layers_sql = country_tables.COUNTRY_LAYERS_SQL
    periods_sql = f"""{layers_sql} SELECT min(load_date), max(load_date)
        FROM (SELECT load_date, dense_rank() OVER (ORDER BY load_date DESC) AS age FROM bronze)
        GROUP BY date_trunc('month', load_date), least(age, {country_layout.NUM_NIGHTLY_MERGES + 1})
    """
    silver_sql = f"""{layers_sql}
        SELECT $1, $2, count(*), sum(sales_amount), 0 FROM (
            SELECT DISTINCT ON (customer_id) * FROM cleansed WHERE email_valid AND load_date <= $2
            ORDER BY ingestion_timestamp DESC, record_id DESC
        ) WHERE country_valid
    """

    def check_maintenance(data_dir: str) -> None:
        report_df = country_layout.silver_cluster_upkeep(spark, data_dir)
        with connect_duckdb(data_dir) as connection:
            periods = connection.execute(periods_sql).fetchall()
            expected = [
                connection.execute(silver_sql, period).fetchone() for period in periods
            ]
        actual = collect_rows(
            report_df,
            "first_load",
            "load_date",
            "silver_rows",
            "total_sales",
            "ranges_still_due",
        )
        assert_same_rows(actual, expected)
        assert (
            not periods
            or report_df.filter("ranges_rewritten > 0 AND files_rewritten > 0").count()
            >= 3
        )

    on_all_folders(check_maintenance)


def test_schema_evolution_preserves_all_source_values(spark, folder):
    report_df = landing.schema_evolution(spark, folder)
    sql = f"""{landing.LANDING_LAYERS_SQL}
        SELECT entry.key AS column_name, min(load_date) AS first_filled_on, count(*) AS filled_rows
        FROM (SELECT load_date, unnest(map_entries(by_name)) AS entry FROM bronze)
        WHERE entry.value IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        report_df.filter("filled_rows > 0").drop("place", "data_type"), sql, folder
    )
    assert (
        dict(collect_rows(report_df.filter("place <= 8"), "column_name", "data_type"))
        == COUNTRY_ACCOUNT_SCHEMA
    )


def test_reports_are_sorted(spark, odd_dir):
    by_state_df = state_tables.by_state(spark, odd_dir)
    assert [tuple(row) for row in by_state_df.collect()] == collect_rows(by_state_df)
    totals = [
        row.total_sales for row in country_tables.sales_view(spark, odd_dir).collect()
    ]
    assert totals == sorted(totals, reverse=True)
