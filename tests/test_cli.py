import pytest

from cupel.cli import main
from cupel.sources.feeds import COUNTRY_FEED_SCHEMA, STATE_ACCOUNT_SCHEMA
from tests.compare import collect_rows, collect_values
from tests.made_up import FileStreamSource, country_row, day, state_feed, state_row


@pytest.fixture
def cupel(spark, warehouse, capsys):
    def run_cli(*args) -> str:
        main(["--schema", warehouse.schema, *map(str, args)], spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inbox(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, COUNTRY_FEED_SCHEMA)
    rows = [
        country_row(1, "A"),
        country_row(2, "B", on=1, email="none"),
        country_row(3, "C", on=2, country="de"),
    ]
    source.deliver(*rows)
    return source


def test_country_report_merge_and_streaming_commands(cupel, warehouse, inbox):
    assert "valid_email_format" in cupel("country-metrics", inbox.folder)
    assert "estimated_distinct" in cupel("profile", inbox.folder)
    assert "web_1.csv" in cupel("country-file-gate", inbox.folder)
    assert "|0.5 " in cupel("country-model", inbox.folder, "--test-from", day(1))
    cupel("country-merge", inbox.folder, "--first", day(0), "--last", day(2))
    assert collect_values(warehouse["merged_silver"].read(), "customer_id") == [
        "A",
        "C",
    ]
    assert "|DE " in cupel("country-watch", inbox.folder)
    assert "|DE " in cupel("country-refresh", inbox.folder)
    assert cupel("--rows", 0, "country-changes", "dim_type1").count("insert\t") == 2
    assert cupel("country-changes", "bronze").count("insert") == 3
    assert cupel("as-of", "live_dim_type2", "--at", day(1)).count("Ulmby") == 1
    cupel("time-join", "live_dim_type2", inbox.folder)
    assert collect_values(
        warehouse["live_dim_type2_joined"].read(), "version.country"
    ) == [None, "DE", "US"]
    cupel("compact", "live_bronze")


def test_csv_ingest_and_build_populate_gold(cupel, warehouse, tmp_path):
    # The file contains synthetic data.
    (tmp_path / "a.csv").write_text(
        "customer_id,email,country,sales_amount\nA,a@b.test,us,1.5\nA,a@b.test,de,2.5\n"
    )
    cupel("csv-ingest", tmp_path)
    cupel("csv-build")
    assert collect_rows(warehouse["sales_view"].read(), "country", "total_sales") == [
        ("DE", 2.5)
    ]


def test_state_stream_and_tasks_accept_catalog_table_without_arrival_columns(
    spark, cupel, warehouse
):
    source_table = f"{warehouse.schema}.state_feed"
    for customer_id in "AB":
        state_feed(spark, state_row(1, customer_id)).select(
            *STATE_ACCOUNT_SCHEMA
        ).write.saveAsTable(source_table, mode="append")
        cupel("state-refresh", source_table)
    assert collect_rows(warehouse["current"].read(), "customer_id", "batch_id") == [
        ("A", 0),
        ("B", 1),
    ]
    assert "valid_phone" in cupel("state-metrics")
    cupel("state-reconcile", source_table)
    assert collect_rows(
        warehouse["reconciliation"].read(), "source_rows", "silver_rows"
    ) == [(2, 2)]
    cupel("state-chain", "--run-id", "night")
    cupel("state-task", "by_state")
    assert "batch_id" not in warehouse["current"].read().columns
    assert collect_rows(warehouse["by_state"].read()) == [("CA", "active", 2, 2)]


def test_register_history_is_stored(cupel, warehouse, odd_dir):
    cupel("register-history", f"{odd_dir}/customer_snapshots.parquet")
    upserts_df = (
        warehouse["register_changes"]
        .read()
        .filter("change_type IN ('insert', 'update_postimage')")
    )
    assert warehouse["register_history"].read().count() == upserts_df.count() > 0
