from dataclasses import replace
from functools import partial

import pytest

from cupel.jobs.change_capture import capture_changes
from cupel.operators.layout import compact
from cupel.plans import country
from cupel.session import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    get_shuffle_partitions,
    clone_session,
)
from cupel.sources.feeds import COUNTRY_FEED_SCHEMA
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse
from cupel.streaming import country_watch
from tests.compare import (
    SimulatedCrash,
    assert_same_frames,
    files_of,
    interrupt,
    collect_rows,
)
from tests.made_up import FileStreamSource, country_feed, country_row


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, COUNTRY_FEED_SCHEMA)


def test_tables_stay_in_sync_with_bronze_and_resume_after_full_refresh(
    spark, warehouse, inbox
):
    first_batch = [country_row(1, "A", on=5), country_row(2, "B", email="none")]
    second_batch = [
        country_row(3, "A", on=6),
        country_row(4, "B", country="XX"),
        first_batch[0],
    ]
    country_watch.refresh_all(warehouse, inbox.deliver(*first_batch))
    files_before = files_of(warehouse["watched_rejects"])
    country_watch.refresh_all(warehouse, inbox.stream, full_refresh=True)
    country_watch.refresh_all(warehouse, inbox.deliver(*second_batch))

    bronze_df = country.bronze(country_feed(spark, *first_batch, *second_batch))
    assert_same_frames(warehouse["watched_bronze"].read(), bronze_df)
    assert_same_frames(
        warehouse["watched_rejects"].read(), country.get_rejected_rows(bronze_df)
    )
    assert collect_rows(warehouse["running_sales"].read()) == [
        ("US", 3, 30.0, 10.0, 10.0, 10.0)
    ]
    assert not files_of(warehouse["watched_rejects"]) & files_before


def test_running_sales_do_not_double_count_batch_replayed_after_crash(
    warehouse, inbox, monkeypatch
):
    original_overwrite = Table.overwrite

    def refresh(*rows: dict) -> list[tuple]:
        totals_df = country_watch.refresh_running_sales(
            warehouse, country.bronze(inbox.deliver(*rows))
        )
        return collect_rows(totals_df, "accepted_rows", "total_sales")

    assert refresh(country_row(1, sales_amount=None)) == [(1, None)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Table,
            "overwrite",
            lambda *args, **kwargs: interrupt(original_overwrite(*args, **kwargs)),
        )
        refresh(country_row(2, sales_amount=-4.0))
    assert refresh(country_row(3)) == [(3, 6.0)]


def test_concurrent_refreshes_limit_state_partitions_and_preserve_session_config(
    spark, tmp_path
):
    session = clone_session(spark, {SHUFFLE_PARTITIONS: 2000})
    feed_df = FileStreamSource(session, tmp_path, COUNTRY_FEED_SCHEMA).deliver(
        country_row(1)
    )
    warehouses = [
        replace(Warehouse.scratch(spark, "test"), spark=session) for _ in range(3)
    ]
    run_concurrently(
        session,
        *(
            partial(country_watch.refresh_all, warehouse, feed_df)
            for warehouse in warehouses
        ),
    )
    assert get_shuffle_partitions(session) == 2000
    checkpoint_dir = f"{warehouses[0]['running_sales'].folder}/checkpoints"
    state_files_df = spark.read.load(
        f"{checkpoint_dir}/*/state/0/*/*.delta", "binaryFile"
    )
    assert state_files_df.count() == 8


def test_maintenance_rejects_streaming_file_sink_table(warehouse, inbox):
    country_watch.refresh_bronze(warehouse, inbox.deliver(country_row(1)))
    with pytest.raises(ValueError, match="stream"):
        compact(warehouse["watched_bronze"])
    with pytest.raises(ValueError, match="stream"):
        capture_changes(warehouse, "watched_bronze")
