import random

import pytest

from cupel.jobs import country_bronze
from cupel.jobs.change_capture import capture_changes
from cupel.plans import register
from cupel.sources.tables import Table
from tests.compare import SimulatedCrash, interrupt, collect_rows
from tests.made_up import SNAPSHOTS_SCHEMA, country_feed, country_row, day, make_df


@pytest.fixture
def state(spark):
    return lambda amounts: make_df(
        spark, {"key": "string", "amount": "double"}, amounts.items()
    )


def test_change_capture_logs_each_change_exactly_once(warehouse, state, monkeypatch):
    def overwrite_and_capture(amounts: dict) -> list[tuple]:
        warehouse["accounts"].overwrite(state(amounts))
        return collect_rows(
            capture_changes(warehouse, "accounts", ["key"]), "key", "change_type"
        )

    assert overwrite_and_capture({"a": 1.0}) == []
    assert overwrite_and_capture({"a": 1.0, "b": 1.0}) == [("b", "insert")]
    assert capture_changes(warehouse, "accounts", ["key"]).count() == 0
    warehouse["accounts"].overwrite(state({"b": 1.0}))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "overwrite", interrupt)
        capture_changes(warehouse, "accounts", ["key"])
    assert overwrite_and_capture({"b": 1.0, "c": 1.0}) == [
        ("a", "delete"),
        ("c", "insert"),
    ]
    assert collect_rows(warehouse["accounts_changes"].read(), "capture_no", "key") == [
        (1, "b"),
        (2, "a"),
        (2, "c"),
    ]


def test_change_capture_counts_rows_deleted_and_inserted_by_bronze_reload(
    spark, warehouse
):
    bronze = warehouse["bronze"]
    duplicate_row = country_row(2, on=1)
    country_bronze.load(
        bronze,
        country_feed(
            spark,
            country_row(1),
            duplicate_row,
            duplicate_row,
            duplicate_row,
            country_row(3, on=2),
        ),
    )
    capture_changes(warehouse, "bronze")
    country_bronze.reload(bronze, country_feed(spark, duplicate_row), day(1), day(2))
    country_bronze.reload(
        bronze, country_feed(spark, country_row(4, on=3)), day(3), day(3)
    )
    assert collect_rows(
        capture_changes(warehouse, "bronze"),
        "record_id",
        "load_date",
        "change_type",
        "copies",
    ) == [
        (2, day(1), "delete", 2),
        (3, day(2), "delete", 1),
        (4, day(3), "insert", 1),
    ]


def test_row_moved_between_partitions_is_captured_as_update(spark, warehouse):
    table = warehouse["accounts"]
    schema = {"key": "int", "region": "string"}
    table.overwrite(
        make_df(spark, schema, [(1, "a"), (2, "50% [b]"), (3, "50% [b]")]), ["region"]
    )
    capture_changes(warehouse, "accounts", ["key"])
    table.replace_partitions(make_df(spark, schema, [(2, "50% [b]"), (3, None)]))
    changes_df = capture_changes(warehouse, "accounts", ["key"]).drop("capture_no")
    assert collect_rows(changes_df) == [
        (3, "update_postimage", None),
        (3, "update_preimage", "50% [b]"),
    ]


def test_register_tracks_account_update_delete_and_reinsert(spark):
    entries = [
        ("a", 0, "x"),
        ("a", 1, "z"),
        ("a", 1, "x"),
        ("a", 2, "y"),
        (None, 3, "x"),
        ("a", 4, "y"),
    ]
    snapshot_rows = [
        {
            "record_id": record_id,
            "snapshot_date": day(snapshot_day),
            "customer_id": customer_id,
            "city": city,
        }
        for record_id, (customer_id, snapshot_day, city) in enumerate(entries)
    ]
    changes_df = register.build_change_feed(
        make_df(spark, SNAPSHOTS_SCHEMA, snapshot_rows)
    )
    assert collect_rows(changes_df, "snapshot_date", "change_type", "city") == [
        (day(0), "insert", "x"),
        (day(2), "update_postimage", "y"),
        (day(2), "update_preimage", "x"),
        (day(3), "delete", "y"),
        (day(4), "insert", "y"),
    ]
    assert collect_rows(
        register.build_scd2_history(changes_df),
        "effective_start_date",
        "effective_end_date",
        "city",
        "is_current",
    ) == [
        (day(0), day(2), "x", False),
        (day(2), day(3), "y", False),
        (day(4), None, "y", True),
    ]
