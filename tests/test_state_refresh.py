import pytest

from cupel.sources.feeds import STATE_FEED_SCHEMA, SchemaMismatchError, open_stream
from cupel.streaming.state_refresh import TABLES, RunReport, StateRefresh
from tests.compare import (
    SimulatedCrash,
    files_of,
    interrupt,
    interrupt_publishing,
    collect_rows,
)
from tests.made_up import FileStreamSource, state_row

FIRST_DELIVERY = [
    state_row(2, "A", state="OH"),
    *[state_row(1, "A")] * 2,
    state_row(3, "B", phone=None),
    state_row(4, None),
]
SECOND_DELIVERY = [
    state_row(5, "A", on=1),
    state_row(6, "B", on=1),
    state_row(7, "C", on=1),
    state_row(8, "D", on=1, status=None),
]
COUNTS_AFTER_FIRST = {
    "bronze": 4,
    "silver": 1,
    "quarantine": 1,
    "current": 1,
    "history": 1,
    "by_state": 1,
}
COUNTS_AFTER_BOTH = {
    "bronze": 8,
    "silver": 2,
    "quarantine": 2,
    "current": 2,
    "history": 2,
    "by_state": 1,
}


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, STATE_FEED_SCHEMA)


@pytest.fixture
def refresh(warehouse, inbox):
    """Return a StateRefresh that has already processed the first delivery."""
    state_refresh = StateRefresh(warehouse)
    state_refresh.run(inbox.deliver(*FIRST_DELIVERY))
    return state_refresh


def list_stored_files(refresh: StateRefresh) -> dict[str, set[str]]:
    return {name: files_of(refresh.warehouse[name]) for name in TABLES}


def count_stored_rows(refresh: StateRefresh) -> dict[str, int]:
    return {name: refresh.read(name).count() for name in TABLES}


def assert_both_deliveries_loaded(refresh: StateRefresh) -> None:
    assert count_stored_rows(refresh) == COUNTS_AFTER_BOTH
    assert collect_rows(refresh.read("silver"), "record_id") == [(1,), (7,)]
    assert collect_rows(refresh.read("by_state")) == [("CA", "active", 2, 2)]
    assert collect_rows(refresh.rule_metrics().groupBy("rule_name").sum()) == [
        ("valid_customer_id", 8, 1),
        ("valid_email_format", 9, 0),
        ("valid_phone", 3, 1),
        ("valid_status", 3, 1),
    ]


def test_incremental_refresh_appends_only_new_rows_and_is_noop_without_new_data(
    refresh, inbox
):
    assert count_stored_rows(refresh) == COUNTS_AFTER_FIRST
    initial_bronze_files = files_of(refresh.warehouse["bronze"])
    assert refresh.run(inbox.deliver(*SECOND_DELIVERY)) == RunReport(4, 4, 1, 1)
    assert_both_deliveries_loaded(refresh)
    assert collect_rows(refresh.dropped_rows(), "record_id", "failed_rules") == [
        (3, ["valid_phone"]),
        (8, ["valid_status"]),
    ]
    files_before = list_stored_files(refresh)
    assert initial_bronze_files < files_before["bronze"]
    assert refresh.run(inbox.stream) == RunReport(0, 0, 0, 0)
    assert list_stored_files(refresh) == files_before


def test_unselected_tables_are_unchanged_and_catch_up_later(refresh, inbox):
    files_before = list_stored_files(refresh)
    refresh.run(inbox.deliver(*SECOND_DELIVERY[:3]), ["silver", "bronze"])
    refresh.run(inbox.deliver(*SECOND_DELIVERY[3:]), ["bronze"])
    assert {
        name
        for name, files in list_stored_files(refresh).items()
        if files != files_before[name]
    } == {"bronze", "silver"}
    refresh.run(inbox.stream)
    assert_both_deliveries_loaded(refresh)


@pytest.mark.parametrize(
    "selection", [TABLES, ["bronze"], ["silver"], ["by_state"]], ids="+".join
)
def test_full_refresh_rebuilds_selected_tables_and_downstream_tables_catch_up(
    refresh, inbox, selection
):
    files_before = list_stored_files(refresh)
    refresh.run(inbox.deliver(*SECOND_DELIVERY), selection, full_refresh=True)
    assert {
        name
        for name, files in list_stored_files(refresh).items()
        if not files & files_before[name]
    } == set(selection)
    refresh.run(inbox.stream)
    assert_both_deliveries_loaded(refresh)


def test_failed_full_refresh_preserves_data_and_stream_progress(spark, refresh, inbox):
    files_before = list_stored_files(refresh)
    tables_before = spark.catalog.listTables(refresh.warehouse.schema)
    with pytest.raises(SimulatedCrash):
        StateRefresh(refresh.warehouse, after_bronze=interrupt).run(
            inbox.deliver(*SECOND_DELIVERY), full_refresh=True
        )
    assert (
        list_stored_files(refresh) == files_before
        and spark.catalog.listTables(refresh.warehouse.schema) == tables_before
    )
    assert refresh.run(inbox.stream) == RunReport(4, 4, 1, 1)


def test_lagging_tables_load_rows_exactly_once_after_upstream_compaction(
    refresh, inbox
):
    StateRefresh(refresh.warehouse, compact_every=2).run(
        inbox.deliver(*SECOND_DELIVERY), ["bronze", "silver"]
    )
    assert (
        len(list_stored_files(refresh)["bronze"])
        == len(list_stored_files(refresh)["silver"])
        == 1
    )
    refresh.run(inbox.stream)
    assert_both_deliveries_loaded(refresh)


def test_restart_replays_only_interrupted_batch(refresh, inbox):
    with pytest.raises(SimulatedCrash):
        StateRefresh(refresh.warehouse, after_bronze=interrupt).run(
            inbox.deliver(*SECOND_DELIVERY)
        )
    assert count_stored_rows(refresh) == {
        **COUNTS_AFTER_FIRST,
        "bronze": COUNTS_AFTER_BOTH["bronze"],
    }
    replayed_batch_ids = []
    StateRefresh(refresh.warehouse, after_bronze=replayed_batch_ids.append).run(
        inbox.stream
    )
    assert replayed_batch_ids == [1]
    assert_both_deliveries_loaded(refresh)


@pytest.mark.parametrize("failing", ["bronze", "first_rows", "silver", "history"])
def test_crash_between_write_and_publish_creates_no_duplicates(
    refresh, inbox, monkeypatch, failing
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        interrupt_publishing(patch, lambda table, _: table.name == failing)
        refresh.run(inbox.deliver(*SECOND_DELIVERY[:3]))
    refresh.run(inbox.deliver(*SECOND_DELIVERY[3:]))
    assert_both_deliveries_loaded(refresh)


def test_empty_source_loads_no_rows_until_files_arrive(warehouse, inbox):
    refresh = StateRefresh(warehouse)
    assert refresh.run(inbox.stream) == RunReport(0, 0, 0, 0)
    assert refresh.run(inbox.deliver(*FIRST_DELIVERY)) == RunReport(5, 4, 1, 1)
    assert count_stored_rows(refresh) == COUNTS_AFTER_FIRST


def test_new_source_column_propagates_to_bronze_and_quarantine(spark, refresh, inbox):
    FileStreamSource(
        spark, inbox.folder, {**STATE_FEED_SCHEMA, "tier": "string"}
    ).deliver(*(row | {"tier": "gold"} for row in SECOND_DELIVERY))
    refresh.run(open_stream(spark, str(inbox.folder)))
    assert_both_deliveries_loaded(refresh)
    assert collect_rows(refresh.read("quarantine"), "record_id", "tier") == [
        (3, None),
        (8, "gold"),
    ]
    assert (
        "tier" in refresh.read("bronze").columns
        and "tier" not in refresh.read("silver").columns
    )


def test_invalid_requests_are_rejected_before_any_write(warehouse, inbox):
    with pytest.raises(ValueError, match="unknown tables.*platinum"):
        StateRefresh(warehouse).run(inbox.stream, ["bronze", "platinum"])
    with pytest.raises(SchemaMismatchError, match="phone is missing"):
        StateRefresh(warehouse).run(inbox.stream.drop("phone"))
    with pytest.raises(ValueError, match="bronze.*refresh it first"):
        StateRefresh(warehouse).run(inbox.stream, ["silver"])
    assert not any(warehouse[name].exists() for name in TABLES)
