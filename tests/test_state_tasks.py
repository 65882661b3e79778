import pytest

from cupel.jobs.state_tasks import (
    TASKS,
    Attempt,
    TaskChainError,
    get_completed_tasks,
    run_chain,
)
from tests.compare import files_of, interrupt, collect_rows, collect_values
from tests.made_up import state_feed, state_row


@pytest.fixture
def run(spark, warehouse):
    feed_df = state_feed(
        spark,
        state_row(1, "A"),
        state_row(2, "B", state=None),
        state_row(3, "C", phone=None),
    )
    warehouse["state_feed"].overwrite(feed_df)

    def run_attempt(
        run_id: str | None, attempt_number: int = 1, failing_table: str | None = None
    ) -> None:
        attempt = Attempt(
            run_id,
            attempt_number,
            before_publish=lambda table_name: table_name == failing_table
            and interrupt(),
        )
        run_chain(spark, warehouse.catalog, warehouse.schema, attempt)

    return run_attempt


def test_retry_runs_only_failed_and_blocked_tasks(warehouse, run):
    with pytest.raises(TaskChainError) as exc_info:
        run("night", 1, failing_table="history")
    assert (list(exc_info.value.errors), exc_info.value.blocked) == (
        ["history"],
        ["by_state"],
    )
    assert not warehouse["history"].exists() and not warehouse["by_state"].exists()
    files_before = {
        name: files_of(warehouse[name])
        for name in ("bronze", "silver", "quarantine", "current")
    }

    run("night", 2)
    assert get_completed_tasks(warehouse, "night") == {
        "bronze": 1,
        "silver": 1,
        "current": 1,
        "history": 2,
        "by_state": 2,
    }
    assert {name: files_of(warehouse[name]) for name in files_before} == files_before
    assert collect_values(warehouse["quarantine"].read(), "customer_id") == ["C"]
    assert collect_rows(warehouse["by_state"].read()) == [
        (None, "active", 1, 1),
        ("CA", "active", 1, 1),
    ]


def test_new_run_overwrites_tables_and_failed_task_preserves_previous_data(
    spark, warehouse, run
):
    run("monday")
    warehouse["state_feed"].overwrite(state_feed(spark, state_row(9, "Z")))
    with pytest.raises(
        TaskChainError, match="failed: silver; blocked: current, history, by_state"
    ):
        run("tuesday", failing_table="quarantine")
    assert get_completed_tasks(warehouse, "tuesday") == {"bronze": 1}
    assert collect_values(warehouse["silver"].read(), "customer_id") == ["A", "B"]
    run(None)
    assert [warehouse[name].read().count() for name in TASKS] == [1] * 5
