"""The state pipeline as five batch tasks, for teams that orchestrate each layer in their own workflow.

    bronze -> silver -+-> current -+-> by_state
                      +-> history -+

Each task takes a catalog and a schema, reads its upstream table and overwrites its target table.
Bronze and silver are clustered by account.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from cupel.functions.sql_text import quoted
from cupel.operators.layout import (
    cluster_by_columns,
    consolidate_output_files,
    row_group_rows,
)
from cupel.plans import state
from cupel.session import run_concurrently
from cupel.sources.feeds import (
    STATE_FEED_SCHEMA,
    open_source,
    require_columns,
    with_arrival_columns,
)
from cupel.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Attempt:
    """A single attempt at running the task chain.

    `source` is the feed's table or path, defaulting to `state_feed` in the tasks' schema. The `before_publish`
    hook receives a table's name after its rows are written, and can raise to prevent them from being published.
    """

    run_id: str | None = None
    number: int = 1
    source: str | None = None
    before_publish: Callable[[str], None] | None = None


class TaskChainError(Exception):
    """Raised when tasks fail. `errors` maps them to their exceptions; `blocked` lists the skipped downstream tasks."""

    def __init__(self, errors: dict[str, Exception], blocked: list[str]):
        super().__init__(
            f"failed: {', '.join(errors)}; blocked: {', '.join(blocked) or 'none'}"
        )
        self.errors = errors
        self.blocked = blocked


def bronze_task(
    spark: SparkSession, catalog: str, schema: str, attempt: Attempt = Attempt()
) -> None:
    """Validate the feed's schema and write the rows that have an account key and a well-formed email."""
    source = attempt.source or quoted(catalog, schema, state.SOURCE)
    feed_df = require_columns(
        with_arrival_columns(open_source(spark, source), STATE_FEED_SCHEMA),
        STATE_FEED_SCHEMA,
    )
    warehouse = replace(
        Warehouse.open(spark, catalog, schema),
        row_group_rows=row_group_rows(feed_df.count()),
    )
    _publish(
        warehouse,
        "bronze",
        cluster_by_columns(state.bronze(feed_df, source), state.CLUSTER_ORDER),
        attempt,
    )


def silver_task(
    spark: SparkSession, catalog: str, schema: str, attempt: Attempt = Attempt()
) -> None:
    """Write the quarantine table, then each account's first row. Publishing silver marks the task as complete."""
    warehouse = Warehouse.open(spark, catalog, schema)
    bronze_df = warehouse["bronze"].read()
    _publish(
        warehouse,
        "quarantine",
        consolidate_output_files(state.build_quarantine(bronze_df)),
        attempt,
    )
    account_count = bronze_df.agg(approx_count_distinct(*state.KEYS)).first()[0]
    silver_warehouse = replace(warehouse, row_group_rows=row_group_rows(account_count))
    _publish(
        silver_warehouse,
        "silver",
        cluster_by_columns(state.build_silver(bronze_df), state.KEYS),
        attempt,
    )


def current_task(
    spark: SparkSession, catalog: str, schema: str, attempt: Attempt = Attempt()
) -> None:
    """Write the silver accounts with the columns used for reporting."""
    warehouse = Warehouse.open(spark, catalog, schema)
    _publish(warehouse, "current", state.current(warehouse["silver"].read()), attempt)


def history_task(
    spark: SparkSession, catalog: str, schema: str, attempt: Attempt = Attempt()
) -> None:
    """Write the silver accounts to the history table as open-ended versions."""
    warehouse = Warehouse.open(spark, catalog, schema)
    _publish(warehouse, "history", state.history(warehouse["silver"].read()), attempt)


def by_state_task(
    spark: SparkSession, catalog: str, schema: str, attempt: Attempt = Attempt()
) -> None:
    """Write silver account counts by state and status."""
    warehouse = Warehouse.open(spark, catalog, schema)
    _publish(warehouse, "by_state", state.by_state(warehouse["silver"].read()), attempt)


# Each task depends on all tasks in earlier stages.
STAGES = (
    {"bronze": bronze_task},
    {"silver": silver_task},
    {"current": current_task, "history": history_task},
    {"by_state": by_state_task},
)
TASKS = {name: task for stage in STAGES for name, task in stage.items()}


def get_completed_tasks(warehouse: Warehouse, run_id: str | None) -> dict[str, int]:
    """Map each completed task of the run to the attempt number recorded in its table properties."""
    table_props = {name: warehouse[name].properties() for name in TASKS}
    return {
        name: int(props["attempt"])
        for name, props in table_props.items()
        if run_id and props.get("run_id") == run_id
    }


def run_chain(
    spark: SparkSession, catalog: str, schema: str, attempt: Attempt = Attempt()
) -> None:
    """Run the tasks not completed by earlier attempts with the same `run_id`, concurrently within each stage.

    If a task fails, the rest of its stage finishes before `TaskChainError` is raised.
    """
    completed = get_completed_tasks(
        Warehouse.open(spark, catalog, schema), attempt.run_id
    )
    pending = [name for name in TASKS if name not in completed]
    errors = {}

    def run_task(name: str) -> None:
        try:
            TASKS[name](spark, catalog, schema, attempt)
        except Exception as error:
            _log.warning(
                "task %s failed in attempt %d: %s", name, attempt.number, error
            )
            errors[name] = error

    for stage in STAGES:
        run_concurrently(
            spark, *(partial(run_task, name) for name in pending if name in stage)
        )
        pending = [name for name in pending if name not in stage]
        if errors:
            raise TaskChainError(errors, pending) from next(iter(errors.values()))


def _publish(
    warehouse: Warehouse, table_name: str, df: DataFrame, attempt: Attempt
) -> None:
    check = (
        partial(attempt.before_publish, table_name) if attempt.before_publish else None
    )
    properties = (
        {"run_id": attempt.run_id, "attempt": attempt.number}
        if attempt.run_id
        else None
    )
    warehouse[table_name].overwrite(df, check=check, properties=properties)
