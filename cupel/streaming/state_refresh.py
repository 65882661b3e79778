"""Incremental refresh of the tables built from the state feed.

    feed -+-> bronze -+-> quarantine
          |           +-> first_rows -+-> silver -> current, history, by_state
          |                           +-> silver_quality_log
          +-> bronze_quality_log

A single streaming query reads the feed. Each downstream table loads the upstream batches it has not yet
processed, so a table excluded from a run keeps its progress and catches up in a later run.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import explode, expr, lit

from cupel.operators.layout import consolidate_output_files
from cupel.operators.profile import combine_group_counts
from cupel.operators.quality import enforce, rule_counts, split
from cupel.plans import state
from cupel.session import run_concurrently
from cupel.sources.feeds import (
    STATE_FEED_SCHEMA,
    require_columns,
    with_arrival_columns,
    with_file_metadata,
)
from cupel.sources.warehouse import Warehouse
from cupel.streaming.batches import BATCH_COLUMNS, COMPACTION_INTERVAL, BatchTable
from cupel.streaming.lineage import Lineage, needs_rebuild
from cupel.streaming.trigger import for_each_new_batch

TABLES = ("bronze", "silver", "quarantine", "current", "history", "by_state")

# The physical tables that back each logical table.
_PHYSICAL_TABLES = {
    **{name: (name,) for name in TABLES},
    "bronze": ("bronze", "bronze_quality_log"),
    "silver": ("silver", "first_rows", "silver_quality_log"),
    "by_state": ("by_state", "by_state_per_batch"),
}
_LOAD_KEYS = ("delivered_on",)


@dataclass(frozen=True)
class RunReport:
    """Row counts for one run: new source rows read, and rows appended to bronze, silver and quarantine."""

    rows_read: int
    bronze_added: int
    silver_added: int
    quarantine_added: int


@dataclass(frozen=True)
class StateRefresh:
    """Keeps the tables in `warehouse` in sync with the feed identified by `source`.

    `after_bronze` is called with the batch ID after the bronze write and before the batch completes.
    The selected tables are compacted every `compact_every` batches.
    """

    warehouse: Warehouse
    source: str = state.SOURCE
    now: Column | None = None
    after_bronze: Callable[[int], None] | None = None
    compact_every: int | None = COMPACTION_INTERVAL

    def run(
        self,
        feed: DataFrame,
        tables: Collection[str] = TABLES,
        full_refresh: bool = False,
    ) -> RunReport:
        """Refresh `tables` with new rows from the `feed` stream, in dependency order.

        A `full_refresh` rebuilds them from their entire input. A table whose upstream was rebuilt is also
        rebuilt the next time it is selected. In both cases the old rows stay readable until the rebuild completes.
        """
        if unknown_tables := set(tables) - set(TABLES):
            raise ValueError(
                f"unknown tables {sorted(unknown_tables)}; choose from {', '.join(TABLES)}"
            )
        feed = with_file_metadata(feed, STATE_FEED_SCHEMA)
        require_columns(
            with_arrival_columns(feed, STATE_FEED_SCHEMA), STATE_FEED_SCHEMA
        )
        bronze_tables = (self.warehouse[name] for name in _PHYSICAL_TABLES["bronze"])
        should_rebuild = (
            full_refresh
            or "bronze" in tables
            and needs_rebuild(bronze_tables, self.source)
        )
        with self.warehouse.drafting(
            _get_physical_tables(tables) if should_rebuild else ()
        ) as warehouse:
            run = _RefreshRun(replace(self, warehouse=warehouse), tables)
            if "bronze" in tables:
                run.read_feed(feed)
            run.follow_bronze()
        return run.report()

    def compact(self, tables: Collection[str] = TABLES) -> None:
        """Compact the small files of `tables` between runs. Data and progress are unchanged."""
        _RefreshRun(self, tables).compact()

    def read(self, name: str) -> DataFrame:
        """Read a table without its batch metadata columns."""
        return self.warehouse[name].read().drop(*BATCH_COLUMNS)

    def dropped_rows(self) -> DataFrame:
        """Return the rows of `first_rows` that failed silver validation, with the rules they violate."""
        return split(self.read("first_rows"), state.SILVER_RULES)[1]

    def rule_metrics(self) -> DataFrame:
        """Return pass and fail counts per nightly load for each of the four rules, from the quality logs."""
        logs = [
            self.read(f"{layer}_quality_log").drop("rule_action")
            for layer in ("bronze", "silver")
        ]
        silver_rules = explode(lit([rule.name for rule in state.SILVER_RULES])).alias(
            "rule_name"
        )
        # A load with no new accounts has no row in the silver quality log, but must still be reported.
        all_loads_df = logs[0].select(*_LOAD_KEYS, silver_rules)
        return combine_group_counts([*logs, all_loads_df], [*_LOAD_KEYS, "rule_name"])


class _RefreshRun:
    """A single triggered run of a `StateRefresh` over `selected_tables`."""

    def __init__(self, refresh: StateRefresh, selected_tables: Collection[str]):
        warehouse = refresh.warehouse
        self._refresh = refresh
        self._selected = selected_tables
        self._spark = warehouse.spark
        self._rows_read = 0
        self._bronze = BatchTable(warehouse["bronze"], cluster_by=state.CLUSTER_ORDER)
        self._bronze_log = BatchTable(warehouse["bronze_quality_log"])
        self._quarantine = BatchTable(warehouse["quarantine"])
        self._first_rows = BatchTable(warehouse["first_rows"], once_per=state.KEYS)
        self._silver = BatchTable(warehouse["silver"], cluster_by=state.KEYS)
        self._silver_log = BatchTable(warehouse["silver_quality_log"])
        self._current = BatchTable(warehouse["current"], cluster_by=state.KEYS)
        self._history = BatchTable(warehouse["history"], cluster_by=state.KEYS)
        self._by_state_per_batch = BatchTable(warehouse["by_state_per_batch"])

    def read_feed(self, feed: DataFrame) -> None:
        """Ingest each new micro-batch into bronze and propagate it to the selected downstream tables."""
        template_df = with_arrival_columns(feed, STATE_FEED_SCHEMA)
        targets = [
            self._bronze.target(self._as_bronze(template_df)),
            self._bronze_log.target(_count_bronze_rule_results(template_df)),
        ]
        for_each_new_batch(feed, targets, self._store_batch, self._refresh.source)

    def follow_bronze(self) -> None:
        """Refresh the selected tables downstream of bronze. Up-to-date tables trigger no Spark job."""
        second_layer = {
            "silver": self._refresh_silver,
            "quarantine": self._refresh_quarantine,
        }
        third_layer = {
            "current": lambda: self._current.catch_up(
                self._silver, partial(state.current, now=self._refresh.now)
            ),
            "history": lambda: self._history.catch_up(self._silver, state.history),
            "by_state": self._refresh_by_state,
        }
        for layer in (second_layer, third_layer):
            run_concurrently(
                self._spark,
                *(refresh for name, refresh in layer.items() if name in self._selected),
            )

    def compact(self) -> None:
        batch_tables = {
            "bronze": [self._bronze, self._bronze_log],
            "silver": [self._first_rows, self._silver, self._silver_log],
            "quarantine": [self._quarantine],
            "current": [self._current],
            "history": [self._history],
            "by_state": [self._by_state_per_batch],
        }
        run_concurrently(
            self._spark,
            *(
                table.compact
                for name in set(self._selected)
                for table in batch_tables[name]
            ),
        )

    def report(self) -> RunReport:
        appended_counts = (
            table.rows_appended
            for table in (self._bronze, self._silver, self._quarantine)
        )
        return RunReport(self._rows_read, *appended_counts)

    def _as_bronze(self, df: DataFrame) -> DataFrame:
        return state.bronze(df, self._refresh.source, self._refresh.now)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = with_arrival_columns(batch_df, STATE_FEED_SCHEMA)
        run_concurrently(
            self._spark,
            lambda: self._store_bronze(batch_df, batch_id),
            lambda: self._bronze_log.append(
                _count_bronze_rule_results(batch_df), batch_id
            ),
        )
        if self._refresh.after_bronze:
            self._refresh.after_bronze(batch_id)
        self.follow_bronze()
        if (
            self._refresh.compact_every
            and (batch_id + 1) % self._refresh.compact_every == 0
        ):
            self.compact()

    def _store_bronze(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != self._bronze.last_batch:
            read_metrics = Observation()
            self._bronze.append(
                self._as_bronze(
                    batch_df.observe(read_metrics, expr("count(*) AS rows"))
                ),
                batch_id,
            )
            self._rows_read += read_metrics.get["rows"]

    def _refresh_quarantine(self) -> None:
        self._quarantine.catch_up(
            self._bronze,
            lambda df: consolidate_output_files(
                state.build_quarantine(df, self._refresh.now)
            ),
        )

    def _refresh_silver(self) -> None:
        """Refresh silver, deduplicating to each account's first row across batches, as tracked in `first_rows`.

        `dropDuplicates` would keep an arbitrary row within a batch and shuffle all rows of a hot key to one task.
        Instead, each batch is reduced to its first row per account, then anti-joined against existing accounts.
        """
        self._first_rows.catch_up(
            self._bronze, partial(state.silver_candidates, now=self._refresh.now)
        )
        run_concurrently(
            self._spark,
            lambda: self._silver.catch_up(
                self._first_rows, partial(enforce, rules=state.SILVER_RULES)
            ),
            lambda: self._silver_log.catch_up(
                self._first_rows, _count_silver_rule_results
            ),
        )

    def _refresh_by_state(self) -> None:
        """Sum per-batch aggregates into `by_state`. Accounts are unique in silver, so distinct counts are additive."""
        partial_aggs = self._by_state_per_batch
        table = self._refresh.warehouse["by_state"]
        partial_aggs.catch_up(self._silver, state.by_state)
        origin = (
            f"{partial_aggs.lineage.generation} up to batch {partial_aggs.last_batch}"
        )
        if Lineage.of(table).origin != origin:
            table.overwrite(
                combine_group_counts([partial_aggs.read()], ["state", "status"]),
                properties={"origin": origin},
            )


def _get_physical_tables(tables: Collection[str]) -> list[str]:
    return [
        physical_name
        for name in TABLES
        if name in tables
        for physical_name in _PHYSICAL_TABLES[name]
    ]


def _count_bronze_rule_results(feed: DataFrame) -> DataFrame:
    return rule_counts(feed, state.BRONZE_RULES, by=_LOAD_KEYS)


def _count_silver_rule_results(first_rows: DataFrame) -> DataFrame:
    return rule_counts(first_rows, state.SILVER_RULES, by=_LOAD_KEYS)
