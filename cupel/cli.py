"""Run the jobs from the command line: `python -m cupel --schema NAME COMMAND ...`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from cupel.functions.sql_text import quoted
from cupel.jobs import (
    country_bronze,
    country_build,
    country_model,
    country_silver,
    state_tasks,
)
from cupel.jobs.change_capture import capture_changes
from cupel.operators.clustering import skipping_report, write_clustered
from cupel.operators.history import START, as_of
from cupel.operators.layout import compact, list_superseded_folders
from cupel.operators.profile import cardinality_profile, null_profile
from cupel.plans import country, landing, register, state
from cupel.session import build_session
from cupel.sources.csv_files import landing_stream, write_csv
from cupel.sources.feeds import (
    COUNTRY_FEED_SCHEMA,
    STATE_FEED_SCHEMA,
    open_source,
    open_stream,
    with_arrival_columns,
)
from cupel.sources.warehouse import SESSION_CATALOG, Warehouse
from cupel.streaming import country_watch, state_refresh
from cupel.streaming.batches import STORED_WITH_BATCH, BatchTable
from cupel.streaming.country_refresh import CountryRefresh
from cupel.streaming.csv_ingest import ingest_csv

# Tables and their progress must persist across runs, so the catalog has to be backed by a metastore.
_SETTINGS = {"spark.sql.catalogImplementation": "hive"}
_FILE_LAYOUTS = {"accounts": landing.ACCOUNT_FILES, "exports": landing.FEED_EXPORTS}

_ARGUMENTS = {
    "source": {"help": "a catalog table, or a path (with a slash) of Parquet files"},
    "folder": {"help": "a folder of CSV files"},
    "table": {"help": "a table of the schema"},
    "columns": {"nargs": "+", "help": "text or number columns of the table"},
    "keys": {"nargs": "*", "help": "the columns that identify a row, if any do"},
    "statement": {"help": "Spark SQL"},
    "task": {
        "choices": list(state_tasks.TASKS),
        "help": "the task, named after the table that it writes",
    },
    "--first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first load date",
    },
    "--last": {"type": date.fromisoformat, "required": True, "help": "last load date"},
    "--test-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first load date to hold out",
    },
    "--strict": {
        "action": "store_true",
        "help": "abort if an account's latest row has an invalid e-mail",
    },
    "--csv": {
        "nargs": "?",
        "const": "accounts",
        "choices": list(_FILE_LAYOUTS),
        "help": "the source is a folder of CSV files: of accounts, or exports that also hold record_id and received_at",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the UTC time of a source without received_at; by default now",
    },
    "--at": {"type": datetime.fromisoformat, "required": True, "help": "a UTC time"},
    "--time-column": {
        "default": "received_at",
        "help": "the source's column with the time of each record",
    },
    "live_table": {
        "choices": ["bronze", "dim_type1"],
        "help": "a table that country-refresh keeps",
    },
    "--from-batch": {"type": int, "default": 0, "help": "the first batch to show"},
    "--full-refresh": {
        "action": "store_true",
        "help": "read everything again, then replace the tables",
    },
    "--tables": {
        "nargs": "+",
        "choices": state_refresh.TABLES,
        "default": state_refresh.TABLES,
        "help": "the tables to refresh; by default all",
    },
    "--sort-by": {
        "nargs": "+",
        "default": (),
        "help": "columns to sort each new file by",
    },
    "--feed": {
        "help": "a catalog table or Parquet path; by default the table state_feed of the schema"
    },
    "--run-id": {"help": "attempts with the same id skip the tasks that are finished"},
    "--attempt": {
        "type": int,
        "default": 1,
        "help": "the number to note on the tasks that this attempt finishes",
    },
}
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable:
    """Register a command handler. It receives the warehouse and `arguments`, and may return a report to display."""

    def decorator(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return decorator


def _read_country_feed(warehouse: Warehouse, source: str) -> DataFrame:
    return with_arrival_columns(
        open_source(warehouse.spark, source), COUNTRY_FEED_SCHEMA
    )


@_register_command("country-build", "source", "--strict", "--clock")
def _country_build(
    warehouse: Warehouse, source: str, strict: bool, clock: datetime | None
) -> None:
    """Rebuild all country pipeline tables. For snapshot sources, history accumulates across builds."""
    country_build.build(warehouse, open_source(warehouse.spark, source), strict, clock)


@_register_command("country-refresh", "source", "--csv", "--full-refresh")
def _country_refresh(
    warehouse: Warehouse, source: str, csv: str | None, full_refresh: bool
) -> DataFrame:
    """Incrementally load new source rows or files into the country pipeline's live tables."""
    stream_df = (landing_stream if csv else open_stream)(warehouse.spark, source)
    CountryRefresh(warehouse, source, _FILE_LAYOUTS.get(csv)).run(
        stream_df, full_refresh
    )
    return warehouse["live_sales_view"].read()


@_register_command("country-changes", "live_table", "--from-batch")
def _country_changes(
    warehouse: Warehouse, live_table: str, from_batch: int
) -> DataFrame:
    """Show the change feed that country-refresh has published for a live table."""
    refresh = CountryRefresh(warehouse)
    return (
        refresh.bronze_changes if live_table == "bronze" else refresh.dim_type1_changes
    )(from_batch)


@_register_command("country-watch", "source", "--full-refresh")
def _country_watch(warehouse: Warehouse, source: str, full_refresh: bool) -> DataFrame:
    """Append new source rows and rejects to tables that support streaming reads, and show running sales totals."""
    country_watch.refresh_all(
        warehouse, open_stream(warehouse.spark, source), source, full_refresh
    )
    return warehouse["running_sales"].read()


@_register_command("as-of", "table", "--at")
def _as_of(warehouse: Warehouse, table: str, at: datetime) -> DataFrame:
    """Show an SCD Type 2 dimension as of a given timestamp."""
    return as_of(warehouse[table].read(), lit(str(at)).cast("timestamp_ntz"))


@_register_command("time-join", "table", "source", "--time-column")
def _time_join(warehouse: Warehouse, table: str, source: str, time_column: str) -> None:
    """Write a point-in-time join of the source and a country dimension to TABLE_joined."""
    versions_df = (
        warehouse[table]
        .read()
        .withColumn("version", struct(START, *country.TRACKED_COLUMNS))
    )
    joined_df = country.build_scd2_spec().look_up(
        versions_df, open_source(warehouse.spark, source), time_column, ["version"]
    )
    warehouse[f"{table}_joined"].overwrite(joined_df)


@_register_command("country-metrics", "source")
def _country_metrics(warehouse: Warehouse, source: str) -> DataFrame:
    """Log pass and fail counts per quality rule without building the pipeline tables."""
    return country_build.log_rule_metrics(
        warehouse, _read_country_feed(warehouse, source)
    )


@_register_command("country-file-gate", "source")
def _country_file_gate(warehouse: Warehouse, source: str) -> DataFrame:
    """Publish export files with no invalid emails, and list the rejected files."""
    return country_silver.publish_by_file(
        warehouse, _read_country_feed(warehouse, source)
    ).filter("violations > 0")


@_register_command("country-reload", "source", "--first", "--last")
def _country_reload(warehouse: Warehouse, source: str, first: date, last: date) -> None:
    """Overwrite the bronze partitions for a range of load dates."""
    country_bronze.reload(
        warehouse["bronze"], _read_country_feed(warehouse, source), first, last
    )


@_register_command("country-merge", "source", "--first", "--last")
def _country_merge(warehouse: Warehouse, source: str, first: date, last: date) -> None:
    """Upsert rows from a range of load dates into merged_silver and maintain its clustering."""
    bronze_df = country.bronze(_read_country_feed(warehouse, source))
    print(
        country_silver.merge(
            warehouse, bronze_df.filter(bronze_df.load_date.between(first, last))
        ).upkeep()
    )


@_register_command("country-model", "source", "--test-from")
def _country_model(warehouse: Warehouse, source: str, test_from: date) -> DataFrame:
    """Write a predicted country for each record without one, and show the holdout accuracy."""
    scored_df = country_model.predict_countries(
        warehouse["country_model"], _read_country_feed(warehouse, source), test_from
    )
    warehouse["proposed_countries"].overwrite(scored_df)
    return (
        warehouse["proposed_countries"]
        .read()
        .selectExpr("avg(int(predicted_country = known_country)) AS accuracy")
    )


@_register_command("csv-ingest", "folder", "--full-refresh")
def _csv_ingest(warehouse: Warehouse, folder: str, full_refresh: bool) -> None:
    """Ingest new CSV files from a landing folder into bronze."""
    ingest_csv(warehouse, landing_stream(warehouse.spark, folder), folder, full_refresh)


@_register_command("csv-build", "--strict")
def _csv_build(warehouse: Warehouse, strict: bool) -> None:
    """Rebuild silver and gold from the bronze table populated by csv-ingest."""
    country_build.build_from_bronze(warehouse, strict, landing.SEQUENCE)


@_register_command("state-refresh", "source", "--tables", "--full-refresh")
def _state_refresh(
    warehouse: Warehouse, source: str, tables: Sequence[str], full_refresh: bool
) -> None:
    """Incrementally load new source rows into the state pipeline tables."""
    print(
        state_refresh.StateRefresh(warehouse, source).run(
            open_stream(warehouse.spark, source), tables, full_refresh
        )
    )


@_register_command("state-metrics")
def _state_metrics(warehouse: Warehouse) -> DataFrame:
    """Show the passed and failed rows per rule that state-refresh has logged, latest load first."""
    return (
        state_refresh.StateRefresh(warehouse)
        .rule_metrics()
        .sort("delivered_on", "rule_name", ascending=False)
    )


@_register_command("state-reconcile", "source")
def _state_reconcile(warehouse: Warehouse, source: str) -> DataFrame:
    """Write each load's row counts by outcome to the reconciliation table, and show the latest loads."""
    feed_df = with_arrival_columns(
        open_source(warehouse.spark, source), STATE_FEED_SCHEMA
    )
    warehouse["reconciliation"].overwrite(state.reconcile_loads(feed_df))
    return warehouse["reconciliation"].read().sort("delivered_on", ascending=False)


@_register_command("state-task", "task", "--feed")
def _state_task(warehouse: Warehouse, task: str, feed: str | None) -> None:
    """Run one batch task of the state pipeline."""
    state_tasks.TASKS[task](
        warehouse.spark,
        warehouse.catalog,
        warehouse.schema,
        state_tasks.Attempt(source=feed),
    )


@_register_command("state-chain", "--feed", "--run-id", "--attempt")
def _state_chain(
    warehouse: Warehouse, feed: str | None, run_id: str | None, attempt: int
) -> None:
    """Run all batch tasks of the state pipeline, or resume an incomplete run."""
    current_attempt = state_tasks.Attempt(run_id, attempt, feed)
    state_tasks.run_chain(
        warehouse.spark, warehouse.catalog, warehouse.schema, current_attempt
    )


@_register_command("register-history", "source")
def _register_history(warehouse: Warehouse, source: str) -> None:
    """Build and write a register's change feed and SCD Type 2 history from dated snapshots."""
    warehouse["register_changes"].overwrite(
        register.build_change_feed(open_source(warehouse.spark, source))
    )
    warehouse["register_history"].overwrite(
        register.build_scd2_history(warehouse["register_changes"].read())
    )


@_register_command("profile", "source")
def _profile(warehouse: Warehouse, source: str) -> DataFrame:
    """Show null, blank and approximate distinct counts for every source column."""
    df = open_source(warehouse.spark, source)
    return null_profile(df, df.columns).join(
        cardinality_profile(df, df.columns), "column_name"
    )


@_register_command("changes", "table", "keys")
def _changes(warehouse: Warehouse, table: str, keys: Sequence[str]) -> DataFrame:
    """Append a table's changes since the last capture to TABLE_changes."""
    return capture_changes(warehouse, table, keys).groupBy("change_type").count()


@_register_command("compact", "table", "--sort-by")
def _compact(warehouse: Warehouse, table: str, sort_by: Sequence[str]) -> None:
    """Compact the small files of a partitioned table, across batches if it is refreshed incrementally."""
    target_table = warehouse[table]
    if target_table.partition_columns() != [STORED_WITH_BATCH]:
        compact(target_table, sort_by=sort_by)
    elif target_table.bucket_count():
        BatchTable(target_table, once_per=state.KEYS).compact()
    else:
        BatchTable(target_table, cluster_by=sort_by).compact()


@_register_command("cluster", "table", "columns")
def _cluster(warehouse: Warehouse, table: str, columns: Sequence[str]) -> DataFrame:
    """Write a copy of a table, clustered by the given columns, to TABLE_clustered."""
    clustered_table = warehouse[f"{table}_clustered"]
    write_clustered(clustered_table, warehouse[table].read(), columns)
    return skipping_report(clustered_table)


@_register_command("superseded", "table")
def _superseded(warehouse: Warehouse, table: str) -> None:
    """List a table's superseded folders without deleting them."""
    for row in list_superseded_folders(warehouse[table]).toLocalIterator():
        print(row.folder)


@_register_command("export", "table", "folder")
def _export(warehouse: Warehouse, table: str, folder: str) -> None:
    """Write a table to a new folder of CSV files."""
    write_csv(warehouse[table].read(), folder)


@_register_command("sql", "statement")
def _sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement against the schema's tables."""
    warehouse.spark.sql(f"USE {quoted(warehouse.catalog, warehouse.schema)}")
    return warehouse.spark.sql(statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cupel", description="Build and maintain bronze, silver and gold tables."
    )
    parser.add_argument(
        "--catalog", default=SESSION_CATALOG, help="by default Spark's session catalog"
    )
    parser.add_argument(
        "--schema",
        required=True,
        help="the schema that holds the tables; use one per source",
    )
    parser.add_argument(
        "--location",
        help="the schema's folder, if the catalog doesn't know the schema yet",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=200,
        help="how many rows of a report to show; 0 shows all",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and display the first rows of its report. Defaults to `sys.argv` and a new session."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    warehouse_args = [options.pop(name) for name in ("catalog", "schema", "location")]
    warehouse = Warehouse.open(
        spark or build_session(settings=_SETTINGS), *warehouse_args
    )
    max_rows = options.pop("rows")
    report_df = options.pop("run")(warehouse, **options)
    if report_df is None:
        return
    if max_rows:
        report_df.show(max_rows, truncate=False)
    else:
        for row in report_df.toLocalIterator():
            print(*row, sep="\t")
