"""Full build of the country pipeline, from the source to the sales view."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    current_timestamp,
    lit,
)

from cupel.jobs import country_bronze, country_silver
from cupel.operators.history import IS_CURRENT, START
from cupel.operators.layout import (
    cluster_by_columns,
    consolidate_output_files,
    row_group_rows,
)
from cupel.operators.quality import QualityAudit
from cupel.plans import country
from cupel.session import run_concurrently
from cupel.sources.feeds import (
    COUNTRY_ACCOUNT_SCHEMA,
    COUNTRY_FEED_SCHEMA,
    require_columns,
    with_arrival_columns,
)
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse
from cupel.streaming.batches import BATCH_COLUMNS, BatchTable
from cupel.streaming.lineage import resume_or_reset_targets

TABLES = (
    "bronze",
    "rejects",
    "silver",
    "dim_type1",
    "dim_type2",
    "country_sales",
    "sales_view",
)


def build(
    warehouse: Warehouse,
    source_df: DataFrame,
    strict: bool = False,
    clock: datetime | None = None,
) -> None:
    """Rebuild all `TABLES` from the source, and write the bronze and silver rule counts to `rule_counts`.

    A source with `received_at` is a full change log: no stored value depends on the clock, so the build is
    idempotent. A source without it is a snapshot of the accounts as of `clock` (UTC, defaults to now), which
    extends the dimensions from earlier builds; an unchanged snapshot adds no versions.

    Bronze, silver and both dimensions are clustered by account. Missing or mistyped source columns,
    or a clock earlier than the stored history, raise an error before any table is written.
    """
    require_columns(source_df, COUNTRY_ACCOUNT_SCHEMA)
    build_time = lit(str(clock or datetime.now(UTC).replace(tzinfo=None))).cast(
        "timestamp_ntz"
    )
    extend_history = (
        "received_at" not in source_df.columns and warehouse["dim_type2"].exists()
    )
    if (
        extend_history
        and not warehouse["dim_type2"]
        .read()
        .filter(col("ingestion_timestamp") > build_time)
        .isEmpty()
    ):
        raise ValueError(
            f"{warehouse['dim_type2'].sql_name} holds changes from after this build's clock"
        )
    feed_df = require_columns(
        with_arrival_columns(source_df, COUNTRY_FEED_SCHEMA, build_time),
        COUNTRY_FEED_SCHEMA,
    )
    distinct_counts = map(approx_count_distinct, ["delivered_on", *country.KEYS])
    row_count, load_count, account_count = feed_df.agg(
        count("*"), *distinct_counts
    ).first()
    bronze_warehouse = replace(
        warehouse, row_group_rows=row_group_rows(row_count, load_count)
    )
    # Some accounts never pass the quality rules, so size row groups for half the account count.
    downstream_warehouse = replace(
        warehouse, row_group_rows=row_group_rows(account_count // 2)
    )

    bronze_audit = country_bronze.load(bronze_warehouse["bronze"], feed_df)
    silver_audit = build_from_bronze(
        downstream_warehouse, strict, continued=extend_history
    )
    counts_df = country.union_layer_counts(
        bronze=bronze_audit.counts(warehouse.spark),
        silver=silver_audit.counts(warehouse.spark),
    )
    warehouse["rule_counts"].overwrite(counts_df)


def build_from_bronze(
    warehouse: Warehouse,
    strict: bool = False,
    sequence: Sequence[str] = country.SEQUENCE,
    continued: bool = False,
) -> QualityAudit:
    """Rebuild all tables downstream of bronze. If the silver refresh aborts, silver and gold are left unchanged.

    With `continued`, bronze is treated as a single snapshot that extends the existing dimension history.
    """
    bronze = warehouse["bronze"].read().drop(*BATCH_COLUMNS)
    write_rejects = partial(
        warehouse["rejects"].overwrite,
        consolidate_output_files(country.get_rejected_rows(bronze)),
    )
    write_dims = partial(_write_dimensions, warehouse, bronze, sequence, continued)
    # Invalid emails reach the fail rule only in strict mode, so only then must the dimensions wait for silver.
    parallel_tasks, downstream_tasks = (
        ([write_rejects], [write_dims]) if strict else ([write_rejects, write_dims], [])
    )

    def refresh_silver_and_downstream() -> QualityAudit:
        audit = country_silver.refresh(warehouse["silver"], bronze, strict, sequence)
        run_concurrently(
            warehouse.spark, partial(write_sales, warehouse), *downstream_tasks
        )
        return audit

    return run_concurrently(
        warehouse.spark, refresh_silver_and_downstream, *parallel_tasks
    )[0]


def write_scd2_dimension(table: Table, versions_df: DataFrame) -> None:
    """Write an SCD Type 2 dimension, clustered by account and version start time."""
    table.overwrite(cluster_by_columns(versions_df, [*country.KEYS, START]))


def write_sales(warehouse: Warehouse) -> None:
    """Recompute country sales from the silver table and refresh the materialized sales view."""
    warehouse["country_sales"].overwrite(
        country.country_sales(warehouse["silver"].read())
    )
    warehouse["sales_view"].overwrite(
        country.sales_view(warehouse["country_sales"].read())
    )


def log_rule_metrics(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Evaluate all quality rules without running a build. Append the counts to `quality_log` and return them."""
    quality_log = BatchTable(warehouse["quality_log"])
    metrics_df = country.rule_metrics(
        require_columns(feed_df, COUNTRY_FEED_SCHEMA)
    ).withColumn("logged_at", current_timestamp())
    resume_or_reset_targets([quality_log.target(metrics_df)], country.SOURCE)
    quality_log.append(metrics_df, quality_log.last_batch + 1)
    return quality_log.read_batch(quality_log.last_batch)


def _write_dimensions(
    warehouse: Warehouse, bronze: DataFrame, sequence: Sequence[str], continued: bool
) -> None:
    table = warehouse["dim_type2"]
    if continued:
        write_scd2_dimension(
            table,
            country.build_scd2_spec(sequence).extend(
                table.read(), country.get_accepted_rows(bronze)
            ),
        )
    else:
        write_scd2_dimension(table, country.dim_type2(bronze, sequence))
    # Current versions hold each account's latest row and are already clustered, so SCD Type 1 needs no shuffle.
    current_df = country.build_dim_type1(table.read().filter(IS_CURRENT))
    warehouse["dim_type1"].overwrite(current_df.sortWithinPartitions(*country.KEYS))
