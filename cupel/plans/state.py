"""Table definitions for the state layout, which deduplicates to the first row per account.

    feed -> bronze -+-> quarantine
                    +-> silver -> current, history, by_state
                    +-> dim_type1, dim_type2

Functions that add a timestamp take it as `now`, defaulting to the current timestamp of the query or batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    lit,
    trim,
    upper,
)

from cupel.functions.checks import is_email, is_status
from cupel.operators.dedup import first_per_key, latest_per_key
from cupel.operators.history import END, IS_CURRENT, START, Scd2History
from cupel.operators.profile import combine_group_counts
from cupel.operators.quality import Action, Rule, enforce, build_keep_condition
from cupel.sources.feeds import ARRIVAL_SCHEMA, STATE_ACCOUNT_SCHEMA

KEYS = ("customer_id",)
ARRIVAL_ORDER = ("delivered_on", "record_id")
CHANGE_ORDER = ("received_at", "record_id")
# Sort order for data files. Including the record ID spreads a hot key across many files.
CLUSTER_ORDER = (*KEYS, "record_id")
SOURCE = "state_feed"

BRONZE_RULES = (
    Rule("valid_customer_id", "customer_id IS NOT NULL", Action.DROP),
    Rule("valid_email_format", is_email("email"), Action.DROP),
)
SILVER_RULES = (
    Rule("valid_phone", "length(phone) >= 10", Action.DROP),
    Rule("valid_status", is_status("status"), Action.DROP),
)
# Less strict than the silver rules: a short phone number alone does not quarantine a row.
QUARANTINE_CONDITION = f"phone IS NULL OR ({is_status('status')}) IS NOT TRUE"


def _resolve_timestamp(now: Column | None) -> Column:
    return current_timestamp() if now is None else now


def bronze(
    feed: DataFrame, source: str = SOURCE, now: Column | None = None
) -> DataFrame:
    """Return raw rows with a non-null customer ID and a well-formed email, including duplicates."""
    ingested_df = feed.withColumns(
        {"ingestion_timestamp": _resolve_timestamp(now), "source_file": lit(source)}
    )
    return enforce(ingested_df, BRONZE_RULES)


def cleanse(bronze_rows: DataFrame) -> DataFrame:
    """Select the expected columns, trim names and email, and uppercase the email."""
    selected_df = bronze_rows.select(
        *STATE_ACCOUNT_SCHEMA, *ARRIVAL_SCHEMA, "ingestion_timestamp"
    )
    return selected_df.withColumns(
        {
            "first_name": trim("first_name"),
            "last_name": trim("last_name"),
            "email": upper(trim("email")),
        }
    )


def silver_candidates(bronze_rows: DataFrame, now: Column | None = None) -> DataFrame:
    """Return the first row per account, before the silver rules are applied."""
    return cleanse(first_per_key(bronze_rows, KEYS, ARRIVAL_ORDER)).withColumn(
        "processed_timestamp", _resolve_timestamp(now)
    )


def build_silver(bronze_rows: DataFrame, now: Column | None = None) -> DataFrame:
    """Return one cleansed row per account, dropping accounts whose first row violates a rule."""
    return enforce(silver_candidates(bronze_rows, now), SILVER_RULES)


def build_quarantine(bronze_rows: DataFrame, now: Column | None = None) -> DataFrame:
    """Return bronze rows that lack a phone number or a valid status, uncleansed, for manual review."""
    return bronze_rows.filter(QUARANTINE_CONDITION).withColumn(
        "quarantine_timestamp", _resolve_timestamp(now)
    )


def current(silver_rows: DataFrame, now: Column | None = None) -> DataFrame:
    """Return the silver accounts with `last_updated` in place of the metadata columns."""
    return silver_rows.select(
        *STATE_ACCOUNT_SCHEMA, _resolve_timestamp(now).alias("last_updated")
    )


def history(silver_rows: DataFrame) -> DataFrame:
    """Return silver accounts as SCD Type 2 versions. Silver is insert-only, so all are current; see `dim_type2`."""
    start = col("processed_timestamp")
    null_end = lit(None).cast(silver_rows.schema["processed_timestamp"].dataType)
    return silver_rows.select(
        *STATE_ACCOUNT_SCHEMA,
        start.alias(START),
        null_end.alias(END),
        lit(True).alias(IS_CURRENT),
    )


def by_state(silver_rows: DataFrame) -> DataFrame:
    """Count rows and distinct accounts per state and status."""
    return silver_rows.groupBy("state", "status").agg(
        count("*").alias("customer_count"),
        count_distinct(*KEYS).alias("unique_customers"),
    )


def get_accepted_rows(bronze_rows: DataFrame) -> DataFrame:
    """Return all change records that pass the silver rules."""
    return enforce(cleanse(bronze_rows), SILVER_RULES).select(
        *STATE_ACCOUNT_SCHEMA, *CHANGE_ORDER
    )


def dim_type1(bronze_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 1 dimension: like `current`, but from the latest valid row per account."""
    latest_df = latest_per_key(get_accepted_rows(bronze_rows), KEYS, CHANGE_ORDER)
    return current(latest_df, now=col("received_at"))


def dim_type2(bronze_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 dimension: like `history`, but a change in any account column creates a new version."""
    tracked_cols = [name for name in STATE_ACCOUNT_SCHEMA if name not in KEYS]
    versions = Scd2History(KEYS, CHANGE_ORDER, tracked_cols).build(
        get_accepted_rows(bronze_rows)
    )
    return versions.select(*STATE_ACCOUNT_SCHEMA, START, END, IS_CURRENT)


def reconcile_loads(feed: DataFrame) -> DataFrame:
    """Reconcile row counts across layers per nightly load, including rows in neither silver nor quarantine."""
    in_quarantine = expr(QUARANTINE_CONDITION)
    in_silver = build_keep_condition(SILVER_RULES).eqNullSafe(True)
    source_by_load = feed.withColumn(
        "in_bronze", build_keep_condition(BRONZE_RULES)
    ).groupBy("delivered_on")
    candidates_by_load = silver_candidates(bronze(feed)).groupBy("delivered_on")
    counts = [
        source_by_load.agg(
            count("*").alias("source_rows"),
            count_if("in_bronze").alias("bronze_rows"),
            count_if(col("in_bronze") & in_quarantine).alias("quarantine_rows"),
        ),
        candidates_by_load.agg(
            count_if(~in_silver).alias("silver_dropped"),
            count_if(in_silver).alias("silver_rows"),
            count_if(~in_silver & ~in_quarantine).alias("dropped_unquarantined"),
        ),
    ]
    return combine_group_counts(counts, ["delivered_on"]).selectExpr(
        "delivered_on",
        "source_rows",
        "source_rows - bronze_rows AS bronze_dropped",
        "bronze_rows",
        "bronze_rows - silver_dropped - silver_rows AS duplicates",
        "silver_dropped",
        "silver_rows",
        "quarantine_rows",
        "dropped_unquarantined",
    )
