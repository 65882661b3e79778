"""The tables of the state layout, computed from `state_feed`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, size

from cupel.functions.checks import EMAIL_PATTERN, STATUSES
from cupel.operators import profile
from cupel.operators.quality import FAILED_RULES, with_failed_rules
from cupel.plans import state
from cupel.sources.feeds import STATE_ACCOUNT_SCHEMA, read_source

# Audit timestamps use this fixed value instead of the current time so that results are reproducible.
RUN_TIME = "2025-07-01 02:00:00"

_ACCOUNT_COLUMNS_SQL = ", ".join(STATE_ACCOUNT_SCHEMA)

STATE_LAYERS_SQL = f"""
WITH bronze AS (
    SELECT *, TIMESTAMP '{RUN_TIME}' AS ingestion_timestamp, 'state_feed' AS source_file
    FROM state_feed WHERE customer_id IS NOT NULL AND regexp_full_match(email, '{EMAIL_PATTERN}')
), cleansed AS (
    SELECT * EXCLUDE (source_file)
        REPLACE (trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, upper(email) AS email)
    FROM bronze
), accepted AS (
    SELECT * FROM cleansed WHERE length(phone) >= 10 AND status IN {STATUSES}
), first_rows AS (
    SELECT DISTINCT ON (customer_id) *, ingestion_timestamp AS processed_timestamp
    FROM cleansed ORDER BY delivered_on, record_id
), silver AS (
    SELECT * FROM first_rows WHERE length(phone) >= 10 AND status IN {STATUSES}
), quarantine AS (
    SELECT *, ingestion_timestamp AS quarantine_timestamp
    FROM bronze WHERE phone IS NULL OR status IS NULL OR status NOT IN {STATUSES}
)
"""


def read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_source(spark, sf_dir, state.SOURCE)


def run_time() -> Column:
    return lit(RUN_TIME).cast("timestamp_ntz")


def bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows that have a customer ID and a well-formed email, with audit columns added."""
    return state.bronze(read_feed(spark, sf_dir), now=run_time())


BRONZE_SQL = f"{STATE_LAYERS_SQL} SELECT * FROM bronze"


def silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleansed first record for each account, provided its phone and status are valid."""
    return state.build_silver(bronze(spark, sf_dir), run_time())


SILVER_SQL = f"{STATE_LAYERS_SQL} SELECT * FROM silver"


def quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bronze rows with a null phone, or a null or invalid status."""
    return state.build_quarantine(bronze(spark, sf_dir), run_time())


QUARANTINE_SQL = f"{STATE_LAYERS_SQL} SELECT * FROM quarantine"


def current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold table of current accounts."""
    return state.current(silver(spark, sf_dir), run_time())


CURRENT_SQL = f"{STATE_LAYERS_SQL} SELECT {_ACCOUNT_COLUMNS_SQL}, processed_timestamp AS last_updated FROM silver"


def history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold history table, with one open-ended version per silver account."""
    return state.history(silver(spark, sf_dir))


HISTORY_SQL = f"""{STATE_LAYERS_SQL}
SELECT {_ACCOUNT_COLUMNS_SQL}, processed_timestamp AS effective_start_date, NULL::TIMESTAMP AS effective_end_date,
    true AS is_current
FROM silver
"""


def by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return account counts grouped and sorted by state and status."""
    return state.by_state(silver(spark, sf_dir)).orderBy("state", "status")


BY_STATE_SQL = f"""{STATE_LAYERS_SQL}
SELECT state, status, count(*) AS customer_count, count(DISTINCT customer_id) AS unique_customers
FROM silver GROUP BY ALL ORDER BY state NULLS FIRST, status
"""


def dim_type1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 1 dimension, with the latest valid record for each account."""
    return state.dim_type1(bronze(spark, sf_dir))


DIM_TYPE1_SQL = f"""{STATE_LAYERS_SQL}
SELECT DISTINCT ON (customer_id) {_ACCOUNT_COLUMNS_SQL}, received_at AS last_updated
FROM accepted ORDER BY received_at DESC, record_id DESC
"""


def dim_type2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 dimension, with a new version whenever any account column changes."""
    return state.dim_type2(bronze(spark, sf_dir))


DIM_TYPE2_SQL = f"""{STATE_LAYERS_SQL}, counted AS (
    SELECT DISTINCT ON (customer_id, received_at) *, row({_ACCOUNT_COLUMNS_SQL}) AS tracked FROM accepted ORDER BY record_id DESC
), opening AS (
    SELECT * FROM counted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY received_at)
)
SELECT {_ACCOUNT_COLUMNS_SQL}, received_at AS effective_start_date,
    lead(received_at) OVER (PARTITION BY customer_id ORDER BY received_at) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM opening
"""


def failed_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annotate every source row with the bronze and silver rules it fails, so that rejected rows can be traced."""
    checked_df = with_failed_rules(
        read_feed(spark, sf_dir), [*state.BRONZE_RULES, *state.SILVER_RULES]
    )
    return checked_df.withColumns(
        {"valid": size(FAILED_RULES) == 0, FAILED_RULES: array_join(FAILED_RULES, ",")}
    )


FAILED_RULES_SQL = f"""
SELECT *, concat_ws(',',
        if(customer_id IS NOT NULL, NULL, 'valid_customer_id'),
        if(regexp_full_match(email, '{EMAIL_PATTERN}'), NULL, 'valid_email_format'),
        if(length(phone) >= 10, NULL, 'valid_phone'),
        if(status IN {STATUSES}, NULL, 'valid_status')
    ) AS failed_rules, failed_rules = '' AS valid
FROM state_feed
"""


def value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return value counts for the source's `state` and `status` columns."""
    return profile.value_profile(read_feed(spark, sf_dir), ["state", "status"])


VALUE_PROFILE_SQL = """
SELECT 'state' AS column_name, state AS column_value, count(*) AS row_count FROM state_feed GROUP BY state
UNION ALL SELECT 'status', status, count(*) FROM state_feed GROUP BY status
"""


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts for the source, bronze, silver and quarantine tables."""
    feed = read_feed(spark, sf_dir)
    bronze_df = state.bronze(feed)
    return profile.row_counts(
        {
            "source": feed,
            "bronze": bronze_df,
            "silver": state.build_silver(bronze_df),
            "quarantine": state.build_quarantine(bronze_df),
        }
    )


LAYER_COUNTS_SQL = f"""{STATE_LAYERS_SQL}
SELECT 'source' AS table_name, count(*) AS row_count FROM state_feed
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'quarantine', count(*) FROM quarantine
"""


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each nightly load's source row count against its dropped, duplicate and stored rows."""
    return state.reconcile_loads(read_feed(spark, sf_dir))


LAYER_RECONCILIATION_SQL = f"""{STATE_LAYERS_SQL}, places (delivered_on, place) AS (
    SELECT delivered_on, 'source' FROM state_feed
    UNION ALL SELECT delivered_on, 'bronze' FROM bronze
    UNION ALL SELECT delivered_on, 'first' FROM first_rows
    UNION ALL SELECT delivered_on, 'silver' FROM silver
    UNION ALL SELECT delivered_on, 'quarantine' FROM quarantine
    UNION ALL SELECT delivered_on, 'nowhere'
        FROM first_rows ANTI JOIN silver USING (record_id) ANTI JOIN quarantine USING (record_id)
)
SELECT delivered_on, count(*) FILTER (place = 'source') AS source_rows,
    count(*) FILTER (place = 'bronze') AS bronze_rows, source_rows - bronze_rows AS bronze_dropped,
    bronze_rows - count(*) FILTER (place = 'first') AS duplicates,
    count(*) FILTER (place = 'silver') AS silver_rows,
    count(*) FILTER (place = 'first') - silver_rows AS silver_dropped,
    count(*) FILTER (place = 'quarantine') AS quarantine_rows,
    count(*) FILTER (place = 'nowhere') AS dropped_unquarantined
FROM places GROUP BY delivered_on
"""
