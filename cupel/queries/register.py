"""Change feed and history of the account register, derived from the month-end snapshots in `customer_snapshots`."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans import register
from cupel.sources.feeds import COUNTRY_ACCOUNT_SCHEMA, read_source

_ACCOUNT_COLUMNS_SQL = ", ".join(COUNTRY_ACCOUNT_SCHEMA)

REGISTER_ENTRIES_SQL = f"""
WITH copies AS (
    SELECT snapshot_date, lead(snapshot_date) OVER in_time AS next_date, row_number() OVER in_time AS copy_no
    FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots) WINDOW in_time AS (ORDER BY snapshot_date)
), entries AS (
    SELECT DISTINCT ON (snapshot_date, customer_id) *
    FROM customer_snapshots JOIN copies USING (snapshot_date) WHERE customer_id IS NOT NULL ORDER BY record_id DESC
)
"""


def change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inserts, updates (as preimage and postimage rows) and deletes for each snapshot."""
    return register.build_change_feed(read_source(spark, sf_dir, register.SOURCE))


CHANGE_FEED_SQL = f"""{REGISTER_ENTRIES_SQL}, new_rows AS (
    SELECT snapshot_date, {_ACCOUNT_COLUMNS_SQL} FROM entries
), old_rows AS (
    SELECT next_date AS snapshot_date, {_ACCOUNT_COLUMNS_SQL} FROM entries WHERE next_date IS NOT NULL
)
SELECT came.*, if(old_rows.customer_id IS NULL, 'insert', 'update_postimage') AS change_type
FROM (FROM new_rows EXCEPT FROM old_rows) AS came LEFT JOIN old_rows USING (snapshot_date, customer_id)
UNION ALL
SELECT went.*, if(new_rows.customer_id IS NULL, 'delete', 'update_preimage')
FROM (FROM old_rows EXCEPT FROM new_rows) AS went LEFT JOIN new_rows USING (snapshot_date, customer_id)
"""


def history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history from the change feed. Deleted accounts have no current version."""
    return register.build_scd2_history(change_feed(spark, sf_dir))


HISTORY_SQL = f"""{REGISTER_ENTRIES_SQL}, runs AS (
    SELECT *, copy_no - row_number() OVER (PARTITION BY {_ACCOUNT_COLUMNS_SQL} ORDER BY copy_no) AS run_no FROM entries
)
SELECT {_ACCOUNT_COLUMNS_SQL}, min(snapshot_date) AS effective_start_date, bool_or(next_date IS NULL) AS is_current,
    if(is_current, NULL, max(next_date)) AS effective_end_date
FROM runs GROUP BY {_ACCOUNT_COLUMNS_SQL}, run_no
"""
