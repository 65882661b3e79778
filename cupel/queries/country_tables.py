"""The tables of the country layout, computed from `country_feed`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from cupel.functions.checks import COUNTRIES, EMAIL_PATTERN
from cupel.jobs import country_build, country_silver
from cupel.jobs.change_capture import CAPTURE_NO, capture_changes
from cupel.operators.history import START, as_of
from cupel.operators.profile import row_counts
from cupel.plans import country, state
from cupel.sources.feeds import read_source
from cupel.sources.warehouse import Warehouse

QUARTER_END = "2025-04-01 00:00:00"
SECOND_REFRESH_START_DATE = date(2025, 5, 1)

COUNTRY_LAYERS_SQL = f"""
WITH bronze AS (
    SELECT * RENAME (received_at AS ingestion_timestamp, export_file AS source_file_name, delivered_on AS load_date)
    FROM country_feed WHERE customer_id IS NOT NULL AND country IS NOT NULL
), flagged AS (
    SELECT * REPLACE (trim(email, ' ') AS email, upper(trim(country, ' ')) AS country),
        regexp_full_match(trim(email, ' '), '{EMAIL_PATTERN}') AS email_valid,
        upper(trim(country, ' ')) IN {COUNTRIES} AS country_valid
    FROM bronze
), cleansed AS (
    SELECT * REPLACE (trim(customer_name, ' ') AS customer_name) FROM flagged
), accepted AS (
    SELECT * FROM cleansed WHERE email_valid AND country_valid
), latest AS (
    SELECT DISTINCT ON (customer_id) * FROM cleansed ORDER BY ingestion_timestamp DESC, record_id DESC
), silver AS (
    SELECT * FROM (
        SELECT DISTINCT ON (customer_id) * FROM cleansed WHERE email_valid
        ORDER BY ingestion_timestamp DESC, record_id DESC
    ) WHERE country_valid
)
"""


def read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_source(spark, sf_dir, country.SOURCE)


def rename_account_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"customer_id": "account_id", "customer_name": "account_name"}
    )


def bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows with a non-null customer ID and country, including their audit columns."""
    return country.bronze(read_feed(spark, sf_dir))


BRONZE_SQL = f"{COUNTRY_LAYERS_SQL} SELECT * FROM bronze"


def silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's latest row with a valid email, cleansed, if its country is supported."""
    return country.build_silver(bronze(spark, sf_dir))


SILVER_SQL = f"{COUNTRY_LAYERS_SQL} SELECT * FROM silver"


def rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bronze rows with an invalid email or country, along with the rejection reason."""
    return country.get_rejected_rows(bronze(spark, sf_dir))


REJECTS_SQL = f"""{COUNTRY_LAYERS_SQL}
SELECT *, if(NOT email_valid, 'Invalid email', 'Invalid country') AS rejection_reason
FROM flagged WHERE NOT email_valid OR NOT country_valid
"""


def dim_type1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 1 dimension: the latest valid name, email, country and city of each account."""
    return country.dim_type1(bronze(spark, sf_dir))


DIM_TYPE1_SQL = f"""{COUNTRY_LAYERS_SQL}
SELECT DISTINCT ON (customer_id)
    customer_id, customer_name, email, country, city, ingestion_timestamp AS last_updated_at
FROM accepted ORDER BY ingestion_timestamp DESC, record_id DESC
"""


def dim_type2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 dimension: one version per change to an account's name, email, country or city."""
    return country.dim_type2(bronze(spark, sf_dir))


DIM_TYPE2_SQL = f"""{COUNTRY_LAYERS_SQL}, counted AS (
    SELECT DISTINCT ON (customer_id, ingestion_timestamp) *, [customer_name, email, country, city] AS tracked
    FROM accepted ORDER BY record_id DESC
), marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER account AS opens,
        tracked IS DISTINCT FROM lead(tracked) OVER account AS closes,
        lead(ingestion_timestamp) OVER account AS effective_end_date
    FROM counted WINDOW account AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)
)
SELECT * EXCLUDE (tracked, opens, closes), effective_end_date IS NULL AS is_current,
    max(ingestion_timestamp) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp)
        AS effective_start_date
FROM marked QUALIFY closes
"""


def dim_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 dimension as of the end of the first quarter."""
    return as_of(dim_type2(spark, sf_dir), lit(QUARTER_END).cast("timestamp_ntz"))


DIM_AS_OF_SQL = f"""
SELECT DISTINCT ON (customer_id) * FROM ({DIM_TYPE2_SQL})
WHERE effective_start_date <= TIMESTAMP '{QUARTER_END}' ORDER BY effective_start_date DESC
"""


def dim_time_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the SCD Type 2 dimension and point-in-time join each `state_feed` record to it as of `received_at`."""
    dim_table = Warehouse.scratch(spark, "time_join")["dim_type2"]
    country_build.write_scd2_dimension(dim_table, dim_type2(spark, sf_dir))
    records = (
        read_source(spark, sf_dir, state.SOURCE)
        .select("record_id", *state.KEYS, "received_at")
        .distinct()
    )
    joined_df = country.build_scd2_spec().look_up(
        dim_table.read(), records, "received_at", [START, *country.TRACKED_COLUMNS]
    )
    return rename_account_columns(joined_df)


DIM_TIME_JOIN_SQL = f"""
SELECT records.record_id, records.customer_id AS account_id, received_at, effective_start_date,
    customer_name AS account_name, email, country, city
FROM (SELECT DISTINCT record_id, customer_id, received_at FROM state_feed) AS records
ASOF LEFT JOIN ({DIM_TYPE2_SQL}) AS versions
    ON records.customer_id = versions.customer_id AND received_at >= effective_start_date
"""


def sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate account counts and sales per country, from the feed to gold in a single query plan."""
    return country.country_sales(silver(spark, sf_dir))


SILVER_SALES_SQL = """
SELECT country, count(customer_id) AS total_customers, sum(sales_amount) AS total_sales,
    avg(sales_amount) AS average_sales, min(sales_amount) AS minimum_sales, max(sales_amount) AS maximum_sales
FROM silver GROUP BY country
"""
SALES_SQL = COUNTRY_LAYERS_SQL + SILVER_SALES_SQL


def sales_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write silver, the country sales and their materialized view, and return the view by descending total sales."""
    warehouse = Warehouse.scratch(spark, "sales_view")
    country_silver.refresh(warehouse["silver"], bronze(spark, sf_dir))
    country_build.write_sales(warehouse)
    return warehouse["sales_view"].read().orderBy(desc("total_sales"))


SALES_VIEW_SQL = f"{SALES_SQL} ORDER BY total_sales DESC NULLS LAST"


def silver_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver table's change feed between its end-of-April refresh and its final refresh."""
    warehouse = Warehouse.scratch(spark, "silver_changes")
    bronze_df = bronze(spark, sf_dir)
    country_silver.refresh(
        warehouse["silver"],
        bronze_df.filter(col("load_date") < SECOND_REFRESH_START_DATE),
    )
    capture_changes(warehouse, "silver", country.KEYS)
    country_silver.refresh(warehouse["silver"], bronze_df)
    return capture_changes(warehouse, "silver", country.KEYS).drop(CAPTURE_NO)


SILVER_CHANGES_SQL = f"""{COUNTRY_LAYERS_SQL}, earlier AS (
    SELECT * FROM (
        SELECT DISTINCT ON (customer_id) * FROM cleansed WHERE email_valid AND load_date < DATE '{SECOND_REFRESH_START_DATE}'
        ORDER BY ingestion_timestamp DESC, record_id DESC
    ) WHERE country_valid
)
SELECT *, if(customer_id IN (SELECT customer_id FROM earlier), 'update_postimage', 'insert') AS change_type
FROM (FROM silver EXCEPT FROM earlier)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM silver), 'update_preimage', 'delete')
FROM (FROM earlier EXCEPT FROM silver)
"""


def full_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full build and return the row counts of its seven output tables."""
    warehouse = Warehouse.scratch(spark, "country_build")
    country_build.build(warehouse, read_feed(spark, sf_dir))
    return row_counts({name: warehouse[name].read() for name in country_build.TABLES})


BUILT_ROW_COUNTS_SQL = f"""{COUNTRY_LAYERS_SQL}
SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'rejects', count(*) FROM ({REJECTS_SQL})
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'dim_type1', count(DISTINCT customer_id) FROM accepted
UNION ALL SELECT 'dim_type2', count(*) FROM ({DIM_TYPE2_SQL})
UNION ALL SELECT unnest(['country_sales', 'sales_view']), count(DISTINCT country) FROM silver
"""
