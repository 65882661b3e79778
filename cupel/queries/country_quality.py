"""Data quality reports, quality gates and profiles for `country_feed`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cupel.functions.checks import COUNTRIES, EMAIL_PATTERN, is_email
from cupel.functions.frames import materialize_report, union_all
from cupel.jobs import country_build, country_model, country_silver
from cupel.operators import profile
from cupel.operators.quality import RuleViolation
from cupel.plans import country
from cupel.queries.country_tables import COUNTRY_LAYERS_SQL, read_feed, silver
from cupel.sources.feeds import COUNTRY_ACCOUNT_SCHEMA
from cupel.sources.warehouse import Warehouse

SALES_PERCENTILES = (25, 50, 75, 95, 99)
MODEL_TEST_START_DATE = date(2025, 5, 1)


def rule_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return passed and failed row counts for each of the six rules, as written to the quality log."""
    warehouse = Warehouse.scratch(spark, "rule_metrics")
    return country_build.log_rule_metrics(warehouse, read_feed(spark, sf_dir)).drop(
        "logged_at"
    )


RULE_METRICS_SQL = f"""{COUNTRY_LAYERS_SQL}, verdicts (layer, rule_name, rule_action, judged, passed) AS (
    SELECT 'bronze', 'valid_customer_id', 'drop', count(*), count(customer_id) FROM country_feed
    UNION ALL SELECT 'bronze', 'valid_country', 'drop', count(*), count(country) FROM country_feed
    UNION ALL SELECT 'silver', 'valid_email_format', 'fail', count(*), count(*) FILTER (email_valid) FROM latest
    UNION ALL SELECT 'silver', 'valid_country_code', 'drop', count(*), count(*) FILTER (country_valid) FROM latest
    UNION ALL SELECT 'silver', 'has_customer_name', 'warn', count(*), count(customer_name) FROM latest
    UNION ALL SELECT 'silver', 'positive_sales', 'warn', count(*), count(*) FILTER (sales_amount >= 0) FROM latest
)
SELECT layer, rule_name, rule_action, passed, judged - passed AS failed FROM verdicts
"""


def validity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per nightly load by email and country validity (valid, invalid or null) to detect bad loads."""
    flagged_df = country.with_validity_flags(read_feed(spark, sf_dir))
    return flagged_df.groupBy("delivered_on", "email_valid", "country_valid").agg(
        count("*").alias("row_count")
    )


VALIDITY_SQL = f"""
SELECT delivered_on, regexp_full_match(trim(email, ' '), '{EMAIL_PATTERN}') AS email_valid,
    upper(trim(country, ' ')) IN {COUNTRIES} AS country_valid, count(*) AS row_count
FROM country_feed GROUP BY ALL
"""


def fail_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh silver twice in strict mode: from the rows with a valid email, then from all rows.

    Reports whether each attempt was published or aborted, and the table's row count and total sales afterwards.
    """
    table = Warehouse.scratch(spark, "fail_gate")["silver"]
    bronze_df = country.bronze(read_feed(spark, sf_dir))

    def attempt_refresh(attempt_number: int, df: DataFrame) -> DataFrame:
        try:
            country_silver.refresh(table, df, strict=True)
            outcome, violations = "published", 0
        except RuleViolation as error:
            outcome, violations = "aborted", sum(error.violations.values())
        report = table.read().select(
            lit(attempt_number).alias("attempt"),
            lit(outcome).alias("outcome"),
            lit(violations).cast("bigint").alias("violations"),
            count("*").alias("stored_rows"),
            F.sum("sales_amount").alias("stored_sales"),
        )
        return materialize_report(report)

    return union_all(
        [
            attempt_refresh(1, bronze_df.filter(is_email("trim(email)"))),
            attempt_refresh(2, bronze_df),
        ]
    )


FAIL_GATE_SQL = f"""{COUNTRY_LAYERS_SQL}, attempts (attempt, violations) AS (
    SELECT 1, 0 UNION ALL SELECT 2, count(*) FROM latest WHERE email_valid IS NOT TRUE
)
SELECT attempt, if(violations > 0, 'aborted', 'published') AS outcome, violations,
    (SELECT count(*) FROM silver) AS stored_rows, (SELECT sum(sales_amount) FROM silver) AS stored_sales
FROM attempts
"""


def file_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish or reject each export file as a whole, and report the outcome and stored row count per file."""
    return country_silver.publish_by_file(
        Warehouse.scratch(spark, "file_gate"), read_feed(spark, sf_dir)
    )


FILE_GATE_SQL = f"""{COUNTRY_LAYERS_SQL}
SELECT export_file, count(record_id) AS bronze_rows,
    count(record_id) FILTER (email_valid IS NOT TRUE) AS violations,
    min(record_id) FILTER (email_valid IS NOT TRUE) AS first_bad_record,
    if(violations > 0, 'aborted', 'published') AS outcome,
    if(violations > 0, 0, count(*) FILTER (country_valid)) AS stored_rows
FROM (SELECT DISTINCT export_file FROM country_feed) LEFT JOIN flagged ON export_file = source_file_name
GROUP BY export_file
"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls and blanks in each account column and the load date, before any rules are applied."""
    return profile.null_profile(
        country.with_audit_columns(read_feed(spark, sf_dir)),
        [*COUNTRY_ACCOUNT_SCHEMA, "load_date"],
    )


NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count, null_count = 0 AS complete
    FROM (SELECT *, delivered_on AS load_date FROM country_feed)
    """ for name in (*COUNTRY_ACCOUNT_SCHEMA, "load_date"))


def column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return non-null and approximate distinct counts per account column, for choosing keys and clustering columns."""
    return profile.cardinality_profile(
        read_feed(spark, sf_dir), list(COUNTRY_ACCOUNT_SCHEMA)
    )


def sales_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of silver sales per country, since outliers skew the average."""
    quantiles = profile.quantile_profile(
        silver(spark, sf_dir), ["country"], "sales_amount", SALES_PERCENTILES
    )
    return quantiles.withColumnsRenamed(
        {"value_count": "amounts", "quantile": "sales_quantile"}
    )


def missing_country_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the country for records that lack one, and for the holdout set from May onward."""
    model_table = Warehouse.scratch(spark, "country_model")["country_model"]
    return country_model.predict_countries(
        model_table, read_feed(spark, sf_dir), MODEL_TEST_START_DATE
    )
