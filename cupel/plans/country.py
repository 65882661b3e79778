"""Table definitions for the country layout, which deduplicates to the latest row per account.

feed -> bronze -+-> rejects
                +-> silver -> country_sales -> sales_view
                +-> dim_type1, dim_type2
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    trim,
    upper,
    when,
)

from cupel.functions.checks import is_country, is_email
from cupel.functions.frames import union_all
from cupel.operators.dedup import latest_per_key
from cupel.operators.history import Scd2History
from cupel.operators.quality import Action, Rule, enforce, rule_counts

SOURCE = "country_feed"
KEYS = ("customer_id",)
SEQUENCE = ("ingestion_timestamp", "record_id")
# A change in any of these columns creates a new version in the SCD Type 2 dimension.
TRACKED_COLUMNS = ("customer_name", "email", "country", "city")

BRONZE_RULES = (
    Rule("valid_customer_id", "customer_id IS NOT NULL", Action.DROP),
    Rule("valid_country", "country IS NOT NULL", Action.DROP),
)
SILVER_RULES = (
    Rule("valid_email_format", "email_valid", Action.FAIL),
    Rule("valid_country_code", "country_valid", Action.DROP),
    Rule("has_customer_name", "customer_name IS NOT NULL", Action.WARN),
    Rule("positive_sales", "sales_amount >= 0", Action.WARN),
)
ACCEPTED_CONDITION = "email_valid AND country_valid"

SALES_VIEW_TEMPLATE = """
    SELECT country, total_customers, total_sales, average_sales, minimum_sales, maximum_sales
    FROM {country_sales}
"""


def with_audit_columns(feed: DataFrame) -> DataFrame:
    """Rename the feed's arrival columns to the bronze audit columns: ingestion time, source file and load date."""
    return feed.withColumnsRenamed(
        {
            "received_at": "ingestion_timestamp",
            "export_file": "source_file_name",
            "delivered_on": "load_date",
        }
    )


def bronze(feed: DataFrame) -> DataFrame:
    """Return raw rows with a non-null customer ID and country, including duplicates."""
    return enforce(with_audit_columns(feed), BRONZE_RULES)


def with_validity_flags(df: DataFrame) -> DataFrame:
    """Normalize email and country and add a validity flag for each; null values get a null flag."""
    normalized_df = df.withColumns(
        {"email": trim("email"), "country": upper(trim("country"))}
    )
    flags = {
        "email_valid": expr(is_email("email")),
        "country_valid": expr(is_country("country")),
    }
    return normalized_df.withColumns(flags)


def cleanse(df: DataFrame) -> DataFrame:
    """Normalize bronze rows and add validity flags to match the silver schema."""
    return with_validity_flags(df).withColumn("customer_name", trim("customer_name"))


def get_rejected_rows(bronze_rows: DataFrame) -> DataFrame:
    """Return rows with an invalid email or country and the first matching reason. A null email is not a reason."""
    reason = when(~col("email_valid"), "Invalid email").when(
        ~col("country_valid"), "Invalid country"
    )
    return (
        with_validity_flags(bronze_rows)
        .withColumn("rejection_reason", reason)
        .filter("rejection_reason IS NOT NULL")
    )


def get_accepted_rows(bronze_rows: DataFrame) -> DataFrame:
    """Return all valid change records. The dimensions need these because silver keeps only the latest per account."""
    return cleanse(bronze_rows).filter(ACCEPTED_CONDITION)


def get_silver_candidates(
    bronze_rows: DataFrame, strict: bool = False, sequence: Sequence[str] = SEQUENCE
) -> DataFrame:
    """Return the latest row per account, before the silver rules are applied.

    Rows without a valid email are filtered out first, so the account falls back to an older row. With
    `strict` they are included, and the refresh fails if one is an account's latest row.
    """
    eligible_df = bronze_rows if strict else bronze_rows.filter(is_email("trim(email)"))
    return cleanse(latest_per_key(eligible_df, KEYS, sequence))


def build_silver(
    bronze_rows: DataFrame, strict: bool = False, sequence: Sequence[str] = SEQUENCE
) -> DataFrame:
    """Return one cleansed row per account, dropping accounts whose latest row has an invalid country."""
    return enforce(get_silver_candidates(bronze_rows, strict, sequence), SILVER_RULES)


def dim_type1(bronze_rows: DataFrame, sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """Build the SCD Type 1 dimension from the latest valid row per account."""
    return build_dim_type1(
        latest_per_key(get_accepted_rows(bronze_rows), KEYS, sequence)
    )


def build_dim_type1(latest_rows: DataFrame) -> DataFrame:
    """Select the SCD Type 1 dimension columns. Expects one row per account."""
    return latest_rows.select(
        *KEYS, *TRACKED_COLUMNS, col("ingestion_timestamp").alias("last_updated_at")
    )


def build_scd2_spec(sequence: Sequence[str] = SEQUENCE) -> Scd2History:
    """Return the SCD Type 2 specification used to version the accepted rows."""
    return Scd2History(KEYS, sequence, TRACKED_COLUMNS)


def dim_type2(bronze_rows: DataFrame, sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """Build the SCD Type 2 dimension: every valid version of each account, with its effective period."""
    return build_scd2_spec(sequence).build(
        get_accepted_rows(bronze_rows), sampled=bronze_rows
    )


def country_sales(silver_rows: DataFrame) -> DataFrame:
    """Aggregate account counts and sales metrics per country. Also supports streaming input."""
    aggregations = {"total": F.sum, "average": avg, "minimum": F.min, "maximum": F.max}
    return silver_rows.groupBy("country").agg(
        count("customer_id").alias("total_customers"),
        *(
            agg_func("sales_amount").alias(f"{name}_sales")
            for name, agg_func in aggregations.items()
        ),
    )


def sales_view(sales: DataFrame) -> DataFrame:
    """Build the reporting view over the country sales."""
    return sales.sparkSession.sql(SALES_VIEW_TEMPLATE, country_sales=sales)


def rule_metrics(feed: DataFrame) -> DataFrame:
    """Count passed and failed rows per bronze and silver rule in strict mode, without raising on violations."""
    candidates = get_silver_candidates(bronze(feed), strict=True)
    return union_layer_counts(
        bronze=rule_counts(feed, BRONZE_RULES),
        silver=rule_counts(candidates, SILVER_RULES),
    )


def union_layer_counts(**layer_counts: DataFrame) -> DataFrame:
    """Union the rule counts, labeling each row with its layer name."""
    return union_all(
        df.select(lit(layer).alias("layer"), "*") for layer, df in layer_counts.items()
    )


def summarize_loads(
    bronze_rows: DataFrame, group_cols: Sequence[str] = ("load_date",)
) -> DataFrame:
    """Compute control totals to detect rows lost or duplicated by table maintenance."""
    return bronze_rows.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("records"),
        F.sum("sales_amount").alias("total_sales"),
    )
