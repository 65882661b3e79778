"""Maintain the country pipeline's silver table by full refresh, per-file validation or upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cupel.operators.layout import cluster_by_columns
from cupel.operators.quality import (
    QualityAudit,
    violates_fail_rule,
    build_keep_condition,
)
from cupel.operators.upsert import UpsertTable
from cupel.plans import country
from cupel.sources.feeds import COUNTRY_FEED_SCHEMA, require_columns
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse


def refresh(
    table: Table,
    bronze_df: DataFrame,
    strict: bool = False,
    sequence: Sequence[str] = country.SEQUENCE,
) -> QualityAudit:
    """Rebuild silver, clustered by account, and return its quality audit.

    If an invalid email would reach the table, raise `RuleViolation` with the rule name and
    violation count, leaving the table unchanged.
    """
    audit = QualityAudit(country.SILVER_RULES)
    silver_df = cluster_by_columns(
        country.get_silver_candidates(bronze_df, strict, sequence),
        country.KEYS,
        audit.watch,
    )
    table.overwrite(silver_df, check=audit.verify)
    return audit


def publish_by_file(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Validate each export file as a unit, rejecting the whole file if it contains an invalid email.

    Writes validation results to `file_verdicts` and rows from accepted files to `published_rows`.
    Returns each file's validation result with its published row count.
    """
    cleansed_df = country.cleanse(require_columns(feed_df, COUNTRY_FEED_SCHEMA))
    passes_bronze = build_keep_condition(country.BRONZE_RULES)
    invalid_record_id = when(
        passes_bronze & violates_fail_rule(country.SILVER_RULES), col("record_id")
    )
    file_stats_df = cleansed_df.groupBy("export_file").agg(
        count_if(passes_bronze).alias("bronze_rows"),
        count(invalid_record_id).alias("violations"),
        F.min(invalid_record_id).alias("first_bad_record"),
    )
    outcome = when(col("violations") > 0, "aborted").otherwise("published")
    warehouse["file_verdicts"].overwrite(file_stats_df.withColumn("outcome", outcome))

    # No broadcast hint, since the file count grows with the data. Spark broadcasts the stored results
    # if they are small enough and otherwise shuffles, splitting a skewed file across several tasks.
    results_df = warehouse["file_verdicts"].read()
    valid_df = cleansed_df.filter(
        passes_bronze & build_keep_condition(country.SILVER_RULES)
    )
    warehouse["published_rows"].overwrite(
        valid_df.join(results_df.filter("violations = 0"), "export_file", "left_semi")
    )

    row_counts_df = (
        warehouse["published_rows"]
        .read()
        .groupBy("export_file")
        .agg(count("*").alias("stored_rows"))
    )
    return results_df.join(row_counts_df, "export_file", "left").fillna(
        0, "stored_rows"
    )


def merge(warehouse: Warehouse, bronze_df: DataFrame) -> UpsertTable:
    """Upsert new bronze rows into `merged_silver`, which is clustered by account and country.

    The first call creates the table. After subsequent calls, run `upkeep` on the returned table.
    """
    silver_table = UpsertTable(
        warehouse,
        "merged_silver",
        country.KEYS,
        country.SEQUENCE,
        ["country"],
        "country_valid",
    )
    silver_table.merge(country.cleanse(bronze_df).filter("email_valid"))
    return silver_table
