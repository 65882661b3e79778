"""Load and reload the country pipeline's bronze table."""

from datetime import date

from pyspark.sql import DataFrame

from cupel.operators.layout import cluster_by_columns, split_files_by_column
from cupel.operators.quality import QualityAudit
from cupel.plans import country
from cupel.sources.feeds import COUNTRY_FEED_SCHEMA, require_columns
from cupel.sources.tables import Table

PARTITION = "load_date"
CLUSTER_COLUMNS = ("customer_id", "country")

# Sort order for output files. Including the record ID spreads a skewed account across multiple files.
_FILE_ORDER = (PARTITION, *CLUSTER_COLUMNS, "record_id")
# Per-export files are compacted later, so favor parallelism by splitting large exports across tasks.
_ROWS_PER_LANDED_FILE = 200_000


def load(
    table: Table, feed_df: DataFrame, files_per_export: bool = False
) -> QualityAudit:
    """Overwrite bronze with the full feed, partitioned by load date, and return its quality audit.

    Each partition is clustered by account. With `files_per_export`, output files are split by export file instead.
    """
    df = country.with_audit_columns(require_columns(feed_df, COUNTRY_FEED_SCHEMA))
    audit = QualityAudit(country.BRONZE_RULES)
    if files_per_export:
        output_df = audit.watch(
            split_files_by_column(
                df, [PARTITION], "source_file_name", _ROWS_PER_LANDED_FILE
            )
        )
    else:
        output_df = cluster_by_columns(df, _FILE_ORDER, audit.watch)
    table.overwrite(output_df, [PARTITION], check=audit.verify)
    return audit


def reload(table: Table, feed_df: DataFrame, start_date: date, end_date: date) -> None:
    """Overwrite the partitions from `start_date` to `end_date`, inclusive, with the matching feed rows.

    The reload is idempotent and leaves other partitions untouched. A date in the range
    with no rows in the feed ends up empty.
    """
    bronze_df = country.bronze(require_columns(feed_df, COUNTRY_FEED_SCHEMA))
    reload_df = bronze_df.filter(
        f"{PARTITION} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    target_partitions = [
        spec
        for spec in table.partitions()
        if str(start_date) <= str(spec[PARTITION]) <= str(end_date)
    ]
    table.replace_partitions(
        cluster_by_columns(reload_df, _FILE_ORDER), outdated=target_partitions
    )
