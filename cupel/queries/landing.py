"""Queries for ingesting the CSV files whose contents are stored in `customer_files`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, to_json, when

from cupel.functions.checks import COUNTRIES, EMAIL_PATTERN
from cupel.functions.sql_text import quoted
from cupel.operators.evolution import RESCUED
from cupel.plans import country, landing
from cupel.queries import country_tables
from cupel.session import make_work_path
from cupel.sources.csv_files import read_csv, write_csv
from cupel.sources.feeds import COUNTRY_ACCOUNT_SCHEMA, read_source
from cupel.sources.warehouse import Warehouse
from cupel.streaming.batches import BATCH_COLUMNS
from cupel.streaming.csv_ingest import ingest_csv
from cupel.streaming.replay import replay_evenly

LANDING_LAYERS_SQL = r"""
WITH files AS (
    SELECT file_name AS source_file_name, arrived_at AS ingestion_timestamp, arrived_at::DATE AS load_date,
        regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines,
        list_transform(lines, lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
        )) AS split_lines,
        list_transform(split_lines[1], lambda name: lower(name)) AS header
    FROM customer_files
), unnested AS (
    SELECT * EXCLUDE (lines, split_lines), unnest(lines[2:]) AS record_text, unnest(split_lines[2:]) AS fields,
        unnest(range(1, len(lines)))::INTEGER AS record_no
    FROM files
), records AS (
    SELECT *, map(header, list_resize(fields, len(header))) AS by_name, CASE
        WHEN len(fields) < len(header) THEN 'too few fields'
        WHEN len(fields) > len(header) THEN 'too many fields'
        WHEN NOT regexp_full_match(by_name['sales_amount'], '-?[0-9]+([.][0-9]+)?') THEN 'invalid sales_amount'
        WHEN NOT regexp_full_match(by_name['quantity'], '-?[0-9]+') THEN 'invalid quantity'
        WHEN by_name['quantity'] IS NOT NULL AND try_cast(by_name['quantity'] AS INTEGER) IS NULL
            THEN 'invalid quantity'
    END AS defect
    FROM unnested
), bronze AS (
    SELECT by_name['customer_id'] AS customer_id, by_name['customer_name'] AS customer_name,
        by_name['email'] AS email, by_name['country'] AS country, by_name['city'] AS city,
        by_name['address'] AS address, try_cast(by_name['sales_amount'] AS DOUBLE) AS sales_amount,
        try_cast(by_name['quantity'] AS INTEGER) AS quantity,
        ingestion_timestamp, source_file_name, record_no, load_date, by_name
    FROM records WHERE defect IS NULL AND customer_id IS NOT NULL AND country IS NOT NULL
)
"""


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landing.records(read_source(spark, sf_dir, landing.SOURCE))


def _ingest_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "csv_ingest")
    for files in replay_evenly(
        read_source(spark, sf_dir, landing.SOURCE), "arrived_at"
    ):
        ingest_csv(warehouse, files)
    return warehouse["bronze"].read().drop(*BATCH_COLUMNS)


def streamed_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze table after three incremental loads, with rescued data serialized as JSON."""
    return _ingest_bronze(spark, sf_dir).withColumn(RESCUED, to_json(RESCUED))


FIXED_BRONZE_COLUMNS_SQL = (
    f"{LANDING_LAYERS_SQL} SELECT * EXCLUDE (by_name) FROM bronze"
)


def schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Describe each data column of the evolved bronze schema: position, type, first populated date, non-null count."""
    bronze_df = _ingest_bronze(spark, sf_dir)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("place"),
            lit(data_type).alias("data_type"),
            F.min(when(col(quoted(name)).isNotNull(), col("load_date"))).alias(
                "first_filled_on"
            ),
            count(quoted(name)).alias("filled_rows"),
        )
        for position, (name, data_type) in enumerate(
            landing.data_columns(bronze_df).items(), 1
        )
    ]
    return bronze_df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def malformed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records with the wrong field count or an invalid number, including their raw text."""
    return landing.malformed(_read_records(spark, sf_dir))


MALFORMED_RECORDS_SQL = f"""{LANDING_LAYERS_SQL}
SELECT ingestion_timestamp, source_file_name, record_no, load_date, defect, record_text
FROM records WHERE defect IS NOT NULL
"""


def file_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's malformed, dropped and loaded record counts, and its missing or extra header columns."""
    return landing.file_log(_read_records(spark, sf_dir))


FILE_LOG_SQL = f"""{LANDING_LAYERS_SQL}
SELECT source_file_name, ingestion_timestamp, greatest(len(lines) - 1, 0) AS records,
    (SELECT count(defect) FROM records WHERE records.source_file_name = files.source_file_name) AS malformed,
    (SELECT count(*) FROM bronze WHERE bronze.source_file_name = files.source_file_name) AS bronze_rows,
    (SELECT count(*) FROM records WHERE records.source_file_name = files.source_file_name
        AND defect IS NULL AND (by_name['customer_id'] IS NULL OR by_name['country'] IS NULL)) AS dropped,
    concat_ws(',', array_to_string(
        [name FOR name IN {list(COUNTRY_ACCOUNT_SCHEMA)} IF list_contains(header, name) IS NOT TRUE], ','
    )) AS missing_columns,
    concat_ws(',', array_to_string([name FOR name IN header IF name NOT IN {tuple(COUNTRY_ACCOUNT_SCHEMA)}], ','))
        AS extra_columns
FROM files
"""


def country_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate accounts and sales by country, from the CSV files through bronze and silver in a single plan."""
    silver_df = country.build_silver(
        landing.bronze(_read_records(spark, sf_dir)), sequence=landing.SEQUENCE
    )
    return country.country_sales(silver_df)


COUNTRY_SALES_SQL = f"""{LANDING_LAYERS_SQL}, latest AS (
    SELECT DISTINCT ON (customer_id) customer_id, upper(trim(country, ' ')) AS country, sales_amount
    FROM bronze WHERE regexp_full_match(trim(email, ' '), '{EMAIL_PATTERN}')
    ORDER BY ingestion_timestamp DESC, source_file_name DESC, record_no DESC
), silver AS (
    SELECT * FROM latest WHERE country IN {COUNTRIES}
) {country_tables.SILVER_SALES_SQL}
"""


def silver_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the accounts of the country feed's silver table as CSV files and read them back.

    The round trip preserves all values, except that CSV cannot distinguish an empty string from null.
    """
    accounts_df = country_tables.silver(spark, sf_dir).select(*COUNTRY_ACCOUNT_SCHEMA)
    export_path = make_work_path(spark, "export")
    write_csv(accounts_df, export_path)
    return read_csv(spark, export_path, accounts_df.schema, lineSep="\n")


SILVER_EXPORT_SQL = f"""{country_tables.COUNTRY_LAYERS_SQL}
SELECT nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name, email, country,
    nullif(city, '') AS city, nullif(address, '') AS address, sales_amount, quantity
FROM silver
"""
