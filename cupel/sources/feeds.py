"""Source schemas, plus the validation and ingestion metadata columns applied to every source."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    struct,
    timestamp_add,
    to_date,
    to_json,
    unix_micros,
    xxhash64,
)

from cupel.functions.frames import broadcast_if_small
from cupel.session import materialize

# Account schemas for the country and state layouts.
COUNTRY_ACCOUNT_SCHEMA = {
    "customer_id": "string",
    "customer_name": "string",
    "email": "string",
    "country": "string",
    "city": "string",
    "address": "string",
    "sales_amount": "double",
    "quantity": "int",
}
STATE_ACCOUNT_SCHEMA = {
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "status": "string",
    "registration_date": "date",
}

# record_id breaks ties, received_at orders changes, and delivered_on is the date of the row's nightly load.
ARRIVAL_SCHEMA = {
    "record_id": "bigint",
    "received_at": "timestamp_ntz",
    "delivered_on": "date",
}

COUNTRY_FEED_SCHEMA = {
    **COUNTRY_ACCOUNT_SCHEMA,
    **ARRIVAL_SCHEMA,
    "export_file": "string",
}
STATE_FEED_SCHEMA = {**STATE_ACCOUNT_SCHEMA, **ARRIVAL_SCHEMA}

# By default a file stream skips files that are moved in with a modification time over a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_FILE_METADATA_COLUMN = "_read_from"
# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


class SchemaMismatchError(ValueError):
    """Raised when a required source column is missing or has the wrong type."""


class UnorderedSourceError(ValueError):
    """Raised when a source has conflicting rows for an account and no way to order them."""


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder of source tables."""
    return spark.read.parquet(get_source_path(folder, name))


def get_source_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def open_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table or, if `source` contains a slash, the Parquet files at that path with schema merging."""
    return (
        spark.read.parquet(source, mergeSchema=True)
        if "/" in source
        else spark.table(source)
    )


def open_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream the rows appended to a catalog table or a folder of Parquet files."""
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if "/" not in source:
        return reader.table(source)
    return reader.schema(open_source(spark, source).schema).parquet(source)


def require_columns(df: DataFrame, required_types: Mapping[str, str]) -> DataFrame:
    """Return `df`, or raise an error listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in required_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df


def with_arrival_columns(
    df: DataFrame, schema: Mapping[str, str], now: Column | None = None
) -> DataFrame:
    """Add any arrival columns in `schema` that are missing from `df`.

    `received_at` defaults to `now` if given, otherwise to the file's modification time. Record IDs are ordered by
    file modification time, then path, then position in the file. Rows that don't come from files have no order, so
    `UnorderedSourceError` is raised if they conflict.

    Streaming rows cannot be numbered, so their record IDs are content hashes. When order matters, apply
    `with_file_metadata` to the stream and call this function on each micro-batch.
    """
    missing_columns = [
        name
        for name in (*ARRIVAL_SCHEMA, "export_file")
        if name in schema and name not in df.columns
    ]
    if not missing_columns:
        return df
    row_hash = xxhash64(to_json(struct("*")))
    df = with_file_metadata(df, schema)
    load_ts = to_utc_ntz(current_timestamp()) if now is None else now
    defaults = {
        "record_id": row_hash,
        "received_at": load_ts,
        "delivered_on": to_date(load_ts),
        "export_file": lit(""),
    }
    if _FILE_METADATA_COLUMN in df.columns:
        defaults["export_file"] = col(_FILE_METADATA_COLUMN)["file_path"]
        if now is None:
            defaults["received_at"] = to_utc_ntz(
                col(_FILE_METADATA_COLUMN)["file_modification_time"]
            )
    if "record_id" in missing_columns and not df.isStreaming:
        if _FILE_METADATA_COLUMN in df.columns:
            df, defaults["record_id"] = _with_record_id(df), col("record_id")
        else:
            _require_no_conflicting_rows(df, row_hash)
    return df.withColumns({name: defaults[name] for name in missing_columns}).drop(
        _FILE_METADATA_COLUMN
    )


def with_file_metadata(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Attach any available file metadata for `with_arrival_columns` if `df` is missing columns from `schema`."""
    if _FILE_METADATA_COLUMN in df.columns or set(schema) <= set(df.columns):
        return df
    try:
        return df.withColumn(_FILE_METADATA_COLUMN, df.metadataColumn("_metadata"))
    except AnalysisException:
        return df


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to `timestamp_ntz` in UTC, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def _with_record_id(df: DataFrame) -> DataFrame:
    """Add a `record_id` that combines the source file's rank with the row's index in that file.

    Parquet exposes the row index. For other formats, rank file blocks instead, as one task reads each block in order.
    """
    sort_keys, row_index = ["file_modification_time", "file_path"], col(
        _FILE_METADATA_COLUMN
    )["row_index"]
    if "row_index" not in df.schema[_FILE_METADATA_COLUMN].dataType.names:
        sort_keys, row_index = [
            *sort_keys,
            "file_block_start",
        ], monotonically_increasing_id() % (1 << _ROW_BITS)
    block_key = struct(
        *(col(_FILE_METADATA_COLUMN)[name].alias(name) for name in sort_keys)
    )
    # The unpartitioned window sees one row per file or block, no more than Spark lists to plan the scan.
    blocks_df = df.select(block_key.alias("block")).distinct()
    rank = row_number().over(Window.orderBy("block")).cast("long")
    ranks_df = materialize(
        blocks_df.select(xxhash64("block").alias("_block"), rank.alias("_rank")),
        "files",
    )
    indexed_df = df.withColumns({"_block": xxhash64(block_key), "record_id": row_index})
    joined_df = indexed_df.join(broadcast_if_small(ranks_df), "_block", "left")
    return joined_df.withColumn(
        "record_id", shiftleft("_rank", _ROW_BITS) + col("record_id")
    ).drop("_block", "_rank")


def _require_no_conflicting_rows(df: DataFrame, row_hash: Column) -> None:
    key_columns = [
        name for name in ("customer_id", "received_at") if name in df.columns
    ]
    grouped = (
        df.filter("customer_id IS NOT NULL")
        .select(*key_columns, row_hash.alias("content"))
        .groupBy(*key_columns)
    )
    if (
        conflict := grouped.agg((F.min("content") < F.max("content")).alias("differ"))
        .filter("differ")
        .first()
    ):
        raise UnorderedSourceError(
            f"account {conflict.customer_id} has differing rows; give the source a record_id column"
        )
