"""Write-audit-publish for external Parquet tables in Spark's catalog.

Spark's `overwrite` mode truncates its target before writing, so a failed job would destroy the last
good version of the table. Instead, rows are first written to a staging table in a new directory. Only then does
`ALTER TABLE` point the target table, or some of its partitions, at that directory. Files are never modified,
moved or deleted, so concurrent readers are safe. Each table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.sql_text import (
    format_schema_ddl,
    literal,
    format_column_names,
    quoted,
)
from cupel.session import (
    make_folder,
    run_concurrently,
    get_shuffle_partitions,
    make_unique_name,
)

# (column name, SQL type) pairs.
Columns = Sequence[tuple[str, str]]
# Partition spec: maps each partition column to its value as a string.
Partition = Mapping[str, str | None]
# Validation callback that runs after the staging write. It raises to abort publishing.
Check = Callable[[], None]

# Table property marking tables that bypass staging: Spark's streaming file sink appends to them in place.
STREAM_SINK = "stream_sink"

# Cap the bucket count, since every write to a bucketed table adds one file per bucket.
_MAX_BUCKETS = 4096
# Row groups are the unit of data skipping and scan splitting, so a full-size file should contain several.
_ROW_GROUP_BYTES = 16 * 2**20
MAX_ROW_GROUP_ROWS = 2**30
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """The external table `catalog.schema.name`. Each write goes to a new subdirectory of `folder`.

    Parquet row groups are limited to 16 MB or `row_group_rows` rows, whichever is reached first.
    """

    spark: SparkSession
    catalog: str
    schema: str
    name: str
    folder: str
    row_group_rows: int = MAX_ROW_GROUP_ROWS

    @property
    def sql_name(self) -> str:
        return quoted(self.catalog, self.schema, self.name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def read(self) -> DataFrame:
        return self.spark.table(self.sql_name)

    def partition_columns(self) -> list[str]:
        return self._description().get("partition_columns", [])

    def partitions(self) -> list[Partition]:
        return list(self._partitions_by_path().values())

    def bucket_count(self) -> int:
        """Return the number of buckets, or 0 if the table is not bucketed."""
        return int(self._description().get("num_buckets", 0))

    def properties(self) -> Mapping[str, str]:
        """Return the table properties, or an empty mapping if the table doesn't exist."""
        return self._description().get("table_properties", {})

    def set_properties(self, properties: Mapping[str, object]) -> None:
        if properties:
            self._alter(f"SET {_properties_clause(properties)}")

    def create(
        self,
        template_df: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Create or replace the table as an empty one with the schema of `template_df`. No Spark job runs.

        With `bucket_by`, the bucket count is fixed at the session's shuffle partition count, up to `_MAX_BUCKETS`.
        """
        layout = _layout_clause(
            partition_by,
            bucket_by,
            min(get_shuffle_partitions(self.spark), _MAX_BUCKETS),
        )
        self._drop()
        replace(self, folder=f"{self.folder}/{make_unique_name('write')}")._define(
            template_df.dtypes, layout, properties
        )

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Replace all rows and properties. If the write or `check` raises, the table is unchanged."""
        with self._staging(
            rows.dtypes, _layout_clause(partition_by), properties
        ) as staging:
            staging._insert(rows)
            if check:
                check()
            metadata = self._description()
            has_flat_layout = not partition_by and metadata.keys().isdisjoint(
                {"partition_columns", "num_buckets"}
            )
            if not metadata:
                staging._rename(self.name)
            elif has_flat_layout and self.read().dtypes == rows.dtypes:
                self._point_at(
                    staging, metadata.get("table_properties", {}), properties or {}
                )
            else:
                self._give_name_to(staging)

    def add_partition(self, rows: DataFrame, column: str, value: int) -> None:
        """Write `rows`, even if empty, to the partition `column=value`. `column` must be the only partition column.

        The write is idempotent: an existing partition is left unchanged. New columns are added to the
        table schema.
        """
        partition = {column: str(value)}
        if partition in self.partitions():
            return
        with self._staging_for_partitions(rows) as staging:
            staging._insert(rows, _partition_clause(partition))
            self._attach(staging, {f"{column}={value}": partition})

    def replace_partitions(
        self,
        rows: DataFrame,
        outdated: Iterable[Partition] = (),
        check: Check | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows`, then drop any `outdated` partitions that received no rows.

        Each individual partition is swapped atomically. New columns are added to the
        table schema.
        """
        with self._staging_for_partitions(rows) as staging:
            staging._insert(rows)
            if check:
                check()
            written = staging._partitions_by_path()
            existing = self._partitions_by_path()
            self._attach(
                staging,
                {
                    path: partition
                    for path, partition in written.items()
                    if path not in existing
                },
            )
            location_updates = [
                partial(
                    self._alter,
                    f"{_partition_clause(written[path])} SET {staging._location_clause(path)}",
                )
                for path in written.keys() & existing.keys()
            ]
            run_concurrently(self.spark, *location_updates)
        written_clauses = set(map(_partition_clause, written.values()))
        if stale_clauses := [
            clause
            for clause in map(_partition_clause, outdated)
            if clause not in written_clauses
        ]:
            self._alter(f"DROP IF EXISTS {', '.join(stale_clauses)}")

    def merge_partitions(
        self, rows: DataFrame, source_partitions: Sequence[Partition], into: Partition
    ) -> None:
        """Replace `source_partitions` with the single partition `into`, containing `rows`.

        No statement swaps several partitions atomically, so a staging table is built from the new partition and the
        locations of the retained ones, then renamed to replace this table. Readers never see duplicate or missing rows.
        """
        retained = [
            _partition_clause(partition)
            for partition in self.partitions()
            if partition not in source_partitions
        ]
        with self._staging_for_partitions(rows) as staging:
            staging._insert(rows, _partition_clause(into))
            staging.set_properties(self.properties())
            if clauses := run_concurrently(
                self.spark,
                *(partial(self._with_location, clause) for clause in retained),
            ):
                staging._alter(f"ADD {' '.join(clauses)}")
            self._give_name_to(staging)

    @contextmanager
    def successor(self) -> Iterator["Table"]:
        """Yield a staging table for the caller to create. It is renamed to replace this table if the block succeeds."""
        staging = replace(self, name=make_unique_name(f"{self.name}_next"))
        try:
            yield staging
            if self._description():
                self._give_name_to(staging)
            else:
                staging._rename(self.name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging.sql_name}")

    @contextmanager
    def _staging(
        self, columns: Columns, layout: str, properties: Mapping | None = None
    ) -> Iterator["Table"]:
        """Yield an empty staging table in a new directory. It is external, so dropping it keeps its files."""
        write_id = make_unique_name("write")
        staging = replace(
            self, name=f"{self.name}_{write_id}", folder=f"{self.folder}/{write_id}"
        )
        staging._define(columns, layout, properties)
        try:
            yield staging
            _log.info("published %s to %s", staging.folder, self.sql_name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging.sql_name}")

    def _staging_for_partitions(
        self, rows: DataFrame
    ) -> AbstractContextManager["Table"]:
        """Add any new columns in `rows` to the table and return a staging context with the same schema and layout."""
        metadata = self._description()
        if "partition_columns" not in metadata:
            raise ValueError(f"{self.sql_name} is missing or has no partitions")
        columns = self.read().dtypes
        existing_names = {name.lower() for name, _ in columns}
        if new_columns := [
            (name, data_type)
            for name, data_type in rows.dtypes
            if name.lower() not in existing_names
        ]:
            self._alter(f"ADD COLUMNS ({format_schema_ddl(new_columns)})")
        bucket_spec = metadata.get("bucket_columns", ()), metadata.get("num_buckets")
        return self._staging(
            [*columns, *new_columns],
            _layout_clause(metadata["partition_columns"], *bucket_spec),
        )

    def _define(
        self, columns: Columns, layout: str, properties: Mapping | None
    ) -> None:
        # Spark logs a stack trace each time it opens a table whose directory is missing.
        make_folder(self.spark, self.folder)
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({format_schema_ddl(columns)}) "
            f"USING parquet OPTIONS ('parquet.block.size' = {_ROW_GROUP_BYTES}, "
            f"'parquet.block.row.count.limit' = {self.row_group_rows}) "
            f"{layout} {self._location_clause()} {_properties_clause(properties or {})}"
        )

    def _drop(self) -> None:
        if self._description():
            self.spark.sql(f"DROP TABLE {self.sql_name}")

    def _insert(self, rows: DataFrame, partition_clause: str = "") -> None:
        rows.sparkSession.sql(
            f"INSERT INTO {self.sql_name} {partition_clause} BY NAME TABLE {{rows}}",
            rows=rows,
        )

    def _point_at(
        self, staging: "Table", old_properties: Mapping[str, str], properties: Mapping
    ) -> None:
        """Switch to the staging location. Properties describe the data, so unset changed ones first and set them after."""
        unchanged = {
            name
            for name, value in old_properties.items()
            if name in properties and str(properties[name]) == value
        }
        if stale := old_properties.keys() - unchanged:
            self._alter(
                f"UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(literal, stale))})"
            )
        self._alter(f"SET {staging._location_clause()}")
        self.set_properties(
            {name: value for name, value in properties.items() if name not in unchanged}
        )

    def _give_name_to(self, staging: "Table") -> None:
        """Swap in `staging` by renaming it, for schema or partition changes that `SET LOCATION` cannot apply.

        The swap is not atomic: the table name briefly does not resolve.
        """
        backup = self._rename(make_unique_name(f"{self.name}_retired"))
        try:
            staging._rename(self.name)
        except BaseException:
            backup._rename(self.name)
            raise
        backup._drop()

    def _rename(self, name: str) -> "Table":
        self._alter(f"RENAME TO {quoted(self.schema, name)}")
        return replace(self, name=name)

    def _attach(self, staging: "Table", partitions: Mapping[str, Partition]) -> None:
        clauses = [
            f"{_partition_clause(spec)} {staging._location_clause(path)}"
            for path, spec in partitions.items()
        ]
        if clauses:
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def _with_location(self, partition_clause: str) -> str:
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.sql_name} {partition_clause}"
        ).collect()
        location = next(
            row.data_type for row in metadata_rows if row.col_name == "Location"
        )
        return f"{partition_clause} LOCATION {literal(location)}"

    def _partitions_by_path(self) -> dict[str, Partition]:
        paths = [
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        ]
        return {
            path: dict(map(_parse_partition_folder, path.split("/"))) for path in paths
        }

    def _description(self) -> dict:
        """Return the table's catalog metadata, or an empty dict if it doesn't exist."""
        if not self.exists():
            return {}
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name} AS JSON").collect()[0][0]
        )
        if metadata["type"] == "VIEW":
            raise ValueError(
                f"{self.sql_name} is a view; the job that keeps it looks after its files and changes"
            )
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{self.sql_name} is not an external table: replacing it could delete its files"
            )
        return metadata

    def _location_clause(self, *path: str) -> str:
        return f"LOCATION {literal('/'.join([self.folder, *path]))}"

    def _alter(self, action: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {action}")


def _layout_clause(
    partition_by: Sequence[str],
    bucket_by: Sequence[str] = (),
    num_buckets: int | None = None,
) -> str:
    partitioning = (
        f"PARTITIONED BY ({format_column_names(partition_by)})" if partition_by else ""
    )
    return (
        f"{partitioning} CLUSTERED BY ({format_column_names(bucket_by)}) INTO {num_buckets} BUCKETS"
        if bucket_by
        else partitioning
    )


def _properties_clause(properties: Mapping[str, object]) -> str:
    pairs = ", ".join(
        f"{literal(name)} = {literal(str(value))}" for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})" if pairs else ""


def _partition_clause(partition: Partition) -> str:
    return (
        "PARTITION ("
        + ", ".join(
            f"{quoted(name)} = {literal(value)}" for name, value in partition.items()
        )
        + ")"
    )


def _parse_partition_folder(folder_name: str) -> tuple[str, str | None]:
    column, _, value = folder_name.partition("=")
    return unquote(column), None if value == _NULL_PARTITION_VALUE else unquote(value)
