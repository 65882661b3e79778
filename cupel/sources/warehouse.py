"""The catalog schema that holds the tables built from one source."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import SparkSession

from cupel.functions.sql_text import literal, quoted
from cupel.session import get_shared_folder, make_unique_name
from cupel.sources.tables import MAX_ROW_GROUP_ROWS, Table

SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class Warehouse:
    """Table lookup by name: `warehouse["silver"]` is `catalog.schema.silver`, stored under `folder/silver`."""

    spark: SparkSession
    catalog: str
    schema: str
    folder: str
    row_group_rows: int = MAX_ROW_GROUP_ROWS
    drafts: Mapping[str, Table] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, catalog: str, schema: str, location: str | None = None
    ) -> "Warehouse":
        """Open the warehouse in `catalog.schema`. Create the schema if it is missing, at `location` if given."""
        if catalog.lower() != SESSION_CATALOG:
            raise ValueError(
                f"cannot publish tables in the catalog {catalog}; only {SESSION_CATALOG} is supported"
            )
        location_clause = f"LOCATION {literal(location)}" if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(catalog, schema)} {location_clause}"
        )
        return cls(
            spark,
            catalog,
            schema,
            unquote(spark.catalog.getDatabase(quoted(catalog, schema)).locationUri),
        )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty, uniquely named warehouse in the session's shared directory."""
        schema = make_unique_name(prefix)
        return cls.open(
            spark, SESSION_CATALOG, schema, f"{get_shared_folder(spark)}/{schema}"
        )

    @contextmanager
    def drafting(self, table_names: Iterable[str]) -> Iterator["Warehouse"]:
        """Yield a warehouse that resolves `table_names` to staging tables and all other names to live tables.

        The block must create the staging tables. They replace the live tables only if it exits without raising.
        """
        with ExitStack() as stack:
            yield replace(
                self,
                drafts={
                    name: stack.enter_context(self[name].successor())
                    for name in table_names
                },
            )

    def __getitem__(self, name: str) -> Table:
        live_table = Table(
            self.spark,
            self.catalog,
            self.schema,
            name,
            f"{self.folder}/{name}",
            self.row_group_rows,
        )
        return self.drafts.get(name, live_table)
