"""Determine whether an incremental table can resume or must be rebuilt.

Lineage is tracked in two table properties. `generation` changes whenever the table is reset. `origin`
identifies the table's input: either a source or the generation of its upstream table. A full refresh
of one table therefore cascades to all downstream tables.
"""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.session import make_unique_name
from cupel.sources.tables import Table

_GENERATION = "generation"

_log = logging.getLogger(__name__)


class SourceChangedError(ValueError):
    """Raised when a refresh uses a different source than the one the table was loaded from."""


class Lineage(NamedTuple):
    """A table's origin and generation. Both are `None` if it is missing or was written by a batch job."""

    origin: str | None
    generation: str | None

    @classmethod
    def of(cls, table: Table) -> "Lineage":
        properties = table.properties()
        return cls(properties.get("origin"), properties.get("generation"))


class TargetTable(NamedTuple):
    """A target table with its initial schema, partitioning and bucketing."""

    table: Table
    like: DataFrame
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()


def resume_or_reset_targets(targets: Sequence[TargetTable], origin: str) -> Lineage:
    """Return the targets' shared lineage, resetting them all unless they were loaded together from `origin`."""
    return _get_shared_lineage(
        [target.table for target in targets], origin
    ) or reset_targets(targets, origin)


def needs_rebuild(tables: Iterable[Table], origin: str) -> bool:
    """Return whether loading from `origin` would reset an existing table, so staging tables should be used."""
    tables = list(tables)
    return _get_shared_lineage(tables, origin) is None and any(
        table.exists() for table in tables
    )


def reset_targets(targets: Sequence[TargetTable], origin: str) -> Lineage:
    """Replace the targets with empty tables that share a new generation."""
    lineage = Lineage(origin, make_unique_name(_GENERATION))
    for table, template_df, partition_by, bucket_by in targets:
        _log.info("%s starts from empty, to be filled from %s", table.sql_name, origin)
        table.create(template_df, partition_by, lineage._asdict(), bucket_by)
    return lineage


def _get_shared_lineage(tables: Sequence[Table], origin: str) -> Lineage | None:
    """Return the lineage if all `tables` share it and it matches `origin`, otherwise `None`.

    Raise if a table was loaded from another source, so that a mistyped path cannot overwrite it.
    """
    lineages = [Lineage.of(table) for table in tables]
    for table, (stored_origin, _) in zip(tables, lineages):
        if stored_origin not in (None, origin) and not stored_origin.startswith(
            f"{_GENERATION}_"
        ):
            raise SourceChangedError(
                f"{table.sql_name} holds {stored_origin}; only a full refresh can switch to {origin}"
            )
    return (
        lineages[0]
        if lineages[0].origin == origin and len(set(lineages)) == 1
        else None
    )
