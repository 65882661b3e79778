"""Change data capture (CDC): maintain a table's change feed for downstream consumers.

Data folders are immutable; a write only replaces some of them with new ones. A capture therefore
compares the folders removed since the last capture with those added, skipping unchanged partitions.
`<name>_captured` is the manifest of folders at the last capture.
"""

import re
from collections.abc import Collection, Sequence
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cupel.functions.frames import create_small_df, union_all
from cupel.operators.changes import change_feed, keyless_change_feed
from cupel.operators.layout import list_current_folders
from cupel.sources.tables import STREAM_SINK, Table
from cupel.sources.warehouse import Warehouse
from cupel.streaming.batches import STORED_WITH_BATCH

CAPTURE_NO = "capture_no"


def capture_changes(
    warehouse: Warehouse, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Append the table's changes since the last capture to `<name>_changes` and return them.

    Omit `keys` for a keyless table, such as bronze. The first capture only records a baseline.
    Later captures read the table's previous files, so run them before cleaning up superseded folders.
    """
    table = warehouse[name]
    change_log = warehouse[f"{name}_changes"]
    manifest = warehouse[f"{name}_captured"]
    if STREAM_SINK in table.properties():
        raise ValueError(
            f"a stream appends to {table.sql_name}; follow it with readStream.table"
        )
    folders_df = list_current_folders(table)
    has_baseline = manifest.exists()
    capture_no, removed, added = 0, [], []
    if has_baseline:
        capture_no = manifest.read().first()[CAPTURE_NO] + 1
        prev_folders_df = manifest.read().select("folder").dropna()
        removed = _subtract_folders(prev_folders_df, folders_df)
        added = _subtract_folders(folders_df, prev_folders_df)
    old_df = _read_folders(table, removed)
    new_df = _read_folders(table, added)
    changes_df = (
        change_feed(old_df, new_df, keys)
        if keys
        else keyless_change_feed(old_df, new_df)
    )
    changes_df = changes_df.withColumn(CAPTURE_NO, lit(capture_no))

    if not has_baseline:
        change_log.create(changes_df, [CAPTURE_NO])
    elif removed or added:
        change_log.replace_partitions(
            changes_df, outdated=[{CAPTURE_NO: str(capture_no)}]
        )
    else:
        return change_log.read().limit(0)
    # A sentinel row with a null folder preserves the capture number even if the table is empty.
    manifest_df = folders_df.union(
        create_small_df(warehouse.spark, [{}], folders_df.schema)
    )
    manifest.overwrite(manifest_df.withColumn(CAPTURE_NO, lit(capture_no)))
    return change_log.read().filter(col(CAPTURE_NO) == capture_no)


def _subtract_folders(folders_df: DataFrame, other_df: DataFrame) -> list[str]:
    return [unquote(row.folder) for row in folders_df.subtract(other_df).collect()]


def _read_folders(table: Table, folders: Collection[str]) -> DataFrame:
    """Read the given current or superseded table folders, inferring partition values from their paths."""
    empty_df = table.read().limit(0)
    per_write_dfs = [
        table.spark.read.schema(empty_df.schema)
        .option("basePath", base_path)
        .parquet(*paths)
        for base_path, paths in groupby(
            sorted(folders), key=lambda path: re.sub(r"(/[^/=]*=[^/]*)+$", "", path)
        )
    ]
    # Drop the batch partition column: compaction moves rows between partitions without changing their data.
    return union_all([empty_df, *per_write_dfs]).drop(STORED_WITH_BATCH)
