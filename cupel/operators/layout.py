"""File layout: control how rows are distributed across files, and compact partitions with many small files."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    struct,
)

from cupel.functions.frames import create_small_df
from cupel.functions.sql_text import build_in_condition
from cupel.session import materialize
from cupel.sources.tables import MAX_ROW_GROUP_ROWS, STREAM_SINK, Check, Table

TARGET_FILE_BYTES = 128 * 2**20
# Compaction commits after roughly this many bytes, which bounds the shuffle size and the work lost on failure.
BYTES_PER_JOB = 2**40

_MIN_ROW_GROUPS = 4


def is_first_row_in_file() -> Column:
    """Match the first row of each data file, so files can be counted without a distinct on their paths."""
    return col("_metadata.row_index") == 0


def file_statistics(table: Table) -> DataFrame:
    """Return the file count (`files`) and total size (`bytes`) of each partition, without reading data columns."""
    by_partition = (
        table.read().filter(is_first_row_in_file()).groupBy(*table.partition_columns())
    )
    return by_partition.agg(
        count("*").alias("files"), F.sum("_metadata.file_size").alias("bytes")
    )


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    sort_by: Sequence[str] = (),
    check: Check | None = None,
    bytes_per_job: int = BYTES_PER_JOB,
) -> DataFrame:
    """Rewrite only the partitions whose average file size is below half of `target_bytes`.

    Each partition is replaced atomically, so an interruption cannot lose or duplicate rows, and the next
    call resumes with the remaining partitions. Returns the `file_statistics` from before compaction.
    """
    if not table.partition_columns():
        raise ValueError(f"{table.sql_name} has no partitions to compact")
    if table.bucket_count() or STREAM_SINK in table.properties():
        raise ValueError(
            f"the files of {table.sql_name} are fixed by its buckets or by the stream that fills it"
        )
    stats_df = file_statistics(table)
    # Safe to collect: one row per partition, no more than the catalog lists for any query on the table.
    partitions = stats_df.collect()
    fragmented = [
        partition
        for partition in partitions
        if partition.files > max(1, 2 * partition.bytes / target_bytes)
    ]
    for batch in _split_into_jobs(fragmented, bytes_per_job):
        table.replace_partitions(
            _repartition_for_compaction(table, batch, target_bytes, sort_by),
            check=check,
        )
    return create_small_df(table.spark, map(Row.asDict, partitions), stats_df.schema)


def consolidate_output_files(df: DataFrame) -> DataFrame:
    """Rebalance after a selective filter to avoid writing one small file per scan task."""
    return df.hint("rebalance")


def cluster_by_columns(
    df: DataFrame,
    columns: Sequence[str],
    observe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Range-partition and sort by `columns` so each file and row group covers a narrow range for data skipping.

    The last column should distinguish the rows of a hot key, so that they spread across files. `observe` is applied
    after the shuffle, where a `QualityAudit` counts each row exactly once.
    """
    repartitioned = df.repartitionByRange(*columns)
    return (observe(repartitioned) if observe else repartitioned).sortWithinPartitions(
        *columns
    )


def row_group_rows(row_count: int, num_partitions: int = 1) -> int:
    """Return a row limit that gives even small partitions several row groups to skip. Large ones split by byte size."""
    return min(
        max(row_count // (_MIN_ROW_GROUPS * max(num_partitions, 1)), 1),
        MAX_ROW_GROUP_ROWS,
    )


def count_scanned_rows(table: Table, condition: Column) -> int:
    """Count the rows Spark scans for `condition` after data skipping on min/max statistics."""
    df = table.spark.read.option("parquet.filter.dictionary.enabled", False).table(
        table.sql_name
    )
    query_execution = df.filter(condition).select()._jdf.queryExecution()
    query_execution.toRdd().count()
    return (
        query_execution.executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


def split_files_by_column(
    df: DataFrame, partition_cols: Sequence[str], split_col: str, rows_per_file: int
) -> DataFrame:
    """Repartition for a partitioned write so that each file contains a single value of `split_col`."""
    group_sizes = df.groupBy(*partition_cols, split_col).agg(
        (count("*") / rows_per_file).alias("_full_files")
    )
    last_slot = F.sum("_slots").over(
        Window.partitionBy(*partition_cols).orderBy(split_col)
    )
    # The group count grows with the data. Materialize so Spark knows the size and only broadcasts a small result.
    slots = materialize(
        group_sizes.withColumn("_slots", F.ceil("_full_files")).withColumn(
            "_last_slot", last_slot
        ),
        "slots",
    )
    max_slots, num_full_files = slots.agg(
        F.max("_last_slot"), F.sum("_full_files")
    ).first()
    # Offset each partition's starting task; otherwise the first tasks would write a file for every partition.
    offset_slots = slots.withColumn(
        "_last_slot", col("_last_slot") + F.hash(*partition_cols)
    )
    return _distribute_into_files(
        df,
        offset_slots,
        [*partition_cols, split_col],
        max(max_slots or 0, ceil(num_full_files or 0)),
    )


def list_current_folders(table: Table) -> DataFrame:
    """Return the URI of each `folder` containing live data for `table`, at most one per partition."""
    return (
        table.read().filter(is_first_row_in_file()).select(_folder_column()).distinct()
    )


def list_superseded_folders(table: Table) -> DataFrame:
    """Return the folders under `table` that no longer contain live data, for cleanup by a retention policy."""
    files = table.spark.read.load(
        table.folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    folder_stats = files.groupBy(_folder_column()).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )
    return folder_stats.join(list_current_folders(table), "folder", "left_anti")


def _folder_column() -> Column:
    return regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")


def _split_into_jobs(
    partitions: Sequence[Row], bytes_per_job: int
) -> Iterator[list[Row]]:
    batch, batch_bytes = [], 0
    for partition in partitions:
        if batch and batch_bytes + partition.bytes > bytes_per_job:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(partition)
        batch_bytes += partition.bytes
    if batch:
        yield batch


def _repartition_for_compaction(
    table: Table, partitions: Sequence[Row], target_bytes: int, sort_by: Sequence[str]
) -> DataFrame:
    """Read `partitions` and repartition each into the fewest files of up to roughly `target_bytes`."""
    partition_cols = table.partition_columns()
    df = table.read()
    for name in partition_cols:
        df = df.filter(
            build_in_condition(
                name,
                dict(df.dtypes)[name],
                {partition[name] for partition in partitions},
            )
        )
    file_counts = [ceil(partition.bytes / target_bytes) for partition in partitions]
    slot_rows = [
        {**partition.asDict(), "_slots": file_count, "_last_slot": last_slot}
        for partition, file_count, last_slot in zip(
            partitions, file_counts, accumulate(file_counts)
        )
    ]
    # Safe to broadcast: one row per partition, already in driver memory.
    slots = create_small_df(
        table.spark,
        slot_rows,
        df.selectExpr(*partition_cols, "0 AS _slots", "0 AS _last_slot").schema,
    )
    num_full_files = ceil(
        sum(partition.bytes for partition in partitions) / target_bytes
    )
    return _distribute_into_files(
        df, broadcast(slots), partition_cols, num_full_files
    ).sortWithinPartitions(*partition_cols, *sort_by)


def _distribute_into_files(
    df: DataFrame, slots: DataFrame, group_cols: Sequence[str], min_tasks: int
) -> DataFrame:
    """Distribute each group's rows round-robin across its `_slots` slots, ending at `_last_slot`.

    Groups missing from `slots` are dropped. A task writes one file per partition, and adjacent slots map to different
    tasks, so each slot becomes one file. A hot group is spread across many tasks, while small groups share a task.
    """
    num_tasks = max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)
    join_key = struct(*group_cols).alias("_group")
    # IDs assigned in scan order are unique even for duplicate rows, and stable across task retries.
    numbered = df.select("*", join_key, monotonically_increasing_id().alias("_row_no"))
    joined = numbered.join(slots.select(join_key, "_slots", "_last_slot"), "_group")
    task_id = pmod(col("_last_slot") - pmod("_row_no", "_slots"), num_tasks)
    return joined.repartitionById(num_tasks, task_id.cast("int")).select(*df.columns)
