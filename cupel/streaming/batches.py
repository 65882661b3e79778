"""Append-only batch tables and incremental loading of their downstream tables.

Each batch is first written as its own partition. Adding that partition atomically publishes the rows and records
progress, so retrying a batch after a failure is idempotent. Compaction later merges small partitions into the one
with the highest batch ID. Rows keep their original `batch_id`, so downstream tables are unaffected.
"""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from cupel.operators.layout import TARGET_FILE_BYTES, file_statistics
from cupel.operators.sieve import KeyHashFilter
from cupel.sources.tables import Table
from cupel.streaming.lineage import Lineage, TargetTable, reset_targets

BATCH_ID = "batch_id"
STORED_WITH_BATCH = "stored_with_batch"
BATCH_COLUMNS = (BATCH_ID, STORED_WITH_BATCH)
NO_BATCH = -1
COMPACTION_INTERVAL = 8

_log = logging.getLogger(__name__)


class BatchTable:
    """An append-only table partitioned by `stored_with_batch`.

    Progress is read once and then cached, so create a new instance for each run.
    With `once_per`, `catch_up` deduplicates on those columns across batches, keeping the earliest batch's row.
    New files are sorted by `cluster_by`, and compaction range-partitions them on those columns.
    """

    def __init__(
        self, table: Table, once_per: Sequence[str] = (), cluster_by: Sequence[str] = ()
    ):
        self.table = table
        self.rows_appended = 0
        self._once_per = list(once_per)
        self._cluster_by = list(cluster_by)

    @cached_property
    def lineage(self) -> Lineage:
        return Lineage.of(self.table)

    @cached_property
    def last_batch(self) -> int:
        return max(self._partition_numbers(), default=NO_BATCH)

    def target(self, template_df: DataFrame) -> TargetTable:
        """Return the target table definition for the schema of `template_df` plus the batch columns."""
        target_df = template_df.withColumns(dict.fromkeys(BATCH_COLUMNS, lit(NO_BATCH)))
        return TargetTable(self.table, target_df, [STORED_WITH_BATCH], self._once_per)

    def read(self, after: int = NO_BATCH) -> DataFrame:
        """Read all batches, or only those with an ID greater than `after`."""
        return self.read_numbered(after + 1).drop(BATCH_ID)

    def read_batch(self, batch_id: int) -> DataFrame:
        return (
            self.read_numbered(batch_id)
            .filter(f"{BATCH_ID} = {batch_id}")
            .drop(BATCH_ID)
        )

    def read_numbered(self, start_id: int = 0) -> DataFrame:
        """Read batches from `start_id` onward, including the `batch_id` column. Earlier partitions are pruned."""
        return (
            self.table.read()
            .filter(f"{STORED_WITH_BATCH} >= {start_id} AND {BATCH_ID} >= {start_id}")
            .drop(STORED_WITH_BATCH)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df` as batch `batch_id`. Retrying the last committed batch is a no-op."""
        if batch_id < self.last_batch:
            raise ValueError(
                f"{self.table.sql_name} is ahead of its stream's checkpoint; it needs a full refresh"
            )
        if batch_id > self.last_batch:
            self._store(self.table, df, batch_id)

    def catch_up(
        self, source: "BatchTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the unprocessed batches of `source` and append the result as one batch.

        If `source` was rebuilt, rebuild this table too. The old rows stay readable until the new ones are written.
        """
        origin = source.lineage.generation
        if origin is None:
            raise ValueError(
                f"{source.table.sql_name} has no batches for {self.table.name}; refresh it first"
            )
        if self.lineage.origin != origin:
            df = transform(source.read())
            with self.table.successor() as staging:
                self.lineage, self.last_batch = (
                    reset_targets([self.target(df)._replace(table=staging)], origin),
                    NO_BATCH,
                )
                if source.last_batch > NO_BATCH:
                    self._store(
                        staging, self._in_buckets(df, staging), source.last_batch
                    )
        elif self.last_batch != source.last_batch:
            incremental_df = source.read(after=self.last_batch)
            df = self._in_buckets(transform(incremental_df), self.table)
            self.append(
                self._unseen(df, incremental_df) if self._once_per else df,
                source.last_batch,
            )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge partitions whose average file size is at most half of `target_bytes` into one, in a single swap.

        Bucketing can leave a large partition with small files. Such a partition is only merged once the others
        add up to at least its size, so each row is rewritten a logarithmic number of times.
        """
        stats = {batch_id: (0, 0) for batch_id in self._partition_numbers()}
        stats |= {
            row[STORED_WITH_BATCH]: (row.bytes, row.files)
            for row in file_statistics(self.table).collect()
        }
        candidates = [
            batch_id
            for batch_id, (size, num_files) in stats.items()
            if 2 * size <= num_files * target_bytes
        ]
        candidates.sort(key=stats.get)
        total_bytes = sum(stats[batch_id][0] for batch_id in candidates)
        while (
            self._once_per
            and candidates
            and stats[candidates[-1]][0] > max(target_bytes, total_bytes / 2)
        ):
            total_bytes -= stats[candidates.pop()][0]
        num_files = self.table.bucket_count() or max(
            ceil(total_bytes / target_bytes), 1
        )
        if (
            len(candidates) <= 1
            and sum(stats[batch_id][1] for batch_id in candidates) <= num_files
        ):
            return
        df = (
            self.table.read()
            .filter(col(STORED_WITH_BATCH).isin(candidates))
            .drop(STORED_WITH_BATCH)
        )
        partitions = [
            {STORED_WITH_BATCH: str(batch_id)} for batch_id in sorted(candidates)
        ]
        self.table.merge_partitions(
            self._in_files(df, num_files), partitions, into=partitions[-1]
        )
        _log.info(
            "merged %d partitions of %s into %d file(s)",
            len(candidates),
            self.table.sql_name,
            num_files,
        )

    def _partition_numbers(self) -> list[int]:
        return [
            int(partition[STORED_WITH_BATCH]) for partition in self.table.partitions()
        ]

    def _store(self, table: Table, df: DataFrame, batch_id: int) -> None:
        write_metrics = Observation()
        observed_df = df.withColumn(BATCH_ID, lit(batch_id)).observe(
            write_metrics, expr("count(*) AS rows")
        )
        table.add_partition(self._sorted(observed_df), STORED_WITH_BATCH, batch_id)
        row_count = write_metrics.get["rows"]
        self.last_batch, self.rows_appended = batch_id, self.rows_appended + row_count
        _log.info(
            "batch %d added %d rows to %s", batch_id, row_count, self.table.sql_name
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._cluster_by) if self._cluster_by else df

    def _in_buckets(self, df: DataFrame, table: Table) -> DataFrame:
        return (
            df.repartition(table.bucket_count(), *self._once_per)
            if self._once_per
            else df
        )

    def _in_files(self, df: DataFrame, num_files: int) -> DataFrame:
        if self._once_per:
            # Spark would optimise away a plain repartition of a bucketed table, and then disable the bucketed scan.
            return df.repartitionById(
                num_files, pmod(F.hash(*self._once_per), num_files)
            )
        if self._cluster_by:
            return self._sorted(df.repartitionByRange(num_files, *self._cluster_by))
        return df.repartition(num_files)

    def _unseen(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Drop rows whose `once_per` key already exists in the table.

        Bucketing by `once_per` avoids shuffling existing keys, and only those that pass the hash filter are sorted.
        """
        existing_df = KeyHashFilter(source_df, self._once_per).passed(self.table.read())
        return df.join(existing_df.hint("merge"), self._once_per, "left_anti")
