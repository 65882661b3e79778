"""Type 2 history: one row per span of time in which a key's tracked columns stayed the same.

A version is valid from `effective_start_date` up to, but not including, `effective_end_date`.
Its untracked columns hold the values of its last change.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from cupel.functions.frames import union_all
from cupel.functions.ranges import compute_range_boundaries, range_index, sample_rows
from cupel.operators.changes import CHANGE_TYPE, DELETE, PREIMAGE, change_feed
from cupel.operators.dedup import latest_per_key
from cupel.operators.sieve import KeyHashFilter
from cupel.session import materialize, get_shuffle_partitions

START = "effective_start_date"
END = "effective_end_date"
IS_CURRENT = "is_current"

_MIN_SLICES = 64
_MAX_SLICES = 16_384
_SAMPLE_ROWS_PER_SLICE = 20


@dataclass(frozen=True)
class _HotKeys:
    """Tells the rows of hot keys, and the slice of time that an instant falls in."""

    is_hot: Column
    cuts: Sequence

    def slice_no(self, rows: DataFrame, instant: str) -> Column:
        return range_index(_instant_to_numeric(rows, instant), self.cuts)


@dataclass(frozen=True)
class Scd2History:
    """How changes become versions.

    The first column of `sequence_by` is the instant of a change (a time, date or number). Among the
    changes of a key at one instant, only the greatest in the remaining columns counts.

    An ordinary key takes one shuffle. A key with more than `min_hot_rows` and 1/`slices` of all rows would
    overload its task, so its timeline is cut into slices, which are versioned side by side and then joined
    at their edges. Both ways give the same versions. By default there are two slices per shuffle partition.
    """

    keys: Sequence[str]
    sequence_by: Sequence[str]
    tracked: Sequence[str]
    slices: int | None = None
    min_hot_rows: int = 20_000

    @property
    def instant(self) -> str:
        return self.sequence_by[0]

    def build(self, changes: DataFrame, sampled: DataFrame | None = None) -> DataFrame:
        """All versions, from all changes in any order. Changes without a key or instant are ignored.

        A small sample is drawn at once to find the hot keys. It can be drawn from `sampled`, a superset
        of the changes that is cheaper to scan.
        """
        changes = changes.dropna(subset=[*self.keys, self.instant])
        hot = self._find_hot_keys(changes if sampled is None else sampled)
        if hot is None:
            return _with_is_current(self._versions_per_key(changes))
        ordinary = self._versions_per_key(changes.filter(~hot.is_hot))
        slice_no = hot.slice_no(changes, self.instant)
        sliced = self._versions_per_slice(
            changes.filter(hot.is_hot).withColumn("_slice", slice_no)
        )
        return _with_is_current(ordinary.unionByName(sliced))

    def corrections(
        self, versions: DataFrame, log: DataFrame, new_changes: DataFrame
    ) -> DataFrame:
        """The versions that `new_changes`, however late, add to `versions` or alter, known by key and start.

        One that no longer exists comes with a null `is_current`. The `log` of all changes, the new ones included, is
        scanned once through a sieve of the new keys; only the rows that pass are stored, shuffled and compared.
        """
        sieve = KeyHashFilter(new_changes, self.keys)
        rebuilt = self.build(materialize(sieve.passed(log), "changed_keys"))
        differences = change_feed(sieve.passed(versions), rebuilt, [*self.keys, START])
        still_there = when(col(CHANGE_TYPE) != DELETE, col(IS_CURRENT))
        return (
            differences.filter(col(CHANGE_TYPE) != PREIMAGE)
            .withColumn(IS_CURRENT, still_there)
            .drop(CHANGE_TYPE)
        )

    def extend(self, versions: DataFrame, snapshot: DataFrame) -> DataFrame:
        """`versions`, continued by the rows of one instant that is not before any of theirs.

        No log is needed. A key that the `snapshot` lacks keeps its open version, and closed ones are not shuffled.
        """
        latest = latest_per_key(
            snapshot.dropna(subset=[*self.keys, self.instant]),
            self.keys,
            self.sequence_by,
        )
        spans = union_all([versions.filter(IS_CURRENT), self._as_spans(latest)])
        joined = self._join_spans(spans, self.keys, order=col(IS_CURRENT).isNull())
        lasting = joined.filter(~col(START).eqNullSafe(col(END)))
        return union_all([versions.filter(~col(IS_CURRENT)), _with_is_current(lasting)])

    def look_up(
        self, versions: DataFrame, events: DataFrame, at: str, columns: Sequence[str]
    ) -> DataFrame:
        """Give each of the `events` the `columns` of its key's version that held at its instant `at`, or nulls.

        A join would pair each event of a key with each of its versions. Instead both are sorted into one timeline,
        in which an event takes the last version before it. A hot key's timeline is cut into slices, and a version
        goes to every slice that it reaches into.
        """
        version = struct(struct(*columns).alias("values"), col(END).alias("end")).alias(
            "_version"
        )
        timeline = union_all(
            [
                versions.select(
                    *self.keys, col(START).alias(self.instant), END, version
                ),
                events.select(
                    *self.keys, col(at).alias(self.instant), struct("*").alias("_event")
                ),
            ]
        )
        is_event = col("_version").isNull()
        slices = lit([0])
        if hot := self._find_hot_keys(timeline):
            first = hot.slice_no(timeline, self.instant)
            ends_in = when(col(END).isNull(), len(hot.cuts)).otherwise(
                hot.slice_no(timeline, END)
            )
            last = when(is_event, first).otherwise(ends_in)
            slices = when(hot.is_hot, sequence(first, last)).otherwise(slices)
        in_time = Window.partitionBy(*self.keys, "_slice").orderBy(
            self.instant, is_event
        )
        before = F.last("_version", True).over(
            in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        matched = (
            timeline.withColumn("_slice", explode(slices))
            .withColumn("_held", before)
            .filter(is_event)
        )
        lasts = col("_held.end").isNull() | (col("_held.end") > col(self.instant))
        return matched.withColumn("_held", when(lasts, col("_held.values"))).select(
            "_event.*", "_held.*"
        )

    def shape(self, changes: DataFrame) -> DataFrame:
        """A frame with the columns that `build` would return, made without running anything."""
        return _with_is_current(self._as_spans(changes))

    def _find_hot_keys(self, rows: DataFrame) -> _HotKeys | None:
        slices = self.slices or _default_slice_count(rows)
        row_count = rows.count()
        if row_count <= self.min_hot_rows:
            return None
        key_hash = xxhash64(*self.keys)
        position = _instant_to_numeric(rows, self.instant)
        sample = sample_rows(
            rows.select(key_hash, position), slices * _SAMPLE_ROWS_PER_SLICE, row_count
        )
        most_sightings = len(sample) * max(1 / slices, self.min_hot_rows / row_count)
        hashes = {
            key
            for key, sightings in Counter(key for key, _ in sample).items()
            if sightings > most_sightings
        }
        if not hashes:
            return None
        cuts = compute_range_boundaries(
            [at for key, at in sample if key in hashes], slices
        )
        return _HotKeys(key_hash.isin(*hashes), cuts)

    def _versions_per_key(self, changes: DataFrame) -> DataFrame:
        in_sequence = Window.partitionBy(*self.keys).orderBy(*self.sequence_by)
        overruled = lead(self.instant).over(in_sequence).eqNullSafe(col(self.instant))
        counted = (
            changes.withColumn("_overruled", overruled)
            .filter("NOT _overruled")
            .drop("_overruled")
        )
        return self._join_spans(self._as_spans(counted), self.keys)

    def _versions_per_slice(self, changes: DataFrame) -> DataFrame:
        # Collapsing ties on the map side first keeps a flood of copies out of any one slice.
        counted = latest_per_key(changes, [*self.keys, self.instant], self.sequence_by)
        per_slice = [*self.keys, "_slice"]
        spans = self._join_spans(self._as_spans(counted), per_slice)
        # Only a slice's first and last span can continue next door. Those meet in one small group per key.
        is_first = (
            row_number().over(Window.partitionBy(*per_slice).orderBy(self.instant)) == 1
        )
        marked = spans.withColumn("_at_edge", is_first | col(END).isNull())
        edges = self._join_spans(marked.filter("_at_edge"), self.keys)
        return (
            marked.filter("NOT _at_edge").unionByName(edges).drop("_slice", "_at_edge")
        )

    def _as_spans(self, changes: DataFrame) -> DataFrame:
        no_end = lit(None).cast(changes.schema[self.instant].dataType)
        return changes.withColumns({START: col(self.instant), END: no_end})

    def _join_spans(
        self, spans: DataFrame, group: Sequence[str], order: Column | None = None
    ) -> DataFrame:
        """Let each open span run into the next of its group if they are alike, else end where that starts."""
        in_time = Window.partitionBy(*group).orderBy(
            self.instant if order is None else order
        )
        values = struct(*self.tracked)
        open_values = when(col(END).isNull(), values)
        continues = lag(open_values).over(in_time).eqNullSafe(values)
        marked = spans.withColumns(
            {
                START: when(~continues, col(START)),
                END: coalesce(END, lead(START).over(in_time)),
                "_runs_on": lead(values).over(in_time) == open_values,
            }
        )
        start = F.max(START).over(
            in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            marked.withColumn(START, start)
            .filter("_runs_on IS NOT TRUE")
            .drop("_runs_on")
        )


def as_of(versions: DataFrame, instant: Column) -> DataFrame:
    """The version of each key that was valid at `instant`."""
    return versions.filter(
        (col(START) <= instant) & (col(END).isNull() | (col(END) > instant))
    )


def _with_is_current(versions: DataFrame) -> DataFrame:
    return versions.withColumn(IS_CURRENT, col(END).isNull())


def _default_slice_count(rows: DataFrame) -> int:
    return min(
        max(2 * get_shuffle_partitions(rows.sparkSession), _MIN_SLICES), _MAX_SLICES
    )


def _instant_to_numeric(rows: DataFrame, instant: str) -> Column:
    """A number that never falls as the instant rises, in any session time zone."""
    match dict(rows.dtypes)[instant]:
        case "timestamp":
            return unix_micros(instant)
        case "timestamp_ntz":
            since_epoch = col(instant) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
            return since_epoch.cast("decimal(19, 6)").cast("double")
        case "date":
            return unix_date(instant)
        case _:
            return col(instant)
