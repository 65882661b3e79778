import random
from bisect import bisect_right
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from cupel.functions.ranges import compute_range_boundaries, range_index
from cupel.operators.layout import (
    compact,
    file_statistics,
    consolidate_output_files,
    split_files_by_column,
)
from tests.compare import (
    SimulatedCrash,
    assert_same_frames,
    files_of,
    interrupt,
    interrupt_publishing,
    collect_rows,
    collect_values,
)
from tests.made_up import make_df


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which every row appears twice.

    Partition 0 is large, partitions 1 and null are spread across tasks, and partition 2 is in a single task.
    """
    partition_expr = "CASE WHEN id < 4 THEN 2 WHEN n % 100 = 0 THEN 1 WHEN n % 100 > 1 THEN 0 END AS part"
    duplicated_df = spark.range(8000, numPartitions=16).withColumn(
        "n", expr("id div 2")
    )
    return duplicated_df.selectExpr("n", "sha(string(n)) AS text", partition_expr)


@pytest.fixture
def fragmented(warehouse, rows):
    warehouse["fragmented"].overwrite(rows, ["part"])
    return warehouse["fragmented"]


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    fragmented, rows
):
    (already_compact_file,) = (
        path for path in files_of(fragmented) if "part=2" in path
    )
    assert collect_rows(compact(fragmented), "part", "files") == [
        (None, 16),
        (0, 16),
        (1, 16),
        (2, 1),
    ]
    assert collect_values(file_statistics(fragmented), "files") == [1, 1, 1, 1]
    assert_same_frames(fragmented.read(), rows)
    compacted_files = files_of(fragmented)
    assert already_compact_file in compacted_files
    compact(fragmented)
    assert files_of(fragmented) == compacted_files


def test_compaction_splits_large_partition_into_evenly_sized_sorted_files(fragmented):
    partition_bytes = file_statistics(fragmented).filter("part = 0").first().bytes
    compact(fragmented, target_bytes=partition_bytes // 3 + 1, sort_by=["text"])
    paths = [
        path.removeprefix("file://")
        for path in files_of(fragmented)
        if "part=0" in path
    ]
    values_per_file = [
        pq.ParquetFile(path).read()["text"].to_pylist() for path in paths
    ]
    assert len(values_per_file) == 3 and max(map(len, values_per_file)) < 1.1 * min(
        map(len, values_per_file)
    )
    assert all(values == sorted(values) for values in values_per_file)


def test_compaction_crash_before_or_during_publish_does_not_lose_or_duplicate_rows(
    fragmented, rows, monkeypatch
):
    files_before = files_of(fragmented)
    with pytest.raises(SimulatedCrash):
        compact(fragmented, check=interrupt)
    assert files_of(fragmented) == files_before

    interrupt_publishing(monkeypatch, lambda _, action: "= '1'" in action)
    with pytest.raises(SimulatedCrash):
        compact(fragmented)
    assert collect_rows(file_statistics(fragmented), "part", "files") == [
        (None, 1),
        (0, 1),
        (1, 16),
        (2, 1),
    ]
    assert_same_frames(fragmented.read(), rows)


def test_compaction_preserves_completed_jobs_after_crash(fragmented, rows):
    checks = iter([lambda: None, interrupt])
    with pytest.raises(SimulatedCrash):
        compact(fragmented, check=lambda: next(checks)(), bytes_per_job=1)
    assert collect_values(compact(fragmented, bytes_per_job=1), "files") == [
        1,
        1,
        16,
        16,
    ]
    assert collect_values(file_statistics(fragmented), "files") == [1, 1, 1, 1]
    assert_same_frames(fragmented.read(), rows)


def test_compaction_handles_sentinel_dates(spark, warehouse):
    dates_df = make_df(
        spark,
        {"n": "int", "part": "date"},
        enumerate([date.min, date(1582, 10, 10), date.max]),
    )
    warehouse["dated"].overwrite(dates_df.union(dates_df), ["part"])
    assert collect_values(compact(warehouse["dated"]), "files") == [2, 2, 2]
    assert collect_values(file_statistics(warehouse["dated"]), "files") == [1, 1, 1]
    assert_same_frames(warehouse["dated"].read(), dates_df.union(dates_df))


def test_small_output_from_many_tasks_is_consolidated_into_one_file(warehouse, rows):
    warehouse["few"].overwrite(consolidate_output_files(rows.filter("part = 1")))
    assert len(files_of(warehouse["few"])) == 1
    assert_same_frames(warehouse["few"].read(), rows.filter("part = 1"))


def test_split_files_by_column_writes_one_key_per_file_and_splits_hot_keys(
    spark, warehouse
):
    df = spark.range(3000).selectExpr(
        "id", "int(id % 2) AS part", "if(id % 3 = 0, NULL, id % 23) AS sender"
    )
    warehouse["sent"].overwrite(
        split_files_by_column(df, ["part"], "sender", rows_per_file=100), ["part"]
    )
    assert_same_frames(warehouse["sent"].read(), df)
    grouped_by_file = warehouse["sent"].read().groupBy("_metadata.file_path")
    file_stats_df = grouped_by_file.agg(
        count_distinct(struct("sender")).alias("senders"), count("*").alias("rows")
    )
    assert set(collect_values(file_stats_df, "senders")) == {1}
    assert max(collect_values(file_stats_df, "rows")) < 150


def test_range_index_matches_bisect_right(spark):
    values_df = make_df(
        spark, {"value": "int"}, [(value,) for value in [None, *range(-1, 42)]]
    )
    for num_boundaries in (0, 1, 2, 3, 8, 13):
        boundaries = sorted(
            random.Random(num_boundaries).sample(range(40), num_boundaries)
        )
        actual = collect_rows(
            values_df.select("value", range_index(col("value"), boundaries))
        )
        assert actual == [
            (None, 0),
            *((value, bisect_right(boundaries, value)) for value in range(-1, 42)),
        ]


def test_range_boundaries_skip_nulls_and_duplicates():
    assert compute_range_boundaries(range(100), 4) == [25, 50, 75]
    assert compute_range_boundaries([None, *"aaaaaaab"], 8) == ["b"]
    assert compute_range_boundaries([None], 4) == []
    assert compute_range_boundaries([2.0, float("nan"), 1.0], 4) == [2.0]


def test_range_boundaries_isolate_hot_value():
    assert compute_range_boundaries([*range(40), *[15] * 40], 8) == [10, 15, 16, 20, 30]
