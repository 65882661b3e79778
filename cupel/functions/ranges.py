"""Partition a column into ranges with roughly equal row counts.

Boundaries come from a bounded sample. They only determine where a row is processed or stored,
so an unrepresentative sample can cause skew but never affects correctness.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise
from math import isnan

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, get, lit, when


def sample_rows(df: DataFrame, sample_size: int, row_count: int) -> list[Row]:
    """Collect a uniform sample of about `sample_size` rows from a DataFrame with `row_count` rows."""
    return df.sample(
        fraction=min(1.0, sample_size / max(row_count, 1)), seed=0
    ).collect()


def compute_range_boundaries(sample: Iterable, num_ranges: int) -> list:
    """Return ascending boundaries that split `sample` into at most `num_ranges` ranges of roughly equal size.

    A hot value spanning several quantiles gets its own range, so reading it does not also scan adjacent values.
    """
    sorted_values = sorted(
        value for value in sample if value is not None and not _is_nan(value)
    )
    if not sorted_values:
        return []
    starts = [
        sorted_values[len(sorted_values) * i // num_ranges] for i in range(num_ranges)
    ]
    hot_values = {
        start
        for start, next_start in pairwise(starts)
        if start == next_start != sorted_values[-1]
    }
    return sorted(
        {
            *starts,
            *(
                sorted_values[bisect_right(sorted_values, value)]
                for value in hot_values
            ),
        }
        - {sorted_values[0]}
    )


def range_index(value: Column, boundaries: Sequence) -> Column:
    """Count the ascending `boundaries` that are at most `value`, using binary search. Null maps to range 0."""
    if not boundaries:
        return lit(0)
    boundary_array = lit(list(boundaries))
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda acc, stride: when(
            get(boundary_array, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )


def _is_nan(value: object) -> bool:
    """Check for NaN, which Python cannot sort. Spark orders it above all numbers, so it falls in the last range."""
    return isinstance(value, float) and isnan(value)
