"""Column profiling. Each profile needs a single scan and shuffles only partial aggregates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    least,
    lit,
    nanvl,
    percentile_approx,
    struct,
    trim,
    when,
    xxhash64,
)

from cupel.functions.frames import union_all

# 2^14 registers give a standard error of 0.8% in 16 kB per column.
_SKETCH_BITS = 14


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and blank-string counts per column, with a `complete` flag for columns without nulls."""
    dtypes = dict(df.dtypes)

    def build_metrics(name: str) -> dict[str, Column]:
        is_blank = trim(name) == "" if dtypes[name] == "string" else lit(False)
        return {
            "row_count": count("*"),
            "null_count": count_if(col(name).isNull()),
            "blank_count": count_if(is_blank),
        }

    return _aggregate_per_column(df, columns, build_metrics).withColumn(
        "complete", col("null_count") == 0
    )


def cardinality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and a HyperLogLog estimate of the distinct count per column."""

    def build_metrics(name: str) -> dict[str, Column]:
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        sketch = hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS
        )
        non_null_count = count(name)
        return {
            "filled_rows": non_null_count,
            "estimated_distinct": least(hll_sketch_estimate(sketch), non_null_count),
        }

    return _aggregate_per_column(df, columns, build_metrics)


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    metric_structs = [
        struct(
            lit(name).alias("column_name"),
            *(expr.alias(metric) for metric, expr in build_metrics(name).items()),
        )
        for name in columns
    ]
    return df.agg(array(*metric_structs).alias("lines")).select(inline("lines"))


def value_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for each column, including nulls."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    return (
        string_df.unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )


def quantile_profile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the non-null count and approximate quantile per group and percentile, within 1/`accuracy` in rank.

    NaN is treated as the largest value. The sketch cannot order NaN, so it is passed in as infinity.
    """
    value = col(value_col)
    infinity = lit(float("inf"))
    aggregated = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("value_count"),
            count_if(~isnan(value)).alias("number_count"),
            percentile_approx(
                nanvl(value, infinity), [pct / 100 for pct in percentiles], accuracy
            ).alias("quantile"),
        )
    )
    exploded_quantiles = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "quantile")
    )
    is_nan_quantile = col("value_count") * col("pct") > col("number_count") * 100
    return aggregated.select(
        *group_cols, "value_count", "number_count", exploded_quantiles
    ).select(
        *group_cols,
        "pct",
        "value_count",
        when(is_nan_quantile, float("nan"))
        .otherwise(col("quantile"))
        .alias("quantile"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def combine_group_counts(
    count_dfs: Sequence[DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    """Combine several DataFrames of per-group counts, using 0 where a group is missing from an input."""
    combined = union_all(count_dfs)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined.columns
        if name not in group_cols
    ]
    return combined.groupBy(*group_cols).agg(*totals)
