"""Replay a stored table as a stream, in delivery order.

Use this to backfill incremental tables from an archive whose files mix all periods. A source that grows
with each load does not need to be copied: read it with `open_stream`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cupel.functions.frames import distinct_days
from cupel.functions.sql_text import quoted
from cupel.session import make_work_path

_PERIOD_COLUMN = "replay_period"


def replay(df: DataFrame, column: str, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Return one cumulative stream of `df` per period. Each date in `cutoffs` starts a new period of `column`.

    A single pass with no shuffle writes each period to its own partition, and each stream reads one more
    partition than the last. A triggered run that resumes on the next stream therefore processes exactly one
    period as one micro-batch, regardless of its file count.
    """
    spark = df.sparkSession
    replay_dir = make_work_path(spark, "replay")
    period_expr = " + ".join(
        ["0", *(f"if({quoted(column)} >= DATE '{cutoff}', 1, 0)" for cutoff in cutoffs)]
    )
    df.withColumn(_PERIOD_COLUMN, expr(period_expr)).write.partitionBy(
        _PERIOD_COLUMN
    ).parquet(replay_dir)
    period_globs = [
        "{" + ",".join(map(str, range(last_period + 1))) + "}"
        for last_period in range(len(cutoffs) + 1)
    ]
    return [
        spark.readStream.schema(df.schema).parquet(
            f"{replay_dir}/{_PERIOD_COLUMN}={glob}"
        )
        for glob in period_globs
    ]


def replay_evenly(df: DataFrame, column: str, num_periods: int = 3) -> list[DataFrame]:
    """Replay `df` in periods that each cover an equal share of the distinct days in `column`."""
    days = distinct_days(df, column) or [date.today()]
    return replay(
        df,
        column,
        [days[len(days) * period // num_periods] for period in range(1, num_periods)],
    )
