"""Test helpers for order-insensitive row comparison with float tolerance, and for inspecting query plans and files."""

import contextlib
import io
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from cupel.sources.tables import Table

SOURCES = ("country_feed", "state_feed", "customer_snapshots", "customer_files")


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def interrupt(*_arguments, **_options) -> None:
    raise SimulatedCrash


def interrupt_publishing(
    monkeypatch: pytest.MonkeyPatch, should_fail: Callable[[Table, str], bool]
) -> None:
    """Raise `SimulatedCrash` instead of running any `ALTER TABLE` for which `should_fail(table, action)` is true."""
    alter = Table._alter
    monkeypatch.setattr(
        Table,
        "_alter",
        lambda table, action: (interrupt if should_fail(table, action) else alter)(
            table, action
        ),
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for name in SOURCES:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_nulls_first_key(value) for value in row])


def files_of(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert dict(actual.dtypes) == dict(
        expected.dtypes
    ), f"{actual.dtypes} != {expected.dtypes}"
    assert_same_rows(collect_rows(actual, *expected.columns), collect_rows(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        columns = [column[0] for column in connection.description]
    assert sorted(df.columns) == sorted(columns), f"{df.columns} != {columns}"
    try:
        assert_same_rows(collect_rows(df, *columns), expected)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def _nulls_first_key(value) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
