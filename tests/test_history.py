import random
from collections import defaultdict
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, lit

from cupel.operators.history import END, IS_CURRENT, START, Scd2History, as_of
from cupel.plans import country
from cupel.queries import country_tables
from cupel.session import materialize
from tests.compare import (
    assert_matches_sql,
    assert_same_frames,
    sort_rows,
    collect_rows,
)
from tests.made_up import make_df

SCHEMA = {
    "key": "string",
    "at": "int",
    "tiebreak": "int",
    "city": "string",
    "note": "string",
}
VERSION_SCHEMA = {**SCHEMA, START: "int", END: "int", IS_CURRENT: "boolean"}
SCD2_SPEC = Scd2History(
    keys=["key"], sequence_by=["at", "tiebreak"], tracked=["city"], min_hot_rows=0
)


def compute_expected_versions(changes: list[tuple]) -> list[tuple]:
    timelines = defaultdict(dict)
    for change in sorted(
        (c for c in changes if None not in c[:2]), key=lambda c: c[1:3]
    ):
        timelines[change[0]][change[1]] = change
    versions = []
    for timeline in timelines.values():
        runs = [
            list(run)
            for _, run in groupby(timeline.values(), key=lambda change: change[3])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        versions += [
            (*run[-1], run[0][1], end, end is None) for run, end in zip(runs, end_times)
        ]
    return sort_rows(versions)


def generate_random_changes(seed: int, default_city_prob: float) -> list[tuple]:
    """Generate changes for two hot keys and many low-volume keys, including timestamp ties and duplicates.

    The city rarely changes when `default_city_prob` is close to 1.
    """
    rng = random.Random(seed)
    keys = [None, *["hot"] * 100, *["warm"] * 40, *map(str, range(160))]
    changes = [
        (
            rng.choice(keys),
            rng.randrange(150),
            n,
            "x" if rng.random() < default_city_prob else rng.choice([None, "y"]),
            str(n),
        )
        for n in range(900)
    ]
    return changes + rng.sample(changes, 90)


def test_only_tracked_column_changes_create_new_versions(spark):
    changes = [
        ("a", 1, 1, "x", "opens"),
        ("a", 2, 1, "x", "updates the note"),
        ("a", 3, 1, "z", "overruled"),
        ("a", 3, 2, None, "to null"),
        ("a", 4, 1, None, "stays null"),
        ("a", 5, 1, "x", "back"),
        ("a", None, 1, "z", "no instant"),
        (None, 1, 1, "z", "no key"),
    ]
    assert collect_rows(SCD2_SPEC.build(make_df(spark, SCHEMA, changes))) == [
        ("a", 2, 1, "x", "updates the note", 1, 3, False),
        ("a", 4, 1, None, "stays null", 3, 5, False),
        ("a", 5, 1, "x", "back", 5, None, True),
    ]


@pytest.mark.parametrize("slices", [1, 5, 64])
@pytest.mark.parametrize("stay", [0.3, 0.95, 1.0])
def test_hot_key_slicing_does_not_change_versions(spark, slices, stay):
    changes = generate_random_changes(slices, stay)
    versions_df = replace(SCD2_SPEC, slices=slices).build(
        make_df(spark, SCHEMA, changes)
    )
    assert collect_rows(versions_df) == compute_expected_versions(changes)


@pytest.mark.parametrize(
    "instant",
    [
        "timestamp_micros(at)",
        "to_timestamp_ntz(timestamp_micros(at))",
        "date_from_unix_date(at)",
    ],
)
def test_hot_key_slicing_supports_timestamps_and_dates(spark, instant):
    changes = generate_random_changes(0, 0.6)
    versions_df = SCD2_SPEC.build(
        make_df(spark, SCHEMA, changes).withColumn("at", expr(instant))
    )
    assert collect_rows(versions_df, "key", "note") == sort_rows(
        (v[0], v[4]) for v in compute_expected_versions(changes)
    )


@pytest.mark.parametrize("source", ["small_dir", "odd_dir"])
def test_country_dimension_with_hot_key_slicing_matches_reference_sql(
    spark, request, source
):
    source_dir = request.getfixturevalue(source)
    versions_df = replace(country.build_scd2_spec(), min_hot_rows=0).build(
        country.get_accepted_rows(country_tables.bronze(spark, source_dir))
    )
    assert_matches_sql(versions_df, country_tables.DIM_TYPE2_SQL, source_dir)


def test_corrections_for_late_arriving_changes_match_diff_against_full_rebuild(spark):
    changes = generate_random_changes(1, 0.6)
    initial_df, late_df, change_log_df = (
        make_df(spark, SCHEMA, rows)
        for rows in (changes[:-200], changes[-200:], changes)
    )
    before, after = (
        {(row[0], row[5]): row for row in compute_expected_versions(rows)}
        for rows in (changes[:-200], changes)
    )
    corrections = {
        (row[0], row[5]): row
        for row in collect_rows(
            SCD2_SPEC.corrections(SCD2_SPEC.build(initial_df), change_log_df, late_df),
            *VERSION_SCHEMA
        )
    }
    assert (
        {version_key for version_key, row in corrections.items() if row[-1] is None}
        == before.keys() - after.keys()
        != set()
    )
    assert {row for row in corrections.values() if row[-1] is not None} == set(
        after.values()
    ) - set(before.values())


def test_incremental_snapshots_match_full_build_from_change_log(spark):
    rng = random.Random(0)
    versions_df = SCD2_SPEC.build(make_df(spark, SCHEMA, []))
    change_log = []
    for snapshot_time in range(4):
        snapshot = [
            (
                rng.choice([None, *"abcdefghij"]),
                snapshot_time,
                n,
                rng.choice([None, "x"]),
                str(n),
            )
            for n in range(12)
        ]
        change_log += snapshot
        versions_df = materialize(
            SCD2_SPEC.extend(versions_df, make_df(spark, SCHEMA, snapshot)), "versions"
        )
    replayed_df = SCD2_SPEC.extend(versions_df, make_df(spark, SCHEMA, snapshot))
    assert (
        collect_rows(versions_df)
        == collect_rows(replayed_df)
        == compute_expected_versions(change_log)
    )


@pytest.mark.parametrize("slices", [1, 64])
def test_point_in_time_lookup_returns_version_effective_at_event_time(spark, slices):
    versions = [
        version
        for version in compute_expected_versions(generate_random_changes(2, 0.9))
        if version[3] != "y"
    ]
    events = [
        (key, ts)
        for key in (None, "hot", "warm", "7", "unknown")
        for ts in (None, -1, 3, *range(160))
    ]
    versions_df = make_df(spark, VERSION_SCHEMA, versions)
    events_df = make_df(spark, {"key": "string", "seen": "int"}, events)

    def get_note_as_of(key: str | None, ts: int | None) -> str | None:
        matches = (
            v
            for v in versions
            if v[0] == key
            and ts is not None
            and v[5] <= ts
            and (v[6] is None or ts < v[6])
        )
        return next((version[4] for version in matches), None)

    result_df = replace(SCD2_SPEC, slices=slices).look_up(
        versions_df, events_df, "seen", ["note"]
    )
    assert collect_rows(result_df) == sort_rows(
        (*event, get_note_as_of(*event)) for event in events
    )


def test_empty_input_produces_no_versions(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert_same_frames(SCD2_SPEC.build(empty_df), SCD2_SPEC.shape(empty_df))


def test_as_of_is_start_inclusive_and_end_exclusive(spark):
    versions_df = SCD2_SPEC.build(
        make_df(spark, SCHEMA, [("a", 1, 1, "x", ""), ("a", 5, 2, "y", "")])
    )
    actual = [collect_rows(as_of(versions_df, lit(ts)), "city") for ts in (0, 1, 4, 5)]
    assert actual == [[], [("x",)], [("x",)], [("y",)]]
