"""Synthetic test data. All names, addresses, emails, phone numbers and data quality issues are fictitious."""

import csv
import io
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cupel.sources.feeds import (
    COUNTRY_ACCOUNT_SCHEMA,
    COUNTRY_FEED_SCHEMA,
    STATE_ACCOUNT_SCHEMA,
    STATE_FEED_SCHEMA,
)

SNAPSHOTS_SCHEMA = {
    "record_id": "bigint",
    "snapshot_date": "date",
    **COUNTRY_ACCOUNT_SCHEMA,
}
FILES_SCHEMA = {
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "file_text": "string",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_VALUES = {
    "customer_id": [
        None,
        "",
        " C1",
        "c1",
        *["HOT"] * 20,
        *(f"C{i}" for i in range(36)),
    ],
    "customer_name": [None, "", " ", "Ola Brin", " Ola Brin ", "\tOla", "ユペ Brin"],
    "first_name": [None, "", " Ola ", "Ola "],
    "last_name": [None, "Brin", "Brin  "],
    "email": [
        *[None, "", " a@b.test ", "a@b.test\n", "a@btest", "a@b.t|st", "é@b.test"],
        *["a@b.test", "A.b+c@d.example"] * 7,
    ],
    "country": [None, "", "XX", "usa", " us ", "gb", "US", "US", "DE", "DE", "FR"],
    "city": [None, "", "Ulmby", "Ulmby", "Tor-lès-Prés"],
    "address": [
        None,
        "",
        "1 Elm Way",
        'Flat "B", 2 Elm Way',
        "3 Elm Way\r\nRear",
        "4 \\ Elm",
        "Long " * 900,
    ],
    "sales_amount": [None, 0.0, -12.5, 99.99, 1250.0, 4_000_000.25],
    "quantity": [None, 0, -3, 7, 2**31 - 1],
    "phone": [
        None,
        "",
        "555-01999",
        "☎" * 9,
        "𝟘" * 9,
        *["555-010-0199", "5550100199"] * 4,
    ],
    "state": [None, "", "CA", "ca", "OH"],
    "zip_code": [None, "01009"],
    "status": [None, "", "ACTIVE", " active", *["active", "inactive", "pending"] * 3],
    "registration_date": [None, date(1970, 1, 1), date(2099, 12, 31)],
}


def day(offset_days: int) -> date:
    return date(2025, 1, 1) + timedelta(offset_days)


def midnight(offset_days: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(offset_days)


def country_row(
    record_id: int, customer_id: str | None = "A", on: int = 0, **overrides
) -> dict:
    """Build a valid country feed row, received and delivered on day `on`, then apply `overrides`."""
    account = (
        customer_id,
        "Ola Brin",
        "ola@brin.test",
        "US",
        "Ulmby",
        "1 Elm Way",
        10.0,
        1,
    )
    return (
        dict(
            zip(
                COUNTRY_FEED_SCHEMA,
                (*account, record_id, midnight(on), day(on), f"web_{on}.csv"),
            )
        )
        | overrides
    )


def state_row(
    record_id: int, customer_id: str | None = "A", on: int = 0, **overrides
) -> dict:
    """Build a valid state feed row, received and delivered on day `on`, then apply `overrides`."""
    contact = (
        "Ola",
        "Brin",
        "ola@brin.test",
        "555-010-0199",
        "1 Elm Way",
        "Ulmby",
        "CA",
        "01009",
    )
    return (
        dict(
            zip(
                STATE_FEED_SCHEMA,
                (
                    customer_id,
                    *contact,
                    "active",
                    day(0),
                    record_id,
                    midnight(on),
                    day(on),
                ),
            )
        )
        | overrides
    )


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return spark.createDataFrame(_to_arrow_table(columns, rows), schema)


def country_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, COUNTRY_FEED_SCHEMA, rows)


def state_feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, STATE_FEED_SCHEMA, rows)


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, columns: Mapping[str, str]):
        self.folder, self._columns = folder, columns
        self.stream = spark.readStream.schema(
            make_df(spark, columns, []).schema
        ).parquet(str(folder))

    def deliver(self, *rows: dict) -> DataFrame:
        pq.write_table(
            _to_arrow_table(self._columns, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )
        return self.stream


def generate_edge_case_rows(
    columns: Mapping[str, str], num_rows: int, seed: int = 0
) -> list[dict]:
    """Generate about `num_rows` rows over six months, with a third on one hot key and 10% duplicated."""
    rng, rows = random.Random(seed), []
    for record_id in rng.sample(range(num_rows), num_rows):
        received_day = rng.randrange(0, 180, 10)
        row = {
            name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()
        } | {
            "record_id": record_id,
            "received_at": midnight(received_day)
            + timedelta(microseconds=rng.randrange(2)),
            "delivered_on": day(min(received_day + rng.choice([0, 0, 0, 60]), 170)),
            "export_file": f"sender/{rng.randrange(num_rows // 3)}=%.csv",
            "snapshot_date": day(30 * rng.randrange(1, 6)),
        }
        rows += [{name: row[name] for name in columns}] * (
            2 if rng.random() < 0.1 else 1
        )
    return rows


def format_csv(records: Iterable[Iterable], line_terminator: str = "\n") -> str:
    def format_record(record: Iterable) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(map(format_record, records))


def write_sources(folder: Path, rows: int) -> str:
    schemas = {
        "country_feed": COUNTRY_FEED_SCHEMA,
        "state_feed": STATE_FEED_SCHEMA,
        "customer_snapshots": SNAPSHOTS_SCHEMA,
    }
    for name, columns in schemas.items():
        pq.write_table(
            _to_arrow_table(columns, generate_edge_case_rows(columns, rows)),
            folder / f"{name}.parquet",
        )
    pq.write_table(
        _to_arrow_table(FILES_SCHEMA, _generate_edge_case_files(rows // 20)),
        folder / "customer_files.parquet",
    )
    return str(folder)


def _generate_edge_case_files(num_files: int) -> list[tuple]:
    rng, file_contents = random.Random(0), []
    for i in range(num_files):
        columns = rng.sample(
            [*COUNTRY_ACCOUNT_SCHEMA, "zip_code"], rng.choice([7, 9, 9])
        )
        accounts = generate_edge_case_rows(
            {**COUNTRY_ACCOUNT_SCHEMA, **STATE_ACCOUNT_SCHEMA}, 20, seed=i
        )
        records = [[account[name] for name in columns] for account in accounts]
        records += [records[0][1:], [*records[1], "extra"], ["1e3"] * len(columns)]
        header = [name.title() for name in columns] if i % 2 else columns
        file_contents.append(
            rng.choice(["", "﻿", "\n"])
            + format_csv([header, *records], rng.choice(["\n", "\r\n"]))
        )
    file_contents += ["", "customer_id,country", file_contents[0]] if num_files else []
    return [
        (f"accounts_{i}.csv", midnight(rng.randrange(0, 90, 15)), text)
        for i, text in enumerate(file_contents)
    ]


def _to_arrow_table(columns: Mapping[str, str], rows: Iterable) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows],
        schema,
    )
