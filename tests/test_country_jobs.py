import os

import pyarrow.parquet as pq
import pytest

from cupel.jobs import country_bronze, country_build, country_silver
from cupel.operators.quality import RuleViolation
from cupel.plans import country
from cupel.queries import country_tables
from cupel.sources.feeds import (
    COUNTRY_ACCOUNT_SCHEMA,
    COUNTRY_FEED_SCHEMA,
    SchemaMismatchError,
    UnorderedSourceError,
    with_arrival_columns,
)
from tests.compare import assert_matches_sql, files_of, collect_rows, collect_values
from tests.made_up import country_feed, country_row, day, midnight


def test_bronze_load_adds_audit_columns_and_drops_rows_with_null_id_or_country(
    spark, warehouse
):
    rows = [
        country_row(1, "A"),
        country_row(2, "B"),
        country_row(3, ""),
        country_row(4, None),
    ]
    accounts_df = country_feed(spark, *rows, country_row(5, "D", country=None)).select(
        *COUNTRY_ACCOUNT_SCHEMA
    )
    audit = country_bronze.load(
        warehouse["bronze"], with_arrival_columns(accounts_df, COUNTRY_FEED_SCHEMA)
    )
    bronze_df = warehouse["bronze"].read()
    assert collect_values(bronze_df.dropna(), "customer_id") == ["", "A", "B"]
    audit_schema = {
        "ingestion_timestamp": "timestamp_ntz",
        "source_file_name": "string",
        "load_date": "date",
    }
    assert dict(bronze_df.dtypes) == {
        **COUNTRY_ACCOUNT_SCHEMA,
        **audit_schema,
        "record_id": "bigint",
    }
    assert warehouse["bronze"].partition_columns() == ["load_date"]
    counts = collect_rows(audit.counts(spark), "rule_name", "passed", "failed")
    assert counts == [("valid_country", 4, 1), ("valid_customer_id", 4, 1)]


def test_silver_falls_back_to_older_row_for_invalid_email_but_not_invalid_country(
    spark,
):
    rows = [
        country_row(
            1, "A", email=" ola@brin.test ", country=" de ", customer_name=" Ola\t "
        ),
        country_row(2, "A", on=1, email="none"),
        country_row(3, "B"),
        country_row(4, "B", on=1, country="XX"),
    ]
    silver_df = country.build_silver(country.bronze(country_feed(spark, *rows)))
    assert collect_rows(
        silver_df, "record_id", "customer_name", "email", "country"
    ) == [(1, "Ola\t", "ola@brin.test", "DE")]


def test_rejection_reason_is_first_failure_and_ignores_null_email(spark):
    cases = [
        ("none", "XX"),
        ("none", "US"),
        (None, "XX"),
        (None, "US"),
        ("ola@brin.test", ""),
    ]
    feed_df = country_feed(
        spark,
        *(
            country_row(n, email=email, country=code)
            for n, (email, code) in enumerate(cases)
        ),
    )
    assert collect_rows(
        country.get_rejected_rows(country.bronze(feed_df)),
        "record_id",
        "rejection_reason",
    ) == [
        (0, "Invalid email"),
        (1, "Invalid email"),
        (2, "Invalid country"),
        (4, "Invalid country"),
    ]


def test_build_is_idempotent(spark, warehouse, odd_dir):
    reference_sql = {
        "bronze": country_tables.BRONZE_SQL,
        "rejects": country_tables.REJECTS_SQL,
        "silver": country_tables.SILVER_SQL,
        "dim_type1": country_tables.DIM_TYPE1_SQL,
        "dim_type2": country_tables.DIM_TYPE2_SQL,
        "country_sales": country_tables.SALES_SQL,
        "sales_view": country_tables.SALES_VIEW_SQL,
    }
    for _ in range(2):
        country_build.build(warehouse, country_tables.read_feed(spark, odd_dir))
        for name in country_build.TABLES:
            assert_matches_sql(warehouse[name].read(), reference_sql[name], odd_dir)
    counts = {row.rule_name: row for row in warehouse["rule_counts"].read().collect()}
    assert (
        len(counts) == 6
        and counts["valid_email_format"].failed == 0 < counts["positive_sales"].failed
    )
    assert counts["valid_country_code"].passed == warehouse["silver"].read().count()


def test_builds_from_snapshot_source_preserve_scd2_history(spark, warehouse):
    def run_build(run_day: int, *rows: dict) -> list[tuple]:
        country_build.build(
            warehouse,
            country_feed(spark, *rows).select(*COUNTRY_ACCOUNT_SCHEMA),
            clock=midnight(run_day),
        )
        return collect_rows(
            warehouse["dim_type2"].read(),
            "customer_id",
            "city",
            "effective_start_date",
            "is_current",
        )

    run_build(0, country_row(1, "A", city="Old"), country_row(2, "B"))
    expected = [
        ("A", "New", midnight(1), True),
        ("A", "Old", midnight(0), False),
        ("B", "Ulmby", midnight(0), True),
    ]
    assert (
        run_build(1, country_row(1, "A", city="New"))
        == run_build(2, country_row(1, "A", city="New"))
        == expected
    )
    assert collect_values(warehouse["dim_type1"].read(), "city") == ["New", "Ulmby"]
    with pytest.raises(ValueError, match="after this build's clock"):
        run_build(1, country_row(1, "A"))


def test_conflicting_account_rows_without_ordering_raise_error(spark):
    accounts_df = country_feed(
        spark, country_row(1, city="x"), country_row(2, city="y")
    ).select(*COUNTRY_ACCOUNT_SCHEMA)
    with pytest.raises(UnorderedSourceError, match="account A.*record_id"):
        with_arrival_columns(accounts_df, COUNTRY_FEED_SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_generated_record_ids_are_ordered_by_file_mtime_path_and_row_position(
    spark, tmp_path, file_format
):
    for start_id, name, mtime in [(0, "z", 1000), (50, "a", 2000), (100, "b", 2000)]:
        spark.range(start_id, start_id + 50, numPartitions=1).write.save(
            str(tmp_path / name), file_format
        )
        for path in (tmp_path / name).iterdir():
            os.utime(path, (mtime, mtime))
    df = with_arrival_columns(
        spark.read.load(f"{tmp_path}/*", file_format), COUNTRY_FEED_SCHEMA
    )
    assert [row.id for row in df.orderBy("record_id").collect()] == list(range(150))
    assert str(df.filter("id = 0").first().received_at) == "1970-01-01 00:16:40"


def test_parquet_statistics_allow_row_group_skipping_on_customer_id(spark, warehouse):
    rows = [
        country_row(n, f"C{n * 7919 % 1000:03}", on=n % 3, city=str(n))
        for n in range(3000)
    ]
    country_build.build(warehouse, country_feed(spark, *rows))
    assert warehouse["bronze"].partition_columns() == ["load_date"]
    for name in ("bronze", "silver", "dim_type1", "dim_type2"):
        rows_scanned = 0
        for footer in (
            pq.read_metadata(path.removeprefix("file://"))
            for path in files_of(warehouse[name])
        ):
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                stats = row_group.column(
                    footer.schema.names.index("customer_id")
                ).statistics
                rows_scanned += row_group.num_rows * (stats.min <= "C400" <= stats.max)
        assert 0 < rows_scanned <= 0.3 * warehouse[name].read().count()


def test_build_reports_all_schema_mismatches_before_writing(spark, warehouse):
    feed_df = country_feed(spark, country_row(1))
    with pytest.raises(
        SchemaMismatchError, match="email is missing.*quantity is string, expected int"
    ):
        country_build.build(
            warehouse, feed_df.drop("email").withColumn("quantity", feed_df.city)
        )
    assert not warehouse["bronze"].exists()


def test_failed_strict_build_leaves_silver_and_gold_unchanged(spark, warehouse):
    country_build.build(
        warehouse, country_feed(spark, country_row(1, "A")), strict=True
    )
    downstream_tables = [
        warehouse[name]
        for name in ("silver", "dim_type1", "dim_type2", "country_sales", "sales_view")
    ]
    files_before = list(map(files_of, downstream_tables))
    rows = [
        country_row(2, "B"),
        country_row(3, "C", email=None),
        country_row(4, "D", email="none", country="XX"),
    ]
    with pytest.raises(RuleViolation, match="2 row.* valid_email_format"):
        country_build.build(warehouse, country_feed(spark, *rows), strict=True)
    assert list(map(files_of, downstream_tables)) == files_before
    assert collect_values(warehouse["silver"].read(), "customer_id") == ["A"]


def test_invalid_email_rejects_only_its_source_file(spark, warehouse):
    rows = [
        *[country_row(1, export_file="good")] * 2,
        country_row(2, export_file="good", country="XX"),
        country_row(3, None, export_file="good", email="none"),
        country_row(4, export_file="bad"),
        country_row(5, export_file="bad", email=None, country="XX"),
        country_row(6, export_file="void", country=None),
    ]
    assert collect_rows(
        country_silver.publish_by_file(warehouse, country_feed(spark, *rows))
    ) == [
        ("bad", 2, 1, 5, "aborted", 0),
        ("good", 3, 0, None, "published", 2),
        ("void", 0, 0, None, "published", 0),
    ]
    assert collect_values(warehouse["published_rows"].read(), "record_id") == [1, 1]


def test_reload_is_idempotent_and_overwrites_only_its_date_range(spark, warehouse):
    bronze = warehouse["bronze"]
    country_bronze.load(
        bronze, country_feed(spark, *(country_row(n, on=n) for n in (0, 1, 2, 4)))
    )
    out_of_range_files = {
        path for path in files_of(bronze) if str(day(0)) in path or str(day(4)) in path
    }
    reload_df = country_feed(spark, *(country_row(10 + n, on=n) for n in (0, 1, 3)))
    for _ in range(2):
        country_bronze.reload(bronze, reload_df, day(1), day(3))
        actual = collect_rows(bronze.read(), "load_date", "record_id")
        assert actual == [(day(0), 0), (day(1), 11), (day(3), 13), (day(4), 4)]
    assert len(out_of_range_files) == 2 and out_of_range_files < files_of(bronze)


def test_quality_log_appends_metrics_for_each_run(spark, warehouse):
    first_run_df = country_build.log_rule_metrics(
        warehouse, country_feed(spark, country_row(1))
    )
    second_run_df = country_build.log_rule_metrics(
        warehouse, country_feed(spark, country_row(1, email=None))
    )
    assert (
        sum(collect_values(first_run_df, "failed")),
        sum(collect_values(second_run_df, "failed")),
    ) == (0, 1)
    assert warehouse["quality_log"].read().count() == 12
