import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from cupel.functions.sql_text import literal, quoted
from cupel.operators.layout import list_superseded_folders
from cupel.session import make_unique_name
from cupel.sources.warehouse import SESSION_CATALOG, Warehouse
from tests.compare import (
    SimulatedCrash,
    files_of,
    interrupt,
    interrupt_publishing,
    collect_rows,
    collect_values,
)
from tests.made_up import make_df


@pytest.fixture
def table(warehouse):
    return warehouse["numbers"]


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, {"n": "int", "part": "string"}, records)


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_overwrite_replaces_rows_and_properties(table, rows, partition_by):
    table.overwrite(
        rows((1, "a"), (2, "b")), partition_by, properties={"kept": 1, "gone": 2}
    )
    table.overwrite(rows((3, "b")), partition_by, properties={"kept": 1, "new": "it's"})
    assert collect_rows(table.read()) == [(3, "b")]
    assert table.properties() == {"kept": "1", "new": "it's"}
    assert table.partition_columns() == partition_by


def test_overwrite_can_change_schema_and_partitioning(table, rows):
    table.overwrite(rows((1, "a")), ["part"])
    table.overwrite(rows((2, "b")))
    assert (table.partition_columns(), collect_rows(table.read())) == ([], [(2, "b")])
    table.overwrite(rows((3, "c")).selectExpr("string(n) AS n"))
    assert collect_rows(table.read()) == [("3",)]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_write_or_validation_preserves_table_and_drops_staging_table(
    spark, table, rows, partition_by
):
    table.overwrite(rows((1, "a")), partition_by, properties={"run": 1})
    with pytest.raises(SimulatedCrash):
        table.overwrite(rows((2, "a")), partition_by, check=interrupt)
    with pytest.raises(PySparkException, match="broken row"):
        table.overwrite(
            rows((2, "a")).repartition(1).filter(raise_error("broken row").isNull()),
            partition_by,
        )
    assert (collect_rows(table.read()), table.properties()) == (
        [(1, "a")],
        {"run": "1"},
    )
    assert collect_values(
        spark.sql(f"SHOW TABLES IN {quoted(table.schema)}"), "tableName"
    ) == ["numbers"]


def test_failed_table_swap_restores_original_table(spark, table, rows, monkeypatch):
    table.overwrite(rows((1, "a")), ["part"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        interrupt_publishing(
            patch, lambda altered_table, _: "write" in altered_table.name
        )
        table.overwrite(rows((2, "a")), ["part"])
    assert collect_rows(table.read()) == [(1, "a")]
    table.overwrite(rows((3, "b")), ["part"])
    assert collect_rows(table.read()) == [(3, "b")]
    assert collect_values(
        spark.sql(f"SHOW TABLES IN {quoted(table.schema)}"), "tableName"
    ) == ["numbers"]


def test_failed_first_write_does_not_create_table(table, rows):
    with pytest.raises(SimulatedCrash):
        table.overwrite(rows((1, "a")), check=interrupt)
    assert not table.exists()


def test_existing_reader_keeps_snapshot_after_overwrite(table, rows):
    table.overwrite(rows((1, "a")))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", col("n") + 1))
    assert (collect_values(snapshot_df, "n"), collect_values(table.read(), "n")) == (
        [1],
        [2],
    )


def test_replace_partitions_overwrites_adds_and_drops_only_targeted_partitions(
    table, rows
):
    table.overwrite(rows((1, "kept"), (2, "replaced"), (3, "emptied")), ["part"])
    unchanged_files = {path for path in files_of(table) if "part=kept" in path}
    table.replace_partitions(
        rows((4, "replaced"), (5, "added")), [{"part": "replaced"}, {"part": "emptied"}]
    )
    assert collect_rows(table.read()) == [(1, "kept"), (4, "replaced"), (5, "added")]
    assert unchanged_files and unchanged_files < files_of(table)


def test_partition_values_support_nulls_and_special_characters(table, rows):
    partition_values = [None, "a/b=c", "50% off", "it's", "${env:HOME}", "x\\y", "ユ"]
    table.overwrite(rows(*((1, value) for value in partition_values[:4])), ["part"])
    for n in (2, 3):
        table.replace_partitions(rows(*((n, value) for value in partition_values)))
        assert collect_rows(table.read()) == collect_rows(
            rows(*((n, value) for value in partition_values))
        )
    table.replace_partitions(rows(), table.partitions())
    assert table.partitions() == []


def test_add_partition_is_idempotent_and_registers_empty_partitions(spark, table):
    table.create(spark.range(0).withColumn("batch", lit(0)), ["batch"])
    table.add_partition(spark.range(2), "batch", 0)
    table.add_partition(spark.range(5), "batch", 0)
    table.add_partition(spark.range(0), "batch", 1)
    assert collect_rows(table.read()) == [(0, 0), (1, 0)]
    assert table.partitions() == [{"batch": "0"}, {"batch": "1"}]


def test_retry_completes_partial_write_of_nested_partitions(table, rows):
    table.create(rows().withColumn("batch", lit(0)), ["batch", "part"])
    table.replace_partitions(rows((1, "a")).withColumn("batch", lit(7)))
    table.replace_partitions(rows((1, "a"), (2, "b")).withColumn("batch", lit(7)))
    assert collect_rows(table.read(), "n", "part", "batch") == [
        (1, "a", 7),
        (2, "b", 7),
    ]


def test_add_partition_evolves_schema_and_fills_missing_columns_with_null(spark, table):
    table.create(spark.range(0).withColumn("batch", lit(0)), ["batch"])
    table.add_partition(spark.range(1), "batch", 0)
    table.add_partition(spark.range(1).selectExpr("'gold' AS tier"), "batch", 1)
    assert collect_rows(table.read(), "batch", "id", "tier") == [
        (0, 0, None),
        (1, None, "gold"),
    ]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_overwrite_rejects_existing_managed_table(table, rows, partition_by):
    rows((1, "a")).write.partitionBy(*partition_by).saveAsTable(table.sql_name)
    with pytest.raises(ValueError, match="not an external table"):
        table.overwrite(rows((2, "a")), partition_by)
    assert collect_values(table.read(), "n") == [1]


def test_replace_partitions_rejects_unpartitioned_table(table, rows):
    table.overwrite(rows((1, "a")))
    with pytest.raises(ValueError, match="has no partitions"):
        table.replace_partitions(rows((2, "a")))


def test_large_file_has_multiple_row_groups(spark, table):
    table.overwrite(
        spark.range(300_000, numPartitions=1).selectExpr(
            "sha2(string(id), 512) AS text"
        )
    )
    (path,) = files_of(table)
    assert pq.read_metadata(path.removeprefix("file://")).num_row_groups > 1


def test_list_superseded_folders_returns_only_unreferenced_folders(table, rows):
    table.overwrite(rows((1, "a"), (2, "b")), ["part"])
    (old_folder,) = {
        path.rpartition("/")[0] for path in files_of(table) if "part=a" in path
    }
    table.replace_partitions(rows((3, "a")))
    (superseded_folder,) = collect_values(list_superseded_folders(table), "folder")
    assert superseded_folder.split("/")[-2:] == old_folder.split("/")[-2:]


def test_warehouse_can_be_reopened_by_schema_name(spark, tmp_path, rows):
    schema = make_unique_name("test")
    warehouse_dir = tmp_path / "with space"
    Warehouse.open(spark, SESSION_CATALOG, schema, str(warehouse_dir))[
        "numbers"
    ].overwrite(rows((1, "a")), ["part"])
    table = Warehouse.open(spark, SESSION_CATALOG, schema)["numbers"]
    table.replace_partitions(rows((2, "a")))
    assert collect_values(
        spark.sql(f"SELECT n FROM {SESSION_CATALOG}.{schema}.numbers"), "n"
    ) == [2]
    assert len(list(warehouse_dir.glob("numbers/*/part=a/*.parquet"))) == 2
    table.merge_partitions(rows((3, "b")).drop("part"), [], into={"part": "b"})
    assert collect_rows(table.read()) == [(2, "a"), (3, "b")]


def test_unsupported_catalog_is_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="only spark_catalog"):
        Warehouse.open(spark, "elsewhere", "sales", str(tmp_path / "sales"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "text",
    [None, "", "it's", "back\\slash\\", "${env:HOME}", "line\nbreak", "100%_\\%"],
)
def test_sql_literal_round_trips(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
