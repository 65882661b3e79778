"""Joins whose smaller side grows with the data must use skew join optimization once it is too large to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from cupel.jobs import country_silver
from cupel.operators.layout import split_files_by_column
from cupel.operators.naive_bayes import NaiveBayes
from cupel.queries.country_tables import read_feed
from cupel.session import SHUFFLE_PARTITIONS, materialize, clone_session
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse
from tests.compare import get_query_plan

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds low enough to detect skew in the test data."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        SHUFFLE_PARTITIONS: 50,
    }
    return clone_session(spark, conf)


@pytest.fixture(scope="module")
def rows(session):
    return session.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 2000)) AS key"
    )


def assert_complete_and_skew_optimized(joined_df: DataFrame) -> None:
    assert len(joined_df.collect()) == NUM_ROWS
    assert "skew=true" in get_query_plan(joined_df)


def test_naive_bayes_predict_handles_skewed_feature(rows):
    classifier = NaiveBayes(["even", "odd"], array("key"), lit(1))
    model = classifier.train(
        rows.withColumn("parity", expr("if(id % 2 = 0, 'even', 'odd')")), "parity"
    )
    assert_complete_and_skew_optimized(
        classifier.predict(materialize(model, "model"), rows, ["id"])
    )


def test_split_files_by_column_handles_skewed_key(rows):
    assert_complete_and_skew_optimized(
        split_files_by_column(
            rows.withColumn("part", lit(0)), ["part"], "key", rows_per_file=1000
        )
    )


def test_publish_by_file_handles_skewed_export_file(
    session, rows, small_dir, monkeypatch
):
    written_dfs = {}
    original_overwrite = Table.overwrite

    def spy_overwrite(table, df):
        written_dfs[table.name] = df
        original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    # The email address is fictitious.
    valid_column_exprs = [
        "string(id) AS customer_id",
        "'US' AS country",
        "'someone@example.com' AS email",
    ]
    records_df = rows.selectExpr(
        "id AS record_id", "key AS export_file", *valid_column_exprs
    )
    feed_df = records_df.unionByName(
        read_feed(session, small_dir).limit(0), allowMissingColumns=True
    )
    country_silver.publish_by_file(Warehouse.scratch(session, "test"), feed_df)
    assert_complete_and_skew_optimized(written_dfs["published_rows"])
