from types import SimpleNamespace

import pytest

from cupel.session import (
    LISTING_PARALLELISM,
    limit_listing_parallelism,
    run_concurrently,
    get_shared_folder,
    make_work_path,
)
from tests.compare import SimulatedCrash, interrupt


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub of a cluster SparkSession. The URLs in these tests are fictitious."""
    spark_context = SimpleNamespace(
        master="spark://cluster.test:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_work_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster.test/shared/"}
    )
    first_path = make_work_path(session, "job")
    second_path = make_work_path(session, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs://cluster.test/shared/job_"
    )


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_explicit_listing_parallelism_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(LISTING_PARALLELISM, 5000)
    limit_listing_parallelism(session)
    assert session.conf.get(LISTING_PARALLELISM) == "5000"


def test_run_concurrently_preserves_order_and_waits_for_all_actions_before_raising(
    spark,
):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    results = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(
            spark, interrupt, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
