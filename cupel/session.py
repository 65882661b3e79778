"""SparkSession setup, shared work folders and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch of a refresh runs the same plans, so cache their generated code and share it between streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which the code for converting a wide CSV would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}

_MAX_THREADS = 8
# Use a lower bound because a cluster that is still starting reports very few cores.
_MIN_LISTING_PARALLELISM = 32


def get_local_settings(cores: int) -> dict[str, str]:
    """Return settings tuned for small datasets on a single machine. Do not use them on a cluster."""
    return {
        SHUFFLE_PARTITIONS: str(cores),
        # Listing local files on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("cupel").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone `spark` with `settings` as overrides, without affecting other jobs in the original session."""
    session = spark.newSession()
    base_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**base_settings, **settings}.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for the expected data volume."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to about one task per core, unless the session already sets a limit.

    By default Spark launches one task per path, up to 10,000, and task startup takes far longer than the listing.
    """
    if spark.conf.get(LISTING_PARALLELISM, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM,
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM),
        )


def make_unique_name(prefix: str) -> str:
    """Return a folder, schema or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, without creating it."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder on any Hadoop-compatible file system."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a work folder and read it back. The result survives executor loss and has a known size."""
    path = make_work_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shared_folder(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`, which every executor can reach. A local session without it gets a temporary one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return spark.sparkContext.getCheckpointDir()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Wait for all actions to finish, then raise the first error, if any.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
