"""Limit task resource usage outside the JVM heap (Python memory and local disk), regardless of text length."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cupel.session import get_shared_folder

BLOCK_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_TRANSFER_BYTES = 256 << 10
_CHUNK_LENGTH = 1 << 15


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    The default is up to 64 MB per batch, and both the JVM and Python hold copies that the heap size doesn't cover.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, _TRANSFER_BYTES)


def release_memory() -> None:
    """Release unused memory from Arrow's allocator to the OS. In a `frugal` task, NumPy shares this allocator."""
    pa.default_memory_pool().release_unused()


def frugal(work: Callable[[Iterator], Iterable]) -> Callable[[Iterator], Iterator]:
    """Wrap a task so that Arrow shares NumPy's allocator and unused memory is released to the OS when it ends.

    Spark reuses Python workers across jobs, so each allocator would otherwise retain its peak allocation.
    """

    @wraps(work)
    def wrapper(batches: Iterator) -> Iterator:
        previous_pool = pa.default_memory_pool()
        release_memory()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from work(batches)
        finally:
            release_memory()
            pa.set_memory_pool(previous_pool)

    return wrapper


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, since Spark only deletes the shuffle files of finished jobs after a GC."""
    spark.sparkContext._jvm.System.gc()


def checkpoint_and_free(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in the shared folder and immediately delete its upstream shuffle files."""
    checkpoint_dir = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    checkpointed = df.checkpoint()
    rdd = df._jdf.queryExecution().toRdd()
    # Spark only cleans up dependencies it has resolved, and toDebugString() resolves the whole lineage.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(True)
    return checkpointed


def block_ranges(
    sizes: pa.Array, budget: int = BLOCK_BYTES, used: int = 0
) -> Iterator[slice]:
    """Yield consecutive row slices whose summed `sizes` exceed `budget` by less than one row.

    `used` is the part of the first slice's budget already consumed by earlier rows.
    """
    lengths = sizes.fill_null(0).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths + used
    block_starts = np.flatnonzero(np.diff(offsets // budget, prepend=-1)).tolist()
    for start, stop in zip(block_starts, [*block_starts[1:], len(sizes)]):
        yield slice(start, stop)


def apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], values: np.ndarray
) -> np.ndarray:
    """Map each column of `values` to an integer with `func`, in fixed-size chunks to bound intermediate arrays."""
    result = np.empty(values.shape[-1], np.int64)
    for start in range(0, len(result), _CHUNK_LENGTH):
        result[start : start + _CHUNK_LENGTH] = func(
            values[..., start : start + _CHUNK_LENGTH]
        )
    return result
