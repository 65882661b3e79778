"""Shuffle integer columns as compressed packets.

A Spark row takes about 20 bytes in a shuffle, several times the size of the word it would represent. To amortize
this overhead, each task packs many values into one row per target shard, and the receiver streams through those rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cupel.llm.memory import frugal

_SCHEMA = pa.schema({"shard": pa.int32(), "kind": pa.int32(), "payload": pa.binary()})
_SPARK_SCHEMA = "shard int, kind int, payload binary"
_PACKETS_PER_BATCH = 64
_MAX_UNMERGED_KEYS = 1 << 20


class Packet(NamedTuple):
    """A compressed payload, routed by `shard` and ordered by `kind` within that shard."""

    shard: int
    kind: int
    payload: bytes

    @classmethod
    def of(
        cls, shard: int, kind: int, keys: np.ndarray, *columns: np.ndarray
    ) -> "Packet":
        """Build a packet from ascending `keys`, which are delta-encoded, and additional columns of any length.

        Each column is split into byte planes (all first bytes, all second bytes, ...), which compress well separately.
        """
        arrays = [
            np.ascontiguousarray(values, "<i8").view("<u8")
            for values in (np.diff(keys, prepend=0), *columns)
        ]
        shapes = [
            ((int(values.max(initial=0)).bit_length() + 7) // 8, len(values))
            for values in arrays
        ]
        compressor = zstandard.ZstdCompressor(level=1).compressobj(
            size=sum(width * size for width, size in shapes)
        )
        parts = [bytes([len(arrays)]), np.array(shapes, "<u4").tobytes()]
        for values, (width, _) in zip(arrays, shapes):
            for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
                parts += [
                    compressor.compress(plane.tobytes()),
                    compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
        return cls(int(shard), kind, b"".join([*parts, compressor.flush()]))

    def columns(self) -> list[np.ndarray]:
        """Decode the keys and additional columns as 64-bit integer arrays."""
        shapes = np.frombuffer(
            self.payload, "<u4", 2 * self.payload[0], offset=1
        ).reshape(-1, 2)
        planes = np.frombuffer(
            zstandard.decompress(self.payload[1 + shapes.nbytes :]), np.uint8
        )
        arrays = []
        for width, size in shapes.tolist():
            values = np.zeros((size, 8), np.uint8)
            values[:, :width] = planes[: width * size].reshape(width, size).T
            arrays.append(values.view("<i8").ravel())
            planes = planes[width * size :]
        return [np.cumsum(arrays[0], out=arrays[0]), *arrays[1:]]


def to_packets(
    df: DataFrame, encode: Callable[[Iterator[pa.RecordBatch]], Iterable[Packet]]
) -> DataFrame:
    """Apply `encode` to each partition of `df` and return the resulting packets."""

    @frugal
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = iter(encode(batches))
        while chunk := list(islice(packets, _PACKETS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_SCHEMA)

    return df.mapInArrow(encode_partition, _SPARK_SCHEMA)


def iter_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[Packet]:
    for batch in batches:
        for shard, kind, payload in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["payload"]
        ):
            yield Packet(shard, kind, payload.as_py())


def deliver(packets: DataFrame, num_shards: int) -> DataFrame:
    """Shuffle each shard, 0 to `num_shards - 1`, into its own partition, sorted by `kind`."""
    return packets.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "kind"
    )


def map_shards(
    packets: DataFrame,
    num_shards: int,
    func: Callable[[int, Iterator[Packet]], Iterable[Packet]],
) -> DataFrame:
    """Shuffle `packets` by shard, apply `func` to each shard's id and packet stream, and return its output packets."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
        for shard, shard_packets in groupby(iter_packets(batches), attrgetter("shard")):
            yield from func(shard, shard_packets)

    return to_packets(deliver(packets, num_shards), process_partition)


def group_indexes_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct id in `shard_ids` with the ascending indexes at which it occurs."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shard_ids)
    distinct_ids = np.flatnonzero(sizes)
    return zip(distinct_ids.tolist(), np.split(order, np.cumsum(sizes[distinct_ids])))


def partial_sums(
    tables: Iterable[Sequence[np.ndarray]], max_keys: int = _MAX_UNMERGED_KEYS
) -> Iterator[list[np.ndarray]]:
    """Sum the value columns of `tables` by key (the first column), yielding tables with sorted, distinct keys.

    To bound memory, a partial aggregate is flushed once it exceeds `max_keys`, so a key may appear in several outputs.
    """
    buffer, num_unmerged = [], 0
    for table in tables:
        buffer.append(table)
        num_unmerged += len(table[0])
        if num_unmerged > max_keys:
            buffer, num_unmerged = [_merged(buffer)], 0
            if len(buffer[0][0]) > max_keys:
                yield buffer.pop()
    if buffer:
        yield _merged(buffer)


def _merged(tables: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    keys, *value_columns = map(np.concatenate, zip(*tables))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return [
        keys[group_starts],
        *(np.add.reduceat(values[order], group_starts) for values in value_columns),
    ]
