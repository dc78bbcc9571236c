"""Integer columns packed into compressed blocks, so a shuffle moves a few bytes per token instead of a row."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from txrisk.llm.words import iter_chunk_slices
from txrisk.session import get_shuffle_partitions

PACKED_BLOCK_SCHEMA = "address long, payload binary"
_HEADER_FORMAT = "<3Q"


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize unsigned integer columns with variable-length encoding and zstd, delta-encoding the first."""
    first, *others = (column.astype(np.uint64, copy=False) for column in columns)
    values = np.concatenate([np.diff(first, prepend=np.uint64(0)), *others])
    byte_planes = []
    while len(values):
        has_more_bytes = values > 255
        byte_planes += [values.astype(np.uint8), np.packbits(has_more_bytes)]
        values = values.take(np.flatnonzero(has_more_bytes)) >> 8
    packed = b"".join(byte_planes)
    return struct.pack(
        _HEADER_FORMAT, len(columns), len(first), len(packed)
    ) + pa.compress(packed, "zstd", asbytes=True)


def unpack_columns(payload: bytes) -> np.ndarray:
    """Decode one block into a matrix with one row per packed column."""
    num_columns, num_rows, uncompressed_size = struct.unpack_from(
        _HEADER_FORMAT, payload
    )
    packed = np.frombuffer(
        pa.decompress(
            payload[struct.calcsize(_HEADER_FORMAT) :], uncompressed_size, "zstd"
        ),
        np.uint8,
    )
    count, byte_planes = num_columns * num_rows, []
    while count:
        end = count + (count + 7) // 8
        continuation_indices = np.flatnonzero(
            np.unpackbits(packed[count:end]).view(bool)
        )
        byte_planes.append((packed[:count], continuation_indices))
        packed = packed[end:]
        count = len(continuation_indices)
    values = np.empty(0, np.uint64)
    for low, continuation_indices in reversed(byte_planes):
        high, values = values << 8, low.astype(np.uint64)
        values[continuation_indices] |= high
    values = values.reshape(num_columns, num_rows)
    np.cumsum(values[0], out=values[0])
    return values


def unpack_and_concat(
    payloads: Iterable[pa.BinaryScalar], num_columns: int = 0
) -> np.ndarray:
    """Decode and concatenate blocks, returning ``num_columns`` empty columns if there are none."""
    return np.hstack(
        [unpack_columns(payload.as_py()) for payload in payloads]
        or [np.empty((num_columns, 0), np.uint64)]
    )


@dataclass(frozen=True)
class BlockShuffler:
    """Shuffles rows to integer addresses, in blocks that stay large regardless of the number of addresses.

    A task emits at most ``fan_out`` blocks at a time, each covering a range of ``stride`` addresses. If
    ``stride`` is greater than one, relay stages merge each range's blocks and split them again recursively.
    """

    stride: int
    fan_out: int

    @classmethod
    def to(cls, num_addresses: int, fan_out: int) -> BlockShuffler:
        stride = 1
        while stride * fan_out < num_addresses:
            stride *= fan_out
        return cls(stride, fan_out)

    def parcels(self, addresses: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack rows into one block per address range, preserving row order. Runs inside a task."""
        range_ids = addresses.astype(np.int64)
        if self.stride > 1:
            range_ids, columns = range_ids // self.stride, (
                *columns,
                range_ids % self.stride,
            )
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))),
            kind="stable",
        )
        starts = np.flatnonzero(np.diff(range_ids[order], prepend=-1))
        payloads = [
            pack_columns(*[column.take(rows) for column in columns])
            for rows in np.split(order, starts)[1:]
        ]
        base_addresses = range_ids[order[starts]] * self.stride
        return pa.record_batch(
            {"address": base_addresses, "payload": pa.array(payloads, pa.binary())}
        )

    def delivered(self, blocks: DataFrame) -> DataFrame:
        """Route the blocks built by ``parcels`` through relay stages until each targets a single address."""
        if self.stride == 1:
            return blocks
        next_stage = replace(self, stride=self.stride // self.fan_out)
        num_partitions = get_shuffle_partitions(blocks.sparkSession)

        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                base_addresses, starts, counts = np.unique(
                    batch["address"], return_index=True, return_counts=True
                )
                for base_address, payloads in zip(
                    base_addresses, map(batch["payload"].slice, starts, counts)
                ):
                    for chunk in iter_chunk_slices(payloads):
                        *columns, offsets = unpack_and_concat(payloads[chunk])
                        yield next_stage.parcels(
                            base_address + offsets.view(np.int64), *columns
                        )

        # Salt each range across enough relays to keep all tasks busy. The salt comes from the source partition
        # id, because a retried task emits the same rows but may pack them into different blocks.
        salted = blocks.withColumn(
            "relay", spark_partition_id() % min(num_partitions, self.stride)
        )
        shuffled = salted.repartition(
            num_partitions, "address", "relay"
        ).sortWithinPartitions("address")
        return next_stage.delivered(
            shuffled.mapInArrow(split_blocks, PACKED_BLOCK_SCHEMA)
        )
