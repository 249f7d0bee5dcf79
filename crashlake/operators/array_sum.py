"""Distributed sum of per-task NumPy arrays, such as gradients, without collecting each one to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK_SIZE = 4096
_SCHEMA = "block long, values binary"


def sum_over_tasks(
    df: DataFrame,
    partition_func: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype=float,
) -> np.ndarray:
    """Apply ``partition_func`` to each partition's batches and return the element-wise sum of the results.

    The arrays are split into blocks that are shuffled and summed in parallel, so only the final sum is collected.
    """

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array(
            [block.astype(dtype).tobytes() for block in blocks.values()], pa.binary()
        )
        return pa.record_batch(
            {"block": pa.array(list(blocks), pa.int64()), "values": values}
        )

    def compute_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = partition_func(batches).ravel()
        yield to_record_batch(
            {
                start: flat[start : start + _BLOCK_SIZE]
                for start in range(0, len(flat), _BLOCK_SIZE)
            }
        )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(
                batch["block"].to_pylist(), batch["values"].to_pylist(), strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(values, dtype).astype(
                    float
                )
        yield to_record_batch(sums)

    blocks = (
        df.mapInArrow(compute_blocks, _SCHEMA)
        .repartition("block")
        .mapInArrow(sum_blocks, _SCHEMA)
        .toArrow()
    )
    total = np.zeros(math.prod(shape), dtype)
    for start, values in zip(
        blocks["block"].to_pylist(), blocks["values"].to_pylist(), strict=True
    ):
        total[start : start + _BLOCK_SIZE] = np.frombuffer(values, dtype)
    return total.reshape(shape)
