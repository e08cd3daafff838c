"""Helpers for passing rows to Python in Arrow blocks whose size is independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

BLOCK_BYTES = 2**20


def blocks(batches: Iterable[Rows], max_bytes: int = BLOCK_BYTES) -> Iterator[Rows]:
    """Recursively split batches in half until each block fits in `max_bytes` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from blocks(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif len(batch):
            yield batch


def map_blocks(
    func: Callable[..., Sequence], result_type: str, *columns: Column
) -> Column:
    """Apply `func` to each block as an Arrow UDF. It takes one list per input column and returns one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks(batches):
            yield pa.array(
                func(*(field.to_pylist() for field in block.flatten())), arrow_type
            )

    args_struct = struct(
        *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return arrow_udf(process_batches, result_type).asNondeterministic()(args_struct)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no group spans two blocks. The caller must bound the group size."""
    pending: list[pa.RecordBatch] = []
    for block in blocks(batches, max_bytes):
        keys = block[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, block.slice(0, last_group_start)])
            pending = []
        pending.append(block.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
