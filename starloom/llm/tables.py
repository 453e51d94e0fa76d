"""Fixed-size count tables gathered from a whole corpus.

Each task fills its own numpy tables and emits them in compressed slices;
slices with the same position meet in one task, which folds them as they
arrive.  A table's size is set by its bucket count, never by the corpus, so
collecting and broadcasting the folded table is bounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 15
SCHEMA = "name string, slot int, data binary"


def emit(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The non-empty slices of a task's tables (64-bit integers)."""
    for name, table in tables.items():
        for slot in range(0, len(table), SLICE):
            part = table[slot : slot + SLICE]
            if part.any():
                data = zlib.compress(part.astype("<i8", copy=False).tobytes(), 1)
                yield pa.record_batch({"name": [name], "slot": pa.array([slot], pa.int32()), "data": [data]})


def gather(parts: DataFrame, sizes: dict[str, int], fold: Callable = np.add) -> dict[str, np.ndarray]:
    """Fold emitted slices into whole tables of ``sizes`` buckets.

    ``fold`` must not depend on order (``np.add``, ``np.bitwise_or``).
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, slot, data in zip(*(column.to_pylist() for column in batch.columns)):
                part = np.frombuffer(zlib.decompress(data), "<i8")
                if (name, slot) in held:
                    fold(held[name, slot], part, out=held[name, slot])
                else:
                    held[name, slot] = part.copy()
        for (name, slot), part in held.items():
            yield pa.record_batch(
                {"name": [name], "slot": pa.array([slot], pa.int32()), "data": [zlib.compress(part.tobytes(), 1)]}
            )

    tables = {name: np.zeros(size, np.int64) for name, size in sizes.items()}
    # the number of slots bounds the rows that reach the driver
    for name, slot, data in parts.repartition(F.col("name"), F.col("slot")).mapInArrow(merge, SCHEMA).collect():
        part = np.frombuffer(zlib.decompress(data), "<i8")
        tables[name][slot : slot + len(part)] = part
    return tables
