"""Word-level helpers shared by the text operators.

Texts reach Python as UTF-8 bytes, so words split on ASCII white space and
lower-casing A-Z are one C call each.  Word hashes come from a memo of
bounded size, so memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT = "_whole_text"
MEMO_WORDS = 200_000
SLICE_BYTES = 1 << 20


class Memo(dict):
    """``word -> value`` computed on first sight.

    After ``limit`` new entries the table becomes the old one and a fresh one
    starts; words still in use move over, so at most ``2 * limit`` are held.
    """

    def __init__(self, compute: Callable[[bytes], object], limit: int = MEMO_WORDS):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.old: dict = {}

    def __missing__(self, word: bytes):
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        value = self.old.get(word)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value


def word_hashes(memo: Memo, words: list[bytes]) -> np.ndarray:
    """64-bit hashes of ``words`` in order."""
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def hash_memo() -> Memo:
    """A memo of plain 64-bit word hashes, the same in every process."""
    return Memo(xxhash.xxh64_intdigest)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches so that each slice holds about ``SLICE_BYTES`` of text (one row at least).

    Yields the slice and its texts as bytes; a null text is empty.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        start = 0
        while start < len(column):
            stop = int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), len(column))
            yield batch.slice(start, stop - start), [t or b"" for t in column.slice(start, stop - start).to_pylist()]
            start = stop


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the ordered pair (left, right), element by element."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x7F4A7C15) + (left >> np.uint64(29)))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none when there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    out = hashes[:count]
    for shift in range(1, size):
        out = combine(out, hashes[shift : shift + count])
    return out


def append_columns(
    docs: DataFrame,
    start: Callable[[], Callable[[list[bytes]], dict[str, pa.Array | np.ndarray | list]]],
    schema: str,
    keep: list[str] | None = None,
    text: str = "text",
    beside: str | None = None,
) -> DataFrame:
    """Add columns computed from each whole text, without a shuffle.

    ``start`` runs once per task and returns the function that turns a slice
    of texts into the new columns named in ``schema``.  ``keep`` names the
    columns of ``docs`` to return (all by default); a kept column with the
    name of a new one gives way to it.  ``beside`` names one more column whose
    values ``start``'s function takes as a second argument.
    """
    added = docs.sparkSession.createDataFrame([], schema).schema
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    out = StructType([docs.schema[c] for c in kept] + added.fields)
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part, texts in text_slices(batches, TEXT):
            new = work(texts, part.column(len(kept) + 1).to_pylist()) if beside else work(texts)
            columns = [part.column(i) for i in range(len(kept))]
            columns += [pa.array(new[f.name], f.type) for f in types]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added.names])

    more = [F.col(f"`{text}`").cast("string").alias(TEXT)] + ([F.col(f"`{beside}`").alias("_beside")] if beside else [])
    source = docs.select(*[F.col(f"`{c}`") for c in kept], *more)
    return source.mapInArrow(run, out)
