"""Arrow batches as blocks of UTF-8 bytes that numpy can work on.

Tasks read texts through Arrow. These helpers cut a batch into pieces of a
bounded number of text bytes, so that a task's memory follows the piece, not
the batch, and expose a text column as one byte array with row offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.workspace import fresh_dir

BLOCK_BYTES = 4 << 20

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table under the session's shared folder and read back; cuts lineage for lost executors."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a text or binary column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``limit`` bytes of ``column``; a longer text gets a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(n: int, factor: int = _FACTOR) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2^64, kept for the next call."""
    if len(_powers.get(factor, ())) < n:
        steps = np.full(n + n // 4 + 1, factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps, dtype=np.uint64)
    return _powers[factor][:n]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``data``, one more than its bytes, from which any substring's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=sums[1:], dtype=np.uint64)
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end); equal substrings hash alike wherever they stand."""
    back = powers(len(sums), _INVERSE)[starts]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all substrings of ``width`` bytes, good in their upper bits."""
    sums = prefix_hashes(data)
    h = (sums[width:] - sums[:-width]) * powers(len(sums), _INVERSE)[: len(sums) - width]
    h ^= h >> np.uint64(32)
    h *= _MIX_2
    return h
