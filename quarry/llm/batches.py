"""Vectorised text primitives over Arrow string columns.

A word is a maximal run of digits, ASCII letters and characters beyond ASCII;
words are compared without regard to the case of A-Z.  Words are represented
by 64-bit hashes: a polynomial over random byte values, so that all words of a
batch are hashed with a handful of NumPy calls.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quarry.session import work_path

CHUNK_BYTES = 1 << 18
#: Rows are handed on in slices of about this much text, which bounds a worker's memory.
SLICE_BYTES = 1 << 20
#: Session setting that cuts the batches between Spark and its Python workers by size.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[ord("0"):ord("9") + 1] = True
WORD_BYTE[ord("A"):ord("Z") + 1] = True
WORD_BYTE[ord("a"):ord("z") + 1] = True
WORD_BYTE[0x80:] = True


def random_values(seed: int, shape) -> np.ndarray:
    """Odd 64-bit numbers that depend on ``seed`` only."""
    draws = np.random.default_rng(seed).integers(0, 1 << 63, shape, dtype=np.uint64)
    return draws * np.uint64(2) + np.uint64(1)


BYTE_VALUE = random_values(1, 256)
BYTE_VALUE_FOLDED = BYTE_VALUE.copy()
BYTE_VALUE_FOLDED[ord("A"):ord("Z") + 1] = BYTE_VALUE[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``; entry i covers its first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte range [start, end), equal for equal bytes."""
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets; null rows are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``size`` bytes, one row at least."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
        high = min(rows, max(low + 1, high))
        yield low, high
        low = high


def _cut(data: np.ndarray, low: int) -> int:
    """End of a chunk from ``low`` that doesn't split a word."""
    high = min(len(data), low + CHUNK_BYTES)
    if high == len(data) or not WORD_BYTE[data[high]]:
        return high
    gaps = np.flatnonzero(~WORD_BYTE[data[low:high]])
    if len(gaps):
        return low + int(gaps[-1]) + 1
    gaps = np.flatnonzero(~WORD_BYTE[data[high:]])
    return high + int(gaps[0]) if len(gaps) else len(data)


def word_chunks(data: np.ndarray, offsets: np.ndarray):
    """Yields (position of the chunk, its hash sums, word starts, word ends).

    Starts and ends count from the chunk; words never cross a row's border.
    """
    low = 0
    while low < len(data):
        high = _cut(data, low)
        chunk = data[low:high]
        word = WORD_BYTE[chunk]
        first = word.copy()
        first[1:] &= ~word[:-1]
        last = word.copy()
        last[:-1] &= ~word[1:]
        borders = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        first[borders] = word[borders]
        borders = borders[borders > 0] - 1
        last[borders] = word[borders]
        yield (low, prefix_sums(chunk, BYTE_VALUE_FOLDED),
               np.flatnonzero(first), np.flatnonzero(last) + 1)
        low = high


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each row's offsets into them."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, sums, starts, ends in word_chunks(data, offsets):
        hashes.append(range_hashes(sums, starts, ends))
        places.append(starts + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each row's offsets into them.

    A row of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(rows)
    each = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(each)])
    full = np.zeros(len(words), np.uint64)
    for j in range(size):
        full[:len(words) - j] += words[j:] * powers(_BASE, size)[j]
    starts = np.ones(len(words), bool)
    for j in range(1, size):  # the last starts of a row reach into the next one
        starts[np.maximum(rows[1:] - j, rows[:-1])[counts > 0]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        low, high = rows[row], rows[row + 1]
        full[low] = (words[low:high] * powers(_BASE, size)[:high - low]).sum(dtype=np.uint64)
    starts[rows[:-1][counts > 0]] = True
    return mix(full[starts]), out


def text_slices(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``SLICE_BYTES`` of text in column ``place``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
    for low, high in row_ranges(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), SLICE_BYTES):
        yield batch.slice(low, high - low)


def bound_batches(spark: SparkSession) -> None:
    """Have batches end after ``BATCH_BYTES``, unless the session sets another size.

    By rows alone, ten thousand long texts make a batch, which the executor and its
    Python worker both hold.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def give_back_memory() -> None:
    """Return freed memory to the system, which a long-lived process otherwise keeps.

    Python workers and the driver outlive the step that needed it.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # GNU systems only
        trim(0)


def with_columns_of(df: DataFrame, text: str, fields: list[StructField],
                    compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with new columns that ``compute`` derives from batches of ``text``.

    All other columns pass through as they are; the new fields come last.
    """
    place = df.columns.index(text)
    bound_batches(df.sparkSession)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, place):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *compute(part.column(place))],
                    names=[*part.schema.names, *(f.name for f in fields)])

    return df.mapInArrow(run, StructType([*df.schema.fields, *fields]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the cluster's shared work folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    return Scratch(df.sparkSession).store(df, name)


class Scratch:
    """Tables that an operator writes on its way and removes once they are used up."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: dict[str, str] = {}
        bound_batches(spark)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = work_path(self.spark, "llm", f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(path)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object stored; nothing may read them later."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
