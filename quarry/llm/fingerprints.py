"""Locality-sensitive fingerprints of texts.

All triplets of neighbouring bytes are hashed into buckets and counted.  The
fingerprint holds, for every bucket, the quartile that its count falls into, and
the text's length on a logarithmic scale.  Small edits move few counts across a
quartile, so the difference of two fingerprints grows with that of the texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm import batches
from quarry.sources.tables import table_path

BUCKETS = 256
MOST_LENGTH_STEPS = 32
CHUNK = 1 << 20

_MIX = np.random.default_rng(5).permuted(np.tile(np.arange(256, dtype=np.uint8), (3, 1)), axis=1)


def bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte triplets, one line of buckets per text."""
    counts = np.zeros((len(offsets) - 1) * BUCKETS, np.int64)
    for low in range(0, len(data) - 2, CHUNK):
        part = data[low:low + CHUNK + 2]
        hashed = _MIX[0][part[:-2]] ^ _MIX[1][part[1:-1]]
        hashed = _MIX[2][hashed ^ part[2:]]
        first = np.arange(low, low + len(hashed))
        row = np.searchsorted(offsets, [low, low + len(hashed)], "right") - 1
        edges = np.clip(offsets[row[0]:row[1] + 2], low, low + len(hashed)) - low
        owner = np.repeat(np.arange(row[0], row[0] + len(edges) - 1), np.diff(edges))
        inside = first + 3 <= offsets[np.minimum(owner + 1, len(offsets) - 1)]
        counts += np.bincount((owner * BUCKETS + hashed)[inside], minlength=len(counts))
    return counts.reshape(-1, BUCKETS)


def digests(texts: pa.Array) -> np.ndarray:
    """Fingerprints as bytes: a length step and a quartile (0 to 3) per bucket."""
    data, offsets = batches.text_bytes(texts)
    out = np.zeros((len(texts), BUCKETS + 1), np.uint8)
    out[:, 0] = np.minimum(np.log(np.maximum(np.diff(offsets), 1)) / np.log(1.3), 255)
    for low, high in batches.row_ranges(offsets, CHUNK):
        counts = bucket_counts(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        ordered = np.sort(counts, axis=1)
        for quarter in (1, 2, 3):
            out[low:high, 1:] += counts > ordered[:, quarter * BUCKETS // 4 - 1, None]
    return out


def to_text(digest: np.ndarray) -> list[str]:
    """Two hexadecimal digits of length, then two bits per bucket."""
    codes = digest[:, 1:].reshape(len(digest), -1, 4)
    packed = codes[..., 0] << 6 | codes[..., 1] << 4 | codes[..., 2] << 2 | codes[..., 3]
    return [bytes([size]).hex() + line.tobytes().hex() for size, line in zip(digest[:, 0], packed)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal fingerprints, 0 for the largest difference.

    The difference adds up the buckets' distances in quartiles and the lengths'
    distance in steps, of which at most ``MOST_LENGTH_STEPS`` count.
    """
    gap = np.abs(a.astype(np.int64) - b)
    difference = gap[:, 1:].sum(axis=1) + np.minimum(gap[:, 0], MOST_LENGTH_STEPS)
    return 1 - difference / (3 * BUCKETS + MOST_LENGTH_STEPS)


def edited(text: str, following: str) -> str:
    """``text`` whose last quarter of characters gives way to the beginning of another text."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compare(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    changed = [edited(a, b) for a, b in zip(texts, following)]
    own, new, after = (digests(pa.array(x, pa.large_string())) for x in (texts, changed, following))
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
            pa.array(to_text(own), pa.string()), pa.array(to_text(new), pa.string()),
            pa.array(likeness(own, new)), pa.array(likeness(own, after))]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of their edited forms, and how alike they are.

    The edit needs the next document by id.  Texts are sorted across the
    cluster; every partition compares neighbours as they stream by, and its
    first text is joined to the last one of the partition before it.
    Null texts are empty; after the last document comes the first.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    names = [field.split()[0] for field in RESULT.split(", ")]

    def open_end(doc_id, text, is_last):
        return pa.RecordBatch.from_arrays(
            [pa.array([doc_id], pa.int64()), *(pa.nulls(1, t) for t in (
                pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())),
             pa.array([text]), pa.array([is_last]), pa.array([TaskContext.get().partitionId()], pa.int32())],
            names=[*names, "open_text", "is_last", "part"])

    def neighbours(stream):
        held = None
        for batch in stream:
            ids, own = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if held is None and ids:
                yield open_end(ids[0], own[0], False)
            elif ids:
                ids, own = [held[0], *ids], [held[1], *own]
            for low in range(0, len(ids) - 1, 256):
                high = min(low + 256, len(ids) - 1)
                done = _compare(ids[low:high], own[low:high], own[low + 1:high + 1])
                yield pa.RecordBatch.from_arrays(
                    [*done, *(pa.nulls(high - low, t) for t in (pa.string(), pa.bool_(), pa.int32()))],
                    names=[*names, "open_text", "is_last", "part"])
            held = (ids[-1], own[-1]) if ids else held
        if held is not None:
            yield open_end(*held, True)

    def link(stream):
        for batch in stream:
            yield pa.RecordBatch.from_arrays(_compare(*(batch.column(i).to_pylist() for i in range(3))), names=names)

    parts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        neighbours, RESULT + ", open_text string, is_last boolean, part int")
    parts = batches.stored(parts, "fingerprints")
    # One number per partition that has rows; the first one follows the last.
    lasts = parts.where("is_last").select("doc_id", "open_text", "part")
    numbers = lasts.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("follower"))
    firsts = parts.where("not is_last").select(F.col("part").alias("follower"), F.col("open_text").alias("next_text"))
    linked = lasts.join(numbers, "part").join(firsts, "follower").select("doc_id", "open_text", "next_text").mapInArrow(
        link, RESULT)
    return parts.where("is_last is null").select(*names).unionByName(linked)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return edited_likeness(spark.read.parquet(table_path(data_dir, "documents")))
