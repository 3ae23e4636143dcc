"""Removing passages that repeat earlier text byte for byte.

A byte goes if some string of ``SPAN`` bytes that covers it also starts earlier:
in a document of smaller id, or before it in the same one.

Equal strings must meet before they can be compared.  Every string of ``SPAN``
bytes is therefore filed under the least hashed ``GRAM``-byte piece inside it, a
choice that depends on the string alone; neighbouring strings mostly share it.
Only pieces that occur twice matter.  The strings filed under one piece are
brought together.  Where they differ, hashes rule out the strings that occur once,
and a suffix order of what is left finds which of them occur earlier.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import batches
from quarry.llm.suffix_order import suffix_order
from quarry.sources.tables import table_path

SPAN = 100
GRAM = 32
#: Text is gathered up to this size before its suffixes are ordered.
SORTED_BYTES = 1 << 16

_PLACE = np.uint64((1 << 24) - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` neighbours."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def filed_strings(data: np.ndarray, offsets: np.ndarray):
    """Yields (row, first start, number of starts, hash of the piece) of neighbouring strings."""
    for low in range(0, len(data) - SPAN + 1, batches.CHUNK_BYTES):
        part = data[low:low + batches.CHUNK_BYTES + SPAN - 1]
        n = len(part) - SPAN + 1
        sums = batches.prefix_sums(part, batches.BYTE_VALUE)
        pieces = np.arange(len(part) - GRAM + 1)
        hashes = batches.range_hashes(sums, pieces, pieces + GRAM)
        least = sliding_least(hashes & ~_PLACE | pieces.astype(np.uint64), SPAN - GRAM + 1) & _PLACE
        rows = np.searchsorted(offsets, [low, low + n - 1], "right") - 1
        edges = np.clip(offsets[rows[0]:rows[1] + 2], low, low + n) - low
        row = np.repeat(np.arange(rows[0], rows[0] + len(edges) - 1), np.diff(edges))
        whole = np.arange(low, low + n) + SPAN <= offsets[row + 1]
        change = np.ones(n + 1, bool)
        change[1:-1] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
        borders = np.flatnonzero(change)
        first, count = borders[:-1], np.diff(borders)
        keep = whole[first]
        first, count = first[keep], count[keep]
        yield row[first], low + first - offsets[row[first]], count, hashes[least[first].astype(np.int64)]


def _marks(docs: DataFrame) -> DataFrame:
    """``id``, ``start``, ``starts`` and ``piece`` of all strings, neighbours in one row."""

    def run(stream):
        for batch in stream:
            data, offsets = batches.text_bytes(batch.column(1))
            for row, start, count, piece in filed_strings(data, offsets):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row)), pa.array(start, pa.int64()),
                    pa.array(count, pa.int32()), pa.array(piece.view(np.int64))],
                    names=["id", "start", "starts", "piece"])

    return docs.mapInArrow(run, "id long, start long, starts int, piece long")


def _repeated(marks: DataFrame) -> DataFrame:
    """The rows of ``marks`` whose piece occurs in another row too."""

    def run(stream):
        held = None  # the last row so far, and whether its piece came before
        for batch in stream:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.concat_batches([held[0], batch])
            piece = batch.column(3).to_numpy()
            same = piece[1:] == piece[:-1]
            keep = np.concatenate([[held is not None and held[1]], same])
            keep[:-1] |= same
            held = batch.slice(batch.num_rows - 1), bool(keep[-1])
            yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1]))
        if held is not None and held[1]:
            yield held[0]

    return marks.repartition("piece").sortWithinPartitions("piece").mapInArrow(run, marks.schema)


def _strings(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The bytes that each row of ``marks`` covers."""
    wanted = marks.groupBy("id").agg(F.collect_list(F.struct("start", "starts", "piece")).alias("wanted"))

    def run(stream):
        for batch in stream:
            data, offsets = batches.text_bytes(batch.column("text"))
            data, lists = data.tobytes(), batch.column("wanted")
            bounds, items = lists.offsets.to_numpy(), lists.values
            start, starts = (items.field(i).to_numpy() for i in (0, 1))
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            chosen = slice(bounds[0], bounds[-1])
            begin = (offsets[row] + start[chosen]).tolist()
            end = (offsets[row] + start[chosen] + starts[chosen] + SPAN - 1).tolist()
            for low in range(0, len(row), 20_000):
                part = slice(low, low + 20_000)
                yield pa.RecordBatch.from_arrays([
                    items.field(2)[chosen][part], batch.column("id").take(pa.array(row[part])),
                    pa.array(start[chosen][part]),
                    pa.array([data[b:e] for b, e in zip(begin[part], end[part])], pa.binary())],
                    names=["piece", "id", "start", "bytes"])

    return docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(
        run, "piece long, id long, start long, bytes binary")


def recurring_parts(texts: list[bytes]) -> list[tuple[int, int, int]]:
    """(text, first, end) of the parts whose strings all have a hash that occurs twice.

    Equal strings have equal hashes, so no string outside these parts has an equal.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = np.zeros(max(len(data) - SPAN + 1, 0), np.uint64)
    for low in range(0, len(hashes), batches.CHUNK_BYTES):
        sums = batches.prefix_sums(data[low:low + batches.CHUNK_BYTES + SPAN - 1], batches.BYTE_VALUE)
        places = np.arange(len(sums) - SPAN)
        hashes[low:low + len(places)] = batches.range_hashes(sums, places, places + SPAN)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(hashes)]
    starts = np.arange(len(hashes))
    whole = starts + SPAN <= ends[owner]
    hashes, starts, owner = hashes[whole], starts[whole], owner[whole]
    order = np.argsort(hashes)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.sort(order[same[1:] | same[:-1]])
    if not len(twice):
        return []
    starts, owner = starts[twice], owner[twice]
    breaks = np.flatnonzero((np.diff(starts) > 1) | (np.diff(owner) > 0))
    low, high = np.append(0, breaks + 1), np.append(breaks, len(starts) - 1)
    text = owner[low]
    begins = (ends - sizes)[text]
    return list(zip(text.tolist(), (starts[low] - begins).tolist(), (starts[high] + SPAN - begins).tolist()))


def earlier_strings(texts: list[bytes]) -> list[tuple[int, int, int]]:
    """(text, first, end) of bytes in strings that also start in an earlier text or place."""
    parts = recurring_parts(texts)
    if not parts:
        return []
    sizes = np.array([end - first for _, first, end in parts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.zeros(int((sizes + 1).sum()), np.int64)  # zeros keep the parts apart
    for begin, (text, first, end) in zip(begins.tolist(), parts):
        joined[begin:begin + end - first] = np.frombuffer(texts[text], np.uint8)[first:end] + np.int64(1)
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    whole = np.arange(len(joined)) + SPAN <= (begins + sizes)[owner]
    order = suffix_order(joined)
    order = order[whole[order]]
    strings = np.lib.stride_tricks.sliding_window_view(joined.astype(np.int16), SPAN)
    new = np.ones(len(order), bool)
    for low in range(1, len(order), 1 << 14):
        part = slice(low, low + (1 << 14))
        new[part] = (strings[order[part]] != strings[order[low - 1:low - 1 + len(order[part])]]).any(axis=1)
    groups = np.flatnonzero(new)
    first = np.minimum.reduceat(order, groups)
    later = np.sort(order[order > np.repeat(first, np.diff(np.append(groups, len(order))))])
    if not len(later):
        return []
    breaks = np.flatnonzero((np.diff(later) > 1) | (np.diff(owner[later]) > 0))
    low, high = later[np.append(0, breaks + 1)], later[np.append(breaks, len(later) - 1)]
    part = owner[low]
    text, shift = np.array([(text, first) for text, first, _ in parts])[part].T
    shift = shift - begins[part]
    return list(zip(text.tolist(), (low + shift).tolist(), (high + shift + SPAN).tolist()))


def _spans(strings: DataFrame) -> DataFrame:
    """``id``, ``first`` and ``end`` of bytes to remove, from strings gathered by piece."""

    def run(stream):
        out, waiting, size = [], [], 0
        piece, group = None, {}

        def close():
            nonlocal size
            if len(group) > 1:  # one string alone has no earlier one
                waiting.extend((i, start, text) for text, (i, start) in group.items())
                size += sum(map(len, group))
            group.clear()

        def sort():
            nonlocal size
            for k, first, end in earlier_strings([text for _, _, text in waiting]) if waiting else ():
                i, start, _ = waiting[k]
                out.append((i, start + first, start + end))
            waiting.clear()
            size = 0

        def result():
            columns = list(zip(*out)) or [(), (), ()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "first", "end"])

        for batch in stream:
            for key, i, start, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if key != piece:
                    close()
                    piece = key
                    if size >= SORTED_BYTES:
                        sort()
                if text in group:
                    out.append((i, start, start + len(text)))
                else:
                    group[text] = (i, start)
            yield result()
        close()
        sort()
        yield result()

    return strings.repartition("piece").sortWithinPartitions("piece", "id", "start").mapInArrow(
        run, "id long, first long, end long")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones made one."""
    out = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((first, end))
    return out


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``spans`` (array of ``first``, ``end`` in bytes) of documents that repeat earlier text.

    Ids order the documents and must be unique; rows without one are left out.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    scratch = batches.Scratch(docs.sparkSession)
    marks = scratch.store(_repeated(_marks(docs)), "repeated-pieces")
    spans = batches.stored(_spans(_strings(docs, marks)).groupBy("id").agg(
        F.collect_list(F.struct("first", "end")).alias("spans")), "repeats")
    scratch.remove("repeated-pieces")
    return spans


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many go as repeats and in how many runs, and a digest of the rest.

    A null text is empty.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    spans = repeated_spans(docs)

    def run(stream):
        for batch in stream:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, at, kept, runs = (text or "").encode(), 0, [], merged(
                    [(s["first"], s["end"]) for s in found or ()])
                for first, end in runs:
                    kept.append(data[at:first])
                    at = end
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.join(spans, docs["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                                  "n_removed long, n_spans long, kept_sha256 string")
