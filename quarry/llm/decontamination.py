"""Finding benchmark passages in training text with a positional inverted index.

The index is a table of segments.  A segment covers a few megabytes of
documents and stores, for every distinct word, the sorted list of positions
where it occurs.  To find a phrase, the list of its rarest word gives the
candidate places; the lists of the other words, shifted by their offsets in the
phrase, are intersected with them.  Segments are searched independently, so
neither building nor searching shuffles text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from quarry.llm import batches
from quarry.sources.tables import table_path

WINDOW = 13
SLOP = 2
SEGMENT_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
#: Phrases, and candidate places, that are looked at together; bounds a task's memory.
PHRASES = 1 << 14
CANDIDATES = 1 << 18
#: Free positions between documents, so that no phrase reaches across.
GAP = 2 * WINDOW + 2 * SLOP


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its documents, their words' offsets and the postings.

    ``terms`` holds the distinct word hashes in ascending order; the positions
    of term i are ``postings[lists[i]:lists[i + 1]]``.  A null text has no
    words.
    """
    id_type = docs.schema[doc_id].dataType
    schema = StructType([
        StructField("segment", LongType()), StructField("doc_ids", ArrayType(id_type)),
        *(StructField(name, BinaryType()) for name in ("rows", "terms", "lists", "postings"))])

    def run(stream):
        segment = TaskContext.get().partitionId() << 32
        for batch in stream:
            data, offsets = batches.text_bytes(batch.column(1))
            for low, high in batches.row_ranges(offsets, SEGMENT_BYTES):
                part = data[offsets[low]:offsets[high]]
                words, rows = batches.word_hashes(part, offsets[low:high + 1] - offsets[low])
                places = np.arange(len(words)) + GAP * np.repeat(np.arange(high - low), np.diff(rows))
                terms, lists, postings = invert(words, places)
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()),
                                             batch.column(0).slice(low, high - low)),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (rows, terms, lists, postings)),
                ], names=schema.names)
                segment += 1

    return docs.select(doc_id, text).mapInArrow(run, schema)


def invert(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, the offsets of their lists, and the ascending positions."""
    order = np.argsort(words)
    ordered = words[order]
    first = np.ones(len(words), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    keys = np.sort(((np.cumsum(first) - 1) << 32) | places[order])
    return (ordered[first], np.append(np.flatnonzero(first), len(words)).astype(np.int32),
            (keys & 0xFFFFFFFF).astype(np.uint32))


def item_windows(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Word hashes of all items, and the first word, length and item of every window."""
    words, rows = batches.word_hashes(*batches.text_bytes(texts))
    sizes = np.diff(rows)
    each = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    items = np.repeat(np.arange(len(sizes)), each)
    starts = np.arange(len(items)) + np.repeat(rows[:-1] - np.cumsum(each) + each, each)
    return words, starts.astype(np.int32), np.minimum(sizes, window)[items].astype(np.int32), items.astype(np.int32)


def search_segment(terms, lists, postings, windows, window, slop):
    """Yields places where phrases occur: (phrase, position, exact) for every match.

    Every word must lie within ``slop`` words of its place in the phrase,
    counted from the phrase's rarest word; ``exact`` marks literal matches.
    Phrases are taken in parts, so memory doesn't grow with the number of items.
    """
    words, starts, lengths, _ = windows
    if not len(terms):
        return
    keys = (np.repeat(np.arange(len(terms)), np.diff(lists)) << 32) | postings
    for low in range(0, len(starts), PHRASES):
        inside = np.arange(window)
        real = inside < lengths[low:low + PHRASES, None]
        phrases = words[np.minimum(starts[low:low + PHRASES, None] + inside, len(words) - 1)]
        at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
        sizes = np.where(terms[at] == phrases, lists[at + 1] - lists[at], 0)
        order = np.argsort(np.where(real, sizes, np.iinfo(np.int64).max), axis=1, kind="stable")
        alive = np.flatnonzero((sizes > 0).all(axis=1, where=real))
        totals = np.cumsum(sizes[alive, order[alive, 0]])
        for part in np.split(alive, np.flatnonzero(np.diff(totals // CANDIDATES)) + 1):
            phrase, place, exact = _intersected(part, at, real, order, sizes, lists, postings, keys, slop)
            yield low + phrase, place, exact


def _intersected(alive, at, real, order, sizes, lists, postings, keys, slop):
    """Matches of the phrases ``alive``: places of their rarest words that the other lists confirm."""
    rarest = order[alive, 0]
    count = sizes[alive, rarest]
    phrase = np.repeat(alive, count)
    begin = lists[at[alive, rarest]] - (np.cumsum(count) - count)
    place = postings[np.repeat(begin, count) + np.arange(count.sum())] - np.repeat(rarest, count)
    exact = place >= 0
    for k in range(1, order.shape[1]):
        j = order[phrase, k]
        wanted = place + j
        term = at[phrase, j] << 32
        near = np.searchsorted(keys, term + np.maximum(wanted - slop, 0))
        found = keys[np.minimum(near, len(keys) - 1)]
        keep = ~real[phrase, j] | ((found >= term) & (found <= term + np.maximum(wanted + slop, -1)))
        phrase, place, exact, wanted, term, j = (
            x[keep] for x in (phrase, place, exact, wanted, term, j))
        if slop:
            found = keys[np.minimum(np.searchsorted(keys, term + np.maximum(wanted, 0)), len(keys) - 1)]
            exact &= ~real[phrase, j] | (found == term + wanted)
    return phrase, place, exact


def _search_block(index: DataFrame, ids: list[str], windows, window: int, slop: int) -> DataFrame:
    """Per indexed document: words, hit words, items found and items nearby."""
    _, _, lengths, items = windows
    none = np.zeros(0, np.int64)
    names = np.array(ids, object)
    id_type = index.schema["doc_ids"].dataType.elementType
    schema = StructType([
        StructField("segment", LongType()), StructField("row", LongType()),
        StructField("doc_id", id_type), StructField("n_words", LongType()),
        *StructType.fromDDL("hits array<int>, items array<string>, near array<string>").fields])

    def run(stream):
        for batch in stream:
            for k in range(batch.num_rows):
                rows, terms, lists, postings = (
                    np.frombuffer(batch.column(c)[k].as_buffer(), t)
                    for c, t in ((2, np.int64), (3, np.uint64), (4, np.int32), (5, np.uint32)))
                matches = search_segment(
                    terms, lists.astype(np.int64), postings.astype(np.int64), windows, window, slop)
                phrase, place, exact = map(np.concatenate, zip((none, none, none.astype(bool)), *matches))
                starts = rows[:-1] + GAP * np.arange(len(rows) - 1)
                n = len(starts)
                row = np.searchsorted(starts, np.maximum(place, 0), "right") - 1
                pairs = np.unique(np.stack([row, items[phrase], ~exact]), axis=1)
                near = np.unique(pairs[:2], axis=1)
                found = pairs[:2, pairs[2] == 0]
                place, row, length = place[exact], row[exact], lengths[phrase[exact]]
                covered = np.repeat(place - starts[row], length) + (
                    np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length))
                hits = np.unique(np.stack([np.repeat(row, length), covered]), axis=1)
                lists_of = lambda pair, values: pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(pair[0], np.arange(n + 1)), pa.int32()), values)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, batch.column(0)[k].as_py()), pa.int64()),
                    pa.array(np.arange(n), pa.int64()), batch.column(1)[k].values,
                    pa.array(np.diff(rows), pa.int64()),
                    lists_of(hits, pa.array(hits[1], pa.int32())),
                    lists_of(found, pa.array(names[found[1]], pa.string())),
                    lists_of(near, pa.array(names[near[1]], pa.string())),
                ], names=schema.names)

    return index.mapInArrow(run, schema)


def search_index(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                 window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Which indexed documents contain windows of which items.

    Items are taken in blocks of about ``BLOCK_BYTES`` of text, so that what
    each task receives stays bounded however many items there are.  An item's
    windows are all runs of ``window`` consecutive words; an item of fewer
    words is one window, and one without words (null text included) has none.
    Items without an id are left out.  Columns: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside an occurrence of a window), ``items`` (sorted ids of
    the items with an occurrence) and ``near_items`` (sorted ids of those with a
    window whose words all lie within ``slop`` words of their place).
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")) \
        .where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        ids = part["id"].to_pylist()
        texts = pa.concat_arrays(part["text"].chunks or [pa.array([], pa.string())])
        hits = _search_block(index, ids, item_windows(texts, window), window, slop)
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
          for c in ("hits", "items", "near")))
    return merged.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                         "items", F.col("near").alias("near_items"))


def contaminated():
    """The rule: some words are hit, and they are a twentieth of all words at least."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items, and which ones.

    ``items_sha256`` digests the ids of the items found, sorted as strings and
    joined by commas; ``n_near_items`` counts items found word by word or
    nearly so.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    index = batches.stored(build_index(docs), "postings")
    return search_index(index, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; rows without an id stay."""
    scratch = batches.Scratch(docs.sparkSession)
    index = scratch.store(build_index(docs), "postings")
    found = search_index(index, items).where(contaminated()).select("doc_id").distinct()
    found = batches.stored(found, "contaminated")  # its size is known to the join below
    scratch.remove("postings")
    return docs.join(found, "doc_id", "left_anti")
