"""Fill-in-the-middle training texts: a stretch of lines moves to the end.

A model learns to fill gaps from texts whose middle comes last, behind markers
that name the parts.  Texts are cut between lines.  All line borders of a batch
go into a learned rank index: a few straight segments predict the place of the
n-th border within a fixed error, and one stored byte per border corrects the
prediction exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.batches import bound_batches, text_bytes, text_slices
from quarry.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Greatest distance of a segment from the places it stands for; residuals fit in a byte.
MAX_ERROR = 120
#: Borders handled as Python numbers at once; a segment never crosses this many.
FIT_ROWS = 1 << 16
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


class RankIndex(NamedTuple):
    """Places by rank: ``base + rint(slope * (rank - first)) + residual``."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def places(self, ranks: np.ndarray) -> np.ndarray:
        """The exact place of every rank."""
        return self.predicted(ranks) + self.residual[ranks]

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)


def fit_rank_index(places: np.ndarray) -> RankIndex:
    """An index over rising ``places``, with as few segments as one pass can find.

    A segment starts on a place and keeps the range of slopes that pass all
    later places within ``MAX_ERROR``; it ends where none is left.
    """
    first, slope = [], []
    for low in range(0, len(places), FIT_ROWS):
        start, least, most = None, 0.0, 0.0
        for rank, place in enumerate(places[low:low + FIT_ROWS].tolist(), low):
            if start is not None:
                run, rise = rank - start, place - base
                above, below = (rise - MAX_ERROR) / run, (rise + MAX_ERROR) / run
                if max(least, above) <= min(most, below):
                    least, most = max(least, above), min(most, below)
                    continue
                slope.append((least + most) / 2)
            start, base, least, most = rank, place, 0.0, float("inf")
            first.append(start)
        slope.append((least + most) / 2 if most < float("inf") else 0.0)
    first, slope = np.array(first, np.int64), np.array(slope)
    index = RankIndex(first, places[first], slope, np.zeros(0, np.int8))
    return index._replace(residual=(places - index.predicted(np.arange(len(places)))).astype(np.int8))


def line_borders(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all line borders of a batch in characters, and each row's first border.

    The last border of a row is the first one of the next row.
    """
    data, offsets = text_bytes(column)
    ends = np.flatnonzero(data == ord("\n")) + 1
    borders = np.union1d(ends, offsets)
    starts = (data & 0xC0) != 0x80
    chars = np.add.reduceat(starts, borders[:-1], dtype=np.int64) if len(data) else np.zeros(0, np.int64)
    return np.concatenate([[0], np.cumsum(chars)]), np.searchsorted(borders, offsets)


def cut_places(column: pa.Array, draws: np.ndarray) -> list[np.ndarray]:
    """Per text: number of lines, characters before the first cut and between the two cuts.

    ``draws`` holds two whole numbers per row; each chooses a border, modulo their number.
    """
    places, rows = line_borders(column)
    index = fit_rank_index(places)
    lines = np.diff(rows)
    cuts = np.sort(draws % (lines + 1)[:, None], axis=1)
    start, first, second = (index.places(ranks) for ranks in (rows[:-1], rows[:-1] + cuts[:, 0], rows[:-1] + cuts[:, 1]))
    return [lines, first - start, second - first]


def _draw(digest: Column, place: int) -> Column:
    """The ``place``-th group of eight hex digits as a whole number."""
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def with_infilling(df: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7,
                   percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``df`` with its texts rearranged for learning to fill gaps.

    New columns: ``n`` lines, ``form`` (``psm``: prefix, suffix, middle; ``spm``:
    suffix first; ``plain``: unchanged), ``prefix_chars`` and ``middle_chars``
    (null if plain) and ``output``.  Columns of these names are replaced.

    All choices depend on ``seed`` and ``key`` alone, so repeated rows get equal
    results on any cluster.  ``percent`` of all texts are rearranged; empty texts
    and those that contain a marker stay plain.  A null text is empty, a null key
    counts as an empty one.
    """
    bound_batches(df.sparkSession)
    df = df.drop(*(c for c in ADDED if c not in (text, key)))
    source = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = df.select("*", *(_draw(digest, i).alias(f"__draw_{i}") for i in range(4)))
    place = drawn.columns.index(text)
    fields = [StructField(name, LongType()) for name in ("__n", "__before", "__between")]

    def cut(stream):
        for batch in stream:
            for part in text_slices(batch, place):
                draws = np.stack([part.column(f"__draw_{i}").to_numpy() for i in range(2)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, cut_places(part.column(place), draws))],
                    names=[*part.schema.names, *(f.name for f in fields)])

    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(source, F.lit(marker))
    form = (F.when((source == "") | marked | (F.col("__draw_2") % 100 >= percent), "plain")
            .when(F.col("__draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    before, between = F.col("__before").cast("int"), F.col("__between").cast("int")
    prefix, middle = F.substr(source, F.lit(1), before), F.substr(source, before + 1, between)
    suffix = F.substr(source, before + between + 1)
    output = (F.when(F.col("form") == "plain", source)
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    cuts = drawn.mapInArrow(cut, StructType([*drawn.schema.fields, *fields])).withColumn("form", form)
    moved = F.col("form") != "plain"
    return cuts.select(
        *df.columns, F.col("__n").alias("n"), "form", F.when(moved, F.col("__before")).alias("prefix_chars"),
        F.when(moved, F.col("__between")).alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``with_infilling`` rearranged, from its output and form alone."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged text, and of the text restored from it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return with_infilling(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
