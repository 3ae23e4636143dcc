"""Nearest vectors by inner product, searched in lists of nearby vectors.

Vectors are scaled to a greatest length of 1 and given one more component that
makes all of them equally long; the nearest ones are then those with the largest
inner product.  Each is filed in the list of its nearest centre.  A query scans its
nearest list first, which bounds the distance of its k-th neighbour, then the
other lists that it probes.

A scan adds up squared distances over blocks of columns.  As all vectors are rotated
at random, the first columns are a fair sample of the whole distance: a test after
each block drops candidates that are too far away but for a tiny chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.batches import Scratch
from quarry.operators.relational import top_k
from quarry.sources.tables import table_path

MAX_LISTS = 4096
#: The index is fitted on about this many vectors, or 32 for each list if that is more.
SAMPLE_ROWS = 20_000
#: Vectors of a list that one task holds at once; longer lists are split.
BLOCK_ROWS = 16_384
COLUMN_BLOCK = 16
#: How many standard deviations a partial distance must lie above the bound to drop a candidate.
CONFIDENCE = 2.1
#: Room for rounding when distances stand for inner products.
SLACK = 1e-9


class ListIndex(NamedTuple):
    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        """Candidates scaled, made equally long and rotated."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
        return np.column_stack([scaled, rest]) @ self.rotation

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Directions of queries, rotated alike; their length doesn't change what is nearest."""
        return queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.rotation[:-1]

    def lists(self, points: np.ndarray) -> np.ndarray:
        """All lists for each point, the nearest first."""
        return np.argsort((self.centres ** 2).sum(axis=1) - 2 * points @ self.centres.T, axis=1, kind="stable")


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """``count`` centres at most, moved to the mean of the points nearest to them."""
    centres = np.unique(points[rng.choice(len(points), count, replace=False)], axis=0)
    for _ in range(rounds):
        nearest = np.concatenate([((centres ** 2).sum(axis=1) - 2 * part @ centres.T).argmin(axis=1)
                                  for part in np.array_split(points, -(-len(points) // 4096))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        members = np.bincount(nearest, minlength=len(centres))
        centres[members > 0] = sums[members > 0] / members[members > 0, None]
    return centres


def fit_index(vectors: DataFrame, rows: int, longest: float, k: int, recall: float, seed: int) -> ListIndex:
    """Centres from a sample of ``vectors``, and how many lists to probe for ``recall``.

    The number of lists grows with the square root of ``rows``, to ``MAX_LISTS``.  For
    some vectors of the sample, the lists of their true neighbours in it are looked
    up, and as many lists are probed as hold the wanted share of them.
    """
    count = int(min(MAX_LISTS, max(1, round(rows ** 0.5 / 4))))
    wanted = max(SAMPLE_ROWS, 32 * count)
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, wanted / rows)) + 1
    sample = _matrix(vectors.where(drawn).limit(2 * wanted).select("vector").toArrow().column(0).combine_chunks())
    rng = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    index = ListIndex(longest, rotation, np.zeros((1, size)), 1)
    points = index.placed(sample)
    index = index._replace(centres=_centres(points, min(count, len(points)), rng))

    chosen = rng.choice(len(points), min(500, len(points)), replace=False)
    aimed = index.aimed(sample[chosen])
    likeness = aimed @ points.T
    likeness[np.arange(len(chosen)), chosen] = -np.inf
    near = min(len(points) - 1, max(1, round(k * len(points) / rows)))
    if near == 0:
        return index
    neighbours = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
    order = index.lists(aimed)
    place = np.argsort(order, axis=1)  # place[q, list]: when query q would scan the list
    own = index.lists(points)[:, 0]
    needed = np.sort(np.take_along_axis(place, own[neighbours], axis=1).ravel())
    return index._replace(probes=int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1)


class Block:
    """Vectors of one list, rotated and cut into blocks of columns."""

    def __init__(self, index: ListIndex, ids: np.ndarray, vectors: np.ndarray):
        self.ids, kept = np.unique(ids, return_index=True)
        self.vectors = vectors[kept]
        placed = index.placed(self.vectors)
        size = placed.shape[1]
        ends = [*range(COLUMN_BLOCK, size - COLUMN_BLOCK // 2, COLUMN_BLOCK), size]
        self.columns = [(low, high, np.ascontiguousarray(placed[:, low:high])) for low, high in zip([0, *ends], ends)]
        # A partial distance counts for the whole, and may be too high by chance.
        self.margin = {high: high / size * (1 + CONFIDENCE / high ** 0.5) ** 2 for high in ends}

    def scan(self, own_id: int, query: np.ndarray, aimed: np.ndarray, bound: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest vectors within squared distance ``bound``."""
        found, distances = np.zeros(0, np.int64), np.zeros(0)
        for start in range(0, len(self.ids), 2048):
            alive = np.arange(start, min(start + 2048, len(self.ids)))
            alive = alive[self.ids[alive] != own_id]
            partial = np.zeros(len(alive))
            for low, high, columns in self.columns:
                gap = columns[alive] - aimed[low:high]
                partial += np.einsum("ij,ij->i", gap, gap)
                keep = partial <= bound * (self.margin[high] if high < len(aimed) else 1) + SLACK
                alive, partial = alive[keep], partial[keep]
            found, distances = np.concatenate([found, alive]), np.concatenate([distances, partial])
            if len(found) > k:
                bound = min(bound, np.partition(distances, k - 1)[k - 1])
                found, distances = found[distances <= bound + SLACK], distances[distances <= bound + SLACK]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort([self.ids[found], -scores])[:k]
        return self.ids[found[best]], scores[best]


FOUND = "query_id long, vec_id long, score double"


def _scan_cells(index: ListIndex, k: int, stream) -> Iterator[pa.RecordBatch]:
    """Scans a stream sorted by cell in which the vectors of a cell come before its queries.

    Only one cell's vectors are held; queries pass by.
    """
    cell, held, block = None, [], None
    for batch in stream:
        cells, asks = batch.column("cell").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
        borders = np.flatnonzero((np.diff(cells) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for low, high in zip([0, *borders], [*borders, len(cells)]):
            if low == high:
                continue
            ids, vectors = batch.column("id")[low:high].to_numpy(), _matrix(batch.column("vector")[low:high])
            if not asks[low]:
                if cells[low] != cell:
                    cell, held = cells[low], []
                held.append((ids, vectors))
                block = None
                continue
            if cells[low] != cell:
                continue
            block = block or Block(index, *map(np.concatenate, zip(*held)))
            bounds, aimed = batch.column("bound")[low:high].to_numpy(zero_copy_only=False), index.aimed(vectors)
            for first in range(0, len(ids), 1000):
                part = range(first, min(first + 1000, len(ids)))
                found = [block.scan(ids[i], vectors[i], aimed[i], bounds[i], k) for i in part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[part.start:part.stop], [len(f[0]) for f in found])),
                     *(pa.array(np.concatenate([f[i] for f in found])) for i in range(2))],
                    names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding", recall: float = 0.96, seed: int = 1) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables need a whole-number ``key`` that names one vector, and ``vector``,
    an array of numbers; other columns are ignored.  A query doesn't find the vector of
    its own key.  Null and all-zero vectors, those with null or non-finite components
    and those of another length than most take no part.  Repeated rows count once.

    Returns ``query_id, rank, vec_id, score``: rank 1 is nearest, ties go to the lesser
    key; a query has fewer rows only if there are fewer candidates.  Neighbours in lists
    that aren't probed are missed; about the share ``recall`` is found.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    vectors, queries = (df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
                        .where(usable(F.col("vector")) & F.col("id").isNotNull()) for df in (vectors, queries))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    shape = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest")).orderBy(F.desc("rows"), "size").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (df.where(F.size("vector") == shape["size"]) for df in (vectors, queries))
    queries = queries.dropDuplicates(["id"])
    index = fit_index(vectors, shape["rows"], shape["longest"], k, recall, seed)

    kind = vectors.schema["vector"].dataType.simpleString()

    def file(stream):
        for batch in stream:
            nearest = index.lists(index.placed(_matrix(batch.column(1))))[:, 0] if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], names=["id", "vector", "list"])

    filed = scratch.store(vectors.mapInArrow(file, f"id long, vector {kind}, list long"), "filed")
    # One row per list, MAX_LISTS at most.
    sizes = filed.groupBy("list").agg(F.count(F.lit(1)).alias("rows")).toPandas()
    members = np.zeros(len(index.centres), np.int64)
    members[sizes["list"]] = sizes["rows"]
    blocks = F.broadcast(spark.createDataFrame(
        [(i, int(-(-n // BLOCK_ROWS))) for i, n in enumerate(members) if n], "list long, blocks long"))

    def probe(stream):
        for batch in stream:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                order = index.lists(index.aimed(_matrix(part.column(1))))
                reached = np.cumsum(members[order], axis=1)
                order_count = np.maximum(index.probes, (reached <= k).sum(axis=1) + 1)
                rows, turns = np.nonzero(np.arange(order.shape[1]) < order_count[:, None])
                yield pa.RecordBatch.from_arrays(
                    [*(part.take(pa.array(rows)).columns), pa.array(order[rows, turns]), pa.array(turns)],
                    names=["id", "vector", "list", "turn"])

    probes = queries.mapInArrow(probe, f"id long, vector {kind}, list long, turn long").join(blocks, "list")
    cell = F.col("list") * (1 << 32) + F.col("block")
    candidates = filed.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).select(
        cell.alias("cell"), F.lit(False).alias("is_query"), "id", "vector", F.lit(0.0).alias("bound"))

    def scanned(asked: DataFrame) -> DataFrame:
        """The ``k`` best of every query in the cells that it asks."""
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
            cell.alias("cell"), F.lit(True).alias("is_query"), "id", "vector", "bound")
        found = (candidates.unionByName(asked).repartition("cell").sortWithinPartitions("cell", "is_query")
                 .mapInArrow(lambda stream: _scan_cells(index, k, stream), FOUND))
        return top_k(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)

    first = scratch.store(scanned(probes.where("turn = 0").withColumn("bound", F.lit(float("inf")))), "first-lists")
    # The k-th inner product so far as a squared distance between equally long vectors.
    kth = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("kth"))
    bound = F.coalesce(2 - 2 * F.col("kth") / (norm * shape["longest"]), F.lit(float("inf")))
    others = scanned(probes.where("turn > 0").join(kth, "id", "left").withColumn("bound", bound))
    best = top_k(first.drop("rank").unionByName(others.drop("rank")), ["query_id"],
                 [F.desc("score"), F.asc("vec_id")], k)
    result = scratch.store(best.select("query_id", "rank", "vec_id", "score"), "neighbours")
    scratch.remove("filed", "first-lists")
    return result


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every one whose id is divisible by 20."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
