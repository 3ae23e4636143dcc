"""Vector search against brute force, on vectors made up for the test and on a whole table."""

import os

import numpy as np
import pytest

from quarry.llm import vector_search as V
from quarry.sources.tables import table_path


def brute_force(vectors: dict, queries: list, k: int) -> dict:
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], float)
    result = {}
    for query in queries:
        scores = (table * np.array(vectors[query], float)).sum(axis=1)
        order = [i for i in np.lexsort([ids, -scores]) if ids[i] != query][:k]
        result[query] = [(int(ids[i]), float(scores[i])) for i in order]
    return result


def found(df) -> dict:
    result = {}
    for row in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        result.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(result[row.query_id])
    return result


def recall(got: dict, expected: dict) -> float:
    return float(np.mean([len(dict(got[q]).keys() & dict(rows).keys()) / len(rows) for q, rows in expected.items()]))


def test_recall_on_a_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    vectors = {r.vec_id: list(r.embedding) for r in spark.read.parquet(table_path(folder, "embeddings")).collect()}
    got = found(V.embedding_neighbours(spark, folder))
    expected = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert got.keys() == expected.keys() and all(len(rows) == 20 for rows in got.values())
    for query, rows in got.items():
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert all(score == pytest.approx(np.dot(vectors[query], vectors[i]), abs=1e-12) for i, score in rows)
    assert recall(got, expected) >= 0.9


def test_lengths_copies_and_groups(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 24))
    table = {i: (centres[i % 12] + 0.3 * rng.standard_normal(24)) * rng.uniform(0.2, 3) for i in range(5000)}
    table |= {i: centres[0] for i in range(5000, 7500)}  # a third of all rows are one vector
    rows = [(i, [float(x) for x in v], "x") for i, v in table.items()]
    docs = spark.createDataFrame(rows + rows[:200], "vec_id long, embedding array<double>, score string")
    monkeypatch.setattr(V, "BLOCK_ROWS", 700)
    got = found(V.nearest_vectors(docs, docs.where("vec_id % 50 = 0"), k=10))
    expected = brute_force(table, [i for i in table if i % 50 == 0], 10)
    assert got.keys() == expected.keys() and recall(got, expected) >= 0.9
    assert [i for i, _ in got[6000]] == [i for i, _ in expected[6000]]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, []), (8, [1.0, 2.0, 3.0]), (9, [-1.0, 0.0]), (None, [1.0, 1.0]), (10, [0.5, 0.5]), (10, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    got = found(V.nearest_vectors(table, table))
    assert got.keys() == {0, 1, 9, 10}
    assert got[0] == [(1, 0.5), (10, 0.5), (9, -1.0)] and [i for i, _ in got[9]] == [1, 10, 0]


def test_few_and_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert V.nearest_vectors(empty, empty).count() == 0
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert V.nearest_vectors(one, one).count() == 0


def test_early_drops_lose_little():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 96))
    index = V.ListIndex(float(np.linalg.norm(vectors, axis=1).max()), np.linalg.qr(rng.standard_normal((97, 97)))[0], np.zeros((1, 97)), 1)
    block, hits = V.Block(index, np.arange(4000), vectors), 0
    for i in range(100):
        ids, scores = block.scan(i, vectors[i], index.aimed(vectors[i:i + 1])[0], np.inf, 20)
        expected = [j for j in np.argsort(-vectors @ vectors[i]) if j != i][:20]
        hits += len(set(ids) & set(expected))
    assert hits >= 0.98 * 2000
