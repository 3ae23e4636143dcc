"""Closed cities against a search of the network without each of them."""

import datetime as dt
import os
import random

import pytest

from quarry.plans.closures import city_closure_impact
from quarry.sources.schemas import FLIGHTS
from tests.helpers import duck_rows


def distances(links, closed=None):
    """Fewest legs of every ordered pair of different cities."""
    found = {}
    for start in {a for a, _ in links} - {closed}:
        reached, frontier, legs = {start, closed}, {start}, 0
        while frontier:
            legs += 1
            frontier = {b for a, b in links if a in frontier} - reached
            reached |= frontier
            found.update(((start, city), legs) for city in frontier)
    return found


def expected(links):
    rows, before = set(), distances(links)
    for city in {c for link in links for c in link}:
        after = distances(links, city)
        pairs = {pair: legs for pair, legs in before.items() if city not in pair}
        extra = [after[pair] - legs for pair, legs in pairs.items() if after.get(pair, legs) > legs]
        rows.add((city, len(pairs), len(pairs.keys() - after.keys()), len(extra), sum(extra)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closures_equal_a_new_search(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    _, rows = duck_rows(folder, "SELECT DISTINCT origin_city, dest_city FROM flights")
    found = [tuple(r) for r in city_closure_impact(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(set(rows))


def test_closures_in_a_sparse_network(spark, scratch_dir):
    """A made-up network with dead ends, long detours, one-way links and a leg to its own origin."""
    draw = random.Random(4)
    links = {(f"c{i}", f"c{(i + 1) % 12}") for i in range(12)} | {("c3", "x"), ("y", "c5"), ("z", "z")}
    links |= {tuple(f"c{draw.randrange(12)}" for _ in range(2)) for _ in range(8)}
    spark.createDataFrame([(i, dt.date(2026, 1, 1), "XX", a, b, None) for i, (a, b) in enumerate(sorted(links) * 2)],
                          FLIGHTS).write.parquet(f"{scratch_dir}/flights.parquet")
    assert {tuple(r) for r in city_closure_impact(spark, scratch_dir).collect()} == expected(links)


def test_no_flights(spark, scratch_dir):
    spark.createDataFrame([], FLIGHTS).write.parquet(f"{scratch_dir}/flights.parquet")
    assert city_closure_impact(spark, scratch_dir).count() == 0
