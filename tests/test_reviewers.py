"""Recommendations to reviewers: how well the numbers fit, and the rows that follow from them."""

import os
from collections import defaultdict

import numpy as np
import pytest

from quarry.operators.factors import numbered
from quarry.plans.reviewers import reviewer_recommendations
from tests.helpers import duck_rows


def refitted(rows, own, other, numbers, penalty=0.1):
    """The least error when every ``own`` side's numbers are solved for, the other's kept."""
    groups, error = defaultdict(list), 0.0
    for row in rows:
        groups[row[own]].append((row[other], row[2]))
    for ratings in groups.values():
        given = np.array([numbers[key] for key, _ in ratings])
        stars = np.array([rating for _, rating in ratings])
        best = np.linalg.solve(given.T @ given + penalty * len(given) * np.eye(given.shape[1]), given.T @ stars)
        error += ((stars - given @ best) ** 2).sum() + penalty * ((given ** 2).sum() + len(given) * best @ best)
    return error


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_follow_from_well_fitted_numbers(spark, data_root, scratch_dir, folder):
    folder = os.path.join(data_root, folder)
    found = {(r.reviewer_id, r["rank"]): (r.asin, r.prediction)
             for r in reviewer_recommendations(spark, folder, out_root=scratch_dir).collect()}
    tastes, traits = ({r[0]: np.array(r[1]) for r in spark.read.parquet(f"{scratch_dir}/{name}_numbers").collect()}
                      for name in ("reviewer", "product"))
    _, rows = duck_rows(folder, """SELECT reviewer_id, asin, avg(overall) FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
        WHERE overall IN (1, 2, 3, 4, 5) AND asin IN (SELECT asin FROM products) GROUP BY ALL""")
    assert tastes.keys() == {r[0] for r in rows} and traits.keys() == {r[1] for r in rows}
    error = sum((rating - tastes[a] @ traits[b]) ** 2 + 0.1 * (tastes[a] @ tastes[a] + traits[b] @ traits[b])
                for a, b, rating in rows)
    assert error < 0.5 * sum(r[2] ** 2 for r in rows)
    assert refitted(rows, 0, 1, traits) > 0.99 * error and refitted(rows, 1, 0, tastes) > 0.99 * error

    _, products = duck_rows(folder, "SELECT DISTINCT ON (asin) asin, related FROM products")
    related = {asin: {x for items in (lists or {}).values() for x in items or []} for asin, lists in products}
    _, reviewed = duck_rows(folder, "SELECT DISTINCT reviewer_id, asin FROM reviews")
    offers, count = defaultdict(set), 0
    for reviewer, asin, _ in rows:
        offers[reviewer] |= related[asin] & traits.keys()
    for reviewer, asin in reviewed:
        offers[reviewer].discard(asin)
    for reviewer, asins in offers.items():
        best = sorted(((-tastes[reviewer] @ traits[a], a) for a in asins))[:10]
        count += len(best)
        for rank, (prediction, _) in enumerate(best, 1):
            asin, value = found[reviewer, rank]
            assert asin in asins and value == pytest.approx(-prediction)
            assert value == pytest.approx(tastes[reviewer] @ traits[asin])
    assert len(found) == count


def test_numbers_have_no_gaps(spark):
    rows = numbered(spark.range(1000).selectExpr("cast(id % 300 as string) AS name"), "name", "place", parts=7).collect()
    assert sorted(r.place for r in rows) == list(range(300)) and len({r.name for r in rows}) == 300
