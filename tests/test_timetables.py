"""Periods of equal flight time against all divisions of short and whole routes."""

import itertools
import math
import os

import numpy as np
import pytest

from quarry.plans import timetables as T
from tests.helpers import duck_rows


def every_division(days, penalty):
    """Starts of the cheapest division, found by trying all of them."""
    found = []
    for cuts in range(len(days)):
        for inner in itertools.combinations(range(1, len(days)), cuts):
            starts = (0, *inner)
            cost = penalty * cuts
            for a, b in zip(starts, (*inner, len(days))):
                values = np.concatenate(days[a:b]).astype(float)
                cost += ((values - values.mean()) ** 2).sum()
            found.append((cost, len(starts), starts))
    least = min(cost for cost, _, _ in found)
    return list(min((n, starts) for cost, n, starts in found if cost <= least * (1 + 1e-9) + 1e-9)[1])


def test_cheapest_division_equals_trying_all():
    random = np.random.default_rng(5)
    for case in range(300):
        days = [random.integers(0, 4, random.integers(1, 4)) + 5 * (case % 3) * (d > 4) for d in range(random.integers(1, 10))]
        penalty = float(random.choice([0, 0.5, 1, 2, 6]))
        sums = [np.array([f(d) for d in days]) for f in (len, np.sum, lambda d: (d * d).sum())]
        assert T.cheapest_starts(*sums, penalty) == every_division(days, penalty), (days, penalty)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_are_cheapest_on_whole_routes(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    found = {}
    for r in T.route_time_shifts(spark, folder).orderBy("period").collect():
        found.setdefault((r.origin_city, r.dest_city), []).append(r)
    _, rows = duck_rows(folder, """
        SELECT origin_city, dest_city, flight_date, list(actual_time) FROM (SELECT DISTINCT ON (fid) * FROM flights)
        WHERE actual_time > 0 AND trim(origin_city) <> trim(dest_city) GROUP BY ALL ORDER BY ALL""")
    routes = {}
    for origin, dest, date, times in rows:
        routes.setdefault((origin, dest), []).append((date, np.array(times, float)))
    assert found.keys() == routes.keys()
    for route, days in routes.items():
        times = np.concatenate([t for _, t in days])
        penalty = 3 * math.log(len(times)) * (times.var(ddof=1) if len(times) > 1 else 0)
        cost = lambda part: ((np.concatenate(part) - np.concatenate(part).mean()) ** 2).sum()
        total, at = -penalty, 0
        for number, r in enumerate(found[route], 1):
            part = [t for date, t in days if r.first_date <= date <= r.last_date]
            assert r.period == number and r.first_date == days[at][0] and r.last_date == days[at + len(part) - 1][0]
            assert r.flights == sum(map(len, part)) and r.mean_time == pytest.approx(np.concatenate(part).mean())
            total, at = total + cost(part) + penalty, at + len(part)
        assert at == len(days)
        if len(days) > 40:
            continue
        least = [-penalty]
        for end in range(1, len(days) + 1):
            least.append(min(least[a] + penalty + cost([t for _, t in days[a:end]]) for a in range(end)))
        assert total == pytest.approx(least[-1], rel=1e-8, abs=1e-6)


def test_a_shift_is_found_whatever_the_level_and_unit(spark, tmp_path):
    """A route made up for the test whose flights take 20 minutes longer from day 50 on."""
    random = np.random.default_rng(1)
    minutes = np.repeat([100, 120], 50).repeat(3) + random.integers(-5, 6, 300)
    for change in (lambda m: m, lambda m: m + 300, lambda m: 2 * m):
        rows = [(i, int(change(m)), i // 3) for i, m in enumerate(minutes)]
        spark.createDataFrame(rows, "fid long, actual_time int, day int").selectExpr(
            "fid", "date_add(date'2026-01-01', day) AS flight_date", "'XX' AS carrier_id", "'A' AS origin_city",
            "'B' AS dest_city", "actual_time").write.mode("overwrite").parquet(str(tmp_path / "flights.parquet"))
        found = T.route_time_shifts(spark, str(tmp_path)).orderBy("period").collect()
        assert [str(r.first_date) for r in found] == ["2026-01-01", "2026-02-20"]
