"""Flight-route jobs against their SQL statements at sf0.01."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import routes as R
from tests.helpers import assert_same, duck_rows

CASES = [
    ("route_max_time", R.ROUTE_MAX_TIME_SQL, True),
    ("longest_flights", R.LONGEST_FLIGHTS_SQL, True),
    ("short_haul_origins", R.SHORT_HAUL_ORIGINS_SQL, False),
    ("short_flight_percent", R.SHORT_FLIGHT_PERCENT_SQL, False),
    ("one_stop_destinations", R.ONE_STOP_DESTINATIONS_SQL, True),
    ("departures", R.DEPARTURES_SQL, False),
    ("city_pair_flights", R.CITY_PAIR_FLIGHTS_SQL, False),
    ("route_pair_stats", R.ROUTE_PAIR_STATS_SQL, False),
    ("all_origin_one_stop", R.ALL_ORIGIN_ONE_STOP_SQL, False),
    ("hub_min_legs", R.HUB_MIN_LEGS_SQL, False),
    ("carrier_route_stats", R.CARRIER_ROUTE_STATS_SQL, False),
    ("flight_day_summary", R.FLIGHT_DAY_SUMMARY_SQL, False),
    ("carrier_delay_ranking", R.CARRIER_DELAY_RANKING_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_route_job_matches_sql(spark, sf001, name, sql, ordered):
    assert_same(getattr(R, name)(spark, sf001), sf001, sql, ordered=ordered)


def test_short_flight_percent_sorts_nulls_first(spark, sf001):
    values = [r.percent for r in R.short_flight_percent(spark, sf001).collect()]
    nulls = [v for v in values if v is None]
    assert values[: len(nulls)] == nulls
    rest = values[len(nulls):]
    assert rest == sorted(rest)


def test_route_time_quantiles_rank_bounds(spark, sf001):
    got = {r.origin_city: r for r in R.route_time_quantiles(spark, sf001).collect()}
    times = (R.distinct_flights(spark, sf001).where(F.col("actual_time").isNotNull())
             .groupBy("origin_city").agg(F.sort_array(F.collect_list("actual_time")).alias("t"))
             .collect())
    assert len(got) == len(times)
    for row in times:
        t, q = row.t, got[row.origin_city]
        assert q.timed == len(t) and q.p50 <= q.p90
        for p, value in ((0.5, q.p50), (0.9, q.p90)):
            ranks = [i + 1 for i, v in enumerate(t) if v == value]
            assert ranks and min(abs(r - p * len(t)) for r in ranks) <= 0.01 * len(t) + 1


def test_one_stop_is_legs_two_of_bfs(spark, sf001):
    legs = {r.city: r.legs for r in R.hub_min_legs(spark, sf001).collect()}
    one_stop = {r.city for r in R.one_stop_destinations(spark, sf001).collect()}
    assert one_stop == {c for c, k in legs.items() if k == 2}


def _flights(spark, folder, legs):
    """A flight table made up for the test, written where the jobs read it."""
    from quarry.sources.schemas import FLIGHTS
    import datetime as dt
    rows = [(i, dt.date(2026, 1, 1), "XX", o, d, t) for i, (o, d, t) in enumerate(legs)]
    spark.createDataFrame(rows, FLIGHTS).write.mode("overwrite").parquet(f"{folder}/flights.parquet")
    return folder


def test_reachability_on_a_small_graph(spark, scratch_dir):
    legs = [("H", "A", 60), ("H", "B", 70), ("A", "B", 80), ("A", "C", None), ("A", "H", 90),
            ("C", "D", 100), ("D", "C", 100), ("E", "F", 50), ("H", "A", 65)]
    folder = _flights(spark, scratch_dir, legs)
    legs_to = {r.city: r.legs for r in R.hub_min_legs(spark, folder, hub="H").collect()}
    assert legs_to == {"A": 1, "B": 1, "C": 2, "D": 3}
    assert [r.city for r in R.one_stop_destinations(spark, folder, hub="H").collect()] == ["C"]
    pairs = {(r.origin_city, r.city, r.via_count) for r in R.all_origin_one_stop(spark, folder).collect()}
    assert ("H", "C", 1) in pairs and ("A", "D", 1) in pairs and ("H", "B", 1) not in pairs


def test_one_stop_is_empty_when_hub_has_null_destination(spark, scratch_dir):
    legs = [("H", "A", 60), ("H", "B", 70), ("A", "B", 80), ("A", "C", 90), ("A", "H", 90),
            ("H", None, 10)]
    folder = _flights(spark, scratch_dir, legs)
    assert R.one_stop_destinations(spark, folder, hub="H").count() == 0


def test_fastest_connections_equal_brute_force(spark, sf001):
    _, rows = duck_rows(sf001, """SELECT origin_city, dest_city, max(actual_time) FROM flights
                                  WHERE actual_time > 0 AND trim(origin_city) <> trim(dest_city) GROUP BY ALL""")
    legs = {(a, b): t for a, b, t in rows}
    cities = sorted({c for pair in legs for c in pair})
    best = {pair: (t, 1) for pair, t in legs.items()}
    for stop in cities:
        for a in cities:
            for b in cities:
                if a != b and (a, stop) in best and (stop, b) in best:
                    way = tuple(x + y for x, y in zip(best[a, stop], best[stop, b]))
                    best[a, b] = min(best.get((a, b), way), way)
    found = R.fastest_connections(spark, sf001).collect()
    assert {(r.origin_city, r.dest_city): (r.total_time, r.legs) for r in found} == best and len(found) == len(best)
    for r in found:
        assert (r.path[0], r.path[-1], len(set(r.path))) == (r.origin_city, r.dest_city, r.legs + 1)
        assert sum(legs[pair] for pair in zip(r.path, r.path[1:])) == r.total_time
