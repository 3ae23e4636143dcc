"""Flight-route analytics over a flight-leg table.

A flight is one distinct ``fid`` (repeated rows are exact copies).  Queries
whose answer does not change under repeated rows (maxima, existence of a
route) skip deduplication and its shuffle; counts and shares deduplicate
first.  Routes (distinct origin/destination pairs) are tiny next to the
flight log, so multi-hop questions are answered on routes: the log is
reduced by partial aggregation before any self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.operators.relational import (
    between_pair, groups_all_below, not_in, rows_at_group_max, two_hop,
)
from quarry.operators.stats import conditional_percent
from quarry.session import ensure_checkpoint_dir
from quarry.sources.loaders import flight_fault
from quarry.sources.tables import read_table

HUB = "San Diego CA"
SECOND_CITY = "San Francisco CA"
SHORT_MINUTES = 180


def flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``fid``."""
    return flight_log(spark, data_dir).dropDuplicates(["fid"])


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (origin_city, dest_city) pairs, whatever the flight time."""
    return flight_log(spark, data_dir).select("origin_city", "dest_city").distinct()


def _is_short(limit: int = SHORT_MINUTES):
    t = F.col("actual_time")
    return t.isNull() | (t < limit)


def route_max_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest time per city pair; origin ascending, destination descending."""
    return (flight_log(spark, data_dir)
            .groupBy("origin_city", "dest_city")
            .agg(F.max("actual_time").alias("max_time"))
            .select("origin_city", "max_time", "dest_city")
            .orderBy(F.col("origin_city").asc(), F.col("dest_city").desc()))


ROUTE_MAX_TIME_SQL = """
SELECT origin_city, max(actual_time) AS max_time, dest_city
FROM flights GROUP BY origin_city, dest_city
ORDER BY origin_city ASC, dest_city DESC
"""


def longest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, the destinations and time of its longest flights, ties kept.

    The log is first reduced to one maximum per route; the per-origin maximum
    is then a window over that small route table.
    """
    per_route = (flight_log(spark, data_dir)
                 .where(F.col("actual_time").isNotNull())
                 .groupBy("origin_city", "dest_city")
                 .agg(F.max("actual_time").alias("actual_time")))
    return (rows_at_group_max(per_route, ["origin_city"], "actual_time")
            .select("origin_city", "dest_city", "actual_time")
            .orderBy("origin_city", "dest_city"))


LONGEST_FLIGHTS_SQL = """
SELECT origin_city, dest_city, longest AS actual_time
FROM (SELECT origin_city, dest_city, max(actual_time) AS longest,
             rank() OVER (PARTITION BY origin_city ORDER BY max(actual_time) DESC) AS place
      FROM flights WHERE actual_time IS NOT NULL GROUP BY origin_city, dest_city) AS routes
WHERE place = 1
ORDER BY origin_city, dest_city
"""


def short_haul_origins(spark: SparkSession, data_dir: str, limit: int = SHORT_MINUTES) -> DataFrame:
    """Cities whose every departure with a known time is under ``limit`` minutes."""
    return groups_all_below(flight_log(spark, data_dir), "origin_city", "actual_time", limit).select(
        F.col("origin_city").alias("city"))


SHORT_HAUL_ORIGINS_SQL = """
SELECT origin_city AS city FROM flights GROUP BY origin_city HAVING max(actual_time) < 180
"""


def short_flight_percent(spark: SparkSession, data_dir: str, limit: int = SHORT_MINUTES) -> DataFrame:
    """Per origin, percent of departures shorter than ``limit`` or without a
    time; NULL (sorted first) when there are none."""
    return (distinct_flights(spark, data_dir)
            .groupBy("origin_city")
            .agg(conditional_percent(_is_short(limit)).alias("percent"))
            .orderBy(F.col("percent").asc_nulls_first()))


SHORT_FLIGHT_PERCENT_SQL = """
WITH f AS (SELECT DISTINCT ON (fid) * FROM flights)
SELECT origin_city,
       CASE WHEN count_if(actual_time IS NULL OR actual_time < 180) = 0 THEN NULL
            ELSE 100.0 * count_if(actual_time IS NULL OR actual_time < 180) / count(*) END AS percent
FROM f GROUP BY origin_city ORDER BY percent ASC NULLS FIRST
"""


def one_stop_destinations(spark: SparkSession, data_dir: str, hub: str = HUB) -> DataFrame:
    """Cities reachable from ``hub`` with exactly one stop but not directly.

    The exclusion keeps SQL ``NOT IN`` semantics: a NULL destination from the
    hub would empty the result.
    """
    pairs = routes(spark, data_dir)
    hub_dests = pairs.where(F.col("origin_city") == hub).select(F.col("dest_city").alias("mid"))
    second = (pairs.join(hub_dests, pairs.origin_city == hub_dests.mid, "left_semi")
              .select(F.col("dest_city").alias("city"))
              .where(F.col("city") != hub)
              .distinct())
    direct = pairs.where(F.col("origin_city") == hub)
    return not_in(second, "city", direct, "dest_city").orderBy("city")


ONE_STOP_DESTINATIONS_SQL = """
SELECT DISTINCT f2.dest_city AS city
FROM flights f1 JOIN flights f2 ON f1.dest_city = f2.origin_city
WHERE f1.origin_city = 'San Diego CA' AND f2.dest_city <> 'San Diego CA'
  AND f2.dest_city NOT IN (SELECT dest_city FROM flights WHERE origin_city = 'San Diego CA')
ORDER BY city
"""


def departures(spark: SparkSession, data_dir: str, city: str = HUB) -> DataFrame:
    """Every distinct flight leaving ``city``, all columns.

    The filter runs before deduplication (copies are identical, so this is
    equivalent) so it reaches the Parquet scan.
    """
    return (flight_log(spark, data_dir)
            .where(F.col("origin_city") == city)
            .dropDuplicates(["fid"]))


DEPARTURES_SQL = """
SELECT DISTINCT * FROM flights WHERE origin_city = 'San Diego CA'
"""


def city_pair_flights(spark: SparkSession, data_dir: str, a: str = HUB,
                      b: str = SECOND_CITY) -> DataFrame:
    """Destinations of every distinct flight between ``a`` and ``b`` either way."""
    return (flight_log(spark, data_dir)
            .where(between_pair(F.col("origin_city"), F.col("dest_city"), a, b))
            .dropDuplicates(["fid"])
            .select("fid", "dest_city"))


CITY_PAIR_FLIGHTS_SQL = """
SELECT DISTINCT fid, dest_city FROM flights
WHERE (origin_city = 'San Diego CA' AND dest_city = 'San Francisco CA')
   OR (origin_city = 'San Francisco CA' AND dest_city = 'San Diego CA')
"""


def route_pair_stats(spark: SparkSession, data_dir: str, limit: int = SHORT_MINUTES) -> DataFrame:
    """Per city pair: flights, cancellations, longest and mean time, short share."""
    t = F.col("actual_time")
    return (distinct_flights(spark, data_dir)
            .groupBy("origin_city", "dest_city")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(t.isNull()).alias("no_time"),
                 F.max(t).alias("max_time"),
                 F.avg(t).alias("mean_time"),
                 conditional_percent(_is_short(limit)).alias("short_percent")))


ROUTE_PAIR_STATS_SQL = """
WITH f AS (SELECT DISTINCT ON (fid) * FROM flights)
SELECT origin_city, dest_city, count(*) AS flights,
       count_if(actual_time IS NULL) AS no_time,
       max(actual_time) AS max_time, avg(actual_time) AS mean_time,
       CASE WHEN count_if(actual_time IS NULL OR actual_time < 180) = 0 THEN NULL
            ELSE 100.0 * count_if(actual_time IS NULL OR actual_time < 180) / count(*) END AS short_percent
FROM f GROUP BY origin_city, dest_city
"""


def carrier_route_stats(spark: SparkSession, data_dir: str, limit: int = SHORT_MINUTES) -> DataFrame:
    """Per carrier and city pair: flights, cancellations, longest and mean time."""
    t = F.col("actual_time")
    return (distinct_flights(spark, data_dir)
            .groupBy("carrier_id", "origin_city", "dest_city")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(t.isNull()).alias("no_time"),
                 F.max(t).alias("max_time"),
                 F.avg(t).alias("mean_time"),
                 conditional_percent(_is_short(limit)).alias("short_percent")))


CARRIER_ROUTE_STATS_SQL = """
WITH f AS (SELECT DISTINCT ON (fid) * FROM flights)
SELECT carrier_id, origin_city, dest_city, count(*) AS flights,
       count_if(actual_time IS NULL) AS no_time,
       max(actual_time) AS max_time, avg(actual_time) AS mean_time,
       CASE WHEN count_if(actual_time IS NULL OR actual_time < 180) = 0 THEN NULL
            ELSE 100.0 * count_if(actual_time IS NULL OR actual_time < 180) / count(*) END AS short_percent
FROM f GROUP BY carrier_id, origin_city, dest_city
"""


def flight_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight date and origin: flights, cancellations and mean time."""
    t = F.col("actual_time")
    return (distinct_flights(spark, data_dir)
            .groupBy("flight_date", "origin_city")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(t.isNull()).alias("cancelled"),
                 F.avg(t).alias("mean_time")))


FLIGHT_DAY_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT ON (fid) * FROM flights)
SELECT flight_date, origin_city, count(*) AS flights, count_if(actual_time IS NULL) AS cancelled,
       avg(actual_time) AS mean_time
FROM f GROUP BY flight_date, origin_city
"""


def all_origin_one_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every origin, cities reachable with exactly one stop but not
    directly, with the number of distinct stops."""
    return two_hop(routes(spark, data_dir), "origin_city", "dest_city").select(
        F.col("start").alias("origin_city"), F.col("end").alias("city"), "via_count")


ALL_ORIGIN_ONE_STOP_SQL = """
WITH r AS (SELECT DISTINCT origin_city, dest_city FROM flights)
SELECT a.origin_city, b.dest_city AS city, count(*) AS via_count
FROM r a JOIN r b ON a.dest_city = b.origin_city
WHERE b.dest_city <> a.origin_city
  AND NOT EXISTS (SELECT 1 FROM r d WHERE d.origin_city = a.origin_city AND d.dest_city = b.dest_city)
GROUP BY a.origin_city, b.dest_city
"""


def hub_min_legs(spark: SparkSession, data_dir: str, hub: str = HUB) -> DataFrame:
    """Fewest legs from ``hub`` to every reachable city (breadth-first search).

    Each round joins the current frontier to the route table and removes
    cities already reached; rounds stop when the frontier is empty, so the
    number of rounds is the hub's eccentricity.  The route table and each
    round's result are checkpointed to the shared folder, which keeps the
    plan (and its recovery lineage) from growing with the number of rounds.
    """
    ensure_checkpoint_dir(spark)
    pairs = routes(spark, data_dir).where(F.col("dest_city").isNotNull()).checkpoint()
    frontier = (pairs.where(F.col("origin_city") == hub)
                .select(F.col("dest_city").alias("city"))
                .where(F.col("city") != hub).distinct()).checkpoint()
    # Every round's new cities are checkpointed, so the reached set is a
    # union of checkpointed parts: its lineage never reaches back through
    # earlier joins.
    reached = frontier.withColumn("legs", F.lit(1))
    legs = 1
    while not frontier.isEmpty():
        legs += 1
        frontier = (frontier.join(pairs, frontier.city == pairs.origin_city)
                    .select(F.col("dest_city").alias("city"))
                    .where(F.col("city") != hub)
                    .distinct()
                    .join(reached.select("city"), "city", "left_anti")).checkpoint()
        reached = reached.unionByName(frontier.withColumn("legs", F.lit(legs)))
    return reached.select("city", F.col("legs").cast("int"))


HUB_MIN_LEGS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT origin_city, dest_city FROM flights WHERE dest_city IS NOT NULL),
bfs(city, legs) AS (
  SELECT dest_city, 1 FROM r WHERE origin_city = 'San Diego CA'
  UNION
  SELECT r.dest_city, bfs.legs + 1 FROM bfs JOIN r ON r.origin_city = bfs.city
  WHERE bfs.legs < (SELECT count(DISTINCT dest_city) FROM r)
)
SELECT city, CAST(min(legs) AS INTEGER) AS legs FROM bfs WHERE city <> 'San Diego CA' GROUP BY city
"""


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of cities, the connection of least total time over any number of legs.

    A leg takes the longest time recorded for it.  The log is reduced to one row per
    route; every round then adds a leg to the connections that the last round found
    or improved, and keeps the best of each pair.  Rounds end when nothing improves,
    after as many as the best connections have legs.  Among equal totals the fewest
    legs count, then the first path in order.
    """
    ensure_checkpoint_dir(spark)
    legs = (flight_log(spark, data_dir).where(F.col("actual_time").isNotNull() & flight_fault().isNull())
            .groupBy("origin_city", "dest_city").agg(F.max("actual_time").cast("long").alias("time"))
            .where("origin_city <> dest_city").checkpoint())
    step = legs.select(F.col("origin_city").alias("stop"), F.col("dest_city").alias("next"), "time")
    best = legs.select("origin_city", "dest_city", F.struct(
        F.col("time").alias("total_time"), F.lit(1).alias("legs"), F.array("origin_city", "dest_city").alias("path")).alias("way"))
    better, known = F.struct("new.total_time", "new.legs"), F.struct("way.total_time", "way.legs")
    changed = best
    while not changed.isEmpty():
        longer = (changed.join(step, changed.dest_city == step.stop).where("next <> origin_city")
                  .select("origin_city", F.col("next").alias("dest_city"), F.struct(
                      (F.col("way.total_time") + F.col("time")).alias("total_time"), (F.col("way.legs") + 1).alias("legs"),
                      F.array_append("way.path", F.col("next")).alias("path")).alias("way")))
        found = longer.groupBy("origin_city", "dest_city").agg(F.min("way").alias("new"))
        best = (best.join(found, ["origin_city", "dest_city"], "full")
                .select("origin_city", "dest_city", F.least("way", "new").alias("way"),
                        (F.col("new").isNotNull() & (F.col("way").isNull() | (better < known))).alias("improved")).checkpoint())
        changed, best = best.where("improved").drop("improved"), best.drop("improved")
    return best.select("origin_city", "dest_city", "way.*")


def route_time_quantiles(spark: SparkSession, data_dir: str, rel_err: float = 0.001) -> DataFrame:
    """Approximate median and 90th percentile time per origin (observed values)."""
    quantiles = F.percentile_approx("actual_time", [0.5, 0.9], int(round(1 / rel_err)))
    return (distinct_flights(spark, data_dir)
            .where(F.col("actual_time").isNotNull())
            .groupBy("origin_city")
            .agg(F.count(F.lit(1)).alias("timed"), quantiles.alias("q"))
            .select("origin_city", "timed",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def carrier_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers by the mean of their flights' times relative to the route's median.

    Flights are counted per route, carrier and minute before they meet, so a busy
    route or carrier is combined map-side.  Only the ranking itself, one row per
    carrier, is in a single task.
    """
    timed = (distinct_flights(spark, data_dir)
             .where(F.col("actual_time").isNotNull() & flight_fault().isNull())
             .groupBy("origin_city", "dest_city", "carrier_id", "actual_time").agg(F.count(F.lit(1)).alias("n")))
    route = Window.partitionBy("origin_city", "dest_city")
    typical = F.expr("percentile(actual_time, 0.5, n)").over(route)
    carriers = (timed.withColumn("typical", typical).groupBy("carrier_id")
                .agg(F.sum("n").alias("flights"),
                     F.round(F.sum(F.col("n") * F.col("actual_time") / F.col("typical")) / F.sum("n"), 6)
                     .alias("relative_time")))
    return carriers.select(F.rank().over(Window.orderBy("relative_time")).alias("rank"),
                           "carrier_id", "flights", "relative_time")


CARRIER_DELAY_RANKING_SQL = r"""
WITH f AS (SELECT DISTINCT ON (fid) * FROM flights),
t AS (SELECT carrier_id, actual_time / median(actual_time) OVER (PARTITION BY origin_city, dest_city) AS relative
      FROM f WHERE actual_time > 0
        AND coalesce(regexp_replace(origin_city, '^\s+|\s+$', '', 'g')
                     <> regexp_replace(dest_city, '^\s+|\s+$', '', 'g'), true)),
c AS (SELECT carrier_id, count(*) AS flights, round(avg(relative), 6) AS relative_time FROM t GROUP BY carrier_id)
SELECT CAST(rank() OVER (ORDER BY relative_time) AS INTEGER) AS rank, carrier_id, flights, relative_time FROM c
"""
