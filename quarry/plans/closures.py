"""What the closing of a city's airport does to connections between the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.plans.routes import routes
from quarry.session import ensure_checkpoint_dir
from quarry.sources.sinks import Steps

CASE = ["closed", "start", "city"]


def fewest_legs(cities: DataFrame, links: DataFrame, steps: Steps) -> DataFrame:
    """Per ``start`` and reachable ``city``: ``legs`` and ``through``, the stops that no shortest way avoids.

    Every round adds a leg.  A stop is in ``through`` if all ways of that length have it,
    so the lists of a city's predecessors are intersected.
    """
    known = frontier = steps.store(cities.select(
        F.col("city").alias("start"), "city", F.lit(0).alias("legs"), F.array().cast("array<string>").alias("through")))
    legs = 0
    while not frontier.isEmpty():
        legs += 1
        passed = F.when(F.col("city") == F.col("start"), F.col("through")).otherwise(F.array_append("through", F.col("city")))
        ways = frontier.join(links, frontier.city == links.origin_city).select(
            "start", F.col("dest_city").alias("city"), passed.alias("passed"))
        frontier = steps.store(ways.join(known, ["start", "city"], "left_anti").groupBy("start", "city").agg(
            F.collect_set("passed").alias("ways")).select("start", "city", F.lit(legs).alias("legs"), F.aggregate(
                "ways", F.col("ways")[0], lambda common, way: F.array_intersect(common, way)).alias("through")))
        known = known.unionByName(frontier)
    return steps.store(known)


def detours(known: DataFrame, links: DataFrame, steps: Steps) -> DataFrame:
    """Per closed city and connection that needs it: ``legs`` now, and ``after`` the closing (null: none).

    Connections with a shortest way around the closed city keep their length.  The others
    are reached from those first, then from one another, until no way gets shorter.
    """
    hit = steps.store(known.select(F.explode("through").alias("closed"), "start", "city", "legs"))
    last = hit.join(links, hit.city == links.dest_city).where("origin_city <> closed").select(
        *CASE, F.col("origin_city").alias("before"))
    also_hit = hit.select("closed", "start", F.col("city").alias("before"), F.lit(True).alias("also_hit"))
    last = steps.store(last.join(also_hit, ["closed", "start", "before"], "left"))
    safe = last.where("also_hit is null").join(
        known.select("start", F.col("city").alias("before"), "legs"), ["start", "before"])
    best = steps.store(hit.join(safe.groupBy(*CASE).agg((F.min("legs") + 1).alias("after")), CASE, "left"))
    better, within = best.where("after is not null"), last.where("also_hit")
    while not better.isEmpty():
        offers = within.join(better.select("closed", "start", F.col("city").alias("before"), "after"),
                             ["closed", "start", "before"]).groupBy(*CASE).agg((F.min("after") + 1).alias("offer"))
        best = steps.store(best.select(*CASE, "legs", "after").join(offers, CASE, "left").select(
            *CASE, "legs", F.least("after", "offer").alias("after"),
            (F.col("offer") < F.coalesce("after", F.col("offer") + 1)).alias("better")))
        better = best.where("better")
    return best


def city_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the connections between other cities that are lost or longer without it.

    ``pairs`` counts the ordered pairs of other cities that flights join over any number
    of legs; ``extra_legs`` adds up how many more legs the longer ones take at least.
    Only connections that can't do without a city are searched again.
    """
    ensure_checkpoint_dir(spark)
    steps = Steps(spark, "city-closures")
    links = steps.store(routes(spark, data_dir).where("origin_city is not null and dest_city is not null"))
    cities = steps.store(links.select(F.explode(F.array("origin_city", "dest_city")).alias("city")).distinct())
    links = links.where("origin_city <> dest_city")
    known = fewest_legs(cities, links, steps)
    joined = known.where("start <> city")
    own = joined.select(F.explode(F.array("start", "city")).alias("city")).groupBy("city").agg(F.count(F.lit(1)).alias("own"))
    harm = detours(known, links, steps).groupBy(F.col("closed").alias("city")).agg(
        F.count_if(F.col("after").isNull()).alias("lost"), F.count("after").alias("longer"),
        F.sum(F.col("after") - F.col("legs")).alias("extra"))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    result = cities.join(own, "city", "left").join(harm, "city", "left").select(
        "city", (F.lit(joined.count()) - count("own")).alias("pairs"), count("lost").alias("lost_pairs"),
        count("longer").alias("longer_pairs"), count("extra").alias("extra_legs")).checkpoint()
    steps.remove()
    return result
