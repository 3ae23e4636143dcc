"""Learned numbers for both sides of a table of ratings, and how well they are fitted."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.sources.sinks import Steps


def numbered(keys: DataFrame, key: str, number: str, parts: int = 256) -> DataFrame:
    """Distinct ``key`` values with whole numbers from 0 on, without gaps.

    Keys are numbered within hash parts, which then follow one another; only the
    sizes of the parts meet in one task.
    """
    keys = keys.select(key).distinct().withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)))
    sizes = keys.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(key))
    return keys.withColumn("place", place).join(F.broadcast(offsets), "part").select(
        key, (F.col("offset") + F.col("place") - 1).cast("int").alias(number))


def dot(a: Column | str, b: Column | str) -> Column:
    """Sum of the products of two equally long arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def fit_error(ratings: DataFrame, users: DataFrame, items: DataFrame, penalty: float) -> tuple[float, float, float]:
    """The error E of the numbers, E for all zeros, and what refitting ``items`` lowers it by at most.

    E adds up (rating - prediction)^2 + ``penalty`` * (squares of both sides' numbers).
    With g half the slope of E in an item's n ratings, its refit gains g'g / (n * penalty)
    at most, since E curves at least that much in every direction.
    """
    rows = ratings.join(users, "user").join(items, "item").withColumn(
        "miss", F.col("rating") - dot("user_numbers", "item_numbers"))
    rank = len(items.first()["item_numbers"])
    slopes = [F.sum(F.col("miss") * F.col("user_numbers")[i] - penalty * F.col("item_numbers")[i]).alias(f"g{i}")
              for i in range(rank)]
    squares = penalty * (dot("user_numbers", "user_numbers") + dot("item_numbers", "item_numbers"))
    per_item = rows.groupBy("item").agg(
        F.sum(F.col("miss") ** 2 + squares).alias("error"), F.sum(F.col("rating") ** 2).alias("zero"),
        F.count(F.lit(1)).alias("n"), *slopes)
    gain = sum(F.col(f"g{i}") ** 2 for i in range(rank)) / (penalty * F.col("n"))
    return tuple(per_item.agg(F.sum("error"), F.sum("zero"), F.sum(gain)).first())


def learned_numbers(ratings: DataFrame, steps: Steps, rank: int = 10, penalty: float = 0.1,
                    tolerance: float = 0.01, rounds: int = 20, most_rounds: int = 320) -> tuple[DataFrame, DataFrame]:
    """``user``, ``user_numbers`` and ``item``, ``item_numbers`` whose products come close to the ratings.

    ``ratings`` has whole numbers ``user`` and ``item``, one row per pair, and ``rating``.
    The fit alternates between both sides and ends with the users.  It starts again with
    twice the rounds until refitting the items is proven to lower the error by less than
    the share ``tolerance``.
    """
    while True:
        model = ALS(userCol="user", itemCol="item", ratingCol="rating", rank=rank, regParam=penalty,
                    maxIter=rounds, seed=7, checkpointInterval=5).fit(ratings)
        users, items = (steps.store(side.select(
            F.col("id").alias(name), F.col("features").cast("array<double>").alias(f"{name}_numbers")))
            for side, name in ((model.userFactors, "user"), (model.itemFactors, "item")))
        error, _, gain = fit_error(ratings, users, items, penalty)
        if gain <= tolerance * error:
            return users, items
        rounds *= 2
        if rounds > most_rounds:
            raise RuntimeError(f"refitting may still lower the error {error} by {gain}")
