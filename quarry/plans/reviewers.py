"""Recommendations to reviewers, ranked by the rating that they would probably give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.factors import dot, learned_numbers, numbered
from quarry.operators.relational import top_k
from quarry.plans.products import catalogue, distinct_reviews
from quarry.sources.sinks import Steps, save_result

STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def reviewer_recommendations(spark: SparkSession, data_dir: str, k: int = 10,
                             out_root: str | None = None) -> DataFrame:
    """Per reviewer, the ``k`` products related to theirs that they would rate highest.

    Reviewers and rated products get ten learned numbers each, whose products are the
    predicted ratings; both tables are stored as results ``reviewer_numbers`` and
    ``product_numbers``.  A reviewer's several ratings of a product count as their mean,
    ratings outside 1-5 don't count.  Offered are rated products that any related list of
    a product they rated names and that they haven't reviewed, with a rating or without.
    Ties go to the lesser id.
    """
    products = catalogue(spark, data_dir).select("asin", "related")
    reviews = distinct_reviews(spark, data_dir).select("reviewer_id", "asin", "overall")
    ratings = (reviews.where(F.col("overall").isin(*STARS)).join(products.select("asin"), "asin", "left_semi")
               .groupBy("reviewer_id", "asin").agg(F.avg("overall").alias("rating")))
    steps = Steps(spark, "reviewer-recommendations")
    ratings = steps.store(ratings)
    if ratings.isEmpty():
        steps.remove()
        return spark.createDataFrame([], "reviewer_id string, rank int, asin string, prediction double")
    users, items = (steps.store(numbered(ratings, key, name)) for key, name in (("reviewer_id", "user"), ("asin", "item")))
    pairs = steps.store(ratings.join(users, "reviewer_id").join(items, "asin").select("user", "item", "rating"))
    user_numbers, item_numbers = learned_numbers(pairs, steps)
    save_result(users.join(user_numbers, "user").select(
        "reviewer_id", F.col("user_numbers").alias("numbers")), "reviewer_numbers", out_root)
    save_result(items.join(item_numbers, "item").select(
        "asin", F.col("item_numbers").alias("numbers")), "product_numbers", out_root)

    # Pairs of whole numbers and single-precision copies of the learned numbers, which lose
    # nothing, keep the many offers small on their way between tasks.
    related = (products.select("asin", F.explode(F.map_values("related")).alias("others"))
               .select("asin", F.explode("others").alias("other")).join(items, "asin")
               .join(items.select(F.col("asin").alias("other"), F.col("item").alias("offer")), "other")
               .select("item", "offer").distinct())
    reviewed = reviews.join(users, "reviewer_id").join(items, "asin").select("user", F.col("item").alias("offer"))
    offers = (pairs.select("user", "item").join(related, "item").select("user", "offer").distinct()
              .join(reviewed, ["user", "offer"], "left_anti"))
    short = lambda numbers: F.col(numbers).cast("array<float>").alias(numbers)
    offered = item_numbers.join(items, "item").select(F.col("item").alias("offer"), "asin", short("item_numbers"))
    prediction = dot(F.col("user_numbers"), F.col("item_numbers").cast("array<double>"))
    scored = offers.join(offered, "offer").join(user_numbers, "user").select("user", "asin", prediction.alias("prediction"))
    best = save_result(top_k(scored, ["user"], [F.desc("prediction"), F.asc("asin")], k).join(users, "user").select(
        "reviewer_id", "rank", "asin", "prediction"), "reviewer_recommendations", out_root)
    steps.remove()
    return best
