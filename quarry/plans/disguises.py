"""Spellings that get watched words past the moderation jobs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from quarry.plans.moderation import watch_terms
from quarry.sources.tables import read_table

# White space as Unicode defines it; zero-width characters are not part of it.
_SPACE = r"(?U)\s+"
SHORTEST_TERM = 4


@F.pandas_udf(StringType())
def _compatible(words: pd.Series) -> pd.Series:
    """Unicode form NFKC, which turns full-width and similar letters into plain ones."""
    return words.str.normalize("NFKC")


def _plain(word: str) -> Column:
    return F.lower(_compatible(word))


def disguised_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs of a ``word`` and a ``term`` that it disguises, with the characters changed (0 or 1).

    ``words`` are distinct and lower-cased; ``terms`` has ``term`` and ``list``.  A word
    that contains the term is no disguise.  Two texts are at most one change apart only if
    they share a form with one character left out or none, so pairs meet on such forms
    and the work does not grow with words times terms.
    """

    def forms(plain: str) -> Column:
        places = F.sequence(F.lit(1), F.length(plain))
        shorter = F.transform(places, lambda i: F.concat(F.substring(plain, F.lit(1), i - 1), F.substring(plain, i + 1, F.length(plain))))
        return F.explode(F.array_distinct(F.array_append(F.when(F.length(plain) > 0, shorter).otherwise(F.array()), F.col(plain))))

    asked = (terms.where((F.length("term") >= SHORTEST_TERM) & ~F.col("term").rlike(r"(?U)\s"))
             .withColumn("lowered", F.lower("term")).withColumn("plain_term", _plain("lowered"))
             .select("*", forms("plain_term").alias("form")))
    longest = asked.select(F.coalesce(F.max(F.length("plain_term")), F.lit(0)))
    near = words.withColumn("plain", _plain("word")).where(F.length("plain") <= longest.scalar() + 1)
    changes = F.levenshtein("plain", "plain_term", 1)
    return (near.select("*", forms("plain").alias("form")).join(asked, "form")
            .where(~F.contains("word", "lowered")).withColumn("changes", changes).where("changes >= 0")
            .select("word", "term", "list", "changes").distinct())


def term_disguises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that look like a watched term but escape it, with their messages and users.

    Disguises are found among the distinct words of the log; only messages with one of
    them are counted.
    """
    log = read_table(spark, data_dir, "chat_messages").select(
        "msg_id", "username", F.explode(F.array_distinct(F.split(F.lower("text"), _SPACE))).alias("word")).where("word <> ''")
    terms = spark.createDataFrame(watch_terms(spark, data_dir), "term string, list string")
    found = disguised_terms(log.select("word").distinct(), terms)
    use = (log.join(found.select("word").distinct(), "word", "left_semi").groupBy("word").agg(
        F.count_distinct("msg_id").alias("messages"), F.count_distinct("username").alias("users")))
    return found.join(use, "word").select("word", "term", "list", "changes", "messages", "users")
