"""Joins, semi/anti joins and set operations.

Join strategy is left to Catalyst and adaptive execution: with AQE on, a
sort-merge join turns into a broadcast join only when runtime statistics
prove a side small, and skewed partitions (hot keys) are split across tasks.
Aggregations are pushed below joins by hand where Catalyst would not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def attach_aggregate(dim: DataFrame, fact: DataFrame, key: str,
                     aggs: Sequence[Column]) -> DataFrame:
    """Aggregate ``fact`` per key first, then left-join it to ``dim``.

    Entities without facts keep NULL aggregates; facts whose key is not in
    ``dim`` vanish.  Aggregating before the join shrinks the shuffled side to
    one row per key and removes hot-key skew from the join.
    """
    return dim.join(fact.groupBy(key).agg(*aggs), key, "left")


def flag_membership(df: DataFrame, col: str, keys: DataFrame, key: str,
                    flag: str = "exists") -> DataFrame:
    """Add boolean ``flag``: whether ``df[col]`` equals some ``keys[key]``.

    ``keys`` must be distinct in ``key``.  Expressed as a left outer join so
    the row count of ``df`` is preserved.
    """
    marks = keys.select(F.col(key).alias(col), F.lit(True).alias(flag))
    return (df.join(marks, col, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """SQL ``col NOT IN (SELECT other_col FROM other)``, NULL-aware.

    One NULL in ``other`` empties the result, and a NULL ``col`` never
    qualifies.  Written as a hash anti-join plus a scalar NULL guard, so it
    does not require broadcasting ``other`` the way Spark's null-aware
    anti-join does.
    """
    has_null = other.select(F.count_if(F.col(other_col).isNull()) > 0).scalar()
    right = other.select(F.col(other_col).alias("__not_in_key")).where(
        F.col("__not_in_key").isNotNull())
    kept = df.join(right, F.col(col) == F.col("__not_in_key"), "left_anti")
    return kept.where(F.col(col).isNotNull() & ~has_null)


def two_hop(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Pairs (src, end) joined by two distinct edges, with the number of middles.

    ``edges`` must already be distinct (src, dst) pairs.  Returns columns
    ``src``, ``mid``-count ``via_count`` and ``end``; ends equal to the start
    and ends already reached directly are removed.
    """
    first = edges.select(F.col(src).alias("start"), F.col(dst).alias("mid"))
    second = edges.select(F.col(src).alias("mid"), F.col(dst).alias("end"))
    paths = (first.join(second, "mid")
             .where(F.col("end") != F.col("start"))
             .groupBy("start", "end")
             .agg(F.count(F.lit(1)).alias("via_count")))
    direct = edges.select(F.col(src).alias("start"), F.col(dst).alias("end"))
    return paths.join(direct, ["start", "end"], "left_anti")


def lookup_mean(df: DataFrame, key: str, list_col: str, value: str,
                out: str = "lookup_mean") -> DataFrame:
    """Per row of ``df``: mean ``value`` of the rows whose ``key`` is listed in
    ``list_col`` (a list of keys of the same table).

    Every list occurrence counts, so a repeated id weighs twice; ids that
    match no row and NULL values are skipped; rows with nothing left get
    NULL.  ``df`` must be distinct in ``key``.  The lists are exploded into
    edges, joined to the key's values (hot ids are split by adaptive skew
    handling) and averaged per listing row.
    """
    edges = df.select(F.col(key).alias("__owner"), F.explode(list_col).alias("__listed"))
    values = df.select(F.col(key).alias("__listed"), F.col(value).cast("double").alias("__value"))
    means = (edges.join(values, "__listed")
             .groupBy("__owner").agg(F.avg("__value").alias(out))
             .withColumnRenamed("__owner", key))
    return df.join(means, key, "left")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group, ties kept.

    Groups whose values are all NULL keep no row (as an inner join with the
    grouped maxima).  The maximum is a window over the group, so no second
    pass over ``df`` is needed.
    """
    group_max = F.max(value).over(Window.partitionBy(*keys))
    return (df.withColumn("__group_max", group_max)
            .where(F.col(value) == F.col("__group_max"))
            .drop("__group_max"))


def groups_all_below(df: DataFrame, key: str, value: str, limit) -> DataFrame:
    """Keys whose greatest non-NULL ``value`` is strictly below ``limit``.

    NULLs are ignored and groups with only NULLs are excluded.  Maxima do
    not change under repeated rows, so no de-duplication is needed.
    """
    return (df.groupBy(key).agg(F.max(value).alias("__max"))
            .where(F.col("__max") < limit).select(key))


def between_pair(src: Column, dst: Column, a: str, b: str) -> Column:
    """Edges a to b or b to a."""
    return ((src == a) & (dst == b)) | ((src == b) & (dst == a))


def pairs_within(df: DataFrame, group: Sequence[str], suffixes: tuple[str, str] = ("_a", "_b"),
                 columns: Sequence[str] = (), block_rows: int = 1000) -> DataFrame:
    """All ordered pairs of rows sharing ``group``, self pairs included.

    An equi-join on the group and a block: the right side of a group is dealt
    into blocks of about ``block_rows`` rows by the hash of its columns, and the
    left side meets each block, so a large group spreads over many tasks.
    """
    blocks = df.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("__blocks"))
    sized = df.select(*group, *columns).join(blocks, list(group))
    left = sized.select(*group, *[F.col(c).alias(c + suffixes[0]) for c in columns],
                        F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)).alias("__block"))
    right = sized.select(*group, *[F.col(c).alias(c + suffixes[1]) for c in columns],
                         F.pmod(F.hash(*columns), F.col("__blocks")).alias("__block"))
    return left.join(right, [*group, "__block"]).drop("__block")


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a per-task group limit before the
    shuffle, so at most ``k`` rows per group and task are exchanged.
    """
    numbered = df.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return numbered.where(F.col(rank) <= k)
