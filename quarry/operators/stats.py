"""Aggregations: profiles, grouped statistics, percentages and histograms.

Every profile is a single ``agg`` so one scan feeds all of its numbers, and
Spark runs it as partial aggregation per task followed by a tiny final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quarry.functions.text import is_missing


def numeric_profile_exprs(cols: Sequence[str]) -> list[Column]:
    """``mean_X``, ``variance_X`` (sample) and ``numNulls_X`` for each column."""
    exprs: list[Column] = []
    for c in cols:
        exprs += [
            F.avg(F.col(c).cast("double")).alias(f"mean_{c}"),
            F.var_samp(F.col(c).cast("double")).alias(f"variance_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"),
        ]
    return exprs


def categorical_profile_exprs(col: str, blank: bool = True) -> list[Column]:
    """Missing count and exact distinct count of a text column.

    With ``blank`` the value ``''`` counts as missing and is not a distinct
    value; without it only NULL is missing and ``''`` is a value.
    """
    c = F.col(col)
    value = F.nullif(c, F.lit("")) if blank else c
    return [
        F.count_if(is_missing(c, blank)).alias(f"numNulls_{col}"),
        F.count_distinct(value).alias(f"countDistinct_{col}"),
    ]


def conditional_percent(cond: Column) -> Column:
    """100 * rows meeting ``cond`` / rows, NULL when none meet it (aggregate)."""
    hits = F.count_if(cond)
    return F.when(hits == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * hits / F.count(F.lit(1)))


def approx_quantile(col: Column, p: float = 0.5, rel_err: float = 0.001) -> Column:
    """Approximate quantile that returns an observed value (rank error ``rel_err``)."""
    return F.percentile_approx(col, p, int(round(1.0 / rel_err)))
