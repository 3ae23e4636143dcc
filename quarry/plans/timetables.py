"""When a route's usual flight time changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.sources.loaders import flight_fault
from quarry.sources.tables import read_table

#: Costs of two divisions that differ by no more than this share are equal.
TIE = 1e-9
#: A further period must save this many sample variances, times the logarithm of the route's flights.
PENALTY = 3


def cheapest_starts(count: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest division into consecutive periods start.

    The arrays hold number, sum and sum of squares of the values of each date.  A period
    costs the squared distances of its values from their mean; each one after the first
    costs ``penalty`` more.  Among equal costs, fewer periods win, then the earlier first
    differing start.

    Work grows with the dates squared, times the periods found; memory with dates times periods.
    """
    n, s, q = (np.concatenate([[0.0], np.cumsum(a)]) for a in (count, total, squares))
    dates = len(count)

    def costs(i: int) -> np.ndarray:
        """Costs of the periods that start at date ``i`` and end before date i + 1, i + 2, ..."""
        return np.maximum(q[i + 1:] - q[i] - (s[i + 1:] - s[i]) ** 2 / (n[i + 1:] - n[i]), 0)

    best = np.zeros(dates + 1)  # least cost of all dates from each one on
    best[-1] = -penalty  # nothing follows the last period
    for i in reversed(range(dates)):
        best[i] = (costs(i) + penalty + best[i + 1:]).min()
    allowed = best[0] + TIE * abs(best[0])

    # The same for a fixed number of periods, until that number is good enough.
    whole = np.full(dates + 1, np.inf)
    whole[-1] = 0
    tails = [whole]
    while tails[-1][0] > allowed:
        rest = tails[-1] + (penalty if len(tails) > 1 else 0)
        tails.append(np.append([(costs(i) + rest[i + 1:]).min() for i in range(dates)], np.inf))

    starts, spent = [0], 0.0
    for rest in reversed(tails[1:-1]):
        steps = costs(starts[-1]) + penalty
        at = starts[-1] + 1
        # Rounding may leave the cheapest way a hair above the limit, never the limit below it.
        sums = spent + steps + rest[at:]
        chosen = int(np.argmax(sums <= max(allowed, sums.min())))
        spent += steps[chosen]
        starts.append(at + chosen)
    return starts


def route_periods(days: pd.DataFrame) -> pd.DataFrame:
    """Periods of one route from its rows per date (``flights``, ``minutes``, ``squares``)."""
    days = days.sort_values("flight_date", ignore_index=True)
    count, total, squares = (days[c].to_numpy() for c in ("flights", "minutes", "squares"))
    flights = int(count.sum())
    # Times are taken from a whole number near their mean, so that the squares stay small and exact.
    centre = round(int(total.sum()) / flights)
    near, near_squares = total - centre * count, squares - 2 * centre * total + centre ** 2 * count
    spread = max(int(near_squares.sum()) - int(near.sum()) ** 2 / flights, 0.0)
    penalty = PENALTY * np.log(flights) * spread / max(flights - 1, 1)
    first = np.array(cheapest_starts(count, near, near_squares, penalty))
    last = np.append(first[1:], len(days)) - 1
    sizes = np.add.reduceat(count, first)
    return pd.DataFrame({
        "origin_city": days["origin_city"][0], "dest_city": days["dest_city"][0], "period": np.arange(len(first)) + 1,
        "first_date": days["flight_date"][first].to_numpy(), "last_date": days["flight_date"][last].to_numpy(),
        "flights": sizes, "mean_time": np.add.reduceat(total, first) / sizes})


def route_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the periods in which its usual flight time stayed the same, and that time.

    Flights are added up per route and date before they meet, so the busiest route
    brings one short row per date to its task, however many flights it has.
    """
    minutes = F.col("actual_time").cast("long")
    days = (read_table(spark, data_dir, "flights").where(flight_fault().isNull() & F.col("actual_time").isNotNull())
            .select("fid", "origin_city", "dest_city", "flight_date", "actual_time").dropDuplicates(["fid"])
            .groupBy("origin_city", "dest_city", "flight_date").agg(
                F.count(F.lit(1)).alias("flights"), F.sum(minutes).alias("minutes"),
                F.sum(minutes * minutes).alias("squares")))
    return days.groupBy("origin_city", "dest_city").applyInPandas(
        route_periods, "origin_city string, dest_city string, period int, first_date date, last_date date, "
                       "flights long, mean_time double")
