"""Joining each row to the next event after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

HOUR_MICROS = 3_600_000_000


def next_event(rows: DataFrame, events: DataFrame, by: Sequence[str], time: str, event: str,
               out: str = "next_event", span_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``out``: the first of ``events`` with equal ``by`` columns and a later ``time``.

    ``out`` is a struct of ``time`` and the column ``event``, which also breaks ties
    between events of equal time (the least counts); it is NULL if nothing follows.
    ``time`` is a timestamp in both tables and never NULL.

    Time is cut into spans, so one busy group spreads over many tasks: a row looks for
    an event in the rest of its own span, then takes the first one of any later span,
    which is found among one row per group and span.
    """
    micros = F.unix_micros(time)
    span = F.floor(micros / F.lit(span_micros)).cast("long")
    offered = events.select(*by, time, F.struct(time, event).alias("__event")).withColumn("__span", span)
    both = rows.withColumns({"__span": span, "__asked": F.lit(True)}).unionByName(offered, allowMissingColumns=True)

    # Latest first, so that the frame only ever grows; it ends one microsecond later than the row.
    later = Window.partitionBy(*by, "__span").orderBy(-micros).rangeBetween(Window.unboundedPreceding, -1)
    same_span = both.withColumn("__same", F.min("__event").over(later)).where("__asked")
    spans = both.groupBy(*by, "__span").agg(F.min("__event").alias("__first"))
    after = Window.partitionBy(*by).orderBy(F.desc("__span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("__later", F.min("__first").over(after)).drop("__first")
    return same_span.join(spans, [*by, "__span"]).select(*rows.columns, F.coalesce("__same", "__later").alias(out))
