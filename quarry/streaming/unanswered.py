"""Alerts that the moderator leaves unanswered, followed while the log is read.

Two tables grow with the stream: ``heard`` keeps alerts and the moderator's
messages by arrival day, and ``alert_states`` says of every alert whether it is
answered, open or overdue.  Messages may arrive in any order and any lateness, so
an overdue alert becomes answered when its reply is read at last.

A micro-batch rewrites only the alert days that it can change: those of its alerts,
those that its replies reach back to, and those that came due since the last batch.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.asof import next_event
from quarry.plans import moderation as M
from quarry.sources.schemas import CHAT_MESSAGES
from quarry.streaming import chat as C

LIMIT = dt.timedelta(hours=24)
DAY = dt.timedelta(days=1)

HEARD_SCHEMA = T.StructType([
    *(CHAT_MESSAGES[name] for name in ("msg_id", "room_id", "username", "text", "arrived_at")),
    T.StructField("is_alert", T.BooleanType()), T.StructField("arrival_day", T.StringType()),
    T.StructField("batch_id", T.LongType())])

STATE_SCHEMA = T.StructType([
    *HEARD_SCHEMA.fields[:5], T.StructField("due_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("alert_day", T.StringType())])

CLOCK_SCHEMA = "latest long, slot int"


def _clock(session: SparkSession, path: str, batch_id: int, arrived: int | None) -> tuple[int | None, int | None]:
    """Greatest arrival time before this micro-batch and with it, in microseconds since 1970.

    Even and odd batches write to slots of their own, so a batch that is stopped while
    it writes, and then runs again, still finds what the batch before it left.
    """
    slot = batch_id % 2
    before = C.read_or_empty(session, path, CLOCK_SCHEMA).where(F.col("slot") != slot).agg(F.max("latest")).first()[0]
    now = max((t for t in (before, arrived) if t is not None), default=None)
    (session.createDataFrame([(now, slot)], CLOCK_SCHEMA).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path))
    return before, now


def _day(micros: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(microseconds=micros)


def _days(first: dt.date, last: dt.date) -> set[str]:
    return {(first + i * DAY).isoformat() for i in range((last - first).days + 1)}


def alert_states(heard: DataFrame, now: int, limit: dt.timedelta = LIMIT) -> DataFrame:
    """``due_at`` and ``status`` of the alerts among ``heard``, at the time ``now`` (microseconds since 1970).

    An alert is answered by a message of the moderator in its room that arrives later,
    but not after ``due_at``; otherwise it is overdue once ``due_at`` lies before ``now``.
    """
    columns = [f.name for f in HEARD_SCHEMA.fields[:5]]
    alerts = heard.where("is_alert").select(*columns).dropDuplicates(["msg_id"])
    replies = heard.where("not is_alert").select("room_id", "arrived_at", "msg_id")
    due = F.col("arrived_at") + F.lit(limit)
    return (next_event(alerts, replies, ["room_id"], "arrived_at", "msg_id", "reply")
            .withColumn("due_at", due)
            .withColumn("status", F.when(F.col("reply.arrived_at") <= F.col("due_at"), "answered")
                        .when(F.unix_micros("due_at") < now, "overdue").otherwise("open"))
            .drop("reply"))


def start_unanswered(spark: SparkSession, source_dir: str, root: str, terms: list[tuple[str, str]],
                     pattern: str = "*.parquet", processing_time: str | None = None,
                     max_files_per_trigger: int | None = None, moderator: str = M.MODERATOR,
                     live_from: dt.datetime = M.LIVE_FROM, limit: dt.timedelta = LIMIT) -> StreamingQuery:
    """Keep ``<root>/alert_states`` up to date with the chat log.

    A batch that runs again replaces its own files.  Keep ``limit`` the same for the
    life of ``root``.
    """
    heard_path, states_path = posixpath.join(root, "heard"), posixpath.join(root, "alert_states")
    reach = -(-limit // DAY)  # an alert's due time lies at most so many days after its own day

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        heard = (batch.where("is_alert or is_moderator")
                 .select("msg_id", "room_id", "username", F.when(F.col("is_alert"), F.col("text")).alias("text"),
                         "arrived_at", "is_alert", F.date_format("arrived_at", "yyyy-MM-dd").alias("arrival_day"),
                         F.lit(batch_id).cast("long").alias("batch_id")))
        (heard.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day", "batch_id").parquet(heard_path))

        # One row per day and kind at most, however many messages the batch has.
        kinds = batch.groupBy(F.to_date("arrived_at").alias("day"), "is_alert", "is_moderator").agg(
            F.max(F.unix_micros("arrived_at")).alias("latest")).collect()
        before, now = _clock(session, posixpath.join(root, "clock"), batch_id,
                             max((k.latest for k in kinds), default=None))
        if now is None:
            return
        changed = {k.day.isoformat() for k in kinds if k.is_alert}
        for k in kinds:
            if k.is_moderator:
                changed |= _days(k.day - reach * DAY, k.day)
        if before is not None and before < now:
            # A day more on each side, since days follow the session's time zone.
            changed |= _days(_day(before) - (reach + 1) * DAY, _day(now) - limit + DAY)

        needed = set().union(*(_days(day, day + reach * DAY) for day in map(dt.date.fromisoformat, changed)))
        rows = C.read_days(session, heard_path, "arrival_day", needed, HEARD_SCHEMA)
        # Replies of all needed days count, alerts only on the days to be rewritten.
        rows = rows.where(~F.col("is_alert") | F.col("arrival_day").isin(*changed)) if changed else rows.limit(0)
        (alert_states(rows, now, limit).withColumn("alert_day", F.date_format("arrived_at", "yyyy-MM-dd"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("alert_day").parquet(states_path))

    messages = C.message_stream(spark, source_dir, pattern, max_files_per_trigger)
    writer = (M.flag_messages(messages, terms, moderator, live_from).writeStream.foreachBatch(write)
              .option("checkpointLocation", posixpath.join(root, "_checkpoints", "unanswered")))
    return C.with_trigger(writer, processing_time).start()


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that are overdue and unanswered as far as the log was read."""
    states = C.read_or_empty(spark, posixpath.join(root, "alert_states"), STATE_SCHEMA)
    return states.where("status = 'overdue'").select("msg_id", "room_id", "username", "text", "arrived_at", "due_at")


def unanswered_alerts(spark: SparkSession, data_dir: str, root: str | None = None, terms_dir: str | None = None,
                      pattern: str = C.LOG_TABLE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what the chat log has to offer; return the alerts left unanswered for a day.

    Alerts whose day is not over by the latest arrival of the log are still open and not
    among them.
    """
    base = C.job_root(spark, "unanswered_alerts", data_dir, pattern, root)
    C.run_to_end(start_unanswered(spark, data_dir, base, M.watch_terms(spark, terms_dir or data_dir), pattern,
                                  None, max_files_per_trigger))
    return overdue_alerts(spark, base)


UNANSWERED_ALERTS_SQL = f"""
WITH r AS ({M.ALERT_RESPONSE_TIMES_SQL}), m AS (SELECT DISTINCT ON (msg_id) * FROM chat_messages)
SELECT m.msg_id, m.room_id, m.username, m.text, m.arrived_at, m.arrived_at + INTERVAL 24 HOUR AS due_at
FROM r JOIN m ON m.msg_id = r.msg_id
WHERE (wait_seconds IS NULL OR wait_seconds > 86400)
  AND m.arrived_at + INTERVAL 24 HOUR < (SELECT max(arrived_at) FROM chat_messages)
"""
