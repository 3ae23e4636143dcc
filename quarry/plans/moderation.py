"""Chat moderation on the message table.

The same flagging transform serves batch jobs here and the streaming jobs in
``quarry.streaming.chat``: a message is the moderator's when its username
with outer whitespace removed equals the moderator's handle (case-sensitive);
it is in the start-up backlog when it arrived before ``live_from``; it
matches a term list when its lower-cased text contains a lower-cased term as
a literal substring.  Alerts skip the moderator and the backlog; deletions
skip the moderator and messages that may not be deleted, backlog included.

Term lists are configuration tables.  They are read once, and one native
expression matches lists of any length.

Scale notes: all outputs are aggregations keyed by room, tick and user, with
partial aggregation before the shuffle; the busiest room is one key among
many and is combined map-side.  Per-tick message lists are bounded by what a
user can post in one tick.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.functions.text import contains_any, matching_terms, strip_outer
from quarry.operators.asof import next_event
from quarry.sources.tables import read_table

MODERATOR = "lobby_mod"
LIVE_FROM = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TICK_SECONDS = 3
GREETING = "Please watch your language "


def watch_terms(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """The (term, list) pairs of the watch-term table."""
    rows = (read_table(spark, data_dir, "watch_terms")
            .where(F.col("term").isNotNull() & F.col("list").isNotNull())
            .select("term", "list").collect())
    return [(r.term, r.list) for r in rows]


def terms_of(terms: list[tuple[str, str]], name: str) -> list[str]:
    return [t for t, lst in terms if lst == name]


def _instant(value: dt.datetime) -> Column:
    """A timestamp literal independent of the session time zone."""
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def tick_start(col: Column, seconds: int = TICK_SECONDS) -> Column:
    """``col`` rounded down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def flag_messages(messages: DataFrame, terms: list[tuple[str, str]],
                  moderator: str = MODERATOR, live_from: dt.datetime = LIVE_FROM) -> DataFrame:
    """Add moderation flags to a batch or streaming message DataFrame."""
    is_mod = F.coalesce(strip_outer(F.col("username")) == F.lit(moderator), F.lit(False))
    backlog = F.col("arrived_at") < _instant(live_from)
    return (messages
            .withColumns({
                "is_moderator": is_mod,
                "in_backlog": backlog,
                "has_alert_term": contains_any(F.col("text"), terms_of(terms, "alert")),
                "has_block_term": contains_any(F.col("text"), terms_of(terms, "block")),
            })
            .withColumns({
                "is_alert": F.col("has_alert_term") & ~F.col("in_backlog") & ~F.col("is_moderator"),
                "to_delete": (F.col("has_block_term") & F.coalesce(F.col("can_delete"), F.lit(False))
                              & ~F.col("is_moderator")),
            }))


def flagged_log(spark: SparkSession, data_dir: str, moderator: str = MODERATOR,
                live_from: dt.datetime = LIVE_FROM) -> DataFrame:
    """Every row of the log with its flags, copies included.

    Copies of a message are identical, so flags (and filters on them) can be
    evaluated before de-duplication.  Jobs project and filter first and only
    then drop copies by ``msg_id``, so the de-duplicating shuffle carries a
    few narrow columns instead of every message text.
    """
    return flag_messages(read_table(spark, data_dir, "chat_messages"),
                         watch_terms(spark, data_dir), moderator, live_from)


def message_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: moderator, backlog, term matches, alert and delete flags."""
    return (flagged_log(spark, data_dir)
            .select("msg_id", "room_id", "is_moderator", "in_backlog", "has_alert_term",
                    "has_block_term", "is_alert", "to_delete")
            .dropDuplicates(["msg_id"]))


def message_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message and watch term it contains (moderator included).

    Hits are found on the raw log and only the hit rows are de-duplicated.
    """
    terms = watch_terms(spark, data_dir)
    return (read_table(spark, data_dir, "chat_messages")
            .select("msg_id", "room_id", F.inline(matching_terms(F.col("text"), terms)))
            .dropDuplicates(["msg_id", "term"]))


def alert_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert, the moderator's next message in the room and the seconds until then.

    The reply is the earliest later one, the least ``msg_id`` at equal times; its
    columns are NULL where none follows.  Only alerts and the moderator's messages
    are shuffled.
    """
    flagged = flagged_log(spark, data_dir)
    alerts = flagged.where("is_alert").select("msg_id", "room_id", "arrived_at").dropDuplicates(["msg_id"])
    replies = flagged.where("is_moderator").select("msg_id", "room_id", "arrived_at")
    answered = next_event(alerts, replies, ["room_id"], "arrived_at", "msg_id", "reply")
    waited = F.unix_micros("reply.arrived_at") - F.unix_micros("arrived_at")
    return answered.select("msg_id", "room_id", "arrived_at", F.col("reply.msg_id").alias("reply_id"),
                           F.col("reply.arrived_at").alias("reply_at"), (waited / 1_000_000).alias("wait_seconds"))


def deletion_rows(flagged: DataFrame) -> DataFrame:
    """Messages to delete with their tick (works on batch and stream input)."""
    return (flagged.where(F.col("to_delete"))
            .select("msg_id", "room_id", tick_start(F.col("arrived_at")).alias("tick_start"),
                    "username", "text", "arrived_at"))


def distinct_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message to delete once, with its tick and arrival time."""
    return deletion_rows(flagged_log(spark, data_dir)).dropDuplicates(["msg_id"])


def deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message to delete: msg_id, room_id, tick_start, username, text."""
    return distinct_deletions(spark, data_dir).drop("arrived_at")


def offence_aggregates() -> list[Column]:
    """Per (room, tick, user) group: count, sorted ids and the newest message."""
    return [
        F.count(F.lit(1)).alias("offences"),
        F.sort_array(F.collect_list("msg_id")).alias("msg_ids"),
        F.max(F.struct("arrived_at", "msg_id", "text")).alias("newest"),
    ]


def offences_from(deleted: DataFrame) -> DataFrame:
    """Group deletions by room, tick and untrimmed username."""
    return (deleted.groupBy("room_id", "tick_start", "username")
            .agg(*offence_aggregates()))


def batch_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, tick and user: deletions, their ids and the newest text."""
    return offences_from(distinct_deletions(spark, data_dir)).select(
        "room_id", "tick_start", "username", "offences", "msg_ids",
        F.col("newest.text").alias("latest_text"))


def warning_lines(offences: DataFrame) -> DataFrame:
    """One warning line per room and tick from offence groups (with ``newest``).

    Groups are listed newest first; ``xN`` is added only when N > 1.
    """
    label = F.when(F.col("offences") > 1,
                   F.concat(F.col("username"), F.lit(" x"), F.col("offences").cast("string"))
                   ).otherwise(F.col("username"))
    entries = offences.select(
        "room_id", "tick_start",
        F.struct(F.col("newest.arrived_at").alias("at"), F.col("newest.msg_id").alias("id"),
                 label.alias("label")).alias("entry"))
    grouped = entries.groupBy("room_id", "tick_start").agg(
        F.count(F.lit(1)).alias("offenders"),
        F.sort_array(F.collect_list("entry"), asc=False).alias("entries"))
    noun = F.when(F.col("offenders") == 1, F.lit("partner\U0001F920 ")).otherwise(
        F.lit("partners\U0001F920 "))
    return grouped.select(
        "room_id", "tick_start", "offenders",
        F.concat(F.lit(GREETING), noun,
                 F.array_join(F.transform("entries", lambda e: e["label"]), ", ")).alias("line"))


def warning_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning line per room and tick listing users whose messages were deleted."""
    return warning_lines(offences_from(distinct_deletions(spark, data_dir)))


def lifetime_offences(deleted: DataFrame) -> DataFrame:
    """Deletions per room and untrimmed user, with the last arrival."""
    return deleted.groupBy("room_id", "username").agg(
        F.count(F.lit(1)).alias("offences"), F.max("arrived_at").alias("last_arrival"))


def room_user_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and user with deletions: how many ticks in a row had one.

    Only ticks in which the user posted count.  A tick's number among all of
    them less its number among those with deletions stays the same within a run.
    Copies of a message change no tick, so none are removed.
    """
    ticks = (flagged_log(spark, data_dir)
             .groupBy("room_id", "username", tick_start(F.col("arrived_at")).alias("tick_start"))
             .agg(F.coalesce(F.bool_or("to_delete"), F.lit(False)).alias("offence")))
    user = Window.partitionBy("room_id", "username")
    in_time = user.orderBy("tick_start")
    runs = (ticks.withColumn("number", F.row_number().over(in_time))
            .withColumn("last_number", F.max("number").over(user))
            .where("offence")
            .withColumn("run", F.col("number") - F.row_number().over(in_time))
            .groupBy("room_id", "username", "run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("tick_start").alias("start"),
                 F.bool_or(F.col("number") == F.col("last_number")).alias("current")))
    return runs.groupBy("room_id", "username").agg(
        F.sum("length").alias("offence_ticks"),
        F.max("length").alias("longest_run"),
        F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("longest_run_start"),
        F.sum(F.when(F.col("current"), F.col("length")).otherwise(0)).alias("current_run"))


def room_moderation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: volume, moderator messages, alerts, deletions and offenders."""
    flags = (flagged_log(spark, data_dir)
             .select("msg_id", "room_id", "is_moderator", "is_alert", "to_delete", "arrived_at",
                     F.when(F.col("to_delete"), F.col("username")).alias("offender"))
             .dropDuplicates(["msg_id"]))
    return flags.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("is_moderator").alias("moderator_messages"),
        F.count_if("is_alert").alias("alerts"),
        F.count_if("to_delete").alias("deletions"),
        F.count_distinct("offender").alias("offenders"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))


def room_tick_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and 3-second tick: messages, distinct posters, alerts and
    deletions, for spotting bursts."""
    ticks = (flagged_log(spark, data_dir)
             .select("msg_id", "room_id", "username", "is_alert", "to_delete",
                     tick_start(F.col("arrived_at")).alias("tick_start"))
             .dropDuplicates(["msg_id"]))
    return ticks.groupBy("room_id", "tick_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("username").alias("posters"),
        F.count_if("is_alert").alias("alerts"),
        F.count_if("to_delete").alias("deletions"))


def top_offenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users (outer whitespace removed) with the most deletions.

    ``orderBy(...).limit(k)`` plans as a top-k per task plus a final merge of
    ``k`` rows per task, so no full sort of the user table happens.
    """
    per_user = (distinct_deletions(spark, data_dir)
                .groupBy(strip_outer(F.col("username")).alias("user"))
                .agg(F.count(F.lit(1)).alias("deletions"),
                     F.count_distinct("room_id").alias("rooms")))
    top = per_user.orderBy(F.col("deletions").desc(), F.col("user").asc()).limit(k)
    # The window sees only the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("deletions").desc(), F.col("user").asc()))
    return top.select(rank.cast("int").alias("rank"), "user", "deletions", "rooms")


# ------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the raw tables, matching terms
# through a correlated EXISTS; tests compare each job with its statement.

_FLAGS = r"""
m AS (SELECT DISTINCT ON (msg_id) * FROM chat_messages),
f0 AS (SELECT m.*,
         coalesce(regexp_replace(username, '^\s+|\s+$', '', 'g') = 'lobby_mod', false) AS is_moderator,
         arrived_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' AS in_backlog,
         EXISTS (SELECT 1 FROM watch_terms w WHERE w.list = 'alert'
                 AND contains(lower(m.text), lower(w.term))) AS has_alert_term,
         EXISTS (SELECT 1 FROM watch_terms w WHERE w.list = 'block'
                 AND contains(lower(m.text), lower(w.term))) AS has_block_term
       FROM m),
f AS (SELECT *, has_alert_term AND NOT in_backlog AND NOT is_moderator AS is_alert,
             has_block_term AND can_delete AND NOT is_moderator AS to_delete FROM f0),
d AS (SELECT msg_id, room_id,
             to_timestamp((epoch_us(arrived_at) - epoch_us(arrived_at) % 3000000) / 1000000.0) AS tick_start,
             username, text, arrived_at FROM f WHERE to_delete)
"""

MESSAGE_FLAGS_SQL = f"""
WITH {_FLAGS}
SELECT msg_id, room_id, is_moderator, in_backlog, has_alert_term, has_block_term, is_alert, to_delete
FROM f
"""

MESSAGE_TERM_HITS_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM chat_messages)
SELECT m.msg_id, m.room_id, w.term, w.list
FROM m JOIN watch_terms w ON contains(lower(m.text), lower(w.term))
"""

DELETIONS_SQL = f"""
WITH {_FLAGS}
SELECT msg_id, room_id, tick_start, username, text FROM d
"""

BATCH_OFFENCES_SQL = f"""
WITH {_FLAGS}
SELECT room_id, tick_start, username, count(*) AS offences, list_sort(list(msg_id)) AS msg_ids,
       first(text ORDER BY arrived_at DESC, msg_id DESC) AS latest_text
FROM d GROUP BY room_id, tick_start, username
"""

WARNING_DIGEST_SQL = f"""
WITH {_FLAGS},
o AS (SELECT room_id, tick_start, username, count(*) AS offences,
             max(arrived_at) AS newest_at,
             first(msg_id ORDER BY arrived_at DESC, msg_id DESC) AS newest_id
      FROM d GROUP BY room_id, tick_start, username)
SELECT room_id, tick_start, count(*) AS offenders,
       'Please watch your language ' || CASE WHEN count(*) = 1 THEN 'partner🤠 ' ELSE 'partners🤠 ' END
       || string_agg(CASE WHEN offences > 1 THEN username || ' x' || offences ELSE username END, ', '
                     ORDER BY newest_at DESC, newest_id DESC) AS line
FROM o GROUP BY room_id, tick_start
"""

RUNNING_OFFENCES_SQL = f"""
WITH {_FLAGS}
SELECT room_id, username, count(*) AS offences, max(arrived_at) AS last_arrival
FROM d GROUP BY room_id, username
"""

ALERT_JOB_SQL = f"""
WITH {_FLAGS}
SELECT msg_id, room_id, arrived_at, username, text FROM f WHERE is_alert
"""

ALERT_RESPONSE_TIMES_SQL = f"""
WITH {_FLAGS}
SELECT a.msg_id, a.room_id, a.arrived_at, r.msg_id AS reply_id, r.arrived_at AS reply_at,
       (epoch_us(r.arrived_at) - epoch_us(a.arrived_at)) / 1000000.0 AS wait_seconds
FROM f a LEFT JOIN LATERAL (
  SELECT msg_id, arrived_at FROM f WHERE is_moderator AND f.room_id = a.room_id AND f.arrived_at > a.arrived_at
  ORDER BY arrived_at, msg_id LIMIT 1) r ON true
WHERE a.is_alert
"""

ROOM_MODERATION_SUMMARY_SQL = f"""
WITH {_FLAGS}
SELECT room_id, count(*) AS messages, CAST(count_if(is_moderator) AS BIGINT) AS moderator_messages,
       CAST(count_if(is_alert) AS BIGINT) AS alerts, CAST(count_if(to_delete) AS BIGINT) AS deletions,
       count(DISTINCT username) FILTER (WHERE to_delete) AS offenders,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM f GROUP BY room_id
"""

ROOM_TICK_VOLUME_SQL = f"""
WITH {_FLAGS}
SELECT room_id, to_timestamp((epoch_us(arrived_at) - epoch_us(arrived_at) % 3000000) / 1000000.0)
         AS tick_start,
       count(*) AS messages, count(DISTINCT username) AS posters,
       CAST(count_if(is_alert) AS BIGINT) AS alerts, CAST(count_if(to_delete) AS BIGINT) AS deletions
FROM f GROUP BY ALL
"""

TOP_OFFENDERS_SQL = rf"""
WITH {_FLAGS},
u AS (SELECT regexp_replace(username, '^\s+|\s+$', '', 'g') AS "user", count(*) AS deletions,
             count(DISTINCT room_id) AS rooms FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY deletions DESC, "user" ASC) AS INTEGER) AS rank,
       "user", deletions, rooms
FROM u ORDER BY deletions DESC, "user" ASC LIMIT 10
"""

ROOM_USER_ESCALATION_SQL = f"""
WITH {_FLAGS},
t AS (SELECT room_id, username, epoch_us(arrived_at) // 3000000 AS tick, coalesce(bool_or(to_delete), false) AS offence
      FROM f GROUP BY ALL),
b AS (SELECT *, count(*) FILTER (NOT offence) OVER (PARTITION BY room_id, username ORDER BY tick) AS breaks FROM t),
e AS (SELECT room_id, username, max(breaks) AS last_breaks FROM b GROUP BY ALL),
r AS (SELECT room_id, username, breaks, count(*) AS length, min(tick) AS start FROM b WHERE offence GROUP BY ALL)
SELECT r.room_id, r.username, CAST(sum(length) AS BIGINT) AS offence_ticks, max(length) AS longest_run,
       to_timestamp(first(start ORDER BY length DESC, start) * 3) AS longest_run_start,
       CAST(coalesce(sum(length) FILTER (breaks = last_breaks), 0) AS BIGINT) AS current_run
FROM r JOIN e ON r.room_id IS NOT DISTINCT FROM e.room_id AND r.username IS NOT DISTINCT FROM e.username
GROUP BY r.room_id, r.username
"""
