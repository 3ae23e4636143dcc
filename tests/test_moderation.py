"""Moderation jobs against their SQL statements, plus hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import contains_any, strip_outer
from quarry.plans import moderation as M
from tests.helpers import assert_same

CASES = [
    ("message_flags", M.MESSAGE_FLAGS_SQL, False),
    ("message_term_hits", M.MESSAGE_TERM_HITS_SQL, False),
    ("deletions", M.DELETIONS_SQL, False),
    ("batch_offences", M.BATCH_OFFENCES_SQL, False),
    ("warning_digest", M.WARNING_DIGEST_SQL, False),
    ("room_moderation_summary", M.ROOM_MODERATION_SUMMARY_SQL, False),
    ("room_tick_volume", M.ROOM_TICK_VOLUME_SQL, False),
    ("room_user_escalation", M.ROOM_USER_ESCALATION_SQL, False),
    ("alert_response_times", M.ALERT_RESPONSE_TIMES_SQL, False),
    ("top_offenders", M.TOP_OFFENDERS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_moderation_job_matches_sql(spark, sf001, name, sql, ordered):
    df = getattr(M, name)(spark, sf001)
    if ordered:
        df = df.orderBy("rank")
    assert_same(df, sf001, sql, ordered=ordered)


def test_literal_substring_matching(spark):
    # Message texts made up for the test.
    df = spark.createDataFrame([("HELPFUL",), ("why?",), ("hel p",), (None,)], "text string")
    got = [r.m for r in df.select(contains_any(F.col("text"), ["help", "?"]).alias("m")).collect()]
    assert got == [True, True, False, False]


def test_outer_whitespace_strip(spark):
    # Handles made up for the test.
    df = spark.createDataFrame([("\tlobby_mod ",), ("Lobby_mod",)], "u string")
    got = [r.s for r in df.select(strip_outer(F.col("u")).alias("s")).collect()]
    assert got == ["lobby_mod", "Lobby_mod"]


def _msgs(spark, rows):
    """Chat messages made up for the test."""
    return spark.createDataFrame(rows, "msg_id long, room_id long, arrived_at timestamp, "
                                       "username string, text string, can_delete boolean")


def test_offences_and_digest_of_one_tick(spark):
    t = dt.datetime(2026, 3, 3, 0, 0, 0)
    msgs = _msgs(spark, [
        (1, 1, t, "u1", "darn", True),
        (2, 1, t + dt.timedelta(seconds=1), "u2", "darn", True),
        (3, 1, t + dt.timedelta(seconds=2), "u1", "heck", True),
    ])
    flagged = M.flag_messages(msgs, [("darn", "block"), ("heck", "block")])
    offences = M.offences_from(M.deletion_rows(flagged))
    u1 = offences.where(F.col("username") == "u1").first()
    assert u1.offences == 2 and u1.msg_ids == [1, 3] and u1.newest.text == "heck"
    line = M.warning_lines(offences).first().line
    assert line == "Please watch your language partners\U0001F920 u1 x2, u2"


def test_backlog_message_is_flagged_not_alerted(spark):
    old = dt.datetime(2026, 3, 1, 12, 0, 0)
    msgs = _msgs(spark, [(1, 1, old, "u", "help, darn", True)])
    row = M.flag_messages(msgs, [("help", "alert"), ("darn", "block")]).first()
    assert row.to_delete and not row.is_alert


def test_long_term_lists_match_like_short_ones(spark, sf001):
    """A term's hits don't depend on how many others there are; blank terms are in every text."""
    from quarry.functions import text as T
    from quarry.sources.tables import read_table

    short = [t for t, _ in M.watch_terms(spark, sf001)] + ["E", ""]
    long = short + [f"filler{i}" for i in range(300)]  # made up for the test
    texts = read_table(spark, sf001, "chat_messages").select("text")
    found = texts.select(*(f(F.col("text"), terms).alias(f"{name}_{size}")
                           for size, terms in (("short", short), ("long", long))
                           for name, f in (("ids", T.matched_term_ids), ("any", T.contains_any))), "text")
    assert found.where("ids_short <> ids_long or any_short <> any_long").count() == 0
    assert found.where("text is not null and not any_long").count() == 0
    assert found.where("size(ids_short) > 2").count() > 0
