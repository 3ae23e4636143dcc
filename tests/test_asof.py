"""The next later event of each row, on rows made up for the test."""

import datetime as dt
import random

from quarry.operators.asof import next_event


def test_next_event_equals_brute_force(spark):
    rng = random.Random(1)
    at = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randrange(0, 600, 5), microseconds=rng.randrange(2))
    rows = [(i, rng.choice("ab"), at()) for i in range(200)] + [(200, "c", at())]
    events = [(i, rng.choice("abd"), at()) for i in range(60)]
    found = next_event(spark.createDataFrame(rows, "id int, room string, at timestamp"),
                       spark.createDataFrame(events, "event int, room string, at timestamp"), ["room"], "at", "event")
    assert found.columns == ["id", "room", "at", "next_event"]
    got = {r.id: r.next_event and (r.next_event.at, r.next_event.event) for r in found.collect()}
    assert got == {i: min(((t, e) for e, other, t in events if other == room and t > own), default=None)
                   for i, room, own in rows}
