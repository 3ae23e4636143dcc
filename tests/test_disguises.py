"""Disguised terms against a comparison of every word with every term."""

import os
import re
import unicodedata

import pytest

from quarry.plans import disguises as D
from tests.helpers import duck_rows


def one_change(a: str, b: str) -> int | None:
    """0 for equal texts, 1 if one character differs, is missing or is added, else None."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:] else None


def every_pair(messages, terms):
    uses = {}
    for msg_id, user, text in messages:
        for word in {*re.split(r"\s+", (text or "").lower())} - {""}:
            uses.setdefault(word, set()).add((msg_id, user))
    plain = lambda t: unicodedata.normalize("NFKC", t).lower()
    rows = []
    for word, used in uses.items():
        for term, name in terms:
            changes = one_change(plain(word), plain(term.lower()))
            if len(term) >= 4 and not re.search(r"\s", term) and term.lower() not in word and changes is not None:
                rows.append((word, term, name, changes, len({m for m, _ in used}), len({u for _, u in used})))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_disguises_equal_every_pair(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    _, messages = duck_rows(folder, "SELECT DISTINCT msg_id, username, text FROM chat_messages")
    _, terms = duck_rows(folder, "SELECT term, list FROM watch_terms")
    expected = every_pair(messages, terms)
    assert sorted(map(tuple, D.term_disguises(spark, folder).collect())) == expected and expected


def test_single_changes_and_wide_letters(spark):
    """Words made up for the test around the harmless term "Budgie"."""
    words = ["budgie", "ｂｕｄｇｉｅ", "budge", "budgiee", "budgies", "bud​gie", "budgei", "bxdgie", "udgie", "x", "ｂudgi", "😀budgie", "budg😀e"]
    found = D.disguised_terms(spark.createDataFrame([(w,) for w in words], "word string"),
                              spark.createDataFrame([("Budgie", "block"), ("owl", "block"), ("a bird", "alert")], "term string, list string"))
    assert {r.word: r.changes for r in found.collect()} == {
        "ｂｕｄｇｉｅ": 0, "budge": 1, "bud​gie": 1, "bxdgie": 1, "udgie": 1, "ｂudgi": 1, "budg😀e": 1}
