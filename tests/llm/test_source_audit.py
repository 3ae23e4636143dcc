"""Source divergences against plain counting, on rows made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import source_audit as A
from quarry.sources.tables import table_path

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def counted(rows, least=3, top=200):
    """The whole result from Python counters."""
    rows = [tuple(v or "" for v in row) for row in rows]
    terms_of = lambda text: TERM.findall("".join(c.lower() if c < "\x80" else c for c in text))
    result = set()
    for lang in {r[0] for r in rows}:
        texts = [(source, terms_of(text)) for own, source, text in rows if own == lang]
        spread = Counter(term for _, terms in texts for term in set(terms))
        kept = [term for term, n in spread.items() if n >= least]
        uses = {None: Counter()}
        for source, terms in texts:
            uses.setdefault(source, Counter()).update(terms)
            uses[None].update(terms)
        share = {}
        for name, found in uses.items():
            total = sum(found[t] for t in kept) + len(kept)
            share[name] = {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}
        apart = lambda p, q: (p - q) ** 2 // q
        for name in set(uses) - {None}:
            pairs = [(-sum(apart(share[name][t], share[other][t]) for t in kept), other.encode())
                     for other in set(uses) - {None, name}]
            words = [(-apart(share[name][t], share[None][t]), t.encode()) for t in kept
                     if uses[name][t] and share[name][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                result |= {(lang, name, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


def test_all_documents_equal_counting(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents"))
    found = A.source_audit(spark, sf001)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == counted(
        tuple(r) for r in docs.select("lang", "source", "text").collect())


def test_odd_rows_and_full_tasks(spark):
    rng = random.Random(2)
    words = ["Été", "éTÉ", "a", "A", "b`c", "漢字", "x1y", "𝒳", " ", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(rng.choice(["en", "", None, "de"]), rng.choice([None, "", *(f"s{i}" for i in range(9))]),
             rng.choice([None, "", "1 2", " ".join(rng.choices(words, k=50)), "a " * 5000])) for _ in range(300)]
    rows += rows[:40] + [("alone", "quiet", None), ("alone", "rare", "once"), ("one", "source", "a"), ("one", "source", "a"), ("one", "source", "A")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n int, term string")
    found = [tuple(r) for r in A.source_divergence(docs, top_terms=7, held_counts=20, source_block=4).collect()]
    assert len(found) == len(set(found)) and set(found) == counted(rows, top=7)
    assert ("alone", "quiet", "pair", "rare", 0, 1) in found


def test_no_rows(spark):
    assert A.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


@pytest.mark.parametrize("uses,total", [(0, 1), (10**13, 3 * 10**13), (8 * 10**15, 8 * 10**15 + 1)])
def test_shares_are_exact_for_large_counts(uses, total):
    assert A.smoothed_share(np.array([uses]), np.array([total]))[0] == 1 + 10**9 * (uses + 1) // total
