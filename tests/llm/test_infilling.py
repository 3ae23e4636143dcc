"""Fill-in-the-middle texts against a plain rebuilding, on rows made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm import infilling as I
from quarry.sources.tables import table_path

RNG = random.Random(5)
LONG = "".join(RNG.choice(["a", "é", "漢", "𝒳", " ", "\n", "\n\n", "line of words\n"]) for _ in range(60_000))
TEXTS = [None, "", "\n", "\n\n\n", "one line", "two\nlines", "ends\n", "a <M> marker\nin it\n", "<P\n>\n<\nS>", LONG, LONG,
         "x" * 50_000 + "\n" + "y" * 300 + "\nz", "\r\n \x0b\n"]


def rearranged(key, text):
    """Number of lines, form, cuts and output, written down step by step."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_plain_rebuilding(spark):
    rows = [(key, text, b"x", 1) for text in TEXTS for key in (*range(12), None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, output binary, n int")
    result = I.with_infilling(docs)
    assert result.columns == ["doc_id", "text", *I.ADDED]
    result = result.withColumn("back", I.original_text(result.output, result.form)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[c] for c in I.ADDED) == rearranged(row.doc_id, row.text)
        assert row.back == (row.text or "")


def test_shares_follow_the_parameters(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "'a\nb\nc' text")
    forms = {r.form: r["count"] for r in I.with_infilling(docs, percent=40, suffix_first_percent=25)
             .groupBy("form").count().collect()}
    assert abs(forms["plain"] - 1800) < 150 and abs(forms["spm"] - 300) < 80


@pytest.mark.parametrize("steps", [
    np.ones(200_000, int), np.full(70_000, 9), RNG.choices(range(1, 4000), k=3000), [1] * 500 + [10_000] + [40] * 500, [5], []],
    ids=["one", "nine", "uneven", "jump", "single", "none"])
def test_rank_index_is_exact(steps):
    places = np.concatenate([[0], np.cumsum(np.array(steps, np.int64))])
    index = I.fit_rank_index(places)
    ranks = np.arange(len(places))
    assert (index.places(ranks) == places).all()
    assert np.abs(places - index.predicted(ranks)).max() <= I.MAX_ERROR + 1
    if len(set(steps)) == 1:
        assert len(index.first) == -(-len(places) // I.FIT_ROWS)


def test_digests_of_all_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(sf001, "documents")).collect()}
    rows = I.infilling_digests(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        *expected, output = rearranged(row.doc_id, texts[row.doc_id])
        assert list(row) == [row.doc_id, *expected, digest(output), digest(texts[row.doc_id] or "")]


def test_no_rows(spark):
    assert I.with_infilling(spark.createDataFrame([], "doc_id long, text string")).count() == 0
