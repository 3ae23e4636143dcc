"""Operators and column functions on small hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.nested import first_entry_key, first_entry_value, first_nested, nested_size
from quarry.functions.text import fill_text, tokenize
from quarry.operators.relational import (
    attach_aggregate, groups_all_below, lookup_mean, not_in, rows_at_group_max, top_k, two_hop,
)
from quarry.operators.stats import approx_quantile, categorical_profile_exprs, conditional_percent


def test_attach_aggregate_keeps_unrated_and_drops_orphans(spark):
    dim = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    fact = spark.createDataFrame([("a", 5.0), ("a", 3.0), ("b", None), ("z", 1.0)], "k string, v double")
    rated = fact.where(F.col("v").isNotNull())
    got = {r.k: (r.m, r.n) for r in attach_aggregate(
        dim, rated, "k", [F.avg("v").alias("m"), F.count("v").alias("n")]).collect()}
    assert got == {"a": (4.0, 2), "b": (None, None), "c": (None, None)}


def test_lookup_mean_counts_repeats_and_skips_dangling(spark):
    df = spark.createDataFrame(
        [("a", None, ["b", "b", "c", "missing"]), ("b", 10.0, []), ("c", 40.0, None)],
        "k string, price double, items array<string>")
    got = {r.k: r.m for r in lookup_mean(df, "k", "items", "price", "m").collect()}
    assert got == {"a": 20.0, "b": None, "c": None}
    sizes = {r.k: r.n for r in df.select("k", F.array_size("items").alias("n")).collect()}
    assert sizes == {"a": 4, "b": 0, "c": None}


def test_rows_at_group_max_keeps_ties(spark):
    df = spark.createDataFrame(
        [("A", "B", 200), ("A", "B", 200), ("A", "C", 200), ("A", "D", 90), ("E", "A", None)],
        "o string, d string, t int")
    got = sorted({(r.o, r.d, r.t) for r in rows_at_group_max(df, ["o"], "t").collect()})
    assert got == [("A", "B", 200), ("A", "C", 200)]


def test_conditional_percent_null_when_none_match(spark):
    df = spark.createDataFrame([("A", 100), ("A", None), ("A", 180), ("A", 200), ("B", 300)],
                               "o string, t int")
    cond = F.col("t").isNull() | (F.col("t") < 180)
    got = {r.o: r.p for r in df.groupBy("o").agg(conditional_percent(cond).alias("p")).collect()}
    assert got == {"A": 50.0, "B": None}


def test_groups_all_below_ignores_nulls(spark):
    df = spark.createDataFrame([("A", 100), ("A", None), ("B", 200), ("C", None)], "o string, t int")
    assert [r.o for r in groups_all_below(df, "o", "t", 180).collect()] == ["A"]


def test_not_in_is_null_aware(spark):
    edges = [("H", "A"), ("H", "B"), ("A", "B"), ("A", "C"), ("A", "H")]
    df = spark.createDataFrame(edges, "o string, d string")
    seconds = df.where(F.col("o").isin("A", "B")).select(F.col("d").alias("c")).where("c <> 'H'")
    direct = df.where(F.col("o") == "H")
    assert [r.c for r in not_in(seconds, "c", direct, "d").distinct().collect()] == ["C"]
    with_null = df.unionByName(spark.createDataFrame([("H", None)], "o string, d string"))
    assert not_in(seconds, "c", with_null.where(F.col("o") == "H"), "d").count() == 0


def test_two_hop_excludes_direct_and_start(spark):
    edges = spark.createDataFrame([("H", "A"), ("H", "B"), ("A", "B"), ("A", "C"), ("A", "H"),
                                   ("B", "C")], "s string, d string")
    got = {(r.start, r.end, r.via_count) for r in two_hop(edges, "s", "d").collect()}
    assert ("H", "C", 2) in got and all(e != s for s, e, _ in got)
    assert ("H", "B", 1) not in got


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([(1, 5, 2), (1, 5, 1), (1, 3, 0)], "g int, score int, id int")
    got = [(r.id, r.rank) for r in top_k(df, ["g"], [F.col("score").desc(), F.col("id")], 2)
           .orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2)]


def test_categorical_profile_blank_modes(spark):
    df = spark.createDataFrame([("x",), ("x",), ("",), (None,)], "c string")
    blank = df.agg(*categorical_profile_exprs("c", blank=True)).first()
    plain = df.agg(*categorical_profile_exprs("c", blank=False)).first()
    assert (blank.numNulls_c, blank.countDistinct_c) == (2, 1)
    assert (plain.numNulls_c, plain.countDistinct_c) == (1, 2)


def test_fill_text_keeps_real_titles(spark):
    df = spark.createDataFrame([(None,), ("",), ("unknown",), ("pen",), ("  ",)], "t string")
    assert [r.f for r in df.select(fill_text(F.col("t")).alias("f")).collect()] == \
        ["unknown", "unknown", "unknown", "pen", "  "]


def test_approx_median_is_observed_lower_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "p double")
    row = df.agg(F.avg("p").alias("m"), approx_quantile(F.col("p")).alias("d")).first()
    assert (row.m, row.d) == (4.0, 2.0)


def test_nested_access_never_raises(spark):
    df = spark.createDataFrame(
        [([], {}), ([[], ["x", "y"]], {"a": 3, "b": 1}), (None, None), ([["", "z"]], {"": 1})],
        "c array<array<string>>, r map<string,int>")
    got = [(r.f, r.k, r.v) for r in df.select(
        first_nested(F.col("c")).alias("f"), first_entry_key(F.col("r")).alias("k"),
        first_entry_value(F.col("r")).alias("v")).collect()]
    assert got == [(None, None, None), ("x", "a", 3), (None, None, None), ("", "", 1)]


def test_nested_size_absent_empty_present(spark):
    df = spark.createDataFrame([({"also_viewed": []},), ({"other": ["a"]},), (None,),
                                ({"also_viewed": ["a", "a"]},)], "r map<string,array<string>>")
    got = [r.n for r in df.select(nested_size(F.col("r"), "also_viewed").alias("n")).collect()]
    assert got == [0, None, None, 2]


def test_tokenize_keeps_empty_tokens(spark):
    df = spark.createDataFrame([(" Red  Bolt\t,",)], "t string")
    assert df.select(tokenize(F.col("t")).alias("w")).first().w == ["", "red", "", "bolt\t,"]


@pytest.mark.parametrize("width", [20])
def test_bit_slices_match_array_reading(spark, width):
    from quarry.functions.bits import bit_slice, pack_bits
    bits = [1, 0, 1, 1, 0, 1, 0, 0, 1, 1, 1, 0, 0, 1, 0, 1, 1, 0, 1, 0]
    row = spark.createDataFrame([(bits,)], "g array<int>").select(
        pack_bits(F.col("g")).alias("b")).select(
        *[bit_slice(F.col("b"), s, n, width).alias(f"s{s}_{n}") for s, n in [(0, 4), (3, 3), (9, 2)]]
    ).first()
    expect = {f"s{s}_{n}": int("".join(map(str, bits[s:s + n])), 2) for s, n in [(0, 4), (3, 3), (9, 2)]}
    assert row.asDict() == expect
