"""Population jobs against their SQL statements, plus hand-worked cases."""

import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.bits import jaccard, pack_bits
from quarry.plans import population as G
from tests.helpers import assert_same

CASES = [
    ("population_scores", G.POPULATION_SCORES_SQL),
    ("fittest_individuals", G.FITTEST_INDIVIDUALS_SQL),
    ("species_counts", G.SPECIES_COUNTS_SQL),
    ("species_history", G.SPECIES_HISTORY_SQL),
    ("trait_scatter", G.TRAIT_SCATTER_SQL),
    ("habitat_density", G.HABITAT_DENSITY_SQL),
    ("species_presence_changes", G.SPECIES_PRESENCE_CHANGES_SQL),
    ("species_trait_summary", G.SPECIES_TRAIT_SUMMARY_SQL),
    ("species_set_overlap", G.SPECIES_SET_OVERLAP_SQL),
    ("gene_similarity", G.GENE_SIMILARITY_SQL),
    ("similar_gene_patterns", G.SIMILAR_GENE_PATTERNS_SQL),
    ("similar_gene_pairs", G.SIMILAR_GENE_PAIRS_SQL),
    ("gene_similarity_summary", G.GENE_SIMILARITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_population_job_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(G, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:3] + CASES[8:], ids=[c[0] for c in CASES[:3] + CASES[8:]])
def test_population_job_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(getattr(G, name)(spark, odd), odd, sql)


def test_decoding_of_worked_example(spark):
    bits = [int(c) for c in "11101110011111110101"]
    df = spark.createDataFrame([(bits,)], "genes array<int>").select(pack_bits(F.col("genes")).alias("bits"))
    row = G.with_traits(df).first()
    assert (row.species, row.strength, row.size, row.habitat, row.fitness) == (14, 3, 4, 3, 8)


def test_jaccard_cases(spark):
    df = spark.createDataFrame([(0b1100, 0b1010), (0, 0)], "a long, b long")
    got = [r.j for r in df.select(jaccard(F.col("a"), F.col("b")).alias("j")).collect()]
    assert got[0] == pytest.approx(1 / 3) and got[1] is None


def test_history_bands_close_at_group_size(spark, sf001):
    hist = G.species_history(spark, sf001)
    tops = hist.where(F.col("species") == 15).select("run_id", "gen", F.col("y1").alias("top"))
    sizes = G.individuals(spark, sf001).groupBy("run_id", "gen").count()
    assert tops.join(sizes, ["run_id", "gen"]).where(F.col("top") != F.col("count")).count() == 0


def test_summary_of_many_copies(spark):
    """17 million copies of one pattern, 3 of another and 2 without any gene."""
    n = 17_000_000
    patterns = spark.createDataFrame([(1, 1, 0b0111, n), (1, 1, 0b0011, 3), (1, 1, 0, 2)],
                                     "run_id long, gen int, bits long, copies long")
    row = G.similarity_summary(patterns).first()
    alike, cross, empty = n * (n - 1) // 2 + 3, 3 * n, 2 * (n + 3)
    assert (row.individuals, row.pairs) == (n + 5, (n + 5) * (n + 4) // 2)
    assert row.scored_pairs == alike + cross + empty
    assert row.mean_jaccard == pytest.approx((alike + cross * 2 / 3) / row.scored_pairs, rel=1e-12)
    assert (row.min_jaccard, row.max_jaccard) == (0, 1)


@pytest.mark.parametrize("min_score", [0.5, 0.75, 0.8, 0.9, 1.0])
def test_close_patterns_equal_brute_force(spark, min_score):
    rng = random.Random(5)
    bits = {rng.getrandbits(20) | rng.getrandbits(20) for _ in range(60)}
    bits |= {b ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) for b in bits} | {0, 1, 3, (1 << 20) - 1}
    rows = [(1, 1, b, 1) for b in bits]
    found = G.close_patterns(spark.createDataFrame(rows, "run_id long, gen int, bits long, copies long"), min_score)
    want = sorted((a, b) for a in bits for b in bits
                  if a < b and (a & b).bit_count() / (a | b).bit_count() >= min_score)
    assert sorted((r.bits_a, r.bits_b) for r in found.collect()) == want


def _generated(plan):
    """Rows that all explode steps of an executed plan made."""
    name = plan.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return _generated(plan.executedPlan())
    if "QueryStage" in name:
        return _generated(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if name == "Generate" else 0
    return own + sum(_generated(plan.children().apply(i)) for i in range(plan.children().size()))


def test_close_patterns_need_few_rows_per_pattern(spark):
    rows = [(1, 1, 0xFFFFF ^ i, 1) for i in range(200)]
    found = G.close_patterns(spark.createDataFrame(rows, "run_id long, gen int, bits long, copies long"), 0.8)
    assert found.collect()
    assert 0 < _generated(found._jdf.queryExecution().executedPlan()) <= 2 * 5 * len(rows)
