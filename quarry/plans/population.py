"""Population analytics over exported 20-bit gene arrays.

An individual is one distinct ``individual_id`` whose gene array is non-NULL,
20 long and binary.  Genes are packed into one integer so every trait is a
shift and mask, and gene-set overlap is ``bit_count`` of AND / OR.

Bit layout, 0-based and inclusive, most significant first: species 0-3,
strength 3-5 (bit 3 is shared with species), size 6-8, habitat 9-10; bits
11-19 add to fitness.

Scale notes: all per-group reports are single aggregations keyed by
(run_id, gen[, species...]) with partial aggregation before the shuffle.
Dense grids are generated with ``explode(sequence(...))`` per group rather
than cross joins.  Pairwise similarity joins only within a generation.
Similar pairs are found among distinct gene patterns that agree in a piece,
and the similarity summary pairs distinct patterns in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.functions.bits import (
    bit_slice, bit_slice_sum, jaccard, pack_bits, rule_score, valid_bits,
)
from quarry.functions.text import format_label
from quarry.operators.relational import pairs_within, top_k
from quarry.sources.tables import read_table

WIDTH = 20
SPECIES = 16
GENERATIONS = 30
GROUP = ["run_id", "gen"]


def individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid individuals with their genes packed into ``bits``.

    Copies share their genes, so invalid rows are removed and genes packed
    into one long before de-duplication; the shuffle then carries four
    numbers per row instead of a 20-element array.
    """
    return (read_table(spark, data_dir, "population")
            .where(valid_bits(F.col("genes"), WIDTH))
            .select("individual_id", "run_id", "gen", "slot",
                    pack_bits(F.col("genes")).alias("bits"))
            .dropDuplicates(["individual_id"]))


def fitness_rules(strength: Column, size: Column, habitat: Column) -> list[tuple[Column, int]]:
    """The fixed scoring rules: (condition, weight)."""
    return [
        (strength >= 1, 1),
        ((size >= 2) & (habitat == 2), 2),
        ((size <= 3) & (habitat == 1), -3),
        ((strength > 5) & (habitat == 1), 1),
        (habitat == 0, 1),
        ((habitat == 3) & (strength <= 1), 1),
    ]


def with_traits(df: DataFrame) -> DataFrame:
    """Add species, strength, size, habitat and fitness from ``bits``."""
    bits = F.col("bits")
    strength, size, habitat = F.col("strength"), F.col("size"), F.col("habitat")
    return (df.withColumns({
                "species": bit_slice(bits, 0, 4, WIDTH),
                "strength": bit_slice(bits, 3, 3, WIDTH),
                "size": bit_slice(bits, 6, 3, WIDTH),
                "habitat": bit_slice(bits, 9, 2, WIDTH),
            })
            .withColumn("fitness",
                        (bit_slice_sum(bits, 11, 9, WIDTH)
                         + rule_score(fitness_rules(strength, size, habitat))).cast("int")))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_traits(individuals(spark, data_dir))


def habitat_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The habitat dimension restricted to the four codes two bits can hold.

    Codes are unique, so this side has at most four rows and is safe to
    broadcast.
    """
    return (read_table(spark, data_dir, "habitats")
            .where(F.col("habitat_code").between(0, 3))
            .select("habitat_code", "habitat"))


def population_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits, names and fitness of every individual."""
    names = F.broadcast(habitat_lookup(spark, data_dir).select(
        F.col("habitat_code").alias("habitat"), F.col("habitat").alias("habitat_name")))
    return (scored(spark, data_dir)
            .join(names, "habitat", "left")
            .select("individual_id", "run_id", "gen", "slot", "species",
                    format_label("Species ", F.col("species")).alias("species_name"),
                    "strength", "size", "habitat", "habitat_name", "fitness"))


def fittest_individuals(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` fittest individuals of every generation of every run.

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the shuffle, so at most ``k`` rows per group per task are exchanged.
    """
    order = [F.col("fitness").desc(), F.col("slot").asc(), F.col("individual_id").asc()]
    return (top_k(scored(spark, data_dir), GROUP, order, k)
            .select("run_id", "gen", F.col("rank").cast("int"), "individual_id", "fitness"))


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individuals per species present in each generation of each run."""
    return (scored(spark, data_dir)
            .groupBy("run_id", "gen", "species")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("run_id", "gen", "species",
                    format_label("Species ", F.col("species")).alias("species_name"), "n"))


def _species_count_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run_id, gen): array of 16 species counts, zeros included."""
    counts = [F.count_if(F.col("species") == s) for s in range(SPECIES)]
    return scored(spark, data_dir).groupBy(*GROUP).agg(F.array(*counts).alias("counts"))


def species_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked species bands: every group times all 16 species.

    One aggregation builds the 16 counts of a group; band bounds are running
    sums over that array, so no dense grid join or window is needed.
    """
    counts = F.col("counts")
    upper = F.transform(counts, lambda _, i: F.aggregate(
        F.slice(counts, 1, i + 1), F.lit(0).cast("long"), lambda a, b: a + b))
    return (_species_count_arrays(spark, data_dir)
            .select(*GROUP, F.inline(F.arrays_zip(
                F.sequence(F.lit(0), F.lit(SPECIES - 1)).alias("species"),
                counts.alias("n"), upper.alias("y1"))))
            .select(*GROUP, "species", "n", (F.col("y1") - F.col("n")).alias("y0"), "y1"))


def trait_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individuals per (species, strength, size) cell of each group."""
    return (scored(spark, data_dir)
            .groupBy("run_id", "gen", "species", "strength", "size")
            .agg(F.count(F.lit(1)).alias("n")))


def habitat_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each of the four habitats per group, empty ones included.

    The habitat rows arrive as one small array through a scalar subquery and
    are exploded per group, so no join or cross product is involved.
    """
    lookup = habitat_lookup(spark, data_dir).select(
        F.sort_array(F.collect_list(F.struct("habitat_code", "habitat")))).scalar()
    per_group = scored(spark, data_dir).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("total"),
        F.array(*[F.count_if(F.col("habitat") == h) for h in range(4)]).alias("counts"))
    return (per_group.select(*GROUP, "total", "counts", F.explode(lookup).alias("h"))
            .select(*GROUP, F.col("h.habitat_code").alias("habitat_code"),
                    F.col("h.habitat").alias("habitat"),
                    F.get(F.col("counts"), F.col("h.habitat_code")).cast("long").alias("n"),
                    (F.get(F.col("counts"), F.col("h.habitat_code")) / F.col("total")).alias("density")))


def species_presence_changes(spark: SparkSession, data_dir: str,
                             generations: int = GENERATIONS) -> DataFrame:
    """Species that vanish from or return to a run between consecutive generations.

    A dense (run, gen 1..generations, species) grid is generated per run and
    left-joined to the counts; a generation without individuals counts as all
    species absent.  ``lag`` over each (run, species) series finds changes.
    """
    counts = species_counts(spark, data_dir).select("run_id", "gen", "species", "n")
    grid = (counts.select("run_id").distinct()
            .select("run_id", F.explode(F.sequence(F.lit(1), F.lit(generations))).alias("gen"))
            .select("run_id", "gen",
                    F.explode(F.sequence(F.lit(0), F.lit(SPECIES - 1))).alias("species")))
    series = (grid.join(counts, ["run_id", "gen", "species"], "left")
              .withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long"))))
    prev = F.lag("n").over(Window.partitionBy("run_id", "species").orderBy("gen"))
    return (series.withColumn("prev_n", prev)
            .where((F.col("gen") >= 2) & ((F.col("prev_n") > 0) != (F.col("n") > 0)))
            .select("run_id", "species", "gen",
                    F.when(F.col("n") == 0, F.lit("vanished")).otherwise(F.lit("returned")).alias("change"),
                    "prev_n", "n"))


def species_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and generation from 2 to the run's last: Jaccard of the species present in the
    generation and in the one before (NULL when neither has any).

    Presence per generation is one 16-bit mask (``bit_or`` of 1 << species),
    so the comparison is a ``lag`` over one small row per generation.
    """
    masks = (scored(spark, data_dir)
             .groupBy(*GROUP)
             .agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), species)")).alias("present")))
    runs = masks.groupBy("run_id").agg(F.max("gen").alias("last")).select(
        "run_id", F.explode(F.sequence(F.lit(1), F.col("last"))).alias("gen"))
    series = (runs.join(masks, GROUP, "left")
              .withColumn("present", F.coalesce(F.col("present"), F.lit(0).cast("long"))))
    prev = F.lag("present").over(Window.partitionBy("run_id").orderBy("gen"))
    return (series.withColumn("before", prev).where(F.col("gen") >= 2)
            .select("run_id", "gen",
                    F.bit_count(F.col("before")).cast("int").alias("species_before"),
                    F.bit_count(F.col("present")).cast("int").alias("species_now"),
                    F.bit_count(F.col("before").bitwiseAND(F.col("present"))).cast("int").alias("shared"),
                    jaccard(F.col("before"), F.col("present")).alias("jaccard")))


def species_trait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count, mean traits and fitness per species of each group."""
    return (scored(spark, data_dir)
            .groupBy("run_id", "gen", "species")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("strength").alias("mean_strength"),
                 F.avg("size").alias("mean_size"),
                 F.avg("fitness").alias("mean_fitness"),
                 F.max("fitness").alias("max_fitness")))


# ------------------------------------------------------------ similarity

def gene_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of every ordered pair within a generation, self pairs
    included (n*n rows per group, which is the result asked for).
    """
    base = individuals(spark, data_dir).withColumnRenamed("individual_id", "id")
    return (pairs_within(base, GROUP, columns=["id", "bits"])
            .select(*GROUP, "id_a", "id_b", jaccard(F.col("bits_a"), F.col("bits_b")).alias("jaccard")))


def gene_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gene patterns (``bits``) of each group and how many individuals carry them."""
    return (individuals(spark, data_dir).groupBy(*GROUP, "bits")
            .agg(F.count(F.lit(1)).alias("copies")))


def close_patterns(patterns: DataFrame, min_score: float) -> DataFrame:
    """Pairs of different patterns of a group with Jaccard >= ``min_score``, each once.

    Such patterns differ in at most (1 - ``min_score``) * WIDTH bits.  Patterns are cut
    into one more piece than that, so one piece at least is equal, and an equi-join on
    group and piece meets every pair.  It is kept at its first equal piece only.  Few
    short rows per pattern are shuffled; pairs are formed and dropped within the join.
    """
    if not 0.0 < min_score <= 1.0:
        raise ValueError("min_score must lie in (0, 1]")
    pieces = min(int((1.0 - min_score) * WIDTH + 1e-9) + 1, WIDTH)
    ends = [WIDTH * k // pieces for k in range(pieces + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:])]
    keys = F.array(*[F.struct(F.lit(k).alias("piece"), F.col("bits").bitwiseAND(F.lit(mask)).alias("value"))
                     for k, mask in enumerate(masks)])
    cut = patterns.select(*GROUP, "bits", "copies", F.inline(keys))
    side = lambda name: cut.select(*GROUP, "piece", "value", F.col("bits").alias(f"bits_{name}"),
                                   F.col("copies").alias(f"copies_{name}"))
    differ = F.col("bits_a").bitwiseXOR(F.col("bits_b"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(mask)) == 0, F.lit(k)) for k, mask in enumerate(masks)])
    return (side("a").join(side("b"), [*GROUP, "piece", "value"])
            .where((F.col("bits_a") < F.col("bits_b")) & (F.col("piece") == first))
            .withColumn("jaccard", jaccard(F.col("bits_a"), F.col("bits_b")))
            .where(F.col("jaccard") >= min_score)
            .select(*GROUP, "bits_a", "bits_b", "copies_a", "copies_b", "jaccard"))


def similar_gene_patterns(spark: SparkSession, data_dir: str, min_score: float = 0.8) -> DataFrame:
    """Pairs of different gene patterns of a group with Jaccard >= ``min_score``,
    written as strings of 0 and 1, with the number of individuals of each."""
    text = lambda bits: F.lpad(F.bin(bits), WIDTH, "0")
    return close_patterns(gene_patterns(spark, data_dir), min_score).select(
        *GROUP, text("bits_a").alias("pattern_a"), text("bits_b").alias("pattern_b"),
        F.col("copies_a").alias("count_a"), F.col("copies_b").alias("count_b"), "jaccard")


def similar_gene_pairs(spark: SparkSession, data_dir: str, min_score: float = 0.8) -> DataFrame:
    """Unordered pairs of different individuals of a group with Jaccard >= ``min_score``.

    Similar patterns are found first and then expanded into their individuals.
    The result grows with the square of a pattern's copies;
    ``similar_gene_patterns`` says the same in one row per pair of patterns.
    """
    base = individuals(spark, data_dir).select(*GROUP, "individual_id", "bits")
    patterns = base.groupBy(*GROUP, "bits").agg(F.count(F.lit(1)).alias("copies"))
    same = (patterns.where((F.col("bits") != 0) & (F.col("copies") > 1))
            .select(*GROUP, F.col("bits").alias("bits_a"), F.col("bits").alias("bits_b"),
                    F.lit(1.0).alias("jaccard")))
    pairs = close_patterns(patterns, min_score).select(*GROUP, "bits_a", "bits_b", "jaccard").unionByName(same)
    a = base.select(*GROUP, F.col("bits").alias("bits_a"), F.col("individual_id").alias("x"))
    b = base.select(*GROUP, F.col("bits").alias("bits_b"), F.col("individual_id").alias("y"))
    return (pairs.join(a, [*GROUP, "bits_a"]).join(b, [*GROUP, "bits_b"])
            .where((F.col("bits_a") != F.col("bits_b")) | (F.col("x") < F.col("y")))
            .select(*GROUP, F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"))


def gene_similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: individuals, unordered pairs of different individuals, pairs
    with a defined Jaccard, and mean / min / max Jaccard over those."""
    return similarity_summary(gene_patterns(spark, data_dir))


def similarity_summary(patterns: DataFrame) -> DataFrame:
    """Summary of all pairs of individuals from their patterns and ``copies``.

    Each pair of patterns counts for all pairs of individuals it stands for, so
    the work depends on the number of distinct patterns, at most 2^20 in a
    group, and not on the number of individuals.  The pairs of a large group are
    formed in blocks over many tasks and added up where they arise.
    """
    totals = patterns.groupBy(*GROUP).agg(F.sum("copies").alias("individuals"))
    n, m = F.col("copies_a"), F.col("copies_b")
    weight = F.when(F.col("bits_a") == F.col("bits_b"), F.expr("copies_a * (copies_a - 1) div 2")).otherwise(n * m)
    pairs = (pairs_within(patterns, GROUP, columns=["bits", "copies"])
             .where(F.col("bits_a") <= F.col("bits_b"))
             .select(*GROUP, weight.alias("w"), jaccard(F.col("bits_a"), F.col("bits_b")).alias("j"))
             .where((F.col("w") > 0) & F.col("j").isNotNull()))
    stats = pairs.groupBy(*GROUP).agg(
        F.sum("w").alias("scored_pairs"),
        (F.sum(F.col("w") * F.col("j")) / F.sum("w")).alias("mean_jaccard"),
        F.min("j").alias("min_jaccard"),
        F.max("j").alias("max_jaccard"))
    return totals.join(stats, GROUP, "left").select(
        *GROUP, "individuals", F.expr("individuals * (individuals - 1) div 2").alias("pairs"),
        F.coalesce("scored_pairs", F.lit(0).cast("long")).alias("scored_pairs"),
        "mean_jaccard", "min_jaccard", "max_jaccard")


# ------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the raw tables, reading the
# gene array element by element; tests compare each job with its statement.

_SCORED = """
i AS (SELECT DISTINCT ON (individual_id) individual_id, run_id, gen, slot, genes FROM population
      WHERE genes IS NOT NULL AND len(genes) = 20
        AND len(list_filter(genes, lambda x: x IS NULL OR x NOT IN (0, 1))) = 0),
t AS (SELECT individual_id, run_id, gen, slot, genes,
             CAST(genes[1] * 8 + genes[2] * 4 + genes[3] * 2 + genes[4] AS INTEGER) AS species,
             CAST(genes[4] * 4 + genes[5] * 2 + genes[6] AS INTEGER) AS strength,
             CAST(genes[7] * 4 + genes[8] * 2 + genes[9] AS INTEGER) AS size,
             CAST(genes[10] * 2 + genes[11] AS INTEGER) AS habitat,
             list_sum(genes[12:20]) AS bitsum FROM i),
s AS (SELECT *, CAST(bitsum
        + CASE WHEN strength >= 1 THEN 1 ELSE 0 END
        + CASE WHEN size >= 2 AND habitat = 2 THEN 2 ELSE 0 END
        - CASE WHEN size <= 3 AND habitat = 1 THEN 3 ELSE 0 END
        + CASE WHEN strength > 5 AND habitat = 1 THEN 1 ELSE 0 END
        + CASE WHEN habitat = 0 THEN 1 ELSE 0 END
        + CASE WHEN habitat = 3 AND strength <= 1 THEN 1 ELSE 0 END AS INTEGER) AS fitness FROM t)
"""

POPULATION_SCORES_SQL = f"""
WITH {_SCORED}
SELECT s.individual_id, s.run_id, s.gen, s.slot, s.species, 'Species ' || s.species AS species_name,
       s.strength, s.size, s.habitat, h.habitat AS habitat_name, s.fitness
FROM s LEFT JOIN habitats h ON h.habitat_code = s.habitat
"""

FITTEST_INDIVIDUALS_SQL = f"""
WITH {_SCORED},
r AS (SELECT run_id, gen, CAST(row_number() OVER (PARTITION BY run_id, gen
             ORDER BY fitness DESC, slot ASC, individual_id ASC) AS INTEGER) AS rank,
             individual_id, fitness FROM s)
SELECT * FROM r WHERE rank <= 50
"""

SPECIES_COUNTS_SQL = f"""
WITH {_SCORED}
SELECT run_id, gen, species, 'Species ' || species AS species_name, count(*) AS n
FROM s GROUP BY run_id, gen, species
"""

SPECIES_HISTORY_SQL = f"""
WITH {_SCORED},
g AS (SELECT DISTINCT run_id, gen FROM s),
c AS (SELECT run_id, gen, species, count(*) AS n FROM s GROUP BY ALL),
d AS (SELECT g.run_id, g.gen, CAST(k.range AS INTEGER) AS species, coalesce(c.n, 0) AS n
      FROM g CROSS JOIN range(16) k
      LEFT JOIN c ON c.run_id = g.run_id AND c.gen = g.gen AND c.species = k.range),
y AS (SELECT *, CAST(sum(n) OVER (PARTITION BY run_id, gen ORDER BY species
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS y1 FROM d)
SELECT run_id, gen, species, n, y1 - n AS y0, y1 FROM y
"""

TRAIT_SCATTER_SQL = f"""
WITH {_SCORED}
SELECT run_id, gen, species, strength, size, count(*) AS n FROM s GROUP BY ALL
"""

HABITAT_DENSITY_SQL = f"""
WITH {_SCORED},
g AS (SELECT run_id, gen, count(*) AS total FROM s GROUP BY ALL),
c AS (SELECT run_id, gen, habitat, count(*) AS n FROM s GROUP BY ALL)
SELECT g.run_id, g.gen, h.habitat_code, h.habitat, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / g.total AS density
FROM g CROSS JOIN habitats h
LEFT JOIN c ON c.run_id = g.run_id AND c.gen = g.gen AND c.habitat = h.habitat_code
"""

SPECIES_PRESENCE_CHANGES_SQL = f"""
WITH {_SCORED},
c AS (SELECT run_id, gen, species, count(*) AS n FROM s GROUP BY ALL),
d AS (SELECT r.run_id, CAST(gg.range AS INTEGER) AS gen, CAST(k.range AS INTEGER) AS species,
             coalesce(c.n, 0) AS n
      FROM (SELECT DISTINCT run_id FROM s) r CROSS JOIN range(1, 31) gg CROSS JOIN range(16) k
      LEFT JOIN c ON c.run_id = r.run_id AND c.gen = gg.range AND c.species = k.range),
l AS (SELECT *, lag(n) OVER (PARTITION BY run_id, species ORDER BY gen) AS prev_n FROM d)
SELECT run_id, species, gen, CASE WHEN n = 0 THEN 'vanished' ELSE 'returned' END AS change, prev_n, n
FROM l WHERE gen >= 2 AND (prev_n > 0) <> (n > 0)
"""

SPECIES_SET_OVERLAP_SQL = f"""
WITH {_SCORED},
g AS (SELECT DISTINCT run_id, gen, species FROM s),
r AS (SELECT run_id, max(gen) AS last FROM s GROUP BY run_id),
gg AS (SELECT run_id, CAST(unnest(range(1, last + 1)) AS INTEGER) AS gen FROM r),
pairs AS (SELECT gg.run_id, gg.gen,
                 (SELECT count(*) FROM g WHERE g.run_id = gg.run_id AND g.gen = gg.gen - 1) AS species_before,
                 (SELECT count(*) FROM g WHERE g.run_id = gg.run_id AND g.gen = gg.gen) AS species_now,
                 (SELECT count(*) FROM g a JOIN g b ON a.species = b.species
                   WHERE a.run_id = gg.run_id AND b.run_id = gg.run_id
                     AND a.gen = gg.gen - 1 AND b.gen = gg.gen) AS shared
          FROM gg WHERE gg.gen >= 2)
SELECT run_id, gen, CAST(species_before AS INTEGER) AS species_before,
       CAST(species_now AS INTEGER) AS species_now, CAST(shared AS INTEGER) AS shared,
       CASE WHEN species_before + species_now - shared = 0 THEN NULL
            ELSE shared / (species_before + species_now - shared) END AS jaccard
FROM pairs
"""

SPECIES_TRAIT_SUMMARY_SQL = f"""
WITH {_SCORED}
SELECT run_id, gen, species, count(*) AS n, avg(strength) AS mean_strength, avg(size) AS mean_size,
       avg(fitness) AS mean_fitness, max(fitness) AS max_fitness
FROM s GROUP BY ALL
"""

_PAIRS = f"""
{_SCORED},
p AS (SELECT a.run_id, a.gen, a.individual_id AS id_a, b.individual_id AS id_b,
             list_sum(list_transform(range(1, 21), lambda k: a.genes[k] * b.genes[k])) AS both_set,
             list_sum(list_transform(range(1, 21), lambda k: greatest(a.genes[k], b.genes[k]))) AS either_set
      FROM s a JOIN s b ON a.run_id = b.run_id AND a.gen = b.gen),
j AS (SELECT run_id, gen, id_a, id_b,
             CASE WHEN either_set = 0 THEN NULL ELSE both_set / either_set END AS jaccard FROM p)
"""

GENE_SIMILARITY_SQL = f"""
WITH {_PAIRS}
SELECT run_id, gen, id_a, id_b, jaccard FROM j
"""

SIMILAR_GENE_PAIRS_SQL = f"""
WITH {_PAIRS}
SELECT run_id, gen, id_a, id_b, jaccard FROM j WHERE id_a < id_b AND jaccard >= 0.8
"""

SIMILAR_GENE_PATTERNS_SQL = f"""
WITH {_SCORED},
c AS (SELECT run_id, gen, array_to_string(genes, '') AS pattern, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT a.run_id, a.gen, a.pattern AS pattern_a, b.pattern AS pattern_b, a.n AS count_a, b.n AS count_b,
             len(list_filter(range(1, 21), lambda k: a.pattern[k] = '1' AND b.pattern[k] = '1')) AS both_set,
             len(list_filter(range(1, 21), lambda k: a.pattern[k] = '1' OR b.pattern[k] = '1')) AS either_set
      FROM c a JOIN c b ON a.run_id = b.run_id AND a.gen = b.gen AND a.pattern < b.pattern)
SELECT run_id, gen, pattern_a, pattern_b, count_a, count_b, both_set / either_set AS jaccard
FROM p WHERE both_set / either_set >= 0.8
"""

GENE_SIMILARITY_SUMMARY_SQL = f"""
WITH {_PAIRS},
n AS (SELECT run_id, gen, count(*) AS individuals FROM s GROUP BY ALL),
u AS (SELECT run_id, gen, count(jaccard) AS scored_pairs, avg(jaccard) AS mean_jaccard,
             min(jaccard) AS min_jaccard, max(jaccard) AS max_jaccard
      FROM j WHERE id_a < id_b GROUP BY ALL)
SELECT n.run_id, n.gen, n.individuals, CAST(n.individuals * (n.individuals - 1) / 2 AS BIGINT) AS pairs,
       coalesce(u.scored_pairs, 0) AS scored_pairs, u.mean_jaccard, u.min_jaccard, u.max_jaccard
FROM n LEFT JOIN u ON n.run_id = u.run_id AND n.gen = u.gen
"""
