"""Cleaning loaders: raw exports in, trusted tables and quarantine out.

Each loader reads a raw table with its declared schema, removes repeated
rows by the table's key, marks every remaining row clean or quarantined with
a reason, and writes both in one pass: the output is partitioned by
``status`` (``clean`` / ``quarantine``), so a single scan and a single
shuffle produce the table and its quarantine.  ``clean_table`` and
``quarantine_table`` read the two parts back.  Re-running replaces the whole
previous output, quarantine included (static partition overwrite).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.functions.bits import valid_bits
from quarry.functions.text import strip_outer
from quarry.sources.schemas import SCHEMAS
from quarry.sources.sinks import results_root
from quarry.sources.tables import read_table


def _load(df: DataFrame, key: str, reason: Column, path: str,
          extra_partitions: tuple[str, ...] = ()) -> None:
    marked = (df.dropDuplicates([key])
              .withColumn("reason", reason)
              .withColumn("status", F.when(F.col("reason").isNull(), F.lit("clean"))
                          .otherwise(F.lit("quarantine"))))
    (marked.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("status", *extra_partitions).parquet(path))


def clean_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The clean part of a loaded table, with its declared columns."""
    columns = [f.name for f in SCHEMAS[name].fields]
    return spark.read.parquet(path).where(F.col("status") == "clean").select(*columns)


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a loaded table, with their reason."""
    return spark.read.parquet(path).where(F.col("status") == "quarantine")


def _path(spark: SparkSession, out_root: str | None, name: str) -> str:
    return posixpath.join(results_root(spark, out_root), "tables", name)


def load_products(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Catalogue: one row per asin, nested values untouched; rows without an
    asin are quarantined."""
    path = _path(spark, out_root, "products")
    raw = read_table(spark, data_dir, "products")
    missing = F.col("asin").isNull() | (F.col("asin") == "")
    # Rows without an asin cannot be keyed; they are quarantined as they are.
    keyed = raw.where(~missing)
    unkeyed = raw.where(missing)
    reason = F.lit(None).cast("string")
    (keyed.dropDuplicates(["asin"])
     .withColumn("reason", reason).withColumn("status", F.lit("clean"))
     .unionByName(unkeyed.withColumn("reason", F.lit("missing asin"))
                  .withColumn("status", F.lit("quarantine")))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("status").parquet(path))
    return clean_table(spark, path, "products")


def load_reviews(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Reviews: one row per review_id; ratings outside 1-5 are quarantined
    (a NULL rating is kept)."""
    path = _path(spark, out_root, "reviews")
    overall = F.col("overall")
    reason = F.when(overall.isNotNull() & ~overall.isin(1.0, 2.0, 3.0, 4.0, 5.0),
                    F.lit("rating outside 1-5"))
    _load(read_table(spark, data_dir, "reviews"), "review_id", reason, path)
    return clean_table(spark, path, "reviews")


def flight_fault() -> Column:
    """Why a flight is quarantined; NULL for clean ones."""
    same_city = strip_outer(F.col("origin_city")) == strip_outer(F.col("dest_city"))
    bad_time = F.col("actual_time").isNotNull() & (F.col("actual_time") <= 0)
    return (F.when(F.coalesce(same_city, F.lit(False)), F.lit("origin equals destination"))
            .when(bad_time, F.lit("non-positive time")))


def load_flights(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Flights: one row per fid; legs returning to their origin or with a
    non-positive time are quarantined (a NULL time is a cancellation)."""
    path = _path(spark, out_root, "flights")
    _load(read_table(spark, data_dir, "flights"), "fid", flight_fault(), path)
    return clean_table(spark, path, "flights")


def load_population(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Individuals: one row per individual_id with a valid 20-bit gene array,
    partitioned by generation; other arrays are quarantined."""
    path = _path(spark, out_root, "population")
    reason = F.when(~valid_bits(F.col("genes"), 20), F.lit("malformed genes"))
    _load(read_table(spark, data_dir, "population"), "individual_id", reason, path,
          extra_partitions=("gen",))
    return clean_table(spark, path, "population")


LOAD_PRODUCTS_SQL = """
SELECT DISTINCT ON (asin) asin, title, price, brand, categories, salesRank, related
FROM products WHERE asin IS NOT NULL AND asin <> ''
"""

LOAD_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) * FROM reviews
WHERE overall IS NULL OR overall IN (1, 2, 3, 4, 5)
"""

LOAD_FLIGHTS_SQL = r"""
SELECT DISTINCT ON (fid) * FROM flights
WHERE coalesce(regexp_replace(origin_city, '^\s+|\s+$', '', 'g')
               <> regexp_replace(dest_city, '^\s+|\s+$', '', 'g'), true)
  AND (actual_time IS NULL OR actual_time > 0)
"""

LOAD_POPULATION_SQL = """
SELECT DISTINCT ON (individual_id) * FROM population
WHERE genes IS NOT NULL AND len(genes) = 20
  AND len(list_filter(genes, lambda x: x IS NULL OR x NOT IN (0, 1))) = 0
"""
