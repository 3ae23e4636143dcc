"""Cleaning loaders: clean output equals its SQL; clean plus quarantine covers every key."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import loaders as L
from quarry.sources.tables import read_table
from tests.helpers import assert_same

CASES = [
    ("load_products", "products", "asin", L.LOAD_PRODUCTS_SQL),
    ("load_reviews", "reviews", "review_id", L.LOAD_REVIEWS_SQL),
    ("load_flights", "flights", "fid", L.LOAD_FLIGHTS_SQL),
    ("load_population", "population", "individual_id", L.LOAD_POPULATION_SQL),
]


@pytest.mark.parametrize("job,table,key,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loader(spark, data_root, scratch_dir, folder, job, table, key, sql):
    data = os.path.join(data_root, folder)
    clean = getattr(L, job)(spark, data, out_root=scratch_dir)
    if table == "products":
        clean = clean.select("asin", "title", "price", "brand", "categories",
                             F.map_entries("salesRank").alias("salesRank"),
                             F.map_entries("related").alias("related"))
        sql = sql.replace("salesRank, related", "map_entries(salesRank) AS salesRank, "
                                                "map_entries(related) AS related")
    assert_same(clean, data, sql)
    stored = spark.read.parquet(f"{scratch_dir}/tables/{table}")
    keys = read_table(spark, data, table).where(F.col(key).isNotNull()).select(key).distinct().count()
    quarantined = stored.where("status = 'quarantine'").where(F.col(key).isNotNull()).count()
    assert stored.where("status = 'clean'").count() + quarantined == keys


def test_rerun_replaces_stale_quarantine(spark, data_root, scratch_dir):
    """A rerun whose input has no bad rows leaves no quarantine behind."""
    odd = os.path.join(data_root, "odd")
    clean_dir = os.path.join(data_root, "sf0.001")
    L.load_reviews(spark, odd, out_root=scratch_dir)
    L.load_reviews(spark, clean_dir, out_root=scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/tables/reviews")
    expected = read_table(spark, clean_dir, "reviews").select("review_id").distinct().count()
    assert stored.count() == expected
