"""Product jobs against their SQL statements at sf0.01."""

import pytest

from quarry.plans import products as P
from tests.helpers import assert_same

CASES = [
    ("rating_report", P.RATING_REPORT_SQL),
    ("category_report", P.CATEGORY_REPORT_SQL),
    ("related_price_report", P.RELATED_PRICE_REPORT_SQL),
    ("imputation_report", P.IMPUTATION_REPORT_SQL),
    ("product_ratings", P.PRODUCT_RATINGS_SQL),
    ("product_sales_category", P.PRODUCT_SALES_CATEGORY_SQL),
    ("related_price_features", P.RELATED_PRICE_FEATURES_SQL),
    ("imputed_prices", P.IMPUTED_PRICES_SQL),
    ("related_item_edges", P.RELATED_ITEM_EDGES_SQL),
    ("related_item_popularity", P.RELATED_ITEM_POPULARITY_SQL),
    ("related_two_hop", P.RELATED_TWO_HOP_SQL),
    ("dangling_related_ids", P.DANGLING_RELATED_IDS_SQL),
    ("orphan_reviews", P.ORPHAN_REVIEWS_SQL),
    ("rating_counts", P.RATING_COUNTS_SQL),
    ("category_rating_summary", P.CATEGORY_RATING_SUMMARY_SQL),
    ("median_price_by_category", P.MEDIAN_PRICE_BY_CATEGORY_SQL),
    ("title_vocabulary", P.TITLE_VOCABULARY_SQL),
    ("reviewer_activity", P.REVIEWER_ACTIVITY_SQL),
    ("related_reciprocity", P.RELATED_RECIPROCITY_SQL),
    ("complaint_words", P.COMPLAINT_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_product_job_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sf001, sql)


def test_feature_table_upsert_matches_sql(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/features"
    P.product_feature_table(spark, sf001, table_path=path)
    stored = P.product_feature_table(spark, sf001, table_path=path)
    assert_same(stored, sf001, P.PRODUCT_FEATURE_TABLE_SQL)


def _products(spark, folder, rows):
    """A product table made up for the test, written where the jobs read it.

    Maps are given as lists of (key, value) entries and built in that order
    (a Python dict would lose its order on the way into Spark).
    """
    from pyspark.sql import functions as F
    raw = spark.createDataFrame(rows, "asin string, title string, price float, brand string, "
                                      "categories array<array<string>>, "
                                      "salesRank array<struct<k:string,v:int>>, "
                                      "related array<struct<k:string,v:array<string>>>")
    def as_map(name):
        return F.when(F.col(name).isNull(), None).otherwise(F.map_from_entries(F.col(name)))

    table = raw.select("asin", "title", "price", "brand", "categories",
                       as_map("salesRank").alias("salesRank"), as_map("related").alias("related"))
    table.write.mode("overwrite").parquet(f"{folder}/products.parquet")
    return folder


def test_products_hand_built(spark, scratch_dir):
    rows = [
        ("a", "pen", None, None, [], [], [("also_viewed", ["b", "b", "c", "missing"])]),
        ("b", "", 10.0, None, [[], ["x", "y"]], [("k1", 3), ("k0", 1)], [("also_viewed", ["c"])]),
        ("c", None, 40.0, None, None, None, [("also_viewed", ["a"]), ("also_bought", ["missing"])]),
        ("c", None, 40.0, None, None, None, [("also_viewed", ["a"]), ("also_bought", ["missing"])]),
        ("d", "unknown", None, None, [[""]], [("", 1)], [("also_viewed", ["missing"])]),
    ]
    folder = _products(spark, scratch_dir, rows)
    price = {r.asin: (r.meanPriceAlsoViewed, r.countAlsoViewed)
             for r in P.related_price_features(spark, folder).collect()}
    assert price == {"a": (20.0, 4), "b": (40.0, 1), "c": (None, 1), "d": (None, 1)}
    cats = {r.asin: (r.category, r.bestSalesCategory, r.bestSalesRank)
            for r in P.product_sales_category(spark, folder).collect()}
    assert cats == {"a": (None, None, None), "b": ("x", "k1", 3), "c": (None, None, None),
                    "d": ("", "", 1)}
    hops = {(r.asin, r.other, r.via_count) for r in P.related_two_hop(spark, folder).collect()}
    # "missing" names no product: it can end a path but never sit in the middle.
    assert hops == {("b", "a", 1), ("c", "b", 1), ("c", "missing", 1)}
    titles = {r.asin: (r.title_filled, r.was_imputed_title) for r in P.imputed_prices(spark, folder).collect()}
    assert titles["b"] == ("unknown", True) and titles["d"] == ("unknown", False)
    dangling = {r.missing_asin: (r.mentions, r.listing_products, r.relations)
                for r in P.dangling_related_ids(spark, folder).collect()}
    assert dangling == {"missing": (3, 3, ["also_bought", "also_viewed"])}
