"""Product catalogue and review analytics.

Products are the distinct ``asin`` rows of the catalogue (repeated rows are
copies); reviews are the distinct ``review_id`` rows.  Each per-product
feature is computed once as a keyed table, and the reports are single
aggregations over those tables.

Scale notes: the catalogue is deduplicated by a hash shuffle on ``asin``;
every per-product table stays partitioned on ``asin`` so later joins on it
need no further exchange.  Reviews are reduced to one row per product
(partial aggregation before the shuffle) before they meet the catalogue, so
popular products do not skew the join.  Related-item lists are exploded
into edges; hot related ids are left to adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions.nested import (
    first_entry_key, first_entry_value, first_nested, map_list,
)
from quarry.functions.text import fill_text, is_missing, tokenize
from quarry.operators.relational import attach_aggregate, flag_membership, lookup_mean, top_k, two_hop
from quarry.operators.stats import (
    approx_quantile, categorical_profile_exprs, numeric_profile_exprs,
)
from quarry.session import ensure_checkpoint_dir, input_tag
from quarry.sources.sinks import merge_by_key, results_root, save_result
from quarry.sources.tables import read_table

MEDIAN_REL_ERR = 0.001


# ---------------------------------------------------------------- inputs

def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products: one row per ``asin`` (repeated rows are copies)."""
    return read_table(spark, data_dir, "products").dropDuplicates(["asin"])


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews: one row per ``review_id`` (redelivered copies dropped)."""
    return read_table(spark, data_dir, "reviews").dropDuplicates(["review_id"])


def _asins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").select("asin").distinct()


# ---------------------------------------------------- per-product features

def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean and count of its non-NULL review ratings.

    Products without ratings keep NULL in both columns (never a count of 0);
    reviews of unknown products are ignored.
    """
    rated = distinct_reviews(spark, data_dir).where(F.col("overall").isNotNull())
    return attach_aggregate(_asins(spark, data_dir), rated, "asin", [
        F.avg("overall").alias("meanRating"), F.count("overall").alias("countRating")])


def sales_category_of(products: DataFrame) -> DataFrame:
    """First flattened category and first sales-rank entry of distinct products."""
    return products.select(
        "asin",
        first_nested(F.col("categories")).alias("category"),
        first_entry_key(F.col("salesRank")).alias("bestSalesCategory"),
        first_entry_value(F.col("salesRank")).alias("bestSalesRank"),
    )


def product_sales_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: first flattened category and first sales-rank entry."""
    return sales_category_of(catalogue(spark, data_dir))


def related_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean price over its also-viewed list and the list length.

    Each list occurrence counts (repeats weigh twice); ids that match no
    product and products without a price are skipped by the mean, while the
    length counts every entry.
    """
    return related_price_of(catalogue(spark, data_dir))


def related_price_of(products: DataFrame) -> DataFrame:
    """Also-viewed mean price and list length of distinct products."""
    viewed = products.select(
        "asin", "price", map_list(F.col("related"), "also_viewed").alias("viewed"))
    return lookup_mean(viewed, "asin", "viewed", "price", "meanPriceAlsoViewed").select(
        "asin", "meanPriceAlsoViewed", F.array_size("viewed").alias("countAlsoViewed"))


def price_fill_values(products: DataFrame) -> DataFrame:
    """One row: mean price and approximate median price (an observed value)."""
    return products.agg(
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        approx_quantile(F.col("price"), 0.5, MEDIAN_REL_ERR).cast("double").alias("median_price"))


def imputed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: price filled by the mean and by the approximate median,
    and the title filled with ``unknown``.

    The two fill values come from one scalar subquery over the catalogue, so
    every row shares the same mean and median.  Only NULL prices are filled.
    """
    return imputed_prices_of(catalogue(spark, data_dir))


def imputed_prices_of(products: DataFrame) -> DataFrame:
    """Mean- and median-filled prices and filled titles of distinct products."""
    products = products.select("asin", "price", "title")
    fills = price_fill_values(products).select(
        F.struct("mean_price", "median_price")).scalar()
    price = F.col("price").cast("double")
    return products.select(
        "asin",
        F.coalesce(price, fills["mean_price"]).alias("meanImputedPrice"),
        F.coalesce(price, fills["median_price"]).alias("medianImputedPrice"),
        fill_text(F.col("title")).alias("title_filled"),
        is_missing(F.col("title")).alias("was_imputed_title"),
    )


# --------------------------------------------------------------- reports

def rating_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One-row profile of per-product mean rating and rating count; saved
    as ``rating_report``."""
    report = product_ratings(spark, data_dir).agg(
        F.count(F.lit(1)).alias("count_total"),
        *numeric_profile_exprs(["meanRating", "countRating"]))
    return save_result(report, "rating_report", out_root)


def category_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One-row profile of first category and first sales-rank entry; saved
    as ``category_report``.

    For ``category`` both NULL and ``''`` are missing; for the sales
    category only NULL is, and ``''`` is a distinct value.
    """
    rank = F.col("bestSalesRank").cast("double")
    report = product_sales_category(spark, data_dir).agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg(rank).alias("mean_bestSalesRank"),
        F.var_samp(rank).alias("variance_bestSalesRank"),
        *categorical_profile_exprs("category", blank=True),
        *categorical_profile_exprs("bestSalesCategory", blank=False),
    )
    return save_result(report, "category_report", out_root)


def related_price_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One-row profile of also-viewed mean price and list length; saved as
    ``related_price_report``."""
    report = related_price_features(spark, data_dir).agg(
        F.count(F.lit(1)).alias("count_total"),
        *numeric_profile_exprs(["meanPriceAlsoViewed", "countAlsoViewed"]))
    return save_result(report, "related_price_report", out_root)


def imputation_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One-row profile of the imputed prices and the number of filled titles;
    saved as ``imputation_report``."""
    report = imputed_prices(spark, data_dir).agg(
        F.count(F.lit(1)).alias("count_total"),
        *numeric_profile_exprs(["meanImputedPrice", "medianImputedPrice"]),
        F.count_if("was_imputed_title").alias("numUnknowns_unknownImputedTitle"))
    return save_result(report, "imputation_report", out_root)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-product feature table behind the four product reports.

    The catalogue is de-duplicated once and checkpointed to the shared
    folder; every feature is derived from that copy, so the de-duplicating
    shuffle runs once instead of once per feature.  Ratings arrive already
    reduced to one row per product.
    """
    ensure_checkpoint_dir(spark)
    products = catalogue(spark, data_dir).select(
        "asin", "title", "price", "categories", "salesRank", "related").checkpoint()
    rated = distinct_reviews(spark, data_dir).where(F.col("overall").isNotNull())
    ratings = attach_aggregate(products.select("asin"), rated, "asin", [
        F.avg("overall").alias("meanRating"), F.count("overall").alias("countRating")])
    return (ratings
            .join(sales_category_of(products), "asin")
            .join(related_price_of(products), "asin")
            .join(imputed_prices_of(products).drop("was_imputed_title"), "asin")
            .select("asin", "meanRating", "countRating", "category",
                    "bestSalesCategory", "bestSalesRank", "meanPriceAlsoViewed",
                    "countAlsoViewed", "meanImputedPrice", "medianImputedPrice",
                    "title_filled"))


def product_feature_table(spark: SparkSession, data_dir: str,
                          table_path: str | None = None) -> DataFrame:
    """Build the feature table and upsert it by ``asin`` into a stored table.

    Rows with an ``asin`` already stored are replaced and new ones inserted,
    so re-running never duplicates a product.  Returns the stored table.
    Without ``table_path`` the table lives in the shared folder under a tag
    of the input folder, so catalogues from different inputs never mix.
    """
    path = table_path or f"{results_root(spark)}/product_feature_table/{input_tag(data_dir)}"
    return merge_by_key(product_features(spark, data_dir), path, "asin")


# ------------------------------------------------------ related-item graph

def related_item_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per element of every related list, with relation and position."""
    edges = (catalogue(spark, data_dir)
             .select("asin", F.explode("related").alias("relation", "items"))
             .select("asin", "relation",
                     F.posexplode("items").alias("position", "related_asin")))
    return flag_membership(edges, "related_asin", _asins(spark, data_dir), "asin").select(
        "asin", "relation", "position", "related_asin", "exists")


def _also_viewed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir).select(
        "asin", F.explode(map_list(F.col("related"), "also_viewed")).alias("related_asin"))


def related_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed id: also-viewed mentions, listing products and existence."""
    popularity = (_also_viewed_edges(spark, data_dir)
                  .groupBy("related_asin")
                  .agg(F.count(F.lit(1)).alias("mentions"),
                       F.count_distinct("asin").alias("listing_products")))
    return flag_membership(popularity, "related_asin", _asins(spark, data_dir), "asin").select(
        "related_asin", "mentions", "listing_products", "exists")


def related_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products reachable through two also-viewed links but not listed directly."""
    edges = _also_viewed_edges(spark, data_dir).where(
        F.col("related_asin").isNotNull()).distinct()
    return two_hop(edges, "asin", "related_asin").select(
        F.col("start").alias("asin"), F.col("end").alias("other"), "via_count")


def related_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with also-viewed links: distinct linked products, how many
    of them link back, and that share.

    Links are distinct (product, listed id) pairs; a link is reciprocated when
    the listed product's own list names the product.  Expressed as one
    equi-join of the links with their reversal.
    """
    links = _also_viewed_edges(spark, data_dir).where(
        F.col("related_asin").isNotNull()).distinct()
    back = links.select(F.col("related_asin").alias("asin"), F.col("asin").alias("related_asin"),
                        F.lit(True).alias("links_back"))
    marked = links.join(back, ["asin", "related_asin"], "left")
    return marked.groupBy("asin").agg(
        F.count(F.lit(1)).alias("links"),
        F.count("links_back").alias("reciprocated"),
        (F.count("links_back") / F.count(F.lit(1))).alias("reciprocal_share"))


def dangling_related_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in any related list that name no product, with where they occur."""
    edges = catalogue(spark, data_dir).select(
        "asin", F.explode("related").alias("relation", "items")).select(
        "asin", "relation", F.explode("items").alias("missing_asin"))
    missing = edges.join(_asins(spark, data_dir).withColumnRenamed("asin", "missing_asin"),
                         "missing_asin", "left_anti")
    return missing.groupBy("missing_asin").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("asin").alias("listing_products"),
        F.sort_array(F.collect_set("relation")).alias("relations"))


# ------------------------------------------------------------ review data

def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review asin missing from the catalogue: review counts and time span.

    Copies of a review share its asin, so the anti-join runs on the raw rows
    and only the few orphan rows are de-duplicated.
    """
    orphans = (read_table(spark, data_dir, "reviews")
               .join(_asins(spark, data_dir), "asin", "left_anti")
               .dropDuplicates(["review_id"]))
    return orphans.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.min("review_time").alias("first_review"),
        F.max("review_time").alias("last_review"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, rated reviews, mean rating, products reviewed and
    active span.

    A few reviewers write many reviews; the aggregation combines them per
    task before the shuffle, so a heavy reviewer costs one row per task.
    """
    return distinct_reviews(spark, data_dir).groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.avg("overall").alias("mean_rating"),
        F.count_distinct("asin").alias("products"),
        F.min("review_time").alias("first_review"),
        F.max("review_time").alias("last_review"))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of star ratings (NULL as its own row) with shares."""
    counts = distinct_reviews(spark, data_dir).groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"))
    total = counts.select(F.sum("reviews")).scalar()
    return counts.select("overall", "reviews",
                         (F.col("reviews") / total).alias("share"))


def _category_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(spark, data_dir).select(
        "asin", "price",
        F.nullif(first_nested(F.col("categories")), F.lit("")).alias("category"))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first category: products, rated products, reviews and mean rating.

    Reviews are summed per product first, so the join meets one row per
    product and the mean weighs each review once.
    """
    per_product = (distinct_reviews(spark, data_dir)
                   .where(F.col("overall").isNotNull())
                   .groupBy("asin")
                   .agg(F.sum("overall").alias("rating_sum"),
                        F.count("overall").alias("rating_n")))
    joined = _category_key(spark, data_dir).join(per_product, "asin", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("rating_n").alias("rated_products"),
        F.coalesce(F.sum("rating_n"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("rating_sum") / F.sum("rating_n")).alias("mean_rating"))


def median_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per first category (an observed price)."""
    return _category_key(spark, data_dir).groupBy("category").agg(
        F.count("price").alias("priced"),
        approx_quantile(F.col("price"), 0.5, MEDIAN_REL_ERR).cast("double").alias("median_price"))


# ---------------------------------------------------------------- titles

def complaint_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per category, the ``k`` words that set bad reviews (1 or 2 stars) apart from good ones.

    The score is the log odds ratio of a bad review with and without the word, in standard
    errors, so rare words don't lead by chance; only scores above 0 are listed, ties by word.
    A word counts once per review.  Counts per category and word are combined map-side.
    """
    bad = F.col("overall") <= 2
    reviews = (distinct_reviews(spark, data_dir).where(F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0))
               .join(_category_key(spark, data_dir).select("asin", "category"), "asin"))
    words = F.array_remove(F.array_distinct(tokenize(F.col("review_text"))), "")
    counts = reviews.select("category", bad.alias("bad"), F.explode(words).alias("word")).groupBy("category", "word").agg(
        F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
    totals = reviews.groupBy(F.col("category").alias("__category")).agg(
        F.count_if(bad).alias("all_bad"), F.count_if(~bad).alias("all_good"))
    a, c = F.col("bad_reviews") + 0.5, F.col("good_reviews") + 0.5
    b, d = F.col("all_bad") - F.col("bad_reviews") + 0.5, F.col("all_good") - F.col("good_reviews") + 0.5
    score = F.round(F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d), 6)
    scored = counts.join(totals, F.col("category").eqNullSafe(F.col("__category"))).withColumn("score", score)
    return top_k(scored.where("score > 0"), ["category"], [F.desc("score"), F.asc("word")], k).select(
        "category", "rank", "word", "bad_reviews", "good_reviews", "score")


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the filled title split into lower-case tokens."""
    return catalogue(spark, data_dir).select(
        "asin", tokenize(fill_text(F.col("title"))).alias("tokens"))


def title_vocabulary(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Title tokens occurring at least ``min_count`` times, with counts."""
    return (title_tokens(spark, data_dir)
            .select(F.explode("tokens").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= min_count))


# ------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the raw tables; tests compare
# each job with its statement.

_DISTINCT_PRODUCTS = "p AS (SELECT DISTINCT ON (asin) * FROM products)"
_DISTINCT_REVIEWS = "r AS (SELECT DISTINCT ON (review_id) * FROM reviews)"
_FIRST_CATEGORY = ("CASE WHEN len(list_filter(categories, lambda x: x IS NULL)) > 0 THEN NULL "
                   "ELSE flatten(categories)[1] END")

PRODUCT_RATINGS_SQL = f"""
WITH {_DISTINCT_PRODUCTS}, {_DISTINCT_REVIEWS}
SELECT p.asin, avg(r.overall) AS meanRating,
       CAST(nullif(count(r.overall), 0) AS BIGINT) AS countRating
FROM p LEFT JOIN r ON p.asin = r.asin GROUP BY p.asin
"""

RATING_REPORT_SQL = f"""
WITH pr AS ({PRODUCT_RATINGS_SQL})
SELECT count(*) AS count_total,
       avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
       CAST(count_if(meanRating IS NULL) AS BIGINT) AS numNulls_meanRating,
       avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
       CAST(count_if(countRating IS NULL) AS BIGINT) AS numNulls_countRating
FROM pr
"""

PRODUCT_SALES_CATEGORY_SQL = f"""
WITH {_DISTINCT_PRODUCTS}
SELECT asin, {_FIRST_CATEGORY} AS category,
       map_keys(salesRank)[1] AS bestSalesCategory,
       map_values(salesRank)[1] AS bestSalesRank
FROM p
"""

CATEGORY_REPORT_SQL = f"""
WITH c AS ({PRODUCT_SALES_CATEGORY_SQL})
SELECT count(*) AS count_total,
       avg(bestSalesRank) AS mean_bestSalesRank, var_samp(bestSalesRank) AS variance_bestSalesRank,
       CAST(count_if(category IS NULL OR category = '') AS BIGINT) AS numNulls_category,
       count(DISTINCT nullif(category, '')) AS countDistinct_category,
       CAST(count_if(bestSalesCategory IS NULL) AS BIGINT) AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM c
"""

RELATED_PRICE_FEATURES_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
v AS (SELECT asin, price, related['also_viewed'] AS viewed FROM p),
e AS (SELECT asin, unnest(viewed) AS rid FROM v),
m AS (SELECT e.asin, avg(CAST(q.price AS DOUBLE)) AS meanPriceAlsoViewed
      FROM e JOIN v q ON q.asin = e.rid GROUP BY e.asin)
SELECT v.asin, m.meanPriceAlsoViewed, CAST(len(v.viewed) AS INTEGER) AS countAlsoViewed
FROM v LEFT JOIN m ON v.asin = m.asin
"""

RELATED_PRICE_REPORT_SQL = f"""
WITH f AS ({RELATED_PRICE_FEATURES_SQL})
SELECT count(*) AS count_total,
       avg(meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed,
       var_samp(meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
       CAST(count_if(meanPriceAlsoViewed IS NULL) AS BIGINT) AS numNulls_meanPriceAlsoViewed,
       avg(countAlsoViewed) AS mean_countAlsoViewed,
       var_samp(countAlsoViewed) AS variance_countAlsoViewed,
       CAST(count_if(countAlsoViewed IS NULL) AS BIGINT) AS numNulls_countAlsoViewed
FROM f
"""

# The approximate median is stated as the exact lower median, which the
# approximate one equals when the rank error is below one position.
IMPUTED_PRICES_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
s AS (SELECT avg(CAST(price AS DOUBLE)) AS m, CAST(quantile_disc(price, 0.5) AS DOUBLE) AS d FROM p)
SELECT asin, coalesce(CAST(price AS DOUBLE), s.m) AS meanImputedPrice,
       coalesce(CAST(price AS DOUBLE), s.d) AS medianImputedPrice,
       CASE WHEN title IS NULL OR title = '' THEN 'unknown' ELSE title END AS title_filled,
       (title IS NULL OR title = '') AS was_imputed_title
FROM p, s
"""

IMPUTATION_REPORT_SQL = f"""
WITH f AS ({IMPUTED_PRICES_SQL})
SELECT count(*) AS count_total,
       avg(meanImputedPrice) AS mean_meanImputedPrice,
       var_samp(meanImputedPrice) AS variance_meanImputedPrice,
       CAST(count_if(meanImputedPrice IS NULL) AS BIGINT) AS numNulls_meanImputedPrice,
       avg(medianImputedPrice) AS mean_medianImputedPrice,
       var_samp(medianImputedPrice) AS variance_medianImputedPrice,
       CAST(count_if(medianImputedPrice IS NULL) AS BIGINT) AS numNulls_medianImputedPrice,
       CAST(count_if(was_imputed_title) AS BIGINT) AS numUnknowns_unknownImputedTitle
FROM f
"""

PRODUCT_FEATURE_TABLE_SQL = f"""
WITH a AS ({PRODUCT_RATINGS_SQL}), b AS ({PRODUCT_SALES_CATEGORY_SQL}),
c AS ({RELATED_PRICE_FEATURES_SQL}), d AS ({IMPUTED_PRICES_SQL})
SELECT a.asin, a.meanRating, a.countRating, b.category, b.bestSalesCategory, b.bestSalesRank,
       c.meanPriceAlsoViewed, c.countAlsoViewed, d.meanImputedPrice, d.medianImputedPrice,
       d.title_filled
FROM a JOIN b ON a.asin = b.asin JOIN c ON a.asin = c.asin JOIN d ON a.asin = d.asin
"""

_RELATED_EDGES = f"""
{_DISTINCT_PRODUCTS},
a AS (SELECT DISTINCT asin FROM products),
m AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS items FROM p),
e AS (SELECT asin, relation, unnest(generate_series(0, len(items) - 1)) AS position,
             unnest(items) AS related_asin FROM m)
"""

RELATED_ITEM_EDGES_SQL = f"""
WITH {_RELATED_EDGES}
SELECT e.asin, e.relation, CAST(e.position AS INTEGER) AS position, e.related_asin,
       a.asin IS NOT NULL AS "exists"
FROM e LEFT JOIN a ON a.asin = e.related_asin
"""

RELATED_ITEM_POPULARITY_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
a AS (SELECT DISTINCT asin FROM products),
e AS (SELECT asin, unnest(related['also_viewed']) AS related_asin FROM p)
SELECT e.related_asin, count(*) AS mentions, count(DISTINCT e.asin) AS listing_products,
       bool_or(a.asin IS NOT NULL) AS "exists"
FROM e LEFT JOIN a ON a.asin = e.related_asin GROUP BY e.related_asin
"""

RELATED_TWO_HOP_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
e AS (SELECT DISTINCT asin, q FROM (SELECT asin, unnest(related['also_viewed']) AS q FROM p)
      WHERE q IS NOT NULL)
SELECT x.asin, y.q AS other, count(*) AS via_count
FROM e x JOIN e y ON x.q = y.asin
WHERE y.q <> x.asin
  AND NOT EXISTS (SELECT 1 FROM e d WHERE d.asin = x.asin AND d.q = y.q)
GROUP BY x.asin, y.q
"""

RELATED_RECIPROCITY_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
e AS (SELECT DISTINCT asin, q FROM (SELECT asin, unnest(related['also_viewed']) AS q FROM p)
      WHERE q IS NOT NULL)
SELECT x.asin, count(*) AS links,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e y WHERE y.asin = x.q AND y.q = x.asin))
         AS reciprocated,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e y WHERE y.asin = x.q AND y.q = x.asin))
         / count(*) AS reciprocal_share
FROM e x GROUP BY x.asin
"""

DANGLING_RELATED_IDS_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
a AS (SELECT DISTINCT asin FROM products),
m AS (SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS items FROM p),
e AS (SELECT asin, relation, unnest(items) AS missing_asin FROM m)
SELECT missing_asin, count(*) AS mentions, count(DISTINCT asin) AS listing_products,
       list_sort(list_distinct(list(relation))) AS relations
FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.asin = e.missing_asin)
GROUP BY missing_asin
"""

ORPHAN_REVIEWS_SQL = f"""
WITH {_DISTINCT_REVIEWS}
SELECT asin, count(*) AS reviews, count(overall) AS rated,
       min(review_time) AS first_review, max(review_time) AS last_review
FROM r WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
GROUP BY asin
"""

RATING_COUNTS_SQL = f"""
WITH {_DISTINCT_REVIEWS}
SELECT overall, count(*) AS reviews, count(*) / (SELECT count(*) FROM r) AS share
FROM r GROUP BY overall
"""

REVIEWER_ACTIVITY_SQL = f"""
WITH {_DISTINCT_REVIEWS}
SELECT reviewer_id, count(*) AS reviews, count(overall) AS rated, avg(overall) AS mean_rating,
       count(DISTINCT asin) AS products, min(review_time) AS first_review,
       max(review_time) AS last_review
FROM r GROUP BY reviewer_id
"""

_PRODUCT_CATEGORY = f"""
{_DISTINCT_PRODUCTS},
pc AS (SELECT asin, price, nullif({_FIRST_CATEGORY}, '') AS category FROM p)
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
WITH {_PRODUCT_CATEGORY}, {_DISTINCT_REVIEWS},
pr AS (SELECT asin, sum(overall) AS s, count(overall) AS n FROM r WHERE overall IS NOT NULL GROUP BY asin)
SELECT pc.category, count(*) AS products, count(pr.n) AS rated_products,
       CAST(coalesce(sum(pr.n), 0) AS BIGINT) AS reviews, sum(pr.s) / sum(pr.n) AS mean_rating
FROM pc LEFT JOIN pr ON pc.asin = pr.asin GROUP BY pc.category
"""

MEDIAN_PRICE_BY_CATEGORY_SQL = f"""
WITH {_PRODUCT_CATEGORY}
SELECT category, count(price) AS priced, CAST(quantile_disc(price, 0.5) AS DOUBLE) AS median_price
FROM pc GROUP BY category
"""

TITLE_VOCABULARY_SQL = f"""
WITH {_DISTINCT_PRODUCTS},
t AS (SELECT unnest(string_split(lower(CASE WHEN title IS NULL OR title = '' THEN 'unknown'
                                         ELSE title END), ' ')) AS word FROM p)
SELECT word, count(*) AS occurrences FROM t GROUP BY word HAVING count(*) >= 100
"""

COMPLAINT_WORDS_SQL = f"""
WITH {_DISTINCT_PRODUCTS}, {_DISTINCT_REVIEWS},
v AS (SELECT r.review_id, r.overall <= 2 AS bad, nullif({_FIRST_CATEGORY}, '') AS category, r.review_text
      FROM r JOIN p ON r.asin = p.asin WHERE r.overall IN (1, 2, 3, 4, 5)),
t AS (SELECT category, count_if(bad) AS all_bad, count_if(NOT bad) AS all_good FROM v GROUP BY category),
w AS (SELECT category, bad, unnest(list_distinct(string_split(lower(review_text), ' '))) AS word FROM v),
n AS (SELECT category, word, count_if(bad) AS a, count_if(NOT bad) AS c FROM w WHERE word <> '' GROUP BY category, word),
s AS (SELECT n.*, round(ln((a + 0.5) * (all_good - c + 0.5) / ((all_bad - a + 0.5) * (c + 0.5)))
             / sqrt(1 / (a + 0.5) + 1 / (all_bad - a + 0.5) + 1 / (c + 0.5) + 1 / (all_good - c + 0.5)), 6) AS score
      FROM n JOIN t ON n.category IS NOT DISTINCT FROM t.category)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, CAST(a AS BIGINT) AS bad_reviews, CAST(c AS BIGINT) AS good_reviews, score
FROM s WHERE score > 0 QUALIFY rank <= 20
"""
