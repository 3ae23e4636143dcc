"""Declared schemas of the input tables.

Reading with an explicit schema keeps jobs independent of schema inference,
fails fast on drift and lets Parquet prune columns the job never names.
"""

from pyspark.sql import types as T

_STR = T.StringType()

PRODUCTS = T.StructType([
    T.StructField("asin", _STR),
    T.StructField("title", _STR),
    T.StructField("price", T.FloatType()),
    T.StructField("brand", _STR),
    T.StructField("categories", T.ArrayType(T.ArrayType(_STR))),
    T.StructField("salesRank", T.MapType(_STR, T.IntegerType())),
    T.StructField("related", T.MapType(_STR, T.ArrayType(_STR))),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("asin", _STR),
    T.StructField("reviewer_id", _STR),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", _STR),
    T.StructField("review_text", _STR),
    T.StructField("review_time", T.TimestampType()),
])

FLIGHTS = T.StructType([
    T.StructField("fid", T.LongType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("carrier_id", _STR),
    T.StructField("origin_city", _STR),
    T.StructField("dest_city", _STR),
    T.StructField("actual_time", T.IntegerType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("username", _STR),
    T.StructField("text", _STR),
    T.StructField("can_delete", T.BooleanType()),
])

WATCH_TERMS = T.StructType([
    T.StructField("term", _STR),
    T.StructField("list", _STR),
])

POPULATION = T.StructType([
    T.StructField("individual_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("gen", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("genes", T.ArrayType(T.IntegerType())),
])

HABITATS = T.StructType([
    T.StructField("habitat_code", T.IntegerType()),
    T.StructField("habitat", _STR),
])

RATING_EXAMPLES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("overall", T.DoubleType()),
    T.StructField("is_test", T.BooleanType()),
])

SCHEMAS = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "flights": FLIGHTS,
    "chat_messages": CHAT_MESSAGES,
    "watch_terms": WATCH_TERMS,
    "population": POPULATION,
    "habitats": HABITATS,
    "rating_examples": RATING_EXAMPLES,
}
