"""quarry: Spark-native analytics jobs for four data domains.

* product catalogue and reviews: profiling reports, nested-field extraction,
  imputation, related-item graphs, word vectors, category encoding and
  regression trees (``quarry.plans.products``, ``quarry.plans.product_ml``);
* flight routes: group maxima, ties, short-haul shares and reachability
  (``quarry.plans.routes``);
* chat moderation on tables and streams (``quarry.plans.moderation``,
  ``quarry.streaming.chat``);
* population analytics over 20-bit gene arrays (``quarry.plans.population``).

Every job is a function ``job(spark, data_dir, ...) -> DataFrame`` built from
the column functions in ``quarry.functions`` and the DataFrame operators in
``quarry.operators``.  All work runs inside Spark: DataFrame expressions,
joins, aggregations, windows, MLlib estimators and Structured Streaming.
"""

__version__ = "0.1.0"
