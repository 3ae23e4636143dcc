"""Domain jobs.  Each public job takes ``(spark, data_dir, ...)`` and returns a
DataFrame; the caller decides when to run it."""
