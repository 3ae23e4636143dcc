"""Writing results: named reports and keyed merges."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import ensure_checkpoint_dir, path_exists, work_path


def results_root(spark: SparkSession, out_root: str | None = None) -> str:
    """Where named results go: ``out_root`` or the shared work folder."""
    return out_root.rstrip("/") if out_root else work_path(spark, "results")


def save_result(df: DataFrame, name: str, out_root: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Store ``df`` under ``<root>/<name>``, replacing an earlier run.

    Returns the stored table, so callers continue from the written files
    instead of recomputing the plan that produced them.
    """
    spark = df.sparkSession
    path = posixpath.join(results_root(spark, out_root), name)
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def report_dict(df: DataFrame) -> dict:
    """A one-row report as a plain dict (for callers that want scalars)."""
    row = df.first()
    return {} if row is None else row.asDict(recursive=True)


def merge_by_key(df: DataFrame, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Upsert ``df`` into the Parquet table at ``path`` by ``key``.

    The table is partitioned by a hash bucket of the key.  Only buckets that
    receive new rows are rewritten (dynamic partition overwrite): inside each
    such bucket the stored rows whose key is not in ``df`` are kept and the
    rows of ``df`` are added, so a key never appears twice.  The merged
    buckets are checkpointed before the overwrite, which cuts their lineage
    from the files being replaced.
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    incoming = df.withColumn("key_bucket", bucket)
    ensure_checkpoint_dir(spark)
    incoming = incoming.checkpoint(eager=True)  # used several times below
    if not path_exists(spark, path):
        merged = incoming
    else:
        stored = spark.read.parquet(path)
        touched = incoming.select("key_bucket").distinct()
        kept = (stored.join(touched, "key_bucket", "left_semi")
                .join(incoming.select(key), key, "left_anti"))
        merged = kept.unionByName(incoming.select(*kept.columns))
        merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("key_bucket").parquet(path))
    return spark.read.parquet(path).drop("key_bucket")


class Steps:
    """Tables between the rounds of an iterative job, in a shared folder of their own.

    A table read back has its true size.  A checkpoint keeps the estimate of the plan
    behind it, and joins multiply estimates, so these explode after a few rounds.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.count = spark, work_path(spark, "steps", job, uuid.uuid4().hex), 0

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = posixpath.join(self.folder, str(self.count))
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete all tables stored here; nothing may read them any more."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
