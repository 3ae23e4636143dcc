"""Session helpers and the shared work folder.

Jobs that write tables (reports, streaming sinks, checkpoints) need a folder
that every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; jobs read it from the session and never invent a
machine-local folder.  Tests set the setting themselves when it is unset.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession

# Settings every job is written for: adaptive execution re-plans joins and
# shuffles at runtime (coalescing small partitions, splitting skewed ones and
# switching to broadcast joins only when runtime sizes prove a side small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (lifetime counts, de-duplication ids) lives in RocksDB
    # off the JVM heap, with incremental checkpoints to the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Spark registers that folder with the context at start-up (adding a
    per-application sub-folder); a folder set later through
    ``SparkContext.setCheckpointDir`` replaces it.  The parent of the
    context's current folder is used, then the setting itself.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    root = posixpath.dirname(sc_dir.rstrip("/")) if sc_dir else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder; a fresh scratch
        # folder serves and is registered so the whole session shares it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        root = posixpath.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all "
            "executors (for example on HDFS or object storage)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if Spark has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            posixpath.join(shared_root(spark), "rdd-checkpoints"))


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths.

    Stream checkpoints and sinks live under ``<job>/<tag>`` so a job rerun on
    the same input resumes, while a run on other input starts clean.
    """
    digest = hashlib.sha1("\0".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; errors of the file system are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, for example a table of several part files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder."""
    return posixpath.join(shared_root(spark), "quarry", *parts)
