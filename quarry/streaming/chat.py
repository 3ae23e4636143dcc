"""Chat-log streams: ingestion, alerts and moderation actions.

Each job reads the log, a file or a folder of part files, as a file stream with
a declared schema.  Messages may arrive in any order and any lateness, and
redelivered copies are dropped: alerts and deletions are filtered first and
de-duplicated by ``msg_id`` among the few hits, ingestion compares each batch
with the stored messages of the same arrival day.

Outputs are idempotent under replay:

* append-only tables use the file sink, whose commit log makes every
  micro-batch land exactly once;
* ``foreachBatch`` outputs are written under ``batch_id=<n>`` with dynamic
  partition overwrite, so a replayed micro-batch replaces its own files;
* downstream moderation queries read the actions table through its sink
  log, so they see each committed action exactly once;
* a tick is written whole each time that it changes, and readers take its
  newest version.

``start_*`` functions return the running query (use a processing-time
trigger such as ``"3 seconds"`` in production); ``*_job`` functions process
everything available now, stop, and return the resulting table.  Stream
checkpoints and tables live under the shared folder, keyed by the input so
a rerun on the same input resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import moderation as M
from quarry.operators.relational import rows_at_group_max
from quarry.session import input_tag, is_folder, path_exists, work_path
from quarry.sources.schemas import CHAT_MESSAGES

LOG_TABLE = "chat_messages.parquet"
MESSAGE_COLUMNS = [f.name for f in CHAT_MESSAGES.fields]


def message_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The chat log under ``source_dir`` as a stream (files matching ``pattern``).

    A ``pattern`` that names a folder stands for all part files inside it.
    """
    if "*" not in pattern and is_folder(spark, posixpath.join(source_dir, pattern)):
        source_dir, pattern = posixpath.join(source_dir, pattern), "*.parquet"
    reader = (spark.readStream.schema(CHAT_MESSAGES)
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def once_only(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message (same ``msg_id``), however late.

    The state keeps every id that has passed, so filter the stream first.
    """
    return stream.dropDuplicates(["msg_id"])


def job_root(spark: SparkSession, job: str, source_dir: str, pattern: str,
             root: str | None = None) -> str:
    """Folder holding a job's checkpoints and tables."""
    if root:
        return root.rstrip("/")
    return work_path(spark, "streams", job, input_tag(source_dir, pattern))


def with_trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this micro-batch's partition of the table at ``path``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_days(spark: SparkSession, path: str, column: str, days: set[str], schema: T.StructType) -> DataFrame:
    """The rows of some ``days`` of a table partitioned by ``column`` first; other folders are not even listed."""
    folders = [posixpath.join(path, f"{column}={day}") for day in sorted(days)]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------- ingestion

STORED_SCHEMA = T.StructType([*CHAT_MESSAGES.fields, T.StructField("arrival_day", T.StringType()),
                              T.StructField("batch_id", T.LongType())])


def start_ingest(spark: SparkSession, source_dir: str, root: str, pattern: str = "*.parquet",
                 processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct message once to ``<root>/messages``, partitioned by
    arrival day (UTC) and micro-batch.

    Copies are exact, so they share the arrival day; a batch is compared with
    what other batches stored for its days.  A replay replaces its own files.
    """
    path = posixpath.join(root, "messages")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.dropDuplicates(["msg_id"]).withColumn(
            "arrival_day", F.date_format("arrived_at", "yyyy-MM-dd"))
        days = {row.arrival_day for row in fresh.select("arrival_day").distinct().collect()}
        stored = read_days(session, path, "arrival_day", days, STORED_SCHEMA).where(F.col("batch_id") != batch_id)
        fresh = fresh.join(stored.select("arrival_day", "msg_id"), ["arrival_day", "msg_id"], "left_anti")
        (fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_day", "batch_id").parquet(path))

    writer = (message_stream(spark, source_dir, pattern, max_files_per_trigger).writeStream
              .foreachBatch(write)
              .option("checkpointLocation", posixpath.join(root, "_checkpoints", "ingest")))
    return with_trigger(writer, processing_time).start()


def ingest_chat_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                       pattern: str = LOG_TABLE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the chat log into a durable message table; return that table."""
    base = job_root(spark, "ingest_chat_stream", data_dir, pattern, root)
    run_to_end(start_ingest(spark, data_dir, base, pattern, None, max_files_per_trigger))
    stored = read_or_empty(spark, posixpath.join(base, "messages"), STORED_SCHEMA)
    return stored.select(*MESSAGE_COLUMNS)


# ---------------------------------------------------------------- alerts

ALERT_COLUMNS = ["msg_id", "room_id", "arrived_at", "username", "text"]


def start_alerts(spark: SparkSession, source_dir: str, root: str, terms: list[tuple[str, str]],
                 pattern: str = "*.parquet", processing_time: str | None = None,
                 max_files_per_trigger: int | None = None, moderator: str = M.MODERATOR,
                 live_from: dt.datetime = M.LIVE_FROM) -> StreamingQuery:
    """Append one alert per live, non-moderator message with an alert term."""
    messages = message_stream(spark, source_dir, pattern, max_files_per_trigger)
    alerts = once_only(M.flag_messages(messages, terms, moderator, live_from)
                       .where(F.col("is_alert")).select(*ALERT_COLUMNS))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", posixpath.join(root, "alerts"))
              .option("checkpointLocation", posixpath.join(root, "_checkpoints", "alerts")))
    return with_trigger(writer, processing_time).start()


def alert_job(spark: SparkSession, data_dir: str, root: str | None = None, terms_dir: str | None = None,
              pattern: str = LOG_TABLE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise alerts over the chat log; return the alert table."""
    base = job_root(spark, "alert_job", data_dir, pattern, root)
    terms = M.watch_terms(spark, terms_dir or data_dir)
    run_to_end(start_alerts(spark, data_dir, base, terms, pattern, None, max_files_per_trigger))
    schema = T.StructType([CHAT_MESSAGES[c] for c in ALERT_COLUMNS])
    return read_or_empty(spark, posixpath.join(base, "alerts"), schema).select(*ALERT_COLUMNS)


# ------------------------------------------------------------ moderation
#
# The moderation pipeline reads the chat log once.  One query flags
# and de-duplicates messages and appends the actionable ones (alerts and deletions)
# to an exactly-once file-sink table; per-tick offences, warning lines and
# lifetime counts stream from that small table instead of the whole log.

ACTION_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("room_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("tick_start", T.TimestampType()),
    T.StructField("username", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("is_alert", T.BooleanType()), T.StructField("to_delete", T.BooleanType()),
    T.StructField("tick_day", T.DateType()),
])

OFFENCE_SCHEMA = T.StructType([
    T.StructField("room_id", T.LongType()), T.StructField("tick_start", T.TimestampType()),
    T.StructField("username", T.StringType()), T.StructField("offences", T.LongType()),
    T.StructField("msg_ids", T.ArrayType(T.LongType())), T.StructField("latest_text", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

WARNING_SCHEMA = T.StructType([
    T.StructField("room_id", T.LongType()), T.StructField("tick_start", T.TimestampType()),
    T.StructField("offenders", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

RUNNING_SCHEMA = T.StructType([
    T.StructField("room_id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("offences", T.LongType()), T.StructField("last_arrival", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def _flagged_stream(spark, source_dir, terms, pattern, max_files, moderator, live_from):
    messages = message_stream(spark, source_dir, pattern, max_files)
    return M.flag_messages(messages, terms, moderator, live_from)


def start_actions(spark: SparkSession, source_dir: str, root: str, terms: list[tuple[str, str]],
                  pattern: str = "*.parquet", processing_time: str | None = None,
                  max_files_per_trigger: int | None = None, moderator: str = M.MODERATOR,
                  live_from: dt.datetime = M.LIVE_FROM) -> StreamingQuery:
    """Append every alert and every delete action, once each, to ``<root>/actions``."""
    flagged = _flagged_stream(spark, source_dir, terms, pattern, max_files_per_trigger,
                              moderator, live_from)
    actions = (flagged.where(F.col("is_alert") | F.col("to_delete"))
               .withColumn("tick_start", M.tick_start(F.col("arrived_at")))
               .withColumn("tick_day", F.to_date("tick_start"))
               .select(*[f.name for f in ACTION_SCHEMA.fields]))
    writer = (once_only(actions).writeStream.format("parquet").outputMode("append").partitionBy("tick_day")
              .option("path", posixpath.join(root, "actions"))
              .option("checkpointLocation", posixpath.join(root, "_checkpoints", "actions")))
    return with_trigger(writer, processing_time).start()


def action_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts and deletions read back as a stream from the actions table."""
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(posixpath.join(root, "actions"))


def deletion_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delete actions read back as a stream from the actions table."""
    return action_stream(spark, root, max_files_per_trigger).where(F.col("to_delete"))


def start_alert_table(actions: DataFrame, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Append the alerts among a stream of actions to ``<root>/alerts``."""
    writer = (actions.where(F.col("is_alert")).select(*ALERT_COLUMNS)
              .writeStream.format("parquet").outputMode("append")
              .option("path", posixpath.join(root, "alerts"))
              .option("checkpointLocation", posixpath.join(root, "_checkpoints", "alert-table")))
    return with_trigger(writer, processing_time).start()


def start_offences(deleted: DataFrame, root: str,
                   processing_time: str | None = None) -> StreamingQuery:
    """Offence groups and warning lines of every tick that receives deletions.

    A batch names the (room, tick) pairs that changed; each of them is
    aggregated anew from their days of the actions table under ``root`` and
    written whole, so warnings need not wait for later messages.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = batch.select("room_id", "tick_start").distinct()
        days = [row.tick_day for row in batch.select("tick_day").distinct().collect()]
        actions = read_or_empty(session, posixpath.join(root, "actions"), ACTION_SCHEMA).where(
            F.col("tick_day").isin(days))
        whole = (actions.where(F.col("to_delete")).join(changed, ["room_id", "tick_start"], "left_semi")
                 .groupBy("room_id", "tick_start", "username").agg(*M.offence_aggregates()).persist())
        _write_batch(whole.select("room_id", "tick_start", "username", "offences", "msg_ids",
                                  F.col("newest.text").alias("latest_text")),
                     posixpath.join(root, "offences"), batch_id)
        _write_batch(M.warning_lines(whole), posixpath.join(root, "warnings"), batch_id)
        whole.unpersist()

    writer = (deleted.writeStream.foreachBatch(write)
              .option("checkpointLocation", posixpath.join(root, "_checkpoints", "offences")))
    return with_trigger(writer, processing_time).start()


def newest_ticks(versions: DataFrame) -> DataFrame:
    """Of every room and tick, the rows that were written last."""
    return rows_at_group_max(versions, ["room_id", "tick_start"], "batch_id")


def start_running_offences(deleted: DataFrame, root: str,
                           processing_time: str | None = None) -> StreamingQuery:
    """Lifetime deletions per room and user, kept in checkpointed state.

    Update mode emits the changed counts of each micro-batch; the grouping has
    no event-time key, so counts never expire.
    """
    counts = M.lifetime_offences(deleted)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: _write_batch(
                  batch, posixpath.join(root, "running"), batch_id))
              .option("checkpointLocation", posixpath.join(root, "_checkpoints", "running")))
    return with_trigger(writer, processing_time).start()


def latest_running_offences(spark: SparkSession, root: str) -> DataFrame:
    """Current lifetime counts from the update log (counts only grow)."""
    updates = read_or_empty(spark, posixpath.join(root, "running"), RUNNING_SCHEMA)
    return updates.groupBy("room_id", "username").agg(
        F.max("offences").alias("offences"), F.max("last_arrival").alias("last_arrival"))


def running_offences(spark: SparkSession, data_dir: str, root: str | None = None,
                     terms_dir: str | None = None, pattern: str = LOG_TABLE,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream lifetime offence counts over the log; return the current counts."""
    base = job_root(spark, "running_offences", data_dir, pattern, root)
    terms = M.watch_terms(spark, terms_dir or data_dir)
    deleted = _flagged_stream(spark, data_dir, terms, pattern, max_files_per_trigger,
                              M.MODERATOR, M.LIVE_FROM).where(F.col("to_delete"))
    run_to_end(start_running_offences(once_only(deleted), base))
    return latest_running_offences(spark, base)


def moderation_job(spark: SparkSession, data_dir: str, root: str | None = None,
                   terms_dir: str | None = None, pattern: str = LOG_TABLE,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the whole moderation pipeline over the available log.

    Writes the actions table (alerts and deletions), an alert table, per-tick offences,
    warning lines and lifetime counts under the job folder; returns the
    deletions.  The log is read by the actions query only.
    """
    base = job_root(spark, "moderation_job", data_dir, pattern, root)
    terms = M.watch_terms(spark, terms_dir or data_dir)
    run_to_end(start_actions(spark, data_dir, base, terms, pattern, None, max_files_per_trigger))
    running = [start_alert_table(action_stream(spark, base), base),
               start_offences(deletion_stream(spark, base), base),
               start_running_offences(deletion_stream(spark, base), base)]
    for query in running:
        run_to_end(query)
    return moderation_outputs(spark, base)["deletions"]


def moderation_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables a moderation run wrote under ``root``."""
    actions = read_or_empty(spark, posixpath.join(root, "actions"), ACTION_SCHEMA)
    return {
        "alerts": read_or_empty(spark, posixpath.join(root, "alerts"), T.StructType(
            [CHAT_MESSAGES[c] for c in ALERT_COLUMNS])),
        "deletions": actions.where(F.col("to_delete")).select(
            "msg_id", "room_id", "tick_start", "username", "text"),
        "offences": newest_ticks(read_or_empty(spark, posixpath.join(root, "offences"), OFFENCE_SCHEMA)),
        "warnings": newest_ticks(read_or_empty(spark, posixpath.join(root, "warnings"), WARNING_SCHEMA)),
        "running": latest_running_offences(spark, root),
    }


# The ingested table stated in DuckDB SQL: every distinct message once.
INGEST_CHAT_STREAM_SQL = "SELECT DISTINCT * FROM chat_messages"
