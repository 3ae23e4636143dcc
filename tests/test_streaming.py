"""Streaming jobs: equality with the batch definitions, restarts and redelivery."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.plans import moderation as M
from quarry.streaming import chat as C
from quarry.streaming import unanswered as U
from tests.helpers import assert_same


def test_alert_job_matches_sql(spark, sf001, scratch_dir):
    assert_same(C.alert_job(spark, sf001, root=scratch_dir), sf001, M.ALERT_JOB_SQL)


def test_running_offences_match_sql(spark, sf001, scratch_dir):
    assert_same(C.running_offences(spark, sf001, root=scratch_dir), sf001, M.RUNNING_OFFENCES_SQL)


def test_moderation_job_deletions_match_sql(spark, sf001, scratch_dir):
    assert_same(C.moderation_job(spark, sf001, root=scratch_dir), sf001, M.DELETIONS_SQL)


def test_ingest_keeps_each_message_once(spark, sf001, scratch_dir):
    stored = C.ingest_chat_stream(spark, sf001, root=scratch_dir)
    assert_same(stored, sf001, "SELECT DISTINCT * FROM chat_messages")


def _split_log(sf_dir: str, out_dir: str, parts: int) -> list[str]:
    """Write the chat log as ``parts`` files in arrival order, oldest first."""
    table = pq.read_table(os.path.join(sf_dir, "chat_messages.parquet")).sort_by("arrived_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def _redelivery(sf_dir: str, out_dir: str, index: int) -> str:
    """A late file repeating (as exact copies) the first 50 messages of the log.

    The redelivery is made up for the test: it simulates a source resending
    messages it already delivered.
    """
    table = pq.read_table(os.path.join(sf_dir, "chat_messages.parquet")).sort_by("arrived_at")
    path = os.path.join(out_dir, f"part-{index:03d}.parquet")
    pq.write_table(table.slice(0, 50), path)
    os.utime(path, (1_000_000 + index, 1_000_000 + index))
    return path


@pytest.fixture()
def staged_log(sf001, tmp_path):
    """Log files in a staging folder; tests move them into the source folder."""
    staging = tmp_path / "staging"
    staging.mkdir()
    files = _split_log(sf001, str(staging), 6)
    files.append(_redelivery(sf001, str(staging), 6))
    source = tmp_path / "source"
    source.mkdir()
    return files, str(source)


def _publish(files, source):
    for path in files:
        target = os.path.join(source, os.path.basename(path))
        os.link(path, target)
        stat = os.stat(path)
        os.utime(target, (stat.st_atime, stat.st_mtime))


def test_ingest_survives_restart_and_redelivery(spark, sf001, staged_log, tmp_path):
    files, source = staged_log
    root = str(tmp_path / "job")
    _publish(files[:3], source)
    first = C.ingest_chat_stream(spark, source, root=root, pattern="*.parquet",
                                 max_files_per_trigger=1).count()
    _publish(files[3:], source)
    final = C.ingest_chat_stream(spark, source, root=root, pattern="*.parquet",
                                 max_files_per_trigger=1)
    assert 0 < first < final.count()
    assert_same(final, sf001, "SELECT DISTINCT * FROM chat_messages")


def test_moderation_stream_equals_batch_across_restart(spark, sf001, staged_log, tmp_path):
    files, source = staged_log
    root = str(tmp_path / "job")
    _publish(files[:2], source)
    C.moderation_job(spark, source, root=root, terms_dir=sf001, pattern="*.parquet",
                     max_files_per_trigger=1)
    _publish(files[2:], source)
    deleted = C.moderation_job(spark, source, root=root, terms_dir=sf001, pattern="*.parquet",
                               max_files_per_trigger=1)
    assert_same(deleted, sf001, M.DELETIONS_SQL)
    out = C.moderation_outputs(spark, root)
    assert_same(out["running"], sf001, M.RUNNING_OFFENCES_SQL)
    assert_same(out["alerts"], sf001, M.ALERT_JOB_SQL)

    assert_same(out["offences"].drop("batch_id"), sf001, M.BATCH_OFFENCES_SQL)
    assert_same(out["warnings"].drop("batch_id"), sf001, M.WARNING_DIGEST_SQL)


@pytest.mark.parametrize("job, sql", [
    (C.alert_job, M.ALERT_JOB_SQL), (C.running_offences, M.RUNNING_OFFENCES_SQL),
    (C.moderation_job, M.DELETIONS_SQL), (U.unanswered_alerts, U.UNANSWERED_ALERTS_SQL), (C.ingest_chat_stream, C.INGEST_CHAT_STREAM_SQL)])
def test_folder_table_with_a_late_file(spark, sf001, staged_log, tmp_path, job, sql):
    """The log is a folder of part files whose oldest messages arrive last."""
    files, source = staged_log
    table = os.path.join(source, "chat_messages.parquet")
    os.mkdir(table)
    _publish(files[1:], table)
    _publish(files[:1], table)
    os.utime(os.path.join(table, "part-000.parquet"), (2_000_000, 2_000_000))
    terms = {} if job is C.ingest_chat_stream else {"terms_dir": sf001}
    found = job(spark, source, root=str(tmp_path / "job"), max_files_per_trigger=1, **terms)
    assert_same(found, sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unanswered_alerts_match_sql(spark, data_root, scratch_dir, folder):
    folder = os.path.join(data_root, folder)
    assert_same(U.unanswered_alerts(spark, folder, root=scratch_dir), folder, U.UNANSWERED_ALERTS_SQL)


def _write_messages(folder, index, rows):
    """A log file of messages made up for the test: (msg_id, room, hours after midnight of 5 March, user, text)."""
    start = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=row[2]) for row in rows]
    table = pa.table({
        "msg_id": [r[0] for r in rows], "room_id": [r[1] for r in rows],
        "sent_at": pa.array(times, pa.timestamp("us", "UTC")), "arrived_at": pa.array(times, pa.timestamp("us", "UTC")),
        "username": [r[3] for r in rows], "text": pa.array([r[4] for r in rows], pa.string()),
        "can_delete": [False] * len(rows)})
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + index, 1_000_000 + index))


def test_reports_come_when_due_and_go_when_answered_late(spark, sf001, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    os.mkdir(source)
    help_me = next(term for term, name in M.watch_terms(spark, sf001) if name == "alert")
    steps = [
        ([(1, 7, 10, "ann", help_me), (2, 7, 11, "bob", help_me), (3, 8, 12, "cy", help_me)], set()),
        ([(4, 9, 34, "dee", "hello")], set()),  # exactly 24 hours after the first alert: not overdue yet
        ([(5, 9, 40, "dee", "hello")], {1, 2, 3}),  # another room moves the clock
        ([(6, 7, 34, M.MODERATOR, None), (1, 7, 10, "ann", help_me)], {3}),  # late reply, just in time for both
        ([(7, 8, 36.001, M.MODERATOR, "here")], {3}),  # a reply after the due time
        ([(8, 7, 9, "eve", help_me), (9, 7, 34, "flo", help_me)], {3, 8}),  # late alert: the reply came too late for it
        ([(10, 1, 300, "dee", "hello")], {3, 8, 9}),
    ]
    for i, (rows, expected) in enumerate(steps):
        _write_messages(source, i, rows)
        found = U.unanswered_alerts(spark, source, root=root, terms_dir=sf001, pattern="*.parquet")
        assert sorted(r.msg_id for r in found.collect()) == sorted(expected), i
