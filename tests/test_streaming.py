"""Streaming jobs: stream equals batch over several files, and replays change nothing
(inputs are slices of the test tables or made-up rows)."""

import os
import tempfile

from pyspark.sql import functions as F

from shoppulse.operators import activity as A
from shoppulse.operators import parse
from shoppulse.sinks.tables import STORED_SCHEMAS
from shoppulse.sinks.day_tables import files_per_day
from shoppulse.sources import read_stream_table, read_table
from shoppulse.streaming import alert_stream, dau_stream, live_counts, order_stream
from tests import compare as C
from tests.helpers import topic_rows


def _split_by_time(df, col, n, folder):
    """Write ``df`` as ``n`` files ordered by ``col`` (file names sort in time order)."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    step = (hi - lo) // n + 1
    for i in range(n):
        part = df.where((F.col(col) >= lo + i * step) & (F.col(col) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def _files_folder(spark, df, col, n):
    root = tempfile.mkdtemp(prefix="stream-in-")
    staged = _split_by_time(df, col, n, os.path.join(root, "staged"))
    flat = os.path.join(root, "flat")
    os.makedirs(flat)
    for i, d in enumerate(sorted(os.listdir(staged))):
        for f in sorted(os.listdir(os.path.join(staged, d))):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, d, f), os.path.join(flat, f"{i:03d}.parquet"))
    return _ordered(flat)


def _ordered(flat):
    """The file source takes files in modification-time order: stamp them one second apart."""
    for i, name in enumerate(sorted(os.listdir(flat))):
        os.utime(os.path.join(flat, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return flat


def _files_per_interval(spark, df, interval_ms):
    """One file per non-empty arrival interval, in time order."""
    root = tempfile.mkdtemp(prefix="stream-iv-")
    keyed = df.withColumn("_iv", F.floor(F.unix_millis("kafka_ts") / interval_ms))
    flat = os.path.join(root, "flat")
    os.makedirs(flat)
    for i, iv in enumerate(sorted(r[0] for r in keyed.select("_iv").distinct().collect())):
        part = os.path.join(root, f"iv-{i:03d}")
        keyed.where(F.col("_iv") == iv).drop("_iv").coalesce(1).write.parquet(part)
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.link(os.path.join(part, name), os.path.join(flat, f"{i:03d}.parquet"))
    return _ordered(flat)


def test_dau_stream_over_many_batches_equals_batch_rule(spark, small_dir):
    msgs = read_table(spark, small_dir, "startup_msgs")
    folder = _files_folder(spark, msgs.withColumn("_ms", F.unix_millis("kafka_ts")), "_ms", 6)
    root = tempfile.mkdtemp(prefix="dau-")
    stream = read_stream_table(spark, folder, "startup_msgs", max_files_per_trigger=1)
    dau_stream.run_until_done(stream, root)
    got = dau_stream.read_dau_table(spark, root)
    starts = parse.parse_starts(msgs, with_arrival=True).withColumn("_b", F.floor(F.col("kafka_ms") / 10000))
    want = A.first_per_key(starts, ["log_date", "mid"], ["_b", "ts", "seq"]).select(*A.DAU_COLUMNS)
    assert C.spark_rows(got) == C.spark_rows(want)
    # keys are unique and every stored key is a real (log_date, mid) of a valid start
    assert got.count() == got.select("log_date", "mid").distinct().count()
    # a restart over the same input (new files none) and a replayed batch change nothing
    before = C.spark_rows(got)
    dau_stream.run_until_done(read_stream_table(spark, folder, "startup_msgs", max_files_per_trigger=1), root)
    batch0 = spark.read.parquet(os.path.join(folder, "000.parquet"))
    dau_stream.process_batch(batch0, 0, root)
    assert C.spark_rows(dau_stream.read_dau_table(spark, root)) == before
    assert dau_stream.read_rejects(spark, root).count() == parse.rejects(msgs).count()
    counts = dau_stream.read_batch_counts(spark, root).collect()
    assert all(c["incoming"] >= c["after_seen"] >= c["after_first"] for c in counts)
    assert sum(c["after_first"] for c in counts) == len(before)
    assert sum(c["incoming"] for c in counts) == parse.parse_starts(msgs).count()
    # merging the days' files keeps every row, and the stream can go on afterwards

    def files():
        found = files_per_day(spark, f"{root}/dau", STORED_SCHEMAS["dau_stream"], "log_date")
        return [r["files"] for r in found.collect()]

    assert max(files()) > 1
    dau_stream.merge_days(spark, root)
    assert set(files()) == {1}
    dau_stream.process_batch(batch0, 6, root)
    assert C.spark_rows(dau_stream.read_dau_table(spark, root)) == before


def test_order_stream_over_many_batches_equals_rebuild(spark, small_dir):
    entries = read_table(spark, small_dir, "binlog_entries")
    folder = _files_folder(spark, entries, "seq", 5)
    root = tempfile.mkdtemp(prefix="orders-")
    order_stream.run_until_done(read_stream_table(spark, folder, "binlog_entries", max_files_per_trigger=1), root)
    from shoppulse.plans import orders as PO
    want = PO.order_table_rebuild(spark, small_dir)
    got = order_stream.read_order_table(spark, root)
    assert C.spark_rows(got) == C.spark_rows(want)
    batch = spark.read.parquet(os.path.join(folder, "002.parquet"))
    order_stream.process_batch(batch, 2, root)
    order_stream.merge_days(spark, root)
    assert C.spark_rows(order_stream.read_order_table(spark, root)) == C.spark_rows(want)


def test_live_counts_match_daily_dau(spark, small_dir):
    msgs = read_table(spark, small_dir, "startup_msgs")
    folder = _files_folder(spark, msgs.withColumn("_ms", F.unix_millis("kafka_ts")), "_ms", 4)
    root = tempfile.mkdtemp(prefix="live-")
    live_counts.run_until_done(read_stream_table(spark, folder, "startup_msgs", max_files_per_trigger=1), root)
    want = A.dau_total(A.dau_rows(parse.parse_starts(msgs)))
    assert C.spark_rows(live_counts.read_live_dau(spark, root)) == C.spark_rows(want)


def test_live_dashboard_final_payloads_equal_batch_report(spark, small_dir):
    import json

    from shoppulse.plans import reports, streams
    live = {r["kind"]: json.loads(r["payload"]) for r in streams.dashboard_live_refresh(spark, small_dir, 0.5).collect()}
    batch = {r["kind"]: json.loads(r["payload"]) for r in reports.report_json(spark, small_dir).collect()}
    assert live == batch


def test_collector_stream_archives_publishes_and_quarantines(spark, small_dir):
    from shoppulse.operators import collector as CO
    from shoppulse.streaming import collector_stream

    posts = read_table(spark, small_dir, "log_posts")
    folder = _files_folder(spark, posts.withColumn("_ms", F.unix_millis("received_at")), "_ms", 3)
    root = tempfile.mkdtemp(prefix="collector-")
    collector_stream.run_until_done(read_stream_table(spark, folder, "log_posts", max_files_per_trigger=1), root)
    accepted = CO.accepted_logs(posts)
    assert C.spark_rows(collector_stream.read_archive(spark, root)) == C.spark_rows(
        accepted.select("log_date", "post_id", "value"))
    assert C.spark_rows(collector_stream.read_topics(spark, root).select("topic", "post_id", "value")) == C.spark_rows(
        accepted.select("topic", "post_id", "value"))
    rejected = collector_stream.read_rejected(spark, root)
    assert rejected.count() + accepted.count() == posts.count()
    before = C.spark_rows(collector_stream.read_archive(spark, root))
    collector_stream.process_batch(spark.read.parquet(os.path.join(folder, "001.parquet")), 1, root)
    assert C.spark_rows(collector_stream.read_archive(spark, root)) == before


def test_order_stream_publishes_messages_and_alert_stream_quarantines(spark, small_dir):
    from shoppulse.plans import activity as PA
    from shoppulse.plans import orders as PO

    entries = read_table(spark, small_dir, "binlog_entries")
    folder = _files_folder(spark, entries, "seq", 2)
    root = tempfile.mkdtemp(prefix="orders-topic-")
    from shoppulse.streaming.runner import drain
    drain(order_stream.start_capture(read_stream_table(spark, folder, "binlog_entries", max_files_per_trigger=1),
                                     root, {"availableNow": True}))
    assert C.spark_rows(order_stream.read_order_topic(spark, root)) == C.spark_rows(PO.cdc_row_json(spark, small_dir))
    msgs = read_table(spark, small_dir, "event_msgs")
    efolder = _files_folder(spark, msgs.withColumn("_ms", F.unix_millis("kafka_ts")), "_ms", 2)
    aroot = tempfile.mkdtemp(prefix="alerts-rej-")
    alert_stream.run_until_done(read_stream_table(spark, efolder, "event_msgs", max_files_per_trigger=1), aroot)
    assert C.spark_rows(alert_stream.read_rejects(spark, aroot)) == C.spark_rows(PA.event_rejects(spark, small_dir))


def test_two_topic_stream_resumes_after_restart(spark, small_dir):
    from shoppulse.sinks.tables import overwrite_partitions
    from shoppulse.sources.topics import stream_both
    from shoppulse.streaming.runner import drain, start

    s_msgs = read_table(spark, small_dir, "startup_msgs")
    e_msgs = read_table(spark, small_dir, "event_msgs")
    s_dir = _files_folder(spark, s_msgs.withColumn("_ms", F.unix_millis("kafka_ts")), "_ms", 2)
    e_dir = _files_folder(spark, e_msgs.withColumn("_ms", F.unix_millis("kafka_ts")), "_ms", 2)
    root = tempfile.mkdtemp(prefix="topics-")

    def sink(df, bid):
        overwrite_partitions(df.withColumn("batch_id", F.lit(bid)), f"{root}/out", ["batch_id"])

    drain(start(stream_both(spark, s_dir, e_dir, 1), sink, f"{root}/ck"))
    first = spark.read.parquet(f"{root}/out").count()
    # A restart with no new files reads nothing again.
    drain(start(stream_both(spark, s_dir, e_dir, 1), sink, f"{root}/ck"))
    assert spark.read.parquet(f"{root}/out").count() == first == s_msgs.count() + e_msgs.count()


def test_topic_stream_reads_every_message_once_over_restarts(spark, small_dir, tmp_path):
    from shoppulse.plans import ingest

    target = str(tmp_path)
    first = C.spark_rows(ingest.topic_source(spark, small_dir, target))
    assert first == C.duck_rows(C.duck(small_dir), ingest.TOPIC_SOURCE_SQL)
    assert C.spark_rows(ingest.topic_source(spark, small_dir, target)) == first
    posts = C.spark_rows(ingest.collector_ingest(spark, small_dir, f"{target}/posts"))
    assert C.spark_rows(ingest.collector_ingest(spark, small_dir, f"{target}/posts")) == posts
