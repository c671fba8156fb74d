"""Streaming coupon-abuse alerts, with late actions, rejects and a preview from the same micro-batches.

Time is kept by arrival intervals of 5 s of broker time, however many of them a micro-batch spans.
The watermark of an interval is the largest event time of all earlier ones minus 10 s, and an
action joins a window only if that window ends after it. Each micro-batch leaves three things for the
next: its panes (see ``operators.alerts``), which of the stored panes are still in open windows, and the
event times that the next watermarks build on. A micro-batch may end within an interval, so the
last interval counts as open until a later one arrives.

A micro-batch reads the few stored panes that can still be in open windows and emits the alerts of the
windows that have closed since the last one. Everything is written under the micro-batch's id and
depends only on earlier ones, so a replay or a restart changes nothing. Micro-batches must come in
broker-time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import alerts as AL
from shoppulse.operators import parse
from shoppulse.sinks.tables import overwrite_partitions, path_exists, read_stored
from shoppulse.streaming.runner import drain, start

PANE_SCHEMA = ("mid string, pane bigint, windows int, "
               "evs array<struct<ts:bigint,seq:bigint,evid:string,uid:string,itemid:string>>, batch_id bigint")
# The last arrival interval seen, the largest event time before it and up to its end, the time up to
# which windows are emitted, and the micro-batches with panes in open windows: each with its last pane.
PROGRESS_SCHEMA = ("interval bigint, earlier_ts bigint, latest_ts bigint, emitted bigint, "
                   "open array<struct<id:bigint,last_pane:bigint>>, batch_id bigint")


def _progress(spark: SparkSession, root: str, batch_id: int) -> Row | None:
    path = f"{root}/progress/batch_id={batch_id}"
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).first() if path_exists(spark, path) else None


def _intervals(acts: DataFrame, before: Row | None) -> DataFrame:
    """The largest event time per arrival interval, with what earlier micro-batches have seen."""
    per_interval = AL.batch_max_ts(acts)
    if before is None or before["interval"] is None:
        return per_interval
    seen = [(before["interval"] - AL.BATCH_MS, before["earlier_ts"]), (before["interval"], before["latest_ts"])]
    seen = acts.sparkSession.createDataFrame(seen, "batch bigint, _max_ts bigint")
    return per_interval.unionByName(seen).groupBy("batch").agg(F.max("_max_ts").alias("_max_ts"))


def _closed_alerts(spark: SparkSession, root: str, open_ids: list[int], after: int | None, until: int | None,
                   min_accounts: int) -> DataFrame:
    """Default-rule alerts of the windows that end after ``after``, ``until`` at the latest."""
    paths = [f"{root}/panes/batch_id={one}" for one in open_ids] if until is not None else []
    panes = spark.read.schema(PANE_SCHEMA).option("basePath", f"{root}/panes").parquet(*paths) if paths else \
        spark.createDataFrame([], PANE_SCHEMA)

    def closed(end: Column) -> Column:
        return (end <= F.lit(until)) & (end > F.lit(after) if after is not None else F.lit(True))

    # The earliest window of a pane ends a slide after it starts, the latest a whole window after.
    reach = F.col("pane") + F.lit(AL.SLIDE_MS) <= F.lit(until)
    if after is not None:
        reach &= F.col("pane") + F.lit(AL.WINDOW_MS) > F.lit(after)
    groups = AL.window_groups(panes.where(reach), min_accounts)
    return AL.default_rule(AL.collect(groups), min_accounts).where(closed(F.col("window_end")))


def _store(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{root}/{name}", ["batch_id"])


def process_batch(batch: DataFrame, batch_id: int, root: str, min_accounts: int = AL.MIN_ACCOUNTS,
                  show_preview: bool = False) -> None:
    spark, before = batch.sparkSession, _progress(batch.sparkSession, root, batch_id - 1)
    _store(parse.rejects(batch), root, "rejects", batch_id)
    acts = parse.parse_actions(batch, with_arrival=True).persist()
    found = None
    try:
        intervals = _intervals(acts, before).persist()
        marked = AL.with_watermark(acts, intervals)
        _store(AL.late_joins(marked), root, "late", batch_id)
        written = Observation()
        _store(AL.pane_prefixes(marked).observe(written, F.max("pane").alias("last_pane")), root, "panes", batch_id)
        last = intervals.agg(F.max("batch")).first()[0]
        earlier_ts, latest_ts = intervals.agg(F.max(F.when(F.col("batch") < F.lit(last), F.col("_max_ts"))), F.max("_max_ts")).first()
        emitted = before["emitted"] if before else None
        until = None if earlier_ts is None else earlier_ts - AL.WATERMARK_DELAY_MS
        last_pane = written.get["last_pane"]
        panes = [tuple(one) for one in before["open"]] if before else []
        panes += [(batch_id, last_pane)] if last_pane is not None else []
        found = _closed_alerts(spark, root, [one for one, _ in panes], emitted, until, min_accounts).persist()
        _store(found, root, "alerts", batch_id)
        _store(AL.preview(found), root, "preview", batch_id)
        if show_preview:
            # A live check on the console: the micro-batch's first flagged groups.
            found.orderBy("window_end", "mid").show(AL.PREVIEW_ROWS, truncate=False)
        still_open = [one for one in panes if until is None or one[1] + AL.WINDOW_MS > until]
        progress = spark.createDataFrame([(last, earlier_ts, latest_ts, until, still_open, batch_id)], PROGRESS_SCHEMA)
        # Written last: the next micro-batch starts from it.
        overwrite_partitions(progress, f"{root}/progress", ["batch_id"])
        intervals.unpersist()
    finally:
        acts.unpersist()
        if found is not None:
            found.unpersist()


def start_alert_stream(msgs: DataFrame, root: str, trigger: dict | None = None, show_preview: bool = False):
    """Run the alert job over a streaming DataFrame of action messages (topic columns)."""
    return start(msgs, lambda df, bid: process_batch(df, bid, root, show_preview=show_preview), f"{root}/checkpoint",
                 trigger or {"processingTime": "5 seconds"})


def run_until_done(msgs: DataFrame, root: str) -> None:
    drain(start_alert_stream(msgs, root, {"availableNow": True}))


def read_alerts(spark: SparkSession, root: str, min_accounts: int = AL.MIN_ACCOUNTS) -> DataFrame:
    """The alerts of all windows that have closed, those closed by the last interval's actions included."""
    stored = read_stored(spark, f"{root}/alerts", "alerts_stream").select(*AL.ALERT_COLUMNS)
    last = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{root}/progress").agg(F.max("batch_id")).first()[0]
    state = _progress(spark, root, last)
    until = None if state["latest_ts"] is None else state["latest_ts"] - AL.WATERMARK_DELAY_MS
    return stored.unionByName(_closed_alerts(spark, root, [one["id"] for one in state["open"]], state["emitted"], until, min_accounts))


def read_late(spark: SparkSession, root: str) -> DataFrame:
    late = read_stored(spark, f"{root}/late", "late").select("seq", "mid", "ts", "window_start", "watermark")
    return late.dropDuplicates(["seq", "window_start"])


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/rejects", "rejects").select(*parse.REJECT_COLUMNS).dropDuplicates(["seq"])


def read_preview(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/preview", "preview").select("batch_id", "window_end", "rank", "mid", "n_accounts")
