"""Coupon-abuse alerts: per device, sliding windows of actions; alert when enough distinct
accounts claim coupons before the first item click.

Windows are ``[start, start + 30 s)`` with ``start`` a multiple of the 5-second slide, so each
action lands in six windows. Per (device, window) the actions are sorted by (time, seq); the prefix
runs up to and including the first ``clickItem`` (or is the whole window). From the prefix come the
distinct coupon accounts (a null account counts as one), the distinct coupon items, and the list of
action names. A click ends the scan but does not cancel an alert already earned (the default rule);
the strict rule wants no click in the window.

Actions are first brought together in panes, one per device and slide. A pane keeps its actions up to
its first click, as no window that holds the pane reads on beyond it. Windows are then put together
from at most six panes, so the actions themselves are shuffled once and never copied per window.
Re-delivered copies of a message are identical and collapse inside each pane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_text, in_calendar, interval_start
from shoppulse.operators.components import connected_components
from shoppulse.session import materialize

# Rule parameters: 30 s windows sliding by 5 s, three distinct coupon accounts, a 10 s watermark
# over 5 s arrival batches, the action names the rule reads, and ten preview rows per slide.
WINDOW_MS = 30_000
SLIDE_MS = 5_000
MINUTE_MS = 60_000
MIN_ACCOUNTS = 3
WATERMARK_DELAY_MS = 10_000
BATCH_MS = 5_000
CLICK = "clickItem"
COUPON = "coupon"
PREVIEW_ROWS = 10

ALERT_COLUMNS = ["mid", "window_start", "window_end", "uids", "item_ids", "events"]


def _pane(actions: DataFrame, time_col: str) -> DataFrame:
    """Add ``pane``, the start of the slide that holds the time; drop times outside the calendar."""
    return actions.where(in_calendar(F.col(time_col))).withColumn("pane", interval_start(F.col(time_col), SLIDE_MS))


def window_counts(actions: DataFrame) -> DataFrame:
    """Per (mid, window_start): window_end, actions and distinct accounts (null counts as one).

    Every pane is counted once, and six panes are added up per window. Counting distinct seq ignores
    re-delivered copies.
    """
    per_account = _pane(actions, "ts").groupBy("mid", "pane", "uid").agg(F.count_distinct("seq").alias("n"))
    per_pane = per_account.groupBy("mid", "pane").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("uid")).alias("accounts"))
    starts = F.explode(F.sequence(F.col("pane") - F.lit(WINDOW_MS - SLIDE_MS), F.col("pane"), F.lit(SLIDE_MS)))
    return per_pane.select("mid", starts.alias("window_start"), "n", "accounts").groupBy("mid", "window_start").agg(
        F.sum("n").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("accounts")))).cast("bigint").alias("n_accounts"),
    ).select("mid", "window_start", (F.col("window_start") + F.lit(WINDOW_MS)).alias("window_end"),
             "n_events", "n_accounts")


def pane_prefixes(actions: DataFrame, order_cols=("ts", "seq")) -> DataFrame:
    """Per device and pane: ``evs``, its actions up to the first click, sorted by ``order_cols``.

    The first of ``order_cols`` is the time that decides the pane. If the actions have a
    ``watermark``, they join only windows that end after it: ``windows`` says how many of the
    pane's six, the latest ones, and actions that join none are left out.
    """
    key = F.struct(*order_cols)
    rows = _pane(actions, order_cols[0])
    if "watermark" in actions.columns:
        rows = rows.withColumn("windows", open_windows()).where("windows > 0")
    else:
        rows = rows.withColumn("windows", F.lit(WINDOW_MS // SLIDE_MS))
    pane = ["mid", "pane", "windows"]
    click = F.min(F.when(F.col("evid") == CLICK, key)).over(Window.partitionBy(*pane))
    kept = rows.select(*pane, key.alias("_key"), click.alias("_click"),
                       F.struct(*order_cols, "evid", "uid", "itemid").alias("ev"))
    return (kept.where(F.col("_click").isNull() | (F.col("_key") <= F.col("_click")))
            .groupBy(*pane).agg(F.array_sort(F.collect_set("ev")).alias("evs")))


def window_groups(panes: DataFrame, min_coupons: int = 0) -> DataFrame:
    """Per (mid, window_start): ``evs``, the window's sorted prefix, and ``clicked``.

    Panes of a device are brought together by minute. A pane goes to the minute it lies in and, if
    windows of the minute before reach it, to that one too; each minute then makes its own windows.
    With ``min_coupons``, minutes and windows with fewer coupon actions are dropped, as they cannot
    reach that many accounts.
    """
    earliest = F.col("pane") - F.lit(WINDOW_MS - SLIDE_MS)
    minutes = F.array_distinct(F.array(interval_start(earliest, MINUTE_MS), interval_start(F.col("pane"), MINUTE_MS)))
    grouped = panes.select("mid", F.explode(minutes).alias("minute"), F.struct("pane", "windows", "evs").alias("p")).groupBy(
        "mid", "minute").agg(F.collect_list("p").alias("panes"))

    def coupons(evs: Column) -> Column:
        return F.size(F.filter(evs, lambda e: e["evid"] == COUPON))

    if min_coupons:
        grouped = grouped.where(coupons(F.flatten(F.transform("panes", lambda p: p["evs"]))) >= min_coupons)
    starts = F.sequence(F.col("minute"), F.col("minute") + F.lit(MINUTE_MS - SLIDE_MS), F.lit(SLIDE_MS))
    windows = grouped.select("mid", "panes", F.explode(starts).alias("window_start"))
    # A pane's latest window starts with it, its next one a slide earlier.
    start = F.col("window_start")
    joined = F.filter("panes", lambda p: (p["pane"] >= start) & (p["pane"] - start < p["windows"] * F.lit(SLIDE_MS)))
    evs = F.flatten(F.transform(joined, lambda p: p["evs"]))
    windows = windows.select("mid", "window_start", evs.alias("evs"))
    windows = windows.where(coupons(F.col("evs")) >= min_coupons if min_coupons else F.size("evs") > 0)
    windows = windows.select("mid", "window_start", F.array_sort(F.array_distinct("evs")).alias("evs"))
    return windows.select("mid", "window_start", prefix(F.col("evs")).alias("evs"),
                          (click_position(F.col("evs")) > 0).alias("clicked"))


def click_position(evs: Column) -> Column:
    """1-based position of the first exact 'clickItem', 0 when there is none."""
    return F.array_position(F.transform(evs, lambda e: e["evid"]), CLICK)


def prefix(evs: Column) -> Column:
    p = click_position(evs)
    return F.when(p > 0, F.slice(evs, F.lit(1), p.cast("int"))).otherwise(evs)


def until_click(groups: DataFrame) -> DataFrame:
    """Per window: n_kept, clicked, and the prefix evids (repeats and nulls kept)."""
    return groups.select("mid", "window_start", F.size("evs").alias("n_kept"), "clicked",
                         F.transform("evs", lambda e: e["evid"]).alias("events"))


def _distinct_sorted(values: Column) -> Column:
    """Distinct values ascending, a null kept once and placed last."""
    return F.array_sort(F.array_distinct(values))


def collect(groups: DataFrame) -> DataFrame:
    """Per window: uids and item_ids of the prefix's coupon claims, the prefix evids, clicked."""
    coupons = F.filter("evs", lambda e: e["evid"] == COUPON)
    return groups.select(
        "mid", "window_start", (F.col("window_start") + F.lit(WINDOW_MS)).alias("window_end"),
        _distinct_sorted(F.transform(coupons, lambda e: e["uid"])).alias("uids"),
        _distinct_sorted(F.transform(coupons, lambda e: e["itemid"])).alias("item_ids"),
        F.transform("evs", lambda e: e["evid"]).alias("events"),
        "clicked",
    )


def default_rule(collected: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    return collected.where(F.size("uids") >= min_accounts).select(*ALERT_COLUMNS)


def strict_rule(collected: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    return collected.where((F.size("uids") >= min_accounts) & ~F.col("clicked")).select(*ALERT_COLUMNS)


def alerts(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS, order_cols=("ts", "seq")) -> DataFrame:
    """Default-rule alerts over windows of event time, or of another time with its ``order_cols``."""
    return default_rule(collect(window_groups(pane_prefixes(actions, order_cols), min_accounts)), min_accounts)


def batch_max_ts(actions: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Largest event time per arrival batch (``actions`` carries ``kafka_ms``)."""
    known = F.when(in_calendar(F.col("ts")), F.col("ts"))
    return (actions.withColumn("batch", interval_start(F.col("kafka_ms"), batch_ms))
            .groupBy("batch").agg(F.max(known).alias("_max_ts")))


DAY_MS = 86_400_000


def batch_watermarks(per_batch: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per arrival batch: the watermark in force, the largest ts of earlier batches minus the delay.

    The running maximum is taken in two levels so no step orders all batches in one task: within
    each arrival day (a window partitioned by day), and over the per-day maxima of earlier days
    (one row per day).
    """
    days = per_batch.withColumn("_day", F.floor(F.col("batch") / F.lit(DAY_MS)))
    within = Window.partitionBy("_day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    in_day = days.withColumn("_prev_in_day", F.max("_max_ts").over(within))
    day_max = days.groupBy("_day").agg(F.max("_max_ts").alias("_day_max"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prev_days = day_max.select("_day", F.max("_day_max").over(before).alias("_prev_days"))
    joined = in_day.join(prev_days, "_day", "left")
    mark = F.greatest(F.col("_prev_in_day"), F.col("_prev_days")) - F.lit(delay_ms)
    return joined.select("batch", mark.alias("watermark"))


def with_watermark(actions: DataFrame, per_batch: DataFrame | None = None) -> DataFrame:
    """Add to each action the ``watermark`` in force for its arrival batch, null before the first."""
    marks = batch_watermarks(per_batch if per_batch is not None else batch_max_ts(actions))
    keyed = actions.withColumn("batch", interval_start(F.col("kafka_ms"), BATCH_MS))
    return keyed.join(marks, "batch", "left")


def open_windows() -> Column:
    """How many windows of a ``pane`` end after the ``watermark``, of six at most."""
    left = F.ceil((F.col("pane") + F.lit(WINDOW_MS) - F.col("watermark")) / F.lit(SLIDE_MS))
    every = F.lit(WINDOW_MS // SLIDE_MS)
    return F.when(F.col("watermark").isNull(), every).otherwise(F.least(F.greatest(left, F.lit(0)), every)).cast("int")


def late_joins(marked: DataFrame) -> DataFrame:
    """(action, window) pairs dropped because the window had closed under the batch's watermark."""
    late = _pane(marked, "ts").withColumn("_open", open_windows()).where(F.col("_open") < WINDOW_MS // SLIDE_MS)
    steps = F.explode(F.sequence(F.col("_open"), F.lit(WINDOW_MS // SLIDE_MS - 1)))
    return late.select("seq", "mid", "ts", "pane", "watermark", steps.alias("_k")).select(
        "seq", "mid", "ts", (F.col("pane") - F.col("_k") * F.lit(SLIDE_MS)).alias("window_start"), "watermark")


def preview(alert_rows: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Per window_end, the first ``rows`` alerts by mid (a per-group top-k, not a global sort)."""
    w = Window.partitionBy("window_end").orderBy("mid")
    ranked = alert_rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= rows)
    return ranked.select("window_end", F.col("rank").cast("int"), "mid", F.size("uids").cast("int").alias("n_accounts"))


def device_summary(alert_rows: DataFrame) -> DataFrame:
    """Per (alert_date, mid): alerts, distinct non-null coupon accounts, first and last window_end."""
    dated = alert_rows.withColumn("alert_date", day_text(F.col("window_end")))
    per_alert = dated.select("alert_date", "mid", "window_start", "window_end", F.explode_outer("uids").alias("uid"))
    return per_alert.groupBy("alert_date", "mid").agg(
        F.count_distinct("window_start").alias("alerts"),
        F.count_distinct("uid").alias("accounts"),
        F.min("window_end").alias("first_alert"),
        F.max("window_end").alias("last_alert"),
    )


def rings(alert_rows: DataFrame) -> DataFrame:
    """Rings of accounts that alerts tie together through shared devices, over any number of steps.

    One row per account: its ring (named by the ring's smallest account), and the ring's accounts,
    devices and alerts. An alert without any known account ties nothing.
    """
    found = materialize(alert_rows.select("mid", "uids"))
    # The kind comes first in a node's text, so an account never meets a device of the same name,
    # and the smallest node of every ring is an account.
    account, device = "account:", "device:"
    ties = found.select(F.concat(F.lit(device), "mid").alias("a"), F.explode("uids").alias("uid"))
    ties = ties.where(F.col("uid").isNotNull()).select("a", F.concat(F.lit(account), "uid").alias("b"))
    star = connected_components(ties)
    members = star.union(star.select("component", "component").distinct())
    fired = found.groupBy(F.concat(F.lit(device), "mid").alias("node")).agg(F.count("*").alias("alerts"))
    is_account = F.startswith("node", F.lit(account))
    sizes = members.join(fired, "node", "left").groupBy("component").agg(
        F.count_if(is_account).alias("ring_accounts"), F.count_if(~is_account).alias("ring_devices"),
        F.sum("alerts").alias("alerts"))

    def name(node: str) -> Column:
        return F.substr(node, F.lit(len(account) + 1))

    return members.where(is_account).join(sizes, "component").select(
        name("node").alias("uid"), name("component").alias("ring_id"), "ring_accounts", "ring_devices", "alerts")
