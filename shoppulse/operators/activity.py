"""Daily active devices (DAU) and the device/account activity counts derived from app starts.

A DAU row is one device's first start of a day: the start with the smallest ``ts``, ties
broken by the smallest ``seq``. Everything here is keyed by ``(log_date, mid)`` or by date, so
each step is one hash shuffle on its key with map-side pre-aggregation; no step gathers a
device's or a day's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timefields import day_text, hour_text, interval_start

DAU_COLUMNS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_date", "log_hour", "ts"]
HOURS = [f"{h:02d}" for h in range(24)]


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per key by ``order`` (column names sort ascending, or sort Columns).

    ``row_number() == 1`` plans a partial group limit before the shuffle, so each map task
    sends at most one row per key: a hot key costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() if isinstance(c, str) else c for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dau_rows(starts: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the device's earliest start of that day."""
    return first_per_key(starts, ["log_date", "mid"], ["ts", "seq"]).select(*DAU_COLUMNS)


def dau_total(dau: DataFrame, date: str | None = None) -> DataFrame:
    """DAU per log_date; with ``date``, exactly one row for it (0 when it has no start)."""
    if date is None:
        return dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))
    one_day = dau.where(F.col("log_date") == date)
    return one_day.agg(F.count(F.lit(1)).alias("dau")).select(F.lit(date).alias("log_date"), "dau")


def dau_hourly(dau: DataFrame) -> DataFrame:
    """DAU rows per (log_date, log_hour) of the first start; the hours add up to the day."""
    return dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def spread_hours(df: DataFrame, keys: list[str], hour_col: str, value: F.Column,
                 fill=0, hour_name: str = "hour", value_name: str = "value") -> DataFrame:
    """Per key, exactly 24 rows ``00``..``23`` holding the summed ``value`` of that hour.

    One aggregation builds the 24 slots as columns, and a generator turns them into rows, so
    there is no join against a calendar and no cross product. A slot without data is ``fill``.
    """
    slots = [F.sum(F.when(F.col(hour_col) == h, value)).alias(f"_h{h}") for h in HOURS]
    wide = df.groupBy(*keys).agg(*slots)
    cells = F.array(*[
        F.struct(F.lit(h).alias(hour_name), F.coalesce(F.col(f"_h{h}"), F.lit(fill)).alias(value_name))
        for h in HOURS
    ])
    return wide.select(*keys, F.inline(cells))


def hour_zero_fill(hourly: DataFrame, value_col: str = "dau") -> DataFrame:
    """24 rows per log_date present, a missing hour being 0."""
    out = spread_hours(hourly, ["log_date"], "log_hour", F.col(value_col), 0, "hour", value_col)
    return out.withColumn(value_col, F.col(value_col).cast("bigint"))


def compare_days(df: DataFrame, date_col: str, hour_col: str, value: F.Column,
                 today: str, yesterday: str, fill=0) -> DataFrame:
    """24 rows (hour, today, yesterday): the summed ``value`` per hour of two dates.

    The rows of the two dates are first added up by date and hour; at most 48 sums are then spread over
    24 slots for each date.
    """
    is_today = F.col(date_col) == today
    sums = (df.where(F.col(date_col).isin(today, yesterday)).groupBy(is_today.alias("_today"), F.col(hour_col).alias("_hour"))
            .agg(F.sum(value).alias("_value")))
    wide = sums.agg(*[F.max(F.when((F.col("_hour") == h) & (F.col("_today") == F.lit(day)), F.col("_value"))).alias(f"{slot}{h}")
                      for h in HOURS for slot, day in (("_t", True), ("_y", False))])
    cells = F.array(*[
        F.struct(F.lit(h).alias("hour"),
                 F.coalesce(F.col(f"_t{h}"), F.lit(fill)).alias("today"),
                 F.coalesce(F.col(f"_y{h}"), F.lit(fill)).alias("yesterday"))
        for h in HOURS
    ])
    return wide.select(F.inline(cells))


def dau_hours_compare(dau: DataFrame, date: str, yesterday: str) -> DataFrame:
    """Devices newly active in each hour of ``date`` against the day before."""
    out = compare_days(dau, "log_date", "log_hour", F.lit(1), date, yesterday)
    return out.select("hour", F.col("today").cast("bigint"), F.col("yesterday").cast("bigint"))


def first_seen(starts: DataFrame, key: str, tz: str = "UTC") -> DataFrame:
    """Per value of ``key`` (a device or an account): the date and hour of its first start ever."""
    keyed = starts.where(F.col(key).isNotNull())
    first = keyed.groupBy(key).agg(F.min("ts").alias("ts"))
    return first.select(key, "ts", day_text(F.col("ts"), tz).alias("log_date"),
                        hour_text(F.col("ts"), tz).alias("log_hour"))


def new_devices(starts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices whose first start ever falls on each date."""
    return first_seen(starts, "mid", tz).groupBy("log_date").agg(F.count(F.lit(1)).alias("new_devices"))


def new_devices_hourly(starts: DataFrame, tz: str = "UTC") -> DataFrame:
    first = first_seen(starts, "mid", tz)
    return first.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("new_devices"))


def new_users(starts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accounts (non-null uid) whose first start falls on each date."""
    return first_seen(starts, "uid", tz).groupBy("log_date").agg(F.count(F.lit(1)).alias("new_users"))


def daily_devices(starts: DataFrame) -> DataFrame:
    """Per (log_date, mid): distinct starts and the earliest ts. One shuffle on the key feeds the
    day's DAU (rows per date), launches (sum of starts) and first starts ever (min over dates)."""
    return starts.groupBy("log_date", "mid").agg(F.count_distinct("seq").alias("starts"), F.min("ts").alias("ts"))


def daily_tiles(per_device: DataFrame, tz: str = "UTC") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dau, new devices, launches) per date from ``daily_devices`` rows."""
    dau = per_device.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))
    launches = per_device.groupBy("log_date").agg(F.sum("starts").cast("bigint").alias("launches"))
    first = per_device.groupBy("mid").agg(F.min("ts").alias("ts"))
    new = (first.select(day_text(F.col("ts"), tz).alias("log_date"))
           .groupBy("log_date").agg(F.count(F.lit(1)).alias("new_devices")))
    return dau, new, launches


def launch_count(starts: DataFrame) -> DataFrame:
    """Valid starts per date before any dedup (input already one row per seq)."""
    return starts.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"))


def dau_cumulative(filled: DataFrame) -> DataFrame:
    """Running DAU through each day; ``filled`` has 24 rows per date, so each window is 24 rows."""
    w = Window.partitionBy("log_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("log_date", "hour", F.sum("dau").over(w).cast("bigint").alias("cumulative_dau"))


def active_hourly(starts: DataFrame) -> DataFrame:
    """Distinct devices with any start in each hour."""
    return starts.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("active_devices"))


def seen_keys(starts: DataFrame) -> DataFrame:
    """The seen set: distinct (log_date, mid) pairs."""
    return starts.select("log_date", "mid").distinct()


def drop_seen(starts: DataFrame, seen: DataFrame) -> DataFrame:
    """Starts whose (log_date, mid) is not in the seen set (a left anti join on both keys)."""
    return starts.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def dedup_counts(starts: DataFrame, batch_ms: int = 10_000) -> DataFrame:
    """Per arrival batch: starts coming in, left after the seen-set filter, left after one per device.

    ``starts`` carries ``kafka_ms``. A key passes the seen filter only in the first batch that
    holds it, so per key the first batch is found once and each batch then sums its share.
    """
    per_key_batch = (
        starts.withColumn("batch_start", interval_start(F.col("kafka_ms"), batch_ms))
        .groupBy("log_date", "mid", "batch_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("log_date", "mid")
    marked = per_key_batch.withColumn("_first", F.col("batch_start") == F.min("batch_start").over(w))
    return marked.groupBy("batch_start").agg(
        F.sum("n").cast("bigint").alias("incoming"),
        F.sum(F.when(F.col("_first"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("after_seen"),
        F.count_if(F.col("_first")).cast("bigint").alias("after_first"),
    )


def report_days(dau: DataFrame, date: str, yesterday: str) -> DataFrame:
    """DAU rows of the report date and the day before, labelled 'today' or 'yesterday'."""
    two = dau.where(F.col("log_date").isin(date, yesterday))
    return two.select("log_date", "mid",
                      F.when(F.col("log_date") == date, F.lit("today")).otherwise(F.lit("yesterday")).alias("day"))


def device_retention(starts: DataFrame) -> DataFrame:
    """Per cohort_date (the day of a device's first start) and day_number after it: the devices
    with a start on that day, and their percentage of the cohort.

    Each device comes down to one row per day before its rows meet, so one that starts very often
    weighs no more than any other. Starts without a day are left out.
    """
    days = starts.where(F.col("log_date").isNotNull()).select("mid", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("mid"))
    counts = days.withColumn("cohort_date", first).groupBy(
        "cohort_date", F.date_diff("log_date", "cohort_date").alias("day_number")).agg(F.count("*").alias("devices"))
    # Every device of a cohort has a start on day 0. One row per pair of days is left here.
    size = F.max(F.when(F.col("day_number") == 0, F.col("devices"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("devices") / size)


VISIT_GAP_MS = 1_800_000


def device_visits(starts: DataFrame, actions: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits per device: starts and actions that follow each other within ``gap_ms``.

    Two events in one slot of gap_ms + 1 milliseconds always belong to the same visit. So each slot is
    summed up first, and only these sums are put in order: a device has at most one row per slot
    there, however busy it is.
    """
    no_page = F.lit(None).cast("string")
    events = starts.select("mid", "uid", "ts", "seq", no_page.alias("pgid"), no_page.alias("npgid"), F.lit(True).alias("is_start"))
    events = events.unionByName(actions.select("mid", "uid", "ts", "seq", "pgid", "npgid", F.lit(False).alias("is_start")))
    # Integer division rounds towards zero, so times before 1970 go one slot down.
    slot = F.expr(f"ts div {gap_ms + 1}L") - (F.col("ts") % F.lit(gap_ms + 1) < 0).cast("bigint")
    events = events.withColumn("slot", slot)

    def page(name: str) -> Column:
        return F.when(~F.col("is_start"), F.struct("ts", "seq", F.col(name).alias("page")))

    slots = events.groupBy("mid", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count_if("is_start").alias("starts"),
        F.count_if(~F.col("is_start")).alias("actions"), F.min(page("pgid")).alias("entry"), F.max(page("npgid")).alias("exit"))
    in_order = Window.partitionBy("mid").orderBy("slot")
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    opened = slots.withColumn("opens", F.when(F.coalesce(pause > gap_ms, F.lit(True)), F.col("first")))
    slots = opened.withColumn("session_start", F.last("opens", ignorenulls=True).over(in_order))
    visits = slots.groupBy("mid", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("starts").alias("starts"), F.sum("actions").alias("actions"),
        F.min("entry")["page"].alias("entry_page"), F.max("exit")["page"].alias("exit_page"))
    users = events.where(F.col("uid").isNotNull()).select("mid", "slot", "uid").distinct()
    accounts = users.join(slots.select("mid", "slot", "session_start"), ["mid", "slot"]).groupBy(
        "mid", "session_start").agg(F.count_distinct("uid").alias("accounts"))
    return visits.join(accounts, ["mid", "session_start"], "left").select(
        "mid", "session_start", "session_end", "starts", "actions", F.coalesce("accounts", F.lit(0)).alias("accounts"),
        "entry_page", "exit_page")
