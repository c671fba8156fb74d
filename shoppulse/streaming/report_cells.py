"""Day-and-hour cells of the dashboard's figures, kept up to date while the feeds run.

Spark's state store remembers, per device, the first start of every day and, per order, its newest
version. A message that changes one of them takes the device or order out of its old cell and puts
it into its new one. Each micro-batch stores only these corrections, added up by cell, under its own
id, so a replay writes the same ones again. A cell is the sum of its corrections: a report reads those of
two days, whatever the length of the feeds' history.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoppulse.operators import changefeed as CF
from shoppulse.operators import orders as O
from shoppulse.operators import parse
from shoppulse.sinks.tables import day_key, overwrite_partitions
from shoppulse.streaming.runner import drain, start

# members: devices or orders that join the cell, less those that leave it; valued: those with an
# amount; cents: what they bring to it.
CORRECTION = "metric string, day string, hour string, members bigint, valued bigint, cents bigint"
STORED_SCHEMA = f"{CORRECTION}, day_key string, feed string, batch_id bigint"

# Devices and orders share this many groups, as a call of Python per group costs far more than the work on
# one key. A group's state is written anew when one of its keys changes, so there should not be too few.
KEY_GROUPS = 4096


def _in_groups(rows: DataFrame, key: str) -> GroupedData:
    return rows.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("int")).groupBy("key_group")


def _corrections(before: Iterable[tuple], after: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Rows that lead from one list of (metric, day, hour, valued, cents) to another, added up by cell."""
    cells = defaultdict(lambda: [0, 0, 0])
    for sign, members in ((-1, before), (1, after)):
        for metric, day, hour, valued, cents in members:
            sums = cells[metric, day, hour]
            sums[0] += sign
            sums[1] += sign * valued
            sums[2] += sign * cents
    rows = [(*cell, *sums) for cell, sums in cells.items() if any(sums)]
    if rows:
        yield pd.DataFrame(rows, columns=[field.split()[0] for field in CORRECTION.split(", ")])


def _rows(part: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
    return zip(*(part[column].tolist() for column in columns))


def _device_cells(devices: Iterable[dict]) -> Iterator[tuple]:
    for days in devices:
        yield from (("dau", day, hour, 1, 0) for day, (_, hour) in days.items())
        if days:
            day, (_, hour) = min(days.items(), key=lambda first: first[1][0])
            yield "new_mid", day, hour, 1, 0


def correct_devices(key: tuple, starts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A device counts in the hour of its first start of each day, and once in that of its first ever."""
    devices: dict[str, dict] = defaultdict(dict)
    for mid, day, hour, ts in zip(*state.get) if state.exists else ():
        devices[mid][day] = (ts, hour)
    before: dict[str, dict] = {}
    for part in starts:
        for mid, day, hour, ts in _rows(part, ["mid", "log_date", "log_hour", "ts"]):
            days = devices[mid]
            if day not in days or ts < days[day][0]:
                before.setdefault(mid, dict(days))
                days[day] = (ts, hour)
    if before:
        firsts = [(mid, day, hour, ts) for mid, days in devices.items() for day, (ts, hour) in days.items()]
        state.update(tuple(map(list, zip(*firsts))))
        yield from _corrections(_device_cells(before.values()), _device_cells(devices[mid] for mid in before))


def correct_orders(key: tuple, versions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """An order counts with the amount and hour of its newest version."""
    newest = {row[0]: row for row in zip(*state.get)} if state.exists else {}
    before: dict[str, tuple | None] = {}
    for part in versions:
        for row in _rows(part, ["id", "seq", "pos", "create_date", "create_hour", "valued", "cents"]):
            known = newest.get(row[0])
            if known is None or row[1:3] > known[1:3]:
                before.setdefault(row[0], known)
                newest[row[0]] = row
    if before:
        state.update(tuple(map(list, zip(*newest.values()))))
        yield from _corrections((("order_amount", *row[3:]) for row in before.values() if row),
                                (("order_amount", *newest[order][3:]) for order in before))


def device_corrections(msgs: DataFrame, tz: str = "UTC") -> DataFrame:
    """The corrections that a stream of start messages brings."""
    starts = parse.parse_starts(msgs, tz, dedup=False).select("mid", "log_date", "log_hour", "ts")
    return _in_groups(starts, "mid").applyInPandasWithState(
        correct_devices, CORRECTION, "mids array<string>, days array<string>, hours array<string>, firsts array<bigint>",
        "update", GroupStateTimeout.NoTimeout)


def order_corrections(entries: DataFrame) -> DataFrame:
    """The corrections that a stream of change entries brings."""
    cents = (F.col("total_amount") * 100).cast("bigint")
    # Without nulls the amounts stay whole numbers in pandas.
    orders = O.clean_orders(O.parse_orders(O.order_fields(CF.order_messages(entries, dedup=False)))).select(
        "id", "seq", "pos", "create_date", "create_hour", cents.isNotNull().cast("int").alias("valued"),
        F.coalesce(cents, F.lit(0)).alias("cents"))
    return _in_groups(orders, "id").applyInPandasWithState(
        correct_orders, CORRECTION, "ids array<string>, seqs array<bigint>, positions array<int>, days array<string>, "
        "hours array<string>, valued array<int>, cents array<bigint>", "update", GroupStateTimeout.NoTimeout)


def start_feed(corrections: DataFrame, feed: str, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the cells under ``root`` that one feed decides."""
    def store(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("metric", "day", "hour").agg(*[F.sum(c).alias(c) for c in ("members", "valued", "cents")])
        rows = sums.withColumns({"day_key": day_key(F.col("day")), "feed": F.lit(feed), "batch_id": F.lit(batch_id)})
        overwrite_partitions(rows.repartition(1), f"{root}/cells", ["day_key", "feed", "batch_id"])

    return start(corrections, store, f"{root}/checkpoint/{feed}", trigger or {"processingTime": "5 seconds"}, "update")


def start_cells(msgs: DataFrame, entries: DataFrame, root: str, trigger: dict | None = None, tz: str = "UTC") -> list[StreamingQuery]:
    """Keep all cells under ``root`` from the start messages and the change feed, by one query each."""
    return [start_feed(device_corrections(msgs, tz), "starts", root, trigger), start_orders(entries, root, trigger)]


def start_orders(entries: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep only the revenue cells, from the change feed."""
    return start_feed(order_corrections(entries), "orders", root, trigger)


def run_until_done(msgs: DataFrame, entries: DataFrame, root: str) -> None:
    for query in start_cells(msgs, entries, root, {"availableNow": True}):
        drain(query)


def read_cells(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """``metric``, ``day``, ``hour`` and ``value`` of the cells; with ``days``, only their folders are read."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{root}/cells")
    if days is not None:
        stored = stored.where(F.col("day_key").isin(days) & F.col("day").isin(days))
    sums = stored.groupBy("metric", "day", "hour").agg(*[F.sum(c).alias(c) for c in ("members", "valued", "cents")]).where("members > 0")
    revenue = F.when(F.col("valued") > 0, F.col("cents") / 100)
    return sums.select("metric", "day", "hour", F.when(F.col("metric") == "order_amount", revenue).otherwise(
        F.col("members").cast("double")).alias("value"))
