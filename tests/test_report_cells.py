"""Live report cells: whatever the micro-batches, stops and replays, they equal the batch figures."""

import pytest

from shoppulse.operators import reports as R
from shoppulse.plans import reports, streams
from shoppulse.sinks.tables import overwrite_partitions
from shoppulse.sources import read_stream_input, read_stream_table, tables
from shoppulse.sources.tables import deal_feed, table_path
from shoppulse.streaming import report_cells
from shoppulse.streaming.runner import drain, start as start_stream
from tests import compare as C
from tests.helpers import T0, binlog, order_row, start, topic_rows

HOUR, DAY = 3_600_000, 86_400_000


@pytest.fixture(scope="module")
def store(spark, small_dir, tmp_path_factory):
    """Cells kept over several micro-batches of both feeds."""
    folder = str(tmp_path_factory.mktemp("cells"))
    feeds = []
    for name in ("startup_msgs", "binlog_entries"):
        deal_feed(spark, table_path(small_dir, name), name, f"{folder}/{name}", 4)
        feeds.append(read_stream_table(spark, f"{folder}/{name}/part-*", name, max_files_per_trigger=1))
    report_cells.run_until_done(*feeds, f"{folder}/job")
    return f"{folder}/job"


def test_cells_equal_the_batch_figures(spark, small_dir, store):
    C.assert_same(report_cells.read_cells(spark, store), C.duck(small_dir), streams.LIVE_REPORT_CELLS_SQL)
    assert spark.read.parquet(f"{store}/cells").select("batch_id").distinct().count() == 4


@pytest.mark.parametrize("job", [reports.realtime_total, reports.realtime_hours, reports.report_json])
def test_reports_read_only_the_cells_of_two_days(spark, small_dir, store, job):
    served = job(spark, "/no/raw/feeds", store=store)
    C.assert_same(served, C.duck(small_dir), getattr(reports, f"{job.__name__.upper()}_SQL"))
    scans = [line for line in served._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("PartitionFilters: [day_key" in line for line in scans)


def test_late_messages_move_devices_and_orders(spark, tmp_path):
    root = str(tmp_path / "job")
    batches = [
        ([(1, T0, start("m1", T0 + DAY + 5 * HOUR)), (2, T0, start("m2", T0 + HOUR))],
         [(2, "shop", "order_info", "ROWDATA", "INSERT", [order_row("o1"), order_row("o2", amount="7.25")])]),
        ([(3, T0 + 1, start("m1", T0 + 3 * HOUR)), (3, T0 + 1, start("m1", T0 + 3 * HOUR)), (4, T0 + 1, start("m2", T0 + 9 * HOUR))],
         [(4, "shop", "order_info", "ROWDATA", "INSERT", [order_row("o1", amount="x", created="2024-03-05 11:00:00")])]),
    ]
    for starts, entries in batches:
        topic_rows(spark, starts).coalesce(1).write.mode("append").parquet(str(tmp_path / "starts"))
        binlog(spark, entries).coalesce(1).write.mode("append").parquet(str(tmp_path / "entries"))
        report_cells.run_until_done(read_stream_table(spark, str(tmp_path / "starts"), "startup_msgs"),
                                    read_stream_table(spark, str(tmp_path / "entries"), "binlog_entries"), root)
    assert {tuple(r) for r in report_cells.read_cells(spark, root).collect()} == {
        ("dau", "2024-03-04", "01", 1.0), ("dau", "2024-03-04", "03", 1.0), ("dau", "2024-03-05", "05", 1.0),
        ("new_mid", "2024-03-04", "01", 1.0), ("new_mid", "2024-03-04", "03", 1.0),
        ("order_amount", "2024-03-04", "10", 7.25), ("order_amount", "2024-03-05", "11", None)}


def test_a_replay_after_a_crash_counts_moved_orders_once(spark, tmp_path, monkeypatch):
    # Made-up orders: two move to another day, one leaves its day empty, and the job dies after it has stored them.
    root, feed = str(tmp_path / "job"), str(tmp_path / "entries")

    def run(seq, *orders):
        rows = [order_row(i, created=f"{day} 10:00:00", amount="2.00") for i, day in orders]
        if rows:
            binlog(spark, [(seq, "shop", "order_info", "ROWDATA", "INSERT", rows)]).coalesce(1).write.mode("append").parquet(feed)
        drain(report_cells.start_orders(read_stream_table(spark, feed, "binlog_entries"), root, {"availableNow": True}))

    def store_and_die(*args):
        overwrite_partitions(*args)
        raise RuntimeError("died")

    run(1, ("1", "2024-03-04"), ("2", "2024-03-05"), ("3", "2024-03-05"))
    with monkeypatch.context() as died:
        died.setattr(report_cells, "overwrite_partitions", store_and_die)
        with pytest.raises(Exception, match="died"):
            run(2, ("1", "2024-03-06"), ("2", "2024-03-06"))
    run(2)
    revenue = {(r["day"], r["hour"]): r["value"] for r in report_cells.read_cells(spark, root).collect()}
    assert revenue == {("2024-03-05", "10"): 2.0, ("2024-03-06", "10"): 4.0}


def test_one_task_writes_a_batch_but_does_not_add_it_up(spark, tmp_path, monkeypatch):
    plans = []

    def store(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        overwrite_partitions(rows, *args)

    monkeypatch.setattr(report_cells, "overwrite_partitions", store)
    feed, root = str(tmp_path / "entries"), str(tmp_path / "job")
    binlog(spark, [(1, "shop", "order_info", "ROWDATA", "INSERT", [order_row("1")])]).coalesce(1).write.parquet(feed)
    drain(report_cells.start_orders(read_stream_table(spark, feed, "binlog_entries"), root, {"availableNow": True}))
    assert len(plans) == 1 and "Coalesce 1" not in plans[0]
    assert len(spark.read.parquet(f"{root}/cells").inputFiles()) == 1


def test_devices_and_orders_share_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_cells, "KEY_GROUPS", 3)
    root, ids = str(tmp_path / "job"), range(40)
    topic_rows(spark, [(n, T0, start(f"m{n}", T0 + n % 2 * HOUR)) for n in ids]).coalesce(1).write.parquet(str(tmp_path / "starts"))
    rows = [order_row(f"o{n}", amount="x" if n == 7 else "0.10") for n in ids]
    binlog(spark, [(1, "shop", "order_info", "ROWDATA", "INSERT", rows)]).coalesce(1).write.parquet(str(tmp_path / "entries"))
    queries = report_cells.start_cells(read_stream_table(spark, str(tmp_path / "starts"), "startup_msgs"),
                                       read_stream_table(spark, str(tmp_path / "entries"), "binlog_entries"), root, {"availableNow": True})
    for query in queries:
        drain(query)
        assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= 3
    cells = {(r["metric"], r["hour"]): r["value"] for r in report_cells.read_cells(spark, root).collect()}
    assert cells == {("dau", "00"): 20.0, ("dau", "01"): 20.0, ("new_mid", "00"): 20.0, ("new_mid", "01"): 20.0,
                     ("order_amount", "10"): 3.9}


def test_a_large_feed_in_one_file_is_dealt_over_several_files_per_micro_batch(spark, tmp_path, monkeypatch):
    data, root = str(tmp_path / "data"), str(tmp_path / "job")
    msgs = topic_rows(spark, [(n, T0 + n * 1000, start(f"m{n}", T0 + n * 1000)) for n in range(600)])
    msgs.coalesce(1).write.parquet(str(tmp_path / "written"))
    (file,) = (tmp_path / "written").glob("*.parquet")
    (tmp_path / "data").mkdir()
    (tmp_path / "data/startup_msgs.parquet").write_bytes(file.read_bytes())
    monkeypatch.setattr(tables, "DEALT_FILE_BYTES", file.stat().st_size // 10)
    batches = {}
    for _ in range(2):  # A second run finds the dealt feed and has nothing left to read.
        drain(start_stream(read_stream_input(spark, data, "startup_msgs", root),
                           lambda batch, n: batches.update({n: {r["seq"] for r in batch.collect()}}),
                           f"{root}/checkpoint"))
    assert [len(list((tmp_path / f"job/feeds/startup_msgs/part-{part}").glob("*.parquet"))) for part in range(3)] == [4, 4, 4]
    seqs = [batches[n] for n in sorted(batches)]
    assert len(seqs) == 3 and sum(map(len, seqs)) == 600 and set.union(*seqs) == set(range(600))
    assert max(seqs[0]) < min(seqs[1]) and max(seqs[1]) < min(seqs[2])


def test_a_day_without_cells(spark, small_dir):
    cells = spark.createDataFrame([], "metric string, day string, hour string, value double")
    assert [r["value"] for r in R.tiles(cells, "2020-01-01").collect()] == [0.0, 0.0, None]
