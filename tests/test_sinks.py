"""Table writers: reruns change nothing, backfills touch only their dates, batched upserts
equal one upsert."""

import tempfile

from pyspark.sql import functions as F

from shoppulse.operators import orders as O
from shoppulse.plans import orders as PO
from shoppulse.plans import tables
from shoppulse.sinks import tables as T
from shoppulse.sources import read_table
from tests import compare as C


def test_writing_twice_leaves_one_copy(spark, small_dir):
    for job in (tables.dau_sink, tables.alert_sink, tables.topic_sink, tables.log_archive_daily, tables.seen_set_append):
        target = tempfile.mkdtemp(prefix="twice-")
        once = C.spark_rows(job(spark, small_dir, target=target))  # read before the rerun replaces files
        assert C.spark_rows(job(spark, small_dir, target=target)) == once, job.__name__


def test_backfill_replaces_only_its_dates(spark, small_dir):
    target = tempfile.mkdtemp(prefix="backfill-")
    full = tables.dau_backfill(spark, small_dir, target=target)
    before = C.spark_rows(T.read_dau(spark, f"{target}/dau"))
    days = sorted(r[0] for r in full.select("log_date").distinct().collect())
    first, last = days[1], days[2]
    # Tamper with a date outside the range: the backfill must leave it as it is.
    outside = T.read_dau(spark, f"{target}/dau").where(F.col("log_date") == days[0]).limit(1)
    outside.write.mode("overwrite").parquet(f"{target}/tamper")
    T.write_dau(spark.read.parquet(f"{target}/tamper"), f"{target}/dau")
    tampered = C.spark_rows(T.read_dau(spark, f"{target}/dau", days[0]))
    got = C.spark_rows(tables.dau_backfill(spark, small_dir, first, last, target=target))
    assert {r[8] for r in got} == {first, last}
    assert C.spark_rows(T.read_dau(spark, f"{target}/dau", days[0])) == tampered
    again = tables.dau_backfill(spark, small_dir, first, last, target=target)
    assert C.spark_rows(again) == got
    assert len(before) > len(C.spark_rows(T.read_dau(spark, f"{target}/dau")))


def test_upsert_in_seq_order_batches_equals_one_upsert(spark, small_dir):
    rows = O.clean_orders(O.parse_orders(PO.order_fields(spark, small_dir)))
    cut = rows.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    one = tempfile.mkdtemp(prefix="upsert-one-")
    T.upsert_orders(spark, rows, f"{one}/orders")
    two = tempfile.mkdtemp(prefix="upsert-two-")
    T.upsert_orders(spark, rows.where(F.col("seq") <= cut), f"{two}/orders")
    T.upsert_orders(spark, rows.where(F.col("seq") > cut), f"{two}/orders")
    T.upsert_orders(spark, rows.where(F.col("seq") > cut), f"{two}/orders")
    want = C.spark_rows(T.read_orders(spark, f"{one}/orders"))
    assert C.spark_rows(T.read_orders(spark, f"{two}/orders")) == want
    assert len(want) == len({r[0] for r in want})
    assert read_table(spark, small_dir, "binlog_entries").count() > 0


def test_reinsert_on_another_date_leaves_no_stale_row(spark):
    # Made-up orders: id 1 is the only order of 2024-03-04, then re-inserted on 2024-03-05.
    from tests.helpers import binlog, order_row
    from shoppulse.operators import changefeed as CF

    def rows(entries):
        return O.clean_orders(O.parse_orders(O.order_fields(CF.order_messages(binlog(spark, entries)))))

    root = tempfile.mkdtemp(prefix="moved-")
    T.upsert_orders(spark, rows([(2, "shop", "order_info", "ROWDATA", "INSERT",
                                  [order_row("1", created="2024-03-04 10:00:00")])]), f"{root}/orders")
    T.upsert_orders(spark, rows([(4, "shop", "order_info", "ROWDATA", "INSERT",
                                  [order_row("1", amount="9.00", created="2024-03-05 11:00:00"),
                                   order_row("2", created="2024-03-05 12:00:00")])]), f"{root}/orders")
    got = sorted((r["id"], r["create_date"], str(r["total_amount"])) for r in T.read_orders(spark, f"{root}/orders").collect())
    assert got == [("1", "2024-03-05", "9.00"), ("2", "2024-03-05", "12.50")]


def test_seen_devices_are_added_once_and_only_their_days_are_read(spark, tmp_path):
    path, schema = str(tmp_path / "seen"), "log_date string, mid string"
    first = spark.createDataFrame([("2024-03-04", "a"), ("2024-03-05", "a"), (None, "a")], schema)
    T.append_seen(spark, first, path)
    T.append_seen(spark, first, path)
    # Made-up damage: a day that the next append must not open.
    for name in (tmp_path / "seen" / "log_date=2024-03-04").glob("*.parquet"):
        name.write_bytes(b"unreadable")
        (name.parent / f".{name.name}.crc").unlink()
    T.append_seen(spark, spark.createDataFrame([("2024-03-05", "a"), ("2024-03-05", "b"), ("2024-03-06", "a")], schema), path)
    stored = T.read_stored(spark, path, "seen").where("log_date is null or log_date > '2024-03-04'")
    assert sorted((r["log_date"] or "", r["mid"]) for r in stored.collect()) == [
        ("", "a"), ("2024-03-05", "a"), ("2024-03-05", "b"), ("2024-03-06", "a")]
