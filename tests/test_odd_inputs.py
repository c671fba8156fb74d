"""Messages, orders and records made up to be odd: each must neither stop a job nor lose rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import alerts, collector, parse, reports
from shoppulse.sinks import tables as T
from shoppulse.sources.tables import LOG_POST_SCHEMA, TOPIC_SCHEMA
from shoppulse.sources.topics import kafka_messages

AT = dt.datetime(2024, 3, 4, 12)
BIGGEST = 2**63 - 1


def messages(spark, values):
    return spark.createDataFrame([(i, 0, AT, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)


@pytest.mark.parametrize("text", ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[{"b":1}',
                                  '{"a":1}} xyz', '{"a":1}] xyz'])
def test_text_after_the_object_is_not_json(spark, text):
    posts = spark.createDataFrame([(1, AT, "10.0.0.1", text)], LOG_POST_SCHEMA)
    assert [tuple(r) for r in collector.ingest_status(posts).collect()] == [(1, False, "not_json")]


def test_last_of_repeated_keys_counts(spark):
    text = '{"mid":"m1","ts":1,"ts":1709553600000,"pgid":[1,2]}'
    assert [(r["mid"], r["ts"]) for r in parse.parse_starts(messages(spark, [text])).collect()] == [("m1", 1709553600000)]


def test_time_outside_the_calendar_has_no_day(spark):
    texts = [f'{{"mid":"m","uid":"u{i}","evid":"coupon","itemid":"1","ts":{ts}}}'
             for i, ts in enumerate([BIGGEST, -BIGGEST, 1709553600000, 1709553600001, 1709553600002])]
    actions = parse.parse_actions(messages(spark, texts), with_arrival=True)
    assert sorted(r["seq"] for r in actions.where("log_date is null").collect()) == [0, 1]
    assert alerts.alerts(actions).count() == 6
    assert alerts.late_joins(alerts.with_watermark(actions)).count() == 0


def test_offsets_of_two_partitions_and_topics_stay_apart(spark):
    rows = [(topic, 7, partition, AT, f'{{"mid":"{topic}{partition}","ts":1709553600000}}'.encode())
            for topic in ("startup", "event") for partition in (0, 1)]
    records = spark.createDataFrame(rows, "topic string, offset bigint, partition int, timestamp timestamp, value binary")
    read = kafka_messages(records, ["startup", "event"])
    assert parse.parse_starts(read).select("mid").distinct().count() == 4


def orders(spark, rows):
    frame = spark.createDataFrame([(i, d, seq) for i, d, seq in rows], "id string, create_date string, seq bigint")
    return frame.select(*[c if c in frame.columns else F.lit(0 if c == "pos" else None).cast(
        {"pos": "int", "total_amount": "decimal(16,2)"}.get(c, "string")).alias(c) for c in T.ORDER_VERSION_COLUMNS])


def test_order_dates_of_any_text_survive_batches(spark, tmp_path):
    path, long = f"{tmp_path}/orders", "x" * 300
    T.upsert_orders(spark, orders(spark, [("1", "", 1), ("2", long, 2), ("3", "2024-03-04", 3)]), path)
    T.upsert_orders(spark, orders(spark, [("4", "", 4), ("3", "a/b", 5)]), path)
    found = {(r["id"], r["create_date"]) for r in T.read_orders(spark, path).collect()}
    assert found == {("1", ""), ("2", long), ("4", ""), ("3", "a/b")}
    T.write_orders(orders(spark, [("3", "2024-03-05", 6)]), path)
    assert [(r["id"], r["create_date"]) for r in T.read_orders(spark, path).collect()] == [("3", "2024-03-05")]


def test_day_before_is_found_past_an_odd_date(spark):
    daily = spark.createDataFrame([("dau", "2024-03-04", 2.0), ("dau", "2024-03-04x", 9.0), ("dau", "2024-03-05", 3.0)],
                                  "metric string, log_date string, value double")
    found = {r["log_date"]: r["previous"] for r in reports.day_over_day(daily).collect()}
    assert found == {"2024-03-04": None, "2024-03-04x": None, "2024-03-05": 2.0}


def test_rebuilt_days_without_starts_end_up_empty(spark, tmp_path):
    from shoppulse.plans.tables import backfill_dau

    def starts(*days):
        return messages(spark, [f'{{"mid":"m","ts":{int(dt.datetime(2024, 3, d, 12, tzinfo=dt.UTC).timestamp()) * 1000}}}'
                                for d in days])

    backfill_dau(spark, starts(4, 5, 6), str(tmp_path), "2024-03-04", "2024-03-06")
    backfill_dau(spark, starts(4), str(tmp_path), "2024-03-04", "2024-03-05")
    assert sorted(r["log_date"] for r in T.read_dau(spark, f"{tmp_path}/dau").collect()) == ["2024-03-04", "2024-03-06"]


def test_archive_holds_json_lines(spark, tmp_path):
    posts = spark.createDataFrame([(1, AT, "10.0.0.1", '{"type":"startup","note":"tab\\there}"}')], LOG_POST_SCHEMA)
    accepted = collector.accepted_logs(posts)
    T.archive_logs(accepted, f"{tmp_path}/archive")
    assert [r["post_id"] for r in spark.read.json(f"{tmp_path}/archive").collect()] == [1]
    assert [r["value"] for r in T.read_archive(spark, f"{tmp_path}/archive").collect()] == [
        r["value"] for r in accepted.collect()]


def test_interval_split_over_two_batches_keeps_its_earliest_start(spark, tmp_path):
    from shoppulse.streaming import dau_stream

    def batch(seq, ts, second):
        return spark.createDataFrame([(seq, 0, AT + dt.timedelta(seconds=second), None, f'{{"mid":"m","ts":{ts}}}')], TOPIC_SCHEMA)

    noon = 1709553600000
    for number, rows in enumerate([batch(1, noon + 5, 1), batch(2, noon + 2, 9), batch(3, noon + 1, 11)]):
        dau_stream.process_batch(rows, number, str(tmp_path))
    assert [r["ts"] for r in dau_stream.read_dau_table(spark, str(tmp_path)).collect()] == [noon + 2]
