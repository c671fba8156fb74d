"""The file merge of the live tables keeps their rows."""

from shoppulse.plans import activity, orders, streams


def test_compaction_reports_every_stored_row(spark, small_dir):
    found = streams.stored_table_compaction(spark, small_dir).collect()
    assert all(1 <= r["files_after"] <= r["files_before"] for r in found)
    dau = {r["day"]: r["n_rows"] for r in found if r["table_name"] == "dau"}
    assert dau == {r["log_date"]: r["dau"] for r in activity.dau_total(spark, small_dir).collect()}
    stored = sum(r["n_rows"] for r in found if r["table_name"] == "orders")
    assert stored == orders.orders_table(spark, small_dir).count()
