"""Report store and search answers over small made-up tables."""

from pyspark.sql import functions as F

from shoppulse.operators import sales as S
from shoppulse.operators.activity import DAU_COLUMNS
from shoppulse.operators.orders import ORDER_TABLE_COLUMNS
from shoppulse.plans.tables import store_reports
from shoppulse.sinks import tables as T


def rows(spark, columns, types, values):
    """Rows with only some columns filled."""
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(v.get(c) for c in columns) for v in values], schema)


def orders(spark, values):
    types = {"total_amount": "double", "seq": "bigint", "pos": "int"}
    return rows(spark, ORDER_TABLE_COLUMNS + ["seq", "pos"], types, values).withColumn(
        "total_amount", F.col("total_amount").cast("decimal(16,2)"))


def test_a_rerun_replaces_only_its_dates(spark, tmp_path):
    root = str(tmp_path)
    dau = rows(spark, DAU_COLUMNS, {"ts": "bigint"}, [
        {"mid": "a", "log_date": "2024-03-04", "log_hour": "09", "ts": 1},
        {"mid": "a", "log_date": "2024-03-05", "log_hour": "10", "ts": 2}])
    T.write_dau(dau, f"{root}/dau")
    T.write_first_seen(dau.where("ts = 1"), f"{root}/first_seen")
    T.write_orders(orders(spark, [
        {"id": "1", "create_date": "2024-03-05", "create_hour": "10", "total_amount": 5.0, "seq": 1, "pos": 1},
        {"id": "2", "create_date": "2024-03-05", "create_hour": "late", "total_amount": 2.0, "seq": 2, "pos": 1},
        {"id": "3", "create_date": "2024-3-6", "create_hour": "10", "total_amount": 1.0, "seq": 3, "pos": 1},
        {"id": "4", "create_date": "2024-03-07", "create_hour": "10", "seq": 4, "pos": 1}]), f"{root}/orders")
    store_reports(spark, root)

    def stored():
        found = T.read_reports(spark, f"{root}/reports").collect()
        return {(r["report_date"], r["metric"], r["hour"]): (r["today"], r["yesterday"], r["total"]) for r in found}

    first = stored()
    assert len(first) == 3 * 72
    assert first["2024-03-05", "dau", "09"] == (0, 1, 1) and first["2024-03-05", "dau", "10"] == (1, 0, 1)
    assert first["2024-03-05", "new_mid", "09"] == (0, 1, 0)
    assert first["2024-03-05", "order_amount", "10"] == (5, 0, 7)
    assert first["2024-03-07", "order_amount", "10"] == (0, 0, None)

    T.write_dau(dau.where("ts = 1").withColumn("log_hour", F.lit("11")), f"{root}/dau")
    store_reports(spark, root, ["2024-03-05"])
    second = stored()
    assert second["2024-03-05", "dau", "11"] == (0, 1, 1)
    assert {k: v for k, v in second.items() if k[0] != "2024-03-05"} == {
        k: v for k, v in first.items() if k[0] != "2024-03-05"}


def test_keyword_matches_inside_words_and_literally(spark):
    names = ["Red Phone 5%", "telephone", None, "PHONES_x", "red"]
    detail = rows(spark, S.SALE_DETAIL_COLUMNS, {"user_age": "int", "sku_num": "bigint"}, [
        {"order_detail_id": str(i), "sku_name": n, "dt": "d", "user_age": 20 * i, "user_gender": g}
        for i, (n, g) in enumerate(zip(names, ["M", None, "F", "F", "M"]))])

    def hits(keyword, **page):
        found = S.sale_report(detail, keyword, **page).collect()
        return [(r["total"], [h["order_detail_id"] for h in r["detail"]]) for r in found]

    assert hits("phone") == [(3, ["0", "1", "3"])]
    assert hits(" RED  5% ") == [(1, ["0"])]
    assert hits("_") == [(1, ["3"])]
    assert hits("") == [(5, ["0", "1", "2", "3", "4"])]
    assert hits("phone", offset=10) == [(3, [])]
    assert hits("nothing") == []
    stat = S.sale_report(detail, "phone").first()["stat"]
    assert [[tuple(o) for o in s["options"]] for s in stat] == [
        [("under 20", 1), ("20 to 30", 1), ("over 30", 1)], [("F", 1), ("M", 1), (None, 1)]]
