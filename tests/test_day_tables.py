"""Day tables: a day is switched at once, plain reads see only current rows, and replaced folders go in time."""

import os

import pytest

from shoppulse.operators.orders import ORDER_TABLE_COLUMNS
from shoppulse.sinks import day_tables as D
from shoppulse.sinks import tables as T

SCHEMA = "id string, day_key string"


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def stored(df):
    return sorted(map(tuple, df.select("id", "day_key").collect()))


def test_days_are_added_replaced_and_dropped(spark, tmp_path):
    table = str(tmp_path / "it's a table")
    assert stored(D.read_days(spark, table, SCHEMA)) == []
    D.write_days(rows(spark, ("a", "2024-03-04"), ("b", "other")), table, SCHEMA)
    D.write_days(rows(spark, ("c", "2024-03-05")), table, SCHEMA, ["2024-03-04", "2024-03-05"])
    assert stored(D.read_days(spark, table, SCHEMA)) == [("b", "other"), ("c", "2024-03-05")]
    assert stored(D.read_days(spark, table, SCHEMA, ["other"])) == [("b", "other")]
    D.add_rows(rows(spark, ("d", "other"), ("e", "2024-03-06")), table, SCHEMA)
    current = [("b", "other"), ("c", "2024-03-05"), ("d", "other"), ("e", "2024-03-06")]
    assert stored(D.read_days(spark, table, SCHEMA)) == current
    # Any other reader of the catalog table, in another session too, finds the same rows.
    assert stored(spark.newSession().table(D.table_name(spark, table, SCHEMA))) == current
    # A table may be rewritten from its own rows.
    D.write_days(D.read_days(spark, table, SCHEMA).where("id = 'b'"), table, SCHEMA)
    assert stored(D.read_days(spark, table, SCHEMA)) == [("b", "other")]


def test_only_own_replaced_folders_are_removed(spark, tmp_path, monkeypatch):
    table, day = str(tmp_path / "table"), "2024-03-04"
    D.write_days(rows(spark, ("earlier run", day)), table, SCHEMA)
    replaced = D.Replaced()
    for name in "abc":
        D.write_days(rows(spark, (name, day)), table, SCHEMA, [day], replaced)
    assert len(os.listdir(table)) == 4
    monkeypatch.setattr(D, "GRACE_SECONDS", -1)
    D.write_days(rows(spark, ("d", day)), table, SCHEMA, [day], replaced)
    left = [folder for folder in os.listdir(table) if os.path.exists(f"{table}/{folder}/day_key={day}")]
    assert len(left) == 2
    assert stored(D.read_days(spark, table, SCHEMA)) == [("d", day)]


def test_a_table_missing_in_the_catalog_is_refused(spark, tmp_path):
    table = str(tmp_path / "table")
    D.write_days(rows(spark, ("a", "other")), table, SCHEMA)
    spark.sql(f"DROP TABLE {D.table_name(spark, table, SCHEMA)}")
    with pytest.raises(ValueError, match="lasting catalog"):
        D.read_days(spark, table, SCHEMA)
    # Writing the whole table needs no old rows.
    D.write_days(rows(spark, ("b", "2024-03-04")), table, SCHEMA)
    assert stored(D.read_days(spark, table, SCHEMA)) == [("b", "2024-03-04")]


def test_a_lookup_of_random_ids_skips_files_that_lack_them(spark, tmp_path):
    """Every day holds ids from the whole range, so only the Bloom filters tell the days apart."""
    table, days = str(tmp_path / "orders"), [f"2024-03-{day:02}" for day in range(1, 9)]
    fields = {"id": "sha2(cast(id as string), 256)", "total_amount": "cast(1 as decimal(16,2))",
              "create_date": f"element_at(array({','.join(map(repr, days))}), cast(id % 8 as int) + 1)"}
    orders = spark.range(4000).selectExpr(*[f"{fields.get(c, 'cast(null as string)')} as {c}" for c in ORDER_TABLE_COLUMNS],
                                          "id as seq", "0 as pos")
    T.write_orders(orders, table)
    # Three orders of the second day and one that was never stored.
    wanted = spark.createDataFrame([(1,), (9,), (17,), (5000,)], "n int").selectExpr("sha2(cast(n as string), 256) as id")
    found = T.stored_ids(spark, table, wanted)
    assert {r["day_key"] for r in found.collect()} == {days[1]} and found.count() == 3
    plan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    read = plan.metrics().apply("numOutputRows").value()
    assert 0 < read <= 1000, read
