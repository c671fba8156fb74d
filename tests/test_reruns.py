"""Jobs that run again on their tables, with the same input and with another one, leave exactly the last run's rows."""

import pytest

from shoppulse.plans import sales, tables
from shoppulse.sources import read_table
from shoppulse.sources.tables import TABLE_SCHEMAS
from tests import compare as C

JOBS = [(tables.alert_sink, "alerts"), (tables.dau_backfill, "dau"), (sales.sale_detail, ""),
        (tables.daily_report_store, "reports"), (tables.daily_report_store, "first_seen")]


@pytest.fixture(scope="module")
def emptied(spark, small_dir, tmp_path_factory):
    """The small tables with only the first seventh of each feed."""
    folder = str(tmp_path_factory.mktemp("emptied"))
    for name in TABLE_SCHEMAS:
        table = read_table(spark, small_dir, name)
        if "seq" in table.columns:
            low, high = table.selectExpr("min(seq)", "max(seq)").first()
            table = table.where(table.seq <= low + (high - low) // 7)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, folder", JOBS, ids=[f"{job.__name__}-{folder}" for job, folder in JOBS])
def test_a_plain_read_finds_only_the_last_run(spark, small_dir, emptied, tmp_path, job, folder):
    def run(data_dir, target, **dates):
        job(spark, data_dir, target=str(tmp_path / target), **dates)
        return C.spark_rows(spark.read.parquet(str(tmp_path / target / folder)))

    # A backfill replaces the dates that it is given.
    dates = {"first": "2000-01-01", "last": "2100-01-01"} if job is tables.dau_backfill else {}
    whole = run(small_dir, "one", **dates)
    assert run(small_dir, "one", **dates) == whole
    part = run(emptied, "two", **dates)
    assert run(emptied, "one", **dates) == part and len(part) < len(whole)
    assert run(small_dir, "one", **dates) == whole


def test_a_search_without_hits_clears_old_answers(spark, small_dir, tmp_path):
    def dates(**search):
        return {r["dt"] for r in sales.sale_report(spark, small_dir, target=str(tmp_path), **search).collect()}

    found = sorted(dates())
    assert dates(keyword="no such product", date=found[0]) == set()
    assert {r["dt"] for r in spark.read.parquet(f"{tmp_path}/answers").collect()} == set(found[1:])
    assert dates(keyword="no such product") == set()
    assert spark.read.parquet(f"{tmp_path}/answers").count() == 0
