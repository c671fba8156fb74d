"""Searches and pages of the sale catalogue against a plain filter over all rows."""

import datetime as dt
import decimal

import pytest

from shoppulse.operators import sales as S
from shoppulse.plans import sales
from shoppulse.sinks import sale_catalogue as C

# Product names made up for the test.
NAMES = {"1": "Red Crème  lamp", "2": "red LAMP (tall)", "3": "tall chair", "4": None, "5": "", "6": "redlamp"}
DAYS = ["2024-03-04", "2024-03-05", "soon", "later", None]
DETAIL = ("order_detail_id string, order_id string, user_id string, sku_id string, user_gender string, user_age int, "
          "user_level int, sku_price decimal(16,2), sku_name string, sku_tm_id string, dt string, sku_num bigint")


def detail_rows(spark, n=3000):
    """Half of all lines are of product 3, which is also the only one sold on early ids."""
    rows = []
    for i in range(n):
        sku = "3" if i % 2 or i < 400 else str(1 + i // 2 % 6)
        rows.append((f"{i:06d}", f"o{i // 3}", "u", sku, "F", 20, 1, decimal.Decimal("1.50"), NAMES[sku], "9", DAYS[i // 7 % 5], i))
    return spark.createDataFrame(rows, DETAIL)


def opened_files(hits):
    """How many files of the ``lines`` table a search opens, by the scan's own count."""
    conf = hits.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run = hits.select("*")
        run.collect()
        leaves = run._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size())]
        return sum(s.metrics().get("numFiles").get().value() for s in scans
                   if s.nodeName().startswith("Scan parquet") and "order_detail_id" in s.simpleString(100))
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    detail = detail_rows(spark).persist()
    root = str(tmp_path_factory.mktemp("sales") / "catalogue")
    C.write_catalogue(detail, root, blocks=30)
    return detail, root


@pytest.mark.parametrize("keyword", ["", "  ", "lamp", "LAMP red", "tall", "crème", "redl", "lamp chair", "(tall)", "lamp lamp"])
@pytest.mark.parametrize("date", ["2024-03-05", "soon", "2024-03-09"])
def test_search_finds_what_a_filter_finds(spark, stored, keyword, date):
    detail, root = stored
    hits, total = C.search(spark, root, date, keyword)
    want = sorted(map(tuple, S.search_hits(detail, date, keyword).select(*S.SALE_DETAIL_COLUMNS).collect()))
    assert sorted(map(tuple, hits.collect())) == want and total == len(want)


@pytest.mark.parametrize("keyword", ["", "red"])
def test_pages_cover_all_hits_and_open_few_files(spark, stored, keyword):
    detail, root = stored
    date = "2024-03-04"
    want = sorted(r["order_detail_id"] for r in S.search_hits(detail, date, keyword).collect())
    for offset in (0, 10, len(want) // 2, len(want) - 3, len(want), len(want) + 50):
        hits, before = C.search_page(spark, root, date, keyword, offset, 10)
        page = S.page(hits, offset, 10, before).orderBy("row_no").collect()
        assert [r["order_detail_id"] for r in page] == want[offset:offset + 10]
        assert [r["row_no"] for r in page] == list(range(offset + 1, offset + 1 + len(page)))
        assert opened_files(hits) <= (2 if keyword == "" else 10)


def test_search_skips_blocks_without_the_product(spark, stored):
    _, root = stored
    every, _ = C.search(spark, root, "2024-03-04")
    lamps, _ = C.search(spark, root, "2024-03-04", "lamp")
    assert 0 < opened_files(lamps) < opened_files(every) < 15


def test_empty_catalogue_has_no_hits(spark, tmp_path):
    C.write_catalogue(detail_rows(spark, 0), str(tmp_path / "none"))
    hits, total = C.search(spark, str(tmp_path / "none"), "2024-03-04", "lamp")
    assert hits.count() == total == 0


def test_jobs_share_a_built_catalogue(spark, small_dir, tmp_path):
    root = sales.build_catalogue(spark, small_dir, str(tmp_path / "catalogue"))
    day = str(dt.date(2024, 3, 6))
    found = sales.sale_search(spark, small_dir, day, catalogue=root)
    shares = sales.sale_age_share(spark, small_dir, day, catalogue=root).collect()
    assert found.count() == sum(r["value"] for r in shares) == found.first()["total"]
    assert sales.sale_page(spark, small_dir, day, catalogue=root).count() == min(10, found.count())
