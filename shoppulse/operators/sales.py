"""Sale detail: one wide row per order line with order, buyer and product fields, and the
search, paging and share reports over it.

The detail is a star join: order lines to the order table on the order id, then left joins to
the user and product dimensions. The joins are plain equi-joins; adaptive execution picks a
broadcast only when a side's measured size is under the threshold, and splits skewed keys
(a few products take a large share of lines) in sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.words import contains_all, has_all_words

SALE_DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age", "user_level",
    "sku_price", "sku_name", "sku_tm_id", "dt", "sku_num",
]
PAGE_SIZES = (10, 20, 50, 100)
# Buyer age bands of the share report, by whole years.
AGE_BANDS = ("under 20", "20 to 30", "over 30", "unknown")


def whole_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on`` (both dates); null when either is unknown."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    o = orders.select(F.col("id").alias("_oid"), F.col("user_id"), F.col("create_date").alias("dt"))
    u = users.select(F.col("id").cast("string").alias("_uid"), F.col("gender").alias("user_gender"),
                     F.col("user_level").try_cast("int").alias("user_level"), F.col("birthday"))
    s = skus.select(F.col("id").alias("_sid"), F.col("sku_name"), F.col("tm_id").cast("string").alias("sku_tm_id"),
                    F.col("price").cast("decimal(16,2)").alias("sku_price"))
    ln = lines.select(F.col("id"), F.col("order_id").cast("string").alias("_order_key"), F.col("sku_id"),
                      F.col("sku_num"))
    joined = (ln.join(o, ln["_order_key"] == o["_oid"], "inner")
              .join(u, F.col("user_id") == u["_uid"], "left")
              .join(s, F.col("sku_id") == s["_sid"], "left"))
    return joined.select(
        F.col("id").cast("string").alias("order_detail_id"),
        F.col("_oid").alias("order_id"),
        "user_id",
        F.col("sku_id").cast("string").alias("sku_id"),
        "user_gender",
        whole_years(F.col("birthday"), F.try_to_date(F.col("dt"))).alias("user_age"),
        "user_level", "sku_price", "sku_name", "sku_tm_id", "dt", "sku_num",
    )


def search_hits(detail: DataFrame, date: str, keyword: str = "") -> DataFrame:
    """Rows of ``date`` whose product name holds every word of ``keyword``."""
    return detail.where((F.col("dt") == date) & has_all_words(F.col("sku_name"), keyword))


def check_page(offset: int, size: int) -> None:
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if offset < 0:
        raise ValueError("offset must be >= 0")


def page(hits: DataFrame, offset: int, size: int, before: int = 0) -> DataFrame:
    """Hits ``offset + 1`` .. ``offset + size`` in order_detail_id order, numbered from 1.

    ``before`` is the number of earlier hits that ``hits`` leaves out.
    Planned as a bounded top-k (take-ordered) per task, never a global sort of all hits.
    """
    check_page(offset, size)
    top = hits.orderBy("order_detail_id").offset(offset - before).limit(size)
    w = Window.orderBy("order_detail_id")
    return top.select((F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("row_no"),
                      "order_detail_id", "sku_name", "sku_price", "sku_num", "dt")


def share(hits: DataFrame, name: Column) -> DataFrame:
    """Count and percent of hits per group; the total is a scalar subquery over the groups."""
    grouped = hits.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("value"))
    total = grouped.select(F.sum("value")).scalar()
    return grouped.withColumn("pct", F.lit(100.0) * F.col("value") / total)


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit(AGE_BANDS[3]))
            .when(age < 20, F.lit(AGE_BANDS[0]))
            .when(age <= 30, F.lit(AGE_BANDS[1]))
            .otherwise(F.lit(AGE_BANDS[2])))


def user_sku_daily(detail: DataFrame) -> DataFrame:
    """Per buyer, product and day: units, distinct orders and amount bought."""
    return detail.groupBy("user_id", "sku_id", "dt").agg(
        F.sum("sku_num").cast("bigint").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(18,2)").alias("order_amount"),
    )


def brand_share(detail: DataFrame, keyword: str = "", date: str | None = None) -> DataFrame:
    """Per date and product brand: search hits and their percentage of the date's hits."""
    hits = detail.where(has_all_words(F.col("sku_name"), keyword))
    hits = hits if date is None else hits.where(F.col("dt") == date)
    brands = hits.groupBy("dt", F.col("sku_tm_id").alias("name")).agg(F.count("*").alias("value"))
    total = F.sum("value").over(Window.partitionBy("dt"))
    return brands.withColumn("pct", F.lit(100.0) * F.col("value") / total)


def sale_report(detail: DataFrame, keyword: str = "", offset: int = 0, size: int = 10) -> DataFrame:
    """Per date the whole answer of a search: total, one page of hits, counts by age band and gender.

    The keyword may match inside words. Hits are counted before their date brings them together,
    and of a date's hits each task passes on at most ``offset + size`` for the page.
    """
    check_page(offset, size)
    hits = detail.where(contains_all(F.col("sku_name"), keyword))
    band, gender = age_band(F.col("user_age")), F.col("user_gender")
    place = F.array_position(F.array(*[F.lit(b) for b in AGE_BANDS]), band).cast("int")
    groups = hits.groupBy("dt", place.alias("place"), band.alias("band"), gender).agg(F.count("*").alias("n"))

    def bar(chart: int, place: Column, name: Column) -> Column:
        return F.struct(F.lit(chart).alias("chart"), place.alias("place"), name.alias("name"), F.col("n"))

    # Each group counts once for its age band and once for its gender.
    charts = groups.select("dt", F.inline(F.array(
        bar(0, F.col("place"), F.col("band")), bar(1, F.when(gender.isNull(), 1).otherwise(0), gender))))
    bars = charts.groupBy("dt", "chart", "place", "name").agg(F.sum("n").alias("value"))

    def options(chart: int) -> Column:
        own = F.when(F.col("chart") == chart, F.struct("place", "name", "value"))
        return F.struct(F.transform(F.array_sort(F.collect_list(own)), lambda b: F.struct(
            b["name"].alias("name"), b["value"].alias("value"))).alias("options"))

    stats = bars.groupBy("dt").agg(F.sum(F.when(F.col("chart") == 0, F.col("value"))).alias("total"),
                                   F.array(options(0), options(1)).alias("stat"))
    number = F.row_number().over(Window.partitionBy("dt").orderBy("order_detail_id"))
    fields = [c for c in SALE_DETAIL_COLUMNS if c != "sku_num"]
    pages = (hits.withColumn("_n", number).where((F.col("_n") <= offset + size) & (F.col("_n") > offset))
             .groupBy("dt").agg(F.array_sort(F.collect_list(F.struct("_n", F.struct(*fields).alias("hit")))).alias("page")))
    rows = F.transform(F.coalesce("page", F.array()), lambda p: p["hit"])
    return stats.join(pages, "dt", "left").select("dt", "total", rows.alias("detail"), "stat")


def product_conversion(actions: DataFrame, detail: DataFrame) -> DataFrame:
    """Per day and product: clicks, favourites and cart adds in the app, orders and units sold.

    Both inputs are aggregated on their own before they meet, so a very popular product costs one
    row per task.
    """
    did = {"clicks": "clickItem", "favors": "addFavor", "carts": "addCart"}
    acts = (actions.where(F.col("itemid").isNotNull() & F.col("evid").isin(*did.values()))
            .groupBy(F.col("log_date").alias("dt"), F.col("itemid").alias("sku_id"))
            .agg(*[F.count_if(F.col("evid") == evid).alias(name) for name, evid in did.items()]))
    sold = detail.groupBy("dt", "sku_id").agg(F.count_distinct("order_id").alias("orders"),
                                              F.sum("sku_num").alias("units"))
    counts = [*did, "orders", "units"]
    both = acts.unionByName(sold, allowMissingColumns=True).groupBy("dt", "sku_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    pct = F.when(F.col("clicks") > 0, F.lit(100.0) * F.col("orders") / F.col("clicks"))
    return both.withColumn("order_pct", pct)


def last_actions(sold: DataFrame, actions: DataFrame) -> DataFrame:
    """For each order line the buyer's last app action on its product, at or before the order.

    ``sold`` has order_detail_id, dt, user_id, sku_id and create_time. Lines and actions of a buyer
    and product are sorted by time together, and one pass carries the latest action along, so no
    line meets all of its actions. Lines without a buyer have nothing to match and skip the sort.
    """
    lines = sold.select("order_detail_id", "dt", F.col("user_id").alias("uid"), F.col("sku_id").alias("itemid"),
                        F.unix_millis("create_time").alias("at"), F.lit(1).alias("is_line"))
    matchable = F.col("uid").isNotNull() & F.col("itemid").isNotNull()
    acts = actions.where(matchable).select("uid", "itemid", F.col("ts").alias("at"), F.lit(0).alias("is_line"), "seq",
                                           F.struct("evid", "ts", "mid").alias("action"))
    until_now = (Window.partitionBy("uid", "itemid").orderBy("at", "is_line", "seq")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = lines.where(matchable).unionByName(acts, allowMissingColumns=True)
    matched = both.withColumn("action", F.last("action", ignorenulls=True).over(until_now)).where("is_line = 1")
    every = matched.unionByName(lines.where(~matchable), allowMissingColumns=True)
    return every.select("order_detail_id", "dt", "action.evid", F.col("action.ts").alias("action_ts"), "action.mid",
                        (F.col("at") - F.col("action.ts")).alias("wait_ms"))
