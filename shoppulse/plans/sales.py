"""Sale-detail jobs: the wide detail table, keyword search, paging, shares, per-buyer totals.

Search parameters: ``date`` defaults to the latest order date, ``keyword`` to the empty
string, which matches every row of the date. ``catalogue`` is a folder that ``build_catalogue``
filled; a search without one builds its own first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import sales as S
from shoppulse.plans.common import VALID_ACTIONS_SQL, actions, latest_value
from shoppulse.plans.orders import KEPT_ENTRIES_SQL, ORDER_ROWS_SQL, orders_table
from shoppulse.session import job_dir
from shoppulse.sinks import sale_catalogue as C
from shoppulse.sinks import tables as T
from shoppulse.sources import read_table


def _detail(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = orders_table(spark, data_dir)
    detail = S.sale_detail(read_table(spark, data_dir, "order_detail"), orders,
                           read_table(spark, data_dir, "user_info"), read_table(spark, data_dir, "sku_info"))
    return detail, orders


def sale_detail(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One wide row per order line that has an order: order, buyer and product fields.

    Writes the sale detail table partitioned by dt under ``target`` (default: a new folder of
    the checkpoint root) and returns the stored rows.
    """
    path = target.rstrip("/") if target else f"{job_dir(spark, 'sale_detail')}/sale_detail"
    T.write_sale_detail(_detail(spark, data_dir)[0], path)
    return T.read_sale_detail(spark, path, S.SALE_DETAIL_COLUMNS)


_DETAIL_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL},
detail AS (
  SELECT CAST(l.id AS VARCHAR) AS order_detail_id, o.id AS order_id, o.user_id,
         CAST(l.sku_id AS VARCHAR) AS sku_id, u.gender AS user_gender,
         CAST(year(TRY_CAST(o.create_date AS DATE)) - year(u.birthday)
              - CASE WHEN month(TRY_CAST(o.create_date AS DATE)) < month(u.birthday)
                       OR (month(TRY_CAST(o.create_date AS DATE)) = month(u.birthday)
                           AND day(TRY_CAST(o.create_date AS DATE)) < day(u.birthday)) THEN 1 ELSE 0 END
              AS INTEGER) AS user_age,
         TRY_CAST(u.user_level AS INTEGER) AS user_level, CAST(s.price AS DECIMAL(16,2)) AS sku_price,
         s.sku_name, CAST(s.tm_id AS VARCHAR) AS sku_tm_id, o.create_date AS dt, l.sku_num
  FROM order_detail l
  JOIN orders o ON CAST(l.order_id AS VARCHAR) = o.id
  LEFT JOIN user_info u ON CAST(u.id AS VARCHAR) = o.user_id
  LEFT JOIN sku_info s ON s.id = l.sku_id
),
params AS (SELECT max(create_date) AS d, '' AS k FROM orders),
hits AS (
  SELECT detail.* FROM detail, params
  WHERE dt = params.d
    AND (len(list_filter(regexp_split_to_array(lower(params.k), '[^\\p{{L}}\\p{{N}}]+'), lambda w: w <> '')) = 0
         OR list_has_all(list_filter(regexp_split_to_array(lower(sku_name), '[^\\p{{L}}\\p{{N}}]+'), lambda w: w <> ''),
                         list_filter(regexp_split_to_array(lower(params.k), '[^\\p{{L}}\\p{{N}}]+'), lambda w: w <> '')))
)"""

SALE_DETAIL_SQL = f"{_DETAIL_SQL} SELECT * FROM detail"


def build_catalogue(spark: SparkSession, data_dir: str, target: str | None = None) -> str:
    """Store the sale detail with its search indexes in the new folder ``target``; returns its path."""
    root = target.rstrip("/") if target else f"{job_dir(spark, 'sale_catalogue')}/catalogue"
    C.write_catalogue(_detail(spark, data_dir)[0], root)
    return root


def _resolve(spark: SparkSession, data_dir: str, date: str | None, catalogue: str | None) -> tuple[str, str]:
    """The catalogue and the date to search."""
    if date is None:
        date = latest_value(orders_table(spark, data_dir), "create_date")
    return catalogue or build_catalogue(spark, data_dir), date


def sale_search(spark: SparkSession, data_dir: str, date: str | None = None, keyword: str = "",
                catalogue: str | None = None) -> DataFrame:
    """Sale-detail rows of a date whose product name holds all keyword words, with the hit count."""
    hits, total = C.search(spark, *_resolve(spark, data_dir, date, catalogue), keyword)
    return hits.withColumn("total", F.lit(total).cast("bigint"))


SALE_SEARCH_SQL = f"{_DETAIL_SQL} SELECT *, count(*) OVER () AS total FROM hits"


def sale_page(spark: SparkSession, data_dir: str, date: str | None = None, keyword: str = "",
              offset: int = 0, size: int = 10, catalogue: str | None = None) -> DataFrame:
    """One page of search hits in order-line id order; reads only the id ranges that hold the page."""
    S.check_page(offset, size)
    hits, before = C.search_page(spark, *_resolve(spark, data_dir, date, catalogue), keyword, offset, size)
    return S.page(hits, offset, size, before)


SALE_PAGE_SQL = f"""{_DETAIL_SQL}
SELECT row_number() OVER (ORDER BY order_detail_id) AS row_no, order_detail_id, sku_name, sku_price, sku_num, dt
FROM hits ORDER BY order_detail_id LIMIT 10
"""


def sale_gender_share(spark: SparkSession, data_dir: str, date: str | None = None, keyword: str = "",
                      catalogue: str | None = None) -> DataFrame:
    """Search hits by buyer gender, as stored: count and percent."""
    hits, _ = C.search(spark, *_resolve(spark, data_dir, date, catalogue), keyword)
    return S.share(hits, F.col("user_gender"))


SALE_GENDER_SHARE_SQL = f"""{_DETAIL_SQL}
SELECT user_gender AS name, count(*) AS value, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM hits GROUP BY user_gender
"""


def sale_age_share(spark: SparkSession, data_dir: str, date: str | None = None, keyword: str = "",
                   catalogue: str | None = None) -> DataFrame:
    """Search hits by buyer age band: count and percent."""
    hits, _ = C.search(spark, *_resolve(spark, data_dir, date, catalogue), keyword)
    return S.share(hits, S.age_band(F.col("user_age")))


SALE_AGE_SHARE_SQL = f"""{_DETAIL_SQL}
SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under 20'
            WHEN user_age <= 30 THEN '20 to 30' ELSE 'over 30' END AS name,
       count(*) AS value, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM hits GROUP BY 1
"""


def sale_user_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, product and day: units, distinct orders and amount."""
    return S.user_sku_daily(_detail(spark, data_dir)[0])


SALE_USER_SKU_DAILY_SQL = f"""{_DETAIL_SQL}
SELECT user_id, sku_id, dt, CAST(sum(sku_num) AS BIGINT) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(sum(sku_price * sku_num) AS DECIMAL(18,2)) AS order_amount
FROM detail GROUP BY ALL
"""


def sale_brand_share(spark: SparkSession, data_dir: str, keyword: str = "", date: str | None = None) -> DataFrame:
    """Search hits of every date (or of one) by product brand: count and percent of the date's hits."""
    return S.brand_share(_detail(spark, data_dir)[0], keyword, date)


SALE_BRAND_SHARE_SQL = f"""{_DETAIL_SQL}
SELECT dt, sku_tm_id AS name, count(*) AS value, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dt) AS pct
FROM detail GROUP BY dt, sku_tm_id
"""

_STAT_TYPE = "array<struct<options:array<struct<name:string,value:bigint>>>>"
_HIT_TYPE = ("order_detail_id:string,order_id:string,user_id:string,sku_id:string,user_gender:string,user_age:int,"
             "user_level:int,sku_price:decimal(16,2),sku_name:string,sku_tm_id:string,dt:string")
ANSWER_TYPE = f"struct<total:bigint,stat:{_STAT_TYPE},detail:array<struct<{_HIT_TYPE}>>>"


def sale_report(spark: SparkSession, data_dir: str, keyword: str = "", offset: int = 0, size: int = 10,
                date: str | None = None, target: str | None = None) -> DataFrame:
    """The sales page's whole answer per date: hit count, one page of hits, age and gender counts.

    Stores the sale detail, searches the stored rows (only the partition of ``date`` if given), and
    stores each date's answer as the JSON object to serve, all under ``target`` (default: a new
    folder of the checkpoint root). Returns the stored answers as columns.
    """
    root = target.rstrip("/") if target else job_dir(spark, "sale_report")
    T.write_sale_detail(_detail(spark, data_dir)[0], f"{root}/sale_detail")
    detail = T.read_sale_detail(spark, f"{root}/sale_detail", S.SALE_DETAIL_COLUMNS, date)
    T.write_sale_answers(S.sale_report(detail, keyword, offset, size), f"{root}/answers", date)
    answers = T.read_sale_answers(spark, f"{root}/answers")
    answers = answers if date is None else answers.where(F.col("dt") == date)
    parsed = answers.select("dt", F.from_json("answer", ANSWER_TYPE).alias("a"))
    return parsed.select("dt", "a.total", "a.detail", "a.stat")


SALE_REPORT_SQL = f"""{_DETAIL_SQL},
bands AS (
  SELECT dt, CASE WHEN user_age IS NULL THEN 4 WHEN user_age < 20 THEN 1 WHEN user_age <= 30 THEN 2 ELSE 3 END AS place,
         count(*) AS value FROM detail GROUP BY ALL
),
ages AS (
  SELECT dt, list(struct_pack(name := ['under 20', '20 to 30', 'over 30', 'unknown'][place], value := value)
                  ORDER BY place) AS options FROM bands GROUP BY dt
),
genders AS (
  SELECT dt, list(struct_pack(name := user_gender, value := value) ORDER BY user_gender NULLS LAST) AS options
  FROM (SELECT dt, user_gender, count(*) AS value FROM detail GROUP BY ALL) GROUP BY dt
),
pages AS (
  SELECT dt, count(*) AS total,
         list(struct_pack(order_detail_id := order_detail_id, order_id := order_id, user_id := user_id, sku_id := sku_id,
                          user_gender := user_gender, user_age := user_age, user_level := user_level,
                          sku_price := sku_price, sku_name := sku_name, sku_tm_id := sku_tm_id, dt := dt)
              ORDER BY order_detail_id)[1:10] AS detail FROM detail GROUP BY dt
)
SELECT p.dt, p.total, p.detail, [struct_pack(options := a.options), struct_pack(options := g.options)] AS stat
FROM pages p JOIN ages a USING (dt) JOIN genders g USING (dt)
"""


def product_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product: clicks, favourites and cart adds against orders and units sold."""
    return S.product_conversion(actions(spark, data_dir), _detail(spark, data_dir)[0])


PRODUCT_CONVERSION_DAILY_SQL = f"""{_DETAIL_SQL}, {VALID_ACTIONS_SQL},
counted AS (
  SELECT log_date AS dt, itemid AS sku_id, evid, NULL AS order_id, 0 AS sku_num FROM actions
  WHERE itemid IS NOT NULL AND evid IN ('clickItem', 'addFavor', 'addCart')
  UNION ALL
  SELECT dt, sku_id, 'sale', order_id, sku_num FROM detail
)
SELECT dt, sku_id, count(*) FILTER (evid = 'clickItem') AS clicks, count(*) FILTER (evid = 'addFavor') AS favors,
       count(*) FILTER (evid = 'addCart') AS carts, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units,
       CASE WHEN count(*) FILTER (evid = 'clickItem') > 0
            THEN 100.0 * count(DISTINCT order_id) / count(*) FILTER (evid = 'clickItem') END AS order_pct
FROM counted GROUP BY dt, sku_id
"""


def sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buyer's last app action on each bought product before the order, and the time between."""
    orders = orders_table(spark, data_dir).select(F.col("id").alias("order"), "user_id", F.col("create_date").alias("dt"))
    lines = read_table(spark, data_dir, "order_detail").select(
        F.col("id").cast("string").alias("order_detail_id"), F.col("order_id").cast("string").alias("order"),
        F.col("sku_id").cast("string").alias("sku_id"), "create_time")
    return S.last_actions(lines.join(orders, "order"), actions(spark, data_dir))


SALE_ATTRIBUTION_SQL = f"""{_DETAIL_SQL}, {VALID_ACTIONS_SQL},
sold AS (
  SELECT d.order_detail_id, d.dt, d.user_id, d.sku_id, epoch_us(l.create_time) AS at
  FROM detail d JOIN order_detail l ON CAST(l.id AS VARCHAR) = d.order_detail_id
),
before AS (
  SELECT s.order_detail_id, a.evid, a.ts, a.mid FROM sold s JOIN actions a
    ON a.uid = s.user_id AND a.itemid = s.sku_id AND a.ts * 1000 <= s.at
  QUALIFY row_number() OVER (PARTITION BY s.order_detail_id ORDER BY a.ts DESC, a.seq DESC) = 1
)
SELECT s.order_detail_id, s.dt, b.evid, b.ts AS action_ts, b.mid, CAST(floor(s.at / 1000) AS BIGINT) - b.ts AS wait_ms
FROM sold s LEFT JOIN before b USING (order_detail_id)
"""
