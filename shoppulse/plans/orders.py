"""Jobs over the change feed: entries, order messages, parsed orders, the order table, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.masking import mask_phone
from shoppulse.operators import changefeed as CF
from shoppulse.operators import orders as O
from shoppulse.session import job_dir
from shoppulse.sinks import tables as T
from shoppulse.sources import read_stream_input, read_table
from shoppulse.streaming import order_stream as OS
from shoppulse.streaming.runner import drain


def _binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binlog_entries")


def order_fields(spark: SparkSession, data_dir: str, dedup: bool = True) -> DataFrame:
    """seq, pos and the 18 order columns of every inserted order row."""
    return O.order_fields(CF.order_messages(_binlog(spark, data_dir), dedup))


def orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table as the order stream leaves it; copies of an entry cannot change it."""
    return O.order_table(order_fields(spark, data_dir, dedup=False))


def cdc_source(spark: SparkSession, data_dir: str, database: str = CF.ORDER_DATABASE) -> DataFrame:
    """Entries of one database: seq, table, entry and change type, commit time, row count."""
    return CF.entries_of(_binlog(spark, data_dir), database)


CDC_SOURCE_SQL = """
SELECT DISTINCT seq, table_name, entry_type, event_type, executed_at,
       CAST(coalesce(len(after_rows), 0) AS INTEGER) AS n_rows
FROM binlog_entries WHERE database = 'shop'
"""


def cdc_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-data INSERT entries on shop.order_info, each once."""
    return CF.kept_entries(_binlog(spark, data_dir))


KEPT_ENTRIES_SQL = """
kept AS (
  SELECT DISTINCT seq, executed_at, after_rows FROM binlog_entries
  WHERE database = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
),
msgs AS (
  SELECT seq, CAST(pos AS INTEGER) AS pos, after_rows[pos] AS columns
  FROM kept, generate_series(1, len(after_rows)) AS t(pos)
)"""

CDC_FILTER_SQL = f"WITH {KEPT_ENTRIES_SQL} SELECT seq, executed_at, CAST(coalesce(len(after_rows), 0) AS INTEGER) AS n_rows FROM kept"


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per changed row of the kept entries: seq, pos, name/value columns."""
    return CF.order_messages(_binlog(spark, data_dir))


CDC_FLATTEN_SQL = f"WITH {KEPT_ENTRIES_SQL} SELECT seq, pos, columns FROM msgs"


def cdc_row_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flattened row as one JSON object of its columns (a repeated name keeps its last value)."""
    msgs = CF.order_messages(_binlog(spark, data_dir))
    return msgs.select("seq", "pos", CF.row_json(F.col("columns")).alias("value"))


_JSON_SQL = f"""
WITH {KEPT_ENTRIES_SQL},
cells AS (
  SELECT seq, pos, i, columns[i].name AS name, columns[i].value AS value
  FROM msgs, generate_series(1, len(columns)) AS t(i)
),
last_cells AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq, pos, name ORDER BY i DESC) AS rn
                 FROM cells WHERE name IS NOT NULL) WHERE rn = 1
),
grouped AS (
  SELECT seq, pos, CAST(json_group_object(name, value) AS VARCHAR) AS value FROM last_cells GROUP BY seq, pos
),
objects AS (
  SELECT m.seq, m.pos, coalesce(g.value, '{{}}') AS value
  FROM msgs m LEFT JOIN grouped g ON g.seq = m.seq AND g.pos = m.pos
)"""

CDC_ROW_JSON_SQL = f"{_JSON_SQL} SELECT seq, pos, value FROM objects"


def order_cdc_capture(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Order messages: inserted order_info rows as JSON objects, with their entry seq and row pos.

    Runs the capture stream, which publishes them to the order topic under ``target`` (default: a
    new folder of the checkpoint root); a second run on one target goes on after the last entry.
    """
    root = target.rstrip("/") if target else job_dir(spark, "order_capture")
    drain(OS.start_capture(read_stream_input(spark, data_dir, "binlog_entries", root), root, {"availableNow": True}))
    return OS.read_order_topic(spark, root)


ORDER_CDC_CAPTURE_SQL = CDC_ROW_JSON_SQL


def order_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept order messages as typed rows; the quoted amount becomes decimal(16,2)."""
    return O.parse_orders(order_fields(spark, data_dir)).select("seq", "pos", *O.ORDER_FIELDS)


def _field_sql(name: str) -> str:
    return f"list_filter(columns, lambda c: c.name = '{name}')[-1].value AS {name}"


ORDER_ROWS_SQL = f"""
fields AS (SELECT seq, pos, {', '.join(_field_sql(f) for f in O.ORDER_FIELDS)} FROM msgs),
parsed AS (
  SELECT * REPLACE (TRY_CAST(total_amount AS DECIMAL(16,2)) AS total_amount) FROM fields
  WHERE id IS NOT NULL AND id <> '' AND strpos(create_time, ' ') > 0
),
clean AS (
  SELECT * REPLACE (substr(consignee_tel, 1, 4) || '*******' AS consignee_tel),
         split_part(create_time, ' ', 1) AS create_date,
         split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) AS create_hour
  FROM parsed
),
orders AS (
  SELECT {', '.join(O.ORDER_TABLE_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM clean
  ) WHERE rn = 1
)"""

ORDER_PARSE_SQL = f"WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL} SELECT seq, pos, {', '.join(O.ORDER_FIELDS)} FROM parsed"


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages with no id or no usable create_time, with the reason and the message JSON."""
    msgs = CF.order_messages(_binlog(spark, data_dir))
    fields = msgs.select("seq", "pos", CF.row_json(F.col("columns")).alias("value"),
                         *[CF.column_value(F.col("columns"), f).alias(f) for f in ("id", "create_time")])
    bad = fields.withColumn("reason", O.reject_reason(fields)).where(F.col("reason").isNotNull())
    return bad.select("seq", "pos", "reason", "value")


ORDER_REJECTS_SQL = f"""
{_JSON_SQL}, {ORDER_ROWS_SQL.split('parsed AS')[0].rstrip().rstrip(',')}
SELECT f.seq, f.pos,
       CASE WHEN f.id IS NULL OR f.id = '' THEN 'no_key' ELSE 'no_time' END AS reason, o.value
FROM fields f JOIN objects o ON o.seq = f.seq AND o.pos = f.pos
WHERE f.id IS NULL OR f.id = '' OR f.create_time IS NULL OR strpos(f.create_time, ' ') = 0
"""


def order_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and hour of each order message cut from its local create_time text."""
    f = order_fields(spark, data_dir).where(O.has_time(F.col("create_time")))
    return f.select("seq", "pos", "create_time", O.create_date(F.col("create_time")).alias("create_date"),
                    O.create_hour(F.col("create_time")).alias("create_hour"))


ORDER_DATE_HOUR_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL}
SELECT seq, pos, create_time, split_part(create_time, ' ', 1) AS create_date,
       split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) AS create_hour
FROM fields WHERE strpos(create_time, ' ') > 0
"""


def order_mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order message's consignee phone, masked."""
    f = order_fields(spark, data_dir)
    return f.select("seq", "pos", mask_phone(F.col("consignee_tel")).alias("consignee_tel"))


ORDER_MASK_PHONE_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL}
SELECT seq, pos, substr(consignee_tel, 1, 4) || '*******' AS consignee_tel FROM fields
"""


def order_table_rebuild(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the whole order table in one batch from the full change feed.

    Writes the table (each day partition replaced as a unit) and the order rejects under
    ``target`` (default: a new folder of the checkpoint root), and returns the stored table.
    """
    root = target.rstrip("/") if target else job_dir(spark, "order_table")
    T.write_orders(O.order_table(order_fields(spark, data_dir, dedup=False), keep_version=True), f"{root}/orders")
    order_rejects(spark, data_dir).write.mode("overwrite").parquet(f"{root}/order_rejects")
    return T.read_orders(spark, f"{root}/orders")


ORDER_TABLE_REBUILD_SQL = f"WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL} SELECT * FROM orders"


def gmv_total(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Revenue per order date over all statuses; null for a date whose amounts are all null."""
    return O.gmv_total(orders_table(spark, data_dir), date)


GMV_TOTAL_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL}
SELECT create_date, CAST(sum(total_amount) AS DOUBLE) AS amount FROM orders GROUP BY create_date
"""


def gmv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order date and hour of creation."""
    return O.gmv_hourly(orders_table(spark, data_dir))


GMV_HOURLY_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL}
SELECT create_date, create_hour, CAST(sum(total_amount) AS DOUBLE) AS amount FROM orders GROUP BY ALL
"""


def sales_by_province(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Order count and revenue for every province, zero-filled; optionally for one order date."""
    orders = orders_table(spark, data_dir)
    if date is not None:
        orders = orders.where(F.col("create_date") == date)
    per_province = orders.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("amount"))
    provinces = read_table(spark, data_dir, "base_province").select(
        F.col("id").alias("_id"), "name", F.col("id").cast("string").alias("_key"))
    joined = provinces.join(per_province, provinces["_key"] == per_province["province_id"], "left")
    return joined.select(F.col("_id").alias("province_id"), "name",
                         F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                         F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"))


SALES_BY_PROVINCE_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL}
SELECT p.id AS province_id, p.name, count(o.id) AS orders,
       coalesce(CAST(sum(o.total_amount) AS DOUBLE), 0.0) AS amount
FROM base_province p LEFT JOIN orders o ON o.province_id = CAST(p.id AS VARCHAR)
GROUP BY p.id, p.name
"""


def order_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: orders placed, paid and finished, with their revenue."""
    return O.payment_funnel(orders_table(spark, data_dir), CF.order_images(_binlog(spark, data_dir)))


ORDER_PAYMENT_FUNNEL_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL},
images AS (
  SELECT unnest(after_rows) AS columns FROM binlog_entries
  WHERE database = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA'
    AND event_type IN ('INSERT', 'UPDATE')
),
states AS (SELECT {_field_sql('id')}, {_field_sql('order_status')} FROM images),
flags AS (
  SELECT id, total_amount, create_date,
         id IN (SELECT id FROM states WHERE order_status IN ('1002', '1004') AND id IS NOT NULL) AS paid,
         id IN (SELECT id FROM states WHERE order_status = '1004' AND id IS NOT NULL) AS finished
  FROM orders
)
SELECT create_date, count(*) AS orders, count(*) FILTER (paid) AS paid_orders,
       count(*) FILTER (finished) AS finished_orders, CAST(sum(total_amount) AS DOUBLE) AS amount,
       CAST(sum(total_amount) FILTER (paid) AS DOUBLE) AS paid_amount
FROM flags GROUP BY create_date
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state an order went through, with the commit times at which it began and ended."""
    return O.status_history(CF.order_changes(_binlog(spark, data_dir)))


ORDER_STATUS_HISTORY_SQL = f"""
WITH entries AS (
  SELECT DISTINCT seq, executed_at, after_rows FROM binlog_entries
  WHERE database = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE')
),
images AS (SELECT seq, pos, executed_at, after_rows[pos] AS columns FROM entries, generate_series(1, len(after_rows)) AS t(pos)),
states AS (
  SELECT seq, pos, executed_at, {_field_sql('id')}, {_field_sql('order_status')},
         TRY_CAST(list_filter(columns, lambda c: c.name = 'total_amount')[-1].value AS DECIMAL(16,2)) AS total_amount FROM images
),
steps AS (
  SELECT *, row_number() OVER w AS n, lag(order_status) OVER w AS old_status, lag(total_amount) OVER w AS old_amount
  FROM states WHERE id <> '' WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
)
SELECT id, CAST(row_number() OVER v AS INTEGER) AS version, order_status, total_amount, executed_at AS valid_from,
       lead(executed_at) OVER v AS valid_to
FROM steps WHERE n = 1 OR order_status IS DISTINCT FROM old_status OR total_amount IS DISTINCT FROM old_amount
WINDOW v AS (PARTITION BY id ORDER BY seq, pos)
"""


def payment_reconcile(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Payments matched with orders: missing orders, missing payments and wrong amounts.

    Payments without an id or order id go to ``payment_rejects`` under ``target`` (default: a new
    folder of the checkpoint root).
    """
    root = target.rstrip("/") if target else job_dir(spark, "payment_reconcile")
    payments = CF.payments(_binlog(spark, data_dir))
    rejects = payments.where(~O.is_payment(payments)).dropDuplicates(["seq", "pos"])
    rejects.write.mode("overwrite").parquet(f"{root}/payment_rejects")
    return O.reconcile_payments(payments, orders_table(spark, data_dir), CF.order_images(_binlog(spark, data_dir)))


PAYMENT_RECONCILE_SQL = f"""
WITH {KEPT_ENTRIES_SQL}, {ORDER_ROWS_SQL},
paid_entries AS (
  SELECT DISTINCT seq, after_rows FROM binlog_entries
  WHERE database = 'shop' AND table_name = 'payment_info' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
),
paid_rows AS (SELECT seq, pos, after_rows[pos] AS columns FROM paid_entries, generate_series(1, len(after_rows)) AS t(pos)),
sent AS (SELECT seq, pos, {_field_sql('id')}, {_field_sql('order_id')}, {_field_sql('total_amount')} FROM paid_rows),
newest AS (
  SELECT * FROM sent WHERE id <> '' AND order_id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
),
received AS (
  SELECT order_id, count(*) AS payments, CAST(sum(TRY_CAST(total_amount AS DECIMAL(16,2))) AS DECIMAL(26,2)) AS received
  FROM newest GROUP BY order_id
),
images AS (
  SELECT unnest(after_rows) AS columns FROM binlog_entries
  WHERE database = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE')
),
states AS (SELECT {_field_sql('id')}, {_field_sql('order_status')} FROM images),
flags AS (SELECT id, total_amount, id IN (SELECT id FROM states WHERE order_status IN ('1002', '1004') AND id IS NOT NULL) AS paid FROM orders)
SELECT coalesce(r.order_id, f.id) AS order_id, coalesce(r.payments, 0) AS payments, r.received, f.total_amount AS order_amount,
       CASE WHEN f.id IS NULL THEN 'no_order' WHEN r.order_id IS NULL THEN 'no_payment' WHEN NOT f.paid THEN 'not_paid'
            WHEN r.received = f.total_amount THEN 'ok' ELSE 'amount_differs' END AS result
FROM received r FULL JOIN flags f ON r.order_id = f.id WHERE r.order_id IS NOT NULL OR f.paid
"""
