"""Order rows from the change feed: parsing, rejects, masking, date and hour, the order table
and revenue totals.

Order values arrive as text. The amount becomes decimal(16,2) (null when it is not a number,
never an error); the phone is masked before storage; the day and hour are cut from the local
``create_time`` text without any zone shift. The order table keeps one row per id: the version
from the highest (seq, pos), so replays and re-inserts converge to the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.masking import mask_phone
from shoppulse.operators.activity import first_per_key
from shoppulse.operators.changefeed import column_value

# The 18 columns of an order row, in the order of the source table.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
ORDER_TABLE_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]
AMOUNT_TYPE = "decimal(16,2)"
# Order states that show a payment; a finished order was paid before.
PAID, FINISHED = "1002", "1004"


def order_fields(msgs: DataFrame) -> DataFrame:
    """seq, pos and the 18 order columns as text, read by exact name from the column list."""
    return msgs.select("seq", "pos", *[column_value(F.col("columns"), f).alias(f) for f in ORDER_FIELDS])


def has_key(id_col: Column) -> Column:
    return id_col.isNotNull() & (id_col != "")


def has_time(create_time: Column) -> Column:
    return F.coalesce(F.instr(create_time, " ") > 0, F.lit(False))


def reject_reason(fields: DataFrame) -> Column:
    return (F.when(~F.coalesce(has_key(F.col("id")), F.lit(False)), F.lit("no_key"))
            .when(~has_time(F.col("create_time")), F.lit("no_time")))


def create_date(create_time: Column) -> Column:
    """Text before the first space."""
    return F.substring_index(create_time, " ", 1)


def create_hour(create_time: Column) -> Column:
    """Text after the first space up to the next ':' (or to the end)."""
    rest = F.substring(create_time, F.instr(create_time, " ") + 1, 1 << 30)
    return F.substring_index(rest, ":", 1)


def parse_orders(fields: DataFrame) -> DataFrame:
    """Kept orders (non-empty id, create_time with a space) with the amount as a decimal."""
    kept = fields.where(reject_reason(fields).isNull())
    return kept.withColumn("total_amount", F.col("total_amount").try_cast(AMOUNT_TYPE))


def clean_orders(parsed: DataFrame) -> DataFrame:
    """Parsed orders with the phone masked and create_date, create_hour added."""
    return (parsed.withColumn("consignee_tel", mask_phone(F.col("consignee_tel")))
            .withColumn("create_date", create_date(F.col("create_time")))
            .withColumn("create_hour", create_hour(F.col("create_time"))))


def latest_per_id(orders: DataFrame) -> DataFrame:
    """One row per order id: the version with the highest (seq, pos)."""
    return first_per_key(orders, ["id"], [F.col("seq").desc(), F.col("pos").desc()])


def order_table(fields: DataFrame, keep_version: bool = False) -> DataFrame:
    """The order table from order fields: 20 columns, one row per id."""
    latest = latest_per_id(clean_orders(parse_orders(fields)))
    cols = ORDER_TABLE_COLUMNS + (["seq", "pos"] if keep_version else [])
    return latest.select(*cols)


def gmv_total(orders: DataFrame, date: str | None = None) -> DataFrame:
    """Revenue per create_date (decimal sum, then double); with ``date``, one row, null when none."""
    amount = F.sum("total_amount").cast("double").alias("amount")
    if date is None:
        return orders.groupBy("create_date").agg(amount)
    one = orders.where(F.col("create_date") == date).agg(amount)
    return one.select(F.lit(date).alias("create_date"), "amount")


def gmv_hourly(orders: DataFrame) -> DataFrame:
    return orders.groupBy("create_date", "create_hour").agg(F.sum("total_amount").cast("double").alias("amount"))


def payment_funnel(orders: DataFrame, images: DataFrame) -> DataFrame:
    """Per create_date: orders placed, paid and finished, revenue, and the revenue that was paid.

    ``images`` has the id and order_status of each change of an order. An order counts as paid or
    finished if any change ever said so, so neither replays nor later states alter the counts.
    """
    reached = (images.where(F.col("order_status").isin(PAID, FINISHED)).groupBy("id")
               .agg(F.bool_or(F.col("order_status") == FINISHED).alias("finished")))
    paid = F.col("finished").isNotNull()
    return orders.select("id", "create_date", "total_amount").join(reached, "id", "left").groupBy("create_date").agg(
        F.count("*").alias("orders"),
        F.count_if(paid).alias("paid_orders"),
        F.count_if(F.col("finished")).alias("finished_orders"),
        F.sum("total_amount").cast("double").alias("amount"),
        F.sum(F.when(paid, F.col("total_amount"))).cast("double").alias("paid_amount"))


def status_history(changes: DataFrame) -> DataFrame:
    """The versions of each order: state, amount, and the times each version began and ended.

    ``changes`` has one row per change of an order. A change begins a version if status or amount
    differ from the change before it. The window of an order holds its few changes only.
    """
    kept = changes.where(has_key(F.col("id"))).withColumn("total_amount", F.col("total_amount").try_cast(AMOUNT_TYPE))
    state = F.struct("order_status", "total_amount")
    in_order = Window.partitionBy("id").orderBy("seq", "pos")
    begun = kept.withColumn("_before", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("_before")))
    return begun.select("id", F.row_number().over(in_order).alias("version"), "order_status", "total_amount",
                        F.col("executed_at").alias("valid_from"), F.lead("executed_at").over(in_order).alias("valid_to"))


def is_payment(payments: DataFrame) -> Column:
    """True for payments that name themselves and their order."""
    return F.coalesce(has_key(payments["id"]) & has_key(payments["order_id"]), F.lit(False))


def reconcile_payments(payments: DataFrame, orders: DataFrame, images: DataFrame) -> DataFrame:
    """Payments against orders, one row per order that was paid for or that claims to be paid.

    ``images`` has the id and order_status of each change of an order. ``result`` names the first
    fault: no_order, no_payment, not_paid (the order never said so), amount_differs; or ok.
    """
    received = latest_per_id(payments.where(is_payment(payments))).groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum(F.col("total_amount").try_cast(AMOUNT_TYPE)).alias("received"))
    said_paid = images.where(F.col("order_status").isin(PAID, FINISHED)).select("id", F.lit(True).alias("paid")).distinct()
    known = orders.select("id", F.col("total_amount").alias("order_amount")).join(said_paid, "id", "left")
    both = known.join(received, known["id"] == received["order_id"], "full").where("payments is not null or paid")
    result = (F.when(F.col("id").isNull(), "no_order").when(F.col("payments").isNull(), "no_payment")
              .when(F.col("paid").isNull(), "not_paid")
              .when(F.coalesce(F.col("received") == F.col("order_amount"), F.lit(False)), "ok").otherwise("amount_differs"))
    return both.select(F.coalesce("order_id", "id").alias("order_id"), F.coalesce("payments", F.lit(0)).alias("payments"),
                       F.col("received").cast("decimal(26,2)").alias("received"), "order_amount", result.alias("result"))
