"""The shop database's change feed: entries, kept inserts, flattened rows and their JSON.

An entry carries its changed rows as lists of name/value columns. Only row-data INSERTs on
``shop.order_info`` become order messages; updates, deletes, transaction markers and other
tables or databases are dropped, so revenue is gross of later changes. A replayed entry
repeats its row under the same ``seq`` and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_DATABASE = "shop"
ORDER_TABLE = "order_info"
PAYMENT_TABLE = "payment_info"


def n_rows(after_rows: Column) -> Column:
    return F.when(after_rows.isNull(), F.lit(0)).otherwise(F.size(after_rows)).cast("int")


def entries_of(binlog: DataFrame, database: str = ORDER_DATABASE) -> DataFrame:
    """One row per distinct seq of one database: seq, table, types, commit time, row count."""
    one_db = binlog.where(F.col("database") == database)
    narrow = one_db.select("seq", "table_name", "entry_type", "event_type", "executed_at",
                           n_rows(F.col("after_rows")).alias("n_rows"))
    return narrow.dropDuplicates(["seq"])


def inserts_on(binlog: DataFrame, database: str = ORDER_DATABASE, table: str = ORDER_TABLE) -> DataFrame:
    """Row-data INSERT entries on one table (replays not yet removed)."""
    return binlog.where(
        (F.col("database") == database) & (F.col("table_name") == table)
        & (F.col("entry_type") == "ROWDATA") & (F.col("event_type") == "INSERT")
    )


def order_images(binlog: DataFrame) -> DataFrame:
    """id and order_status of every order row as an insert or update left it, replays included."""
    changed = binlog.where(
        (F.col("database") == ORDER_DATABASE) & (F.col("table_name") == ORDER_TABLE)
        & (F.col("entry_type") == "ROWDATA") & F.col("event_type").isin("INSERT", "UPDATE"))
    return flatten(changed.select("seq", "after_rows")).select(
        column_value(F.col("columns"), "id").alias("id"),
        column_value(F.col("columns"), "order_status").alias("order_status"))


def order_changes(binlog: DataFrame) -> DataFrame:
    """Each order row as an insert or update left it: seq, pos, executed_at, id, status and amount text.

    A replayed entry counts once.
    """
    changed = binlog.where(
        (F.col("database") == ORDER_DATABASE) & (F.col("table_name") == ORDER_TABLE)
        & (F.col("entry_type") == "ROWDATA") & F.col("event_type").isin("INSERT", "UPDATE"))
    rows = changed.select("seq", "executed_at", F.posexplode("after_rows").alias("pos", "columns"))
    return rows.select("seq", "pos", "executed_at", *[
        column_value(F.col("columns"), name).alias(name) for name in ("id", "order_status", "total_amount")
    ]).dropDuplicates(["seq", "pos"])


def payments(binlog: DataFrame) -> DataFrame:
    """Inserted payment rows: seq, pos, id, order_id and total_amount as text, replays included."""
    return flatten(inserts_on(binlog, table=PAYMENT_TABLE).select("seq", "after_rows")).select("seq", "pos", *[
        column_value(F.col("columns"), name).alias(name) for name in ("id", "order_id", "total_amount")])


def kept_entries(binlog: DataFrame) -> DataFrame:
    """Distinct order-insert entries: seq, executed_at, n_rows."""
    return (inserts_on(binlog)
            .select("seq", "executed_at", n_rows(F.col("after_rows")).alias("n_rows"))
            .dropDuplicates(["seq"]))


def flatten(entries: DataFrame) -> DataFrame:
    """One row per changed row: seq, pos (1-based) and its name/value column list."""
    exploded = entries.select("seq", F.posexplode("after_rows").alias("_p", "columns"))
    return exploded.select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "columns")


def last_by_name(columns: Column) -> Column:
    """The column list without null names and with only the last entry of each repeated name."""
    return F.filter(
        columns,
        lambda c, i: c["name"].isNotNull()
        & ~F.exists(F.slice(columns, i + 2, F.size(columns)), lambda d: d["name"].eqNullSafe(c["name"])),
    )


def row_json(columns: Column) -> Column:
    """The row as one JSON object; values are JSON strings, a null value is JSON null."""
    return F.to_json(F.map_from_entries(last_by_name(columns)))


def column_value(columns: Column, name: str) -> Column:
    """The value of the last column called ``name``, null when there is none."""
    return F.try_element_at(F.filter(columns, lambda c: c["name"] == name), F.lit(-1))["value"]


def order_messages(binlog: DataFrame, dedup: bool = True) -> DataFrame:
    """Order messages: seq, pos and the flattened name/value list of each inserted order row."""
    ins = inserts_on(binlog).select("seq", "after_rows")
    if dedup:
        ins = ins.dropDuplicates(["seq"])
    return flatten(ins)
