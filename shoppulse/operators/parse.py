"""Typed start and action rows from topic messages, and the quarantine of bad messages.

A message is valid when its value is a JSON object whose ``mid`` is a JSON string and whose
``ts`` is a JSON integer. Every other message is rejected with the first reason that applies:
``bad_json`` (null, empty, unparsable or not an object), ``no_key`` (mid missing, null or not a
string), ``no_time`` (ts missing or not an integer).

A message re-delivered under the same ``seq`` is an exact copy, so the parsers keep one row
per ``seq``. Consumers whose result cannot change under exact copies (first start per key,
distinct devices) ask for ``dedup=False`` and save that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import jsonfields as J
from shoppulse.functions.timefields import day_text, epoch_ms, hour_text

# Text fields of an app start, read by exact key.
START_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
# Text fields of an app action; page and item ids become text whatever their JSON kind.
ACTION_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "evid", "pgid", "npgid", "itemid"]

REJECT_COLUMNS = ["seq", "reason", "value"]


def _reason(text, variant):
    """The first failing reason of a message, null for a valid one."""
    return (
        F.when(~J.is_object_text(text, variant), F.lit("bad_json"))
        .when(F.coalesce(J.field_kind(variant, "mid"), F.lit("")) != "STRING", F.lit("no_key"))
        .when(F.coalesce(J.field_kind(variant, "ts"), F.lit("")) != "BIGINT", F.lit("no_time"))
    )


def _typed(msgs: DataFrame, fields: list[str], tz: str, dedup: bool, with_arrival: bool) -> DataFrame:
    """Valid rows with typed fields, parsing each message once.

    Validity and fields come from one projection over the parsed variant; the generator that
    drops invalid rows keeps the optimizer from copying the parse into a separate filter.
    """
    parsed = msgs.select("seq", "value", "kafka_ts", J.parse_variant(F.col("value")).alias("_v"))
    v = F.col("_v")
    cols = [F.col("seq")]
    cols += [J.field_text(v, f).alias(f) for f in fields]
    cols.append(J.field_long(v, "ts").alias("ts"))
    if with_arrival:
        cols.append(epoch_ms(F.col("kafka_ts")).alias("kafka_ms"))
    valid = _reason(F.col("value"), v).isNull()
    rows = parsed.select(F.explode(F.when(valid, F.array(F.struct(*cols)))).alias("_r")).select("_r.*")
    rows = rows.withColumn("log_date", day_text(F.col("ts"), tz)).withColumn("log_hour", hour_text(F.col("ts"), tz))
    if dedup:
        rows = rows.dropDuplicates(["seq"])
    return rows


def parse_starts(msgs: DataFrame, tz: str = "UTC", dedup: bool = True, with_arrival: bool = False) -> DataFrame:
    """Valid app starts: seq, the start fields as text, ts (epoch ms), log_date, log_hour."""
    return _typed(msgs, START_FIELDS, tz, dedup, with_arrival)


def parse_actions(msgs: DataFrame, tz: str = "UTC", dedup: bool = True, with_arrival: bool = False) -> DataFrame:
    """Valid app actions keyed by device: seq, the action fields as text, ts, log_date, log_hour."""
    return _typed(msgs, ACTION_FIELDS, tz, dedup, with_arrival)


def rejects(msgs: DataFrame) -> DataFrame:
    """One row per distinct seq whose message is not valid: seq, reason, value as received."""
    checked = msgs.withColumn("_v", J.parse_variant(F.col("value")))
    bad = checked.withColumn("reason", _reason(F.col("value"), F.col("_v"))).where(
        F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return bad.dropDuplicates(["seq"])
