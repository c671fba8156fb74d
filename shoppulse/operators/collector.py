"""The log collector's data work: validate raw posts, stamp the receive time, route to topics.

A post is accepted when its body is a JSON object. Its ``ts`` becomes the receive time in epoch
ms (any client ``ts`` is replaced) and every other key, nested values included, is kept. A log
whose top-level ``type`` is exactly the JSON string ``startup`` goes to the startup topic;
everything else, even without a type, goes to the event topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import jsonfields as J
from shoppulse.functions.timefields import day_text, epoch_ms

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"


def checked(posts: DataFrame) -> DataFrame:
    """Adds ``_v`` (parsed body), ``valid`` and ``reason`` ('empty', 'not_json', 'not_object')."""
    with_v = posts.withColumn("_v", J.parse_variant(F.col("body")))
    reason = (F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("empty"))
              .when(~J.is_json_text(F.col("body"), F.col("_v")), F.lit("not_json"))
              .when(~J.is_object_text(F.col("body"), F.col("_v")), F.lit("not_object")))
    return with_v.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def ingest_status(posts: DataFrame) -> DataFrame:
    return checked(posts).select("post_id", "valid", "reason")


def stamped_value(variant: Column, received_ms: Column) -> Column:
    """The object without its ``ts`` key, plus ``ts`` set to the receive time, as JSON text."""
    obj = F.try_variant_get(variant, "$[0]", "map<string,variant>")
    kept = F.map_filter(obj, lambda k, _: k != "ts")
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), received_ms.cast("variant"))))


def route(variant: Column) -> Column:
    is_startup = (F.coalesce(J.field_kind(variant, "type"), F.lit("")) == "STRING") & (
        J.field_text(variant, "type") == STARTUP_TOPIC)
    return F.when(is_startup, F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def accepted_logs(posts: DataFrame) -> DataFrame:
    """Accepted posts: post_id, topic, ts (receive time), log_date (UTC), value (stamped JSON)."""
    ms = epoch_ms(F.col("received_at"))
    row = F.struct(F.col("post_id"), route(F.col("_v")).alias("topic"), ms.alias("ts"),
                   day_text(ms).alias("log_date"), stamped_value(F.col("_v"), ms).alias("value"))
    # A generator drops rejected posts, so the body is parsed once for the check and the fields.
    kept = checked(posts).select(F.explode(F.when(F.col("valid"), F.array(row))).alias("_r"))
    return kept.select("_r.*")


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Rejected posts with their reason and body, for the quarantine table."""
    return checked(posts).where(~F.col("valid")).select("post_id", "reason", "body")
