"""Jobs over raw collector posts and the topics: validation, stamping, routing, topic reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import collector as CO
from shoppulse.session import job_dir
from shoppulse.sources import read_stream_input, read_table
from shoppulse.sources.topics import both_topics
from shoppulse.streaming import collector_stream as CS
from shoppulse.streaming import topic_stream as TS


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_posts")


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with valid (a JSON object body) and the reject reason otherwise."""
    return CO.ingest_status(_posts(spark, data_dir))


_POSTS_SQL = """
posts AS (
  SELECT post_id, received_at, body,
         CASE WHEN body IS NULL OR body = '' THEN 'empty'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM log_posts
),
accepted AS (
  SELECT post_id, epoch_ms(received_at) AS ts, CAST(body AS JSON) AS j FROM posts WHERE reason IS NULL
)"""

LOG_INGEST_SQL = f"WITH {_POSTS_SQL} SELECT post_id, reason IS NULL AS valid, reason FROM posts"


def log_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts with ts set to the receive time and all other keys kept."""
    return CO.accepted_logs(_posts(spark, data_dir)).select("post_id", "value")


LOG_STAMP_SQL = f"""WITH {_POSTS_SQL}
SELECT post_id, CAST(json_merge_patch(j, json_object('ts', ts)) AS VARCHAR) AS value FROM accepted
"""


def log_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic of every accepted post."""
    return CO.accepted_logs(_posts(spark, data_dir)).select("post_id", "topic")


_TOPIC_SQL = "CASE WHEN json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup' THEN 'startup' ELSE 'event' END"

LOG_ROUTE_SQL = f"WITH {_POSTS_SQL} SELECT post_id, {_TOPIC_SQL} AS topic FROM accepted"


def collector_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Accepted posts stamped and routed: post_id, topic, ts, log_date, value.

    Runs the collector stream over the posts that are there: bad posts are quarantined, accepted
    ones archived and published to their topic under ``target`` (default: a new folder of the
    checkpoint root). Returns the published logs; a second run on one target takes in only new posts.
    """
    root = target.rstrip("/") if target else job_dir(spark, "collector")
    CS.run_until_done(read_stream_input(spark, data_dir, "log_posts", root), root)
    return CS.read_topics(spark, root)


COLLECTOR_INGEST_SQL = f"""WITH {_POSTS_SQL}
SELECT post_id, {_TOPIC_SQL} AS topic, ts, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
       CAST(json_merge_patch(j, json_object('ts', ts)) AS VARCHAR) AS value
FROM accepted
"""


def topic_source(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The startup and event topics as one table of messages with their positions.

    Reads both as one stream that remembers its positions under ``target`` (default: a new folder
    of the checkpoint root); a second run on one target reads only what is new.
    """
    root = target.rstrip("/") if target else job_dir(spark, "topics")
    TS.run_until_done(both_topics(read_stream_input(spark, data_dir, "startup_msgs", root),
                                  read_stream_input(spark, data_dir, "event_msgs", root)), root)
    return TS.read_messages(spark, root)


TOPIC_SOURCE_SQL = """
SELECT 'startup' AS topic, seq, kafka_partition, kafka_ts, value FROM startup_msgs
UNION ALL
SELECT 'event' AS topic, seq, kafka_partition, kafka_ts, value FROM event_msgs
"""
