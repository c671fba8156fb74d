"""Builders of small made-up inputs for tests (all rows here are invented test data)."""

from __future__ import annotations

import datetime as dt
import json

from shoppulse.sources.tables import BINLOG_SCHEMA, LOG_POST_SCHEMA, TOPIC_SCHEMA

T0 = 1_709_510_400_000  # 2024-03-04 00:00:00 UTC in epoch ms


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def topic_rows(spark, msgs):
    """msgs: list of (seq, arrival_ms, value-dict-or-text)."""
    rows = [(seq, 0, ts(arr), None, v if (v is None or isinstance(v, str)) else json.dumps(v)) for seq, arr, v in msgs]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def start(mid, at, uid="u1", **extra):
    d = {"type": "startup", "mid": mid, "uid": uid, "os": "ios", "appid": "app", "area": "a", "ch": "store",
         "vs": "1.0", "ts": at}
    d.update(extra)
    return d


def action(mid, at, evid, uid="u1", itemid=1):
    return {"type": "event", "mid": mid, "uid": uid, "os": "ios", "appid": "app", "area": "a", "evid": evid,
            "pgid": 1, "npgid": 2, "itemid": itemid, "ts": at}


def posts(spark, rows):
    """rows: list of (post_id, received_ms, body)."""
    return spark.createDataFrame([(p, ts(r), "10.0.0.1", b) for p, r, b in rows], LOG_POST_SCHEMA)


def binlog(spark, entries):
    """entries: list of (seq, database, table, entry_type, event_type, rows) with rows as lists of dicts."""
    out = []
    for seq, db, table, etype, evtype, rows in entries:
        after = None if rows is None else [[{"name": k, "value": v} for k, v in r] for r in rows]
        out.append((seq, "bin.000001", seq * 10, db, table, etype, evtype, ts(T0 + seq), after))
    return spark.createDataFrame(out, BINLOG_SCHEMA)


def order_row(oid, tel="13912345678", amount="12.50", created="2024-03-04 10:15:00", **extra):
    cols = [("id", oid), ("province_id", "1"), ("consignee", "c"), ("consignee_tel", tel),
            ("order_status", "1001"), ("user_id", "7"), ("total_amount", amount), ("create_time", created)]
    cols += list(extra.items())
    return cols
