"""Result comparison for tests: a Spark DataFrame against a DuckDB statement over the same files."""

from __future__ import annotations

import datetime
import decimal
import json
import math

import duckdb

TABLES = ["startup_msgs", "event_msgs", "log_posts", "binlog_entries", "order_detail",
          "user_info", "sku_info", "base_province"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x) for k, x in sorted(v.items(), key=lambda kv: str(kv[0]))}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(_json_numbers(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _json_numbers(x):
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, float)):
        return round(float(x), 6)
    if isinstance(x, list):
        return [_json_numbers(i) for i in x]
    return {k: _json_numbers(i) for k, i in x.items()}


def _rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return _rows(con.execute(sql).fetchall())


def assert_same(df, con, sql, columns=None):
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference:\n spark {g}\n duckdb {w}"


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(y, float) and isinstance(x, int):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
