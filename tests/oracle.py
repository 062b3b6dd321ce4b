"""Run a query's reference SQL in DuckDB and compare its rows with the Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLE_FILES = None


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(base_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    return con


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _json_norm(v):
    if v is None:
        return None
    try:
        return json.dumps(_round_json(json.loads(v)), sort_keys=True)
    except (ValueError, TypeError):
        return v


def _round_json(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, list):
        return [_round_json(i) for i in x]
    if isinstance(x, dict):
        return {k: _round_json(v) for k, v in x.items()}
    return x


def rows_of_spark(df, columns, json_columns=()):
    out = []
    for r in df.select(*columns).collect():
        row = []
        for c, v in zip(columns, r):
            row.append(_json_norm(v) if c in json_columns else _norm(v))
        out.append(tuple(row))
    return out


def rows_of_duck(con, sql, columns, json_columns=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    out = []
    for r in data:
        row = []
        for c, i in zip(columns, idx):
            row.append(_json_norm(r[i]) if c in json_columns else _norm(r[i]))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(spark_rows, duck_rows, limit=5):
    """Multiset difference both ways; empty lists mean equal."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = sorted((a - b).elements(), key=_key)
    only_duck = sorted((b - a).elements(), key=_key)
    return only_spark[:limit], only_duck[:limit], sum((a - b).values()), sum((b - a).values())
