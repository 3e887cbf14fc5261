"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalize(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def register_tables(con, root, names):
    import os

    for n in names:
        path = os.path.join(root, f"{n}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{path}')")


def assert_same(left, right, columns, label=""):
    a, b = normalize(left, columns), normalize(right, columns)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)} rows"
    for x, y in zip(a, b):
        for c, (u, v) in zip(columns, zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u)), f"{label}.{c}: {u} != {v}\n{x}\n{y}"
            else:
                assert u == v, f"{label}.{c}: {u!r} != {v!r}\n{x}\n{y}"
