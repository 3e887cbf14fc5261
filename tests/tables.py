"""Build small telemetry DataFrames with the declared schemas for tests."""

from __future__ import annotations

import datetime as dt

from fleetlens.sources.schemas import TABLES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make(spark, table: str, rows: list[dict]):
    schema = TABLES[table]
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(v, str) and f.dataType.typeName() == "timestamp_ntz":
                v = ts(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def session(**kw) -> dict:
    base = dict(db="DB1", captured_at="2024-03-05 10:00:00", inst_id=1, con_id=3, sid=1, serial_no=1,
                saddr="A1", paddr="P1", status="ACTIVE", username="APP", event="db file sequential read",
                wait_class="User I/O", logon_time="2024-03-05 09:00:00", last_call_et=0)
    base.update(kw)
    return base
