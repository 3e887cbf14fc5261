"""Scoping reports: restrict telemetry to databases, containers, instances
and the newest capture."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import dedup
from fleetlens.sources.schemas import ROW_KEYS


def normalized_name(c: Column | str) -> Column:
    """Container name compared without case and surrounding white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def container_ids(containers: DataFrame) -> DataFrame:
    """Distinct ``(db, name_key, name, dbid, con_id)`` of the container states."""
    return containers.select(
        "db", normalized_name("name").alias("name_key"), "name", "dbid", "con_id"
    ).distinct()


def container_scope(
    samples: DataFrame,
    containers: DataFrame,
    db: str | None = None,
    container: str | None = None,
    instances: Sequence[int] | None = None,
    key: Sequence[str] = ROW_KEYS["session_samples"],
) -> DataFrame:
    """Restrict rows to a database, a container (any case) and instances.

    ``None`` means all. The container resolves through ``containers`` of the
    same database to its ``con_id`` values; an unknown name yields no rows.
    """
    rows = samples
    if db is not None:
        rows = rows.filter(F.col("db") == db)
        containers = containers.filter(F.col("db") == db)
    if instances is not None:
        rows = rows.filter(F.col("inst_id").isin([int(i) for i in instances]))
    if container is not None:
        wanted = container.strip().lower()
        ids = container_ids(containers).filter(F.col("name_key") == wanted).select(
            "db", "con_id"
        ).distinct()
        rows = rows.join(ids, ["db", "con_id"], "left_semi")
    return dedup(rows, key)


def latest_capture(
    df: DataFrame, as_of: str, key: Sequence[str] | None = ROW_KEYS["session_samples"],
    captures: DataFrame | None = None,
) -> DataFrame:
    """Rows of each database's newest capture at or before ``as_of``.

    The newest capture per database is a tiny aggregate; the semi join back
    is planned by adaptive execution (broadcast when its measured size is
    small, sort-merge otherwise). Later captures never change the result.

    A capture without rows leaves no trace in ``df``. ``captures`` (``db``,
    ``captured_at``), when given, tells of those too: a database whose newest
    capture is empty then has no rows, not those of an older one.
    """
    bounded = df.filter(F.col("captured_at") <= F.lit(as_of).cast("timestamp_ntz"))
    times = bounded.select("db", "captured_at")
    if captures is not None:
        times = times.unionByName(captures.select("db", "captured_at").filter(F.col("captured_at") <= F.lit(as_of).cast("timestamp_ntz")))
    newest = times.groupBy("db").agg(F.max("captured_at").alias("captured_at"))
    rows = bounded.join(newest, ["db", "captured_at"], "left_semi")
    return dedup(rows, key) if key else rows
