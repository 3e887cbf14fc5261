"""Order-dependent helpers that stay parallel when one group is huge.

A plain window partitioned by a group key puts the whole group into one task.
When a group may hold a large share of all rows (one hot database thread, one
job that fails constantly), these helpers split each group into ordered
buckets, do the per-row work inside ``(group, bucket)`` windows, and carry the
information across buckets through a small per-bucket summary whose size is
the number of buckets, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    payload: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``next_<order>`` and ``next_<p>`` for every row: the following row
    within ``keys`` in ``order`` (NULL for the last row).

    ``df`` must be distinct on ``keys + [order]``. ``bucket`` must be
    monotone in ``order`` (for example ``floor(order / width)`` or the day of
    a timestamp).
    """
    keys = list(keys)
    payload = list(payload)
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    inner = b.select(
        "*",
        F.lead(order).over(w).alias(f"next_{order}"),
        *[F.lead(p).over(w).alias(f"next_{p}") for p in payload],
    )
    firsts = b.groupBy(*keys, "_b").agg(
        F.min(F.struct(order, *payload)).alias("_first")
    )
    wb = Window.partitionBy(*keys).orderBy("_b")
    following = firsts.select(
        *keys, "_b", F.lead("_first").over(wb).alias("_nb")
    )
    done = inner.filter(F.col(f"next_{order}").isNotNull())
    last = inner.filter(F.col(f"next_{order}").isNull()).drop(
        f"next_{order}", *[f"next_{p}" for p in payload]
    )
    bridged = last.join(following, [*keys, "_b"], "left").select(
        *[c for c in last.columns],
        F.col(f"_nb.{order}").alias(f"next_{order}"),
        *[F.col(f"_nb.{p}").alias(f"next_{p}") for p in payload],
    )
    return done.unionByName(bridged).drop("_b")


def count_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str,
    bucket: Column,
) -> DataFrame:
    """Add ``before``: the number of rows with ``flag = 1`` strictly before
    each row within ``keys`` under ``order`` (a parallel prefix sum).

    ``bucket`` must be monotone in ``order``; rows must be distinct on
    ``keys + order``.
    """
    keys = list(keys)
    b = df.withColumn("_b", bucket)
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = b.withColumn("_local", F.coalesce(F.sum(flag).over(w), F.lit(0)))
    totals = b.groupBy(*keys, "_b").agg(F.sum(flag).alias("_tot"))
    wb = (
        Window.partitionBy(*keys)
        .orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys, "_b", F.coalesce(F.sum("_tot").over(wb), F.lit(0)).alias("_off")
    )
    return (
        inner.join(offsets, [*keys, "_b"])
        .withColumn("before", (F.col("_local") + F.col("_off")).cast("long"))
        .drop("_b", "_local", "_off")
    )
