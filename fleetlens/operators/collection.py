"""Reports on the collection itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.availability import DEFAULT_AS_OF


def hours_between(start: str, end: str) -> Column:
    """Hours from one timestamp column to another, as a double."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3.6e9


def collection_status(views: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest capture, its age, the number of captures and the longest pause,
    for every database and each of the collected ``views``.

    A database that one view knows is reported for all of them, so a view whose
    collection never worked shows up too.
    """
    captures = None
    for name, rows in views.items():
        own = rows.select(F.lit(name).alias("view"), "db", "captured_at").where(F.col("captured_at") <= F.lit(as_of).cast("timestamp_ntz")).distinct()
        captures = own if captures is None else captures.unionByName(own)
    earlier = F.lag("captured_at").over(Window.partitionBy("db", "view").orderBy("captured_at"))
    status = captures.withColumn("earlier", earlier).groupBy("db", "view").agg(
        F.max("captured_at").alias("last_capture"), F.count(F.lit(1)).alias("captures"), F.max(hours_between("earlier", "captured_at")).alias("longest_gap_hours")
    )
    every = captures.select("db").distinct().select("db", F.explode(F.array(*map(F.lit, views))).alias("view"))
    rows = every.join(status, ["db", "view"], "left").withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
    return rows.select("db", "view", "last_capture", hours_between("last_capture", "as_of").alias("hours_old"), F.coalesce("captures", F.lit(0)).cast("long").alias("captures"), "longest_gap_hours")
