"""Capacity forecasts and rate anomalies from hourly series.

Series are made dense per database (or instance) over its own observed span,
so hours without activity count as zero. Every model is a handful of
mergeable aggregates per series (per-hour moments for the seasonal trend
fit, leave-one-out moments for anomalies); nothing is collected to the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import dedup, hour_start
from fleetlens.sources.schemas import ROW_KEYS


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _dense(points: DataFrame, keys: list[str]) -> DataFrame:
    """Fill missing hours between each series' first and last hour with 0."""
    span = points.groupBy(*keys).agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select(*keys, F.explode(F.sequence("lo", "hi", _hour())).alias("hour"))
    return grid.join(points, [*keys, "hour"], "left").withColumn("y", F.coalesce(F.col("y"), F.lit(0.0)))


def hourly_elapsed(deltas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Elapsed seconds per database and hour (of the snapshot's start)."""
    d = dedup(deltas.select(*ROW_KEYS["sql_stat_deltas"], "elapsed_time_delta"), ROW_KEYS["sql_stat_deltas"])
    s = dedup(snapshots.select(*ROW_KEYS["snapshots"], "begin_interval_time"), ROW_KEYS["snapshots"])
    return d.join(s, list(ROW_KEYS["snapshots"])).groupBy(
        "db", hour_start("begin_interval_time").alias("hour")
    ).agg((F.sum("elapsed_time_delta") / F.lit(1e6)).alias("y"))


def hourly_switches(switches: DataFrame, by_instance: bool = False) -> DataFrame:
    """Distinct log switches per database (or instance) and hour."""
    keys = ["db", "inst_id"] if by_instance else ["db"]
    s = switches.filter(F.col("thread_no") == F.col("inst_id")).select(
        "db", "inst_id", "thread_no", "sequence_no", "first_time"
    ).distinct()
    return s.groupBy(*keys, hour_start("first_time").alias("hour")).agg(F.count(F.lit(1)).cast("double").alias("y"))


def forecast_series(points: DataFrame, keys: list[str], days: int = 7) -> DataFrame:
    """Hour-of-day profile plus linear trend, projected ``days`` ahead.

    ``y(h) = season[hour of day] + b * t``, fitted by least squares with one
    level per hour of day (the trend ``b`` is the pooled within-hour slope,
    so a trend does not leak into the profile). Everything comes from
    per-(series, hour of day) moments, which are mergeable aggregates.
    Forecasts are floored at zero.
    """
    epoch = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    dense = _dense(points, keys).withColumn("hod", F.hour("hour")).withColumn(
        "t", F.timestamp_diff("HOUR", epoch, F.col("hour")).cast("double")
    )
    cell = dense.groupBy(*keys, "hod").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        (F.covar_pop("t", "y") * F.count(F.lit(1))).alias("sxy"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("sxx"),
    )
    line = cell.groupBy(*keys).agg(
        F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0)).alias("b"),
        (F.sum(F.col("my") * F.col("n")) / F.sum("n")).alias("my_all"),
        (F.sum(F.col("mt") * F.col("n")) / F.sum("n")).alias("mt_all"),
    )
    season = cell.join(line, keys).select(*keys, "hod", (F.col("my") - F.col("b") * F.col("mt")).alias("season"))
    span = dense.groupBy(*keys).agg(F.max("hour").alias("last"), F.count(F.lit(1)).alias("history_hours"))
    ahead = span.join(line, keys).select(
        *keys, "b", "my_all", "mt_all", "history_hours",
        F.explode(F.sequence(F.col("last") + _hour(), F.col("last") + F.expr(f"INTERVAL {days * 24} HOURS"),
                             _hour())).alias("hour"),
    ).withColumn("hod", F.hour("hour")).withColumn(
        "t", F.timestamp_diff("HOUR", epoch, F.col("hour")).cast("double")
    )
    f = ahead.join(season, [*keys, "hod"], "left")
    level = F.coalesce(F.col("season"), F.col("my_all") - F.col("b") * F.col("mt_all"))
    return f.select(
        *keys, "hour", F.greatest(level + F.col("b") * F.col("t"), F.lit(0.0)).alias("forecast"),
        (F.col("b") * F.lit(24.0)).alias("trend_per_day"), "history_hours",
    )


def workload_forecast(deltas: DataFrame, snapshots: DataFrame, switches: DataFrame, days: int = 7) -> DataFrame:
    """Per database and coming hour: forecast elapsed seconds and log
    switches (``metric`` names the series)."""
    el = forecast_series(hourly_elapsed(deltas, snapshots), ["db"], days).withColumn("metric", F.lit("elapsed_sec"))
    sw = forecast_series(hourly_switches(switches), ["db"], days).withColumn("metric", F.lit("log_switches"))
    return el.unionByName(sw).select("db", "metric", "hour", "forecast", "trend_per_day", "history_hours")


def redo_rate_anomalies(switches: DataFrame, z: float = 3.0, min_weeks: int = 3) -> DataFrame:
    """Hours whose switch count deviates from the instance's usual count for
    that weekday and hour of day.

    The expectation for an hour is the mean of the same weekday and hour in
    the other weeks (leave-one-out), with their standard deviation (at least
    1 switch) as the scale; an hour is flagged when it is ``z`` scales away.
    """
    keys = ["db", "inst_id"]
    dense = _dense(hourly_switches(switches, by_instance=True), keys).withColumn(
        "dow", F.dayofweek("hour")
    ).withColumn("hod", F.hour("hour"))
    cell = dense.groupBy(*keys, "dow", "hod").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q")
    )
    j = dense.join(cell, [*keys, "dow", "hod"]).filter(F.col("n") >= min_weeks)
    m = (F.col("s") - F.col("y")) / (F.col("n") - 1)
    var = (F.col("q") - F.col("y") * F.col("y") - (F.col("n") - 1) * m * m) / (F.col("n") - 2)
    scale = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(1.0))
    out = j.select(
        *keys, "hour", F.col("y").cast("long").alias("switches"), m.alias("expected"),
        ((F.col("y") - m) / scale).alias("z"),
    )
    return out.filter(F.abs(F.col("z")) >= z).withColumn(
        "direction", F.when(F.col("z") > 0, "high").otherwise("low")
    )
