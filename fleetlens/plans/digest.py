"""Daily fleet digest: the menus' health checks in one table per database
and day. Each source is reduced to one small row per ``(db, day)`` with a
partial aggregate before the union, so the final shuffle is tiny."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import round_ratio
from fleetlens.sources.schemas import HISTORY_KEYS

METRICS = ["switches", "failed_backups", "failed_runs", "blocked_samples", "max_pct_used"]


def _metric(df: DataFrame, name: str) -> DataFrame:
    return df.select("db", "day", *[
        (F.col(name) if m == name else F.lit(None)).cast("double" if m == "max_pct_used" else "long").alias(m)
        for m in METRICS
    ])


def fleet_health_digest(switches: DataFrame, backups: DataFrame, runs: DataFrame,
                        samples: DataFrame, files: DataFrame) -> DataFrame:
    sw = switches.groupBy("db", F.to_date("first_time").alias("day")).agg(
        F.count_distinct(F.when(F.col("thread_no") == F.col("inst_id"), F.struct("thread_no", "sequence_no"))).alias("switches")
    )
    key = list(HISTORY_KEYS["backup_jobs"])
    newest = backups.groupBy(*key).agg(F.max("collected_at").alias("collected_at"))
    cur = backups.join(newest, [*key, "collected_at"], "left_semi")
    failed = (F.col("status") == "FAILED") | F.col("status").contains("ERRORS")
    bk = cur.groupBy("db", F.to_date("start_time").alias("day")).agg(
        F.count_distinct(F.when(failed, F.struct("session_recid", "session_stamp"))).alias("failed_backups")
    )
    bk_days = backups.select("db", F.to_date("start_time").alias("day")).distinct().withColumn(
        "failed_backups", F.lit(0)
    )
    jr = runs.groupBy("db", F.to_date("log_date").alias("day")).agg(
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("log_id"))).alias("failed_runs")
    )
    ss = samples.groupBy("db", F.to_date("captured_at").alias("day")).agg(
        F.count_distinct(F.when(F.col("blocking_session").isNotNull(), F.struct("captured_at", "inst_id", "sid"))).alias(
            "blocked_samples"
        )
    )
    perm = files.filter((F.col("file_type") == "DATA") & F.col("contents").isin("PERMANENT", "UNDO")).select(
        "db", "captured_at", "con_id", "file_type", "file_id", "tablespace_name", "bytes", "free_bytes"
    ).distinct()
    ts = perm.groupBy("db", "captured_at", "con_id", "tablespace_name").agg(
        F.sum("bytes").alias("b"), F.sum(F.coalesce(F.col("free_bytes"), F.lit(0))).alias("f")
    ).withColumn("pct", round_ratio((F.col("b") - F.col("f")) * F.lit(100), "b"))
    st = ts.groupBy("db", F.to_date("captured_at").alias("day")).agg(F.max("pct").alias("max_pct_used"))
    st_days = files.select("db", F.to_date("captured_at").alias("day")).distinct().withColumn(
        "max_pct_used", F.lit(None).cast("double")
    )
    parts = [_metric(sw, "switches"), _metric(bk, "failed_backups"), _metric(bk_days, "failed_backups"),
             _metric(jr, "failed_runs"), _metric(ss, "blocked_samples"), _metric(st, "max_pct_used"),
             _metric(st_days, "max_pct_used")]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("db", "day").agg(*[F.max(m).alias(m) for m in METRICS])
    return g.select("db", "day", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in METRICS[:-1]], "max_pct_used")
