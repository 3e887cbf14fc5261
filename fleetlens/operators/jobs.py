"""Scheduler job reports over the ``job_runs`` history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import current_copies, round_ratio
from fleetlens.functions.sequences import count_before, with_next
from fleetlens.operators.availability import DEFAULT_AS_OF
from fleetlens.operators.collection import hours_between
from fleetlens.sources.schemas import HISTORY_KEYS

JOB = ["db", "con_id", "owner", "job_name"]
RUN_KEY = list(HISTORY_KEYS["job_runs"])


def current_runs(runs: DataFrame, where: Column | None = None) -> DataFrame:
    """Each run once, as its newest collected copy (optionally filtered)."""
    return current_copies(runs, RUN_KEY, "collected_at", where)


def failed_job_runs(runs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Failed runs logged in the ``days`` before ``as_of``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    cur = current_runs(
        runs,
        (F.col("status") == "FAILED") & (F.col("log_date") > start) & (F.col("log_date") <= end),
    )
    return cur.select(
        "log_id", "db", "con_id", "owner", "job_name", "status", "log_date",
        "run_sec", "error_no", "additional_info",
    )


def job_run_summary(runs: DataFrame) -> DataFrame:
    """Runs, failures, failure rate and run times per job over all history."""
    cur = current_runs(runs)
    g = cur.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "STOPPED").alias("stopped"),
        F.sum("run_sec").alias("_run_sum"),
        F.count("run_sec").alias("_run_n"),
        F.max("run_sec").alias("max_run_sec"),
        F.max(F.struct("log_date", "log_id", "status")).alias("_last"),
    )
    return g.select(
        *JOB, "runs",
        F.col("failed").cast("long").alias("failed"),
        F.col("stopped").cast("long").alias("stopped"),
        round_ratio(F.col("failed") * F.lit(100), "runs").alias("failure_pct"),
        round_ratio("_run_sum", "_run_n").alias("avg_run_sec"),
        "max_run_sec",
        F.col("_last.log_date").alias("last_run"),
        F.col("_last.status").alias("last_status"),
    )


def error_signature(info: Column) -> Column:
    """First line of an error text with digit runs as '#' and double-quoted
    names as '"?"', trimmed; NULL stays NULL."""
    first = F.regexp_extract(info, r"^([^\r\n]*)", 1)
    quoted = F.regexp_replace(first, r'"[^"]*"', '"?"')
    digits = F.regexp_replace(quoted, r"[0-9]+", "#")
    return F.when(info.isNotNull(), F.regexp_replace(digits, r"^\s+|\s+$", ""))


def job_error_signatures(runs: DataFrame) -> DataFrame:
    """Failed runs across the fleet grouped by error number and signature."""
    cur = current_runs(runs, F.col("status") == "FAILED").select(
        "error_no", error_signature(F.col("additional_info")).alias("signature"),
        "db", "con_id", "owner", "job_name", "log_date",
    )
    return cur.groupBy("error_no", "signature").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("db").alias("databases"),
        F.count_distinct(F.struct(*JOB)).alias("jobs"),
        F.min("log_date").alias("first_seen"),
        F.max("log_date").alias("last_seen"),
    )


def job_failure_streaks(runs: DataFrame) -> DataFrame:
    """Longest and current run of consecutive failures per job.

    Gaps and islands without a per-job window: each run's island is the
    number of non-failed runs before it, a prefix count computed per
    (job, day) and carried across days through per-day totals. Islands are
    then plain aggregates, so one job with millions of runs is spread over
    many tasks.
    """
    cur = current_runs(runs).select(
        *JOB, "log_id", "log_date",
        F.when(F.col("status") == "FAILED", 0).otherwise(1).alias("ok"),
    )
    numbered = count_before(
        cur, JOB, ["log_date", "log_id"], "ok", F.to_date("log_date")
    )
    islands = numbered.filter(F.col("ok") == 0).groupBy(*JOB, "before").agg(
        F.count(F.lit(1)).alias("len"),
        F.min(F.struct("log_date", "log_id")).alias("first"),
        F.max(F.struct("log_date", "log_id")).alias("last"),
    )
    ok_total = cur.groupBy(*JOB).agg(F.sum("ok").alias("ok_total"))
    best = islands.groupBy(*JOB).agg(
        F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("first"), F.col("last"))).alias("best")
    )
    tail = islands.join(ok_total, JOB).filter(F.col("before") == F.col("ok_total")).select(
        *JOB, F.col("len").alias("current_streak")
    )
    return best.join(tail, JOB, "left").select(
        *JOB,
        (-F.col("best.neg_len")).alias("longest_streak"),
        F.col("best.first.log_date").alias("streak_start"),
        F.col("best.last.log_date").alias("streak_end"),
        F.coalesce(F.col("current_streak"), F.lit(0)).cast("long").alias("current_streak"),
    )


def missed_job_runs(runs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How long each scheduler job has been silent, and whether that is longer
    than any earlier pause between its runs.

    Runs are distinct log times, whatever their status. A job with fewer than
    three runs has no rhythm yet and never counts as stopped.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    times = runs.filter(F.col("log_date") <= end).select(*JOB, "log_date").distinct()
    # Day by day, so a job that runs every second stays out of a single task.
    pauses = with_next(times, JOB, "log_date", [], F.to_date("log_date"))
    g = pauses.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("runs"), F.max("log_date").alias("last_run"), F.max(hours_between("log_date", "next_log_date")).alias("longest_gap_hours")
    ).withColumn("as_of", end).withColumn("hours_silent", hours_between("last_run", "as_of"))
    stopped = (F.col("runs") >= 3) & (F.col("hours_silent") > F.col("longest_gap_hours"))
    return g.select(*JOB, "runs", "last_run", "hours_silent", "longest_gap_hours", stopped.alias("stopped"))
