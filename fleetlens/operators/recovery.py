"""Reports on what a database can be restored from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import current_copies
from fleetlens.functions.sequences import with_next
from fleetlens.operators.availability import DEFAULT_AS_OF, SEQUENCE_BUCKET, backup_coverage
from fleetlens.sources.schemas import HISTORY_KEYS
from fleetlens.streaming.reports import standby_lag_state, standby_lag_view


def restore_chain(jobs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Backup jobs needed to restore each database to ``as_of``.

    The newest full backup comes first, then every incremental backup started
    after it, then every archived-log backup started since the last of those.
    Only jobs completed by ``as_of`` count, each as its newest exported copy.
    """
    usable = (F.col("status") == "COMPLETED") & (F.col("end_time") <= F.lit(as_of).cast("timestamp_ntz")) & F.col("input_type").isin("DB FULL", "DB INCR", "ARCHIVELOG")
    job = ["session_recid", "session_stamp"]
    rows = current_copies(jobs.select("db", *job, "input_type", "status", "start_time", "end_time", "output_bytes", "collected_at"), HISTORY_KEYS["backup_jobs"], "collected_at", usable)
    # All backups of one database are a few a day.
    db = Window.partitionBy("db")
    order = F.struct("start_time", *job)
    rows = rows.withColumn("base", F.max(F.when(F.col("input_type") == "DB FULL", order)).over(db))
    incremental = (F.col("input_type") == "DB INCR") & (F.col("start_time") > F.col("base.start_time"))
    rows = rows.withColumn("logs_from", F.coalesce(F.max(F.when(incremental, F.col("start_time"))).over(db), F.col("base.start_time")))
    step = (
        F.when((F.col("input_type") == "DB FULL") & (order == F.col("base")), "full")
        .when(incremental, "incremental")
        .when((F.col("input_type") == "ARCHIVELOG") & (F.col("start_time") >= F.col("logs_from")), "archivelog")
    )
    return rows.select("db", *job, step.alias("step"), "start_time", "end_time", "output_bytes").where("step is not null")


def recovery_readiness(instances: DataFrame, jobs: DataFrame, flashback: DataFrame, logs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each database could be recovered at ``as_of``: age of its last
    good backup, how far flashback reaches against its target, and how many logs
    the standby still has to apply. What no table tells is NULL."""
    end = F.lit(as_of).cast("timestamp_ntz")
    dbs = instances.where(F.col("captured_at") <= end).select("db").distinct()
    backups = backup_coverage(jobs, as_of).select("db", F.col("hours_since_db_backup").alias("hours_since_backup"))
    reach = F.timestamp_diff("MICROSECOND", F.col("oldest_flashback_time"), F.col("captured_at")) / 3.6e9
    newest = flashback.where(F.col("captured_at") <= end).groupBy("db", "captured_at").agg(F.min(reach).alias("flashback_hours"), (F.max("retention_target") / 60).alias("target_hours"))
    newest = newest.groupBy("db").agg(F.max(F.struct("captured_at", "flashback_hours", "target_hours")).alias("f")).select("db", "f.flashback_hours", "f.target_hours")
    gaps = standby_lag_view(standby_lag_state(logs)).groupBy("db").agg(F.max("log_gap").alias("standby_gap"))
    rows = dbs.join(backups, "db", "left").join(newest, "db", "left").join(gaps, "db", "left")
    return rows.select("db", "hours_since_backup", "flashback_hours", "target_hours", (F.col("flashback_hours") >= F.col("target_hours")).alias("target_met"), "standby_gap")


def restore_windows(jobs: DataFrame, logs: DataFrame) -> DataFrame:
    """For each completed full backup, the times its database can be restored to.

    The archived logs of every thread must lead on from the backup without a
    gap; the thread that ends first sets ``restorable_until``. That is NULL for
    a backup whose logs end before it does, which cannot be used.

    Only backups, days and gaps of a thread are put in order, never its logs.
    """
    job, thread = ["db", "session_recid", "session_stamp"], ["db", "thread_no"]
    full = (F.col("input_type") == "DB FULL") & (F.col("status") == "COMPLETED") & F.col("end_time").isNotNull()
    backups = current_copies(jobs.select(*job, "input_type", "status", "start_time", "end_time", "collected_at"), job, "collected_at", full)
    backups = backups.select(*job, "start_time", "end_time", F.unix_date(F.to_date("start_time")).alias("day"))
    logs = logs.where("dest_id = 1 and archived = 'YES' and completion_time is not null").groupBy(*thread, "sequence_no").agg(F.max("completion_time").alias("time"))
    logs = logs.withColumn("day", F.unix_date(F.to_date("time")))

    # The log to begin with: the highest one of earlier days or of the same day.
    starts = backups.join(logs.groupBy(*thread).agg(F.min("sequence_no").alias("lowest")), "db")
    days = logs.groupBy(*thread, "day").agg(F.max("sequence_no").alias("highest"))
    earlier = Window.partitionBy(*thread).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    starts = starts.unionByName(days, allowMissingColumns=True).withColumn("earlier", F.max("highest").over(earlier)).where("session_recid is not null").drop("highest")
    same_day = starts.join(logs.select(*thread, "day", "sequence_no", "time"), [*thread, "day"]).where("time < start_time")
    same_day = same_day.groupBy(*job, "thread_no").agg(F.max("sequence_no").alias("same_day"))
    starts = starts.join(same_day, [*job, "thread_no"], "left")
    starts = starts.select(*job, "thread_no", F.coalesce(F.greatest("earlier", "same_day"), "lowest").alias("sequence_no"))

    # The last log before the next gap.
    following = with_next(logs.select(*thread, "sequence_no", "time"), thread, "sequence_no", [], F.floor(F.col("sequence_no") / SEQUENCE_BUCKET))
    ends = following.where("next_sequence_no is null or next_sequence_no > sequence_no + 1").select(*thread, "sequence_no", F.struct("sequence_no", "time").alias("last"))
    onward = Window.partitionBy(*thread).orderBy("sequence_no").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    reached = starts.unionByName(ends, allowMissingColumns=True).withColumn("last", F.min("last").over(onward)).where("session_recid is not null")
    reached = reached.groupBy(*job).agg(F.min("last.time").alias("until"))

    until = F.coalesce("until", "end_time")
    return backups.join(reached, job, "left").select(*job, F.col("end_time").alias("restorable_from"), F.when(until >= F.col("end_time"), until).alias("restorable_until"))
