"""Availability, backup and recovery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import current_copies, dedup, round_ratio
from fleetlens.functions.sequences import with_next
from fleetlens.operators.scoping import latest_capture
from fleetlens.sources.schemas import HISTORY_KEYS, ROW_KEYS

DEFAULT_AS_OF = "2024-04-01 00:00:00"


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def instance_overview(instances: DataFrame) -> DataFrame:
    """Instance and database state per capture and instance."""
    return dedup(
        instances.select(
            "db", "captured_at", "inst_id", "instance_name", "host_name",
            "startup_time", "logins", "status", "open_mode", "log_mode",
            "database_role", "controlfile_type",
        ),
        ROW_KEYS["instance_states"],
    )


def container_status(containers: DataFrame) -> DataFrame:
    """Every container on every instance per capture (also the pick list)."""
    return dedup(
        containers.select(
            "db", "captured_at", "con_id", "inst_id", "dbid", "name",
            "open_mode", "restricted", "open_time",
        ),
        ROW_KEYS["container_states"],
    )


def backup_status(jobs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Non-archive-log backup jobs started after midnight ``days`` before ``as_of``."""
    since = F.date_sub(F.to_date(_ts(as_of)), days).cast("timestamp_ntz")
    cur = current_copies(
        jobs,
        HISTORY_KEYS["backup_jobs"],
        "collected_at",
        (F.col("input_type") != "ARCHIVELOG")
        & (F.col("start_time") > since)
        & (F.col("start_time") <= _ts(as_of)),
    )
    return cur.select(
        "db", "session_recid", "session_stamp", "input_type",
        F.date_format("start_time", "EEEE").alias("weekday"),
        "start_time", "end_time", "time_taken_display", "status",
        round_ratio("output_bytes", F.lit(1_048_576)).alias("output_mb"),
    )


def _failed_backup():
    return (F.col("status") == "FAILED") | F.col("status").contains("ERRORS")


def backup_coverage(jobs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest successful full, incremental and archive-log backups per
    database, hours since the newest database backup, and recent failures."""
    end = _ts(as_of)
    cur = current_copies(
        jobs, HISTORY_KEYS["backup_jobs"], "collected_at", F.col("start_time") <= end
    )
    ok = F.col("status") == "COMPLETED"
    g = cur.groupBy("db").agg(
        F.max(F.when(ok & (F.col("input_type") == "DB FULL"), F.col("start_time"))).alias("last_full"),
        F.max(F.when(ok & (F.col("input_type") == "DB INCR"), F.col("start_time"))).alias("last_incr"),
        F.max(F.when(ok & (F.col("input_type") == "ARCHIVELOG"), F.col("start_time"))).alias("last_arch"),
        F.count_if(_failed_backup() & (F.col("start_time") > end - F.expr("INTERVAL 7 DAYS"))).alias("failed_7d"),
    )
    last_db = F.greatest("last_full", "last_incr")
    return g.select(
        "db", "last_full", "last_incr", "last_arch",
        round_ratio(F.timestamp_diff("MICROSECOND", last_db, end), F.lit(3_600_000_000)).alias(
            "hours_since_db_backup"
        ),
        F.col("failed_7d").cast("long").alias("failed_7d"),
    )


def backup_pieces(
    jobs: DataFrame, set_details: DataFrame, sets: DataFrame, output: DataFrame
) -> DataFrame:
    """Backup pieces per job by kind, and the lowest instance that wrote output.

    Kinds: control file included; full datafile (type D, no level); level 0;
    level 1; archive log. Only sets whose input was not scan-only count.
    Jobs without sets keep NULL counts.
    """
    real = set_details.join(
        sets.filter(F.col("input_file_scan_only") == "NO").select(
            "db", "set_stamp", "set_count"
        ),
        ["db", "set_stamp", "set_count"],
        "left_semi",
    )
    cf = F.col("controlfile_included").isin("YES", "SBY")
    t, lvl = F.col("backup_type"), F.col("incremental_level")
    pieces = real.groupBy("db", "session_recid", "session_stamp").agg(
        F.sum(F.when(cf, F.col("pieces")).otherwise(0)).alias("cf"),
        F.sum(F.when(~cf & (t == "D") & lvl.isNull(), F.col("pieces")).otherwise(0)).alias("df"),
        F.sum(F.when(~cf & (t == "D") & (lvl == 0), F.col("pieces")).otherwise(0)).alias("i0"),
        F.sum(F.when(~cf & (t == "I") & (lvl == 1), F.col("pieces")).otherwise(0)).alias("i1"),
        F.sum(F.when(t == "L", F.col("pieces")).otherwise(0)).alias("l"),
    )
    inst = output.groupBy("db", "session_recid", "session_stamp").agg(
        F.min("inst_id").alias("inst_id")
    )
    key = ["db", "session_recid", "session_stamp"]
    base = current_copies(jobs, HISTORY_KEYS["backup_jobs"], "collected_at").select(
        *key, "input_type", "status", "start_time"
    )
    return base.join(pieces, key, "left").join(inst, key, "left")


def standby_lag(
    archived: DataFrame, instances: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Standby sync per instance of each database's newest capture."""
    inst = latest_capture(instances, as_of, ROW_KEYS["instance_states"])
    applied = (F.col("dest_id") == 2) & (F.col("applied") == "YES")
    per_thread = archived.groupBy("db", "thread_no").agg(
        F.max(F.when((F.col("dest_id") == 1) & (F.col("archived") == "YES"), F.col("sequence_no"))).alias(
            "log_archived"
        ),
        F.max(F.when(applied, F.col("sequence_no"))).alias("log_applied"),
        F.max(F.when(applied, F.col("completion_time"))).alias("thread_last_applied"),
    )
    per_db = per_thread.groupBy("db").agg(F.max("thread_last_applied").alias("last_applied"))
    return inst.join(per_thread, ["db", "thread_no"]).join(per_db, ["db"]).select(
        "db", "inst_id",
        F.upper(F.substring_index("host_name", ".", 1)).alias("hostname"),
        F.col("db_name").alias("database"),
        "log_archived", "log_applied",
        (F.col("log_archived") - F.col("log_applied")).alias("log_gap"),
        "last_applied",
    )


def archive_heatmap(switches: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Log switches per day and instance with one column per hour of day.

    One hash aggregate with 24 conditional counts: every hour column is 0
    rather than NULL when empty, and the hours sum to ``total``.
    """
    end = _ts(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    sw = dedup(
        switches.filter(
            (F.col("thread_no") == F.col("inst_id"))
            & (F.col("first_time") >= start)
            & (F.col("first_time") <= end)
        ).select("db", "inst_id", "thread_no", "sequence_no", "first_time"),
        ["db", "inst_id", "thread_no", "sequence_no"],
    )
    hr = F.hour("first_time")
    g = sw.groupBy("db", F.to_date("first_time").alias("day"), "inst_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(hr == h).alias(f"h{h}") for h in range(24)],
    )
    return g.select(
        "db", "day", "inst_id",
        F.date_format("day", "EEEE").alias("weekday"),
        "total",
        *[F.col(f"h{h}").cast("long").alias(f"h{h}") for h in range(24)],
        round_ratio("total", F.lit(24)).alias("avg_per_hour"),
    )


def flashback_status(instances: DataFrame, flashback_log: DataFrame | None = None) -> DataFrame:
    """Flashback flag per capture and instance, with the flashback log's
    retention target, oldest time and sizes where a log row was collected."""
    base = dedup(
        instances.select("db", "captured_at", "inst_id", "instance_name", "flashback_on"),
        ROW_KEYS["instance_states"],
    )
    cols = ["retention_target", "oldest_flashback_time", "flashback_size", "estimated_flashback_size"]
    if flashback_log is None:
        return base.select(
            "*",
            F.lit(None).cast("long").alias("retention_target"),
            F.lit(None).cast("timestamp_ntz").alias("oldest_flashback_time"),
            F.lit(None).cast("long").alias("flashback_size"),
            F.lit(None).cast("long").alias("estimated_flashback_size"),
        )
    fl = dedup(flashback_log.select("db", "captured_at", "inst_id", *cols), ["db", "captured_at", "inst_id"])
    return base.join(fl, ["db", "captured_at", "inst_id"], "left")


def instance_restarts(instances: DataFrame) -> DataFrame:
    """Restarts found as changes of startup time, with the uptime before each.

    Startup times are reduced to distinct values per instance first (a
    partial aggregate); the ordered pass then runs over restarts only.
    """
    starts = instances.groupBy("db", "inst_id", "startup_time").agg(
        F.min("captured_at").alias("first_seen")
    )
    w = Window.partitionBy("db", "inst_id").orderBy("startup_time")
    return (
        starts.withColumn("previous_startup", F.lag("startup_time").over(w))
        .filter(F.col("previous_startup").isNotNull())
        .select(
            "db", "inst_id", "startup_time", "previous_startup",
            F.timestamp_diff("SECOND", "previous_startup", "startup_time").alias("uptime_before_s"),
            "first_seen",
        )
    )


SEQUENCE_BUCKET = 1 << 16


def redo_sequence_gaps(switches: DataFrame) -> DataFrame:
    """Missing log sequence numbers per database thread, as runs.

    The successor of each sequence number is found in bounded buckets of
    sequence numbers, so a thread with a huge history is spread over many
    tasks rather than one.
    """
    seqs = switches.select("db", "thread_no", "sequence_no").distinct()
    nxt = with_next(
        seqs, ["db", "thread_no"], "sequence_no", [],
        F.floor(F.col("sequence_no") / F.lit(SEQUENCE_BUCKET)),
    )
    return nxt.filter(F.col("next_sequence_no") > F.col("sequence_no") + 1).select(
        "db", "thread_no",
        (F.col("sequence_no") + 1).alias("first_missing"),
        (F.col("next_sequence_no") - 1).alias("last_missing"),
        (F.col("next_sequence_no") - F.col("sequence_no") - 1).alias("missing"),
    )


def recovery_area_usage(recovery_dest: DataFrame) -> DataFrame:
    """Recovery area limit and use per capture; whole-number percent used,
    0 when nothing is used, NULL when the limit is 0."""
    used = F.coalesce(F.col("space_used"), F.lit(0))
    return dedup(recovery_dest, ["db", "captured_at", "name"]).select(
        "db", "captured_at", "name",
        round_ratio("space_limit", F.lit(1_048_576), 0).alias("limit_mb"),
        round_ratio(used, F.lit(1_048_576), 0).alias("used_mb"),
        F.when(used == 0, F.lit(0.0)).otherwise(round_ratio(used * F.lit(100), "space_limit", 0)).alias("pct_used"),
    )


def recovery_area_by_type(recovery_usage: DataFrame) -> DataFrame:
    """Recovery area use per file type."""
    return dedup(recovery_usage, ["db", "captured_at", "file_type"]).select(
        "db", "captured_at", "file_type",
        F.col("percent_space_used").alias("pct_used"),
        F.col("percent_space_reclaimable").alias("pct_reclaimable"),
        F.col("number_of_files").alias("files"),
    )
