"""Reports that trace slow statements and incidents back to what happened."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import current_copies
from fleetlens.operators.availability import DEFAULT_AS_OF, instance_restarts
from fleetlens.operators.configuration import configuration_changes
from fleetlens.sources.schemas import HISTORY_KEYS

SNAPSHOT = ["db", "dbid", "inst_id", "snap_id"]
#: A plan line that reads a table: "| id | operation | name |".
TABLE_READ = r"\| *TABLE ACCESS[^|]*\| *([^| ]([^|]*[^| ])?) *\|\z"


def restart_impact(instances: DataFrame, deltas: DataFrame, snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Seconds per execution of each statement in the ``days`` before and after
    each restart of an instance, for statements that ran on both sides.

    A snapshot counts before a restart if it ended by then, and after it if it
    began since; one that spans the restart counts on neither side.
    """
    restarts = instance_restarts(instances).select("db", "inst_id", "startup_time")
    start, span = F.col("startup_time"), F.make_dt_interval(F.lit(days))
    side = lambda after, begin, end: F.transform(F.sequence(F.to_date(begin), F.to_date(end)), lambda d: F.struct(F.lit(after).alias("after"), d.alias("day")))
    # Restarts meet snapshots on the day, so that no instance's whole history is compared.
    restarts = restarts.select("*", F.inline(F.concat(side(False, start - span, start), side(True, start, start + span))))
    ends = F.array(*(F.struct(F.lit(after).alias("after"), F.to_date(at).alias("day"), F.col(at).alias("at")) for after, at in ((False, "end_interval_time"), (True, "begin_interval_time"))))
    near = F.when(F.col("after"), (F.col("at") >= start) & (F.col("at") < start + span)).otherwise((F.col("at") > start - span) & (F.col("at") <= start))
    windows = snapshots.select(*SNAPSHOT, F.inline(ends)).join(restarts, ["db", "inst_id", "after", "day"]).where(near).select(*SNAPSHOT, "startup_time", "after").distinct()

    rows = deltas.join(windows, SNAPSHOT).distinct()
    total = lambda c, after: F.sum(F.when(F.col("after") == after, F.col(c)))
    sums = {f"{c}_{after}": total(c, after) for c in ("executions_delta", "elapsed_time_delta") for after in (False, True)}
    rows = rows.groupBy("db", "inst_id", "startup_time", "dbid", "sql_id").agg(*(F.coalesce(s, F.lit(0)).alias(k) for k, s in sums.items()))
    rows = rows.where("executions_delta_false > 0 and executions_delta_true > 0")
    per_run = lambda after: F.col(f"elapsed_time_delta_{after}") / 1e6 / F.col(f"executions_delta_{after}")
    rows = rows.select("db", "inst_id", "startup_time", "dbid", "sql_id", per_run(False).alias("before_sec"), per_run(True).alias("after_sec"))
    return rows.withColumn("ratio", F.when(F.col("before_sec") != 0, F.col("after_sec") / F.col("before_sec")))


def stale_statistics_impact(runs: DataFrame, plans: DataFrame, deltas: DataFrame, as_of: str = DEFAULT_AS_OF, stats_job: str = "GATHER_STATS_NIGHTLY", days: int = 7) -> DataFrame:
    """Tables that statements read, with the time spent in those statements and
    when the optimizer's statistics were last gathered.

    ``stats_job`` analyzes all tables of its container; its last success is
    their age. Statistics are stale if they are over ``days`` old or missing.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    plan = ["db", "con_id", "sql_id", "plan_hash_value"]
    reads = plans.where(F.col("line").rlike(TABLE_READ)).select(*plan, F.regexp_extract("line", TABLE_READ, 1).alias("table_name")).distinct()
    # Plans are added up before they meet the tables that they read.
    spent = deltas.distinct().groupBy(*plan).agg(F.sum(F.coalesce("elapsed_time_delta", F.lit(0))).alias("elapsed"), F.lit(True).alias("ran"))
    tables = reads.join(spent, plan, "left").groupBy("db", "con_id", "table_name").agg(
        F.count_distinct(F.when(F.col("ran"), F.col("sql_id"))).alias("statements"), (F.coalesce(F.sum("elapsed"), F.lit(0)) / 1e6).alias("elapsed_sec")
    )
    good = (F.col("status") == "SUCCEEDED") & (F.lower("job_name") == stats_job.lower()) & (F.col("log_date") <= end)
    analyzed = runs.where(good).groupBy("db", "con_id").agg(F.max("log_date").alias("analyzed_at"))
    stale = F.coalesce(F.col("analyzed_at") < end - F.make_dt_interval(F.lit(days)), F.lit(True))
    return tables.join(analyzed, ["db", "con_id"], "left").select("db", "con_id", "table_name", "analyzed_at", stale.alias("stale"), "statements", "elapsed_sec")


def first_plan_uses(deltas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """When each plan of a statement first ran (``first_use``), and when the
    statement did (``statement_use``). Snapshots are merged, not broadcast: a
    fleet has many more than fit in memory."""
    ran = deltas.where("executions_delta > 0").select(*SNAPSHOT, "sql_id", "plan_hash_value").distinct()
    uses = ran.join(snapshots.select(*SNAPSHOT, "end_interval_time").hint("merge"), SNAPSHOT).groupBy("db", "dbid", "sql_id", "plan_hash_value").agg(F.min("end_interval_time").alias("first_use"))
    return uses.withColumn("statement_use", F.min("first_use").over(Window.partitionBy("db", "dbid", "sql_id")))


def incident_timeline(
    instances: DataFrame, containers: DataFrame, files: DataFrame, backups: DataFrame, runs: DataFrame, deltas: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Restarts, configuration changes, failed backups and jobs, and new plans
    of each database in one list by time. Events of one kind, time and subject
    share a row that counts them."""

    def events(df: DataFrame, kind: str, at: str, subject: Column) -> DataFrame:
        return df.select("db", F.col(at).alias("happened_at"), F.lit(kind).alias("kind"), subject.alias("subject"))

    backups = backups.select(*HISTORY_KEYS["backup_jobs"], "input_type", "status", "start_time", "collected_at")
    failed_backups = current_copies(backups, HISTORY_KEYS["backup_jobs"], "collected_at", (F.col("status") == "FAILED") | F.col("status").contains("ERRORS"))
    runs = runs.select("log_id", "db", "owner", "job_name", "log_date", "status", "collected_at")
    failed_runs = current_copies(runs, HISTORY_KEYS["job_runs"], "collected_at", F.col("status") == "FAILED")
    kinds = [
        events(instance_restarts(instances), "restart", "startup_time", F.col("inst_id").cast("string")),
        events(configuration_changes(instances, containers, files), "configuration", "captured_at", F.col("item")),
        events(failed_backups, "backup_failed", "start_time", F.col("input_type")),
        events(failed_runs, "job_failed", "log_date", F.concat("owner", F.lit("."), "job_name")),
        events(first_plan_uses(deltas, snapshots).where("first_use > statement_use"), "new_plan", "first_use", F.col("sql_id")),
    ]
    return reduce(DataFrame.unionByName, kinds).groupBy("db", "happened_at", "kind", "subject").agg(F.count("*").alias("events"))
