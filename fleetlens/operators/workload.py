"""Workload history reports driven by report requests.

A request names a database, a container, a begin time and a snapshot count
(or, for activity reports, a begin and end time). Thousands of requests
resolve in one job: snapshot ids come from an ordered pass over distinct
snapshot ids per container, and request windows are expanded into their
snapshot ids so they meet the statement deltas through an equi-join on
``(db, dbid, snap_id)`` rather than a range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import dedup, hour_start, round_ratio
from fleetlens.functions.sequences import with_next
from fleetlens.operators.scoping import container_ids, normalized_name
from fleetlens.operators.sessions import user_active
from fleetlens.sources.schemas import ROW_KEYS

DELTA_KEY = list(ROW_KEYS["sql_stat_deltas"])
DIFF_KINDS = ["AWR_DIFF", "AWR_DIFF_GLOBAL"]


def instance_list(text: Column) -> Column:
    """Comma-separated instance numbers as an array of longs. NULL and blank
    mean all instances; a list without any valid number matches none."""
    parts = F.split(F.regexp_replace(text, r"\s+", ""), ",")
    nums = F.filter(F.transform(parts, lambda p: p.try_cast("long")), lambda x: x.isNotNull())
    return F.when(F.trim(text) != "", nums)


def _periods(requests: DataFrame) -> DataFrame:
    """One row per request period: 'a' for every request, 'b' for diffs."""
    n = F.when(F.col("kind") == "SQLRPT", F.lit(1)).otherwise(F.coalesce(F.col("n_snaps"), F.lit(1)))
    base = requests.select(
        "request_id", "kind", "db", "container", "sql_id", "fmt",
        n.cast("long").alias("n"),
        instance_list(F.col("instances")).alias("inst_a"),
        instance_list(F.col("instances_b")).alias("inst_b"),
        "begin_time", "begin_time_b", "end_time",
    )
    a = base.withColumn("period", F.lit("a")).withColumn("t", F.col("begin_time"))
    b = base.filter(F.col("kind").isin(*DIFF_KINDS)).withColumn("period", F.lit("b")).withColumn(
        "t", F.col("begin_time_b")
    )
    return a.unionByName(b)


def snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """Per ``(db, dbid, snap_id)``: earliest and latest end, earliest begin
    over instances."""
    return snapshots.groupBy("db", "dbid", "snap_id").agg(
        F.min("end_interval_time").alias("min_end"),
        F.max("end_interval_time").alias("max_end"),
        F.min("begin_interval_time").alias("min_begin"),
    )


def resolve_requests(
    requests: DataFrame, containers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Every period of every non-activity request with its container, dbid,
    snapshot ids, end times and status, plus the request's own fields."""
    per = _periods(requests.filter(F.col("kind") != "ASH"))
    names = container_ids(containers).groupBy("db", "name_key").agg(
        F.min(F.struct("dbid", "con_id", "name")).alias("c")
    )
    per = per.withColumn("name_key", normalized_name("container")).join(
        names, ["db", "name_key"], "left"
    ).select(
        "*", F.col("c.dbid").alias("dbid"), F.col("c.con_id").alias("con_id"),
        F.col("c.name").alias("con_name"),
    ).drop("c", "name_key")
    snaps = snapshot_ids(snapshots)
    # Lowest snap_id whose end on any instance is at or after t: walk each
    # container's snapshots from the latest end backwards keeping the running
    # minimum id; requests sort after snapshots at equal times.
    probe = per.filter(F.col("dbid").isNotNull()).select(
        "db", "dbid", F.col("t").alias("time"), F.lit(1).alias("side"),
        F.lit(None).cast("long").alias("snap_id"),
    ).distinct()
    marks = snaps.select("db", "dbid", F.col("max_end").alias("time"), F.lit(0).alias("side"), "snap_id")
    w = Window.partitionBy("db", "dbid").orderBy(F.col("time").desc(), "side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = marks.unionByName(probe).select(
        "db", "dbid", "time", "side", F.min("snap_id").over(w).alias("begin_snap")
    ).filter(F.col("side") == 1).select("db", "dbid", F.col("time").alias("t"), "begin_snap")
    r = per.join(found, ["db", "dbid", "t"], "left")
    bs = snaps.select("db", "dbid", F.col("snap_id").alias("begin_snap"),
                      F.col("min_end").alias("begin_end"), F.col("min_begin").alias("begin_start"))
    es = snaps.select("db", "dbid", F.col("snap_id").alias("end_snap"), F.col("min_end").alias("end_end"))
    r = r.withColumn("end_snap", F.col("begin_snap") + F.col("n"))
    r = r.join(bs, ["db", "dbid", "begin_snap"], "left").join(es, ["db", "dbid", "end_snap"], "left")
    status = (
        F.when(F.col("dbid").isNull(), "no_container")
        .when(F.col("begin_snap").isNull(), "no_begin")
        .when(F.col("end_end").isNull(), "no_end")
        .otherwise("ok")
    )
    r = r.withColumn("status", status)
    ok_end = F.col("status") == "ok"
    return r.select(
        "request_id", "period", "kind", "db", "container", "con_name", "con_id", "dbid",
        "begin_snap", F.when(ok_end, F.col("end_snap")).alias("end_snap"),
        "begin_end", F.when(ok_end, F.col("end_end")).alias("end_end"),
        "begin_start", "status", "n", "inst_a", "inst_b", "sql_id", "fmt",
    )


def snapshot_window(requests: DataFrame, containers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Resolve each request period to dbid and begin and end snapshot ids."""
    return resolve_requests(requests, containers, snapshots).select(
        "request_id", "period", "db", "dbid", "begin_snap", "end_snap",
        "begin_end", "end_end", "status",
    )


def window_deltas(windows: DataFrame, deltas: DataFrame, extra: list[str | Column] | None = None) -> DataFrame:
    """Statement deltas inside each resolved window ``begin < snap <= end``.

    Windows are expanded into their snapshot ids (a handful per request) and
    equi-joined on ``(db, dbid, snap_id)``; copies are removed per window.
    """
    extra = extra or []
    ids = windows.filter((F.col("status") == "ok") & (F.col("end_snap") > F.col("begin_snap"))).select(
        "request_id", "period", "db", "dbid", *extra,
        F.explode(F.sequence(F.col("begin_snap") + 1, F.col("end_snap"))).alias("snap_id"),
    )
    rows = deltas.select(
        *DELTA_KEY, "executions_delta", "rows_processed_delta", "elapsed_time_delta",
        "cpu_time_delta", "buffer_gets_delta",
    )
    return ids.join(rows, ["db", "dbid", "snap_id"]).distinct()


def _measures() -> list[Column]:
    return [
        F.sum("executions_delta").alias("executions"),
        F.sum("rows_processed_delta").alias("rows_processed"),
        F.sum("buffer_gets_delta").alias("buffer_gets"),
        F.sum("elapsed_time_delta").alias("elapsed_us"),
        F.sum("cpu_time_delta").alias("cpu_us"),
    ]


def _per_exec(us: str, name: str) -> Column:
    return round_ratio(us, F.col("executions") * F.lit(1_000_000)).alias(name)


def _in_list(lst: str) -> Column:
    return F.col(lst).isNull() | F.array_contains(F.col(lst), F.col("inst_id"))


def workload_report(windows: DataFrame, deltas: DataFrame, top: int = 20) -> DataFrame:
    """Per AWR request and instance, the statements with most elapsed time."""
    win = windows.filter(F.col("kind") == "AWR")
    d = window_deltas(win, deltas, ["inst_a"]).filter(_in_list("inst_a"))
    g = d.groupBy("request_id", "inst_id", "sql_id").agg(*_measures())
    w_tot = Window.partitionBy("request_id", "inst_id")
    w_rank = w_tot.orderBy(F.col("elapsed_us").desc(), "sql_id")
    g = g.withColumn("_total", F.sum("elapsed_us").over(w_tot)).withColumn(
        "rank", F.row_number().over(w_rank)
    ).filter(F.col("rank") <= top)
    return g.select(
        "request_id", "inst_id", "rank", "sql_id", "executions", "rows_processed",
        "buffer_gets", (F.col("elapsed_us") / F.lit(1e6)).alias("elapsed_sec"),
        _per_exec("elapsed_us", "elapsed_per_exec"),
        round_ratio("buffer_gets", "executions").alias("gets_per_exec"),
        round_ratio(F.col("elapsed_us") * F.lit(100), "_total").alias("pct_elapsed"),
    )


def workload_report_global(windows: DataFrame, deltas: DataFrame, top: int = 20) -> DataFrame:
    """Cluster-wide workload report: measures summed over the instances."""
    win = windows.filter(F.col("kind") == "AWR_GLOBAL")
    d = window_deltas(win, deltas, ["inst_a"]).filter(_in_list("inst_a"))
    per_inst = d.groupBy("request_id", "sql_id", "inst_id").agg(*_measures())
    g = per_inst.groupBy("request_id", "sql_id").agg(
        F.count(F.lit(1)).alias("instances"),
        *[F.sum(c).alias(c) for c in ["executions", "rows_processed", "buffer_gets", "elapsed_us"]],
    )
    w_tot = Window.partitionBy("request_id")
    w_rank = w_tot.orderBy(F.col("elapsed_us").desc(), "sql_id")
    g = g.withColumn("_total", F.sum("elapsed_us").over(w_tot)).withColumn(
        "rank", F.row_number().over(w_rank)
    ).filter(F.col("rank") <= top)
    return g.select(
        "request_id", "rank", "sql_id", "instances", "executions", "rows_processed",
        "buffer_gets", (F.col("elapsed_us") / F.lit(1e6)).alias("elapsed_sec"),
        _per_exec("elapsed_us", "elapsed_per_exec"),
        round_ratio("buffer_gets", "executions").alias("gets_per_exec"),
        round_ratio(F.col("elapsed_us") * F.lit(100), "_total").alias("pct_elapsed"),
    )


def _diff(windows: DataFrame, deltas: DataFrame, kind: str, single: bool) -> DataFrame:
    win = windows.filter(F.col("kind") == kind)
    both_ok = win.groupBy("request_id").agg(
        F.count_if(F.col("status") == "ok").alias("ok")
    ).filter(F.col("ok") == 2).select("request_id")
    win = win.join(both_ok, "request_id", "left_semi")
    if single:
        inst_a = F.coalesce(F.col("inst_a")[0], F.lit(1).cast("long"))
        inst_b = F.coalesce(F.col("inst_b")[0], inst_a)
        sel = F.when(F.col("period") == "a", F.array(inst_a)).otherwise(F.array(inst_b))
    else:
        sel = F.when(F.col("period") == "a", F.col("inst_a")).otherwise(F.col("inst_b"))
    win = win.withColumn("insts", sel)
    d = window_deltas(win, deltas, ["insts"]).filter(_in_list("insts"))
    g = d.groupBy("request_id", "sql_id").pivot("period", ["a", "b"]).agg(
        F.sum("executions_delta").alias("ex"),
        F.sum("elapsed_time_delta").alias("el"),
        F.sum("buffer_gets_delta").alias("gets"),
        F.count(F.lit(1)).alias("n"),
    )
    has_a = F.coalesce(F.col("a_n"), F.lit(0)) > 0
    has_b = F.coalesce(F.col("b_n"), F.lit(0)) > 0
    ea, eb = F.coalesce(F.col("a_el"), F.lit(0)), F.coalesce(F.col("b_el"), F.lit(0))
    return g.select(
        "request_id", "sql_id",
        F.col("a_ex").alias("executions_a"), F.col("b_ex").alias("executions_b"),
        (F.col("a_el") / F.lit(1e6)).alias("elapsed_sec_a"),
        (F.col("b_el") / F.lit(1e6)).alias("elapsed_sec_b"),
        F.col("a_gets").alias("gets_a"), F.col("b_gets").alias("gets_b"),
        ((eb - ea) / F.lit(1e6)).alias("elapsed_diff"),
        F.when(has_a, round_ratio((eb - ea) * F.lit(100), F.col("a_el"))).alias("pct_change"),
        F.when(has_a & has_b, "both").when(has_a, "only_a").otherwise("only_b").alias("presence"),
    )


def workload_diff(windows: DataFrame, deltas: DataFrame) -> DataFrame:
    """Two equal-length periods, one instance each, statement by statement."""
    return _diff(windows, deltas, "AWR_DIFF", single=True)


def workload_diff_global(windows: DataFrame, deltas: DataFrame) -> DataFrame:
    """Two periods over instance lists (NULL = all), statement by statement."""
    return _diff(windows, deltas, "AWR_DIFF_GLOBAL", single=False)


def sql_report(windows: DataFrame, deltas: DataFrame) -> DataFrame:
    """One statement over one snapshot interval per instance and plan."""
    win = windows.filter(F.col("kind") == "SQLRPT")
    d = window_deltas(win, deltas, ["inst_a", F.col("sql_id").alias("want")]).filter(
        (F.col("sql_id") == F.col("want")) & _in_list("inst_a")
    )
    g = d.groupBy("request_id", "inst_id", "plan_hash_value").agg(*_measures())
    return g.select(
        "request_id", "inst_id", "plan_hash_value", "executions", "rows_processed",
        "buffer_gets",
        (F.col("elapsed_us") / F.lit(1e6)).alias("elapsed_sec"),
        (F.col("cpu_us") / F.lit(1e6)).alias("cpu_sec"),
        _per_exec("elapsed_us", "elapsed_per_exec"),
        _per_exec("cpu_us", "cpu_per_exec"),
        round_ratio("buffer_gets", "executions").alias("gets_per_exec"),
        round_ratio("rows_processed", "executions").alias("rows_per_exec"),
    )


def activity_requests(requests: DataFrame, containers: DataFrame) -> DataFrame:
    """Activity (ASH) requests with their container resolved; a root
    container covers all containers (``con_id`` NULL)."""
    names = container_ids(containers).groupBy("db", "name_key").agg(
        F.min(F.struct("con_id", "name", "dbid")).alias("c")
    )
    r = requests.filter(F.col("kind") == "ASH").select(
        "request_id", "db", "container", "begin_time", "end_time", "fmt",
        instance_list(F.col("instances")).alias("inst_a"),
        normalized_name("container").alias("name_key"),
    ).join(names, ["db", "name_key"], "left")
    return r.select(
        "request_id", "db", "container", "begin_time", "end_time", "fmt", "inst_a",
        F.col("c.name").alias("con_name"), F.col("c.dbid").alias("dbid"),
        F.when(F.col("name_key") != "cdb$root", F.col("c.con_id")).alias("con_id"),
        F.when(F.col("c.con_id").isNull(), "no_container").otherwise("ok").alias("status"),
    )


def _in_windows(act: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs of a request and a row inside its ``[begin, end)`` window and on
    its instances.

    Windows are expanded into the clock hours they touch and meet the rows
    through an equi-join on ``(db, hour)``; the exact bounds are then applied.
    A row lies in one hour, so distinct rows give distinct pairs.
    """
    ok = act.filter((F.col("status") == "ok") & (F.col("end_time") > F.col("begin_time"))).select(
        "request_id", "db", "begin_time", "end_time", "inst_a", "con_id",
        F.explode(
            F.sequence(hour_start("begin_time"), hour_start("end_time"), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour"),
    )
    rows = rows.withColumn("hour", hour_start("captured_at"))
    return ok.withColumnRenamed("con_id", "want_con").join(rows, ["db", "hour"]).filter(
        (F.col("captured_at") >= F.col("begin_time"))
        & (F.col("captured_at") < F.col("end_time"))
        & _in_list("inst_a")
    )


def _active_samples(act: DataFrame, samples: DataFrame, *columns: str) -> DataFrame:
    """Active samples of each request. Idle rows and copies go before the
    join, so only the few active ones are repeated for overlapping windows."""
    active = samples.filter(user_active()).select(*ROW_KEYS["session_samples"], "con_id", *columns)
    return _in_windows(act, dedup(active, ROW_KEYS["session_samples"])).filter(
        F.col("want_con").isNull() | (F.col("con_id") == F.col("want_con"))
    )


def _captures(act: DataFrame, samples: DataFrame) -> DataFrame:
    """Captures of each request and instance, whatever their sessions did."""
    return _in_windows(act, samples.select("db", "inst_id", "captured_at").distinct()).groupBy("request_id", "inst_id").agg(F.count(F.lit(1)).alias("captures"))


def activity_report(act: DataFrame, samples: DataFrame) -> DataFrame:
    """Per activity request, instance and wait event: samples, share of the
    instance's activity and average active sessions."""
    s = _active_samples(act, samples, "event").groupBy("request_id", "inst_id", "event").agg(F.count(F.lit(1)).alias("samples"))
    w = Window.partitionBy("request_id", "inst_id")
    s = s.withColumn("_all", F.sum("samples").over(w)).join(_captures(act, samples), ["request_id", "inst_id"])
    return s.select(
        "request_id", "inst_id", "event", "samples",
        round_ratio(F.col("samples") * F.lit(100), "_all").alias("pct_activity"),
        round_ratio("samples", "captures").alias("avg_active"),
    )


def activity_report_global(act: DataFrame, samples: DataFrame) -> DataFrame:
    """Activity report summed over the request's instances."""
    captures = _captures(act, samples).groupBy("request_id").agg(F.sum("captures").alias("captures"))
    s = _active_samples(act, samples, "event").groupBy("request_id", "event").agg(F.count(F.lit(1)).alias("samples"))
    w = Window.partitionBy("request_id")
    s = s.withColumn("_all", F.sum("samples").over(w)).join(captures, ["request_id"])
    return s.select(
        "request_id", "event", "samples",
        round_ratio(F.col("samples") * F.lit(100), "_all").alias("pct_activity"),
        round_ratio("samples", "captures").alias("avg_active"),
    )


def activity_breakdown(act: DataFrame, samples: DataFrame, by: Sequence[str] = ("sql_id", "wait_class", "module", "username")) -> DataFrame:
    """Activity per request and instance by each of the columns ``by``, in one
    table with a row per ``dimension`` and ``value``.

    Samples are counted once over all dimensions together; the counts, not the
    samples, are then repeated for each. Blank texts count as NULL. Within a
    dimension, samples add up to those of the activity report.
    """
    counts = _active_samples(act, samples, *(c for c in by if c not in ("con_id", *ROW_KEYS["session_samples"])))
    counts = counts.groupBy("request_id", "inst_id", *by).agg(F.count(F.lit(1)).alias("n"))
    text = lambda c: F.when(F.rlike(F.col(c).cast("string"), F.lit(r"\S")), F.col(c).cast("string"))
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("dimension"), text(c).alias("value")) for c in by)))
    s = counts.select("request_id", "inst_id", "n", each.alias("d")).groupBy("request_id", "inst_id", "d.dimension", "d.value").agg(F.sum("n").alias("samples"))
    whole = F.sum("samples").over(Window.partitionBy("request_id", "inst_id", "dimension"))
    return s.withColumn("_all", whole).join(_captures(act, samples), ["request_id", "inst_id"]).select(
        "request_id", "inst_id", "dimension", "value", "samples",
        (100 * F.col("samples") / F.col("_all")).alias("pct_activity"),
        (F.col("samples") / F.col("captures")).alias("avg_active"),
    )


def request_instances(windows: DataFrame, instances: DataFrame, lst: str = "inst_a") -> DataFrame:
    """Instances a request covers: its list, else every instance of its db."""
    known = instances.select("db", "inst_id").distinct()
    listed = windows.filter(F.col(lst).isNotNull()).select(
        "*", F.explode(lst).alias("inst_id")
    )
    every = windows.filter(F.col(lst).isNull()).join(known, "db")
    return listed.unionByName(every)


def advisor_reports(
    windows: DataFrame, instances: DataFrame, advisor_tasks: DataFrame | None = None
) -> DataFrame:
    """Stored advisor findings per resolved ADDM request, by task name:
    ``ADDM:<dbid>_<inst>_<begin_snap>`` per listed instance, or
    ``ADDM:<dbid>_<begin_snap>`` for the whole database."""
    win = windows.filter((F.col("kind") == "ADDM") & (F.col("status") == "ok"))
    per = request_instances(win.filter(F.col("inst_a").isNotNull()), instances).select(
        "request_id", "db", F.col("inst_id").cast("string").alias("inst_label"),
        F.format_string("ADDM:%d_%d_%d", "dbid", "inst_id", "begin_snap").alias("task_name"),
        "begin_snap",
    )
    whole = win.filter(F.col("inst_a").isNull()).select(
        "request_id", "db", F.lit("ALL_INST").alias("inst_label"),
        F.format_string("ADDM:%d_%d", "dbid", "begin_snap").alias("task_name"),
        "begin_snap",
    )
    out = per.unionByName(whole)
    if advisor_tasks is None:
        return out.withColumn("report_text", F.lit(None).cast("string"))
    tasks = advisor_tasks.select("db", "task_name", "report_text").dropDuplicates(["db", "task_name"])
    return out.join(tasks, ["db", "task_name"], "left")


def advisor_finding_summary(tasks: DataFrame) -> DataFrame:
    """Findings of the advisor over the whole fleet, the most frequent first.

    A finding is a line ``Finding <n>: <title>``; the line after it may tell its
    impact in percent of activity. Only tasks of one instance count, as those of
    a whole database repeat them.
    """
    lines = F.transform(F.split("report_text", r"\r\n|\r|\n"), lambda l: F.regexp_replace(l, r"\s+$", ""))
    rows = tasks.where(F.rlike("task_name", F.lit(r"^ADDM:[0-9]+_[0-9]+_[0-9]+$"))).distinct().withColumn("lines", lines)
    pairs = F.arrays_zip("lines", F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))).alias("following"))
    rows = rows.select("db", "task_name", F.explode(pairs).alias("p")).select("db", "task_name", F.col("p.lines").alias("line"), F.col("p.following").alias("following"))
    number = r"[0-9]+(?:\.[0-9]+)?"
    rows = rows.where(F.rlike("line", F.lit("^Finding [0-9]+: .+$"))).select(
        "db", "task_name",
        F.regexp_extract("line", "^Finding [0-9]+: (.+)$", 1).alias("title"),
        F.nullif(F.regexp_extract("following", f"^Impact: ({number})% of activity, {number} sessions$", 1), F.lit("")).cast("double").alias("impact"),
    )
    titles = rows.groupBy("title").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("db", "task_name").alias("tasks"),
        F.count_distinct("db").alias("databases"),
        F.avg("impact").alias("avg_impact_pct"),
        F.max("impact").alias("max_impact_pct"),
    )
    # The advisor knows some dozens of titles, so numbering them takes one small task.
    rank = F.row_number().over(Window.orderBy(F.desc("findings"), "title"))
    return titles.select("title", rank.alias("rank"), "findings", "tasks", "databases", "avg_impact_pct", "max_impact_pct")


def snapshot_gaps(snapshots: DataFrame, bucket: int = 1 << 12) -> DataFrame:
    """Missing snapshot ids per database, container and instance, with the
    time span each run of missing ids covers."""
    keys = ["db", "dbid", "inst_id"]
    snaps = dedup(
        snapshots.select(*keys, "snap_id", "begin_interval_time", "end_interval_time"),
        ROW_KEYS["snapshots"],
    )
    nxt = with_next(
        snaps, keys, "snap_id", ["begin_interval_time"],
        F.floor(F.col("snap_id") / F.lit(bucket)),
    )
    return nxt.filter(F.col("next_snap_id") > F.col("snap_id") + 1).select(
        *keys,
        (F.col("snap_id") + 1).alias("first_missing"),
        (F.col("next_snap_id") - 1).alias("last_missing"),
        (F.col("next_snap_id") - F.col("snap_id") - 1).alias("missing"),
        F.col("end_interval_time").alias("gap_start"),
        F.col("next_begin_interval_time").alias("gap_end"),
    )


def _ext(kind: Column, fmt: Column) -> Column:
    html = fmt.isNull() | (F.lower(fmt) == "html")
    return F.when(kind == "ADDM", ".txt").when(html, ".html").otherwise(".txt")


def report_manifest(windows: DataFrame, act: DataFrame, instances: DataFrame) -> DataFrame:
    """Documents each resolved request produces: folder (the kind), file
    name and instance label, one per instance or one for the whole database.

    Diff names use each period's own end time.
    """
    ok = windows.filter(F.col("status") == "ok")
    a = ok.filter(F.col("period") == "a")
    fr = F.date_format("begin_end", "yyMMdd_HHmm")
    to = F.date_format("end_end", "HHmm")

    def per_instance(kind: str, name: Column) -> DataFrame:
        rows = request_instances(a.filter(F.col("kind") == kind), instances)
        return rows.select(
            "request_id", F.col("kind").alias("folder"),
            F.concat(name, _ext(F.col("kind"), F.col("fmt"))).alias("file_name"),
            F.col("inst_id").cast("string").alias("inst_label"),
        )

    inst = F.col("inst_id").cast("string")
    awr = per_instance("AWR", F.concat_ws("_", F.lit("awr"), "db", "con_name", inst, fr, to))
    sqlrpt = per_instance(
        "SQLRPT", F.concat_ws("_", F.lit("awrsql_report"), "sql_id", "con_name", inst, fr, to)
    )
    glob = a.filter(F.col("kind") == "AWR_GLOBAL").select(
        "request_id", F.col("kind").alias("folder"),
        F.concat(F.concat_ws("_", F.lit("awr_global_rac"), "db", "con_name", fr, to),
                 _ext(F.col("kind"), F.col("fmt"))).alias("file_name"),
        F.lit("ALL").alias("inst_label"),
    )
    addm_fr = F.date_format("begin_start", "yyyyMMdd_HHmm")
    addm_to = F.date_format("begin_end", "HHmm")
    addm_inst = request_instances(
        a.filter((F.col("kind") == "ADDM") & F.col("inst_a").isNotNull()), instances
    ).select(
        "request_id", F.col("kind").alias("folder"),
        F.concat(F.concat_ws("_", F.lit("addm"), "con_name", inst, addm_fr, addm_to), F.lit(".txt")).alias(
            "file_name"
        ),
        F.col("inst_id").cast("string").alias("inst_label"),
    )
    addm_all = a.filter((F.col("kind") == "ADDM") & F.col("inst_a").isNull()).select(
        "request_id", F.col("kind").alias("folder"),
        F.concat(F.concat_ws("_", F.lit("addm"), "con_name", F.lit("ALL_INST"), addm_fr, addm_to),
                 F.lit(".txt")).alias("file_name"),
        F.lit("ALL_INST").alias("inst_label"),
    )
    # Diffs: both periods must resolve; each period labels itself.
    d = ok.filter(F.col("kind").isin(*DIFF_KINDS))
    pa = d.filter(F.col("period") == "a").alias("pa")
    pb = d.filter(F.col("period") == "b").alias("pb")
    pair = pa.join(pb, "request_id")
    single_a = F.coalesce(F.col("pa.inst_a")[0], F.lit(1).cast("long")).cast("string")
    single_b = F.coalesce(F.col("pa.inst_b")[0], F.col("pa.inst_a")[0], F.lit(1).cast("long")).cast("string")
    list_a = F.coalesce(F.array_join(F.col("pa.inst_a"), ","), F.lit("ALL"))
    list_b = F.coalesce(F.array_join(F.col("pa.inst_b"), ","), F.lit("ALL"))
    is_single = F.col("pa.kind") == "AWR_DIFF"
    ia = F.when(is_single, single_a).otherwise(list_a)
    ib = F.when(is_single, single_b).otherwise(list_b)
    prefix = F.when(is_single, F.lit("awrdiff")).otherwise(F.lit("awrdiff_global_rac"))
    h = "yyMMdd_HH"
    diff = pair.select(
        "request_id", F.col("pa.kind").alias("folder"),
        F.concat(
            F.concat_ws(
                "_", prefix, F.col("pa.con_name"),
                ia, F.date_format("pa.begin_end", h), F.date_format("pa.end_end", "HH"),
                ib, F.date_format("pb.begin_end", h), F.date_format("pb.end_end", "HH"),
            ),
            _ext(F.col("pa.kind"), F.col("pa.fmt")),
        ).alias("file_name"),
        F.concat_ws("/", ia, ib).alias("inst_label"),
    )
    ash_ok = act.filter(F.col("status") == "ok")
    afr = F.date_format("begin_time", "yyMMdd_HHmm")
    ato = F.date_format("end_time", "HHmm")
    ash_inst = request_instances(ash_ok.filter(F.col("inst_a").isNotNull()), instances).select(
        "request_id", F.lit("ASH").alias("folder"),
        F.concat(F.concat_ws("_", F.lit("ashrpt_inst"), inst, "con_name", afr, ato),
                 _ext(F.lit("ASH"), F.col("fmt"))).alias("file_name"),
        F.col("inst_id").cast("string").alias("inst_label"),
    )
    ash_all = ash_ok.filter(F.col("inst_a").isNull()).select(
        "request_id", F.lit("ASH").alias("folder"),
        F.concat(F.concat_ws("_", F.lit("ashrpt_global"), "con_name", afr, ato),
                 _ext(F.lit("ASH"), F.col("fmt"))).alias("file_name"),
        F.lit("ALL").alias("inst_label"),
    )
    parts = [awr, sqlrpt, glob, addm_inst, addm_all, diff, ash_inst, ash_all]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
