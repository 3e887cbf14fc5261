"""Statement reports over workload history (``sql_stat_deltas``,
``snapshots``) and the cursor cache (``sql_cursors``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import dedup, round_half_up, round_ratio
from fleetlens.operators.availability import DEFAULT_AS_OF
from fleetlens.sources.schemas import ROW_KEYS

DELTA_KEY = list(ROW_KEYS["sql_stat_deltas"])
SNAP_KEY = list(ROW_KEYS["snapshots"])


def snapshot_starts(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot key with its interval start and end."""
    return dedup(
        snapshots.select(*SNAP_KEY, "begin_interval_time", "end_interval_time"), SNAP_KEY
    )


def _id_filter(df: DataFrame, sql_ids: Sequence[str] | DataFrame | None) -> DataFrame:
    """Rows of the given statements: a list (empty matches nothing), a
    DataFrame with ``sql_id`` (semi join), or None for every statement."""
    if sql_ids is None:
        return df
    if isinstance(sql_ids, DataFrame):
        return df.join(sql_ids.select("sql_id").distinct(), ["sql_id"], "left_semi")
    return df.filter(F.col("sql_id").isin(list(sql_ids))) if sql_ids else df.limit(0)


def plan_history(
    deltas: DataFrame, snapshots: DataFrame, sql_ids: Sequence[str] | DataFrame | None
) -> DataFrame:
    """Per snapshot, instance and plan of the given statements: executions,
    rows, and seconds and buffer gets per execution.

    ``sql_ids`` is a list (an empty list matches nothing), a DataFrame with
    a ``sql_id`` column, so thousands of statements resolve in one semi join,
    or None for every statement.
    """
    rows = dedup(
        _id_filter(deltas.filter(F.col("executions_delta") > 0), sql_ids).select(
            *DELTA_KEY, "executions_delta", "rows_processed_delta",
            "elapsed_time_delta", "buffer_gets_delta",
        ),
        DELTA_KEY,
    )
    snaps = snapshot_starts(snapshots).drop("end_interval_time")
    g = rows.join(snaps, SNAP_KEY).groupBy(
        *SNAP_KEY, "sql_id", "plan_hash_value", "begin_interval_time"
    ).agg(
        F.sum("executions_delta").alias("executions"),
        F.sum("rows_processed_delta").alias("rows_processed"),
        F.sum("elapsed_time_delta").alias("elapsed"),
        F.sum("buffer_gets_delta").alias("gets"),
    )
    return g.select(
        *SNAP_KEY, "sql_id", "plan_hash_value", "begin_interval_time",
        "executions", "rows_processed",
        round_ratio("elapsed", F.col("executions") * F.lit(1_000_000)).alias("elapsed_per_exec_sec"),
        round_ratio("gets", "executions").alias("gets_per_exec"),
    )


def plan_regressions(deltas: DataFrame) -> DataFrame:
    """Statements whose newest plan is slower per execution than their best."""
    rows = dedup(
        deltas.select(*DELTA_KEY, "executions_delta", "elapsed_time_delta"), DELTA_KEY
    )
    stmt = ["db", "dbid", "sql_id"]
    plans = rows.groupBy(*stmt, "plan_hash_value").agg(
        F.sum("executions_delta").alias("ex"), F.sum("elapsed_time_delta").alias("el")
    ).filter(F.col("ex") > 0).withColumn(
        "per_exec", F.col("el") / F.lit(1e6) / F.col("ex")
    )
    best = plans.groupBy(*stmt).agg(
        F.count(F.lit(1)).alias("n_plans"),
        F.min(F.struct("per_exec", "plan_hash_value", "el", "ex")).alias("b"),
    ).filter(F.col("n_plans") >= 2)
    latest = rows.filter(F.col("executions_delta") > 0).groupBy(*stmt).agg(
        F.max(
            F.struct("snap_id", "executions_delta", (-F.col("plan_hash_value")).alias("neg_phv"))
        ).alias("l")
    ).select(*stmt, (-F.col("l.neg_phv")).alias("plan_hash_value"))
    lp = latest.join(plans, [*stmt, "plan_hash_value"])
    j = best.join(lp, stmt).filter(F.col("plan_hash_value") != F.col("b.plan_hash_value"))
    return j.select(
        *stmt,
        F.col("b.plan_hash_value").alias("best_plan"),
        round_ratio(F.col("b.el"), F.col("b.ex") * F.lit(1_000_000), 6).alias("best_per_exec_sec"),
        F.col("plan_hash_value").alias("latest_plan"),
        round_ratio(F.col("el"), F.col("ex") * F.lit(1_000_000), 6).alias("latest_per_exec_sec"),
        round_ratio(
            F.col("el").cast("decimal(19,0)") * F.col("b.ex"), F.col("ex").cast("decimal(19,0)") * F.col("b.el")
        ).alias("ratio"),
    )


def new_sql_statements(
    deltas: DataFrame, snapshots: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Statements first seen in a database's history in the last ``days``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    rows = dedup(
        deltas.select(*DELTA_KEY, "executions_delta", "elapsed_time_delta"), DELTA_KEY
    )
    snaps = snapshot_starts(snapshots).filter(F.col("begin_interval_time") <= end).drop(
        "end_interval_time"
    )
    g = rows.join(snaps, SNAP_KEY).groupBy("db", "sql_id").agg(
        F.min("begin_interval_time").alias("first_seen"),
        F.sum("executions_delta").alias("executions"),
        F.sum("elapsed_time_delta").alias("el"),
    )
    return g.filter(F.col("first_seen") > end - F.make_dt_interval(F.lit(days))).select(
        "db", "sql_id", "first_seen", "executions",
        (F.col("el") / F.lit(1e6)).alias("elapsed_sec"),
    )


def fleet_top_sql(deltas: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` statements with most elapsed time over the whole fleet.

    Two partial aggregates (per statement and database, then per statement)
    replace a distinct-count expansion; the global cut is a top-n that keeps
    only ``n`` rows per task, and ranks are numbered on those ``n`` rows.
    """
    rows = dedup(
        deltas.select(*DELTA_KEY, "executions_delta", "elapsed_time_delta"), DELTA_KEY
    )
    per_db = rows.groupBy("sql_id", "db").agg(
        F.sum("elapsed_time_delta").alias("el"), F.sum("executions_delta").alias("ex")
    )
    per_sql = per_db.groupBy("sql_id").agg(
        F.sum("el").alias("el"), F.sum("ex").alias("executions"),
        F.count(F.lit(1)).alias("databases"),
    )
    top = per_sql.orderBy(F.col("el").desc_nulls_last(), "sql_id").limit(n)
    w = Window.orderBy(F.col("el").desc_nulls_last(), "sql_id")
    return top.select(
        F.row_number().over(w).alias("rank"), "sql_id",
        (F.col("el") / F.lit(1e6)).alias("elapsed_sec"), "executions", "databases",
    )


# Java regular expressions of the statement fingerprint: a single-quoted
# literal (doubled quotes inside), and a number not glued to a name or bind.
QUOTED_LITERAL = r"'[^']*(?:''[^']*)*'"
BARE_NUMBER = r"(?<![\p{L}0-9_$#:])[0-9]+(?:\.[0-9]+)?"


def fingerprint(text: Column) -> Column:
    """Statement text with literals masked, blanks collapsed, upper-cased."""
    masked = F.regexp_replace(F.regexp_replace(text, QUOTED_LITERAL, "?"), BARE_NUMBER, "?")
    spaced = F.regexp_replace(masked, r"\s+", " ")
    return F.upper(F.regexp_replace(spaced, r"^ | $", ""))


def sql_text_fingerprints(cursors: DataFrame) -> DataFrame:
    """Cached statements grouped by literal-masked text.

    The cache repeats each cursor at every capture, so cursor texts are
    de-duplicated first (partially on the map side) and each distinct text is
    masked once; groups are then keyed by the SHA-256 of the fingerprint so
    long texts are not compared during the shuffle.
    """
    texts = cursors.select("db", "inst_id", "sql_id", "child_number", "sql_fulltext").distinct()
    fp = texts.select(
        "db", "inst_id", "sql_id", "child_number",
        fingerprint(F.col("sql_fulltext")).alias("fingerprint"),
    ).withColumn("h", F.sha2("fingerprint", 256))
    return fp.groupBy("h").agg(
        F.any_value("fingerprint").alias("fingerprint"),
        F.count_distinct("sql_id").alias("sql_ids"),
        F.count_distinct("db").alias("databases"),
        F.count_distinct(F.struct("db", "inst_id", "sql_id", "child_number")).alias("cursors"),
    ).drop("h")


def sql_elapsed_anomalies(
    deltas: DataFrame, min_points: int = 10, threshold: float = 5.0
) -> DataFrame:
    """Snapshots where a statement's seconds per execution exceed its median
    by more than ``threshold`` scaled median absolute deviations.

    Medians are exact per series (database, container, instance, statement);
    a series has at most one point per snapshot, so its size is bounded by
    the snapshot schedule.
    """
    series = ["db", "dbid", "inst_id", "sql_id"]
    rows = dedup(
        deltas.select(*DELTA_KEY, "executions_delta", "elapsed_time_delta"), DELTA_KEY
    )
    pts = rows.groupBy(*series, "snap_id").agg(
        F.sum("executions_delta").alias("ex"), F.sum("elapsed_time_delta").alias("el")
    ).filter(F.col("ex") > 0).select(
        *series, "snap_id", (F.col("el") / F.lit(1e6) / F.col("ex")).alias("v")
    )
    med = pts.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n"), F.median("v").alias("m")
    ).filter(F.col("n") >= min_points)
    dev = pts.join(med, series)
    mad = dev.groupBy(*series).agg(F.median(F.abs(F.col("v") - F.col("m"))).alias("mad"))
    scale = 1.4826
    j = dev.join(mad, series).filter(
        (F.col("mad") > 0) & (F.col("v") > F.col("m") + F.lit(threshold * scale) * F.col("mad"))
    )
    return j.select(
        *series, "snap_id", "v", "m", "mad",
        round_half_up((F.col("v") - F.col("m")) / (F.lit(scale) * F.col("mad"))).alias("score"),
    )


def approx_distinct_sessions(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per database and day.

    Sketches merge across tasks, so a database with a third of all rows
    costs one sketch per task, not a shuffle of its sessions.
    """
    sess = F.struct("inst_id", "sid", "serial_no", "logon_time")
    return samples.groupBy("db", F.to_date("captured_at").alias("day")).agg(
        F.approx_count_distinct(sess, rsd).alias("sessions_est")
    )


def approx_elapsed_quantiles(deltas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of seconds per execution
    per statement, from mergeable quantile sketches (rank error about
    samples / ``accuracy``)."""
    rows = dedup(
        deltas.filter(F.col("executions_delta") > 0).select(
            *DELTA_KEY, "executions_delta", "elapsed_time_delta"
        ),
        DELTA_KEY,
    ).select("sql_id", (F.col("elapsed_time_delta") / F.lit(1e6) / F.col("executions_delta")).alias("v"))
    g = rows.groupBy("sql_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("v", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "sql_id", "samples",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_statements(samples: DataFrame, share: float = 0.05) -> DataFrame:
    """Statements present in at least ``share`` of a database's samples.

    Counts per (database, statement) are exact partial aggregates, which is
    both cheaper and more precise than a sketch at this grouping; the
    per-database total is a second tiny aggregate joined back.
    """
    rows = dedup(
        samples.filter(F.col("sql_id").isNotNull()).select(
            "db", "captured_at", "inst_id", "sid", "sql_id"
        ),
        ROW_KEYS["session_samples"],
    )
    counts = rows.groupBy("db", "sql_id").agg(F.count(F.lit(1)).alias("samples_est"))
    totals = counts.groupBy("db").agg(F.sum("samples_est").alias("n"))
    return counts.join(totals, "db").filter(
        F.col("samples_est") * F.lit(100) >= F.col("n") * F.lit(share * 100)
    ).select("db", "sql_id", "samples_est")


def plan_lookup(
    sql_ids: Sequence[str] | DataFrame | None,
    cursors: DataFrame,
    deltas: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    cursor_plans: DataFrame | None = None,
    history_plans: DataFrame | None = None,
) -> DataFrame:
    """Execution plans of many statements at once, one row per plan line.

    Plans come from the cursor cache where the statement is cached in its
    database's newest capture, else from the workload history; ``plan_source``
    tells which. Their lines are read from the plan table of that source, or
    from the other one where only that has them (``text_source``). A plan
    without stored lines keeps one row with NULL in their place.
    """
    from fleetlens.operators.scoping import latest_capture

    # The newest capture is that of the database, whatever statements it holds.
    cached = latest_capture(
        cursors.select(
            "db", "captured_at", "inst_id", "con_id", "sql_id", "child_number",
            "plan_hash_value",
        ),
        as_of,
        ROW_KEYS["sql_cursors"],
    )
    cached = _id_filter(cached, sql_ids)
    from_cache = cached.groupBy("db", "con_id", "sql_id", "plan_hash_value").agg(
        F.min("captured_at").alias("seen_at")
    ).withColumn("plan_source", F.lit("cursor_cache"))
    hist = _id_filter(deltas, sql_ids).select("db", "con_id", "sql_id", "plan_hash_value")
    hist = hist.join(from_cache.select("db", "sql_id").distinct(), ["db", "sql_id"], "left_anti")
    from_hist = hist.groupBy("db", "con_id", "sql_id", "plan_hash_value").agg(
        F.lit(None).cast("timestamp_ntz").alias("seen_at")
    ).withColumn("plan_source", F.lit("history"))
    plans = from_cache.unionByName(from_hist)
    plan = ["db", "con_id", "sql_id", "plan_hash_value"]
    lines = plans.select(*plan, F.lit(0).cast("long").alias("line_no"), F.lit("").alias("line"), F.lit("").alias("text_source")).limit(0)
    for source, texts in (("cursor_cache", cursor_plans), ("history", history_plans)):
        if texts is not None:
            lines = lines.unionByName(texts.select(*plan, "line_no", "line", F.lit(source).alias("text_source")).distinct())
    held = lines.groupBy(*plan).agg(F.collect_set("text_source").alias("held"))
    source = F.when(F.array_contains("held", F.col("plan_source")), F.col("plan_source")).otherwise(F.get("held", F.lit(0)))
    plans = plans.join(held, plan, "left").withColumn("text_source", source).drop("held")
    return plans.join(lines, [*plan, "text_source"], "left").select(
        *plan, "plan_source", "seen_at", "text_source", "line_no", "line"
    )
