"""Session reports over ``session_samples`` (and the cursor cache).

Every report keeps the capture key ``(db, captured_at, inst_id)`` in its
grouping, so one job covers every database and every capture. Filters and
projections come before the de-duplication shuffle so only the needed rows and
columns move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.checkpoint import cut_lineage
from fleetlens.functions.columns import (
    concat_skip_null,
    dedup,
    first_chars,
    hour_start,
    round_ratio,
)
from fleetlens.sources.schemas import ROW_KEYS

SESSION_KEY = list(ROW_KEYS["session_samples"])
CAPTURE = ["db", "captured_at", "inst_id"]


def user_active() -> Column:
    """An active user session that is not waiting idle (NULL class excluded)."""
    return (
        (F.col("status") == "ACTIVE")
        & F.col("username").isNotNull()
        & F.col("wait_class").isNotNull()
        & (F.col("wait_class") != "Idle")
    )


def active_sessions(samples: DataFrame) -> DataFrame:
    """Active, non-idle user sessions per capture with blocker and call age."""
    return dedup(
        samples.filter(user_active()).select(
            "db", "captured_at", "inst_id", "sid", "serial_no", "sql_id",
            "event", "status", "logon_time",
            first_chars("username", 15).alias("username"),
            concat_skip_null(first_chars("program", 35), F.col("module")).alias("program"),
            first_chars("machine", 25).alias("machine"),
            first_chars("osuser", 10).alias("osuser"),
            "blocking_session", "blocking_instance",
            round_ratio("last_call_et", F.lit(60)).alias("last_call_min"),
        ),
        SESSION_KEY,
    )


def wait_summary(samples: DataFrame) -> DataFrame:
    """Non-idle waits per capture, instance, event and class."""
    rows = dedup(
        samples.filter(F.col("wait_class").isNotNull() & (F.col("wait_class") != "Idle"))
        .select(*SESSION_KEY, "event", "wait_class", "seconds_in_wait", "wait_time"),
        SESSION_KEY,
    )
    return rows.groupBy(*CAPTURE, "event", "wait_class").agg(
        F.sum("seconds_in_wait").alias("seconds_in_wait"),
        F.sum("wait_time").alias("wait_time"),
        F.count(F.lit(1)).alias("sessions"),
    )


def blocked_sessions(samples: DataFrame) -> DataFrame:
    """Sessions waiting on a blocker (the blocker need not be captured)."""
    return dedup(
        samples.filter(F.col("blocking_session").isNotNull()).select(
            *SESSION_KEY, "serial_no", "username", "blocking_session",
            "blocking_instance", "seconds_in_wait", "status", "module",
            "logon_time",
        ),
        SESSION_KEY,
    )


def top_cpu_sessions(samples: DataFrame, n: int = 15) -> DataFrame:
    """Per capture and instance, the ``n`` active non-SYS sessions using most CPU.

    The rows are clustered once by capture instance; de-duplication and the
    ranking window both reuse that partitioning, and the rank filter becomes
    a per-group limit.
    """
    cand = samples.filter(
        (F.col("status") == "ACTIVE")
        & F.col("username").isNotNull()
        & (F.col("username") != "SYS")
        & (F.col("cpu_used_centis") > 0)
    ).select(
        *SESSION_KEY, "serial_no", "spid", "sql_id", "username", "program",
        "module", "osuser", "machine", "status", "cpu_used_centis",
        "last_call_et", "logon_time",
    )
    rows = cand.repartition(*CAPTURE).distinct()
    w = Window.partitionBy(*CAPTURE).orderBy(
        F.col("cpu_used_centis").desc(), "sid", "serial_no"
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "db", "captured_at", "inst_id", "rank", "sid", "serial_no", "spid",
        "sql_id", "username",
        first_chars("program", 35).alias("program"),
        first_chars("module", 25).alias("module"),
        "osuser",
        first_chars("machine", 25).alias("machine"),
        "status",
        (F.col("cpu_used_centis") / F.lit(100.0)).alias("cpu_sec"),
        round_ratio("last_call_et", F.lit(60)).alias("active_min"),
        "logon_time",
    )


# Names of statement command codes shown by the elapsed-time report; other
# codes print as '<code>: Other'.
COMMAND_NAMES = {
    0: "No Command", 1: "Create Table", 2: "Insert", 3: "Select", 6: "Update",
    7: "Delete", 9: "Create Index", 15: "Alter Table", 21: "Create View",
    23: "Validate Index", 35: "Alter Database", 39: "Create Tablespace",
    40: "Alter Tablespace", 41: "Drop Tablespace", 53: "Drop User",
    62: "Analyze Table", 63: "Analyze Index",
}

# Administrative users left out of the elapsed-time report.
ADMIN_USERS = ["SYS", "SYSRAC", "PUBLIC", "GGADMIN", "DBSNMP"]


def command_name(code: Column) -> Column:
    names = F.create_map(*[x for k, v in COMMAND_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(
        names[code], F.concat(code.cast("string"), F.lit(": Other"))
    )


def top_elapsed_sql(
    samples: DataFrame, cursors: DataFrame, n: int = 20, per_instance: bool = False
) -> DataFrame:
    """Sessions joined to their current cursor, slowest per execution first.

    The cut is per capture (or per capture and instance): instance first,
    then seconds per execution, then sid, as the screen lists them.
    """
    sess = dedup(
        samples.filter(
            F.col("username").isNotNull() & ~F.col("username").isin(*ADMIN_USERS)
        ).select(
            *SESSION_KEY, "serial_no", "status", "username", "logon_time",
            "sql_id", "sql_child_number", "last_call_et", "txn_undo_records",
            "command", "event",
        ),
        SESSION_KEY,
    )
    cur = dedup(
        cursors.select(
            "db", "captured_at", "inst_id", "con_id", "sql_id", "child_number",
            "executions", "elapsed_time_us",
            first_chars("sql_fulltext", 75).alias("text"),
        ),
        ROW_KEYS["sql_cursors"],
    ).drop("con_id")
    joined = sess.join(
        cur,
        (sess.db == cur.db)
        & (sess.captured_at == cur.captured_at)
        & (sess.inst_id == cur.inst_id)
        & (sess.sql_id == cur.sql_id)
        & (sess.sql_child_number == cur.child_number),
    ).select(
        sess["*"], cur.executions, cur.elapsed_time_us, cur.text
    )
    execs = F.when(F.col("executions") == 0, F.lit(1)).otherwise(F.col("executions"))
    out = joined.select(
        "db", "captured_at", "inst_id", "sid", "serial_no", "status",
        "username", "logon_time", "sql_id", "executions",
        (F.col("last_call_et") / F.lit(60.0)).alias("active_min"),
        F.col("txn_undo_records").alias("undo_records"),
        round_ratio("elapsed_time_us", F.lit(1_000_000)).alias("elapsed_sec"),
        round_ratio(F.col("elapsed_time_us"), execs * F.lit(1_000_000)).alias("per_exec_sec"),
        command_name(F.col("command")).alias("command"),
        "event", "text",
    )
    part = ["db", "captured_at", "inst_id"] if per_instance else ["db", "captured_at"]
    w = Window.partitionBy(*part).orderBy(
        "inst_id", F.col("per_exec_sec").desc_nulls_last(), "sid"
    )
    return out.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def parallel_queries(samples: DataFrame) -> DataFrame:
    """Parallel coordinators and their workers per capture."""
    prog = F.col("program")
    start = F.greatest(F.length(prog) - 4, F.lit(1))
    count = F.length(prog) - start
    worker_user = F.when(
        prog.isNotNull(),
        F.concat(F.lit(" - "), F.lower(F.substring(prog, start, count))),
    )
    qc = F.col("qc_inst_id").isNull()
    return dedup(
        samples.filter(F.col("qc_sid").isNotNull()).select(
            *SESSION_KEY, "serial_no",
            F.when(qc, F.lit("QC")).otherwise(F.lit("(Slave)")).alias("role"),
            F.when(qc, F.col("sid")).otherwise(F.col("qc_sid")).alias("qc_sid"),
            F.when(qc, F.col("username")).otherwise(worker_user).alias("username"),
            "spid", "server_set", "req_degree", "degree", "sql_id", "program",
            "module", "logon_time", "last_call_et",
        ),
        SESSION_KEY,
    )


DEFAULT_BLOCK_SIZE = 8192


def temp_sessions(samples: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Active sessions holding temporary segments, with MB in use."""
    return dedup(
        samples.filter((F.col("status") == "ACTIVE") & F.col("temp_blocks").isNotNull()).select(
            *SESSION_KEY, "serial_no",
            F.col("temp_tablespace").alias("tablespace"),
            round_ratio(F.col("temp_blocks") * F.lit(block_size), F.lit(1_048_576)).alias("temp_mb"),
            F.coalesce(F.col("username"), F.lit("(oracle)")).alias("username"),
            "program", "status", "sql_id", "logon_time",
        ),
        SESSION_KEY,
    )


def undo_sessions(samples: DataFrame) -> DataFrame:
    """Sessions of any status with an open transaction."""
    return dedup(
        samples.filter(F.col("txn_undo_records").isNotNull()).select(
            *SESSION_KEY, "serial_no", "username", "program", "status", "sql_id",
            F.col("txn_undo_records").alias("undo_records"),
            F.col("txn_undo_blocks").alias("undo_blocks"),
            "logon_time",
        ),
        SESSION_KEY,
    )


def _blocker_ref() -> list[Column]:
    return [
        F.coalesce(F.col("blocking_instance"), F.col("inst_id")).alias("b_inst"),
        F.col("blocking_session").alias("b_sid"),
    ]


def idle_blockers(samples: DataFrame) -> DataFrame:
    """Inactive sessions with an open transaction that block other sessions.

    Waiters are counted per blocker first (one row per blocker), so the join
    with the blocker rows is one row to one row.
    """
    waiters = dedup(
        samples.filter(F.col("blocking_session").isNotNull()).select(
            *SESSION_KEY, "blocking_session", "blocking_instance"
        ),
        SESSION_KEY,
    )
    counts = waiters.groupBy("db", "captured_at", *_blocker_ref()).agg(
        F.count(F.lit(1)).alias("waiters")
    ).withColumnRenamed("b_inst", "inst_id").withColumnRenamed("b_sid", "sid")
    blockers = dedup(
        samples.filter(
            (F.col("status") == "INACTIVE") & F.col("txn_undo_records").isNotNull()
        ).select(
            *SESSION_KEY, "serial_no", "username", "machine", "program",
            "last_call_et", F.col("txn_undo_records").alias("undo_records"),
        ),
        SESSION_KEY,
    )
    return blockers.join(counts, SESSION_KEY)


def blocking_chain_roots(samples: DataFrame) -> DataFrame:
    """Root blocker, chain depth and cycle flag of every waiting session.

    Pointer jumping: each round replaces every unresolved pointer by its
    target's pointer, so a chain of length L resolves in about log2(L) rounds
    of one equi-join each. A round that resolves nothing proves that every
    remaining session leads into a cycle. Lineage is cut every round.
    """
    links = samples.select(*SESSION_KEY, "blocking_session", "blocking_instance")
    # Only captures that contain a waiter matter; that set is small, so the
    # full session table is filtered before it is de-duplicated.
    blocked_captures = links.filter(F.col("blocking_session").isNotNull()).select("db", "captured_at").distinct()
    nodes = dedup(links.join(blocked_captures, ["db", "captured_at"], "left_semi"), SESSION_KEY)
    waiters = nodes.filter(F.col("blocking_session").isNotNull()).select(
        *SESSION_KEY, *_blocker_ref()
    )
    present = nodes.select(
        "db", "captured_at", F.col("inst_id").alias("t_inst"),
        F.col("sid").alias("t_sid"), F.lit(True).alias("t_present"),
        F.col("blocking_session").isNotNull().alias("t_waits"),
    )
    # State: pointer (p_inst, p_sid), links followed, resolved flag.
    state = waiters.join(
        present,
        (waiters.db == present.db)
        & (waiters.captured_at == present.captured_at)
        & (waiters.b_inst == present.t_inst)
        & (waiters.b_sid == present.t_sid),
        "left",
    ).select(
        waiters["*"],
        F.lit(1).alias("depth"),
        (~F.coalesce(F.col("t_waits"), F.lit(False))).alias("done"),
        F.coalesce(F.col("t_present"), F.lit(False)).alias("root_present"),
    ).withColumnRenamed("b_inst", "p_inst").withColumnRenamed("b_sid", "p_sid")
    state = cut_lineage(state)
    open_count = state.filter(~F.col("done")).count()
    while open_count > 0:
        nxt = state.select(
            "db", "captured_at",
            F.col("inst_id").alias("n_inst"), F.col("sid").alias("n_sid"),
            F.col("p_inst").alias("n_p_inst"), F.col("p_sid").alias("n_p_sid"),
            F.col("depth").alias("n_depth"), F.col("done").alias("n_done"),
            F.col("root_present").alias("n_present"),
        )
        opened = state.filter(~F.col("done"))
        stepped = opened.join(
            nxt,
            (opened.db == nxt.db)
            & (opened.captured_at == nxt.captured_at)
            & (opened.p_inst == nxt.n_inst)
            & (opened.p_sid == nxt.n_sid),
        ).select(
            opened.db, opened.captured_at, opened.inst_id, opened.sid,
            F.col("n_p_inst").alias("p_inst"), F.col("n_p_sid").alias("p_sid"),
            (F.col("depth") + F.col("n_depth")).alias("depth"),
            F.col("n_done").alias("done"),
            F.col("n_present").alias("root_present"),
        )
        state = cut_lineage(state.filter(F.col("done")).unionByName(stepped))
        now_open = state.filter(~F.col("done")).count()
        if now_open == open_count:
            break
        open_count = now_open
    resolved = F.col("done")
    return state.select(
        *SESSION_KEY,
        F.when(resolved, F.col("p_inst")).alias("root_inst_id"),
        F.when(resolved, F.col("p_sid")).alias("root_sid"),
        F.when(resolved, F.col("root_present")).alias("root_present"),
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
        (~resolved).alias("in_cycle"),
    )


def wait_class_trend(samples: DataFrame) -> DataFrame:
    """Hourly average active sessions per database and wait class."""
    rows = dedup(
        samples.select(
            *SESSION_KEY, "status", "username", "wait_class",
        ),
        SESSION_KEY,
    ).withColumn("hour", hour_start("captured_at"))
    captures = (
        samples.select("db", "captured_at")
        .withColumn("hour", hour_start("captured_at"))
        .groupBy("db", "hour")
        .agg(F.count_distinct("captured_at").alias("captures"))
    )
    samp = rows.filter(user_active()).groupBy("db", "hour", "wait_class").agg(
        F.count(F.lit(1)).alias("samples")
    )
    return samp.join(captures, ["db", "hour"]).select(
        "db", "hour", "wait_class", "samples", "captures",
        round_ratio("samples", "captures").alias("avg_active"),
    )


def instance_load_balance(samples: DataFrame) -> DataFrame:
    """Daily share of active sessions on the busiest instance of clustered databases."""
    rows = dedup(
        samples.select(*SESSION_KEY, "status", "username", "wait_class"),
        SESSION_KEY,
    ).withColumn("day", F.to_date("captured_at"))
    per_inst = rows.groupBy("db", "day", "inst_id").agg(
        F.count_if(user_active()).alias("samples")
    )
    per_day = per_inst.groupBy("db", "day").agg(
        F.count(F.lit(1)).alias("instances"),
        F.sum("samples").alias("samples"),
        F.max(F.struct(F.col("samples"), (-F.col("inst_id")).alias("neg_inst"))).alias("top"),
    ).filter(F.col("instances") >= 2)
    return per_day.select(
        "db", "day", "instances", "samples",
        (-F.col("top.neg_inst")).alias("busiest_inst"),
        round_ratio(F.col("top.samples") * F.lit(100), F.col("samples")).alias("busiest_pct"),
    )


def cpu_by_user(samples: DataFrame) -> DataFrame:
    """CPU seconds that each user consumed per database and day.

    A session's counter only grows from its logon on, so each capture adds the
    growth since the one before; a lower counter adds nothing. The first capture
    adds the whole counter if the session logged on that day, since use on earlier
    days can't be told apart.
    """
    session = ["db", "inst_id", "sid", "serial_no", "logon_time"]
    rows = dedup(
        samples.filter(F.col("username").isNotNull() & F.col("cpu_used_centis").isNotNull()).select(
            "captured_at", *session, "username", "cpu_used_centis"
        ),
        ROW_KEYS["session_samples"],
    )
    cpu, day = F.col("cpu_used_centis"), F.to_date("captured_at")
    before = F.lag("cpu_used_centis").over(Window.partitionBy(*session).orderBy("captured_at"))
    used = F.when(before.isNotNull(), F.greatest(cpu - before, F.lit(0))).when(F.to_date("logon_time") == day, cpu).otherwise(0)
    # Sessions first: their rows are together already, and are counted without a second pass.
    each = rows.select(*session, "username", day.alias("day"), used.alias("used")).groupBy(*session, "day", "username").agg(F.sum("used").alias("used"))
    return each.groupBy("db", "day", "username").agg((F.sum("used") / 100).alias("cpu_sec"), F.count(F.lit(1)).alias("sessions"))
