"""Reports over the collected text of execution plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.statements import plan_regressions

PLAN = ["db", "sql_id", "plan_hash_value"]


def plan_differences(deltas: DataFrame, cursor_plans: DataFrame, history_plans: DataFrame) -> DataFrame:
    """Lines in which the best and the latest plan of a regressed statement differ.

    A plan's text is the set of its lines over both tables and all containers;
    white space at the end of a line does not count. Each row is a line that only
    one of the two plans has, ``plan`` tells which. Statements without a stored
    text for one of their plans are left out, since all lines would differ.
    """
    line = F.regexp_replace("line", r"\s+$", "").alias("line")
    lines = cursor_plans.unionByName(history_plans).groupBy(*PLAN, line).agg(F.min("line_no").alias("line_no"))
    sides = F.array(*(F.struct(F.lit(p).alias("plan"), F.col(f"{p}_plan").alias("plan_hash_value")) for p in ("best", "latest")))
    moved = plan_regressions(deltas).select("db", "dbid", "sql_id", F.explode(sides).alias("side")).select("db", "dbid", "sql_id", "side.*")
    # One shuffle by statement serves both windows; a group is two plans long.
    statement = ["db", "dbid", "sql_id"]
    texts = moved.join(lines, PLAN).select(
        "*",
        F.size(F.collect_set("plan").over(Window.partitionBy(*statement))).alias("stored"),
        F.count(F.lit(1)).over(Window.partitionBy(*statement, "line")).alias("held"),
    )
    return texts.where("stored = 2 and held = 1").select(*statement, "line", "plan", "plan_hash_value", "line_no")
