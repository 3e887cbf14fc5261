"""Workload history kept beyond the databases' own retention.

The archive holds daily totals per statement and plan, partitioned by day, and
the collected rows that they come from. Loading a batch stores its rows, then
computes the days that it touched anew from all their rows. So batches may
overlap, repeat and come in any order, and a load that was cut short is mended
by loading the batch again. One load runs at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.history import content_id
from fleetlens.sources.schemas import TABLES

SNAPSHOT = ["db", "dbid", "inst_id", "snap_id"]
STATEMENT = ["db", "dbid", "con_id", "sql_id", "plan_hash_value"]
TOTALS = (
    "db string, dbid long, con_id long, sql_id string, plan_hash_value long, day date, executions long, rows_processed long, "
    "elapsed_sec double, cpu_sec double, buffer_gets long, snapshots long, instances long"
)


def daily_totals(rows: DataFrame) -> DataFrame:
    """Totals per statement, plan and ``day``; repeated rows count once."""
    total = lambda c: F.sum(F.coalesce(c, F.lit(0)))
    return rows.distinct().groupBy(*STATEMENT, "day").agg(
        total("executions_delta").alias("executions"),
        total("rows_processed_delta").alias("rows_processed"),
        (total("elapsed_time_delta") / 1e6).alias("elapsed_sec"),
        (total("cpu_time_delta") / 1e6).alias("cpu_sec"),
        total("buffer_gets_delta").alias("buffer_gets"),
        F.count_distinct("snap_id").alias("snapshots"),
        F.count_distinct("inst_id").alias("instances"),
    )


class WorkloadArchive:
    def __init__(self, path: str):
        self.deltas, self.days, self.rows, self.totals = (os.path.join(path, p) for p in ("waiting", "snapshots", "rows", "totals"))

    def load(self, deltas: DataFrame, snapshots: DataFrame) -> None:
        """Add a batch of statement deltas and snapshots. Deltas whose snapshot
        is not there yet wait for it."""
        spark, names = deltas.sparkSession, TABLES["sql_stat_deltas"].fieldNames()
        deltas = deltas.select(*names).distinct()
        days = snapshots.where("end_interval_time is not null").select(*SNAPSHOT, F.to_date("end_interval_time").alias("day")).distinct()
        batch = f"{content_id(deltas)}-{content_id(days)}"
        days.write.mode("overwrite").parquet(os.path.join(self.days, f"batch={batch}"))
        all_days = spark.read.schema(days.schema).parquet(self.days).select(*SNAPSHOT, "day").distinct()
        deltas.join(all_days, SNAPSHOT, "left_anti").write.mode("overwrite").parquet(os.path.join(self.deltas, f"batch={batch}"))

        # New snapshots may settle deltas of any earlier batch.
        waiting = spark.read.schema(TABLES["sql_stat_deltas"]).parquet(self.deltas).select(*names)
        placed = deltas.join(all_days, SNAPSHOT).unionByName(waiting.join(days, SNAPSHOT)).select(*names, "day").distinct()
        here = os.path.join(self.rows, f"batch={batch}")
        placed.write.mode("overwrite").partitionBy("day").parquet(here)

        kept = spark.read.schema(placed.schema).parquet(self.rows).select(*names, "day")
        touched = spark.read.schema(placed.schema).parquet(here).select("day").distinct()
        totals = daily_totals(kept.join(F.broadcast(touched), "day", "left_semi"))  # a few bytes per day of history
        totals.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.totals)

    def read(self, spark: SparkSession) -> DataFrame:
        columns = [c.split()[0] for c in TOTALS.split(", ")]
        return spark.read.schema(TOTALS).parquet(self.totals).select(*columns)
