"""Lineage cutting for iterative jobs.

Iterative operators (chain following) cut their lineage with a reliable
``checkpoint()`` into the shared folder that the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; when the
session names none, lineage is kept and recomputation stays possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint when a checkpoint folder is configured."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
