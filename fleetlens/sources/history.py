"""History stores with one current row per natural key.

A store is an append-only set of batch folders (``batch_id=<id>``); merging
a batch overwrites that batch's own folder, so merging it again changes
nothing, and the files survive restarts. The current view takes, for every
natural key, the copy with the newest ``collected_at``; ties prefer an
applied, then archived, log (other ties are identical rows). The view does
not depend on the order in which batches arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import HISTORY_KEYS, TABLES


def _preference(table: str) -> list[Column]:
    order = [F.col("collected_at")] if "collected_at" in TABLES[table].fieldNames() else []
    if table == "archived_logs":
        order += [(F.col("applied") == "YES").alias("_a"), (F.col("archived") == "YES").alias("_r")]
    return order


def content_id(rows: DataFrame) -> str:
    """A name for a batch that only batches of the same rows share."""
    content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return "-".join(str(v) for v in rows.agg(F.count("*"), content).first())


class HistoryStore:
    def __init__(self, path: str, table: str):
        self.path = path
        self.table = table
        self.keys = list(HISTORY_KEYS[table])

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Add one export batch (idempotent per ``batch_id``). Without an id
        the batch is named after its content, so the same rows merged again
        change nothing and other rows never replace them."""
        names = TABLES[self.table].fieldNames()
        rows = batch.select(*names).distinct()
        if batch_id is None:
            batch_id = content_id(rows)
        rows.write.mode("overwrite").parquet(
            os.path.join(self.path, f"batch_id={batch_id}")
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """One current row per natural key."""
        names = TABLES[self.table].fieldNames()
        rows = spark.read.schema(TABLES[self.table]).parquet(self.path).select(*names)
        others = [c for c in names if c not in self.keys]
        best = rows.groupBy(*self.keys).agg(
            F.max(F.struct(*_preference(self.table), F.struct(*others).alias("_row"))).alias("_b")
        )
        return best.select(*self.keys, *[F.col(f"_b._row.{c}").alias(c) for c in others]).select(*names)
