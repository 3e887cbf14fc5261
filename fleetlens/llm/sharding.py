"""Shards that each hold the mixture of the whole corpus.

Rows are shuffled by a seeded hash and ranked within their source. The rank
divided by the source's number of rows spreads every source evenly over the
interval from 0 to 1; sorting all rows by this fraction interleaves the
sources in proportion, and equal cuts of that order give the shards.

Neither a source nor the whole order has to fit into one task: both rankings
work within small hash or value ranges and add what the ranges before hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import as_struct, carried, materialize

#: Ranges per source and over all sources.
RANGES = 1 << 14


def _ranked(rows: DataFrame, range_of: Column, order: list[str], within: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) and ``of``, the number of rows, in each group of
    ``within`` (or over all) by ``range_of`` and then ``order``."""
    rows = rows.withColumn("range", range_of)
    before = Window.partitionBy(*within).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*within)
    sizes = rows.groupBy(*within, "range").agg(F.count("*").alias("n"))
    sizes = sizes.select(*within, "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(total).alias("of"))
    own = F.row_number().over(Window.partitionBy(*within, "range").orderBy(*order))
    rows = rows.withColumn("own", own).join(sizes, [*within, "range"])
    return rows.withColumn("rank", F.col("before") + F.col("own") - 1).drop("range", "before", "own")


def mixed_shards(docs: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` that each match the corpus' mixture.

    Returns the columns of ``docs`` (but those that have the name of a new
    one) and ``shard`` int from 0 and ``slot`` long, the gapless position in
    the shard. Sizes differ by one row at most, and so does each source's
    number of rows from its even share, up to the rounding of the cuts. The
    outcome depends on the rows and ``seed`` alone. A null source is a source
    of its own, repeated rows are rows like others, and an empty table stays
    empty.
    """
    row = as_struct(docs)
    rows = docs.select(row.alias("row"), F.xxhash64(F.col(source)).alias("stratum"), F.xxhash64(F.lit(seed), row).alias("shuffle"))
    rows = _ranked(rows, F.shiftrightunsigned("shuffle", 50), ["shuffle"], ["stratum"])
    rows = rows.select("row", "stratum", "shuffle", ((F.col("rank") + 0.5) / F.col("of")).alias("fraction"))
    rows = materialize(rows, "fractions")
    rows = _ranked(rows, F.floor(F.col("fraction") * RANGES), ["fraction", "stratum", "shuffle"], [])
    shard = F.expr(f"(rank * {shards}) div of")
    first = F.expr(f"(shard * of + {shards - 1}) div {shards}")
    rows = rows.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
    return rows.select(*carried(docs, "shard", "slot"), F.col("shard").cast("int").alias("shard"), "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder for each shard, its files in the order of the slots."""
    part = F.floor(F.col("slot") / rows_per_file)
    sharded.repartition(F.col("shard"), part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
