"""Helpers that the operators share: tables written between the stages of a
job, and input rows carried along whatever their columns are called.

A written table cuts lineage and survives the loss of executors. It goes to
the shared folder that the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.checkpoint import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A session without one gets a new
    temporary folder, but only on a single machine: the executors of a cluster
    would each write to a disk of their own."""
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        folder = checkpoint_dir(spark)
    return folder


#: Tables that this process wrote, by the unique name of their folder.
_written: dict[str, str] = {}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back."""
    folder = f"{name}-{uuid.uuid4().hex}"
    path = _written[folder] = f"{shared_folder(df.sparkSession)}/{folder}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the tables behind ``table`` that ``materialize`` wrote in this
    process, once everything made from them is written itself.

    Spark deletes the shuffle files of finished queries when the driver next
    collects garbage. With much memory that may be after the disks are full, so
    it is asked to do so here.
    """
    spark = table.sparkSession
    spark.sparkContext._jvm.System.gc()
    for folder in {f.rsplit("/", 2)[-2] for f in table.inputFiles()} & _written.keys():
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(folder))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` like ``materialize``, and delete the tables written in this
    process that it was made from. Nothing else may still need them."""
    table = materialize(df, name)
    discard(df)
    return table


def as_struct(df: DataFrame) -> Column:
    """All columns of ``df`` as one, out of the way of an operator's own names."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns))


def carried(df: DataFrame, *new: str, row: str = "row") -> list[Column]:
    """The columns of ``df`` out of the struct ``row``, without those that
    have the name of a ``new`` column."""
    taken = {n.lower() for n in new}
    return [F.col(row).getField(c).alias(c) for c in df.columns if c.lower() not in taken]
