"""Ingestion of one collected export batch into partitioned stores.

Every table of the batch is read with its declared column names only (all
values as text, or the file's own typed columns for Parquet), then:

* blank strings become NULL (other text keeps every character);
* each value is converted to its declared type with ``try_cast``; a row whose
  value does not convert, or whose promised column is NULL, goes to the
  quarantine with the table name, the reason and its raw text;
* exact repeats among the good rows are kept once;
* good rows are written to ``<store>/<table>`` partitioned by database, day
  (capture or event date) and batch, so reports prune by database and date.
  Ingesting the same batch again rewrites the same partitions and adds
  nothing.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.sources.schemas import PARTITION_TIME, REQUIRED, TABLES
from fleetlens.sources.telemetry import TEXT_FORMAT, table_path


def _raw(spark: SparkSession, root: str, table: str, fmt: str) -> DataFrame:
    schema = TABLES[table]
    path = table_path(root, table)
    if fmt == "parquet":
        df = spark.read.option("mergeSchema", True).parquet(path)  # a column may be in some files only
        present = set(df.columns)

        def src(name: str) -> Column:
            return F.col(name) if name in present else F.lit(None)

        return df.select(
            *[src(f.name).cast("string").alias(f.name) for f in schema.fields],
            F.struct(*[src(f.name).alias(f.name) for f in schema.fields]).alias("_typed"),
        )
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    if fmt == "json":
        df = spark.read.schema(text).json(path)
    elif fmt in ("csv", "text", "psv"):
        df = spark.read.schema(text).options(**TEXT_FORMAT).csv(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    return df.withColumn("_typed", F.lit(None))


# Characters that count as white space when deciding that a value is blank.
BLANKS = " \t\n\r\x0b\x0c"


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c, F.lit(BLANKS)) != "", c)


def validate(raw: DataFrame, table: str) -> DataFrame:
    """Typed, normalized rows with ``_reason`` (NULL for good rows) and
    ``_raw`` (the row's text as JSON)."""
    schema = TABLES[table]
    typed_source = raw.schema["_typed"].dataType
    has_typed = isinstance(typed_source, StructType)
    cols, fails = [], []
    for f in schema.fields:
        text = F.col(f.name)
        failed = F.lit(False)
        if isinstance(f.dataType, StringType):
            value = _blank_to_null(text)
        elif has_typed and typed_source[f.name].dataType == f.dataType:
            value = F.col(f"_typed.{f.name}")
        else:
            value = _blank_to_null(text).try_cast(f.dataType)
            failed = _blank_to_null(text).isNotNull() & value.isNull()
        cols.append(value.alias(f.name))
        fails.append(F.when(failed, F.lit(f"unparsable {f.name}")))
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED[table]]
    typed = raw.select(
        *cols,
        F.concat_ws(", ", *fails).alias("_bad_parse"),
        F.to_json(F.struct(*[F.col(f.name) for f in schema.fields])).alias("_raw"),
    )
    reason = F.concat_ws(", ", F.nullif(F.col("_bad_parse"), F.lit("")), *missing)
    return typed.withColumn("_reason", F.nullif(reason, F.lit(""))).drop("_bad_parse")


def _with_day(spark: SparkSession, good: DataFrame, table: str, batch_dir: str, fmt: str) -> DataFrame:
    """Add the ``day`` to partition by. Statement deltas carry no time; theirs
    is the day of their snapshot in the same batch, NULL if it isn't there."""
    column = PARTITION_TIME[table]
    if TABLES[table][column].dataType.typeName() == "timestamp_ntz":
        return good.withColumn("day", F.to_date(column))
    key = ["db", "dbid", "snap_id"]
    try:
        snapshots = validate(_raw(spark, batch_dir, "snapshots", fmt), "snapshots").filter(F.col("_reason").isNull())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return good.withColumn("day", F.lit(None).cast("date"))
    return good.join(snapshots.groupBy(*key).agg(F.min(F.to_date(PARTITION_TIME["snapshots"])).alias("day")), key, "left")


#: Rows that a store file keeps together, and a task in memory.
ROW_GROUP = 1 << 17


def _day_writer(store: str, batch_id: str) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that writes the rows of one database and day to their file
    under the local folder ``store``. A file appears whole or not at all."""

    def folder_of(name: str, value: object) -> str:
        """Folder of a partition value, named as Spark names it."""
        text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        return f"{name}=" + re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", text)

    def write(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import parquet

        db, day = (k.as_py() for k in key)
        folder = os.path.join(store, folder_of("db", db), folder_of("day", day), folder_of("batch_id", batch_id))
        os.makedirs(folder, exist_ok=True)
        unfinished = os.path.join(folder, f"_{uuid.uuid4().hex}")
        writer, some, n = None, [], 0
        try:
            for batch in batches:
                some.append(batch.drop_columns(["db", "day"]))
                n += len(batch)
                writer = writer or parquet.ParquetWriter(unfinished, some[0].schema, store_schema=False)
                if sum(map(len, some)) >= ROW_GROUP:
                    writer.write_table(pa.Table.from_batches(some))
                    some = []
            if some:
                writer.write_table(pa.Table.from_batches(some))
            writer.close()
            os.replace(unfinished, os.path.join(folder, "part-0.parquet"))
        except BaseException:
            if os.path.exists(unfinished):
                os.remove(unfinished)
            raise
        yield pa.record_batch({"n": pa.array([n], pa.int64())})

    return write


def _write_days(rows: DataFrame, store: str, batch_id: str) -> None:
    """Write rows to a store, one folder per database, day and batch.

    On a local or mounted folder (``file:``) tasks write the files themselves:
    Hadoop would start several processes per file there to set permissions,
    and move the files into place one by one. Other file systems, and stores
    that Spark's own writer began, are left to that writer.
    """
    url = urlsplit(store)
    local = unquote(url.path)
    if url.scheme == "file" and not os.path.exists(os.path.join(local, "_SUCCESS")):
        rows.groupBy("db", "day").applyInArrow(_day_writer(local, batch_id), "n long").agg(F.sum("n")).collect()
        return
    (rows.withColumn("batch_id", F.lit(batch_id))
         .hint("rebalance", "db", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("db", "day", "batch_id").parquet(store))


def ingest_table(
    spark: SparkSession, batch_dir: str, store_dir: str, table: str, batch_id: str, fmt: str = "parquet"
) -> dict[str, int]:
    """Ingest one table of a batch; returns its figures.

    The figures are gathered with ``observe`` while the store is written, so
    the batch is validated in the pass that writes it; the quarantine is
    written only when bad rows were seen.
    """
    checked = validate(_raw(spark, batch_dir, table, fmt), table)
    names = [f.name for f in TABLES[table].fields]
    seen, kept = Observation(f"{table}_seen"), Observation(f"{table}_kept")
    good = (
        checked.observe(
            seen, F.count(F.lit(1)).alias("n"), F.count_if(F.col("_reason").isNotNull()).alias("bad")
        )
        .filter(F.col("_reason").isNull()).select(*names)
        .dropDuplicates()
        .observe(kept, F.count(F.lit(1)).alias("n"))
    )
    bad = checked.filter(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"), F.col("_raw").alias("raw_text")
    )
    store = os.path.join(store_dir, table)
    quarantine = os.path.join(store_dir, "_quarantine", table)
    _write_days(_with_day(spark, good, table, batch_dir, fmt), store, batch_id)
    n_read, n_bad, n_kept = seen.get["n"], seen.get["bad"], kept.get["n"]
    if n_bad:
        (bad.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(quarantine))
    return {
        "table_name": table,
        "rows_read": n_read,
        "rows_quarantined": n_bad,
        "rows_duplicate": n_read - n_bad - n_kept,
        "rows_written": n_kept,
    }


FIGURES = "table_name string, rows_read long, rows_quarantined long, rows_duplicate long, rows_written long"


def telemetry_ingest(
    spark: SparkSession,
    batch_dir: str,
    store_dir: str,
    batch_id: str | None = None,
    fmt: str = "parquet",
    tables: list[str] | None = None,
    parallel: int = 12,
) -> DataFrame:
    """Ingest every telemetry table of one export batch; one row of figures
    per table (twelve small rows, built on the driver from the observed
    counts). Tables are submitted as concurrent Spark jobs so their fixed
    costs overlap."""
    batch_id = batch_id or os.path.basename(os.path.normpath(batch_dir))
    names = tables or list(TABLES)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(lambda t: ingest_table(spark, batch_dir, store_dir, t, batch_id, fmt), names))
    return spark.createDataFrame([tuple(r.values()) for r in rows], FIGURES)
