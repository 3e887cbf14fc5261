"""Reading collected telemetry tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import OPTIONAL_TABLES, TABLES


#: Text exports: pipe-separated, with a header. Quoted values may hold line
#: breaks, and quotes as two of them.
TEXT_FORMAT = {"header": True, "sep": "|", "quote": '"', "escape": '"', "multiLine": True}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder.
    For a URI this asks the store behind it, through Spark."""
    single, folder = f"{root.rstrip('/')}/{name}.parquet", f"{root.rstrip('/')}/{name}"
    if "://" not in root:
        return single if os.path.exists(single) else folder
    from pyspark.errors import AnalysisException

    try:
        SparkSession.active().read.format("binaryFile").load(single)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return folder
    return single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one telemetry table with its declared schema (never inferred).

    Column pruning and filters written by the caller reach the Parquet scan,
    so a report that needs three columns of the session table reads three.
    """
    # Stores add partition columns, which would tell copies of a row apart.
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name)).select(*TABLES[name].fieldNames())


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """An optional collected table under ``root``, or None when absent."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(OPTIONAL_TABLES[name]).parquet(table_path(root, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Telemetry:
    """Lazy accessor for the telemetry tables under one folder.

    ``Telemetry(spark, root).session_samples`` is the declared-schema
    DataFrame of that table; nothing is read until an action runs. An optional
    table that was not collected is empty.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        if name in OPTIONAL_TABLES:
            found = read_optional(self.spark, self.root, name)
            return found if found is not None else self.spark.createDataFrame([], OPTIONAL_TABLES[name])
        raise AttributeError(name)


def load_telemetry(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read exported rows of one table with its declared schema.

    ``fmt`` is ``parquet``, ``json`` (JSON lines) or ``csv`` (pipe-separated
    text with a header). Blank strings become NULL; rows of a history table
    exported more than once keep only their newest copy (by natural key and
    ``collected_at``). Unparsable values become NULL here; use
    ``sources.ingest`` to quarantine such rows instead.
    """
    from pyspark.sql import functions as F

    from fleetlens.functions.columns import current_copies
    from fleetlens.sources.schemas import HISTORY_KEYS

    schema = TABLES[table]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "json":
        df = reader.json(path)
    elif fmt in ("csv", "psv", "text"):
        df = reader.options(**TEXT_FORMAT).csv(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    blanks = " \t\n\r\x0b\x0c"
    df = df.select(*[
        F.when(F.trim(F.col(f.name), F.lit(blanks)) != "", F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields
    ])
    if table in HISTORY_KEYS and "collected_at" in schema.fieldNames():
        return current_copies(df, HISTORY_KEYS[table], "collected_at")
    return df
