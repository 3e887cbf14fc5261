"""Storage and capacity reports over ``storage_files`` (and session temp use)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import dedup, round_ratio
from fleetlens.sources.schemas import ROW_KEYS

FILE_KEY = list(ROW_KEYS["storage_files"])
MB = 1_048_576
GROWTH_EPOCH = "2024-03-04 00:00:00"


def _mb(c: Column | str) -> Column:
    return round_ratio(c, F.lit(MB))


def datafile_inventory(files: DataFrame) -> DataFrame:
    """Data and temp files of all containers per capture, plus a total row.

    Both branches read the same de-duplicated rows; Spark reuses that
    exchange, and the total is a partial aggregate of exact byte counts.
    """
    rows = dedup(
        files.select(
            "db", "captured_at", "file_type", "file_id", "con_id",
            "tablespace_name", "file_name", "status", "autoextensible", "bytes",
        ),
        ["db", "captured_at", "con_id", "file_type", "file_id"],
    )
    detail = rows.select(
        "db", "captured_at", "file_type", "file_id", "con_id",
        "tablespace_name", "file_name", "status", "autoextensible",
        _mb("bytes").alias("size_mb"), F.lit(False).alias("is_total"),
    )
    total = rows.groupBy("db", "captured_at").agg(F.sum("bytes").alias("bytes")).select(
        "db", "captured_at",
        F.lit(None).cast("string").alias("file_type"),
        F.lit(None).cast("long").alias("file_id"),
        F.lit(None).cast("long").alias("con_id"),
        F.lit(None).cast("string").alias("tablespace_name"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("autoextensible"),
        _mb("bytes").alias("size_mb"), F.lit(True).alias("is_total"),
    )
    return detail.unionByName(total)


def _permanent_rows(files: DataFrame) -> DataFrame:
    local_temp = F.coalesce(F.col("extent_management") == "LOCAL", F.lit(False)) & F.coalesce(
        F.col("contents") == "TEMPORARY", F.lit(False)
    )
    return dedup(
        files.filter((F.col("file_type") == "DATA") & ~local_temp).select(
            *FILE_KEY, "tablespace_name", "contents", "autoextensible", "bytes",
            "maxbytes", "free_bytes",
        ),
        FILE_KEY,
    )


def tablespace_bytes(files: DataFrame) -> DataFrame:
    """Unrounded byte figures per capture, container and tablespace."""
    rows = _permanent_rows(files)
    return rows.groupBy("db", "captured_at", "con_id", "tablespace_name").agg(
        F.sum("bytes").alias("allocated"),
        F.sum(F.coalesce(F.col("free_bytes"), F.lit(0))).alias("free"),
        F.sum(
            F.when(F.col("autoextensible") == "YES", F.col("maxbytes")).otherwise(F.col("bytes"))
        ).alias("maximum"),
        F.count("file_id").alias("files"),
        F.max("contents").alias("contents"),
    ).withColumn("used", F.col("allocated") - F.col("free"))


def tablespace_usage(files: DataFrame) -> DataFrame:
    """Allocated, used, free and maximum MB of permanent and undo tablespaces.

    ``files`` counts the file ids of the group: after de-duplication a file id
    occurs once per capture and file type, so a plain count is exact and
    avoids a distinct-aggregate expansion.
    """
    t = tablespace_bytes(files)
    return t.select(
        "db", "captured_at", "con_id", "tablespace_name",
        _mb("allocated").alias("allocated_mb"),
        _mb("used").alias("used_mb"),
        _mb("free").alias("free_mb"),
        _mb("maximum").alias("max_mb"),
        round_ratio(F.col("used") * F.lit(100), "allocated").alias("pct_used"),
        round_ratio(F.col("used") * F.lit(100), "maximum").alias("pct_max"),
        "files",
    )


def asof_capture(left: DataFrame, right: DataFrame, key: str, time: str) -> DataFrame:
    """For each distinct ``(key, time)`` of ``left``, the latest ``time`` of
    ``right`` at or before it (``match_time``, NULL if none).

    Both sides are reduced to distinct capture times first; the ordered pass
    runs per key over capture times only, whose number is bounded by the
    capture schedule, not by data volume.
    """
    lt = left.select(key, time).distinct().withColumn("_side", F.lit(1))
    rt = right.select(key, time).distinct().withColumn("_side", F.lit(0))
    both = lt.unionByName(rt).withColumn(
        "_r", F.when(F.col("_side") == 0, F.col(time))
    )
    w = Window.partitionBy(key).orderBy(time, "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return both.select(
        key, time, "_side", F.max("_r").over(w).alias("match_time")
    ).filter(F.col("_side") == 1).drop("_side")


def temp_usage(samples: DataFrame, files: DataFrame, block_size: int = 8192) -> DataFrame:
    """Temp space used by sessions per capture and temp tablespace, against
    the tablespace size from the latest storage capture at or before it."""
    sess = dedup(
        samples.filter(F.col("temp_blocks").isNotNull()).select(
            "db", "captured_at", "inst_id", "sid", "temp_tablespace", "temp_blocks"
        ),
        ["db", "captured_at", "inst_id", "sid"],
    )
    used = sess.groupBy("db", "captured_at", "temp_tablespace").agg(
        F.sum("temp_blocks").alias("blocks")
    )
    temp = dedup(
        files.filter(F.col("file_type") == "TEMP").select(
            *FILE_KEY, "tablespace_name", "bytes", "block_size"
        ),
        FILE_KEY,
    ).groupBy("db", F.col("captured_at").alias("match_time"),
              F.col("tablespace_name").alias("temp_tablespace")).agg(
        F.sum("bytes").alias("total_bytes"), F.max("block_size").alias("bs")
    )
    match = asof_capture(used, files, "db", "captured_at")
    j = used.join(match, ["db", "captured_at"], "left").join(
        temp, ["db", "match_time", "temp_tablespace"], "left"
    )
    used_bytes = F.col("blocks") * F.coalesce(F.col("bs"), F.lit(block_size))
    return j.select(
        "db", "captured_at", "temp_tablespace",
        _mb("total_bytes").alias("total_mb"),
        _mb(used_bytes).alias("used_mb"),
        _mb(F.col("total_bytes") - used_bytes).alias("free_mb"),
    )


def undo_usage(files: DataFrame) -> DataFrame:
    """Undo tablespaces per capture: size, MB held (allocated minus free
    extents, i.e. space not yet expired) and the free remainder."""
    rows = dedup(
        files.filter((F.col("file_type") == "DATA") & (F.col("contents") == "UNDO")).select(
            *FILE_KEY, "tablespace_name", "bytes", "free_bytes"
        ),
        FILE_KEY,
    )
    g = rows.groupBy("db", "captured_at", "con_id", "tablespace_name").agg(
        F.sum("bytes").alias("size"),
        F.sum(F.coalesce(F.col("free_bytes"), F.lit(0))).alias("free"),
    )
    return g.select(
        "db", "captured_at", "con_id", "tablespace_name",
        _mb("size").alias("size_mb"),
        _mb(F.col("size") - F.col("free")).alias("held_mb"),
        _mb("free").alias("free_mb"),
    )


def tablespace_growth_forecast(files: DataFrame, epoch: str = GROWTH_EPOCH) -> DataFrame:
    """Least-squares growth of used MB per day and days until the maximum.

    The slope is ``covar_pop(x, y) / var_pop(x)``: mergeable partial
    aggregates, so a tablespace with many captures costs one pass.
    """
    t = tablespace_bytes(files)
    x = F.timestamp_diff("MICROSECOND", F.lit(epoch).cast("timestamp_ntz"), F.col("captured_at")) / F.lit(86_400_000_000.0)
    pts = t.select(
        "db", "con_id", "tablespace_name", "captured_at",
        x.alias("x"),
        (F.col("used") / F.lit(float(MB))).alias("y"),
        (F.col("maximum") / F.lit(float(MB))).alias("m"),
    )
    g = pts.groupBy("db", "con_id", "tablespace_name").agg(
        F.count(F.lit(1)).alias("captures"),
        F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("slope_mb_per_day"),
        F.max(F.struct("captured_at", "y", "m")).alias("last"),
    ).filter(F.col("captures") >= 2)
    last_used = F.col("last.y")
    max_mb = F.col("last.m")
    slope = F.col("slope_mb_per_day")
    return g.select(
        "db", "con_id", "tablespace_name", "captures", "slope_mb_per_day",
        last_used.alias("last_used_mb"), max_mb.alias("max_mb"),
        F.when(last_used >= max_mb, F.lit(0.0))
        .when(slope > 0, (max_mb - last_used) / slope)
        .alias("days_to_full"),
    )


# File systems that hold no database files: memory and optical mounts.
IGNORED_FILESYSTEMS = r"tmpfs|cdrom"


def filesystem_usage(mounts: DataFrame, threshold: int = 80) -> DataFrame:
    """Mount points per host and capture with an alert at or above
    ``threshold`` percent, except memory and optical file systems."""
    ignored = F.col("filesystem").rlike(IGNORED_FILESYSTEMS) | F.col("mount_point").rlike(IGNORED_FILESYSTEMS)
    return mounts.select(
        "db", "captured_at", "host_name", "filesystem", "mount_point", "size_bytes", "used_bytes",
        "avail_bytes", "use_pct",
        ((F.col("use_pct") >= threshold) & ~F.coalesce(ignored, F.lit(False))).alias("is_alert"),
    ).dropDuplicates(["db", "captured_at", "host_name", "mount_point"])


def diskgroup_usage(disk_groups: DataFrame) -> DataFrame:
    """Disk group sizes per capture with used MB and percent used, plus a
    total row per capture (percent NULL when the total is 0)."""
    from fleetlens.functions.columns import with_totals

    g = disk_groups.dropDuplicates(["db", "captured_at", "name"])
    detail = g.select(
        "db", "captured_at", "name", "sector_size", "block_size", "allocation_unit_size", "state", "type",
        "total_mb", "free_mb",
    )
    totals = with_totals(
        detail, ["db", "captured_at"], ["name"],
        {"total_mb": F.sum("total_mb"), "free_mb": F.sum("free_mb")},
    )
    attrs = detail.select("db", "captured_at", "name", "sector_size", "block_size", "allocation_unit_size",
                          "state", "type")
    out = totals.join(attrs, ["db", "captured_at", "name"], "left")
    return out.select(
        "db", "captured_at", "name", "sector_size", "block_size", "allocation_unit_size", "state", "type",
        "total_mb", "free_mb", (F.col("total_mb") - F.col("free_mb")).alias("used_mb"),
        round_ratio((F.col("total_mb") - F.col("free_mb")) * F.lit(100), "total_mb").alias("pct_used"),
        "is_total",
    )


def control_file_locations(control_files: DataFrame) -> DataFrame:
    """Control file paths per database capture."""
    return control_files.select("db", "captured_at", "name").distinct()


def redo_log_layout(redo_groups: DataFrame, redo_members: DataFrame) -> DataFrame:
    """One row per online redo log member with its thread, group, archived
    flag, status and size in MB."""
    k = ["db", "captured_at", "group_no"]
    return redo_groups.dropDuplicates(k).join(redo_members.dropDuplicates([*k, "member"]), k).select(
        "db", "captured_at", "thread_no", "group_no", "member", "archived", "status",
        round_ratio("bytes", F.lit(MB)).alias("size_mb"),
    )


def tablespace_full_alerts(files: DataFrame, as_of: str, threshold: float = 85.0) -> DataFrame:
    """Tablespaces at or above ``threshold`` percent of their maximum size in
    each database's newest storage capture at or before ``as_of``, with the
    growth trend and forecast days until full.

    The newest capture per database is a small aggregate joined back; the
    forecast is the least-squares trend over all captures up to ``as_of``.
    """
    bounded = files.filter(F.col("captured_at") <= F.lit(as_of).cast("timestamp_ntz"))
    newest = bounded.groupBy("db").agg(F.max("captured_at").alias("captured_at"))
    usage = tablespace_usage(bounded.join(newest, ["db", "captured_at"], "left_semi"))
    trend = tablespace_growth_forecast(bounded).select(
        "db", "con_id", "tablespace_name", "slope_mb_per_day", "days_to_full"
    )
    return usage.filter(F.col("pct_max") >= threshold).join(
        trend, ["db", "con_id", "tablespace_name"], "left"
    ).select(
        "db", "captured_at", "con_id", "tablespace_name", "used_mb", "max_mb", "pct_max",
        "slope_mb_per_day", "days_to_full",
    )


def tablespace_fill(files: DataFrame, alert_pct: float = 80.0) -> DataFrame:
    """How full each tablespace is against its maximum, with an alert from
    ``alert_pct`` percent."""
    alert = F.coalesce(F.col("pct_max") >= alert_pct, F.lit(False))
    return tablespace_usage(files).select("db", "captured_at", "con_id", "tablespace_name", "used_mb", "max_mb", "pct_max", alert.alias("is_alert"))


def storage_overcommit(files: DataFrame, as_of: str, reserve: float = 0.1) -> DataFrame:
    """Disk groups and file systems that would run full if the files on them
    grew to their limits, in each database's newest capture up to ``as_of``.

    Volume sizes are not collected. A volume is taken to be larger by
    ``reserve`` than the most that the database ever had on it.
    """
    name, in_group = F.col("file_name"), F.coalesce(F.col("file_name").startswith("+"), F.lit(False))
    volume = F.when(in_group, F.substring_index(F.substr(name, F.lit(2)), "/", 1)).otherwise(F.substring_index(name, "/", 2))
    rows = files.where(F.col("captured_at") <= F.lit(as_of).cast("timestamp_ntz")).select(*FILE_KEY, "file_name", "bytes", "maxbytes", "autoextensible").distinct()
    growth = F.when((F.col("autoextensible") == "YES") & (F.col("maxbytes") > F.col("bytes")), F.col("maxbytes") - F.col("bytes"))
    volumes = rows.groupBy("db", "captured_at", F.when(in_group, "group").otherwise("mount").alias("kind"), volume.alias("volume")).agg(
        F.count("*").alias("files"), F.sum("bytes").alias("used"), F.coalesce(F.sum(growth), F.lit(0)).alias("growth")
    )
    volumes = volumes.groupBy("db", "kind", "volume").agg(F.max("used").alias("peak"), F.max(F.struct("captured_at", "files", "used", "growth")).alias("last"))
    newest = F.max("last.captured_at").over(Window.partitionBy("db"))
    free_mb, growth_mb = (F.col("peak") * (1 + reserve) - F.col("last.used")) / MB, F.col("last.growth") / MB
    volumes = volumes.withColumn("newest", newest).where("last.captured_at = newest")
    return volumes.select("db", "kind", "volume", "last.files", free_mb.alias("free_mb"), growth_mb.alias("growth_mb"), (growth_mb > free_mb).alias("overcommitted"))
