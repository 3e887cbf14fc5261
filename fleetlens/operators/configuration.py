"""Changes of a database's configuration between captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSTANCE_SETTINGS = ("database_role", "open_mode", "log_mode", "flashback_on", "logins")


def item_changes(items: DataFrame, scope: Sequence[str], item: Sequence[str]) -> DataFrame:
    """Items that differ between two consecutive captures.

    ``items`` has a row for each ``item`` with its ``value`` and ``captured_at``;
    captures are counted per ``scope``. An item listed twice in a capture counts
    once, with its lowest value. Each item is compared with its own previous and
    next appearance: where these are not the neighbouring captures, it was added
    or removed. So the rows of a capture never meet in one task, and captures are
    merged with their items instead of broadcast.
    """
    captures = items.select(*scope, "captured_at").distinct()
    by_time = Window.partitionBy(*scope).orderBy("captured_at")
    captures = captures.select(*scope, "captured_at", F.lag("captured_at").over(by_time).alias("before"), F.lead("captured_at").over(by_time).alias("after"))
    own = Window.partitionBy(*item).orderBy("captured_at")
    seen = items.groupBy(*item, "captured_at").agg(F.min("value").alias("value")).select(
        "*",
        F.lag("captured_at").over(own).alias("seen_before"),
        F.lag("value").over(own).alias("value_before"),
        F.lead("captured_at").over(own).alias("seen_after"),
    ).join(captures.hint("merge"), [*scope, "captured_at"])

    def change(kind: str, at: Column | str, since: Column | str, old: Column, new: Column) -> Column:
        at, since = (F.col(c) if isinstance(c, str) else c for c in (at, since))
        return F.struct(at.alias("captured_at"), since.alias("previous_at"), F.lit(kind).alias("change"), old.alias("old_value"), new.alias("new_value"))

    none = F.lit(None).cast("string")
    continued = F.col("seen_before").eqNullSafe(F.col("before"))
    arrived = F.when(F.col("before").isNotNull() & ~continued, change("added", "captured_at", "before", none, F.col("value"))).when(
        F.col("before").isNotNull() & ~F.col("value").eqNullSafe(F.col("value_before")), change("changed", "captured_at", "before", F.col("value_before"), F.col("value"))
    )
    left = F.when(F.col("after").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("after")), change("removed", "after", "captured_at", F.col("value"), none))
    changes = F.filter(F.array(arrived, left), lambda c: c.isNotNull())
    return seen.select(*item, F.explode(changes).alias("c")).select(*item, "c.*")


def configuration_changes(instances: DataFrame, containers: DataFrame, files: DataFrame) -> DataFrame:
    """Instance settings, container modes and file limits that were added,
    removed or changed from one capture of a database to the next."""
    settings = F.explode(F.array(*(F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in INSTANCE_SETTINGS)))
    of_instance = instances.select("db", "inst_id", "captured_at", settings.alias("s")).select("db", "inst_id", "captured_at", "s.*")
    of_container = containers.select("db", "inst_id", "con_id", "captured_at", F.col("name").alias("item"), F.col("open_mode").alias("value"))
    of_file = files.select("db", "con_id", "captured_at", F.col("file_name").alias("item"), F.col("maxbytes").cast("string").alias("value"))
    kinds = {
        "instance": item_changes(of_instance, ["db", "inst_id"], ["db", "inst_id", "item"]).withColumn("con_id", F.lit(None).cast("long")),
        "container": item_changes(of_container, ["db", "inst_id"], ["db", "inst_id", "con_id", "item"]),
        "file": item_changes(of_file, ["db"], ["db", "con_id", "item"]).withColumn("inst_id", F.lit(None).cast("long")),
    }
    columns = ["inst_id", "con_id", "item", "captured_at", "previous_at", "change", "old_value", "new_value"]
    instance, container, file = (changes.select("db", F.lit(kind).alias("kind"), *columns) for kind, changes in kinds.items())
    return instance.unionByName(container).unionByName(file)
