"""Exact duplicates between a corpus that is known already and new documents.

The known documents become a snapshot that never changes: one row for each
different text, dealt into buckets by its digest, and a small static filter for
each bucket. New documents are first grouped among themselves. Then the filter
of its bucket screens each new digest, and most new texts are done. Only those
that the filter lets through meet the texts of the snapshot, where the bytes
decide.

Texts are equal if they are once every stretch of white space is one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.fuse_filter import build_filter, may_contain
from fleetlens.llm.storage import as_struct, carried, discard, materialize

#: Different texts in a bucket, on average.
BUCKET = 1 << 17
#: A text with more than one in so many of all rows is joined by broadcast.
#: There can't be more such texts than this.
HOT = 1024


def normalized(text: Column) -> Column:
    """The text with every stretch of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_rows(docs: DataFrame, known: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows as a column ``row``, with ``name`` (the key), the ``digest`` of
    the text, a ``place`` that tells repeated rows apart, and ``known``."""
    return docs.select(
        as_struct(docs).alias("row"),
        F.col(f"`{key}`").alias("name"),
        F.unhex(F.sha2(normalized(F.col(f"`{text}`")), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("place"),
        F.coalesce(known, F.lit(False)).alias("known"),
    )


def text_groups(rows: DataFrame) -> DataFrame:
    """One row for each digest: how many ``copies`` there are, and the
    ``first`` of them, the one with the smallest name."""
    first = F.struct(F.col("name").isNull().alias("unnamed"), F.col("name"), F.col("place"))
    return rows.groupBy("digest").agg(F.min(first).alias("first"), F.count("*").alias("copies"))


def _texts_of(rows: DataFrame, groups: DataFrame, text: str) -> DataFrame:
    """The groups with the ``content`` of their first row. Places differ, so a
    text with many copies makes no task larger."""
    content = normalized(F.col("row").getField(text)).alias("content")
    return groups.withColumn("place", F.col("first.place")).join(rows.select("place", content), "place").drop("place")


@dataclass(frozen=True)
class Snapshot:
    """``texts`` has a row for each different text (digest, first, copies,
    content), ``filters`` one for each bucket (bucket, filter)."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def _keyed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.select(F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"), key.alias("key"), "digest")


def take_snapshot(rows: DataFrame, groups: DataFrame, text: str = "text") -> Snapshot:
    """The snapshot of ``rows`` (see ``digest_rows``) and their groups."""
    buckets = -(-groups.count() // BUCKET) or 1

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "filter": pa.array([build_filter(table.column("key").to_numpy())], pa.binary())})

    filters = _keyed(groups, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(build, "bucket int, filter binary")
    return Snapshot(materialize(_texts_of(rows, groups, text), "snapshot-texts"), materialize(filters, "snapshot-filters"), buckets)


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests that the filter of their bucket lets through. The input is
    sorted by bucket, its filter first."""
    current, filter_ = None, None
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if b > a and buckets[a] != current:
                current, filter_ = buckets[a], None
            if b > a and part.column("filter")[0].is_valid:
                filter_, part = part.column("filter")[0].as_py(), part.slice(1)
            if filter_ and len(part):
                found = may_contain(filter_, part.column("key").to_numpy())
                yield pa.RecordBatch.from_arrays([part.column("digest").filter(pa.array(found))], names=["digest"])


def screen_digests(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of ``groups`` that may be in the snapshot: all that are, and
    some 0.4 % of the others."""
    asked = _keyed(groups, snapshot.buckets).withColumn("filter", F.lit(None).cast("binary"))
    filters = snapshot.filters.select("bucket", F.lit(None).cast("long").alias("key"), F.lit(None).cast("binary").alias("digest"), "filter")
    # Null keys sort first.
    dealt = asked.unionByName(filters).repartition("bucket").sortWithinPartitions("bucket", "key")
    return dealt.mapInArrow(_screen, "digest binary")


def known_digests(rows: DataFrame, groups: DataFrame, snapshot: Snapshot, text: str = "text") -> DataFrame:
    """The digests of ``groups`` whose text is in the snapshot, byte by byte."""
    possible = groups.join(screen_digests(groups, snapshot), "digest", "left_semi")
    own = _texts_of(rows, possible, text).select("digest", F.col("content").alias("own"))
    return own.join(snapshot.texts.select("digest", "content"), "digest").where("own = content").select("digest")


def exact_duplicates(docs: DataFrame, known: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group all rows with equal texts and keep one row of each group.

    ``known`` is a condition that marks the rows of the existing corpus; they
    become the snapshot, and the others are screened against it. Returns the
    columns of ``docs`` (but those that have the name of a new one) and

    * ``keep_id``: the smallest ``key`` in the group, null only if all are;
    * ``group_size`` long: rows in the group, this one included;
    * ``kept`` boolean: true for one row of each group, one with that key;
    * ``text_digest`` binary: SHA-256 of the text with single spaces, in UTF-8.

    A null text counts as empty. Rows for which ``known`` is null are new.
    Repeated rows are duplicates of each other. An empty table gives an empty
    result. Where the split lies between known and new rows does not change it.
    """
    rows = materialize(digest_rows(docs, known, key, text), "digests")
    old, new = rows.where("known"), rows.where("not known")
    groups = [materialize(text_groups(side), "text-groups") for side in (old, new)]
    snapshot = take_snapshot(old, groups[0], text)
    found = materialize(known_digests(new, groups[1], snapshot, text), "known-digests")

    # A new text joins the known group of its digest only if the bytes agree.
    joined = groups[1].join(found.withColumn("found", F.lit(True)), "digest", "left").withColumn("apart", F.col("found").isNull()).drop("found")
    sides = groups[0].withColumns({"apart": F.lit(False), "known": F.lit(True)}).unionByName(joined.withColumn("known", F.lit(False)))
    whole = sides.groupBy("digest", "apart").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"), F.collect_set("known").alias("sides"))
    whole = materialize(whole.select("digest", F.explode("sides").alias("known"), "first", "copies"), "duplicate-groups")
    for table in (snapshot.texts, snapshot.filters, found, *groups):
        discard(table)

    on = ["digest", "known"]
    hot = F.col("copies") * HOT > rows.count()
    few = F.broadcast(whole.where(hot))
    rest = rows.join(few.select(on), on, "left_anti").join(whole.where(~hot), on)
    every = rows.join(few, on).unionByName(rest)
    return every.select(
        *carried(docs, "keep_id", "group_size", "kept", "text_digest"),
        F.col("first.name").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("first.place") == F.col("place")).alias("kept"),
        F.col("digest").alias("text_digest"),
    )
