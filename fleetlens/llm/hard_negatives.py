"""Hard negatives for contrastive training: vectors that score almost as well
as an anchor's positives but belong to another label.

Each positive allows scores up to a limit of its own. The limits of all
positives of an anchor, from high to low, split the scores into slots that do
not overlap, so every candidate falls into one slot. Each task keeps the best
candidates of each slot, and so does the merge of all tasks. The candidates of a
positive are then those of its slot and all lower ones, in that order; the
windows of several positives overlap, but no candidate is looked at twice.

Candidates are dealt into slices that fit into memory. Anchors, which are far
fewer, stream past every slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize
from fleetlens.llm.vectors import is_finite, matrix

#: Candidates in a slice, on average.
SLICE = 1 << 16
#: Anchors compared with a slice at once.
ANCHORS = 64


def _best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores; ties go to the first ones."""
    if len(among) > k:
        least = np.partition(scores[among], len(among) - k)[len(among) - k]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:k]]


class _Slice:
    """Candidates by name, smallest first and null last."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts)
        table = table.take(pc.sort_indices(table, [("name", "ascending")], null_placement="at_end")).combine_chunks()
        self.names = table.column("name").combine_chunks()
        self.places = table.column("place").to_numpy()
        self.labels = table.column("label_code").to_numpy()
        self.vectors = matrix(table.column("vector"))


def _meet(choose: Callable[[_Slice, np.ndarray, pa.RecordBatch, int], Iterator[tuple[int, np.ndarray]]]):
    """Stream anchors past the candidates of each slice. The input is sorted by
    slice and vector length, candidates first. ``choose`` yields (slot, places of
    candidates) for an anchor and its scores."""

    def results(held: _Slice, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(anchors), ANCHORS):
            some = anchors.slice(a, ANCHORS)
            scores = matrix(some.column("vector")) @ held.vectors.T
            found = [(i, slot, best) for i in range(len(some)) for slot, best in choose(held, scores[i], some, i)]
            sizes = [len(best) for _, _, best in found]
            row = np.repeat([i for i, _, _ in found], sizes).astype(np.int64)
            best = np.concatenate([np.zeros(0, np.int64), *(b for _, _, b in found)])
            yield pa.RecordBatch.from_arrays(
                [some.column("place").take(pa.array(row)), pa.array(np.repeat([s for _, s, _ in found], sizes).astype(np.int32)), held.names.take(pa.array(best)), pa.array(scores[row, best])],
                names=["anchor", "slot", "name", "score"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, held = None, [], None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("slice", "size", "asks"))))
            cuts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]] + [len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                *group, asks = keys[a]
                if group != current:
                    current, waiting, held = group, [], None
                if not asks:
                    waiting.append(batch.slice(a, b - a))
                elif held or waiting:
                    if not held:
                        held, waiting = _Slice(waiting), []
                    yield from results(held, batch.slice(a, b - a))

    return run


def _choose_positives(k: int):
    def choose(held: _Slice, scores: np.ndarray, anchors: pa.RecordBatch, i: int) -> Iterator[tuple[int, np.ndarray]]:
        same = (held.labels == anchors.column("label_code")[i].as_py()) & (held.places != anchors.column("place")[i].as_py())
        yield 0, _best(scores, np.flatnonzero(same), k)

    return choose


def _choose_negatives(k: int, low: int, high: int):
    def choose(held: _Slice, scores: np.ndarray, anchors: pa.RecordBatch, i: int) -> Iterator[tuple[int, np.ndarray]]:
        limits = np.array(anchors.column("limits")[i].as_py())  # scores of the positives, highest first
        other = np.flatnonzero((held.labels != anchors.column("label_code")[i].as_py()) & (100 * scores <= high * limits[0]) & (100 * scores >= low * limits[-1]))
        slot = (100 * scores[other, None] <= high * limits).sum(axis=1)
        for s in range(1, len(limits) + 1):
            # Below the lower bound of its own slot a score is out of all windows above, too.
            yield s, _best(scores, other[(slot == s) & (100 * scores[other] >= low * limits[s - 1])], k)

    return choose


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Mine hard negatives for every anchor and each of its positives.

    ``anchors`` is a condition that marks the rows to mine for. The score of a
    row is its inner product with the anchor; higher ones come first, equal ones
    by the smaller ``key``. An anchor's positives are its best ``positives``
    other rows of the same label. The negatives of a positive are the best
    ``negatives`` rows of other labels that score from ``window[0]`` to
    ``window[1]`` percent of the positive.

    Returns anchor_id, positive_id, rank int (from 1), negative_id,
    positive_score double and negative_score double. Rows with a null label or
    with a vector that is null, empty or holds null or non-finite components
    take no part; vectors of different lengths never meet. Rows with the same key
    are rows of their own. A positive with a negative score has no window. An
    empty table gives an empty result. Scores are exact for integer components
    as long as 100 times a sum stays below 2**53.
    """
    rows = vectors.where(is_finite(F.col(vector)) & F.col(label).isNotNull()).select(
        F.col(key).alias("name"),
        F.xxhash64(F.col(label)).alias("label_code"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = materialize(rows, "labelled-vectors")
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    slices = max(-(-rows.count() // SLICE), parallel)
    size = F.size("vector").alias("size")
    columns = ["slice", "size", "asks", "name", "place", "label_code", "vector", "limits"]
    candidates = rows.withColumns({"slice": F.pmod(F.xxhash64("place"), F.lit(slices)).cast("int"), "size": size, "asks": F.lit(False), "limits": F.lit(None).cast("array<double>")})

    def against_all(asking: DataFrame, choose) -> DataFrame:
        asking = asking.withColumns({"slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1))), "size": size, "asks": F.lit(True)})
        dealt = candidates.select(*columns).unionByName(asking.select(*columns)).repartition("slice").sortWithinPartitions("slice", "size", "asks")
        return dealt.mapInArrow(_meet(choose), f"anchor long, slot int, name {rows.schema['name'].dataType.simpleString()}, score double")

    def leading(found: DataFrame, k: int, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("name")))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    listed = F.sort_array(F.collect_list(F.struct("rank", "name", "score")))
    asking = rows.where("anchor")
    best = leading(against_all(asking.withColumn("limits", F.lit(None).cast("array<double>")), _choose_positives(positives)), positives, "anchor")
    best = materialize(best.groupBy("anchor").agg(listed.alias("positives")), "positives")
    asking = asking.drop("anchor").join(best.withColumnRenamed("anchor", "place"), "place").withColumn("limits", F.col("positives.score"))

    # A handful of rows for each slot, so an anchor's lists are always short.
    slots = leading(against_all(asking, _choose_negatives(negatives, *window)), negatives, "anchor", "slot")
    slots = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("slot", "rank", "name", "score"))).alias("found"))
    paired = asking.select(F.col("place").alias("anchor"), F.col("name").alias("anchor_id"), F.posexplode("positives").alias("at", "positive")).join(slots, "anchor")
    merged = F.slice(F.filter("found", lambda x: x["slot"] > F.col("at")), 1, negatives)
    inside = F.filter(merged, lambda x: 100 * x["score"] >= window[0] * F.col("positive.score"))
    return paired.select("anchor_id", F.col("positive.name").alias("positive_id"), F.col("positive.score").alias("positive_score"), F.posexplode(inside).alias("at", "negative")).select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("negative.name").alias("negative_id"),
        "positive_score",
        F.col("negative.score").alias("negative_score"),
    )
