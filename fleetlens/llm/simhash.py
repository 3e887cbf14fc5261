"""Near-duplicate documents by SimHash fingerprints of word shingles.

Comparing every fingerprint with every other does not scale, and neither does
a group of similar ones in one task, so a pair is found in three steps:

* *Where to look.* The 64 bits are cut into ``distance + 2`` parts. Two
  fingerprints that differ in at most ``distance`` bits agree in two parts or
  more, so it is enough to compare those that agree in some two parts.
* *Pivots.* Each fingerprint carries its Hamming distances to ``PIVOTS`` fixed
  reference fingerprints. By the triangle inequality a pair whose distances
  to any one reference differ by more than ``distance`` is no match.
* *Check.* The bits of the remaining pairs are compared.

Equal fingerprints are merged before all this, however many texts have them.
A group of more than ``TILE`` different fingerprints is cut into tiles, and
each pair of tiles is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import as_struct, carried, materialize

#: Reference fingerprints. More discard more pairs, and cost one byte each.
PIVOTS = 16
#: Fingerprints of a group that are compared at once.
TILE = 4096
#: Shingles whose bits are summed at once.
_CHUNK = 1 << 14


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is set if more than half of the hashes of its
    word shingles have it. Words are lower-cased in A-Z and split at ASCII
    white space; a text with fewer words than a shingle is one shingle, one
    without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends, at = [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(line, 42)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(np.array(hashes[i : i + _CHUNK], ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    @F.arrow_udf("long")
    def of(content: pa.Array) -> pa.Array:
        values = [fingerprint(c.as_py() or b"", shingle) for c in content]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of


def _pivots() -> np.ndarray:
    return np.random.default_rng(64).integers(0, 2**64, PIVOTS, np.uint64)


def _matches(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``distance`` bits."""
    pivots = _pivots()
    table = lambda x: np.bitwise_count(x[:, None] ^ pivots).astype(np.int8)
    a, b = table(left), table(right)
    for i in range(0, len(left), 256):
        near = np.ones((len(a[i : i + 256]), len(b)), bool)
        for p in range(PIVOTS):
            near &= np.abs(a[i : i + 256, p, None] - b[None, :, p]) <= distance
        x, y = np.nonzero(near)
        x += i
        same = np.bitwise_count(left[x] ^ right[y]) <= distance
        yield x[same], y[same]


def _link_groups(distance: int):
    """Link fingerprints within each group of the sorted input. Only the link
    to the smallest match goes out for each; what others link is reached
    through it or through their own smallest match."""

    def links(group: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sides = [np.unique(np.array(v, np.int64)).view(np.uint64) for v in group.values()]
        left, right = sides[0], sides[-1]
        nodes = np.unique(np.concatenate(sides))
        root = np.arange(len(nodes))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for x, y in _matches(left, right, distance):
            for i, j in zip(np.searchsorted(nodes, left[x]).tolist(), np.searchsorted(nodes, right[y]).tolist()):
                i, j = find(i), find(j)
                if i != j:
                    root[max(i, j)] = min(i, j)
        top = np.array([find(i) for i in range(len(nodes))], np.int64)
        linked = np.flatnonzero(top != np.arange(len(nodes)))
        return nodes[linked].view(np.int64), nodes[top[linked]].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, {}
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def close() -> None:
            if sum(map(len, group.values())) > 1:
                found.append(links(group))

        for batch in batches:
            for part, bits, pair, side, value in zip(*(batch.column(k).to_pylist() for k in ("part", "bits", "pair", "side", "fingerprint"))):
                if (part, bits, pair) != key:
                    close()
                    key, group = (part, bits, pair), {}
                group.setdefault(side, []).append(value)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])
                found = []
        close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    return run


def fingerprint_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct values of the long column ``fingerprint``
    that connect all pairs differing in at most ``distance`` bits: each such
    pair is linked directly or through others that are within ``distance``
    of each other step by step."""
    parts = distance + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << b for p in pair for b in range(edges[p], edges[p + 1])) for pair in combinations(range(parts), 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("part", "bits")
    # Only groups with company are worth a task's time.
    keyed = fingerprints.select("fingerprint").distinct().select(keys, "fingerprint")
    groups = keyed.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    tiled = keyed.join(groups, ["part", "bits"]).select(
        "part", "bits", "fingerprint", own.alias("side"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other")
    )
    pair = F.struct(F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    tiled = tiled.select("part", "bits", F.xxhash64(pair).alias("pair"), "side", "fingerprint")
    tiled = tiled.repartition("part", "bits", "pair").sortWithinPartitions("part", "bits", "pair")
    return tiled.mapInArrow(_link_groups(distance), "a long, b long").distinct()


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` long, the 64 bits of :func:`fingerprint`, in place
    of any column of that name. A null text has fingerprint 0."""
    return docs.withColumn("fingerprint", _fingerprints(shingle)(F.col(text).cast("binary")))


def near_duplicates(rows: DataFrame, key: str = "doc_id", distance: int = 2) -> DataFrame:
    """Group rows whose ``fingerprint`` links at ``distance`` bits or fewer.

    Adds (in place of columns of these names)

    * ``component_id``: smallest ``key`` reachable over links, itself included;
    * ``kept`` boolean: true for one row of each group, one with that key.

    Fingerprint 0 (texts without words) is linked like any other. Repeated
    rows are each other's duplicates. Null keys come last when the smallest is
    taken, so only a group of them alone has a null ``component_id``.
    """
    source = rows
    rows = rows.select(as_struct(rows).alias("row"), F.monotonically_increasing_id().alias("place"))
    rows = materialize(rows, "fingerprints").withColumn("fingerprint", F.col("row.fingerprint"))
    name = F.col("row").getField(key)
    first = F.struct(name.isNull().alias("unnamed"), name.alias("name"), F.col("place").alias("place"))
    groups = rows.groupBy("fingerprint").agg(F.min(first).alias("first"))
    linked = connected_components(fingerprint_links(groups, distance)).withColumnRenamed("node", "fingerprint")
    groups = groups.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("first").alias("least"))
    groups = materialize(groups.join(least, "component").select("fingerprint", "least"), "fingerprint-groups")
    return rows.join(groups, "fingerprint").select(
        *carried(source, "component_id", "kept"), F.col("least.name").alias("component_id"), (F.col("least.place") == F.col("place")).alias("kept")
    )
