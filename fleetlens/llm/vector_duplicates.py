"""Near-duplicate vectors by sorted projection passes.

Each pass draws random hyperplanes, writes down on which side of each a vector
lies, and sorts all vectors by that string of bits. Similar vectors agree in
many leading bits and come to lie close to each other, so each is compared with
its ``WINDOW`` neighbours only. Pairs that pass the exact check are united over
all passes. The first passes are as many as a pair right at the limit needs to
be found with the wanted probability if vectors spread evenly; closer pairs are
found sooner.

Where vectors lie dense, more than a window of them share the leading bits, and
pairs need more passes. So a sample of the vectors is compared with all others,
and passes are added until the wanted share of the sample's links is found.

The windows need not hold all links of a large group. Once the groups are
known, links are counted exactly: members within half the allowed angle of one
member are all linked to each other, and only the others are compared with
their group, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import as_struct, carried, materialize
from fleetlens.llm.vectors import is_finite, matrix

WINDOW = 256
#: Vectors of a group that are compared at once when links are counted.
BLOCK = 4096
BITS = 63
#: Vectors that are compared with all others, about.
SAMPLE = 4096


def passes_needed(vectors: int, cosine: float, recall: float) -> int:
    """Passes after which a pair at ``cosine`` has met with this probability,
    among evenly spread vectors.

    A pair meets if it agrees in so many bits that fewer than half a window of
    vectors share them."""
    bits = max(1.0, math.log2(max(2.0, 2 * vectors / WINDOW)))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return max(2, math.ceil(math.log(1 - recall) / math.log1p(-agree)))


def _keys(first: int, until: int, seed: int):
    """One sort key for each pass: the sides of ``BITS`` hyperplanes."""
    passes = until - first

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), passes), np.int64)
        sizes = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            data = matrix(vectors.take(pa.array(rows)))
            for p in range(passes):
                planes = np.random.default_rng((seed, first + p, int(size))).standard_normal((int(size), BITS))
                out[rows, p] = (data @ planes > 0) @ (1 << np.arange(BITS)[::-1])
        return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, passes), pa.int32()), pa.array(out.ravel()))

    return keys


def _unit(data: np.ndarray) -> np.ndarray:
    data = data / np.abs(data).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return data / np.sqrt((data**2).sum(axis=1, keepdims=True))


def _compare_neighbours(cosine: float):
    """Link each vector of the sorted input to the smallest one it is united
    with among its neighbours."""

    def links(ids: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in range(0, len(ids), WINDOW):
            near = data[i : i + WINDOW] @ data[i : i + 2 * WINDOW].T >= cosine
            a, b = np.nonzero(near)
            ahead = (b > a) & (b <= a + WINDOW)
            for x, y in zip((a[ahead] + i).tolist(), (b[ahead] + i).tolist()):
                x, y = find(x), find(y)
                if x != y:
                    root[max(x, y)] = min(x, y)
        top = np.array([find(i) for i in range(len(ids))], np.int64)
        other = np.flatnonzero(top != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[top[other]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, data = None, np.zeros(0, np.int64), None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in ("length", "pass")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                more, key = _unit(matrix(batch.column("vector").slice(a, b - a))), tuple(keys[a])
                new = batch.column("vector_id").to_numpy()[a:b]
                if key == group:  # go on with the last window of the batch before
                    new, more = np.concatenate([ids[-WINDOW:], new]), np.concatenate([data[-WINDOW:], more])
                group, ids, data = key, new, more
                yield links(ids, data)

    return run


def _compare_sample(sample: pa.Table, cosine: float):
    """Link the vectors of the sample to others. Of each batch the least
    similar one that is linked will do, as it is the hardest to find."""
    lengths = sample.column("length").to_numpy()
    parts = {int(n): sample.filter(pa.array(lengths == n)) for n in np.unique(lengths)}
    chosen = {n: (t.column("vector_id").to_numpy(), _unit(matrix(t.column("vector")))) for n, t in parts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = (batch.column(k).to_numpy() for k in ("vector_id", "length"))
            for n in chosen.keys() & set(lengths.tolist()):
                rows = np.flatnonzero(lengths == n)
                cosines = chosen[n][1] @ _unit(matrix(batch.column("vector").take(pa.array(rows)))).T
                # Pairs at the very limit may round to either side of it.
                cosines[(cosines < cosine + 1e-9) | (chosen[n][0][:, None] == ids[rows])] = np.inf
                least = cosines.argmin(axis=1)
                linked = np.isfinite(cosines[np.arange(len(least)), least])
                yield pa.RecordBatch.from_arrays([pa.array(chosen[n][0][linked]), pa.array(ids[rows[least[linked]]])], names=["a", "b"])

    return run


def _groups(vectors: DataFrame, cosine: float, recall: float, seed: int) -> DataFrame:
    """Node and component of all vectors that are linked to another one."""
    count = vectors.count()
    sample = vectors.where(F.pmod(F.xxhash64("vector_id"), F.lit(max(count, 1))) < SAMPLE).select("vector_id", "length", "vector").toArrow()
    known = materialize(vectors.select("vector_id", "length", "vector").mapInArrow(_compare_sample(sample, cosine), "a long, b long"), "sample-links")
    wanted = recall * known.count()

    order = ["length", "pass", "key", "vector_id"]
    first, until, links = 0, passes_needed(count, cosine, recall), None
    while True:
        keyed = vectors.select("vector_id", "length", "vector", F.posexplode(_keys(first, until, seed)("vector")).alias("pass", "key"))
        keyed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("length", "pass", "vector_id", "vector")
        new = keyed.mapInArrow(_compare_neighbours(cosine), "a long, b long")
        # Components so far are links as good as those they were made from.
        groups = connected_components(new if links is None else new.unionByName(links))
        a, b = (groups.select(F.col("node").alias(k), F.col("component").alias(f"of_{k}")) for k in "ab")
        if known.join(a, "a").join(b, "b").where("of_a = of_b").count() >= wanted:
            return groups
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        first, until = until, 2 * until


def _count_links(cosine: float):
    """Links between far members (left) and all members (right) of a group."""

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"vector_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        ids = [t.column("vector_id").to_numpy() for t in (left, right)]
        copies = [t.column("copies").to_numpy() for t in (left, right)]
        linked = _unit(matrix(left.column("vector"))) @ _unit(matrix(right.column("vector"))).T >= cosine
        linked &= ids[0][:, None] != ids[1]
        near = right.column("near").to_numpy(zero_copy_only=False).astype(bool)
        links = [linked @ copies[1], (copies[0] @ linked)[near]]
        return pa.table({"vector_id": np.concatenate([ids[0], ids[1][near]]), "links": np.concatenate(links)})

    return count


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.98, seed: int = 0) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``cosine``.

    Returns one row per input row with its columns (but those that have the
    name of a new one) and

    * ``n_links`` long: other rows linked directly;
    * ``component_id``: smallest ``key`` reachable over links, itself included;
    * ``kept`` boolean: whether ``key`` is the component's.

    Cosines are taken in double precision, and no pair below the limit is
    linked. Equal vectors are merged before the search and count as links of
    each other. Vectors that are null, zero or empty or hold null or non-finite
    components link with nothing, nor do vectors of different lengths.
    """
    value = F.col("row").getField(vector)
    rows = table.select(as_struct(table).alias("row"))
    usable = is_finite(value) & F.exists(value, lambda x: x != 0)
    rows = rows.withColumns({"hash_a": F.when(usable, F.xxhash64(value)), "hash_b": F.when(usable, F.xxhash64(F.lit(1), value))})
    name = F.col("row").getField(key)
    vectors = rows.where("hash_a is not null").groupBy("hash_a", "hash_b").agg(F.count("*").alias("copies"), F.min(name).alias("least"), F.min(value).alias("vector"))
    vectors = materialize(vectors.withColumns({"vector_id": F.monotonically_increasing_id(), "length": F.size("vector")}), "vectors")

    groups = _groups(vectors, cosine, recall, seed).select(F.col("node").alias("vector_id"), "component")
    members = vectors.join(groups, "vector_id")
    centre = members.where("vector_id = component").select("component", F.col("vector").alias("centre"))
    half = math.cos(math.acos(cosine) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_near(a: pa.Array, b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        return pa.array([bool((_unit(np.array([x.values.to_numpy()], float)) * _unit(np.array([y.values.to_numpy()], float))).sum() >= half) for x, y in zip(a, b)])

    members = members.join(centre, "component").withColumn("near", is_near("vector", "centre")).drop("centre")
    members = materialize(members, "members")
    sizes = members.groupBy("component").agg(
        F.sum(F.when(F.col("near"), F.col("copies")).otherwise(0)).alias("near_rows"), F.count("*").alias("n"), F.count_if(~F.col("near")).alias("n_far"), F.min("least").alias("component_id")
    )
    parts = {"slices": F.ceil(F.col("n") / BLOCK), "blocks": F.ceil(F.col("n_far") / BLOCK)}
    mixed = members.join(sizes.where("n_far > 0").withColumns(parts).select("component", *parts), "component")

    def dealt(side: DataFrame, own: str, parts: str, other: str, others: str):
        part = F.pmod(F.xxhash64("vector_id"), F.col(parts))
        side = side.withColumns({own: part, other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))})
        columns = ["component", "block", "slice", "vector_id", "vector", "copies", "near"]
        return side.select(*columns).toDF(*columns).groupBy("component", "block", "slice")

    far = dealt(mixed.where("not near"), "block", "blocks", "slice", "slices")
    counted = far.cogroup(dealt(mixed, "slice", "slices", "block", "blocks")).applyInArrow(_count_links(cosine), "vector_id long, links long")
    counted = counted.groupBy("vector_id").agg(F.sum("links").alias("links"))

    inside = F.when(F.col("near"), F.col("near_rows")).otherwise(F.col("copies")) - 1
    found = members.join(sizes, "component").join(counted, "vector_id", "left").select("vector_id", (inside + F.coalesce("links", F.lit(0))).alias("links"), "component_id")
    found = vectors.join(found, "vector_id", "left").select(
        "hash_a", "hash_b", F.coalesce("links", F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id")
    )
    found = materialize(found, "vector-groups")
    component = F.coalesce("component_id", name)
    return rows.join(found, ["hash_a", "hash_b"], "left").select(
        *carried(table, "n_links", "component_id", "kept"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (name == component).alias("kept")
    )
