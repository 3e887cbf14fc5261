"""Shards: every row once, equal sizes, the same mixture everywhere."""

from __future__ import annotations

from collections import Counter

from fleetlens.llm.sharding import mixed_shards, write_shards


def test_mixture(spark, documents):
    sources = ["hot"] * 400 + ["b"] * 200 + [None] * 100 + ["rare"] * 7
    docs = documents([f"t{i % 50}" for i in range(707)], sources).selectExpr("*", "1 as shard", "2 as stratum", "3 as rank", "4 as `of`")
    rows = mixed_shards(docs, 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(707))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s in range(10):
        mine = [r for r in rows if r.shard == s]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        mix = Counter(r.source for r in mine)
        assert abs(mix["hot"] - 40) <= 2 and abs(mix["b"] - 20) <= 2 and abs(mix[None] - 10) <= 2 and mix["rare"] <= 2
    again = {r.doc_id: (r.shard, r.slot) for r in mixed_shards(docs.repartition(7), 10).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}
    other = {r.doc_id: (r.shard, r.slot) for r in mixed_shards(docs, 10, seed=1).collect()}
    assert other != again


def test_repeated_rows_and_no_rows(spark, documents, scratch_dir):
    docs = documents(["same"] * 5).selectExpr("cast(null as long) doc_id", "text", "source")
    rows = mixed_shards(docs, 3)
    assert sorted(r.shard for r in rows.collect()) == [0, 0, 1, 1, 2]
    write_shards(rows, f"{scratch_dir}/out", rows_per_file=1)
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 5
    assert mixed_shards(documents([]), 3).collect() == []
