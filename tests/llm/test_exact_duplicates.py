"""Exact duplicates and the filter that screens new digests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import exact_duplicates
from fleetlens.llm.fuse_filter import build_filter, may_contain


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 500, 20_000, 300_000])
def test_filter_knows_its_keys(n):
    keys = np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
    filter_ = build_filter(np.concatenate([keys, keys[:2]]))
    assert may_contain(filter_, keys).all()
    others = np.random.default_rng(n + 1).integers(0, 2**64, 50_000, np.uint64)
    assert may_contain(filter_, others).mean() < 0.01
    assert len(filter_) < 100 + 1.5 * max(n, 100)


TEXTS = ["a b", "a \n\t b", " a b", None, "", "   ", "\x0b", "c", "a b", "é" * 5000, "é" * 5000, "A b", "a b", "c", None, *(f"text {i % 90}" for i in range(200))]


@pytest.mark.parametrize("known", ["doc_id < 7", "doc_id % 3 = 0", "true", "false", "cast(null as boolean)"])
def test_groups_of_equal_texts(spark, documents, monkeypatch, known):
    monkeypatch.setattr(exact_duplicates, "BUCKET", 30)
    monkeypatch.setattr(exact_duplicates, "HOT", 60)
    rows = exact_duplicates.exact_duplicates(documents(TEXTS), F.expr(known)).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.text_digest)) for r in rows) == [
        (i, plain.index(t), plain.count(t), plain.index(t) == i, hashlib.sha256(t.encode()).digest()) for i, t in enumerate(plain)
    ]


def test_equal_digests_of_different_texts_stay_apart(spark, documents, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda content, bits: F.hex(F.substring(content, 1, 1).cast("binary")))
    rows = exact_duplicates.exact_duplicates(documents(["ab", "ac", "b", "b"]), F.expr("doc_id % 2 = 0")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [(0, 0, 1), (1, 1, 1), (2, 2, 2), (3, 2, 2)]


def test_odd_rows(spark, documents):
    same = documents(["x", "x"]).selectExpr("cast(null as long) doc_id", "text", "5 as kept", "6 as known", "7 as digest", "8 as place", "9 as `a.b`")
    rows = exact_duplicates.exact_duplicates(same.union(same), F.col("known") == 6).collect()
    assert [(r.keep_id, r.group_size, r.known, r.digest, r.place, r["a.b"]) for r in rows] == [(None, 4, 6, 7, 8, 9)] * 4
    assert sum(r.kept for r in rows) == 1
    assert exact_duplicates.exact_duplicates(documents([]), F.lit(True)).collect() == []
