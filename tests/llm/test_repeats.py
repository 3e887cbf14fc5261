"""Repeated passages against a brute-force search, and the suffix array."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from fleetlens.llm import repeats
from fleetlens.llm.suffix_array import suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def brute(texts: list[str | None], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans, i = [], 0
        while i < len(d):
            j = i
            while j < len(d) and gone[j] == gone[i]:
                j += 1
            if gone[i]:
                spans.append((i, j))
            i = j
        out.append((bytes(b for b, g in zip(d, gone) if not g), spans))
    return out


def corpus(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (8, 12, 15, 40)]
    texts: list[str | None] = [None, "", "ab", "=" * 300, "xyz" * 90, "=" * 90, shared[3], shared[3]]
    for _ in range(40):
        texts.append(" ".join(rng.choice([prose(rng.randint(1, 12)), rng.choice(shared), rng.choice(shared)[5:60]]) for _ in range(rng.randint(1, 6))))
    near = prose(60).split(" ")
    for _ in range(12):
        copy = list(near)
        copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("seed", "length", "max_group"), [(1, 40, 4096), (2, 40, 3), (3, 24, 4096)])
def test_same_as_brute_force(spark, documents, monkeypatch, seed, length, max_group):
    monkeypatch.setattr(repeats, "SLICE", 1 << 10)
    texts = corpus(seed)
    rows = repeats.remove_repeats(documents(texts), length=length, max_group=max_group).collect()
    got = {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in rows}
    assert got == dict(enumerate(brute(texts, length)))


def test_odd_rows(spark, documents):
    odd = documents(["a" * 500, None, "short"]).selectExpr("cast(null as long) doc_id", "text", "'x' as kept", "1 as anchor", "2 as `row`")
    rows = sorted((r.anchor, bytes(r.kept), len(r.removed)) for r in repeats.remove_repeats(odd).collect())
    assert rows == [(1, b"", 0), (1, b"", 1), (1, b"short", 0)]
    assert repeats.remove_repeats(documents([])).collect() == []


def test_cuts_through_characters(spark, documents):
    # The two letters before the passage differ in their first byte only.
    passage = "".join(map(chr, range(48, 98)))
    docs = documents([f"xé{passage}", f"yĩ{passage}", "whole é"])
    kept = lambda **how: sorted(bytes(r.kept) for r in repeats.remove_repeats(docs, length=40, **how).collect())
    assert kept() == ["whole é".encode(), b"x\xc3", b"y\xc4"]
    assert kept(whole_characters=True) == ["whole é".encode(), b"x", b"y"]


def test_passages_of_short_words(spark, documents):
    rng = random.Random(5)
    some = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 5))) for _ in range(n))
    long, short = some(51), some(50)
    assert len(long) < 400
    own = [some(40) for _ in range(8)]
    texts = [f"{own[0]} é {long}. {own[1]}", f"{own[2]} {long}, {own[3]}", f"{own[4]} {short} {own[5]}", f"{own[6]} {short} {own[7]}", None, ""]
    rows = corpus_pipeline.cut_repeated_passages(spark, documents(texts), "").orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{own[0]} é . {own[1]}", f"{own[2]} , {own[3]}", *texts[2:]]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


@pytest.mark.parametrize("unit", [1, 4])
def test_sorts_little_more_than_the_places_of_windows(monkeypatch, unit):
    """Both passages have ten windows, of which the last four are equal."""
    sizes, sort = [], repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda s: sizes.append(len(s)) or sort(s))
    rng = np.random.default_rng(1)
    same = rng.integers(97, 123, 403).astype("<u4" if unit == 4 else np.uint8)
    passages = [np.concatenate([np.full(6, c, same.dtype), same]).tobytes() for c in (65, 66)]
    kinds = {"anchor": pa.int64(), "whole": pa.int64(), "lead": pa.int32(), "windows": pa.int32(), "passage": pa.binary()}
    rows = zip((7, 1, 80, 10, passages[0]), (7, 2, 80, 10, passages[1]))
    batch = pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, kinds.values())], names=list(kinds))
    found = [r for b in repeats._sort_passages(400, 250, unit)(iter([batch])) for r in b.to_pylist()]
    assert [(r["whole"], r["first"], r["until"]) for r in found] == [(1, 6, 10), (2, 6, 10)]
    assert sum(sizes) < 2 * (10 + 150 * unit // 8 + 4)


def test_codes_are_those_of_words():
    texts = ["a.b,c -- 'x_' d\x1ce f\u2003g\x85h \u200bq... (e\u0301\u00e9)t -", "", None, "--", "\u00a0a", "don't stop. stop"]
    words = [repeats.WORD.findall(t or "") for t in texts]
    assert repeats._word_codes.func(pa.array(texts)).to_pylist() == [np.array([zlib.crc32(w.encode()) for w in t], "<u4").tobytes() for t in words]
