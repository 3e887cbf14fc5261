"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import periodic_runs


def brute(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """All maximal stretches for each period, the smallest period of each."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(shortest, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1) if j == i else j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(2, 12))
def test_runs_of_symbols(symbols, shortest):
    got = periodic_runs.find_runs(np.array([*symbols, 9]), shortest)
    assert sorted(got, key=lambda r: (r[0], r[2])) == brute(symbols, shortest)


def test_runs_of_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TOGETHER", 400)
    monkeypatch.setattr(periodic_runs, "LOOKUP", 50)
    rng = random.Random(1)
    texts: list[str | None] = [None, "", " \n\t ", "a " * 40, "a\x0bb\x0c" * 9, "a b a b " * 6, "x " * 11, "x " * 12]
    for _ in range(60):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words = [rng.choice("abcdefg") for _ in range(rng.randint(0, 30))] + part * rng.randint(1, 6) + [rng.choice("abc") for _ in range(rng.randint(0, 20))]
        texts.append(" ".join(words))
    texts += texts[-3:]
    rows = periodic_runs.collapse_runs(documents(texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute(words, 12)
        assert [tuple(r) for r in row.runs] == runs
        assert (row.text, row.collapsed) == (text, collapsed(words, runs))
    assert [len(rows[i].runs) for i in (3, 6, 7)] == [1, 0, 1]


def test_odd_columns(spark, documents):
    odd = documents(["a b " * 8, None]).selectExpr("cast(null as long) doc_id", "text", "1 as runs", "2 as collapsed", "3 as `a.b`")
    rows = sorted((r.collapsed, len(r.runs), r["a.b"]) for r in periodic_runs.collapse_runs(odd).collect())
    assert rows == [("", 0, 3), ("a b", 1, 3)]
    assert periodic_runs.collapse_runs(documents([])).collect() == []


def test_long_texts_take_linear_time():
    begin = time.monotonic()
    same = np.append(np.zeros(300_000, np.int64), 1)
    assert periodic_runs.find_runs(same, 12) == [(0, 300_000, 1)]
    halves = np.append(np.tile(np.arange(100_000), 3), -1)
    assert periodic_runs.find_runs(halves, 12) == [(0, 300_000, 100_000)]
    assert time.monotonic() - begin < 60
