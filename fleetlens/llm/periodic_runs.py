"""Passages that repeat themselves: the same words over and over.

A run is a stretch of words that equals itself shifted by its period and that
no neighbouring word extends. Every run ends in a square, two equal halves
followed by different words. Suffixes that begin with the same ``d`` words lie
next to each other in the suffix array, in an interval of common prefix ``d``.
Two of them that are exactly ``d`` words apart and go on differently are such a
square. To find all, it is enough to look for the partners of the suffixes in
the smaller part of each interval, which the inverse suffix array does at once.
Squares are then rotated to the left as far as the words allow; those that meet
in one run become that run.

Many texts are sorted together. Their words count as different from those of
other texts, so nothing is found across texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands between words: the white space of ASCII.
SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Characters of texts that are sorted together. A longer text is sorted alone.
TOGETHER = 1 << 20
#: Suffixes whose partners are looked up at once.
LOOKUP = 1 << 20


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``symbols``, and for every k the groups of suffixes
    that share their first 2**k symbols, as a number for each suffix.

    Groups are split by the group of what follows, over twice the length each
    time; suffixes that stand alone are done. The last symbol must occur once
    only, as must one symbol in front of every border that no group may cross.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.ones(n + 1, bool)  # begins a group
    first[1:n] = symbols[order[1:]] != symbols[order[:-1]]
    group = np.empty(n, np.int32)
    group[order] = np.maximum.accumulate(np.where(first[:n], np.arange(n), 0))
    groups, at = [group], np.arange(n)
    while True:
        at = at[~(first[at] & first[at + 1])]
        if not len(at):
            return order, groups
        suffix = order[at]
        pair = group[suffix].astype(np.int64) << 32 | group[suffix + (1 << len(groups) - 1)]
        by = np.argsort(pair, kind="stable")
        suffix, pair = suffix[by], pair[by]
        order[at] = suffix
        first[at[1:]] |= pair[1:] != pair[:-1]
        group = group.copy()
        group[suffix] = np.maximum.accumulate(np.where(first[at], at, 0))
        groups.append(group)


def common_prefixes(order: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    """How many symbols neighbours in the suffix array share."""
    a, b = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(groups))):
        step = (groups[k][a] == groups[k][b]).astype(np.int64) << k
        a += step
        b += step
    return a - order[:-1]


def _parts(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours, the first suffix of the part above
    and the last one of the part below it. Together they are the interval in
    which suffixes share as much as at the border."""
    above, below, open_ = [0] * len(shared), [len(shared)] * len(shared), []
    for k, depth in enumerate(shared):
        while open_ and shared[open_[-1]] >= depth:
            below[open_.pop()] = k
        above[k] = open_[-1] + 1 if open_ else 0
        open_.append(k)
    return np.array(above, np.int64), np.array(below, np.int64)


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that different symbols follow:
    the one after the square is not the one after its first half."""
    order, groups = sort_suffixes(symbols)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    shared = common_prefixes(order, groups)
    del groups
    above, below = _parts(shared.tolist())
    border = np.flatnonzero(shared)
    depth, above, below = shared[border], above[border], below[border]
    upper = border - above + 1 <= below - border  # the part above is the smaller one
    begin, size = np.where(upper, above, border + 1), np.minimum(border - above + 1, below - border)
    low, high = np.where(upper, border + 1, above), np.where(upper, below, border)

    starts, halves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    until = np.cumsum(size)
    a = 0
    while a < len(border):
        b = max(a + 1, int(np.searchsorted(until, until[a] - size[a] + LOOKUP, "right")))
        node = np.repeat(np.arange(a, b), size[a:b])
        suffix = order[np.arange(len(node)) + (begin[a:b] - until[a:b] + size[a:b] + until[a] - size[a])[node - a]]
        for partner, start in ((suffix + depth[node], suffix), (suffix - depth[node], suffix - depth[node])):
            there = place[partner]
            found = (partner >= 0) & (there >= low[node]) & (there <= high[node])
            starts.append(start[found])
            halves.append(depth[node[found]])
        a = b
    return np.concatenate(starts), np.concatenate(halves)


def _rotate(symbols: np.ndarray, start: int, period: int) -> int:
    """Where the run begins that the square at ``start`` belongs to."""
    step = 16
    while start:
        a = max(0, start - step)
        differ = np.flatnonzero(symbols[a:start] != symbols[a + period : start + period])
        if len(differ):
            return a + int(differ[-1]) + 1
        start, step = a, 2 * step
    return 0


def find_runs(symbols: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``shortest`` symbols
    and two periods, in no order."""
    starts, halves = branching_squares(symbols)
    ends = starts + 2 * halves
    runs, last, begin = [], -1, 0
    by = np.lexsort((halves, ends))
    for start, end, period in zip(starts[by].tolist(), ends[by].tolist(), halves[by].tolist()):
        # Inside a run of the same end, this is a multiple of its period.
        if end != last or start < begin:
            last, begin = end, _rotate(symbols, start, period)
            if end - begin >= shortest:
                runs.append((begin, end - begin, period))
    return runs


def _runs_of_texts(texts: list[list[str]], shortest: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, sorted by start and period."""
    marked = [w for words in texts for w in (*words, "")]  # the empty word ends a text
    codes = pa.array(marked, pa.string()).dictionary_encode()
    sizes = [len(words) + 1 for words in texts]
    begins = np.cumsum([0, *sizes])
    symbols = codes.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)), sizes) * len(codes.dictionary)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(symbols, shortest):
        text = int(np.searchsorted(begins, start, "right")) - 1
        found[text].append((start - int(begins[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that repeat the first period of a run."""
    parts, at = [], 0
    for a, b in sorted((start + period, start + length) for start, length, period in runs):
        parts += words[at : max(a, at)]
        at = max(at, b)
    return " ".join(parts + words[at:])


def _together(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Slices of rows that are sorted together."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > TOGETHER:
            yield first, i
            first, total = i, 0
        total += size
    if sizes:
        yield first, len(sizes)


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = 12) -> DataFrame:
    """Find the runs of words in each whole text and keep one period of each.

    Words are what ASCII white space separates. Returns the columns of
    ``docs`` (but those that have the name of a new one) and

    * ``runs`` array<struct<start, length, period>>: all runs of at least
      ``shortest`` words and two periods, by start and then period. ``start``
      counts words from 0; the period is the smallest one;
    * ``collapsed`` string: the words that no run repeats, joined by a space. A
      word goes if it lies in a run behind that run's first period.

    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows
    are treated alike, and an empty table gives an empty result.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
        for a, b in _together(sizes):
            words = [[w for w in SPACE.split(t or "") if w] for t in texts[a:b].to_pylist()]
            for own, found in zip(words, _runs_of_texts(words, shortest)):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                collapsed.append(_collapse(own, found))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.string())], names=["runs", "collapsed"])

    # Both results come from one call; Spark would repeat a deterministic one.
    found = docs.withColumn("_found", find.asNondeterministic()(F.col(text).cast("string")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"runs", "collapsed"}]
    return found.select(*kept, F.col("_found.runs").alias("runs"), F.col("_found.collapsed").alias("collapsed"))
