"""Removal of long passages that occur more than once in a corpus.

A byte goes when some string of ``length`` bytes that covers it also starts
elsewhere in the corpus, in the same text or in another one.

One suffix array over a corpus does not fit anywhere, so the windows of
``length`` bytes are dealt out first, such that equal windows always meet:

1. Each window belongs to its anchor, the piece of ``ANCHOR`` bytes in it
   with the lowest hash. Neighbouring windows mostly share their anchor and
   form a *run*, one small row. Equal windows have equal anchors.
2. Anchors that occur once are dropped: their windows cannot repeat. This
   leaves the runs near real repeats.
3. A run whose whole text occurs twice repeats as a whole. The different runs
   of one anchor go to one task, where a suffix array puts equal windows next
   to each other. The anchor itself is one symbol there, as it is the same in
   all of them. An anchor with more than ``max_group`` different runs (a
   passage copied into a large part of the corpus, its surroundings always
   different) has its windows counted one by one in Spark instead, so no
   group has to fit into one task.
4. The repeated windows of each text are merged and cut out.

Instead of bytes, the symbols can be 32-bit numbers, such as codes of words.

Texts are told apart by a 128-bit hash of their content, so null or repeated
document ids do no harm.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from fleetlens.llm.storage import as_struct, carried, discard, materialize
from fleetlens.llm.suffix_array import suffix_array

#: Bytes of an anchor per 8 bytes of window. Longer anchors make more runs
#: to count, shorter ones leave more text to sort.
ANCHOR_EIGHTHS = 5
#: Text hashed at once, in bytes.
SLICE = 1 << 18
#: Symbols sorted at once, where groups are smaller than that.
BATCH = 1 << 15

#: A word, with the marks inside it.
WORD = re.compile(r"\w+(?:[^\w\s]+\w+)*")
PIECE = re.compile(r"\S+")
#: Bytes that stand for a word where words are compared.
WORD_BYTES = 4

_LOW = np.uint64(0xFFFFFFFF)


class _Hasher:
    """Polynomial hashes modulo 2**64 of any substring of a slice."""

    def __init__(self, seed: int, size: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 2**64, 256, np.uint64)
        base = int(rng.integers(2**62, 2**63)) * 8 + 5  # odd, of the longest period
        self.powers = self._powers(base % 2**64, size)
        self.inverse = self._powers(pow(base, -1, 2**64), size)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        p = np.full(size, base, np.uint64)
        p[0] = 1
        return np.multiply.accumulate(p)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        if data.dtype == np.uint8:
            values = self.values[data]
        else:  # too many symbols for a table
            values = (data + self.values[0]) * (self.values[1] | np.uint64(1))
            values ^= values >> np.uint64(31)
        np.cumsum(values * self.powers[: len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``, mixed so that all bits count."""
        h = (sums[end] - sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xC4CEB9FE1A85EC53)
        h ^= h >> np.uint64(29)
        return h


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima within blocks."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


class _RunFinder:
    """Splits the windows of texts into runs that share an anchor."""

    def __init__(self, length: int, anchor: int):
        self.length, self.anchor = length, anchor
        self.first, self.second = (_Hasher(s, SLICE + 2 * length) for s in (11, 12))

    def slices(self, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(first row, last row + 1, from, to): neighbouring short texts
        together, long ones in overlapping parts."""
        i, n = 0, len(offsets) - 1
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1)
            a, b = int(offsets[i]), int(offsets[j])
            while b - a > SLICE + self.length:
                yield i, j, a, a + SLICE + self.length - 1
                a += SLICE
            yield i, j, a, b
            i = j

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(row, position in the text, windows, bytes before the anchor,
        hash of the anchor, hash of the run's text)"""
        width = self.length - self.anchor + 1
        for i, j, a, b in self.slices(offsets):
            if b - a < self.length:
                continue
            part = data[a:b]
            ends = np.minimum(offsets[i + 1 : j + 1], b) - a
            starts = np.maximum(offsets[i:j], a) - a
            sums = self.first.sums(part)
            at = np.arange(len(part) - self.anchor + 1)
            hashes = self.first.of(sums, at, at + self.anchor)
            lowest = (_sliding_min((hashes & ~_LOW) | at.astype(np.uint64), width) & _LOW).astype(np.int64)
            cuts = np.concatenate([np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, starts, np.maximum(ends - self.length + 1, 0)])
            cuts = np.unique(cuts[cuts < len(lowest)])
            until = np.append(cuts[1:], len(lowest))
            row = np.searchsorted(ends, cuts, "right")
            inside = cuts <= ends[row] - self.length
            cuts, until, row = cuts[inside], until[inside], row[inside]
            whole = self.second.of(self.second.sums(part), cuts, until - 1 + self.length)
            yield row + i, cuts + a - offsets[row + i], until - cuts, lowest[cuts] - cuts, hashes[lowest[cuts]], whole


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where each row begins."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _symbols(data: bytes | np.ndarray, unit: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8 if unit == 1 else "<u4")


def _find_runs(length: int, anchor: int, unit: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _RunFinder(length, anchor)
        for batch in batches:
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            data, offsets = _bytes_of(batch.column(2))
            data = data[offsets[0] : offsets[-1]]
            for row, at, windows, lead, h, whole in finder.runs(_symbols(data, unit), (offsets - offsets[0]) // unit):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (keys[0][row], keys[1][row], at, windows.astype(np.int32), lead.astype(np.int32), h.view(np.int64), whole.view(np.int64))],
                    names=["text_a", "text_b", "at", "windows", "lead", "anchor", "whole"],
                )

    return find


RUNS = "text_a long, text_b long, at long, windows int, lead int, anchor long, whole long"
RANGES = "anchor long, whole long, first int, until int"


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted run, from rows with a text and its runs, whose
    places are in bytes."""
    for batch in batches:
        texts, lists = batch.column("content"), batch.column("runs")
        out: dict[str, list] = {k: [] for k in ("anchor", "whole", "lead", "windows", "large", "passage")}
        for text, runs in zip(texts, lists):
            view = memoryview(text.as_buffer())
            for r in runs.as_py():
                for k in ("anchor", "whole", "lead", "windows", "large"):
                    out[k].append(r[k])
                out["passage"].append(bytes(view[r["at"] : r["at"] + r["bytes"]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()))], names=list(out)
        )


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _sort_passages(length: int, anchor: int, unit: int):
    """Find repeated windows among the passages of each anchor. The input is
    sorted by anchor.

    Equal windows lie at the same distance from their anchor, and none begins
    after it. So only the places where windows begin need symbols of their own:
    what follows the last of them in a group is sorted eight bytes at a time."""
    span = length - anchor + 1  # symbols of a window, its anchor being one

    def repeated(group: list[tuple[int, int, int, int, bytes]]) -> Iterator[tuple[int, int, int, int]]:
        near: dict[int, int] = {}  # symbols between the last window to begin and the anchor
        for h, _, lead, windows, _ in group:
            near[h] = min(near.get(h, lead), lead - windows + 1)
        names = {h: np.array([-2 - i]) for i, h in enumerate(near)}
        end = np.array([-1])
        texts, symbols, begins, places = [], [], [], []
        size = 0
        for h, _, lead, windows, passage in group:
            text, first = _symbols(passage, unit), lead - near[h]
            rest = passage[first * unit : lead * unit] + passage[(lead + anchor) * unit :]
            rest = np.frombuffer(rest + bytes(-len(rest) % 8), ">i8")
            texts += text[:lead], names[h], text[lead + anchor :], end
            symbols += text[:first], names[h], rest, end
            begins.append(size)
            place = np.full(first + len(rest) + 2, -1)
            place[:windows] = np.arange(size, size + windows)
            places.append(place)
            size += len(text) - anchor + 2
        order = suffix_array(np.unique(np.concatenate(symbols, dtype=np.int64), return_inverse=True)[1].tolist())
        order = np.concatenate(places)[order]
        order = order[order >= 0]
        windows = np.lib.stride_tricks.sliding_window_view(np.concatenate(texts, dtype=np.int32 if unit == 1 else np.int64, casting="same_kind"), span)
        found = np.zeros(size, bool)
        for i in range(0, len(order) - 1, 4096):
            a, b = order[i : i + 4096], order[i + 1 : i + 4097]
            same = (windows[a[: len(b)]] == windows[b]).all(axis=1)
            found[a[: len(b)][same]] = True
            found[b[same]] = True
        for b, (h, whole, _, n, _) in zip(begins, group):
            for x, y in zip(*_ranges(found[b : b + n])):
                yield h, whole, int(x), int(y)

    def batch_of(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        kinds = (("anchor", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()), ("until", pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(kinds)], names=[k for k, _ in kinds])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[int, int, int, int, bytes]] = []
        symbols, last = 0, None
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in ("anchor", "whole", "lead", "windows", "passage"))):
                if row[0] != last and symbols >= BATCH:
                    yield batch_of(list(repeated(group)))
                    group, symbols = [], 0
                last = row[0]
                group.append(row)
                symbols += len(row[4]) // unit - anchor + 2
        if group:
            yield batch_of(list(repeated(group)))

    return sort


def _hash_windows(length: int, unit: int):
    """One row for each window of a passage, with a 128-bit hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [_Hasher(s, SLICE + 2 * length) for s in (13, 14)]
        for batch in batches:
            for h, whole, n, passage in zip(*(batch.column(k).to_pylist() for k in ("anchor", "whole", "windows", "passage"))):
                data, at = _symbols(passage, unit), np.arange(n)
                a, b = (x.of(x.sums(data), at, at + length).view(np.int64) for x in hashers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, h)), pa.array(np.full(n, whole)), pa.array(at.astype(np.int32)), pa.array(a), pa.array(b)],
                    names=["anchor", "whole", "first", "hash_a", "hash_b"],
                )

    return windows


def _merged(windows: Iterable[dict[str, int]], length: int) -> list[list[int]]:
    """The stretches that repeated windows cover, in order."""
    merged: list[list[int]] = []
    for first, end in sorted((w["first"], w["until"] - 1 + length) for w in windows):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    return merged


def _cut_out(length: int, whole_characters: bool):
    """Merge the repeated windows of each text and remove what they cover. A
    null text gives null."""

    @F.arrow_udf("kept binary, removed array<struct<start: bigint, end: bigint>>")
    def cut(content: pa.Array, found: pa.Array) -> pa.Array:
        kept, spans = [], []
        for text, windows in zip(content, found):
            if not text.is_valid:
                kept.append(None)
                spans.append(None)
                continue
            view, merged = memoryview(text.as_buffer()), _merged(windows.as_py() or (), length)
            edges = [0, *(x for m in merged for x in m), len(view)]
            parts = (view[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(b"".join(str(p, "utf-8", "ignore").encode() if whole_characters else p for p in parts))
            spans.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, kind)], names=["kept", "removed"])

    return cut


def _repeated_windows(texts: DataFrame, length: int, max_group: int = 4096, unit: int = 1) -> DataFrame:
    """Where windows of ``length`` symbols begin that occur more than once among
    ``texts`` (``text_a``, ``text_b``: a hash of the text; ``content`` binary).

    Returns ``text_a``, ``text_b`` and ``found``, an array of ranges from
    ``first`` to before ``until``, for the texts that have any."""
    anchor = max(1, length * ANCHOR_EIGHTHS // 8)
    long = texts.where(F.length("content") >= length * unit)
    runs = materialize(long.mapInArrow(_find_runs(length, anchor, unit), RUNS), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
    anchors = anchors.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("varied"))
    repeated = runs.join(anchors, "anchor").groupBy(*runs.columns, "varied").agg(F.count("*").alias("copies"))
    repeated = materialize(repeated, "repeated-runs")
    discard(runs)
    runs = repeated

    passages = runs.groupBy("anchor", "whole").agg(
        F.sum("copies").alias("copies"), F.first("varied").alias("varied"), F.min(F.struct("text_a", "text_b", "at", "windows", "lead")).alias("one")
    )
    passages = materialize(passages.select("anchor", "whole", "copies", "varied", "one.*"), "passages")
    whole = passages.where("copies > 1").select("anchor", "whole", F.lit(0).alias("first"), F.col("windows").alias("until"))
    large = passages.where("varied").groupBy("anchor").count().where(F.col("count") > max_group).select("anchor", F.lit(True).alias("large"))
    wanted = passages.where("varied").join(large, "anchor", "left").groupBy("text_a", "text_b").agg(
        F.collect_list(F.struct("anchor", "whole", (F.col("at") * unit).alias("at"), "lead", "windows", ((F.col("windows") + length - 1) * unit).alias("bytes"), F.coalesce("large", F.lit(False)).alias("large"))).alias("runs")
    )
    # Copies of a text give the same passages: one of them is enough.
    cut = (
        long.join(wanted, ["text_a", "text_b"])
        .select("content", "runs")
        .mapInArrow(_cut_runs, "anchor long, whole long, lead int, windows int, large boolean, passage binary")
        .dropDuplicates(["anchor", "whole"])
    )
    cut = materialize(cut, "passage-texts")
    small = cut.where("not large").drop("large").repartition("anchor").sortWithinPartitions("anchor")
    sorted_ = small.mapInArrow(_sort_passages(length, anchor, unit), RANGES)
    each = cut.where("large").mapInArrow(_hash_windows(length, unit), "anchor long, whole long, first int, hash_a long, hash_b long")
    same = each.groupBy("anchor", "hash_a", "hash_b").count().where("count > 1").drop("count")
    counted = each.join(same, ["anchor", "hash_a", "hash_b"]).select("anchor", "whole", "first", (F.col("first") + 1).alias("until"))

    found = whole.unionByName(sorted_).unionByName(counted)
    found = runs.join(found, ["anchor", "whole"]).groupBy("text_a", "text_b").agg(
        F.collect_set(F.struct((F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("until")).alias("until"))).alias("found")
    )
    found = materialize(found, "repeated-windows")
    for table in (runs, passages, cut):
        discard(table)
    return found


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400, max_group: int = 4096, whole_characters: bool = False) -> DataFrame:
    """Cut every repeated passage of at least ``length`` bytes out of ``text``.

    Returns one row per input row with its columns (but those that have the
    name of a new one) and

    * ``kept`` binary: the UTF-8 bytes that remain, with ``whole_characters``
      without the rest of a character that a cut went through;
    * ``removed`` array<struct<start, end>>: the maximal removed runs, as byte
      offsets in the original text, end exclusive.

    A null text counts as empty. Texts shorter than ``length`` stay whole, as
    do equal copies of them; of longer copies nothing is left, since each
    repeats in the other. An empty table gives an empty result.
    """
    rows = docs.select(as_struct(docs).alias("row"))
    content = F.coalesce(F.col("row").getField(text).cast("binary"), F.lit(b""))
    rows = rows.withColumns({"text_a": F.xxhash64(content), "text_b": F.xxhash64(F.lit(1), content)})
    found = _repeated_windows(rows.select("text_a", "text_b", content.alias("content")), length, max_group)
    # Only texts with something to remove go through Python.
    repeating = F.when(F.col("found").isNotNull(), content)
    rows = rows.join(found, ["text_a", "text_b"], "left").withColumn("cut", _cut_out(length, whole_characters)(repeating, "found"))
    kept, removed = F.coalesce("cut.kept", content), F.coalesce("cut.removed", F.array().cast("array<struct<start: bigint, end: bigint>>"))
    return rows.select(*carried(docs, "kept", "removed"), kept.alias("kept"), removed.alias("removed"))


class _Codes(dict):
    """Checksums of the words in pieces of text without spaces, made when first
    asked for; -1 for pieces of marks alone. A piece holds one word at most,
    and pieces are found much faster than words."""

    def __missing__(self, piece: str) -> int:
        word = piece if piece.isalnum() else (WORD.search(piece) or [""])[0]
        code = self[piece] = zlib.crc32(word.encode()) if word else -1
        return code


@F.arrow_udf(BinaryType())
def _word_codes(texts: pa.Array) -> pa.Array:
    """Each text as a string of checksums of its words, text by text: the words
    of a whole batch would take several times its size."""
    codes, out = _Codes(), []
    for value in texts:
        text = value.as_py() or ""
        pieces = text.split() if len(text) < SLICE else (m.group() for m in PIECE.finditer(text))
        found = np.fromiter(map(codes.__getitem__, pieces), np.int64)
        out.append(found[found >= 0].astype("<u4").tobytes())
        if len(codes) > SLICE:
            codes.clear()
    return pa.array(out, pa.binary())


def _cut_words(words: int):
    """Cut the passages that repeated windows of ``words`` cover out of texts."""

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, windows in zip(texts, found):
            text = value.as_py()
            if text is not None:
                places = np.fromiter((x for m in WORD.finditer(text) for x in m.span()), np.int64).reshape(-1, 2)
                parts, at = [], 0
                for first, end in _merged(windows.as_py(), words):
                    parts.append(text[at : places[first, 0]])
                    at = places[end - 1, 1]
                text = "".join(parts) + text[at:]
            out.append(text)
        return pa.array(out, pa.string())

    return cut


def _with_repeated_words(docs: DataFrame, text: str, words: int) -> DataFrame:
    """The columns of ``docs`` as ``row``, and as ``found`` the ranges of words
    at which repeated passages begin, null without any.

    Only codes of the words go through the search. They are tied to their text
    by its hash, so texts are neither stored nor moved along with them."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key = {"text_a": F.xxhash64(content), "text_b": F.xxhash64(F.lit(1), content)}
    codes = materialize(docs.select(*(c.alias(k) for k, c in key.items()), _word_codes(content).alias("content")), "word-codes")
    found = _repeated_windows(codes, words, unit=WORD_BYTES)
    discard(codes)
    return docs.select(as_struct(docs).alias("row"), *(c.alias(k) for k, c in key.items())).join(found, ["text_a", "text_b"], "left").select("row", "found")


def repeated_word_passages(docs: DataFrame, text: str = "text", words: int = 51) -> DataFrame:
    """Put ``n_repeated_passages`` long in the place of ``text``: how many passages of at least so many ``words`` each text shares with
    another place in the corpus, however short the words are.

    Overlapping passages count as one. Passages are equal if their words are;
    spaces and marks between words do not count. Null and empty texts have none,
    and an empty table gives an empty result.
    """
    rows = _with_repeated_words(docs, text, words)
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))
    longer = lambda s, w: F.struct((s["n"] + (w["first"] > s["end"]).cast("long")).alias("n"), F.greatest(s["end"], w["until"] - 1 + words).alias("end"))
    count = F.coalesce(F.aggregate(F.array_sort("found"), begin, longer, lambda s: s["n"]), F.lit(0).cast("long"))
    rest = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("n_repeated_passages", text.lower())]
    return rows.select(*rest, count.alias("n_repeated_passages"))


def remove_repeated_words(docs: DataFrame, text: str = "text", words: int = 51) -> DataFrame:
    """Cut every passage of at least so many ``words`` that occurs more than
    once in the corpus out of ``text``, however short the words are.

    Passages are equal if their words are; spaces and marks between words do
    not count. Returns the columns of ``docs``; null texts stay null."""
    rows = _with_repeated_words(docs, text, words)
    repeating, content = F.col("found").isNotNull(), F.col("row").getField(text)
    cut = F.when(repeating, _cut_words(words)(F.when(repeating, content), "found")).otherwise(content)
    return rows.select(*((cut if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))
