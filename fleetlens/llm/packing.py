"""Packing of documents into training sequences of fixed length.

Documents become token ids and an end mark; only those longer than a sequence
are cut. The pieces are dealt at random into groups of bounded size, and each
group is packed by best fit, longest first, and then by local search: the
emptiest sequence gives its pieces away, by moving one into a gap, or by
exchanging one or two of them for a shorter piece of a fuller sequence. Every
step makes a fuller sequence fuller, so the sum of squared fills grows until
sequences run empty and disappear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetlens.llm.storage import as_struct, carried, materialize

#: Pieces packed together. The last sequence of a group may stay half empty,
#: one in several thousand.
GROUP = 1 << 14
#: Bytes of words and their ids that a worker process remembers.
REMEMBERED = 1 << 25
#: Bytes of text encoded at once, but for a longer text.
PART = 1 << 23
#: Punctuation that mostly follows a word.
MARKS = ",.;:!?$%&*#|"
#: Letters that a mark can be parted from. Some others, like the dotted capital
#: i, become a letter and an accent, which belongs to the mark.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-Ωα-ωА-я"


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space.

    Such a tokenizer treats each word by itself, so a word is encoded once and
    then looked up. The tokenizer must also part letters from punctuation, so
    that a word with a mark behind it is put together from both. Ids are
    32-bit little-endian.

    Texts are split, and words looked up, by Arrow for many texts at once. What
    is remembered are two Arrow arrays as well, which take far less memory than
    a dictionary.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        ids = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in "Aa"]
        self.ignores_case = ids[0] == ids[1]
        self._forget()

    def _forget(self) -> None:
        self.parts, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_new(self, words: list[str]) -> list[bytes]:
        encode = self.tokenizer.encode
        found, plain = [b""] * len(words), []
        for k, w in enumerate(words):
            if w.isascii() or w.isalpha():
                plain.append(k)
            else:  # marks could join with what stands before
                found[k] = np.array(encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        for i in range(0, len(plain), 128):
            some = [words[k] for k in plain[i : i + 128]]
            tokens = encode(" ".join(some), add_special_tokens=False)
            ids = np.array(tokens.ids, "<u4").tobytes()
            at = np.array([a for a, _ in tokens.offsets], np.int64)
            starts = np.cumsum([0, *(len(w) + 1 for w in some)])
            cuts = (4 * np.searchsorted(at, starts)).tolist()
            for k, a, b in zip(plain[i : i + 128], cuts, cuts[1:]):
                found[k] = ids[a:b]
        return found

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """Ids of words or parts of words; new ones are encoded."""
        coded = parts.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.parts)
        new = coded.dictionary.filter(at.is_null())
        at = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        at[at < 0] = np.arange(len(new)) + len(self.parts)
        ids = pa.array(self._encode_new(new.to_pylist()), pa.binary())
        self.parts, self.ids = pa.concat_arrays([self.parts, new]), pa.concat_arrays([self.ids, ids])
        found = self.ids.take(pa.array(at)).take(coded.indices)
        if self.parts.nbytes + self.ids.nbytes > REMEMBERED:
            self._forget()
        return found

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Take words apart into a stem and the mark behind it, and join the
        ids of both."""
        marked = pc.match_substring_regex(words, f"[{LETTERS}][{MARKS}]$")
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words)
        marks = pc.if_else(marked, pc.utf8_slice_codeunits(words, -1), "")
        if self.ignores_case:
            stems = pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems)
        ids = self._look_up(pa.concat_arrays([stems, marks]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def encode(self, texts: list[str]) -> list[bytes]:
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = self._encode_words(coded.dictionary).take(coded.indices)
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int32)[words.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", length: int = 2048, end: int = 0) -> DataFrame:
    """Token ids of each whole text and the id ``end``, in pieces of at most
    ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read; the tokenizer must drop white space and treat words one by one.
    Returns the columns of ``docs`` without ``text`` for each piece, and
    ``piece`` int (from 0), ``start`` long (tokens before it), ``length`` long
    and ``tokens`` binary (32-bit little-endian ids). A null or empty text is
    the end mark alone.
    """
    new = {"piece": "integer", "start": "long", "length": "long", "tokens": "binary"}
    rest = [c for c in docs.columns if c.lower() not in {text.lower(), *new}]
    mark = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            size = pc.binary_length(batch.column(len(rest))).fill_null(0).to_numpy(zero_copy_only=False)
            begins = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // PART, prepend=-1)).tolist()
            for i, j in zip(begins, [*begins[1:], len(batch)]):
                some = batch.slice(i, j - i)
                ids = [t + mark for t in encoder.encode([t or "" for t in some.column(len(rest)).to_pylist()])]
                cuts = [(row, a) for row, t in enumerate(ids) for a in range(0, len(t), 4 * length)]
                row = pa.array([r for r, _ in cuts], pa.int64())
                start = np.array([a // 4 for _, a in cuts], np.int64)
                tokens = [ids[r][a : a + 4 * length] for r, a in cuts]
                made = [pa.array((start // length).astype(np.int32)), pa.array(start), pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays([*(some.column(k).take(row) for k in range(len(rest))), *made], names=[*rest, *new])
        pa.default_memory_pool().release_unused()  # other work of this executor needs it

    schema = T.StructType([docs.schema[c] for c in rest])
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return docs.select(*(F.col(f"`{c}`") for c in rest), F.col(text).cast("string")).mapInArrow(encode, schema)


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``sizes`` (each from 1 to ``capacity``)."""
    bins: list[list[int]] = []
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0  # bit g is set if a bin has a gap of g
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = open_gaps >> sizes[i]
        if fitting:
            gap = sizes[i] + (fitting & -fitting).bit_length() - 1
            b = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            b, gap = len(bins), capacity
            bins.append([])
        bins[b].append(i)
        gap -= sizes[i]
        if gap:
            gaps[gap].append(b)
            open_gaps |= 1 << gap
    return _empty_bins(bins, sizes, capacity)


def _empty_bins(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Local search over the bins that are not full."""
    least = max(-(-sum(sizes) // capacity), sum(2 * s > capacity for s in sizes))
    full = [b for b in bins if sum(sizes[i] for i in b) == capacity]
    bins = [b for b in bins if sum(sizes[i] for i in b) < capacity]
    item = np.array([i for b in bins for i in b], np.int64)
    size = np.array(sizes, np.int64)[item]
    home = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    fill = np.bincount(home, size, len(bins)).astype(np.int64)
    left, stuck = len(bins), np.zeros(len(bins), bool)

    while left + len(full) > least:
        candidates = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(candidates):
            break
        giver = candidates[np.argmin(fill[candidates])]
        own = np.flatnonzero(home == giver)
        other = (fill >= fill[giver]) & (fill < capacity)
        other[giver] = False
        step = _best_step(own, other, size, home, fill, capacity)
        if step is None:
            stuck[giver] = True
            continue
        given, taken, taker = step
        gain = size[given].sum() - (size[taken].sum() if len(taken) else 0)
        home[given], home[taken] = taker, giver
        fill[taker] += gain
        fill[giver] -= gain
        left -= fill[giver] == 0
        stuck[:] = False
    return full + [item[home == b].tolist() for b in np.flatnonzero(fill > 0)]


def _best_step(own: np.ndarray, other: np.ndarray, size: np.ndarray, home: np.ndarray, fill: np.ndarray, capacity: int):
    """(pieces given, pieces taken, taking bin) that moves most tokens."""
    takers = np.flatnonzero(other)
    if not len(takers):
        return None
    gap = capacity - fill
    for i in own[np.argsort(-size[own], kind="stable")]:
        roomy = takers[gap[takers] >= size[i]]
        if len(roomy):
            return np.array([i]), np.array([], np.int64), roomy[np.argmin(gap[roomy])]
    theirs = np.flatnonzero(other[home])
    room = gap[home[theirs]]
    one = {int(size[i]): i for i in own}  # equal sizes do the same, but may go in pairs
    two = {int(2 * s): tuple(np.flatnonzero((home == home[i]) & (size == s))[:2]) for s, i in one.items()}
    two = {s: given for s, given in two.items() if len(given) == 2}
    two |= {a + b: (one[a], one[b]) for a, b in combinations(one, 2)}
    best, found = 0, None
    for total, given in (two | {s: (i,) for s, i in one.items()}).items():
        gain = total - size[theirs]
        gain[gain > room] = 0
        k = int(np.argmax(gain))
        if gain[k] > best:
            best, found = int(gain[k]), (np.array(given), theirs[k : k + 1], home[theirs[k]])
    return found


def packed_sequences(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece a place in a sequence of at most ``length`` tokens.

    ``pieces`` has a column ``length`` from 1 to ``length``. Returns its
    columns (but those that have the name of a new one) and ``sequence_id``
    long and ``offset`` long, where it begins there; the pieces of a sequence
    follow each other without a gap. Repeated rows are pieces of their own.
    """
    rows = materialize(pieces.select(as_struct(pieces).alias("row"), F.monotonically_increasing_id().alias("place")), "pieces")
    groups = -(-rows.count() // GROUP) or 1
    kind = rows.schema["row"].dataType
    schema = T.StructType([T.StructField("row", kind), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        size = table.column("row").combine_chunks().field("length").to_pylist()
        sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for b, members in enumerate(pack(size, length)):
            at = 0
            for i in members:
                sequence[i], offset[i] = b, at
                at += size[i]
        sequence += table.column("group")[0].as_py() << 32
        return pa.table({"row": table.column("row"), "sequence_id": sequence, "offset": offset})

    rows = rows.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
    return rows.groupBy("group").applyInArrow(place, schema).select(*carried(pieces, "sequence_id", "offset"), "sequence_id", "offset")
