"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in both a template and a stretch of text are anchors.
The longest increasing run of them, in the order of both sides, is kept, and
the gaps between anchors are aligned the same way, down to gaps without anchors
of their own, where only words next to an anchor match. The share of the
template's words that match is its coverage; changed, added and missing words
lower it but do not hide a notice. Only the words that name the licence and its
version must be there in a row, since similar licences differ in nothing else.

Only stretches that hold enough of a template's words, in whatever order, are
aligned with it. Their words are counted in a window that slides over the text,
so a notice is found whatever else the text holds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.license_texts import NOTICES, TEXTS, WORDINGS

WORD = re.compile(r"\w+")
#: Words of a template that name its licence.
NAMING = re.compile(r"\[(.*?)\]", re.S)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs that rises on both sides; they come sorted by the
    first. Piles as in the card game, each card pointing to the pile before."""
    tops: list[int] = []
    cards: list[tuple[int, int]] = []  # pair, card below it in the pile before
    ends: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        cards.append((i, ends[pile - 1] if pile else -1))
        tops[pile : pile + 1] = [b]
        ends[pile : pile + 1] = [i]
    out, at = [], ends[-1] if ends else -1
    while at >= 0:
        out.append(pairs[at])
        at = cards[at][1]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matching words of both sides as rising (text, template) positions."""
    found: list[tuple[int, int]] = []
    # A gap, and whether an anchor stands right before and right after it.
    gaps = [(0, len(text), 0, len(template), False, False)]
    while gaps:
        a, b, c, d, before, after = gaps.pop()
        while before and a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while after and a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once = [{w for w, n in Counter(side).items() if n == 1} for side in (text[a:b], template[c:d])]
        shared = once[0] & once[1]
        if not shared:
            continue
        place = {w: j for j, w in enumerate(template[c:d], c) if w in shared}
        anchors = _rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in shared])
        found += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        for k, ((i, j), (x, y)) in enumerate(zip(edges, edges[1:])):
            if i + 1 < x and j + 1 < y:
                gaps.append((i + 1, x, j + 1, y, k > 0, k < len(anchors)))
    return sorted(found)


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _holds(words: list[str], phrase: list[str]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class LicenseScanner:
    def __init__(self, templates: Mapping[str, str | Sequence[str]], coverage: float):
        self.coverage = coverage
        wordings = [(n, t) for n, ts in templates.items() for t in ([ts] if isinstance(ts, str) else ts)]
        self.names = [n for n, _ in wordings]
        self.templates = [_words(t) for _, t in wordings]
        self.naming = [[_words(phrase) for phrase in NAMING.findall(t)] for _, t in wordings]
        self.bags = [Counter(t) for t in self.templates]

    def _stretches(self, words: list[str], name: int, needed: int) -> Iterator[tuple[int, int]]:
        """Stretches of a text such that each notice lies in one as a whole,
        with up to half the template's length of added words."""
        template, bag = self.templates[name], self.bags[name]
        width, step = len(template) + 2 * (len(template) // 4 + 2), len(template) // 16 + 1
        places = [i for i, w in enumerate(words) if w in bag]
        inside: Counter[str] = Counter()
        shared = first = 0
        last = -step
        for i in places:
            inside[words[i]] += 1
            shared += inside[words[i]] <= bag[words[i]]
            while places[first] <= i - width:
                w = words[places[first]]
                shared -= inside[w] <= bag[w]
                inside[w] -= 1
                first += 1
            if shared >= needed and i >= last + step:
                yield max(0, i - width + 1), i + step
                last = i

    def scan(self, text: str) -> list[dict]:
        """Notices in a text, none overlapping; of overlapping ones the one
        with more matching words stays."""
        words = _words(text)
        held, found = Counter(words), []
        for name, template in enumerate(self.templates):
            needed = max(1, math.ceil(self.coverage * len(template) - 1e-9))
            if len(words) < needed or sum(min(n, held[w]) for w, n in self.bags[name].items()) < needed:
                continue
            for start, end in self._stretches(words, name, needed):
                pairs = align(words[start:end], template)
                if len(pairs) >= needed:
                    first, last = start + pairs[0][0], start + pairs[-1][0] + 1
                    if all(_holds(words[first:last], phrase) for phrase in self.naming[name]):
                        found.append((-len(pairs), len(template), self.names[name], first, last))
        if not found:
            return []
        places, kept = [m.span() for m in WORD.finditer(text)], []
        for matched, size, name, a, b in sorted(found):
            if all(b <= k["from"] or a >= k["to"] for k in kept):
                kept.append({"from": a, "to": b, "license": name, "start": places[a][0], "end": places[b - 1][1], "coverage": -matched / size})
        return sorted(kept, key=lambda k: k["from"])


def scan_licenses(docs: DataFrame, text: str = "text", templates: Mapping[str, str | Sequence[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """Add ``licenses`` array<struct<license, start, end, coverage>> (in place
    of a column of that name): every notice in each whole text whose template
    is covered to ``coverage`` or more, by place. Places count characters, the
    end is exclusive. Null and empty texts have none, and an empty table gives an
    empty result.

    ``templates`` has the wordings of each licence. Words in brackets must be in
    a notice as they are, in a row."""
    templates = dict(templates or {n: [t, *WORDINGS.get(n, ())] for n, t in (NOTICES | TEXTS).items()})

    @F.arrow_udf("array<struct<license: string, start: int, end: int, coverage: double>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = LicenseScanner(templates, coverage)
        kind = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())])
        rows = [[{k: f[k] for k in ("license", "start", "end", "coverage")} for f in scanner.scan(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(kind))

    return docs.withColumn("licenses", scan(F.col(text).cast("string")))
