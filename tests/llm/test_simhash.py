"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from fleetlens.llm import simhash
from fleetlens.llm.components import connected_components


def smallest_reachable(nodes, linked):
    todo, out = sorted(nodes), {}
    for start in todo:
        if start in out:
            continue
        seen, stack = {start}, [start]
        while stack:
            x = stack.pop()
            for y in todo:
                if y not in seen and linked(x, y):
                    seen.add(y)
                    stack.append(y)
        out |= dict.fromkeys(seen, start)
    return out


def brute_fingerprint(text: str | None, k: int = 3) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_bits():
    rng = random.Random(5)
    texts = ["", " \n", "One", "one two", "A b c d e", "ÄÖ é x y", "a b c " * 9000]
    texts += [" ".join(rng.choice(["Ab", "cd", "é", "F\tg"]) for _ in range(rng.randint(1, 50))) for _ in range(50)]
    for t in texts:
        assert simhash.fingerprint(t.encode(), 3) == brute_fingerprint(t)


@pytest.mark.parametrize("tile", [4096, 3])
def test_links_reach_all_close_fingerprints(spark, monkeypatch, tile):
    rng = random.Random(tile)
    values = {0, 2**64 - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(20):
            values.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    monkeypatch.setattr(simhash, "TILE", tile)
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    rows = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(rows)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = smallest_reachable(map(signed, values), lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 2)
    assert {v: got.get(v, v) for v in want} == want


def test_documents(spark, documents):
    rng = random.Random(3)
    base = [" ".join(str(rng.randrange(999)) for _ in range(400)) for _ in range(6)]
    texts = [None, "", "  ", *base, *base, *(b + " more" for b in base), "one two", "ONE  Two"]
    table = documents(texts).selectExpr("doc_id", "text", "1 as component_id", "2 as place", "3 as first", "'r' as `row`")
    rows = simhash.near_duplicates(simhash.with_fingerprint(table)).collect()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    want = smallest_reachable(prints, lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 2)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(set(want.values()))
    assert {r.row for r in rows} == {"r"}


def test_repeated_rows_null_keys_and_no_rows(spark, documents):
    table = documents(["a b c d", "a b c d", "x"]).selectExpr("case when doc_id = 2 then null else 7L end doc_id", "text")
    rows = simhash.near_duplicates(simhash.with_fingerprint(table)).collect()
    assert sorted((r.component_id or -1, r.kept) for r in rows) == [(-1, True), (7, False), (7, True)]
    assert simhash.near_duplicates(simhash.with_fingerprint(documents([]))).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    rng.shuffle(links)
    known = {frozenset(x) for x in links}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for p in links for x in p if p[0] != p[1]}, lambda a, b: frozenset((a, b)) in known)
    assert got == want
