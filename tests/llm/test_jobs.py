"""The jobs over whole tables against plain Python versions of their results."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from fleetlens.llm import jobs
from fleetlens.llm.byte_pairs import PATTERN, read_ranks

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(params=["sf0.001", "odd"])
def root(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture()
def texts(root) -> dict[int, str]:
    rows = duckdb.sql(f"select doc_id, text from '{root}/documents.parquet'").fetchall()
    return {i: t or "" for i, t in rows}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_corpus_shards(spark, root, texts):
    rows = jobs.corpus_shards(spark, root).collect()
    assert {r.doc_id: (r.size, r.text_crc32, r.grown_shard) for r in rows} == {i: (len(t.encode()) + 16, zlib.crc32(t.encode()), None) for i, t in texts.items()}
    assert {r.law for r in rows} == {"rows"} and len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(40)]
    assert set(slots) <= set(range(40)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_corpus_sequences(spark, root, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    want, total = {}, 0
    for i, t in texts.items():
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        total += len(ids)
        for k, a in enumerate(range(0, len(ids), 2048)):
            part = ids[a : a + 2048]
            want[i, k] = a, len(part), zlib.crc32(np.array(part, "<u4").tobytes())
    rows = jobs.corpus_sequences(spark, root).collect()
    assert len(rows) == len(want) and {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(own[-1]) <= 2048
    assert len(places) <= -(-total // 2048) + 1


def test_corpus_tokens(spark, root, texts, tokenizer_dir):
    encoding = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")), special_tokens={})
    ids = {i: encoding.encode_ordinary(t) for i, t in texts.items()}
    rows = jobs.corpus_tokens(spark, root).collect()
    assert sorted(map(tuple, rows)) == sorted((i, len(ids[i]), sha(",".join(map(str, ids[i]))), sha(t)) for i, t in texts.items())


def test_toxicity_scores(spark, root, texts):
    labels = dict(duckdb.sql(f"select doc_id, max(toxic) from '{root}/labels.parquet' where toxic is not null group by 1").fetchall())
    rows = jobs.toxicity_scores(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held_out = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean(held_out) > 0.8


def test_duplicate_documents(spark, root, texts):
    def fingerprint(text: str) -> int:
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), text.encode()))
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    ids = sorted(texts)
    prints = np.array([fingerprint(texts[i]) for i in ids], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    least = np.arange(len(ids))
    for _ in ids:
        least, before = np.where(near, least, len(ids)).min(axis=1), least
        if (least == before).all():
            break
    rows = jobs.duplicate_documents(spark, root).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, rows)) == [(i, f"{int(p):016x}", ids[c]) for i, p, c in zip(ids, prints, least)]


def test_repeated_passages(spark, root, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(d[a : a + 400]) for d in data.values() for a in range(len(d) - 399))
    want = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, np.int64)
        for a in range(len(d) - 399):
            if seen[hash(d[a : a + 400])] > 1:
                gone[a] += 1
                gone[a + 400] -= 1
        covered = np.cumsum(gone)[:-1] > 0
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        want[i] = len(d), int(covered.sum()), spans, sha(bytes(np.frombuffer(d, np.uint8)[~covered]))
    rows = jobs.repeated_passages(spark, root).collect()
    assert len(rows) == len(want) and {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == want
    words = {i: re.findall(r"\w+(?:[^\w\s]+\w+)*", t) for i, t in texts.items()}
    shared = Counter(tuple(w[a : a + 51]) for w in words.values() for a in range(len(w) - 50))
    repeats = {i for i, w in words.items() if any(shared[tuple(w[a : a + 51])] > 1 for a in range(len(w) - 50))}
    assert {r.doc_id for r in rows if r.n_repeated_passages} == repeats


def test_identical_documents(spark, root, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(SPACE, " ", t)].append(i)
    want = [(i, min(ids), len(ids), i == min(ids), sha(t)) for t, ids in groups.items() for i in ids]
    assert sorted(map(tuple, jobs.identical_documents(spark, root).collect())) == sorted(want)


def test_similar_vectors(spark, root):
    rows = duckdb.sql(f"select vec_id, embedding from '{root}/embeddings.parquet' order by vec_id").fetchall()
    rows = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    ids, vectors = np.array([i for i, _ in rows]), np.floor(256 * np.array([v for _, v in rows], np.float64)).astype(np.int64)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(ids[q], r + 1, ids[i], scores[i]) for r, i in enumerate(best)]
    assert sorted(map(tuple, jobs.similar_vectors(spark, root).collect())) == sorted(want)
