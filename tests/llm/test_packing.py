"""Packed sequences: exact tokens, no overflow, few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import packing


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_bins_hold_every_piece_once(sizes):
    bins = packing.pack(sizes, 50)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(0 < sum(sizes[i] for i in b) <= 50 for b in bins)


def test_local_search_empties_bins(monkeypatch):
    rng = random.Random(2)
    cases = []
    for _ in range(200):
        cuts = [sorted(rng.sample(range(1, 100), 2)) for _ in range(20)]
        cases.append([x for a, b in cuts for x in (a, b - a, 100 - b)])
    searched = [len(packing.pack(c, 100)) for c in cases]
    monkeypatch.setattr(packing, "_empty_bins", lambda bins, sizes, capacity: bins)
    best_fit = [len(packing.pack(c, 100)) for c in cases]
    assert all(20 <= s <= b for s, b in zip(searched, best_fit))
    assert sum(searched) < sum(best_fit)


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_word_by_word_gives_the_same_ids(path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(4)
    bits = ["a", "B", "don't", "é", "é", "́", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "12", ".", "<|endoftext|>", "ß", "字", "🙂", "İ", "Σ", "'S", "​", "\x00"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    encoder = packing.WordEncoder(path)
    for i in range(0, 400, 50):
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts[i : i + 50])]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts[i : i + 50]]


def test_accents_that_join_the_mark_behind_them(path):
    """In lower case, the dotted capital i ends with an accent of its own."""
    tokenizer = Tokenizer.from_file(path)
    texts = ["İ.", "Aİ, a", "é. É.", "ΑΣ."]
    got = [np.frombuffer(x, "<u4").tolist() for x in packing.WordEncoder(path).encode(texts)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_are_encoded_once(path, monkeypatch):
    """A word is known from earlier texts, whatever its case and the mark
    behind it, and texts of one call share the search for new ones."""
    encoder, asked = packing.WordEncoder(path), []
    encode_new = encoder._encode_new
    monkeypatch.setattr(encoder, "_encode_new", lambda words: asked.append(words) or encode_new(words))
    encoder.encode(["One two, two.", "two\nthree"])
    encoder.encode(["THREE, one. Four"])
    assert [sorted(words) for words in asked] == [["", ",", ".", "one", "three", "two"], ["four"]]


def test_long_words_are_not_kept(path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 1000)
    encoder = packing.WordEncoder(path)
    assert encoder.encode([]) == [] and encoder.encode(["", ""]) == [b"", b""]
    for text in ("ab" * 5000, "a b", "字" * 400):
        encoder.encode([text])
        assert encoder.parts.nbytes + encoder.ids.nbytes <= 1000


def test_parts_of_a_batch_lose_no_text(documents, path, monkeypatch):
    texts = ["one two", None, "three " * 50, "", "four", "five " * 7, None]
    whole = packing.token_pieces(documents(texts), path).orderBy("doc_id").collect()
    monkeypatch.setattr(packing, "PART", 16)
    assert packing.token_pieces(documents(texts), path).orderBy("doc_id").collect() == whole
    assert [r.length for r in whole] == [3, 1, 51, 1, 2, 8, 1]


def test_documents(spark, documents, path):
    texts = [None, "", "one two", "one two", "word " * 5000, *(f"{i} " * (i % 97) for i in range(300))]
    docs = documents(texts).selectExpr("doc_id", "text", "9 as place", "8 as `group`", "7 as offset", "6 as tokens")
    pieces = packing.token_pieces(docs, path, length=128)
    rows = packing.packed_sequences(pieces, 128).collect()
    assert {(r.place, r.group) for r in rows} == {(9, 8)}
    tokenizer, sequences = Tokenizer.from_file(path), {}
    for i, t in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert [(r.piece, r.start, r.length) for r in mine] == [(k, 128 * k, min(128, len(ids) - 128 * k)) for k in range(-(-len(ids) // 128))]
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // 128)
    assert packing.packed_sequences(packing.token_pieces(documents([]), path)).collect() == []
