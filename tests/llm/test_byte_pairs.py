"""Byte-pair tokens: same as encoding whole texts, and an exact way back."""

from __future__ import annotations

import os
import random

import pytest

from fleetlens.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


def test_parts_do_not_change_tokens(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART", 7)
    encoding = byte_pairs.load_encoding(ranks)
    rng = random.Random(6)
    whole = byte_pairs.load_encoding(ranks, byte_pairs.WHOLE)
    bits = [" \n\t  \r\n", "a", "Bc", "é", "́", " ", "  ", "\n", "\n\n ", "\t", "\x1c", "\x85", "\xa0", "12", "²", ".", "'s", "'", "'re", "字", "🙂", "$$", "\x00"]
    cut = 0
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 40)))
        parts = list(byte_pairs.text_parts(text))
        cut += len(parts) > 1
        assert "".join(p for p, _ in parts) == text
        assert [i for p, single in parts for i in (whole if single else encoding).encode_ordinary(p)] == encoding.encode_ordinary(text)
    assert cut > 1000


def test_millions_of_line_breaks(spark, documents, ranks):
    texts = ["\n" * 2_000_000, "a" + " " * 2_000_000 + "b"]
    rows = byte_pairs.decode_tokens(byte_pairs.encode_tokens(documents(texts), ranks), ranks).orderBy("doc_id").collect()
    encode = byte_pairs.load_encoding(ranks).encode_ordinary
    assert [bytes(r.decoded).decode() for r in rows] == texts
    assert rows[1].token_ids[:2] + rows[1].token_ids[-1:] == encode("a") + encode(" ") + encode(" b")


def test_documents_round_trip(spark, documents, ranks):
    texts = [None, "", "Grüße, 世界 🙂!", "x" * 70_000, "word 12 " * 20_000, " \n\t ", "<|endoftext|>"] * 2
    docs = documents(texts).selectExpr("*", "1 as decoded", "2 as token_ids")
    rows = byte_pairs.decode_tokens(byte_pairs.encode_tokens(docs, ranks), ranks).collect()
    encoding = byte_pairs.load_encoding(ranks)
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.token_ids == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert byte_pairs.decode_tokens(byte_pairs.encode_tokens(documents([]), ranks), ranks).collect() == []
