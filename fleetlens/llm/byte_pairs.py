"""Encoding of texts into byte-pair tokens and back, on executors.

The ranks come from a local file. Very long texts are cut before encoding, but
only where the split pattern starts a new match whatever surrounds the place,
so the tokens are those of the whole text. Decoding joins the tokens' bytes and
never goes through a string, as a token may end inside a character.

White space has no such places, and the pattern can't take millions of its
characters at once. There a match is known without the pattern: all of the white
space, but for its last character if more text follows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that the rank files of this family were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Takes any text as a single match.
WHOLE = r"[\s\S]+"
#: Characters after which a text is cut at the next safe place.
PART = 1 << 16

# A space or line break ends any match before it, and letters and digits never
# share one.
_SAFE = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n])|(?<=\p{L})(?=\p{N})|(?<=\p{N})(?=\p{L})")

def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, which has a base64 token and its rank in
    each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _cut(text: str, start: int, end: int) -> Iterator[str]:
    while end - start > PART:
        cut = _SAFE.search(text, start + PART, end)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:end]


def text_parts(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text into parts that can be encoded one by one, and tell of each
    whether it is a single match: very long white space. Another part is longer
    than ``PART`` only where no safe place follows sooner."""
    start = 0
    for space in regex.finditer(rf"\p{{White_Space}}{{{PART},}}+", text) if len(text) > PART else ():
        if space.start() > start:
            yield from ((part, False) for part in _cut(text, start, space.start()))
        start = space.end() - (space.end() < len(text))
        yield text[space.start() : start], True
    yield from ((part, False) for part in _cut(text, start, len(text)))


def encode_tokens(docs: DataFrame, ranks: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Add ``token_ids`` array<int> (in place of a column of that name), the
    tokens of each whole text without special ones.

    ``ranks`` is the path of a rank file that every executor can read. Null
    and empty texts have no tokens.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encodings = {single: load_encoding(ranks, WHOLE if single else pattern) for single in (False, True)}
        ids, ends = [np.zeros(0, np.int32)], [0]
        for value in texts:
            size = 0
            for part, single in text_parts(value.as_py() or ""):
                ids.append(np.array(encodings[single].encode_ordinary(part), np.int32))
                size += len(ids[-1])
            ends.append(ends[-1] + size)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    # Spark repeats a deterministic function in every expression that uses its
    # result; this way it encodes once, also where the tokens are decoded.
    once = encode.asNondeterministic()
    return docs.withColumn("token_ids", once(F.col(text).cast("string")))


def decode_tokens(docs: DataFrame, ranks: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` binary (in place of a column of that name), the bytes
    of the tokens in ``ids``. No tokens or null give no bytes."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        known = _token_bytes(ranks)
        return pa.array([b"".join([known[i] for i in row.values.to_pylist()]) if row.is_valid else b"" for row in rows], pa.binary())

    return docs.withColumn("decoded", decode(F.col(ids)))
