"""Licence notices: planted ones are found where they are, prose has none."""

from __future__ import annotations

import os
import random
import re
from functools import lru_cache

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.jobs import license_notices
from fleetlens.llm.license_scan import LicenseScanner, align, scan_licenses
from fleetlens.llm.license_texts import NOTICES, TEXTS

side = st.lists(st.sampled_from("abcdefgh"), max_size=14)


@settings(max_examples=300, deadline=None)
@given(side, side)
def test_alignment_rises_and_matches(a, b):
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))

    @lru_cache(None)
    def longest(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return 0
        return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

    assert len(pairs) <= longest(0, 0)
    if len(set(a)) == len(a) and len(set(b)) == len(b):
        assert len(pairs) == longest(0, 0)


def test_planted_notices(spark, documents):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(n))
    texts: list[str | None] = [None, "", prose(500), "the license of the software and the public"]
    planted: list[list[str]] = [[], [], [], []]
    for name, notice in (NOTICES | TEXTS).items():
        notice = " ".join(notice.split())
        words = notice.split(" ")
        words[len(words) // 2 : len(words) // 2 + len(words) // 12] = []  # a damaged copy
        texts += [f"{prose(50)}\n{notice}\n{prose(30)}", f"{notice} {prose(3)} {notice}", " ".join(words).upper()]
        planted += [[name], [name, name], [name]]
    rows = scan_licenses(documents(texts).selectExpr("*", "1 as licenses")).collect()
    for r in rows:
        assert [x.license for x in r.licenses] == planted[r.doc_id], texts[r.doc_id][:300]
        for x in r.licenses:
            assert x.coverage >= 0.8 and 0 <= x.start < x.end <= len(texts[r.doc_id])
    exact = [x for r in rows if r.doc_id % 3 == 1 and r.doc_id > 3 for x in r.licenses]
    assert all(x.coverage == 1 for x in exact)
    assert scan_licenses(documents([])).collect() == []


def test_notices_beside_their_words():
    scanner = LicenseScanner(NOTICES | TEXTS, 0.8)
    mit = next(t for n, t in TEXTS.items() if "NONINFRINGEMENT" in t.upper() and n.upper().startswith("MIT"))
    hyphen = re.sub("noninfringement", "NON-INFRINGEMENT", mit, flags=re.I)
    name = scanner.scan(mit)[0]["license"]
    assert [x["license"] for x in scanner.scan(f"{mit}\n\n{hyphen}")] == [name, name]
    notice = "Distributed under the MIT License."
    alone = [x["license"] for x in scanner.scan(notice)]
    assert alone and [x["license"] for x in scanner.scan("Released in 2019 " + "and so on " * 50 + notice)] == alone


def test_similar_licences_keep_their_names(spark, documents):
    texts = {
        "Released under the BSD License.": ["BSD"],
        "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under the GNU General Public License version 3": ["GPL-3.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY 3.0.": [],
        "Released under the Artistic License.": [],
    }
    rows = scan_licenses(documents([*texts])).collect()
    assert {r.text: [x.license for x in r.licenses] for r in rows} == texts


def test_as_many_notices_as_lines(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = license_notices(spark, root).collect()
    plain = re.compile(r"(licensed|released) under", re.I)
    texts = dict(duckdb.sql(f"select doc_id, coalesce(text, '') from '{root}/documents.parquet'").fetchall())
    assert {r.doc_id for r in rows if r.n_licenses} == {i for i, t in texts.items() if plain.search(t)}
