"""Personal data: places against plain patterns in Python, and checksums.

All addresses, numbers and accounts here are made up or public test values.
"""

from __future__ import annotations

import random
import re
import time

from fleetlens.llm.personal_data import find_personal_data, mask_personal_data


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    return [(k, *m.span()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])]


def test_same_places_as_plain_patterns(spark, documents):
    rng = random.Random(7)
    bits = ["a", "é", "🙂", " ", "-", ".", "@", "+", "_", "%", "1", "25", "255", "256", "007", "4111 1111 1111 1111", "4111111111111112", "b.co", "x@y.zz", "+49 (30) 123-456", "10.0.0.1", "(", "\n", ""]
    texts = [None, ""] + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    texts += ["9" * 100_000, "a." * 50_000, "1." * 50_000, "x" * 100_000 + "@", "+1" + " " * 100_000, "a@b" + ".c" * 50_000, "me@x.org " * 2000]
    rows = find_personal_data(documents(texts).selectExpr("*", "1 as personal_data", "2 as value")).collect()
    for r in rows:
        got = [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in PLAIN]
        assert got == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id][:200]


def test_checksums_and_context(spark, documents):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "DE89370400440532013001", "ssn 078-05-1120", "part 078-05-1120", "GB82WEST12345698765432"]
    rows = {r.doc_id: r for r in find_personal_data(documents(texts)).collect()}
    new = [[(s.kind, round(s.score, 1)) for s in rows[i].personal_data if s.kind not in PLAIN] for i in range(5)]
    assert new == [[("iban", 1.0)], [], [("national_id", 0.5)], [], [("iban", 0.8)]]


def test_accounts_before_capitals(spark, documents):
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"to {a}{b}" for a in accounts for b in (" BIC COBADEFFXXX", " BY MAY", " 12", "")] + [" ".join(accounts)]
    rows = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    found = [[texts[r.doc_id][s.start : s.end] for s in r.personal_data if s.kind == "iban"] for r in rows]
    assert found == [[a] for a in accounts for _ in range(4)] + [accounts]


def test_context_reaches_over_matches(spark, documents):
    texts = ["Social security: 123-45-6789, 234-56-7890", "ssn 123-45-6789 " + "x" * 30 + " 234-56-7890"]
    rows = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[s.start for s in r.personal_data if s.kind == "national_id"] for r in rows] == [[17, 30], [4]]
    masked = [r.text for r in mask_personal_data(documents(texts)).orderBy("doc_id").collect()]
    assert masked == ["Social security: <NATIONAL_ID>, <NATIONAL_ID>", "ssn <NATIONAL_ID> " + "x" * 30 + " 234-56-7890"]


def test_masking(spark, documents):
    texts = [None, "", "nothing 12", "Write a@b.org or +49 30 1234567, card 4111-1111-1111-1111", "é a@b.org"]
    rows = mask_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, "", "nothing 12", "Write <EMAIL> or <PHONE>, card <CARD>", "é <EMAIL>"]
    assert mask_personal_data(documents([])).collect() == find_personal_data(documents([])).collect() == []


def test_many_addresses_in_one_text(spark, documents):
    text = "write to ann@example.org, " * 100_000  # made up
    begin = time.monotonic()
    spans = find_personal_data(documents([text])).first().personal_data
    assert time.monotonic() - begin < 60
    assert [(s.start, s.end) for s in spans] == [(26 * i + 9, 26 * i + 24) for i in range(100_000)]
