"""Toxicity: maximal passages by brute force, and held-out accuracy."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.toxicity import best_passages, score_toxicity, train_toxicity


def brute_passages(values: list[int]) -> list[tuple[int, int, int]]:
    """Take the best run (the shortest of equal ones), then go on on both sides."""

    def go(a: int, b: int):
        runs = [(-sum(values[i:j]), j - i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        if not runs or min(runs)[0] >= 0:
            return []
        s, _, i, j = min(runs)
        return [*go(a, i), (i, j, -s), *go(j, b)]

    return go(0, len(values))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3, 5]), max_size=25))
def test_all_maximal_passages(values):
    got = best_passages([(i, v) for i, v in enumerate(values) if v > 0], -1)
    want = brute_passages(values)
    assert sum(s for *_, s in got) == sum(s for *_, s in want)
    assert max([s for *_, s in got], default=0) == max([s for *_, s in want], default=0)
    assert all(sum(values[a:b]) == s for a, b, s in got)
    assert all(a[1] <= b[0] for a, b in zip(got, got[1:]))


def test_held_out_accuracy(spark, documents):
    rng = random.Random(8)
    plain = ["".join(rng.choice("abdelmnost") for _ in range(5)) for _ in range(300)]
    bad = ["grok", "zump", "vlix"]  # made-up insults
    texts, toxic = [], []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(5, 200))
        toxic.append(int(i % 9 == 0))
        if toxic[-1]:
            at = rng.randrange(len(words))
            words[at:at] = rng.choices(bad, k=3)
        texts.append(" ".join(words).capitalize() + ".")
    texts += [None, ""]
    docs = documents(texts).selectExpr("*", "1 as toxicity", "2 as word", "3 as key")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 5] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    assert set(model.words) == set(bad)
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r.toxicity <= 1 for r in rows.values())
    assert all((rows[i].toxicity >= 0.5) == bool(t) for i, t in enumerate(toxic))
    for i, t in enumerate(toxic):
        for p in rows[i].passages:
            assert texts[i][p.start : p.end].lower().split(" ")[0] in bad
    assert rows[900].toxicity == rows[901].toxicity < 0.5


def test_no_labels_and_no_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity(documents(["a b"]), labels)
    assert [r.passages for r in score_toxicity(documents(["a b"]), model).collect()] == [[]]
    assert score_toxicity(documents([]), model).collect() == []
