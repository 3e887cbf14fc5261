"""Toxic passages and a toxicity score for each text, learned from labels.

*Words.* From labelled texts, the log-odds of each word between toxic and
clean ones are estimated with a Dirichlet prior that follows the word's
overall frequency. A word counts in as many texts as hold it, and equal texts
count once. Words whose log-odds are ``SURE`` standard errors above zero keep
their own value; all others share one, slightly below zero.

*Passages.* One linear scan finds every passage whose sum of log-odds cannot
be raised by making it longer or shorter.

*Score.* As the values are log-likelihood ratios, a clean text of n words
holds about ``n * exp(-s)`` passages of sum s or more, so the best sum follows
an extreme-value distribution. The passages' tail probabilities are combined,
and a logistic curve, fitted to the labelled texts, turns the result into the
probability of a toxic label. Whole texts are scanned, and nothing but the text
enters its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Standard errors by which a word's log-odds must exceed zero.
SURE = 3.0
#: Texts that the prior counts for, in all words together, per class.
PRIOR = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    words: dict[str, float]
    rest: float
    slope: float
    offset: float

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.slope * evidence + self.offset))))


def best_passages(values: list[tuple[int, float]], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring runs of a sequence as (first, last + 1, sum).

    ``values`` has the positions, ascending, with a value above zero; each
    other position is worth ``rest``, below zero.
    """
    # An entry: total before it, total after it, first, last + 1, the entry
    # nearest below it that begins at a lower total.
    found: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, 0
    for i, value in values:
        low = total + rest * (i - at)
        total, at = low + value, i + 1
        first, below = i, len(found) - 1
        while True:
            while below >= 0 and found[below][0] >= low:
                below = found[below][4]
            if below < 0 or found[below][1] >= total:
                break
            low, first, below = found[below][0], found[below][2], found[below][4]
            # All entries from the merged one on are part of the new run.
            while found and found[-1][2] >= first:
                found.pop()
        found.append((low, total, first, at, below))
    return [(first, end, high - low) for low, high, first, end, _ in found]


def evidence(passages: list[tuple[int, int, float]], words: int) -> float:
    """Minus the logarithm of the chance that a clean text of this length has
    such passages; 0 without any."""
    total = 0.0
    for _, _, score in passages:
        expected = words * math.exp(-score)
        total -= math.log(-math.expm1(-expected)) if expected > 1e-12 else math.log(words) - score
    return total


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a word, summed over a batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            counts[toxic].update({w.lower() for w in WORD.findall(text.as_py() or "")})
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)], names=["word", "clean", "toxic"])


def _labelled(docs: DataFrame, labels: DataFrame, text: str, key: str, most: int) -> DataFrame:
    """(text, toxic) of up to ``most`` labelled documents, equal texts once."""
    toxic = F.max((F.col("toxic") > 0).cast("int")).alias("toxic")
    sample = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(F.col(key).alias("key")).agg(toxic)
    sample = sample.orderBy(F.xxhash64("key"), "key").limit(most)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    once = texts.select("key", F.xxhash64("text").alias("hash")).join(F.broadcast(sample), "key").groupBy("hash").agg(F.min("key").alias("key"), F.avg("toxic").alias("share"))
    return texts.join(F.broadcast(once.select("key", (F.col("share") >= 0.5).cast("int").alias("toxic"))), "key").select("text", "toxic")


def _logistic(x: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counts at ``x``."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    weights, ridge = np.zeros(2), np.diag([1.0, 1e-3])
    n = clean + toxic
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + ridge, design.T @ (toxic - n * p) - ridge @ weights)
        weights += np.clip(step, -2, 2)
    return float(max(weights[0], 0.0)), float(weights[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", max_labels: int = 200_000) -> ToxicityModel:
    """Learn a model from ``labels`` (``key``, ``toxic`` 0 or 1).

    At most ``max_labels`` labels are used, chosen by a hash of their key. This
    also bounds the words that go to every executor.
    Keys or labels that are null are passed over, a key labelled twice is
    toxic if any label says so. Without a toxic or a clean text the model
    gives all texts the same score.
    """
    known = _labelled(docs, labels, text, key, max_labels)
    counts = known.mapInArrow(_word_counts, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.persist()
    sums = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    words, rest = {}, 0.0
    if sums.clean and sums.toxic:
        # The prior adds PRIOR texts to a word in each class, shared out as the
        # word is spread over the classes if both had the same words.
        share = sums.toxic / (sums.clean + sums.toxic)
        seen = F.col("clean") + F.col("toxic")
        rows = counts.where("toxic > 1").withColumns({"t": F.col("toxic") + PRIOR * F.least(seen * share, F.lit(1.0)), "c": F.col("clean") + PRIOR * F.least(seen * (1 - share), F.lit(1.0))})
        odds = F.log(F.col("t") / (sums.toxic - F.col("t") + 1)) - F.log(F.col("c") / (sums.clean - F.col("c") + 1))
        rows = rows.withColumn("odds", odds).withColumn("sure", F.col("odds") / F.sqrt(1 / F.col("t") + 1 / F.col("c")))
        rows = rows.where(F.col("sure") > SURE).select("word", "odds", "t", "c").collect()
        words = {r.word: r.odds for r in rows}
        t, c = sum(r.t for r in rows) / sums.toxic, sum(r.c for r in rows) / sums.clean
        rest = math.log(max(1 - t, 1e-3)) - math.log(max(1 - c, 1e-3))
    counts.unpersist()
    model = ToxicityModel(words, min(rest, -1e-3), 1.0, 0.0)
    found = score_toxicity(known, model).groupBy(F.round(F.least("evidence", F.lit(200.0)) * 4).alias("x"), "toxic").count().collect()
    x = np.array(sorted({r.x for r in found}))
    if not len(x):
        return model
    clean, toxic = (np.array([sum(r["count"] for r in found if r.x == v and r.toxic == k) for v in x], float) for k in (0, 1))
    return ToxicityModel(model.words, model.rest, *_logistic(x / 4, clean, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Score every whole text.

    Adds (in place of columns of these names) ``toxicity`` double from 0 to 1,
    the probability of a toxic label, ``evidence`` double from 0, and
    ``passages`` array<struct<start, end, score>> with character offsets, end
    exclusive. Null and empty texts have no passages and the score of texts
    without any.
    """

    @F.arrow_udf("toxicity double, evidence double, passages array<struct<start: int, end: int, score: double>>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        known = model.words
        for value in texts:
            content = value.as_py() or ""
            words = WORD.findall(content)
            hits = [(i, known[w]) for i, w in enumerate(map(str.lower, words)) if w in known]
            passages = best_passages(hits, model.rest) if hits else []
            found = []
            if passages:
                places = [m.span() for m in WORD.finditer(content)]
                found = [{"start": places[a][0], "end": places[b - 1][1], "score": s} for a, b, s in passages]
            sure = evidence(passages, len(words))
            out.append({"toxicity": model.probability(sure), "evidence": sure, "passages": found})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.array(out, pa.struct([("toxicity", pa.float64()), ("evidence", pa.float64()), ("passages", kind)]))

    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("toxicity", "evidence", "passages")]
    return docs.select(*rest, score(F.col(text).cast("string")).alias("_score")).select(*rest, "_score.*")
