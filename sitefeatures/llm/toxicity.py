"""Toxicity scores from a classifier that does not react to which group a text mentions.

Features are the distinct words of a text and their first four to six letters, which catch
inflected insults. Logistic regression is fitted to a bounded sample of labelled documents.
Every sampled text that names a group is also read with that group swapped for another of
its kind, and the squared difference of both scores is part of the loss. Words for groups
thus get no weight of their own, however often the toxic examples contain them.

Only the text is an input of the score. Null and empty texts get the score of a text without
any known feature. Without labels every score is 0. Repeated documents get equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import read_table

SAMPLE = 4000        # labelled documents that the model is fitted to at most
FEATURES = 5000      # features that keep a weight
SLOTS = 2**20        # features are named by a hash below this
HELD_OUT_OF = 5      # one in five labelled documents is never learned from
FAIRNESS = 5.0       # weight of the score changes under swaps
TOXIC_WEIGHT = 4.0    # missing a toxic text costs this many false alarms

WORD = re.compile(r"[^\W\d_]+")

# Names of groups; each word may stand in for any other of its line.
IDENTITIES = (
    "women men girls boys nonbinary",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists sikhs",
    "muslim christian jewish hindu buddhist atheist sikh",
    "black white asian latino arab indigenous",
    "gay straight lesbian bisexual transgender queer",
    "immigrants refugees locals natives foreigners",
    "blind deaf disabled autistic elderly young",
)
SWAPS = {w: group[(i + 1) % len(group)]
         for group in map(str.split, IDENTITIES) for i, w in enumerate(group)}


def word_slots(word: str) -> tuple[int, ...]:
    """The feature slots of a lower-case word: itself and its beginnings."""
    parts = {f"={word}", *(word[:n] for n in (4, 5, 6) if len(word) >= n)}
    return tuple(crc32(p.encode()) % SLOTS for p in parts)


def text_slots(words: set[str]) -> list[int]:
    return sorted({slot for word in words for slot in word_slots(word)})


@dataclass
class ToxicityModel:
    weights: dict[int, float]
    bias: float

    def score(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Scores between 0 and 1; words are looked up once per task."""
        known: dict[str, tuple[int, ...]] = {}
        for batch in texts:
            scores = np.empty(len(batch))
            for row, text in enumerate(batch):
                found: set[int] = set()
                for word in set(WORD.findall((text or "").lower())):
                    slots = known.get(word)
                    if slots is None:
                        slots = tuple(s for s in word_slots(word) if s in self.weights)
                        if len(known) > 1_000_000:
                            known.clear()
                        known[word] = slots
                    if slots:
                        found.update(slots)
                scores[row] = self.bias + sum(self.weights[s] for s in sorted(found))
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -500, 500))))


def fit(examples: list[tuple[int, Sequence[int], Sequence[int]]], fairness: float = FAIRNESS,
        rounds: int = 400, rate: float = 0.1, decay: float = 1e-3,
        toxic_weight: float = TOXIC_WEIGHT) -> ToxicityModel:
    """Fit to ``(label, feature slots, slots with groups swapped)`` rows."""
    labels = np.array([e[0] for e in examples], float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel({}, -np.inf if not len(labels) or labels[0] == 0 else np.inf)

    def flat(side: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(examples), dtype=np.int32),
                         [len(e[side]) for e in examples])
        return rows, np.concatenate([np.asarray(e[side], np.int32) for e in examples])

    (rows, slots), (swap_rows, swap_slots) = flat(1), flat(2)
    seen = np.bincount(slots, minlength=SLOTS)
    toxic = np.bincount(slots, weights=labels[rows], minlength=SLOTS)
    expected = seen * labels.mean()
    surprise = np.where(seen >= 3, (toxic - expected) ** 2 / np.maximum(expected, 1e-9), 0)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])
    chosen = chosen[surprise[chosen] > 0]
    place = np.full(SLOTS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def narrow(rows: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = place[slots]
        return rows[at >= 0], at[at >= 0]

    x, swapped = narrow(rows, slots), narrow(swap_rows, swap_slots)
    n, w, bias = len(labels), np.zeros(len(chosen)), 0.0
    weight = np.where(labels > 0, toxic_weight, 1.0)
    momentum, scale = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)

    def logits(side):
        return np.bincount(side[0], weights=w[side[1]], minlength=n) + bias

    def spread(side, pull):
        return np.bincount(side[1], weights=pull[side[0]], minlength=len(w))

    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(logits(x), -60, 60)))
        q = 1 / (1 + np.exp(-np.clip(logits(swapped), -60, 60)))
        # Gradients of the log loss and of fairness * (p - q)^2, per document.
        change = 2 * fairness * (p - q)
        pull, push = weight * (p - labels) + change * p * (1 - p), -change * q * (1 - q)
        gradient = np.append((spread(x, pull) + spread(swapped, push)) / n + decay * w,
                             (pull + push).mean())
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        move = rate * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(dict(zip(chosen.tolist(), w.tolist())), float(bias))


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % HELD_OUT_OF == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
          fairness: float = FAIRNESS) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their ids."""
    usable = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    picked = (usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))

    @F.pandas_udf("struct<slots:array<int>,swapped:array<int>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        words = [set(WORD.findall((t or "").lower())) for t in texts]
        return pd.DataFrame({"slots": [text_slots(w) for w in words],
                             "swapped": [text_slots({SWAPS.get(x, x) for x in w}) if w & SWAPS.keys() else None
                                         for w in words]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "toxic", read("text").alias("x")).select("doc_id", "toxic", "x.*"))
    found = rows.toPandas().sort_values(["doc_id", "toxic"], kind="stable")
    return fit([(toxic, slots, slots if swapped is None else swapped) for toxic, slots, swapped
                in zip(found.toxic, found.slots, found.swapped)], fairness)


def score_texts(model: ToxicityModel, text: str = "text") -> Column:
    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return model.score(texts)
    return toxicity(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score_texts(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below one half, with all their columns."""
    return docs.filter(score_texts(train(docs, labels)) < 0.5)
