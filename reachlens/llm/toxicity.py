"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic and nobody confirms the rest as clean, so the
classifier is trained on positive and unlabelled examples. The share of toxic texts
among the unlabelled (the class prior) corrects the risk: what the positives
contribute to "unlabelled means clean" is taken off, and where that estimate turns
negative, a sign of overfitting, the step goes the other way (non-negative risk).

A text is described by which telling word beginnings and whole words it has, so
inflected forms of a slur count alike. Training runs in numpy on a bounded sample;
scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.batches import as_text, slices
from reachlens.llm.session import sampled

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6, 7)


def features(word: str) -> list[str]:
    """Beginnings of the word, and the whole word with an end mark."""
    return [word[:size] for size in BEGINNINGS if size < len(word)] + [word + "$"]


def described(text: str) -> set[str]:
    return set(chain.from_iterable(map(features, set(WORD.findall(text.lower())))))


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float

    def scores(self, texts: list[str], known: dict[str, tuple[str, ...]], most: int = 300_000) -> list[float]:
        """Probability of each text to be toxic; ``known`` remembers the telling features of words."""
        out = []
        for text in texts:
            if len(known) > most:
                known.clear()
            words = set(WORD.findall(text.lower()))
            for word in [word for word in words if word not in known]:
                known[word] = tuple(f for f in features(word) if f in self.weights)
            found = set(chain.from_iterable(map(known.__getitem__, words)))
            out.append(self.bias + sum(self.weights[f] for f in sorted(found)))
        return (1 / (1 + np.exp(-np.clip(out, -500, 500)))).tolist()


def telling(positive: list[set[str]], unlabelled: list[set[str]], most: int) -> list[str]:
    """Features whose share among the positives stands out most, in standard errors."""
    seen = {f: n for f, n in Counter(chain.from_iterable(positive)).items() if n >= 3}
    usual = Counter(chain.from_iterable(map(seen.keys().__and__, unlabelled)))
    p, u = len(positive), len(unlabelled)

    def distance(name: str) -> float:
        both = (seen[name] + usual[name] + 1) / (p + u + 2)
        return abs(seen[name] / p - usual[name] / u) / np.sqrt(both * (1 - both) * (1 / p + 1 / u))

    return sorted(seen, key=lambda f: (-distance(f), f))[:most]


def without_copies(texts: list[str]) -> list[str]:
    """One text for each value of its long word with the smallest CRC-32, which copies
    and near copies share, so that a text copied a thousand times counts once."""
    seen = {min((crc32(w.encode()) for w in set(text.split()) if len(w) > 7), default=crc32(text.encode())): text
            for text in texts}
    return list(seen.values())


def train(positive: list[str], unlabelled: list[str], prior: float, most_features: int = 256,
          steps: int = 600, rate: float = 0.05, decay: float = 1e-3, seed: int = 1) -> Model:
    """Fit a linear classifier by the non-negative positive-unlabelled risk.

    Without positives or unlabelled texts every score is the prior."""
    prior = min(max(prior, 1e-3), 0.999)
    if not positive or not unlabelled:
        return Model({}, float(np.log(prior / (1 - prior))))
    sides = [[described(text) for text in without_copies(texts)] for texts in (positive, unlabelled)]
    names = telling(*sides, most_features)
    place = {name: i for i, name in enumerate(names)}
    p, u = (np.zeros((len(side), len(names) + 1), np.float32) for side in sides)
    for matrix, side in zip((p, u), sides):
        matrix[:, -1] = 1
        for row, text in enumerate(side):
            matrix[row, [place[f] for f in text if f in place]] = 1
    weights = np.zeros(len(names) + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread, draw = np.zeros_like(weights), np.zeros_like(weights), np.random.default_rng(seed)
    for step in range(1, steps + 1):
        a, b = p[draw.integers(0, len(p), 256)], u[draw.integers(0, len(u), 1024)]
        toxic_a, toxic_b = (1 / (1 + np.exp(-np.clip(m @ weights, -12, 12))) for m in (a, b))
        # logistic losses: -log s for "toxic", -log(1 - s) for "clean"
        clean_risk = -np.log1p(-toxic_b).mean() + prior * np.log1p(-toxic_a).mean()
        for_clean = toxic_b @ b / len(b) - prior * toxic_a @ a / len(a)
        if clean_risk < 0:
            slope = -for_clean
        else:
            slope = for_clean - prior * (1 - toxic_a) @ a / len(a)
        slope[:-1] += decay * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    # few confirmed texts leave the scores low: move the threshold half way to where the prior puts it
    limit = min(0.0, float(np.quantile(u @ weights, 1 - prior)))
    return Model({name: float(w) for name, w in zip(names, weights)}, float(weights[-1]) - limit / 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, positives: int = 1500, unlabelled: int = 4000,
                   prior: float | None = None) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    ``labels`` has doc_id and toxic (0 or 1). Documents whose CRC-32 of the doc_id, as
    text, is divisible by 5 are held out: nothing is learned from them. Of the others,
    up to ``positives`` confirmed toxic texts and ``unlabelled`` texts, those with the
    smallest hashes of their ids, are used for training. ``prior`` is the share of toxic
    texts; by default that among the labels that may be used. Null and empty texts are
    scored too, as texts without words. Documents without a doc_id are never learned from.
    """
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = labels.where(~out & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = labels.agg(F.avg("toxic")).first()[0] or 0.01
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    confirmed = labels.where("toxic = 1").join(docs.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id")
    chosen = sampled(confirmed, "doc_id", positives)
    examples = [[row.text for row in frame.select("text").collect()] for frame in (
        texts.join(F.broadcast(chosen), "doc_id", "left_semi"), sampled(texts.where(~out), "doc_id", unlabelled))]
    model = docs.sparkSession.sparkContext.broadcast(tuple(train(*examples, prior)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = Model(*model.value), {}
        for batch in slices(batches):
            found = fitted.scores(as_text(batch["text"]), known)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(found, pa.float64())],
                                             ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.withColumn("held_out", out).mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
