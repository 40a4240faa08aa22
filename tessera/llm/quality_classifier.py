"""Text quality with a support vector machine over naive Bayes features.

A text is the set of its hashed byte n-grams, and of n-grams over the course of its words (each
word is new, or repeats the one before).  Every indicator is scaled by the log ratio of how often
good and bad texts have it, and a linear hinge-loss model is fitted on top by dual coordinate
descent.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_text
from tessera.llm.ngrams import mark_ngrams
from tessera.llm.sampling import bounded_sample

_SLOTS = 1 << 17


def _indicators(text: bytes | None, marks: np.ndarray) -> np.ndarray:
    marks[:] = False
    words = (text or b"").split()
    mark_ngrams(text or b"", (1, 3), marks)
    repeats = bytes(map(eq, words, words[1:]))
    mark_ngrams(repeats, (2, 4), marks)
    return np.flatnonzero(marks)


class NaiveBayesSvm:
    """Linear model over sets of features; a positive margin means label 1."""

    def __init__(self, texts: list[bytes], labels: list[int], smooth: float = 1.0, cost: float = 1.0, rounds: int = 20):
        marks = np.zeros(_SLOTS, bool)
        sets = [_indicators(t, marks) for t in texts]
        counts = np.full((2, _SLOTS), smooth)
        for features, label in zip(sets, labels, strict=True):
            counts[label, features] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

        signs = np.where(np.array(labels) == 1, 1.0, -1.0)
        rows = [ratio[f] / max(1, len(f)) ** 0.5 for f in sets]
        squares = [float(r @ r) + 1.0 for r in rows]
        weights, bias, alphas = np.zeros(_SLOTS), 0.0, np.zeros(len(sets))
        rng = np.random.default_rng(0)
        for _ in range(rounds):
            for i in rng.permutation(len(sets)):
                slope = signs[i] * (weights[sets[i]] @ rows[i] + bias) - 1
                new = min(max(alphas[i] - slope / squares[i], 0.0), cost)
                step = (new - alphas[i]) * signs[i]
                if step:
                    weights[sets[i]] += step * rows[i]
                    bias += step
                    alphas[i] = new
        self._weights, self._bias = (weights * ratio).astype(np.float32), bias

    def margins(self, texts: list[bytes | None]) -> np.ndarray:
        marks = np.zeros(_SLOTS, bool)
        sets = (_indicators(t, marks) for t in texts)
        return np.array([self._weights[f].sum() / max(1, len(f)) ** 0.5 + self._bias for f in sets], float)


def score_quality(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    per_label: int = 1500,
) -> DataFrame:
    """Quality of every whole text: the key, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``labels`` names the rows of ``df`` to learn from, with label 1 or 0.  The model is fitted on at
    most ``per_label`` keys of each, picked by a hash of the key; a null label, key or text is no
    example.  Null and empty texts are scored like any other, by the model's bias.  Without examples
    of both labels every score is 0.5.
    """
    usable = labels.select(key, label).where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    chosen = bounded_sample(usable, label, per_label, F.xxhash64(key, F.lit(5)))
    # Only the few chosen keys meet the texts, so no text is shuffled.
    kind = df.schema[key].dataType.simpleString()
    picked = df.sparkSession.createDataFrame([(r[key], int(r[label])) for r in chosen], f"_key {kind}, _label int")
    texts = df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where(F.col(text).isNotNull())
    rows = sorted(texts.join(F.broadcast(picked), "_key").collect())
    known = [r["_label"] for r in rows]
    model = NaiveBayesSvm([r["_text"].encode() for r in rows], known) if len(set(known)) == 2 else None
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def run(texts):
            margins = np.zeros(len(texts)) if model is None else model.margins(texts)
            scores = 1 / (1 + np.exp(np.clip(-2 * margins, -500, 500)))
            return scores, (scores >= 0.5).astype(np.int32)

        return run

    return map_text(df, text, {key: key}, make, "score double, predicted int")
