"""Language identification with a string kernel.

Two texts are as alike as the n-grams of one to three bytes that they share, relative to how many
each has (a blended-spectrum presence kernel).  A few landmark texts stand for the whole space
(Nyström), and ridge regression learns one score for each language against the rest.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_text
from tessera.llm.ngrams import mark_ngrams
from tessera.llm.sampling import bounded_sample

LENGTHS = (1, 2, 3)
_SLOTS = 1 << 16
_ROWS = 256
_LETTER = regex.compile(r"\p{L}").search


def _presence(texts: list[bytes | None], columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the given n-grams each text has, and the square root of how many it has in all."""
    found, sizes = np.empty((len(texts), len(columns)), np.float32), np.empty(len(texts), np.float32)
    marks = np.zeros(_SLOTS, bool)
    for i, text in enumerate(texts):
        marks[:] = False
        mark_ngrams((text or b"").lower(), LENGTHS, marks)
        found[i] = marks[columns]
        sizes[i] = max(1, np.count_nonzero(marks)) ** 0.5
    return found, sizes


class KernelClassifier:
    """One-versus-rest kernel ridge regression over landmark texts."""

    def __init__(self, texts: list[bytes], labels: list[str], landmarks: int = 96, ridge: float = 1e-3):
        self.labels = sorted(set(labels))
        # Texts come grouped by label; evenly spaced ones give every label its share of landmarks.
        chosen = [texts[i] for i in np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int)]
        every, sizes = _presence(chosen, np.arange(_SLOTS))
        self._columns = np.flatnonzero(every.any(axis=0))
        self._landmarks = (every[:, self._columns] / sizes[:, None]).T.copy()
        values, vectors = np.linalg.eigh(self._landmarks.T.astype(float) @ self._landmarks)
        good = values > 1e-6 * values.max()
        to_space = vectors[:, good] / np.sqrt(values[good])
        space = np.vstack([self._kernel(texts[i : i + _ROWS]) for i in range(0, len(texts), _ROWS)]) @ to_space
        wanted = np.where(np.array(labels)[:, None] == np.array(self.labels), 1.0, -1.0)
        self._offset = wanted.mean(axis=0)
        centre = space.mean(axis=0)
        inner = (space - centre).T @ (space - centre) + ridge * len(texts) * np.eye(space.shape[1])
        weights = np.linalg.solve(inner, (space - centre).T @ (wanted - self._offset))
        self._offset = self._offset - centre @ weights
        self._weights = to_space @ weights

    def _kernel(self, texts: list[bytes | None]) -> np.ndarray:
        found, sizes = _presence(texts, self._columns)
        return (found @ self._landmarks) / sizes[:, None]

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text and label, how surely the text has the label, from 0 to 1."""
        parts = [self._kernel(texts[i : i + _ROWS]) @ self._weights for i in range(0, len(texts), _ROWS)]
        return (np.clip(np.vstack(parts) + self._offset, -1, 1) + 1) / 2


def identify_languages(
    df: DataFrame, learn_from: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    per_language: int = 300, landmarks: int = 96, keep: dict[str, str] | None = None,
) -> DataFrame:
    """Language of every whole text: the key, ``lang_pred`` and ``score`` (0 to 1), one row per row of ``df``.

    The model is fitted on at most ``per_language`` rows of ``learn_from`` for each language, picked
    by a hash of the key; rows without a language or text are no examples.  A text that is null or
    has no letter gets ``und`` and score 0, and so does every text if there is nothing to learn from.
    ``keep`` names further columns of the result and the columns of ``df`` that they hold.
    """
    usable = learn_from.select(key, text, lang).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = bounded_sample(usable, lang, per_language, F.xxhash64(key, F.lit(3)))
    rows.sort(key=lambda r: r[lang])
    model = KernelClassifier([r[text].encode() for r in rows], [r[lang] for r in rows], landmarks) if rows else None
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        classifier = shared.value

        def run(texts):
            if classifier is None:
                return ["und"] * len(texts), np.zeros(len(texts))
            scores = classifier.scores(texts)
            letters = np.array([t is not None and _LETTER(t.decode()) is not None for t in texts])
            best = scores.argmax(axis=1)
            names = [classifier.labels[i] if ok else "und" for i, ok in zip(best, letters, strict=True)]
            return names, np.where(letters, scores.max(axis=1), 0.0)

        return run

    return map_text(df, text, {key: key, **(keep or {})}, make, "lang_pred string, score double")
