"""Quality rules as a short-circuit cascade.

A text is kept if it breaks no rule, so the order of the rules changes the work but not the
result.  Each rule's cost and the share of texts it rejects are measured on a sample; the rules
then run in order of rejections per second, and a text meets no rule after the first that it breaks.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_text
from tessera.llm.sampling import bounded_sample

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_WINDOW = 5
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]").findall
#: Runs of letters, digits and the signs of base64.
_ENCODED = re.compile(rb"[A-Za-z0-9+/=_-]+").findall
_LETTERS = re.compile(r"[^\W\d_]").findall
#: Letters with the vowel signs and accents that belong to them.
_WRITTEN = regex.compile(r"[\p{L}\p{M}]").findall


def _mostly_symbols(text: bytes, words: list[bytes]) -> bool:
    """More than one symbol character for every five words."""
    return 5 * (len(text) - len(text.translate(None, _SYMBOLS))) > len(words)


def _mostly_capitals(text: bytes, words: list[bytes]) -> bool:
    """Three capitals or more among five Latin letters."""
    text = text.decode()
    return 5 * len(_CAPITALS(text)) >= 3 * max(1, len(_LETTERS(text)))


def _few_letters(text: bytes, words: list[bytes]) -> bool:
    """Fewer letters, signs that belong to letters included, than half of the characters in words."""
    text, characters = text.decode(), len(b"".join(words).decode())
    return 2 * len(_LETTERS(text)) < characters and 2 * len(_WRITTEN(text)) < characters


def _stuttering(text: bytes, words: list[bytes]) -> bool:
    """A third of the words or more repeat the word before."""
    return 3 * sum(a == b for a, b in zip(words, words[1:], strict=False)) >= len(words)


def _endless_words(text: bytes, words: list[bytes]) -> bool:
    """Over forty characters per word in unbroken runs as long as that: encoded data, or Latin text without spaces.

    Scripts that are written without spaces have no such runs.
    """
    runs = (len(run) for word in words if len(word) > 40 for run in _ENCODED(word))
    return sum(n for n in runs if n > 40) > 40 * len(words)


#: Each rule tells whether it rejects a text, given as UTF-8 bytes and as its words.
RULES: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "symbols": _mostly_symbols,
    "capitals": _mostly_capitals,
    "letters": _few_letters,
    "stutter": _stuttering,
    "endless": _endless_words,
}


def order_rules(rules: dict[str, Callable], texts: list[bytes]) -> list[str]:
    """Names of the rules, those first that reject most texts for the time they take."""
    split = [(t, t.split()) for t in texts]
    worth = {}
    for name, rejects in rules.items():
        start = time.perf_counter()
        rejected = sum(rejects(*x) for x in split)
        worth[name] = (rejected + 0.5) / (time.perf_counter() - start + 1e-6)
    return sorted(rules, key=worth.get, reverse=True)


def repeated_words(words: list[bytes], window: int = _WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    runs = list(zip(*[words[i:] for i in range(window)], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    starts = np.fromiter((counts[r] > 1 for r in runs), bool, len(runs))
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + len(runs)] |= starts
    return int(covered.sum())


def measure(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE).decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge_quality(
    df: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 10, most_repeated: int = 20,
    rules: dict[str, Callable[[bytes, list[bytes]], bool]] | None = None, sample_rows: int = 500, keep: dict[str, str] | None = None,
) -> DataFrame:
    """Measures of every whole text and whether it is kept, one row per row of ``df``.

    Columns: the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in runs of five that occur twice or
    more), ``base_failed`` (fewer than ``least_words`` words, or more than ``most_repeated`` percent
    of them repeated) and ``kept``.  Null, empty and blank texts have no words and so fail.  The
    cascade is ordered on at most ``sample_rows`` texts; that order never changes a verdict.  ``keep`` names
    further columns of the result and the columns of ``df`` that they hold.
    """
    rules = RULES if rules is None else rules
    texts = df.select(key, text).where(F.col(text).isNotNull()).withColumn("_all", F.lit(0))
    sample = bounded_sample(texts, "_all", sample_rows, F.xxhash64(key, F.lit(9)))
    cascade = [rules[name] for name in order_rules(rules, [r[text].encode() for r in sample])]

    def make():
        def judge(text):
            text = text or b""
            words = text.split()
            measures = measure(text, words)
            failed = len(words) < least_words or 100 * measures[4] > most_repeated * len(words)
            return *measures, failed, not failed and not any(rejects(text, words) for rejects in cascade)

        return lambda texts: list(zip(*map(judge, texts), strict=True))

    return map_text(
        df, text, {key: key, **(keep or {})}, make,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean",
    )
