"""Undoing disguised spellings: letters written as digits or signs, spaced out or repeated.

A disguised spelling is read as the output of a noisy channel.  Each character
run has a few readings, which form a lattice; the Viterbi path through it, by
the price of each reading and a letter model of the corpus, is the likeliest
original.  The letter model counts runs of four letters over all texts.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
# Letters that digits and signs commonly stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Signs that may part the letters of a spaced-out word.
SPACERS = " .-_*"

# Prices of readings, as negative log chances.
AS_LETTER = 1.0
AS_SIGN = 3.0
NO_SPACE = 1.0
FEWER = 1.0

_SIGNS = re.escape("".join(STANDS_FOR))
_UNIT = rf"(?:[^\W_]|[{_SIGNS}])"
SPACED_OUT = re.compile(rf"(?<![^\W_]){_UNIT}(?:[ .\-_*]++{_UNIT}){{2,}}(?![^\W_])")
DISGUISED = re.compile(rf"[{_SIGNS}]|([^\W\d_])\1\1|[^\W\d_][.\-_*]+[^\W\d_]")

# Symbols of the letter model: 0 for the end of a word, 1 to 26 for a to z with or without accents, 27 for other letters.
SYMBOLS = 28
_HISTORY = SYMBOLS ** 3


@lru_cache(4096)
def _symbol(letter: str) -> int:
    base = ord(unicodedata.normalize("NFKD", letter)[0]) - 96
    return base if 1 <= base <= 26 else 27


_TABLE = np.array([0 if code == 0 else _symbol(chr(code)) for code in range(0x250)], np.int64)


def letter_runs(texts: pd.Series) -> np.ndarray:
    """How often each run of four symbols occurs in the words of ``texts``."""
    words: Counter = Counter()
    for text in texts:
        words.update(LETTERS.findall((text or "").lower()))
    points = np.frombuffer("".join(f"\0\0\0{word}" for word in [*words, ""]).encode("utf-32-le", "replace"), np.uint32)
    symbols = np.where(points < len(_TABLE), _TABLE[np.minimum(points, len(_TABLE) - 1)], 27)
    weights = np.repeat([*words.values(), 0], [*(len(word) + 3 for word in words), 3])
    places = np.flatnonzero((symbols[2:-1] > 0) | (symbols[3:] > 0))  # not between two words
    runs = ((symbols[places] * SYMBOLS + symbols[places + 1]) * SYMBOLS + symbols[places + 2]) * SYMBOLS + symbols[places + 3]
    return np.bincount(runs, weights[places], SYMBOLS ** 4).astype(np.int64)


def letter_prices(runs: np.ndarray) -> array:
    """The price of each symbol after the three before it, smoothed by how varied shorter histories go on."""
    counts = runs.reshape((SYMBOLS,) * 4)
    chances = np.full(SYMBOLS, 1 / SYMBOLS)
    for unused in (3, 2, 1, 0):
        own = counts.sum(axis=tuple(range(unused)))
        kinds = np.maximum((own > 0).sum(axis=-1, keepdims=True), 1)
        chances = (own + kinds * chances) / (own.sum(axis=-1, keepdims=True) + kinds)
    return array("f", -np.log(chances.ravel()))


class Restorer:
    """Restores disguised spellings in lower-case text by the letter model ``prices``."""

    def __init__(self, prices: array):
        self.prices = prices

    def readings(self, sign: str, times: int) -> list[tuple[str, list[int], float]]:
        """What ``times`` equal characters may stand for: (text, its symbols, price)."""
        if sign.isalpha():
            symbol = _symbol(sign)
            shorter = range(1, min(times, 3))
            return [(sign * times, [symbol] * times, 0.0), *((sign * n, [symbol] * n, FEWER) for n in shorter)]
        found = [(letter * n, [_symbol(letter)] * n, AS_LETTER) for letter in STANDS_FOR.get(sign, "") for n in range(1, min(times, 2) + 1)]
        found.append((sign * times, [0], AS_SIGN if found else 0.0))
        if sign in SPACERS:
            found.append(("", [], NO_SPACE))
        return found

    def restore(self, spelling: str) -> str:
        """The likeliest original of one spelling."""
        best: dict[int, tuple[float, tuple]] = {0: (0.0, ())}  # by the last three symbols: price and path
        for sign, same in groupby(spelling):
            after: dict[int, tuple[float, tuple]] = {}
            readings = self.readings(sign, len(list(same)))
            for start, (paid, path) in best.items():
                for text, symbols, price in readings:
                    total, last = paid + price, start
                    for symbol in symbols:
                        if symbol:
                            total += self.prices[last * SYMBOLS + symbol]
                            last = (last * SYMBOLS + symbol) % _HISTORY
                        elif last:  # the end of a word
                            total += self.prices[last * SYMBOLS]
                            last = 0
                    if last not in after or total < after[last][0]:
                        after[last] = (total, (path, text))
            best = after
        last = min(best, key=lambda last: best[last][0] + (self.prices[last * SYMBOLS] if last else 0.0))
        path = best[last][1]
        texts = []
        while path:
            path, text = path
            texts.append(text)
        return "".join(reversed(texts))

    def joined(self, text: str | None) -> str:
        """``text`` in lower case with spaced-out words joined."""
        return SPACED_OUT.sub(lambda spot: self.restore(spot[0]), (text or "").lower())

    def restored(self, token: str) -> str:
        return self.restore(token) if DISGUISED.search(token) else token


def fit_restorer(docs: DataFrame) -> Restorer:
    """A restorer whose letter model counts all words of ``docs`` (text); the driver gets at most 28**4 counts."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = letter_runs(batch["text"])
            found = np.flatnonzero(totals)
            yield pd.DataFrame({"run": found, "total": totals[found]})

    found = docs.select("text").mapInPandas(runs, "run long, total long").groupBy("run").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(SYMBOLS ** 4, np.int64)
    totals[found["run"].to_numpy(np.int64)] = found["total"]
    return Restorer(letter_prices(totals))
