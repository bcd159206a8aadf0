"""Finding benchmark passages in documents.

A window of as many words as a benchmark item slides over every document, and
the weighted similarity of five-word shingles decides.  Only windows that can
reach it are compared: a passage that is similar enough lacks few shingles of
its item, so it holds at least one of any few more.  The index has the
fingerprints of that many shingles of each item, those that the fewest items
share.  Equal shingles have equal fingerprints, so no passage is missed,
however long it is and wherever it was changed.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# The index first looks at this many bits of a fingerprint.
TABLE_BITS = 20
# Words handled at once; bounds the memory that long texts take.
CHUNK_WORDS = 60_000
ITEMS_AT_ONCE = 5_000

_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_SPACES).split()


def pair_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word with the one after it."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ (hashes[1:] >> np.uint64(29)) ^ hashes[1:]
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def window_prints(sums: np.ndarray, pairs: int) -> np.ndarray:
    """Fingerprints of all windows of ``pairs`` word pairs, from running sums of their packed votes.

    ``sums`` has eight rows; each of its 64-bit words counts eight bits'
    votes in a byte each, so a difference of two sums holds the votes of the
    window between them.  A bit is set if more than half of the pairs set it.
    """
    votes = sums[:, pairs:] - sums[:, :-pairs]
    votes += np.uint64(127 - pairs // 2) * _LANES  # over half: the byte's top bit is set
    votes >>= np.uint64(7)
    votes &= _LANES
    votes <<= _SHIFTS[:, None]
    return np.bitwise_or.reduce(votes, axis=0)


def running_votes(hashes: np.ndarray) -> np.ndarray:
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    np.cumsum((hashes >> _SHIFTS[:, None]) & _LANES, axis=1, out=sums[:, 1:])
    return sums


def similarity(one: list[bytes], other: Counter) -> float:
    """Weighted Jaccard similarity of shingles: the smaller over the larger counts."""
    mine = shingles(one)
    common = sum((mine & other).values())
    return common / max(mine.total() + other.total() - common, 1)


def shingles(words: list[bytes]) -> Counter:
    return Counter(shingle_list(words, SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else [tuple(words)] if words else [])


def shingle_list(words: list[bytes], length: int) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[k:] for k in range(length))))


def best_similarity(words: list[bytes], item: Counter, length: int, starts: list[int]) -> float:
    """The highest similarity to an item of all its windows that hold a shingle at one of ``starts``, which ascend.

    Windows have as many shingles as the item, each of ``length`` words; at
    the ends of the document they are cut, as the passage may be.
    """
    size = item.total()
    runs: list[list[int]] = []  # first and last start of neighbouring windows
    for start in starts:
        if runs and start - size <= runs[-1][1]:
            runs[-1][1] = start
        else:
            runs.append([start - size + 1, start])
    best = 0.0
    for first, last in runs:
        low = max(first, 0)
        near = shingle_list(words[low:last + size + length - 1], length)
        inside = dict.fromkeys(item, 0)
        common = end = 0
        for start in range(first - low, last - low + 1):
            while end < min(start + size, len(near)):
                if (new := near[end]) in inside:
                    common += inside[new] < item[new]
                    inside[new] += 1
                end += 1
            if start > 0 and (old := near[start - 1]) in inside:
                inside[old] -= 1
                common -= inside[old] < item[old]
            best = max(best, common / (size + end - max(start, 0) - common))
    return best


@dataclass
class ShingleIndex:
    """Fingerprints of the items' shingles of one length, with the items that have them."""

    length: int
    prints: np.ndarray  # ascending
    items: list[list[int]]
    table: np.ndarray  # whether a fingerprint ends in these bits

    @classmethod
    def of(cls, length: int, words: dict[int, list[bytes]]) -> ShingleIndex:
        lists = {item: shingle_list(own, length) for item, own in words.items()}
        shared = Counter(shingle for own in lists.values() for shingle in set(own))
        found: dict[int, set[int]] = {}
        for item, own in lists.items():
            prints = window_prints(running_votes(pair_hashes(words[item])), length - 1)
            may_lack = len(own) - math.ceil(SIMILARITY * len(own) - 1e-9)
            for k in sorted(range(len(own)), key=lambda k: shared[own[k]])[:may_lack + 1]:
                found.setdefault(int(prints[k]), set()).add(item)
        prints = np.array(sorted(found), np.uint64)
        table = np.zeros(1 << TABLE_BITS, bool)
        table[prints & np.uint64(len(table) - 1)] = True
        return cls(length, prints, [sorted(found[p]) for p in prints.tolist()], table)

    def search(self, sums: np.ndarray):
        """(start, items) of every shingle that the index has."""
        if sums.shape[1] < self.length:
            return
        windows = window_prints(sums, self.length - 1)
        starts = np.flatnonzero(self.table[windows & np.uint64(len(self.table) - 1)])
        places = np.searchsorted(self.prints, windows[starts]).clip(max=len(self.prints) - 1)
        same = self.prints[places] == windows[starts]
        for start, place in zip(starts[same].tolist(), places[same].tolist()):
            yield start, self.items[place]


@dataclass
class BenchmarkIndex:
    ids: list
    shingles: list[Counter]
    indexes: list[ShingleIndex]
    short: dict[bytes, list[int]]  # items of one word, by that word

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> BenchmarkIndex:
        words = [plain_words(t) for t in texts]
        groups: dict[int, dict[int, list[bytes]]] = {}
        short: dict[bytes, list[int]] = {}
        for item, own in enumerate(words):
            if len(own) == 1:
                short.setdefault(own[0], []).append(item)
            elif own:
                groups.setdefault(min(len(own), SHINGLE_WORDS), {})[item] = own
        return cls(ids, [shingles(w) for w in words], [ShingleIndex.of(n, g) for n, g in groups.items()], short)

    def matches(self, docs: list[list[bytes]]) -> list[dict[int, float]]:
        """The best similarity of each document to each item that it contains."""
        ends = np.cumsum([len(d) for d in docs]).tolist()
        words = [w for d in docs for w in d]
        best: list[dict[int, float]] = [{} for _ in docs]
        if len(words) > 1 and self.indexes:
            sums = running_votes(pair_hashes(words))
            for index in self.indexes:
                near: dict[tuple[int, int], list[int]] = {}
                for start, items in index.search(sums):
                    doc = bisect_right(ends, start)
                    if start + index.length <= ends[doc]:
                        for item in items:
                            near.setdefault((doc, item), []).append(start - ends[doc] + len(docs[doc]))
                for (doc, item), starts in near.items():
                    if (found := best_similarity(docs[doc], self.shingles[item], index.length, starts)) >= SIMILARITY:
                        best[doc][item] = found
        for word, items in self.short.items():
            for doc, own in enumerate(docs):
                if word in own:
                    best[doc] |= dict.fromkeys(items, 1.0)
        return best


def _blocks(texts: pd.Series):
    """Documents in runs of about CHUNK_WORDS words."""
    block, size = [], 0
    for text in texts:
        block.append(plain_words(text))
        size += len(block[-1])
        if size > CHUNK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _matches_in(text: Column, index: BenchmarkIndex) -> Column:

    @pandas_udf("array<struct<item_id: long, similarity: double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": index.ids[k], "similarity": s} for k, s in sorted(best.items())]
                          for block in _blocks(texts) for best in index.matches(block)], dtype=object)

    return search(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, kept: list[str]) -> DataFrame:
    """The benchmark items that each document contains.

    Returns the ``kept`` columns of ``docs`` and matches, an array of
    (item_id, similarity) that is empty for clean documents.  Items go to the
    tasks in blocks of ITEMS_AT_ONCE.  Null and empty documents and items
    match nothing; items under five words match as a whole; copies of an item
    each count.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).sort("item_id", "text").collect()
        found.append(_matches_in(F.col("text"), BenchmarkIndex.of([r["item_id"] for r in rows], [r["text"] for r in rows])))
    return docs.select(*kept, (F.concat(*found) if len(found) > 1 else found[0]).alias("matches"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, similarity."""
    matches = benchmark_matches(docs, benchmark, ["doc_id"])
    # A plain explode would have Spark filter on the array first, and so search every document twice.
    found = matches.select("doc_id", F.explode_outer("matches").alias("match"))
    return found.where("match is not null").select("doc_id", "match.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    columns = docs.columns
    return benchmark_matches(docs.withColumnRenamed("matches", "_matches"), benchmark,
                             [c if c != "matches" else "_matches" for c in columns]
                             ).where(F.size("matches") == 0).drop("matches").toDF(*columns)
