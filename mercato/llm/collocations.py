"""Phrases whose words stand together far more often than chance would put them.

A phrase is scored at its weakest cut: how much more often both parts meet
than they would if words were drawn at random.  All counts are exact and
cover all texts.

A phrase is only as frequent as its rarest word and pair of neighbours, so two
light passes count words and pairs by fingerprint, and only runs of frequent
ones are counted as phrases.  Shards of texts turn their sorted phrases into
count transducers; these are cut at common borders, united within each range
of phrases with their counts added up, and composed with the parts that the
phrases are cut into.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, groupby, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mercato.llm.shared import checkpointed, join_facts
from mercato.llm.transducers import CountTransducer, Phrase, summed_union

UNKNOWN = "und"
# Words that one shard counts together.
SHARD_WORDS = 5_000_000
# Phrases in one transducer of a shard, and such transducers in one range.
CHUNK_PHRASES = 2_000
RANGE_CHUNKS = 400
# Borders are taken from at most about so many transducers.
BORDER_SAMPLE = 50_000
FILTER_BITS = 25

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_MARKED = bytes.maketrans(_BREAKS + b"\t", b"." * len(_BREAKS) + b" ")


def marked_words(text: bytes | None) -> list[bytes]:
    """The words of ``text``, ASCII letters in lower case, with a full stop between its pieces and at its end."""
    return (text or b"").lower().translate(_MARKED).replace(b".", b" . ").split() + [b"."]


class Frequent:
    """Fingerprints of frequent words or pairs, in a fixed number of bits.

    It never misses one; where it takes a rare one for frequent, that one is
    counted for nothing and left out at the end.
    """

    def __init__(self, counts: DataFrame, min_count: int):
        """``counts`` holds (print, total), several rows a print."""
        often = counts.groupBy("print").agg(F.sum("total").alias("total")).where(F.col("total") >= min_count)
        places = often.select(F.explode(F.array("print", F.shiftrightunsigned("print", 32))).alias("place")).select(
            F.col("place").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("place"))
        words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
        self.bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)

    def has(self, prints: np.ndarray) -> np.ndarray:
        found = np.ones(len(prints), bool)
        for place in (prints, prints >> np.uint64(32)):
            place = place & np.uint64((1 << FILTER_BITS) - 1)
            found &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


class Shard:
    """Texts of one language as one array of word numbers, in which 0 parts their pieces."""

    def __init__(self, lang: str):
        self.lang = lang
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[b"."]  # is 0
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes | None) -> int:
        words = marked_words(text)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        return len(words)

    def close(self) -> None:
        self.ids = np.concatenate(self.texts)
        self.words = np.array([*self.numbers, None], object)[:-1]
        seed = xxh64_intdigest(self.lang)
        self.prints = np.fromiter(map(xxh64_intdigest, self.words, repeat(seed)), np.uint64, len(self.words))
        self.totals = np.bincount(self.ids, minlength=len(self.words))
        self.totals[0] = 0

    def pairs(self, words: Frequent) -> tuple[np.ndarray, np.ndarray]:
        """Places at which two frequent words are neighbours, and the fingerprints of these pairs."""
        usable = words.has(self.prints)
        usable[0] = False
        usable = usable[self.ids]
        starts = np.flatnonzero(usable[:-1] & usable[1:])
        one, other = self.prints[self.ids[starts]], self.prints[self.ids[starts + 1]]
        return starts, (one * np.uint64(0x9E3779B97F4A7C15) ^ other >> np.uint64(31) ^ other) * np.uint64(0xBF58476D1CE4E5B9)

    def phrases(self, words: Frequent, pairs: Frequent, longest: int) -> Iterator[tuple[Phrase, int]]:
        """(language, words...) with counts: all words together, frequent words, and runs of frequent pairs."""
        lang = self.lang.encode()
        yield (lang,), int(self.totals.sum())
        often = np.flatnonzero(words.has(self.prints) & (self.totals > 0))
        yield from (((lang, word), total) for word, total in zip(self.words[often], self.totals[often].tolist()))
        starts, prints = self.pairs(words)
        starts = starts[pairs.has(prints)]
        goes_on = np.zeros(len(self.ids) + longest, bool)
        goes_on[starts] = True
        ranks = self.ids[starts]
        for length in range(2, longest + 1):
            codes = ranks * len(self.words) + self.ids[starts + length - 1]
            _, first, ranks, totals = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            columns = [self.words[self.ids[starts[first] + k]] for k in range(length)]
            yield from (((lang, *phrase), total) for *phrase, total in zip(*columns, totals.tolist()))
            longer = goes_on[starts + length - 1]
            starts, ranks = starts[longer], ranks[longer]


def over_shards(texts: DataFrame, schema: str, result: Callable[[Shard], pd.DataFrame]) -> DataFrame:
    """``result`` of all texts (lang, text as bytes), some millions of words of one language at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards: dict[str, Shard] = {}
        size = 0

        def results() -> Iterator[pd.DataFrame]:
            for lang in list(shards):
                shard = shards.pop(lang)
                shard.close()
                yield result(shard)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in shards:
                    shards[lang] = Shard(lang)
                size += shards[lang].add(text)
                if size > SHARD_WORDS:
                    yield from results()
                    size = 0
        yield from results()

    return texts.mapInPandas(run, schema)


def frequent_words(texts: DataFrame, min_count: int) -> Frequent:
    def counts(shard: Shard) -> pd.DataFrame:
        return pd.DataFrame({"print": shard.prints.view(np.int64), "total": shard.totals})

    return Frequent(over_shards(texts, "print long, total long", counts), min_count)


def frequent_pairs(texts: DataFrame, words: Frequent, min_count: int) -> Frequent:
    def counts(shard: Shard) -> pd.DataFrame:
        prints, totals = np.unique(shard.pairs(words)[1], return_counts=True)
        return pd.DataFrame({"print": prints.view(np.int64), "total": totals})

    return Frequent(over_shards(texts, "print long, total long", counts), min_count)


def shard_transducers(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """(first, last, phrases): transducers of neighbouring phrases with their counts in one shard."""
    words = frequent_words(texts, min_count)
    pairs = frequent_pairs(texts, words, min_count)

    def transducers(shard: Shard) -> pd.DataFrame:
        entries = sorted(shard.phrases(words, pairs, longest))
        parts = [entries[k:k + CHUNK_PHRASES] for k in range(0, len(entries), CHUNK_PHRASES)]
        return pd.DataFrame({"first": [list(part[0][0]) for part in parts], "last": [list(part[-1][0]) for part in parts],
                             "phrases": [CountTransducer.of(part).to_bytes() for part in parts]})

    return checkpointed(over_shards(texts, "first array<binary>, last array<binary>, phrases binary", transducers))


def range_borders(shards: DataFrame) -> list[Phrase]:
    """Phrases that cut all phrases into ranges of about equal size."""
    chunks = shards.count()
    sample = shards.select("first").sample(min(1.0, BORDER_SAMPLE / max(chunks, 1)), seed=1).collect()
    firsts = sorted(tuple(map(bytes, row["first"])) for row in sample)
    ranges = max(chunks // RANGE_CHUNKS, min(chunks, shards.sparkSession.sparkContext.defaultParallelism))
    return sorted({firsts[len(firsts) * k // ranges] for k in range(1, ranges)}) if firsts else []


def united_counts(shards: DataFrame, borders: list[Phrase], min_count: int) -> DataFrame:
    """(range, phrases): one transducer a range with the total counts of its frequent phrases."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for *ends, data in zip(batch["first"], batch["last"], batch["phrases"]):
                low, high = (bisect_right(borders, tuple(map(bytes, end))) for end in ends)
                if low == high:
                    found.append((low, data))
                else:
                    parts = groupby(CountTransducer.from_bytes(data), lambda entry: bisect_right(borders, entry[0]))
                    found += [(number, CountTransducer.of(entries).to_bytes()) for number, entries in parts]
            yield pd.DataFrame(found, columns=["range", "phrases"])

    def unite(parts: pd.DataFrame) -> pd.DataFrame:
        summed = summed_union(map(CountTransducer.from_bytes, parts["phrases"]))
        # A language alone stands for all its words.
        often = CountTransducer.of((phrase, n) for phrase, n in summed if n >= min_count or len(phrase) == 1)
        return pd.DataFrame({"range": parts["range"][:1], "phrases": [often.to_bytes()]})

    schema = "range long, phrases binary"
    return checkpointed(shards.mapInPandas(cut, schema).groupBy("range").applyInPandas(unite, schema))


def phrase_cuts(counts: DataFrame, borders: list[Phrase]) -> DataFrame:
    """Each frequent phrase once for each part that a cut gives: its first words (side 0) or the rest (1).

    The range is that in which the part is counted.  One row a language has
    an empty phrase and the number of all its words.
    """
    schema = "lang binary, phrase binary, a long, words int, cut int, side int, part binary, range long"

    def cuts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["phrases"]:
                rows = []
                for (lang, *words), a in CountTransducer.from_bytes(data):
                    phrase = b" ".join(words)
                    if not words:
                        rows.append((lang, b"", a, 0, 0, 0, b"", -1))
                    for cut in range(1, len(words)):
                        for side, part in enumerate((words[:cut], words[cut:])):
                            rows.append((lang, phrase, a, len(words), cut, side, b" ".join(part), bisect_right(borders, (lang, *part))))
                yield pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")])

    return checkpointed(counts.mapInPandas(cuts, schema))


def part_counts(cuts: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, part, total) of all parts that phrases are cut into, found by composing transducers range by range."""

    def look_up(wanted: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        parts = CountTransducer.of((phrase, 0) for phrase in sorted(
            (lang, *part.split()) for lang, part in zip(wanted["lang"], wanted["part"])))
        found = [(lang, b" ".join(part), total) for data in known["phrases"]
                 for (lang, *part), total in CountTransducer.from_bytes(data).compose(parts)]
        return pd.DataFrame(found, columns=["lang", "part", "total"])

    parts = cuts.where("words > 0").select("range", "lang", "part").distinct()
    return checkpointed(parts.groupBy("range").cogroup(counts.groupBy("range")).applyInPandas(
        look_up, "lang binary, part binary, total long"))


def cut_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down, without overflow up to 38 digits."""
    a, n, left, right = (c.cast("decimal(18,0)") for c in (a, n, left, right))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (a * n).cast("decimal(34,0)"), left * right)


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, absorbing_percent: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` best phrases of each language of ``docs`` (lang, text): two to ``longest`` words, ``min_count`` times or more.

    Returns lang, rank, phrase, a (its count), l and r (the counts of its
    first and last part at the cut that scores lowest), n (all words of the
    language) and score.  Phrases do not cross punctuation or line breaks.
    A phrase goes if a longer one that contains it is at least
    ``absorbing_percent`` per cent as frequent.

    Null and empty texts add nothing, repeated rows count each time, and a
    null language counts as ``und``.  Ties go to the more frequent phrase,
    then by byte order.  An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    shards = shard_transducers(texts, min_count, longest)
    borders = range_borders(shards)
    counts = united_counts(shards, borders, min_count)
    cuts = phrase_cuts(counts, borders)
    known = checkpointed(join_facts(cuts.where("words > 0"), part_counts(cuts, counts), ["lang", "part"]))
    # The next longer phrases are enough: no longer one is more frequent than they are.
    absorbed = known.where("words > 2 and cut = if(side = 0, words - 1, 1)").where(
        F.col("a") * 100 >= F.col("total") * absorbing_percent).select("lang", F.col("part").alias("phrase")).distinct()
    phrases = known.groupBy("lang", "phrase", "a", "cut").agg(
        *[F.max(F.when(F.col("side") == side, F.col("total"))).alias(name) for side, name in enumerate("lr")])
    sizes = cuts.where("words = 0").select("lang", F.col("a").alias("n"))
    scored = join_facts(checkpointed(phrases.join(absorbed, ["lang", "phrase"], "left_anti")), sizes, ["lang"])
    score = cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = [F.desc("best.score"), F.desc("a"), "phrase"]
    # A language may have most phrases: parts of it are cut down first.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    heads = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = heads.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select(
        F.col("lang").cast("string"), "rank", F.col("phrase").cast("string"), "a", "best.l", "best.r", "n", "best.score")
