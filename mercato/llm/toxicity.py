"""Toxicity scores of texts, read after disguised spellings are undone.

Labelled texts show which words toxic ones have far more often than others.
A text's score follows from the restored words that it has of these, through
a logistic curve fitted on the same labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.llm.restoring import LETTERS, Restorer, fit_restorer
from mercato.llm.shared import checkpointed

THRESHOLD = 0.3
# Labelled texts to learn from, at most.
SAMPLE_ROWS = 30_000
# Toxic texts that must have a word before it can tell anything.
MIN_TEXTS = 4
# Restored spellings kept in memory by a task.
KNOWN_SPELLINGS = 300_000


class RestoredWords(dict):
    """The words behind each spelling, restored when first asked for; only those in ``wanted``, if given."""

    def __init__(self, restorer: Restorer, wanted: Iterable[str] | None = None):
        super().__init__()
        self.restorer = restorer
        self.wanted = None if wanted is None else frozenset(wanted)

    def __missing__(self, spelling: str) -> frozenset[str]:
        words = frozenset(LETTERS.findall(self.restorer.restored(spelling)))
        found = self[spelling] = words if self.wanted is None else words & self.wanted
        return found

    def of(self, text: str | None) -> set[str]:
        if len(self) > KNOWN_SPELLINGS:
            self.clear()
        spellings = set(self.restorer.joined(text).split())
        return set().union(*filter(None, map(self.__getitem__, spellings)))


@dataclass
class ToxicityModel:
    restorer: Restorer
    weights: dict[str, float]
    offset: float
    slope: float

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        words = RestoredWords(self.restorer, self.weights)
        for text in texts:
            yield 1 / (1 + math.exp(-self.offset - self.slope * math.fsum(map(self.weights.get, words.of(text)))))


def word_weights(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Weights of telling words, from how many ``toxic`` and ``clean`` texts have each (word, k1, k0).

    A word tells if chance would hardly give any of the words tried so uneven
    counts.  Its weight is a cautious estimate of its log odds.
    """
    k1, k0 = counts["k1"].to_numpy(float), counts["k0"].to_numpy(float)
    share = (k1 + k0) / (toxic + clean)
    surprise = 2 * (k1 * np.log(k1 / (toxic * share)) + k0 * np.log(np.maximum(k0, 1) / (clean * share)))
    odds = np.log((k1 + 0.5) / (toxic - k1 + 0.5)) - np.log((k0 + 0.5) / (clean - k0 + 0.5))
    doubt = np.sqrt(sum(1 / (k + 0.5) for k in (k1, toxic - k1, k0, clean - k0)))
    weights = odds - doubt
    telling = (surprise > 2 * math.log(len(counts) + 1)) & (weights > 1)
    return dict(zip(counts["word"][telling], weights[telling].tolist()))


def logistic_curve(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the logistic curve that fits the labels, which count as slightly uncertain."""
    positive = toxic.sum()
    target = np.where(toxic, (positive + 1) / (positive + 2), 1 / (len(toxic) - positive + 2))
    inputs = np.stack([np.ones(len(sums)), sums], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (target - chance) - 1e-3 * curve
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve += step / max(1.0, np.abs(step).max())
    return float(curve[0]), float(curve[1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    The letter model counts all texts.  Words are learned from at most
    ``sample_rows`` labelled ones, the same in every run; equal texts count
    once.  If all labels are alike, nothing can be told and all scores are
    near 0, or near 1 if all texts are toxic.
    """
    restorer = fit_restorer(docs)
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("is_toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    @pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        words = RestoredWords(restorer)
        return texts.map(lambda text: list(words.of(text)))

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("is_toxic").alias("is_toxic"))
    sample = checkpointed(texts.select(F.monotonically_increasing_id().alias("id"), "is_toxic", words_of("text").alias("words")))
    sizes = dict(sample.groupBy("is_toxic").count().collect())
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    words = sample.select("id", "is_toxic", F.explode("words").alias("word"))
    weights: dict[str, float] = {}
    if toxic and clean:
        counts = words.groupBy("word").agg(F.count_if("is_toxic").alias("k1"), F.count_if(~F.col("is_toxic")).alias("k0"))
        weights = word_weights(counts.where(F.col("k1") >= MIN_TEXTS).toPandas(), toxic, clean)

    @pandas_udf("double")
    def weight(own: pd.Series) -> pd.Series:
        return own.map(lambda found: math.fsum(weights.get(word, 0.0) for word in found)).astype(float)

    sums = sample.select(weight("words").alias("sum"), "is_toxic").toPandas()
    return ToxicityModel(restorer, weights, *logistic_curve(sums["sum"].to_numpy(float), sums["is_toxic"].to_numpy(bool)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of ``text``, 0 to 1; null and empty texts get that of a text without telling words."""

    @pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.scores(texts)), dtype=float)

    return scores(text)


def is_held_out() -> Column:
    """Whether the labels of a document are kept from the model: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, repeated rows included.

    Learns from the labels of documents that are not held out.  Null texts
    count as empty; other columns are ignored.  An empty table gives an empty
    result, and without labels all scores are 0.5.
    """
    model = fit_toxicity_model(docs, labels.where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
