"""Restored spellings against all readings of the lattice, and toxicity scores on held-out labels.

Insults and disguised spellings in these texts are made up for the tests.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import groupby, product

import numpy as np
import pandas as pd
import pytest

from mercato.llm.restoring import AS_LETTER, SYMBOLS, Restorer, fit_restorer, letter_prices, letter_runs
from mercato.llm.toxicity import fit_toxicity_model, is_held_out, toxicity_scores
from mercato.sources.tables import read_table

TEXTS = ["you are an idiot and a moron", "the good books of the little town", "an idea that is odd", "Écoute la leçon", None, ""]


@pytest.fixture(scope="module")
def restorer():
    return Restorer(letter_prices(letter_runs(pd.Series(TEXTS * 5))))


def test_runs_are_counted_by_word():
    runs = letter_runs(pd.Series(["Ab ab, é", None]))
    names = Counter()
    for run in np.flatnonzero(runs):
        codes = [run // SYMBOLS ** k % SYMBOLS for k in (3, 2, 1, 0)]
        names["".join(chr(96 + c) if c else "_" for c in codes)] = int(runs[run])
    assert names == {"___a": 2, "__ab": 2, "_ab_": 2, "___e": 1, "__e_": 1}


def test_the_cheapest_of_all_readings_is_chosen(restorer):
    def price(parts):
        total, last = 0.0, 0
        for _, symbols, paid in parts:
            total += paid
            for symbol in symbols:
                if symbol or last:
                    total += restorer.prices[last * SYMBOLS + symbol]
                last = (last * SYMBOLS + symbol) % SYMBOLS ** 3 if symbol else 0
        return total + (restorer.prices[last * SYMBOLS] if last else 0.0)

    for spelling in ["1d10t", "b00k$", "m o r 0 n", "iiidiot", "100", "1t-1s", "g00d+", "!!", "a"]:
        lattice = [restorer.readings(sign, len(list(same))) for sign, same in groupby(spelling)]
        cheapest = min(product(*lattice), key=price)
        chosen = restorer.restore(spelling)
        options = [p for p in product(*lattice) if "".join(text for text, *_ in p) == chosen]
        assert min(map(price, options)) == pytest.approx(price(cheapest))


def test_disguised_words_are_restored(restorer):
    words = {"1d10t": "idiot", "m000r0n": "moron", "b00ks": "books", "t0wn": "town", "idiot": "idiot", "town": "town"}
    assert {w: restorer.restored(w) for w in words} == words
    assert restorer.joined("An I D I O T and a m.o.r.o.n") == "an idiot and a moron"
    assert restorer.joined(None) == "" and AS_LETTER > 0


def test_long_spellings_take_linear_time(restorer):
    assert len(restorer.restore("1a" * 20_000)) >= 20_000
    assert restorer.joined("- " * 50_000 + "." * 50_000).startswith("- -")


def test_held_out_labels_are_predicted(spark, root):
    docs, labels = read_table(spark, root.replace("sf0.01", "sf0.1"), "documents"), read_table(spark, root.replace("sf0.01", "sf0.1"), "labels")
    found = toxicity_scores(docs.withColumn("score", docs["n_chars"]), labels)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == docs.count()
    judged = found.where("held_out").join(labels.where("toxic is not null"), "doc_id").toPandas()
    right = judged["toxic"] == judged["predicted"]
    assert len(judged) > 500 and right[judged["toxic"] == 0].mean() > 0.99 and right[judged["toxic"] == 1].mean() > 0.9


def test_disguised_insults_score_like_plain_ones(spark, documents):
    rows = [(k, f"text {k} says you are an idiot" if k % 4 == 0 else f"text {k} says you are a friend") for k in range(400)]
    rows += [(1000, "so 1 d 1 0 t !"), (1001, "IDIIIOT"), (1002, "idiot"), (1003, "a friend"), (1004, None), (1005, ""), (None, "idiot"), (1003, "a friend")]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (5000, 1), (4, None)], "doc_id long, toxic int")
    scores = {}
    for row in toxicity_scores(documents(rows), labels).collect():
        scores.setdefault(row["doc_id"], []).append((row["score"], row["predicted"]))
    assert len({*scores[1000], *scores[1001], *scores[1002], *scores[None]}) == 1 and scores[1000][0][1] == 1
    assert len({*scores[1003], *scores[1004], *scores[1005]}) == 1 and scores[1003][0][1] == 0 and len(scores[1003]) == 2


def test_labels_of_held_out_documents_teach_nothing(spark, documents):
    rows = [(k, "bad words" if k % 2 else "good words") for k in range(200)]
    docs = documents(rows)
    labels = docs.select("doc_id", (docs["doc_id"] % 2).cast("int").alias("toxic"))
    turned = labels.select("doc_id", (labels["toxic"] == 1).cast("int").alias("toxic")).where(~is_held_out()).union(
        labels.where(is_held_out()).selectExpr("doc_id", "1 - toxic"))
    assert toxicity_scores(docs, labels).collect() == toxicity_scores(docs, turned).collect()


def test_nothing_to_learn_from(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(documents([]), none).collect() == []
    assert [(r["score"], r["predicted"]) for r in toxicity_scores(documents([(1, "text")]), none).collect()] == [(0.5, 1)]
    model = fit_toxicity_model(documents([(1, "text")]), spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert 0 <= next(model.scores(["text"])) < 0.5 and math.isfinite(model.offset)
    assert fit_restorer(documents([])).restore("1") in ("1", "i", "l")
