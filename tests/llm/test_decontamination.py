"""Benchmark passages in documents against a comparison of every window."""

from __future__ import annotations

import random

import numpy as np

from mercato.llm.decontamination import (
    SIMILARITY, contaminated_documents, pair_hashes, plain_words, running_votes, shingles, similarity, window_prints, without_benchmark)

ITEMS = "item_id long, text string"


def text_of(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def test_window_fingerprints_are_majority_votes():
    rng = random.Random(0)
    hashes = pair_hashes(plain_words(text_of(rng, 300)))
    for pairs in (1, 2, 17, 249):
        got = window_prints(running_votes(hashes), pairs)
        for k in (0, 7, len(got) - 1):
            window = [int(h) for h in hashes[k:k + pairs]]
            assert int(got[k]) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in window) > pairs)


def test_matches_equal_all_windows(spark, documents):
    rng = random.Random(4)
    items = {k: text_of(rng, rng.choice([2, 6, 15, 31, 60, 90, 400])) for k in range(30)}
    docs = []
    for k in range(150):
        words = text_of(rng, rng.randint(0, 300)).split()
        if k % 2:
            passage = items[rng.randrange(30)].split()
            if k % 3 == 0 and len(passage) > 50:
                passage[rng.randrange(len(passage))] = "changed"
            if k % 5 == 0 and len(passage) > 50:
                passage = passage[2:]
            at = rng.randint(0, len(words))
            words[at:at] = passage
        docs.append((k, " ".join(words).title() + "."))

    def best(text, item):
        words, own = plain_words(text), plain_words(item)
        return max((similarity(words[s:s + len(own)], shingles(own)) for s in range(max(1, len(words) - len(own) + 1))), default=0)

    expected = {(d, i) for d, text in docs for i, item in items.items() if best(text, item) >= SIMILARITY}
    got = contaminated_documents(documents(docs), spark.createDataFrame(list(items.items()), ITEMS)).collect()
    assert len(expected) > 60
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected


def test_odd_rows(spark, documents):
    item = "five little words and then some more of them to read"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, item), (None, "single")], ITEMS)
    docs = documents([(1, None), (2, ""), (3, f"Before {item.upper()}, after"), (4, "a single word"), (5, "clean"), (5, "clean"),
                      (6, "pad " * 70_000 + item)])
    got = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == {(3, 1), (3, 4), (4, None), (6, 1), (6, 4)}
    renamed = docs.withColumnRenamed("n_chars", "matches")
    kept = without_benchmark(renamed, benchmark)
    assert kept.columns == renamed.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5, 5]
    assert without_benchmark(docs, benchmark.limit(0)).count() == 7
    assert np.isclose(contaminated_documents(docs, benchmark).agg({"similarity": "min"}).first()[0], 1.0)


def test_documents_shorter_than_an_item(spark, documents):
    rng = random.Random(6)
    items = {n: plain_words(text_of(rng, n)) for n in (6, 15, 16, 19, 24, 59)}
    docs = [(n * 10 + cut, words[:-cut]) for n, words in items.items() for cut in (1, 2)] + [(n * 10 + 5, words[1:]) for n, words in items.items()]
    expected = {(d, n) for d, words in docs for n in items if similarity(words, shingles(items[n])) >= SIMILARITY}
    # Alone in its task, and beside others.
    for parts in (len(docs), 1):
        rows = documents([(d, b" ".join(words).decode()) for d, words in docs]).repartition(parts)
        got = contaminated_documents(rows, spark.createDataFrame([(n, b" ".join(w).decode()) for n, w in items.items()], ITEMS)).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == expected and (151, 15) in expected


def test_changed_passages_of_long_items(spark, documents):
    rng = random.Random(8)
    items = {n: text_of(rng, n).split() for n in (59, 200, 1000, 2000)}
    changed = {59: [28, 29], 200: range(90, 107), 1000: [*range(48), *range(952, 1000)], 2000: [*range(100), *range(1900, 2000)]}
    docs = []
    for n, words in items.items():
        for k in range(20):
            passage = [f"new{k}" if at in changed[n] else w for at, w in enumerate(words)]
            docs.append((n * 100 + k, " ".join([*text_of(rng, 50).split(), *passage, *text_of(rng, 50).split()])))
    got = contaminated_documents(documents(docs), spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], ITEMS)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(d, d // 100) for d, _ in docs}
