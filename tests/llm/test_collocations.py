"""Phrases against a direct count of all word sequences, and transducers against plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from mercato.llm import collocations as module
from mercato.llm.collocations import collocations, cut_score
from mercato.llm.transducers import CountTransducer, summed_union


def direct_collocations(rows, min_count, longest, percent, top):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            for size in range(1, longest + 1):
                own.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, b in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * b >= percent * f[p[i:j]]}
        best = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("percent, longest", [(100, 5), (60, 4)])
def test_phrases_equal_a_direct_count(documents, monkeypatch, percent, longest):
    monkeypatch.setattr(module, "CHUNK_PHRASES", 7)
    monkeypatch.setattr(module, "RANGE_CHUNKS", 3)
    monkeypatch.setattr(module, "SHARD_WORDS", 300)
    rng = random.Random(3)
    words = ["New", "york", "the", "of", "a b", "É", "é", "don't", "x\x01", "city"]
    ends = [" ", "  ", "\t", " ", " ", " ", ", ", ".", "\n", "\r\n", "\x0b", ";"]
    rows = [(k, "".join(rng.choice(words[:4 + k % 7]) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None, "und"]))
            for k in range(120)]
    rows += [(200 + k, "the city of new york never sleeps", "en") for k in range(9)] + [(300, None, "en"), (301, "", None), (302, " . ", "fr")]
    found = collocations(documents(rows), min_count=4, longest=longest, absorbing_percent=percent, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = direct_collocations(rows, 4, longest, percent, 40)
    assert len(expected) > 60 and sorted(map(tuple, found.collect())) == expected


def test_nothing_to_count(documents):
    assert collocations(documents([])).collect() == []
    assert collocations(documents([(1, None, "en"), (2, "just a few words", None)])).collect() == []


def test_scores_of_huge_counts_are_exact(spark):
    a, n, left, right = 10**12 + 7, 10**15 + 1, 10**12 + 9, 3 * 10**12 + 1
    row = spark.range(1).selectExpr(f"{a}L as a", f"{n}L as n", f"{left}L as l", f"{right}L as r")
    assert row.select(cut_score(row["a"], row["n"], row["l"], row["r"])).first()[0] == 1000 * a * n // (left * right)


def test_transducers_keep_and_add_counts():
    rng = random.Random(5)
    tables = [{tuple(rng.choice([b"a", b"b", b"ab"]) for _ in range(rng.randrange(5))): rng.randrange(9) for _ in range(80)} for _ in range(3)]
    built = [CountTransducer.from_bytes(CountTransducer.of(sorted(t.items())).to_bytes()) for t in tables]
    assert [list(b) for b in built] == [sorted(t.items()) for t in tables]
    total = sum((Counter({p: n + 1 for p, n in t.items()}) for t in tables), Counter())
    assert [p for p, _ in summed_union(built)] == sorted(total)
    assert dict(summed_union(built)) == {p: sum(t.get(p, 0) for t in tables) for p in total}
    assert dict(built[0].compose(built[1])) == {p: n for p, n in tables[0].items() if p in tables[1]}
    assert len(built[0].states) < len(tables[0])  # endings are shared
    assert list(CountTransducer.of([])) == []
