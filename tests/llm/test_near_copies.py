"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from mercato.llm.components import connected_components
from mercato.llm.near_copies import covering_masks, fingerprint_links, near_copy_groups, text_fingerprint, without_near_copies


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(nodes, linked):
    """Smallest reachable member of each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "ÉÀ É", "a b c d", "x " * 1000, "The cat sat on THE mat " * 30])
def test_fingerprint(text):
    assert text_fingerprint(None if text is None else text.encode(), 3) == plain_fingerprint(text)


def test_masks_cover_every_pair_of_positions():
    for radius in (1, 2, 3):
        masks = covering_masks(radius)
        rng = random.Random(radius)
        for _ in range(2000):
            positions = rng.sample(range(64), radius)
            assert any(all(not m >> p & 1 for p in positions) for m in masks)


def test_groups_equal_all_pairs(documents):
    rng = random.Random(7)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(400)) for _ in range(8)]
    texts = [None, "", "  ", "one", "One", *base]
    for text in base:
        for _ in range(12):  # edited copies, some of them edited again
            words = text.split()
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
            text = rng.choice([text, texts[-1]])
    rows = [(1000 - k, t) for k, t in enumerate(texts)]
    prints = {d: plain_fingerprint(t) for d, t in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = classes(prints, pairs)
    assert len(set(expected.values())) < len(expected) - 20
    got = near_copy_groups(documents(rows)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        d: (f"{prints[d]:016x}", expected[d]) for d in prints}


def test_many_near_fingerprints_keep_their_links(spark):
    """All values near one centre share most masks; they and a far value are linked as they should be."""
    values = [0] + [1 << a | 1 << b for a in range(20) for b in range(a)] + [(1 << 60) - 1]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {v: 0 for v in values[:-1]}


def test_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}


def test_one_document_of_each_group_stays(documents):
    docs = documents([(5, "same text here now"), (3, "same text here now"), (9, "something else entirely, quite different"),
                      (None, "a row without an id"), (4, None), (6, "")])
    assert sorted((r["doc_id"] for r in without_near_copies(docs).collect()), key=str) == [3, 4, 9, None]
    assert without_near_copies(docs).columns == docs.columns
    assert near_copy_groups(documents([])).collect() == []
