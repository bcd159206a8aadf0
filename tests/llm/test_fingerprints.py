"""Native fingerprints: edits, order of documents, and the search against all pairs."""

from __future__ import annotations

import hashlib
import random

from mercato.llm.fingerprints import edit_fingerprints, near_fingerprints, with_fingerprints, with_next_document


def test_edits_and_next_documents(documents):
    rng = random.Random(2)
    ids = rng.sample(range(-10_000, 50_000), 60) + [0, 2047, 2048, 4096]
    texts = {d: " ".join(rng.choice(["là", "the", "of", "cat", "dog"]) + str(rng.randrange(40)) for _ in range(rng.randint(1, 80)))
             for d in dict.fromkeys(ids)}
    texts |= {0: None, 2047: "", 2048: "x", 4096: texts[ids[0]]}
    order = sorted(texts, reverse=True)
    found = {r["doc_id"]: r for r in edit_fingerprints(documents(list(texts.items()))).collect()}
    assert set(found) == set(texts)
    for doc, following in zip(order, order[1:] + order[:1]):
        text, other = texts[doc] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        row = found[doc]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        one, two, three = (int(x, 16) for x in (row["fingerprint"], row["edited_fingerprint"], found[following]["fingerprint"]))
        assert row["near_edited"] == 1 - (one ^ two).bit_count() / 128
        assert row["near_next"] == 1 - (one ^ three).bit_count() / 128
    assert found[ids[0]]["fingerprint"] == found[4096]["fingerprint"]
    assert edit_fingerprints(documents([])).collect() == []
    only = edit_fingerprints(documents([(3, "just one here")])).first()
    assert only["near_next"] == 1.0


def test_next_document_across_many_slices(documents):
    rng = random.Random(3)
    for width in (200, 60_000, 2 ** 63 - 1):  # dense, loose and hashed ids
        ids = sorted({rng.randrange(-width, width) for _ in range(150)} | {0, width}, reverse=True)
        rows = with_next_document(documents([(d, f"text {d}") for d in ids]), slice_rows=4).collect()
        assert {(r["doc_id"], r["next_id"], r["next_text"]) for r in rows} == {
            (a, b, f"text {b}") for a, b in zip(ids, ids[1:] + ids[:1])}
        assert len(rows) == len(ids)


def test_search_finds_every_near_fingerprint(spark):
    rng = random.Random(5)
    prints = []
    for k in range(120):
        value = rng.getrandbits(128) if k % 4 == 0 else value ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 4)))
        prints.append((k, value))
    signed = [(k, *(h - (1 << 64) if h >> 63 else h for h in (v >> 64, v & (1 << 64) - 1))) for k, v in prints]
    table = spark.createDataFrame(signed + [(None, None, None)], "doc_id long, high long, low long")
    got = {tuple(r) for r in near_fingerprints(table.where("doc_id % 3 = 0"), table).collect()}
    assert got == {(a, b, (u ^ v).bit_count()) for a, u in prints if a % 3 == 0 for b, v in prints if (u ^ v).bit_count() <= 3}


def test_pairs_weigh_as_often_as_they_occur(documents):
    rows = {r["doc_id"]: (r["high"], r["low"]) for r in with_fingerprints(
        documents([(1, "a " * 50 + "c d"), (2, "A " * 50), (3, None), (4, " \n")]), ["doc_id"]).collect()}
    assert rows[1] == rows[2] and rows[3] == rows[4] == (0, 0)
