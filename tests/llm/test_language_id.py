"""Language identification: the forward pass against all segmentations, and held-out accuracy."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from mercato.llm.language_id import LONGEST, LanguageModel, PieceTrie, by_length, forward, letter_words, log_chances, with_language
from mercato.sources.tables import read_table


def test_forward_sums_all_segmentations():
    pieces = ["▁a", "▁", "a", "b", "ab", "ba", "▁ab", "bab"]
    trie = PieceTrie.of(pieces)
    rng = np.random.default_rng(0)
    chances = np.where(trie.is_piece[:, None], rng.random((len(trie.is_piece), 2)), 0)

    def chance(piece, language):
        node = np.zeros(1, np.int64)
        for letter in piece:
            node = trie.step(node, np.array([ord(letter)]))
            if node[0] < 0:
                break
        if node[0] >= 0 and trie.is_piece[node[0]]:
            return chances[node[0], language]
        return chances[1, language] if len(piece) == 1 else 0.0

    words = ["a", "ab", "abab", "abxba", "bbbb"]
    for rows, letters in by_length(words):
        sums = forward(trie, chances, letters)[0][-1]
        for row, own in zip(rows, sums):
            word = "▁" + words[row]
            for language in (0, 1):
                total = 0.0
                for n in range(len(word)):
                    for cuts in combinations(range(1, len(word)), n):
                        parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
                        total += np.prod([chance(p, language) for p in parts])
                assert own[language] == pytest.approx(total)


def test_long_words_are_scored_over_all_segmentations():
    trie = PieceTrie.of(["▁a", "▁", "a", "b", "ab", "babab", "abbaabba"])
    rng = np.random.default_rng(1)
    chances = np.where(trie.is_piece[:, None], rng.random((len(trie.is_piece), 2)) * [[1e-8, 1e-3]], 0)
    words = ["ab" * 300, "ba" * 300, "abbaabba" * 75, "ab" * 3]
    for rows, letters in by_length(words):
        expected = np.full((letters.shape[1] + 1, len(rows), 2), -np.inf)
        expected[0] = 0
        for start, end, at, nodes in trie.spans(letters):
            expected[end, at] = np.logaddexp(expected[end, at], expected[start, at] + np.log(chances[nodes]))
        assert np.allclose(log_chances(trie, chances, letters), expected[-1])


def test_numerals_are_no_letters():
    assert letter_words("½ ² ① Ⅷ 12 _") == letter_words(None) == []
    assert letter_words("L'été x² 漢字") == ["l", "été", "x", "漢字"]


def test_held_out_documents_are_told_apart(spark, root):
    docs = read_table(spark, root, "documents")
    found = with_language(docs.withColumnRenamed("n_chars", "score")).where("crc32(cast(doc_id as string)) % 5 = 0").collect()
    right = [r["lang"] == r["lang_pred"] for r in found if r["lang"]]
    assert len(right) > 100 and np.mean(right) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts(documents):
    english, french = "the cat and the dog of the house", "le chat et les chiens de la maison"
    docs = documents([(k, english, "en") for k in range(40)] + [(k, french, "fr") for k in range(40, 80)] + [
        (100, None, "en"), (101, "", "fr"), (102, "12 + 34 = 46!", "en"), (103, "THE HOUSE", None), (104, "maison" * 5000, None),
        (105, "\U0001f600 漢字", None), (106, "½ ² ①", "en")])
    found = {r["doc_id"]: r for r in with_language(docs, rows_per_language=30).collect()}
    assert [found[k]["lang_pred"] for k in range(100, 105)] == ["und", "und", "und", "en", "fr"]
    assert found[106]["lang_pred"] == "und"
    assert found[105]["lang_pred"] in ("en", "fr") and found[100]["score"] == 0
    assert len("maison" * 5000) > LONGEST


def test_without_labels_nothing_is_known(documents):
    assert [(r["lang_pred"], r["score"]) for r in with_language(documents([(1, "some text")])).collect()] == [("und", 0.0)]
    assert with_language(documents([])).collect() == []


def test_long_texts_are_added_up_in_chunks(monkeypatch):
    trie = PieceTrie.of(["▁", "a", "b"])
    chances = np.where(trie.is_piece[:, None], [[0.3, 0.2]], 0) * np.linspace(0.5, 1, len(trie.is_piece))[:, None]
    model = LanguageModel(["x", "y"], trie, chances)
    texts = ["a b", "ab " * 50, "", None, "b"]
    whole = model.predict(texts)
    monkeypatch.setattr("mercato.llm.language_id.CHUNK_WORDS", 10)
    parts = model.predict(texts)
    assert whole[0] == parts[0] and np.allclose(whole[1], parts[1])


@pytest.fixture(autouse=True)
def needs_vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the public vocabulary")
