"""Language identification with unigram piece models, summed over all segmentations.

The pieces come from a public tokenizer's vocabulary.  Each language has a
probability for every piece; the probability of a word is the sum over all
ways to cut it into pieces, which a forward pass computes without listing
them.  Piece probabilities are trained by expectation maximisation on a
bounded sample of labelled documents.  Every distinct word of a batch is
scored once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"  # how the vocabulary writes the start of a word
# The model learns from longer runs of letters in parts; it scores them whole.
LONGEST = 24
FLOOR = 1e-9
# Sums are rescaled after so many letters, so that they stay within a double's range.
RESCALED_LETTERS = 8
# Words looked up at once; bounds the memory of a batch of long texts.
CHUNK_WORDS = 400_000
NO_NODE, OTHER_LETTER = -1, 1


def letter_words(text: str | None) -> list[str]:
    """The lower-case words of letters in ``text``; numerals are no letters."""
    found = LETTERS.findall((text or "").lower())
    if "".join(found).isalpha():
        return found
    return list(filter(None, ("".join(filter(str.isalpha, word)) for word in found)))


def letter_pieces(tokenizer_folder: str | None = None) -> list[str]:
    """The lower-case pieces of letters in the public vocabulary (folder: TOKENIZER_DIR by default)."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    vocabulary = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = map(vocabulary.id_to_piece, range(vocabulary.get_piece_size()))
    return sorted({p for p in pieces if letter_words(p.removeprefix(WORD_START)) == [p.removeprefix(WORD_START)] and p == p.lower()})


@dataclass
class PieceTrie:
    """Prefixes of all pieces as nodes, and sorted (node, letter) keys that lead to the next node.

    Node 0 is the root; node 1 stands for any single letter that no piece
    covers, so that every word has a segmentation.
    """

    keys: np.ndarray
    targets: np.ndarray
    is_piece: np.ndarray
    longest: int

    @classmethod
    def of(cls, pieces: list[str]) -> PieceTrie:
        steps: dict[tuple[int, str], int] = {}
        ends = {OTHER_LETTER}
        for piece in pieces:
            node = 0
            for letter in piece:
                node = steps.setdefault((node, letter), len(steps) + 2)
            ends.add(node)
        keys = np.array([node << 21 | ord(letter) for node, letter in steps], np.int64)
        order = np.argsort(keys)
        is_piece = np.zeros(len(steps) + 2, bool)
        is_piece[list(ends)] = True
        return cls(keys[order], np.fromiter(steps.values(), np.int64, len(steps))[order], is_piece,
                   max(map(len, pieces)))

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        wanted = nodes << 21 | letters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.targets[at], NO_NODE)

    def spans(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in words of one length, by start: (start, end, rows of the words, piece nodes)."""
        length = letters.shape[1]
        for start in range(length):
            rows, nodes = np.arange(len(letters)), np.zeros(len(letters), np.int64)
            for end in range(start + 1, length + 1):
                nodes = self.step(nodes, letters[rows, end - 1])
                found = nodes != NO_NODE
                if end == start + 1:
                    covered = found & self.is_piece[np.maximum(nodes, 0)]
                    yield start, end, rows[~covered], np.full(int((~covered).sum()), OTHER_LETTER)
                rows, nodes = rows[found], nodes[found]
                if not len(rows):
                    break
                whole = self.is_piece[nodes]
                if whole.any():
                    yield start, end, rows[whole], nodes[whole]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words grouped by length as (positions, matrix of code points), with the word-start sign in front."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        joined = "".join(WORD_START + words[r] for r in rows).encode("utf-32-le")
        yield rows, np.frombuffer(joined, np.uint32).astype(np.int64).reshape(len(rows), n + 1)


def forward(trie: PieceTrie, chances: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, list]:
    """Per position, word and language: the summed probability of all segmentations up to there."""
    sums = np.zeros((letters.shape[1] + 1, len(letters), chances.shape[1]))
    sums[0] = 1.0
    spans = []
    for start, end, rows, nodes in trie.spans(letters):
        sums[end, rows] += sums[start, rows] * chances[nodes]
        spans.append((start, end, rows, nodes))
    return sums, spans


def log_chances(trie: PieceTrie, chances: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Per word and language: the log of the summed probability of all segmentations, for words of any length."""
    sums = np.zeros((letters.shape[1] + 1, len(letters), chances.shape[1]))
    sums[0] = 1.0
    logs = np.zeros(sums.shape[1:])
    rescaled = 0
    for start, end, rows, nodes in trie.spans(letters):
        if start >= rescaled + RESCALED_LETTERS:
            rescaled = start
            logs += np.log(sums[start])
            sums[start:start + trie.longest] /= sums[start].copy()
        sums[end, rows] += sums[start, rows] * chances[nodes]
    return logs + np.log(sums[-1])


def split_words(text: str | None) -> list[str]:
    """Words to learn from."""
    found = letter_words(text)
    if found and max(map(len, found)) > LONGEST:
        return [w[k:k + LONGEST] for w in found for k in range(0, len(w), LONGEST)]
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    trie: PieceTrie
    chances: np.ndarray  # node x language

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for rows, letters in by_length(words):
            scores[rows] = log_chances(self.trie, self.chances, letters)
        return scores

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability, all languages equally likely at first."""
        totals = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts), np.int64)
        ids: dict[str, int] = {}
        found: list[int] = []
        owners: list[int] = []

        def add_up() -> None:
            scores = self.score_words(list(ids))
            for k in range(len(self.languages)):
                totals[:, k] += np.bincount(np.repeat(owners, sizes[owners]), scores[found, k], len(texts))
            ids.clear(), found.clear(), owners.clear()

        for n, text in enumerate(texts):
            words = letter_words(text)
            sizes[n] = len(words)
            if words:
                found.extend([ids.setdefault(w, len(ids)) for w in words])
                owners.append(n)
            if len(found) > CHUNK_WORDS:
                add_up()
        if found and self.languages:
            add_up()
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, sizes)]
        return names, np.where(sizes > 0, 1 / shares.sum(axis=1), 0.0)


def labelled_words(docs: DataFrame, rows_per_language: int) -> pd.DataFrame:
    """Word counts by language over about ``rows_per_language`` labelled documents each, the same in every run."""
    labelled = docs.where("lang is not null and text is not null")
    totals = labelled.groupBy("lang").count()
    ticket = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(totals), "lang").where(ticket * F.col("count") < rows_per_language)

    @pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(split_words)

    return sample.select("lang", F.explode(words("text")).alias("word")).groupBy("lang", "word").count().toPandas()


def fit_language_model(docs: DataFrame, rows_per_language: int = 400, rounds: int = 3,
                       tokenizer_folder: str | None = None) -> LanguageModel:
    """Train piece probabilities for every non-null ``lang`` of ``docs`` (text, lang).

    The training sample is bounded by ``rows_per_language``; the driver sees
    only its word counts.  Without labelled documents the model knows no
    language and predicts ``und``.
    """
    counts = labelled_words(docs, rows_per_language).sort_values(["lang", "word"])
    trie = PieceTrie.of(letter_pieces(tokenizer_folder))
    languages = sorted(counts["lang"].unique())
    words, ids = np.unique(counts["word"].to_numpy(str), return_inverse=True) if len(counts) else ([], [])
    weights = np.zeros((len(words), len(languages)))
    weights[ids, counts["lang"].map({name: k for k, name in enumerate(languages)})] = counts["count"]
    pieces = trie.is_piece.sum()
    chances = np.where(trie.is_piece[:, None], 1 / pieces, 0.0) * np.ones(len(languages))
    groups = list(by_length(list(words)))
    for _ in range(rounds if languages else 0):
        expected = np.zeros_like(chances)
        for rows, letters in groups:
            sums, spans = forward(trie, chances, letters)
            back = np.zeros_like(sums)
            back[-1] = weights[rows] / sums[-1]
            for start, end, at, nodes in reversed(spans):
                back[start, at] += chances[nodes] * back[end, at]
            for start, end, at, nodes in spans:
                np.add.at(expected, nodes, sums[start, at] * chances[nodes] * back[end, at])
        smooth = (expected + 0.01) / (expected.sum(axis=0) + 0.01 * pieces)
        chances = np.where(trie.is_piece[:, None], np.maximum(smooth, FLOOR), 0.0)
    return LanguageModel(languages, trie, chances)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score) of ``text``; ``und`` with score 0 if it is null or has no letter."""

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(list(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def in_training_part(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learned from: four fifths, by a checksum of the id; a null id may."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 != 0, F.lit(True))


def with_language(docs: DataFrame, **fit_options) -> DataFrame:
    """``docs`` with lang_pred and score, by a model trained on the training part's texts and labels.

    Columns of these names are replaced.
    """
    model = fit_language_model(docs.where(in_training_part()), **fit_options)
    found = docs.withColumn("_language", language_of(F.col("text"), model))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def in_known_language(docs: DataFrame, **fit_options) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows; texts without letters go."""
    model = fit_language_model(docs.where(in_training_part()), **fit_options)
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNKNOWN)
