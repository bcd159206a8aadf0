"""Vectors as short codes: each quarter of a vector becomes the number of its nearest codebook entry.

Codebooks are trained in rounds over all vectors, in whole numbers, so that
every run gives the same codes.  The search for the nearest entry is LAESA:
the distances of each part to a few fixed pivots are computed once and kept;
in every round the entries' distances to the same pivots then bound from below
how near an entry can be.  Entries are tried in order of that bound, and exact
distances are computed only until no remaining entry can be as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.llm.shared import checkpointed, join_facts

SCALE = 1024
# Larger components count as this one: squared distances then fit into 64 bits.
LARGEST = 2 ** 26
PIVOTS = 8
# Vectors compared with a codebook at once.
CHUNK_ROWS = 2048


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    gaps = points - others
    return np.einsum("...k,...k->...", gaps, gaps)


def spread_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` of the entries, each as far as possible from those before it."""
    chosen = [0]
    nearest = squared_distances(entries, entries[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1]]))
    return entries[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(points, p) for p in pivots], axis=1))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lower number on ties, and its squared distance."""
    bounds = np.zeros((len(points), len(entries)))
    for own, theirs in zip(to_pivots.T, pivot_distances(entries, pivots).T):
        # The slack covers the rounding of the roots.
        np.maximum(bounds, np.abs(own[:, None] - theirs) - 1e-12 * (own[:, None] + theirs), out=bounds)
    bounds *= bounds * (1 - 1e-12)
    order = np.argsort(bounds, axis=1)
    number = np.full(len(points), len(entries))
    distance = np.full(len(points), np.iinfo(np.int64).max)
    rows = np.arange(len(points))
    for step in range(len(entries)):
        tried = order[rows, step]
        may_win = bounds[rows, tried] <= distance[rows]
        rows, tried = rows[may_win], tried[may_win]
        if not len(rows):
            break
        found = squared_distances(points[rows], entries[tried])
        better = (found < distance[rows]) | (found == distance[rows]) & (tried < number[rows])
        number[rows[better]], distance[rows[better]] = tried[better], found[better]
    return number, distance


@dataclass
class Codebooks:
    """One codebook for each part position (position, entry, component), and the pivots of each."""

    entries: np.ndarray
    pivots: list[np.ndarray]

    def split(self, vectors: pd.Series) -> np.ndarray:
        """Vectors as an array (position, row, component)."""
        return np.stack(vectors.to_list()).reshape(len(vectors), len(self.entries), -1).swapaxes(0, 1)

    def pivot_columns(self, vectors: pd.Series) -> np.ndarray:
        return np.hstack([pivot_distances(p, v) for p, v in zip(self.split(vectors), self.pivots)])

    def assign(self, rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part position: the parts, their entries' numbers and squared distances."""
        columns = np.cumsum([len(p) for p in self.pivots])[:-1]
        known = np.split(np.stack(rows["to_pivots"].to_list()), columns, axis=1)
        for parts, to_pivots, entries, pivots in zip(self.split(rows["vector"]), known, self.entries, self.pivots):
            yield parts, *nearest_entries(parts, to_pivots, entries, pivots)

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_number_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """vec_id, label and the vector in units of 1/1024, rounded down; unusable vectors are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    limit = F.lit(float(LARGEST))
    scaled = F.transform("embedding", lambda x: F.floor(
        F.greatest(-limit, F.least(limit, x.cast("double") * SCALE))).cast("long"))
    kept = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", scaled.alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    return kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            yield batch[start:start + CHUNK_ROWS]


def retrained(known: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    shape = (*books.entries.shape[:2], books.entries.shape[2] + 1)  # sums of all components, then the number of parts

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(shape, np.int64)
        for rows in chunks(batches):
            for total, (parts, numbers, _) in zip(totals, books.assign(rows)):
                np.add.at(total, numbers, np.hstack([parts, np.ones((len(parts), 1), np.int64)]))
        slots = np.flatnonzero(totals)
        yield pd.DataFrame({"slot": slots, "total": totals.ravel()[slots]})

    found = known.mapInPandas(sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(np.prod(shape), np.int64)
    totals[found["slot"].to_numpy(np.int64)] = found["total"]
    totals = totals.reshape(shape)
    used = totals[:, :, -1:]
    return Codebooks(np.where(used > 0, totals[:, :, :-1] // np.maximum(used, 1), books.entries), books.pivots)


def compressed_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all usable vectors of ``vectors`` (vec_id, embedding, label); other columns are ignored.

    Returns vec_id, code (two hex digits a part), error (squared distance to
    the entries, in units of 1/1024), label_error (the errors of all vectors
    with that label; null is a label too) and codebooks_sha256 (a digest of
    the trained codebooks).  Codebooks start from the vectors with the
    smallest ids and take ``rounds`` rounds over all vectors.

    Vectors that are null or hold null, infinite or undefined components are
    left out.  Shorter vectors count as padded with zeros.  Rows that repeat
    an id count one by one, in order of their components; rows without an id
    come last.  An empty table gives an empty result.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits number at most 256 entries")
    kept = whole_number_vectors(vectors, parts)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toPandas()["vector"]
    if first.empty:
        return kept.selectExpr("vec_id", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    start = np.stack(first.to_list()).reshape(len(first), parts, -1).swapaxes(0, 1)
    books = Codebooks(start, [spread_pivots(own) for own in start])

    @pandas_udf("array<double>")
    def to_pivots(own: pd.Series) -> pd.Series:
        return pd.Series(list(books.pivot_columns(own))) if len(own) else pd.Series(dtype=object)

    known = checkpointed(kept.withColumn("to_pivots", to_pivots("vector")))
    for _ in range(rounds):
        books = retrained(known, books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in chunks(batches):
            found = [(numbers, distances) for _, numbers, distances in books.assign(rows)]
            codes = np.stack([numbers for numbers, _ in found], axis=1).astype(np.uint8)
            yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "code": [c.tobytes().hex() for c in codes],
                                "error": sum(distances for _, distances in found)})

    fields = {f.name: f.dataType.simpleString() for f in known.schema}
    coded = known.mapInPandas(encode, f"vec_id {fields['vec_id']}, label {fields['label']}, code string, error long")
    coded = checkpointed(coded.withColumns({"no_label": F.col("label").isNull(), "label": F.coalesce(F.col("label").cast("string"), F.lit(""))}))
    by_label = coded.groupBy("no_label", "label").agg(F.sum("error").alias("label_error"))
    return join_facts(coded, by_label, ["no_label", "label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
