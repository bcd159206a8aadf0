"""Near-copy detection with 64-bit SimHash fingerprints and covering bit masks.

Every pair of fingerprints within the chosen distance agrees on all bits of
at least one mask, so no pair is missed.  Fingerprints that agree on a mask
are then linked through the values one or a few bit flips away from them:
two fingerprints lie within the distance exactly if they share such a value.
That work grows with the number of fingerprints, not with pairs of them,
however many near copies a group holds.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from mercato.llm.components import connected_components
from mercato.llm.shared import checkpointed, join_facts

BITS = 64
SEED = 42
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the 64-bit ``hashes``."""
    if not len(hashes):
        return 0
    # Eight counters of one byte in each word; 255 rows cannot overflow them.
    spread = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & _LANES
    sums = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 8, 8).sum(axis=0, dtype=np.int64)  # shift, byte
    shift, byte = np.nonzero(counts * 2 > len(hashes))
    return sum(1 << int(b) for b in byte * 8 + shift)


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of UTF-8 ``text``, ASCII letters lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))), len(words) - shingle_words + 1
    return majority_bits(np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column form of :func:`text_fingerprint`, as a signed long."""

    @pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text.cast("binary"))


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that any ``max_bits`` positions all lie outside one of them.

    Position i gets a non-zero vector of max_bits + 1 bits; mask v holds the
    positions whose vector has odd overlap with v.  The vectors of max_bits
    positions never span the whole space, so some v is orthogonal to them all.
    """
    vectors = range(1, 2 ** (max_bits + 1))
    return [sum(1 << i for i in range(BITS) if ((i % len(vectors) + 1) & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Values are connected directly or through others within the distance.
    ``max_bits`` is even: a value half that far from both ends then exists
    for every pair, and no value is so near to two ends that lie further apart.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = covering_masks(max_bits)
    flips = [[_signed(sum(1 << b for b in bits))
              for n in range(max_bits // 2 + 1)
              for bits in combinations([i for i in range(BITS) if not mask >> i & 1], n)] for mask in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "kept"))
    shared = (keyed.groupBy("mask", "kept").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low < high").select("mask", "kept"))
    near = join_facts(keyed, shared, ["mask", "kept"])
    options = F.element_at(F.array(*[F.array(*map(F.lit, f)) for f in flips]), F.col("mask") + 1)
    values = near.select("fingerprint", F.explode(options).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    # A value has a fixed number of neighbours that near, so each set is bounded.
    hubs = values.groupBy("value").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    return hubs.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b").distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns (doc_id, fingerprint, component_id), one row for each row of
    ``docs``: the fingerprint as 16 hex digits and the smallest doc_id of the
    group.  Null, empty and blank texts have fingerprint zero and so form one
    group.  Rows without a doc_id are grouped too, but never name a group
    (null if none of its rows has an id).  Other columns are ignored.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    firsts = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = checkpointed(rooted)
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(join_facts(rooted, groups, ["root"]).select("fingerprint", "component_id"))
    return join_facts(prints, named, ["fingerprint"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-copy group: that with the smallest doc_id.

    Rows that share a doc_id are one document; rows without one are kept.
    """
    groups = near_copy_groups(docs, shingle_words, max_bits)
    return docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
