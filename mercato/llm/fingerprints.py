"""SimHash document fingerprints in plain DataFrame operations, and the search for near ones.

A fingerprint has 128 bits.  Every pair of neighbouring words casts one vote
on each bit by its hash, so a pair weighs as much as it occurs, and a bit is
set if most votes are for it.  Votes are counted four-byte-wise: one 64-bit
sum counts two bits, and no text has enough words to overflow a counter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.shared import checkpointed, words_of

HALVES = ("ab", "ba")  # a pair hashed in either order gives two independent 64-bit hashes
COUNTERS = 32
BITS = 128
_TWO_BITS = 1 | 1 << 32
# About so many documents, neighbours by id, are put in order together.
SLICE_ROWS = 2048
# Tables of two numbers a row go to all machines up to this many rows, some 30 MB.
BROADCAST_ROWS = 1_000_000


def _votes() -> list[Column]:
    return [F.sum(F.shiftrightunsigned(half, k).bitwiseAND(F.lit(_TWO_BITS))).alias(f"{half}{k}")
            for half in HALVES for k in range(COUNTERS)]


def _half_bits(half: str) -> Column:
    """The 64 bits of one half: a bit is set if its votes are over half of the terms."""
    bits = F.lit(0).cast("long")
    for k in range(COUNTERS):
        low = F.col(f"{half}{k}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(f"{half}{k}", 32)
        for count, bit in ((low, k), (high, k + 32)):
            value = 1 << bit if bit < 63 else -(1 << 63)
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("terms"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return bits


def with_fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each distinct value of ``keys`` with high and low, the halves of the fingerprint of ``text``.

    Equal texts get equal fingerprints whatever else is in the table.  A text
    of one word votes by that word alone; null, empty and blank texts get
    zero.
    """
    words = texts.select(*keys, words_of(F.lower("text")).alias("words"))
    pairs = words.select(*keys, F.inline_outer(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))).alias("b"))))
    hashed = pairs.select(*keys, F.col("a").isNotNull().cast("long").alias("term"),
                          F.when(F.col("a").isNotNull(), F.xxhash64("a", "b")).otherwise(0).alias("ab"),
                          F.when(F.col("a").isNotNull(), F.xxhash64("b", "a")).otherwise(0).alias("ba"))
    return hashed.groupBy(*keys).agg(F.sum("term").alias("terms"), *_votes()).select(
        *keys, _half_bits("ab").alias("high"), _half_bits("ba").alias("low"))


def as_hex(high: str = "high", low: str = "low") -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (high, low)]))


def differing_bits(one: tuple[str, str], other: tuple[str, str]) -> Column:
    return sum((F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in zip(one, other)), F.lit(0))


def likeness(one: tuple[str, str], other: tuple[str, str]) -> Column:
    """The share of bits that agree."""
    return 1 - differing_bits(one, other) / BITS


def near_fingerprints(queries: DataFrame, prints: DataFrame, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """All fingerprints within ``max_bits`` of each query: (query_id, doc_id, bits).

    Both tables have doc_id, high and low.  The 128 bits are cut into blocks;
    ``max_bits`` differing bits leave at least blocks - max_bits blocks equal.
    There is one table for each choice of that many blocks, in which they
    come first as the key.  Copies share one entry until the end, and null
    fingerprints match nothing.
    """
    if not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be smaller than blocks")
    cuts = [BITS * k // blocks for k in range(blocks + 1)]

    def masks(chosen: tuple[int, ...]) -> list[Column]:
        whole = sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in chosen)
        halves = (whole >> 64, whole & (1 << 64) - 1)
        return [F.lit(h - (1 << 64) if h >> 63 else h).cast("long") for h in halves]

    choices = list(combinations(range(blocks), blocks - max_bits))

    def tables(df: DataFrame, high: str, low: str) -> DataFrame:
        keys = [F.struct(F.col(high).bitwiseAND(m[0]).alias("k1"), F.col(low).bitwiseAND(m[1]).alias("k2"))
                for m in map(masks, choices)]
        return df.select(high, low, F.posexplode(F.array(*keys)).alias("table", "key")).select(high, low, "table", "key.*")

    asked = queries.select(F.col("high").alias("q_high"), F.col("low").alias("q_low")).distinct()
    known = prints.select("high", "low").distinct()
    bits = differing_bits(("q_high", "q_low"), ("high", "low"))
    near = (tables(asked, "q_high", "q_low").join(tables(known, "high", "low"), ["table", "k1", "k2"])
            .where(bits <= max_bits).select("q_high", "q_low", "high", "low", bits.alias("bits")).distinct())
    return (queries.select(F.col("doc_id").alias("query_id"), F.col("high").alias("q_high"), F.col("low").alias("q_low"))
            .join(near, ["q_high", "q_low"]).join(prints.select("doc_id", "high", "low"), ["high", "low"])
            .select("query_id", "doc_id", "bits"))


def with_next_document(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every document (doc_id, text) with next_id and next_text, in descending order of doc_id.

    The first document follows the last.  Ids are dealt into slices of equal
    width, each ordered on its own; the first document of a slice also goes
    to the slice before it.  Only one id a slice is ordered in one place, and
    the width follows from how far apart the ids lie.
    Null texts count as empty and rows without an id are left out.
    """
    known = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = known.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    width = max(1.0, (ids["high"] - ids["low"]) / ids["n"] * slice_rows) if ids["n"] else 1.0
    slice_of = F.floor(F.col("doc_id") / width)
    own = known.withColumns({"slice": slice_of, "is_guest": F.lit(False)})
    heads = known.groupBy(slice_of.alias("own_slice")).agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy(F.desc("own_slice"))
    last = F.min("own_slice").over(Window.partitionBy())
    hosts = checkpointed(heads.select("doc_id", F.coalesce(F.lag("own_slice").over(order), last).alias("slice")))
    if hosts.count() <= BROADCAST_ROWS:  # else both sides are shuffled
        hosts = F.broadcast(hosts)
    guests = known.join(hosts, "doc_id").select("doc_id", "text", "slice", F.lit(True).alias("is_guest"))
    ahead = Window.partitionBy("slice").orderBy("is_guest", F.desc("doc_id"), "text")
    return own.unionByName(guests).select(
        "doc_id", "text", "is_guest", F.lead("doc_id").over(ahead).alias("next_id"),
        F.lead("text").over(ahead).alias("next_text")).where(~F.col("is_guest")).drop("is_guest")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """How far fingerprints move when half of a text is replaced.

    The edited text is the document with its last floor(n/2) characters
    replaced by as many from the start of the next document, or all of it.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    and the likeness of the fingerprint to the edited text's (near_edited)
    and to the next document's (near_next).
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = with_next_document(docs).select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), "text",
        F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)).alias("edited"))
    both = edited.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         F.posexplode(F.array("text", "edited")).alias("is_edited", "text"))
    prints = with_fingerprints(both, ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"])
    first = checkpointed(prints.groupBy("doc_id", "next_id", "n_chars", "edited_sha256").agg(*[
        F.max(F.when(F.col("is_edited") == n, F.col(half))).alias(f"{half}{n}") for n in (0, 1) for half in ("high", "low")]))
    following = first.select(F.col("doc_id").alias("next_id"), F.col("high0").alias("next_high"), F.col("low0").alias("next_low"))
    own = ("high0", "low0")
    return first.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_hex(*own).alias("fingerprint"),
        as_hex("high1", "low1").alias("edited_fingerprint"),
        likeness(own, ("high1", "low1")).alias("near_edited"), likeness(own, ("next_high", "next_low")).alias("near_next"))
