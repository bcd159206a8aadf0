"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue.  A document's virtual
finish time is the number of words its source has sent up to its end, divided
by the source's target.  Sorting all documents by it interleaves the sources
in proportion to their targets, and since the targets add up to the budget,
the budget is used up at virtual time one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.shared import words_of

# Documents of one source are summed in this many slices of their shuffled
# order, so that no source has to pass through one task.
SLICES = 4096
# A null source is a source of its own, apart from the empty name.
SOURCE = ["no_source", "source_name"]


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Share the total size out to sources by weight; input and output have one row a source.

    ``sizes`` has the columns of SOURCE and source_size.  Sources in code
    point order, null last, take ``weights`` in turn.  No target exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by
    weight.  The level at which every source stops is found in one pass over
    the sources in the order in which they fill up.
    """
    everyone = Window.orderBy(*SOURCE)
    weighted = sizes.select("*", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(everyone) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), *SOURCE)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = weighted.withColumn("level", level)
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(whole)
    return levels.select(*SOURCE, "source_size", F.least("most", final * F.col("weight")).alias("target"))


def queue_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                    keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its place in its source's queue.

    Returns document (its columns, or those in ``keep``, as they are), size
    (words), source_size, target, and queue_end: the words of the source up
    to and including this document in shuffled order.  The order hangs on
    doc_id and text alone, so reruns agree.  Null texts have size zero.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("document"), F.col("doc_id").alias("number"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"), F.col("source").isNull().alias(SOURCE[0]),
        F.coalesce("source", F.lit("")).alias(SOURCE[1]), F.xxhash64("doc_id", "text").alias("ticket")
    ).withColumn("slice", F.shiftrightunsigned("ticket", 52))
    slices = sized.groupBy(*SOURCE, "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy(*SOURCE).agg(F.sum("slice_size").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy(*SOURCE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).join(targets, SOURCE)
    within = Window.partitionBy(*SOURCE, "slice").orderBy("ticket", "number", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (sized.join(starts, [*SOURCE, "slice"]).withColumn("queue_end", F.col("slice_start") + F.sum("size").over(within))
            .select("document", "size", "source_size", "target", "queue_end"))


def times_taken(max_repeats: int = 3):
    """How often a queued document is sent before virtual time one.

    A source that must send more than it has starts over.  The document
    across the end is sent if more than half of it comes before the end, so
    each source ends within half a document of its target.
    """
    passes = [(F.col("source_size") * k + F.col("queue_end") - F.col("size") / 2 <= F.col("target")).cast("int")
              for k in range(max_repeats)]
    return F.when(F.col("size") > 0, sum(passes[1:], passes[0])).otherwise(0)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mix itself: documents in sending order, repeated as often as they are sent.

    Returns the columns of ``docs`` as they are, and virtual_finish, which
    replaces a column of that name.  Documents without words are never sent.
    """
    sent = queue_documents(docs, weights, max_repeats).withColumn("repeats", times_taken(max_repeats)).where("repeats > 0")
    turns = sent.withColumn("turn_of_source", F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)))
    finish = (F.col("source_size") * F.col("turn_of_source") + F.col("queue_end")) / F.col("target")
    timed = turns.withColumn("virtual_finish", finish).orderBy("virtual_finish", "document.doc_id")
    return timed.select(*[F.col(f"document.`{c}`") for c in docs.columns if c != "virtual_finish"], "virtual_finish")


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken (words, repeats counted)."""
    queued = queue_documents(docs, weights, max_repeats, keep=["doc_id"])
    return queued.select("document.doc_id", "size", "source_size", "target", (F.col("size") * times_taken(max_repeats)).alias("taken"))
